"""Joins of facts to small lookups.

A lookup is broadcast only after a bounded check proves it small: counting at
most ``max_rows + 1`` of its rows stops early however big the table is. A
lookup above the bound is joined by an ordinary shuffle join, so the job
still works when a "small" table turns out not to be.

The check is meant for lookups read from storage. A side computed by the job
itself (an aggregate, a filtered join) would be computed once more just to be
counted; such joins are left to adaptive execution, which measures the
shuffled side at run time and switches to a broadcast join when it is small. Where the other side holds
large texts that must not be shuffled meanwhile, ``settle_if_small`` computes
the side once, keeps it if it is short, and broadcasts that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return F.broadcast(df) if is_small(df, max_rows) else df


def settle_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df``, computed now and broadcast if it has at most ``max_rows`` rows; meant for a few narrow columns."""
    rows = df.limit(max_rows + 1).collect()
    return df if len(rows) > max_rows else F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def join_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Equi-join facts to a lookup; inner drops null and unmatched keys, left keeps them."""
    side = broadcast_if_small(dim, max_rows)
    return facts.join(side, facts[fact_key] == side[dim_key], how)
