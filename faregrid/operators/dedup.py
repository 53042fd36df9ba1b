"""Keep the most recently extracted copy of each record.

Rows are hash-partitioned on the key and ranked inside each key by the
extraction time (newest first, null last). The remaining columns break ties
so the survivor is the same on every run. Catalyst turns ``row_number() = 1``
into a per-partition group limit before the shuffle, so repeated copies are
dropped map-side. Keys carry timestamps, so no single key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str = "extracted_at",
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per key (nulls in key columns group together) with the latest ``order_by``."""
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != order_by]
    ordering = [F.col(order_by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*ordering)
    rank = "__latest_rank"
    return (df.withColumn(rank, F.row_number().over(window))
              .filter(F.col(rank) == 1)
              .drop(rank))
