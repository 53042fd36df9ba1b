"""Choosing among landed API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.joins import settle_if_small


def first_landings(responses: DataFrame, keys: Sequence[str], time: str = "fetched_at") -> DataFrame:
    """``responses`` without those that repeat an earlier one of the same ``keys``.

    A response is known by its keys and time. Repeats are few, so they are
    listed from narrow columns and filtered out; the bodies are not shuffled.
    """
    landings = responses.select(*keys, time)
    repeated = landings.groupBy(*keys).agg(F.min(time).alias("__first"), F.count(F.lit(1)).alias("__n")) \
        .filter(F.col("__n") > 1)
    later = landings.join(repeated, list(keys)).filter(F.col(time) > F.col("__first")).select(*keys, time)
    return responses.join(settle_if_small(later), [*keys, time], "left_anti")
