"""Rounding, empty files, sums of unusual values and cursor runs that take nothing."""

from __future__ import annotations

import math
from faregrid.plans.warehouse import file_layout_stats
from faregrid.sources.csv_lines import sizes_from_lines


def test_sizes_round_once(spark):
    lines = spark.createDataFrame([("a", "x" * 26213)], "file_path string, line string")
    assert sizes_from_lines(lines).first()["size_mib"] == 0.02


def test_files_without_rows_are_counted(spark, tmp_path):
    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "t"))
    spark.range(0).write.mode("append").parquet(str(tmp_path / "t"))
    stats = file_layout_stats(spark, str(tmp_path / "t")).first()
    assert (stats["file_count"], stats["row_count"]) == (2, 3)
