"""CSV trip lines: typed rows, quarantine, gzip files and sizes."""

from __future__ import annotations

import gzip
import os

import pytest

from faregrid.plans import csv_ingest as ci
from faregrid.sources import csv_lines as cl
from faregrid.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_typed_and_rejects_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    con = duck_for(tables)
    lines = read_table(spark, tables, "trip_csv_lines")
    assert_matches_sql(ci.csv_trips(lines), con, ci.CSV_TRIPS_INGEST_SQL)
    assert_matches_sql(ci.csv_trip_rejects(lines), con, ci.CSV_TRIP_REJECTS_SQL)
    assert_matches_sql(ci.csv_uncompressed_size(lines), con, ci.CSV_UNCOMPRESSED_SIZE_SQL)


def test_one_pass_ingest_writes_both(spark, sf_mid, tmp_path):
    lines = read_table(spark, sf_mid, "trip_csv_lines")
    typed, rejects = ci.ingest_csv_trips(lines, str(tmp_path / "out"))
    assert_same_rows(spark_rows(typed), spark_rows(ci.csv_trips(lines)))
    assert_same_rows(spark_rows(rejects), spark_rows(ci.csv_trip_rejects(lines)))
    assert {"outcome=reject", "outcome=valid"} <= set(os.listdir(tmp_path / "out"))


def test_rerun_replaces_both_outcomes(spark, tmp_path):
    header = cl.GREEN_CSV_HEADER
    good = '2,2024-01-03 21:58:51,2024-01-03 22:14:12,"N",1,32,194,3,1.39,7.34,0.0,0.5,0.00,0.0,,1.0,8.84,2,1,0.0'
    ddl = "file_path string, line_number long, line string"
    with_reject = spark.createDataFrame([("f", 1, header), ("f", 2, good), ("f", 3, "bad")], ddl)
    clean = spark.createDataFrame([("f", 1, header), ("f", 2, good)], ddl)
    ci.ingest_csv_trips(with_reject, str(tmp_path / "out"))
    typed, rejects = ci.ingest_csv_trips(clean, str(tmp_path / "out"))
    assert typed.count() == 1 and rejects.count() == 0


def test_hand_made_lines(spark):
    header = cl.GREEN_CSV_HEADER
    good = '2,2024-01-03 21:58:51,2024-01-03 22:14:12,"N",1,32,194,3,1.39,7.34,0.0,0.5,0.00,0.0,,1.0,8.84,2,1,0.0'
    rows = [("f", 1, header + "\r"), ("f", 2, good + "\r"), ("f", 3, ""), ("f", 4, header),
            ("f", 5, good.replace("7.34", "N/A")), ("f", 6, good.replace("2024-01-03 21", "2024-02-30 21")),
            ("f", 7, "2,2024-01-03"), ("f", 8, good.replace(",32,", ",-,")), ("f", 9, good)]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, line string")
    typed = ci.csv_trips(lines).collect()
    assert [r.line_number for r in typed] == [2, 9]
    assert typed[0].store_and_fwd_flag == "N" and typed[0].ehail_fee is None and typed[0].PULocationID == 32
    rejects = sorted((r.line_number, r.reason) for r in ci.csv_trip_rejects(lines).collect())
    assert rejects == [(5, "bad_value"), (6, "bad_value"), (7, "field_count"), (8, "bad_value")]


def test_gzip_files_give_the_same_rows(spark, sf_small, tmp_path):
    lines = read_table(spark, sf_small, "trip_csv_lines")
    pdf = lines.toPandas().sort_values(["file_path", "line_number"])
    folder = tmp_path / "gz"
    for path, group in pdf.groupby("file_path"):
        target = folder / (path + ".gz")
        target.parent.mkdir(parents=True, exist_ok=True)
        with gzip.open(target, "wb") as out:
            out.write("".join(line + "\n" for line in group["line"]).encode("utf-8"))
    from_files = cl.read_csv_text(spark, str(folder)).drop("file_path")
    expected = ci.csv_trips(lines).drop("file_path", "line_number")
    assert_same_rows(spark_rows(from_files), spark_rows(expected))
    sizes = {os.path.basename(r.file_path)[:-3]: r.size_bytes
             for r in cl.sizes_from_files(spark, str(folder)).collect()}
    expected_sizes = {os.path.basename(r.file_path): r.size_bytes for r in ci.csv_uncompressed_size(lines).collect()}
    assert sizes == expected_sizes


def test_exact_sizes_from_files(spark, tmp_path):
    folder = tmp_path / "sizes"
    folder.mkdir()
    crlf = b"h1,h2\r\n1,2\r\n"
    with gzip.open(folder / "a.csv.gz", "wb") as out:
        out.write(crlf)
    (folder / "b.csv").write_bytes("x,y\nno final line feed é".encode("utf-8"))
    sizes = {os.path.basename(r.file_path): (r.size_bytes, r.size_mib)
             for r in cl.exact_sizes_from_files(spark, str(folder)).collect()}
    assert sizes == {"a.csv.gz": (len(crlf), 0.0), "b.csv": (len("x,y\nno final line feed é".encode("utf-8")), 0.0)}


def test_fields_follow_each_files_header(spark):
    names = [n for n, _ in cl.GREEN_CSV_COLUMNS]
    swapped = names[:]
    swapped[5], swapped[6] = swapped[6], swapped[5]  # DOLocationID before PULocationID
    good = '2,2024-01-03 21:58:51,2024-01-03 22:14:12,"N",1,32,194,3,1.39,7.34,0.0,0.5,0.00,0.0,,1.0,8.84,2,1,0.0'
    lines = spark.createDataFrame([("a", 1, ",".join(names)), ("a", 2, good),
                                   ("b", 1, ",".join(swapped)), ("b", 2, good)],
                                  "file_path string, line_number long, line string")
    rows = {r.file_path: (r.PULocationID, r.DOLocationID) for r in ci.csv_trips(lines).collect()}
    assert rows == {"a": (32, 194), "b": (194, 32)}


def test_columns_follow_each_files_own_header(spark, tmp_path):
    # Two made-up files with the same trip, one with its first and last columns swapped.
    names = [name for name, _ in cl.GREEN_CSV_COLUMNS]
    values = ["2", "2024-01-01 00:00:00", "2024-01-01 00:10:00", "N", *["1"] * 15, "2.75"]
    for label, order in (("a", range(20)), ("b", [19, *range(1, 19), 0])):
        with gzip.open(tmp_path / f"{label}.csv.gz", "wt") as out:
            out.write(",".join(names[i] for i in order) + "\n" + ",".join(values[i] for i in order) + "\n")
    rows = cl.read_csv_text(spark, str(tmp_path)).select("VendorID", "congestion_surcharge").collect()
    assert rows == [(2, 2.75), (2, 2.75)]


def test_headers_that_lack_repeat_or_add_columns(spark, tmp_path):
    # Made-up files of 20 fields; fields that no declared column takes may hold anything.
    names = [name for name, _ in cl.GREEN_CSV_COLUMNS]
    values = ["2", "2024-01-01 00:00:00", "2024-01-01 00:10:00", '"N"', *["1"] * 15, "2.75"]
    files = {"lacks": [*names[:19], "note"], "repeats": [*names[:19], "VendorID"], "none": ["x"], "null": None,
             "quoted": names, "other": names}
    last = {"quoted": '"2.75"', "other": "two"}
    rows = [(file, 1, header and ",".join(header)) for file, header in files.items()]
    rows += [(file, 2, ",".join([*values[:19], last.get(file, "free text")])) for file in [*files, "headless"]]
    rows += [("other", 3, None), ("other", 4, " \r"), (None, 2, ",".join(values))]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, line string")
    typed = {row["file_path"]: (row["VendorID"], row["congestion_surcharge"]) for row in ci.csv_trips(lines).collect()}
    assert typed == {"lacks": (2, None), "repeats": (2, None), "none": (None, None), "null": (None, None),
                     "quoted": (2, 2.75), "headless": (None, None), None: (None, None)}
    assert [(row["file_path"], row["reason"]) for row in ci.csv_trip_rejects(lines).collect()] == [("other", "bad_value")]
    (tmp_path / "headless.csv").write_text(",".join(values) + "\nVendorID,1\n")
    rows = cl.read_csv_text(spark, str(tmp_path)).select("VendorID", "congestion_surcharge").collect()
    assert rows == [(2, 2.75)]


def test_a_line_is_split_once_to_judge_it(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(cl.GREEN_CSV_HEADER + "\n")
    plan = cl.read_csv_text(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan()
    judged = [line for line in plan.toString().split("\n") if "Filter" in line and "exists(" in line]
    # Once to count the fields, once to check them.
    assert len(judged) == 1 and judged[0].count("split(") == 2


def test_lines_of_files_are_not_shuffled(spark, monkeypatch, tmp_path):
    names = [name for name, _ in cl.GREEN_CSV_COLUMNS]
    for file, header in (("a", names), ("b", names[::-1])):  # made-up trips
        values = ["7" if name == "VendorID" else "" for name in header]
        (tmp_path / f"{file}.csv").write_text(",".join(header) + "\n" + ",".join(values) + "\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = cl.read_csv_text(spark, str(tmp_path))
        assert "BroadcastHashJoin" in few._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(cl, "MAX_HEADERS", 1)
        many = cl.read_csv_text(spark, str(tmp_path))
        assert "SortMergeJoin" in many._jdf.queryExecution().executedPlan().toString()
        assert [row["VendorID"] for row in few.collect()] == [row["VendorID"] for row in many.collect()] == [7, 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
