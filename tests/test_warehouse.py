"""Declared tables, layouts, file statistics, dataset loads and schema drift."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from faregrid.plans import warehouse as wh
from faregrid.sources.tables import YELLOW_COLUMNS, read_table, trips_of_type
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def raw(spark, sf_mid):
    return read_table(spark, sf_mid, "raw_trips")


def test_external_table_and_snappy_copy(spark, raw, tmp_path):
    yellow = trips_of_type(raw, "yellow")
    files = str(tmp_path / "yellow_files")
    yellow.write.parquet(files)
    before = sorted(os.listdir(files))
    ext = wh.declare_external_table(spark, "ext_yellow_test", wh.YELLOW_TABLE_DDL, files)
    assert ext.columns == YELLOW_COLUMNS
    assert_same_rows(spark_rows(ext), spark_rows(yellow.select(*YELLOW_COLUMNS)))
    copy = wh.parquet_copy(ext, "copy_yellow_test", str(tmp_path / "copy"))
    assert copy.dtypes == ext.dtypes
    assert_same_rows(spark_rows(copy), spark_rows(ext))
    assert all(".snappy." in f for f in os.listdir(tmp_path / "copy") if f.endswith(".parquet"))
    spark.sql("DROP TABLE ext_yellow_test")
    assert sorted(os.listdir(files)) == before


def test_partitioned_layout_prunes_and_agrees(spark, raw, tmp_path, sf_mid):
    table = wh.partitioned_bucketed(wh.yellow_with_dropoff_date(raw), "pb_test", str(tmp_path / "pb"))
    assert_same_rows(spark_rows(table.select(*wh.yellow_with_dropoff_date(raw).columns)),
                     spark_rows(wh.yellow_with_dropoff_date(raw)))
    dirs = [d for d in os.listdir(tmp_path / "pb") if d.startswith("dropoff_date=")]
    assert len(dirs) == wh.yellow_with_dropoff_date(raw).select("dropoff_date").distinct().count()
    part = wh.vendors_in_range_partitioned(table, "2024-03-01", "2024-03-15")
    flat = wh.vendors_in_range_flat(trips_of_type(raw, "yellow"), "2024-03-01", "2024-03-15")
    assert_same_rows(spark_rows(part), spark_rows(flat))
    assert_matches_sql(part, duck_for(sf_mid), wh.VENDORS_IN_RANGE_SQL)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    selected = spark.sql("SELECT * FROM pb_test WHERE dropoff_date >= DATE'2024-03-01' AND dropoff_date <= DATE'2024-03-15'")
    files = {r[0] for r in selected.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("dropoff_date=2024-03-" in f for f in files)


def test_repartition_write_and_stats(spark, raw, tmp_path):
    path = str(tmp_path / "rw")
    back = wh.repartition_write(raw, path, 4)
    data_files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(data_files) == 4
    assert_same_rows(spark_rows(back), spark_rows(raw))
    stats = wh.file_layout_stats(spark, path).first()
    sizes = [os.path.getsize(os.path.join(path, f)) for f in data_files]
    assert (stats.file_count, stats.total_bytes, stats.row_count) == (4, sum(sizes), raw.count())
    assert stats.avg_file_bytes == pytest.approx(sum(sizes) / 4)


def test_ingest_dataset_by_suffix(spark, raw, sf_mid, tmp_path):
    pq = str(tmp_path / "trips.parquet")
    raw.write.parquet(pq)
    row = wh.ingest_dataset(spark, pq, "ingest_test", str(tmp_path / "t1")).first()
    assert (row.table_name, row.row_count) == ("ingest_test", raw.count())
    csv = tmp_path / "trips.csv"
    csv.write_text("a,b\n1,x\n\n2,N/A\n3,\n")
    row = wh.ingest_dataset(spark, str(csv), "ingest_test", str(tmp_path / "t2")).first()
    assert row.row_count == 3 and spark.table("ingest_test").count() == 3
    for bad in ("trips.json", "trips.csv.gz"):
        with pytest.raises(ValueError):
            wh.ingest_dataset(spark, str(tmp_path / bad), "ingest_test", str(tmp_path / "t3"))
    assert spark.table("ingest_test").count() == 3


def test_lookup_csv_keeps_na_text(spark, tmp_path):
    # Made-up lookup rows with the text N/A and a non-ASCII name.
    path = tmp_path / "zones.csv"
    path.write_text('"LocationID","Borough","Zone","service_zone"\n1,"EWR","Newark Airport","EWR"\n'
                    '264,"Unknown","N/A","N/A"\n7,"Queens","Astoria Café","Boro Zone"\n', encoding="utf-8")
    df = wh.read_lookup_csv(spark, str(path))
    assert df.dtypes[0] == ("LocationID", "int")
    assert {tuple(r) for r in df.collect()} == {(1, "EWR", "Newark Airport", "EWR"), (264, "Unknown", "N/A", "N/A"),
                                                (7, "Queens", "Astoria Café", "Boro Zone")}


def test_union_of_drifting_files(spark, tmp_path):
    a = spark.createDataFrame([(1, 2)], "id long, passenger_count long")
    b = spark.createDataFrame([(2, 1.5)], "id long, passenger_count double")
    c = spark.createDataFrame([(3,)], "id long")
    paths = []
    for name, df in (("a", a), ("b", b), ("c", c)):
        paths.append(str(tmp_path / name))
        df.write.parquet(paths[-1])
    united = wh.union_files(spark, paths)
    assert dict(united.dtypes)["passenger_count"] == "double"
    assert sorted(tuple(r) for r in united.collect()) == [(1, 2.0), (2, 1.5), (3, None)]


def test_renamed_view(spark, sf_small, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS names_test LOCATION '{tmp_path}/db'")
    spark.catalog.createTable("names_test.raw", path=f"{sf_small}/raw_trips.parquet", source="parquet")
    view = wh.renamed_view(spark, "names_test.raw", "names_test.raw_snake")
    assert "pu_location_id" in view.columns and "vendor_id" in view.columns
    assert view.count() == spark.table("names_test.raw").count()


def test_lifecycle(spark, sf_small):
    steps = {r.step: r.holds for r in wh.run_table_lifecycle(spark, sf_small).collect()}
    assert steps == {"create_database": True, "use_database": True, "create_table": True,
                     "drop_table": True, "files_remain": True, "drop_database": True}


def test_a_bad_csv_field_is_null_and_its_column_stays_typed(spark, tmp_path):
    # Made-up trips, one with an unreadable fare.
    rows = "".join(f"{i},{i}.5,2024-01-01 00:00:00,z{i}\n" for i in range(19))
    (tmp_path / "t.csv").write_text("id,fare,at,zone.name\n" + rows + "19,N/A,,7\n")
    df = wh.read_dataset(spark, str(tmp_path / "t.csv"))
    assert [kind for _, kind in df.dtypes] == ["bigint", "double", "timestamp_ntz", "string"]
    assert df.filter("fare IS NULL").count() == 1 and df.count() == 20
