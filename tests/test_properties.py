"""Properties: dedup laws on generated rows; parent and child tables rebuild the documents."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_

from faregrid.operators.dedup import latest_per_key
from faregrid.plans import books as bk
from faregrid.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows

BASE = dt.datetime(2024, 1, 1)
ROW = st_.tuples(
    st_.sampled_from(["yellow", "green"]),                      # taxi_type
    st_.one_of(st_.none(), st_.integers(0, 3)),                  # pickup minute offset (null allowed)
    st_.one_of(st_.none(), st_.integers(1, 3)),                  # zone
    st_.one_of(st_.none(), st_.sampled_from([0.0, 5.5, -1.0])),  # fare
    st_.one_of(st_.none(), st_.integers(0, 2)),                  # extraction batch (null allowed)
    st_.integers(0, 3),                                          # payload
)
DDL = "taxi_type string, pickup timestamp_ntz, zone long, fare double, extracted_at timestamp_ntz, payload long"
KEY = ["taxi_type", "pickup", "zone", "fare"]


def _rows(spec):
    return [(t, None if m is None else BASE + dt.timedelta(minutes=m), z, f,
             None if b is None else BASE + dt.timedelta(days=30 + b), p) for t, m, z, f, b, p in spec]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st_.lists(ROW, min_size=0, max_size=25))
def test_dedup_laws(spark, spec):
    rows = _rows(spec)
    df = spark.createDataFrame(rows, DDL)
    once = latest_per_key(df, KEY, "extracted_at")
    kept = spark_rows(once)
    keys = {tuple(r[:4]) for r in rows}
    assert len(kept) == len(keys)
    assert {tuple(r[:4]) for r in kept} == keys
    for r in kept:
        times = [x[4] for x in rows if tuple(x[:4]) == tuple(r[:4]) and x[4] is not None]
        assert r[4] == (max(times) if times else None)
    assert_same_rows(spark_rows(latest_per_key(once, KEY, "extracted_at")), kept)


def test_parent_and_child_tables_rebuild_the_documents(spark, odd_dir):
    responses = read_table(spark, odd_dir, "book_responses")
    books = {(r.request_id, r.bibkey): r.row_id for r in bk.book_lookup_load(responses).collect()}
    authors: dict[str, list] = {}
    for r in bk.book_author_rows(responses).orderBy("parent_row_id", "position").collect():
        authors.setdefault(r.parent_row_id, []).append((r.name, r.url))
    rebuilt = 0
    for row in responses.filter("status_code = 200").collect():
        for bibkey, book in json.loads(row.body).items():
            expected = [(a.get("name"), a.get("url")) for a in (book.get("authors") or [])]
            assert authors.get(books[(row.request_id, bibkey)], []) == expected
            rebuilt += 1
    assert rebuilt == len(books)


def test_hot_key_is_limited_before_the_shuffle(spark):
    # Made-up load: one trip copied so often that it holds a third of the rows.
    hot = [("yellow", BASE, 1, 5.0, BASE + dt.timedelta(days=d % 40), d) for d in range(600)]
    cold = [("yellow", BASE + dt.timedelta(minutes=i), 2, 5.0, BASE, i) for i in range(1200)]
    df = spark.createDataFrame(hot + cold, DDL).repartition(8)
    latest = latest_per_key(df, KEY, "extracted_at")
    rows = spark_rows(latest)
    assert len(rows) == 1201
    hot_rows = [r for r in rows if r[2] == 1]
    assert len(hot_rows) == 1 and hot_rows[0][4] == BASE + dt.timedelta(days=39)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange hashpartitioning", 1)[1]
    assert "WindowGroupLimit" in before_shuffle
