"""Book lookup responses into root and child tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from faregrid.plans import books as bk
from faregrid.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_root_and_children_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    con = duck_for(tables)
    responses = read_table(spark, tables, "book_responses")
    books = bk.book_lookup_load(responses)
    assert_matches_sql(books, con, bk.BOOK_LOOKUP_LOAD_SQL)
    authors = bk.book_author_rows(responses)
    assert_matches_sql(authors, con, bk.BOOK_AUTHOR_ROWS_SQL)
    assert books.select("row_id").distinct().count() == books.count()
    orphans = authors.join(books, authors.parent_row_id == books.row_id, "left_anti").count()
    assert orphans == 0
    # Same ids on a second evaluation.
    assert_same_rows(spark_rows(books.select("request_id", "bibkey", "row_id")),
                     spark_rows(bk.book_lookup_load(responses).select("request_id", "bibkey", "row_id")))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_top_authors_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(bk.run_top_authors(spark, tables), duck_for(tables), bk.TOP_AUTHORS_SQL, ordered=True)


def test_authors_edge_cases(spark):
    # Made-up responses: no authors, a null name, one author listed twice, a retried request.
    body1 = ('{"K1": {"title": "A", "authors": [{"name": "Ann"}, {"name": "Ann"}, {"name": null}]},'
             ' "K2": {"title": "B"}, "K3": {"title": "C", "authors": []}}')
    body2 = '{"K1": {"title": "A", "authors": [{"name": "Ann"}, {"name": "Bo "}]}}'
    responses = spark.createDataFrame([
        (1, "K1,K2,K3", 200, dt.datetime(2025, 1, 1), body1),
        (2, "K1", 200, dt.datetime(2025, 1, 2), body2),
        (3, "K9", 503, dt.datetime(2025, 1, 2), '{"error": "later"}'),
    ], "request_id long, requested_keys string, status_code int, fetched_at timestamp_ntz, body string")
    books = bk.book_lookup_load(responses)
    assert books.count() == 4
    authors = bk.book_author_rows(responses)
    assert authors.count() == 5 and authors.filter(F.col("name").isNull()).count() == 1
    top = [tuple(r) for r in bk.top_authors(books, authors).collect()]
    assert top == [("Ann", 2), ("Bo ", 1)]


@pytest.mark.parametrize("max_keys", [1, 7, 50])
def test_request_batches_laws(spark, sf_mid, max_keys):
    responses = read_table(spark, sf_mid, "book_responses")
    batches = bk.book_request_batches(responses, max_keys).collect()
    keys = [k for b in batches for k in b.batch_keys.split(",")]
    distinct = bk.requested_keys(responses).distinct().count()
    assert len(keys) == len(set(keys)) == distinct == sum(b.key_count for b in batches)
    for b in batches:
        parts = b.batch_keys.split(",")
        assert 1 <= len(parts) <= max_keys and parts == sorted(parts) and len(parts) == b.key_count
