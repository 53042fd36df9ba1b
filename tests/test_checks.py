"""Declared checks: SQL cross-checks plus a passing and a failing case each."""

from __future__ import annotations

import pytest

from faregrid.operators import quality as q
from faregrid.plans import checks as ck
from tests.compare import assert_matches_sql, spark_rows
from tests.conftest import duck_for

CASES = [
    (ck.run_check_not_null, ck.CHECK_NOT_NULL_SQL),
    (ck.run_check_accepted_values, ck.CHECK_ACCEPTED_VALUES_SQL),
    (ck.run_check_non_negative, ck.CHECK_NON_NEGATIVE_SQL),
    (ck.run_check_positive, ck.CHECK_POSITIVE_SQL),
    (ck.run_check_duplicate_keys, ck.CHECK_DUPLICATE_KEYS_SQL),
    (ck.run_check_unique, ck.CHECK_UNIQUE_SQL),
    (ck.run_check_custom_sql, ck.CHECK_CUSTOM_SQL_SQL),
    (ck.run_report_table_contract, ck.REPORT_TABLE_CONTRACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_checks_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), duck_for(tables), sql)


def test_check_rows_have_the_declared_schema(spark):
    from pyspark.sql.types import StructType
    df = spark.createDataFrame([(1,)], "k int")
    rows = q.combine(q.not_null(df), q.unique(df), q.primary_key(df, ["k"]), q.duplicate_keys(df, ["k"]))
    declared = StructType.fromDDL(q.CHECK_DDL)
    assert [(f.name, f.dataType) for f in rows.schema.fields] == [(f.name, f.dataType) for f in declared.fields]


def test_pass_and_fail_cases(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "a", None), (None, "b", -1.0)], "k int, s string, x double")
    rows = {(r.check_name, r.column_name): (r.violations, r.passed) for r in
            q.combine(q.not_null(df), q.unique(df), q.non_negative(df, ["x"]), q.positive(df, ["k"]),
                      q.accepted_values(df, {"s": ["a", "b"]})).collect()}
    assert rows[("not_null", "k")] == (1, False)
    assert rows[("not_null", "s")] == (0, True)
    assert rows[("unique", "s")] == (1, False)
    assert rows[("unique", "k")] == (0, True)
    assert rows[("non_negative", "x")] == (1, False)
    assert rows[("positive", "k")] == (0, True)
    assert rows[("accepted_values", "s")] == (0, True)
    pk = q.primary_key(df, ["s"]).first()
    assert (pk.violations, pk.passed) == (1, False)
    with pytest.raises(q.CheckFailed):
        q.require_passed(q.not_null(df), "demo")


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "k int, x double")
    rows = spark_rows(q.combine(q.not_null(df), q.non_negative(df, ["x"]), q.unique(df),
                                q.duplicate_keys(df, ["k"]).drop("table_name")))
    assert all(r[3] for r in rows) and all(r[2] == 0 for r in rows)
    assert q.primary_key(df, ["k"]).first().passed
