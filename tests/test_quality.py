"""Every check finds the defects planted in small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from blotter.operators import quality as Q
from blotter.operators.setops import changed_rows, row_changes, unequal_rows


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(
        [(1, "M", 34, dt.date(2024, 1, 1)), (1, "m ", 130, dt.date(2028, 1, 1)), (2, None, None, None),
         (3, "Q", -1, dt.date(2019, 12, 31))], "id int, sex string, age int, d date")


def test_row_level_checks(rows):
    assert Q.not_null_failures(rows, "sex").count() == 1
    assert [tuple(r) for r in Q.unique_failures(rows, "id").collect()] == [("1", 2)]
    assert sorted(tuple(r) for r in Q.accepted_values_failures(rows, "sex", ("M", "F")).collect()) == [("Q", 1), ("m ", 1)]
    assert Q.accepted_range_failures(rows, "age", 0, 120).count() == 2
    assert Q.future_date_failures(rows, "d", dt.date(2027, 1, 1)).count() == 1


def test_relationships_ignore_null_children(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "id int")
    assert Q.relationship_failures(child, "id", parent, "id").count() == 2


def test_verdict_thresholds_where_and_limit(spark, rows):
    v = Q.verdict(Q.accepted_range_failures(rows, "age", 0, 120), warn_if="> 0", error_if="> 100").collect()[0]
    assert (v["failures"], v["should_warn"], v["should_error"]) == (2, True, False)
    limited = Q.verdict(rows, limit=1).collect()[0]
    assert limited["failures"] == 1
    narrowed = Q.verdict(rows, where=rows["id"] == 1).collect()[0]
    assert narrowed["failures"] == 2


def test_rule_suite_fuses_rules(spark, rows):
    rules = [Q.Rule("t", "sex", "not_null"), Q.Rule("t", "age", "accepted_range", low=0, high=120),
             Q.Rule("t", "sex", "accepted_values", values=("M", "F")), Q.Rule("t", "id", "unique")]
    got = {(r["column_name"], r["rule"]): (r["failures"], r["passed"])
           for r in Q.run_rules({"t": rows}, rules).collect()}
    assert got == {("sex", "not_null"): (1, False), ("age", "accepted_range"): (2, False),
                   ("sex", "accepted_values"): (2, False), ("id", "unique"): (1, False)}


def test_contract(spark):
    declared = StructType([StructField("k", StringType()), StructField("n", IntegerType())])
    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "d")], "n int, k string")
    kept, bad = Q.enforce_contract(df, declared, not_null=("n",), unique=("n",))
    assert kept.columns == ["k", "n"] and [tuple(r) for r in kept.collect()] == [("a", 1)]
    assert bad.count() == 3
    with pytest.raises(Q.ContractError, match="declared int"):
        Q.enforce_contract(df.selectExpr("k", "cast(n as bigint) as n"), declared)


def test_table_diff_is_a_multiset_difference(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    e = spark.createDataFrame([(1,), (3,), (None,)], "x int")
    got = sorted((r[0], r[1]) for r in Q.table_diff(a, e).collect())
    assert got == [("actual", 1), ("actual", 2), ("expected", 3)]


def test_only_rows_of_unequal_buckets_are_compared(spark):
    before = spark.range(5000).select("id", F.when(F.col("id") % 7 > 0, F.lit("x")).alias("v"))
    after = before.repartition(3).unionByName(spark.createDataFrame([(5, "x"), (9000, None)], "id long, v string"))
    left, right = unequal_rows(before, after)
    assert 1 <= left.count() < 30 and right.count() == left.count() + 2
    got = sorted((r.id, r.v, r.rows_added, r.rows_removed, r.rows_after) for r in row_changes(before, after).collect())
    assert got == [(5, "x", 1, 0, 2), (9000, None, 1, 0, 1)]
    assert row_changes(before, before.repartition(5)).count() == 0


def test_changed_rows_count_copies_and_see_where_nulls_are(spark):
    schema = "id int, v string, w string"
    before = spark.createDataFrame([(1, "a", "b"), (1, "a", "b"), (2, None, "x"), (3, "c", None)], schema)
    after = spark.createDataFrame([(1, "a", "b"), (2, "x", None), (3, "c", None), (4, None, None), (4, None, None)], schema)
    got = sorted(map(tuple, changed_rows(before, after, F.col("id")).collect()))
    assert got == [(1, 0, 1), (2, 0, 1), (2, 1, 0), (4, 2, 0)]
    assert row_changes(before, after).where("id = 2").count() == 2
    assert changed_rows(before, before.repartition(3)).count() == 0
