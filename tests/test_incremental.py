"""Incremental strategies and schema policies on small made-up tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from blotter.operators import incremental as M
from blotter.sources.catalog import Warehouse

SCHEMA = "id int, v string"


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA)


@pytest.fixture()
def source(spark):
    return spark.createDataFrame([(2, None), (3, "c"), (None, "m")], SCHEMA)


def _rows(df):
    return sorted(df.collect(), key=lambda r: (r["id"] is None, r["id"] or 0, r["v"] or ""))


def _as(spark, rows):
    return _rows(spark.createDataFrame(rows, SCHEMA))


def test_append_keeps_all_rows(target, source):
    assert M.incremental_append(target, source).count() == 6


def test_delete_insert(spark, target, source):
    want = [(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")]
    assert _rows(M.incremental_delete_insert(target, source, "id")) == _as(spark, want)
    keyed = source.where("id IS NOT NULL")
    once = M.incremental_delete_insert(target, keyed, "id")
    assert _rows(M.incremental_delete_insert(once, keyed, "id")) == _rows(once)


def test_merge_plain_and_null_safe(spark, target, source):
    plain = [(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")]
    assert _rows(M.incremental_merge(target, source, "id")) == _as(spark, plain)
    null_safe = [(1, "a"), (2, None), (3, "c"), (None, "m")]
    assert _rows(M.incremental_merge(target, source, "id", null_safe=True)) == _as(spark, null_safe)


def test_merge_updates_only_listed_columns(spark):
    t = spark.createDataFrame([(1, "a", "x")], "id int, v string, w string")
    s = spark.createDataFrame([(1, "b", "y"), (2, "c", "z")], "id int, v string, w string")
    got = sorted(M.incremental_merge(t, s, "id", update_columns=["V"]).collect())
    assert [tuple(r) for r in got] == [(1, "b", "x"), (2, "c", "z")]
    with pytest.raises(ValueError):
        M.incremental_merge(t, s, "id", update_columns=["v"], exclude_columns=["w"])


def test_merge_refuses_several_matches(spark, target):
    s = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    with pytest.raises(M.MergeConflictError):
        M.incremental_merge(target, s, "id")


def test_insert_overwrite(spark, target, source):
    assert _rows(M.incremental_insert_overwrite(target, source)) == _rows(source)
    got = M.incremental_insert_overwrite(target, source, lambda df: F.col("id") >= 2)
    assert _rows(got) == _as(spark, [(1, "a"), (None, "n"), (2, None), (3, "c"), (None, "m")])


def test_schema_policies(spark):
    t = spark.createDataFrame([(1, "a", 5)], "id int, v string, gone int")
    s = spark.createDataFrame([(2, "b", 1.5)], "id bigint, v string, extra double")
    assert M.schema_changes(t.schema, s.schema) == [("id", "retyped"), ("extra", "added"), ("gone", "removed")]
    with pytest.raises(M.SchemaChangeError):
        M.schema_change_fail(t, s)
    with pytest.raises(M.SchemaChangeError):
        M.schema_change_ignore(t, s)
    nt, ns = M.schema_change_append_columns(t, s)
    assert nt.columns == ["id", "v", "gone", "extra"] and ns.columns == nt.columns
    assert [tuple(r) for r in ns.collect()] == [(2, "b", None, 1.5)]
    st, ss = M.schema_change_sync_columns(t, s)
    assert st.schema == s.schema and [tuple(r) for r in st.collect()] == [(1, "a", None)]


def test_incremental_load_creates_then_applies(spark, target, source):
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name = warehouse.name("stg", "merge_target_test")
    warehouse.replace_table(target, name)
    got = M.incremental_load(warehouse, source, name, "delete+insert", unique_key="id")
    assert got.count() == 5
    rebuilt = M.incremental_load(warehouse, source, name, "delete+insert", unique_key="id", full_refresh=True)
    assert _rows(rebuilt) == _rows(source)


def _files(df, where):
    return {r[0] for r in df.where(where).select(F.input_file_name()).distinct().collect()}


@pytest.mark.parametrize("strategy", ["append", "delete+insert", "merge"])
def test_a_batch_of_one_bucket_leaves_the_files_of_all_others(spark, strategy):
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name, parts = warehouse.name("stg", f"t_{uuid.uuid4().hex[:8]}"), M.key_buckets("id", count=4)
    rows = spark.range(40).select("id", F.lit("old").alias("v")).unionByName(spark.createDataFrame([(None, "none")], "id long, v string"))
    M.incremental_load(warehouse, rows, name, parts=parts)
    bucket = f"key_bucket = {parts.of(rows.where('id = 7')).pop()}"
    others, own = _files(warehouse.read(name), f"not {bucket}"), _files(warehouse.read(name), bucket)
    batch = spark.createDataFrame([(7, "new", 1)], "id long, v string, extra int")
    got = M.incremental_load(warehouse, batch, name, strategy, "id", "append_new_columns", parts=parts)
    expected = {(i, "new" if i == 7 and strategy != "append" else "old", 1 if i == 7 and strategy != "append" else None) for i in range(40)}
    assert got.columns == ["id", "v", "extra"]
    assert {tuple(r) for r in got.collect()} == expected | {(None, "none", None), (7, "new", 1)}
    assert _files(warehouse.read(name), f"not {bucket}") == others
    assert (own <= _files(warehouse.read(name), bucket)) == (strategy == "append")


def test_overwriting_days_leaves_the_files_of_other_months(spark):
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name, parts = warehouse.name("stg", f"t_{uuid.uuid4().hex[:8]}"), M.month_parts("day")
    day = F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int"))
    M.incremental_load(warehouse, spark.range(91).select("id", day.alias("day")), name, parts=parts)
    others = _files(warehouse.read(name), "month_part <> 202402")
    none = spark.createDataFrame([], "id long, day date")
    got = M.incremental_load(warehouse, none, name, "insert_overwrite", parts=parts,
                             predicate=lambda df: F.col("day").between("2024-02-01", "2024-02-29"))
    assert got.count() == 91 - 29 and _files(warehouse.read(name), "true") == others
