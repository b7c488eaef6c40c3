"""Table replacement, appends, truncation, views and clones in the warehouse catalog."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from blotter.plans.warehouse_jobs import build_staging
from blotter.sources.catalog import Warehouse


@pytest.fixture()
def warehouse(spark):
    w = Warehouse.from_session(spark)
    w.ensure_databases()
    return w


def _name(w):
    return w.name("dwh", f"t_{uuid.uuid4().hex[:8]}")


def test_partitioned_replacement_keeps_every_partition(spark, warehouse):
    name = _name(warehouse)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    warehouse.replace_table(first, name, partition_by=["part"])
    second = spark.createDataFrame([(3, "a"), (4, "c")], "id int, part string")
    warehouse.replace_table(second, name, partition_by=["part"])
    assert sorted(tuple(r) for r in warehouse.read(name).collect()) == [(3, "a"), (4, "c")]
    warehouse.overwrite_partitions(spark.createDataFrame([(5, "c")], "id int, part string"), name, ["part"])
    assert sorted(tuple(r) for r in warehouse.read(name).collect()) == [(3, "a"), (5, "c")]


def test_failed_build_keeps_the_old_table(spark, warehouse):
    name = _name(warehouse)
    warehouse.replace_table(spark.createDataFrame([(1,)], "id int"), name)
    broken = spark.range(3).select(F.raise_error(F.lit("build failed")).cast("int").alias("id"))
    with pytest.raises(Exception, match="build failed"):
        warehouse.replace_table(broken, name)
    assert [r["id"] for r in warehouse.read(name).collect()] == [1]


def test_append_by_name_and_truncate(spark, warehouse):
    name = _name(warehouse)
    warehouse.append(spark.createDataFrame([(1, "x")], "id int, v string"), name)
    warehouse.append(spark.createDataFrame([("y", 2)], "v string, id int"), name)
    assert sorted(tuple(r) for r in warehouse.read(name).collect()) == [(1, "x"), (2, "y")]
    warehouse.truncate(name)
    assert warehouse.read(name).count() == 0 and warehouse.read(name).columns == ["id", "v"]


def test_views_and_clones(spark, warehouse):
    name = _name(warehouse)
    warehouse.replace_table(spark.createDataFrame([(1,)], "id int"), name)
    clone = name + "_clone"
    assert warehouse.clone(name, clone).count() == 1 and warehouse.is_view(clone)
    warehouse.replace_table(spark.createDataFrame([(1,), (2,)], "id int"), name)
    assert warehouse.clone(name, clone).count() == 2
    copy = name + "_copy"
    warehouse.clone(name, copy, as_view=False)
    warehouse.replace_table(spark.createDataFrame([(9,)], "id int"), name)
    assert warehouse.clone(name, copy, as_view=False).count() == 2
    assert warehouse.clone(name, copy, full_refresh=True, as_view=False).count() == 1


def _files(df, where="true"):
    return {r[0] for r in df.where(where).select(F.input_file_name()).distinct().collect()}


def test_replacing_a_partition_leaves_the_files_of_the_others(spark, warehouse):
    name = _name(warehouse)
    warehouse.replace_table(spark.range(8).select("id", (F.col("id") % 4).cast("int").alias("part")), name, ["part"])
    kept, replaced = _files(warehouse.read(name), "part <> 2"), _files(warehouse.read(name), "part = 2")
    warehouse.replace_partitions(spark.createDataFrame([(50, 2)], "id bigint, part int"), name)
    assert _files(warehouse.read(name), "part <> 2") == kept
    assert not replaced & _files(warehouse.read(name))
    warehouse.replace_partitions(spark.createDataFrame([], "id bigint, part int"), name, emptied=["part=2", "part=9"])
    assert sorted(r[0] for r in warehouse.read(name).select("part").distinct().collect()) == [0, 1, 3]
    assert _files(warehouse.read(name)) == kept


def test_replacement_may_add_drop_and_retype_columns(spark, warehouse):
    name = _name(warehouse)
    for parts in (None, ["part"]):
        for schema in ("id int, part int", "id int, extra string, part int", "id bigint, part int"):
            warehouse.replace_table(spark.createDataFrame([(1,) * schema.count(",") + (2,)], schema.replace("string", "int"))
                                    .select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")]), name, parts)
            stored = warehouse.read(name)
            assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema.fields) == schema
            assert stored.count() == 1 and stored.first()["id"] == 1


def test_builds_out_of_use_are_dropped_after_their_time(spark):
    w = Warehouse(spark, keep_seconds=0)
    w.ensure_databases()
    name = _name(w)
    for n in (1, 2, 3):
        w.replace_table(spark.range(n), name)
    left = [t.name for t in spark.catalog.listTables("dwh") if t.name.startswith(name.split(".")[1] + "__build_")]
    assert len(left) == 1 and w.count(name) == 3


def test_writers_and_a_reader_at_once(spark, warehouse):
    name = _name(warehouse)
    warehouse.replace_table(spark.range(10), name)
    with ThreadPoolExecutor(3) as pool:
        writers = [pool.submit(lambda n: [warehouse.replace_table(spark.range(n), name) for _ in range(4)], n) for n in (10, 20)]
        seen = pool.submit(lambda: {warehouse.count(name) for _ in range(12)})
        for writer in writers:
            writer.result()
        assert seen.result() <= {10, 20}


def test_a_second_catalog_of_the_application_meets_no_files_of_the_first(spark, sf_small):
    expected = build_staging(spark, sf_small).count()
    jvm_session = spark._jvm.org.apache.spark.sql.classic.SparkSession(spark.sparkContext._jsc.sc())
    other = SparkSession(spark.sparkContext, jvm_session)
    try:
        assert not other.catalog.databaseExists("stg")
        assert build_staging(other, sf_small).count() == expected
    finally:
        spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(spark._jsparkSession)
        spark._jvm.org.apache.spark.sql.classic.SparkSession.setDefaultSession(spark._jsparkSession)
