"""Options that a stored incremental load has to respect."""

from __future__ import annotations

import pytest

from blotter.operators import incremental as M
from blotter.plans import incremental_jobs, pipeline
from blotter.sources.catalog import Warehouse


@pytest.fixture
def warehouse(spark):
    found = Warehouse.from_session(spark)
    found.ensure_databases()
    return found


def test_a_retyped_column_is_stored_under_the_sync_policy(spark, warehouse):
    name = warehouse.name("stg", "retyped")
    warehouse.replace_table(spark.createDataFrame([(1, 2)], "id int, n int"), name)
    wide = spark.createDataFrame([(2, 2 ** 40)], "id int, n long")
    out = M.incremental_load(warehouse, wide, name, "append", on_schema_change="sync_all_columns")
    assert dict(out.dtypes)["n"] == "bigint" and {tuple(r) for r in out.collect()} == {(1, 2), (2, 2 ** 40)}


def test_a_merge_predicate_limits_updates_and_conflicts(spark, warehouse):
    name = warehouse.name("stg", "merged")
    warehouse.replace_table(spark.createDataFrame([(1, 5), (2, 5)], "id int, n int"), name)
    batch = spark.createDataFrame([(1, 9), (1, 3), (2, 4)], "id int, n int")
    out = M.incremental_load(warehouse, batch, name, "merge", unique_key="id", predicate=lambda t, s: s("n") > t("n"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 3), (1, 9), (2, 4), (2, 5)]
    with pytest.raises(M.MergeConflictError):
        M.incremental_load(warehouse, batch, name, "merge", unique_key="id")


def test_two_run_jobs_do_not_build_on_earlier_calls(spark, sf_small, sf_medium):
    for job in (incremental_jobs.incremental_load_dispatch, pipeline.python_model_transform):
        alone = sorted(map(str, job(spark, sf_small).collect()))
        job(spark, sf_medium).count()
        assert sorted(map(str, job(spark, sf_small).collect())) == alone
