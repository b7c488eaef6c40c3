"""Stored tables continued by one more run equal those built from everything."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.plans import history_jobs as H
from blotter.plans import loading, patrol_reports, patrol_reports_sql, star, upkeep
from blotter.plans.incremental_jobs import arrived_from
from blotter.plans.pipeline import GateFailure
from blotter.sources.catalog import Warehouse
from blotter.sources.feed import FeedSource
from tests.compare import assert_same, duckdb_over, spark_rows


@pytest.fixture(scope="module")
def full_history(spark, sf_small):
    return spark_rows(H.case_history_invalidate_deletes(spark, sf_small))


def test_added_snapshot_gives_the_full_history(spark, sf_small, full_history):
    changed = H.case_history_add_snapshot(spark, sf_small)
    warehouse = Warehouse.from_session(spark)
    name = warehouse.name("dwh", "case_history_current")
    assert spark_rows(warehouse.read(name).drop(H.CLOSED_IN)) == full_history
    case_updates = FeedSource(spark, sf_small).case_updates
    times = H.snapshot_times(case_updates)
    before = spark_rows(H.build_history(case_updates.where(case_updates.snapshot_at < times[-1]), H.INVALIDATE,
                                        "case_history_before", warehouse))
    new = [r for r in full_history if r not in set(before)]
    got = spark_rows(changed.drop("change"))
    assert new and got == new
    assert changed.where("(change = 'opened') <> (valid_to is null)").count() == 0

    again = H.add_snapshot(warehouse, name, case_updates.where(case_updates.snapshot_at == times[-1]).select(*H.CASE_COLUMNS),
                           times[-1], H.INVALIDATE, report=True)
    assert again.count() == 0
    assert spark_rows(warehouse.read(name).drop(H.CLOSED_IN)) == full_history


def test_backlog_counts_every_day(spark, sf_small, full_history):
    db = duckdb_over(sf_small)
    history = H.case_history_invalidate_deletes(spark, sf_small)
    case_history = history.toPandas()
    db.register("case_history", case_history)
    assert_same(patrol_reports.daily_backlog(history, *patrol_reports.BACKLOG_DAYS), db, patrol_reports_sql.DAILY_BACKLOG_SQL)


def test_repair_gives_the_full_fact_once(spark, sf_small):
    report = upkeep.fact_late_rows_repair(spark, sf_small)
    assert report.count() > 0
    warehouse = Warehouse.from_session(spark)
    build = star.StarBuild(spark, sf_small)
    assert spark_rows(warehouse.read("dwh.fact_crime").select(*star.FACT_COLUMNS)) == spark_rows(build.fact)
    assert upkeep.repair_fact(warehouse, build.fact).count() == 0


def test_update_continues_the_warehouse(spark, sf_small):
    rows = {r.table_name: r for r in upkeep.warehouse_update(spark, sf_small).collect()}
    assert len(rows) == 8
    for r in rows.values():
        assert r.rows_after == r.rows_before + r.rows_added - r.rows_removed
    raw = rows["raw.raw_crime"]
    assert raw.rows_added > 0 and raw.rows_removed == 0
    build = star.StarBuild(spark, sf_small)
    warehouse = Warehouse.from_session(spark)
    assert raw.rows_after == build.raw().count()
    assert spark_rows(warehouse.read("stg.stg_crime")) == spark_rows(build.stg)

    since = dt.datetime(2026, 7, 1)
    again = upkeep.update_warehouse(spark, loading.GatedFeed(spark, sf_small, files_filter=arrived_from(since)),
                                    "from-20260701", warehouse)
    assert again.where("rows_added > 0 or rows_removed > 0").count() == 0


def test_withdrawn_files_leave_what_the_others_load(spark, sf_small):
    rows = {r.table_name: r for r in upkeep.warehouse_withdraw_files(spark, sf_small).collect()}
    for r in rows.values():
        assert r.rows_after == r.rows_before + r.rows_added - r.rows_removed
    assert rows["raw.raw_crime"].rows_removed > 0 and rows["stg.stg_crime"].rows_added > 0 and rows["dwh.dim_date"].rows_removed == 0
    warehouse = Warehouse.from_session(spark)
    build = star.StarBuild(spark, sf_small, files_filter=F.year("arrived_at") != 2024)
    tables = {"raw.raw_crime": build.raw(), "stg.stg_crime": build.stg, "dwh.fact_crime": build.fact,
              **{f"dwh.{name}": dim for name, dim in build.dims.as_dict().items()}}
    for name, expected in tables.items():
        assert spark_rows(warehouse.read(name).select(*expected.columns)) == spark_rows(expected), name
        assert rows[name].rows_after == expected.count()
    files = loading.GatedFeed(spark, sf_small).files
    again = upkeep.withdraw_files(warehouse, files.where(F.year("arrived_at") == 2024))
    assert again.where("rows_added > 0 or rows_removed > 0").count() == 0
    with pytest.raises(GateFailure):
        upkeep.withdraw_files(warehouse, files)
    assert warehouse.count("raw.raw_crime") == rows["raw.raw_crime"].rows_after
