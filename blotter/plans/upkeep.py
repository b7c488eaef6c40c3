"""Continuing a stored warehouse with new files, withdrawing files from it, and repairing its fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import broadcast_if_small
from blotter.operators.setops import changed_rows
from blotter.plans import loading, star
from blotter.plans.incremental_jobs import (FACT_PARTS, arrived_before, arrived_from, continue_fact, count_reconciliation,
                                            fact_crime_incremental, require_reconciled)
from blotter.plans.pipeline import WAREHOUSE_TABLES, GateFailure, build_star_tables
from blotter.session import materialize
from blotter.sources.catalog import Warehouse

UPDATE_FROM = dt.datetime(2026, 7, 1)


# ---------------------------------------------------------------------------
# Continuing a warehouse
# ---------------------------------------------------------------------------


def start_warehouse(spark: SparkSession, feed: loading.GatedFeed, warehouse: Warehouse) -> None:
    """Replace raw, staging and the star by those of the given files; all are empty without accepted rows.

    Raw rows are stored by the month in which their files arrived.
    """
    warehouse.ensure_databases()
    months = broadcast_if_small(feed.files.select("source_file", F.date_format("arrived_at", "'start-'yyyyMM").alias("load_id")))
    raw = warehouse.replace_table(feed.raw_rows().join(months, "source_file").select(*loading.RAW_COLUMNS, "load_id"),
                                  warehouse.name("raw", loading.RAW_TABLE), partition_by=["load_id"])
    build_star_tables(spark, warehouse, raw.select(*loading.RAW_COLUMNS), check_dimension_keys=False, require_rows=False)


class TableChanges:
    """Replaces tables of a warehouse, noting what changes in each."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.names = {table: warehouse.name(layer, table) for layer, table in WAREHOUSE_TABLES}
        self.noted: dict[str, dict[str, int]] = {}

    def note(self, table: str, rows_before: int, before: DataFrame, after: DataFrame, rows_after: int) -> None:
        row = changed_rows(before, after).agg(F.sum("rows_added"), F.sum("rows_removed")).first()
        self.noted[table] = dict(rows_before=rows_before, rows_added=row[0] or 0, rows_removed=row[1] or 0, rows_after=rows_after)

    def replace(self, table: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Replace a table; `check` sees the new rows first, and may raise to keep the old ones."""
        old = self.warehouse.read(self.names[table])

        def compare(new: DataFrame) -> None:
            if check:
                check(new)
            self.note(table, old.count(), old, new, new.count())

        return self.warehouse.replace_table(df, self.names[table], before_swap=compare)

    def replace_dimensions(self, stg: DataFrame) -> star.Dimensions:
        built = star.build_dimensions(self.warehouse.spark, stg)
        dims = {short: self.replace(f"dim_{short}", getattr(built, short)) for short in ("area", "crime_type", "status", "victim", "date")}
        return star.Dimensions(**dims, rows={short: self.noted[f"dim_{short}"]["rows_after"] for short in dims})

    def require_rows(self, table: str) -> Callable[[DataFrame], None]:
        def check(new: DataFrame) -> None:
            if new.limit(1).count() == 0:
                raise GateFailure(f"{self.names[table]} is empty")
        return check

    def report(self, columns: list[str]) -> DataFrame:
        rows = [(self.names[table], *[self.noted[table][c] for c in columns]) for _, table in WAREHOUSE_TABLES]
        return self.warehouse.spark.createDataFrame(rows, f"table_name string, {', '.join(c + ' bigint' for c in columns)}")


def update_warehouse(spark: SparkSession, new_files: loading.GatedFeed, load_id: str, warehouse: Warehouse) -> DataFrame:
    """One run over new files on the stored tables; what it changed in each table.

    The files' rows become the raw partition `load_id`, so a run repeated
    after a stop writes the same partition again. Staging keeps one row per
    report, so only the new rows are compared with it. The fact takes staged
    rows dated after its latest day. Rejected files are stored in
    audit.rejected_files. An empty table, or a fact that strays from staging
    by more than a tenth, stops the run before the fact is replaced.
    """
    changes = TableChanges(warehouse)
    names, raw_name = changes.names, changes.names["raw_crime"]
    warehouse.replace_table(loading.rejected_files(new_files.gate, new_files.as_of), warehouse.name("audit", "rejected_files"))
    rows_before = warehouse.count(raw_name)
    batch = materialize(new_files.raw_rows().withColumn("load_id", F.lit(load_id)))
    stored = materialize(warehouse.read(raw_name).where(F.col("load_id") == load_id))
    warehouse.replace_partitions(batch, raw_name)
    changes.require_rows("raw_crime")(warehouse.read(raw_name))
    changes.note("raw_crime", rows_before, stored, batch, warehouse.count(raw_name))

    staged = warehouse.read(names["stg_crime"])
    stg = changes.replace("stg_crime", star.choose_latest(staged.unionByName(star.clean_raw(batch))), changes.require_rows("stg_crime"))
    dims = changes.replace_dimensions(stg)

    def check_fact(new: DataFrame) -> None:
        changes.require_rows("fact_crime")(new)
        require_reconciled(count_reconciliation(new, stg))

    changes.replace("fact_crime", continue_fact(warehouse.read(names["fact_crime"]), stg, dims, dims.date), check_fact)
    return changes.report(["rows_before", "rows_added", "rows_removed", "rows_after"])


def warehouse_update(spark: SparkSession, source_dir: str, since: dt.datetime = UPDATE_FROM) -> DataFrame:
    """Start a warehouse from the files that arrived before `since`, then continue it with the rest."""
    warehouse = Warehouse.from_session(spark)
    start_warehouse(spark, loading.GatedFeed(spark, source_dir, files_filter=arrived_before(since)), warehouse)
    new_files = loading.GatedFeed(spark, source_dir, files_filter=arrived_from(since))
    return update_warehouse(spark, new_files, f"from-{since:%Y%m%d}", warehouse)


# ---------------------------------------------------------------------------
# Withdrawing files
# ---------------------------------------------------------------------------


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Take the lines of the given files out of a stored warehouse; what that changed in each table.

    `files` lists them as source_file. Only reports with a withdrawn line are
    staged again, from the lines that are left. The dimensions and the fact
    follow from staging. Raw partitions without withdrawn lines keep their
    files. The raw table changes last, so a run repeated after a stop still
    finds the lines and ends with the same tables. A run that would leave
    raw, staging or the fact empty fails before anything changes.
    """
    changes = TableChanges(warehouse)
    raw_name = changes.names["raw_crime"]
    raw, files = warehouse.read(raw_name), broadcast_if_small(materialize(files.select("source_file").distinct()))
    withdrawn = materialize(raw.join(files, "source_file", "left_semi").select(*raw.columns))
    loads = sorted(r[0] for r in withdrawn.select("load_id").distinct().collect())
    touched = withdrawn.select("dr_no").distinct()
    left = raw.join(files, "source_file", "left_anti")
    restaged = star.stg_crime(left.join(touched, "dr_no", "left_semi").select(*loading.RAW_COLUMNS))
    staged = warehouse.read(changes.names["stg_crime"])
    stg = materialize(staged.join(touched, "dr_no", "left_anti").unionByName(restaged))
    # Every staged row gives a fact row and comes from a raw one.
    changes.require_rows("stg_crime")(stg)

    stg = changes.replace("stg_crime", stg)
    dims = changes.replace_dimensions(stg)
    changes.replace("fact_crime", star.fact_crime(stg, dims))
    rows_before = raw.count()
    if loads:
        kept = left.where(F.col("load_id").isin(loads))
        warehouse.replace_partitions(kept, raw_name, emptied=[f"load_id={load}" for load in loads])
    gone = withdrawn.count()
    changes.noted["raw_crime"] = dict(rows_before=rows_before, rows_removed=gone, rows_added=0, rows_after=rows_before - gone)
    return changes.report(["rows_before", "rows_removed", "rows_added", "rows_after"])


def warehouse_withdraw_files(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Start a warehouse from all files, then withdraw those that arrived in a year."""
    warehouse = Warehouse.from_session(spark)
    feed = loading.GatedFeed(spark, source_dir)
    start_warehouse(spark, feed, warehouse)
    return withdraw_files(warehouse, feed.files.where(F.year("arrived_at") == year))


# ---------------------------------------------------------------------------
# Repairing the fact
# ---------------------------------------------------------------------------


def repair_fact(warehouse: Warehouse, expected: DataFrame) -> DataFrame:
    """Make dwh.fact_crime, stored in buckets, equal to `expected`; rows added, removed and left per month that changed.

    Only buckets with a changed row are written.
    """
    name, expected = warehouse.name("dwh", "fact_crime"), materialize(expected)
    day = F.col("date_key")
    month = F.make_date((day / 10000).cast("int"), (day / 100).cast("int") % 100, F.lit(1))
    part = F.expr(FACT_PARTS.value).cast("int")
    changed = materialize(changed_rows(warehouse.read(name).select(*star.FACT_COLUMNS), expected, month.alias("month_start"),
                                       part.alias("part")).groupBy("month_start", "part").agg(
        F.sum("rows_added").alias("rows_added"), F.sum("rows_removed").alias("rows_removed")))
    months = changed.groupBy("month_start").agg(*[F.sum(c).alias(c) for c in ("rows_added", "rows_removed")])
    left = expected.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    touched = sorted(r[0] for r in changed.select("part").distinct().collect())
    if touched:
        new = FACT_PARTS.split(expected).where(F.col(FACT_PARTS.column).isin(touched))
        warehouse.replace_partitions(new, name, emptied=[f"{FACT_PARTS.column}={part}" for part in touched])
    return months.join(left, F.col("month_start").eqNullSafe(F.col("month")), "left").select(
        "month_start", "rows_added", "rows_removed", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_after"))


def fact_late_rows_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add what the daily runs' high-water mark missed to the stored fact, and take out outdated rows."""
    fact_crime_incremental(spark, source_dir)
    return repair_fact(Warehouse.from_session(spark), star.StarBuild(spark, source_dir).fact)
