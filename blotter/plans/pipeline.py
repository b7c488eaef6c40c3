"""The whole warehouse job and the jobs that publish or reuse its tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql_functions import HOUR_BAND, register_sql_function
from blotter.operators import incremental as M
from blotter.operators import quality as Q
from blotter.operators.setops import changed_rows
from blotter.plans import checks, loading, star
from blotter.plans.incremental_jobs import arrived_before, count_reconciliation, require_reconciled
from blotter.plans.reports import future_dates
from blotter.session import materialize
from blotter.sources.catalog import Warehouse


class GateFailure(RuntimeError):
    """A warehouse gate failed; the job stops."""


def _require_rows(warehouse: Warehouse, name: str) -> None:
    if warehouse.read(name).limit(1).count() == 0:
        raise GateFailure(f"{name} is empty")


def _require_empty(df: DataFrame, what: str) -> None:
    found = df.limit(20).collect()
    if found:
        raise GateFailure(f"{what}: {[r.asDict() for r in found]}")


@dataclass
class StarTables:
    """The stored star of a warehouse."""

    stg: DataFrame
    dims: star.Dimensions
    fact: DataFrame


def build_star_tables(spark: SparkSession, warehouse: Warehouse, raw: DataFrame,
                      check_dimension_keys: bool = True, require_rows: bool = True) -> StarTables:
    """Stage raw rows and replace staging, the five dimensions and the fact.

    Each table is replaced only after its build succeeds. With
    `require_rows`, empty staging or an empty fact stops the job; with
    `check_dimension_keys` a repeated dimension key stops it before the
    fact is written.
    """
    stg_name = warehouse.name("stg", "stg_crime")
    stg = warehouse.replace_table(star.stg_crime(raw), stg_name)
    if require_rows:
        _require_rows(warehouse, stg_name)
    built = star.build_dimensions(spark, stg)
    stored = {}
    rows = {}
    for short, df in (("area", built.area), ("crime_type", built.crime_type), ("status", built.status),
                      ("victim", built.victim), ("date", built.date)):
        stored[short] = warehouse.replace_table(df, warehouse.name("dwh", f"dim_{short}"))
        rows[short] = stored[short].count()
    dims = star.Dimensions(stored["area"], stored["crime_type"], stored["status"], stored["victim"],
                           stored["date"], rows)
    if check_dimension_keys:
        for short, key in (("area", "area_key"), ("crime_type", "crime_type_key"),
                           ("status", "status_key"), ("victim", "victim_key"), ("date", "date_key")):
            _require_empty(Q.unique_failures(stored[short], key), f"repeated keys in dim_{short}")
    fact_name = warehouse.name("dwh", "fact_crime")
    fact = warehouse.replace_table(star.fact_crime(stg, dims), fact_name)
    if require_rows:
        _require_rows(warehouse, fact_name)
    return StarTables(stg, dims, fact)


WAREHOUSE_TABLES = (("raw", "raw_crime"), ("stg", "stg_crime"), ("dwh", "dim_area"), ("dwh", "dim_crime_type"),
                    ("dwh", "dim_status"), ("dwh", "dim_victim"), ("dwh", "dim_date"), ("dwh", "fact_crime"))


def warehouse_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                   as_of: dt.date = loading.DEFAULT_AS_OF, truncate_staging: bool = False,
                   check_dimension_keys: bool = True) -> DataFrame:
    """Gate and load the feed, stage, build the star, run the checks.

    Rejected files are stored in audit.rejected_files with their gate, and
    rule verdicts in audit tables. Stops at the first failed gate. Returns
    the rows written to every table: the rows this load appended to the raw
    table (its whole count when the warehouse started empty) and the full
    count of each rebuilt table.
    """
    warehouse = warehouse or Warehouse.from_session(spark)
    rows, rejected = loading.load_raw(spark, source_dir, warehouse, as_of)
    warehouse.replace_table(rejected, warehouse.name("audit", "rejected_files"))
    raw_name = warehouse.name("raw", loading.RAW_TABLE)
    raw_all = warehouse.read(raw_name).select(*loading.RAW_COLUMNS)
    tables = build_star_tables(spark, warehouse, raw_all, check_dimension_keys)
    warehouse.replace_table(checks.staging_rule_checks(tables.stg, as_of),
                            warehouse.name("audit", "staging_rule_verdicts"))
    mart = warehouse.replace_table(checks.mart_rule_checks(tables.fact, tables.dims),
                                   warehouse.name("audit", "mart_rule_verdicts"))
    _require_empty(mart.where(~F.col("passed")), "failing mart rules")
    _require_empty(future_dates(tables.stg, as_of), "incidents dated in the future")
    _require_empty(checks.referential_integrity(tables.fact, tables.dims), "fact keys without dimension rows")
    require_reconciled(count_reconciliation(tables.fact, tables.stg))
    counts = [(raw_name, rows.count())]
    for layer, table in WAREHOUSE_TABLES[1:]:
        name = warehouse.name(layer, table)
        counts.append((name, warehouse.count(name)))
    if truncate_staging:
        warehouse.truncate(warehouse.name("stg", "stg_crime"))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job over a feed folder, into the session's warehouse."""
    return warehouse_load(spark, source_dir)


# ---------------------------------------------------------------------------
# Stored summaries, views and clones
# ---------------------------------------------------------------------------


def counts_by_area_year(fact_rows: DataFrame, dim_date: DataFrame, weight: F.Column) -> DataFrame:
    """Summed weights per area and year; facts with a null or unmatched key drop out."""
    return (fact_rows.where("area_key is not null").join(F.broadcast(dim_date.select("date_key", "year")), "date_key")
            .groupBy("area_key", "year").agg(F.sum(weight).cast("bigint").alias("n_incidents")))


def refresh_counts(warehouse: Warehouse, name: str, before: DataFrame | None, fact: DataFrame,
                   dim_date: DataFrame) -> DataFrame:
    """Create stored counts per area and year, or bring them from the fact `before` to `fact`.

    A refresh adds the counts of the rows that came and subtracts those of
    the rows that went; rows in both versions only meet by their hashes.
    """
    if before is None or not warehouse.exists(name):
        return warehouse.replace_table(counts_by_area_year(fact, dim_date, F.lit(1)), name)
    changes = counts_by_area_year(changed_rows(before, fact, F.col("area_key"), F.col("date_key")), dim_date, F.col("rows_added") - F.col("rows_removed"))
    counts = (warehouse.read(name).unionByName(changes).groupBy("area_key", "year")
              .agg(F.sum("n_incidents").alias("n_incidents")).where("n_incidents > 0"))
    return warehouse.replace_table(counts, name)


def refresh_area_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep dwh.area_year_summary over two loads: files before 2025, then all files.

    The second load refreshes its counts by the fact rows that changed, and
    gives them the labels areas have by then.
    """
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    before = result = None
    for files in (arrived_before(dt.datetime(2025, 1, 1)), None):
        feed = loading.GatedFeed(spark, source_dir, files_filter=files)
        tables = build_star_tables(spark, warehouse, feed.raw_rows(), check_dimension_keys=False,
                                   require_rows=False)
        counts = refresh_counts(warehouse, warehouse.name("dwh", "area_year_counts"), before, tables.fact, tables.dims.date)
        summary = counts.join(tables.dims.area, "area_key").select("area_key", "area_name", "year", "n_incidents")
        result = warehouse.replace_table(summary, warehouse.name("dwh", "area_year_summary"))
        before = tables.fact
    return result


WIDE_VIEW_SQL = """
SELECT f.crime_id, f.dr_no, d.full_date, d.weekday, a.area_name, c.crm_cd_desc, v.vict_age, v.vict_sex,
       s.status_desc
FROM {dwh}.fact_crime f
LEFT JOIN {dwh}.dim_date d ON d.date_key = f.date_key
LEFT JOIN {dwh}.dim_area a ON a.area_key = f.area_key
LEFT JOIN {dwh}.dim_crime_type c ON c.crime_type_key = f.crime_type_key
LEFT JOIN {dwh}.dim_victim v ON v.victim_key = f.victim_key
LEFT JOIN {dwh}.dim_status s ON s.status_key = f.status_key"""


def publish_wide_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star and publish dwh.incident_wide, one row per fact with its labels."""
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    feed = loading.GatedFeed(spark, source_dir)
    build_star_tables(spark, warehouse, feed.raw_rows(), check_dimension_keys=False, require_rows=False)
    sql = WIDE_VIEW_SQL.format(dwh=warehouse.databases["dwh"])
    return warehouse.publish_view(sql, warehouse.name("dwh", "incident_wide"))


def clone_fact_table(spark: SparkSession, source_dir: str, full_refresh: bool = False) -> DataFrame:
    """Build the fact and expose it as dwh.fact_crime_clone (a view unless asked otherwise)."""
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    build = star.StarBuild(spark, source_dir)
    fact_name = warehouse.name("dwh", "fact_crime")
    warehouse.replace_table(build.fact, fact_name)
    return warehouse.clone(fact_name, warehouse.name("dwh", "fact_crime_clone"), full_refresh)


def incidents_by_hour_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register hour_band() for later queries and count staged incidents per band."""
    register_sql_function(spark, HOUR_BAND)
    stg = star.StarBuild(spark, source_dir).stg_lazy()
    return (stg.select(F.expr("hour_band(time_occ)").alias("band"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("n_incidents")))


# ---------------------------------------------------------------------------
# User DataFrame models
# ---------------------------------------------------------------------------


@dataclass
class ModelContext:
    """What a user's model function sees: its inputs, its own table and run mode."""

    spark: SparkSession
    inputs: dict[str, DataFrame]
    this: str
    is_incremental: bool

    def ref(self, name: str) -> DataFrame:
        return self.inputs[name]

    def existing(self) -> DataFrame:
        return self.spark.table(self.this)


def run_dataframe_model(warehouse: Warehouse, fn: Callable[[ModelContext], DataFrame],
                        inputs: dict[str, DataFrame], name: str, materialized: str = "table",
                        full_refresh: bool = False, **incremental_options) -> DataFrame:
    """Run a user's transform as a model and store its result.

    `materialized='incremental'` lets the model see its existing table and
    store through the incremental strategies; otherwise it is rebuilt.
    """
    incremental = (materialized == "incremental" and warehouse.exists(name)
                   and not warehouse.is_view(name) and not full_refresh)
    ctx = ModelContext(warehouse.spark, inputs, name, incremental)
    result = fn(ctx)
    if materialized == "incremental":
        return M.incremental_load(warehouse, materialize(result), name, full_refresh=full_refresh,
                                  **incremental_options)
    return warehouse.replace_table(result, name)


def daily_area_counts_model(ctx: ModelContext) -> DataFrame:
    """Example model: staged incidents per area and day; incremental runs only add later days."""
    stg = ctx.ref("stg_crime")
    if ctx.is_incremental:
        latest = ctx.existing().agg(F.max("date_occ")).collect()[0][0]
        if latest is not None:
            stg = stg.where(F.col("date_occ") > F.lit(latest))
    return stg.groupBy("area", "date_occ").agg(F.count(F.lit(1)).alias("n_incidents"))


def python_model_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the example model twice: a first build from the early files, then an
    incremental run over all files that appends the later days."""
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name = warehouse.name("dwh", "daily_area_counts")
    result = None
    for files, rebuild in ((arrived_before(dt.datetime(2025, 1, 1)), True), (None, False)):
        stg = star.StarBuild(spark, source_dir, files_filter=files).stg
        result = run_dataframe_model(warehouse, daily_area_counts_model, {"stg_crime": stg}, name,
                                     materialized="incremental", full_refresh=rebuild, strategy="append")
    return result
