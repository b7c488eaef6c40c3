"""Warehouse jobs over a feed folder: gate, load, stage, build the star.

Each job takes a session and the folder holding the source tables, runs its
steps (including the table writes the warehouse keeps) and returns its
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import loading, star
from blotter.sources.catalog import Warehouse
from blotter.sources.feed import FeedSource


def check_feed_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed files whose header lacks required columns, naming the missing ones."""
    return loading.feed_header_check(FeedSource(spark, source_dir).feed_files)


def gate_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file verdict of the header, critical-null and date-range gates."""
    return loading.GatedFeed(spark, source_dir).gate


def load_raw_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the accepted files' complete lines to raw.raw_crime; return this load's rows.

    Rejected files are registered as the temporary view `rejected_feed_files`.
    """
    rows, rejected = loading.load_raw(spark, source_dir)
    rejected.createOrReplaceTempView("rejected_feed_files")
    return rows


def _write_staging(build: star.StarBuild, warehouse: Warehouse) -> DataFrame:
    warehouse.ensure_databases()
    table = warehouse.name("stg", "stg_crime")
    stored = warehouse.replace_table(build.stg, table)
    if stored.limit(1).count() == 0:
        raise RuntimeError(f"{table} is empty")
    return stored


def build_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage one cleaned row per report and store it as stg.stg_crime."""
    return _write_staging(star.StarBuild(spark, source_dir), Warehouse.from_session(spark))


def _build_dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    build = star.StarBuild(spark, source_dir)
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    dim = build.dims.as_dict()[name]
    return warehouse.replace_table(dim, warehouse.name("dwh", name))


def build_dim_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area dimension from staging, stored as dwh.dim_area."""
    return _build_dimension(spark, source_dir, "dim_area")


def build_dim_crime_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offence dimension from staging, stored as dwh.dim_crime_type."""
    return _build_dimension(spark, source_dir, "dim_crime_type")


def build_dim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case-status dimension from staging, stored as dwh.dim_status."""
    return _build_dimension(spark, source_dir, "dim_status")


def build_dim_victim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Victim dimension with hashed keys, stored as dwh.dim_victim."""
    return _build_dimension(spark, source_dir, "dim_victim")


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the incident fact, stored as dwh.fact_crime."""
    build = star.StarBuild(spark, source_dir)
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    return warehouse.replace_table(build.fact, warehouse.name("dwh", "fact_crime"))


def incidents_by_area_year(fact: DataFrame, dim_area: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Incident counts per area and year; facts with a null or unmatched key drop out."""
    return (fact.join(dim_area, "area_key")
            .join(dim_date.select("date_key", "year"), "date_key")
            .groupBy("area_key", "area_name", "year")
            .agg(F.count(F.lit(1)).alias("n_incidents")))


def count_incidents_by_area_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: incidents per area and year from the star."""
    build = star.StarBuild(spark, source_dir)
    dims = build.dims
    area = F.broadcast(dims.area) if dims.small["area"] else dims.area
    return incidents_by_area_year(build.fact, area, F.broadcast(dims.date))
