"""Reports that bring the incident feed and the snapshots of open cases together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.scalar import clean_code, wall_clock
from blotter.operators.joins import broadcast_if_small
from blotter.plans.history_jobs import CASE_COLUMNS, CASE_KEY, snapshot_times
from blotter.plans.loading import wide_raw_rows
from blotter.plans.star import StarBuild
from blotter.session import materialize
from blotter.sources.catalog import Warehouse

#: Status codes of arrested adults and juveniles.
ARREST_STATUSES = ("AA", "JA")


def delivered_rows(build: StarBuild) -> DataFrame:
    """dr_no, date_rptd, status, source_file, line_no and arrived_at of every raw row, whatever the victim's age."""
    rows = wide_raw_rows(build.feed.accepted_lines(), ["date_rptd"])
    arrivals = build.feed.files.select("source_file", "arrived_at")
    return rows.join(broadcast_if_small(arrivals, known_rows=arrivals.count()), "source_file").select(
        "dr_no", "date_rptd", clean_code("status").alias("status"), "source_file", "line_no", "arrived_at")


# ---------------------------------------------------------------------------
# Cases against the feed
# ---------------------------------------------------------------------------


def unconfirmed_cases(case_updates: DataFrame, delivered: DataFrame) -> DataFrame:
    """Listed cases whose status is not that of the report's last row delivered by then.

    Cases listed with different values in one snapshot are left out of it. A
    report's rows are first reduced to the last one before each snapshot, so
    each report brings at most one row per snapshot to the comparison.
    """
    times = F.array(*[wall_clock(t) for t in snapshot_times(case_updates)])
    listed = case_updates.select("snapshot_at", *CASE_COLUMNS).distinct().groupBy("snapshot_at", *CASE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.any_value("status").alias("status")).where("n = 1")
    listed = materialize(listed.select("dr_no", "snapshot_at", clean_code("status").alias("case_status")))
    # The first snapshot at or after a file's arrival is the first that can know its rows.
    known_at = F.get(F.filter(times, lambda t: t >= F.col("arrived_at")), F.lit(0))
    known = delivered.join(listed.select("dr_no").distinct(), "dr_no", "left_semi").select(
        "dr_no", known_at.alias("snapshot_at"), F.struct("arrived_at", "source_file", "line_no", "status").alias("last"))
    known = known.where("snapshot_at is not null").groupBy("dr_no", "snapshot_at").agg(F.max("last").alias("last"))
    so_far = Window.partitionBy("dr_no").orderBy("snapshot_at").rowsBetween(Window.unboundedPreceding, 0)
    compared = known.join(listed.withColumn("listed", F.lit(True)), ["dr_no", "snapshot_at"], "full_outer").withColumn(
        "last", F.last("last", ignorenulls=True).over(so_far)).where("listed")
    finding = (F.when(F.col("last").isNull(), "not_delivered").when(F.col("case_status").isNull(), "no_status")
               .when(F.col("case_status") != F.col("last.status"), "differs"))
    return compared.select("snapshot_at", "dr_no", finding.alias("finding"), "case_status", F.col("last.status").alias("feed_status"),
                           F.col("last.source_file").alias("feed_file")).where("finding is not null")


def reconcile_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases whose status in a snapshot disagrees with what the feed had delivered by then."""
    build = StarBuild(spark, source_dir)
    return unconfirmed_cases(build.feed.source.case_updates, delivered_rows(build))


# ---------------------------------------------------------------------------
# Milestones
# ---------------------------------------------------------------------------

_EARLIEST = ("date_rptd", "first_delivered", "arrest_known")
_LATEST = ("last_delivered", "last_open")


def milestones(delivered: DataFrame, case_updates: DataFrame) -> DataFrame:
    """Milestones per dr_no as far as these rows and snapshots know them."""
    def arrested(status: F.Column, moment: str) -> F.Column:
        return F.min(F.when(status.isin(*ARREST_STATUSES), F.col(moment))).alias("arrest_known")

    from_feed = delivered.groupBy("dr_no").agg(
        F.min("date_rptd").alias("date_rptd"), F.min("arrived_at").alias("first_delivered"),
        F.max("arrived_at").alias("last_delivered"), arrested(F.col("status"), "arrived_at"))
    from_cases = case_updates.groupBy("dr_no").agg(
        arrested(clean_code("status"), "snapshot_at"), F.max("snapshot_at").alias("last_open"))
    return merge_milestones(from_feed.unionByName(from_cases, allowMissingColumns=True))


def merge_milestones(known: DataFrame) -> DataFrame:
    """One row per dr_no from milestones known from several pieces of the data, in any order."""
    return known.groupBy("dr_no").agg(*[F.min(c).alias(c) for c in _EARLIEST], *[F.max(c).alias(c) for c in _LATEST])


def build_case_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the milestones of every staged report as dwh.fact_case_milestones."""
    build = StarBuild(spark, source_dir)
    known = milestones(delivered_rows(build), build.feed.source.case_updates)
    rows = build.stg_lazy().select("dr_no", "date_occ").join(known, "dr_no", "left")
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    return warehouse.replace_table(rows.select("dr_no", "date_occ", "date_rptd", "first_delivered", "last_delivered",
                                               "arrest_known", "last_open"), warehouse.name("dwh", "fact_case_milestones"))
