"""Incremental jobs: batches, strategies, schema drift and the daily fact runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.scalar import wall_clock
from blotter.operators import incremental as M
from blotter.operators.dedup import latest_per_key, order_struct, ordered_row
from blotter.operators.joins import broadcast_if_small
from blotter.operators.quality import table_diff
from blotter.plans import star
from blotter.plans.loading import GatedFeed, wide_raw_rows
from blotter.plans.star import StarBuild, build_dimensions, choose_latest, clean_raw, crime_id, fact_crime
from blotter.session import materialize, materialize_packed
from blotter.sources.catalog import Warehouse

#: Batches for the strategy jobs: files arriving before this time are the
#: earlier batch, the rest the later one.
BATCH_CUT = dt.datetime(2025, 1, 1)
#: Files arriving before this time predate the weapon column.
SCHEMA_CUT = dt.datetime(2023, 1, 1)


def arrived_before(cut: dt.datetime) -> F.Column:
    return F.col("arrived_at") < wall_clock(cut)


def arrived_from(cut: dt.datetime) -> F.Column:
    return F.col("arrived_at") >= wall_clock(cut)


def staged_batch(spark: SparkSession, source_dir: str, files_filter: F.Column) -> DataFrame:
    """Staging computed over the accepted files selected by `files_filter`."""
    return StarBuild(spark, source_dir, files_filter=files_filter).stg


def _strategy_job(spark: SparkSession, source_dir: str, table: str, strategy: str, parts: M.Parts | None = None,
                  **options) -> DataFrame:
    early = staged_batch(spark, source_dir, arrived_before(BATCH_CUT))
    late = staged_batch(spark, source_dir, arrived_from(BATCH_CUT))
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name = warehouse.name("stg", table)
    M.incremental_load(warehouse, early, name, full_refresh=True, parts=parts)
    return M.incremental_load(warehouse, late, name, strategy, parts=parts, **options)


def append_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the later staged batch to the stored earlier one, keeping duplicates."""
    return _strategy_job(spark, source_dir, "stg_crime_append", "append")


def delete_insert_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace stored reports present in the later batch (delete and insert on dr_no)."""
    return _strategy_job(spark, source_dir, "stg_crime_delete_insert", "delete+insert", M.key_buckets("dr_no"),
                         unique_key="dr_no")


def merge_status_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge on dr_no updating only the status columns; insert new reports."""
    return _strategy_job(spark, source_dir, "stg_crime_merge", "merge", M.key_buckets("dr_no"), unique_key="dr_no",
                         update_columns=["status", "status_desc"])


def insert_overwrite_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop stored rows dated from 2024-07-01, then insert the whole later batch."""
    cut = dt.date(2024, 7, 1)
    return _strategy_job(spark, source_dir, "stg_crime_insert_overwrite", "insert_overwrite", M.month_parts("date_occ"),
                         predicate=lambda df: F.col("date_occ") >= F.lit(cut))


# ---------------------------------------------------------------------------
# Schema drift
# ---------------------------------------------------------------------------


def wide_batches(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Wide raw rows before and from the schema cut; each carries only the optional
    columns some file of its batch lists."""
    before = GatedFeed(spark, source_dir, files_filter=arrived_before(SCHEMA_CUT))
    after = GatedFeed(spark, source_dir, files_filter=arrived_from(SCHEMA_CUT))
    return before.wide_raw_rows(), after.wide_raw_rows()


def schema_change_ignore(spark, source_dir):
    target, source = wide_batches(spark, source_dir)
    t, s = M.schema_change_ignore(target, source)
    return M.incremental_append(t, s)


def schema_change_report(spark, source_dir):
    """Load the later batch under the 'fail' policy; return the differing columns.

    A non-empty result means the load was refused and the stored target was
    left as it was.
    """
    target, source = wide_batches(spark, source_dir)
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name = warehouse.name("raw", "raw_crime_wide_strict")
    warehouse.replace_table(target, name)
    rows = M.schema_changes(target.schema, source.schema)
    try:
        M.incremental_load(warehouse, source, name, "append", on_schema_change="fail")
    except M.SchemaChangeError:
        pass
    return spark.createDataFrame(rows, "column_name string, change string")


def schema_change_append_columns(spark, source_dir):
    target, source = wide_batches(spark, source_dir)
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name = warehouse.name("raw", "raw_crime_wide_append")
    warehouse.replace_table(target, name)
    return M.incremental_load(warehouse, source, name, "append", on_schema_change="append_new_columns")


def schema_change_sync_columns(spark, source_dir):
    target, source = wide_batches(spark, source_dir)
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name = warehouse.name("raw", "raw_crime_wide_sync")
    warehouse.replace_table(target, name)
    return M.incremental_load(warehouse, source, name, "append", on_schema_change="sync_all_columns")


def staged_with_weapon(spark: SparkSession, source_dir: str, files_filter: F.Column) -> DataFrame:
    """Staging over a batch, carrying weapon_desc of the winning row when the batch has it.

    weapon_desc breaks remaining ties last, so the winner stays unique.
    """
    feed = GatedFeed(spark, source_dir, files_filter=files_filter)
    carry = ["weapon_desc"] if "weapon_desc" in feed.optional_columns_present() else []
    raw = wide_raw_rows(feed.accepted_lines(), carry)
    return choose_latest(clean_raw(raw, carry))


def incremental_load_dispatch(spark: SparkSession, source_dir: str, full_refresh: bool = False) -> DataFrame:
    """Two runs of an incremental model: create from batch 1, whatever an earlier
    call left, then delete and insert batch 2 on dr_no after adding its new columns."""
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name = warehouse.name("stg", "stg_crime_incremental")
    options = dict(strategy="delete+insert", unique_key="dr_no", on_schema_change="append_new_columns",
                   parts=M.key_buckets("dr_no"))
    for files, rebuild in ((arrived_before(SCHEMA_CUT), True), (arrived_from(SCHEMA_CUT), full_refresh)):
        batch = materialize(staged_with_weapon(spark, source_dir, files))
        result = M.incremental_load(warehouse, batch, name, full_refresh=rebuild, **options)
    return result


# ---------------------------------------------------------------------------
# Daily fact runs under the strict high-water mark
# ---------------------------------------------------------------------------


def arrival_dates(feed: GatedFeed) -> list[dt.date]:
    """Calendar dates on which accepted files arrived, ascending (one run each)."""
    accepted = feed.gate.where("accepted").select("source_file")
    rows = (feed.files.join(accepted, "source_file", "left_semi")
            .select(F.to_date("arrived_at").alias("d")).distinct().orderBy("d").collect())
    return [r["d"] for r in rows]


def continue_fact(fact: DataFrame, stg: DataFrame, dims: star.Dimensions, calendar: DataFrame) -> DataFrame:
    """One later run on a stored fact: staged rows dated after its latest day replace
    rows of the same crime_id. Running it again changes nothing."""
    rows = fact_crime(M.rows_after_mark(stg, "date_occ", M.high_water_mark(fact, calendar)), dims)
    return M.incremental_delete_insert(fact, rows, "crime_id")


#: The fact and staging as the daily runs keep them, and the ledger of those runs.
FACT_PARTS, STAGING_PARTS = M.key_buckets("crime_id"), M.key_buckets("dr_no")
LEDGER_SCHEMA = "run_date date, mark date, finished boolean"


class FactRuns:
    """The daily runs that keep dwh.fact_crime current, and their ledger.

    The ledger audit.fact_runs has one row per run: its date, its high-water
    mark, and whether it finished. The mark is written down before the fact
    changes, so a run that was stopped, even with only some buckets of the
    fact replaced, is repeated with the mark it began with.
    """

    def __init__(self, warehouse: Warehouse, feed: GatedFeed):
        warehouse.ensure_databases()
        self.warehouse, self.feed, self.spark = warehouse, feed, warehouse.spark
        self.fact, self.stg = warehouse.name("dwh", "fact_crime"), warehouse.name("stg", "stg_crime_daily")
        self.ledger = warehouse.name("audit", "fact_runs")
        self.days = arrival_dates(feed)
        arrivals = feed.files.select("source_file", F.to_date("arrived_at").alias("run_date"))
        self.raw = materialize_packed(feed.raw_rows().join(arrivals, "source_file"))

    def _note(self, rows: list[tuple], anew: bool = False) -> None:
        """Write rows of the ledger; it holds one small row per day."""
        noted = {} if anew or not self.warehouse.exists(self.ledger) else {
            r[0]: tuple(r) for r in self.warehouse.read(self.ledger).collect()}
        noted.update({r[0]: r for r in rows})
        self.warehouse.replace_table(self.spark.createDataFrame(list(noted.values()), LEDGER_SCHEMA), self.ledger)

    def _start(self, fact: DataFrame, raw: DataFrame, days: list[dt.date]) -> None:
        M.incremental_load(self.warehouse, choose_latest(clean_raw(raw)), self.stg, full_refresh=True, parts=STAGING_PARTS)
        M.incremental_load(self.warehouse, fact, self.fact, full_refresh=True, parts=FACT_PARTS)
        self._note([(day, None, True) for day in days], anew=True)

    def start(self, through: dt.date | None = None) -> None:
        """Start anew: the runs up to a date, computed at once; without one, before the first run."""
        days = [] if through is None else [d for d in self.days if d <= through]
        raw = self.raw.where(F.col("run_date") <= F.lit(through)) if days else self.raw.limit(0)
        self._start(fact_incremental_backfill(raw), raw, days)

    def full_refresh(self) -> None:
        """Rebuild the fact from all staged reports, late ones included; later runs continue from there."""
        stg = materialize(choose_latest(clean_raw(self.raw)))
        self._start(fact_crime(stg, build_dimensions(self.spark, stg)), self.raw, self.days)

    def continue_runs(self) -> DataFrame:
        """Make every run that the ledger does not call finished, in order of date; returns the fact."""
        noted = {r["run_date"]: r for r in self.warehouse.read(self.ledger).collect()}
        pending = [day for day in self.days if day not in noted or not noted[day]["finished"]]
        new = materialize(clean_raw(self.raw.where(F.col("run_date").isin(pending)), ["run_date"])) if pending else None
        for day in pending:
            self._run(day, new.where(F.col("run_date") == F.lit(day)).drop("run_date"), noted[day]["mark"] if day in noted else None)
        return self.warehouse.read(self.fact).drop(FACT_PARTS.column)

    def _run(self, day: dt.date, batch: DataFrame, mark: dt.date | None) -> None:
        """One run: restage the reports of the day's files, then upsert the facts dated after the mark."""
        staged = self.warehouse.read(self.stg).drop(STAGING_PARTS.column)
        known = staged.join(batch.select("dr_no").distinct(), "dr_no", "left_semi")
        M.update_parts(self.warehouse, self.stg, materialize(choose_latest(known.unionByName(batch))), STAGING_PARTS,
                       "delete+insert", "dr_no")
        if mark is None:
            mark = M.high_water_mark(self.warehouse.read(self.fact), star.dim_date(self.spark))
            self._note([(day, mark, False)])
        stg = self.warehouse.read(self.stg).drop(STAGING_PARTS.column)
        rows = fact_crime(M.rows_after_mark(stg, "date_occ", mark), build_dimensions(self.spark, stg))
        M.update_parts(self.warehouse, self.fact, materialize(rows), FACT_PARTS, "delete+insert", "crime_id")
        self._note([(day, mark, True)])


def _label_counts(winners: DataFrame, code: str, label: str, last_run: int) -> DataFrame:
    """(code, last, copies) for runs after which a code has several labels among staged rows.

    `winners` has each staged row with the runs [a, b] it leads. A label is
    there while any of its rows leads. The result is bounded by codes times runs.
    """
    spans = winners.select(F.col(code).alias("code"), F.col(label).alias("label"), "a", "b")
    events = (spans.select("code", "label", F.col("a").alias("run"), F.lit(1).alias("rows"))
              .union(spans.select("code", "label", F.col("b") + 1, F.lit(-1)))
              .groupBy("code", "label", "run").agg(F.sum("rows").alias("rows")))
    by_label = Window.partitionBy("code", "label").orderBy("run")
    there = events.withColumn("there", (F.sum("rows").over(by_label) > 0).cast("int"))
    steps = there.withColumn("step", F.col("there") - F.coalesce(F.lag("there").over(by_label), F.lit(0)))
    by_code = Window.partitionBy("code").orderBy("run")
    counts = (steps.groupBy("code", "run").agg(F.sum("step").alias("step"))
              .withColumn("copies", F.sum("step").over(by_code))
              .withColumn("until", F.coalesce(F.lead("run").over(by_code) - 1, F.lit(last_run))))
    return counts.where("copies > 1 and run <= until").select(
        F.col("code").alias(code), F.explode(F.sequence("run", "until")).alias("last"), "copies")


def incremental_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact that the daily runs over a feed folder leave."""
    feed = GatedFeed(spark, source_dir)
    return fact_incremental_backfill(feed.raw_rows().join(
        feed.files.select("source_file", F.to_date("arrived_at").alias("run_date")), "source_file"))


def fact_incremental_backfill(raw: DataFrame) -> DataFrame:
    """The fact the daily runs leave, computed for all runs at once from raw rows with their run_date.

    Equal to the runs of `FactRuns` one after the other. Why it holds:

    - the mark after run k is the latest calendar date among all staged
      rows so far, because each report's staged row is its latest date: a
      prefix maximum of the per-run maximum dates;
    - a report's staged row wins from the run where it first leads until
      the run before a better row arrives, [a, b];
    - it is inserted in a run k of that span when k is the first run or its
      date is after mark k-1; marks never fall, so those runs are a prefix
      and the last one is min(b, K) where K depends on the date alone;
    - deleting by crime_id keeps, per crime_id, the rows of its last
      insertion, one for each label its codes had in that run.

    Per report the work is one row per run in which it has lines, so no
    group grows with the data; the mark table holds one row per run date.
    """
    spark = raw.sparkSession
    cleaned = materialize_packed(clean_raw(raw, ["run_date"]))
    dated = F.col("date_occ").between(F.lit(star.CALENDAR_START), F.lit(star.CALENDAR_END))
    per_run = cleaned.groupBy("run_date").agg(
        F.max(F.when(dated, F.col("date_occ"))).alias("latest"), F.min("date_occ").alias("low"),
        F.max("date_occ").alias("high")).orderBy("run_date").collect()
    marks, mark = [], dt.date.min
    for r in per_run:
        mark = max(mark, r["latest"] or mark)
        marks.append(mark)
    runs = spark.createDataFrame([(r["run_date"], i + 1) for i, r in enumerate(per_run)],
                                 "run_date date, run int")
    last_run = len(per_run)
    # K(d): the last run k with k == 1 or mark(k-1) < d, for every day d the data spans.
    days = []
    if per_run:
        d, k, end = min(r["low"] for r in per_run), 1, max(r["high"] for r in per_run)
        while d <= end:
            while k < last_run and marks[k - 1] < d:
                k += 1
            days.append((d, k))
            d += dt.timedelta(days=1)
    last_insert_run = spark.createDataFrame(days, "date_occ date, k_last int")

    stg_cols = list(star.STG_COLUMNS)
    # Shuffled by report before the columns are repeated in a struct for comparing.
    per_run_best = choose_latest_in_runs(cleaned.join(F.broadcast(runs), "run_date").drop("run_date"), stg_cols).repartition("dr_no")
    w = Window.partitionBy("dr_no").orderBy("run")
    staged = per_run_best.select(*stg_cols)
    best = order_struct(staged, ["dr_no"], star.STAGING_ORDER)
    running = per_run_best.select("dr_no", "run", F.min(best).over(w.rowsBetween(Window.unboundedPreceding, 0))
                                  .alias("winner"))
    changes = (running.withColumn("prev", F.lag("winner").over(w))
               .where(F.col("prev").isNull() | (F.col("prev") != F.col("winner")))
               .select("dr_no", F.col("run").alias("a"), "winner"))
    spans = changes.withColumn("b", F.coalesce(F.lead("a").over(Window.partitionBy("dr_no").orderBy("a")) - 1,
                                               F.lit(last_run)))
    winners = materialize_packed(spans.select("dr_no", "a", "b", *ordered_row(staged, ["dr_no"], star.STAGING_ORDER, "winner")))
    inserted = (winners.join(F.broadcast(last_insert_run), "date_occ")
                .withColumn("last", F.least("b", "k_last")).where(F.col("last") >= F.col("a")))
    latest = Window.partitionBy("crime_id").orderBy(F.desc("last"))
    final = (inserted.withColumn("crime_id", crime_id())
             .withColumn("__r", F.row_number().over(latest)).where("__r = 1"))
    copies = F.lit(1)
    for code, label in star.LABELLED_CODES:
        counts = broadcast_if_small(materialize(_label_counts(winners, code, label, last_run)))
        final = final.join(counts.withColumnRenamed("copies", f"{code}_copies"), [code, "last"], "left")
        copies = copies * F.coalesce(f"{code}_copies", F.lit(1))
    return (final.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select("crime_id", "dr_no", F.when(dated, star.date_key("date_occ")).alias("date_key"),
                    F.col("area").alias("area_key"), F.col("crm_cd").alias("crime_type_key"),
                    star.victim_key().alias("victim_key"), F.col("status").alias("status_key")))


def choose_latest_in_runs(cleaned: DataFrame, stg_cols: list[str]) -> DataFrame:
    """Each report's best staged row among the lines of each run."""
    return latest_per_key(cleaned.select(*stg_cols, "run"), ["dr_no", "run"], star.STAGING_ORDER)


#: Runs that are made one by one after all earlier ones were computed at once.
DAILY_RUNS = 1


def fact_crime_incremental(spark: SparkSession, source_dir: str, daily_runs: int = DAILY_RUNS) -> DataFrame:
    """Start dwh.fact_crime with the runs of all past days at once, then upsert the last day's run."""
    runs = FactRuns(Warehouse.from_session(spark), GatedFeed(spark, source_dir))
    runs.start(through=runs.days[-1 - daily_runs] if len(runs.days) > daily_runs else None)
    return runs.continue_runs()


def late_rows_missed(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged reports whose current crime_id never reached the fact."""
    staged = stg.select("dr_no", "date_occ", crime_id().alias("crime_id"))
    missing = staged.join(fact.select("crime_id").distinct(), "crime_id", "left_anti")
    present = fact.select("dr_no").distinct().withColumn("has_other_version", F.lit(True))
    return (missing.join(present, "dr_no", "left")
            .select("dr_no", "date_occ", F.coalesce("has_other_version", F.lit(False)).alias("has_other_version")))


def audit_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_rows_missed(StarBuild(spark, source_dir).stg, incremental_fact(spark, source_dir))


class ReconciliationError(RuntimeError):
    """The fact's row count strays too far from staging's."""


def count_reconciliation(fact: DataFrame, stg: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """One row: both counts, their absolute difference and whether it is within tolerance."""
    counts = fact.agg(F.count(F.lit(1)).alias("fact_count")).crossJoin(
        stg.agg(F.count(F.lit(1)).alias("stg_count")))
    diff = F.abs(F.col("fact_count") - F.col("stg_count"))
    return counts.select("fact_count", "stg_count", diff.alias("difference"),
                         ((diff <= F.lit(tolerance) * F.col("stg_count")) & (F.col("fact_count") > 0)).alias("passed"))


def require_reconciled(result: DataFrame) -> DataFrame:
    """Fail when a reconciliation row did not pass; return it otherwise."""
    row = result.collect()[0]
    if not row["passed"]:
        raise ReconciliationError(f"fact holds {row['fact_count']} rows against {row['stg_count']} staged")
    return result


def reconcile_fact_counts(spark: SparkSession, source_dir: str, fail: bool = False) -> DataFrame:
    """Reconcile the incrementally kept fact with staging (passed: within 10%).

    With `fail`, a failed reconciliation stops the job instead of being
    reported as its row.
    """
    fact = incremental_fact(spark, source_dir)
    result = materialize(count_reconciliation(fact, StarBuild(spark, source_dir).stg))
    return require_reconciled(result) if fail else result


def rebuild_vs_incremental_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the fact kept by daily runs differs from a full build."""
    return table_diff(materialize(incremental_fact(spark, source_dir)), materialize(StarBuild(spark, source_dir).fact))


MICROBATCH_START = dt.date(2024, 1, 1)
MICROBATCH_END = dt.date(2025, 1, 1)


def rebuild_fact_days(warehouse: Warehouse, name: str, stg: DataFrame, dims, start: dt.date, end: dt.date) -> DataFrame:
    """Replace the days in [start, end) of a fact stored by month with facts rebuilt from staging."""
    lo, hi = (start.year * 10000 + start.month * 100 + start.day, end.year * 10000 + end.month * 100 + end.day)
    source = fact_crime(stg.where((F.col("date_occ") >= F.lit(start)) & (F.col("date_occ") < F.lit(end))), dims)
    return M.incremental_load(warehouse, source, name, "insert_overwrite", parts=M.month_key_parts("date_key"),
                              predicate=lambda df: (F.col("date_key") >= F.lit(lo)) & (F.col("date_key") < F.lit(hi)))


def incremental_microbatch_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the days of 2024 in the stored fact; the files of other months stay."""
    build = StarBuild(spark, source_dir)
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name = warehouse.name("dwh", "fact_crime")
    M.incremental_load(warehouse, build.fact, name, full_refresh=True, parts=M.month_key_parts("date_key"))
    return rebuild_fact_days(warehouse, name, build.stg, build.dims, MICROBATCH_START, MICROBATCH_END)
