"""Reports over staged incidents and feed lines.

The pure functions take DataFrames (staging rows, feed lines, the star) and
return a report. The `*_report` style jobs at the bottom of each section take
a session and a feed folder, derive their inputs lazily and return the
report, so Catalyst prunes every scan down to the columns the report needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.scalar import parse_feed_date, parse_integer_text, weekday_sunday0, wall_clock
from blotter.operators.incremental import incremental_load, month_parts
from blotter.operators.joins import broadcast_if_small
from blotter.plans.loading import DEFAULT_AS_OF, GatedFeed, complete_row
from blotter.plans.star import StarBuild
from blotter.sources.catalog import Warehouse
from blotter.sources.feed import FeedSource

# ---------------------------------------------------------------------------
# Offences, time of day, calendar
# ---------------------------------------------------------------------------


def top_offences(stg: DataFrame, n: int = 3) -> DataFrame:
    """Top n offence codes per area by staged rows (ties by code), with the smallest label.

    The window runs over (area, code) counts, whose size is bounded by the
    code lists, never over raw rows.
    """
    counts = stg.groupBy("area", "crm_cd").agg(F.count(F.lit(1)).alias("n_incidents"),
                                               F.min("crm_cd_desc").alias("crm_cd_desc"))
    w = Window.partitionBy("area").orderBy(F.desc("n_incidents"), F.asc("crm_cd"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("area", F.col("rank").cast("int"), "crm_cd", "crm_cd_desc", "n_incidents"))


def top_offences_list(stg: DataFrame, n: int = 5) -> DataFrame:
    """Per area, its n most frequent offence codes joined by ','."""
    counts = stg.groupBy("area", "crm_cd").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("area").orderBy(F.desc("n"), F.asc("crm_cd"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    ordered = F.array_sort(F.collect_list(F.struct("rank", F.col("crm_cd").cast("string").alias("code"))))
    return (ranked.groupBy("area")
            .agg(F.array_join(F.transform(ordered, lambda s: s["code"]), ",").alias("top_offences")))


def latest_incidents(stg: DataFrame, n: int = 100) -> DataFrame:
    """The n most recent staged rows: date, time, then report number, all descending."""
    return stg.orderBy(F.desc("date_occ"), F.desc("time_occ"), F.desc("dr_no")).limit(n)


def hour_of(time_text: str = "time_occ") -> F.Column:
    return F.substring(F.col(time_text), 1, 2).cast("int")


def weekday_hour_counts(stg: DataFrame) -> DataFrame:
    return (stg.groupBy(weekday_sunday0("date_occ").alias("weekday"), hour_of().alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_incidents")))


def hourly_counts(spark: SparkSession, stg: DataFrame) -> DataFrame:
    """Staged rows per hour of day; all 24 hours, empty ones with 0."""
    counts = stg.groupBy(hour_of().alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(F.broadcast(counts), "hour", "left")
            .select("hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_incidents")))


def daily_counts(spark: SparkSession, stg: DataFrame, start: dt.date = dt.date(2020, 1, 1),
                 end: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Staged rows per day from start up to but excluding end; empty days give 0."""
    days = (end - start).days
    calendar = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    counts = (stg.where((F.col("date_occ") >= F.lit(start)) & (F.col("date_occ") < F.lit(end)))
              .groupBy(F.col("date_occ").alias("date_day")).agg(F.count(F.lit(1)).alias("n")))
    return (calendar.join(counts, "date_day", "left")
            .select("date_day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_incidents")))


def monthly_trend(stg: DataFrame, offence_codes: DataFrame) -> DataFrame:
    """Staged rows per month and offence category; codes compared as integers.

    The lookup has a fixed size (one row per offence code), so it is
    broadcast after a count confirms it.
    """
    lookup = offence_codes.select(F.col("crm_cd").cast("int").alias("crm_cd"), "category")
    lookup = broadcast_if_small(lookup, max_rows=100_000)
    month_start = F.trunc("date_occ", "month")
    return (stg.select("crm_cd", "date_occ").join(lookup, "crm_cd", "left")
            .groupBy(month_start.alias("month_start"), "category")
            .agg(F.count(F.lit(1)).alias("n_incidents"))
            .select("month_start", F.last_day("month_start").alias("month_end"), "category",
                    "n_incidents"))


def rolling_area_counts(stg: DataFrame, days: int = 28) -> DataFrame:
    """Per area and day with incidents: that day's rows and the rows of the `days` days ending it.

    The range window runs over per-day counts, one row per area and day.
    """
    per_day = stg.groupBy("area", "date_occ").agg(F.count(F.lit(1)).alias("n_day"))
    w = Window.partitionBy("area").orderBy(F.unix_date("date_occ")).rangeBetween(-(days - 1), 0)
    return per_day.select("area", "date_occ", "n_day", F.sum("n_day").over(w).cast("bigint").alias("n_28d"))


def age_quantiles(stg: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of victim age per area.

    percentile_approx keeps a bounded sketch per area and merges sketches
    across partitions; with accuracy 10,000 a returned rank is within 0.01%
    of the exact rank.
    """
    q = F.percentile_approx("vict_age", [0.5, 0.9], accuracy)
    return (stg.groupBy("area").agg(F.count(F.lit(1)).alias("n_incidents"), q.alias("q"))
            .select("area", "n_incidents", F.col("q")[0].cast("int").alias("p50_age"),
                    F.col("q")[1].cast("int").alias("p90_age")))


def offence_label_drift(stg: DataFrame, offence_codes: DataFrame) -> DataFrame:
    """Staged (code, label) pairs whose code is missing from the lookup or labelled differently."""
    pairs = stg.groupBy("crm_cd", F.col("crm_cd_desc").alias("feed_desc")).agg(
        F.count(F.lit(1)).alias("n_incidents"))
    lookup = offence_codes.select(F.col("crm_cd").cast("int").alias("crm_cd"),
                                  F.col("crm_cd_desc").alias("lookup_desc"))
    lookup = broadcast_if_small(lookup, max_rows=100_000)
    return (pairs.join(lookup, "crm_cd", "left")
            .where(F.col("lookup_desc").isNull() | (F.col("lookup_desc") != F.col("feed_desc")))
            .select("crm_cd", "feed_desc", "lookup_desc", "n_incidents"))


def future_dates(stg: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Staged rows dated after `as_of`, counted per date."""
    return (stg.where(F.col("date_occ") > F.lit(as_of)).groupBy("date_occ")
            .agg(F.count(F.lit(1)).alias("future_date_count")))


def parse_day_range(text: str) -> tuple[dt.date, dt.date]:
    """'yyyy-MM-dd[,yyyy-MM-dd]' to an inclusive (start, end); bad text or order fails."""
    parts = [p.strip() for p in text.split(",")]
    if len(parts) not in (1, 2):
        raise ValueError(f"expected 'start[,end]' days, got {text!r}")
    days = []
    for p in parts:
        try:
            if len(p) != 10:
                raise ValueError
            days.append(dt.datetime.strptime(p, "%Y-%m-%d").date())
        except ValueError:
            raise ValueError(f"day {p!r} is not in yyyy-MM-dd format") from None
    start, end = days[0], days[-1]
    if start > end:
        raise ValueError(f"range start {start} is after its end {end}")
    return start, end


def rows_in_day_range(stored: DataFrame, column: str, text: str) -> DataFrame:
    """Rows of a table stored by month whose `column` lies in the inclusive day range given as text.

    The bounds are literals: the months select the folders that are read,
    the days skip row groups within them.
    """
    start, end = parse_day_range(text)
    months = [d.year * 100 + d.month for d in (start, end)]
    return stored.where(F.col("month_part").between(*months) & F.col(column).between(F.lit(start), F.lit(end))).drop("month_part")


# ---------------------------------------------------------------------------
# Addresses
# ---------------------------------------------------------------------------


def normalized_address(c: str = "location") -> F.Column:
    """Trimmed, runs of spaces collapsed to one, upper-cased."""
    return F.upper(F.regexp_replace(F.trim(F.col(c)), " +", " "))


def report_addresses(stg: DataFrame, feed: DataFrame, carry=()) -> DataFrame:
    """(dr_no, date_occ, carried staging columns, address) per staged report with an address.

    A report's address is the smallest normalised location among its feed
    lines; it is reduced per report before the join with staging.
    """
    per_report = (feed.where(F.col("location").isNotNull())
                  .select(parse_integer_text("dr_no", "bigint").alias("dr_no"),
                          normalized_address().alias("address"))
                  .where(F.col("dr_no").isNotNull())
                  .groupBy("dr_no").agg(F.min("address").alias("address")))
    return stg.select("dr_no", "date_occ", *carry).join(per_report, "dr_no")


def address_counts(addresses: DataFrame) -> DataFrame:
    return addresses.groupBy("address").agg(F.count(F.lit(1)).alias("n_incidents"))


def addresses_in_year(addresses: DataFrame, year: int) -> DataFrame:
    return addresses.where(F.year("date_occ") == year).select("address")


def repeat_addresses(addresses: DataFrame, first: int = 2025, second: int = 2026) -> DataFrame:
    """Distinct addresses with staged reports in both years."""
    return addresses_in_year(addresses, first).intersect(addresses_in_year(addresses, second))


def new_addresses(addresses: DataFrame, year: int = 2026, before: int = 2025) -> DataFrame:
    """Distinct addresses of `year` absent from `before`."""
    return addresses_in_year(addresses, year).subtract(addresses_in_year(addresses, before))


def report_premises(stg: DataFrame, feed: DataFrame) -> DataFrame:
    """(dr_no, date_occ, premises) per staged report; premises null when no line names one.

    A report's premises kind is the smallest trimmed, upper-cased premises
    text among its feed lines, reduced per report before the join.
    """
    per_report = (feed.where(F.col("premis_desc").isNotNull())
                  .select(parse_integer_text("dr_no", "bigint").alias("dr_no"),
                          F.upper(F.trim("premis_desc")).alias("premises"))
                  .where(F.col("dr_no").isNotNull())
                  .groupBy("dr_no").agg(F.min("premises").alias("premises")))
    return stg.select("dr_no", "date_occ").join(per_report, "dr_no", "left")


def premises_by_year(premises: DataFrame) -> DataFrame:
    """Staged incidents per premises kind (null its own group) and year."""
    return (premises.groupBy("premises", F.year("date_occ").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_incidents")))


def weapon_use_by_category(stg: DataFrame, feed: DataFrame, files: DataFrame,
                           offence_codes: DataFrame, files_bound: int | None = None) -> DataFrame:
    """Share of staged incidents with a recorded weapon, per offence category.

    Only reports with a line in a file whose header carries the weapon
    column count; a report has a weapon when one of those lines names one.
    Lines are reduced to one flag per report before meeting staging.
    """
    weapon_files = files.where(F.array_contains("header", "WEAPON")).select("source_file")
    weapon_files = broadcast_if_small(weapon_files, known_rows=files_bound) if files_bound else weapon_files
    per_report = (feed.join(weapon_files, "source_file", "left_semi")
                  .select(parse_integer_text("dr_no", "bigint").alias("dr_no"),
                          F.col("weapon_desc").isNotNull().alias("has_weapon"))
                  .where(F.col("dr_no").isNotNull())
                  .groupBy("dr_no").agg(F.bool_or("has_weapon").alias("has_weapon")))
    lookup = broadcast_if_small(offence_codes.select(F.col("crm_cd").cast("int").alias("crm_cd"), "category"),
                                max_rows=100_000)
    rows = stg.select("dr_no", "crm_cd").join(per_report, "dr_no").join(lookup, "crm_cd", "left")
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_incidents"),
                                          F.count_if("has_weapon").alias("n_with_weapon"))
    return counts.select("category", "n_incidents", "n_with_weapon",
                         (F.col("n_with_weapon") / F.col("n_incidents")).cast("double").alias("share"))


# ---------------------------------------------------------------------------
# Feed lines
# ---------------------------------------------------------------------------


def loaded_lines_once(lines: DataFrame) -> DataFrame:
    """Complete lines of accepted files, each (source_file, line_no) once.

    Rows equal in those two columns are copies, so any one of them stands
    for the line.
    """
    return lines.where(complete_row()).dropDuplicates(["source_file", "line_no"])


def reporting_delays(lines_once: DataFrame) -> DataFrame:
    """Lines per number of days between incident and report."""
    delay = F.datediff(parse_feed_date("date_rptd"), parse_feed_date("date_occ"))
    return (lines_once.select(delay.alias("delay_days")).where(F.col("delay_days").isNotNull())
            .groupBy(F.col("delay_days").cast("int").alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def mocode_frequency(lines: DataFrame) -> DataFrame:
    """Per method code: distinct reports listing it, and distinct (report, code) pairs.

    Each line's codes are reduced to distinct (report, code) pairs with a
    map-side combine before the shuffle, so repeated lines cost nothing.
    """
    pairs = (lines.where(complete_row() & F.col("mocodes").isNotNull())
             .select(F.col("dr_no").cast("bigint").alias("dr_no"),
                     F.explode(F.split("mocodes", " ")).alias("mocode"))
             .where(F.col("mocode") != "")
             .distinct())
    return (pairs.groupBy("mocode")
            .agg(F.count(F.lit(1)).alias("n_reports"))
            .select("mocode", "n_reports", F.col("n_reports").alias("n_mentions")))


def repeated_lines(feed: DataFrame) -> DataFrame:
    """(source_file, line_no) delivered more than once, with the copy count."""
    return (feed.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def whole_hours_between(start: F.Column, end: F.Column) -> F.Column:
    """Whole hours from start to end, rounded down (also when negative)."""
    micros = F.timestamp_diff("MICROSECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")


def late_files(files: DataFrame, max_hours: int = 48) -> DataFrame:
    """Files that arrived more than `max_hours` after the midnight of the date they cover."""
    covered = F.to_date(F.regexp_extract("source_file", r"incidents_(\d{8})", 1), "yyyyMMdd")
    lateness = whole_hours_between(F.col("covered_date").cast("timestamp_ntz"), F.col("arrived_at"))
    return (files.select("source_file", covered.alias("covered_date"), "arrived_at")
            .withColumn("lateness_hours", lateness)
            .where(F.col("lateness_hours") > max_hours))


def feed_freshness(feed: DataFrame, files: DataFrame,
                   snapshotted_at: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """Latest arrival of a file holding each area's rows, and overall ('ALL').

    Lines are first reduced to distinct (area, file) pairs with a map-side
    combine, so the join with the file list sees pairs, not lines.
    """
    pairs = feed.select("area", "source_file").distinct()
    arrivals = files.select("source_file", "arrived_at")
    per_pair = pairs.join(arrivals, "source_file")
    by_area = per_pair.groupBy("area").agg(F.max("arrived_at").alias("max_loaded_at"))
    overall = per_pair.agg(F.max("arrived_at").alias("max_loaded_at")).select(
        F.lit("ALL").alias("area"), "max_loaded_at")
    snap = wall_clock(snapshotted_at)
    return (by_area.unionByName(overall)
            .select("area", "max_loaded_at", snap.alias("snapshotted_at"),
                    whole_hours_between(F.col("max_loaded_at"), snap).alias("age_hours")))


def unparseable_values(feed: DataFrame) -> DataFrame:
    """One row per feed line and column whose text cannot be read as its type."""
    checks = []
    for name, dtype in (("dr_no", "bigint"), ("time_occ", "int"), ("area", "int"),
                        ("crm_cd", "int"), ("vict_age", "int")):
        parsed = parse_integer_text(name, dtype)
        bad = F.col(name).isNotNull() & parsed.isNull()
        if name == "time_occ":
            bad = bad | (parsed.isNotNull() & ~(parsed.between(0, 2359) & ((parsed % 100) <= 59)))
        checks.append((name, bad))
    for name in ("date_occ", "date_rptd"):
        checks.append((name, F.col(name).isNotNull() & parse_feed_date(name).isNull()))
    failures = F.filter(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value"), b.alias("bad"))
                  for n, b in checks]),
        lambda s: s["bad"])
    return (feed.select("source_file", "line_no", F.explode(failures).alias("f"))
            .select("source_file", "line_no", "f.column_name", "f.value"))


FEED_PROFILE_DATE_COLUMNS = ("date_occ", "date_rptd")


def feed_profile(feed: DataFrame) -> DataFrame:
    """Rows and nulls per feed column, and the date span of the two date columns.

    One aggregation pass over the feed, then an unpivot of its single row.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in feed.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls__{c}"))
    for c in FEED_PROFILE_DATE_COLUMNS:
        d = parse_feed_date(c)
        aggs.append(F.date_format(F.min(d), "yyyy-MM-dd").alias(f"min__{c}"))
        aggs.append(F.date_format(F.max(d), "yyyy-MM-dd").alias(f"max__{c}"))
    row = feed.agg(*aggs)
    entries = []
    for c in feed.columns:
        lo = F.col(f"min__{c}") if c in FEED_PROFILE_DATE_COLUMNS else F.lit(None).cast("string")
        hi = F.col(f"max__{c}") if c in FEED_PROFILE_DATE_COLUMNS else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col("n_rows").cast("bigint").alias("n_rows"),
                                F.col(f"nulls__{c}").cast("bigint").alias("n_nulls"),
                                lo.alias("min_value"), hi.alias("max_value")))
    return row.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def status_trail(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per report, its statuses in arrival order with consecutive repeats collapsed.

    Copies of a line, equal in source_file and line_no, count once; they are
    told apart by the few columns needed here. Lines are compared
    within their file first, so across files only changes and each file's
    first line of a report are ordered in one task.
    """
    arrivals = files.select("source_file", "arrived_at")
    lines = raw.select("dr_no", "source_file", "line_no", F.upper(F.trim("status")).alias("status")).repartition(
        "dr_no", "source_file").dropDuplicates(["dr_no", "source_file", "line_no"])
    in_file = F.lag(F.struct("status")).over(Window.partitionBy("dr_no", "source_file").orderBy("line_no"))
    rows = (lines.withColumn("before", in_file).where(~F.col("before").eqNullSafe(F.struct("status")))
            .drop("before").join(arrivals, "source_file", "left"))
    w = Window.partitionBy("dr_no").orderBy("arrived_at", "source_file", "line_no")
    changes = (rows.withColumn("prev", F.lag("status").over(w))
               .withColumn("pos", F.row_number().over(w))
               .where((F.col("pos") == 1) | ~F.col("status").eqNullSafe(F.col("prev"))))
    trail = F.transform(F.array_sort(F.collect_list(F.struct("pos", "status"))), lambda s: s["status"])
    return (changes.groupBy("dr_no").agg(trail.alias("trail"))
            .select("dr_no", "trail", (F.size("trail") - 1).cast("int").alias("n_changes")))


def revision_summary(raw: DataFrame) -> DataFrame:
    """Reports received in two or more distinct versions (over the eleven raw columns)."""
    version_cols = ["date_occ", "time_occ", "area", "area_name", "crm_cd", "crm_cd_desc",
                    "vict_age", "vict_sex", "status", "status_desc"]
    versions = raw.groupBy("dr_no", *version_cols).agg(F.count(F.lit(1)).alias("copies"))
    per_report = versions.groupBy("dr_no").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.array_join(F.array_sort(F.collect_set(F.date_format("date_occ", "yyyy-MM-dd"))), ",").alias("dates"),
        (F.count_distinct(F.upper(F.trim("status"))) > 1).alias("status_changed"),
    ).where(F.col("n_versions") >= 2)
    files = (raw.select("dr_no", "source_file").distinct().groupBy("dr_no")
             .agg(F.count(F.lit(1)).alias("n_files")))
    return (per_report.join(files, "dr_no")
            .select("dr_no", "n_rows", "n_versions", "n_files", "dates", "status_changed"))


def approx_reports_by_area_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reports per area and month (HyperLogLog++ sketches)."""
    return (raw.groupBy("area", F.trunc("date_occ", "month").alias("month_start"))
            .agg(F.approx_count_distinct("dr_no", rsd).alias("approx_reports")))


def row_accounting(lines: DataFrame, gate: DataFrame) -> DataFrame:
    """Every feed line in exactly one stage, counted per stage (all five present).

    Stages, in order: rejected_file, incomplete, age_filter, superseded,
    staged. Staging keeps one row per report among lines that pass the age
    filter, so `staged` is their number of distinct reports.
    """
    verdict = broadcast_if_small(gate.select("source_file", "accepted"))
    tagged = lines.join(verdict, "source_file", "left")
    age = parse_integer_text("vict_age")
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    stage = (F.when(~accepted, F.lit("rejected_file"))
             .when(~complete_row(), F.lit("incomplete"))
             .when(~F.coalesce(age > 0, F.lit(False)), F.lit("age_filter"))
             .otherwise(F.lit("kept")))
    counts = tagged.select(stage.alias("stage"), F.col("dr_no")).agg(
        *[F.count_if(F.col("stage") == s).alias(s) for s in ("rejected_file", "incomplete", "age_filter", "kept")],
        F.count_distinct(F.when(F.col("stage") == "kept", F.col("dr_no").cast("bigint"))).alias("staged"))
    entries = [F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n_rows"))
               for s in ("rejected_file", "incomplete", "age_filter")]
    entries.append(F.struct(F.lit("superseded").alias("stage"),
                            (F.col("kept") - F.col("staged")).cast("bigint").alias("n_rows")))
    entries.append(F.struct(F.lit("staged").alias("stage"), F.col("staged").cast("bigint").alias("n_rows")))
    return counts.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


# ---------------------------------------------------------------------------
# Star reports
# ---------------------------------------------------------------------------


def victim_demographics(fact: DataFrame, dim_victim: DataFrame) -> DataFrame:
    """Fact rows by victim sex and ten-year age band."""
    band = (F.floor(F.col("vict_age") / 10) * 10).cast("int")
    return (fact.join(dim_victim, "victim_key")
            .groupBy("vict_sex", band.alias("age_band")).agg(F.count(F.lit(1)).alias("n_incidents")))


def status_mix(fact: DataFrame, dim_area: DataFrame, dim_date: DataFrame,
               dim_status: DataFrame) -> DataFrame:
    """Share of each status per area and year."""
    counts = (fact.join(dim_area.select("area_key"), "area_key")
              .join(dim_date.select("date_key", "year"), "date_key")
              .join(dim_status.select("status_key"), "status_key")
              .groupBy("area_key", "year", "status_key").agg(F.count(F.lit(1)).alias("n_incidents")))
    total = F.sum("n_incidents").over(Window.partitionBy("area_key", "year"))
    return counts.select("area_key", "year", "status_key", "n_incidents",
                         (F.col("n_incidents") / total).cast("double").alias("share"))


# ---------------------------------------------------------------------------
# Jobs: (session, feed folder) -> report
# ---------------------------------------------------------------------------


def _stg(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarBuild(spark, source_dir).stg_lazy()


def report_top_offences_by_area(spark, source_dir):
    return top_offences(_stg(spark, source_dir), 3)


def report_top_offences_list_by_area(spark, source_dir):
    return top_offences_list(_stg(spark, source_dir), 5)


def report_latest_incidents(spark, source_dir):
    return latest_incidents(_stg(spark, source_dir), 100)


def report_weekday_hour(spark, source_dir):
    return weekday_hour_counts(_stg(spark, source_dir))


def report_hourly_counts(spark, source_dir):
    return hourly_counts(spark, _stg(spark, source_dir))


def report_daily_counts(spark, source_dir):
    return daily_counts(spark, _stg(spark, source_dir))


def report_monthly_trend(spark, source_dir):
    return monthly_trend(_stg(spark, source_dir), FeedSource(spark, source_dir).offence_codes)


def report_rolling_area_counts(spark, source_dir):
    return rolling_area_counts(_stg(spark, source_dir), 28)


def report_age_quantiles(spark, source_dir):
    return age_quantiles(_stg(spark, source_dir))


def report_offence_label_drift(spark, source_dir):
    return offence_label_drift(_stg(spark, source_dir), FeedSource(spark, source_dir).offence_codes)


def report_future_dates(spark, source_dir):
    return future_dates(_stg(spark, source_dir))


def report_incidents_in_range(spark, source_dir, days: str = "2024-02-01,2024-02-29"):
    """Store staged incidents by month as stg.stg_crime_by_month, and read those of a range of days."""
    parse_day_range(days)
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    name, months = warehouse.name("stg", "stg_crime_by_month"), month_parts("date_occ")
    incremental_load(warehouse, _stg(spark, source_dir), name, full_refresh=True, parts=months)
    return rows_in_day_range(warehouse.read(name), "date_occ", days)


def _addresses(spark, source_dir):
    build = StarBuild(spark, source_dir)
    return report_addresses(build.stg_lazy(), build.feed.source.incident_feed)


def report_incident_addresses(spark, source_dir):
    return address_counts(_addresses(spark, source_dir))


def report_repeat_addresses(spark, source_dir):
    return repeat_addresses(_addresses(spark, source_dir), 2025, 2026)


def report_new_addresses(spark, source_dir):
    return new_addresses(_addresses(spark, source_dir), 2026, 2025)


def report_premises_by_year(spark, source_dir):
    build = StarBuild(spark, source_dir)
    return premises_by_year(report_premises(build.stg_lazy(), build.feed.source.incident_feed))


def report_weapon_use(spark, source_dir):
    build = StarBuild(spark, source_dir)
    src = build.feed.source
    return weapon_use_by_category(build.stg_lazy(), src.incident_feed, src.feed_files, src.offence_codes,
                                  src.feed_files.count())


def report_reporting_delays(spark, source_dir):
    return reporting_delays(loaded_lines_once(GatedFeed(spark, source_dir).accepted_lines()))


def report_mocode_frequency(spark, source_dir):
    return mocode_frequency(GatedFeed(spark, source_dir).accepted_lines())


def report_repeated_lines(spark, source_dir):
    return repeated_lines(FeedSource(spark, source_dir).incident_feed)


def report_late_files(spark, source_dir):
    return late_files(FeedSource(spark, source_dir).feed_files)


def report_feed_freshness(spark, source_dir):
    src = FeedSource(spark, source_dir)
    return feed_freshness(src.incident_feed, src.feed_files)


def report_unparseable_values(spark, source_dir):
    return unparseable_values(FeedSource(spark, source_dir).incident_feed)


def report_feed_profile(spark, source_dir):
    return feed_profile(FeedSource(spark, source_dir).incident_feed)


def report_status_trail(spark, source_dir):
    feed = GatedFeed(spark, source_dir)
    return status_trail(feed.raw_rows(), feed.files)


def report_revision_summary(spark, source_dir):
    return revision_summary(GatedFeed(spark, source_dir).raw_rows())


def report_approx_reports_by_area_month(spark, source_dir):
    return approx_reports_by_area_month(GatedFeed(spark, source_dir).raw_rows())


def report_row_accounting(spark, source_dir):
    feed = GatedFeed(spark, source_dir)
    return row_accounting(feed.feed, feed.gate)


def report_victim_demographics(spark, source_dir):
    build = StarBuild(spark, source_dir)
    return victim_demographics(build.fact, broadcast_if_small(build.dims.victim, known_rows=build.dims.rows["victim"]))


def report_status_mix(spark, source_dir):
    build = StarBuild(spark, source_dir)
    d = build.dims
    area, status = (broadcast_if_small(getattr(d, name), known_rows=d.rows[name]) for name in ("area", "status"))
    return status_mix(build.fact, area, F.broadcast(d.date), status)

