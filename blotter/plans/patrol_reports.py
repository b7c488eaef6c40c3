"""Reports for command staff and crime analysts.

Each report first reduces staged incidents to counts or sets whose size follows
the code lists and the calendar, so windows never run over single incidents.
The pure functions take DataFrames; the `report_*` jobs take a session and a
feed folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.scalar import clean_code, hhmm_to_time, normalize_category
from blotter.operators.joins import broadcast_if_small
from blotter.plans.history_jobs import case_history_invalidate_deletes
from blotter.plans.loading import GatedFeed, complete_row
from blotter.plans.reports import report_addresses
from blotter.plans.star import StarBuild
from blotter.session import materialize, materialize_packed
from blotter.sources.feed import FeedSource

REPORT_DAY = dt.date(2026, 6, 30)
BACKLOG_DAYS = (dt.date(2025, 1, 1), dt.date(2026, 12, 31))
#: Incidents at one address at most this many days apart belong to one series.
SERIES_GAP_DAYS = 14
#: Reports are linked by method when at most this many days apart,
LINK_DAYS = 28
#: with at least this many codes in common,
LINK_SHARED_CODES = 3
#: which make up at least this share of the codes of both.
LINK_SIMILARITY = 0.8


# ---------------------------------------------------------------------------
# Period comparison
# ---------------------------------------------------------------------------


def _year_earlier(day: dt.date) -> dt.date:
    """The same calendar date one year earlier; 29 February becomes the 28th."""
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def compare_periods(stg: DataFrame, offence_codes: DataFrame, report_day: dt.date = REPORT_DAY) -> DataFrame:
    """Incidents of the last 7 and 28 days and the year to date against a year earlier.

    One row per area, offence category (null its own) and period, for pairs
    with an incident in either year to date.
    """
    starts = {"7_days": report_day - dt.timedelta(days=6), "28_days": report_day - dt.timedelta(days=27),
              "year_to_date": dt.date(report_day.year, 1, 1)}
    day = F.col("date_occ")

    def counted(start: dt.date, end: dt.date) -> Column:
        return F.count_if(day.between(F.lit(start), F.lit(end)))

    periods = F.array(*[F.struct(
        F.lit(name).alias("period"), counted(start, report_day).alias("n_now"),
        counted(_year_earlier(start), _year_earlier(report_day)).alias("n_before")) for name, start in starts.items()])
    lookup = broadcast_if_small(offence_codes.select(F.col("crm_cd").cast("int").alias("crm_cd"), "category"),
                                max_rows=100_000)
    counts = (stg.where(day.between(F.lit(_year_earlier(min(starts.values()))), F.lit(report_day)))
              .select("area", "crm_cd", "date_occ").join(lookup, "crm_cd", "left")
              .groupBy("area", "category").agg(periods.alias("periods")))
    busy = F.exists("periods", lambda p: (p["period"] == "year_to_date") & (p["n_now"] + p["n_before"] > 0))
    change = F.when(F.col("n_before") > 0, 100.0 * (F.col("n_now") - F.col("n_before")) / F.col("n_before"))
    return (counts.where(busy).select("area", "category", F.inline("periods"))
            .withColumn("change_pct", change.cast("double")))


# ---------------------------------------------------------------------------
# Open cases
# ---------------------------------------------------------------------------


def daily_backlog(history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per day and status: versions valid at 00:00, and the earliest start among them.

    A version is reduced to its first and last day. Counts are the starts so
    far less the ends before the day. The earliest start needs only the
    versions that end on the day or later: if any of them is valid by then,
    the one that started first is.
    """
    since, until = F.col("valid_from"), F.col("valid_to")
    start, end = F.to_date(since), F.to_date(until)
    covered = history.select(
        "status", since.alias("since"),
        F.greatest(F.lit(first_day), F.when(start.cast("timestamp_ntz") == since, start).otherwise(F.date_add(start, 1))).alias("first"),
        F.least(F.lit(last_day), F.when(end.cast("timestamp_ntz") == until, F.date_sub(end, 1)).otherwise(end)).alias("last"),
    ).where("first <= last")
    zero, never = F.lit(0), F.lit(None).cast("timestamp_ntz")
    starts = covered.select("status", F.col("first").alias("day"), F.lit(1).alias("started"), zero.alias("ended"), never.alias("since"))
    ends = covered.select("status", F.col("last").alias("day"), zero.alias("started"), F.lit(1).alias("ended"), "since")
    calendar = covered.select("status").distinct().select(
        "status", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"), zero.alias("started"),
        zero.alias("ended"), never.alias("since"))
    days = starts.union(ends).union(calendar).groupBy("status", "day").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.min("since").alias("since"))
    by_day = Window.partitionBy("status").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    n_cases = F.sum("started").over(so_far) - F.sum("ended").over(so_far) + F.col("ended")
    oldest = F.min("since").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return (days.select("day", "status", n_cases.cast("bigint").alias("n_cases"), oldest.alias("oldest_since"))
            .where("n_cases > 0"))


# ---------------------------------------------------------------------------
# Revisions
# ---------------------------------------------------------------------------


def _cleaned_texts() -> dict[str, Column]:
    """Staging's cleaned value of every field that a revision can change, as text."""
    return {
        "date_occ": F.date_format("date_occ", "yyyy-MM-dd"), "time_occ": hhmm_to_time("time_occ"),
        "area": F.col("area").cast("string"), "area_name": F.col("area_name"),
        "crm_cd": F.col("crm_cd").cast("string"), "crm_cd_desc": F.col("crm_cd_desc"),
        "vict_age": F.col("vict_age").cast("string"), "vict_sex": normalize_category("vict_sex"),
        "status": clean_code("status"), "status_desc": F.trim("status_desc"),
    }


def field_changes(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Every field of a report that differs from the report's line delivered just before.

    Copies of a line, equal in source_file and line_no, count once. Lines are
    compared within their file first; only those that changed there and each
    file's first and last line of a report are then ordered over all files,
    so no task orders all lines of a report.
    """
    fields = _cleaned_texts()
    lines = raw.select("dr_no", "source_file", "line_no", F.struct(*[v.alias(k) for k, v in fields.items()]).alias("now"))
    once = lines.repartition("dr_no", "source_file").dropDuplicates(["dr_no", "source_file", "line_no"])
    in_file = Window.partitionBy("dr_no", "source_file").orderBy("line_no")
    placed = once.withColumn("before", F.lag("now").over(in_file)).withColumn("next", F.lead("line_no").over(in_file))
    kept = placed.where("before is null or next is null or before <> now").drop("next")
    by_arrival = Window.partitionBy("dr_no").orderBy("arrived_at", "source_file", "line_no")
    pairs = kept.join(files.select("source_file", "arrived_at"), "source_file", "left").withColumn(
        "before", F.coalesce("before", F.lag("now").over(by_arrival))).where("before is not null and before <> now")
    compared = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"before.{c}").alias("old_value"),
                                  F.col(f"now.{c}").alias("new_value")) for c in fields])
    return pairs.select("dr_no", "source_file", "line_no", F.inline(compared)).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))


# ---------------------------------------------------------------------------
# Addresses
# ---------------------------------------------------------------------------


def incident_series(addresses: DataFrame, max_gap: int = SERIES_GAP_DAYS) -> DataFrame:
    """Runs of two or more incidents at one address, each at most `max_gap` days after the one before.

    Incidents are reduced to one row per address and day before ordering.
    """
    days = addresses.groupBy("address", "date_occ").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("crm_cd").alias("codes"))
    by_day = Window.partitionBy("address").orderBy("date_occ")
    starts = F.coalesce(F.datediff("date_occ", F.lag("date_occ").over(by_day)) > max_gap, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("series", F.sum("starts").over(by_day))
    return (numbered.groupBy("address", "series").agg(
        F.min("date_occ").alias("first_date"), F.max("date_occ").alias("last_date"), F.sum("n").alias("n_incidents"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("crm_cds"))
        .where("n_incidents >= 2").drop("series"))


def with_street(addresses: DataFrame) -> DataFrame:
    """Addresses with their street and block: a first word of one to nine digits is the block, the rest the street."""
    numbered = r"(?s)^([0-9]{1,9}) +(.+)$"
    has_block = F.col("address").rlike(numbered)
    return addresses.select(
        "*", F.when(has_block, F.regexp_extract("address", numbered, 2)).otherwise(F.col("address")).alias("street"),
        F.when(has_block, F.regexp_extract("address", numbered, 1)).cast("int").alias("block"))


def street_hot_spots(addresses: DataFrame) -> DataFrame:
    """Incidents per street, with its number of blocks and the one with most incidents."""
    blocks = with_street(addresses).groupBy("street", "block").agg(F.count(F.lit(1)).alias("n"))
    worst = F.max(F.when(F.col("block").isNotNull(), F.struct("n", (-F.col("block")).alias("minus_block"))))
    return (blocks.groupBy("street").agg(
        F.sum("n").alias("n_incidents"), F.count("block").alias("n_blocks"), worst.alias("worst"))
        .select("street", "n_incidents", "n_blocks", (-F.col("worst.minus_block")).alias("worst_block"),
                F.coalesce("worst.n", F.lit(0)).cast("bigint").alias("worst_block_incidents")))


# ---------------------------------------------------------------------------
# Methods of operation
# ---------------------------------------------------------------------------


def report_methods(stg: DataFrame, lines: DataFrame) -> DataFrame:
    """dr_no, date_occ and the method codes of each staged report with any, in order of code."""
    texts = lines.where(complete_row() & F.col("mocodes").isNotNull()).select(
        F.col("dr_no").cast("bigint").alias("dr_no"), "mocodes").groupBy("dr_no").agg(F.collect_set("mocodes").alias("texts"))
    codes = F.array_remove(F.flatten(F.transform("texts", lambda text: F.split(text, " "))), "")
    return stg.select("dr_no", "date_occ").join(texts, "dr_no").select(
        "dr_no", "date_occ", F.array_sort(F.array_distinct(codes)).alias("codes")).where(F.size("codes") > 0)


def similar_methods(methods: DataFrame, min_shared: int = LINK_SHARED_CODES, similarity: float = LINK_SIMILARITY) -> DataFrame:
    """Columns method, other, n_shared and similarity for sets of codes that nearly match, both ways round and with themselves.

    `methods` has each set once, as method (its number) and codes. Two sets
    that match this well have their three rarest common codes among the first
    few codes of both, so sets meet only under triples of those.
    """
    use = broadcast_if_small(materialize(methods.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))))
    rarest = methods.select("method", F.size("codes").alias("size"), F.explode("codes").alias("code")).join(use, "code").groupBy(
        "method", "size").agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "code"))), lambda s: s["code"]).alias("codes"))
    # The small amount taken off keeps exact products from being rounded up.
    least = F.ceil(F.col("size") * similarity - 1e-9)
    triples = F.expr("""flatten(transform(sequence(1, size(head) - 2), i ->
        flatten(transform(sequence(i + 1, size(head) - 1), j ->
            transform(sequence(j + 1, size(head)), k -> xxhash64(head[i - 1], head[j - 1], head[k - 1]))))))""")
    listed = materialize(rarest.withColumn("head", F.slice("codes", F.lit(1), (F.col("size") - least + 3).cast("int"))).select(
        "method", "size", least.alias("least"), F.explode(triples).alias("triple")))

    def named(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.select(F.col("method").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    a, b = (named(listed, name, "size", "least", "triple") for name in ("a", "b"))
    met = a.join(b, (F.col("a_triple") == F.col("b_triple")) & (F.col("a") < F.col("b"))
                 & (F.col("a_size") >= F.col("b_least")) & (F.col("b_size") >= F.col("a_least"))).select("a", "b").distinct()
    shared = F.size(F.array_intersect("a_codes", "b_codes"))
    pairs = materialize(met.join(named(methods, "a", "codes"), "a").join(named(methods, "b", "codes"), "b").select(
        "a", "b", shared.alias("n_shared"), (shared / (F.size("a_codes") + F.size("b_codes") - shared)).alias("similarity"))
        .where((F.col("n_shared") >= min_shared) & (F.col("similarity") >= similarity)))
    itself = methods.select("method", F.col("method").alias("other"), F.size("codes").alias("n_shared"), F.lit(1.0).alias("similarity"))
    return itself.union(pairs).union(pairs.select("b", "a", "n_shared", "similarity"))


def linked_by_method(reports: DataFrame, max_days: int = LINK_DAYS, min_shared: int = LINK_SHARED_CODES,
                     similarity: float = LINK_SIMILARITY) -> DataFrame:
    """Pairs of reports close in time whose sets of codes nearly match.

    Sets of codes are compared once each, however many reports have them.
    Reports then meet under the numbers of matching sets, and only within
    neighbouring periods of `max_days`, so nearly all that meet are linked.
    `reports` has the columns dr_no, date_occ and codes, the codes in order.
    """
    if min_shared < 3:
        raise ValueError("reports are matched by triples of codes: min_shared must be at least 3")
    stored = materialize_packed(reports.where(F.size("codes") >= min_shared).select("dr_no", "date_occ", "codes")).withColumn(
        "method", F.xxhash64("codes"))
    methods = materialize(stored.select("method", "codes").distinct())
    similar = broadcast_if_small(materialize(similar_methods(methods, min_shared, similarity)))
    period = F.floor(F.unix_date("date_occ") / max_days).cast("int")
    earlier = stored.select("method", F.col("dr_no").alias("dr_a"), F.col("date_occ").alias("date_a"),
                            F.explode(F.array(period, period + 1)).alias("period")).join(
        similar.select(F.col("method").alias("own"), "other", "n_shared", "similarity"), F.col("method") == F.col("own")).drop("method", "own")
    later = stored.select(F.col("method").alias("other"), F.col("dr_no").alias("dr_b"), F.col("date_occ").alias("date_b"),
                          period.alias("period"))
    days = F.datediff("date_b", "date_a")
    return earlier.join(later, ["other", "period"]).where(
        days.between(0, max_days) & ((days > 0) | (F.col("dr_a") < F.col("dr_b")))).select(
        F.least("dr_a", "dr_b").alias("dr_no_a"), F.greatest("dr_a", "dr_b").alias("dr_no_b"),
        "n_shared", "similarity", days.alias("days_apart"))


# ---------------------------------------------------------------------------
# Jobs: (session, feed folder) -> report
# ---------------------------------------------------------------------------


def report_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return compare_periods(StarBuild(spark, source_dir).stg_lazy(), FeedSource(spark, source_dir).offence_codes)


def report_open_case_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_backlog(case_history_invalidate_deletes(spark, source_dir), *BACKLOG_DAYS)


def report_field_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = GatedFeed(spark, source_dir)
    return field_changes(feed.raw_rows(), feed.files)


def located_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    build = StarBuild(spark, source_dir)
    return report_addresses(build.stg_lazy(), build.feed.source.incident_feed, carry=["crm_cd"])


def report_incident_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_series(located_incidents(spark, source_dir))


def report_street_hot_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    return street_hot_spots(located_incidents(spark, source_dir))


def report_linked_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    build = StarBuild(spark, source_dir)
    return linked_by_method(report_methods(build.stg_lazy(), build.feed.accepted_lines()))
