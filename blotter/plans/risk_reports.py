"""Estimates from staged incidents: months still incomplete, and near repeats."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.case_reports import delivered_rows
from blotter.plans.patrol_reports import located_incidents, with_street
from blotter.plans.star import StarBuild
from blotter.session import materialize
from blotter.sources.feed import FeedSource

#: The last day that reports are taken from, and the months since the feed's first.
NOWCAST_DAY, NOWCAST_MONTHS = dt.date(2026, 12, 31), 83
#: What one step apart means along a street and in time, and how many steps count as near.
BLOCK_STEP, DAY_STEP, NEAR_STEPS = 100, 7, 4


# ---------------------------------------------------------------------------
# Months still incomplete
# ---------------------------------------------------------------------------


def nowcast(reports: DataFrame, as_of: dt.date = NOWCAST_DAY, months: int = NOWCAST_MONTHS) -> DataFrame:
    """Incidents per month and area reported so far, and how many there will be once late reports are in.

    `reports` has area, date_occ and date_rptd. How much months grow from one
    month of age to the next is taken from all months that are older; the
    growth still ahead multiplies. Everything after the first aggregation has
    at most one row per month, area and delay.
    """
    def month(day: F.Column) -> F.Column:
        return F.year(day) * 12 + F.month(day)

    occurred, reported = month(F.col("date_occ")), month(F.col("date_rptd"))
    rows = reports.where((F.col("date_occ") <= F.lit(as_of)) & (F.col("date_rptd") <= F.lit(as_of)))
    counts = materialize(rows.groupBy(
        F.trunc("date_occ", "month").alias("month_start"), "area", (F.lit(as_of.year * 12 + as_of.month) - occurred).alias("age"),
        F.greatest(reported - occurred, F.lit(0)).alias("delay")).agg(F.count(F.lit(1)).alias("n")))
    by_age = counts.groupBy("age", "delay").agg(F.sum("n").alias("n")).where("age > 0").withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.least(F.col("age"), F.lit(months)) - 1)))
    within = {r["k"]: (r["now"], r["later"]) for r in by_age.groupBy("k").agg(
        F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n"))).alias("now"),
        F.sum(F.when(F.col("delay") <= F.col("k") + 1, F.col("n"))).alias("later")).collect()}
    ahead = [1.0]
    for k in reversed(range(months)):
        now, later = within.get(k, (0, 0))
        ahead.insert(0, ahead[0] * (later / now if now else 1.0))
    return counts.groupBy("month_start", "area", "age").agg(F.sum("n").alias("n_reported")).select(
        "month_start", "area", "n_reported",
        (F.col("n_reported") * F.get(F.array(*map(F.lit, ahead)), F.least("age", F.lit(months)))).alias("n_expected"))


def report_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents each recent month will have once late reports are in, per area."""
    build = StarBuild(spark, source_dir)
    first = delivered_rows(build).groupBy("dr_no").agg(F.min("date_rptd").alias("date_rptd"))
    return nowcast(build.stg_lazy().select("dr_no", "area", "date_occ").join(first, "dr_no"))


# ---------------------------------------------------------------------------
# Near repeats
# ---------------------------------------------------------------------------


def pairs_by_distance(cells: DataFrame, steps: dict[str, tuple[str, int]]) -> DataFrame:
    """Pairs of incidents of one category on one street, by how many steps they are apart.

    `cells` counts incidents, n, per category, street and places. `steps`
    maps the name of a distance to the place it is measured on and the
    length of a step. Places are dealt to stretches as long as all near
    steps together, so a cell meets only the cells of its own and the
    neighbouring stretches. Of two neighbours only one looks for the other.
    """
    near, keys, apart, order = F.lit(True), ["category", "street"], [], {"a": [], "b": []}
    own = (0,) * len(steps)
    ahead = F.array(*[F.array(*map(F.lit, shift)) for shift in product((-1, 0, 1), repeat=len(steps)) if shift >= own])
    a, b = cells.withColumn("ahead", F.explode(ahead)).withColumnRenamed("n", "n_a"), cells.withColumnRenamed("n", "n_b")
    for k, (name, (place, step)) in enumerate(steps.items()):
        stretch = F.floor(F.col(place) / (step * NEAR_STEPS))
        a = a.withColumn(f"{name}_at", stretch + F.col("ahead")[k]).withColumnRenamed(place, f"{place}_a")
        b = b.withColumn(f"{name}_at", stretch).withColumnRenamed(place, f"{place}_b")
        keys.append(f"{name}_at")
        distance = F.floor(F.abs(F.col(f"{place}_a") - F.col(f"{place}_b")) / step).cast("int")
        near = near & (distance < NEAR_STEPS)
        apart.append(distance.alias(name))
        for side in order:
            order[side].append(F.col(f"{place}_{side}").alias(place))
    first, second = F.struct(*order["a"]), F.struct(*order["b"])
    pairs = F.when(first == second, F.expr("n_a * (n_a - 1) div 2")).otherwise(F.col("n_a") * F.col("n_b"))
    a = a.withColumn("apart", F.col("ahead") != F.array(*map(F.lit, own))).drop("ahead")
    return (a.join(b, keys).where(near & (F.col("apart") | (first <= second))).groupBy("category", *apart)
            .agg(F.sum(pairs).alias("pairs")))


def near_repeats(incidents: DataFrame) -> DataFrame:
    """How much likelier than chance incidents of a category follow each other nearby and soon.

    `incidents` has category, street, block and date_occ. They are counted
    per block and day first, and pairs are counted from those counts, never
    listed. Chance is what distance in space and in time would give if they
    had nothing to do with each other.
    """
    day = F.unix_date("date_occ").alias("day")
    cells = materialize(incidents.dropna(subset=["category", "street", "block"]).groupBy("category", "street", "block", day)
                        .agg(F.count(F.lit(1)).alias("n")))

    def counted(*places: str) -> DataFrame:
        return cells.groupBy("category", "street", *places).agg(F.sum("n").alias("n"))

    blocks, weeks = {"blocks_apart": ("block", BLOCK_STEP)}, {"weeks_apart": ("day", DAY_STEP)}
    every = counted().groupBy("category").agg(F.sum(F.expr("n * (n - 1) div 2")).alias("all_pairs")).where("all_pairs > 0")
    steps = F.sequence(F.lit(0), F.lit(NEAR_STEPS - 1))
    grid = every.withColumn("blocks_apart", F.explode(steps)).withColumn("weeks_apart", F.explode(steps))
    for name, cell_counts, distance in (("near", counted("block"), blocks), ("soon", counted("day"), weeks), ("both", cells, blocks | weeks)):
        found = pairs_by_distance(cell_counts, distance).withColumnRenamed("pairs", name)
        grid = grid.join(found, ["category", *distance], "left")
    expected = F.coalesce("near", F.lit(0)).cast("double") * F.coalesce("soon", F.lit(0)) / F.col("all_pairs")
    rows = grid.select("category", "blocks_apart", "weeks_apart", F.coalesce("both", F.lit(0)).alias("n_pairs"), expected.alias("n_expected"))
    return rows.withColumn("risk_ratio", F.when(F.col("n_expected") > 0, F.col("n_pairs") / F.col("n_expected")))


def report_near_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near repeats per offence category, over staged incidents with street and block."""
    lookup = FeedSource(spark, source_dir).offence_codes.select(F.col("crm_cd").cast("int").alias("crm_cd"), "category")
    return near_repeats(with_street(located_incidents(spark, source_dir)).join(lookup, "crm_cd"))
