"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from blotter.plans import reports
from blotter.plans.loading import GatedFeed
from blotter.plans.star import StarBuild


def test_age_quantiles_fall_in_the_rank_window(spark, sf_small):
    stg = StarBuild(spark, sf_small).stg_lazy()
    got = {r["area"]: r for r in reports.age_quantiles(stg).collect()}
    ages = {}
    for r in stg.select("area", "vict_age").collect():
        ages.setdefault(r["area"], []).append(r["vict_age"])
    for area, values in ages.items():
        values.sort()
        n = len(values)
        assert got[area]["n_incidents"] == n
        for q, col in ((0.5, "p50_age"), (0.9, "p90_age")):
            exact = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            window = values[max(0, exact - 1 - slack):min(n, exact + slack)]
            assert got[area][col] in window


def test_distinct_reports_within_five_percent(spark, sf_small):
    raw = GatedFeed(spark, sf_small).raw_rows()
    got = reports.approx_reports_by_area_month(raw)
    exact = raw.groupBy("area", F.trunc("date_occ", "month").alias("month_start")).agg(
        F.count_distinct("dr_no").alias("exact"))
    rows = got.join(exact, ["area", "month_start"], "full_outer").collect()
    for r in rows:
        e, a = r["exact"], r["approx_reports"]
        assert e is not None and a is not None
        assert abs(a - e) <= 1 if e < 20 else abs(a - e) <= 0.05 * e
