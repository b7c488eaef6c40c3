"""Links between reports by their method codes, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from blotter.plans.patrol_reports import linked_by_method, report_methods, similar_methods


def code_sets(rng, n):
    """Made-up sets of codes, many of them a code more or less than another; a few long ones."""
    sets = set()
    while len(sets) < n:
        codes = set(rng.sample(range(60), rng.choice([3, 4, 5, 6, 7, 25])))
        for _ in range(4):
            sets.add(tuple(f"{c:04}" for c in sorted(codes)))
            codes = codes - {rng.choice(sorted(codes))} if len(codes) > 3 and rng.random() < 0.5 else codes | {rng.randrange(60)}
    return sorted(sets)


def matches(a, b):
    shared = len(set(a) & set(b))
    return shared >= 3 and 5 * shared >= 4 * len(set(a) | set(b))


def test_each_set_of_codes_is_compared_once_and_no_match_is_lost(spark):
    sets = code_sets(random.Random(1), 200)
    rows = spark.createDataFrame(list(enumerate(sets)), "method long, codes array<string>")
    found = sorted((r.method, r.other) for r in similar_methods(rows).collect())
    assert found == [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if matches(a, b)]


def test_reports_are_linked_as_by_all_pairs(spark):
    rng = random.Random(2)
    sets = code_sets(rng, 40)
    reports = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(120)), rng.choice(sets)) for k in range(400)]
    found = sorted(tuple(r) for r in linked_by_method(spark.createDataFrame(
        reports, "dr_no long, date_occ date, codes array<string>")).select("dr_no_a", "dr_no_b", "n_shared", "days_apart").collect())
    assert found == [(i, j, len(set(a) & set(b)), abs((d - e).days)) for i, d, a in reports for j, e, b in reports
                     if i < j and abs((d - e).days) <= 28 and matches(a, b)]


def test_codes_of_all_lines_of_a_report_form_one_set(spark):
    names = ["dr_no", "date_occ", "time_occ", "area", "area_name", "crm_cd", "crm_cd_desc", "vict_age", "vict_sex", "status", "status_desc"]
    lines = spark.createDataFrame([("1", "0300 0100"), ("1", "0100  0200"), ("2", " "), ("3", None)], "dr_no string, mocodes string")
    lines = lines.select("mocodes", "dr_no", *[F.lit("1").alias(c) for c in names[1:]])
    stg = spark.createDataFrame([(k, dt.date(2024, 1, k)) for k in (1, 2, 3, 4)], "dr_no long, date_occ date")
    assert [tuple(r) for r in report_methods(stg, lines).collect()] == [(1, dt.date(2024, 1, 1), ["0100", "0200", "0300"])]
