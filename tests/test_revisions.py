"""Reports followed from one delivered line to the next."""

from __future__ import annotations

import datetime as dt

from blotter.plans.patrol_reports import field_changes
from blotter.plans.reports import status_trail
from blotter.plans.loading import RAW_SCHEMA

#: file, line, status and area of one report's lines, in order of arrival; file b arrived before a.
DELIVERED = [("b", 2, "IC", 1), ("b", 5, "IC", 2), ("b", 7, "IC", 2), ("a", 3, "AA", 2), ("a", 4, "IC", 2), ("c", 2, "IC", 2)]
COLUMNS = ", ".join(f"{name} {kind}" for name, kind in RAW_SCHEMA)


def tables(spark):
    """Every line twice, and a report with a single line."""
    def line(dr_no, file, number, status, area):
        return (dr_no, dt.date(2024, 1, 1), 800, area, "A", 510, "B", 30, "F", status, "C", file, number)

    lines = [line(1, *d) for d in DELIVERED] + [line(2, "a", 9, "IC", 1)]
    files = [("a", dt.datetime(2024, 1, 3)), ("b", dt.datetime(2024, 1, 2)), ("c", dt.datetime(2024, 1, 4))]
    return (spark.createDataFrame(lines * 2, COLUMNS),
            spark.createDataFrame(files, "source_file string, arrived_at timestamp_ntz"))


def test_each_line_is_compared_with_the_one_delivered_before(spark):
    found = sorted(tuple(r) for r in field_changes(*tables(spark)).collect())
    assert found == [(1, "a", 3, "status", "IC", "AA"), (1, "a", 4, "status", "AA", "IC"), (1, "b", 5, "area", "1", "2")]


def test_trail_collapses_repeats_and_copies(spark):
    assert sorted(tuple(r) for r in status_trail(*tables(spark)).collect()) == [(1, ["IC", "AA", "IC"], 2), (2, ["IC"], 0)]


def test_lines_are_moved_once_per_file_and_once_per_report(spark):
    for plan in (field_changes(*tables(spark)), status_trail(*tables(spark))):
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert text.count("Exchange hashpartitioning(dr_no") == 2, text
