"""File audit on made-up names and on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.plans.file_audit import audit_files, report_file_audit
from blotter.plans.file_audit_sql import FEED_FILE_AUDIT_SQL
from tests.compare import assert_same, duckdb_over


def test_names_contents_and_missing_numbers(spark):
    files = ["incidents_20240105_0000000.csv", "incidents_20240107_0000003.csv", "incidents_20240108_4.csv", "notes.txt"]
    feed = [(files[0], "2024-01-05"), (files[0], None), (files[1], "01/06/2024 12:00:00 AM"), (files[2], "2024-01-08")]
    arrived = dt.datetime(2024, 2, 1)
    got = audit_files(spark.createDataFrame(feed, "source_file string, date_rptd string"),
                      spark.createDataFrame([(f, arrived) for f in files], "source_file string, arrived_at timestamp_ntz"))
    rows = {(r.file_no, r.source_file): (list(r.problems), r.sound) for r in got.collect()}
    assert rows == {
        (0, files[0]): ([], "true"), (3, files[1]): (["day_differs"], "false"), (4, files[2]): (["misnamed"], "false"),
        (None, files[3]): (["misnamed", "empty"], "false"), (1, None): (["never_received"], "false"), (2, None): (["never_received"], "false")}


@pytest.mark.parametrize("folder", ["sf_small", "sf_medium", "odd"])
def test_same_as_sql(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same(report_file_audit(spark, source_dir), duckdb_over(source_dir), FEED_FILE_AUDIT_SQL)
