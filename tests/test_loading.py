"""The load gate and typed raw rows on made-up feed lines and files."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.plans import loading
from blotter.sources.feed import FEED_VALUE_COLUMNS, REQUIRED_HEADERS

COLUMNS = list(FEED_VALUE_COLUMNS) + ["source_file", "line_no"]


def _line(file, no, **values):
    base = dict(dr_no="1", date_rptd=None, date_occ="2024-01-02", time_occ="845", area="1", area_name="A",
                crm_cd="110", crm_cd_desc="THEFT", vict_age="30", vict_sex="M", premis_desc=None,
                weapon_desc=None, status="IC", status_desc="Open", location=None, mocodes=None)
    base.update(values)
    return tuple(base[c] for c in FEED_VALUE_COLUMNS) + (file, no)


def _frames(spark, lines, headers):
    feed = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in FEED_VALUE_COLUMNS)
                                 + ", source_file string, line_no int")
    files = spark.createDataFrame([(f, dt.datetime(2024, 1, 3), h) for f, h in headers.items()],
                                  "source_file string, arrived_at timestamp_ntz, header array<string>")
    return feed, files


def test_gates(spark):
    full = list(REQUIRED_HEADERS)
    lines = [
        _line("ok.csv", 2), _line("ok.csv", 3, vict_sex=None, date_occ="2019-01-01"),
        _line("noarea.csv", 2, area=None),
        _line("nulls.csv", 2, dr_no=None),
        _line("baddate.csv", 2, date_occ="2024/01/02"),
        _line("old.csv", 2, date_occ="12/31/2019 12:00:00 AM"),
        _line("future.csv", 2, date_occ="2027-01-02"),
    ]
    headers = {f: full for f in ("ok.csv", "nulls.csv", "baddate.csv", "old.csv", "future.csv", "empty.csv")}
    headers["noarea.csv"] = [h for h in full if h != "AREA"]
    feed, files = _frames(spark, lines, headers)
    gate = {r["source_file"]: r for r in loading.feed_load_gate(feed, files).collect()}
    assert gate["ok.csv"]["accepted"] and gate["ok.csv"]["min_date"] == dt.date(2024, 1, 2)
    assert gate["empty.csv"]["accepted"] and gate["empty.csv"]["n_rows"] == 0
    assert not gate["noarea.csv"]["header_ok"]
    assert gate["nulls.csv"]["null_critical"] == 1 and not gate["nulls.csv"]["accepted"]
    assert gate["baddate.csv"]["bad_dates"] == 1 and not gate["baddate.csv"]["accepted"]
    assert not gate["old.csv"]["accepted"] and not gate["future.csv"]["accepted"]
    reasons = {r["source_file"]: r["failed_gate"] for r in loading.rejected_files(
        loading.feed_load_gate(feed, files)).collect()}
    assert reasons == {"noarea.csv": "header", "nulls.csv": "critical_nulls", "baddate.csv": "date_format",
                       "old.csv": "date_range", "future.csv": "date_range"}


def test_non_integer_text_fails_only_in_accepted_files(spark):
    full = list(REQUIRED_HEADERS)
    feed, files = _frames(spark, [_line("a.csv", 2), _line("b.csv", 2, dr_no=None, vict_age="3x")],
                          {"a.csv": full, "b.csv": full})
    gate = loading.feed_load_gate(feed, files)
    rows = loading.typed_raw_rows(loading.accepted_lines(feed, gate, 10)).collect()
    assert [r["source_file"] for r in rows] == ["a.csv"]
    feed, files = _frames(spark, [_line("c.csv", 2, area="+7"), _line("c.csv", 3, time_occ=" 845")],
                          {"c.csv": full})
    gate = loading.feed_load_gate(feed, files)
    with pytest.raises(Exception, match="non-integer text"):
        loading.typed_raw_rows(loading.accepted_lines(feed, gate, 10)).collect()


def test_copies_are_kept(spark):
    full = list(REQUIRED_HEADERS)
    feed, files = _frames(spark, [_line("a.csv", 2), _line("a.csv", 2), _line("a.csv", 3, area_name=None)],
                          {"a.csv": full})
    gate = loading.feed_load_gate(feed, files)
    rows = loading.typed_raw_rows(loading.accepted_lines(feed, gate, 10)).collect()
    assert len(rows) == 2 and rows[0]["dr_no"] == 1 and rows[0]["time_occ"] == 845


def test_text_that_is_no_integer_fails_without_a_gate(spark):
    lines = spark.createDataFrame([_line("f.csv", 2, area="one")], ", ".join(f"{c} string" for c in COLUMNS[:-1]) + ", line_no int")
    with pytest.raises(Exception, match="non-integer text"):
        loading.typed_raw_rows(lines).collect()
