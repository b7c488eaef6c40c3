"""Timestamps without zone stay the same wherever the process runs."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from blotter.functions.scalar import wall_clock
from blotter.operators.series import date_spine
from blotter.plans import history_jobs


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_literals_and_series_keep_the_clock(spark, new_york):
    moment = dt.datetime(2025, 1, 31, 23, 0)
    assert spark.range(1).select(wall_clock(moment)).first()[0] == moment
    assert date_spine(spark, "hour", moment, moment + dt.timedelta(hours=2)).first()[0] == moment


def test_histories_are_complete(spark, sf_small, new_york):
    assert history_jobs.case_history_timestamp(spark, sf_small).count() > 0
