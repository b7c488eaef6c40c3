"""Checks that pass on clean tables find defects made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.plans import checks, reports, star


@pytest.fixture(scope="module")
def dims(spark):
    stg = spark.createDataFrame([(1, "North", 110, "THEFT", 30, "M", "IC", "Open")],
                                "area int, area_name string, crm_cd int, crm_cd_desc string, vict_age int, vict_sex string, "
                                "status string, status_desc string")
    return star.build_dimensions(spark, stg)


@pytest.fixture(scope="module")
def fact(spark, dims):
    victim = dims.victim.first().victim_key
    return spark.createDataFrame(
        [("a", 1, 20240101, 1, 110, victim, "IC"), ("b", 2, 20240101, 9, 110, "nobody", "IC"),
         ("c", 3, 20240101, None, 110, victim, "ZZ"), ("d", 4, 19990101, 9, 110, victim, None)],
        "crime_id string, dr_no bigint, date_key int, area_key int, crime_type_key int, victim_key string, status_key string")


def test_referential_integrity_counts_missing_and_null_keys(fact, dims):
    found = {tuple(r) for r in checks.referential_integrity(fact, dims).collect()}
    assert found == {("Missing area keys", 3), ("Missing victim keys", 1)}


def test_orphans_are_listed_once_per_row_without_nulls(spark, fact, dims):
    cases = spark.createDataFrame([(1,), (7,), (7,), (None,)], "dr_no bigint")
    reports_staged = spark.createDataFrame([(1,)], "dr_no bigint")
    found = sorted(tuple(r) for r in checks.relationship_orphans(fact, dims, cases, reports_staged).collect())
    assert found == sorted([
        ("fact_crime", "area_key", "9"), ("fact_crime", "area_key", "9"), ("fact_crime", "victim_key", "nobody"),
        ("fact_crime", "status_key", "ZZ"), ("fact_crime", "date_key", "19990101"),
        ("case_updates", "dr_no", "7"), ("case_updates", "dr_no", "7")])


def test_future_dates_are_counted_per_day(spark):
    days = [dt.date(2027, 1, 1), dt.date(2027, 1, 2), dt.date(2027, 1, 2), dt.date(2030, 5, 5), None]
    stg = spark.createDataFrame([(d,) for d in days], "date_occ date")
    assert {tuple(r) for r in reports.future_dates(stg).collect()} == {(dt.date(2027, 1, 2), 2), (dt.date(2030, 5, 5), 1)}
