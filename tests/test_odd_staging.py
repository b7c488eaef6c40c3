"""Staging and the star over the odd tables' dirty lines.

On the odd tables every file fails the gate, so these tests first derive a
feed whose files pass: lines with a null critical value or a date outside
the accepted range are dropped and every file gets a full header. The
remaining lines keep their nulls, repeats, padded codes and revisions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.functions.scalar import parse_feed_date
from blotter.plans import reports, reports_sql, star_sql, warehouse_jobs
from blotter.plans.checks import run_mart_rule_checks, run_staging_rule_checks
from blotter.plans.checks_sql import MART_RULE_CHECKS_SQL, STAGING_RULE_CHECKS_SQL
from blotter.sources.feed import OPTIONAL_HEADERS, REQUIRED_HEADERS
from tests.compare import assert_same, duckdb_over


@pytest.fixture(scope="module")
def accepted_odd(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-accepted")
    feed = spark.read.parquet(f"{odd}/incident_feed.parquet")
    d = parse_feed_date("date_occ")
    kept = feed.where(F.col("dr_no").isNotNull() & F.col("date_occ").isNotNull() & F.col("area").isNotNull()
                      & F.col("crm_cd").isNotNull() & d.isNotNull()
                      & d.between(F.lit("2020-01-01").cast("date"), F.lit("2027-01-01").cast("date")))
    kept.write.parquet(f"{folder}/incident_feed.parquet")
    header = F.array(*[F.lit(h) for h in (*REQUIRED_HEADERS, *OPTIONAL_HEADERS)])
    spark.read.parquet(f"{odd}/feed_files.parquet").withColumn("header", header) \
        .write.parquet(f"{folder}/feed_files.parquet")
    for name in ("case_updates", "offence_codes"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


CASES = {
    "stg_crime": (warehouse_jobs.build_staging, star_sql.STG_CRIME_SQL),
    "fact_crime": (warehouse_jobs.build_fact, star_sql.FACT_CRIME_SQL),
    "dim_victim": (warehouse_jobs.build_dim_victim, star_sql.DIM_VICTIM_SQL),
    "dim_status": (warehouse_jobs.build_dim_status, star_sql.DIM_STATUS_SQL),
    "staging_rules": (run_staging_rule_checks, STAGING_RULE_CHECKS_SQL),
    "mart_rules": (run_mart_rule_checks, MART_RULE_CHECKS_SQL),
    "addresses": (reports.report_incident_addresses, reports_sql.INCIDENT_ADDRESSES_SQL),
    "revisions": (reports.report_revision_summary, reports_sql.REPORT_REVISION_SUMMARY_SQL),
    "trail": (reports.report_status_trail, reports_sql.REPORT_STATUS_TRAIL_SQL),
    "dropped": (reports.report_row_accounting, reports_sql.DROPPED_ROWS_BY_REASON_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_lines_through_the_star(spark, accepted_odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, accepted_odd), duckdb_over(accepted_odd), sql)


def test_odd_feed_still_has_dirty_lines(spark, accepted_odd):
    feed = spark.read.parquet(f"{accepted_odd}/incident_feed.parquet")
    assert feed.where(F.col("vict_sex").isNull()).count() > 0
    assert feed.groupBy("source_file", "line_no").count().where("count > 1").count() > 0
