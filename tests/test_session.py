"""Intermediate results stored for several later steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.plans.incremental_jobs import fact_incremental_backfill
from blotter.plans.loading import GatedFeed
from blotter.session import materialize_packed


def test_packed_rows_keep_values_and_types(spark):
    rows = spark.range(5).select("id", F.when(F.col("id") > 1, F.array(F.lit("a"), F.lit(None))).alias("codes"),
                                 F.expr("timestamp_ntz'2024-01-01 08:00:00'").alias("at"))
    packed = materialize_packed(rows)
    assert packed.dtypes == rows.dtypes and packed.inputFiles()
    assert sorted(packed.collect()) == sorted(rows.collect())


def test_the_fact_of_all_runs_reads_packed_rows(spark, sf_small):
    feed = GatedFeed(spark, sf_small)
    raw = feed.raw_rows().join(feed.files.select("source_file", F.to_date("arrived_at").alias("run_date")), "source_file")
    assert all("/packed-" in path for path in fact_incremental_backfill(raw).inputFiles())
    assert fact_incremental_backfill(raw).inputFiles()
