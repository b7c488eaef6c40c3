"""Streaming loads: one pass equals the batch load, and a restart adds nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from blotter.plans import loading, star
from blotter.session import checkpoint_dir, session_settings
from blotter.streaming import feed_stream as S


def _land(spark, sf_dir, landing, cond):
    feed = spark.read.parquet(f"{sf_dir}/incident_feed.parquet")
    files = spark.read.parquet(f"{sf_dir}/feed_files.parquet").where(cond).select("source_file")
    (feed.join(files, "source_file", "left_semi").select(*S.FEED_SCHEMA.fieldNames())
     .repartition(4, "source_file").write.mode("append").parquet(landing))


def test_stream_restarts_load_each_file_once(spark, sf_small):
    base = f"{checkpoint_dir(spark)}/test-stream-{uuid.uuid4().hex}"
    landing, ckpt = f"{base}/landing", f"{base}/checkpoint"
    files = spark.read.parquet(f"{sf_small}/feed_files.parquet")
    cut = F.col("arrived_at") < F.lit("2025-01-01").cast("timestamp_ntz")
    _land(spark, sf_small, landing, cut)
    S.stream_latest_report_state(spark, landing, files, f"{ckpt}-state")
    first = S.ingest_new_files(spark, landing, files, ckpt).count()
    again = S.ingest_new_files(spark, landing, files, ckpt).count()
    assert first == again
    _land(spark, sf_small, landing, ~cut)
    rows = S.ingest_new_files(spark, landing, files, ckpt)
    expected = loading.GatedFeed(spark, sf_small).raw_rows()
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, expected.collect()))
    state = S.stream_latest_report_state(spark, landing, files, f"{ckpt}-state")
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, star.StarBuild(spark, sf_small).stg.collect()))


def test_streams_with_their_own_checkpoints_do_not_disturb_each_other(spark, sf_small, sf_medium):
    base = f"{checkpoint_dir(spark)}/test-streams-{uuid.uuid4().hex}"
    jobs = (S.ingest_new_files, S.stream_area_daily_counts, S.stream_latest_report_state)
    first = {}
    for source in (sf_small, sf_medium):
        landing, files = f"{base}/{source.rsplit('/', 1)[-1]}", spark.read.parquet(f"{source}/feed_files.parquet")
        _land(spark, source, landing, F.lit(True))
        for job in jobs:
            first[source, job] = job(spark, landing, files, f"{landing}-{job.__name__}").count()
    assert first[sf_medium, S.ingest_new_files] == loading.GatedFeed(spark, sf_medium).raw_rows().count()
    assert first[sf_medium, S.stream_latest_report_state] == star.StarBuild(spark, sf_medium).stg.count()
    for source in (sf_small, sf_medium):
        landing, files = f"{base}/{source.rsplit('/', 1)[-1]}", spark.read.parquet(f"{source}/feed_files.parquet")
        for job in jobs:
            assert job(spark, landing, files, f"{landing}-{job.__name__}").count() == first[source, job] > 0


def test_lines_delivered_again_count_once(spark, sf_small):
    base = f"{checkpoint_dir(spark)}/test-again-{uuid.uuid4().hex}"
    landing, files = f"{base}/landing", spark.read.parquet(f"{sf_small}/feed_files.parquet")
    raw = loading.GatedFeed(spark, sf_small).raw_rows().dropDuplicates(["source_file", "line_no"])
    expected = sorted(map(tuple, raw.groupBy("area", "date_occ").count().collect()))
    early = F.col("arrived_at") < F.lit("2024-01-01").cast("timestamp_ntz")
    _land(spark, sf_small, landing, early)
    S.stream_area_daily_counts(spark, landing, files, f"{base}/counts")
    first = S.stream_latest_report_state(spark, landing, files, f"{base}/reports")
    paths = {r[0] for r in first.select(F.input_file_name()).distinct().collect()}
    _land(spark, sf_small, landing, early)
    again = S.stream_latest_report_state(spark, landing, files, f"{base}/reports")
    assert {r[0] for r in again.select(F.input_file_name()).distinct().collect()} == paths
    _land(spark, sf_small, landing, ~early)
    counts = S.stream_area_daily_counts(spark, landing, files, f"{base}/counts")
    assert sorted(map(tuple, counts.collect())) == expected


def test_state_of_reports_lies_on_disk_whatever_the_session_says(spark, sf_small):
    base, provider = f"{checkpoint_dir(spark)}/test-state-{uuid.uuid4().hex}", "spark.sql.streaming.stateStore.providerClass"
    _land(spark, sf_small, f"{base}/landing", F.lit(True))
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    with session_settings(spark, {provider: in_memory}):
        S.stream_latest_report_state(spark, f"{base}/landing", spark.read.parquet(f"{sf_small}/feed_files.parquet"), f"{base}/state")
        assert spark.conf.get(provider) == in_memory
    offsets = spark.read.text(f"{base}/state/reports/offsets/0").collect()
    assert any("RocksDBStateStoreProvider" in r[0] for r in offsets)
