"""Type-2 histories against a brute-force replay and a hand-worked four-run case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import history as H
from blotter.plans import history_jobs as HJ
from blotter.sources.catalog import Warehouse
from tests.history_brute_force import history as brute_force_history

VARIANTS = {
    "timestamp": (HJ.TIMESTAMP, dict()),
    "check": (HJ.CHECK, dict(strategy="check")),
    "invalidate": (HJ.INVALIDATE, dict(invalidate=True)),
    "tombstones": (HJ.TOMBSTONES, dict(invalidate=True, tombstones=True)),
}


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _key(v, cols):
    return tuple(str(v.get(c)) for c in cols)


@pytest.mark.parametrize("folder, variant", [("sf0.001", v) for v in sorted(VARIANTS)]
                         + [("odd", "check"), ("odd", "tombstones")])
def test_history_matches_brute_force(spark, folder, variant):
    from tests.conftest import data_dir
    cfg, options = VARIANTS[variant]
    cu = spark.read.parquet(f"{data_dir(folder)}/case_updates.parquet")
    got = HJ.build_history(cu, cfg, f"history_{variant}_{folder.replace('.', '_')}",
                           Warehouse.from_session(spark))
    want = brute_force_history(_rows(cu), **options)
    cols = ["dr_no", "status", "status_desc", "updated_at", "version_id", "valid_from", "valid_to"]
    if cfg.tombstones:
        cols.append("is_deleted")
    assert sorted(_key(v, cols) for v in _rows(got)) == sorted(_key(v, cols) for v in want)


def test_new_column_joins_the_history(spark, sf_small):
    got = HJ.case_history_new_columns(spark, sf_small)
    assert got.columns[-1] == "unit"
    cu = spark.read.parquet(f"{sf_small}/case_updates.parquet")
    want = brute_force_history(_rows(cu), carry_from=HJ.UNIT_FROM)
    cols = ["dr_no", "status", "status_desc", "updated_at", "version_id", "valid_from", "valid_to", "unit"]
    assert sorted(_key(v, cols) for v in _rows(got)) == sorted(_key(v, cols) for v in want)


def test_sentinel_history_equals_timestamp_history(spark, sf_small):
    plain = HJ.case_history_timestamp(spark, sf_small)
    sentinel = HJ.case_history_open_sentinel(spark, sf_small)
    back = sentinel.select(*[c for c in sentinel.columns if c != "valid_until"],
                           F.when(F.col("valid_until") == F.lit(HJ.OPEN_SENTINEL).cast("timestamp_ntz"), None)
                           .otherwise(F.col("valid_until")).alias("valid_to"))
    assert sorted(back.collect()) == sorted(plain.select(*back.columns).collect())
    assert sentinel.where("valid_until IS NULL").count() == 0


def test_each_key_has_one_open_version_and_no_overlaps(spark, sf_small):
    hist = HJ.case_history_invalidate_deletes(spark, sf_small)
    assert hist.where("valid_to IS NULL").groupBy("dr_no").count().where("count > 1").count() == 0
    a, b = hist.alias("a"), hist.alias("b")
    overlaps = a.join(b, (F.col("a.dr_no") == F.col("b.dr_no")) & (F.col("a.version_id") != F.col("b.version_id"))
                      & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit("9999-01-01").cast("timestamp_ntz")))
                      & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit("9999-01-01").cast("timestamp_ntz"))))
    assert overlaps.count() == 0


def _run_four(spark, cfg):
    # Four made-up runs of a tiny source: id, tier, updated_at.
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    runs = [[(1, "a", t[0]), (2, None, t[0])], [(1, "b", t[1])], [(1, "b", t[1])],
            [(1, "b", t[1]), (2, None, t[0])]]
    history = None
    for run_time, rows in zip(t, runs):
        src = spark.createDataFrame(rows, "id int, tier string, updated_at timestamp_ntz")
        history = H.snapshot_step(history, src, run_time, cfg)
        history = spark.createDataFrame(history.collect(), history.schema)
        yield history.count()


@pytest.mark.parametrize("options, counts", [
    (dict(), [2, 3, 3, 3]),
    (dict(invalidate_deletes=True), [2, 3, 3, 4]),
    (dict(invalidate_deletes=True, tombstones=True), [2, 4, 4, 5]),
])
def test_four_runs(spark, options, counts):
    cfg = H.HistoryConfig(key=["id"], **options)
    assert list(_run_four(spark, cfg)) == counts


def test_status_as_of_and_durations(spark, sf_small):
    cu = spark.read.parquet(f"{sf_small}/case_updates.parquet")
    versions = brute_force_history(_rows(cu), invalidate=True)
    t = HJ.STATUS_AS_OF
    want = sorted((v["dr_no"], v["status"], v["version_id"]) for v in versions
                  if v["valid_from"] <= t and (v["valid_to"] is None or t < v["valid_to"]))
    got = sorted((r["dr_no"], r["status"], r["version_id"]) for r in HJ.case_status_as_of(spark, sf_small).collect())
    assert got == want
    plain = brute_force_history(_rows(cu))
    totals = {}
    for v in plain:
        end = v["valid_to"] or HJ.DURATIONS_AS_OF
        k = (v["dr_no"], v["status"])
        secs, n = totals.get(k, (0, 0))
        totals[k] = (secs + int((end - v["valid_from"]).total_seconds() // 1), n + 1)
    got = {(r["dr_no"], r["status"]): (r["seconds"], r["n_versions"])
           for r in HJ.case_status_durations(spark, sf_small).collect()}
    assert got == totals
