"""The daily fact runs: the set-based computation equals the run-by-run replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.plans import incremental_jobs as I
from blotter.plans.loading import GatedFeed
from blotter.plans.star import StarBuild
from blotter.sources.catalog import Warehouse


def _relabelled(spark, source_dir, folder) -> str:
    """The feed with made-up second labels for some rows of an area and a status."""
    feed = spark.read.parquet(f"{source_dir}/incident_feed.parquet")
    odd = F.crc32(F.concat("dr_no", "source_file")) % 40 == 0
    feed.withColumn("area_name", F.when((F.col("area") == "3") & odd, "Elsewhere").otherwise(F.col("area_name"))).withColumn(
        "status_desc", F.when((F.trim("status") == "AO") & odd, "Other word").otherwise(F.col("status_desc"))
    ).write.parquet(f"{folder}/incident_feed.parquet")
    for name in ("feed_files", "case_updates", "offence_codes"):
        spark.read.parquet(f"{source_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()))


class StoppingWarehouse(Warehouse):
    """Stops the second time it replaces parts of the fact, with half of them replaced."""

    replaced = 0

    def replace_partitions(self, df, qualified, emptied=()):
        self.replaced += qualified.endswith("fact_crime")
        if self.replaced == 2:
            super().replace_partitions(df.where("key_bucket < 8"), qualified)
            raise RuntimeError("stopped")
        return super().replace_partitions(df, qualified, emptied)


@pytest.mark.parametrize("labels", ["one", "several"])
def test_backfill_equals_run_by_run(spark, sf_small, tmp_path, labels):
    source_dir = sf_small if labels == "one" else _relabelled(spark, sf_small, tmp_path)
    names = {"dwh": f"dwh_{labels}", "stg": f"stg_{labels}", "audit": f"audit_{labels}"}
    feed = GatedFeed(spark, source_dir)
    runs = I.FactRuns(StoppingWarehouse(spark, databases=names), feed)
    runs.start()
    with pytest.raises(RuntimeError, match="stopped"):
        runs.continue_runs()
    warehouse = Warehouse(spark, databases=names)
    fact = _rows(I.FactRuns(warehouse, feed).continue_runs())
    assert _rows(I.incremental_fact(spark, source_dir)) == fact
    assert (len(set(fact)) < len(fact)) == (labels == "several")
    ledger = warehouse.read(warehouse.name("audit", "fact_runs"))
    assert ledger.where("finished").count() == ledger.count() == len(I.arrival_dates(feed))


def test_full_refresh_takes_in_late_reports(spark, sf_small):
    runs = I.FactRuns(Warehouse.from_session(spark), GatedFeed(spark, sf_small))
    runs.full_refresh()
    expected = _rows(StarBuild(spark, sf_small).fact)
    assert _rows(runs.continue_runs()) == expected
    assert _rows(I.fact_crime_incremental(spark, sf_small)) == _rows(I.incremental_fact(spark, sf_small)) != expected


def test_audits_agree(spark, sf_small):
    fact = I.incremental_fact(spark, sf_small)
    stg = StarBuild(spark, sf_small).stg
    missed = I.late_rows_missed(stg, fact)
    diff = I.table_diff(fact, StarBuild(spark, sf_small).fact)
    expected_side = diff.where("actual_or_expected = 'expected'").count()
    assert expected_side == missed.count()
    row = I.count_reconciliation(fact, stg).collect()[0]
    assert row["fact_count"] == fact.count() and row["stg_count"] == stg.count()
    assert row["difference"] == abs(row["fact_count"] - row["stg_count"])
