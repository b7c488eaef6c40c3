"""Physical plans: no Python in the hot path, pruned scans, bounded broadcasts."""

from __future__ import annotations

from blotter.plans import reports, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_plan_has_no_python_and_prunes_the_scan(spark, sf_small):
    stg = star.StarBuild(spark, sf_small).stg_lazy()
    text = _plan(stg)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "location" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "BroadcastHashJoin" in text


def test_top_one_per_report_is_limited_before_the_shuffle(spark, sf_small):
    text = _plan(star.StarBuild(spark, sf_small).stg_lazy())
    assert "WindowGroupLimit" in text and "Partial" in text


def test_fact_lookups_are_broadcast(spark, sf_small):
    build = star.StarBuild(spark, sf_small)
    text = _plan(build.fact)
    assert text.count("BroadcastHashJoin") >= 5
    assert all(build.dims.small.values())


def test_report_filters_reach_the_scan(spark, sf_small):
    feed = star.StarBuild(spark, sf_small).feed.source.incident_feed
    text = _plan(reports.repeated_lines(feed))
    assert "ReadSchema: struct<source_file:string,line_no:int>" in text


def test_a_day_range_reads_only_the_folders_of_its_months(spark, sf_small):
    text = _plan(reports.report_incidents_in_range(spark, sf_small, "2024-02-10,2024-03-02"))
    filters = text.split("PartitionFilters: [")[1].split("]")[0]
    assert "month_part" in filters and "202402" in filters and "202403" in filters
