"""Case-status history from the monthly open-case snapshots.

Each snapshot is one run: its rows are cleaned (exact repeats once, keys
listed with different values quarantined) and folded into the history,
which is stored after every run. The stored table is read back as the next
run's input, so lineage never grows across runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.scalar import wall_clock
from blotter.operators import history as H
from blotter.session import materialize
from blotter.sources.catalog import Warehouse
from blotter.sources.feed import FeedSource

CASE_KEY = ["dr_no"]
CASE_COLUMNS = ["dr_no", "status", "status_desc", "updated_at"]
#: Snapshots from this time on carry the unit column.
UNIT_FROM = dt.datetime(2026, 1, 31, 23, 0)
#: Open versions end at this time in the sentinel variant.
OPEN_SENTINEL = dt.datetime(9999, 12, 31)
STATUS_AS_OF = dt.datetime(2026, 6, 30, 12, 0)
DURATIONS_AS_OF = dt.datetime(2027, 1, 1)

TIMESTAMP = H.HistoryConfig(key=CASE_KEY)
CHECK = H.HistoryConfig(key=CASE_KEY, strategy="check", check_cols=["status", "status_desc"])
INVALIDATE = H.HistoryConfig(key=CASE_KEY, invalidate_deletes=True)
TOMBSTONES = H.HistoryConfig(key=CASE_KEY, invalidate_deletes=True, tombstones=True)
SENTINEL = H.HistoryConfig(key=CASE_KEY, valid_to_current=OPEN_SENTINEL, valid_to="valid_until")


def snapshot_times(case_updates: DataFrame) -> list[dt.datetime]:
    """The distinct snapshot times, ascending (one small row each)."""
    return [r[0] for r in case_updates.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]


#: Partition column of stored histories: 'open', or the run that closed the version.
CLOSED_IN = "closed_in"


def _closed_in(cfg: H.HistoryConfig, run_time: dt.datetime) -> F.Column:
    return F.when(H.is_open(cfg), F.lit("open")).otherwise(F.lit(f"run-{run_time:%Y%m%d%H%M%S}"))


def add_snapshot(warehouse: Warehouse, name: str, snapshot: DataFrame, run_time: dt.datetime, cfg: H.HistoryConfig,
                 create: bool = False, report: bool = False) -> DataFrame | None:
    """Fold one snapshot into a stored history; with `report`, return the versions it opened or closed.

    The table is partitioned by `closed_in`: the open versions, and one
    partition per run holding the versions that run closed. A run reads the
    open partition, and the closed ones only to date returning keys, and
    writes back only the open partition and its own closed partition in one
    commit; closed history is never rewritten, and a repeated run changes
    nothing. A source column new to the history rewrites it once, adding the
    column. `create` starts the history anew.
    """
    clean, quarantined = H.clean_snapshot(snapshot, cfg.key)
    if create:
        rows = H.first_versions(clean, run_time, cfg).withColumn(CLOSED_IN, _closed_in(cfg, run_time))
        stored = warehouse.replace_table(rows, name, partition_by=[CLOSED_IN])
        return stored.drop(CLOSED_IN).withColumn("change", F.lit("opened")) if report else None
    stored = warehouse.read(name)
    widened = any(c not in stored.columns for c in clean.columns)
    if widened:
        stored = H.add_new_columns(stored, clean, cfg)
        stored = stored.select(*[c for c in stored.columns if c != CLOSED_IN], CLOSED_IN)
    open_rows = stored.where(F.col(CLOSED_IN) == "open").drop(CLOSED_IN)
    closed_rows = stored.where(F.col(CLOSED_IN) != "open").drop(CLOSED_IN)
    changes = H.snapshot_changes(open_rows, closed_rows, clean, run_time, cfg, quarantined)
    labelled = materialize(changes.withColumn(CLOSED_IN, _closed_in(cfg, run_time)))
    is_open = F.col(CLOSED_IN) == "open"
    changed = None
    if report:
        opened = labelled.where(is_open).join(open_rows.select(cfg.version_id), cfg.version_id, "left_anti")
        changed = materialize(opened.withColumn("change", F.lit("opened")).unionByName(
            labelled.where(~is_open).withColumn("change", F.lit("closed"))).drop(CLOSED_IN))
    if widened:
        warehouse.replace_table(stored.where(~is_open).unionByName(labelled), name, partition_by=[CLOSED_IN])
    else:
        warehouse.replace_partitions(labelled, name, emptied=[f"{CLOSED_IN}=open"])
    return changed


def _snapshot(case_updates: DataFrame, run_time: dt.datetime, columns: list[str]) -> DataFrame:
    return case_updates.where(F.col("snapshot_at") == wall_clock(run_time)).select(*columns)


def build_history(case_updates: DataFrame, cfg: H.HistoryConfig, table: str, warehouse: Warehouse,
                  unit_from: dt.datetime | None = None) -> DataFrame:
    """Start a history and run every snapshot in order, storing the history after each run."""
    warehouse.ensure_databases()
    name = warehouse.name("dwh", table)
    for i, run_time in enumerate(snapshot_times(case_updates)):
        columns = CASE_COLUMNS + (["unit"] if unit_from is not None and run_time >= unit_from else [])
        add_snapshot(warehouse, name, _snapshot(case_updates, run_time, columns), run_time, cfg, create=i == 0)
    return warehouse.read(name).drop(CLOSED_IN)


def _history(spark, source_dir, cfg, table, unit_from=None):
    return build_history(FeedSource(spark, source_dir).case_updates, cfg, table,
                         Warehouse.from_session(spark), unit_from)


def case_history_timestamp(spark, source_dir):
    return _history(spark, source_dir, TIMESTAMP, "case_history_timestamp")


def case_history_check(spark, source_dir):
    return _history(spark, source_dir, CHECK, "case_history_check")


def case_history_invalidate_deletes(spark, source_dir):
    return _history(spark, source_dir, INVALIDATE, "case_history_invalidate")


def case_history_add_snapshot(spark, source_dir):
    """Add the latest snapshot to the history stored after all earlier ones; the versions it opened or closed."""
    case_updates = FeedSource(spark, source_dir).case_updates
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    latest = snapshot_times(case_updates)[-1:]
    if not latest:
        return H.first_versions(case_updates.select(*CASE_COLUMNS), DURATIONS_AS_OF, INVALIDATE).select(
            F.lit("opened").alias("change"), "*")
    earlier = case_updates.where(F.col("snapshot_at") < wall_clock(latest[0]))
    starts_empty = earlier.limit(1).count() == 0
    if not starts_empty:
        build_history(earlier, INVALIDATE, "case_history_current", warehouse)
    changed = add_snapshot(warehouse, warehouse.name("dwh", "case_history_current"),
                           _snapshot(case_updates, latest[0], CASE_COLUMNS), latest[0], INVALIDATE,
                           create=starts_empty, report=True)
    return changed.select("change", *CASE_COLUMNS, *INVALIDATE.meta_columns())


def case_history_tombstones(spark, source_dir):
    return _history(spark, source_dir, TOMBSTONES, "case_history_tombstones")


def case_history_open_sentinel(spark, source_dir):
    return _history(spark, source_dir, SENTINEL, "case_history_sentinel")


def case_history_new_columns(spark, source_dir):
    return _history(spark, source_dir, TIMESTAMP, "case_history_units", unit_from=UNIT_FROM)


def case_change_set(spark, source_dir):
    """insert / update / delete per case between consecutive snapshots."""
    cu = FeedSource(spark, source_dir).case_updates
    times = snapshot_times(cu)
    order = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "snapshot_at timestamp_ntz, pos int")
    return H.change_set(cu.select("snapshot_at", *CASE_COLUMNS), CASE_KEY, ["status", "status_desc"],
                        "snapshot_at", order).select("snapshot_at", "dr_no", "action")


def case_snapshot_key_check(spark, source_dir):
    """Keys listed more than once in one snapshot; conflicting when the rows differ."""
    cu = FeedSource(spark, source_dir).case_updates
    return (cu.groupBy("snapshot_at", "dr_no")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*cu.columns)).alias("n_versions"))
            .where("n_rows > 1")
            .select("snapshot_at", "dr_no", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting")))


def case_status_as_of(spark, source_dir):
    history = case_history_invalidate_deletes(spark, source_dir)
    return H.as_of(history, INVALIDATE, STATUS_AS_OF).select("dr_no", "status", "status_desc", "version_id")


def case_status_durations(spark, source_dir):
    history = case_history_timestamp(spark, source_dir)
    return H.durations(history, TIMESTAMP, ["dr_no", "status"], DURATIONS_AS_OF)
