"""Type-2 history tables (slowly changing dimensions) from periodic snapshots.

`snapshot_step` turns (history, one snapshot) into the next history. Only a
key's open version meets the snapshot: the join carries one row per key on
each side, and closed versions are read only to date a returning key's
previous departure. `change_set` labels inserts, updates and deletes over
all snapshots in a single pass per key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.scalar import version_time_text, wall_clock


@dataclass
class HistoryConfig:
    """How a history table detects change and what it records.

    strategy: 'timestamp' (a row changed when its open version's valid_from
    is strictly before the source's `updated_at`) or 'check' (any of
    `check_cols` differs null-safely; versions are stamped with the run
    time). `invalidate_deletes` closes versions of keys that leave the
    snapshot; `tombstones` also opens a flagged copy for each departure.
    `valid_to_current` replaces null as the end of open versions.
    """

    key: list[str]
    strategy: str = "timestamp"
    updated_at: str = "updated_at"
    check_cols: list[str] = field(default_factory=list)
    invalidate_deletes: bool = False
    tombstones: bool = False
    valid_to_current: dt.datetime | None = None
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    version_id: str = "version_id"
    is_deleted: str = "is_deleted"

    @property
    def closes_departures(self) -> bool:
        return self.invalidate_deletes or self.tombstones

    def meta_columns(self) -> list[str]:
        cols = [self.version_id, self.valid_from, self.valid_to]
        return cols + [self.is_deleted] if self.tombstones else cols


def _open_end(cfg: HistoryConfig) -> Column:
    if cfg.valid_to_current is None:
        return wall_clock(None)
    return wall_clock(cfg.valid_to_current)


def is_open(cfg: HistoryConfig) -> Column:
    """Open versions: a null end, or the sentinel end."""
    end = F.col(cfg.valid_to)
    if cfg.valid_to_current is None:
        return end.isNull()
    return end.isNull() | (end == wall_clock(cfg.valid_to_current))


def version_hash(parts: list[Column]) -> Column:
    return F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))


def _version_id(cfg: HistoryConfig, valid_from: Column) -> Column:
    return version_hash([F.col(k) for k in cfg.key] + [version_time_text(valid_from)])


def clean_snapshot(snapshot: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Drop exact repeats; split off keys listed with different values.

    Returns (clean rows, quarantined keys). A quarantined key's history is
    left untouched by the run. The count per key is combined map-side.
    """
    rows = snapshot.distinct()
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    quarantined = counts.where("__n > 1").select(*key)
    clean = rows.join(quarantined, key, "left_anti")
    return clean, quarantined


def first_versions(source: DataFrame, run_time: dt.datetime, cfg: HistoryConfig) -> DataFrame:
    """One open version per source row."""
    start = F.col(cfg.updated_at) if cfg.strategy == "timestamp" else wall_clock(run_time)
    out = source.select("*", start.alias(cfg.valid_from))
    out = out.withColumn(cfg.version_id, _version_id(cfg, F.col(cfg.valid_from)))
    out = out.withColumn(cfg.valid_to, _open_end(cfg))
    if cfg.tombstones:
        out = out.withColumn(cfg.is_deleted, F.lit("False"))
    return out.select(*source.columns, *cfg.meta_columns())


def add_new_columns(history: DataFrame, source: DataFrame, cfg: HistoryConfig) -> DataFrame:
    """Append source columns new to the history as its last columns (null in older versions)."""
    added = [f for f in source.schema.fields if f.name not in history.columns]
    if not added:
        return history
    return history.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])


def snapshot_step(history: DataFrame | None, source: DataFrame, run_time: dt.datetime,
                  cfg: HistoryConfig, quarantined: DataFrame | None = None) -> DataFrame:
    """The history after one snapshot run (see HistoryConfig)."""
    if history is None:
        return first_versions(source, run_time, cfg)
    history = add_new_columns(history, source, cfg)
    closed_rows = history.where(~is_open(cfg))
    changed = snapshot_changes(history.where(is_open(cfg)), closed_rows, source, run_time, cfg, quarantined)
    return closed_rows.unionByName(changed)


def snapshot_changes(open_rows: DataFrame, closed_rows: DataFrame, source: DataFrame, run_time: dt.datetime,
                     cfg: HistoryConfig, quarantined: DataFrame | None = None) -> DataFrame:
    """The versions a run writes: every version open before it (closed now or still
    open), the versions it opens and its tombstones.

    Closed versions are never rewritten; they are read only when departures
    are closed, to date a returning key's last departure.
    """
    history = open_rows
    data_cols = [c for c in history.columns if c not in cfg.meta_columns()]
    source = source.select(*[F.col(c) if c in source.columns else
                             F.lit(None).cast(history.schema[c].dataType).alias(c) for c in data_cols])
    key = cfg.key
    run = wall_clock(run_time)
    vf, vt, vid = cfg.valid_from, cfg.valid_to, cfg.version_id

    o = open_rows.select(*[F.col(k) for k in key],
                         F.struct(*[F.col(c) for c in history.columns]).alias("o"))
    s = source.select(*[F.col(k) for k in key], F.struct(*[F.col(c) for c in data_cols]).alias("s"))
    joined = o.join(s, key, "full_outer")
    if quarantined is not None:
        joined = joined.join(quarantined.select(*key, F.lit(True).alias("__quarantined")), key, "left")
    else:
        joined = joined.withColumn("__quarantined", F.lit(None).cast("boolean"))
    if cfg.closes_departures:
        # When a key returns with all versions closed, its last departure dates the new version.
        last_close = closed_rows.groupBy(*key).agg(F.max(vt).alias("__last_close"))
        joined = joined.join(last_close, key, "left")
    else:
        joined = joined.withColumn("__last_close", wall_clock(None))

    has_o, has_s = F.col("o").isNotNull(), F.col("s").isNotNull()
    quarantined_key = F.coalesce(F.col("__quarantined"), F.lit(False))
    tomb = F.col(f"o.{cfg.is_deleted}") == F.lit("True") if cfg.tombstones else F.lit(False)
    src_time = F.col(f"s.{cfg.updated_at}")
    if cfg.strategy == "timestamp":
        changed = has_o & has_s & ~tomb & (F.col(f"o.{vf}") < src_time)
        change_time = src_time
    else:
        diff = F.lit(False)
        for c in cfg.check_cols:
            diff = diff | ~F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
        changed = has_o & has_s & ~tomb & diff
        change_time = run
    departed = has_o & ~has_s & ~quarantined_key & ~tomb & F.lit(cfg.closes_departures)
    returning = has_s & ((has_o & tomb) | (~has_o & F.col("__last_close").isNotNull()))
    returning_close = F.when(has_o & tomb, F.col(f"o.{vf}")).otherwise(F.col("__last_close"))
    if cfg.strategy == "timestamp":
        returning_start = F.when(src_time > returning_close, src_time).otherwise(run)
        fresh_start = src_time
    else:
        returning_start = run
        fresh_start = run
    new_start = (F.when(changed, change_time).when(returning, returning_start)
                 .when(has_s & ~has_o, fresh_start))
    opens = has_s & (~has_o | changed | (has_o & tomb))
    close_at = (F.when(changed, change_time).when(departed, run)
                .when(has_o & tomb & has_s, returning_start))

    # Open versions after the run: unchanged ones keep their values, closed ones get an end.
    kept_open = joined.where(has_o).select(
        *[F.col(f"o.{c}").alias(c) for c in history.columns if c != vt],
        F.coalesce(close_at, F.col(f"o.{vt}")).alias(vt))
    kept_open = kept_open.select(*history.columns)

    new_versions = joined.where(opens).select(
        *[F.col(f"s.{c}").alias(c) for c in data_cols], new_start.alias(vf))
    new_versions = (new_versions.withColumn(vid, _version_id(cfg, F.col(vf)))
                    .withColumn(vt, _open_end(cfg)))
    if cfg.tombstones:
        new_versions = new_versions.withColumn(cfg.is_deleted, F.lit("False"))
    new_versions = new_versions.select(*history.columns)

    out = kept_open.unionByName(new_versions)
    if cfg.tombstones:
        stones = joined.where(departed).select(
            *[F.col(f"o.{c}").alias(c) for c in data_cols],
            version_hash([F.col(f"o.{vid}"), version_time_text(run)]).alias(vid),
            run.alias(vf), _open_end(cfg).alias(vt), F.lit("True").alias(cfg.is_deleted))
        out = out.unionByName(stones.select(*history.columns))
    return out


def change_set(snapshots: DataFrame, key: list[str], compare: list[str], snapshot_col: str,
               order: DataFrame) -> DataFrame:
    """(snapshot, key, action) for every snapshot after the first.

    `order` maps each snapshot time to its position (one small row per
    snapshot). Every key is compared with its latest known state; `compare`
    names the columns whose change counts. Exact repeats (over all of
    `snapshots`' columns) count once. A key listed with different values is
    quarantined in that snapshot: it gives no rows there, and the state
    known before carries over it.

    Per key the work is one row for each snapshot that lists it. A listing's
    known state is the key's last clean listing if only quarantined ones lie
    between them; otherwise the key was absent in between.
    """
    listed = (snapshots.distinct().groupBy(snapshot_col, *key)
              .agg(F.count(F.lit(1)).alias("__n"), F.any_value(F.struct(*compare)).alias("state"))
              .join(F.broadcast(order.select(snapshot_col, "pos")), snapshot_col))
    clean = F.col("__n") == 1
    by_key = Window.partitionBy(*key).orderBy("pos")
    before, through = by_key.rowsBetween(Window.unboundedPreceding, -1), by_key.rowsBetween(Window.unboundedPreceding, 0)
    clean_listing = F.when(clean, F.struct("pos", "state", F.row_number().over(by_key).alias("nth")))
    rows = listed.select(*key, "pos", clean.alias("clean"), "state", F.row_number().over(by_key).alias("nth"),
                         clean_listing.alias("listing"), F.lead("pos").over(by_key).alias("next"))
    rows = (rows.withColumn("prev", F.last("listing", ignorenulls=True).over(before))
            .withColumn("last", F.last("listing", ignorenulls=True).over(through)))
    # Listings in between are all quarantined; as many of them as positions leave no absence.
    had_state = F.coalesce(F.col("pos") - F.col("prev.pos") == F.col("nth") - F.col("prev.nth"), F.lit(False))
    has_state = F.coalesce(F.col("pos") - F.col("last.pos") == F.col("nth") - F.col("last.nth"), F.lit(False))
    diff = F.lit(False)
    for c in compare:
        diff = diff | ~F.col(f"state.{c}").eqNullSafe(F.col(f"prev.state.{c}"))
    here, after = F.col("pos"), F.col("pos") + 1
    left = has_state & (after < order.count()) & (F.col("next").isNull() | (F.col("next") > after))
    later = F.col("clean") & (here > 0)
    actions = F.filter(F.array(
        F.when(later & (~had_state | diff), F.struct(here.alias("pos"), F.lit("insert").alias("action"))),
        F.when(later & had_state & diff, F.struct(here.alias("pos"), F.lit("update").alias("action"))),
        F.when(left, F.struct(after.alias("pos"), F.lit("delete").alias("action")))), lambda a: a.isNotNull())
    labelled = rows.select(*key, F.inline(actions))
    return labelled.join(F.broadcast(order.select(snapshot_col, "pos")), "pos").select(snapshot_col, *key, "action")


def as_of(history: DataFrame, cfg: HistoryConfig, moment: dt.datetime) -> DataFrame:
    """Versions valid at `moment`: valid_from <= moment < valid_to (open versions included)."""
    t = wall_clock(moment)
    return history.where((F.col(cfg.valid_from) <= t) & (is_open(cfg) | (t < F.col(cfg.valid_to))))


def durations(history: DataFrame, cfg: HistoryConfig, group: list[str], as_of_time: dt.datetime) -> DataFrame:
    """Whole seconds spent per group, open versions closed at `as_of_time`."""
    end = F.when(is_open(cfg), wall_clock(as_of_time)).otherwise(F.col(cfg.valid_to))
    seconds = F.timestamp_diff("SECOND", F.col(cfg.valid_from), end)
    return history.groupBy(*group).agg(F.sum(seconds).cast("bigint").alias("seconds"),
                                       F.count(F.lit(1)).alias("n_versions"))
