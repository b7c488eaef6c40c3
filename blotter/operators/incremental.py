"""Incremental strategies and schema-change policies as pure functions.

Parquet tables in the built-in catalog cannot be updated in place, so each
strategy returns new content from `(target, source)`. Deletes are anti joins
against the source's distinct keys, so the source side shuffles one row per
key, and target rows never meet each other.

A table can be stored in parts, such as buckets of its key or months. A batch
then reads and replaces only the parts it can change; the files of all others
stay where they are. Without parts the whole table is rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.session import materialize
from blotter.sources.catalog import Warehouse

# ---------------------------------------------------------------------------
# Strategies
# ---------------------------------------------------------------------------


def incremental_append(target: DataFrame, source: DataFrame) -> DataFrame:
    """Every target row and every source row, matched by column name."""
    return target.unionByName(source)


def _keys(key) -> list[str]:
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


def incremental_delete_insert(target: DataFrame, source: DataFrame, key=None,
                              predicate: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Delete target rows whose key occurs in the source (and that meet the
    predicate), then insert every source row, copies included.

    Null keys never match, so target rows with a null key stay. Without a
    key this is an append.
    """
    keys = _keys(key)
    if not keys:
        return incremental_append(target, source)
    matched = (source.select(*keys).dropna(how="any", subset=keys).distinct()
               .withColumn("__in_source", F.lit(True)))
    tagged = target.join(matched, keys, "left")
    drop = F.coalesce(F.col("__in_source"), F.lit(False))
    if predicate is not None:
        drop = drop & F.coalesce(predicate(tagged), F.lit(False))
    kept = tagged.where(~drop).select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


class MergeConflictError(RuntimeError):
    """Several source rows match one target row."""


def _update_columns(target_cols: list[str], keys: list[str], update_columns, exclude_columns) -> list[str]:
    if update_columns and exclude_columns:
        raise ValueError("give update_columns or exclude_columns, not both")
    lower = {c.lower(): c for c in target_cols}
    if update_columns:
        missing = [c for c in update_columns if c.lower() not in lower]
        if missing:
            raise ValueError(f"unknown update columns: {missing}")
        return [lower[c.lower()] for c in update_columns]
    if exclude_columns:
        excluded = {c.lower() for c in exclude_columns}
        return [c for c in target_cols if c.lower() not in excluded]
    return list(target_cols)


def incremental_merge(target: DataFrame, source: DataFrame, key=None, update_columns=None,
                      exclude_columns=None, null_safe: bool = False,
                      predicate: Callable[[Callable, Callable], Column] | None = None,
                      check_conflicts: bool = True) -> DataFrame:
    """Update matched target rows and insert unmatched source rows.

    A single key may match null-safely; composite keys use plain equality.
    `update_columns` lists the columns a match updates (case-insensitive),
    `exclude_columns` the ones it keeps; the default updates all. The
    predicate, a function of (target column, source column) accessors, is
    part of the match: rows it leaves out are neither updated nor in
    conflict. Several source rows matching one target row fail the merge. Without a key this is an append.
    """
    keys = _keys(key)
    if not keys:
        return incremental_append(target, source)
    cols = target.columns
    updated = set(_update_columns(cols, keys, update_columns, exclude_columns))
    single_null_safe = null_safe and len(keys) == 1
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in cols], F.lit(True).alias("s__present"))
    cond = None
    for k in keys:
        tk, sk = F.col(f"t__{k}"), F.col(f"s__{k}")
        eq = tk.eqNullSafe(sk) if single_null_safe else (tk == sk)
        cond = eq if cond is None else cond & eq
    if predicate is not None:
        cond = cond & predicate(lambda c: F.col(f"t__{c}"), lambda c: F.col(f"s__{c}"))
    if check_conflicts:
        repeated = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
            *[F.col(k).alias(f"r__{k}") for k in keys])
        same = None
        for k in keys:
            eq = F.col(f"s__{k}").eqNullSafe(F.col(f"r__{k}"))
            same = eq if same is None else same & eq
        matches = t.withColumn("t__row", F.monotonically_increasing_id()).join(s.join(repeated, same, "left_semi"), cond)
        if matches.groupBy("t__row").count().where("count > 1").limit(1).count() > 0:
            raise MergeConflictError("several source rows match one target row")
    joined = t.join(s, cond, "full_outer")
    both = F.col("t__present") & F.col("s__present")
    out = []
    for c in cols:
        if c in updated:
            value = (F.when(both, F.col(f"s__{c}")).when(F.col("t__present"), F.col(f"t__{c}"))
                     .otherwise(F.col(f"s__{c}")))
        else:
            value = F.when(F.col("t__present"), F.col(f"t__{c}")).otherwise(F.col(f"s__{c}"))
        out.append(value.alias(c))
    return joined.select(*out)


def incremental_insert_overwrite(target: DataFrame, source: DataFrame,
                                 predicate: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Delete target rows meeting the predicate (all rows without one), then insert the source.

    Rows where the predicate is null stay.
    """
    if predicate is None:
        return source.select(*target.columns)
    kept = target.where(~F.coalesce(predicate(target), F.lit(False)))
    return kept.unionByName(source.select(*target.columns))


# ---------------------------------------------------------------------------
# Schema-change policies
# ---------------------------------------------------------------------------


class SchemaChangeError(RuntimeError):
    """A batch's columns differ from the target's and the policy refuses it."""


def schema_changes(target_schema: StructType, source_schema: StructType) -> list[tuple[str, str]]:
    """(column_name, change) per differing column: added, removed or retyped.

    Names compare case-insensitively, types exactly.
    """
    t = {f.name.lower(): f for f in target_schema.fields}
    s = {f.name.lower(): f for f in source_schema.fields}
    out = []
    for name, f in s.items():
        if name not in t:
            out.append((f.name, "added"))
        elif t[name].dataType != f.dataType:
            out.append((f.name, "retyped"))
    for name, f in t.items():
        if name not in s:
            out.append((f.name, "removed"))
    return out


def schema_change_ignore(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the target's columns: drop new source columns, cast to the target's types.

    A target column missing from the source fails.
    """
    lower = {c.lower(): c for c in source.columns}
    missing = [f.name for f in target.schema.fields if f.name.lower() not in lower]
    if missing:
        raise SchemaChangeError(f"source lacks target columns: {missing}")
    aligned = source.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                              for f in target.schema.fields])
    return target, aligned


def schema_change_fail(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Refuse any added, removed or retyped column, naming them."""
    changes = schema_changes(target.schema, source.schema)
    if changes:
        raise SchemaChangeError("; ".join(f"{c} {k}" for c, k in changes))
    return target, source.select(*target.columns)


def schema_change_append_columns(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Target columns, then the source's new ones in source order; missing values are null."""
    t_lower = {c.lower() for c in target.columns}
    s_lower = {c.lower(): c for c in source.columns}
    added = [f for f in source.schema.fields if f.name.lower() not in t_lower]
    new_target = target.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    source_cols = []
    for f in target.schema.fields:
        if f.name.lower() in s_lower:
            source_cols.append(F.col(s_lower[f.name.lower()]).cast(f.dataType).alias(f.name))
        else:
            source_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    source_cols += [F.col(f.name) for f in added]
    return new_target, source.select(*source_cols)


def schema_change_sync_columns(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Make the target's columns exactly the source's: drop, add (null) and cast old rows."""
    t_lower = {c.lower(): c for c in target.columns}
    cols = []
    for f in source.schema.fields:
        if f.name.lower() in t_lower:
            cols.append(F.col(t_lower[f.name.lower()]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols), source


SCHEMA_POLICIES = {
    "ignore": schema_change_ignore,
    "fail": schema_change_fail,
    "append_new_columns": schema_change_append_columns,
    "sync_all_columns": schema_change_sync_columns,
}


def apply_schema_policy(policy: str, target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align target and source under a policy; an unknown policy behaves as 'ignore'."""
    return SCHEMA_POLICIES.get(policy, schema_change_ignore)(target, source)


# ---------------------------------------------------------------------------
# High-water mark
# ---------------------------------------------------------------------------


def high_water_mark(fact: DataFrame, dim_date: DataFrame, floor: dt.date = dt.date(1900, 1, 1)) -> dt.date:
    """Latest calendar date over the fact's rows (their date_key joined to the calendar).

    One aggregate row is collected: the value becomes a literal in the next
    filter, so it can prune partitions.
    """
    row = (fact.select("date_key").join(F.broadcast(dim_date.select("date_key", "full_date")), "date_key")
           .agg(F.max("full_date").alias("m")).collect()[0])
    return row["m"] or floor


def rows_after_mark(rows: DataFrame, column: str, mark: dt.date) -> DataFrame:
    """Rows strictly later than the mark."""
    return rows.where(F.col(column) > F.lit(mark))


# ---------------------------------------------------------------------------
# Tables stored in parts
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Parts:
    """How a table is divided: `column` holds the part of each row, which the SQL expression `value` gives from its other columns.

    Values are whole numbers, few enough to list, and never null.
    """

    column: str
    value: str

    def split(self, rows: DataFrame) -> DataFrame:
        """The rows with their part as last column, those of a part together unless it is too large for one task."""
        return rows.withColumn(self.column, F.expr(self.value).cast("int")).hint("rebalance", self.column)

    def of(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(F.expr(self.value).cast("int")).distinct().collect()}


def key_buckets(*key: str, count: int = 16) -> Parts:
    """Parts by a hash of the key: rows of one key share a bucket. Size `count` for a few gigabytes a bucket."""
    return Parts("key_bucket", f"pmod(xxhash64({', '.join(key)}), {count})")


def month_parts(date_col: str) -> Parts:
    """Parts by month of a date, as YYYYMM; rows without a date are in part 0."""
    return Parts("month_part", f"coalesce(year({date_col}) * 100 + month({date_col}), 0)")


def month_key_parts(key_col: str) -> Parts:
    """Parts by month of a date key YYYYMMDD; rows without one are in part 0."""
    return Parts("month_part", f"coalesce({key_col} div 100, 0)")


def touched_parts(target: DataFrame, source: DataFrame, parts: Parts, strategy: str, options: dict) -> set[int]:
    """Parts of the target that the source's rows can change."""
    touched = parts.of(source)
    if strategy == "insert_overwrite":
        predicate = options.get("predicate")
        touched |= parts.of(target if predicate is None else target.where(predicate(target)))
    return touched


def update_parts(warehouse: Warehouse, name: str, source: DataFrame, parts: Parts, strategy: str, unique_key=None,
                 **options) -> set[int]:
    """Apply a strategy to a table stored in parts, replacing only those it touches; returns them.

    `source` has the table's columns but the part's, and is read more than
    once. For keyed strategies all rows of a key must be in one part. A run
    stopped midway leaves each part old or new, and running it again ends
    with the same table.
    """
    stored = warehouse.read(name)
    touched = touched_parts(stored.drop(parts.column), source, parts, strategy, options)
    if touched:
        old = stored.where(F.col(parts.column).isin(sorted(touched))).drop(parts.column)
        new = apply_strategy(strategy, old, source, unique_key, **options)
        warehouse.replace_partitions(parts.split(new), name, emptied=[f"{parts.column}={part}" for part in touched])
    return touched


# ---------------------------------------------------------------------------
# Dispatch
# ---------------------------------------------------------------------------

STRATEGIES = ("append", "delete+insert", "merge", "insert_overwrite")


def apply_strategy(strategy: str, target: DataFrame, source: DataFrame, unique_key=None,
                   **options) -> DataFrame:
    if strategy == "append":
        return incremental_append(target, source)
    if strategy == "delete+insert":
        return incremental_delete_insert(target, source, unique_key, options.get("predicate"))
    if strategy == "merge":
        return incremental_merge(target, source, unique_key, options.get("update_columns"),
                                 options.get("exclude_columns"), options.get("null_safe", False),
                                 predicate=options.get("predicate"))
    if strategy == "insert_overwrite":
        return incremental_insert_overwrite(target, source, options.get("predicate"))
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")


def incremental_load(warehouse: Warehouse, source: DataFrame, name: str, strategy: str = "append",
                     unique_key=None, on_schema_change: str = "ignore", full_refresh: bool = False,
                     parts: Parts | None = None, **options) -> DataFrame:
    """Keep a table current from a batch.

    No target: create it. Full refresh, or a view under the name: rebuild
    from the batch. Otherwise align columns under the schema policy, apply
    the strategy and store the result: appends are written as appends, and
    tables stored in `parts` keep the files of all parts the batch does not
    touch, also when it adds columns. Returns the table without its part column.
    """
    hidden = [parts.column] if parts else []
    if not warehouse.exists(name) or full_refresh or warehouse.is_view(name):
        return warehouse.replace_table(parts.split(source) if parts else source, name, hidden).drop(*hidden)
    target = warehouse.read(name).drop(*hidden)
    new_target, aligned = apply_schema_policy(on_schema_change, target, source)
    added = new_target.schema.fields[len(target.columns):]
    if (parts or strategy == "append") and new_target.dtypes[:len(target.columns)] == target.dtypes:
        warehouse.add_columns(name, added)
        if strategy == "append":
            warehouse.append(parts.split(aligned) if parts else aligned, name)
        else:
            update_parts(warehouse, name, materialize(aligned), parts, strategy, unique_key, **options)
    else:
        result = apply_strategy(strategy, new_target, aligned, unique_key, **options)
        warehouse.replace_table(parts.split(result) if parts else result, name, hidden)
    return warehouse.read(name).drop(*hidden)
