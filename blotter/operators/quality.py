"""Data-quality checks: each returns the violating rows or a verdict DataFrame.

Rules on one table are fused: every row-level rule of a table becomes one
`count_if` in a single aggregation, so a suite of rules reads each table
once. Relationship rules join to the parent's distinct keys; the key list
is broadcast only when a count proves it small.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.scalar import wall_clock
from blotter.operators.joins import broadcast_if_small
from blotter.operators.setops import row_changes


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(c: Column | str) -> Column:
    """A value as text; integers in plain decimal."""
    return _c(c).cast("string")


# ---------------------------------------------------------------------------
# Violating rows
# ---------------------------------------------------------------------------


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null, all columns kept."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """(unique_field, n_records) per non-null value occurring more than once.

    Counting is combined on the map side, so a value repeated in a third of
    all rows costs one partial count per partition.
    """
    return (df.where(F.col(column).isNotNull())
            .groupBy(value_text(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def accepted_values_failures(df: DataFrame, column: str, values) -> DataFrame:
    """(value_field, n_records) per distinct non-null value outside `values` (exact match)."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def range_condition(column: str, low=None, high=None) -> Column:
    """True where a non-null value lies outside [low, high]; nulls pass."""
    c = F.col(column)
    bad = F.lit(False)
    if low is not None:
        bad = bad | (c < F.lit(low))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return F.coalesce(bad, F.lit(False))


def accepted_range_failures(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows whose non-null value lies outside [low, high], bounds included."""
    return df.where(range_condition(column, low, high))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field: str,
                          parent_rows_bound: int | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent row; one row per child row."""
    keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    keys = broadcast_if_small(keys, known_rows=parent_rows_bound) if parent_rows_bound is not None else keys
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def future_date_failures(df: DataFrame, column: str, as_of: dt.date) -> DataFrame:
    """(column, future_date_count) per value after `as_of`."""
    return (df.where(F.col(column) > F.lit(as_of)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("future_date_count")))


# ---------------------------------------------------------------------------
# Verdicts
# ---------------------------------------------------------------------------

_COMPARATORS = {
    "!=": lambda a, b: a != b, "<>": lambda a, b: a != b, "==": lambda a, b: a == b,
    "=": lambda a, b: a == b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
}


def threshold(expr: str) -> callable:
    """'> 100' style threshold to a function of a column."""
    text = expr.strip()
    for op in sorted(_COMPARATORS, key=len, reverse=True):
        if text.startswith(op):
            value = float(text[len(op):].strip())
            return lambda c, _op=_COMPARATORS[op], _v=value: _op(c, F.lit(_v))
    raise ValueError(f"cannot read threshold {expr!r}")


def verdict(failing: DataFrame, where: Column | None = None, limit: int | None = None,
            warn_if: str = "!= 0", error_if: str = "!= 0") -> DataFrame:
    """(failures, should_warn, should_error) from a check's failing rows.

    `where` narrows the rows first and `limit` caps them before counting,
    as a stored test's configuration does.
    """
    rows = failing.where(where) if where is not None else failing
    if limit is not None:
        rows = rows.limit(limit)
    counted = rows.agg(F.count(F.lit(1)).alias("failures"))
    return counted.select("failures", threshold(warn_if)(F.col("failures")).alias("should_warn"),
                          threshold(error_if)(F.col("failures")).alias("should_error"))


# ---------------------------------------------------------------------------
# Rule suites
# ---------------------------------------------------------------------------


@dataclass
class Rule:
    """A declared column rule: not_null, unique, accepted_values, accepted_range or relationships."""

    table: str
    column: str
    kind: str
    values: tuple = ()
    low: object = None
    high: object = None
    parent: str | None = None
    parent_field: str | None = None
    name: str = field(default="")

    def __post_init__(self):
        self.name = self.name or self.kind


def run_rules(tables: dict[str, DataFrame], rules: list[Rule],
              bounds: dict[str, int] | None = None) -> DataFrame:
    """One verdict row per rule: (table_name, column_name, rule, failures, passed).

    Row-level rules (not_null, accepted_range) on a table share one
    aggregation; relationship rules share one pass over the child, with a
    left join per parent to its distinct keys.
    """
    bounds = bounds or {}
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, table_rules in by_table.items():
        df = tables[table]
        aggs, labels = [], []
        rel_rules = [r for r in table_rules if r.kind == "relationships"]
        if rel_rules:
            for i, r in enumerate(rel_rules):
                keys = tables[r.parent].select(F.col(r.parent_field).alias(f"__p{i}"),
                                               F.lit(True).alias(f"__hit{i}")).distinct()
                if r.parent in bounds:
                    keys = broadcast_if_small(keys, known_rows=bounds[r.parent])
                df = df.join(keys, F.col(r.column) == F.col(f"__p{i}"), "left")
        for i, r in enumerate(table_rules):
            alias = f"r{i}"
            if r.kind == "not_null":
                aggs.append(F.count_if(F.col(r.column).isNull()).alias(alias))
            elif r.kind == "accepted_range":
                aggs.append(F.count_if(range_condition(r.column, r.low, r.high)).alias(alias))
            elif r.kind == "relationships":
                j = rel_rules.index(r)
                aggs.append(F.count_if(F.col(r.column).isNotNull() & F.col(f"__hit{j}").isNull()).alias(alias))
            elif r.kind == "accepted_values":
                bad = F.col(r.column).isNotNull() & ~F.col(r.column).isin(*r.values)
                aggs.append(F.count_distinct(F.when(bad, F.col(r.column))).alias(alias))
            elif r.kind == "unique":
                continue
            else:
                raise ValueError(f"unknown rule kind {r.kind}")
            labels.append((alias, r))
        if aggs:
            row = df.agg(*aggs)
            parts.append(row.select(F.explode(F.array(*[
                F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                         F.lit(r.name).alias("rule"), F.col(a).cast("bigint").alias("failures"))
                for a, r in labels])).alias("v")).select("v.*"))
        for r in table_rules:
            if r.kind == "unique":
                n = unique_failures(tables[table], r.column).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(n.select(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                                      F.lit(r.name).alias("rule"), F.col("failures").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# ---------------------------------------------------------------------------
# Contracts, freshness and table comparison
# ---------------------------------------------------------------------------


class ContractError(ValueError):
    """A DataFrame's columns do not match its declared contract."""


def contract_mismatches(df: DataFrame, declared: StructType) -> list[str]:
    """Differences between a DataFrame's columns and a declared schema, in any order."""
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    wanted = {f.name.lower(): f.dataType for f in declared.fields}
    problems = []
    for name, dtype in wanted.items():
        if name not in actual:
            problems.append(f"missing column {name} ({dtype.simpleString()})")
        elif actual[name] != dtype:
            problems.append(f"column {name} is {actual[name].simpleString()}, declared {dtype.simpleString()}")
    for name in actual:
        if name not in wanted:
            problems.append(f"undeclared column {name}")
    return problems


def enforce_contract(df: DataFrame, declared: StructType, not_null=(), unique=()) -> tuple[DataFrame, DataFrame]:
    """Check names and types, then split rows into (kept, violations).

    Fails naming the mismatches when the columns differ. Output columns take
    the declared order. A row breaks `unique` when its value occurs more
    than once; such values are counted with a map-side combine and joined
    back, never gathered per value.
    """
    problems = contract_mismatches(df, declared)
    if problems:
        raise ContractError("; ".join(problems))
    ordered = df.select(*[f.name for f in declared.fields])
    broken = F.array()
    for c in not_null:
        broken = F.array_union(broken, F.when(F.col(c).isNull(), F.array(F.lit(f"not_null:{c}")))
                               .otherwise(F.array().cast("array<string>")))
    flagged = ordered
    for c in unique:
        dupes = (ordered.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
                 .where("__n > 1").select(F.col(c).alias(f"__dup_{c}"), F.lit(True).alias(f"__isdup_{c}")))
        flagged = flagged.join(dupes, F.col(c) == F.col(f"__dup_{c}"), "left").drop(f"__dup_{c}")
        broken = F.array_union(broken, F.when(F.col(f"__isdup_{c}"), F.array(F.lit(f"unique:{c}")))
                               .otherwise(F.array().cast("array<string>")))
    flagged = flagged.withColumn("__broken", broken.cast("array<string>"))
    names = [f.name for f in declared.fields]
    kept = flagged.where(F.size("__broken") == 0).select(*names)
    violations = flagged.where(F.size("__broken") > 0).select(*names, F.col("__broken").alias("broken_constraints"))
    return kept, violations


def source_freshness(df: DataFrame, loaded_at: str, snapshotted_at: dt.datetime,
                     where: Column | None = None) -> DataFrame:
    """(max_loaded_at, snapshotted_at) of a source, optionally filtered."""
    rows = df.where(where) if where is not None else df
    return rows.agg(F.max(loaded_at).alias("max_loaded_at")).select(
        "max_loaded_at", wall_clock(snapshotted_at).alias("snapshotted_at"))


def table_diff(actual: DataFrame, expected: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Multiset difference tagged 'actual' or 'expected', comparing nulls as equal.

    Both tables are read more than once, so pass stored or materialized ones.
    """
    columns = columns or expected.columns
    changes = row_changes(expected.select(*columns), actual.select(*columns))
    copies = F.greatest("rows_added", "rows_removed").cast("int")
    side = F.when(F.col("rows_added") > 0, "actual").otherwise("expected")
    return changes.select(side.alias("actual_or_expected"), *columns, F.explode(F.array_repeat(F.lit(1), copies)).alias("__copy")).drop("__copy")
