"""Top row per key under a total order.

`row_number() = 1` over a window partitioned by the key: Spark plans it
with a partial group limit before the shuffle, so each input partition
sends at most one row per key and a key holding a third of all rows is
reduced on the map side; no task ever holds a whole group. The remaining
ties are broken on every other column, so the result never depends on
input order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One ordering term: a column, its direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    def sort_key(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def total_order(df: DataFrame, keys: list[str], order: list[Order]) -> list[Column]:
    """`order`, then every other column ascending with nulls last, in `df`'s column order."""
    ordered = [o.column for o in order]
    rest = [c for c in df.columns if c not in keys and c not in ordered]
    return [o.sort_key() for o in order] + [F.col(c).asc_nulls_last() for c in rest]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """Keep the first row per key under `order`, ties broken by the other columns."""
    w = Window.partitionBy(*keys).orderBy(*total_order(df, keys, order))
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def order_struct(df: DataFrame, keys: list[str], order: list[Order]) -> Column:
    """A struct whose ascending order is the total order of `latest_per_key`.

    Descending terms are negated (dates through their day number), and each
    term is preceded by a null flag placed as the order asks, so `min` over
    this struct picks the same row as `latest_per_key`. It holds every column
    but the keys once; `ordered_row` gives them back.
    """
    types = dict(df.dtypes)
    ordered = [o.column for o in order]
    rest = [c for c in df.columns if c not in keys and c not in ordered]
    terms: list[Column] = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        if o.descending:
            if types[o.column] == "date":
                c = -F.unix_date(c)
            elif types[o.column] in ("int", "bigint", "smallint", "double", "float"):
                c = -c
            else:
                raise ValueError(f"descending order on {types[o.column]} is not supported: {o.column}")
        flag = F.col(o.column).isNull()
        terms += [(~flag if o.nulls_first else flag).alias(f"o{i}n"), c.alias(f"o{i}v")]
    for i, name in enumerate(rest):
        terms += [F.col(name).isNull().alias(f"r{i}n"), F.col(name).alias(f"r{i}v")]
    return F.struct(*terms)


def ordered_row(df: DataFrame, keys: list[str], order: list[Order], struct: str) -> list[Column]:
    """The columns of `df` but the keys, in its order, read from a column made by `order_struct` with the same arguments."""
    types = dict(df.dtypes)
    values: dict[str, Column] = {}
    for i, o in enumerate(order):
        value = F.col(f"{struct}.o{i}v")
        if o.descending:
            value = F.date_from_unix_date(-value) if types[o.column] == "date" else -value
        values[o.column] = value
    rest = [c for c in df.columns if c not in keys and c not in values]
    values.update({c: F.col(f"{struct}.r{i}v") for i, c in enumerate(rest)})
    return [values[c].cast(types[c]).alias(c) for c in df.columns if c not in keys]
