"""Join helpers: dimension lookups and broadcasts behind a size check.

A side is broadcast only when its row count is proven below a bound; past
the bound the join is left to a shuffle join, which adaptive execution may
still turn into a broadcast from measured sizes, or split when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count broadcast on the strength of a count: dimension rows
#: are a few dozen bytes, so this keeps a broadcast well under 100 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when `df` has at most `bound` rows; reads at most bound + 1 rows."""
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """Mark `df` for broadcast when its size is proven small.

    `known_rows`, when given, is an upper bound the caller already proved
    (for instance the row count of a stored table); otherwise `df` is
    counted, so pass a materialized DataFrame.
    """
    small = known_rows <= max_rows if known_rows is not None else row_count_at_most(df, max_rows)
    return F.broadcast(df) if small else df


def dimension_lookup(rows: DataFrame, dim: DataFrame, row_cols, dim_cols,
                     take: dict[str, str], broadcast: bool = False) -> DataFrame:
    """Left join `rows` to a dimension on equal columns; not null-safe.

    The looked-up values come from the dimension side, so an unmatched row
    keeps null and a dimension key with k rows multiplies the row k times.
    `take` maps dimension columns to output names.
    """
    d = dim.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(dim_cols)],
                   *[F.col(src).alias(dst) for src, dst in take.items()])
    if broadcast:
        d = F.broadcast(d)
    cond = None
    for i, c in enumerate(row_cols):
        clause = (F.col(c) if isinstance(c, str) else c) == d[f"__k{i}"]
        cond = clause if cond is None else cond & clause
    joined = rows.join(d, cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(dim_cols))])
