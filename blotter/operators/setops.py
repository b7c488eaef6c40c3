"""Comparing two versions of a table as multisets of whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets by row hash whose checksums are compared; the driver sees at most one row for each.
CHECKED_BUCKETS = 4096


def row_hashes(columns: list[str]) -> list[Column]:
    """Two hashes of a row, 128 bits in all. Nulls count by their place, which Spark's hash passes over."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*values), F.xxhash64(F.lit("2"), *values)]


def changed_rows(before: DataFrame, after: DataFrame, *keep: Column) -> DataFrame:
    """rows_added and rows_removed of each distinct row whose number of copies differs, with only the `keep` columns.

    Rows meet by their hashes, so each version is read once and a row costs
    two numbers in the shuffle, however wide it is and however many changed.
    `after` needs the columns of `before`.
    """
    after = _typed_as(after, before)
    hashes = [h.alias(f"__h{i}") for i, h in enumerate(row_hashes(before.columns))]
    sides = [rows.select(*hashes, *keep, F.lit(n).alias("__n")) for rows, n in ((before, -1), (after, 1))]
    both = sides[0].unionByName(sides[1])
    change, none = F.col("__change"), F.lit(0).cast("bigint")
    return (both.groupBy(*both.columns[:-1]).agg(F.sum("__n").alias("__change")).where("__change <> 0")
            .withColumns({"rows_added": F.greatest(change, none), "rows_removed": F.greatest(-change, none)})
            .drop("__h0", "__h1", "__change"))


def _typed_as(rows: DataFrame, other: DataFrame) -> DataFrame:
    """The columns of `other`, cast alike, so that equal values have equal hashes."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in other.schema.fields])


def unequal_rows(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both versions without the rows of all buckets in which they agree.

    Rows are dealt to buckets by their hash. Two sums of hashes and the count
    of a bucket do not depend on the order of its rows, and tell repeated
    rows and nulls apart. Both versions are read twice, but only rows of
    unequal buckets need to meet. `after` needs the columns of `before`.
    """
    columns = before.columns
    hashes = row_hashes(columns)
    bucket = F.pmod(hashes[0], F.lit(CHECKED_BUCKETS)).cast("int")

    def checksums(rows: DataFrame, side: int) -> DataFrame:
        sums = [F.sum(h.cast("decimal(38,0)") * side) for h in hashes]
        return rows.groupBy(bucket.alias("bucket")).agg((F.count(F.lit(1)) * side).alias("n"), sums[0].alias("a"), sums[1].alias("b"))

    after = _typed_as(after, before)
    sums = checksums(before, -1).unionByName(checksums(after, 1)).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("n", "a", "b")])
    unequal = [r["bucket"] for r in sums.where("n <> 0 or a <> 0 or b <> 0").select("bucket").collect()]
    return before.where(bucket.isin(unequal)), after.where(bucket.isin(unequal))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """`row_copies` of the rows whose number of copies differs, found by checksums first."""
    return row_copies(*unequal_rows(before, after)).where("rows_added + rows_removed > 0")


def row_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every distinct row of either version with its number of copies in both.

    Rows are matched by column name, nulls being equal. The columns
    rows_added, rows_removed and rows_after follow those of `before`.
    """
    columns = before.columns
    both = before.select("*", F.lit(1).alias("__before"), F.lit(0).alias("__after")).unionByName(
        after.select(*columns, F.lit(0).alias("__before"), F.lit(1).alias("__after")))
    copies = both.groupBy(*columns).agg(F.sum("__before").alias("b"), F.sum("__after").alias("a"))
    none = F.lit(0).cast("bigint")
    return copies.select(*columns, F.greatest(F.col("a") - F.col("b"), none).alias("rows_added"),
                         F.greatest(F.col("b") - F.col("a"), none).alias("rows_removed"), F.col("a").alias("rows_after"))
