"""Searching a stated set of query vectors against all vectors, in blocks."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize

#: Vectors and queries that meet in one task.
PART_VECTORS = 16_384
CHUNK_QUERIES = 2_048


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null or non-finite."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Columns vector and ids: each different vector once, with its `keep` smallest ids.

    `rows` has the columns id and vector. Copies of a vector have equal
    scores for any query, so of many copies only those with the smallest ids
    can be among the best `keep`. Rows without an id are left out.
    """
    ranked = rows.where("id is not null").withColumn("rank", F.dense_rank().over(Window.partitionBy("vector").orderBy("id")))
    return ranked.where(F.col("rank") <= keep).groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))


def matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(dtype)


def search(index: DataFrame, queries: DataFrame, k: int, score_type: str,
           compare: Callable[[pa.Table, pa.Table, int], list[tuple[int, np.ndarray, np.ndarray]]],
           part_vectors: int = PART_VECTORS, chunk_queries: int = CHUNK_QUERIES) -> DataFrame:
    """The k best ids for each query: query_id, rank (from 1), vec_id and score.

    `index` has vector, ids and further columns that `compare` needs,
    `queries` has query_id and vector, without repeats. Both are dealt out
    in blocks, and every pair of blocks is compared in a task of its own:
    compare(vectors, queries, n) gives, for a query's number, the numbers of
    its n best vectors with their scores. Equal scores are ranked by id. A
    query never finds its own id, and vectors of another length than its own
    take no part in its search.
    """
    index, queries = materialize(index), materialize(queries)
    parts, chunks = ceil(index.count() / part_vectors), ceil(queries.count() / chunk_queries)

    def deal(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(max(1, n))).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(max(1, m) - 1)))).withColumn("dim", F.size("vector"))

    schema = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()),
                        ("score", pa.float64() if score_type == "double" else pa.int64())])

    def meet(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        if not vectors.num_rows or not asked.num_rows:
            return schema.empty_table()
        ids = vectors.column("ids").to_pylist()
        names, numbers = asked.column("query_id").to_pylist(), asked.column("query").to_pylist()
        out: tuple[list, ...] = ([], [], [], [])
        for query, found, scores in compare(vectors, asked, k + 1):
            pairs = sorted((-score, i) for at, score in zip(found.tolist(), scores.tolist()) for i in ids[at] if i != names[query])
            for score, i in pairs[:k]:
                for values, value in zip(out, (numbers[query], names[query], i, -score)):
                    values.append(value)
        return pa.Table.from_arrays([pa.array(v, f.type) for v, f in zip(out, schema)], schema=schema)

    keys = ["part", "chunk", "dim"]
    asked = queries.withColumn("query", F.monotonically_increasing_id())
    found = deal(index, "part", parts, "chunk", chunks).groupBy(*keys).cogroup(
        deal(asked, "chunk", chunks, "part", parts).groupBy(*keys)).applyInArrow(
        meet, f"query long, query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of(scores: np.ndarray, first_ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the n highest scores; equal ones by smaller id."""
    if len(scores) > n:
        least = np.partition(scores, len(scores) - n)[len(scores) - n]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((first_ids[at], -scores[at]))][:n]
