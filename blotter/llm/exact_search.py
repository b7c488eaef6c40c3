"""Exact best matches by integer inner product, skipping blocks that cannot reach them.

Vectors lie in blocks. The largest and smallest value of every component in a
block bound the score of all its vectors for a query. Blocks are scored in
order of this bound until it falls below the k-th best score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.vector_search import best_of, distinct_vectors, matrix, search, usable

BLOCK_VECTORS = 256
#: Components are multiplied by this and rounded down.
SCALE = 256


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """Components as whole numbers: floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def _score_type(*matrices: np.ndarray) -> type:
    """Floats while they hold every product sum exactly, which is faster; else integers."""
    largest = np.prod([float(np.abs(m).max()) for m in matrices]) * matrices[0].shape[1]
    return np.float64 if largest < 2 ** 53 else np.int64


def compare_blocks(vectors: pa.Table, asked: pa.Table, n: int, block: int = BLOCK_VECTORS):
    """For each query its number, and the positions and scores of its n best vectors."""
    data, wanted = matrix(vectors.column("vector"), np.int64), matrix(asked.column("vector"), np.int64)
    exact = _score_type(data, wanted)
    data, wanted = data.astype(exact), wanted.astype(exact)
    first_ids = np.array([ids[0] for ids in vectors.column("ids").to_pylist()])
    # Vectors with the same strongest component lie together, which keeps the bounds of a block low.
    strongest = np.abs(data).argmax(axis=1)
    order = np.lexsort((data[np.arange(len(data)), strongest], strongest))
    data, first_ids = data[order], first_ids[order]
    edges = np.arange(0, len(data), block)
    high, low = np.maximum.reduceat(data, edges), np.minimum.reduceat(data, edges)
    bounds = np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T
    for query, own in enumerate(bounds):
        at, scores = np.empty(0, np.int64), np.empty(0, exact)
        for number in np.argsort(-own, kind="stable"):
            if len(at) >= n and own[number] < scores[-1]:
                break
            start = edges[number]
            found = data[start:start + block] @ wanted[query]
            new = np.flatnonzero(found >= scores[-1]) if len(at) >= n else np.arange(len(found))
            if len(new):
                at, scores = np.r_[at, start + new], np.r_[scores, found[new]]
                best = best_of(scores, first_ids[at], n)
                at, scores = at[best], scores[best]
        yield query, order[at], scores.astype(np.int64)


def best_matches(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id and score.

    `rows` and `queries` have the columns id and vector, which holds whole
    numbers. Null and empty vectors, those with null components and rows
    without an id take no part. Equal scores are ranked by smaller id, copies
    of a vector by theirs. Fewer vectors than k give all of them, an empty
    table gives no rows.
    """

    def clean(table: DataFrame) -> DataFrame:
        return table.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")).where(
            F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))

    asked = clean(queries).where("id is not null").select(F.col("id").alias("query_id"), "vector").distinct()
    return search(distinct_vectors(clean(rows), k + 1), asked, k, "long", compare_blocks)


def find_best_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding (by vec_id), among all others."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), quantized(F.col("embedding")).alias("vector"))
    return best_matches(rows, rows.where("id % 50 = 0"), k=5)
