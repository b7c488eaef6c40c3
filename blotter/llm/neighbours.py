"""Approximate nearest neighbours by permutations of pivots.

A few vectors serve as pivots. Every vector is represented by the order of
the pivots nearest to it, and posted in the inverted file of each of them.
Vectors that see the pivots in nearly the same order as a query lie close to
it: they are ranked by the footrule distance between the orders, and the best
are ranked anew by their true scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.vector_search import best_of, distinct_vectors, matrix, search, usable
from blotter.session import materialize

#: Pivots for each length of vectors, picked by hash from all distinct vectors of that length.
PIVOTS = 128
#: Pivots that represent a vector, nearest first.
POSTED = 64
#: Share of the vectors, best footrule first, whose true scores are computed.
RERANKED = 0.25


def _nearest_pivots(vector: Column, pivots: dict[int, np.ndarray], posted: int) -> Column:
    @F.arrow_udf("binary")
    def ordered(vectors: pa.Array) -> pa.Array:
        rows = [np.array(v.as_py()) for v in vectors]
        return pa.array([np.argsort(-(pivots[len(v)] @ v), kind="stable")[:posted].astype("<u2").tobytes()
                         if len(v) in pivots else b"" for v in rows], pa.binary())

    return ordered(vector)


def _orders(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype="<u2").reshape(len(rows), -1)


def nearest_by_permutation(rows: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS, posted: int = POSTED,
                           reranked: float = RERANKED) -> DataFrame:
    """The k vectors found nearest to each query by inner product: query_id, rank, vec_id and score.

    `rows` and `queries` have the columns id and vector. Null and zero
    vectors and those with null or non-finite components take no part, nor
    do rows without an id. Copies of a vector are indexed once and returned
    by smallest id. Scores are exact; which vectors are found is
    approximate, except where k is not below the share reranked. Fewer
    vectors than k give all of them, an empty table gives no rows.
    """

    def clean(table: DataFrame) -> DataFrame:
        vectors = table.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        return vectors.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    index = materialize(distinct_vectors(clean(rows), k + 1))
    place = F.row_number().over(Window.partitionBy(F.size("vector")).orderBy(F.xxhash64("vector"), "vector"))
    chosen = index.select("vector", place.alias("place")).where(F.col("place") <= pivots).collect()
    centres: dict[int, list] = {}
    for row in sorted(chosen, key=lambda row: row.place):
        centres.setdefault(len(row.vector), []).append(row.vector)
    order = _nearest_pivots(F.col("vector"), {n: np.array(v) for n, v in centres.items()}, posted).alias("pivots")
    asked = clean(queries).where("id is not null").select(F.col("id").alias("query_id"), "vector").distinct()

    def compare(vectors: pa.Table, asked: pa.Table, n: int):
        data, wanted = matrix(vectors.column("vector"), np.float64), matrix(asked.column("vector"), np.float64)
        first_ids = np.array([ids[0] for ids in vectors.column("ids").to_pylist()])
        orders, own = _orders(vectors.column("pivots")), _orders(asked.column("pivots"))
        seen = own.shape[1]
        # One inverted file per pivot: how near the front each vector has it, 0 if not at all.
        files = np.zeros((pivots, len(data)), dtype=np.uint8)
        for place in range(seen):
            files[orders[:, place], np.arange(len(data))] = seen - place
        taken = min(len(data), max(int(np.ceil(reranked * len(data))), 20 * n))
        for query in range(len(wanted)):
            # The footrule distance falls by twice this sum over the pivots both have.
            common = np.zeros(len(data), dtype=np.uint16)
            for place, pivot in enumerate(own[query]):
                common += np.minimum(files[pivot], np.uint8(seen - place))
            at = np.argpartition(common, len(data) - taken)[len(data) - taken:]
            scores = data[at] @ wanted[query]
            best = best_of(scores, first_ids[at], n)
            yield query, at[best], scores[best]

    return search(index.select("vector", "ids", order), asked.select("query_id", "vector", order), k, "double", compare)


def find_nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one (by vec_id), among all others."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_by_permutation(rows, rows.where("id % 20 = 0"), k=20)
