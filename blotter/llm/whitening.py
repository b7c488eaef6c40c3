"""Whitened embeddings: components with unit variance and no correlation.

The covariance of the distinct vectors is summed over all partitions. Its
leading eigenvectors are found by contour integration: for an interval of
eigenvalues, solves with the covariance shifted to points on a circle around
the interval are summed with quadrature weights, which projects a few random
vectors onto the eigenvectors inside. A small Rayleigh-Ritz problem takes
them apart. Inertia counts say beforehand how many eigenvalues an interval
holds, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.vector_search import matrix, usable
from blotter.session import materialize

#: Components returned for each vector.
COMPONENTS = 16
#: Components are counted in this part of a unit, from this zero.
UNIT, ZERO = 64, 1_000_000
#: Points of the half circle on which shifted solves are summed.
CONTOUR_POINTS = 12
#: Most eigenvalues sought in one interval; clusters that no cut divides may hold more.
PER_INTERVAL = 6
#: Eigenvalues nearer to each other than this part of the largest possible one are not parted by a cut.
CLOSE = 1e-9
#: Eigenvalues below this part of the largest one count as zero: there is nothing to scale to unit variance.
NEGLIGIBLE = 1e-12


# ---------------------------------------------------------------------------
# Eigenvectors of a covariance
# ---------------------------------------------------------------------------


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric `a`."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues are greater: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - shifts - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def intervals(a: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) of intervals that hold the `wanted` greatest eigenvalues, greatest first.

    Every eigenvalue is bracketed by bisection on the inertia counts. An
    interval reaches halfway to the next eigenvalues on both sides. It takes
    in as many as it can while these halves stay a fair part of its width,
    because the projection separates by that. Eigenvalues too close together
    for a cut stay in one interval.
    """
    diagonal, beside = tridiagonal(a)
    size, reach = len(a), np.abs(a).sum(axis=1).max()
    low, high = np.full(size, -reach * 1.01), np.full(size, reach * 1.01)
    rank = np.arange(size)
    for _ in range(60):
        middle = (low + high) / 2
        greater = count_above(diagonal, beside, middle) > rank
        low, high = np.where(greater, middle, low), np.where(greater, high, middle)
    values = (low + high) / 2
    gaps = np.concatenate([[reach], values[:-1] - values[1:], [reach]])
    found, first = [], 0
    while first < min(wanted, size):
        ends = [i for i in range(first, size) if gaps[i + 1] > CLOSE * reach]
        choices = [i for i in ends if i < first + PER_INTERVAL] or ends[:1]
        margin = {i: min(gaps[first], gaps[i + 1]) / 2 for i in choices}
        share = {i: margin[i] / (values[first] - values[i] + 2 * margin[i]) for i in choices}
        last = max((i for i in choices if share[i] >= 0.1), default=max(choices, key=share.get))
        found.append((float(values[last] - margin[last]), float(values[first] + margin[last]), last + 1 - first))
        first = last + 1
    return found


def eigenvectors_between(a: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors, as columns, of the `count` eigenvalues in an interval."""
    size = len(a)
    center, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    shifted = [np.linalg.inv((center + radius * turn) * np.eye(size) - a) for turn in turns]
    basis = np.random.default_rng(1).standard_normal((size, min(size, 2 * count + 8)))
    scale, settled = np.abs(a).max(), False
    for _ in range(60):
        basis, _ = np.linalg.qr(basis)
        projected = sum(w * radius / 2 * (turn * (inverse @ basis)).real for w, turn, inverse in zip(weights, turns, shifted))
        basis, _, _ = np.linalg.svd(projected, full_matrices=False)
        values, mix = np.linalg.eigh(basis.T @ a @ basis)
        basis = basis @ mix
        wrong = np.abs(a @ basis - basis * values).max(axis=0)
        # Directions that are no eigenvectors can have values in the interval too, but they are off by more.
        inside = np.flatnonzero((values > low) & (values <= high) & (wrong <= 1e-13 * size * scale))
        if len(inside) == count:
            if settled:
                return basis[:, inside]
            settled = True  # One more pass takes out what the tolerance left.
    raise ArithmeticError(f"{len(inside)} of {count} eigenvalues found between {low} and {high}")


def leading_components(covariance: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues that are not negligible, at most `wanted`, and their eigenvectors as columns."""
    scale = np.abs(covariance).max(initial=0.0)
    if not scale > 0:
        return np.empty(0), np.empty((len(covariance), 0))
    unit = covariance / scale
    vectors, _ = np.linalg.qr(np.hstack([eigenvectors_between(unit, *interval) for interval in intervals(unit, wanted)]))
    # Taken apart once more together, as vectors of different intervals are only nearly at right angles.
    values, mix = np.linalg.eigh(vectors.T @ unit @ vectors)
    values, vectors = values[::-1], (vectors @ mix)[:, ::-1]
    kept = np.flatnonzero(values > NEGLIGIBLE * values[0])[:wanted]
    return values[kept] * scale, vectors[:, kept]


# ---------------------------------------------------------------------------
# Over all rows
# ---------------------------------------------------------------------------


def covariance(points: DataFrame, mean: np.ndarray, project: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the column `x` after centring and projecting; each partition sends one matrix of sums."""
    size = project.shape[1]

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = (matrix(pa.chunked_array([batch.column("x")]), np.float64) - mean) @ project
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    sums = points.select("x").mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    for place, value in sums.collect():
        out[place] = value
    return out.reshape(size, size) / n


def counted(vector: Column) -> Column:
    """A vector's components as whole numbers of parts of a unit."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * UNIT) + ZERO)


def _whiten(rows: DataFrame, points: DataFrame, dim: int, wanted: int) -> DataFrame:
    per_place = points.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("total"))
    sums = [r["total"] for r in per_place.orderBy("place").collect()]
    n = points.count()
    mean = np.array([s / n for s in sums])
    spread = covariance(points, mean, np.eye(dim), n)
    values, vectors = leading_components(spread, wanted)
    project = vectors / np.sqrt(values)
    k = len(values)
    error = float(np.abs(covariance(points, mean, project, n) - np.eye(k)).max()) if k else 0.0
    explained = (values / np.trace(spread)).tolist() if k else []

    totals = F.array(*[F.lit(s).cast("long") for s in sums])
    deviation = F.aggregate(F.zip_with("x", totals, lambda x, s: x * F.lit(n).cast("long") - s), F.lit(0).cast("long"),
                            lambda total, d: total + d * d)

    @F.arrow_udf("array<double>")
    def projected(x: pa.Array) -> pa.Array:
        if not len(x):
            return pa.array([], pa.list_(pa.float64()))
        out = (matrix(pa.chunked_array([x]), np.float64) - mean) @ project
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * k, pa.int32()), pa.array(out.ravel()))

    whitened = rows.select("vec_id", deviation.alias("deviation"), projected.asNondeterministic()("x").alias("whitened"))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(e) for e in explained]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", wanted: int = COMPONENTS) -> DataFrame:
    """Each vector's leading whitened components.

    Columns vec_id, component (from 1, by falling variance), n (distinct
    vectors the fit saw), deviation (exact squared distance from the mean,
    times n squared), whitened, explained (the component's part of all
    variance) and identity_error (how far the covariance of the whitened
    distinct vectors is from the identity).

    Vectors that are null, empty or hold null or non-finite components give
    no rows. Repeated rows each give theirs but count once in the fit.
    Vectors of different length are fitted apart. Directions without
    variance are left out, so equal vectors alone, or a single one, give no
    rows. A deviation beyond 64 bits stops the job.
    """
    kept = materialize(rows.where(usable(F.col(vector_col))).select(F.col(id_col).alias("vec_id"), counted(F.col(vector_col)).alias("x")))
    points = materialize(kept.select("x").distinct())
    parts = [_whiten(kept.where(F.size("x") == dim), points.where(F.size("x") == dim), dim, wanted)
             for dim in sorted(r[0] for r in points.select(F.size("x")).distinct().collect())]
    if not parts:
        return kept.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"),
            ("identity_error", "double"))])
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whiten all embeddings."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
