"""Document quality by hierarchical empirical Bayes.

A classifier over the look of a text gives each document's own evidence.
The rates of good documents per site and per section of a site are estimated
from all documents, sparse ones shrunk towards the level above, and shift the
document's odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import broadcast_if_small
from blotter.session import materialize

#: Columns that name a document's site and the section within it.
SITE_LEVELS = ("source", "lang")
#: The classifier is fitted on at most this many labelled documents.
TRAINING_ROWS = 20_000
#: Documents with at least this probability of being good are kept.
KEEP_FROM = 0.5

_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _SYMBOL, _OTHER = range(7)


def _byte_classes() -> np.ndarray:
    """The kind of each byte of a UTF-8 text; bytes beyond ASCII count as small letters."""
    kinds = np.full(256, _LOWER, dtype=np.uint8)
    kinds[:128] = _SYMBOL
    kinds[:32] = _OTHER
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    kinds[ord("A"):ord("Z") + 1] = _UPPER
    kinds[ord("a"):ord("z") + 1] = _LOWER
    kinds[[ord(c) for c in ".,;:'\"?-()"]] = _STOP
    return kinds


_KINDS = _byte_classes()
FEATURES = 8


def text_features(text: str | None) -> np.ndarray:
    """What a text looks like: shares of kinds of characters, word length and repetition; zeros without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(FEATURES)
    n = np.bincount(_KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=7)
    visible = len(data) - n[_SPACE]
    letters = max(1, n[_UPPER] + n[_LOWER])
    expected = len(words) ** 0.85
    return np.array([
        1.0, n[_UPPER] / letters, n[_DIGIT] / visible, n[_STOP] / visible,
        min(1.0, 5 * n[_SYMBOL] / visible), min(3.0, visible / len(words) / 8),
        min(1.0, len(set(words)) / expected), 1 / len(words)])


def _features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def of_texts(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(t.as_py()) for t in texts]).reshape(-1, FEATURES)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * FEATURES, rows.ravel())

    return of_texts(text)


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression over text features; `base_rate` is the share of good documents it was fitted on."""

    weights: tuple[float, ...]
    base_rate: float

    def log_odds(self, text: Column) -> Column:
        """Log odds that a text is good; those of the base rate when it has no words."""
        features = _features(text)
        total = F.aggregate(F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w),
                            F.lit(0.0), lambda a, b: a + b)
        return F.when(F.coalesce(F.length(F.trim(text)), F.lit(0)) == 0, F.lit(_logit(self.base_rate))).otherwise(total)


def _logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> TextClassifier:
    """Fit on labelled documents, at most `max_rows` of them, picked by a hash of their id.

    Null ids and labels are ignored. Without labels of both kinds every
    text gets the base rate, which is the smoothed share of good labels.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).alias("__good")).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(
        F.broadcast(chosen.withColumnRenamed(id_col, "__id")), "__id").select("__good", _features(F.col("__text")).alias("x"))
    sample = rows.limit(2 * max_rows).collect()
    good = np.array([r[0] > 0 for r in sample], dtype=float)
    rate = float((good.sum() + 1) / (len(good) + 2))
    if not 0 < good.sum() < len(good):
        return TextClassifier((_logit(rate), *[0.0] * (FEATURES - 1)), rate)
    return TextClassifier(tuple(_fit(np.array([r[1] for r in sample]), good).tolist()), rate)


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _level_rates(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Posterior rate per group of one level.

    `groups` has the keys, n, good (expected good documents) and parent (the
    posterior of the level above). The weight of the parent, in documents,
    follows from how much the groups differ beyond chance.
    """
    rate = F.col("good") / F.col("n")
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(rate - F.col("parent"), F.lit(2))).alias("between"),
        F.sum(F.col("parent") * (1 - F.col("parent"))).alias("chance"),
        F.sum(F.col("n") * F.col("parent") * (1 - F.col("parent"))).alias("whole")).first()
    excess = max(0.0, (spread.between or 0.0) - (spread.chance or 0.0))
    weight = min(1e6, max(1.0, (spread.whole or 0.0) / excess)) if excess else 1e6
    return groups.select(*keys, ((F.col("good") + weight * F.col("parent")) / (F.col("n") + weight)).alias("rate"))


def site_rates(evidence: DataFrame, levels: int, base_rate: float) -> DataFrame:
    """Posterior rate of good documents for every lowest-level site.

    `evidence` has the columns level0, level1 ... (no nulls) and p, a
    document's own probability. Documents are reduced to sums per site first.
    """
    keys = [f"level{k}" for k in range(levels)]
    sums = materialize(evidence.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("good")))
    total = sums.agg(F.sum("n"), F.sum("good")).first()
    overall = ((total[1] or 0.0) + base_rate) / ((total[0] or 0) + 1)
    rates = None
    for k in range(1, levels + 1):
        groups = sums.groupBy(*keys[:k]).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        groups = groups.withColumn("parent", F.lit(overall)) if rates is None else groups.join(
            rates.withColumnRenamed("rate", "parent"), keys[:k - 1])
        rates = materialize(_level_rates(groups, keys[:k]))
    return rates


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    levels: tuple[str, ...] = SITE_LEVELS, max_training_rows: int = TRAINING_ROWS) -> DataFrame:
    """All rows and columns of `docs`, under `row`, with own_quality, site_rate and quality.

    quality is the probability that the document is good: its own evidence
    times the odds of its site and section. Null site columns count as a
    site of their own; a text without words takes its site's rate.
    """
    classifier = fit_classifier(docs, labels, id_col, text_col, max_rows=max_training_rows)
    site = [F.coalesce(F.concat(F.lit("="), docs[c].cast("string")), F.lit("")).alias(f"level{k}") for k, c in enumerate(levels)]
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *site,
                       classifier.log_odds(docs[text_col]).alias("own"))
    evidence = docs.select(*site, _probability(classifier.log_odds(docs[text_col])).alias("p"))
    rates = broadcast_if_small(site_rates(evidence, len(levels), classifier.base_rate))
    shift = F.log(F.col("rate") / (1 - F.col("rate"))) - _logit(classifier.base_rate)
    return rows.join(rates, [f"level{k}" for k in range(len(levels))]).select(
        "row", _probability(F.col("own")).alias("own_quality"), F.col("rate").alias("site_rate"),
        _probability(F.col("own") + shift).alias("quality"))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def keep_good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM, id_col: str = "doc_id",
                        text_col: str = "text", levels: tuple[str, ...] = SITE_LEVELS, **options) -> DataFrame:
    """The documents whose quality is at least `keep_from`, with their columns as they were.

    Scores go into a narrow table first, which names the rejected documents
    by id, site and a hash of the text; whole rows then only pass a filter.
    """
    narrow = docs.select(id_col, text_col, *levels)
    scored = score_documents(narrow, labels, id_col=id_col, text_col=text_col, levels=levels, **options)
    rejected = materialize(scored.where(F.col("quality") < keep_from).select(
        F.xxhash64(F.col(f"row.{text_col}")).alias("__text"),
        *[F.col(f"row.{c}").alias(f"__{i}") for i, c in enumerate((id_col, *levels))]).distinct())
    same = F.xxhash64(docs[text_col]) == rejected["__text"]
    for i, c in enumerate((id_col, *levels)):
        same = same & docs[c].eqNullSafe(rejected[f"__{i}"])
    return docs.join(broadcast_if_small(rejected), same, "left_anti")


def classify_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every row of documents, and whether it is good enough to keep."""
    scored = score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                             spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scored.select("row.doc_id", "row.source", "row.lang", "own_quality", "site_rate", "quality",
                         (F.col("quality") >= KEEP_FROM).alias("keep"))
