"""Quality on held-out labels, and the shrinking of sparse sites."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.llm.quality import keep_good_documents, score_documents, site_rates

DOCS = "doc_id long, text string, source string, lang string, quality int, row string, rate double"


def test_held_out_labels_are_predicted(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    scored = score_documents(docs, labels.where(~held_out)).select("row.doc_id", "quality")
    rows = scored.join(labels.where(held_out).select("doc_id", F.col("quality").alias("good")), "doc_id").collect()
    right = [(r.quality >= 0.5) == (r.good == 1) for r in rows]
    kept = [r.quality >= 0.5 for r in rows if r.good == 1]
    assert len(rows) > 500 and sum(right) / len(right) > 0.97 and sum(kept) / len(kept) > 0.99


def test_sparse_sites_stay_near_the_level_above(spark):
    big = [("a", "x", 0.9)] * 500 + [("b", "x", 0.1)] * 500 + [("c", "x", 0.5)] * 500
    rows = spark.createDataFrame(big + [("d", "x", 0.99), ("a", "y", 0.05)], "level0 string, level1 string, p double")
    rates = {(r.level0, r.level1): r.rate for r in site_rates(rows, 2, 0.5).collect()}
    assert rates["a", "x"] > 0.85 and rates["b", "x"] < 0.15 and 0.4 < rates["d", "x"] < 0.85 and rates["a", "y"] > 0.5


def test_odd_rows_and_missing_labels_keep_every_column(spark):
    rows = [(1, "A plain text of some words.", "s", "en", 1, "r", 0.5), (1, "A plain text of some words.", "s", "en", 1, "r", 0.5),
            (None, None, None, None, None, None, None), (3, "", "s", None, 0, "q", 1.0), (4, "word " * 50_000, None, "en", 0, "p", 2.0)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(1, 1), (None, 0), (3, None)], "doc_id long, quality int")
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    assert keep_good_documents(docs.limit(0), labels.limit(0)).count() == 0
