"""Chunked encoding gives the ids of the whole text, and decoding gives its bytes back."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from blotter.llm import byte_tokens as B

#: Texts made up for the test, most of them longer than the chunks they are cut into.
random.seed(5)
ALPHABET = ["a", "b", "'ll", "'re", "'", " ", "  ", "\n", "\t ", "7", "42", "é", "ß", "中文", "🙂", "!?", "  ", "word ", "́", "<|endoftext|>"]
TEXTS = ["", None, "x", " ", "it's we'll", "a" * 500, " " * 700 + "end", "\n" * 333, "they'll" * 90, "no-space" * 70 + " then some", "1234567890" * 40,
         *["".join(random.choices(ALPHABET, k=n)) for n in (5, 60, 200, 200, 400, 400, 900)]]


@pytest.mark.parametrize("chunk, overlap", [(64, 16), (40, 39), (33, 5)])
def test_chunks_give_the_ids_of_the_whole_text(spark, chunk, overlap):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "kept")]
    docs = spark.createDataFrame(rows, "id int, text string, digest string").repartition(3)
    got = B.encode_texts(docs, chunk=chunk, overlap=overlap).withColumn("back", B.decoded_bytes(F.col("token_bytes"))).collect()
    assert sorted(r.id for r in got) == sorted(r[0] for r in rows) and {r.digest for r in got} == {"kept"}
    library = B.encoding(B.default_ranks(), B.PATTERN)
    for r in got:
        text = TEXTS[r.id] or ""
        assert memoryview(bytes(r.token_bytes)).cast("I").tolist() == library.encode_ordinary(text), text
        assert bytes(r.back).decode() == text


def test_endless_white_space_and_words(spark):
    texts = [" " * 2_500_000 + "end", "x" * 200_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = B.encode_texts(docs).select("text", B.decoded_bytes(F.col("token_bytes")).alias("back")).collect()
    assert sorted(texts) == sorted(r.text for r in got) and all(bytes(r.back).decode() == r.text for r in got)


def test_empty_table_and_taken_name(spark):
    none = spark.createDataFrame([], "text string, token_bytes int")
    assert B.encode_texts(none.drop("token_bytes")).collect() == []
    with pytest.raises(ValueError, match="token_bytes"):
        B.encode_texts(none)
