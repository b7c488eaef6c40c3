"""Token ids against the tokenizers library, and packing against its own laws."""

from __future__ import annotations

import os
import random
import zlib
from functools import lru_cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import bpe, token_pieces
from blotter.llm.packing import best_fit_decreasing, pack_documents
from blotter.llm.token_output import token_matrices, write_token_matrices

library = lru_cache(Tokenizer.from_file)
DOCS = "doc_id long, text string, token_ids int, piece string, length int"
TEXTS = [None, "", "   ", "Plain words, it's 42 of them.", "a  b \n\n c\t\td  ", "aaaaaaaaaaaaa aaa", "<|endoftext|>x <|endoftext|>",
         "\x1c\x1d a\x85b\xa0 c", "日本語テキスト 🎉🎉 é é ΑΣ Σ", "\r\n x　y", "=-=-=-=-____", "word " * 3000]


def test_prefix_encoding_equals_the_library_on_random_texts():
    tool, whole = bpe.encoder(bpe.default_vocabulary()), library(bpe.default_vocabulary())
    rng = random.Random(0)
    texts = [t or "" for t in TEXTS] + [
        "".join(rng.choice("aabcetho nrsi  \n\t'.,-=!0123 éßñ\xa0🎉ABΩ") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    for text, expected in zip(texts, whole.encode_batch(texts, add_special_tokens=False)):
        ids = tool.encode(text)
        assert ids.tolist() == expected.ids, text
        assert tool.decode(ids) == whole.decode(expected.ids, skip_special_tokens=False)


def test_encoding_and_decoding_columns(spark):
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(TEXTS)], DOCS)
    rows = bpe.encode_documents(docs, out_col="ids").withColumn("back", bpe.decoded_text("ids", bpe.default_vocabulary())).collect()
    assert [r.back for r in rows] == [t or "" for t in TEXTS] and rows[0].ids == [] and rows[3].piece == "x"


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_remembered_runs_give_the_ids_of_the_whole_text(text):
    path = token_pieces.default_vocabulary()
    ids = np.frombuffer(token_pieces.tokenizer(path).encode(text), dtype="<u4").tolist()
    assert ids == library(path).encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_bin():
    rng = np.random.default_rng(1)
    for _ in range(30):
        sizes = rng.integers(1, 101, 200)
        bins, offsets = best_fit_decreasing(sizes, 100)
        spaces, expected = [], np.zeros(200, int)
        for item in np.argsort(-sizes, kind="stable"):
            fitting = [b for b, space in enumerate(spaces) if space >= sizes[item]]
            if not fitting:
                fitting, spaces = [len(spaces)], [*spaces, 100]
            spaces[min(fitting, key=lambda b: spaces[b])] -= sizes[item]
        assert bins.max() + 1 == len(spaces) and sorted(100 - np.bincount(bins, sizes)) == sorted(spaces)
        for b in range(bins.max() + 1):
            at = np.flatnonzero(bins == b)
            at = at[np.argsort(offsets[at])]
            assert offsets[at].tolist() == np.r_[0, np.cumsum(sizes[at])[:-1]].tolist()


def library_ids():
    tool = library(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [tool.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]


def test_packing_places_every_token_once(spark):
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(TEXTS)], DOCS)
    rows, ids = pack_documents(docs, capacity=64).collect(), library_ids()
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 64 * r.piece and r.ids_crc32 == zlib.crc32(np.array(part, dtype="<u4").tobytes())
    assert sum(r.length for r in rows) == sum(map(len, ids))
    by_sequence: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert by_sequence.get(r.sequence_id, 0) == r.offset
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64 and len(by_sequence) <= sum(map(len, ids)) / 64 + 2
    assert pack_documents(docs.limit(0)).count() == 0


def test_matrices_give_back_every_document(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(TEXTS)], DOCS)
    write_token_matrices(docs, str(tmp_path / "matrices"), capacity=64, matrix_rows=4)
    found: dict = {}
    for r in spark.read.parquet(str(tmp_path / "matrices")).collect():
        flat = np.frombuffer(r.ids, dtype="<u4")
        assert len(flat) == r.n_rows * r.n_columns == r.cu_seqlens[-1] and r.n_columns == 64
        assert r.position_resets == [start % 64 for start in r.cu_seqlens[:-1]]
        assert set(range(0, len(flat), 64)) <= set(r.cu_seqlens)
        for doc, piece, start, end in zip(r.doc_ids, r.pieces, r.cu_seqlens, r.cu_seqlens[1:]):
            if piece < 0:
                assert doc is None and not flat[start:end].any()
            else:
                found.setdefault(doc, {})[piece] = flat[start:end].tolist()
    assert [sum((found[d][p] for p in sorted(found[d])), []) for d in sorted(found)] == library_ids()
    assert token_matrices(docs.limit(0)).count() == 0


def test_long_texts_are_gathered_in_more_tasks(spark):
    docs = spark.createDataFrame([(i, "some words " * 500, 1, "x", 2) for i in range(8)], DOCS)
    made = token_matrices(docs, capacity=64, group_bytes=11_000).select("matrix_id", "n_tokens").collect()
    assert len({r.matrix_id >> 32 for r in made}) == 4 and sum(r.n_tokens for r in made) == 8 * 1001
