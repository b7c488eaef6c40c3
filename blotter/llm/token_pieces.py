"""Token ids of whole documents, cut into pieces that fit a sequence."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.bpe import byte_alphabet

#: File name of the default vocabulary, in the folder TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"
#: Id written after each document.
END_ID = 0
#: Visible runs remembered by a worker before it begins to forget those not met since.
REMEMBERED = 150_000
#: Characters of the longest run that is remembered.
LONGEST_REMEMBERED = 64

_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_VISIBLE = re.compile(f"[^{_WHITE}]+")
#: Characters at which Python splits words but tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

#: The character that stands for each byte in the vocabulary.
_BYTE_CHARACTERS = {byte: character for character, byte in byte_alphabet().items()}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer(dict):
    """A tokenizers file that drops white space.

    Maps visible runs to their ids; each is encoded when first asked for and
    remembered.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit numbers in a row."""
        runs = _VISIBLE.findall(text) if any(c in text for c in _SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, runs))

    def __missing__(self, run: str) -> bytes:
        ids = self._older.get(run)
        if ids is None:
            parts = self._split(run)
            ids = self._encode_part(run) if parts == (run,) else b"".join([self[part] for part in parts])
        if len(run) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[run] = ids
        return ids

    def _encode_part(self, part: str) -> bytes:
        word = part if part.isascii() else normalize("NFC", part).lower()
        if word.isalpha() and "Σ" not in part:
            # One word is one piece for the merge rules; what comes before them would leave it as it is.
            tokens = self._merge(word.encode().decode("latin-1").translate(_BYTE_CHARACTERS))
            return b"".join([token.id.to_bytes(4, "little") for token in tokens])
        return np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()

    @staticmethod
    def _split(run: str) -> tuple[str, ...]:
        """Parts of a run that are encoded on their own: a word in small letters, and the signs behind it."""
        if run.isascii() and run.isalpha():
            return (run.lower(),)
        if "<|" in run:
            return (run,)
        word = run.rstrip(string.punctuation)
        signs = run[len(word):]
        if word and not word[-1].lower().isalnum():
            return (run,)
        if word.isascii():
            word = word.lower()
        return (word, signs) if word and signs else (word or signs,)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, built once in each worker."""
    return WordTokenizer(path)


#: Documents whose pieces are handed back to Spark together.
_DOCUMENTS = 512
_PIECE = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def _cut(docs: pa.RecordBatch, tool: WordTokenizer, capacity: int) -> pa.RecordBatch:
    """The pieces of a few documents, given as id and text."""
    rows, out = [], ([], [], [], [])
    for row, text in enumerate(docs.column(1)):
        ids = tool.encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
        for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[start:start + 4 * capacity]
            rows.append(row)
            for values, value in zip(out, (piece, start // 4, len(part) // 4, part)):
                values.append(value)
    columns = [pa.array(values, field.type) for values, field in zip(out, _PIECE)]
    return pa.RecordBatch.from_arrays([docs.column(0).take(pa.array(rows, pa.int32())), *columns],
                                      names=["doc_id", *_PIECE.names])


def token_pieces(docs: DataFrame, capacity: int, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """Columns doc_id, piece, start, length and ids: all tokens of all documents, in pieces of `capacity`.

    Each document ends with the id 0, so a null or empty text gives one
    piece of length 1. Only the last piece of a document may be shorter
    than `capacity`. `ids` holds little-endian unsigned 32-bit numbers.
    Repeated rows are documents of their own.
    """
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _DOCUMENTS):
                yield _cut(batch.slice(at, _DOCUMENTS), tokenizer(path), capacity)

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = named.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")
