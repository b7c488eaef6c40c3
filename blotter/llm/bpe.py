"""Byte-pair encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can end its encoding.
It is found among the vocabulary entries that are suffixes of the prefix: the
one that the merge rules leave apart from the last token before it. Following
these last tokens back from the end gives the ids that merging pair by pair
would give.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: File name of the byte-level vocabulary used by default, in the folder TOKENIZER_DIR.
VOCABULARY = "byte_bpe_50k.json"

#: The split pattern of byte-level vocabularies: contractions, words, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of ASCII characters alone.
SPLIT_ASCII = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"

#: Chunks and pair tests remembered by a worker before it begins to forget.
REMEMBERED = 300_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes texts with one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        alphabet = byte_alphabet()
        ids = stored["model"]["vocab"]
        self._added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self._added_split = regex.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")") if self._added else None
        self._bytes = {i: bytes(alphabet[c] for c in token) for token, i in ids.items() if token not in self._added}
        self._bytes |= {i: token.encode() for token, i in self._added.items()}
        self._packed = {i: i.to_bytes(4, "little") for i in self._bytes}
        self._rank: dict[tuple[int, int], int] = {}
        #: When a token comes into being, and the two it is made of.
        self._born: dict[int, int] = dict.fromkeys(self._bytes, -1)
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self._rank[pair] = rank
            if whole not in self._halves:
                self._born[whole], self._halves[whole] = rank, pair
        self._suffixes = ahocorasick.Automaton()
        for i, data in self._bytes.items():
            if len(data) == 1 or i in self._halves:
                self._suffixes.add_word(data.decode("latin-1"), (i, len(data)))
        self._suffixes.make_automaton()
        self._split, self._split_ascii = regex.compile(SPLIT).findall, re.compile(SPLIT_ASCII, re.ASCII).findall
        self._apart: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        width = max(self._bytes) + 1
        self._lengths = np.array([len(self._bytes.get(i, b"")) for i in range(width)], dtype=np.int64)
        self._starts = np.r_[0, np.cumsum(self._lengths)[:-1]]
        self._pool = np.frombuffer(b"".join(self._bytes.get(i, b"") for i in range(width)), dtype=np.uint8)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are.

        The merges inside both are undone one by one, latest first. At each
        step the two tokens that meet at the border must not have had a
        merge due before the next merge inside took one of them away.
        """
        known = self._apart.get(left << 32 | right)
        if known is None:
            if len(self._apart) >= REMEMBERED:
                self._apart.clear()
            known = self._apart[left << 32 | right] = self._border_holds(left, right)
        return known

    def _border_holds(self, a: int, b: int) -> bool:
        due, on_left = len(self._rank), False
        while True:
            rank = self._rank.get((a, b))
            # On a tie the merge further left goes first: inside a, or across the border and not inside b.
            if rank is not None and (rank < due or rank == due and not on_left):
                return False
            born_a, born_b = self._born[a], self._born[b]
            if born_a < 0 and born_b < 0:
                return True
            # Of equal merges the right one came last, so it is undone first.
            if born_a > born_b:
                due, on_left, a = born_a, True, self._halves[a][1]
            else:
                due, on_left, b = born_b, False, self._halves[b][0]

    def encode_piece(self, data: bytes) -> bytes:
        """The ids of bytes that no split separates, as 32-bit numbers in a row."""
        # Slot 0 stands for the empty prefix, slot n for the first n bytes.
        tokens, lengths, apart = [-1] * (len(data) + 1), [0] * (len(data) + 1), self._apart.get
        for end, (token, length) in self._suffixes.iter(data.decode("latin-1")):
            end += 1
            if tokens[end] < 0:
                before = tokens[end - length]
                holds = length == end or before >= 0 and apart(before << 32 | token)
                if holds or holds is None and self.stay_apart(before, token):
                    tokens[end], lengths[end] = token, length
        ids, end = [], len(data)
        while end:
            ids.append(self._packed[tokens[end]])
            end -= lengths[end]
        ids.reverse()
        return b"".join(ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = self._older.get(chunk)
        if ids is None:
            ids = self._encode_pieces(chunk)
        if len(chunk) <= 64:
            if len(self._known) >= REMEMBERED:
                self._older, self._known = self._known, {}
            self._known[chunk] = ids
        return ids

    def _encode_pieces(self, chunk: str) -> bytes:
        pieces = (self._split_ascii if chunk.isascii() else self._split)(chunk)
        return b"".join([self.encode_piece(piece.encode()) for piece in pieces])

    def _encode_plain(self, text: str, ids: list[bytes]) -> None:
        """No token reaches from a visible character into white space, so each visible run is encoded with the space before it."""
        for chunk in _CHUNKS.findall(text):
            found = self._known.get(chunk)
            ids.append(self._encode_chunk(chunk) if found is None else found)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; strings of added tokens in it become their ids."""
        parts: list[bytes] = []
        if self._added_split is None or not any(token in text for token in self._added):
            self._encode_plain(text, parts)
        else:
            for piece in self._added_split.split(text):
                if piece in self._added:
                    parts.append(self._packed[self._added[piece]])
                else:
                    self._encode_plain(piece, parts)
        return np.frombuffer(b"".join(parts), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, added tokens included."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return ""
        at = np.arange(ends[-1]) + np.repeat(self._starts[ids] - (ends - lengths), lengths)
        return self._pool[at].tobytes().decode("utf-8", errors="replace")


#: A visible run with the white space before it, or white space at the end. The characters are those of Unicode's White_Space.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNKS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, built once in each worker."""
    return BytePairEncoder(path)


def token_ids(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column; an empty list for null."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        tool = encoder(vocabulary)
        ids = [tool.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.empty(0, np.int32), *ids]))

    # Marked so that Spark encodes once, however often the ids are used.
    return encoded.asNondeterministic()(text)


def decoded_text(ids: Column, vocabulary: str) -> Column:
    """The text of a column of token ids; an empty text for null."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        tool = encoder(vocabulary)
        return pa.array([tool.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists], pa.string())

    return decoded(ids)


def encode_documents(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None,
                     out_col: str = "token_ids") -> DataFrame:
    """All columns of `docs` and the token ids of the text, in `out_col`."""
    return docs.withColumn(out_col, token_ids(F.col(text_col), vocabulary or default_vocabulary()))


def round_trip_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every text of documents: token counts, and digests of the ids and of the decoded text."""
    vocabulary = default_vocabulary()
    texts = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(texts, vocabulary=vocabulary).select("doc_id", "token_ids")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded_text(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"))
