"""Byte-level ids of texts of any length, and the bytes they stand for.

A text longer than a chunk is cut into overlapping chunks, each a row of its
own that Spark splits into words wherever it has room. A chunk that begins
inside a word splits its first characters wrongly, but soon finds the same
borders as the chunk before it. At the first border that both find in their
overlap, the one hands over to the other; the stretches between these places
are encoded one by one, and their ids follow each other. Chunks without a
common border, such as those inside one endless word, are joined and split
again as one stretch. The ids are therefore those of the whole text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: File name of the default ranks, in the folder TOKENIZER_DIR.
RANKS = "byte_bpe_50k.tiktoken"
#: The split pattern of that file. Each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how many of the next chunk's it reads as well.
CHUNK = 65_536
OVERLAP = 2_048
#: The last characters of a chunk in which a border may depend on what follows: one less than the longest ending such as 'll.
UNSURE = 2


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=4)
def encoding(path: str, pattern: str) -> tiktoken.Encoding:
    """The encoding of a rank file, built once in each worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


_word = regex.compile(PATTERN)


def borders(chunk: str) -> list[int]:
    """Where words end that the split pattern finds in a chunk, except after white space.

    There a text can be cut and each side be split by itself: only white
    space is split by what follows it.
    """
    return [m.end() for m in _word.finditer(chunk) if not chunk[m.end() - 1].isspace()]


def encode_stretch(text: str, path: str, longest: int) -> bytes:
    """The ids of a text as 32-bit little-endian numbers.

    Texts of more than `longest` characters are split here and encoded word
    by word, because the library's own splitting fails on very long white space.
    """
    if len(text) <= longest:
        return encoding(path, PATTERN).encode_to_numpy(text).astype("<u4").tobytes()
    whole = encoding(path, r"[\s\S]+")
    return b"".join(whole.encode_to_numpy(m.group()).astype("<u4").tobytes() for m in _word.finditer(text))


def _encoded(text: Column, path: str, longest: int) -> Column:
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([encode_stretch(t.as_py() or "", path, longest) for t in texts], pa.binary())

    # Marked so that Spark encodes once, however often the ids are used.
    return ids.asNondeterministic()(text)


@F.arrow_udf(BinaryType())
def _joined(parts: pa.Array) -> pa.Array:
    return pa.array([b"".join(p.as_py()) for p in parts], pa.binary())


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Columns digest, no, text and the borders in the chunk's first and last `overlap` characters, counted from the text's start."""
    cut = texts.select("digest", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))).alias("no"))
    cut = cut.select("digest", "no", F.substring("text", F.col("no") * chunk + 1, F.lit(chunk + overlap)).alias("text"))

    @F.arrow_udf("struct<head: array<bigint>, tail: array<bigint>>")
    def split(numbers: pa.Array, chunks: pa.Array) -> pa.Array:
        heads, tails = [], []
        for no, text in zip(numbers.to_pylist(), chunks.to_pylist()):
            found = borders(text)
            heads.append([no * chunk + b for b in found if b < overlap])
            tails.append([no * chunk + b for b in found if chunk <= b < len(text) - UNSURE])
        return pa.StructArray.from_arrays([pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)], ["head", "tail"])

    return (cut.repartition("digest", "no").withColumn("found", split.asNondeterministic()("no", "text"))
            .select("digest", "no", "text", "found.head", "found.tail"))


def _encode_long(texts: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """Columns digest and ids for texts longer than a chunk, each with its own digest."""
    by_text = Window.partitionBy("digest").orderBy("no")
    start = F.col("no") * chunk
    chunks = _chunks(texts, chunk, overlap).withColumn(
        "cut", F.when(F.col("no") == 0, F.lit(0)).otherwise(F.array_min(F.array_intersect(F.lag("tail").over(by_text), "head"))))
    following = F.lead("cut").over(by_text)
    last = F.lead("no").over(by_text).isNull()
    chunks = chunks.select("digest", "no", "text", F.coalesce("cut", start).alias("begin"),
                           F.when(last, start + F.length("text")).otherwise(F.coalesce(following, start + chunk)).alias("end"),
                           F.count("cut").over(by_text).alias("stretch"))
    part = F.substring("text", (F.col("begin") - start + 1).cast("int"), (F.col("end") - F.col("begin")).cast("int"))
    stretches = (chunks.select("digest", "stretch", F.struct("no", part.alias("text")).alias("part"))
                 .repartition("digest", "stretch").groupBy("digest", "stretch")
                 .agg(F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["text"]), "").alias("text")))
    encoded = stretches.select("digest", F.struct("stretch", _encoded(F.col("text"), path, chunk + overlap).alias("ids")).alias("part"))
    return encoded.groupBy("digest").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        "digest", _joined(F.transform("parts", lambda p: p["ids"])).alias("ids"))


def encode_texts(docs: DataFrame, text_col: str = "text", ranks: str | None = None, out_col: str = "token_bytes",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """All columns of `docs`, and the ids of each whole text as 32-bit little-endian numbers in `out_col`.

    Null and empty texts have no ids (an empty value). Rows stay as they are,
    repeated ones too; equal long texts are encoded once. A column that has
    the name `out_col` already is an error.
    """
    if out_col.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"the rows have a column {out_col} already")
    path, text = ranks or default_ranks(), F.col(text_col)
    is_long = F.coalesce(F.length(text), F.lit(0)) > chunk
    short = docs.where(~is_long).select("*", _encoded(text, path, chunk).alias(out_col))
    long = docs.where(is_long)
    texts = long.groupBy(F.sha2(text, 256).alias("digest")).agg(F.first(text).alias("text"))
    encoded = _encode_long(texts, path, chunk, overlap).withColumnsRenamed({"digest": "__digest", "ids": out_col})
    return short.unionByName(long.join(encoded, F.sha2(text, 256) == F.col("__digest")).drop("__digest"))


def decoded_bytes(ids: Column, ranks: str | None = None) -> Column:
    """The raw bytes that a column of encoded ids stands for, one after the other; empty for null."""
    path = ranks or default_ranks()

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        tool = encoding(path, PATTERN)
        return pa.array([tool.decode_bytes(memoryview(r.as_py() or b"").cast("I").tolist()) for r in rows], pa.binary())

    return decoded(ids)


def round_trip_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every text of documents: token counts, and digests of the ids and of the decoded bytes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs).select("doc_id", "token_bytes")
    return encoded.select("doc_id", (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_bytes", 256).alias("ids_sha256"),
                          F.sha2(decoded_bytes(F.col("token_bytes")), 256).alias("decoded_sha256"))
