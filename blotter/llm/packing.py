"""Packing pieces of text into as few sequences of a fixed size as possible."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.token_pieces import token_pieces

SEQUENCE_TOKENS = 2048
#: Documents packed together in one task; each such group may leave a sequence partly empty.
GROUP_DOCUMENTS = 65_536


class OpenBins:
    """Partly filled bins, found by the space left in them.

    A segment tree over the possible spaces tells which of them occur, so
    the tightest bin that fits is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, number: int, space: int) -> None:
        self._bins[space].append(number)
        node = self._leaves + space
        while node and not self._any[node]:
            self._any[node] = 1
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the bin with the least space of at least `size`; its number and space."""
        node = self._leaves + size
        while not self._any[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        space = node - self._leaves
        number = self._bins[space].pop()
        if not self._bins[space]:
            self._any[node] = 0
            while node > 1 and not self._any[node ^ 1]:
                node >>= 1
                self._any[node] = 0
        return number, space


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there; items go from large to small, each into the tightest bin."""
    if len(sizes) and not 0 < sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    bins, offsets, open_, used = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), OpenBins(capacity), 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = open_.take_tightest(size)
        number, space = found or (used, capacity)
        used += found is None
        bins[item], offsets[item] = number, capacity - space
        if space > size:
            open_.put(number, space - size)
    return bins, offsets


def in_groups(items: DataFrame, groups: int, group_col: str) -> DataFrame:
    """Deal rows out evenly, whatever they hold; a repeated task deals its rows the same way."""
    return items.withColumn(group_col, F.pmod(F.monotonically_increasing_id(), F.lit(groups)).cast("int"))


def pack(items: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS, size_col: str = "length") -> DataFrame:
    """All rows and columns of `items`, with the sequence_id and offset where each is placed.

    Sizes must lie between 1 and `capacity`. Rows are dealt out to `groups`
    groups which are packed side by side. Sequences are filled without
    gaps. An empty table gives an empty table.
    """
    columns = items.columns
    schema = items.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def pack_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        bins, offsets = best_fit_decreasing(rows.column(size_col).to_numpy(), capacity)
        numbers = (key[0].as_py() << 40) + bins
        return rows.select(columns).append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))

    return in_groups(items, groups, "__group").groupBy("__group").applyInArrow(pack_group, schema)


def groups_for(docs: DataFrame, per_group: int = GROUP_DOCUMENTS) -> int:
    """The number of groups that holds all documents at `per_group` each."""
    return max(1, ceil(docs.count() / per_group))


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, **options) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Documents are cut only when longer than `capacity`. Null and empty texts
    take one place each; repeated rows are packed like any other. Other
    columns are ignored.
    """
    pieces = token_pieces(docs, capacity, **options).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, groups_for(docs), capacity)


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packing of the table documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
