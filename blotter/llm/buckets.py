"""Comparing the members of many buckets, most of them tiny and a few very large."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize

#: Members of one bucket that are compared in one task. Larger buckets are
#: cut into chunks, and every pair of chunks is compared on its own.
CHUNK = 8192

#: Whether signatures (first argument) are close to others, or to a single one (second argument).
Near = Callable[[np.ndarray, np.ndarray], np.ndarray]

_FOUND = pa.schema([("bucket", pa.int64()), ("chunk", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])


def link_buckets(members: DataFrame, limit: int | Near, spanning: bool, chunk: int = CHUNK) -> DataFrame:
    """Pairs (a, b) of items that share a bucket and whose signatures are close.

    They are close when they differ in `limit` bits or fewer, or as the
    function given as `limit` tells.

    `members` has the long columns bucket, item and signature; an item may
    be listed in many buckets, and repeated rows count once. With `spanning`
    a large bucket yields only links that connect what its pairs connect,
    not every pair.
    """
    near = limit if callable(limit) else lambda a, b: np.bitwise_count(a ^ b) <= limit

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in _whole_buckets(batches, chunk):
            if number is None:
                for a, b in _close_pairs(rows, near, spanning):
                    yield _found(None, None, a, b)
            else:
                yield _found(rows[0], number, rows[1], rows[2])

    def compare_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _whole_buckets(batches, None):
            for a, b in _close_pairs(rows, near, spanning):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    found = materialize(members.select("bucket", "item", "signature").repartition("bucket").sortWithinPartitions(
        "bucket").mapInArrow(compare, "bucket long, chunk int, a long, b long"))
    crowded = found.where("bucket is not null")
    totals = crowded.groupBy("bucket").agg((F.max("chunk") + 1).alias("chunks"))
    cells = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.least("chunk", other) * F.col("chunks") + F.greatest("chunk", other))
    dealt = crowded.join(totals, "bucket").select(F.explode(cells).alias("cell"), "bucket", "a", "b").select(
        F.xxhash64("bucket", "cell").alias("bucket"), "a", "b")
    across = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare_all, "a long, b long")
    return found.where("bucket is null").select("a", "b").union(across).distinct()


def _found(bucket: np.ndarray | None, number: int | None, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    n = len(a)
    return pa.RecordBatch.from_arrays([
        pa.nulls(n, pa.int64()) if bucket is None else pa.array(bucket),
        pa.nulls(n, pa.int32()) if number is None else pa.array(np.full(n, number, np.int32)),
        pa.array(a), pa.array(b)], schema=_FOUND)


def _whole_buckets(batches: Iterable[pa.RecordBatch], chunk: int | None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Regroup sorted rows (bucket, item, signature) so that no bucket is cut.

    A bucket of over `chunk` members comes in numbered parts instead; all
    other rows come without a number.
    """
    held, crowded, parts = np.empty((3, 0), np.int64), None, 0
    for batch in _and_end(batches):
        if batch is not None:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if not held.shape[1]:
            continue
        open_from = held.shape[1] if batch is None else int(np.argmax(held[0] == held[0, -1]))
        done, held = held[:, :open_from], held[:, open_from:]
        if crowded is not None and done.shape[1]:
            own = int(np.argmax(np.r_[done[0] != crowded, True]))
            if own:
                yield parts + 1, done[:, :own]
            done, crowded = done[:, own:], None
        if done.shape[1]:
            yield None, done
        if chunk is not None and held.shape[1] > chunk:
            held = held[:, np.unique(held[1], return_index=True)[1]]
            if held.shape[1] > chunk:
                parts = parts + 1 if crowded == held[0, 0] else 0
                crowded = held[0, 0]
                yield parts, held
                held = held[:, :0]


def _and_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


#: Buckets of up to this many members are compared side by side, all at once.
_SMALL = 32


def _close_pairs(rows: np.ndarray, near: Near, spanning: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs inside each bucket of sorted whole buckets."""
    bucket, items, signatures = rows[0], rows[1], rows[2].view(np.uint64)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    for gap in range(1, int(min(_SMALL, sizes.max()))):
        at = np.flatnonzero((bucket[gap:] == bucket[:-gap]) & (items[gap:] != items[:-gap]))
        if not len(at):
            continue
        at = at[near(signatures[at + gap], signatures[at])]
        if len(at):
            yield items[at], items[at + gap]
    compare = _spanning_links if spanning else _all_links
    for k in np.flatnonzero(sizes > _SMALL):
        own, first = np.unique(items[starts[k]:starts[k] + sizes[k]], return_index=True)
        yield from compare(own, signatures[starts[k]:starts[k] + sizes[k]][first], near)


def _spanning_links(items: np.ndarray, signatures: np.ndarray, near: Near) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk from item to item over close signatures; each item is reached once."""
    while len(items) > 1:
        reached = [(items[0], signatures[0])]
        items, signatures = items[1:], signatures[1:]
        while reached and len(items):
            item, signature = reached.pop()
            close = near(signatures, signature)
            if close.any():
                found = items[close]
                reached.extend(zip(found, signatures[close]))
                yield np.full(len(found), item), found
                items, signatures = items[~close], signatures[~close]


def _all_links(items: np.ndarray, signatures: np.ndarray, near: Near) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for k in range(len(items) - 1):
        close = near(signatures[k + 1:], signatures[k])
        if close.any():
            found = items[k + 1:][close]
            yield np.full(len(found), items[k]), found
