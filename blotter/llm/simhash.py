"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles. Documents whose fingerprints differ in a few bits are linked, and
linked documents form groups. Pairs are found by a generalised pigeonhole
search: the 64 bits are put into groups, each group gets its own radius, and
two fingerprints within the whole distance must lie within the radius of at
least one group.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.buckets import link_buckets
from blotter.llm.components import connected_components
from blotter.session import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

#: Words hashed at once, so that a very long text needs little more memory than itself.
_STRIDE = 1 << 17


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 when it has no words.

    A-Z are lower-cased, words are split at ASCII white space, and a text
    of fewer words than a shingle is one shingle. A bit is set when more
    than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, _STRIDE):
        part = words[start:min(start + _STRIDE, total) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        values = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(values.view(np.int64))

    return of_texts(text)


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_distance` bits of each other.

    `prints` has one long column, fingerprint, without repeats. Two
    fingerprints end up connected exactly when a chain of pairs within the
    distance joins them; pairs inside a dense group are not all listed.
    """
    total, together = _bit_counts(prints)
    if total < 2:
        return prints.sparkSession.createDataFrame([], "a long, b long")
    plan = plan_search(total, together, max_distance)
    probes = [F.struct(F.lit(k).alias("part"), key.alias("value"))
              for k, (bits, radius) in enumerate(plan) for key in _probe_keys(F.col("fingerprint"), bits, radius)]
    members = prints.select("fingerprint", F.explode(F.array(*probes)).alias("probe")).where("probe.value is not null").select(
        F.xxhash64("probe.part", "probe.value").alias("bucket"),
        F.col("fingerprint").alias("item"), F.col("fingerprint").alias("signature"))
    return link_buckets(members, max_distance, spanning=True)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _probe_keys(value: Column, bits: list[int], radius: int) -> list[Column]:
    """The group's own bits, and those with up to `radius` of them flipped.

    A flip is kept only when it gives the larger number: of two values that
    differ, one reaches the other's own entry this way.
    """
    own = value.bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
    keys = [own]
    for flips in range(1, radius + 1):
        for chosen in combinations(bits, flips):
            moved = own.bitwiseXOR(F.lit(_signed(sum(1 << b for b in chosen))))
            keys.append(F.when(moved > own, moved))
    return keys


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bit i and bit j set."""

    def count(batches):
        total, together = 0, np.zeros((BITS, BITS), dtype=np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            if len(values):
                bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total += len(values)
                together += (bits.T @ bits).astype(np.int64)
        cells = np.r_[together.ravel(), total]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "n"])

    rows = prints.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1, dtype=np.int64)
    for row in rows:
        cells[row.cell] = row.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


#: Cost of comparing one candidate pair, with the cost of one probe row as the unit.
_PAIR_COST = 0.02
_MAX_RADIUS = 2


def plan_search(total: int, together: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Choose bit groups and their radii: the cheapest list of (bits, radius).

    For two to `max_distance` + 1 groups, correlated bits are put together
    and radii are allocated by dynamic programming over the expected number
    of probes and candidate pairs. A group may stay unused. The search is
    exact when the radii plus one add up to `max_distance` + 1.
    """
    share = np.diag(together) / total
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(2, max(2, max_distance + 1) + 1):
        groups = _group_bits(total, together, parts)
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in groups:
            grown = dict(plans)
            for used, (cost, chosen) in plans.items():
                for radius in range(min(_MAX_RADIUS, max_distance - used) + 1):
                    now = cost + _expected_cost(total, differ[bits], radius)
                    if now < grown.get(used + radius + 1, (np.inf,))[0]:
                        grown[used + radius + 1] = (now, [*chosen, (bits, radius)])
            plans = grown
        found = plans.get(max_distance + 1)
        if found and (best is None or found[0] < best[0]):
            best = found
    if best is None:
        raise ValueError(f"no search plan for a distance of {max_distance} bits")
    return best[1]


def _expected_cost(total: int, differ: np.ndarray, radius: int) -> float:
    """Probe rows, and pairs that agree in these bits up to `radius`, given how often each bit differs."""
    at = np.zeros(radius + 2)
    at[0] = 1.0
    for chance in differ:
        at[1:-1] = at[1:-1] * (1 - chance) + at[:-2] * chance
        at[0] *= 1 - chance
    ball = 1 + sum(comb(len(differ), flips) / 2 for flips in range(1, radius + 1))
    return total * ball + _PAIR_COST * total * total / 2 * at[:-1].sum()


def _group_bits(total: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into groups of near equal size, each grown by the bits that correlate most with it."""
    share = np.diag(together) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs((together / total - np.outer(share, share)) / np.outer(spread, spread))
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [free.pop(int(np.argmax(related[np.ix_(free, free)].sum(axis=0))))]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(axis=0)))))
        groups.append(sorted(group))
    return groups


def group_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Columns fingerprint and group_print for distinct fingerprints; the latter names the linked group."""
    groups = connected_components(link_fingerprints(prints, max_distance))
    return prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("group_print"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id in the document's group. Null and empty
    texts have fingerprint zero and are linked like any other; a null id
    keeps its row and never names a group, unless no member has an id.
    Repeated rows are kept. Other columns are ignored. Equal texts are
    compared once, whatever their number.
    """
    prints = materialize(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    grouped = materialize(group_fingerprints(distinct.select("fingerprint"), max_distance).join(distinct, "fingerprint"))
    names = grouped.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    labels = grouped.select("fingerprint", "group_print").join(names, "group_print")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, all columns as they were.

    Documents without an id stay only if their group has no other. Of rows
    with equal id and text one stays. An empty table stays empty.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    prints = materialize(docs.select(key.alias("key"), F.col(id_col).alias("doc_id"),
                                     fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    distinct = materialize(prints.groupBy("fingerprint").agg(first.alias("first")))
    grouped = group_fingerprints(distinct.select("fingerprint"), max_distance).join(distinct, "fingerprint")
    kept = grouped.groupBy("group_print").agg(F.min("first").alias("first")).select(
        F.col("first.key").alias("__kept_key"))
    columns = [docs[c] for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("__row"), key.alias("__key")).join(
        kept, F.col("__key") == F.col("__kept_key"), "left_semi")
    return rows.dropDuplicates(["__key"]).select("__row.*")


def find_near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the table documents."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
