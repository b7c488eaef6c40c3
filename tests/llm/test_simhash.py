"""Fingerprints against a plain rendering, and links against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from blotter.llm.buckets import link_buckets
from blotter.llm.components import connected_components
from blotter.llm.simhash import (drop_near_duplicates, link_fingerprints, near_duplicate_groups, plan_search, text_fingerprint)

DOCS = "doc_id long, text string, lang string, fingerprint string, root int"


def roots_of(nodes, links):
    """The smallest reachable node of each, one link after the other."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_a_plain_rendering(spark):
    texts = [None, "", "One", "two Words", "Ü a B\nc  d", "a b c a b c a b c", "x " * 200_000]
    assert [text_fingerprint(t) for t in texts[:-1]] == [plain_fingerprint(t) for t in texts[:-1]]
    assert text_fingerprint(texts[-1]) == text_fingerprint("x x x")
    # A single shingle's fingerprint is its hash, which Spark computes too.
    assert spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0] == np.uint64(text_fingerprint("One TWO three")).astype(np.int64)


def near(rng, value, flips):
    for bit in rng.sample(range(64), flips):
        value ^= 1 << bit
    return value


def test_links_connect_exactly_what_all_pairs_connect(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(150)] + [0]
    values = {near(rng, s, rng.randint(0, 4)) for s in seeds for _ in range(6)} | set(seeds)
    values |= {near(rng, seeds[0], rng.randint(0, 3)) for _ in range(300)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = [(r.a, r.b) for r in link_fingerprints(prints).collect()]
    bits = np.array(signed, dtype=np.int64).view(np.uint64)
    pairs = [(signed[i], signed[j]) for i in range(len(bits)) for j in np.flatnonzero(np.bitwise_count(bits[i:] ^ bits[i]) <= 3) + i if i != j]
    assert roots_of(signed, links) == roots_of(signed, pairs)
    assert all(bin((a ^ b) & (1 << 64) - 1).count("1") <= 3 for a, b in links)


def test_search_plans_cover_the_distance_at_any_size():
    rng = np.random.default_rng(1)
    bits = rng.random((5000, 64)) < np.linspace(0.2, 0.8, 64)
    for total in (5000, 5_000_000_000):
        plan = plan_search(total, (bits.T.astype(float) @ bits) * total / 5000, 3)
        assert sum(radius + 1 for _, radius in plan) == 4
        used = [b for group, _ in plan for b in group]
        assert len(used) == len(set(used))
    assert max(radius for _, radius in plan) > 0


def test_crowded_buckets_are_split_without_loss(spark):
    rng = random.Random(2)
    items = [(7, i, near(rng, 12345, 2) % (1 << 63)) for i in range(400)] + [(8, 1000 + i, i) for i in range(3)] * 2 + [(9, 5000, 0)]
    members = spark.createDataFrame(items, "bucket long, item long, signature long")
    whole = {tuple(sorted(r)) for r in link_buckets(members, 3, spanning=False).collect()}
    assert whole == {tuple(sorted(r)) for r in link_buckets(members, 3, spanning=False, chunk=50).collect()}
    nodes = [i for _, i, _ in items]
    assert roots_of(nodes, whole) == roots_of(nodes, [tuple(r) for r in link_buckets(members, 3, spanning=True, chunk=50).collect()])


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


ROWS = [(5, "same words in this text", "en", "f", 1), (3, "same words in this text", None, "g", 2),
        (9, None, "en", None, None), (8, "", "de", None, 3), (8, "", "de", None, 3), (None, "Same words in THIS text", "en", "h", 4),
        (20, "something else altogether here", "en", None, 5), (None, "an unnamed text of its own", None, None, None)]


def test_groups_are_named_by_their_smallest_id(spark):
    found = near_duplicate_groups(spark.createDataFrame(ROWS, DOCS)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [
        (-1, -1), (-1, 3), (3, 3), (5, 3), (8, 8), (8, 8), (9, 8), (20, 20)]
    assert {r.fingerprint for r in found if r.component_id == 8} == {"0" * 16}
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_one_document_of_each_group_stays_unchanged(spark):
    kept = drop_near_duplicates(spark.createDataFrame(ROWS, DOCS))
    assert kept.columns == ["doc_id", "text", "lang", "fingerprint", "root"]
    assert {tuple(r) for r in kept.collect()} == {ROWS[1], ROWS[3], ROWS[6], ROWS[7]} and kept.count() == 4
    assert drop_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
