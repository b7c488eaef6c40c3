"""Pairs of incidents by distance, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from blotter.plans.risk_reports import pairs_by_distance

STEPS = {"blocks_apart": ("block", 100), "weeks_apart": ("day", 7)}


def test_every_near_pair_counts_once_though_only_one_side_looks_for_it(spark):
    rng = random.Random(5)
    cells = Counter(("theft", rng.choice(["A ST", "B ST"]), rng.randrange(0, 3000, 50), rng.randrange(-90, 90)) for _ in range(500))
    listed = [c for c, n in cells.items() for _ in range(n)]
    expected = Counter()
    for k, (_, street, block, day) in enumerate(listed):
        for _, other, near, soon in listed[:k]:
            apart = abs(block - near) // 100, abs(day - soon) // 7
            if street == other and max(apart) < 4:
                expected[apart] += 1
    rows = spark.createDataFrame([(*c, n) for c, n in cells.items()], "category string, street string, block int, day int, n long")
    found = pairs_by_distance(rows, STEPS)
    assert {(r.blocks_apart, r.weeks_apart): r.pairs for r in found.collect() if r.pairs} == expected
    # A cell is listed under its own stretch and four of its eight neighbours.
    assert "explode([[0,0],[0,1],[1,-1],[1,0],[1,1]])" in found._jdf.queryExecution().optimizedPlan().toString()
