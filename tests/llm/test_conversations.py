"""Conversation repair against a search that keeps the best edits as text."""

from __future__ import annotations

import hashlib
import random
from itertools import product

from blotter.llm import conversation_repair as R

WHITE = " \t\n\x0b\x0c\r"
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def search(rows):
    """Least (cost, edits) over all edits that lead to a well-formed conversation, row by row."""
    best = {"": (0, "", ())}

    def inserted(states):
        states = dict(states)
        for _ in range(3):
            for state, (cost, edits, lines) in list(states.items()):
                for role in ("user", "assistant"):
                    if role[0] in FOLLOWS[state]:
                        new = (cost + 3, edits + "I", lines + (f"{role}:",))
                        states[role[0]] = min(states.get(role[0], new), new)
        return states

    for role, text, fault in rows:
        new = {}
        for state, (cost, edits, lines) in inserted(best).items():
            ways = [(state, (cost + 4, edits + "D", lines))]
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                if role[0] in FOLLOWS[state]:
                    ways.append((role[0], (cost + extra, edits + "K", lines + (f"{role}:{text}",))))
                for other in ("user", "assistant"):
                    if other[0] in FOLLOWS[state]:
                        ways.append((other[0], (cost + 3 + extra, edits + "R", lines + (f"{other}:{text}",))))
            for following, way in ways:
                new[following] = min(new.get(following, way), way)
        best = new
    cost, edits, lines = min(v for state, v in inserted(best).items() if state in ("", "a"))
    return cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def expected(rows):
    seen, faulty, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        bare = text.strip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        counts[fault] += 1
        faulty.append((role or " ", text, fault))
    initials = [r[0] for r, _, _ in faulty]
    turns = {t for t, _, _ in rows if t is not None}
    cost, edits, digest = search(faulty)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, counts["blank"], counts["duplicate"], counts["truncated"],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, digest)


def test_lookup_equals_the_search_for_every_short_conversation():
    kinds = [(r, f) for f in (None, "truncated") for r in "suax"] + [("u", "blank")]
    tables = R.BlockTables()
    for n in range(5):
        for choice in product(range(9), repeat=n):
            assert tables.repair(bytes(choice)) == search([(kinds[k][0], "", kinds[k][1]) for k in choice])[:2], choice


def test_made_up_conversations(spark):
    # Chat turns made up for the test.
    random.seed(4)
    texts = ["Fine.", "No end", "Really?  ", " \n", "", None, "Yes!\t", "é.", "Fine."]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    conversations = {i: [(t, random.choice(roles), random.choice(texts)) for t in sorted(random.sample(range(40), random.randrange(1, 14)))]
                     for i in range(60)}
    conversations[70] = [(None, "user", "A."), (3, "user", "A."), (3, "user", "A."), (5, "assistant", "B." * 40_000)]
    conversations[71] = [(None, "system", "A.")]
    conversations[72] = [(t, ("assistant", "user")[t % 2], f"Turn {t}.") for t in range(3001)]
    rows = [(c, t, r, x, "other") for c, turns in conversations.items() for t, r, x in turns]
    random.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 99, 99]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in R.report_repairs(table, ids).collect()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for c, turns in conversations.items():
        assert got[c] == expected(turns), (c, turns[:20])
    assert len(got) == len(conversations)
    assert R.report_repairs(table.limit(0), ids.limit(0)).collect() == []
