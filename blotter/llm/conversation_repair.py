"""Repairing the structure of chat conversations at the least cost.

A well-formed conversation is empty, or has turns of user and assistant in
alternation, ending with the assistant, after at most one system turn. Rows
can be kept, given another role or deleted, and empty turns inserted.

The cheapest edits come from the costs of finishing the conversation from
each row on, one for each state of the pattern. Less their minimum, such cost
vectors take only a few values, so their changes over every possible block of
rows are computed once and then looked up, block by block from the last row
to the first. Going back down the blocks, each is expanded row by row, and of
equally cheap edits the one first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize

#: Costs of the edits; rows cut off before their end cost extra unless deleted.
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Rows that one table lookup covers.
BLOCK = 3
#: What counts as white space.
WHITE = " \t\n\x0b\x0c\r"

# States of the pattern: nothing yet, after the system turn, after a user, after an assistant.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that comes next by relabelling or inserting, and the state it leads to.
_NEXT = {_EMPTY: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _ASSISTANT), _ASSISTANT: ("user", _USER)}
#: Costs and edits that finish a conversation after its last row.
_FINISH = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
# Kinds of rows: by initial of the role (s, u, a, others), the same cut off, and rows that must go.
_KINDS, _MUST_GO = 9, 8
# A row's code is its initial, plus 4 for each fault: cut off, blank, repeated.
_CUT_OFF, _BLANK, _REPEATED = 1, 2, 3
#: Initials that may follow each other.
_LEGAL = np.zeros((4, 4), bool)
_LEGAL[0, 1] = _LEGAL[1, 2] = _LEGAL[2, 1] = True


def _after_keeping(state: int, initial: int) -> int | None:
    if initial == 0:
        return _SYSTEM if state == _EMPTY else None
    role, following = _NEXT[state]
    return following if initial == {"user": 1, "assistant": 2}[role] else None


def _step(costs: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """Costs from before a row of this kind, given those from after it, and for each state the first edits and where they lead."""
    extra = CUT_OFF if 4 <= kind < _MUST_GO else 0
    choices: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        ways = [(DELETE + costs[state], "D", state)]
        if kind != _MUST_GO:
            kept = _after_keeping(state, kind % 4)
            if kept is not None:
                ways.append((extra + costs[kept], "K", kept))
            following = _NEXT[state][1]
            ways.append((RELABEL + extra + costs[following], "R", following))
        choices.append(ways)
    best = [min(ways)[0] for ways in choices]
    for _ in range(2):
        best = [min(best[q], INSERT + best[_NEXT[q][1]]) for q in range(4)]

    def first_edits(state: int) -> tuple[str, int]:
        options = [(edit, following) for cost, edit, following in choices[state] if cost == best[state]]
        if INSERT + best[_NEXT[state][1]] == best[state]:
            options.append(("I", _NEXT[state][1]))
        edit, following = min(options)
        if edit != "I":
            return edit, following
        rest, end = first_edits(following)
        return "I" + rest, end

    return tuple(best), [first_edits(state) for state in range(4)]


class BlockTables:
    """What every block of rows does to every normalised cost vector that can occur."""

    def __init__(self, block: int = BLOCK):
        self.block = block
        finish = tuple(cost for cost, _ in _FINISH)
        vectors, self.steps = {finish: 0}, []
        for vector in (queue := [finish]):
            row = []
            for kind in range(_KINDS):
                best, edits = _step(vector, kind)
                least = min(best)
                normal = tuple(b - least for b in best)
                if normal not in vectors:
                    vectors[normal] = len(vectors)
                    queue.append(normal)
                row.append((vectors[normal], least, edits))
            self.steps.append(row)
        self.vectors = queue
        self.blocks = [[self._through(v, kinds) for kinds in product(range(_KINDS), repeat=block)] for v in range(len(queue))]

    def _through(self, vector: int, kinds: Iterable[int]) -> tuple[int, int]:
        total = 0
        for kind in reversed(list(kinds)):
            vector, cost, _ = self.steps[vector][kind]
            total += cost
        return vector, total

    def repair(self, kinds: bytes) -> tuple[int, str]:
        """Least cost of repairing rows of these kinds, and the edits: K, R, D for rows, I before them or at the end."""
        size, total = self.block, 0
        head = len(kinds) % size
        codes = np.zeros((len(kinds) - head) // size, np.int64)
        for i in range(size):
            codes = codes * _KINDS + np.frombuffer(kinds, np.uint8)[head + i::size]
        vector, after = 0, []
        for code in codes[::-1].tolist():
            after.append(vector)
            vector, cost = self.blocks[vector][code]
            total += cost
        first, cost = self._through(vector, kinds[:head])
        total += cost + self.vectors[first][_EMPTY]
        state, edits = _EMPTY, []
        for start, vector in [(0, vector)] * bool(head) + list(zip(range(head, len(kinds), size), reversed(after))):
            rows, expanded = kinds[start:head if start < head else start + size], []
            for kind in reversed(rows):
                vector, _, ways = self.steps[vector][kind]
                expanded.append(ways)
            for ways in reversed(expanded):
                edit, state = ways[state]
                edits.append(edit)
        return total, "".join(edits) + _FINISH[state][1]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    """The tables, built once in each worker."""
    return BlockTables()


def _prepared(rows: DataFrame) -> DataFrame:
    """Columns conv_id, turn, role, text and digest; null roles and texts are one space."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(F.to_json(F.array(role, text)), 256).alias("digest"))


def _stream_by(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows of a sorted partition by their first column, one at a time."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    return groupby(rows, key=lambda row: row[0])


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    `rows` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken in order, null ones first; rows of one turn in a fixed order,
    equal ones together. Columns: gaps (turn numbers missing between the
    first and the last), rows by their first fault: blank, duplicate (role
    and text seen earlier in the conversation) and truncated (not ending with
    . ! or ?), illegal (neighbouring roles that may not follow each other),
    cost, and audit, the edits' initials: Keep, Rerole, Delete, Insert.

    Texts stay out of this step, and equal rows of a turn are counted before
    they are shuffled. A conversation takes a byte or two a row in its task.
    """
    text = F.rtrim(F.col("text"), F.lit(WHITE))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(text == "", _BLANK).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), _CUT_OFF).otherwise(0)
    counted = (_prepared(rows).groupBy("conv_id", "turn", "digest", initial.alias("initial"), fault.alias("fault"))
               .agg(F.count(F.lit(1)).alias("copies")))
    first = counted.groupBy("conv_id", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    known = counted.join(first.withColumnsRenamed({"conv_id": "c", "digest": "d"}),
                         F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d")))
    known = known.withColumn("seen", ~F.col("turn").eqNullSafe(F.col("first.turn")))
    columns = ["conv_id", "turn", "initial", "fault", "seen", "copies"]
    sums = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, turns in _stream_by(batches, columns):
            codes, numbers, lowest, last = bytearray(), 0, None, None
            for _, turn, initial, fault, seen, copies in turns:
                if turn is not None and turn != last:
                    lowest, last, numbers = turn if lowest is None else lowest, turn, numbers + 1
                again = initial + 4 * (fault if fault == _BLANK else _REPEATED)
                codes.append(again if seen else initial + 4 * fault)
                codes.extend(bytes([again]) * (copies - 1))
            code = np.frombuffer(bytes(codes), np.uint8)
            faults = np.bincount(code // 4, minlength=4).tolist()
            kinds = np.where(code // 4 >= _BLANK, _MUST_GO, code).astype(np.uint8)
            cost, audit = block_tables().repair(kinds.tobytes())
            illegal = int((~_LEGAL[code[:-1] % 4, code[1:] % 4]).sum())
            values = [last - lowest + 1 - numbers if numbers else 0, faults[_BLANK], faults[_REPEATED], faults[_CUT_OFF], illegal, cost]
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **dict(zip(sums, values)), "audit": audit}], schema=schema)

    id_type = rows.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if id_type == "string" else pa.int64()), *[(c, pa.int64()) for c in sums], ("audit", pa.string())])
    return (known.select(*columns, "digest").repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
            .select(*columns).mapInArrow(plan, f"conv_id {id_type}, {', '.join(c + ' long' for c in sums)}, audit string"))


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text, one row per turn.

    `plans` comes from `plan_repairs` over the same rows. Each partition holds
    whole conversations in order; rows pass through one at a time.
    """
    turns = _prepared(rows).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "digest", "role", "text")
    both = turns.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    columns = ["conv_id", "audit", "role", "text"]

    def repaired(turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        _, audit, _, _ = next(turns)
        state = _EMPTY
        for edit in audit:
            _, _, role, text = (None, None, None, "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            if edit == "K":
                state = _after_keeping(state, {"s": 0, "u": 1, "a": 2}[role[0]])
            else:
                role, state = _NEXT[state]
            yield role, text

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, turns in _stream_by(batches, columns):
            for place, (role, text) in enumerate(repaired(turns)):
                out.append({"conv_id": conv_id, "place": place, "role": role, "text": text})
                size += len(text)
                if size > 4_000_000 or len(out) > 10_000:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema=schema)

    id_type = rows.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if id_type == "string" else pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), F.asc_nulls_first("turn"), "digest")
            .select(*columns).mapInArrow(apply, f"conv_id {id_type}, place long, role string, text string"))


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of the lines `role:text` of each repaired conversation, in the order `apply_repairs` gives them."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, turns in _stream_by(batches, ["conv_id", "place", "role", "text"]):
            state = hashlib.sha256()
            for _, place, role, text in turns:
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": state.hexdigest()}], schema=schema)

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if id_type == "string" else pa.int64()), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def report_repairs(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text for every conv_id of `conversations`, those without rows included."""
    plans = materialize(plan_repairs(rows))
    done = digests(apply_repairs(rows, plans))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = ids.join(plans, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    found = found.join(done, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return found.select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in plans.columns[1:-1]],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
