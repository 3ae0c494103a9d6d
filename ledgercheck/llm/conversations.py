"""Cheapest repairs that make conversations alternate between user and assistant.

A repaired conversation is empty, or holds an optional system message and then
pairs of a user and an assistant message. Its edits are a path through a
lattice: how many messages are behind, and which role came last. The path is
searched from both ends at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLOCK = 512
# Where a role's initial leads from: the start, and after a system, user or assistant message.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1

Message = tuple[str, bool, bool]  # the role's initial, whether it must go, whether it is truncated
Labels = dict[int, tuple[int, str]]  # cost and edits, by state


def cheapest_edits(messages: list[Message], block: int = BLOCK) -> tuple[int, str]:
    """Least cost, and the edits' initials, in ASCII order the first of equally cheap ones.

    K keeps a message, R gives it the user's or assistant's role, D deletes it and
    I inserts an empty one. Long conversations are solved block by block from the
    end, each with the cheapest rests that it can lead to.
    """
    rest: Labels = dict.fromkeys(ENDS, (0, ""))
    for low in reversed(range(0, len(messages) or 1, block)):
        part = messages[low : low + block]
        rest = {state: _search(part, state, rest) for state in (range(len(NEXT)) if low else (0,))}
    return rest[0]


def _search(messages: list[Message], start: int, rest: Labels) -> tuple[int, str]:
    """Dijkstra's search from ``start`` and from all ends, whose labels are ``rest``.

    A node is a number of messages and a state. Of equal costs, the end nearer to
    a search's own origin comes first; then no free step leads back, and the first
    label taken from a heap is a node's least. Once both heaps together exceed the
    best cost, every cheapest path has been met.
    """
    n = len(messages)
    ahead, back = {}, {}
    heaps = [(0, 0, "", start)], []
    for state, (cost, edits) in rest.items():
        heappush(heaps[1], (cost, 0, edits, state))
    best = (float("inf"), "")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        forward = heaps[0][0][0] <= heaps[1][0][0]
        cost, steps, edits, state = heappop(heaps[not forward])
        at = steps if forward else n - steps
        own, other = (ahead, back) if forward else (back, ahead)
        if (at, state) in own:
            continue
        own[at, state] = cost, edits
        if forward and at == n and state in rest:
            best = min(best, (cost + rest[state][0], edits + rest[state][1]))
        for added, edit, moved, to in _onward(messages, at, state) if forward else _backward(messages, at, state):
            node = at + moved if forward else at - moved, to
            if node in other:
                met, more = other[node]
                best = min(best, (cost + added + met, edits + edit + more if forward else more + edit + edits))
            if node not in own:
                heappush(heaps[not forward], (cost + added, steps + moved, edits + edit if forward else edit + edits, to))
    return best


def _onward(messages: list[Message], at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Cost, initial, messages passed and new state of every edit possible at a node."""
    follows = NEXT[state]
    for initial in ROLES:
        if initial in follows:
            yield INSERT, "I", 0, follows[initial]
    if at == len(messages):
        return
    initial, must_go, truncated = messages[at]
    yield DELETE, "D", 1, state
    if not must_go:
        flaw = TRUNCATED * truncated
        if initial in follows:
            yield flaw, "K", 1, follows[initial]
        for new in ROLES:
            if new in follows:
                yield REROLE + flaw, "R", 1, follows[new]


def _backward(messages: list[Message], at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """The edits that lead to a node, with the state they came from."""
    for before in range(len(NEXT)):
        for added, edit, moved, to in _onward(messages, at, before):
            if not moved and to == state:
                yield added, edit, moved, before
        if at:
            for added, edit, moved, to in _onward(messages, at - 1, before):
                if moved and to == state:
                    yield added, edit, moved, before


def _described(messages: DataFrame) -> DataFrame:
    """Messages with what their order and faults depend on; hashes stand for the texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return messages.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("hash"), F.xxhash64(F.lit(1), role, text).alias("check"),
        F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1).alias("last"),
    )


def _in_order(messages: DataFrame, *first: Column) -> DataFrame:
    return messages.repartition("conv_id").sortWithinPartitions(F.asc_nulls_first("conv_id"), *first, F.asc_nulls_first("turn"), "role", "hash", "check")


def find_repairs(messages: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation, one row each.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, null roles and texts count as empty, a null ``conv_id`` is one
    conversation. Messages go by turn, nulls first, those of one turn by role and
    then in a fixed order in which equal ones are neighbours.

    The first fault of a message counts: ``blank``, ``duplicate`` (role and text
    came before) or ``truncated`` (ends in none of ``.!?``). ``gaps`` counts missing
    turns between the first and the last, ``illegal`` the neighbours whose roles
    may not follow each other. ``cost`` and ``audit`` are those of
    :func:`cheapest_edits`; blank and duplicate messages have to go.

    A task holds some 40 bytes for each message of one conversation, no texts.
    """
    narrow = _in_order(_described(messages).drop("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation in _runs(batches):
            turns, roles, last = (conversation.column(c) for c in ("turn", "role", "last"))
            initials, last = [r[:1] for r in roles.to_pylist()], np.array(last.to_pylist(), object)
            _, first = np.unique(np.array([conversation.column(c).to_numpy() for c in ("hash", "check")]), axis=1, return_index=True)
            blank, duplicate = last == "", np.ones(len(last), bool)
            duplicate[first] = False
            duplicate &= ~blank
            truncated = ~(blank | duplicate | np.isin(last, list(".!?")))
            known = turns.drop_null().to_numpy()
            gaps = int(known.max() - known.min()) + 1 - len(np.unique(known)) if len(known) else 0
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            yield conversation.column("conv_id")[0].as_py(), gaps, int(blank.sum()), int(duplicate.sum()), int(truncated.sum()), illegal, *(
                cheapest_edits(list(zip(initials, (blank | duplicate).tolist(), truncated.tolist()))))

    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return narrow.mapInArrow(lambda batches: _packed(judge(batches), schema), schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each conversation in sorted batches, which it may span."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("conv_id")
        keys = np.c_[ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()]
        ends = [*(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(batch)]
        if held and held[-1].column("conv_id")[0].as_py() != ids[0].as_py():
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        for low, high in zip([0, *ends], ends):
            held.append(batch.slice(low, high - low))
            if high < len(batch):
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _packed(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a few megabytes."""
    names, types = zip(*((name, pa.int64() if kind == "long" else pa.string()) for name, kind in map(str.split, schema.split(", "))))

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > 1 << 22:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _stream(df: DataFrame, handle: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass each partition's rows, in order, through ``handle``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(handle(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), schema)

    return df.mapInArrow(run, schema)


def repaired(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages after the edits of :func:`find_repairs`: ``conv_id``, ``at``, ``role``, ``text``.

    ``at`` numbers a conversation's messages from 0. Inserted ones have an empty
    text. A conversation without any message left has no row. Each partition
    holds whole conversations, one after another in this order; texts pass
    through one by one.
    """
    edits = repairs.select("conv_id", F.lit(0).alias("kind"), "audit")
    both = _described(messages).drop("last").withColumn("kind", F.lit(1)).unionByName(edits, allowMissingColumns=True)

    def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv, left, at, state = None, iter(""), 0, 0

        def inserted() -> Iterator[tuple]:
            """The insertions due before the next message, which ``edit`` then tells of."""
            nonlocal at, state, edit
            while (edit := next(left, "")) == "I":
                role = "assistant" if state == 2 else "user"
                state = NEXT[state][role[0]]
                yield conv, at, role, ""
                at += 1

        edit = ""
        for of, kind, audit, role, text in rows:
            if not kind:
                yield from inserted()
                conv, left, at, state = of, iter(audit), 0, 0
                continue
            yield from inserted()
            if edit == "R":
                role = "assistant" if state == 2 else "user"
            if edit != "D":
                state = NEXT[state][role[0]]
                yield conv, at, role, text
                at += 1
        yield from inserted()

    rows = _in_order(both, F.col("kind")).select("conv_id", "kind", "audit", "role", "text")
    return _stream(rows, apply, "conv_id long, at long, role string, text string")


def digests(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the ``role:text`` of all its messages, joined by line ends.

    Takes what :func:`repaired` returns, for it relies on that order.
    """

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv = code = None
        for of, at, role, text in rows:
            if not at:
                if code:
                    yield conv, code.hexdigest()
                conv, code = of, sha256()
            code.update(("\n" * (at > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        if code:
            yield conv, code.hexdigest()

    return _stream(messages, digest, "conv_id long, sha256 string")
