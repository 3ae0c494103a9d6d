from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from ledgercheck.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, hash string, kind string, audit string"


def table(spark, rows):
    """Made-up chat turns, with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "h", "k", "a") for r in rows], SCHEMA).repartition(3)


def every_way(messages):
    """Cost and initials of the best of all edits, tried one by one."""
    gaps = ["", "u", "a", "ua", "au"]
    choices = [["D"] + ([] if gone else ["K", "Ru", "Ra"]) for _, gone, _ in messages]
    best = (99, "")
    for inserts in product(gaps, repeat=len(messages) + 1):
        for edits in product(*choices):
            roles, audit, cost = inserts[0], "I" * len(inserts[0]), 2 * len("".join(inserts))
            for (initial, _, truncated), edit, after in zip(messages, edits, inserts[1:]):
                roles += {"K": initial, "D": ""}.get(edit, edit[1:]) + after
                audit += edit[0] + "I" * len(after)
                cost += {"K": 0, "D": 3}.get(edit, 2) + (truncated and edit != "D")
            if (cost, audit) < best and re.fullmatch("(s?(ua)+)?", roles):
                best = cost, audit
    return best


def test_edits_are_the_cheapest_of_all_and_the_first_in_order():
    draws = random.Random(1)
    for n in (0, 1, 2, 2, 3, 3, 3, 3, 3, 3, 3):
        messages = [(draws.choice("suuaat"), draws.random() < 0.2, draws.random() < 0.3) for _ in range(n)]
        assert conversations.cheapest_edits(messages) == every_way(messages), messages


def test_blocks_change_nothing():
    draws = random.Random(2)
    for _ in range(60):
        messages = [(draws.choice("suuuaaat"), draws.random() < 0.2, draws.random() < 0.3) for _ in range(draws.randrange(20))]
        assert conversations.cheapest_edits(messages, block=3) == conversations.cheapest_edits(messages), messages


def test_faults_and_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"), (1, 4, "user", None),
        (2, None, None, "Who says so?"), (2, 0, "user", " \n"), (3, 5, "assistant", "Only an answer."), (None, 1, "user", "Whose?"),
    ]
    df = table(spark, rows)
    repairs = conversations.find_repairs(df)
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        1: (1, 1, 1, 1, 1, 7, "KKKDD"), 2: (0, 1, 0, 0, 1, 6, "DD"), 3: (0, 0, 0, 0, 0, 2, "IK"), None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    after = conversations.repaired(df, repairs)
    assert sorted(map(tuple, after.collect()), key=str) == sorted([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello"),
        (3, 0, "user", ""), (3, 1, "assistant", "Only an answer."), (None, 0, "user", "Whose?"), (None, 1, "assistant", ""),
    ], key=str)
    want = {1: "system:Be kind.\nuser:Hi?\nassistant:Hello", 3: "user:\nassistant:Only an answer.", None: "user:Whose?\nassistant:"}
    assert {r.conv_id: r.sha256 for r in conversations.digests(after).collect()} == {k: sha256(v.encode()).hexdigest() for k, v in want.items()}


def test_long_conversation_over_many_batches_and_an_empty_table(spark):
    rows = [(k % 2, k // 2, ("user", "assistant")[k // 2 % 2], f"Message {k}.") for k in range(6000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        df = table(spark, rows)
        repairs = conversations.find_repairs(df)
        assert {(r.conv_id, r.cost, r.audit) for r in repairs.collect()} == {(0, 0, "K" * 3000), (1, 0, "K" * 3000)}
        assert conversations.repaired(df, repairs).count() == 6000
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert conversations.find_repairs(df.limit(0)).count() == 0
