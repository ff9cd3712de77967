"""Conversation repair against exhaustive search. All turns here are invented for the tests."""

import hashlib
import random

import pytest

from landfall.llm import conversation_repair
from landfall.llm.conversation_grammar import FIRST_RULE, Grammar

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit int, marks string"


def cheapest(marks, inserts=2):
    """The least (cost, edits) over all edits with at most two inserted turns."""
    found = []

    def go(i, last, cost, edits, left):
        due = "a" if last == "u" else "u"
        if i == len(marks) and last in ("", "a"):
            found.append((cost, edits))
        if left:
            go(i, due, cost + 5, edits + "I", left - 1)
        if i < len(marks):
            go(i + 1, last, cost + 2, edits + "D", left)
            extra, role = 5 * marks[i].isupper(), marks[i].lower()
            if role != "x":
                go(i + 1, due, cost + extra + 1, edits + "R", left)
                if role == due or role == "s" and not last:
                    go(i + 1, role, cost + extra, edits + "K", left)

    go(0, "", 0, "", inserts)
    return min(found)


@pytest.mark.parametrize("rules", [[], ["ua", "xx", chr(FIRST_RULE) * 2, "Ux", "sA", chr(FIRST_RULE) + "u"]])
def test_repairs_are_cheapest_and_first_in_order(rules):
    rng, grammar = random.Random(8), Grammar(rules)
    for size in range(7):
        for _ in range(150):
            marks = "".join(rng.choices("uasoUASOx", [5, 5, 1, 1, 1, 1, 1, 1, 2], k=size))
            assert grammar.repair(marks) == cheapest(marks), marks


def test_long_conversations_are_repaired_through_rules():
    rules = ["ua"] + [chr(FIRST_RULE + i) * 2 for i in range(12)]
    assert len(Grammar(rules).compress("ua" * 4096)) == 1
    assert Grammar(rules).repair("ua" * 50_000 + "u") == (2, "K" * 100_000 + "D")


def report(spark, turns, more=None):
    rows = spark.createDataFrame([(*t, 1, "z") for t in turns], SCHEMA)
    return {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(rows, more).collect()}


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_report_of_odd_conversations(spark):
    got = report(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Why?"), (2, 3, "user", "Why?"), (2, 3, "assistant", "Because"),
        (3, None, None, None), (3, None, "tool", " \t\n"),
        (4, 1, "assistant", "Hello."), (4, 2, "user", "Hm."), (4, 2, "user", "Hm."), (4, 3, "assistant", "Yes. \n"),
        (None, 5, "user", "é!"), (None, 6, "user", "Answer."),
    ], spark.createDataFrame([(1,), (9,), (None,)], "conv_id bigint").union(
        spark.createDataFrame([(2,), (3,), (4,)], "conv_id bigint")))
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Why?", "assistant:So.")),
        2: (2, 0, 1, 1, 0, 6, "DDD", digest()),
        3: (0, 2, 0, 0, 1, 4, "DD", digest()),
        4: (0, 0, 1, 0, 1, 4, "DKDK", digest("user:Hm.", "assistant:Yes. \n")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 1, 1, "KR", digest("user:é!", "assistant:Answer.")),
    }


def test_empty_table(spark):
    assert report(spark, []) == {}


def test_repaired_turns_hold_inserted_ones(spark):
    turns = spark.createDataFrame([(1, 0, "user", "One."), (1, 1, "user", "Two.")], "conv_id int, turn int, role string, text string")
    repairs = spark.createDataFrame([(1, "KIKI")], "conv_id bigint, audit string")
    assert [tuple(r) for r in conversation_repair.repaired_turns(turns, repairs).collect()] == [
        (1, 0, "K", "user", "One."), (1, 1, "I", "assistant", ""), (1, 2, "K", "user", "Two."), (1, 3, "I", "assistant", "")]


def test_conversations_longer_than_a_batch(spark):
    words = [f"Turn {i}." for i in range(3000)]
    turns = [(7, i, "assistant" if i % 2 else "user", w) for i, w in enumerate(words)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        got = report(spark, turns)[7]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == (0, 0, 0, 0, 0, 0, "K" * 3000, digest(*[f"{r}:{t}" for _, _, r, t in turns]))
