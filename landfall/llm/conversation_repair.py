"""Find faults in conversations and repair them with the cheapest edits.

Blank and repeated turns go. The others must end up as an optional system turn followed by
questions and answers in turn; to get there, turns are deleted, given another role, or
inserted without text. Turns whose text breaks off are worth less than whole ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.conversation_grammar import (ASSISTANT, CUT_OFF, DELETE, DELETED, INSERT, KEEP, KEPT, NOTHING,
                                               SYSTEM, USER, Grammar, best_pairs, next_turn, pair_counts)
from landfall.session import checkpoint_root

# Marks of turns that must go, by role: other, system, user, assistant.
BLANK, REPEATED = "0123", "4567"
MARKS = KEPT + CUT_OFF + BLANK + REPEATED
TO_REPAIR = str.maketrans({m: DELETED for m in BLANK + REPEATED})
TO_ROLE = str.maketrans({m: KEPT[i % 4] for i, m in enumerate(MARKS)})
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Pairs that become rules in one pass over the conversations, and the number of passes.
PAIRS, PASSES = 8, 6
SPACE = r"\x20\x09-\x0D"
# Turns with the same number are taken by role, then by text; this much of a text travels for that.
LEAD = 64
ORDER = ["conv_id", "turn", "role", "lead", "said"]


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with whole roles and texts, and the columns that put them in order."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.left(text, F.lit(LEAD)).alias("lead"), F.unhex(F.md5(text)).alias("said"))


def _with(conversations: DataFrame, more: DataFrame) -> DataFrame:
    """Add the columns of ``more`` to the conversation with the same id, NULL included."""
    other = more.withColumnRenamed("conv_id", "same id")
    return conversations.join(other, F.col("conv_id").eqNullSafe(F.col("same id")), "left").drop("same id")


def marked_turns(turns: DataFrame) -> DataFrame:
    """One row per turn without its text: the columns of ``ORDER``, ``row``, and ``mark`` for its role and first fault.

    Faults are, in this order: no text, role and text of an earlier turn, a text whose last
    character is no full stop, exclamation or question mark.
    """
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    cut_off = F.col("text").rlike(rf"[^.!?{SPACE}][{SPACE}]*\z")
    rows = _ordered(turns).select(*ORDER, F.when(blank, 2).when(cut_off, 1).otherwise(0).alias("fault"),
                                  F.monotonically_increasing_id().alias("row")).checkpoint()
    firsts = (rows.where("fault != 2").groupBy("conv_id", "role", "said")
              .agg(F.min(F.struct("turn", "row")).alias("first"), F.count(F.lit(1)).alias("times"))
              .where("times > 1").select(F.col("conv_id").alias("in conversation"), F.col("role").alias("by role"),
                                         F.col("said").alias("said first"), F.col("first.row").alias("first")))
    found = rows.join(firsts, F.expr("conv_id <=> `in conversation` AND role = `by role` AND said = `said first`"), "left")
    fault = F.when((F.col("fault") != 2) & (F.col("first") != F.col("row")), 3).otherwise(F.col("fault"))
    role = F.when(F.col("role") == "", 0).otherwise(F.position(F.left("role", F.lit(1)), F.lit(KEPT[1:])))
    return found.select(*ORDER, "row", F.substr(F.lit(MARKS), fault * 4 + role + 1, F.lit(1)).alias("mark"))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marks of each conversation in a sorted stretch of turns, one string for each batch."""
    for i, batch in enumerate(b for b in batches if len(b)):
        ids, missing = pc.fill_null(batch["conv_id"], 0).to_numpy(), batch["conv_id"].is_null().to_numpy(False)
        starts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])]))
        marks = "".join(batch["mark"].to_pylist())
        parts = [marks[a:b] for a, b in zip(starts, [*starts[1:], len(marks)])]
        at = pa.array(np.full(len(parts), (TaskContext.get().partitionId() << 32) + i))
        yield pa.RecordBatch.from_arrays([batch["conv_id"].take(pa.array(starts)), at, pa.array(parts)],
                                         names=["conv_id", "at", "marks"])


def conversation_marks(marked: DataFrame) -> DataFrame:
    """``conv_id`` and ``marks``, one character for each turn in order."""
    order = [*ORDER, "row"]
    parts = (marked.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "mark")
             .mapInArrow(_strings, "conv_id bigint, at bigint, marks string"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "marks"))), lambda p: p["marks"]), "")
    return parts.groupBy("conv_id").agg(joined.alias("marks"))


def learn_grammar(conversations: DataFrame, passes: int = PASSES, pairs: int = PAIRS) -> Grammar:
    """The grammar of the most frequent pairs in all ``marks``, ``pairs`` more in each of the ``passes``.

    Each distinct string is counted once with its number of conversations. The driver
    receives one number for each pair of symbols.
    """
    distinct = conversations.groupBy("marks").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    rules: list[str] = []
    for _ in range(passes):
        def count(batches: Iterator[pa.RecordBatch], rules: tuple[str, ...] = tuple(rules)) -> Iterator[pa.RecordBatch]:
            grammar, total = Grammar(rules), Counter()
            for batch in batches:
                for marks, times in zip(batch["marks"].to_pylist(), batch["times"].to_pylist()):
                    for pair, n in pair_counts(grammar.compress(marks.translate(TO_REPAIR))).items():
                        total[pair] += n * times
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                                             names=["pair", "times"])

        counted = distinct.mapInArrow(count, "pair string, times bigint").groupBy("pair").agg(F.sum("times").alias("times"))
        found = best_pairs({r["pair"]: r["times"] for r in counted.collect()}, pairs)
        if not found:
            break
        rules += found
    return Grammar(rules)


def find_repairs(conversations: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Faults, cost and edits (``audit``) of each conversation, given by its ``marks``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(rules)
        for batch in batches:
            marks = batch["marks"].to_pylist()
            roles = [m.translate(TO_ROLE) for m in marks]
            counts = [[sum(m.count(c) for c in kind) for m in marks] for kind in (BLANK, REPEATED, CUT_OFF)]
            illegal = [sum(pair not in LEGAL for pair in zip(r, r[1:])) for r in roles]
            cost, audit = zip(*(grammar.repair(m.translate(TO_REPAIR)) for m in marks)) if marks else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(c, pa.int64()) for c in (*counts, illegal, cost)), pa.array(audit, pa.string())],
                names=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return conversations.select("conv_id", "marks").mapInArrow(
        run, "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, each conversation led by its edits, to the repaired turns."""
    edits, at, state, place, out = "", 0, NOTHING, 0, []

    def inserted(conv_id: int | None) -> None:
        nonlocal at, state, place
        while edits[at:at + 1] == INSERT:
            state = next_turn(state)
            out.append((conv_id, place, INSERT, NAMES[state], ""))
            at, place = at + 1, place + 1

    conv_id = None
    for batch in batches:
        for new_id, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                inserted(conv_id)
                conv_id, edits, at, state, place = new_id, audit, 0, NOTHING, 0
                continue
            inserted(conv_id)
            edit, at = edits[at], at + 1
            if edit == DELETE:
                continue
            state = SYSTEM if edit == KEEP and role.startswith("s") else next_turn(state)
            out.append((conv_id, place, edit, role if edit == KEEP else NAMES[state], text))
            place += 1
        yield _turns(out)
        out.clear()
    inserted(conv_id)
    yield _turns(out)


def _turns(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      names=["conv_id", "turn", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, turn`` (from 0), ``edit, role, text``.

    ``repairs`` has one row with ``conv_id`` and ``audit`` for each conversation. A
    conversation comes whole and in order from one task, which holds its edits and one batch of turns.
    """
    led = repairs.select("conv_id", "audit").unionByName(_ordered(turns), allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), *ORDER[1:]]
    return (led.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")
            .mapInArrow(_apply, "conv_id bigint, turn bigint, edit string, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation, which comes in order: its turns as ``role:text``, joined by line feeds."""
    digest, conv_id, ids, found = None, None, [], []
    for batch in batches:
        for new_id, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if turn == 0:
                if digest:
                    ids.append(conv_id)
                    found.append(digest.hexdigest())
                digest, conv_id = hashlib.sha256(), new_id
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
    if digest:
        ids.append(conv_id)
        found.append(digest.hexdigest())
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())],
                                     names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, gaps`` (turn numbers missing between the first and the last), ``blank,
    duplicate, truncated, illegal`` (neighbours whose roles cannot follow each other), ``cost,
    audit`` (the edits in order: Keep, Rerole, Delete, Insert) and ``repaired_sha256``.
    ``conversations`` may name more ids, in ``conv_id``: those without turns get zeros and
    empty texts. Turns are taken by number, NULL first, then by role and text; NULL roles and
    texts count as empty; a repeated row is a duplicate. Other columns are not read. A NULL
    ``conv_id`` is one more conversation.
    """
    checkpoint_root(turns.sparkSession)
    marked = marked_turns(turns).checkpoint()
    marks = conversation_marks(marked)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        marks = _with(ids, marks).select("conv_id", F.coalesce("marks", F.lit("")).alias("marks"))
    marks = marks.checkpoint()
    repairs = find_repairs(marks, tuple(learn_grammar(marks).rules.values())).checkpoint()
    gaps = marked.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    digests = repaired_turns(turns, repairs).mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
    return (_with(_with(repairs, gaps), digests)
            .select("conv_id", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"), "blank", "duplicate",
                    "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
