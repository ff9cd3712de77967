"""The cheapest repair of a conversation, found on a grammar that all conversations share.

A conversation is a string with one mark for each turn. Frequent pairs of marks become rules
(Re-Pair), so a long conversation is a few symbols. Each symbol has one transfer table: what
it costs to get from each state of the repaired conversation to each other one. The table of a
rule is the min-plus product of its two halves. It also remembers where the halves meet, which
makes it a rope: the edits behind any cost can be read off without ever having been copied.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

# Marks of a turn's role: other, system, user, assistant; capitals where the text is cut off.
KEPT, CUT_OFF, DELETED = "osua", "OSUA", "x"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 1, 2, 5, 5
# What the repaired conversation ends with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
FIRST_RULE = 0xE000


class Transfer(NamedTuple):
    """For each pair of states: the cost, the order of the edits among those from the same state, and their source.

    ``source`` holds the edits of a single mark, or the state in which the halves of a rule meet.
    """

    cost: list[list[float]]
    order: list[list[int]]
    source: list[list]


def next_turn(state: int) -> int:
    """The state after a turn of the role that is due."""
    return ASSISTANT if state == USER else USER


def mark_transfer(mark: str) -> Transfer:
    """What a single turn can become. Turns are inserted before the one that makes them necessary."""
    best: list[dict] = []
    for state in STATES:
        options = [(DELETE_COST, DELETE, state)]
        if mark != DELETED:
            extra = CUT_OFF_COST if mark in CUT_OFF else 0
            role = KEPT.index(mark.lower())
            for edits, price, before in (("", 0, state), (INSERT, INSERT_COST, next_turn(state))):
                if role == next_turn(before) or role == SYSTEM and before == NOTHING:
                    options.append((price + extra, edits + KEEP, role))
                options.append((price + extra + REROLE_COST, edits + REROLE, next_turn(before)))
        best.append({end: min(o[:2] for o in options if o[2] == end) for end in {o[2] for o in options}})
    order = [sorted(ends, key=lambda end: ends[end][1]) for ends in best]
    return Transfer([[b[j][0] if j in b else inf for j in STATES] for b in best],
                    [[o.index(j) if j in o else 0 for j in STATES] for o in order],
                    [[b[j][1] if j in b else None for j in STATES] for b in best])


def follow(cost: list[float], order: list[int], after: Transfer) -> tuple[list[float], list[int], list]:
    """Continue from states with these costs and orders; returns both for the new states, and where they came from.

    Of equally cheap edits the first in ASCII order hold. Different edits of the same turns
    are never the beginning of each other, so the earlier half decides.
    """
    source = [min(STATES, key=lambda k: (cost[k] + after.cost[k][j], order[k])) for j in STATES]
    total = [cost[k] + after.cost[k][j] for j, k in enumerate(source)]
    ranked = sorted(STATES, key=lambda j: (order[source[j]], after.order[source[j]][j]))
    return total, [ranked.index(j) for j in STATES], source


class Grammar:
    """Rules, each a pair of symbols, and the transfer table of every symbol, built bottom-up."""

    def __init__(self, rules: Iterable[str] = ()) -> None:
        self.rules: dict[str, str] = {}
        self.tables = {m: mark_transfer(m) for m in KEPT + CUT_OFF + DELETED}
        self.edits = lru_cache(maxsize=None)(self._edits)
        for pair in rules:
            self.add(pair)

    def add(self, pair: str) -> None:
        symbol = chr(FIRST_RULE + len(self.rules))
        self.rules[symbol] = pair
        left, right = (self.tables[s] for s in pair)
        self.tables[symbol] = Transfer(*zip(*(follow(left.cost[i], left.order[i], right) for i in STATES)))

    def compress(self, marks: str) -> str:
        """The marks with every pair that has a rule replaced, in the order of the rules."""
        for symbol, pair in self.rules.items():
            marks = marks.replace(pair, symbol)
        return marks

    def _edits(self, symbol: str, start: int, end: int) -> str:
        source = self.tables[symbol].source[start][end]
        if symbol not in self.rules:
            return source
        left, right = self.rules[symbol]
        return self.edits(left, start, source) + self.edits(right, source, end)

    def repair(self, marks: str) -> tuple[int, str]:
        """The least cost of repairing a conversation, and the edits, first in ASCII order if several cost the same."""
        cost, order, path = [0, inf, inf, inf], [0, 0, 0, 0], []
        symbols = self.compress(marks)
        for symbol in symbols:
            cost, order, source = follow(cost, order, self.tables[symbol])
            path.append(source)
        # A conversation that ends with a user turn still lacks the answer.
        closing = {NOTHING: "", ASSISTANT: "", USER: INSERT}
        end = min(closing, key=lambda j: (cost[j] + INSERT_COST * len(closing[j]), order[j]))
        edits, state = [closing[end]], end
        for symbol, source in zip(reversed(symbols), reversed(path)):
            edits.append(self.edits(symbol, source[state], state))
            state = source[state]
        return int(cost[end]) + INSERT_COST * len(closing[end]), "".join(reversed(edits))


def pair_counts(symbols: str) -> dict[str, int]:
    """How often each pair of neighbours could be replaced."""
    return {pair: symbols.count(pair) for pair in {a + b for a, b in pairwise(symbols)}}


def best_pairs(counts: dict[str, int], most: int) -> list[str]:
    """The most frequent pairs of which no two share a symbol, so that all can be replaced at once."""
    chosen: list[str] = []
    for pair in sorted(counts, key=lambda p: (-counts[p], p)):
        if counts[pair] > 1 and len(chosen) < most and not set(pair) & set("".join(chosen)):
            chosen.append(pair)
    return chosen
