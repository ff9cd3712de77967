"""Plain-Python versions of the topic and reading queries, written straight from their rules.

They read the Parquet tables with PyArrow and loop over rows one at a time; the
Spark queries must return the same rows (or, for approximate ones, rows within
the stated error).
"""

from __future__ import annotations

import datetime
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

MIN_MS, MAX_MS = -62135596800000, 253402300799999
_EPOCH = datetime.datetime(1970, 1, 1)
_LINE_END = re.compile(r"(\r\n|\n|\r)\Z")
_DIGITS = re.compile(r"-?[0-9]+")


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(Path(root) / f"{table}.parquet").to_pylist()


def decode(value: bytes) -> str:
    return value.decode("utf-8", errors="replace")


def line_of(value: bytes) -> str:
    return _LINE_END.sub("", decode(value), count=1)


def day(ms: int) -> str:
    d = _EPOCH + datetime.timedelta(milliseconds=ms)
    return f"{d.year:04d}{d.month:02d}{d.day:02d}"


def broker_ms(ts: datetime.datetime) -> int:
    delta = ts - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def time_check(line: str, index: int) -> tuple[int | None, str | None]:
    """(ms, reason) of field ``index`` read as epoch milliseconds."""
    parts = line.split(" ")
    if line == "":
        return None, ""
    if index >= len(parts):
        return None, "missing"
    f = parts[index]
    if _DIGITS.fullmatch(f):
        v = int(f)
        return (v, None) if MIN_MS <= v <= MAX_MS else (None, "out_of_range")
    return None, "not_a_number"


def nth_token(line: str, n: int) -> str | None:
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts[n] if n < len(parts) else None


def parse_quoted(line: str) -> tuple[list[str] | None, str | None]:
    """(fields, reason) for a space-separated line with ' quoting."""
    if line == "":
        return None, ""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == "'":
            j, buf = i + 1, []
            while True:
                k = line.find("'", j)
                if k < 0:
                    return None, "bad_quote"
                if k + 1 < n and line[k + 1] == "'":
                    buf.append(line[j:k] + "'")
                    j = k + 2
                    continue
                buf.append(line[j:k])
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                break
            if line[i] != " ":
                return None, "bad_quote"
            i += 1
            if i == n:
                fields.append("")
                break
        else:
            k = line.find(" ", i)
            if k < 0:
                fields.append(line[i:])
                break
            fields.append(line[i:k])
            i = k + 1
            if i == n:
                fields.append("")
                break
    return (fields, None) if len(fields) == 5 else (None, "field_count")


def _int(text: str, low: int, high: int) -> int | None:
    if _DIGITS.fullmatch(text):
        v = int(text)
        if low <= v <= high:
            return v
    return None


def ad_data(root: str) -> list[dict]:
    out = []
    for r in rows(root, "ad_log_messages"):
        fields, _ = parse_quoted(line_of(r["value"]))
        if fields is None:
            continue
        ts, a, t, c, act = fields
        vals = (_int(a, -2**31, 2**31 - 1), _int(t, -2**31, 2**31 - 1), _int(act, -2**31, 2**31 - 1),
                _int(ts, MIN_MS, MAX_MS))
        if None in vals:
            continue
        out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                    "aId": vals[0], "tId": vals[1], "clientId": c, "actionType": vals[2], "time": vals[3],
                    "broker_ms": broker_ms(r["timestamp"])})
    return out


def rank_ok(values: list, got, q: float, slack: float = 0.01) -> bool:
    """Whether ``got`` is a value of ``values`` whose rank is within ``slack * n`` of rank ceil(q n)."""
    s = sorted(values)
    n = len(s)
    exact = max(1, math.ceil(q * n))
    positions = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(p - exact) <= slack * n for p in positions)


def approx_ok(exact: int, estimate: int) -> bool:
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.1 * exact


def distinct_clients(root: str) -> dict:
    groups = defaultdict(set)
    for r in ad_data(root):
        groups[(day(r["time"]), r["aId"])].add(r["clientId"])
    return {k: len(v) for k, v in groups.items()}


def counts(items) -> Counter:
    return Counter(items)
