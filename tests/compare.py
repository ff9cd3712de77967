"""Compare a Spark result with a DuckDB oracle as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

ORACLE_DIR = Path(__file__).resolve().parent.parent / "landfall" / "plans" / "oracle"
TABLES = ["sensor_readings", "ad_log_messages", "app_log_messages", "filter_id", "filter_id_removed",
          "ad_quarantine", "temperatures", "city", "dept"]


def oracle_rows(name: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute((ORACLE_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("v", v)


def _key(row):
    return tuple(repr(_norm(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Whether two row lists are equal as multisets (floats within ``rel``, NaN equal)."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            nu, nv = _norm(u), _norm(v)
            if nu[0] == "f" and nv[0] == "f":
                if not math.isclose(nu[1], nv[1], rel_tol=rel, abs_tol=1e-12):
                    return False, f"differ: {x} vs {y}"
            elif nu != nv:
                return False, f"differ: {x} vs {y}"
    return True, ""


def compare(df, name: str, root: str) -> tuple[bool, str]:
    cols, expected = oracle_rows(name, root)
    got = [tuple(r) for r in df.select(*df.columns).collect()]
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: {df.columns} vs {cols}"
    return same_rows(got, expected)
