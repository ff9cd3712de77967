"""Secrets in free text: known forms, and strings too random to be language.

Known forms are found by pattern. Other strings are judged by the Shannon entropy of a
sliding window, kept up to date from the counts of the one character that enters and the
one that leaves, against a threshold for the string's character class. Allow-listed
strings are not reported. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text import documents, whole

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
RANDOM = r"[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
# Character class, its pattern, and the entropy in bits per character from which a window
# of 20 characters counts as random. Of truly random strings of 20 characters, one in forty
# or fewer is missed. The first class that fits holds. Capitals at most one letter
# apart, twice, tell random letters from names in camel case.
CLASSES = [
    ("hexadecimal", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.7),
    ("one case and digits", r"^(?=.*[0-9].*[0-9])(?:(?=.*[a-z])[a-z0-9+/_=-]+|(?=.*[A-Z])[A-Z0-9+/_=-]+)$", 3.2),
    ("mixed case and digits", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.45),
    ("mixed case", r"^(?=.*[a-z])(?=.*[A-Z](?=[a-z]?[A-Z]).*[A-Z](?=[a-z]?[A-Z]))[A-Za-z]+=*$", 3.35),
]
# Forms that look random and are public: UUIDs, integrity hashes, placeholders, dated paths.
ALLOWED = (r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^sha(?:256|384|512)-"
           r"|(?i:example|placeholder|xxxx)|/[0-9]{4}/[0-9]{2}/")


# Matches whose positions are added up together: a list grows by copying, so it is kept short.
MATCHES_AT_ONCE = 256
SPANS = "array<struct<start:int,kind:int,end:int,found:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def pieces(text: Column, pattern: str, matches: Column) -> Column:
    """The text cut at the ``matches`` of ``pattern``: each ``gap`` with the match ``found`` after it, or NULL."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("found"))


def match_spans(parts: Column, kind: int) -> Column:
    """Spans (start, kind, end, match) in code points of the matches among the ``pieces`` of a text."""
    def width(x: Column) -> Column:
        return F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))

    def span(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        one = F.struct(start.alias("start"), F.lit(kind).alias("kind"),
                       (start + F.length(x["found"])).alias("end"), x["found"].alias("found"))
        return F.struct((a["at"] + width(x)).alias("at"), F.concat(a["spans"], F.array(one)).alias("spans"))

    def placed(blocks: Column) -> Column:
        starts = F.aggregate(
            blocks, F.array(F.lit(0)),
            lambda a, block: F.concat(a, F.array(F.element_at(a, -1) + F.aggregate(
                block, F.lit(0), lambda n, x: n + width(x)))))
        inside = F.zip_with(blocks, starts, lambda block, at: F.aggregate(
            F.coalesce(block, F.array()), F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")), span,
            lambda a: a["spans"]))
        return F.filter(F.flatten(inside), lambda x: x["found"].isNotNull())

    step = F.lit(MATCHES_AT_ONCE)
    blocks = _let(parts, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), step), lambda i: F.slice(p, i, step)))
    return F.when(F.size(parts) > 1, _let(blocks, placed)).otherwise(F.array().cast(SPANS))


def without_matches(parts: Column) -> Column:
    """The text of the ``pieces`` with a space in place of every character of a match."""
    return F.array_join(F.transform(parts, lambda x: F.concat(
        x["gap"], F.repeat(F.lit(" "), F.coalesce(F.length(x["found"]), F.lit(0))))), "")


def highest_entropy(s: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of ``s``.

    ``s`` is ASCII text; shorter strings have 0. The counts of the window's characters are kept
    in a string, one place for each character code, and change by the character that enters
    and the one that leaves.
    """
    none = "0"
    weights = [n * math.log2(n) if n else 0.0 for n in range(window + 2)]

    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substr(counts, code + 1, F.lit(1))) - ord(none)

    def changed(counts: Column, code: Column, by: int) -> Column:
        return F.overlay(counts, F.char(count(counts, code) + ord(none) + by), code + 1, F.lit(1))

    def gain(counts: Column, code: Column, by: int) -> Column:
        return F.get(F.array(*[F.lit(weights[max(n + by, 0)] - weights[n]) for n in range(window + 1)]),
                     count(counts, code))

    def step(a: Column, x: Column) -> Column:
        # Code 0 leaves while the first window fills up; nothing enters after the last character.
        entered, left, total = x["entered"], x["left"], a["total"]
        best = F.when(left > 0, F.greatest(a["best"], F.log2(F.lit(float(window))) - total / window)).otherwise(a["best"])
        same = entered.isNull() | (entered == left)
        shrunk = F.when(left > 0, changed(a["counts"], left, -1)).otherwise(a["counts"])
        less = F.when(left > 0, gain(a["counts"], left, -1)).otherwise(F.lit(0.0))
        return F.struct(
            F.when(same, a["counts"]).otherwise(changed(shrunk, entered, 1)).alias("counts"),
            F.when(same, total).otherwise(total + less + gain(a["counts"], entered, 1)).alias("total"),
            best.alias("best"))

    codes = F.transform(F.split(s, ""), lambda c: F.ascii(c))
    steps = _let(codes, lambda c: F.slice(F.arrays_zip(
        c.alias("entered"), F.concat(F.array_repeat(F.lit(0), window), c).alias("left")), 1, F.size(c) + 1))
    start = F.struct(F.lit(none * 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.when(F.length(s) >= window, F.aggregate(steps, start, step, lambda a: a["best"])).otherwise(F.lit(0.0))


def is_random(s: Column, allowed: str = ALLOWED) -> Column:
    """Whether a string is not allow-listed and has a window over its class's entropy threshold."""
    limit = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        limit = F.when(s.rlike(pattern), F.lit(bits)).otherwise(limit)
    return ~s.rlike(allowed) & _let(limit, lambda bits: bits.isNotNull() & (highest_entropy(s) >= bits))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allowed: str = ALLOWED) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (start, kind, end, found).

    Offsets count code points, the end is exclusive, ``kind`` indexes ``KINDS``; spans are
    ordered by start. Random strings are looked for outside assignments, and reported unless
    they match ``allowed`` or hold a known form. NULL and empty texts have no spans; repeated
    rows are scanned each on its own; other columns are not read. The work grows with the
    length of the text, whatever it holds.
    """
    def found(text: str, pattern: str) -> Column:
        return pieces(F.col(text), pattern, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))

    texts = docs.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text"))
    known = texts.select("doc_id", "text", found("text", ASSIGN).alias("assign"),
                         found("text", ACCESS).alias("access"), found("text", HEX).alias("hex"))
    rest = known.select(
        "doc_id", *[match_spans(F.col(k), i).alias(k) for i, k in enumerate(KINDS[:3])],
        F.when(F.size("assign") > 1, without_matches(F.col("assign"))).otherwise(F.col("text")).alias("rest"))
    spans = rest.select("doc_id", *KINDS[:3], match_spans(found("rest", RANDOM), 3).alias("entropy"))
    return spans.select("doc_id", F.sort_array(F.concat(
        F.filter("assign", lambda x: F.length(F.regexp_extract(x["found"], ASSIGN, 1)) >= 12), "access", "hex",
        F.filter("entropy", lambda x: ~x["found"].rlike(f"{ACCESS}|{HEX}") & is_random(x["found"], allowed)),
    )).alias("spans"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def _of_kind(kind: int) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")


def corpus_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    found = find_secrets(documents(spark, root))
    base = F.filter("spans", lambda x: x["kind"] < 3)
    return found.select("doc_id", *map(_of_kind, range(3)), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
