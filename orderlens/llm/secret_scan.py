"""Secret scans: known forms of credentials, and strings too random to be words.

Strings of key characters are slid over with a window. Its Shannon entropy is kept
current from the counts of the one character that leaves and the one that enters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import let, whole

#: Kind, pattern, group that holds the secret, its least length, and a quicker pattern
#: that is found wherever a match with a long enough secret is. For runs of one class the
#: least length is part of the pattern, which finds the same runs.
_KEY = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
BASE = (
    ("assign", _KEY + r"([A-Za-z0-9+/_.=-]+)", 2, 12, _KEY + r"[A-Za-z0-9+/_.=-]{12}"),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18, r"AKIA[A-Z0-9]{14}"),
    ("hex", r"[0-9a-f]{16,}", 0, 16, r"[0-9a-f]{16}"),
)
WINDOW = 20
#: Whole runs of key characters, at least as long as the window, with a digit or with
#: letter case that changes as it does not in joined words.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*(?:[0-9]|[A-Z][a-z][A-Z]))[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes and the entropy in bits from which a window of one is suspicious.
#: Random letters and digits have 3.6 bits in nearly every window; paths and words joined
#: by signs, in one letter case, often have that too.
CLASSES = ((r"^[0-9]+$", math.inf), (r"^[0-9a-fA-F-]+$", 3.0),
           (r"^(?=.*[/_=-])([a-z0-9+/_=-]+|[A-Z0-9+/_=-]+)$", 3.9), (r"^[A-Za-z0-9+/_=-]+$", 3.6))
#: Strings that look random but are no secrets: UUIDs, checksums with their name, examples.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(1|256|384|512)[-=]",
    r"(?i)example",
)
BLOCK = 256


def running_totals(lengths: Column) -> Column:
    """Sum of the elements up to each one. Totals of whole blocks are added up first, so
    the work stays far below the square of a long array."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda sum_, x: sum_ + x)

    def within(a: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / BLOCK).cast("int")),
                             lambda b: total(F.slice(a, b * BLOCK + 1, F.lit(BLOCK))))
        before = let(blocks, lambda t: F.transform(t, lambda _, b: total(F.slice(t, F.lit(1), b))))
        return let(before, lambda t: F.transform(a, lambda _, i: F.get(t, F.floor(i / BLOCK).cast("int")) + total(
            F.slice(a, (i - i % BLOCK) + 1, i % BLOCK + 1))))

    return let(lengths, lambda a: F.when(F.size(a) == 0, a).otherwise(within(a)))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of start, end (code points, end
    exclusive) and the text of ``group``. Starts follow from the text between matches."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found

    def spans(m: Column) -> Column:
        size = F.transform(m["found"], lambda x: F.char_length(x))
        return let(F.struct(running_totals(m["gaps"]).alias("gaps"), running_totals(size).alias("size")),
                   lambda t: F.transform(m["found"], lambda x, i: F.struct(
                       (F.get(t["gaps"], i) + F.get(t["size"], i) - F.char_length(x)).alias("start"),
                       (F.get(t["gaps"], i) + F.get(t["size"], i)).alias("end"), F.get(m["values"], i).alias("value"))))

    return let(F.struct(gaps.alias("gaps"), found.alias("found"), values.alias("values")), spans)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy in bits of any ``window`` neighbouring characters of a
    string at least that long.

    With counts c the entropy is log2(window) - sum(c log2 c) / window. The sum changes
    only by the terms of the characters that leave and enter."""
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)))

    def count(inside: Column, char: Column) -> Column:
        return F.char_length(inside) - F.char_length(F.replace(inside, char, F.lit("")))

    def step(state: Column, char: Column) -> Column:
        full = F.char_length(state["inside"]) == window
        leaving, rest = F.substring(state["inside"], 1, 1), F.when(full, F.substring(state["inside"], 2, window)).otherwise(state["inside"])

        def moved(r: Column) -> Column:
            out, in_ = count(r, leaving), count(r, char)
            less = F.when(full, F.get(terms, out + 1) - F.get(terms, out)).otherwise(F.lit(0.0))
            return F.struct(F.concat(r, char).alias("inside"),
                            (state["sum"] - less + F.get(terms, in_ + 1) - F.get(terms, in_)).alias("sum"))

        return let(let(rest, moved), lambda n: F.struct(
            n["inside"].alias("inside"), n["sum"].alias("sum"),
            F.when(F.char_length(n["inside"]) == window, F.least(state["least"], n["sum"])).otherwise(state["least"]).alias("least")))

    start = F.struct(F.lit("").alias("inside"), F.lit(0.0).alias("sum"), F.lit(math.inf).alias("least"))
    return F.aggregate(F.split(string, ""), start, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)


def random_strings(text: Column) -> Column:
    """Spans of key-like strings whose entropy reaches the limit of their character
    class, without allowed ones."""

    def suspicious(m: Column) -> Column:
        limit = F.coalesce(*(F.when(m["value"].rlike(p), F.lit(bits)) for p, bits in CLASSES))
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | m["value"].rlike(pattern)
        return ~allowed & (highest_entropy(m["value"]) >= limit)

    return F.when(text.rlike(CANDIDATE), F.filter(matches(text, CANDIDATE), suspicious))


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: an array of start, rank, kind and end (code points, end
    exclusive) in order of start, then of kind: assign, access, hex, entropy.

    NULL text counts as empty; a document without secrets has an empty array. A column
    of ``docs`` named ``secrets`` is replaced."""
    text = whole("text")
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def labelled(found: Column, kind: str, rank: int) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    def of_form(rank: int) -> Column:
        kind, pattern, group, least, quick = BASE[rank]
        long_enough = F.filter(matches(text, pattern, group), lambda m: F.char_length(m["value"]) >= least)
        return F.when(text.rlike(quick), labelled(long_enough, kind, rank))

    kinds = [of_form(rank) for rank in range(len(BASE))]
    kinds.append(labelled(random_strings(text), "entropy", len(BASE)))
    return docs.withColumn("secrets", F.sort_array(F.concat(*(F.coalesce(k, none) for k in kinds))))


def spans_text(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(secrets: Column, kind: str) -> Column:
    """Number of secrets of one kind."""
    return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
