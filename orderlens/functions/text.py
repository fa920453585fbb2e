"""Text helpers: product keys, accent folding and pattern-rule matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Accented lower-case letters and the plain letter each folds to, for search.
ACCENTED = "áàâãäéèêíìîóòôõöúùûüç"
PLAIN = "aaaaaeeeiiiooooouuuuc"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(name: str | Column) -> Column:
    """``lower(trim(name))``: folds case and outer spaces, keeps accents and inner spaces."""
    return F.lower(F.trim(_col(name)))


def fold(text: str | Column) -> Column:
    """Lower case with accents removed, for case- and accent-insensitive search."""
    return F.translate(F.lower(_col(text)), ACCENTED, PLAIN)


def fold_literal(term: str) -> str:
    """The same folding as :func:`fold`, applied on the driver to a search term."""
    table = str.maketrans(ACCENTED, PLAIN)
    return term.lower().translate(table)


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with blank text as NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


# Stand-ins for escaped wildcards and backslashes while a LIKE pattern is cut at its wildcards.
ESCAPED = {"\\\\": "\ue000", "\\%": "\ue001", "\\_": "\ue002"}
GRAM = 3


def _literal_grams(pattern: Column) -> Column:
    """Trigrams of the literal runs of a LIKE pattern in lower case, each of which every
    matching text contains; the empty piece if no run is that long."""
    marked = F.lower(pattern)
    for escaped, mark in ESCAPED.items():
        marked = F.replace(marked, F.lit(escaped), F.lit(mark))

    def restored(run: Column) -> Column:
        for escaped, mark in ESCAPED.items():
            run = F.replace(run, F.lit(mark), F.lit(escaped[1]))
        return run

    grams = F.flatten(F.transform(F.split(marked, r"[%_]"), lambda run: _grams(restored(run))))
    return F.when(F.size(grams) > 0, F.array_distinct(grams)).otherwise(F.array(F.lit("")))


def _grams(text: Column) -> Column:
    """All runs of :data:`GRAM` neighbouring characters."""
    starts = F.sequence(F.lit(1), F.length(text) - (GRAM - 1))
    return F.when(F.length(text) >= GRAM, F.transform(starts, lambda i: F.substring(text, i, F.lit(GRAM)))).otherwise(
        F.array().cast("array<string>"))


def like_rule(text: Column, pattern: Column) -> Column:
    """``text ILIKE pattern``, with ``%literal%`` patterns (no other wildcard
    or escape) tested as a plain substring of the lower-cased text, so the
    common rule shape needs no per-row pattern compilation."""
    plain = pattern.rlike(r"^%[^%_\\]*%$")
    inner = F.lower(F.substring(pattern, F.lit(2), F.length(pattern) - 2))
    return F.when(plain, F.contains(F.lower(text), inner)).otherwise(F.ilike(text, pattern))


def rule_matches(texts: DataFrame, text_col: str, rules: DataFrame, value_col: str, tie: str = "value") -> DataFrame:
    """Match distinct texts against LIKE pattern rules, ignoring case.

    ``rules`` holds ``pattern`` and ``value_col``. For every text matching at
    least one rule, returns the rule with the longest pattern as
    ``(text_col, value_col, pattern_len, pattern)``; ties go to the smallest
    value then pattern (``tie="value"``) or to the smallest pattern
    (``tie="pattern"``).

    Texts are de-duplicated first, so each pattern is tested once per distinct string. Each
    rule is looked up by the piece of its literal text that the fewest rules share, and a text
    meets only the rules whose piece it contains. Rules are few, so Spark sends them to the
    texts, and only matches are shuffled; a table of rules too large for that is joined on
    the piece like any other.
    """
    distinct = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    pieces = F.array_distinct(F.concat(F.array(F.lit("")), _grams(F.lower(F.col(text_col)))))
    r = rules.select(F.col("pattern").alias("_pattern"), F.col(value_col).alias("_value"), F.length("pattern").alias("_len"),
                     F.explode(_literal_grams(F.col("pattern"))).alias("_gram"))
    shared = r.withColumn("_rules", F.count("*").over(Window.partitionBy("_gram")))
    keyed = shared.groupBy("_pattern", "_value", "_len").agg(F.min_by("_gram", F.struct("_rules", "_gram")).alias("_gram"))
    matched = distinct.select(text_col, F.explode(pieces).alias("_gram")).join(keyed, "_gram").where(like_rule(F.col(text_col), F.col("_pattern")))
    if tie == "value":
        rank = F.struct((-F.col("_len")).alias("neg_len"), F.col("_value").alias("value"), F.col("_pattern").alias("pattern"))
    else:
        rank = F.struct((-F.col("_len")).alias("neg_len"), F.col("_pattern").alias("pattern"), F.col("_value").alias("value"))
    best = matched.groupBy(text_col).agg(F.min(rank).alias("_best"))
    return best.select(
        text_col,
        F.col("_best.value").alias(value_col),
        (-F.col("_best.neg_len")).alias("pattern_len"),
        F.col("_best.pattern").alias("pattern"),
    )
