"""Quality rules: surface counts and a hashed n-gram likelihood ratio per document.

The ratio compares two multinomials over hashed word n-grams (single tokens and
neighbouring pairs): one of trusted documents, one of the whole corpus. Its mean
over a document's n-grams is the document's score, so length does not matter, and
one fixed threshold judges every document.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import let, whole, words

TOKEN = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s]+"
SYMBOLS = "[#*$%&|<>]+"
BUCKETS = 10_000
#: Mean log ratio below which a document resembles the trusted ones too little.
THRESHOLD = -0.25
#: Trusted documents whose n-grams are counted, the first by hash of their id.
TRUSTED_DOCUMENTS = 50_000
REPEAT_WINDOW = 5
#: Added to both counts of a bucket, which draws the ratio of rare n-grams to 0.
PRIOR = 5


def repeated_words(hashes: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a ``window``-word passage found twice or more in the text,
    given the hash of each word. Each word counts once, however many passages hold it."""

    def passages(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (window - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, window))))

    def covered(p: Column) -> Column:
        ranked = F.sort_array(F.transform(p, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def repeats(s: Column) -> Column:
            def twin(x: Column, i: Column) -> Column:
                same = [F.coalesce(F.get(s, i + k)["hash"] == x["hash"], F.lit(False)) for k in (-1, 1)]
                return same[0] | same[1]

            return F.sort_array(F.transform(F.filter(s, twin), lambda x: x["at"]))

        def spread(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(window)), F.lit(window)))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

        return F.when(F.size(F.array_distinct(p)) == F.size(p), F.lit(0).cast("long")).otherwise(
            let(let(ranked, repeats), spread))

    return let(let(hashes, passages), covered)


def surface_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(F.transform(w, lambda x: F.xxhash64(x))).alias("n_repeat_words"))).alias("words"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    )


def token_hashes(text: Column) -> Column:
    """Hash of every token; words and runs of punctuation are tokens, letter case is ignored."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))


def ngrams(hashes: Column) -> Column:
    """Hashes of every token and every pair of neighbouring tokens."""
    def both(h: Column) -> Column:
        firsts = F.slice(h, F.lit(1), F.greatest(F.size(h) - 1, F.lit(0)))
        return F.concat(h, F.transform(firsts, lambda x, i: F.xxhash64(x, F.get(h, i + 1))))

    return let(hashes, both)


def bucket(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets).cast("long")).cast("int")


def bucket_weights(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS,
                   trusted_documents: int = TRUSTED_DOCUMENTS) -> list[float]:
    """Log ratio of each bucket's count in trusted documents (``labels.quality`` = 1) to
    its count in all of ``docs``, scaled to the same total. Without any trusted document all are 0.

    Every document is counted; only the ids of trusted ones are limited to
    ``trusted_documents``, which keeps them small enough to send to every task.
    """
    trusted = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_documents).withColumn("trusted", F.lit(1)))
    counts = (docs.select("doc_id", F.col("text").alias("text"))
              .join(F.broadcast(trusted), "doc_id", "left")
              .select("trusted", F.explode(ngrams(token_hashes(whole("text")))).alias("ngram"))
              .groupBy(bucket(F.col("ngram"), buckets).alias("bucket")).agg(F.count("*").alias("all"), F.count("trusted").alias("trusted")))
    raw, target = [0] * buckets, [0] * buckets
    for row in counts.collect():  # at most one row per bucket
        raw[row["bucket"]], target[row["bucket"]] = row["all"], row["trusted"]
    if not sum(target):
        return [0.0] * buckets
    scale = sum(target) / sum(raw)
    return [math.log((t + PRIOR) / (r * scale + PRIOR)) for t, r in zip(target, raw)]


def with_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, min_words: int = 10,
                 max_repeat_pct: int = 20, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with the surface counts, ``log_ratio``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or when over
    ``max_repeat_pct`` percent of them lie in repeated passages. Else it is kept if its
    log ratio reaches ``threshold``. NULL text counts as empty, repeated rows are judged
    alike, and columns of ``docs`` named like an added one are replaced.
    """
    weights = json.dumps(bucket_weights(docs, labels, buckets))

    def mean_ratio(grams: Column) -> Column:
        table = F.from_json(F.lit(weights), "array<double>")
        total = F.aggregate(grams, F.lit(0.0), lambda sum_, g: sum_ + F.get(table, bucket(g, buckets)))
        return F.when(F.size(grams) == 0, F.lit(0.0)).otherwise(total / F.size(grams))

    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio", "base_failed", "kept")
    judged = docs.drop(*added, "__surface").withColumns({
        "__surface": surface_counts(whole("text")),
        "log_ratio": let(ngrams(token_hashes(whole("text"))), mean_ratio)})
    s = F.col("__surface")
    n, repeated = s["words"]["n_words"], s["words"]["n_repeat_words"]
    failed = (n < min_words) | (100 * repeated > max_repeat_pct * n)
    return judged.withColumns({
        "n_words": n, "word_chars": s["words"]["word_chars"], "n_symbols": s["n_symbols"],
        "n_dup_lines": s["n_dup_lines"], "n_repeat_words": repeated, "base_failed": failed,
        "kept": ~failed & (F.col("log_ratio") >= threshold)}).drop("__surface")
