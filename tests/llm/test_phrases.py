"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, longest, percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {q for p, longer in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if 100 * longer >= percent * f[q := p[i:i + size]]}
        found = []
        for p, a in frequent.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in hidden:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["New", "york", "of", "THE", "city", "É", "é", "a", "b", "<x>", " ", "中文"]
    fixed = ["new york city", "of the", "a a a", "the city of é b"]
    made = [(rng.choice(["en", "de", "und", None]), "".join(
        rng.choice([*words, *fixed]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n", "\x0b"]) for _ in range(rng.randrange(60))))
        for _ in range(300)]
    return made + [("en", None), ("en", ""), (None, " . "), *made[:4]]


@pytest.mark.parametrize("settings", [(20, 5, 100, 2000), (5, 4, 60, 7), (10_000, 5, 100, 2000)])
def test_collocations(spark, monkeypatch, rows, settings):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 40)  # Several tries.
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "lang string, text string, n int, hash string").repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, *settings).collect())) == plain(rows, *settings)


def test_blocks_keep_words_and_pieces_whole(monkeypatch, rows):
    texts = pa.array(["x. skipped", *(t or "" for _, t in rows)])[1:]
    seeds = np.arange(len(texts), dtype=np.uint64) % 3
    whole = next(phrases.split_words(texts, seeds))
    monkeypatch.setattr(phrases, "BLOCK", 16)
    blocks = list(phrases.split_words(texts, seeds))
    assert len(blocks) > 100
    for field in ("hashes", "texts", "leading"):
        assert np.concatenate([getattr(b, field) for b in blocks]).tolist() == getattr(whole, field).tolist()


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_counts_every_position():
    rng = np.random.default_rng(4)
    words = rng.integers(0, 60, 20_000).astype(np.uint64)
    wanted = {tuple(words[i:i + n]) for i in range(3000) for n in (1, 2, 3) if words[i:i + n].all()}
    table = np.array([[*p, *[0] * (3 - len(p))] for p in wanted], dtype=np.uint64)
    trie = phrases.DoubleArrayTrie(table, np.arange(1, len(table) + 1))
    reached = trie.count(np.append(words, np.zeros(2, dtype=np.uint64)))
    got = dict(zip(trie.key[trie.key > 0].tolist(), reached[trie.key > 0].tolist()))
    text = Counter(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert got == {i + 1: text[tuple(p[p > 0])] for i, p in enumerate(table)}


def test_partial_counts_do_not_grow_with_the_parts_of_the_texts(spark):
    """Every part holds every phrase; each core still gives one row per phrase."""
    cores = spark.sparkContext.defaultParallelism
    parts = 5 * cores
    texts = spark.range(0, parts, 1, parts).selectExpr("array(7L, 8L, 9L, 0L) AS words")
    trie = phrases.DoubleArrayTrie(np.array([[7, 8, 0], [8, 9, 0], [7, 8, 9]], dtype=np.uint64), np.array([1, 2, 3]))
    rows = phrases._partial_counts(texts, trie).collect()
    assert len(rows) <= 3 * cores
    total = Counter()
    for r in rows:
        total[r.hash] += r.n
    assert total == {1: parts, 2: parts, 3: parts}
