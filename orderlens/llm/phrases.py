"""Phrases that a language uses as one unit, ranked by how much more often their words meet
than chance would have it.

1. Words are counted per language, and every text is stored once as the hashes of its words,
   0 for rare words and between pieces of text. Language and word make the hash, so that
   languages never mix.
2. Candidates grow by one word at a time: a phrase can only be frequent if both phrases one
   word shorter are (the Apriori rule). A Bloom filter of bounded size tells which are; its
   false positives only add candidates.
3. The candidates become double-array tries of bounded size, which are broadcast. Numpy moves
   the states of all text positions through a trie at once, one word per step, and counts
   the states they reach; the sums over all tasks are the phrases' exact counts. Every core
   counts its share of the texts in one task, so partial sums grow with the phrases only.
4. Every cut of a phrase in two is scored, and phrases that a longer one explains go.

Two words of one language would have to share a 64-bit hash to be taken for each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import shared_folder, whole

#: Signs that end a piece of text.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: What bytes are - part of a word, white space between words, end of a piece - with A-Z in lower case.
IN_WORD, BETWEEN, PIECE_END = range(3)
KIND = np.array([PIECE_END if b in PIECE_ENDS else BETWEEN if b in b" \t" else IN_WORD for b in range(256)], dtype=np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
#: Random numbers that stand for bytes in the hash of a word.
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Bytes of text, or words, that a worker handles at a time.
BLOCK = 1 << 18
#: Phrases in one broadcast trie; more candidates are counted in further tries.
TRIE_PHRASES = 1_000_000
#: Bits of a Bloom filter: per phrase, and at most.
BITS_EACH, MOST_BITS = 16, 1 << 28
MIX = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written below ``folder`` and read back, so that lost executors cost no recomputation."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


@contextmanager
def small_batches(session: SparkSession, size: str = "8m") -> Iterator[None]:
    """Bounds the bytes that Python workers get at a time for the jobs run inside."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = session.conf.get(key)
    session.conf.set(key, size)
    try:
        yield
    finally:
        session.conf.set(key, before)


class Bloom:
    """Set of 64-bit hashes that may hold too much, but never too little."""

    def __init__(self, hashes: DataFrame, column: str):
        wanted = BITS_EACH * max(hashes.count(), 64)
        self.bits = min(1 << int(wanted - 1).bit_length(), MOST_BITS)
        spread = F.explode(F.array(*(F.shiftrightunsigned(column, n) for n in (0, 23))))
        bit = hashes.select(spread.alias("h")).select(F.col("h").bitwiseAND(self.bits - 1).alias("bit"))
        words = bit.groupBy(F.shiftright("bit", 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word")).toArrow()
        self.words = np.zeros(self.bits // 64, dtype=np.uint64)
        self.words[words["at"].to_numpy()] = words["word"].to_numpy().view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for shift in (0, 23):
            bit = (hashes >> np.uint64(shift)) & np.uint64(self.bits - 1)
            found &= (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        return found


def phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases, given their first words, second words and so on; 0 where one is missing."""
    total, whole_phrase = words[0], words[0] != 0
    for following in words[1:]:
        whole_phrase = whole_phrase & (following != 0)
        total = (total ^ (total >> np.uint64(29))) * MIX + following
    return np.where(whole_phrase, total, np.uint64(0))


def running_phrases(words: np.ndarray, size: int) -> list[np.ndarray]:
    """First words, second words and so on of the phrases of ``size`` words from each position on."""
    n = max(len(words) - size + 1, 0)
    return [words[i:n + i] for i in range(size)]


class Words(NamedTuple):
    """The words of a block of text in lower case: their hashes, which language sets apart,
    where they start and end, their text's number, and whether a piece starts with them."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    leading: np.ndarray
    lower: np.ndarray


def split_words(texts: pa.Array, seeds: np.ndarray) -> Iterator[Words]:
    """The words of ``texts`` by block. Blocks end with a piece or a text."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[:offsets[-1]]
    start = offsets[0]
    while start < len(data):
        stop = min(start + BLOCK, len(data))
        text_end = offsets[np.searchsorted(offsets, stop)]
        while stop < text_end and KIND[data[stop - 1]] != PIECE_END:
            ends = np.flatnonzero(KIND[data[stop:min(stop + BLOCK, text_end)]] == PIECE_END)
            stop = stop + ends[0] + 1 if len(ends) else min(stop + BLOCK, text_end)
        yield _words_between(data[start:stop], offsets - start, seeds)
        start = stop


def _words_between(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> Words:
    kind, lower = KIND[data], LOWER[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets[(offsets >= 0) & (offsets <= len(data))]] = True
    inside = kind == IN_WORD
    opens = inside & np.append(True, ~inside[:-1] | first[1:-1])
    starts = np.flatnonzero(opens)
    if not len(starts):
        return Words(*(np.zeros(0, dtype=t) for t in (np.uint64, np.int64, np.int64, np.int64, bool)), lower)
    closes = inside & np.append(~inside[1:] | first[1:-1], True)
    ends = np.flatnonzero(closes) + 1
    letters = np.flatnonzero(inside)
    within = letters - np.repeat(starts, ends - starts)
    powers = np.cumprod(np.full(int(within.max()) + 1, MIX))
    sums = np.add.reduceat(BYTE_VALUES[lower[letters]] * powers[within], np.append(0, np.cumsum(ends - starts)[:-1]))
    texts = np.searchsorted(offsets, starts, side="right") - 1
    hashes = (sums ^ (sums >> np.uint64(32)) ^ seeds[texts]) * MIX
    piece = np.cumsum((kind == PIECE_END) | first[:-1])[starts]
    return Words(np.where(hashes == 0, np.uint64(1), hashes), starts, ends, texts, np.append(True, piece[1:] != piece[:-1]), lower)


def _seeded(batch: pa.RecordBatch) -> Iterator[Words]:
    return split_words(batch.column("text"), batch.column("seed").to_numpy().view(np.uint64))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, hash, n) of every block of text."""
    for batch in batches:
        for words in _seeded(batch):
            found, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
            text = words.lower.tobytes()
            spelled = [text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(words.texts[at])), pa.array(spelled, pa.binary()).cast(pa.string()),
                                              pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "word", "hash", "n"])


def _blocks(batch: pa.RecordBatch, overlap: int) -> Iterator[np.ndarray]:
    """The words of stored texts in one row, by block. Each block ends with ``overlap`` words
    of the next one, the last with as many zeros."""
    words = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    for start in range(0, len(words), BLOCK):
        block = words[start:start + BLOCK + overlap]
        missing = start + BLOCK + overlap - len(words)
        yield np.append(block, np.zeros(min(missing, overlap), dtype=np.uint64)) if missing > 0 else block


def _encoded(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Hashes of the frequent words of all texts in order, with 0 for rare ones and between pieces."""
    bloom = texts.sparkSession.sparkContext.broadcast(Bloom(frequent, "hash"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _seeded(batch):
                row = np.zeros(len(words.hashes) + np.count_nonzero(words.leading) + 1, dtype=np.uint64)
                row[np.arange(len(words.hashes)) + np.cumsum(words.leading)] = np.where(bloom.value.holds(words.hashes), words.hashes, np.uint64(0))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), pa.array(row.view(np.int64)))], names=["words"])

    return texts.mapInArrow(encode, "words array<long>")


def _candidates(texts: DataFrame, size: int, shorter: DataFrame | None, min_count: int) -> DataFrame:
    """Phrases of ``size`` words that can be frequent, as columns w1, w2 and so on with their
    ``hash``. ``shorter`` holds those one word shorter; the stored texts vouch for single words."""
    context = texts.sparkSession.sparkContext
    bloom = context.broadcast(Bloom(shorter, "hash")) if shorter is not None else None
    names = [f"w{i + 1}" for i in range(size)]

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _blocks(batch, size - 1):
                phrases = running_phrases(words, size)
                hashes = phrase_hashes(phrases)
                if bloom is not None and len(hashes):
                    inner = bloom.value.holds(phrase_hashes(running_phrases(words, size - 1)))
                    hashes[~(inner[:-1] & inner[1:])] = 0
                at = np.flatnonzero(hashes)
                _, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
                columns = [pa.array(w[at[first]].view(np.int64)) for w in phrases]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=[*names, "n"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = phrase_hashes([c.to_numpy().view(np.uint64) for c in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *batch.columns], names=["hash", *names])

    schema = ", ".join(f"{name} long" for name in names)
    frequent = texts.mapInArrow(seen, f"{schema}, n long").groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return frequent.select(*names).mapInArrow(hashed, f"hash long, {schema}")


class DoubleArrayTrie:
    """Trie of phrases in two arrays: a word with code c leads from state s to the state
    ``base[s] + c`` if ``check`` names s there. Phrases are rows of word hashes, 0 after
    their end."""

    def __init__(self, phrases: np.ndarray, keys: np.ndarray):
        self.symbols = np.unique(phrases)
        self.symbols = self.symbols[self.symbols != 0]
        codes = np.where(phrases != 0, np.searchsorted(self.symbols, phrases) + 1, 0).astype(np.int64)
        self.depth, width = phrases.shape[1], len(self.symbols) + 1
        parents, labels, node, nodes = [], [], np.zeros(len(phrases), dtype=np.int64), 1
        for column in codes.T:
            longer = np.flatnonzero(column)
            edges, child = np.unique(node[longer] * width + column[longer], return_inverse=True)
            node[longer] = nodes + child
            parents.append(edges // width)
            labels.append(edges % width)
            nodes += len(edges)
        self._place(np.concatenate(parents), np.concatenate(labels), nodes, width)
        self.key = np.zeros(len(self.check), dtype=np.int64)
        self.key[self.state[node]] = keys
        del self.state

    def _place(self, parents: np.ndarray, labels: np.ndarray, nodes: int, width: int) -> None:
        """Finds a base for every node at which the states of its children are free."""
        used = np.zeros(2 * width + 2 * len(labels), dtype=bool)
        used[0] = True
        base = np.zeros(nodes, dtype=np.int64)
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        used[labels[:sizes[0]]] = True  # The root's children have their codes as states.
        several, begin = np.flatnonzero(sizes > 1), 1
        for group in several[np.argsort(-sizes[several], kind="stable")]:
            if group:
                children = labels[starts[group]:starts[group] + sizes[group]]
                used, begin, base[parents[starts[group]]] = self._fit(used, begin, children)
                used[base[parents[starts[group]]] + children] = True
        single = np.flatnonzero(sizes == 1)
        single = starts[single[single > 0]]
        # An only child takes any free state that its code allows.
        free = np.flatnonzero(~used[width:]) + width
        if len(free) < len(single):
            free = np.append(free, len(used) + np.arange(len(single)))
        base[parents[single]] = free[:len(single)] - labels[single]
        self.state = np.zeros(nodes, dtype=np.int64)
        self.state[1:] = base[parents] + labels
        self.base = np.zeros(self.state.max() + width + 1, dtype=np.int64)
        self.check = np.full(len(self.base), -1, dtype=np.int64)
        self.base[self.state] = base
        self.check[self.state[1:]] = self.state[parents]

    @staticmethod
    def _fit(used: np.ndarray, begin: int, children: np.ndarray, window: int = 256) -> tuple[np.ndarray, int, int]:
        """A base for ``children``, with the first child at ``begin`` or soon after. ``used``
        grows if there is none; only children fill what is left free."""
        while True:
            if begin + window + children[-1] >= len(used):
                used = np.append(used, np.zeros(len(used) + window, dtype=bool))
            free = begin + np.flatnonzero(~used[begin:begin + window])
            bases = free[free >= children[0]] - children[0]
            fits = np.flatnonzero(~used[bases[:, None] + children].any(axis=1))
            if len(fits):
                return used, begin, int(bases[fits[0]])
            begin += window

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often each state is reached from the positions of ``words``, but for the last
        ``depth`` - 1 of them."""
        codes = np.minimum(np.searchsorted(self.symbols, words), len(self.symbols) - 1)
        codes = np.where(self.symbols[codes] == words, codes + 1, 0)
        at, reached = np.flatnonzero(codes[:len(codes) - self.depth + 1]), np.zeros(len(self.check), dtype=np.int64)
        state = np.zeros(len(at), dtype=np.int64)
        for step in range(self.depth):
            code = codes[at + step]
            following = self.base[state] + code
            on = (code > 0) & (self.check[following] == state)
            at, state = at[on], following[on]
            reached += np.bincount(state, minlength=len(reached))
        return reached


def _counted(texts: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Exact counts ``a`` of the candidates (``hash``, w1 .. w<size>) over all texts."""
    parts = -(-candidates.count() // TRIE_PHRASES)
    columns, counts = [f"w{i + 1}" for i in range(size)], None
    for part in range(parts):
        rows = candidates.where(F.pmod(F.xxhash64("hash"), F.lit(parts)) == part).toArrow()
        phrases = np.column_stack([rows[c].to_numpy() for c in columns]).view(np.uint64)
        found = _partial_counts(texts, DoubleArrayTrie(phrases, rows["hash"].to_numpy()))
        counts = found if counts is None else counts.unionByName(found)
    if counts is None:
        return candidates.withColumn("a", F.lit(0).cast("long"))
    return candidates.join(counts.groupBy("hash").agg(F.sum("n").alias("a")), "hash")


def _partial_counts(texts: DataFrame, trie: DoubleArrayTrie) -> DataFrame:
    """(hash, n) of the phrases that each task has met. More text makes tasks longer, not more:
    a common phrase is in every part of the texts and would cost one row for each."""
    context = texts.sparkSession.sparkContext
    return texts.coalesce(context.defaultParallelism).mapInArrow(_counter(texts, trie), "hash long, n long")


def _counter(texts: DataFrame, trie: DoubleArrayTrie) -> Callable:
    sent = texts.sparkSession.sparkContext.broadcast(trie)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = sent.value
        total = np.zeros(len(trie.check), dtype=np.int64)
        for batch in batches:
            for words in _blocks(batch, trie.depth - 1):
                total += trie.count(words)
        found = np.flatnonzero((total > 0) & (trie.key != 0))
        yield pa.RecordBatch.from_arrays([pa.array(trie.key[found]), pa.array(total[found])], names=["hash", "n"])

    return count


def _spelled(phrases: DataFrame, words: DataFrame, size: int) -> DataFrame:
    """(lang, phrase, size, a) of counted phrases, their words joined by spaces."""
    each = phrases.select("hash", "a", F.posexplode(F.array(*(f"w{i + 1}" for i in range(size)))).alias("at", "word_hash")).where("word_hash <> 0")
    spelled = each.join(words.select(F.col("hash").alias("word_hash"), "lang", "word"), "word_hash")
    return spelled.groupBy("hash", "a", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")).select(
        "lang", F.array_join("words.word", " ").alias("phrase"), F.size("words").alias("size"), "a")


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``score``, floor(1000 a n / (l r)) of the cut where
    it is lowest, the first of equals, and that cut's counts ``l`` and ``r``. ``phrases`` holds
    all frequent ones (lang, phrase, size, a), single words included; ``totals`` n by lang."""
    words = F.split("phrase", " ")
    cuts = phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    sides = [phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)) for side, count in (("left", "l"), ("right", "r"))]
    both = cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).join(totals, "lang")
    score = F.expr("(cast(a as decimal(19)) * cast(n as decimal(16)) * 1000BD) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    return both.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "size", "a", "cut.l", "cut.r", "n", "cut.score")


def unexplained(phrases: DataFrame, cover_percent: int = 100) -> DataFrame:
    """``phrases`` without those of which a longer one around them has ``cover_percent`` of the
    count. Counts never rise with length, so phrases one word longer tell."""
    words = F.split("phrase", " ")
    inner = F.explode(F.array(*(F.array_join(F.slice(words, F.lit(start), F.col("size") - 1), " ") for start in (1, 2))))
    longer = phrases.where("size > 2").select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a"))).drop("longer")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, cover_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``max_words`` words and occur ``min_count`` times or more (``a``) within
    pieces of text that ``.,;:!?`` and line breaks end; overlapping occurrences count. ``n`` is
    the number of words of the language; see :func:`scored` and :func:`unexplained` for the rest.
    They rank by score, then count, then spelling.

    NULL languages count as ``und``, NULL texts as empty; repeated rows count each time. A
    corpus without frequent phrases gives an empty table. Only lang and text are read.
    """
    with small_batches(docs.sparkSession):
        phrases, totals = _frequent(docs, min_count, max_words)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    left = unexplained(scored(phrases, totals), cover_percent)
    return left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _frequent(docs: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """Stored tables: all frequent phrases (lang, phrase, size, a), single words included, and
    the number of words ``n`` by lang."""
    folder = f"{shared_folder(docs.sparkSession)}/phrases-{uuid.uuid4().hex}"
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole("text").alias("text")).withColumn("seed", F.xxhash64("lang"))
    each = texts.mapInArrow(count_words, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("a"))
    # Rare words only count for the total of their language.
    known = F.when(F.col("a") >= min_count, F.struct("word", "hash")).alias("known")
    counts = stored(each.groupBy("lang", known).agg(F.sum("a").alias("a")).select("lang", "known.*", "a"), folder, "words")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    words = counts.where("word IS NOT NULL")
    encoded = stored(_encoded(texts, words), folder, "texts")
    found, shorter = None, None
    for size in range(2, max_words + 1):
        shorter = stored(_candidates(encoded, size, shorter, min_count), folder, f"candidates-{size}")
        padded = shorter.withColumns({f"w{i + 1}": F.lit(0).cast("long") for i in range(size, max_words)})
        found = padded if found is None else found.unionByName(padded)
    counted = _counted(encoded, found, max_words).where(F.col("a") >= min_count)
    phrases = stored(_spelled(counted, words, max_words).unionByName(
        words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "a")), folder, "phrases")
    return phrases, totals
