"""Token counts of texts under a SentencePiece BPE model, without encoding them.

The words of a batch lie in one flat array of symbols with the sequence each belongs
to. In every step all sequences apply their best merge at once; when none has a merge
left, the surviving symbols are the tokens.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import whole

#: SentencePiece's sign for a space.
SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
#: Words of which the counts are remembered. Longer ones, such as texts without spaces, are not.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
#: Characters of new words that are merged at a time; a longer word is merged by itself.
SYMBOLS_AT_ONCE = 400_000


class MergeTable:
    """The merges of a BPE model, as sorted arrays of symbol pairs.

    Symbols are the model's pieces and single characters; characters that are not
    pieces stand for as many tokens as they have UTF-8 bytes (byte fallback)."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        pieces = {sp.id_to_piece(i): sp.get_score(i) for i in usable}
        letters = sorted({c for p in pieces for c in p} - pieces.keys())
        symbols = {s: n for n, s in enumerate([*pieces, *letters])}
        self.n = len(symbols) + 4  # the last four are other characters of 1 to 4 bytes
        self.tokens = np.array([1] * len(pieces) + [len(c.encode()) for c in letters] + [1, 2, 3, 4])
        self.symbol = np.full(0x110000, self.n - 1, dtype=np.int64)
        for end, other in ((0x10000, 2), (0x800, 3), (0x80, 4)):
            self.symbol[:end] = self.n - other
        for s, i in symbols.items():
            if len(s) == 1:
                self.symbol[ord(s)] = i
        ranks = {score: n for n, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        merges, loose, neighbours = {}, set(), set()
        for piece, score in pieces.items():
            neighbours.update(symbols[a] * self.n + symbols[b] for a, b in zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    merges[symbols[left] * self.n + symbols[right]] = (ranks[score], symbols[piece])
                    loose.update(symbols[x] for x in (left, right) if len(x) > 1 and pieces[x] <= score)
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.rank, self.merged = (np.array([merges[k][i] for k in sorted(merges)], dtype=np.int64) for i in (0, 1))
        #: Symbols that can take part in a better merge than the one that makes them.
        self.loose = np.zeros(self.n, dtype=bool)
        self.loose[list(loose)] = True
        self.neighbours = np.array(sorted(neighbours), dtype=np.int64)
        self.blank = max((p for p in pieces if not p.strip(SPACE)), key=len, default=SPACE)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        symbol, word = self.symbol[codes], np.repeat(np.arange(len(words)), [len(w) for w in words])
        # A pair of characters that no piece holds can never be merged across.
        starts = np.ones(len(symbol), dtype=bool)
        starts[1:] = (word[1:] != word[:-1]) | ~np.isin(symbol[:-1] * self.n + symbol[1:], self.neighbours)
        sequence, total = np.cumsum(starts), np.zeros(len(words), dtype=np.int64)
        while len(symbol):
            pair = symbol[:-1] * self.n + symbol[1:]
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joint = (self.pairs[found] == pair) & (sequence[1:] == sequence[:-1])
            rank = np.append(np.where(joint, self.rank[found], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbol))))
            done = best == NO_RANK
            np.add.at(total, word[done], self.tokens[symbol[done]])
            at = self._apart(np.flatnonzero((rank == best) & ~done), sequence, found)
            symbol[at] = self.merged[found[at]]
            keep = ~done
            keep[at + 1] = False
            symbol, word, sequence = symbol[keep], word[keep], sequence[keep]
        return total

    def _apart(self, at: np.ndarray, sequence: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The best merges that apply at once: those that do not overlap one further
        left, and only the first of a sequence if its symbol may merge again before
        the others do."""
        if not len(at):
            return at
        run = np.append(True, np.diff(at) > 1)
        into_run = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        leading = np.append(True, sequence[at[1:]] != sequence[at[:-1]])
        return at[leading | ((into_run % 2 == 0) & ~self.loose[self.merged[found[at]]])]


@functools.lru_cache(maxsize=2)
def _loaded(model: bytes) -> tuple[MergeTable, re.Pattern, dict[str, int]]:
    """Merge table, word pattern and remembered counts, once per worker process. A word
    takes the spaces before it; longer runs of spaces are cut where merging cuts them."""
    table = MergeTable(model)
    blank = len(table.blank)
    return table, re.compile(f" {{{blank}}}(?= {{{blank}}})| *[^ ]+| +"), {}


def count_tokens(texts: list[str | None], model: bytes) -> list[int]:
    """Tokens of each text, without begin or end tokens; NULL and empty texts have none."""
    table, pattern, known = _loaded(model)
    split = []
    for text in texts:
        spaced = " " + text.replace(SPACE, " ") if text else ""
        split.append(pattern.findall(spaced) if "  " in spaced else [" " + w for w in spaced.split(" ")[1:]])
    if len(known) > REMEMBERED:
        known.clear()
    new = list({w for s in split for w in s} - known.keys())
    block = np.cumsum([len(w) for w in new], dtype=np.int64) // SYMBOLS_AT_ONCE
    starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(new)]):
        part = new[start:end]
        known.update(zip(part, table.count([w.replace(" ", SPACE) for w in part]).tolist()))
    counts = [sum(map(known.__getitem__, s)) for s in split]
    for word in new:
        if len(word) > LONGEST_REMEMBERED:
            del known[word]
    return counts


def with_token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``).

    ``model`` holds a SentencePiece BPE model with byte fallback that leaves texts as
    they are. Special pieces inside a text are ordinary text. NULL text counts as
    empty. Columns of ``docs`` named like an added one are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(count_tokens(batch.tolist(), sent.value), dtype="int64")

    return (docs.drop("n_bytes", "n_tokens", "over_limit")
            .withColumn("n_bytes", F.octet_length(whole("text")).cast("long"))
            .withColumn("n_tokens", tokens("text")).withColumn("over_limit", F.col("n_tokens") > limit))
