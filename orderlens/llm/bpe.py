"""Byte-level BPE encoding and decoding from a tokenizer file.

A text is cut into words, and each word starts as one part per byte. A word keeps the
boundaries of its parts and the merge rank of every two neighbours in two short lists:
the lowest rank is searched, its boundary deleted, and the ranks beside it refreshed,
until no neighbours can merge. Long runs without a break keep the same ranks in a heap,
so that their time does not grow with the square of their length.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.text import whole

#: How byte-level tokenizers cut a text into words: contractions, then letters, digits and
#: other signs, each with a space before them, then white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = 1 << 60
#: Words above this length are merged with a heap, and none of them is remembered.
SHORT = 48
#: Words whose ids a worker remembers.
REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes stand for
    themselves, the others for the letters from code point 256 on."""
    own = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def newer_signs(spec: str) -> frozenset[str]:
    """Letters and digits that are newer than the Unicode tables of the tokenizers library, to
    which they are other signs."""
    tokenizer = Tokenizer.from_str(spec)
    assigned = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    recent = [c for c in assigned if unicodedata.category(c) == "Cn"]
    return frozenset(c for c in recent if len(tokenizer.pre_tokenizer.pre_tokenize_str(f"!{c}")) == 1)


def spellings(spec: str) -> np.ndarray:
    """The bytes that every token id of a tokenizer file stands for."""
    parts = json.loads(spec)
    to_byte = {letter: b for b, letter in enumerate(byte_letters())}
    spelled = {i: bytes(to_byte[c] for c in piece) for piece, i in parts["model"]["vocab"].items()}
    spelled |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    table = np.full(max(spelled) + 1, b"", dtype=object)
    table[list(spelled)] = list(spelled.values())
    return table


def decode(ids: np.ndarray, spelling: np.ndarray) -> str:
    """The text that token ids spell. Ids outside the vocabulary spell nothing; bytes that
    are not UTF-8 become the replacement character."""
    ids = ids[(ids >= 0) & (ids < len(spelling))]
    return b"".join(spelling[ids].tolist()).decode(errors="replace")


class ByteBpe:
    """Vocabulary and merges of a byte-level BPE tokenizer file (JSON). ``newer`` holds the
    result of :func:`newer_signs`."""

    def __init__(self, spec: str, newer: frozenset[str]):
        parts = json.loads(spec)
        cut, model = parts["pre_tokenizer"], parts["model"]
        if parts["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True):
            raise ValueError("only byte-level tokenizers without normalizer and prefix space are supported")
        added = {t["content"]: t for t in parts["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added.values()):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.letters = byte_letters()
        self.vocab: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.added = {text: t["id"] for text, t in added.items()}
        # The longest of several added tokens that start at one place counts.
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.words, self.newer = regex.compile(WORD), newer
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text. Strings of added tokens inside it become those tokens."""
        ids: list[int] = []
        start = 0
        for found in self.added_pattern.finditer(text) if self.added_pattern else ():
            self._encode_plain(text[start:found.start()], ids)
            ids.append(self.added[found.group()])
            start = found.end()
        self._encode_plain(text[start:] if start else text, ids)
        return ids

    def split(self, text: str) -> list[str]:
        """The words of a text."""
        if text.isascii() or self.newer.isdisjoint(text):
            return self.words.findall(text)
        # U+FFFF stands for the newer signs, as it is no letter in any version.
        older = text.translate(dict.fromkeys(map(ord, self.newer), "\uffff"))
        return [text[m.start():m.end()] for m in self.words.finditer(older)]

    def _encode_plain(self, text: str, ids: list[int]) -> None:
        known = self.known
        for word in self.split(text):
            word_ids = known.get(word)
            if word_ids is None:
                word_ids = self._word_ids(word)
                if len(word) <= SHORT:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = word_ids
            ids.extend(word_ids)

    def _word_ids(self, word: str) -> tuple[int, ...]:
        spelled = "".join(map(self.letters.__getitem__, word.encode()))
        bounds = self._merged(spelled) if len(spelled) <= SHORT else self._merged_long(spelled)
        return tuple(self.vocab[spelled[a:b]] for a, b in zip(bounds, bounds[1:]))

    def _merged(self, word: str) -> list[int]:
        """Boundaries of the parts of a short word after all merges."""
        bounds, get = list(range(len(word) + 1)), self.ranks.get
        ranks = [get((a, b), NO_RANK) for a, b in zip(word, word[1:])]

        def rank(i: int) -> int:
            return get((word[bounds[i]:bounds[i + 1]], word[bounds[i + 1]:bounds[i + 2]]), NO_RANK)

        while ranks:
            best = min(ranks)
            if best == NO_RANK:
                break
            i = ranks.index(best)
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(i)
            if i:
                ranks[i - 1] = rank(i - 1)
        return bounds

    def _merged_long(self, word: str) -> list[int]:
        """As :meth:`_merged`, with the ranks in a heap. Each part is known by its start."""
        n, get = len(word), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 1, i + 2) for i in range(n - 1) if (r := get((word[i], word[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if after[start] != middle or (middle < n and after[middle] != end):
                continue  # One of the two parts has changed since.
            after[start], after[middle] = end, 0
            if end < n:
                before[end] = start
            for left in (before[start], start):
                if left >= 0 and (cut := after[left]) < n:
                    r = get((word[left:cut], word[cut:after[cut]]))
                    if r is not None:
                        heapq.heappush(heap, (r, left, cut, after[cut]))
        bounds = [0]
        while bounds[-1] < n:
            bounds.append(after[bounds[-1]])
        return bounds


@functools.lru_cache(maxsize=2)
def loaded(spec: str, newer: frozenset[str]) -> ByteBpe:
    """One tokenizer per worker process, so that remembered words serve all its tasks."""
    return ByteBpe(spec, newer)


def with_token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int), the ids of the whole text under the
    byte-level BPE ``tokenizer`` (the content of its JSON file), with no tokens added at
    its ends and neither truncation nor padding. NULL and empty texts have no ids.
    Repeated rows stay; an empty table gives an empty one. A column of ``docs`` with
    that name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer, newer_signs(tokenizer)))

    @F.arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(*sent.value)
        for batch in texts:
            ids, ends = [], [0]
            for text in batch:
                ids.append(np.array(bpe.encode(text.as_py() or ""), dtype=np.int32))
                ends.append(ends[-1] + len(ids[-1]))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return docs.withColumn("token_ids", encoded(whole("text")))


def decoded_text(docs: DataFrame, tokenizer: str, ids: str = "token_ids") -> Column:
    """The text that the token ids in column ``ids`` of ``docs`` spell, added tokens
    included. NULL ids spell the empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(spellings(tokenizer))

    @F.arrow_udf("string")
    def spelled(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            yield pa.array([decode(row.values.to_numpy(zero_copy_only=False), sent.value) if row.is_valid else "" for row in batch], pa.string())

    return spelled(F.col(ids))
