"""Packing tokenised examples into training sequences by vector bin packing.

A sequence has room for so many tokens, segments (pieces of examples) and
loss-bearing tokens. It is filled with one piece after another, each time the one
whose demand has the largest dot product with the room that is left: large pieces
first, and those that use what is plentiful.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sequences' worth of pieces that are packed together, and that stay for the next pieces.
POOL, REST = 192, 64
#: Words of which the ids are remembered; up to as many earlier ones are, too. Longer ones,
#: such as texts without spaces, are not.
REMEMBERED = 700_000
LONGEST_REMEMBERED = 64
ID_BYTES = 4
PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
         "sequence_id long, offset long, sequence_length long")


class Limits(NamedTuple):
    """What a sequence can hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """A run of an example's ids; ``ids`` are little-endian unsigned 32-bit. The first
    ``silent`` ids of the example (its prompt) bear no loss."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int
    silent: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    @property
    def loss(self) -> int:
        return self.length - min(max(self.silent - self.start, 0), self.length)

    def part(self, at: int, end: int) -> Piece:
        """Tokens ``at`` up to ``end``."""
        return self._replace(ids=self.ids[at * ID_BYTES:end * ID_BYTES], start=self.start + at)

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens and the rest."""
        return self.part(0, at), self.part(at, self.length)


class WordIds(dict):
    """Ids of words (little-endian unsigned 32-bit), worked out when first asked for. The
    tokenizer must split at white space and drop it.

    Plain words, Latin letters and then perhaps punctuation, go straight to the BPE model
    in the form that a lower-casing byte-level tokenizer gives them, which is much
    quicker than its own normaliser. Probes tell whether the tokenizer is of that kind."""

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
    PROBES = ("Hello,", "ÀÉÎõü.", "word", "Straße?!", "A")

    def __init__(self, source: str):
        self.library = tokenizers.Tokenizer.from_str(source)
        self.earlier: dict[str, bytes] = {}
        # Byte-level models write bytes that are no visible Latin-1 character as 256, 257, ...
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = iter(range(256, 512))
        signs = [chr(b if b in visible else next(hidden)) for b in range(256)]
        self.letters = {c: "".join(signs[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}
        self.direct = all(self._plain(self.PLAIN.fullmatch(w)) == self._encoded(w) for w in self.PROBES)

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.pop(word, None)
        if ids is None:
            plain = self.PLAIN.fullmatch(word) if self.direct else None
            ids = self._plain(plain) if plain else self._encoded(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        return np.array(self.library.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, word: re.Match) -> bytes:
        letters, marks = word[1].lower(), word[2]
        tokens = self.library.model.tokenize(letters if letters.isascii() else letters.translate(self.letters))
        if marks:
            tokens += self.library.model.tokenize(marks)
        return b"".join([t.id.to_bytes(ID_BYTES, "little") for t in tokens])

    def forget_rare(self) -> None:
        """Bounds the memory: once full, only words that are asked for again stay."""
        if len(self) > REMEMBERED:
            self.earlier = dict(self)
            self.clear()


#: One per worker process.
_loaded = functools.lru_cache(maxsize=2)(WordIds)


def encode(texts: list[str | None], tokenizer: str) -> Iterator[bytes]:
    """Ids of each text, without special tokens added."""
    words = _loaded(tokenizer)
    for text in texts:
        words.forget_rare()
        yield b"".join(map(words.__getitem__, (text or "").replace("\n", " ").split(" ")))


def fill(pool: list[Piece], limits: Limits, until: int) -> Iterator[list[Piece]]:
    """Takes full sequences out of ``pool`` while it holds over ``until`` tokens."""
    room = np.array(limits, dtype=np.float64)
    demand = np.array([(p.length, 1, p.loss) for p in pool], dtype=np.float64).reshape(-1, 3) / room
    free, held = np.ones(len(pool), dtype=bool), sum(p.length for p in pool)
    while held > until:
        left, chosen = np.ones(3), []
        while True:
            score = np.where(free & (demand <= left + 1e-9).all(axis=1), demand @ left, -1.0)
            best = int(score.argmax())
            if score[best] < 0:
                break
            chosen.append(pool[best])
            free[best], left = False, left - demand[best]
        held -= sum(p.length for p in chosen)
        yield chosen
    pool[:] = [p for p, f in zip(pool, free) if f]


def trimmed(sequence: list[Piece], limits: Limits, max_padding: float) -> Iterator[list[Piece]]:
    """The sequence as it is if padding it to the full length adds at most
    ``max_padding`` of that; else cut into sequences whose lengths are powers of two,
    which need no padding."""
    length = sum(p.length for p in sequence)
    if limits.tokens - length <= max_padding * limits.tokens:
        yield sequence
        return
    waiting = sequence[::-1]
    while length:
        size = 1 << (length.bit_length() - 1)
        length, part = length - size, []
        while size:
            piece = waiting.pop()
            if piece.length > size:
                piece, rest = piece.cut(size)
                waiting.append(rest)
            part.append(piece)
            size -= piece.length
        yield part


def sequences(examples: Iterator[Piece], limits: Limits, max_padding: float) -> Iterator[list[Piece]]:
    """Packs a stream of whole examples, holding a bounded pool of pieces. Only
    examples that are longer than a sequence are cut, at its limits."""
    longest, pool, held = min(limits.tokens, limits.loss_tokens), [], 0
    for piece in examples:
        rest = max(piece.length - 1, 0) // longest * longest
        for at in range(0, rest, longest):
            yield from trimmed([piece.part(at, at + longest)], limits, max_padding)
        if rest:
            piece = piece.part(rest, piece.length)
        if piece.length:
            pool.append(piece)
            held += piece.length
        if held > POOL * limits.tokens or len(pool) > POOL * limits.segments:
            for s in fill(pool, limits, REST * limits.tokens if held > POOL * limits.tokens else 0):
                yield from trimmed(s, limits, max_padding)
            held = sum(p.length for p in pool)
    for s in fill(pool, limits, 0):
        yield from trimmed(s, limits, max_padding)


def pack(examples: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), prompt: str | None = None,
         max_padding: float = 0.02) -> DataFrame:
    """One row per piece of an example: where it starts in the example's ids, its
    length, checksum and loss-bearing tokens, and its place in a sequence.

    An example's ids are those of ``text``, then ``end_id``. With ``prompt``, a column,
    its ids come first and bear no loss. NULL texts count as empty and repeated rows are
    packed as often as they occur. Every partition is packed by itself, without a
    shuffle; sequence ids are unique over all. An empty table gives no rows.
    """
    sent, end = examples.sparkSession.sparkContext.broadcast(tokenizer), end_id.to_bytes(ID_BYTES, "little")

    def whole_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            ids, prompts, texts = (batch.column(i).to_pylist() for i in range(3))
            silent = encode(prompts, sent.value) if prompt else [b""] * len(ids)
            for doc_id, before, after in zip(ids, silent, encode(texts, sent.value)):
                all_ = before + after + end
                yield Piece(doc_id, 0, all_, len(all_) // ID_BYTES, len(before) // ID_BYTES)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, number = [c.split()[0] for c in PIECE.split(", ")], [], TaskContext.get().partitionId() << 40

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for sequence in sequences(whole_examples(batches), limits, max_padding):
            offset, length = 0, sum(p.length for p in sequence)
            for p in sequence:
                rows.append((p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, p.loss, number, offset, length))
                offset += p.length
            number += 1
            if len(rows) >= 10_000:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    columns = [F.col("doc_id").cast("long"), F.col(prompt) if prompt else F.lit(None).cast("string"), F.col("text")]
    return examples.select(*columns).toDF("doc_id", "prompt", "text").mapInArrow(placed, PIECE)
