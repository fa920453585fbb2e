"""Document fingerprints by one-permutation MinHash, in SQL functions only.

All shingles of a text are hashed once. The top bits of a hash name its bin, and each
bin keeps its smallest hash. An empty bin copies the first filled bin in a random
order of its own (optimal densification). Of each bin only the low bits are stored;
chance agreement of these is taken out when two fingerprints are compared.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.text import let, whole, words

BIN_BITS = 8
BINS = 1 << BIN_BITS
STORED_BITS = 8
HASH_BITS = 64 - BIN_BITS
SHINGLE_WORDS = 5
#: Donors tried in order for an empty bin before all filled ones are compared.
TRIES = 16


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Hashes of the word shingles of ``text`` in lower case. A text with fewer words,
    or none, is one shingle."""

    def runs(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (shingle_words - 1), F.lit(0)))
        return F.when(F.size(h) < shingle_words, F.array(F.xxhash64(h))).otherwise(
            F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, shingle_words)))))

    return let(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)), runs)


def _smallest_per_bin(hashes: Column) -> Column:
    """For each bin the low bits of its smallest hash, NULL where it is empty. Every
    bin gets its largest possible hash as a stand-in, so that after sorting the first
    hash of each bin stands in the order of bins."""
    last = (1 << HASH_BITS) - 1
    stand_ins = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                            lambda b: F.shiftleft(b.cast("long"), HASH_BITS).bitwiseOR(F.lit(last)))

    def firsts(s: Column) -> Column:
        def opens_bin(x: Column, i: Column) -> Column:
            return (i == 0) | (F.shiftright(x, HASH_BITS) != F.shiftright(F.get(s, i - 1), HASH_BITS))

        return F.transform(F.filter(s, opens_bin), lambda x: F.when(
            x.bitwiseAND(F.lit(last)) != last, x.bitwiseAND(F.lit((1 << STORED_BITS) - 1)).cast("int")))

    return let(F.sort_array(F.concat(hashes, stand_ins)), firsts)


def _donor_orders() -> tuple[list[int], list[int], list[int]]:
    """For each bin the start and odd step of its order of donors, and the step's inverse:
    donor x comes at place (x - start) * inverse, modulo BINS."""
    draw = random.Random(BINS)
    starts, steps = [draw.randrange(BINS) for _ in range(BINS)], [2 * draw.randrange(BINS // 2) + 1 for _ in range(BINS)]
    return starts, steps, [pow(s, -1, BINS) for s in steps]


def _densified(bins: Column) -> Column:
    """Fills empty bins from the first filled bin in their order of donors, which visits
    every bin once. While many bins are filled the order is followed; with few, or after
    some misses, the places of the filled bins in it are compared."""
    start, step, inverse = (F.from_json(F.lit(str(x)), "array<int>") for x in _donor_orders())

    def first_of(filled: Column, b: Column) -> Column:
        places = F.transform(filled, lambda x: F.pmod((x - F.get(start, b)) * F.get(inverse, b), F.lit(BINS)) * BINS + x)
        return F.get(bins, F.pmod(F.array_min(places), F.lit(BINS)))

    def donor(filled: Column, b: Column) -> Column:
        followed = (F.get(bins, (F.get(start, b) + F.get(step, b) * k).bitwiseAND(F.lit(BINS - 1))) for k in range(TRIES))
        return F.when(F.size(filled) < TRIES, first_of(filled, b)).otherwise(F.coalesce(*followed, first_of(filled, b)))

    filled = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.get(bins, b).isNotNull())
    return let(filled, lambda f: F.transform(bins, lambda x, b: F.coalesce(x, donor(f, b))))


def minhash(text: Column | str) -> Column:
    """Fingerprint of a text: an array of BINS small numbers. NULL counts as empty;
    texts that are equal but for letter case and white space have equal fingerprints."""
    return let(_smallest_per_bin(shingle_hashes(whole(text))), _densified).cast("array<smallint>")


def packed(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text, two digits per bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("int")), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, 0 to 1.
    Bins of different texts agree by chance in one of 2^STORED_BITS cases, which is
    taken out."""
    chance = 2.0 ** -STORED_BITS
    agree = F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: x["a"] == x["b"])) / F.lit(BINS)
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))
