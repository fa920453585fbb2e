"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every tree node has a vantage point and splits fingerprints by their Hamming
distance to it. By the triangle inequality two fingerprints within ``max_bits`` of
each other differ by at most that much in their distance to any vantage point. So
only fingerprints just inside the splitting distance are also copied to the outer
branch, and every close pair meets in at least one leaf. Vantage points follow from
the path to their node, so the tree needs no table and can be as deep as the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.text import checkpointed

SEED = 42
#: Distance to the vantage point up to which fingerprints go to the inner branch:
#: half of the 64 bits, the median for any vantage point that is unrelated to the data.
INNER = 32
#: Fingerprints a leaf is planned for, and those above which a crowded leaf is split into blocks.
LEAF_ROWS = 2_000
BLOCK_ROWS = 16_000
#: Hashes counted, and fingerprints compared with a leaf, at a time.
HASHES_AT_ONCE = 65_536
ROWS_AT_ONCE = 128


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over the word shingles of a text, repeats included.

    A-Z is lower-cased and words are separated by ASCII white space, as ``bytes``
    methods do. A bit is set if more than half of the shingle hashes have it. Texts
    with fewer words are one shingle; texts without words (or NULL) give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (signed 64-bit) of every row of ``docs``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def leaves(points: np.ndarray, depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaf of every fingerprint and of its copies in neighbouring branches, as
    (index into ``points``, leaf)."""
    at, node = np.arange(len(points)), np.ones(len(points), dtype=np.uint64)
    for _ in range(depth):
        distance = np.bitwise_count(points[at] ^ _vantage_points(node))
        inner, near = distance <= INNER, (distance <= INNER) & (distance > INNER - max_bits)
        node = node * np.uint64(2)
        at = np.concatenate([at, at[near]])
        node = np.concatenate([node + ~inner, node[near] + np.uint64(1)])
    return at, node.view(np.int64)


def _vantage_points(node: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value per node number (the finaliser of SplitMix64)."""
    x = node * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def close_groups(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the smallest index it is linked to through fingerprints
    within ``max_bits`` of the next; its own where it has no link."""
    def near(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.bitwise_count(points[rows][:, None] ^ points[others]) <= max_bits

    every, root = np.arange(len(points)), np.arange(len(points))
    linked = [near(every[i:i + ROWS_AT_ONCE], every).sum(axis=1) > 1 for i in range(0, len(points), ROWS_AT_ONCE)]
    left = every[np.concatenate(linked)] if linked else every
    while len(left):
        first, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            hit = near(front[:ROWS_AT_ONCE], left).any(axis=0)
            root[left[hit]] = first
            front, left = np.concatenate([front[ROWS_AT_ONCE:], left[hit]]), left[~hit]
    return root


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that connect all
    fingerprints within ``max_bits`` of each other. ``distinct`` has id and fingerprint.

    Each leaf returns a spanning star per group, not all its pairs. A leaf crowded
    with similar fingerprints is cut into blocks, and each pair of blocks is a group
    of its own, so no task grows with the crowd.
    """
    rows = distinct.count()
    depth = max(0, math.ceil(math.log(max(rows, 1) / LEAF_ROWS, 5 / 3)))  # a level keeps about 3/5 in each branch

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "fingerprint"))
            at, leaf = leaves(points.view(np.uint64), depth, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[at], points[at], leaf)], ["id", "fingerprint", "leaf"])

    placed = checkpointed(distinct.mapInArrow(assign, "id long, fingerprint long, leaf long"))
    crowded = (placed.groupBy("leaf").count().where(F.col("count") > BLOCK_ROWS)
               .select("leaf", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    blocks = (placed.join(crowded, "leaf", "left").fillna(1, "blocks")
              .select("id", "fingerprint", "leaf", F.explode(pairs).alias("pair")))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        root = close_groups(table["fingerprint"].to_numpy().view(np.uint64), max_bits)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids[tied], "b": ids[root[tied]]})

    return blocks.groupBy("leaf", "pair").applyInArrow(lambda t: link(t.select(["id", "fingerprint"])), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id reachable through links. Rows without words
    (or with NULL text) have fingerprint 0 and are linked like any other. Repeated
    rows come back as often as they occur. An empty table gives an empty result.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    links = close_links(distinct.where("id is not null"), max_bits)
    roots = connected_components(links).withColumnRenamed("node", "id")
    classes = distinct.join(roots, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
