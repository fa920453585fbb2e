"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken target / size times. The whole part is
taken outright; the fraction is a probability. Two documents at a time trade words
until one of them is taken or left, at random but so that each keeps its expected
share. As words move from one document to the other, none are gained or lost, and a
source misses its target by less than the one document that is left over last.
Groups of documents are settled in parallel; what each has left over meets in the
next level of a reduction tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text import checkpointed, text_version, whole, words

#: Documents settled in one group, and left-over documents that meet in one group.
GROUP_ROWS = 4_000
UNIT = "source string, doc_id long, version int, size long, repeats long, rate double, share double, copies int, part long"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """source, source_size, documents and target words of each source.

    ``sizes`` has source, size and repeats. Sources in order of name, NULL last, take
    ``weights`` in turn and share the words of all sources by them. A source gets at
    most ``max_repeat`` times its words; what exceeds that goes to the others by weight.
    """
    # Raising the common share per weight, sources reach their cap in order of cap / weight.
    # The first k capped ones leave share = (total - their caps) / (weight of the rest).
    totals = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("repeats")).cast("double").alias("source_size"), F.count("*").alias("documents"))
    by_name, all_ = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    listed = F.array(*(F.lit(float(w)) for w in weights))
    ranked = totals.withColumns({
        "weight": F.get(listed, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))),
        "cap": F.col("source_size") * max_repeat})
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    share = ((F.sum("source_size").over(all_) - F.coalesce(F.sum("cap").over(before), zero))
             / F.nullif(F.sum("weight").over(all_) - F.coalesce(F.sum("weight").over(before), zero), zero))
    filled = ranked.withColumn("share", share).withColumn("capped", F.col("cap") <= F.col("share") * F.col("weight"))
    level = F.max(F.when(~F.col("capped"), F.col("share"))).over(all_)
    return filled.withColumn("level", level).select(
        "source", F.col("source_size").cast("long").alias("source_size"), "documents",
        F.when(F.col("capped"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def settle(units: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Rounds the shares of a group of documents to 0 or 1 (added to copies). At most
    one keeps a fraction; the ``last`` level rounds that too. Large documents come
    first, so that a small one is left over."""
    units = units.sort_values(["size", "doc_id", "version"], ascending=[False, True, True], ignore_index=True)
    size, share = (units["size"] * units["repeats"]).to_numpy(np.float64), units["share"].to_numpy(np.float64).copy()
    source = units["source"].iloc[0]
    key = zlib.crc32(b"-" if source is None else b"+" + source.encode())
    draw = np.random.default_rng([seed, key, int(units["part"].iloc[0])]).random(len(units))
    open_ = -1
    for i in np.flatnonzero((share > 0) & (share < 1)):
        if open_ < 0:
            open_ = i
            continue
        a, b, p, q = size[open_], size[i], share[open_], share[i]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if draw[i] * (up + down) < down:  # words go from the new document to the open one
            full, share[open_], share[i] = (1 - p) * a <= q * b, p + up / a, q - up / b
            done = open_ if full else i
            share[done] = 1.0 if full else 0.0
        else:
            gone, share[open_], share[i] = p * a <= (1 - q) * b, p - down / a, q + down / b
            done = open_ if gone else i
            share[done] = 0.0 if gone else 1.0
        open_ = i if done == open_ else open_
        if share[open_] < 1e-12 or share[open_] > 1 - 1e-12:  # both were settled at once
            share[open_], open_ = round(share[open_]), -1
    if last and open_ >= 0:
        share[open_] = float(draw[open_] < share[open_])
    whole_ = (share == 0) | (share == 1)
    units["copies"] = units["copies"] + np.where(whole_, share, 0).astype(np.int32)
    units["share"] = np.where(whole_, 0.0, share)
    return units


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: float = 3, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: doc_id, source, version, repeats, size
    (words), copies, source_size and target.

    Rows equal in id, text and source are one unit that occurs ``repeats`` times and is
    taken alike. Sizes are words; NULL text has none and is never taken, nor are texts
    without words. Reruns give the same result for the same seed.
    """
    units = checkpointed(
        docs.select("source", "doc_id", text_version().alias("version"), F.size(words(whole("text"))).cast("long").alias("size"))
        .groupBy("source", "doc_id", "version").agg(F.first("size").alias("size"), F.count("*").alias("repeats")))
    targets = checkpointed(source_targets(units, weights, max_repeat))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    per_source = targets.select(F.col("source").alias("__source"), "source_size", "target", "documents")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    parts = F.ceil(F.col("documents") / GROUP_ROWS)
    level = (units.join(per_source, F.col("source").eqNullSafe(F.col("__source")))
             .withColumn("rate", rate)
             .select("source", F.col("doc_id").cast("long").alias("doc_id"), "version", "size", "repeats", "rate",
                     (F.col("rate") - F.floor("rate")).alias("share"), F.floor("rate").cast("int").alias("copies"),
                     F.pmod(F.xxhash64("doc_id", "version"), parts).alias("part")))
    settled, groups = [], -(-largest // GROUP_ROWS)
    while True:
        last, step = groups <= 1, seed + len(settled)
        level = checkpointed(level.groupBy("source", "part").applyInPandas(lambda g: settle(g, step, last), UNIT))
        settled.append(level.where("share = 0"))
        if last:
            break
        level = level.where("share > 0").withColumn("part", F.floor(F.col("part") / GROUP_ROWS).cast("long"))
        groups = -(-groups // GROUP_ROWS)
    done = settled[0]
    for more in settled[1:]:
        done = done.unionByName(more)
    return (done.join(per_source, F.col("source").eqNullSafe(F.col("__source")))
            .select("doc_id", "source", "version", "repeats", "size", "copies", "source_size", "target"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: float = 3, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken."""
    taken = mix_sources(docs, weights, max_repeat, seed).where("copies > 0").select(
        F.col("doc_id").alias("__doc_id"), F.col("source").alias("__source"), F.col("version").alias("__version"), "copies")
    same = (docs["doc_id"].eqNullSafe(F.col("__doc_id")) & docs["source"].eqNullSafe(F.col("__source"))
            & (text_version() == F.col("__version")))
    return (docs.drop("copies").join(taken, same)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*(c for c in docs.columns if c != "copies")))
