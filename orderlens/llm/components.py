"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its
    smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours
    to the smallest node it knows, then its smaller ones. Long chains shrink by about
    half per round. Each round is stored, so lineage stays short.
    """
    edges, state = _oriented(links), None
    while True:
        edges = checkpointed(_star(_star(edges, larger=True), larger=False))
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == state:
            break
        state = seen
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links every neighbour of a node (the larger or the smaller ones) to the
    smallest node that it knows."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(back) if larger else edges
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = around.join(lowest, "a")
    if larger:
        return _oriented(joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
    kept = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return _oriented(kept)
