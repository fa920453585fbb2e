"""Exact percentiles that never hold a whole group in one task's memory.

Spark's ``percentile`` aggregate keeps a hash map of every distinct value of a
group, so one large group (a busy store or order type over months) must fit in
one task. :func:`exact_percentiles` computes the same linearly interpolated
(continuous) percentiles in four distributed steps:

1. a count of each value per group, combined before the shuffle;
2. a histogram of fixed-width value buckets per group (small: one row per
   occupied bucket), with running counts from a window over it;
3. the bucket and in-bucket rank holding each needed order statistic;
4. running counts over the distinct values of only those buckets, then interpolation.

However many rows share a value, they are one row from the first step on, so
neither a group nor a bucket that holds a third of all rows is a burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _label(p: float) -> str:
    return f"p{round(p * 100):d}"


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                      bucket_width: float = 1.0) -> DataFrame:
    """Continuous percentiles of ``value`` per group of ``keys`` (NULL keys form
    groups), as columns ``n`` and ``p50``, ``p90``... NULL values are ignored.

    ``bucket_width`` sizes the histogram; pick it so that a group has at most
    a few thousand occupied buckets (1 for minutes of service, say).
    """
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    values = v.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_b", F.floor(F.col("_v") / F.lit(bucket_width))
    )
    hist = values.groupBy(*keys, "_b").agg(F.sum("_c").alias("_c"))
    grp = Window.partitionBy(*keys)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_n", F.sum("_c").over(grp)).withColumn(
        "_before", F.coalesce(F.sum("_c").over(before), F.lit(0))
    )
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit(0).alias("side"), F.floor(pos).alias("idx"), pos.alias("pos")))
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit(1).alias("side"), F.ceil(pos).alias("idx"), pos.alias("pos")))
    targets = hist.select(
        *keys, "_b", "_n", "_before",
        F.explode(
            F.filter(
                F.array(*wanted),
                lambda t: (t["idx"] >= F.col("_before")) & (t["idx"] < F.col("_before") + F.col("_c")),
            )
        ).alias("t"),
    ).select(*keys, "_b", "_n", "t.q", "t.side", "t.pos", (F.col("t.idx") - F.col("_before") + 1).alias("_rank"))

    buckets = targets.select(*keys, "_b").distinct()
    near = values.join(buckets, _null_safe_on(values, buckets, keys + ["_b"]), "left_semi")
    through = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = near.withColumn("_last", F.sum("_c").over(through))
    holds = F.col("_rank").between(F.col("_last") - F.col("_c") + 1, F.col("_last"))
    picked = targets.join(
        ranked, _null_safe_on(targets, ranked, keys + ["_b"]) & holds, "inner"
    ).select(*[targets[k] for k in keys], targets["_n"], "q", "side", "pos", "_v")

    per_q = picked.groupBy(*keys, "_n", "q").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("hi"),
        F.first("pos").alias("pos"),
    )
    per_q = per_q.withColumn(
        "val", F.col("lo") + (F.col("pos") - F.floor("pos")) * (F.col("hi") - F.col("lo"))
    )
    out = per_q.groupBy(*keys, F.col("_n").alias("n")).agg(
        *[F.max(F.when(F.col("q") == i, F.col("val"))).alias(_label(p)) for i, p in enumerate(probs)]
    )
    return out
