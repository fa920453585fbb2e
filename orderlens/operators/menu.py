"""Menu operators: product keys, best sellers, product performance and menu
engineering, stalled and declining products, cost gaps and product search.

Item lines carry no order time, so period operators first join lines to the
already filtered orders (an inner equi-join on the order key; Spark broadcasts
the orders side when the period is small and shuffles both sides otherwise).
Lines are aggregated per product before any join with lookup tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import fold, fold_literal, name_key
from orderlens.functions.time import ts_literal, whole_days_between
from orderlens.operators.orders import is_valid, sum_if, top_k
from orderlens.operators.sales import money

ORDER = ["store_id", "order_id"]


def product_key(aliases: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds ``product_key`` = the alias's canonical key, else ``lower(trim(name))``.

    One alias hop. The alias table is a curated lookup; the join is an
    equi-join that Spark broadcasts while the table stays small.
    """
    a = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    keyed = lines.withColumn("_name_key", name_key("name"))
    j = keyed.join(a, keyed["_name_key"] == a["_alias"], "left")
    return j.withColumn("product_key", F.coalesce("_canonical", "_name_key")).drop("_alias", "_canonical", "_name_key")


def canonical_products(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per line with its product key."""
    return product_key(aliases, lines).select("store_id", "order_id", "line_path", "product_key")


def lines_of_valid_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines (any depth) of the valid orders among ``orders``, with ``created_at``."""
    o = orders.where(is_valid()).select(*ORDER, "created_at")
    return lines.join(o, ORDER, "inner")


def top_products(keyed_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest quantity, leaving out combo parent lines."""
    g = (
        keyed_lines.where(F.col("category").isNull() | (F.col("category") != "combo"))
        .groupBy("product_key")
        .agg(F.max("name").alias("name"), F.sum("quantity").alias("quantity"), money(F.sum("total")).alias("revenue"))
    )
    top = top_k(g, k, [F.col("quantity").desc_nulls_last(), F.col("product_key").asc_nulls_last()])
    return top.select("product_key", "name", "quantity", "revenue", "rank")


def product_performance(keyed_lines: DataFrame, costs: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Per product with units sold: quantity, revenue, mean price and unit cost."""
    g = without_excluded(keyed_lines, excluded).groupBy("product_key").agg(
        F.max("name").alias("name"), F.sum("quantity").alias("quantity"), F.sum("total").alias("_rev")
    ).where(F.col("quantity") > 0)
    c = costs.select(F.col("product").alias("product_key"), "cost")
    return g.join(c, "product_key", "left").select(
        "product_key", "name", "quantity", money("_rev").alias("revenue"),
        money(F.try_divide(F.col("_rev"), F.col("quantity"))).alias("mean_price"), "cost",
    )


def menu_quadrant(performance: DataFrame) -> DataFrame:
    """Classify costed products against median popularity and median unit margin.

    The medians come from scalar subqueries over the costed products, so no
    product row is moved to a single partition.
    """
    costed = F.col("cost").isNotNull()
    p = performance.withColumn("margin", F.when(costed, F.col("mean_price") - F.col("cost")))
    c = p.where(costed)
    n = c.select(F.count(F.lit(1))).scalar()
    q_med = c.select(F.median("quantity")).scalar()
    m_med = c.select(F.median("margin")).scalar()
    popular = F.col("quantity") >= q_med
    high = F.col("margin") >= m_med
    klass = (
        F.when(~costed | (n < 2), F.lit(None).cast("string"))
        .when(popular & high, "star")
        .when(popular, "plowhorse")
        .when(high, "puzzle")
        .otherwise("dog")
    )
    return p.select(
        "product_key", "quantity", "mean_price", "cost",
        money("margin").alias("margin"),
        F.when(costed, F.when(F.col("mean_price") > 0, 100.0 * (F.col("margin") / F.col("mean_price")).cast("double"))
               .otherwise(0.0)).alias("margin_pct"),
        money(F.col("margin") * F.col("quantity")).alias("profit"),
        klass.alias("class"),
    )


def without_excluded(keyed_lines: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Lines whose product key is not on the exclusion list."""
    if excluded is None:
        return keyed_lines
    return keyed_lines.join(excluded.select(F.col("product").alias("product_key")), "product_key", "left_anti")


def product_activity(keyed_lines: DataFrame, as_of: datetime, recent_days: int = 14,
                     excluded: DataFrame | None = None) -> DataFrame:
    """Per non-excluded product: units, last order time, and units of the last
    and the prior ``recent_days`` (the input is already narrowed to the
    history window)."""
    keyed_lines = without_excluded(keyed_lines, excluded)
    t = F.col("created_at")
    recent_from = ts_literal(as_of - timedelta(days=recent_days))
    prior_from = ts_literal(as_of - timedelta(days=2 * recent_days))
    return keyed_lines.groupBy("product_key").agg(
        F.max("name").alias("name"),
        F.sum("quantity").alias("units"),
        F.max("created_at").alias("last_at"),
        F.coalesce(sum_if("quantity", t >= recent_from), F.lit(0)).alias("recent"),
        F.coalesce(sum_if("quantity", (t >= prior_from) & (t < recent_from)), F.lit(0)).alias("prior"),
    )


def stalled_products(activity: DataFrame, as_of: datetime, min_units: int = 8, idle_days: int = 10) -> DataFrame:
    """Products that sold at least ``min_units`` but not in the last ``idle_days``."""
    idle = whole_days_between("last_at", ts_literal(as_of))
    return activity.where((F.col("units") >= min_units) & (idle >= idle_days)).select(
        "product_key", "name", F.col("units").alias("units_56d"), idle.alias("days_idle")
    )


def declining_products(activity: DataFrame, as_of: datetime, min_units: int = 8, idle_days: int = 10,
                       min_prior: int = 5, keep_share: float = 0.6) -> DataFrame:
    """Non-stalled products whose recent units fell under ``keep_share`` of the prior ones."""
    idle = whole_days_between("last_at", ts_literal(as_of))
    cond = (
        (F.col("units") >= min_units) & (idle < idle_days) & (F.col("prior") >= min_prior)
        & (F.col("recent") < keep_share * F.col("prior"))
    )
    return activity.where(cond).select(
        "product_key", "name", "recent", "prior",
        F.bround(100.0 * (1 - F.col("recent") / F.col("prior")), 0).cast("int").alias("drop_pct"),
    )


def uncosted_products(keyed_lines: DataFrame, costs: DataFrame, k: int = 10) -> DataFrame:
    """Best sellers whose product key has no cost, grouped by their unaliased name."""
    c = costs.select(F.col("product").alias("product_key"))
    missing = keyed_lines.join(c, "product_key", "left_anti")
    g = missing.groupBy(name_key("name").alias("name_key")).agg(
        F.max("name").alias("name"), F.sum("quantity").alias("quantity")
    )
    top = top_k(g, k, [F.col("quantity").desc_nulls_last(), F.col("name_key").asc_nulls_last()])
    return top.select("name_key", "name", "quantity", "rank")


def stale_costs(costs: DataFrame, as_of: datetime, days: int = 60) -> DataFrame:
    """Costs not updated for more than ``days``, and all costs."""
    old = F.col("updated_at") < ts_literal(as_of - timedelta(days=days))
    return costs.agg(F.count(F.when(old, 1)).alias("stale"), F.count(F.lit(1)).alias("total"))


def search_products(keyed_lines: DataFrame, term: str) -> DataFrame:
    """Distinct product keys whose folded text contains the folded term."""
    keys = keyed_lines.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    needle: Column = F.lit(fold_literal(term))
    return keys.where(F.contains(fold("product_key"), needle))


def product_pairs(keyed: DataFrame) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than by chance (lift).

    A basket holds an order's distinct product keys; the children of a combo are no choice
    of their own and do not count. Each basket lists its own pairs, so no join is needed.
    """
    chosen = keyed.where((F.col("depth") == 0) & (F.col("quantity") > 0) & F.col("product_key").isNotNull())
    baskets = chosen.groupBy(*ORDER).agg(F.array_sort(F.collect_set("product_key")).alias("basket"))
    single = baskets.select(F.explode("basket").alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.select(F.posexplode("basket").alias("at", "product_a"), "basket")
        .select("product_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    total = baskets.select(F.count(F.lit(1))).scalar()
    return (
        pairs.join(single.select(F.col("p").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(single.select(F.col("p").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                (F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )
