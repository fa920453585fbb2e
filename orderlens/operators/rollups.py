"""Whole-history rollups for many stores: daily scorecards, month and brand
subtotals, monthly channel economics and approximate dashboards figures.

These run over all of history, so every aggregate is mergeable (partial on
the map side) and the approximate variants use sketches whose memory does
not grow with the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import local_date, month_start
from orderlens.operators.orders import count_if, is_canceled, is_measurable, is_valid, service_minutes, sum_if
from orderlens.operators.sales import channel_net_revenue, money


def store_daily_scorecard(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per store and local day: valid orders, revenue, ticket, cancellations,
    all orders and the median service minutes of the day's measurable orders.

    One store's day is a bounded group, so its exact median is kept in memory.
    """
    v = is_valid()
    return orders.groupBy("store_id", local_date("created_at", tz).alias("day")).agg(
        count_if(v).alias("valid_orders"),
        money(F.coalesce(sum_if("total", v), F.lit(0))).alias("revenue"),
        money(F.avg(F.when(v, F.col("total")))).alias("ticket"),
        count_if(is_canceled()).alias("canceled"),
        F.count(F.lit(1)).alias("all_orders"),
        F.median(F.when(is_measurable(), service_minutes())).alias("median_min"),
    )


def brand_month_rollup(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Valid orders and revenue per (local month, brand), with month subtotals
    and a grand total, from one ``rollup``."""
    r = (
        orders.where(is_valid())
        .withColumn("month", month_start(local_date("created_at", tz)))
        .rollup("month", "brand")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast("decimal(12,2)").alias("revenue"),
             F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, "brand").when(F.col("_g") == 1, "month").otherwise("total")
    return r.select(level.alias("level"), "month", "brand", "orders", "revenue")


def channel_net_revenue_monthly(orders: DataFrame, fees: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Channel economics per store and local month."""
    o = orders.withColumn("month", month_start(local_date("created_at", tz)))
    return channel_net_revenue(o, fees, by=["store_id", "month"])


def approx_distinct_customers(orders: DataFrame, tz: str = DEFAULT_TZ, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers and exact valid orders per store and local month.

    Uses a DataSketches HLL sketch (``hll_sketch_agg``): it keeps exact hash
    coupons while a group is small, so small groups are counted exactly, and
    bounded registers (2^lg_config_k) for large ones, about 0.8 % error at the
    default size. The sketches merge, so daily sketches can be stored and
    unioned for any range with ``hll_union_agg``.
    """
    o = orders.where(is_valid() & F.col("customer_id").isNotNull())
    return o.groupBy("store_id", month_start(local_date("created_at", tz)).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_service_time_percentiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and P90 service minutes per store and order type,
    with a rank error of at most ``1 / accuracy``."""
    m = orders.where(is_measurable()).select("store_id", "order_type", service_minutes().alias("minutes"))
    g = m.groupBy("store_id", "order_type").agg(
        F.count(F.lit(1)).alias("orders"), F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_p")
    )
    return g.select("store_id", "order_type", "orders", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
