"""Sales operators: headline figures, time profiles, mixes and channel economics.

Inputs are orders already narrowed to a scope and a period; each operator
applies the valid-order rule itself. Every aggregate is a single pass with
conditional aggregates, so Spark runs it as one partial + final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ, NOT_INFORMED
from orderlens.functions.time import Period, dow, local_date, local_hour, ts_literal
from orderlens.operators.orders import count_if, is_canceled, is_valid, sum_if

MONEY = "decimal(12,2)"


def money(c) -> F.Column:
    """Round half away from zero to cents and cast to the money type."""
    return F.round(c, 2).cast(MONEY)


def sales_kpis(orders: DataFrame, days: int) -> DataFrame:
    """Revenue, valid orders, ticket, cancellations and per-day rates of a period."""
    v = is_valid()
    agg = orders.agg(
        sum_if("total", v).alias("_revenue"),
        count_if(v).alias("valid_orders"),
        F.avg(F.when(v, F.col("total"))).alias("_ticket"),
        count_if(is_canceled()).alias("canceled"),
        F.count(F.lit(1)).alias("all_orders"),
    )
    revenue = F.coalesce(F.col("_revenue"), F.lit(0))
    return agg.select(
        money(revenue).alias("revenue"),
        "valid_orders",
        money(F.coalesce(F.round("_ticket", 2), F.lit(0))).alias("ticket"),
        "canceled",
        "all_orders",
        F.when(F.col("all_orders") > 0, 100.0 * F.col("canceled") / F.col("all_orders"))
        .otherwise(0.0).alias("cancel_rate_pct"),
        (F.col("valid_orders") / F.lit(float(days))).alias("orders_per_day"),
        (revenue.cast("double") / F.lit(float(days))).alias("revenue_per_day"),
    )


def compare_periods(orders: DataFrame, a: Period, b: Period) -> DataFrame:
    """Revenue and valid orders of two periods in one scan, with % changes."""
    in_a, in_b = a.contains("created_at"), b.contains("created_at")
    v = is_valid()
    agg = orders.where(in_a | in_b).agg(
        F.coalesce(sum_if("total", v & in_a), F.lit(0)).alias("_ra"),
        count_if(v & in_a).alias("valid_orders_a"),
        F.coalesce(sum_if("total", v & in_b), F.lit(0)).alias("_rb"),
        count_if(v & in_b).alias("valid_orders_b"),
    )
    return agg.select(
        money("_ra").alias("revenue_a"),
        "valid_orders_a",
        money("_rb").alias("revenue_b"),
        "valid_orders_b",
        F.when(F.col("_rb") != 0, 100.0 * (F.col("_ra") - F.col("_rb")).cast("double") / F.col("_rb").cast("double"))
        .alias("revenue_change_pct"),
        F.when(F.col("valid_orders_b") != 0,
               100.0 * (F.col("valid_orders_a") - F.col("valid_orders_b")) / F.col("valid_orders_b"))
        .alias("orders_change_pct"),
    )


def daily_sales(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Revenue and valid orders per local date; days without valid orders are absent."""
    return (
        orders.where(is_valid())
        .groupBy(local_date("created_at", tz).alias("day"))
        .agg(money(F.sum("total")).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


def hourly_orders(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Valid orders per local hour of day, all 24 hours listed."""
    counts = orders.where(is_valid()).groupBy(local_hour("created_at", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    hours = orders.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("_n", F.lit(0)).cast("long").alias("orders")
    )


def weekday_sales(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Valid orders and revenue per local weekday (0 = Sunday), all seven listed."""
    counts = orders.where(is_valid()).groupBy(dow(local_date("created_at", tz)).alias("dow")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_r")
    )
    days = orders.sparkSession.range(7).select(F.col("id").cast("int").alias("dow"))
    return days.join(counts, "dow", "left").select(
        "dow",
        F.coalesce("_n", F.lit(0)).cast("long").alias("orders"),
        money(F.coalesce("_r", F.lit(0))).alias("revenue"),
    )


def payment_mix(orders: DataFrame, not_informed: str = NOT_INFORMED) -> DataFrame:
    """Valid orders per payment method; NULL shown as ``not_informed``."""
    return (
        orders.where(is_valid())
        .groupBy(F.coalesce("payment_method", F.lit(not_informed)).alias("payment_method"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def order_type_mix(orders: DataFrame) -> DataFrame:
    """Valid orders per order type; NULL is its own group."""
    return orders.where(is_valid()).groupBy("order_type").agg(F.count(F.lit(1)).alias("orders"))


def channel_net_revenue(orders: DataFrame, fees: DataFrame, by: list[str] | None = None,
                        not_informed: str = NOT_INFORMED) -> DataFrame:
    """Per channel (and optional ``by`` keys): orders, gross, commission and net.

    Orders are aggregated before the join, so only one row per group meets the
    fee table; a missing fee counts as 0 % but its percentage stays NULL.
    """
    keys = list(by or [])
    grouped = (
        orders.where(is_valid())
        .withColumn("channel", F.coalesce("channel", F.lit(not_informed)))
        .groupBy(*keys, "channel")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("_sum"))
    )
    f = fees.select(F.col("channel").alias("_fee_channel"), "commission_pct")
    j = grouped.join(f, grouped["channel"] == f["_fee_channel"], "left")
    pct = F.coalesce(F.col("commission_pct"), F.lit(0))
    return j.select(
        *keys,
        "channel",
        "orders",
        money("_sum").alias("gross"),
        "commission_pct",
        money(F.col("_sum") * pct / 100).alias("commission"),
        money(F.col("_sum") * (1 - pct / 100)).alias("net"),
    )


def channel_totals(channels: DataFrame, not_informed: str = NOT_INFORMED) -> DataFrame:
    """Totals of the rounded channel rows, commission share and channels lacking a fee."""
    agg = channels.agg(
        F.coalesce(F.sum("gross"), F.lit(0)).alias("_g"),
        F.coalesce(F.sum("commission"), F.lit(0)).alias("_c"),
        F.coalesce(F.sum("net"), F.lit(0)).alias("_n"),
        count_if(F.col("commission_pct").isNull() & (F.col("channel") != not_informed)).alias("channels_without_fee"),
    )
    return agg.select(
        money("_g").alias("gross"),
        money("_c").alias("commission"),
        money("_n").alias("net"),
        (100.0 * F.col("_c").cast("double") / F.greatest(F.col("_g").cast("double"), F.lit(1.0))).alias("commission_share_pct"),
        "channels_without_fee",
    )


def period_orders(orders: DataFrame, periods: list[Period]) -> DataFrame:
    """Orders and valid orders covered by each named period, in one scan.

    The scan is narrowed to the union of the periods; each row is tagged with
    every period containing it by exploding the array of matching names.
    """
    lo = min(p.start for p in periods)
    hi = max(p.end for p in periods)
    tags = F.filter(
        F.array(*[F.when(p.contains("created_at"), F.lit(p.name)) for p in periods]),
        lambda x: x.isNotNull(),
    )
    bounds = Period("all", lo, hi, True)
    tagged = orders.where(bounds.contains("created_at")).select(
        F.explode(tags).alias("period"), is_valid().alias("_valid")
    )
    counts = tagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("orders"), count_if(F.col("_valid")).alias("valid_orders")
    )
    spark = orders.sparkSession
    rows = [(p.name,) for p in periods]
    names = spark.createDataFrame(rows, "period string")
    starts = F.create_map(*[x for p in periods for x in (F.lit(p.name), ts_literal(p.start))])
    ends = F.create_map(*[x for p in periods for x in (F.lit(p.name), ts_literal(p.end))])
    return names.join(counts, "period", "left").select(
        "period",
        starts[F.col("period")].alias("start_at"),
        ends[F.col("period")].alias("end_at"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("valid_orders", F.lit(0)).cast("long").alias("valid_orders"),
    )


def period_figures(orders: DataFrame, periods: list[Period]) -> DataFrame:
    """Revenue, valid orders, ticket and cancellations of each period, in one
    scan of the union of the periods."""
    lo = min(p.start for p in periods)
    hi = max(p.end for p in periods)
    tags = F.filter(
        F.array(*[F.when(p.contains("created_at"), F.lit(p.name)) for p in periods]),
        lambda x: x.isNotNull(),
    )
    tagged = orders.where(Period("all", lo, hi, True).contains("created_at")).select(
        F.explode(tags).alias("period"), "status", "total"
    )
    v = is_valid()
    g = tagged.groupBy("period").agg(
        F.coalesce(sum_if("total", v), F.lit(0)).alias("_r"),
        count_if(v).alias("valid_orders"),
        F.avg(F.when(v, F.col("total"))).alias("_t"),
        count_if(is_canceled()).alias("canceled"),
    )
    names = orders.sparkSession.createDataFrame([(p.name,) for p in periods], "period string")
    return names.join(g, "period", "left").select(
        "period",
        money(F.coalesce("_r", F.lit(0))).alias("revenue"),
        F.coalesce("valid_orders", F.lit(0)).cast("long").alias("valid_orders"),
        money(F.coalesce(F.round("_t", 2), F.lit(0))).alias("ticket"),
        F.coalesce("canceled", F.lit(0)).cast("long").alias("canceled"),
    )
