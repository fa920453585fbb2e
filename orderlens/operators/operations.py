"""Operations operators: weekday and hour profiles, week pacing and service times.

Profiles first reduce orders to per (weekday, date, hour) cells with counts and
money sums: one shuffle of the facts with map-side partial aggregation, after
which every figure comes from at most 7 x 24 x days small rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.stats import exact_percentiles
from orderlens.functions.time import Period, dow, local_date, local_hour, local_midnight, local_today, week_start
from orderlens.operators.orders import count_if, is_measurable, is_valid, service_minutes, sum_if
from orderlens.operators.sales import money

WEEKEND_DOWS = (5, 6, 0)


def _cells(orders: DataFrame, tz: str) -> DataFrame:
    """Valid orders per (dow, local date, hour) with the sum and count of totals."""
    d = local_date("created_at", tz)
    return (
        orders.where(is_valid())
        .groupBy(dow(d).alias("dow"), d.alias("day"), local_hour("created_at", tz).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"), F.count("total").alias("c"))
    )


def _ticket(s: str = "s", c: str = "c") -> F.Column:
    """Mean total from a sum and a count of non-NULL totals; NULL without totals."""
    return money(F.try_divide(F.col(s), F.col(c)))


def weekday_profile(orders: DataFrame, tz: str = DEFAULT_TZ, peak_share: float = 0.6) -> DataFrame:
    """Per weekday: orders per active date, ticket, busiest hour and peak start.

    The peak starts at the first hour with at least ``peak_share`` of the
    busiest hour's orders.
    """
    cells = _cells(orders, tz)
    hours = cells.groupBy("dow", "hour").agg(F.sum("n").alias("n"))
    top = F.max("n").over(Window.partitionBy("dow"))
    peaks = hours.withColumn("_top", top).groupBy("dow").agg(
        F.min(F.when(F.col("n") == F.col("_top"), F.col("hour"))).alias("peak_hour"),
        F.min(F.when(F.col("n") >= peak_share * F.col("_top"), F.col("hour"))).alias("peak_start"),
    )
    days = cells.groupBy("dow").agg(
        F.sum("n").alias("_orders"),
        F.count_distinct("day").alias("_days"),
        F.sum("s").alias("s"),
        F.sum("c").alias("c"),
    )
    return days.join(peaks, "dow").select(
        "dow",
        F.round(F.col("_orders") / F.col("_days"), 1).alias("orders_per_day"),
        _ticket().alias("ticket"),
        F.col("peak_hour").cast("int"),
        F.col("peak_start").cast("int"),
    )


def demand_heatmap(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Orders per weekday x hour, zero-filled from the first busy hour - 1 to
    the last + 1; no rows when there are no orders."""
    counts = (
        orders.where(is_valid())
        .groupBy(dow(local_date("created_at", tz)).alias("dow"), local_hour("created_at", tz).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    everything = Window.partitionBy()
    bounds = counts.select(
        F.greatest(F.min("hour").over(everything) - 1, F.lit(0)).alias("lo"),
        F.least(F.max("hour").over(everything) + 1, F.lit(23)).alias("hi"),
    ).distinct()
    grid = bounds.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("dow"), "lo", "hi"
    ).select("dow", F.explode(F.sequence("lo", "hi")).alias("hour"))
    return grid.join(counts, ["dow", "hour"], "left").select(
        "dow", "hour", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )


def weekend_split(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Orders per active date and ticket for the weekend (Fri-Sun) and midweek."""
    d = local_date("created_at", tz)
    group = F.when(dow(d).isin(*WEEKEND_DOWS), F.lit("weekend")).otherwise(F.lit("midweek"))
    per_day = (
        orders.where(is_valid())
        .groupBy(group.alias("group"), d.alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"), F.count("total").alias("c"))
    )
    return per_day.groupBy("group").agg(
        F.round(F.sum("n") / F.count(F.lit(1)), 1).alias("orders_per_day"),
        money(F.try_divide(F.sum("s"), F.sum("c"))).alias("ticket"),
    )


def weekly_trend(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Valid orders and revenue per local week (Monday start)."""
    return (
        orders.where(is_valid())
        .groupBy(week_start(local_date("created_at", tz)).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("orders"), money(F.sum("total")).alias("revenue"))
    )


def week_to_date(orders: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """This week so far against last week up to the same moment (inclusive)."""
    today = local_today(as_of, tz)
    monday = today - timedelta(days=today.weekday())
    this = Period("this", local_midnight(monday, tz), as_of, True)
    last = Period("last", local_midnight(monday - timedelta(days=7), tz), as_of - timedelta(days=7), True)
    in_this, in_last = this.contains("created_at"), last.contains("created_at")
    agg = orders.where(is_valid() & (in_this | in_last)).agg(
        count_if(in_this).alias("orders_this"),
        sum_if("total", in_this).alias("_rt"),
        count_if(in_last).alias("orders_last"),
        sum_if("total", in_last).alias("_rl"),
    )
    return agg.select(
        "orders_this",
        money(F.coalesce("_rt", F.lit(0))).alias("revenue_this"),
        "orders_last",
        money(F.coalesce("_rl", F.lit(0))).alias("revenue_last"),
        F.when(F.col("orders_last") > 0,
               100.0 * (F.col("orders_this") - F.col("orders_last")) / F.col("orders_last")).alias("orders_change_pct"),
    )


def measurable_minutes(orders: DataFrame, *keep: str) -> DataFrame:
    """Measurable orders with their service ``minutes``."""
    return orders.where(is_measurable()).select(*keep, service_minutes().alias("minutes"))


def service_time_by_type(orders: DataFrame) -> DataFrame:
    """Interpolated median and P90 service minutes (whole minutes) per order type."""
    m = measurable_minutes(orders, "order_type")
    p = exact_percentiles(m, ["order_type"], "minutes", [0.5, 0.9])
    return p.select(
        "order_type",
        F.round("p50", 0).alias("median_min"),
        F.round("p90", 0).alias("p90_min"),
        F.col("n").alias("orders"),
    )


def service_time_by_hour(orders: DataFrame, tz: str = DEFAULT_TZ, min_orders: int = 5) -> DataFrame:
    """Median service minutes per local creation hour with at least ``min_orders``."""
    m = measurable_minutes(orders, local_hour("created_at", tz).alias("hour"))
    p = exact_percentiles(m, ["hour"], "minutes", [0.5])
    return p.where(F.col("n") >= min_orders).select(
        "hour", F.round("p50", 0).alias("median_min"), F.col("n").alias("orders")
    )


def service_time_coverage(orders: DataFrame, low_pct: int = 70) -> DataFrame:
    """Measurable share of valid orders, flagged below ``low_pct``."""
    agg = orders.where(is_valid()).agg(
        F.count(F.lit(1)).alias("valid_orders"), count_if(is_measurable()).alias("measurable")
    )
    pct = F.when(
        F.col("valid_orders") > 0, F.round(100.0 * F.col("measurable") / F.col("valid_orders"), 0)
    ).otherwise(0).cast("int")
    return agg.select("valid_orders", "measurable", pct.alias("coverage_pct"), (pct < low_pct).alias("low"))


def kitchen_bottleneck(by_hour: DataFrame, peak_share: float = 0.6, min_hours: int = 3,
                       slowdown_pct: float = 15.0) -> DataFrame:
    """Volume-weighted median minutes of peak hours against the other hours.

    ``by_hour`` has at most 24 rows, so the global window that finds the top
    volume is over a bounded table.
    """
    h = by_hour.withColumn("_top", F.max("orders").over(Window.partitionBy()))
    peak = F.col("orders") >= peak_share * F.col("_top")
    agg = h.agg(
        F.count(F.lit(1)).alias("_hours"),
        count_if(peak).alias("_np"),
        count_if(~peak).alias("_no"),
        F.sum(F.when(peak, F.col("median_min") * F.col("orders"))).alias("_wp"),
        F.sum(F.when(peak, F.col("orders"))).alias("_op"),
        F.sum(F.when(~peak, F.col("median_min") * F.col("orders"))).alias("_wo"),
        F.sum(F.when(~peak, F.col("orders"))).alias("_oo"),
    )
    peak_min = F.col("_wp") / F.greatest(F.col("_op"), F.lit(1))
    off_min = F.col("_wo") / F.greatest(F.col("_oo"), F.lit(1))
    slow = F.try_divide(100.0 * (peak_min - off_min), off_min)
    return agg.where((F.col("_hours") >= min_hours) & (F.col("_np") > 0) & (F.col("_no") > 0)).select(
        peak_min.cast("double").alias("peak_min"),
        off_min.cast("double").alias("off_min"),
        slow.cast("double").alias("slowdown_pct"),
        (slow >= slowdown_pct).alias("bottleneck"),
    )


def weekday_insights(profile: DataFrame, split: DataFrame, notable_pct: float = 3.0) -> DataFrame:
    """Strongest and weakest weekday, their ratio, the weekend ticket gap and the
    weekdays whose peak starts earliest.

    Both inputs are at most seven rows; they are stacked and reduced in one
    aggregate instead of being joined.
    """
    p = profile.select(
        F.lit(True).alias("_is_profile"), "dow", "orders_per_day", "peak_start",
        F.lit(None).cast("string").alias("group"), F.lit(None).cast("decimal(12,2)").alias("ticket"),
    )
    s = split.select(
        F.lit(False).alias("_is_profile"), F.lit(None).cast("int").alias("dow"),
        F.lit(None).cast("double").alias("orders_per_day"), F.lit(None).cast("int").alias("peak_start"),
        "group", "ticket",
    )
    both = p.unionByName(s)
    is_p = F.col("_is_profile")
    agg = both.agg(
        count_if(is_p).alias("_days"),
        F.max_by(F.when(is_p, F.col("dow")), F.when(is_p, F.struct(F.col("orders_per_day"), -F.col("dow")))).alias("strongest_dow"),
        F.min_by(F.when(is_p, F.col("dow")), F.when(is_p, F.struct(F.col("orders_per_day"), F.col("dow")))).alias("weakest_dow"),
        F.max(F.when(is_p, F.col("orders_per_day"))).alias("_hi"),
        F.min(F.when(is_p, F.col("orders_per_day"))).alias("_lo"),
        F.min(F.when(is_p, F.col("peak_start"))).alias("_first_peak"),
        F.collect_list(F.when(is_p, F.struct("peak_start", "dow"))).alias("_peaks"),
        F.max(F.when(F.col("group") == "weekend", F.col("ticket"))).alias("_we"),
        F.max(F.when(F.col("group") == "midweek", F.col("ticket"))).alias("_mid"),
    )
    gap = F.try_divide(100.0 * (F.col("_we") - F.col("_mid")).cast("double"), F.col("_mid").cast("double"))
    earliest = F.sort_array(
        F.transform(F.filter("_peaks", lambda x: x["peak_start"] == F.col("_first_peak")), lambda x: x["dow"])
    )
    return agg.where(F.col("_days") > 0).select(
        F.col("strongest_dow").cast("int"),
        F.col("weakest_dow").cast("int"),
        F.round(F.try_divide(100.0 * F.col("_lo"), F.col("_hi")), 0).cast("int").alias("weak_to_strong_pct"),
        gap.alias("ticket_gap_pct"),
        F.coalesce(F.abs(gap) >= notable_pct, F.lit(False)).alias("ticket_gap_notable"),
        earliest.alias("earliest_peak_dows"),
    )
