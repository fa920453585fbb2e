"""Customer operators: rollup, base KPIs, buckets, repurchase cycles, lapsed
customers and monthly cohorts.

A customer is a (store_id, customer_id) pair: vendor ids are unique only within
a store. Inputs are orders up to the report instant; orders without a customer
are left out.

Scale notes: the rollup is one hash aggregation with map-side partial
aggregates, so a customer id that holds a large share of all orders (a walk-in
default id, say) costs no more than any other key. Per-customer sequences keep
only the first ``max_n`` orders with a ``row_number`` filter, which Spark turns
into a map-side group limit before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ, FREQUENCY_BUCKETS, RECENCY_BUCKETS, RECENCY_OLDEST
from orderlens.functions.time import (
    MICROS_PER_DAY,
    date_literal,
    days_between,
    local_date,
    local_today,
    month_start,
    ts_literal,
    up_to,
    week_start,
    whole_days_between,
)
from orderlens.operators.orders import count_if, is_valid, sum_if, top_k
from orderlens.operators.sales import money

CUSTOMER = ["store_id", "customer_id"]


def customer_rollup(orders: DataFrame) -> DataFrame:
    """Per customer with a valid order: valid count, spend, last valid order and
    first order of any status."""
    v = is_valid()
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy(*CUSTOMER)
        .agg(
            count_if(v).alias("orders"),
            F.coalesce(sum_if("total", v), F.lit(0)).cast("decimal(12,2)").alias("spend"),
            F.min("created_at").alias("first_order_at"),
            F.max(F.when(v, F.col("created_at"))).alias("last_order_at"),
        )
        .where(F.col("orders") > 0)
    )


def customer_kpis(rollup: DataFrame, as_of: datetime, new_days: int = 30) -> DataFrame:
    """Customers, repeaters and their share, customers new in ``new_days``, mean spend."""
    since = ts_literal(as_of - timedelta(days=new_days))
    agg = rollup.agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("orders") >= 2).alias("repeaters"),
        count_if(F.col("first_order_at") >= since).alias("new_30d"),
        F.avg("spend").alias("_mean"),
    )
    return agg.select(
        "customers",
        "repeaters",
        F.when(F.col("customers") > 0, F.round(100.0 * F.col("repeaters") / F.col("customers"), 1))
        .otherwise(0.0).alias("repeat_pct"),
        "new_30d",
        money(F.coalesce(F.round("_mean", 2), F.lit(0))).alias("mean_spend"),
    )


def frequency_buckets(rollup: DataFrame) -> DataFrame:
    """Customers per order-count bucket; empty buckets are absent."""
    label = None
    for name, lo, hi in FREQUENCY_BUCKETS:
        cond = F.col("orders") >= lo if hi is None else F.col("orders").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return rollup.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("customers"))


def recency_buckets(rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Customers per bucket of days since their last valid order (inclusive bounds)."""
    label = None
    for name, days in RECENCY_BUCKETS:
        cond = F.col("last_order_at") >= ts_literal(as_of - timedelta(days=days))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = label.otherwise(F.lit(RECENCY_OLDEST))
    return rollup.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("customers"))


def new_customers_weekly(rollup: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Customers per local week (Monday start) of their first order."""
    return rollup.groupBy(week_start(local_date("first_order_at", tz)).alias("week_start")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def first_valid_orders(orders: DataFrame, max_n: int) -> DataFrame:
    """Each customer's first ``max_n`` valid orders, numbered ``n`` from 1, with
    the previous order's time as ``prev_at``."""
    valid = orders.where(is_valid() & F.col("customer_id").isNotNull()).select(
        *CUSTOMER, "order_id", "created_at"
    )
    w = Window.partitionBy(*CUSTOMER).orderBy("created_at", "order_id")
    ranked = valid.withColumn("n", F.row_number().over(w)).where(F.col("n") <= max_n)
    return ranked.withColumn("prev_at", F.lag("created_at").over(w))


def repurchase_cycles(orders: DataFrame, max_n: int = 8) -> DataFrame:
    """For n = 2..max_n: mean fractional days from order n - 1 to n, and customers reaching n."""
    seq = first_valid_orders(orders, max_n).where(F.col("n") >= 2)
    return seq.groupBy(F.col("n").cast("int").alias("n")).agg(
        F.round(F.avg(days_between("prev_at", "created_at")), 1).alias("mean_days"),
        F.count(F.lit(1)).alias("customers"),
    )


def mean_repurchase_gap(orders: DataFrame) -> DataFrame:
    """Mean of all consecutive gaps between valid orders of a customer, in days.

    The gaps of one customer add up to ``last - first`` and number ``n - 1``,
    so the mean needs one aggregation per customer and no window. The microseconds
    of all customers together pass 64 bits, so they are added up as decimals.
    """
    per = (
        orders.where(is_valid() & F.col("customer_id").isNotNull())
        .groupBy(*CUSTOMER)
        .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
        .where(F.col("n") >= 2)
    )
    agg = per.agg(
        F.sum((F.unix_micros("hi") - F.unix_micros("lo")).cast("decimal(19,0)")).cast("double").alias("_span"),
        F.sum(F.col("n") - 1).alias("_gaps"),
    )
    return agg.select(
        F.coalesce(F.round(F.col("_span") / F.lit(86_400_000_000.0) / F.col("_gaps"), 1), F.lit(0.0)).alias("mean_days")
    )


def format_phone(phone: str) -> F.Column:
    """``(dd) ddddd-dddd`` for an 11-digit phone, else the phone unchanged."""
    p = F.col(phone)
    return F.when(
        p.rlike(r"^[0-9]{11}$"),
        F.regexp_replace(p, r"^([0-9]{2})([0-9]{5})([0-9]{4})$", "($1) $2-$3"),
    ).otherwise(p)


def top_customers(rollup: DataFrame, diners: DataFrame, k: int = 15, with_phone: bool = False,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``k`` customers with the largest spend, with name, phone and last local date."""
    d = diners.select(*CUSTOMER, "name", "phone")
    if with_phone:
        d = d.where(F.length("phone") > 4)
    j = rollup.join(d, CUSTOMER, "inner")
    top = top_k(j, k, [F.col("spend").desc(), F.col("store_id"), F.col("customer_id")])
    return top.select(
        *CUSTOMER, "name", "phone", format_phone("phone").alias("phone_display"), "orders", "spend",
        local_date("last_order_at", tz).alias("last_day"), "rank",
    )


LAPSED_DAYS_RANGE = (7, 180)


def lapsed(rollup: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Repeat customers whose last valid order is strictly older than ``days``
    (clamped to 7..180)."""
    days = max(LAPSED_DAYS_RANGE[0], min(LAPSED_DAYS_RANGE[1], days))
    return rollup.where(
        (F.col("orders") >= 2) & (F.col("last_order_at") < ts_literal(as_of - timedelta(days=days)))
    )


def lapsed_customers(rollup: DataFrame, diners: DataFrame, as_of: datetime, days: int = 30,
                     k: int = 30, with_phone: bool = False) -> DataFrame:
    """The ``k`` lapsed repeaters with the largest spend, with whole days absent."""
    d = diners.select(*CUSTOMER, "name", "phone")
    if with_phone:
        d = d.where(F.length("phone") > 4)
    j = lapsed(rollup, as_of, days).join(d, CUSTOMER, "inner")
    top = top_k(j, k, [F.col("spend").desc(), F.col("store_id"), F.col("customer_id")])
    return top.select(
        *CUSTOMER, "name", "phone", "orders", "spend",
        whole_days_between("last_order_at", ts_literal(as_of)).alias("days_absent"), "rank",
    )


def lapsed_summary(rollup: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Count and spend of all lapsed repeaters, whatever their contact data."""
    return lapsed(rollup, as_of, days).agg(
        F.count(F.lit(1)).alias("customers"),
        money(F.coalesce(F.sum("spend"), F.lit(0))).alias("spend"),
    )


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def cohort_retention(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Monthly cohorts by first valid order: active customers and % per month offset.

    Activity is first reduced to distinct (customer, month) pairs, so the
    per-customer window that finds the cohort sees at most one row per month.
    """
    active = (
        orders.where(is_valid() & F.col("customer_id").isNotNull())
        .select(*CUSTOMER, month_start(local_date("created_at", tz)).alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy(*CUSTOMER)))
    counts = with_cohort.groupBy(
        "cohort", (_month_index(F.col("month")) - _month_index(F.col("cohort"))).cast("int").alias("m")
    ).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("m") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("size", size).select(
        "cohort", "m", "active", "size",
        F.bround(100.0 * F.col("active") / F.col("size"), 1).alias("pct"),
    )


def cohort_grid(retention: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Dense cohort x month grid: 0 for elapsed months without activity, NULL
    for months not reached yet; the current month is flagged partial.

    The retention table has at most one row per (cohort, month) pair of the
    business history, so the grid bounds are taken with a global window over it.
    """
    current = date_literal(local_today(as_of, tz).replace(day=1))
    bounds = retention.select(
        "cohort", F.max("m").over(Window.partitionBy()).alias("_max_m")
    ).distinct()
    grid = bounds.select("cohort", F.explode(F.sequence(F.lit(0), F.col("_max_m"))).alias("m"))
    j = grid.join(retention.select("cohort", "m", "active", "pct"), ["cohort", "m"], "left")
    month = F.add_months(F.col("cohort"), F.col("m"))
    elapsed = month <= current
    return j.select(
        "cohort",
        "m",
        F.when(F.col("active").isNotNull(), F.col("active")).when(elapsed, F.lit(0)).cast("long").alias("active"),
        F.when(F.col("pct").isNotNull(), F.col("pct")).when(elapsed, F.lit(0.0)).alias("pct"),
        (month == current).alias("partial"),
    )


def retention_trend(retention: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Month-1 retention of the latest eligible cohort minus the earliest one.

    Eligible cohorts are complete (not the current month) and have month-1
    activity; with fewer than two there is no row.
    """
    current = date_literal(local_today(as_of, tz).replace(day=1))
    m1 = retention.where((F.col("m") == 1) & (F.col("cohort") != current))
    agg = m1.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("cohort").alias("earliest_cohort"),
        F.max("cohort").alias("latest_cohort"),
        F.min_by("pct", "cohort").alias("earliest_pct"),
        F.max_by("pct", "cohort").alias("latest_pct"),
    )
    return agg.where(F.col("_n") >= 2).select(
        "earliest_cohort", "latest_cohort", "earliest_pct", "latest_pct",
        (F.col("latest_pct") - F.col("earliest_pct")).alias("delta"),
        (F.col("latest_pct") - F.col("earliest_pct") >= 0).alias("improving"),
    )


def coupon_effect(orders: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """What each coupon gives away and which orders it goes with, over valid orders up to ``as_of``.

    ``first_orders`` are first orders of a customer, ``won_back`` those after more than
    ``days`` x 24 h without one. Of the ``matured`` orders, made at least that long before
    ``as_of``, ``returned`` saw the customer's next order within that time. Orders without a
    coupon form the row NULL, those without a customer count in the first three figures only.

    Neighbouring orders are looked up within spans of ``days`` days and then between the
    spans, so an id shared by very many orders ("counter sale") is not sorted in one task.
    """
    span = days * MICROS_PER_DAY
    end = int(as_of.timestamp() * 1_000_000)
    listed = orders.where(is_valid() & up_to(as_of)).select(
        *CUSTOMER, "order_id", "discount", "total",
        F.when(F.trim("coupon") != "", F.col("coupon")).alias("coupon"), F.unix_micros("created_at").alias("_at"),
    )
    known = listed.where(F.col("customer_id").isNotNull() & F.col("store_id").isNotNull()).withColumn(
        "_span", F.floor(F.col("_at") / F.lit(span)))
    by_span = Window.partitionBy(*CUSTOMER).orderBy("_span")
    spans = known.groupBy(*CUSTOMER, "_span").agg(F.min("_at").alias("_lo"), F.max("_at").alias("_hi")).select(
        *CUSTOMER, "_span", F.lag("_hi").over(by_span).alias("_before"), F.lead("_lo").over(by_span).alias("_after"))
    inside = Window.partitionBy(*CUSTOMER, "_span").orderBy("_at", "order_id")
    placed = known.withColumn("_prev", F.lag("_at").over(inside)).withColumn("_next", F.lead("_at").over(inside)).join(
        spans, [*CUSTOMER, "_span"])
    gap_before = F.col("_at") - F.coalesce("_prev", "_before")
    gap_after = F.coalesce("_next", "_after") - F.col("_at")
    matured = F.col("_at") <= end - span
    marks = {"first_orders": gap_before.isNull(), "won_back": gap_before > span, "matured": matured,
             "returned": matured & (gap_after <= span)}
    money = ["coupon", "discount", "total"]
    rows = placed.select(*money, *[c.alias(name) for name, c in marks.items()]).unionByName(
        listed.where(F.col("customer_id").isNull() | F.col("store_id").isNull())
        .select(*money, *[F.lit(False).alias(name) for name in marks]))
    return rows.groupBy("coupon").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast("decimal(14,2)").alias("discount"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(14,2)").alias("revenue"),
        *[count_if(F.col(name)).alias(name) for name in marks],
    )
