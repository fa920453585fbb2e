"""Whole-history rollup jobs and the executive summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.time import local_date, rolling
from orderlens.operators import customers as cust
from orderlens.operators import finance as fin
from orderlens.operators import geo
from orderlens.operators import menu as mn
from orderlens.operators import rollups as ops
from orderlens.operators.orders import is_valid, scope
from orderlens.operators.sales import money
from orderlens.plans.base import job
from orderlens.plans.finance import DELIVERY_COST, TAX_PCT
from orderlens.plans.menu import excluded

SUMMARY_DAYS = 90


def store_daily_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.store_daily_scorecard(j.orders_to_date(), j.tz)


def brand_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.brand_month_rollup(j.orders_to_date(), j.tz)


def channel_net_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.channel_net_revenue_monthly(j.orders_to_date(), j.tables.channel_fees, j.tz)


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.approx_distinct_customers(j.orders_to_date(), j.tz)


def approx_service_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_service_time_percentiles(job(spark, tables_dir).orders_to_date())


def scope_orders(spark: SparkSession, tables_dir: str, brand: str | None = None, unit: str | None = None,
                 channel: str | None = None) -> DataFrame:
    """Orders narrowed to a brand, unit and channel; ``None`` keeps every value."""
    j = job(spark, tables_dir)
    return scope(j.tables.order_book, brand, unit, channel).select(
        "store_id", "order_id", "brand", "unit", "channel", "status", "created_at", "total"
    )


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline figures over the rolling 90 days, with all-time
    customer figures; each part is a one-row subquery of its own operator."""
    j = job(spark, tables_dir)
    t = j.tables
    window = j.orders_in(rolling(SUMMARY_DAYS, j.as_of))
    r = window.where(is_valid())
    head = r.agg(
        money(F.coalesce(F.round(F.avg("total"), 2), F.lit(0))).alias("ticket"),
        F.coalesce(F.round(F.try_divide(F.count(F.lit(1)), F.count_distinct(local_date("created_at", j.tz))), 1),
                   F.lit(0.0)).alias("orders_per_day"),
    )
    kpis = cust.customer_kpis(cust.customer_rollup(j.orders_to_date()), j.as_of)
    lines = mn.lines_of_valid_orders(window, t.order_lines)
    perf = mn.product_performance(mn.product_key(t.product_aliases, lines), t.product_costs, excluded(j))
    top = perf.orderBy(F.col("quantity").desc(), F.col("product_key").asc_nulls_last()).limit(1)
    cogs = fin.estimate_cogs(lines, t.product_costs, t.product_aliases)
    region = geo.top_region_share(geo.deliveries(window))
    pnl = fin.pnl_summary(window, cogs, t.channel_fees, TAX_PCT, DELIVERY_COST)

    def one(df: DataFrame, col: str):
        return df.select(F.max(col)).scalar()

    return head.select(
        "ticket", "orders_per_day",
        one(kpis, "customers").alias("customers"),
        one(kpis, "repeat_pct").alias("repeat_pct"),
        one(kpis, "mean_spend").alias("mean_spend"),
        one(top, "name").alias("top_product"),
        F.coalesce(one(top, "quantity"), F.lit(0)).cast("long").alias("top_product_qty"),
        F.round(one(cogs, "coverage_pct"), 0).alias("cogs_coverage_pct"),
        one(region, "region").alias("top_region"),
        one(region, "pct").alias("top_region_pct"),
        one(pnl, "margin_pct").alias("margin_pct"),
    )
