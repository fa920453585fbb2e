"""Sales report jobs over the calendar 30 local days ending at the report instant."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.time import Period, local_midnight, local_today
from orderlens.operators import sales as ops
from orderlens.plans.base import job

DEFAULT_PERIOD = "calendar_30d"
PERIOD_DAYS = 30


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.sales_kpis(j.orders_in(j.period(DEFAULT_PERIOD)), PERIOD_DAYS)


def compare_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This calendar 30 days against the 30 local days before them."""
    j = job(spark, tables_dir)
    a = j.period(DEFAULT_PERIOD)
    first = local_today(j.as_of, j.tz) - timedelta(days=PERIOD_DAYS - 1)
    b = Period("base", local_midnight(first - timedelta(days=PERIOD_DAYS), j.tz), a.start, False)
    return ops.compare_periods(j.tables.order_book, a, b)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.daily_sales(j.orders_in(j.period(DEFAULT_PERIOD)), j.tz)


def hourly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.hourly_orders(j.orders_in(j.period(DEFAULT_PERIOD)), j.tz)


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.weekday_sales(j.orders_in(j.period(DEFAULT_PERIOD)), j.tz)


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.payment_mix(j.orders_in(j.period(DEFAULT_PERIOD)))


def order_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.order_type_mix(j.orders_in(j.period(DEFAULT_PERIOD)))


def channel_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each channel really pays over the calendar 30 days: gross, commission, net."""
    j = job(spark, tables_dir)
    return ops.channel_net_revenue(j.orders_in(j.period(DEFAULT_PERIOD)), j.tables.channel_fees)


def channel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.channel_totals(channel_net_revenue(spark, tables_dir))


def period_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of the named reporting periods at the report instant and their orders."""
    j = job(spark, tables_dir)
    names = ["today", "yesterday", "this_week", "last_week", "this_month", "last_month",
             "calendar_30d", "rolling_30d"]
    return ops.period_orders(j.tables.order_book, [j.period(n) for n in names])
