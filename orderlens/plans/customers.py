"""Customer report jobs over all orders up to the report instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import customers as ops
from orderlens.operators import records
from orderlens.plans.base import Job, job


def _rollup(j: Job) -> DataFrame:
    return ops.customer_rollup(j.orders_to_date())


def customer_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rollup(job(spark, tables_dir))


def customer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.customer_kpis(_rollup(j), j.as_of)


def frequency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.frequency_buckets(_rollup(job(spark, tables_dir)))


def recency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.recency_buckets(_rollup(j), j.as_of)


def new_customers_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.new_customers_weekly(_rollup(j), j.tz)


def repurchase_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repurchase_cycles(job(spark, tables_dir).orders_to_date())


def mean_repurchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mean_repurchase_gap(job(spark, tables_dir).orders_to_date())


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.top_customers(_rollup(j), j.tables.diners, tz=j.tz)


def lapsed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.lapsed_customers(_rollup(j), j.tables.diners, j.as_of)


def lapsed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.lapsed_summary(_rollup(j), j.as_of)


def _retention(j: Job) -> DataFrame:
    return ops.cohort_retention(j.orders_to_date(), j.tz)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _retention(job(spark, tables_dir))


def cohort_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.cohort_grid(_retention(j), j.as_of, j.tz)


def retention_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.retention_trend(_retention(j), j.as_of, j.tz)


def link_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records of all stores with the person that their phone number stands for."""
    j = job(spark, tables_dir)
    return records.link_customers(j.tables.diners, j.tables.order_book, j.tables.stores, j.as_of)


def coupon_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon: its cost, and the first, won-back and repeat orders that it goes with."""
    j = job(spark, tables_dir)
    return ops.coupon_effect(j.tables.order_book, j.as_of)
