"""Delivery geography jobs over valid delivery orders of the rolling 90 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.time import rolling
from orderlens.operators import geo as ops
from orderlens.plans.base import Job, job

DEFAULT_DAYS = 90


def _deliveries(j: Job) -> DataFrame:
    return ops.deliveries(j.orders_in(rolling(DEFAULT_DAYS, j.as_of)))


def area_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.area_ranking(_deliveries(job(spark, tables_dir)))


def delivery_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.delivery_points(_deliveries(job(spark, tables_dir)))


def delivery_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.delivery_totals(_deliveries(job(spark, tables_dir)))


def top_region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_region_share(_deliveries(job(spark, tables_dir)))


def locate_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region of the nearest mapped delivery for every delivery that no region rule maps."""
    return ops.locate_regions(job(spark, tables_dir).tables.order_book)
