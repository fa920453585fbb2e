"""Operations report jobs over the rolling 60 days ending at the report instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.time import rolling
from orderlens.operators import operations as ops
from orderlens.plans.base import Job, job

DEFAULT_DAYS = 60
TREND_DAYS = 84


def _window(j: Job) -> DataFrame:
    return j.orders_in(rolling(DEFAULT_DAYS, j.as_of))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.weekday_profile(_window(j), j.tz)


def demand_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.demand_heatmap(_window(j), j.tz)


def weekend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.weekend_split(_window(j), j.tz)


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.weekly_trend(j.orders_in(rolling(TREND_DAYS, j.as_of)), j.tz)


def week_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.week_to_date(j.tables.order_book, j.as_of, j.tz)


def service_time_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.service_time_by_type(_window(job(spark, tables_dir)))


def service_time_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.service_time_by_hour(_window(j), j.tz)


def service_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.service_time_coverage(_window(job(spark, tables_dir)))


def kitchen_bottleneck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.kitchen_bottleneck(service_time_by_hour(spark, tables_dir))


def weekday_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekday_insights(weekday_profile(spark, tables_dir), weekend_split(spark, tables_dir))
