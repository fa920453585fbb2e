"""Menu report jobs: best sellers, product performance, menu engineering,
product radar and cost gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.time import Period, rolling
from orderlens.operators import menu as ops
from orderlens.operators import records
from orderlens.plans.base import Job, job


def keyed_lines(j: Job, p: Period) -> DataFrame:
    """Lines of valid orders created in ``p``, with ``created_at`` and product key."""
    lines = ops.lines_of_valid_orders(j.orders_in(p), j.lines_in(p))
    return ops.product_key(j.tables.product_aliases, lines)


def canonical_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.canonical_products(j.tables.order_lines, j.tables.product_aliases)


def search_products(spark: SparkSession, tables_dir: str, term: str = "") -> DataFrame:
    """Product keys containing ``term``, ignoring case and accents; an empty term keeps all."""
    j = job(spark, tables_dir)
    return ops.search_products(ops.product_key(j.tables.product_aliases, j.tables.order_lines), term)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.top_products(keyed_lines(j, j.period("calendar_30d")))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.product_performance(keyed_lines(j, rolling(90, j.as_of)), j.tables.product_costs, excluded(j))


def menu_quadrant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.menu_quadrant(product_performance(spark, tables_dir))


def excluded(j: Job) -> DataFrame | None:
    """The product exclusion list when one is stored."""
    return j.tables.excluded_products if j.tables.exists("excluded_products") else None


def _activity(j: Job) -> DataFrame:
    return ops.product_activity(keyed_lines(j, rolling(56, j.as_of)), j.as_of, excluded=excluded(j))


def stalled_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.stalled_products(_activity(j), j.as_of)


def declining_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.declining_products(_activity(j), j.as_of)


def uncosted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.uncosted_products(keyed_lines(j, rolling(30, j.as_of)), j.tables.product_costs)


def stale_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.stale_costs(j.tables.product_costs, j.as_of)


def suggest_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names to add to the alias table, as they differ from a more frequent one only
    in accents or spaces."""
    t = job(spark, tables_dir).tables
    return records.suggest_aliases(t.order_lines, t.product_aliases)


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together in one order, over all history."""
    j = job(spark, tables_dir)
    lines = ops.lines_of_valid_orders(j.orders_to_date(), j.tables.order_lines)
    return ops.product_pairs(ops.product_key(j.tables.product_aliases, lines))
