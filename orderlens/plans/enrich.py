"""Enrichment jobs over the stored orders and the rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import enrich as ops
from orderlens.operators.orders import dimension_values as dimension_values_op
from orderlens.plans.base import Job, job


def _rules(j: Job, name: str) -> DataFrame:
    return j.tables.get(name)


def classify_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.classify_brand(j.tables.order_book, j.tables.order_lines, _rules(j, "brand_rules"), j.tables.stores)


def classify_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.classify_region(j.tables.order_book, _rules(j, "region_rules"))


def assign_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.assign_unit(j.tables.order_book, j.tables.stores)


def extract_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.extract_address(j.tables.order_book, j.tables.feed_events, j.tables.stores)


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    t = j.tables
    return ops.enrich_orders(t.order_book, t.order_lines, t.feed_events, t.stores,
                             _rules(j, "brand_rules"), _rules(j, "region_rules"))


def unmapped_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unmapped_addresses(job(spark, tables_dir).tables.order_book)


def enrichment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.enrichment_audit(job(spark, tables_dir).tables.order_book)


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_values_op(job(spark, tables_dir).tables.order_book)


def catalog_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.catalog_stats(j.tables.recipes, j.tables.product_costs)
