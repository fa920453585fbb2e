"""Purchasing: orders to suppliers from the stock plan, and purchases against cost of goods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import date_literal, local_today
from orderlens.operators.orders import count_if


def purchase_lines(use: DataFrame, recipes: DataFrame, suppliers: DataFrame, costs: DataFrame, cover_days: int = 30,
                   safety_pct: float = 20.0) -> DataFrame:
    """What to buy of every ingredient in ``recipes``, sold or not: supplier, ingredient, uom,
    need and cost. ``use`` holds the daily use (ingredient, uom, daily_use), ``suppliers``
    (ingredient, supplier) and ``costs`` (ingredient, unit_cost) may lack ingredients."""
    need = F.coalesce(F.col("daily_use"), F.lit(0.0)) * cover_days * (1 + safety_pct / 100)
    return (recipes.select("ingredient", "uom").distinct().join(use, ["ingredient", "uom"], "left")
            .join(suppliers.select("ingredient", "supplier"), "ingredient", "left")
            .join(costs.select("ingredient", F.col("unit_cost").cast("double").alias("unit_cost")), "ingredient", "left")
            .select("supplier", "ingredient", "uom", need.alias("need"), "unit_cost", (need * F.col("unit_cost")).alias("amount")))


def purchase_orders(lines: DataFrame) -> DataFrame:
    """One order per supplier from :func:`purchase_lines`, and one for ingredients without a
    supplier: ingredients, those to buy, those of them without a cost, and the amount of the rest."""
    buy = F.col("need") > 0
    return lines.groupBy("supplier").agg(
        F.count("*").alias("ingredients"), count_if(buy).alias("to_buy"), count_if(buy & F.col("unit_cost").isNull()).alias("uncosted"),
        F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 2).alias("amount"))


def purchases_vs_cogs(margins: DataFrame, invoices: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per month: revenue and cost of goods of ``margins`` (one row per order), invoiced
    purchases up to today, their gap, the gap so far - goods bought in one month may be used
    in the next - and purchases as a share of revenue."""
    sold = margins.groupBy("month").agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
    bought = invoices.where(F.col("issued_on") <= date_literal(local_today(as_of, tz))).groupBy(
        F.trunc("issued_on", "month").alias("month")).agg(F.sum("amount").cast("double").alias("purchases"))
    months = sold.join(bought, "month", "full_outer").select(
        "month", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("revenue", "cogs", "purchases"))).withColumn("gap", F.col("purchases") - F.col("cogs"))
    # One row per month of history, so one task orders them all.
    return months.select(
        "*", F.sum("gap").over(Window.orderBy("month")).alias("gap_to_date"),
        F.when(F.col("revenue") != 0, 100 * F.col("purchases") / F.col("revenue")).alias("purchases_pct"))
