"""Demand planning jobs: trend factor, forecast, ingredient needs, recipe
coverage, stock plan and cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.time import rolling
from orderlens.operators import planning as ops
from orderlens.operators import purchasing
from orderlens.plans.base import Job, job
from orderlens.plans.menu import keyed_lines


def _trend(j: Job) -> DataFrame:
    return ops.trend_factor(j.tables.order_book, j.as_of, j.tz)


def _units_28d(j: Job) -> DataFrame:
    return ops.product_units(keyed_lines(j, rolling(28, j.as_of)))


def _optional(j: Job, name: str) -> DataFrame | None:
    return j.tables.get(name) if j.tables.exists(name) else None


def trend_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trend(job(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.demand_forecast(j.tables.order_book, ops.factor_of(_trend(j), "days"), j.as_of, j.tz)


def ingredient_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.ingredient_needs(_units_28d(j), j.tables.recipes, ops.factor_of(_trend(j), "rolling"))


def recipe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.recipe_coverage(_units_28d(j), j.tables.recipes)


def stock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredients to buy for 30 days plus 20 % safety; stock, supplier and
    cost tables are used when present."""
    j = job(spark, tables_dir)
    return ops.stock_plan(
        _units_28d(j), j.tables.recipes, ops.factor_of(_trend(j), "rolling"),
        stock=_optional(j, "ingredient_stock"), suppliers=_optional(j, "ingredient_suppliers"),
        costs=_optional(j, "ingredient_costs"),
    )


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stock_cover(stock_plan(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the order forecast per store, replayed over all past days."""
    j = job(spark, tables_dir)
    return ops.forecast_backtest(j.tables.order_book, j.as_of, j.tz)


def stock_plan_totals(spark: SparkSession, tables_dir: str, costs: DataFrame) -> DataFrame:
    """Daily ingredient cost under ``costs`` (ingredient, unit_cost), and the ingredients without one."""
    j = job(spark, tables_dir)
    units = _units_28d(j).where("qty is not null")
    return ops.stock_plan_totals(ops.daily_use(units, j.tables.recipes, ops.factor_of(_trend(j), "rolling")), costs)


def forecast_week_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's forecast for the group and for each brand and unit alone."""
    j = job(spark, tables_dir)
    return ops.forecast_week_totals(j.tables.order_book, j.as_of, j.tz)


def purchase_lines(spark: SparkSession, tables_dir: str, suppliers: DataFrame, costs: DataFrame) -> DataFrame:
    """What to buy of every ingredient under ``suppliers`` (ingredient, supplier) and ``costs``
    (ingredient, unit_cost), the lines of the orders in :func:`purchase_orders`."""
    j = job(spark, tables_dir)
    use = ops.daily_use(_units_28d(j).where("qty is not null"), j.tables.recipes, ops.factor_of(_trend(j), "rolling"))
    return purchasing.purchase_lines(use, j.tables.recipes, suppliers, costs)


def purchase_orders(spark: SparkSession, tables_dir: str, suppliers: DataFrame, costs: DataFrame) -> DataFrame:
    """One order per supplier for the stock plan, and one for ingredients without a supplier."""
    return purchasing.purchase_orders(purchase_lines(spark, tables_dir, suppliers, costs))
