"""Finance jobs: month cost of goods, profit and loss, invoices and payables.

The profit and loss takes the tax rate and the cost per delivery as
parameters (by default 6 % and 7.00).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import finance as ops
from orderlens.operators import purchasing
from orderlens.operators.menu import lines_of_valid_orders
from orderlens.plans.base import Job, job

TAX_PCT = 6.0
DELIVERY_COST = 7.0


def month_orders(j: Job) -> DataFrame:
    return j.orders_in(j.period("this_month"))


def _month_cogs(j: Job, with_aliases: bool = False) -> DataFrame:
    lines = lines_of_valid_orders(month_orders(j), j.lines_in(j.period("this_month")))
    aliases = j.tables.product_aliases if with_aliases else None
    return ops.estimate_cogs(lines, j.tables.product_costs, aliases)


def estimate_cogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _month_cogs(job(spark, tables_dir))


def profit_and_loss(spark: SparkSession, tables_dir: str, tax_pct: float = TAX_PCT,
                    delivery_cost: float = DELIVERY_COST) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.profit_and_loss(month_orders(j), _month_cogs(j), j.tables.channel_fees, tax_pct, delivery_cost)


def pnl_summary(spark: SparkSession, tables_dir: str, tax_pct: float = TAX_PCT,
                delivery_cost: float = DELIVERY_COST) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.pnl_summary(month_orders(j), _month_cogs(j), j.tables.channel_fees, tax_pct, delivery_cost)


def goal_pacing(spark: SparkSession, tables_dir: str, goals: DataFrame, scope: str = "all",
                unit: str | None = None) -> DataFrame:
    """Month-to-date pacing against ``goals`` (month, brand, amount). A ``unit``
    narrows the actual revenue but not the goal, which is set per brand."""
    j = job(spark, tables_dir)
    orders = month_orders(j)
    if scope != "all":
        orders = orders.where(orders["brand"] == scope)
    if unit is not None:
        orders = orders.where(orders["unit"] == unit)
    return ops.goal_pacing(orders, goals, j.as_of, scope, j.tz)


def goal_pacing_by_brand(spark: SparkSession, tables_dir: str, goals: DataFrame) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.goal_pacing_by_brand(month_orders(j), j.tables.order_book, goals, j.as_of, j.tz)


def month_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.month_invoices(j.tables.invoices, j.as_of, j.tz)


def supplier_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.supplier_spend(j.tables.invoices, j.as_of, j.tz)


def suppliers(j: Job) -> DataFrame:
    """The stored supplier table, or one derived from invoice history."""
    if j.tables.exists("suppliers"):
        return j.tables.suppliers
    return ops.suppliers_from_invoices(j.tables.invoices)


def payables_schedule(spark: SparkSession, tables_dir: str, anchor_weekday: int = 0) -> DataFrame:
    """Next order, delivery and payment dates per supplier, ordering on Mondays."""
    j = job(spark, tables_dir)
    return ops.payables_schedule(suppliers(j), j.as_of, anchor_weekday, j.tz)


def payables_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.payables_concentration(payables_schedule(spark, tables_dir))


def order_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every order up to the report instant earns after all its costs."""
    j = job(spark, tables_dir)
    t = j.tables
    return ops.order_margins(j.orders_to_date(), t.order_lines, t.product_costs, t.channel_fees, j.tz)


def purchases_vs_cogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced purchases against the cost of the goods sold, per month and so far."""
    j = job(spark, tables_dir)
    return purchasing.purchases_vs_cogs(order_margins(spark, tables_dir), j.tables.invoices, j.as_of, j.tz)
