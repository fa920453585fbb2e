"""Finance operators: cost of goods, profit and loss, goal pacing, supplier
invoices and the payables calendar.

One-row figures that feed other one-row figures are combined with scalar
subqueries, so no operator builds a cartesian product.
"""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import ALL_SCOPE, DEFAULT_TZ
from orderlens.functions.text import name_key
from orderlens.functions.time import date_literal, local_date, local_today, month_start
from orderlens.operators.menu import product_key
from orderlens.operators.orders import count_if, is_valid, sum_if

PNL_ITEMS = ["gross_sales", "discounts", "revenue", "commissions", "tax", "cogs", "delivery", "profit"]


def estimate_cogs(lines: DataFrame, costs: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Known cost of costed lines, uncosted revenue charged at the costed cost
    ratio, and cost coverage of item revenue.

    Costs are looked up by ``lower(trim(name))``, or by the product key when
    ``aliases`` is given.
    """
    if aliases is not None:
        keyed = product_key(aliases, lines)
    else:
        keyed = lines.withColumn("product_key", name_key("name"))
    c = costs.select(F.col("product").alias("product_key"), F.col("cost").alias("_cost"))
    j = keyed.join(c, "product_key", "left")
    costed = F.col("_cost").isNotNull()
    agg = j.agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("_cost")), F.lit(0)).cast("double").alias("known"),
        F.coalesce(sum_if("total", costed), F.lit(0)).cast("double").alias("costed_revenue"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("item_revenue"),
    )
    return agg.select(
        "known", "costed_revenue", "item_revenue",
        F.when(F.col("costed_revenue") != 0,
               F.col("known") + (F.col("item_revenue") - F.col("costed_revenue")) * F.col("known") / F.col("costed_revenue"))
        .otherwise(F.col("known")).alias("cogs"),
        F.when(F.col("item_revenue") != 0, 100.0 * F.col("costed_revenue") / F.col("item_revenue"))
        .otherwise(0.0).alias("coverage_pct"),
    )


def _order_figures(orders: DataFrame, fees: DataFrame) -> DataFrame:
    """One row of order-level money figures of valid orders, commissions included."""
    f = fees.select(F.col("channel").alias("_fee_channel"), "commission_pct")
    v = orders.where(is_valid())
    j = v.join(f, v["channel"] == f["_fee_channel"], "left")
    return j.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast("double").alias("discounts"),
        F.coalesce(F.sum(F.col("total") * F.coalesce("commission_pct", F.lit(0)) / 100), F.lit(0))
        .cast("double").alias("commissions"),
        count_if(F.col("order_type") == "delivery").alias("deliveries"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(sum_if("total", F.col("channel").isNotNull() & F.col("commission_pct").isNull()), F.lit(0))
        .cast("double").alias("revenue_without_fee"),
    )


def _pnl(orders: DataFrame, cogs: DataFrame, fees: DataFrame, tax_pct: float, delivery_cost: float) -> DataFrame:
    figures = _order_figures(orders, fees)
    c = cogs.select("cogs", "coverage_pct")
    r = F.col("revenue")
    tax = r * F.lit(float(tax_pct)) / 100
    delivery = F.col("deliveries") * F.lit(float(delivery_cost))
    return figures.select(
        "*",
        (r + F.col("discounts")).alias("gross_sales"),
        tax.alias("tax"),
        c.select("cogs").scalar().alias("cogs"),
        c.select("coverage_pct").scalar().alias("coverage_pct"),
        delivery.cast("double").alias("delivery"),
    ).withColumn(
        "profit", r - F.col("commissions") - F.col("tax") - F.col("cogs") - F.col("delivery")
    )


def profit_and_loss(orders: DataFrame, cogs: DataFrame, fees: DataFrame, tax_pct: float = 6.0,
                    delivery_cost: float = 7.0) -> DataFrame:
    """Eight statement lines from gross sales to profit."""
    p = _pnl(orders, cogs, fees, tax_pct, delivery_cost)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("line"), F.lit(name).alias("item"), F.col(name).cast("double").alias("value"))
        for i, name in enumerate(PNL_ITEMS)
    ])
    return p.select(F.explode(rows).alias("r")).select("r.line", "r.item", "r.value")


def pnl_summary(orders: DataFrame, cogs: DataFrame, fees: DataFrame, tax_pct: float = 6.0,
                delivery_cost: float = 7.0, low_coverage_pct: float = 90.0) -> DataFrame:
    """Revenue, profit and margin with coverage and fee warnings."""
    p = _pnl(orders, cogs, fees, tax_pct, delivery_cost)
    return p.select(
        "revenue", "profit",
        F.when(F.col("revenue") > 0, 100.0 * F.col("profit") / F.col("revenue")).otherwise(0.0).alias("margin_pct"),
        "orders", "coverage_pct", "revenue_without_fee",
        (F.col("coverage_pct") < low_coverage_pct).alias("low_coverage"),
        (F.col("revenue_without_fee") > 0).alias("missing_fee"),
        F.lit(float(tax_pct) == 0.0).alias("zero_tax"),
    )


def _pacing_columns(actual: F.Column, goal: F.Column, as_of: datetime, tz: str) -> list[F.Column]:
    today = local_today(as_of, tz)
    days_in_month = calendar.monthrange(today.year, today.month)[1]
    days_left = days_in_month - today.day + 1
    pace = actual / F.lit(float(max(today.day - 1, 1)))
    projection = pace * F.lit(float(days_in_month))
    gap = F.when(goal.isNotNull(), F.greatest(goal - actual, F.lit(0.0)))
    return [
        F.round(actual, 2).alias("actual"),
        F.round(pace, 2).alias("pace"),
        F.round(projection, 2).alias("projection"),
        F.lit(days_left).alias("days_left"),
        goal.alias("goal"),
        F.round(F.try_divide(100.0 * actual, goal), 1).alias("pct"),
        F.round(gap, 2).alias("gap"),
        F.round(gap / F.lit(float(days_left)), 2).alias("needed_per_day"),
        (projection >= goal).alias("on_pace"),
        (actual >= goal).alias("reached"),
    ]


def _month_goals(goals: DataFrame, as_of: datetime, tz: str) -> DataFrame:
    month = date_literal(local_today(as_of, tz).replace(day=1))
    return goals.where(F.col("month") == month).select(
        F.col("brand").alias("scope"), F.col("amount").cast("double").alias("goal")
    )


def goal_pacing(month_orders: DataFrame, goals: DataFrame, as_of: datetime, scope: str = ALL_SCOPE,
                tz: str = DEFAULT_TZ) -> DataFrame:
    """Month-to-date revenue of ``month_orders`` against the month's goal of ``scope``.

    ``month_orders`` are the orders of the local month up to ``as_of``; a
    unit filter applied to them narrows the actual but not the goal.
    """
    actual = month_orders.where(is_valid()).agg(F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("a"))
    g = _month_goals(goals, as_of, tz).where(F.col("scope") == scope)
    return actual.select(*_pacing_columns(F.col("a"), g.select(F.max("goal")).scalar(), as_of, tz))


def goal_pacing_by_brand(month_orders: DataFrame, all_orders: DataFrame, goals: DataFrame, as_of: datetime,
                         tz: str = DEFAULT_TZ, all_scope: str = ALL_SCOPE) -> DataFrame:
    """Goal pacing for the whole group and every brand ever seen in ``all_orders``.

    One ``rollup`` over the month's valid orders gives the per-brand actuals
    and the group total; brands without sales this month get 0.
    """
    actuals = (
        month_orders.where(is_valid())
        .rollup("brand")
        .agg(F.sum("total").alias("a"), F.grouping("brand").alias("_g"))
        .where((F.col("_g") == 1) | F.col("brand").isNotNull())
        .select(F.when(F.col("_g") == 1, F.lit(all_scope)).otherwise(F.col("brand")).alias("scope"), "a")
    )
    spark = all_orders.sparkSession
    scopes = all_orders.select(F.col("brand").alias("scope")).where(F.col("scope").isNotNull()).distinct().unionByName(
        spark.range(1).select(F.lit(all_scope).alias("scope"))
    )
    j = scopes.join(actuals, "scope", "left").join(_month_goals(goals, as_of, tz), "scope", "left")
    actual = F.coalesce(F.col("a"), F.lit(0)).cast("double")
    return j.select("scope", *_pacing_columns(actual, F.col("goal"), as_of, tz))


def month_invoices(invoices: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Invoices issued in the local month of ``as_of``, newest first, with the month total."""
    first = local_today(as_of, tz).replace(day=1)
    last = first.replace(day=calendar.monthrange(first.year, first.month)[1])
    m = invoices.where(F.col("issued_on").between(date_literal(first), date_literal(last)))
    total = m.select(F.sum("amount").cast("decimal(12,2)")).scalar()
    return m.select(
        "invoice_id", "supplier", "number", "issued_on", "amount", "due_on", total.alias("month_total")
    ).orderBy(F.col("issued_on").desc(), F.col("invoice_id").desc())


def supplier_spend(invoices: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ,
                   suppliers: DataFrame | None = None) -> DataFrame:
    """Invoice count and spend per supplier text in the local month of ``as_of``;
    with a supplier table, also ``over_budget`` when the spend is above the
    supplier's monthly amount."""
    first = local_today(as_of, tz).replace(day=1)
    last = first.replace(day=calendar.monthrange(first.year, first.month)[1])
    m = invoices.where(F.col("issued_on").between(date_literal(first), date_literal(last)))
    g = m.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast("decimal(12,2)").alias("spend")
    )
    if suppliers is None:
        return g
    budget = suppliers.select("supplier", "monthly_amount")
    return g.join(budget, "supplier", "left").withColumn(
        "over_budget", F.coalesce(F.col("spend") > F.col("monthly_amount"), F.lit(False))
    ).drop("monthly_amount")


# Weekday codes of supplier delivery days, Monday first (Python weekday order).
WEEKDAY_CODES = ["seg", "ter", "qua", "qui", "sex", "sab", "dom"]
EVERY_DAY = "todos"


def suppliers_from_invoices(invoices: DataFrame) -> DataFrame:
    """A supplier table derived from invoice history, for when none is kept.

    Per supplier text: payment terms = median days from issue to due date;
    delivery days = the weekdays on which its invoices were issued; monthly
    amount = mean spend per calendar month with invoices.
    """
    dated = invoices.where(F.col("issued_on").isNotNull())
    wd = F.pmod(F.dayofweek("issued_on") + 5, 7)
    codes = F.create_map(*[x for i, c in enumerate(WEEKDAY_CODES) for x in (F.lit(i), F.lit(c))])
    monthly = dated.groupBy("supplier", F.trunc("issued_on", "month").alias("m")).agg(F.sum("amount").alias("s"))
    per_month = monthly.groupBy("supplier").agg(F.avg("s").alias("monthly_amount"))
    days = dated.groupBy("supplier").agg(
        F.sort_array(F.collect_set(wd)).alias("_wd"),
        F.percentile(F.datediff("due_on", "issued_on"), F.lit(0.5)).alias("_terms"),
    )
    return days.join(per_month, "supplier").select(
        "supplier",
        F.array_join(F.transform("_wd", lambda d: codes[d]), ",").alias("delivery_days"),
        F.coalesce(F.round("_terms", 0), F.lit(0)).cast("int").alias("terms_days"),
        F.col("monthly_amount").cast("decimal(12,2)").alias("monthly_amount"),
    )


def payables_schedule(suppliers: DataFrame, as_of: datetime, anchor_weekday: int = 0,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Per supplier: next order date on the anchor weekday (today counts), first
    delivery weekday on or after it, due date after the payment terms, amount.

    ``anchor_weekday`` is 0 = Monday. Delivery days are a CSV of weekday codes,
    or ``todos`` for every day.
    """
    today = local_today(as_of, tz)
    order_on = today.toordinal() + (anchor_weekday - today.weekday()) % 7
    order_date = F.date_add(date_literal(today), F.lit(order_on - today.toordinal()))
    order_wd = (anchor_weekday) % 7
    idx = F.create_map(*[x for i, c in enumerate(WEEKDAY_CODES) for x in (F.lit(c), F.lit(i))])
    days = F.when(F.trim(F.lower("delivery_days")) == EVERY_DAY, F.sequence(F.lit(0), F.lit(6))).otherwise(
        F.filter(F.transform(F.split(F.lower("delivery_days"), r"\s*,\s*"), lambda c: idx[F.trim(c)]), lambda x: x.isNotNull())
    )
    wait = F.array_min(F.transform(days, lambda d: F.pmod(d - F.lit(order_wd), F.lit(7))))
    delivery = F.date_add(order_date, F.coalesce(wait, F.lit(0)))
    return suppliers.select(
        "supplier",
        order_date.alias("order_on"),
        delivery.alias("delivery_on"),
        F.date_add(delivery, F.coalesce("terms_days", F.lit(0))).alias("due_on"),
        F.col("monthly_amount").alias("amount"),
    )


def payables_concentration(schedule: DataFrame, min_bills_warning: int = 2) -> DataFrame:
    """Per due date: amount, suppliers and bills; the peak date (ties: earliest),
    flagged when it holds ``min_bills_warning`` or more bills; the month total."""
    per_day = schedule.groupBy("due_on").agg(
        F.sum("amount").cast("decimal(12,2)").alias("amount"),
        F.sort_array(F.collect_list("supplier")).alias("suppliers"),
        F.count(F.lit(1)).alias("bills"),
    )
    peak = per_day.select(F.min(F.struct((-F.col("amount")).alias("neg"), F.col("due_on").alias("d"))).alias("p"))
    peak_day = peak.select("p.d").scalar()
    total = per_day.select(F.sum("amount").cast("decimal(12,2)")).scalar()
    is_peak = F.col("due_on") == peak_day
    return per_day.select(
        "due_on", "amount", "suppliers", "bills",
        is_peak.alias("is_peak"),
        (is_peak & (F.col("bills") >= min_bills_warning)).alias("peak_warning"),
        total.alias("month_total"),
    )


def order_margins(orders: DataFrame, lines: DataFrame, costs: DataFrame, fees: DataFrame, tz: str = DEFAULT_TZ,
                  tax_pct: float = 6.0, delivery_cost: float = 7.0) -> DataFrame:
    """What each valid order earns after commission, tax, product cost and delivery.

    Lines without a cost are charged at the month's cost ratio, the costed lines' cost over
    their revenue, so that a month's orders add up to its profit and loss statement.
    """
    key = ["store_id", "order_id"]
    zero = F.lit(0.0)
    c = costs.select(F.col("product").alias("_product"), F.col("cost").alias("_cost"))
    priced = lines.withColumn("_product", name_key("name")).join(c, "_product", "left")
    has_cost = F.col("_cost").isNotNull()
    items = priced.groupBy(*key).agg(
        F.sum(F.col("quantity") * F.col("_cost")).cast("double").alias("known"),
        sum_if("total", has_cost).cast("double").alias("costed"),
        sum_if("total", ~has_cost).cast("double").alias("uncosted"))
    f = fees.select("channel", "commission_pct")
    o = (orders.where(is_valid()).join(items, key, "left").join(f, "channel", "left")
         .withColumn("month", month_start(local_date("created_at", tz))))
    ratios = o.groupBy("month").agg(F.sum("known").alias("_known"), F.sum("costed").alias("_costed")).select(
        "month", F.when(F.col("_costed") != 0, F.coalesce("_known", zero) / F.col("_costed")).otherwise(zero).alias("_ratio"))
    revenue = F.coalesce(F.col("total").cast("double"), zero)
    return o.join(ratios, "month").select(
        *key, "month", revenue.alias("revenue"),
        (revenue * F.coalesce(F.col("commission_pct").cast("double"), zero) / 100).alias("commission"),
        (revenue * F.lit(tax_pct) / 100).alias("tax"),
        (F.coalesce("known", zero) + F.coalesce("uncosted", zero) * F.col("_ratio")).alias("cogs"),
        F.when(F.col("order_type") == "delivery", F.lit(delivery_cost)).otherwise(zero).alias("delivery"),
    ).withColumn("profit", F.col("revenue") - F.col("commission") - F.col("tax") - F.col("cogs") - F.col("delivery"))
