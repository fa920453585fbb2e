"""Demand planning: trend factor, seven-day forecast, ingredient needs, recipe
coverage, stock plan and days of cover.

Sales are aggregated per product before meeting the recipe table, so the
recipe join sees one row per product, not per line.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import (
    Period,
    date_literal,
    dow,
    local_date,
    local_dates_range,
    local_today,
    rolling,
    ts_literal,
)
from orderlens.operators.orders import count_if, is_valid


def _factor(recent: F.Column, prior: F.Column, lo: float, hi: float, min_base: int) -> F.Column:
    return F.when(prior >= min_base, F.least(F.lit(hi), F.greatest(F.lit(lo), recent / prior))).otherwise(F.lit(1.0))


def trend_factor(orders: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ, days: int = 28,
                 lo: float = 0.6, hi: float = 1.5, min_base: int = 20) -> DataFrame:
    """Orders of the last ``days`` over the ``days`` before, clamped to [lo, hi]
    (1.0 when the base is under ``min_base``), on a whole-day basis (today
    excluded) and on a rolling basis."""
    today = local_today(as_of, tz)
    d_recent = local_dates_range(today - timedelta(days=days), today - timedelta(days=1), tz)
    d_prior = local_dates_range(today - timedelta(days=2 * days), today - timedelta(days=days + 1), tz)
    r_recent = rolling(days, as_of)
    r_prior = Period("prior", as_of - timedelta(days=2 * days), as_of - timedelta(days=days), False)
    start = min(d_prior.start, r_prior.start)
    valid = orders.where(is_valid() & (F.col("created_at") >= ts_literal(start)) & (F.col("created_at") <= ts_literal(as_of)))
    agg = valid.agg(
        count_if(d_recent.contains("created_at")).alias("dr"),
        count_if(d_prior.contains("created_at")).alias("dp"),
        count_if(r_recent.contains("created_at")).alias("rr"),
        count_if(r_prior.contains("created_at")).alias("rp"),
    )
    rows = F.array(
        F.struct(F.lit("days").alias("basis"), F.col("dr").alias("recent"), F.col("dp").alias("prior")),
        F.struct(F.lit("rolling").alias("basis"), F.col("rr").alias("recent"), F.col("rp").alias("prior")),
    )
    out = agg.select(F.explode(rows).alias("r")).select("r.basis", "r.recent", "r.prior")
    return out.withColumn("factor", _factor(F.col("recent"), F.col("prior"), lo, hi, min_base))


def factor_of(trend: DataFrame, basis: str) -> F.Column:
    """The factor of one basis as a scalar column."""
    return trend.where(F.col("basis") == basis).select(F.max("factor")).scalar()


def demand_forecast(orders: DataFrame, factor: F.Column, as_of: datetime, tz: str = DEFAULT_TZ,
                    history_days: int = 56, horizon: int = 7) -> DataFrame:
    """Orders and revenue for the next ``horizon`` days from per-weekday medians
    of the last ``history_days`` whole days, times ``factor``, with a band.

    Days without orders are not zeros. Each weekday holds at most
    ``history_days / 7`` daily values, so they are sorted in one list.
    """
    today = local_today(as_of, tz)
    hist = local_dates_range(today - timedelta(days=history_days), today - timedelta(days=1), tz)
    d = local_date("created_at", tz)
    daily = (
        orders.where(is_valid() & hist.contains("created_at"))
        .groupBy(d.alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("r"))
    )
    per_dow = daily.groupBy(dow("day").alias("dow")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.median("n").alias("n_med"),
        F.median("r").alias("r_med"),
        F.sort_array(F.collect_list("n")).alias("ns"),
        F.sort_array(F.collect_list("r")).alias("rs"),
    )
    n = F.col("samples")
    lo_i = F.floor(n * 0.25).cast("int")
    hi_i = F.least(F.floor(n * 0.75).cast("int"), n - 1)
    spark = orders.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(date_literal(today + timedelta(days=1)), date_literal(today + timedelta(days=horizon)))).alias("day")
    ).withColumn("dow", dow("day"))
    j = days.join(per_dow, "dow", "inner")
    return j.select(
        "day", "dow",
        F.bround(F.col("n_med") * factor, 0).cast("long").alias("orders"),
        F.bround(F.get("ns", lo_i) * factor, 0).cast("long").alias("orders_min"),
        F.bround(F.get("ns", hi_i) * factor, 0).cast("long").alias("orders_max"),
        F.bround(F.col("r_med") * factor, 2).alias("revenue"),
        F.bround(F.get("rs", lo_i) * factor, 2).alias("revenue_min"),
        F.bround(F.get("rs", hi_i) * factor, 2).alias("revenue_max"),
        F.col("samples").cast("int").alias("samples"),
    )


def forecast_week_totals(orders: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ, weeks: int = 8, lo: float = 0.6,
                         hi: float = 1.5, min_base: int = 20) -> DataFrame:
    """:func:`demand_forecast` of the next seven days, summed for the whole group and for each
    brand and unit alone, with the trend factor of the same orders. Days without a forecast
    are left out of ``days``; so is a brand or unit without any."""
    today = local_today(as_of, tz)
    hist = local_dates_range(today - timedelta(days=7 * weeks), today - timedelta(days=1), tz)
    daily = orders.where(is_valid() & hist.contains("created_at")).groupBy("brand", "unit", local_date("created_at", tz).alias("day")).agg(
        F.count("*").alias("n"), F.sum("total").alias("r"))
    groups = F.array(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
                     *(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in ("brand", "unit")))
    by_day = (daily.select(F.explode(groups).alias("g"), "day", "n", "r").select("g.*", "day", "n", "r")
              .where("dimension = 'all' OR value IS NOT NULL").groupBy("dimension", "value", "day")
              .agg(F.sum("n").alias("n"), F.coalesce(F.sum("r"), F.lit(0)).cast("double").alias("r")))
    recent = F.col("day") >= date_literal(today - timedelta(days=7 * weeks // 2))
    weekdays = by_day.groupBy("dimension", "value", dow("day").alias("dow")).agg(
        F.median("n").alias("n"), F.median("r").alias("r"), F.sum(F.when(recent, F.col("n"))).alias("recent"),
        F.sum(F.when(~recent, F.col("n"))).alias("prior"))
    zero = F.lit(0)
    week = weekdays.groupBy("dimension", "value").agg(
        F.collect_list(F.struct("n", "r")).alias("days"), F.coalesce(F.sum("recent"), zero).alias("recent"),
        F.coalesce(F.sum("prior"), zero).alias("prior")).withColumn("factor", _factor(F.col("recent"), F.col("prior"), lo, hi, min_base))

    def total(c: str, digits: int) -> F.Column:
        return F.aggregate("days", F.lit(0.0), lambda acc, d: acc + F.bround(d[c] * F.col("factor"), digits))

    return week.select("dimension", "value", F.size("days").alias("days"), total("n", 0).cast("long").alias("orders"),
                       total("r", 2).alias("revenue"), F.round("factor", 3).alias("factor"))


def product_units(keyed_lines: DataFrame) -> DataFrame:
    """Units and display name per product key."""
    return keyed_lines.groupBy("product_key").agg(
        F.sum("quantity").alias("qty"), F.max("name").alias("name")
    )


def ingredient_needs(units: DataFrame, recipes: DataFrame, factor: F.Column, weeks: int = 4,
                     buffer: float = 1.15) -> DataFrame:
    """Weekly ingredient needs from ``weeks`` of product units, recipes and the
    trend factor; the amount to buy adds a buffer, whole units for ``un``."""
    r = recipes.select(F.col("product").alias("product_key"), "ingredient", F.col("quantity").alias("rq"), "uom")
    j = units.join(r, "product_key", "inner")
    g = j.groupBy("ingredient", "uom").agg(F.sum(F.col("qty") / F.lit(weeks) * F.col("rq")).alias("_w"))
    need = F.round(F.col("_w") * factor, 2).cast("decimal(14,2)")
    buy = F.when(F.col("uom") == "un", F.ceil(F.col("need") * F.lit(buffer)).cast("double")).otherwise(
        F.round((F.col("need") * F.lit(buffer)).cast("double"), 1)
    )
    return g.select("ingredient", "uom", need.alias("need")).withColumn("buy", buy)


def recipe_coverage(units: DataFrame, recipes: DataFrame, k: int = 8) -> DataFrame:
    """% of units whose product has a recipe, and the top ``k`` products without one."""
    with_recipe = recipes.select(F.col("product").alias("product_key")).distinct()
    flagged = units.join(with_recipe.withColumn("_has", F.lit(True)), "product_key", "left").withColumn(
        "_has", F.coalesce("_has", F.lit(False))
    )
    agg = flagged.agg(
        F.sum(F.when(F.col("_has"), F.col("qty"))).alias("_with"), F.sum("qty").alias("_all")
    )
    missing = flagged.where(~F.col("_has")).orderBy(F.col("qty").desc_nulls_last(), F.col("product_key").asc_nulls_last()).limit(k)
    label = F.concat(F.col("name"), F.lit(" ("), F.col("qty").cast("string"), F.lit(")"))
    listed = missing.select(
        F.coalesce(
            F.array_join(
                F.transform(
                    F.sort_array(F.collect_list(F.struct(
                        (-F.col("qty")).alias("neg"), F.col("product_key").alias("k"), label.alias("label")
                    ))),
                    lambda x: x["label"],
                ),
                ", ",
            ),
            F.lit(""),
        )
    ).scalar()
    pct = F.when(F.col("_all") > 0, F.round(100.0 * F.coalesce("_with", F.lit(0)) / F.col("_all"), 0)).otherwise(0.0)
    return agg.select(pct.cast("double").alias("pct"), listed.alias("missing"))


def daily_use(units: DataFrame, recipes: DataFrame, factor: F.Column, days: int = 28) -> DataFrame:
    """Daily use per ingredient and unit of measure from ``days`` of product units."""
    r = recipes.select(F.col("product").alias("product_key"), "ingredient", F.col("quantity").alias("rq"), "uom")
    return units.join(r, "product_key", "inner").groupBy("ingredient", "uom").agg(
        (F.sum(F.col("qty") / F.lit(days) * F.col("rq")) * factor).cast("double").alias("daily_use")
    )


def stock_plan_totals(use: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost per day of all ingredients in ``use``, and how many lack a cost and so are not in it."""
    c = costs.select("ingredient", F.col("unit_cost").cast("double").alias("unit_cost"))
    return use.join(c, "ingredient", "left").agg(
        F.count(F.lit(1)).alias("ingredients"), count_if(F.col("unit_cost").isNull()).alias("uncosted"),
        F.round(F.coalesce(F.sum(F.col("daily_use") * F.col("unit_cost")), F.lit(0.0)), 2).alias("daily_cost"))


def stock_plan(units: DataFrame, recipes: DataFrame, factor: F.Column, days: int = 28, cover_days: int = 30,
               safety_pct: float = 20.0, stock: DataFrame | None = None, suppliers: DataFrame | None = None,
               costs: DataFrame | None = None) -> DataFrame:
    """Per ingredient: daily use, need for ``cover_days`` plus safety, amount to
    buy against stock (all of the need when stock is unknown), supplier and
    daily cost. Stock, supplier and cost tables are optional."""
    use = daily_use(units, recipes, factor, days)
    if stock is not None:
        use = use.join(stock.select("ingredient", F.col("on_hand").cast("double").alias("on_hand")), "ingredient", "left")
    else:
        use = use.withColumn("on_hand", F.lit(None).cast("double"))
    if suppliers is not None:
        use = use.join(suppliers.select("ingredient", "supplier"), "ingredient", "left")
    else:
        use = use.withColumn("supplier", F.lit(None).cast("string"))
    if costs is not None:
        use = use.join(costs.select("ingredient", F.col("unit_cost").cast("double").alias("unit_cost")), "ingredient", "left")
    else:
        use = use.withColumn("unit_cost", F.lit(None).cast("double"))
    need = F.col("daily_use") * F.lit(float(cover_days)) * F.lit(1 + safety_pct / 100.0)
    buy = F.when(F.col("on_hand").isNull(), F.col("need")).otherwise(F.greatest(F.col("need") - F.col("on_hand"), F.lit(0.0)))
    return use.withColumn("need", need).select(
        "ingredient", "uom", F.round("daily_use", 3).alias("daily_use"), F.round("need", 3).alias("need"),
        "on_hand", F.round(buy, 3).alias("buy"), "supplier", "unit_cost",
        F.round(F.col("daily_use") * F.col("unit_cost"), 2).alias("daily_cost"),
    )


def stock_cover(plan: DataFrame, critical_days: float = 3.0, no_use_days: float = 999.0) -> DataFrame:
    """Days of cover per ingredient (stock over rounded daily use, ``no_use_days``
    at zero use), ranked within critical, ok and unknown stock, lowest first."""
    use = F.round("daily_use", 2)
    cover = F.when(use > 0, F.round(F.col("on_hand") / use, 1)).otherwise(F.lit(no_use_days))
    status = F.when(F.col("on_hand").isNull(), F.lit("unknown")).when(F.col("cover_days") < critical_days, F.lit("critical")).otherwise(F.lit("ok"))
    c = plan.withColumn("cover_days", F.when(F.col("on_hand").isNotNull(), cover)).withColumn("status", status)
    w = Window.partitionBy("status").orderBy(F.col("cover_days").asc_nulls_last(), F.col("daily_use").desc(), "ingredient")
    return c.withColumn("rank", F.row_number().over(w)).select(
        "status", "rank", "ingredient", "uom", "daily_use", "on_hand", "cover_days", "supplier"
    )


def forecast_backtest(orders: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ, weeks: int = 8, lo: float = 0.6,
                      hi: float = 1.5, min_base: int = 20) -> DataFrame:
    """The one-day-ahead order forecast replayed for every store and past day, against the
    orders that came. A day counts if its weekday had orders in the ``weeks`` before.

    Works on daily counts: each offers itself as a sample to the same weekday of the next
    weeks, and range windows over one store's days give the trend.
    """
    yesterday = local_today(as_of, tz) - timedelta(days=1)
    daily = (
        orders.where(is_valid()).groupBy("store_id", local_date("created_at", tz).alias("day"))
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("day") <= date_literal(yesterday))
    )
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda k: F.date_add("day", k * 7)))
    medians = (
        daily.select("store_id", later.alias("day"), "n").where(F.col("day") <= date_literal(yesterday))
        .groupBy("store_id", "day").agg(F.median("n").alias("median"))
    )
    span = weeks * 7 // 2
    days = Window.partitionBy("store_id").orderBy(F.unix_date("day"))
    n = F.coalesce("n", F.lit(0))
    replay = daily.join(medians, ["store_id", "day"], "full_outer").select(
        "store_id", "median", n.alias("actual"),
        F.coalesce(F.sum(n).over(days.rangeBetween(-span - 1, -2)), F.lit(0)).alias("recent"),
        F.coalesce(F.sum(n).over(days.rangeBetween(-2 * span - 1, -span - 2)), F.lit(0)).alias("prior"),
    ).where(F.col("median").isNotNull())
    forecast = F.col("median") * _factor(F.col("recent"), F.col("prior"), lo, hi, min_base)
    sums = replay.withColumn("forecast", forecast).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_error"))
    return sums.withColumn("error_pct", F.when(F.col("actual") != 0, 100.0 * F.col("abs_error") / F.col("actual")))
