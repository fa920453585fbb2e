"""Order tables stored by the local month of the order, and history loaded into them.

Item lines carry no time of their own. Stored below ``order_month`` folders together with
their orders, a report over a few weeks reads only the files of those months, and a load of
old orders adds files to old months without touching any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import date_literal, local_date, month_start
from orderlens.operators import ingest
from orderlens.sources.feed import ORDER_KEY, earliest_per_order, instant, usable, v, web_versions
from orderlens.sources.tables import SCHEMAS, Tables, empty

MONTH = "order_month"


def order_month(created_at: str | Column, tz: str = DEFAULT_TZ) -> Column:
    return month_start(local_date(created_at, tz))


def append_by_month(rows: DataFrame, path: str) -> None:
    """Add rows with an ``order_month`` to a table; only new files are written."""
    rows.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(path)


def store_by_month(t: Tables, out: Tables, tz: str = DEFAULT_TZ) -> None:
    """Copy the order book and its lines into the folder of ``out``, by month."""
    orders = t.order_book.withColumn(MONTH, order_month("created_at", tz))
    lines = t.order_lines.join(orders.select(*ORDER_KEY, MONTH), ORDER_KEY, "left")
    append_by_month(lines, out.path("order_lines"))
    append_by_month(orders, out.path("order_book"))


def in_months(rows: DataFrame, start, end) -> DataFrame:
    """``rows`` without the months outside the local dates ``start`` .. ``end``, if they are
    stored by month; the filter is on folders, so other months are not even listed."""
    if MONTH not in rows.columns:
        return rows
    return rows.where(F.col(MONTH).between(date_literal(start.replace(day=1)), date_literal(end))).drop(MONTH)


def load_history(t: Tables, events: DataFrame, tz: str = DEFAULT_TZ) -> int:
    """Add the orders that only ``backfill`` events know to tables stored by month, each from its
    first version with its lines and options; returns how many. Known orders stay as they are.

    Options are written first and orders last. A load that stopped half-way is therefore
    completed by the next one, and a repeated or overlapping load adds nothing."""
    spark = t.spark
    first = earliest_per_order(usable(events, t.stores, ("backfill",))).join(t.order_book.select(*ORDER_KEY), ORDER_KEY, "left_anti")
    added = first.select("*", order_month(instant(v("$.created_at")), tz).alias(MONTH)).persist()
    try:
        n = added.count()
        if n:
            options = t.order_options if t.exists("order_options") else empty(spark, "order_options")
            bare = added.join(t.order_lines.select(*ORDER_KEY), ORDER_KEY, "left_anti")
            months = added.select(*ORDER_KEY, MONTH)
            new_options = ingest.web_options(spark, bare.join(options.select(*ORDER_KEY), ORDER_KEY, "left_anti"))
            append_by_month(new_options.join(months, ORDER_KEY), t.path("order_options"))
            append_by_month(ingest.web_items(spark, bare).join(months, ORDER_KEY), t.path("order_lines"))
            orders = web_versions(added, keep=[MONTH])
            append_by_month(orders.select(*(
                F.col(f.name) if f.name in orders.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["order_book"]), MONTH),
                t.path("order_book"))
        return n
    finally:
        added.unpersist()
