"""Erasure of customers' personal data in all stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import privacy as ops
from orderlens.sources import sinks
from orderlens.sources.tables import Tables


def erase_customers(spark: SparkSession, tables_dir: str, requests: DataFrame, out: str, version: int) -> dict[str, str]:
    """Write the raw log, customers and orders without the personal data of the requested
    customers (store_id, customer_id), as one published set under ``out``; returns the folders.

    ``unreadable_events`` lists payloads that no program can search. The old tables are not
    removed: do so once readers use the new ones, or the data is not erased.
    """
    t = Tables(spark, tables_dir)
    tables = {
        "feed_events": ops.forget_in_log(t.feed_events, requests).drop("erased"),
        "unreadable_events": ops.unreadable(t.feed_events),
        "diners": ops.forget_columns(t.diners, requests, ["name", "phone"]),
        "order_book": ops.forget_columns(t.order_book, requests, ["address_text", "lat", "lng"]),
    }
    attempt = sinks.new_attempt()
    paths = {name: sinks.write_version(df, out, name, version, attempt) for name, df in tables.items()}
    sinks.commit(spark, out, version, attempt)
    return paths
