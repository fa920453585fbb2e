"""Stream jobs run to completion over a folder of landed raw events.

One order stream serves the order, line, option and enrichment jobs: the first of them
reads what has landed, the others find its result. A second one stops at the report
instant, for alerts.

Results and checkpoints live in the folder that the Spark conf ``orderlens.streamDir``
names, so that a later run resumes where the last one stopped; without it, in a folder of
the running application under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.enrich import STAMPED
from orderlens.operators.ingest import ORDER_COLUMNS
from orderlens.plans.base import job
from orderlens.plans.ingest import allow_deep_recursion
from orderlens.sources.feed import ORDER_KEY
from orderlens.sources.sinks import checkpoint_root
from orderlens.streaming import alerts, orders

# A pattern, so that the table is found as one file and as a folder of files.
FEED_PATH = "feed_events.parque[t]"
STREAM_DIR = "orderlens.streamDir"


def run_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    stable = spark.conf.get(STREAM_DIR, None)
    if stable:
        return f"{stable.rstrip('/')}/{name}"
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/orderlens/{spark.sparkContext.applicationId}/{source}/{name}"


def _current(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """``table`` after every landed event is read."""
    allow_deep_recursion(spark)
    t, out = job(spark, tables_dir).tables, run_dir(spark, tables_dir, "orders")
    orders.start_order_stream(t, f"{tables_dir}/{FEED_PATH}", out).awaitTermination()
    return orders.current(t, out, table)


def stream_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders kept current by the stream after every landed event is read."""
    return _current(spark, tables_dir, "order_book").select(*ORDER_COLUMNS)


def stream_enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand, unit, address and region that the stream stamps on orders as they arrive."""
    return _current(spark, tables_dir, "order_book").select(*ORDER_KEY, *STAMPED)


def stream_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines kept current by the stream."""
    return _current(spark, tables_dir, "order_lines")


def stream_order_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-on options of the lines that the stream takes from the feeds."""
    return _current(spark, tables_dir, "order_options")


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor at the report instant over the stream's orders and log, with events
    received up to that instant. It is evaluated after every batch, and once more by the
    clock, so that a run without new events reports silence too."""
    allow_deep_recursion(spark)
    j, out = job(spark, tables_dir), run_dir(spark, tables_dir, "alerts")

    def clock():
        return j.as_of

    orders.start_order_stream(j.tables, f"{tables_dir}/{FEED_PATH}", out, received_until=j.as_of,
                              after_write=lambda _: alerts.evaluate(j.tables, out, clock, j.tz)).awaitTermination()
    alerts.start_heartbeat(j.tables, out, every=None, clock=clock, tz=j.tz).awaitTermination()
    return alerts.latest_alerts(j.tables, out)
