"""Feed jobs: archive and quarantine the raw log, normalise versions, apply
them to the order book, flatten items and rebuild customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.time import local_date, local_today
from orderlens.operators import ingest as ops
from orderlens.plans.base import job
from orderlens.sources import feed, months

# Spark caps recursive CTEs at 1M rows and 100 levels by default as a safety
# net; item trees of a large feed exceed the row cap, so flatten jobs lift it.
RECURSION_CONFS = {"spark.sql.cteRecursionRowLimit": "-1", "spark.sql.cteRecursionLevelLimit": "-1"}


def allow_deep_recursion(spark: SparkSession) -> None:
    for k, val in RECURSION_CONFS.items():
        spark.conf.set(k, val)


def archive_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received payload verbatim, with its local arrival date."""
    j = job(spark, tables_dir)
    return j.tables.feed_events.select(
        "event_id", "store_id", "kind", "payload", "received_at",
        local_date("received_at", j.tz).alias("received_date"),
    )


def quarantine_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable events with the first reason that applies."""
    j = job(spark, tables_dir)
    c = feed.checked(j.tables.feed_events, j.tables.stores)
    return c.where(F.col("reason").isNotNull()).select("event_id", "store_id", "kind", "reason")


def normalize_web_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return feed.web_versions(feed.usable(j.tables.feed_events, j.tables.stores, feed.WEB_KINDS))


def _translations(j) -> DataFrame | None:
    """The POS code translation table when one is stored."""
    return j.tables.code_translations if j.tables.exists("code_translations") else None


def normalize_pos_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return feed.pos_versions(feed.usable(j.tables.feed_events, j.tables.stores, ("pos",)), j.tables.stores,
                             _translations(j))


def ingest_web_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.ingest_web_feed(j.tables.order_book, j.tables.feed_events, j.tables.stores)


def ingest_pos_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.ingest_pos_feed(j.tables.order_book, j.tables.feed_events, j.tables.stores, _translations(j))


def backfill_web_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.backfill_web_history(j.tables.order_book, j.tables.feed_events, j.tables.stores)


def rebuild_order_book_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.rebuild_order_book(j.tables.feed_events, j.tables.stores)


def ingest_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.ingest_batch_stats(j.tables.order_book, j.tables.feed_events, j.tables.stores)


def build_diners(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.build_diners(j.tables.feed_events, j.tables.stores)


def flatten_web_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_deep_recursion(spark)
    j = job(spark, tables_dir)
    return ops.flatten_web_items(spark, j.tables.feed_events, j.tables.stores)


def flatten_web_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_deep_recursion(spark)
    j = job(spark, tables_dir)
    return ops.flatten_web_options(spark, j.tables.feed_events, j.tables.stores)


def flatten_pos_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.flatten_pos_items(j.tables.feed_events, j.tables.stores)


def flatten_pos_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.flatten_pos_options(j.tables.feed_events, j.tables.stores)


def rebuild_order_lines_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines rebuilt from the raw log alone, the companion of the order rebuild."""
    allow_deep_recursion(spark)
    j = job(spark, tables_dir)
    return ops.rebuild_order_lines(spark, j.tables.feed_events, j.tables.stores)


def write_rebuilt_tables(spark: SparkSession, tables_dir: str, out: str, version: int) -> dict[str, str]:
    """Rebuild orders, order lines, options and customers from the raw log and
    publish them together: each table is written as ``<out>/<table>/v=<version>``
    (in a new attempt folder) and the set becomes current only when the commit
    marker naming that attempt is written, so a
    reader of the last committed version never sees a mix of old and new tables.
    """
    from orderlens.sources import sinks

    allow_deep_recursion(spark)
    j = job(spark, tables_dir)
    t = j.tables
    tables = {
        "order_book": ops.rebuild_order_book(t.feed_events, t.stores),
        "order_lines": ops.rebuild_order_lines(spark, t.feed_events, t.stores),
        "order_options": ops.rebuild_order_options(spark, t.feed_events, t.stores),
        "diners": ops.rebuild_diners(t.feed_events, t.stores),
    }
    attempt = sinks.new_attempt()
    paths = {name: sinks.write_version(df, out, name, version, attempt) for name, df in tables.items()}
    sinks.commit(spark, out, version, attempt)
    return paths


def ingest_feed_batch(spark: SparkSession, tables_dir: str, out: str, batch_id: int = 0) -> None:
    """Apply the whole stored feed to the stored tables as one batch of the order stream;
    ``streaming.orders.current`` reads the result."""
    from orderlens.streaming import orders as stream

    allow_deep_recursion(spark)
    t = job(spark, tables_dir).tables
    stream.apply_events(t, t.feed_events, out, batch_id)


def write_enriched_orders(spark: SparkSession, tables_dir: str, out: str, version: int) -> str:
    """The stored orders with brand, address, region and unit from the current
    rules, written as ``<out>/order_book/v=<version>`` and committed."""
    from orderlens.operators.enrich import enrich_orders
    from orderlens.sources import sinks

    j = job(spark, tables_dir)
    t = j.tables
    enriched = enrich_orders(t.order_book, t.order_lines, t.feed_events, t.stores, t.brand_rules, t.region_rules)
    cols = ["brand", "unit", "neighborhood", "address_text", "region", "lat", "lng"]
    book = t.order_book.drop(*cols).join(enriched, ["store_id", "order_id"], "left").select(*t.order_book.columns)
    attempt = sinks.new_attempt()
    path = sinks.write_version(book, out, "order_book", version, attempt)
    sinks.commit(spark, out, version, attempt)
    return path


def read_feed(spark: SparkSession, tables_dir: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Order documents received on local dates ``first`` .. ``last``; by default this month's up to today."""
    j = job(spark, tables_dir)
    today = local_today(j.as_of, j.tz)
    return feed.order_documents(j.tables.feed_events, first or today.replace(day=1), last or today, j.tz)


def rebuild_diners_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records rebuilt from the raw log alone, to check and repair the stored ones."""
    j = job(spark, tables_dir)
    return ops.rebuild_diners(j.tables.feed_events, j.tables.stores)


def write_order_differences(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write every order that the stored order book lacks, has beyond the log, or holds with
    another status or total, with both sides' values, into the new folder ``out``."""
    found = ops.order_differences(job(spark, tables_dir).tables.order_book, rebuild_order_book_from_log(spark, tables_dir))
    same = F.col("stored") & F.col("in_log") & F.col("status").eqNullSafe(F.col("log_status")) & F.col("total").eqNullSafe(F.col("log_total"))
    found.where(~same).write.mode("errorifexists").parquet(out)


def load_history(spark: SparkSession, tables_dir: str, events: DataFrame) -> int:
    """Add the historical orders in ``events`` with their lines and options to tables stored
    by month; returns how many. ``sources.months.store_by_month`` brings tables into that form."""
    allow_deep_recursion(spark)
    j = job(spark, tables_dir)
    return months.load_history(j.tables, events, j.tz)


def audit_order_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unlogged and differing orders of the stored order book per store and month."""
    j = job(spark, tables_dir)
    return ops.audit_order_book(j.tables.order_book, rebuild_order_book_from_log(spark, tables_dir), j.tz)


def restated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each store's daily sales changed after the day had closed."""
    j = job(spark, tables_dir)
    return ops.restated_sales(j.tables.feed_events, j.tables.stores, j.tz)
