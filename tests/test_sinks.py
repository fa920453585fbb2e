"""Rebuilt tables are published together behind a commit marker."""

from __future__ import annotations

import tempfile

from orderlens.plans import ingest as jobs
from orderlens.sources import sinks
from orderlens.sources.tables import Tables


def test_rebuilt_tables_are_committed_together(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert sinks.last_committed(spark, out) is None
    paths = jobs.write_rebuilt_tables(spark, small_dir, out, 3)
    assert sinks.last_committed(spark, out) == 3
    books = spark.read.parquet(paths["order_book"])
    assert books.count() == jobs.rebuild_order_book_from_log(spark, small_dir).count() > 0
    assert spark.read.parquet(paths["order_lines"]).count() > 0


def test_enriched_orders_keep_every_order(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = jobs.write_enriched_orders(spark, small_dir, out, 0)
    assert spark.read.parquet(path).count() == Tables(spark, small_dir).order_book.count()
