"""Laws of the merges: replaying events changes nothing, and any split of the
log into batches gives the same orders as one batch."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.operators import ingest
from orderlens.plans.ingest import allow_deep_recursion
from orderlens.sources.tables import Tables
from orderlens.streaming import orders as stream
from tests.compare import rows_of_spark, same_rows


@pytest.fixture(scope="module")
def t(spark, small_dir):
    return Tables(spark, small_dir)


def rows(df):
    return rows_of_spark(df.select(*ingest.ORDER_COLUMNS))[1]


def test_replay_changes_nothing(t):
    once = ingest.ingest_web_feed(t.order_book, t.feed_events, t.stores)
    twice = ingest.ingest_web_feed(t.order_book, t.feed_events.unionByName(t.feed_events), t.stores)
    ok, why = same_rows(rows(once), rows(twice))
    assert ok, why


@pytest.mark.parametrize("parts", [2, 3])
def test_any_batch_split_equals_one_batch(spark, t, parts):
    """The stream over files in reverse order of arrival, each a batch of its own."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in range(parts):
        t.feed_events.where(F.col("event_id") % parts == parts - 1 - p).coalesce(1).write.parquet(f"{work}/landing/{p}")
    allow_deep_recursion(spark)
    stream.start_order_stream(t, f"{work}/landing/*", f"{work}/out", max_files_per_trigger=1).awaitTermination()
    whole = ingest.apply_feeds(t.order_book, t.feed_events, t.stores)
    ok, why = same_rows(rows(whole), rows(stream.current(t, f"{work}/out")))
    assert ok, why


def test_backfill_never_touches_known_orders(t):
    book = t.order_book.select(*ingest.ORDER_COLUMNS)
    out = ingest.backfill_web_history(t.order_book, t.feed_events, t.stores)
    kept = out.join(book.select("store_id", "order_id"), ["store_id", "order_id"], "left_semi")
    ok, why = same_rows(rows(book), rows(kept))
    assert ok, why


def test_rebuild_ignores_row_order(t):
    a = ingest.rebuild_order_book(t.feed_events, t.stores)
    b = ingest.rebuild_order_book(t.feed_events.orderBy(F.rand(7)).repartition(5), t.stores)
    ok, why = same_rows(rows(a), rows(b))
    assert ok, why
