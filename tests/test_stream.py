"""The order stream gives the batch result for any micro-batch split, also
after a stop and a restart from its checkpoint."""

from __future__ import annotations

import glob
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators import enrich, ingest
from orderlens.plans.ingest import allow_deep_recursion
from orderlens.sources import sinks
from orderlens.sources.feed import earliest_per_order, usable
from orderlens.sources.tables import Tables
from orderlens.streaming import orders as stream
from tests.compare import rows_of_spark, same_rows


def land(df, folder, parts):
    """Write events as ``parts`` files, in arrival order, into ``folder``."""
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy("event_id")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p:02d}")


@pytest.fixture(scope="module")
def t(spark, small_dir):
    return Tables(spark, small_dir)


def run(spark, t, landing, out, files=None):
    allow_deep_recursion(spark)
    stream.start_order_stream(t, landing, out, max_files_per_trigger=files).awaitTermination()


TABLES = ("order_book", "order_lines", "order_options", "diners")


def check_equal(t, one, other):
    for table in TABLES:
        a, b = (rows_of_spark(stream.current(t, out, table))[1] for out in (one, other))
        ok, why = same_rows(a, b)
        assert ok and b, f"{table}: {why}"


def test_stream_equals_batch_after_restart(spark, t):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = t.feed_events
    land(events, f"{work}/all", 4)
    landing, out, whole = f"{work}/landing", f"{work}/out", f"{work}/whole"
    # The latest events arrive first.
    for parts in (("part04", "part02"), ("part01", "part03")):
        for part in parts:
            shutil.copytree(f"{work}/all/{part}", f"{landing}/{part}")
        run(spark, t, f"{landing}/*", out, files=1)
    got = rows_of_spark(stream.current(t, out).select(*ingest.ORDER_COLUMNS))[1]
    want = rows_of_spark(ingest.apply_feeds(t.order_book, events, t.stores).select(*ingest.ORDER_COLUMNS))[1]
    ok, why = same_rows(got, want)
    assert ok, why
    stream.apply_events(t, events.unionByName(events), whole)
    check_equal(t, out, whole)
    check_against_batch_jobs(spark, t, whole)


def check_against_batch_jobs(spark, t, out):
    """Lines, options and stamps that the stream keeps equal those of the batch operators."""
    key = ["store_id", "order_id"]
    live = ingest.platform_events(t.feed_events, t.stores).where("kind <> 'backfill'")
    book, lines = stream.current(t, out), stream.current(t, out, "order_lines")
    web, docs = live.where("kind = 'polling'"), earliest_per_order(usable(live, t.stores, ("pos_items",)).where(
        "size(try_variant_get(doc, '$.items', 'array<variant>')) > 0"))
    sales = docs.join(book, key, "left_semi").join(t.order_lines, key, "left_anti")
    sent = usable(web, t.stores, ("polling",)).select(*key).union(sales.select(*key))
    want = {
        "order_lines": t.order_lines.join(sent, key, "left_anti").unionByName(
            ingest.flatten_web_items(spark, web, t.stores)).unionByName(ingest.pos_items(sales)),
        "order_options": ingest.flatten_web_options(spark, web, t.stores).unionByName(ingest.pos_options(sales)),
    }
    touched = usable(live, t.stores, ("polling", "pos", "pos_items")).select(*key).distinct()
    base = t.order_book.unionByName(book.join(t.order_book, key, "left_anti").withColumns(
        {c: F.lit(None).cast(book.schema[c].dataType) for c in ("address_text", "region", "lat", "lng")}))
    fresh = enrich.enrich_orders(base, lines, t.feed_events, t.stores, t.brand_rules, t.region_rules)
    want["order_book"] = fresh.join(touched, key, "left_semi").unionByName(
        t.order_book.join(touched, key, "left_anti").select(*fresh.columns))
    for table, rows in want.items():
        got = stream.current(t, out, table).select(*rows.columns)
        ok, why = same_rows(rows_of_spark(got)[1], rows_of_spark(rows)[1])
        assert ok, f"{table}: {why}"


def test_a_batch_writes_only_the_orders_it_changes(spark, t):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    web = usable(t.feed_events, t.stores, ("polling",)).select("order_id", *t.feed_events.columns)
    orders = web.select("store_id", "order_id").distinct().orderBy("order_id").limit(20)
    later = web.join(orders, ["store_id", "order_id"], "left_semi").select(*t.feed_events.columns)
    t.feed_events.join(later, "event_id", "left_anti").coalesce(1).write.parquet(f"{work}/landing/a")
    run(spark, t, f"{work}/landing/*", f"{work}/out")
    first = spark.read.parquet(f"{work}/out/order_book").count()
    later.coalesce(1).write.parquet(f"{work}/landing/b")
    run(spark, t, f"{work}/landing/*", f"{work}/out")
    assert 20 <= spark.read.parquet(f"{work}/out/order_book").count() - first <= 40
    assert first >= t.order_book.count()


def test_a_batch_works_out_the_states_once(spark, t, monkeypatch):
    """Orders are stamped from stored rows, not from the stream's aggregation once more."""
    allow_deep_recursion(spark)
    plans, stamped = [], stream.stamped

    def watched(*args):
        rows = stamped(*args)
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows

    monkeypatch.setattr(stream, "stamped", watched)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run(spark, t, f"{t.root}/feed_events.parque[t]", out)
    assert plans and not any("LogicalRDD" in plan for plan in plans)
    assert not glob.glob(f"{out}/changes/*")


def test_raw_log_and_rejects_land_once(spark, t):
    from datetime import date

    from orderlens.sources.feed import checked, read_feed

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(t.feed_events, f"{work}/landing", 2)
    for _ in range(2):
        for q in stream.start_raw_log(spark, t.stores, f"{work}/landing/*", f"{work}/log", f"{work}/rejects", f"{work}/marks"):
            q.awaitTermination()
    ok, why = same_rows(*(rows_of_spark(x)[1] for x in (sinks.landed_events(spark, f"{work}/log").drop("received_date"), t.feed_events)))
    assert ok, why
    reasons = checked(t.feed_events, t.stores).where("reason IS NOT NULL")
    assert spark.read.parquet(f"{work}/rejects").count() == reasons.count() > 0
    day = read_feed(spark, f"{work}/log", ("polling",), date(2024, 8, 1), date(2024, 8, 7))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "received_date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert day.count() == sinks.with_received_date(t.feed_events).where(
        "kind = 'polling' AND received_date BETWEEN DATE '2024-08-01' AND DATE '2024-08-07'").count() > 0


def test_heartbeat_evaluates_alerts_without_new_data(spark, t, small_dir):
    """The clock re-evaluates the monitor over orders that were there before."""
    from datetime import datetime, timezone

    from orderlens.plans import ingest as jobs
    from orderlens.streaming import alerts

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clock = [datetime(2024, 8, 27, 23, 0, tzinfo=timezone.utc), datetime(2024, 8, 30, 1, 0, tzinfo=timezone.utc)]
    alerts.start_heartbeat(t, out, every=None, clock=lambda: clock[0]).awaitTermination()
    assert not sinks.exists(spark, f"{out}/alerts")
    jobs.ingest_feed_batch(spark, small_dir, out)
    for now in clock:
        alerts.start_heartbeat(t, out, every=None, clock=lambda: now).awaitTermination()
        assert sorted(alerts.latest_alerts(t, out).collect()) == sorted(alerts.alerts_at(t, out, now).collect())
    assert spark.read.parquet(f"{out}/alerts").select("evaluated_at").distinct().count() == 2


def test_later_alert_runs_read_the_events_that_waited(spark, small_dir, monkeypatch):
    """Two runs at different instants over the same files give the alerts of one batch."""
    from orderlens.config import AS_OF_CONF
    from orderlens.plans import monitor, streams
    from orderlens.plans.base import job

    spark.conf.set(streams.STREAM_DIR, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    try:
        for as_of in ("2024-08-20T15:00:00Z", "2024-08-27T23:00:00Z"):
            spark.conf.set(AS_OF_CONF, as_of)
            j = job(spark, small_dir)
            got = sorted(tuple(r) for r in streams.stream_alerts(spark, small_dir).collect())
            due = j.tables.feed_events.where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
            book = ingest.apply_feeds(j.tables.order_book, due, j.tables.stores)
            assert got == sorted(tuple(r) for r in monitor.alerts_for(j, book, due).collect()) and got
    finally:
        spark.conf.unset(AS_OF_CONF)
        spark.conf.unset(streams.STREAM_DIR)


def test_stream_job_resumes_over_a_folder_table(spark, t, small_dir, monkeypatch):
    """The registered job reads a table stored as a folder of files, picks up new files on
    the next run. Stored names stay."""
    from pathlib import Path

    from orderlens.plans import streams

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(t.feed_events, f"{work}/all", 2)
    tables = Path(work, "tables")
    tables.mkdir()
    for p in Path(small_dir).glob("*.parquet"):
        if p.name != "feed_events.parquet":
            (tables / p.name).symlink_to(p)
    folder = tables / "feed_events.parquet"
    folder.mkdir()
    spark.conf.set(streams.STREAM_DIR, f"{work}/state")
    try:
        for part in ("part01", "part02"):
            for f in glob.glob(f"{work}/all/{part}/*.parquet"):
                shutil.copy(f, folder / f"{part}.parquet")
            got = streams.stream_orders(spark, str(tables))
    finally:
        spark.conf.unset(streams.STREAM_DIR)
    want = ingest.apply_feeds(t.order_book, t.feed_events, t.stores).select(*ingest.ORDER_COLUMNS)
    ok, why = same_rows(rows_of_spark(got)[1], rows_of_spark(want)[1])
    assert ok, why
    diners = {(r.store_id, r.customer_id): r for r in stream.current(t, f"{work}/state/orders", "diners").collect()}
    for r in t.diners.collect():
        now = diners[r.store_id, r.customer_id]
        assert (r.name is None or now.name is not None) and (r.phone is None or now.phone is not None)
