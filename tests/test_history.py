"""Tables stored by month, and history loaded into them."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from orderlens.operators import ingest
from orderlens.plans import ingest as jobs
from orderlens.plans import menu
from orderlens.plans.base import job
from orderlens.sources import months
from orderlens.sources.tables import Tables
from tests.compare import rows_of_spark, same_rows

KEY = ["store_id", "order_id"]


def equal(a, b):
    ok, why = same_rows(rows_of_spark(a)[1], rows_of_spark(b.select(*a.columns))[1])
    assert ok, why


def test_history_is_loaded_once(spark, small_dir):
    """Orders before 2024 are taken out of the stored tables and loaded from the log again."""
    t = Tables(spark, small_dir)
    book = t.order_book.where("created_at >= '2024-01-01' OR created_at IS NULL")
    lines = t.order_lines.join(t.order_book.join(book, KEY, "left_anti"), KEY, "left_anti")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in (("order_book", book), ("order_lines", lines), ("stores", t.stores)):
        rows.write.parquet(f"{folder}/part/{name}.parquet")
    part, whole = Tables(spark, f"{folder}/part"), f"{folder}/whole"
    months.store_by_month(part, Tables(spark, whole))
    part.stores.write.parquet(f"{whole}/stores.parquet")
    expected = ingest.backfill_web_history(book, t.feed_events, t.stores)
    added = expected.join(book, KEY, "left_anti")
    assert jobs.load_history(spark, whole, t.feed_events) == added.count() > 0
    assert jobs.load_history(spark, whole, t.feed_events) == 0
    loaded = Tables(spark, whole)
    equal(expected, loaded.order_book)
    equal(ingest.backfill_order_lines(spark, book, lines, t.feed_events, t.stores), loaded.order_lines)
    assert loaded.order_options.join(added, KEY, "left_anti").count() == 0 < loaded.order_options.count()


def test_reports_read_only_the_months_they_need(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, small_dir)
    months.store_by_month(t, Tables(spark, folder))
    j = job(spark, folder)
    lines = j.lines_in(j.period("calendar_30d"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "order_month" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert {f.split("order_month=")[1][:7] for f in lines.inputFiles()} >= {"2024-08"} and len(lines.columns) == len(t.order_lines.columns)
    for name in ("product_aliases", "product_costs"):
        t.get(name).write.parquet(f"{folder}/{name}.parquet")
    equal(menu.top_products(spark, small_dir), menu.top_products(spark, folder))
    equal(menu.product_performance(spark, small_dir), menu.product_performance(spark, folder))


def test_order_differences_are_written(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/differences"
    jobs.write_order_differences(spark, small_dir, out)
    found, audit = spark.read.parquet(out), jobs.audit_order_book(spark, small_dir)
    sums = audit.agg(F.sum("missing"), F.sum("unlogged"), F.sum("status_differs"), F.sum("total_differs")).first()
    assert found.where("NOT stored").count() == sums[0] and found.where("NOT in_log").count() == sums[1]
    both = found.where("stored AND in_log")
    assert max(sums[2], sums[3]) <= both.count() <= sums[2] + sums[3]


def test_every_store_has_alerts(spark, small_dir):
    from orderlens.plans import monitor

    stores = {r[0] for r in Tables(spark, small_dir).stores.select("store_id").collect()}
    assert {r["store_id"] for r in monitor.store_alerts(spark, small_dir).collect()} == stores


def test_new_invoices_are_numbered_across_blocks(spark, monkeypatch):
    from datetime import datetime, timezone

    from orderlens.operators import maintenance
    from orderlens.sources.tables import SCHEMAS

    monkeypatch.setattr(maintenance, "NUMBERED_TOGETHER", 4)
    stored = spark.createDataFrame([(7, "A", "1", None, None, None, None)], SCHEMAS["invoices"])
    changes = spark.createDataFrame([(s, "B", None, None, None, None) for s in range(0, 40, 3)],
                                    "change_seq long, supplier string, number string, issued_on date, amount decimal(12,2), due_on date")
    out = maintenance.upsert_invoices(stored, changes, datetime(2024, 8, 27, tzinfo=timezone.utc))
    assert sorted(r["invoice_id"] for r in out.collect()) == list(range(7, 22))
