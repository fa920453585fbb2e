"""Erased customers are gone from the log and the tables, and no figure changes.

All names, phones and addresses here are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from orderlens.operators import ingest, privacy
from orderlens.plans.privacy import erase_customers
from orderlens.sources.feed import pos_versions, usable, web_versions
from orderlens.sources.tables import Tables
from tests.compare import rows_of_spark, same_rows
from tests.test_cases import event, events

WEB = {"id": "1", "total": 12.5, "note": None, "customer": {"id": 7, "name": "Ana Lima", "phone": "11 90000-0000", "vip": None},
       "delivery_address": {"street": "Rua A, 1"}, "items": [{"name": "Suco \"G\" é", "options": []}]}
POS = {"id_sale": 2, "customer": {"id_customer": "7", "name": "Ana Lima", "phone": ["11 90000-0000"]}, "delivery": {"district": "Centro"}}


def asked(spark, *ids, store="s1"):
    return spark.createDataFrame([(store, i) for i in ids], "store_id string, customer_id string")


def test_erases_only_the_requested_customer(spark):
    other = WEB | {"customer": {"id": "77", "name": "Rui"}}
    rows = [event(1, "polling", WEB), event(2, "pos", POS), event(3, "polling", other), event(4, "polling", WEB, store="s2"),
            event(5, "polling", '{"id": 1, "customer": {"id": 7, "name": "Ana'), event(6, "chat", WEB), event(7, "pos", WEB),
            event(8, "polling", "[1]"), event(9, "backfill", {"customer": {"id": "7"}, "delivery_address": None}), event(10, "polling", {})]
    log = events(spark, rows)
    out = {r["event_id"]: r for r in privacy.forget_in_log(log, asked(spark, "7", "7")).collect()}
    assert sorted(out) == list(range(1, 11))
    assert [i for i, r in sorted(out.items()) if r["erased"]] == [1, 2, 9]
    assert json.loads(out[1]["payload"]) == {k: x for k, x in WEB.items() if k != "delivery_address"} | {"customer": {"id": 7, "vip": None}}
    assert json.loads(out[2]["payload"]) == POS | {"customer": {"id_customer": "7"}}
    for r in rows[2:]:
        assert out[r["event_id"]]["payload"] == r["payload"], r["event_id"]


def test_null_payloads_stores_and_empty_requests(spark):
    rows = [event(1, "polling", WEB), event(2, "polling", WEB, store=None), event(3, "pos", POS) | {"payload": None}]
    log = events(spark, rows)
    for requests in (asked(spark, "8"), asked(spark, None, "7", store=None), asked(spark, "7").limit(0)):
        got = privacy.forget_in_log(log, requests).orderBy("event_id").collect()
        assert [(r["payload"], r["erased"]) for r in got] == [(r["payload"], False) for r in rows]


def test_orders_and_lines_are_the_same_from_both_logs(spark, small_dir):
    t = Tables(spark, small_dir)
    requests = t.diners.where(F.col("customer_id").endswith("7"))
    once = privacy.forget_in_log(t.feed_events, requests)
    assert once.where("erased").count() > 0
    log = once.drop("erased")
    for versions in (lambda e: web_versions(usable(e, t.stores, ("polling", "backfill"))),
                     lambda e: pos_versions(usable(e, t.stores, ("pos",)), t.stores),
                     lambda e: ingest.flatten_pos_items(e, t.stores), lambda e: ingest.flatten_web_items(spark, e, t.stores)):
        ok, why = same_rows(rows_of_spark(versions(log))[1], rows_of_spark(versions(t.feed_events))[1])
        assert ok, why
    ok, why = same_rows(rows_of_spark(privacy.forget_in_log(log, requests))[1], rows_of_spark(once)[1])
    assert ok, f"a second run changed the log: {why}"


def test_tables_are_written_without_the_personal_data(spark, small_dir):
    t = Tables(spark, small_dir)
    requests = t.diners.where(F.col("customer_id").endswith("7"))
    paths = erase_customers(spark, small_dir, requests, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables", 1)
    new = {name: spark.read.parquet(path) for name, path in paths.items()}
    left = new["diners"].join(requests, ["store_id", "customer_id"], "left_semi")
    assert left.count() == requests.count() and left.where("name IS NOT NULL OR phone IS NOT NULL").count() == 0
    kept = new["diners"].join(requests, ["store_id", "customer_id"], "left_anti")
    assert kept.exceptAll(t.diners.select(*kept.columns)).count() == 0
    mine = new["order_book"].join(requests, ["store_id", "customer_id"], "left_semi")
    assert mine.count() > 0 and mine.where("address_text IS NOT NULL OR lat IS NOT NULL OR lng IS NOT NULL").count() == 0
    private = ["address_text", "lat", "lng"]
    assert new["order_book"].drop(*private).exceptAll(t.order_book.drop(*private)).count() == 0
    assert new["order_book"].count() == t.order_book.count()
    assert 0 < new["unreadable_events"].count() < t.feed_events.count()
