"""Laws the reports obey on the stored tables, and properties of periods."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.time import local_midnight, period
from orderlens.operators import monitor
from orderlens.plans import customers, planning, sales
from orderlens.sources.tables import Tables

TZ = "America/Sao_Paulo"


def test_gross_is_commission_plus_net(spark, mid_dir):
    rows = sales.channel_net_revenue(spark, mid_dir).collect()
    assert rows
    for r in rows:
        assert abs(r.gross - (r.commission + r.net)) <= 0.01


def test_first_month_retention_is_full(spark, mid_dir):
    r = customers.cohort_retention(spark, mid_dir)
    assert r.where(F.col("m") == 0).where(F.col("pct") != 100.0).count() == 0
    assert r.where(F.col("m") == 0).count() > 0


def test_forecast_band_holds_the_median(spark, mid_dir):
    rows = planning.demand_forecast(spark, mid_dir).collect()
    assert rows
    for r in rows:
        assert r.orders_min <= r.orders <= r.orders_max
        assert r.revenue_min <= r.revenue <= r.revenue_max


instants = st.datetimes(min_value=datetime(2023, 1, 1), max_value=datetime(2025, 12, 31), timezones=st.just(timezone.utc))
names = st.sampled_from(["today", "yesterday", "this_week", "last_week", "this_month", "last_month",
                         "calendar_7d", "calendar_30d", "rolling_30d", "rolling_60d"])


@settings(max_examples=200, deadline=None)
@given(instants, names)
def test_periods_are_ordered_and_never_pass_the_instant(as_of, name):
    p = period(name, as_of, TZ)
    assert p.start < p.end or (p.start == p.end and p.end_inclusive)
    assert p.end <= as_of


@settings(max_examples=200, deadline=None)
@given(instants, st.integers(min_value=1, max_value=365))
def test_calendar_days_start_at_local_midnight(as_of, n):
    p = period(f"calendar_{n}d", as_of, TZ)
    local = p.start.astimezone(ZoneInfo(TZ))
    assert (local.hour, local.minute, local.second) == (0, 0, 0)
    assert p.start == local_midnight(as_of.astimezone(ZoneInfo(TZ)).date() - timedelta(days=n - 1), TZ)


def test_store_alerts_equal_the_monitor_on_one_store(spark, mid_dir):
    """Grouped baselines give, for a store, what the whole-group monitor gives
    on that store's orders and events alone."""
    from orderlens.config import parse_instant
    from orderlens.operators import monitor
    from orderlens.sources.tables import Tables

    t = Tables(spark, mid_dir)
    as_of = parse_instant("2024-08-27T23:00:00Z")
    store = t.order_book.groupBy("store_id").count().orderBy(F.col("count").desc(), "store_id").first().store_id
    grouped = monitor.baselines_by(t.stores, t.order_book, t.feed_events, as_of, ["store_id"]).where(F.col("store_id") == store)
    o = t.order_book.where(F.col("store_id") == store)
    e = t.feed_events.where(F.col("store_id") == store)
    single = monitor.baselines_row(monitor.volume_baseline(o, as_of), monitor.last_hour_baseline(o, as_of),
                                   monitor.feed_freshness(e, as_of), monitor.service_time_baseline(o, as_of))
    g, s = grouped.first(), single.first()
    for col in single.columns:
        assert g[col] == s[col], col


def test_approx_distinct_customers_within_five_percent(spark, mid_dir):
    from orderlens.plans import rollups

    got = {(r.store_id, r.month): (r.customers, r.orders) for r in rollups.approx_distinct_customers(spark, mid_dir).collect()}
    exact = (
        rollups.job(spark, mid_dir).orders_to_date()
        .where((F.col("status") != "canceled") & F.col("customer_id").isNotNull())
        .withColumn("month", F.trunc(F.to_date(F.from_utc_timestamp("created_at", TZ)), "month"))
        .groupBy("store_id", "month").agg(F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert exact and len(exact) == len(got)
    for r in exact:
        approx, orders = got[(r.store_id, r.month)]
        assert orders == r.n and abs(approx - r.c) <= 0.05 * r.c


def test_approx_percentiles_within_one_percent_of_rank(spark, mid_dir):
    from orderlens.operators.orders import is_measurable, service_minutes
    from orderlens.plans import rollups

    got = {(r.store_id, r.order_type): r for r in rollups.approx_service_time_percentiles(spark, mid_dir).collect()}
    rows = (rollups.job(spark, mid_dir).orders_to_date().where(is_measurable())
            .select("store_id", "order_type", service_minutes().alias("m")).collect())
    groups = {}
    for r in rows:
        groups.setdefault((r.store_id, r.order_type), []).append(r.m)
    assert groups and set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for p, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            lo = values[max(0, math.floor((p - 0.01) * (n - 1)))]
            hi = values[min(n - 1, math.ceil((p + 0.01) * (n - 1)))]
            assert lo - 1e-9 <= value <= hi + 1e-9, (key, p, value, lo, hi)


def test_payables_schedule_matches_calendar_arithmetic(spark, mid_dir):
    from datetime import date, timedelta

    from orderlens.plans import finance

    codes = ["seg", "ter", "qua", "qui", "sex", "sab", "dom"]
    today = date(2024, 8, 27)
    order_on = today + timedelta(days=(0 - today.weekday()) % 7)
    sched = finance.payables_schedule(spark, mid_dir).collect()
    sup = {r.supplier: r for r in finance.suppliers(finance.job(spark, mid_dir)).collect()}
    assert sched
    for r in sched:
        s = sup[r.supplier]
        days = range(7) if s.delivery_days.strip().lower() == "todos" else [codes.index(c) for c in s.delivery_days.split(",")]
        wait = min((d - order_on.weekday()) % 7 for d in days)
        delivery = order_on + timedelta(days=wait)
        assert (r.order_on, r.delivery_on, r.due_on) == (order_on, delivery, delivery + timedelta(days=s.terms_days))


def test_stock_plan_matches_brute_force(spark, mid_dir):
    """Daily use = sum(28-day units / 28 x recipe quantity) x rolling factor; need
    = use x 30 x 1.2; with no stock table the whole need is bought."""
    from orderlens.functions.time import rolling
    from orderlens.operators import menu as mn
    from orderlens.plans import planning
    from orderlens.plans.base import job

    j = job(spark, mid_dir)
    factor = {r.basis: r.factor for r in planning.trend_factor(spark, mid_dir).collect()}["rolling"]
    lines = mn.product_key(j.tables.product_aliases, mn.lines_of_valid_orders(j.orders_in(rolling(28, j.as_of)), j.tables.order_lines))
    units = {}
    for r in lines.select("product_key", "quantity").collect():
        if r.product_key is not None and r.quantity is not None:
            units[r.product_key] = units.get(r.product_key, 0) + r.quantity
    use = {}
    for r in j.tables.recipes.collect():
        if r.product in units:
            key = (r.ingredient, r.uom)
            use[key] = use.get(key, 0.0) + units[r.product] / 28 * float(r.quantity)
    got = {(r.ingredient, r.uom): r for r in planning.stock_plan(spark, mid_dir).collect()}
    assert got and set(got) == set(use)
    for key, u in use.items():
        assert abs(got[key].daily_use - round(u * factor, 3)) <= 1e-3
        assert abs(got[key].need - round(u * factor * 30 * 1.2, 3)) <= 1e-3
        assert got[key].buy == got[key].need


def test_payables_concentration_groups_due_dates(spark, mid_dir):
    from orderlens.plans import finance

    sched = finance.payables_schedule(spark, mid_dir).collect()
    conc = {r.due_on: r for r in finance.payables_concentration(spark, mid_dir).collect()}
    by_day = {}
    for r in sched:
        by_day.setdefault(r.due_on, []).append(r)
    assert set(conc) == set(by_day)
    peak = min(by_day, key=lambda d: (-sum(x.amount for x in by_day[d]), d))
    for d, rows in by_day.items():
        assert conc[d].bills == len(rows) and conc[d].amount == sum(x.amount for x in rows)
        assert conc[d].suppliers == sorted(x.supplier for x in rows)
        assert conc[d].is_peak == (d == peak)
        assert conc[d].peak_warning == (d == peak and len(rows) >= 2)


def test_validation_rules(spark):
    """Change rows made up for the test, one per rule."""
    from datetime import date, datetime, timezone

    from orderlens.operators.maintenance import CHANGE_SCHEMA, validate_changes

    rows = [
        (1, "product_costs", "  X-Burger ", "12,50", None), (2, "product_costs", "a", "-1", None),
        (3, "channel_fees", "app", "61", None), (4, "channel_fees", "app", "60", None),
        (5, "pnl_config", "other", "1", None), (6, "goals", " ", "100", date(2024, 8, 1)),
        (7, "goals", "B", "100", date(2024, 7, 1)), (8, "ingredient_stock", "flour", "-3", None),
        (9, "ingredient_suppliers", "flour", " ", None), (10, "invoices", "Sup", "0", None),
        (11, "nowhere", "k", "1", None), (12, "product_costs", "", "1", None), (13, "invoices", "Sup", "abc", None),
    ]
    out = {r.change_seq: r for r in validate_changes(spark.createDataFrame(rows, CHANGE_SCHEMA),
                                                     datetime(2024, 8, 27, 23, tzinfo=timezone.utc)).collect()}
    assert (out[1].key, out[1].number, out[1].accepted) == ("x-burger", 12.5, True)
    expected = {2: "out_of_range", 3: "out_of_range", 4: None, 5: "unknown_key", 6: None, 7: "wrong_month",
                8: None, 9: "empty_supplier", 10: "out_of_range", 11: "unknown_target", 12: "empty_key", 13: "not_a_number"}
    assert {k: out[k].reason for k in expected} == expected
    assert out[6].key == "all"


def test_patch_never_inserts_and_ignores_bad_numbers(spark):
    """Supplier rows made up for the test."""
    from decimal import Decimal

    from orderlens.operators.maintenance import patch_suppliers

    sup = spark.createDataFrame([("A", "seg", 10, Decimal("1.00"), None)],
                                "supplier string, delivery_days string, terms_days int, monthly_amount decimal(12,2), category string")
    ch = spark.createDataFrame([(1, "A", None, "trinta", "5,5", "x"), (2, "B", "ter", "7", None, None)],
                               "change_seq long, supplier string, delivery_days string, terms_days string, monthly_amount string, category string")
    rows = patch_suppliers(sup, ch).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.delivery_days, r.terms_days, r.monthly_amount, r.category) == ("seg", 10, Decimal("5.50"), "x")


def test_answers_fill_the_columns_of_their_reply(spark, mid_dir):
    from orderlens.plans import monitor as mon
    from orderlens.plans import planning as plan_jobs
    from orderlens.plans import sales as sales_jobs

    answers = mon.answer_questions(spark, mid_dir).collect()
    periods = {r.period: r for r in sales_jobs.period_orders(spark, mid_dir).collect()}
    lapsed = mon.lapsed_digest(spark, mid_dir).first()
    watched = plan_jobs.stock_cover(spark, mid_dir).where("status <> 'ok'").count()
    assert {a.reply for a in answers} == {"figures", "lapsed", "goal", "stock", "help"}
    for a in answers:
        assert a.reply == {"lapsed": "lapsed", "goal": "goal", "stock": "stock", "help": "help"}.get(a.intent, "figures")
        assert a.valid_orders == (periods[a.period].valid_orders if a.reply == "figures" else None)
        digest = (lapsed.customers, lapsed.spend, lapsed.top_names) if a.reply == "lapsed" else (None, None, None)
        assert (a.lapsed_customers, a.lapsed_spend, a.lapsed_names) == digest
        assert (a.month_actual is not None) == (a.reply == "goal")
        assert (len(a.stock_watch) if a.reply == "stock" else a.stock_watch) == (watched if a.reply == "stock" else None)


def test_audit_of_the_rebuilt_orders_finds_no_difference(spark, small_dir):
    from orderlens.operators.ingest import audit_order_book
    from orderlens.plans.ingest import rebuild_order_book_from_log

    logged = rebuild_order_book_from_log(spark, small_dir)
    rows = audit_order_book(logged, logged).collect()
    assert sum(r.matched for r in rows) == logged.count() > 0
    assert not any(r.missing or r.unlogged or r.status_differs or r.total_differs or r.total_gap for r in rows)


def test_a_second_backfill_adds_no_lines(spark, small_dir):
    from orderlens.operators import ingest
    from orderlens.plans.ingest import allow_deep_recursion
    from orderlens.sources.tables import Tables

    allow_deep_recursion(spark)
    t = Tables(spark, small_dir)
    book, lines = t.order_book.limit(0), t.order_lines.where("pmod(xxhash64(order_id), 2) = 0")
    once = ingest.backfill_order_lines(spark, book, lines, t.feed_events, t.stores)
    added = ingest.backfill_web_history(book, t.feed_events, t.stores)
    again = ingest.backfill_order_lines(spark, added.select(*t.order_book.columns[:15]), once, t.feed_events, t.stores)
    n = once.count()
    assert again.count() == n > lines.count()


def test_percentiles_with_a_value_that_most_rows_share(spark):
    from orderlens.functions.stats import exact_percentiles

    rng = random.Random(4)
    rows = [(g, v) for g in ("a", "b", None) for v in [7.25] * rng.randint(200, 900) + [rng.uniform(6, 9) for _ in range(150)] + [None]]
    df = spark.createDataFrame(rows + [("one", 3.0), ("none", None)], "g string, v double")
    got = {r["g"]: tuple(r)[1:] for r in exact_percentiles(df, ["g"], "v", [0.05, 0.5, 0.9]).collect()}
    want = df.where("v IS NOT NULL").groupBy("g").agg(
        F.count("*"), *(F.percentile("v", F.lit(p)) for p in (0.05, 0.5, 0.9))).collect()
    assert set(got) == {r["g"] for r in want} == {"a", "b", None, "one"}
    for r in want:
        assert got[r["g"]] == pytest.approx(tuple(r)[1:])


def test_replayed_alerts_equal_the_alerts_of_that_hour(spark, mid_dir):
    """At the last hour with an alert, the store monitor fires what the backtest says, the feed's freshness aside."""
    t = Tables(spark, mid_dir)
    # All orders as those of one store, which is then busy enough for the rules.
    orders = t.order_book.withColumn("store_id", F.lit("all"))
    end = datetime(2024, 8, 27, 23, 0, tzinfo=timezone.utc)
    replay = monitor.alert_backtest(orders, (end - timedelta(days=60)).date(), end).where("hours > 0")
    fired = replay.select("store_id", "rule", F.unix_seconds("last_fired").alias("at")).collect()
    last = max(r["at"] for r in fired)
    as_of = datetime.fromtimestamp(last, timezone.utc)
    stores = orders.select("store_id").distinct()
    now = monitor.alerts_by(monitor.baselines_by(stores, orders, t.feed_events.limit(0), as_of, ["store_id"]), ["store_id"])
    want = {(r["store_id"], r["rule"]) for r in now.where("rule IS NOT NULL").collect()}
    assert {(r["store_id"], r["rule"]) for r in fired if r["at"] == last} == want
