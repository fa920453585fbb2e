"""Hand-computed cases for thresholds, NULL rules and quirks of the operators.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.time import period
from orderlens.operators import customers, digests, enrich, finance, geo, ingest, menu, monitor, operations, planning, sales
from orderlens.sources.tables import SCHEMAS

UTC = timezone.utc
AS_OF = datetime(2024, 8, 27, 23, 0, tzinfo=UTC)


def table(spark, name, rows):
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def order(i, **kw):
    base = {"store_id": "s1", "order_id": f"o{i}", "created_at": datetime(2024, 8, 20, 15, 0, tzinfo=UTC)}
    base.update(kw)
    for k in ("total", "subtotal", "delivery_fee", "discount"):
        if k in base and base[k] is not None and not isinstance(base[k], Decimal):
            base[k] = Decimal(str(base[k]))
    return base


def events(spark, rows):
    return table(spark, "feed_events", rows)


def event(i, kind, doc, store="s1", minutes=0):
    payload = doc if isinstance(doc, str) else json.dumps(doc)
    return {"event_id": i, "store_id": store, "kind": kind, "payload": payload,
            "received_at": datetime(2024, 8, 1, 12, 0, tzinfo=UTC) + timedelta(minutes=minutes)}


@pytest.fixture(scope="module")
def stores(spark):
    return table(spark, "stores", [{"store_id": "s1", "brand": "B1", "platform": "web", "unit": "U1"},
                                   {"store_id": "p1", "brand": "B2", "platform": "pos", "unit": None}])


def test_sales_kpis_valid_rule(spark):
    o = table(spark, "order_book", [
        order(1, status="closed", total=100), order(2, status="open", total=50),
        order(3, status="canceled", total=30), order(4, status=None, total=20),
    ])
    r = sales.sales_kpis(o, 30).first()
    assert (r.revenue, r.valid_orders, r.ticket, r.canceled, r.all_orders) == (Decimal("150.00"), 2, Decimal("75.00"), 1, 4)
    assert r.cancel_rate_pct == 25.0


def test_local_date_of_late_utc_order(spark):
    o = table(spark, "order_book", [order(1, status="closed", total=10, created_at=datetime(2024, 8, 28, 2, 30, tzinfo=UTC))])
    assert sales.daily_sales(o).first().day == date(2024, 8, 27)


def test_channel_commission_and_missing_fee(spark):
    o = table(spark, "order_book", [order(1, status="closed", channel="A", total=200), order(2, status="closed", channel="B", total=80)])
    fees = table(spark, "channel_fees", [{"channel": "A", "commission_pct": Decimal("12.50")}])
    rows = {r.channel: r for r in sales.channel_net_revenue(o, fees).collect()}
    assert (rows["A"].commission, rows["A"].net) == (Decimal("25.00"), Decimal("175.00"))
    assert (rows["B"].commission_pct, rows["B"].commission, rows["B"].net) == (None, Decimal("0.00"), Decimal("80.00"))


def test_repurchase_cycles_and_mean_gap(spark):
    t0 = datetime(2024, 1, 1, tzinfo=UTC)
    o = table(spark, "order_book", [
        order(i, customer_id="c1", status="closed", total=10, created_at=t0 + timedelta(days=d))
        for i, d in enumerate([0, 2, 7.5])
    ])
    cyc = {r.n: r.mean_days for r in customers.repurchase_cycles(o).collect()}
    assert cyc == {2: 2.0, 3: 5.5}
    assert customers.mean_repurchase_gap(o).first().mean_days == 3.8


def test_mean_gap_of_more_microseconds_than_a_long_holds(spark):
    ends = F.explode(F.array(*(F.lit(t).cast("timestamp") for t in ("0001-01-01", "9999-01-01"))))
    o = spark.range(40).select(F.lit("s1").alias("store_id"), F.col("id").cast("string").alias("customer_id"),
                               F.lit("closed").alias("status"), ends.alias("created_at"))
    assert customers.mean_repurchase_gap(o).first().mean_days == 3_651_694.0


def test_lapsed_boundary_is_strict(spark):
    exactly = AS_OF - timedelta(days=30)
    o = table(spark, "order_book", [
        order(1, customer_id="a", status="closed", total=10, created_at=exactly - timedelta(days=5)),
        order(2, customer_id="a", status="closed", total=10, created_at=exactly),
        order(3, customer_id="b", status="closed", total=10, created_at=exactly - timedelta(days=5)),
        order(4, customer_id="b", status="closed", total=10, created_at=exactly - timedelta(seconds=1)),
    ])
    diners = table(spark, "diners", [{"store_id": "s1", "customer_id": c, "name": c} for c in ("a", "b")])
    rows = customers.lapsed_customers(customers.customer_rollup(o), diners, AS_OF).collect()
    assert [(r.customer_id, r.days_absent) for r in rows] == [("b", 30)]


def test_weekday_peak_start(spark):
    rows, i = [], 0
    for hour, n in ((18, 5), (19, 6), (20, 10)):
        for _ in range(n):
            i += 1
            rows.append(order(i, status="closed", total=10, created_at=datetime(2024, 8, 20, hour + 3, 0, tzinfo=UTC)))
    r = operations.weekday_profile(table(spark, "order_book", rows)).first()
    assert (r.peak_start, r.peak_hour) == (19, 20)


def test_service_time_percentiles_over_measurable_orders(spark):
    t0 = datetime(2024, 8, 20, 15, 0, tzinfo=UTC)
    rows = [order(i, status="closed", order_type="delivery", total=10, completed_at=t0 + timedelta(minutes=m))
            for i, m in enumerate([0.5, 10, 20, 30, 40, 181])]
    r = operations.service_time_by_type(table(spark, "order_book", rows)).first()
    assert (r.orders, r.median_min, r.p90_min) == (4, 25.0, 37.0)


def test_menu_quadrant_classes(spark):
    perf = spark.createDataFrame(
        [(f"p{i}", "n", q, Decimal("0"), Decimal(str(10 + m)), Decimal("10.00")) for i, (q, m) in
         enumerate([(10, 5), (10, 1), (2, 5), (2, 1)])],
        "product_key string, name string, quantity long, revenue decimal(12,2), mean_price decimal(12,2), cost decimal(12,2)",
    )
    got = {r.product_key: r["class"] for r in menu.menu_quadrant(perf).collect()}
    assert got == {"p0": "star", "p1": "plowhorse", "p2": "puzzle", "p3": "dog"}


def test_declining_needs_recent_under_sixty_percent(spark):
    act = spark.createDataFrame(
        [("a", "A", 16, AS_OF - timedelta(days=1), 6, 10), ("b", "B", 15, AS_OF - timedelta(days=1), 5, 10)],
        "product_key string, name string, units long, last_at timestamp, recent long, prior long",
    )
    rows = menu.declining_products(act, AS_OF).collect()
    assert [(r.product_key, r.drop_pct) for r in rows] == [("b", 50)]


def test_cogs_charges_uncosted_revenue_at_costed_ratio(spark):
    lines = table(spark, "order_lines", [
        {"store_id": "s1", "order_id": "o1", "line_path": "0", "depth": 0, "name": "A", "quantity": 10, "total": Decimal("600")},
        {"store_id": "s1", "order_id": "o1", "line_path": "1", "depth": 0, "name": "B", "quantity": 1, "total": Decimal("400")},
    ])
    costs = table(spark, "product_costs", [{"product": "a", "cost": Decimal("18.00")}])
    r = finance.estimate_cogs(lines, costs).first()
    assert (round(r.cogs, 6), round(r.coverage_pct, 6)) == (300.0, 60.0)


def test_profit_and_loss_lines(spark):
    rows = [order(i, status="closed", order_type="delivery", channel="A", total=100, discount=5) for i in range(10)]
    o = table(spark, "order_book", rows)
    fees = table(spark, "channel_fees", [{"channel": "A", "commission_pct": Decimal("10.00")}])
    cogs = spark.createDataFrame([(0.0, 0.0, 0.0, 300.0, 100.0)], "known double, costed_revenue double, item_revenue double, cogs double, coverage_pct double")
    got = {r.item: r.value for r in finance.profit_and_loss(o, cogs, fees, 6.0, 7.0).collect()}
    assert got["gross_sales"] == 1050.0 and round(got["profit"], 6) == 470.0


def test_goal_pacing_day_eleven(spark):
    as_of = datetime(2024, 9, 11, 15, 0, tzinfo=UTC)
    o = table(spark, "order_book", [order(1, status="closed", total=10000, created_at=datetime(2024, 9, 5, tzinfo=UTC))])
    goals = table(spark, "goals", [{"month": date(2024, 9, 1), "brand": "all", "amount": Decimal("30000.00")}])
    r = finance.goal_pacing(o, goals, as_of).first()
    assert (r.pace, r.projection, r.days_left, r.needed_per_day, r.on_pace) == (1000.0, 30000.0, 20, 1000.0, True)


def test_payables_schedule_next_monday(spark):
    s = table(spark, "suppliers", [{"supplier": "X", "delivery_days": "qua,sex", "terms_days": 21, "monthly_amount": Decimal("1")}])
    r = finance.payables_schedule(s, AS_OF, anchor_weekday=0).first()
    assert (r.order_on, r.delivery_on, r.due_on) == (date(2024, 9, 2), date(2024, 9, 4), date(2024, 9, 25))


@pytest.mark.parametrize("recent,prior,factor", [(100, 19, 1.0), (100, 20, 1.5), (5, 20, 0.6)])
def test_trend_factor_clamps(spark, recent, prior, factor):
    rows, i = [], 0
    for n, age in ((recent, 3), (prior, 40)):
        for _ in range(n):
            i += 1
            rows.append(order(i, status="closed", total=1, created_at=AS_OF - timedelta(days=age)))
    t = {r.basis: r.factor for r in planning.trend_factor(table(spark, "order_book", rows), AS_OF).collect()}
    assert t["rolling"] == factor and t["days"] == factor


@pytest.mark.parametrize("base,median,lo,hi", [(10, 14, 12, 16), (11, 14, 13, 17)])
def test_forecast_band_is_not_interpolated(spark, base, median, lo, hi):
    rows, i = [], 0
    tuesdays = [date(2024, 8, 27) - timedelta(days=7 * k) for k in range(1, 9)]
    for n, day in zip(range(base, base + 8), tuesdays):
        for _ in range(n):
            i += 1
            rows.append(order(i, status="closed", total=1, created_at=datetime(day.year, day.month, day.day, 18, tzinfo=UTC)))
    f = planning.demand_forecast(table(spark, "order_book", rows), F.lit(1.0), AS_OF)
    r = f.where(F.col("dow") == 2).first()
    assert (r.orders, r.orders_min, r.orders_max, r.samples) == (median, lo, hi, 8)


def test_feed_stalled_suppresses_silence(spark):
    row = spark.createDataFrame(
        [(0, 0, 0.0, 0.0, 0, 0, 3.0, 46, None, 0, None, 0)],
        "today_valid long, today_canceled long, typical double, typical_canceled double, samples long, last_hour long, "
        "hour_typical double, fresh_minutes long, now_median double, now_n long, service_typical double, hist_n long",
    )
    rows = monitor.anomaly_alerts(row).collect()
    assert [(r.rule, r.status) for r in rows] == [("feed_stalled", "critical")]


def test_region_takes_longest_pattern(spark):
    o = table(spark, "order_book", [order(1, address_text="12 OAK PARK II")])
    rules = table(spark, "region_rules", [{"pattern": "%oak park%", "region": "R1"}, {"pattern": "%oak park ii%", "region": "R2"}])
    assert enrich.classify_region(o, rules).first().region == "R2"


def test_combo_children_keep_their_quantity(spark, stores):
    doc = {"id": "1", "items": [{"item_id": 1, "name": "Combo", "kind": "combo", "quantity": 2, "total_price": 20,
                                 "items": [{"name": "Burger", "quantity": 1}, {"name": "Drink", "quantity": 1}]}]}
    lines = ingest.flatten_web_items(spark, events(spark, [event(1, "polling", doc)]), stores).collect()
    got = sorted((r.line_path, r.depth, r.quantity) for r in lines)
    assert got == [("0", 0, 2), ("0.0", 1, 1), ("0.1", 1, 1)]


def test_item_tree_has_no_depth_limit(spark, stores):
    node = {"name": "leaf", "quantity": 1}
    for k in range(7):
        node = {"name": f"level{k}", "quantity": 1, "items": [node]}
    doc = {"id": "9", "items": [node]}
    lines = ingest.flatten_web_items(spark, events(spark, [event(1, "polling", doc)]), stores).collect()
    assert max(r.depth for r in lines) == 7 and len(lines) == 8


def test_option_unit_price_key_wins_even_when_null(spark, stores):
    doc = {"id": "1", "items": [{"name": "X", "options": [{"name": "a", "total_price": 3},
                                                          {"name": "b", "unit_price": None, "total_price": 3}]}]}
    rows = ingest.flatten_web_options(spark, events(spark, [event(1, "polling", doc)]), stores).collect()
    assert {r.name: r.price for r in rows} == {"a": Decimal("3.00"), "b": None}


def test_pos_items_clean_quantities_and_deletes(spark, stores):
    ev = events(spark, [
        event(1, "pos", {"id_sale": 7, "canceled": "N", "total_amount": 5}, store="p1"),
        event(2, "pos_items", {"id_sale": 7, "items": [
            {"id_sale_item": 1, "desc_sale_item": "A", "quantity": 0, "unit_price": 5},
            {"id_sale_item": 2, "desc_sale_item": "B", "deleted": "S", "quantity": 1, "unit_price": 9}]}, store="p1", minutes=1),
    ])
    rows = ingest.flatten_pos_items(ev, stores).collect()
    assert [(r.line_path, r.quantity, r.total) for r in rows] == [("0", 1, Decimal("5.00"))]


def test_pos_update_changes_only_status_total_and_completion(spark, stores):
    v1 = {"id_sale": 5, "canceled": "N", "total_amount": 40, "partner_sale": {"desc_partner_sale": "App"},
          "created_at": "2024-08-01T12:00:00Z", "updated_at": "2024-08-01T12:10:00Z"}
    v2 = dict(v1, canceled="S", total_amount=0, partner_sale={"desc_partner_sale": "Other"}, updated_at="2024-08-01T13:00:00Z")
    ev = events(spark, [event(1, "pos", v1, store="p1"), event(2, "pos", v2, store="p1", minutes=5)])
    empty = table(spark, "order_book", [])
    r = ingest.ingest_pos_feed(empty, ev, stores).first()
    assert (r.status, r.total, r.channel) == ("canceled", Decimal("0.00"), "app")


def test_repeated_pos_sale_counts_once(spark, stores):
    doc = {"id_sale": 9, "canceled": "N", "total_amount": 40, "customer": {"id_customer": "c9", "phone": ["123"]},
           "created_at": "2024-08-01T12:00:00Z"}
    ev = events(spark, [event(i, "pos", doc, store="p1", minutes=i) for i in range(3)])
    r = ingest.build_diners(ev, stores).first()
    assert (r.order_count, r.total_spent, r.phone) == (1, Decimal("40.00"), "123")


def test_invoices_without_number_always_append(spark):
    inv = table(spark, "invoices", [])
    ch = spark.createDataFrame(
        [(1, "Sup", None, date(2024, 8, 1), Decimal("10.00"), None), (2, "Sup", None, date(2024, 8, 1), Decimal("10.00"), None)],
        "change_seq long, supplier string, number string, issued_on date, amount decimal(12,2), due_on date",
    )
    from orderlens.operators.maintenance import upsert_invoices

    assert upsert_invoices(inv, ch, AS_OF).count() == 2


def test_route_questions_last_week_revenue(spark):
    group = "g1@g.chat.example"
    doc = {"data": {"key": {"remoteJid": group, "fromMe": False},
                    "contextInfo": {"mentionedJid": ["5511@s.chat.example"]},
                    "message": {"conversation": "faturamento da semana passada"}}}
    ev = events(spark, [dict(event(1, "chat", doc), store_id=None)])
    r = digests.route_questions(ev, group, ["5511"]).first()
    assert (r.period, r.intent) == ("last_week", "revenue")


def test_periods_of_the_report_instant():
    p = period("this_week", AS_OF)
    assert p.start == datetime(2024, 8, 26, 3, 0, tzinfo=UTC) and p.end == AS_OF
    assert period("last_month", AS_OF).start == datetime(2024, 7, 1, 3, 0, tzinfo=UTC)


def test_rules_match_as_ilike(spark, mid_dir):
    """The equi-join on pieces of literal text finds what testing every rule finds."""
    from orderlens.functions.text import rule_matches
    from orderlens.sources.tables import Tables

    t = Tables(spark, mid_dir)
    odd = ["rua ab%c", "rua abxc", "a_b", "axb", "x", "", "ÁREA", "back\\slash"]
    texts = t.order_book.select("address_text").unionByName(spark.createDataFrame([(x,) for x in odd], "address_text string"))
    extra = [("%a%", "Short"), ("%ja_dim%", "Wild"), ("%ab\\%c%", "Percent"), ("a\\_b", "Underscore"), ("%", "Any"), ("", "Empty"),
             ("_", "One"), ("%\\\\s%", "Backslash"), ("área", "Accent")]
    rules = t.region_rules.unionByName(spark.createDataFrame(extra, "pattern string, region string"))
    got = {r[0]: r["pattern"] for r in rule_matches(texts, "address_text", rules, "region", tie="pattern").collect()}
    pairs = texts.where("address_text is not null").distinct().join(rules, F.ilike("address_text", F.col("pattern")))
    best = pairs.groupBy("address_text").agg(F.min(F.struct(-F.length("pattern"), "pattern"))["pattern"].alias("pattern"))
    assert got == {r[0]: r[1] for r in best.collect()}
    assert got["rua ab%c"] == "%ab\\%c%" and got["a_b"] == "a\\_b"


def test_odd_payloads_never_stop_a_batch(spark, stores):
    """Text after the object is rejected, absurd amounts give NULL, a date alone is UTC."""
    from orderlens.sources.feed import checked, usable, web_versions

    big = {"total_price": 9_999_999_999, "quantity": 1}
    ev = events(spark, [
        event(1, "polling", '{"id": 1} x'), event(2, "polling", '{"id": 2}, {"id": 3}'), event(3, "polling", '{"id": 3}]'),
        event(4, "polling", {"id": 4, "items": [big, big], "created_at": "2024-08-01"}),
        event(5, "polling", {"id": 5, "created_at": "2024-08-01T10:00:00-03:00", "updated_at": "2024-08-01 10:00:00"}),
        event(6, "pos", {"id_sale": 6}, store="p1"),
        event(7, "pos_items", {"id_sale": 6, "items": [{"quantity": 2_000_000, "unit_price": 9_999_999_999}]}, store="p1"),
    ])
    reasons = {r.event_id: r.reason for r in checked(ev, stores).collect()}
    assert reasons == {1: "bad_payload", 2: "bad_payload", 3: "bad_payload", 4: None, 5: None, 6: None, 7: None}
    rows = {r.order_id: r for r in web_versions(usable(ev, stores, ("polling",))).select(
        "order_id", "subtotal", F.unix_seconds("created_at").alias("created"), F.unix_seconds("completed_at").alias("completed")).collect()}
    assert rows["4"].subtotal is None
    assert rows["4"].created == datetime(2024, 8, 1, tzinfo=UTC).timestamp()
    assert rows["5"].created == datetime(2024, 8, 1, 13, tzinfo=UTC).timestamp()
    assert rows["5"].completed == datetime(2024, 8, 1, 10, tzinfo=UTC).timestamp()
    assert [r.total for r in ingest.flatten_pos_items(ev, stores).collect()] == [None]


def test_stock_cover_lists_every_ingredient(spark):
    plan = spark.createDataFrame(
        [(f"i{n:02d}", "un", 1.0, None if n % 3 == 0 else float(n), None) for n in range(40)],
        "ingredient string, uom string, daily_use double, on_hand double, supplier string")
    rows = planning.stock_cover(plan).collect()
    assert len(rows) == 40 and {r.status for r in rows} == {"unknown", "critical", "ok"}


def test_maintenance_takes_odd_numbers_and_repeats(spark):
    from orderlens.operators import maintenance

    changes = spark.createDataFrame([(1, "product_costs", "x", "NaN", None), (2, "product_costs", "y", "1,5", None)], maintenance.CHANGE_SCHEMA)
    assert [r.reason for r in maintenance.validate_changes(changes, AS_OF).orderBy("change_seq").collect()] == ["not_a_number", None]
    suppliers = spark.createDataFrame([("s", "mon", "c", 7, Decimal(1))], "supplier string, delivery_days string, category string, terms_days int, monthly_amount decimal(12,2)")
    patch = spark.createDataFrame([(1, "s", None, None, "99999999999", "2")], "change_seq long, supplier string, delivery_days string, category string, terms_days string, monthly_amount string")
    row = maintenance.patch_suppliers(suppliers, patch).first()
    assert (row.terms_days, row.monthly_amount) == (7, Decimal("2.00"))
    new = [(1, "A", "9", None, Decimal(1), None), (2, "A", "9", None, Decimal(2), None), (3, "A", None, None, Decimal(3), None), (4, "A", None, None, Decimal(4), None)]
    ch = spark.createDataFrame(new, "change_seq long, supplier string, number string, issued_on date, amount decimal(12,2), due_on date")
    out = maintenance.upsert_invoices(table(spark, "invoices", []), ch, AS_OF).collect()
    assert sorted(r.amount for r in out) == [2, 3, 4] and len({r.invoice_id for r in out}) == 3


def test_pos_codes_follow_the_translation_table(spark, stores):
    from orderlens.sources.feed import pos_versions, usable

    ev = events(spark, [
        event(1, "pos", {"id_sale": 1, "canceled": "N", "id_sale_type": "4", "partner_sale": {"desc_partner_sale": "iFood X"}}, store="p1"),
        event(2, "pos", {"id_sale": 2, "canceled": "S", "id_sale_type": "2"}, store="p1"),
    ])
    tr = table(spark, "code_translations", [
        {"field": "type", "source": "4", "target": "onsite"},
        {"field": "channel", "source": "iFood X", "target": "app_rapido"},
    ])
    rows = {r.order_id: r for r in pos_versions(usable(ev, stores, ("pos",)), stores, tr).collect()}
    assert (rows["1"].order_type, rows["1"].channel, rows["1"].status) == ("onsite", "app_rapido", "closed")
    assert (rows["2"].order_type, rows["2"].channel, rows["2"].status) == ("takeout", "proprio", "canceled")


def test_nearest_region_across_the_date_line_and_with_ties(spark):
    def at(i, lat, lng, region=None, **kw):
        return order(i, order_type="delivery", lat=Decimal(str(lat)), lng=Decimal(str(lng)), region=region, **kw)

    rows = [at(1, 0, 179.9), at(2, 0, -179.9, " East "), at(3, 0, 170, "West"), at(4, 10, 10), at(5, 10, 11, "b"), at(6, 10, 9, "a"),
            at(7, 89.9, 0, "  "), at(8, 89.9, 180, "Pole"), at(9, 10, 10, status="canceled"), at(10, 10, 11, "c"),
            at(11, 91, 0), order(12, order_type="delivery", region="x"), order(13, order_type="takeout", lat=Decimal(1), lng=Decimal(1))]
    found = {r["order_id"]: r for r in geo.locate_regions(table(spark, "order_book", rows)).collect()}
    assert {i: r["region"] for i, r in found.items()} == {"o1": "East", "o4": "a", "o7": "Pole", "o9": "a"}
    assert found["o1"]["distance_km"] == pytest.approx(22.239, abs=1e-3)
    assert geo.locate_regions(table(spark, "order_book", rows[:1])).count() == 0


def test_nearest_region_equals_a_search_of_all_points(spark):
    import math
    import random

    rng = random.Random(5)
    spots = [(rng.gauss(c, s), rng.gauss(c / 2, s)) for c, s in ((0, 0.001), (0.5, 0.1), (40, 5), (-60, 8)) for _ in range(60)]
    rows = [order(i, order_type="delivery", lat=Decimal(f"{a:.7f}"), lng=Decimal(f"{b:.7f}"), region=f"r{i}" if i % 3 else None)
            for i, (a, b) in enumerate(spots)]

    def unit(r):
        a, b = math.radians(r["lat"]), math.radians(r["lng"])
        return math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)

    mapped = [(unit(r), r["region"]) for r in rows if r["region"]]
    want = {r["order_id"]: min((math.dist(unit(r), p), region) for p, region in mapped)[1] for r in rows if not r["region"]}
    got = geo.locate_regions(table(spark, "order_book", rows)).collect()
    assert {r["order_id"]: r["region"] for r in got} == want


def test_known_distances_rule_out_cells_before_a_shuffle(spark):
    plan = geo.locate_regions(table(spark, "order_book", []), depths=(-3, 0, 3, 6))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line and "parent#" in line]
    assert sum("known#" in line for line in joins) == 3


def test_coupon_effect_counts_gaps_between_orders(spark):
    def on(day, i, **kw):
        return order(i, created_at=datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day), status="closed", total=10, **kw)

    rows = [on(0, 1, customer_id="c", coupon="X"), on(40, 2, customer_id="c", coupon="X"), on(50, 3, customer_id="c", coupon=" "),
            on(80, 4, customer_id="c", coupon="Y"), on(230, 5, customer_id="c", coupon="Y"), on(1, 6, coupon="X", discount=2)]
    got = {r["coupon"]: tuple(r)[1:] for r in customers.coupon_effect(table(spark, "order_book", rows), AS_OF).collect()}
    assert got == {
        "X": (3, Decimal(2), Decimal(30), 1, 1, 2, 1),
        None: (1, Decimal(0), Decimal(10), 0, 0, 1, 1),
        "Y": (2, Decimal(0), Decimal(20), 0, 1, 1, 0),
    }


def test_an_order_canceled_after_midnight_is_removed_from_its_day(spark):
    made = {"created_at": "2024-08-01T20:00:00-03:00", "total": 30}
    late = [event(1, "polling", {"id": "a", "status": "open"} | made, minutes=700),
            event(2, "polling", {"id": "a", "status": "canceled"} | made, minutes=911),
            event(3, "polling", {"id": "b", "status": "closed"} | made, minutes=900),
            event(4, "polling", {"id": "c", "status": "closed"} | made, minutes=899),
            event(5, "polling", {"id": "c", "status": "closed"} | made | {"total": 40}, minutes=2000)]
    stores = table(spark, "stores", [{"store_id": "s1", "platform": "web"}])
    for rows in (late, late[::-1] + late):
        (r,) = ingest.restated_sales(events(spark, rows), stores).collect()
        assert tuple(r) == ("s1", date(2024, 8, 1), 2, Decimal(60), 2, Decimal(70), 1, 1)
