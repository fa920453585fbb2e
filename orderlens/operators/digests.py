"""Chat-ready digests and owner questions, as tables of facts with a ``send``
flag: the message text is left to the caller.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import (
    Period,
    date_literal,
    dow,
    local_date,
    local_midnight,
    local_today,
    ts_literal,
)
from orderlens.operators.customers import CUSTOMER, lapsed
from orderlens.operators.monitor import RULES, history_dates
from orderlens.operators.orders import count_if, is_canceled, is_valid, sum_if
from orderlens.operators.sales import money
from orderlens.sources.feed import v


def _ordered_names(df: DataFrame, value: str, order: list[Column], k: int) -> Column:
    """Scalar subquery: the first ``k`` values of ``value`` by ``order`` as an array."""
    top = df.orderBy(*order).limit(k).withColumn("_i", F.row_number().over(Window.orderBy(*order)))
    arr = top.select(
        F.coalesce(
            F.transform(F.sort_array(F.collect_list(F.struct("_i", F.col(value).alias("_v")))), lambda x: x["_v"]),
            F.array().cast("array<string>"),
        )
    )
    return arr.scalar()


def lapsed_digest(rollup: DataFrame, diners: DataFrame, as_of: datetime, days: int = 30, k: int = 5) -> DataFrame:
    """Count and spend of lapsed repeaters and the names of the top ``k`` by spend."""
    lap = lapsed(rollup, as_of, days)
    order = [F.col("spend").desc(), F.col("store_id"), F.col("customer_id")]
    top = lap.orderBy(*order).limit(k).join(diners.where(F.col("name").isNotNull()).select(*CUSTOMER, "name"), CUSTOMER, "inner")
    names = _ordered_names(top, "name", order, k)
    summary = lap.agg(F.count(F.lit(1)).alias("customers"), money(F.coalesce(F.sum("spend"), F.lit(0))).alias("spend"))
    return summary.select("customers", "spend", names.alias("top_names"), (F.col("customers") > 0).alias("send"))


def alert_digest(alerts: DataFrame) -> DataFrame:
    """Critical and warning alerts in rule order; sent only at those statuses."""
    order = F.create_map(*[x for i, (r, _) in enumerate(RULES) for x in (F.lit(r), F.lit(i))])
    agg = alerts.agg(
        F.max("status").alias("status"),
        F.sort_array(F.collect_list(F.when(F.col("level").isin("critical", "warning"),
                                           F.struct(order[F.col("rule")].alias("o"), F.col("rule").alias("r"))))).alias("_a"),
    )
    send = F.col("status").isin("critical", "warning")
    return agg.select(
        "status",
        F.when(send, F.transform("_a", lambda x: x["r"])).otherwise(F.array().cast("array<string>")).alias("alerts"),
        send.alias("send"),
    )


def daily_close(orders: DataFrame, lines: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ,
                history_days: int = 56, k: int = 3) -> DataFrame:
    """Today's figures against the median of whole history days, with the top items."""
    today = local_today(as_of, tz)
    t = Period("today", local_midnight(today, tz), as_of, True)
    days = [date_literal(x) for x in history_dates(as_of, tz, history_days)]
    hist_start = local_midnight(today - timedelta(days=history_days), tz)
    span = orders.where((F.col("created_at") >= ts_literal(hist_start)) & (F.col("created_at") <= ts_literal(as_of)))
    now = orders.where(t.contains("created_at"))
    figures = now.agg(
        count_if(is_valid()).alias("orders"),
        money(F.coalesce(sum_if("total", is_valid()), F.lit(0))).alias("revenue"),
        money(F.coalesce(F.round(F.avg(F.when(is_valid(), F.col("total"))), 2), F.lit(0))).alias("ticket"),
        count_if(is_canceled()).alias("canceled"),
    )
    per_day = span.where(is_valid()).withColumn("_d", local_date("created_at", tz)).where(F.col("_d").isin(*days)).groupBy("_d").agg(
        F.count(F.lit(1)).alias("n")
    )
    typical = per_day.select(F.coalesce(F.median("n"), F.lit(0.0))).scalar()
    items = lines.join(now.where(is_valid()).select("store_id", "order_id"), ["store_id", "order_id"], "left_semi")
    q = items.where(F.col("name").isNotNull()).groupBy("name").agg(F.sum("quantity").alias("q"))
    label = q.select(F.concat(F.col("name"), F.lit(" ("), F.col("q").cast("string"), F.lit(")")).alias("label"), "q", "name")
    top = _ordered_names(label, "label", [F.col("q").desc_nulls_last(), F.col("name")], k)
    return figures.select(
        "orders", "revenue", "ticket", "canceled", typical.alias("typical"),
        F.when(typical != 0, 100.0 * (F.col("orders") - typical) / typical).alias("vs_typical_pct"),
        top.alias("top_items"), F.lit(True).alias("send"),
    )


def weekly_brief(orders: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Last full week against the week before, with the best and worst weekday,
    plus one row per brand with last-week orders."""
    today = local_today(as_of, tz)
    monday = today - timedelta(days=today.weekday())
    last_start, prior_start = monday - timedelta(days=7), monday - timedelta(days=14)
    span = Period("span", local_midnight(prior_start, tz), local_midnight(monday, tz), False)
    d = local_date("created_at", tz)
    cells = (
        orders.where(is_valid() & span.contains("created_at"))
        .groupBy(F.when(d >= date_literal(last_start), F.lit("last")).otherwise(F.lit("prior")).alias("week"),
                 dow(d).alias("dow"), "brand")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total"), F.lit(0)).alias("r"))
    )
    last = F.col("week") == "last"
    by_dow = cells.where(last).groupBy("dow").agg(F.sum("r").alias("r"))
    best = by_dow.select(F.max_by("dow", F.struct(F.col("r"), -F.col("dow")))).scalar()
    worst = by_dow.select(F.when(F.count(F.lit(1)) >= 2, F.min_by("dow", F.struct(F.col("r"), F.col("dow"))))).scalar()
    total = cells.agg(
        F.coalesce(F.sum(F.when(last, F.col("n"))), F.lit(0)).cast("long").alias("orders"),
        money(F.coalesce(F.sum(F.when(last, F.col("r"))), F.lit(0))).alias("revenue"),
        F.coalesce(F.sum(F.when(~last, F.col("n"))), F.lit(0)).cast("long").alias("prior_orders"),
        money(F.coalesce(F.sum(F.when(~last, F.col("r"))), F.lit(0))).alias("prior_revenue"),
    )
    all_row = total.select(
        F.lit("all").alias("scope"), "orders", "revenue", "prior_orders", "prior_revenue",
        F.when(F.col("prior_revenue") != 0,
               100.0 * (F.col("revenue") - F.col("prior_revenue")).cast("double") / F.col("prior_revenue").cast("double"))
        .alias("revenue_change_pct"),
        best.cast("int").alias("best_dow"), worst.cast("int").alias("worst_dow"),
    )
    brands = cells.where(last & F.col("brand").isNotNull()).groupBy("brand").agg(
        F.sum("n").cast("long").alias("orders"), money(F.sum("r")).alias("revenue")
    ).select(
        F.col("brand").alias("scope"), "orders", "revenue", F.lit(None).cast("long").alias("prior_orders"),
        F.lit(None).cast("decimal(12,2)").alias("prior_revenue"), F.lit(None).cast("double").alias("revenue_change_pct"),
        F.lit(None).cast("int").alias("best_dow"), F.lit(None).cast("int").alias("worst_dow"),
    )
    return all_row.unionByName(brands)


def cost_review_digest(uncosted: DataFrame, stale: DataFrame) -> DataFrame:
    """Best sellers without a cost and the number of stale costs."""
    names = _ordered_names(uncosted, "name", [F.col("rank")], 1 << 30)
    return stale.select(names.alias("uncosted"), "stale").select(
        "uncosted", "stale", ((F.size("uncosted") > 0) | (F.col("stale") > 0)).alias("send")
    )


def product_radar_digest(stalled: DataFrame, declining: DataFrame, k: int = 6) -> DataFrame:
    """The first ``k`` stalled and ``k`` declining products."""
    s = _ordered_names(stalled, "name", [F.col("units_56d").desc(), F.col("product_key")], k)
    d = _ordered_names(declining, "name", [F.col("drop_pct").desc(), F.col("product_key")], k)
    row = stalled.sparkSession.range(1).select(s.alias("stalled"), d.alias("declining"))
    return row.withColumn("send", (F.size("stalled") > 0) | (F.size("declining") > 0))


# Keyword rules of owner questions, in precedence order: (keywords, label).
PERIOD_KEYWORDS = [
    (["hoje"], "today"), (["ontem"], "yesterday"), (["semana passada"], "last_week"), (["semana"], "this_week"),
    (["mês passado", "mes passado"], "last_month"),
]
DEFAULT_PERIOD = "this_month"
INTENT_KEYWORDS = [
    (["sumido", "resgate"], "lapsed"), (["meta"], "goal"), (["ticket"], "ticket"), (["cancel"], "cancellations"),
    (["fatur", "vendeu", "venda", "quanto fez", "receita"], "revenue"), (["pedido"], "orders"),
    (["estoque", "insumo", "posição"], "stock"),
]
DEFAULT_INTENT = "help"


def _keyword_label(q: Column, rules: list[tuple[list[str], str]], default: str) -> Column:
    out = None
    for words, label in rules:
        cond = None
        for w in words:
            c = F.contains(q, F.lit(w))
            cond = c if cond is None else cond | c
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def _present_object(c: Column) -> Column:
    """The VARIANT object, or NULL when it is missing, not an object, or empty."""
    fields = F.try_variant_get(c, "$", "map<string,variant>")
    return F.when(F.size(fields) > 0, c)


def route_questions(events: DataFrame, group: str, owners: list[str]) -> DataFrame:
    """Messages of others in the owners' group that mention an owner, tagged
    with the period and intent they ask about (first keyword wins)."""
    chat = events.where(F.col("kind") == "chat").withColumn("doc", F.try_parse_json("payload"))
    data = F.coalesce(_present_object(F.try_variant_get("doc", "$.data", "variant")),
                      _present_object(F.try_variant_get("doc", "$.body.data", "variant")))
    m = chat.select("event_id", data.alias("d"))
    ctx = F.coalesce(_present_object(F.try_variant_get("d", "$.contextInfo", "variant")),
                     _present_object(F.try_variant_get("d", "$.message.extendedTextMessage.contextInfo", "variant")))
    mentioned = F.coalesce(F.try_variant_get(ctx, "$.mentionedJid", "array<string>"), F.array().cast("array<string>"))
    text = F.coalesce(v("$.message.conversation", "string", "d"), v("$.message.extendedTextMessage.text", "string", "d"), F.lit(""))
    from_me = F.coalesce(F.try_variant_get("d", "$.key.fromMe", "boolean"), F.lit(False))
    mentions_owner = F.exists(mentioned, lambda j: _any_contains(j, owners))
    kept = m.where(~from_me & (v("$.key.remoteJid", "string", "d") == group) & mentions_owner)
    q = F.lower(F.col("text"))
    return kept.select("event_id", text.alias("text")).select(
        "event_id", "text",
        _keyword_label(q, PERIOD_KEYWORDS, DEFAULT_PERIOD).alias("period"),
        _keyword_label(q, INTENT_KEYWORDS, DEFAULT_INTENT).alias("intent"),
    )


def _any_contains(j: Column, owners: list[str]) -> Column:
    out = None
    for o in owners:
        c = F.contains(j, F.lit(o))
        out = c if out is None else out | c
    return out
