"""Raw feed events: validity checks and typed order versions.

Each received payload is parsed once with ``try_parse_json`` into a VARIANT,
and fields are read with ``try_variant_get``, so a malformed or oddly typed
field becomes NULL for that field only and never fails the batch. Versions of
one order are ordered by ``(received_at, event_id)``.

Web feed: kinds ``polling`` (live) and ``backfill`` (history), order id ``id``.
POS feed: kind ``pos`` (sales) and ``pos_items`` (item documents of a sale),
order id ``id_sale``. Kind ``chat`` holds chat-group messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import local_date, local_dates_range
from orderlens.sources import sinks

WEB_KINDS = ("polling", "backfill")
POS_KINDS = ("pos", "pos_items")
ORDER_KINDS = WEB_KINDS + POS_KINDS

ORDER_KEY = ["store_id", "order_id"]
MONEY = "decimal(12,2)"
# Sums are wider than any sum of amounts, so that one absurd payload cannot overflow them.
WIDE = "decimal(38,2)"

END_MARK = "~end~"


def v(path: str, typ: str = "string", doc: str | Column = "doc") -> Column:
    """Field at JSON ``path`` of a VARIANT column cast to ``typ``; NULL when absent or not castable."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.try_variant_get(d, path, typ)


def money_or_zero(path: str, doc: str | Column = "doc") -> Column:
    return F.coalesce(v(path, MONEY, doc), F.lit(0).cast(MONEY))


def instant(text: Column) -> Column:
    """Timestamp text to an instant; text without a zone offset is UTC. An offset can
    only follow a time, so the day of a date alone is not taken for one."""
    t = F.trim(text)
    zoned = (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(r"([Zz]|:[0-9]{2}([.][0-9]+)? ?[+-][0-9]{2}(:?[0-9]{2})?)$"), t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return zoned.try_cast("timestamp")


def version_order() -> Column:
    """Arrival order of versions: ``(received_at, event_id)``."""
    return F.struct(F.col("received_at").alias("r"), F.col("event_id").alias("e"))


def parse(events: DataFrame) -> DataFrame:
    """Adds ``doc`` (VARIANT or NULL), ``is_object`` and ``order_id`` (the web
    ``id`` or POS ``id_sale`` as text, NULL when missing or empty).

    The parser stops after the first JSON value. Parsed as the first element of an
    array that ends in a marker, a payload with anything after its object is invalid."""
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(f',"{END_MARK}"]')))
    alone = (v("$[1]", "string", "_listed") == END_MARK) & v("$[2]", "variant", "_listed").isNull()
    events = events.withColumn("_listed", listed)
    doc = F.when(alone, v("$[0]", "variant", "_listed"))
    is_obj = F.col("payload").rlike(r"^\s*\{") & F.col("doc").isNotNull()
    ref = F.when(F.col("kind").isin(*WEB_KINDS), v("$.id")).when(F.col("kind").isin(*POS_KINDS), v("$.id_sale"))
    return (
        events.withColumn("doc", doc).drop("_listed")
        .withColumn("is_object", is_obj)
        .withColumn("order_id", F.when(is_obj, F.nullif(ref, F.lit(""))))
    )


def with_store_check(parsed: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds ``known_store``: the event's store_id is a stores.store_id.

    The store catalog is a small lookup table; Spark broadcasts it by size.
    """
    s = stores.select(F.col("store_id").alias("_sid"), F.lit(True).alias("_known"))
    j = parsed.join(s, parsed["store_id"] == s["_sid"], "left")
    return j.withColumn("known_store", F.coalesce("_known", F.lit(False))).drop("_sid", "_known")


def reject_reason() -> Column:
    """First reason an event cannot be used, or NULL."""
    order_kind = F.col("kind").isin(*ORDER_KINDS)
    return (
        F.when(order_kind & ~F.col("known_store"), F.lit("unknown_store"))
        .when(~F.col("is_object"), F.lit("bad_payload"))
        .when(order_kind & F.col("order_id").isNull(), F.lit("no_order_id"))
    )


def checked(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Parsed events with ``reason`` (NULL for usable events)."""
    return with_store_check(parse(events), stores).withColumn("reason", reject_reason())


def usable(events: DataFrame, stores: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Usable events of the given kinds, parsed, with ``order_id``.

    Events already passed through :func:`checked` are only filtered, so a job
    that parses a batch once can hand the checked rows to every step.
    """
    if "reason" in events.columns:
        return events.where(F.col("kind").isin(*kinds) & F.col("reason").isNull())
    c = checked(events.where(F.col("kind").isin(*kinds)), stores)
    return c.where(F.col("reason").isNull())


def web_versions(events: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """One order version per usable web event, in the shared order model, with the further
    columns ``keep`` of the event."""
    items = v("$.items", "array<variant>")
    discounts = v("$.discounts", "array<variant>")
    coupons = F.filter(
        F.transform(discounts, lambda d: v("$.coupon_name", "string", d)),
        lambda c: c.isNotNull() & (c != ""),
    )
    subtotal = F.aggregate(
        F.coalesce(items, F.array().cast("array<variant>")),
        F.lit(0).cast(WIDE),
        lambda acc, it: (acc + F.coalesce(v("$.total_price", MONEY, it), F.lit(0).cast(MONEY))).cast(WIDE),
    ).try_cast(MONEY)
    discount = F.aggregate(
        F.coalesce(discounts, F.array().cast("array<variant>")),
        F.lit(0).cast(WIDE),
        lambda acc, d: (acc + F.coalesce(v("$.total", MONEY, d), F.lit(0).cast(MONEY))).cast(WIDE),
    ).try_cast(MONEY)
    return events.select(
        "event_id", "received_at", "store_id", "order_id",
        v("$.customer.id").alias("customer_id"),
        v("$.status").alias("status"),
        v("$.order_type").alias("order_type"),
        v("$.sales_channel").alias("channel"),
        subtotal.alias("subtotal"),
        money_or_zero("$.delivery_fee").alias("delivery_fee"),
        discount.alias("discount"),
        money_or_zero("$.total").alias("total"),
        v("$.payments[0].payment_method").alias("payment_method"),
        F.get(coupons, 0).alias("coupon"),
        instant(v("$.created_at")).alias("created_at"),
        instant(v("$.updated_at")).alias("completed_at"),
        v("$.cancellation_reason").alias("cancel_reason"),
        *keep,
    )


# POS sale type codes and the shared order types they map to; others are delivery.
POS_ORDER_TYPES = {"1": "delivery", "2": "takeout", "3": "dine_in"}
POS_DEFAULT_TYPE = "delivery"
POS_DEFAULT_CHANNEL = "proprio"


def _translated(field: str, raw: Column, translations: DataFrame | None, default: Column) -> tuple[Column, DataFrame | None]:
    """``raw`` mapped through the rows of ``translations`` for ``field``, else ``default``."""
    if translations is None:
        return default, None
    t = translations.where(F.col("field") == field).select(
        F.col("source").alias(f"_src_{field}"), F.col("target").alias(f"_tgt_{field}")
    )
    return F.coalesce(F.col(f"_tgt_{field}"), default), t


def pos_versions(events: DataFrame, stores: DataFrame, translations: DataFrame | None = None,
                 keep: Sequence[str | Column] = ()) -> DataFrame:
    """One order version per usable POS sale event, codes translated, with the further columns
    ``keep`` of the event.

    ``translations`` (field, source, target) maps POS status, sale type and
    partner codes to the shared vocabulary; codes it does not list, or all
    codes when it is absent, follow the built-in rules (canceled flag, sale
    type codes, lower-cased partner name).
    """
    canceled = v("$.canceled") == "S"
    types = F.create_map(*[x for k, t in POS_ORDER_TYPES.items() for x in (F.lit(k), F.lit(t))])
    partner = F.lower(v("$.partner_sale.desc_partner_sale"))
    s = stores.select(F.col("store_id").alias("_sid"), F.col("brand").alias("_brand"), F.col("unit").alias("_unit"))
    j = events.join(s, events["store_id"] == s["_sid"], "left")
    raw = {
        "status": F.when(canceled, F.lit("S")).otherwise(F.lit("N")),
        "type": v("$.id_sale_type"),
        "channel": v("$.partner_sale.desc_partner_sale"),
    }
    defaults = {
        "status": F.when(canceled, F.lit("canceled")).otherwise(F.lit("closed")),
        "type": F.coalesce(types[v("$.id_sale_type")], F.lit(POS_DEFAULT_TYPE)),
        "channel": F.coalesce(F.nullif(partner, F.lit("")), F.lit(POS_DEFAULT_CHANNEL)),
    }
    out = {}
    for field in ("status", "type", "channel"):
        col, table = _translated(field, raw[field], translations, defaults[field])
        if table is not None:
            j = j.withColumn(f"_raw_{field}", raw[field])
            j = j.join(table, F.col(f"_raw_{field}") == F.col(f"_src_{field}"), "left")
        out[field] = col
    return j.select(
        "event_id", "received_at", "store_id", "order_id",
        v("$.customer.id_customer").alias("customer_id"),
        out["status"].alias("status"),
        out["type"].alias("order_type"),
        out["channel"].alias("channel"),
        money_or_zero("$.total_amount_items").alias("subtotal"),
        money_or_zero("$.delivery.delivery_fee").alias("delivery_fee"),
        money_or_zero("$.total_discount").alias("discount"),
        money_or_zero("$.total_amount").alias("total"),
        v("$.payments[0].desc_store_payment_type").alias("payment_method"),
        F.substring(v("$.discount_coupon"), 1, 50).alias("coupon"),
        instant(v("$.created_at")).alias("created_at"),
        instant(v("$.updated_at")).alias("completed_at"),
        F.when(canceled, F.substring(v("$.discount_reason"), 1, 500)).alias("cancel_reason"),
        v("$.delivery.district").alias("neighborhood"),
        F.col("_brand").alias("brand"),
        F.col("_unit").alias("unit"),
        *keep,
    )


def latest_per_order(events: DataFrame) -> DataFrame:
    """The latest event of each (store_id, order_id) by arrival.

    A ``row_number`` filter over the order key: Spark keeps one row per key and
    partition before the shuffle (a map-side group limit), so re-sent orders
    cost one row each, however many versions arrive.
    """
    w = Window.partitionBy(*ORDER_KEY).orderBy(F.col("received_at").desc(), F.col("event_id").desc())
    return events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def earliest_per_order(events: DataFrame) -> DataFrame:
    """The earliest event of each (store_id, order_id) by arrival."""
    w = Window.partitionBy(*ORDER_KEY).orderBy(F.col("received_at").asc(), F.col("event_id").asc())
    return events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def read_feed(spark, log_path: str, kinds: tuple[str, ...] = ORDER_KINDS, start=None, end=None) -> DataFrame:
    """Landed raw events of ``kinds`` from the raw log at ``log_path``, optionally for local
    arrival dates ``start`` .. ``end`` (inclusive ``datetime.date`` values).

    The date bounds filter the ``received_date`` partition column, so Spark
    lists and reads only the folders of those days.
    """
    df = sinks.landed_events(spark, log_path).where(F.col("kind").isin(*kinds))
    if start is not None:
        df = df.where(F.col("received_date") >= F.lit(start.isoformat()).cast("date"))
    if end is not None:
        df = df.where(F.col("received_date") <= F.lit(end.isoformat()).cast("date"))
    return df.drop("received_date")


FEEDS = {"polling": "web_orders", "backfill": "web_orders", "pos": "pos_sales", "pos_items": "pos_items"}


def order_documents(events: DataFrame, first, last, tz: str = DEFAULT_TZ) -> DataFrame:
    """Order documents that arrived on local dates ``first`` .. ``last`` (inclusive), as they
    were received, usable or not. Adjoining ranges neither share nor lose a document."""
    feed = F.create_map(*[F.lit(x) for pair in FEEDS.items() for x in pair])[F.col("kind")]
    arrived = events.where(local_dates_range(first, last, tz).contains("received_at") & F.col("kind").isin(*FEEDS))
    return arrived.select("event_id", feed.alias("feed"), "store_id", "payload", "received_at",
                          local_date("received_at", tz).alias("received_date"))
