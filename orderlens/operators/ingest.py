"""Ingestion: apply order versions from the feeds to the order book, flatten
item trees, rebuild customers, and count what a batch changes.

Merges are one aggregation per order key: ``max_by`` / ``min_by`` over a
struct of columns, ordered by ``(received_at, event_id)``, so a later NULL
overwrites like any other value and replaying events changes nothing. The
aggregated batch meets the current table in one outer join on the order key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import local_date, month_start
from orderlens.sources.feed import (
    ORDER_KEY,
    POS_KINDS,
    WEB_KINDS,
    earliest_per_order,
    instant,
    latest_per_order,
    money_or_zero,
    pos_versions,
    usable,
    v,
    version_order,
    web_versions,
)

ORDER_COLUMNS = [
    "store_id", "order_id", "customer_id", "status", "order_type", "channel", "subtotal", "delivery_fee",
    "discount", "total", "payment_method", "coupon", "created_at", "completed_at", "cancel_reason",
]
POS_ORDER_COLUMNS = ORDER_COLUMNS + ["neighborhood", "brand", "unit"]

# Columns the latest web version overwrites; customer and creation time stay as first seen.
WEB_MUTABLE = [
    "status", "order_type", "channel", "subtotal", "delivery_fee", "discount", "total", "payment_method",
    "coupon", "completed_at", "cancel_reason",
]
# Columns a later POS version may change.
POS_MUTABLE = ["status", "total", "completed_at"]

LINE_COLUMNS = ["store_id", "order_id", "line_path", "depth", "item_id", "name", "category", "quantity",
                "unit_price", "total"]
OPTION_COLUMNS = ["store_id", "order_id", "line_path", "position", "name", "quantity", "price"]


FIRST_ORD = "_first_ord"
LAST_ORD = "_last_ord"


def stored_order() -> F.Column:
    """Version stamp of a stored row that carries none: earlier than any event,
    so a stored row is always first seen and any event's values are later."""
    return F.struct(F.lit("1900-01-01T00:00:00Z").cast("timestamp").alias("r"), F.lit(None).cast("long").alias("e"))


def merge_versions(current: DataFrame | None, versions: DataFrame, columns: list[str],
                   mutable: list[str], keep_order: bool = False) -> DataFrame:
    """Apply versions to current rows, one row per order key.

    A known order keeps its stored values except the ``mutable`` columns,
    which take the latest version's values. A new order takes every column
    from its first version, then the ``mutable`` ones from the latest.

    Stored rows and versions are stacked and reduced in one aggregation per key, so
    each payload is parsed and each table read once: ``min_by`` over the first-seen
    stamp and ``max_by`` over the latest
    stamp. Stored rows may carry the stamps of the versions that produced them
    (``_first_ord``, ``_last_ord``, kept with ``keep_order=True``), so applying
    batches one after another equals applying them all at once, in any split
    and with any replay.
    """
    values = [c for c in columns if c not in ORDER_KEY]
    stacked = versions.select(*ORDER_KEY, *values, version_order().alias(FIRST_ORD), version_order().alias(LAST_ORD))
    if current is not None:
        stamps = [FIRST_ORD, LAST_ORD] if FIRST_ORD in current.columns else [
            stored_order().alias(FIRST_ORD), stored_order().alias(LAST_ORD)]
        stacked = current.select(*ORDER_KEY, *values, *stamps).unionByName(stacked)
    aggs = [
        F.min_by(F.struct(*values), F.col(FIRST_ORD)).alias("_first"),
        F.min(FIRST_ORD).alias(FIRST_ORD),
        F.max(LAST_ORD).alias(LAST_ORD),
    ]
    if mutable:
        aggs.append(F.max_by(F.struct(*mutable), F.col(LAST_ORD)).alias("_last"))
    merged = stacked.groupBy(*ORDER_KEY).agg(*aggs)
    cols = [F.col(f"_last.{c}" if c in mutable else f"_first.{c}").alias(c) for c in values]
    return merged.select(*ORDER_KEY, *cols, *([FIRST_ORD, LAST_ORD] if keep_order else []))


def ingest_web_feed(order_book: DataFrame, events: DataFrame, stores: DataFrame,
                    kinds: tuple[str, ...] = ("polling",)) -> DataFrame:
    """Apply usable web order versions of ``kinds`` to the order book."""
    versions = web_versions(usable(events, stores, kinds))
    return merge_versions(order_book.select(*ORDER_COLUMNS), versions, ORDER_COLUMNS, WEB_MUTABLE)


def ingest_pos_feed(order_book: DataFrame, events: DataFrame, stores: DataFrame,
                    translations: DataFrame | None = None) -> DataFrame:
    """Apply usable POS sale versions to the order book."""
    versions = pos_versions(usable(events, stores, ("pos",)), stores, translations)
    return merge_versions(order_book.select(*POS_ORDER_COLUMNS), versions, POS_ORDER_COLUMNS, POS_MUTABLE)


def backfill_web_history(order_book: DataFrame, events: DataFrame, stores: DataFrame) -> DataFrame:
    """Add orders never seen before from their first backfill version; known
    orders stay as they are, so re-runs and overlapping ranges add nothing."""
    versions = web_versions(usable(events, stores, ("backfill",)))
    return merge_versions(order_book.select(*ORDER_COLUMNS), versions, ORDER_COLUMNS, [])


def _platform(stores: DataFrame, pos: bool) -> DataFrame:
    cond = F.col("platform") == "pos"
    return stores.where(cond if pos else ~cond | F.col("platform").isNull())


def feed_versions(events: DataFrame, stores: DataFrame, web_kinds: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Order versions of each store's own platform: web events of ``web_kinds``, and POS sales."""
    pos_stores = _platform(stores, True).select("store_id")
    web_stores = stores.join(pos_stores, "store_id", "left_anti")
    web_ev = events.join(web_stores.select("store_id"), "store_id", "left_semi")
    pos_ev = events.join(pos_stores, "store_id", "left_semi")
    web = web_versions(usable(web_ev, stores, web_kinds))
    pos = pos_versions(usable(pos_ev, stores, ("pos",)), stores)
    return web, pos.select(*ORDER_COLUMNS, "event_id", "received_at")


def apply_feeds(order_book: DataFrame | None, events: DataFrame, stores: DataFrame,
                web_kinds: tuple[str, ...] = ("polling",)) -> DataFrame:
    """The current order rows after all feeds: POS-platform stores take their
    ``pos`` events, the other stores their web events of ``web_kinds``."""
    pos_stores = _platform(stores, True).select("store_id")
    web_v, pos_v = feed_versions(events, stores, web_kinds)
    if order_book is None:
        web = merge_versions(None, web_v, ORDER_COLUMNS, WEB_MUTABLE)
        pos = merge_versions(None, pos_v, ORDER_COLUMNS, POS_MUTABLE)
    else:
        book = order_book.select(*ORDER_COLUMNS)
        book_pos = book.join(pos_stores, "store_id", "left_semi")
        book_web = book.join(pos_stores, "store_id", "left_anti")
        web = merge_versions(book_web, web_v, ORDER_COLUMNS, WEB_MUTABLE)
        pos = merge_versions(book_pos, pos_v, ORDER_COLUMNS, POS_MUTABLE)
    return web.unionByName(pos)


def rebuild_order_book(events: DataFrame, stores: DataFrame) -> DataFrame:
    """The order table rebuilt from the raw log alone: web stores from all live
    and history versions, POS stores from all sale versions."""
    return apply_feeds(None, events, stores, WEB_KINDS)


def restated_sales(events: DataFrame, stores: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per store and local day: valid orders and revenue as known when the day ended and as the
    whole log has them, with the orders ``added`` and ``removed`` in between.

    Every day ends at a local midnight, so versions are first reduced to the latest of each
    order and arrival date, however often an order was sent, and only then compared.
    """
    state = F.struct("status", "total")
    web, pos = feed_versions(events, stores, WEB_KINDS)
    slim = [*ORDER_KEY, "created_at", "status", "total", "event_id", "received_at"]
    arrivals = web.select(*slim).unionByName(pos.select(*slim)).groupBy(
        *ORDER_KEY, local_date("received_at", tz).alias("_arrived")).agg(
        F.min_by("created_at", version_order()).alias("_created"), F.min(version_order()).alias("_first"),
        F.max_by(state, version_order()).alias("_state"), F.max(version_order()).alias("_last"))
    orders = arrivals.groupBy(*ORDER_KEY).agg(
        local_date(F.min_by("_created", "_first"), tz).alias("day"),
        F.max_by("_state", "_last").alias("final"),
        F.collect_list(F.struct("_last", "_arrived", "_state")).alias("_by_date"),
    ).where(F.col("day").isNotNull())
    known = F.array_max(F.filter("_by_date", lambda a: a["_arrived"] <= F.col("day")))["_state"]
    both = orders.withColumn("close", known)
    at_close, in_end = (F.coalesce(F.col(f"{s}.status") != "canceled", F.lit(False)) for s in ("close", "final"))

    def revenue(side: str, valid: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(valid, F.col(f"{side}.total"))), F.lit(0)).cast("decimal(14,2)")

    return both.groupBy("store_id", "day").agg(
        F.count_if(at_close).alias("orders_at_close"), revenue("close", at_close).alias("revenue_at_close"),
        F.count_if(in_end).alias("orders_final"), revenue("final", in_end).alias("revenue_final"),
        F.count_if(in_end & ~at_close).alias("added"), F.count_if(at_close & ~in_end).alias("removed"))


def ingest_batch_stats(order_book: DataFrame, events: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store: usable polling events, distinct orders, and how many are new."""
    ev = usable(events, stores, ("polling",)).groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("_n"))
    known = order_book.select(*ORDER_KEY).withColumn("_known", F.lit(True))
    j = ev.join(known, ORDER_KEY, "left")
    return j.groupBy("store_id").agg(
        F.sum("_n").alias("events"),
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("new_orders"),
    ).withColumn("updated_orders", F.col("orders") - F.col("new_orders"))


def build_diners(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Per-store customers from the first version of each order, all statuses.

    Counters come from one aggregation per customer; the name and phone are
    those of the latest first version where each is not NULL.
    """
    ev = usable(events, stores, WEB_KINDS + ("pos",))
    is_pos = F.col("kind") == "pos"
    phones = v("$.customer.phone", "array<string>")
    phone = F.when(is_pos, F.when(F.size(phones) > 0, F.get(phones, 0))).otherwise(v("$.customer.phone"))
    versions = ev.select(
        "store_id", "order_id", "received_at", "event_id",
        F.when(is_pos, v("$.customer.id_customer")).otherwise(v("$.customer.id")).alias("customer_id"),
        v("$.customer.name").alias("name"),
        phone.alias("phone"),
        F.when(is_pos, money_or_zero("$.total_amount")).otherwise(money_or_zero("$.total")).alias("total"),
        instant(v("$.created_at")).alias("created_at"),
    )
    first = earliest_per_order(versions).where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    order = version_order()
    return first.groupBy("store_id", "customer_id").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), order)).alias("name"),
        F.max_by("phone", F.when(F.col("phone").isNotNull(), order)).alias("phone"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total").try_cast("decimal(12,2)").alias("total_spent"),
    )


def item_tree(spark: SparkSession, latest: DataFrame) -> DataFrame:
    """Every item node of each order's item tree, at any depth.

    Rows ``(store_id, order_id, line_path, depth, node)``: ``line_path`` joins
    0-based positions with '.', ``depth`` counts ancestors and ``node`` is the
    item as VARIANT. A recursive CTE expands one level per iteration until no
    item has children, so no nesting limit is assumed.
    """
    anchor = latest.select(
        *ORDER_KEY, F.posexplode(v("$.items", "array<variant>")).alias("pos", "node")
    ).select(*ORDER_KEY, F.col("pos").cast("string").alias("line_path"), F.lit(0).alias("depth"), "node")
    return spark.sql(
        """
        WITH RECURSIVE tree(store_id, order_id, line_path, depth, node) AS (
          SELECT store_id, order_id, line_path, depth, node FROM {anchor}
          UNION ALL
          SELECT t.store_id, t.order_id, concat(t.line_path, '.', CAST(c.pos AS STRING)), t.depth + 1, c.child
          FROM tree t
          LATERAL VIEW posexplode(try_variant_get(t.node, '$.items', 'array<variant>')) c AS pos, child
        )
        SELECT store_id, order_id, line_path, depth, node FROM tree
        """,
        anchor=anchor,
    )


def latest_web_orders(events: DataFrame, stores: DataFrame) -> DataFrame:
    """The latest usable web version (live or history) of each order."""
    return latest_per_order(usable(events, stores, WEB_KINDS))


def flatten_web_items(spark: SparkSession, events: DataFrame, stores: DataFrame) -> DataFrame:
    """One line per item and nested child of each web order's latest version."""
    return web_items(spark, latest_web_orders(events, stores))


def web_items(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One line per item and nested child of web order documents (``doc``)."""
    tree = item_tree(spark, docs)
    return tree.select(
        *ORDER_KEY, "line_path", F.col("depth").cast("int").alias("depth"),
        v("$.item_id", "string", "node").alias("item_id"),
        v("$.name", "string", "node").alias("name"),
        v("$.kind", "string", "node").alias("category"),
        v("$.quantity", "int", "node").alias("quantity"),
        v("$.unit_price", "decimal(12,2)", "node").alias("unit_price"),
        v("$.total_price", "decimal(12,2)", "node").alias("total"),
    )


def flatten_web_options(spark: SparkSession, events: DataFrame, stores: DataFrame) -> DataFrame:
    """Every add-on option of each web order's latest version."""
    return web_options(spark, latest_web_orders(events, stores))


def web_options(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every add-on option of every item, at any depth, of web order documents.
    The option's ``unit_price`` wins whenever the key is present, even as null;
    ``total_price`` only when it is absent."""
    tree = item_tree(spark, docs)
    opts = tree.select(
        *ORDER_KEY, "line_path", F.posexplode(v("$.options", "array<variant>", "node")).alias("position", "opt")
    )
    has_unit = F.try_variant_get("opt", "$.unit_price", "variant").isNotNull()
    price = F.when(has_unit, v("$.unit_price", "decimal(12,2)", "opt")).otherwise(v("$.total_price", "decimal(12,2)", "opt"))
    return opts.select(
        *ORDER_KEY, "line_path", F.col("position").cast("int").alias("position"),
        v("$.name", "string", "opt").alias("name"),
        v("$.quantity", "int", "opt").alias("quantity"),
        price.alias("price"),
    )


def pos_item_documents(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Per known sale, its earliest item document with a non-empty item list."""
    known = usable(events, stores, ("pos",)).select(*ORDER_KEY).distinct()
    docs = usable(events, stores, ("pos_items",)).where(F.size(v("$.items", "array<variant>")) > 0)
    docs = docs.join(known, ORDER_KEY, "left_semi")
    return earliest_per_order(docs)


def _kept_pos_items(docs: DataFrame) -> DataFrame:
    items = docs.select(*ORDER_KEY, F.posexplode(v("$.items", "array<variant>")).alias("pos", "item"))
    deleted = v("$.deleted", "string", "item")
    return items.where(deleted.isNull() | (deleted != "S"))


def flatten_pos_items(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Order lines of known sales from their earliest item document."""
    return pos_items(pos_item_documents(events, stores))


def pos_items(docs: DataFrame) -> DataFrame:
    """Order lines of POS item documents (``doc``), with deleted items dropped,
    quantity 0 or NULL as 1 and NULL price as 0."""
    items = _kept_pos_items(docs)
    qty = F.coalesce(F.nullif(v("$.quantity", "int", "item"), F.lit(0)), F.lit(1))
    price = F.coalesce(v("$.unit_price", "decimal(12,2)", "item"), F.lit(0).cast("decimal(12,2)"))
    return items.select(
        *ORDER_KEY, F.col("pos").cast("string").alias("line_path"), F.lit(0).alias("depth"),
        v("$.id_sale_item", "string", "item").alias("item_id"),
        v("$.desc_sale_item", "string", "item").alias("name"),
        F.lit(None).cast("string").alias("category"),
        qty.alias("quantity"), price.alias("unit_price"),
        (qty * price).try_cast("decimal(12,2)").alias("total"),
    )


def flatten_pos_options(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Add-on options of known sales from their earliest item document."""
    return pos_options(pos_item_documents(events, stores))


def pos_options(docs: DataFrame) -> DataFrame:
    """Kept choices of kept items of POS item documents as add-on options."""
    items = _kept_pos_items(docs)
    choices = items.select(
        *ORDER_KEY, F.col("pos").cast("string").alias("line_path"),
        F.posexplode(v("$.choices", "array<variant>", "item")).alias("position", "ch"),
    )
    deleted = v("$.deleted", "string", "ch")
    return choices.where(deleted.isNull() | (deleted != "S")).select(
        *ORDER_KEY, "line_path", F.col("position").cast("int").alias("position"),
        v("$.desc_sale_item_choice", "string", "ch").alias("name"),
        F.lit(1).alias("quantity"),
        F.coalesce(v("$.aditional_price", "decimal(12,2)", "ch"), F.lit(0).cast("decimal(12,2)")).alias("price"),
    )


def rebuild_order_lines(spark: SparkSession, events: DataFrame, stores: DataFrame) -> DataFrame:
    """Order lines rebuilt from the raw log alone: web stores from each order's
    latest live or history version, POS stores from each sale's earliest
    non-empty item document."""
    pos_stores = _platform(stores, True).select("store_id")
    web_ev = events.join(pos_stores, "store_id", "left_anti")
    pos_ev = events.join(pos_stores, "store_id", "left_semi")
    web = flatten_web_items(spark, web_ev, stores)
    pos = flatten_pos_items(pos_ev, stores)
    return web.select(*LINE_COLUMNS).unionByName(pos.select(*LINE_COLUMNS))


def rebuild_order_options(spark: SparkSession, events: DataFrame, stores: DataFrame) -> DataFrame:
    """Add-on options of the lines that :func:`rebuild_order_lines` gives."""
    pos_stores = _platform(stores, True).select("store_id")
    web = flatten_web_options(spark, events.join(pos_stores, "store_id", "left_anti"), stores)
    return web.unionByName(flatten_pos_options(events.join(pos_stores, "store_id", "left_semi"), stores))


def platform_events(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Events of each store's own feed: ``pos`` kinds of POS stores, web kinds of the others."""
    pos = stores.select("store_id", (F.coalesce("platform", F.lit("")) == "pos").alias("_pos"))
    return events.join(pos, "store_id").where(F.col("_pos") == F.col("kind").isin(*POS_KINDS)).drop("_pos")


def rebuild_diners(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Customers rebuilt from the raw log alone, each order counted once at its first version."""
    return build_diners(platform_events(events, stores), stores)


def added_by_backfill(order_book: DataFrame, order_lines: DataFrame, events: DataFrame, stores: DataFrame) -> DataFrame:
    """First history version of each order that is neither stored nor has stored lines."""
    known = order_book.select(*ORDER_KEY).union(order_lines.select(*ORDER_KEY))
    return earliest_per_order(usable(events, stores, ("backfill",))).join(known, ORDER_KEY, "left_anti")


def backfill_order_lines(spark: SparkSession, order_book: DataFrame, order_lines: DataFrame, events: DataFrame,
                         stores: DataFrame) -> DataFrame:
    """Stored lines as they are, and the lines of orders that a backfill adds. Once those
    orders are stored, a second run adds nothing."""
    added = web_items(spark, added_by_backfill(order_book, order_lines, events, stores))
    return order_lines.select(*LINE_COLUMNS).unionByName(added.select(*LINE_COLUMNS))


def audit_order_book(order_book: DataFrame, logged: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Stored orders against ``logged`` ones, per store and local month of creation: orders on
    both sides, on one side only, and how many differ in status or total."""
    a = order_differences(order_book, logged)
    both = F.col("stored") & F.col("in_log")

    def count(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, 1))

    zero = F.lit(0).cast("decimal(12,2)")
    gap = F.coalesce("log_total", zero) - F.coalesce("total", zero)
    return a.groupBy("store_id", month_start(local_date("created_at", tz)).alias("month")).agg(
        count(both).alias("matched"), count(~F.col("stored")).alias("missing"), count(~F.col("in_log")).alias("unlogged"),
        count(both & ~F.col("status").eqNullSafe(F.col("log_status"))).alias("status_differs"),
        count(both & ~F.col("total").eqNullSafe(F.col("log_total"))).alias("total_differs"),
        F.coalesce(F.sum(F.when(both, gap)), F.lit(0)).cast("decimal(14,2)").alias("total_gap"))


def order_differences(order_book: DataFrame, logged: DataFrame) -> DataFrame:
    """Every order of either side with both sides' status and total."""
    book = order_book.select(*ORDER_KEY, "status", "total", F.col("created_at").alias("_created"), F.lit(True).alias("_book"))
    log = logged.select(*ORDER_KEY, F.col("status").alias("log_status"), F.col("total").alias("log_total"),
                        F.col("created_at").alias("_log_created"), F.lit(True).alias("_log"))
    stored = F.col("_book").isNotNull()
    return book.join(log, ORDER_KEY, "full_outer").select(
        *ORDER_KEY, stored.alias("stored"), F.col("_log").isNotNull().alias("in_log"), "status", "log_status", "total",
        "log_total", F.when(stored, F.col("_created")).otherwise(F.col("_log_created")).alias("created_at"))
