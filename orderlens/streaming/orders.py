"""Keep orders, lines, options and customers current from both feeds as a stream.

Spark's own keyed state does the merging. Stored orders, stored lines and feed events
become rows of one stream, which an aggregation reduces to one state per order: the stored
row, the first and latest version, the document that defines the lines, and the latest
address. Minima and maxima over version stamps need no order of arrival, so late, repeated
and reordered events and any split into micro-batches give the same states.

A micro-batch puts out only the orders it touched. ``foreachBatch`` stamps them with brand,
unit, address and region and appends them with their lines and options; nothing is ever
rewritten. Readers take the newest row of each order and the lines written with it, so a
repeated batch does no harm. Customers follow from the orders when they are read, which
keeps them equal for any split as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import ts_literal
from orderlens.operators import enrich
from orderlens.operators import ingest as ops
from orderlens.operators.ingest import LINE_COLUMNS, OPTION_COLUMNS, ORDER_COLUMNS, POS_MUTABLE, WEB_MUTABLE
from orderlens.sources import sinks
from orderlens.sources.feed import ORDER_KEY, ORDER_KINDS, WEB_KINDS, checked, pos_versions, usable, v, version_order, web_versions
from orderlens.sources.tables import SCHEMAS, Tables

CUSTOMER_KEY = ["store_id", "customer_id"]
#: What a version says of an order beyond its key.
FACTS = [*(c for c in ORDER_COLUMNS if c not in ORDER_KEY), "neighborhood", "name", "phone"]
#: Which write of an order, its lines and options is meant.
WRITE = ["batch", "attempt"]
BOOK = SCHEMAS["order_book"].fieldNames()
#: Where Spark keeps the states of orders: on disk, as those of many orders do not fit into memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STAMP = T.StructType([T.StructField("r", T.TimestampType()), T.StructField("e", T.LongType())])

#: Columns that stored orders carry besides those of the order book: whether a feed brought
#: the order, whether its lines come from the feed, and the customer facts of its first version.
EXTRA = {"brought": T.BooleanType(), "from_feed": T.BooleanType(), "first_ord": STAMP, "first_total": SCHEMAS["order_book"]["total"].dataType,
         "name": T.StringType(), "phone": T.StringType()}


def _schema(table: str, extra: dict[str, T.DataType] | None = None) -> T.StructType:
    kinds = (extra or {}) | {"batch": T.LongType(), "attempt": T.StringType()}
    return T.StructType([*SCHEMAS[table], *(T.StructField(name, kind) for name, kind in kinds.items())])


WRITTEN = {"order_book": _schema("order_book", EXTRA), "order_lines": _schema("order_lines"), "order_options": _schema("order_options")}


def _version(live: Column) -> Column:
    return F.when(live, F.struct(version_order().alias("ord"), *FACTS))


def event_facts(events: DataFrame, stores: DataFrame) -> list[DataFrame]:
    """What usable events say about orders. Versions and lines count from the feed of the
    store's own platform, addresses from any web document."""
    platform = stores.select("store_id", (F.coalesce("platform", F.lit("")) == "pos").alias("pos"))
    good = usable(events, stores, ORDER_KINDS).join(platform, "store_id")
    address = F.try_variant_get("doc", "$.delivery_address", "variant")
    located = F.when(F.try_variant_get(address, "$", "map<string,variant>").isNotNull(), F.to_json(address))
    phones = v("$.customer.phone", "array<string>")
    name = v("$.customer.name").alias("name")

    web = web_versions(good.where(F.col("kind").isin(*WEB_KINDS)), keep=[
        ((F.col("kind") == "polling") & ~F.col("pos")).alias("live"), located.alias("address"), "payload", name,
        v("$.customer.phone").alias("phone")]).withColumn("neighborhood", F.lit(None).cast("string"))
    sales = pos_versions(good.where((F.col("kind") == "pos") & F.col("pos")), stores, keep=[
        name, F.when(F.size(phones) > 0, F.get(phones, 0)).alias("phone")])
    items = good.where((F.col("kind") == "pos_items") & F.col("pos"))
    ord_ = version_order().alias("ord")
    return [
        web.where(F.col("live") | F.col("address").isNotNull()).select(
            *ORDER_KEY, "live", _version(F.col("live")).alias("version"), F.when(F.col("live"), F.struct(ord_, "payload")).alias("web_doc"),
            F.when(F.col("address").isNotNull(), F.struct(ord_, "address")).alias("address")),
        sales.select(*ORDER_KEY, F.lit(True).alias("live"), _version(F.lit(True)).alias("version")),
        items.select(*ORDER_KEY, F.lit(True).alias("live"),
                     F.when(F.size(v("$.items", "array<variant>")) > 0, F.struct(ord_, "payload")).alias("pos_doc")),
    ]


def order_states(events: DataFrame, order_book: DataFrame, order_lines: DataFrame, stores: DataFrame, received_until=None) -> DataFrame:
    """One row per order (or per event that is not due yet) with everything that decides its
    current values. Works on tables and on streams alike; a stream puts out changed rows.

    Events received after ``received_until`` come out as they are (``waiting``), and the row
    without an order key tells when the latest event arrived."""
    late = F.lit(False) if received_until is None else F.col("received_at") > ts_literal(received_until)
    due = events.where(~late)
    rows = [
        order_book.select(*ORDER_KEY, F.struct(*(c for c in BOOK if c not in ORDER_KEY)).alias("stored")),
        order_lines.select(*ORDER_KEY, F.lit(True).alias("has_lines"), F.col("name").alias("line_name")),
        *event_facts(due, stores),
        due.select(F.col("received_at").alias("arrived")),
    ]
    if received_until is not None:
        rows.append(events.where(late).select(F.col("event_id").alias("waiting_id"), F.struct(*SCHEMAS["feed_events"].fieldNames()).alias("waiting")))
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    if received_until is None:
        facts = facts.withColumns({"waiting_id": F.lit(None).cast("long"), "waiting": F.lit(None).cast(SCHEMAS["feed_events"])})
    return facts.groupBy(*ORDER_KEY, "waiting_id").agg(
        F.max("stored").alias("stored"), F.max("has_lines").alias("has_lines"), F.collect_set("line_name").alias("line_names"),
        F.max("live").alias("live"), F.min("version").alias("first"), F.max("version").alias("latest"), F.max("web_doc").alias("web_doc"),
        F.min("pos_doc").alias("pos_doc"), F.max("address").alias("address"), F.max("arrived").alias("arrived"), F.max("waiting").alias("waiting"))


def current_values(states: DataFrame, stores: DataFrame) -> DataFrame:
    """Order rows from their states, before enrichment. A known order keeps its stored values,
    a new one those of its first version, except what its platform lets later versions change."""
    platform = stores.select("store_id", (F.coalesce("platform", F.lit("")) == "pos").alias("pos"))
    orders = states.where(F.col("stored").isNotNull() | F.col("first").isNotNull()).join(platform, "store_id", "left")
    pos = F.coalesce("pos", F.lit(False))

    def value(c: str) -> Column:
        first = F.col("first")[c] if c in FACTS else F.lit(None)
        kept = F.when(F.col("stored").isNotNull(), F.col("stored")[c]).otherwise(first)
        if c not in WEB_MUTABLE + POS_MUTABLE:
            return kept
        changes = F.when(pos, F.lit(c in POS_MUTABLE)).otherwise(F.lit(c in WEB_MUTABLE))
        return F.when(F.col("latest").isNotNull() & changes, F.col("latest")[c]).otherwise(kept)

    document = F.when(~pos, F.col("web_doc")["payload"]).when(F.col("has_lines").isNull(), F.col("pos_doc")["payload"])
    return orders.select(
        *ORDER_KEY, *(value(c).cast(SCHEMAS["order_book"][c].dataType).alias(c) for c in BOOK if c not in ORDER_KEY),
        F.col("stored").isNull().alias("brought"), document.isNotNull().alias("from_feed"), F.col("first.ord").alias("first_ord"),
        F.col("first.total").alias("first_total"), "first.name", "first.phone", pos.alias("pos"), document.alias("document"),
        F.coalesce("live", F.lit(False)).alias("live"), "line_names", F.col("address.address").alias("address"))


def stamped(orders: DataFrame, lines: DataFrame, t: Tables) -> DataFrame:
    """``orders`` with brand, unit, address and region from the current rules on those that
    the store's own feed has sent; the others keep what they have."""
    live = orders.where("live")
    names = lines.select(*ORDER_KEY, "name").unionByName(
        live.where("NOT from_feed").select(*ORDER_KEY, F.explode("line_names").alias("name")))
    addresses = live.where("address IS NOT NULL").select(*ORDER_KEY, F.try_parse_json("address").alias("address"))
    stamps = enrich.stamp_orders(live, names, enrich.address_fields(addresses), t.stores, t.brand_rules, t.region_rules)
    stamps = stamps.select(*ORDER_KEY, F.struct(*enrich.STAMPED).alias("_stamp"))
    return orders.join(stamps, ORDER_KEY, "left").withColumns(
        {c: F.when(F.col("_stamp").isNotNull(), F.col(f"_stamp.{c}")).otherwise(F.col(c)) for c in enrich.STAMPED})


def write_changes(t: Tables, out: str, after_write: Callable[[int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: appends the orders of a batch of states under ``out``.

    Lines and options are written before the orders that refer to them, so that a reader
    never meets an order without its lines. The changed orders are stored for the length of
    the batch: every step reads only the columns that it needs of them, and none asks Spark to
    work out the states again."""
    def handle(states: DataFrame, batch_id: int) -> None:
        spark, attempt = states.sparkSession, uuid.uuid4().hex

        def write(df: DataFrame, table: str) -> DataFrame:
            schema, path = WRITTEN[table], f"{out}/{table}/batch={batch_id}/attempt={attempt}"
            df.select(*(f.name for f in schema if f.name not in WRITE)).write.parquet(path)
            return spark.read.schema(T.StructType([f for f in schema if f.name not in WRITE])).parquet(path)

        states = states.persist()
        states.where("waiting IS NOT NULL").select("waiting.*").write.mode("append").parquet(f"{out}/waiting")
        states.where("arrived IS NOT NULL").select(F.col("arrived").alias("received_at")).write.mode("append").parquet(f"{out}/arrivals")
        changes = f"{out}/changes/{attempt}"
        current_values(states, t.stores).write.parquet(changes)
        states.unpersist()
        orders = spark.read.parquet(changes)
        documents = orders.where("from_feed").select(*ORDER_KEY, "pos", F.try_parse_json("document").alias("doc"))
        web, sales = documents.where("NOT pos"), documents.where("pos")
        lines = write(ops.web_items(spark, web).select(*LINE_COLUMNS).unionByName(ops.pos_items(sales).select(*LINE_COLUMNS)), "order_lines")
        write(ops.web_options(spark, web).select(*OPTION_COLUMNS).unionByName(ops.pos_options(sales).select(*OPTION_COLUMNS)), "order_options")
        write(stamped(orders, lines, t), "order_book")
        sinks.remove_folder(spark, changes)
        if after_write is not None:
            after_write(batch_id)

    return handle


def apply_events(t: Tables, events: DataFrame, out: str, batch_id: int = 0) -> None:
    """Apply a table of events to the stored tables in one go, as the stream would."""
    write_changes(t, out)(order_states(events, t.order_book, t.order_lines, t.stores), batch_id)


def _files(spark: SparkSession, table: str, path: str, most: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", most) if most else reader).parquet(path)


def start_order_stream(t: Tables, landing: str, out: str, max_files_per_trigger: int | None = None, available_now: bool = True,
                       received_until=None, after_write: Callable[[int], None] | None = None):
    """Start the order stream over Parquet files of raw events in ``landing``. It begins with
    the stored orders and lines of ``t`` and keeps its checkpoint under ``out``. The states are
    kept in RocksDB unless the session names another state store.

    Events received after ``received_until`` wait under ``out``; later runs read them again."""
    spark = t.spark
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ON_DISK)
    events = _files(spark, "feed_events", landing, max_files_per_trigger)
    if received_until is not None:
        sinks.make_folder(spark, f"{out}/waiting")
        events = events.unionByName(_files(spark, "feed_events", f"{out}/waiting"))
    # Patterns, so that a table is found as one file and as a folder of files.
    stored = [_files(spark, name, f"{t.root}/{name}.parque[t]") for name in ("order_book", "order_lines")]
    states = order_states(events, *stored, t.stores, received_until)
    writer = states.writeStream.outputMode("update").foreachBatch(write_changes(t, out, after_write)).option(
        "checkpointLocation", f"{out}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def rejected(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Unusable events with the reason."""
    return checked(events, stores).where("reason IS NOT NULL").select("event_id", "store_id", "kind", "reason", "received_at", "received_date")


def start_raw_log(spark: SparkSession, stores: DataFrame, landing: str, log: str, rejects: str, checkpoint: str, tz: str = DEFAULT_TZ) -> list:
    """Start the streams that keep every payload verbatim in ``log``, by local arrival date, and
    unusable events with their reason in ``rejects``. Spark's file sink writes each event once."""
    events = _files(spark, "feed_events", landing)
    log_rows = sinks.with_received_date(events, tz)
    return [df.writeStream.format("parquet").partitionBy("received_date").option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(availableNow=True).start(path)
            for name, df, path in (("log", log_rows, log), ("rejects", rejected(log_rows, stores), rejects))]


def _written(spark: SparkSession, out: str, table: str) -> DataFrame:
    return spark.read.schema(WRITTEN[table]).option("basePath", f"{out}/{table}").parquet(f"{out}/{table}")


def newest_orders(spark: SparkSession, out: str) -> DataFrame:
    """The newest row of every order that the stream has written."""
    write = F.struct(*WRITE)
    rows = _written(spark, out, "order_book")
    return rows.groupBy(*ORDER_KEY).agg(F.max_by(F.struct(*(c for c in rows.columns if c not in ORDER_KEY)), write).alias("_row")).select(
        *ORDER_KEY, "_row.*")


def current(t: Tables, out: str, table: str = "order_book") -> DataFrame:
    """Current rows of ``order_book``, ``order_lines``, ``order_options`` or ``diners``."""
    orders = newest_orders(t.spark, out)
    columns = SCHEMAS[table].fieldNames()
    if table == "order_book":
        return orders.select(*columns)
    if table == "diners":
        return current_customers(t.diners, orders).select(*columns)
    sent = orders.where("from_feed")
    rows = _written(t.spark, out, table).join(sent.select(*ORDER_KEY, *WRITE), [*ORDER_KEY, *WRITE], "left_semi").select(*columns)
    if table == "order_options":
        return rows
    return rows.unionByName(t.order_lines.join(sent.select(*ORDER_KEY), ORDER_KEY, "left_anti").select(*columns))


def current_customers(diners: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored customers plus the orders that the feeds brought, each counted once at its first
    version. A name or phone that no version gives stays as stored."""
    def last(c: str) -> Column:
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("first_ord"))).alias(f"_{c}")

    new = orders.where("brought AND customer_id <> ''").groupBy(*CUSTOMER_KEY).agg(
        F.count("*").alias("_n"), F.sum("first_total").alias("_total"), F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"), last("name"), last("phone"))
    schema, zero = SCHEMAS["diners"], F.lit(0)
    return diners.join(new, CUSTOMER_KEY, "full_outer").select(
        *CUSTOMER_KEY, F.coalesce("_name", "name").alias("name"), F.coalesce("_phone", "phone").alias("phone"),
        F.least("first_order_at", "_first").alias("first_order_at"), F.greatest("last_order_at", "_last").alias("last_order_at"),
        F.when(F.col("_n").isNull(), F.col("order_count")).otherwise(F.coalesce("order_count", zero) + F.col("_n")).cast(
            schema["order_count"].dataType).alias("order_count"),
        F.when(F.col("_n").isNull(), F.col("total_spent")).otherwise(F.coalesce("total_spent", zero) + F.col("_total")).try_cast(
            schema["total_spent"].dataType).alias("total_spent"))


def latest_arrival(spark: SparkSession, out: str) -> DataFrame:
    """One row: when the last event that the stream has read arrived (``received_at``)."""
    return spark.read.schema("received_at timestamp").parquet(f"{out}/arrivals").agg(F.max("received_at").alias("received_at"))
