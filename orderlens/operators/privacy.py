"""Erasing the personal data of customers who ask for it.

Requests are rows (store_id, customer_id). Names, phones and addresses go; ids,
amounts, times and areas stay, so every sales figure is the same afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.feed import WEB_KINDS, parse, v

CUSTOMER = ["store_id", "customer_id"]


def _fields(path: str) -> Column:
    return v(path, "map<string,variant>")


def _without(fields: Column, *names: str) -> Column:
    return F.map_filter(fields, lambda key, _: ~key.isin(*names))


def _cleared_payload() -> Column:
    """The document without customer.name and customer.phone, and for web kinds without delivery_address."""
    top = F.when(F.col("kind").isin(*WEB_KINDS), _without(_fields("$"), "customer", "delivery_address")).otherwise(
        _without(_fields("$"), "customer"))
    customer = F.to_variant_object(_without(_fields("$.customer"), "name", "phone"))
    return F.to_json(F.to_variant_object(F.map_concat(top, F.create_map(F.lit("customer"), customer))))


def _held(path: str) -> Column:
    """Whether the document has a value other than null at ``path``."""
    value = v(path, "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def _marked(rows: DataFrame, requests: DataFrame, customer: Column, row: Column) -> DataFrame:
    """``rows`` with ``erased``: the row's ``customer`` of its store is requested.

    Rows without a customer match nothing; ``row``, a number of their own, spreads them over the tasks.
    """
    asked = requests.select(*CUSTOMER).distinct().select(
        F.col("store_id").alias("_store"), F.col("customer_id").alias("_id"), F.lit(0).cast("long").alias("_none"))
    keyed = rows.withColumn("_customer", customer).withColumn("_spread", F.when(F.col("_customer").isNull(), row).otherwise(F.lit(0)))
    same = (F.col("store_id") == F.col("_store")) & (F.col("_customer") == F.col("_id")) & (F.col("_spread") == F.col("_none"))
    return keyed.join(asked, same, "left").withColumn("erased", F.col("_id").isNotNull()).drop(
        "_store", "_id", "_none", "_customer", "_spread")


def forget_in_log(events: DataFrame, requests: DataFrame) -> DataFrame:
    """The raw log after the erasure, each event with ``erased``: it belongs to a requested customer.

    Only payloads that still hold something to erase are written anew, so a second run changes
    none. All other payloads, unreadable ones included, stay as they were received.
    """
    web = F.col("kind").isin(*WEB_KINDS)
    customer = F.when(web, v("$.customer.id")).when(F.col("kind") == "pos", v("$.customer.id_customer"))
    marked = _marked(parse(events), requests, F.when(F.col("is_object"), customer), F.col("event_id"))
    personal = _held("$.customer.name") | _held("$.customer.phone") | (web & _held("$.delivery_address"))
    return marked.select(
        "event_id", "store_id", "kind",
        F.when(F.col("erased") & personal, _cleared_payload()).otherwise(F.col("payload")).alias("payload"),
        "received_at", "erased")


def unreadable(events: DataFrame) -> DataFrame:
    """Events whose payload is no JSON object. They may still hold personal data, so a person has to look."""
    return parse(events).where(~F.coalesce("is_object", F.lit(False))).select(*events.columns)


def forget_columns(rows: DataFrame, requests: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows with ``columns`` cleared where the customer is requested; all else stays."""
    marked = _marked(rows, requests, F.col("customer_id"), F.xxhash64(*rows.columns))
    return marked.select(*[F.when(~F.col("erased"), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])
