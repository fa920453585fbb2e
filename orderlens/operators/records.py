"""Records that mean the same: customers of several stores, and spellings of a product."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import fold, name_key
from orderlens.functions.time import ts_literal
from orderlens.operators.orders import is_valid

CUSTOMER = ["store_id", "customer_id"]
COUNTRY_CODE = "55"


def phone_number(phone: str) -> F.Column:
    """Area code and number of a phone as typed, without the country code; NULL if the digits
    are no full number."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.when(F.length(digits).isin(12, 13) & digits.startswith(COUNTRY_CODE), F.substring(digits, len(COUNTRY_CODE) + 1, 11)).otherwise(digits)
    return F.when(F.length(national).isin(10, 11), national)


def link_customers(diners: DataFrame, orders: DataFrame, stores: DataFrame, as_of: datetime) -> DataFrame:
    """Each customer record with the person it belongs to - records with one phone number, in
    any store, are one person - and that person's records, brands, valid orders and spend up
    to ``as_of``.

    Orders are summed per record and records per number before they are joined, so a number
    that very many records share costs one row per record, not one per pair.
    """
    worth = orders.where(is_valid() & (F.col("created_at") <= ts_literal(as_of))).groupBy(*CUSTOMER).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("total"), F.lit(0)).alias("spend"))
    brands = stores.select("store_id", "brand")
    records = diners.select(*CUSTOMER, phone_number("phone").alias("number")).join(worth, CUSTOMER, "left").join(brands, "store_id", "left")
    people = records.where("number IS NOT NULL").groupBy("number").agg(
        F.min(F.struct(*CUSTOMER)).alias("first"), F.count("*").alias("_records"), F.count_distinct("brand").alias("_brands"),
        F.sum("orders").alias("_orders"), F.sum("spend").alias("_spend"))
    alone = F.col("number").isNull()

    def of_person(together: str, single: F.Column) -> F.Column:
        return F.coalesce(F.when(alone, single).otherwise(F.col(together)), F.lit(0))

    return records.join(people, "number", "left").select(
        *CUSTOMER, F.concat_ws("/", F.coalesce("first.store_id", "store_id"), F.coalesce("first.customer_id", "customer_id")).alias("person"),
        of_person("_records", F.lit(1)).cast("long").alias("records"), of_person("_brands", F.col("brand").isNotNull().cast("long")).alias("brands"),
        of_person("_orders", F.col("orders")).alias("orders"), of_person("_spend", F.col("spend")).cast("decimal(14,2)").alias("spend"))


def suggest_aliases(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Product names that differ from a more frequent product key only in accents or spaces:
    the name (``alias``), that key (``canonical``) and the name's lines. Once they are in the
    alias table, nothing is left to suggest."""
    named = lines.where(F.col("name").isNotNull()).groupBy(name_key("name").alias("alias")).agg(F.count("*").alias("lines"))
    keyed = named.join(aliases.select("alias", "canonical"), "alias", "left").withColumn("key", F.coalesce("canonical", "alias")).drop("canonical")
    keys = keyed.groupBy("key").agg(F.sum("lines").alias("_lines")).withColumn("same", F.replace(fold("key"), F.lit(" "), F.lit("")))
    proper = keys.groupBy("same").agg(F.min(F.struct((-F.col("_lines")).alias("n"), "key")).alias("best")).select("same", F.col("best.key").alias("canonical"))
    better = keys.join(proper, "same").where("key <> canonical").select("key", "canonical")
    return keyed.join(better, "key").select("alias", "canonical", "lines")
