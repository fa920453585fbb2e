"""Table maintenance as change sets: validation, upserts, insert-if-absent,
deletes and partial updates. Each takes a table and a change DataFrame and
returns the new table; the caller writes it (see :mod:`orderlens.sources.sinks`).

A change set is a batch of edits; when several changes hit one key, the last
one by ``change_seq`` wins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import ALL_SCOPE, DEFAULT_TZ
from orderlens.functions.time import date_literal, local_today, ts_literal

# Change-set rows: target table, key text, value text and, for goals, the month.
CHANGE_SCHEMA = "change_seq long, target string, key string, value string, month date"

# Changes of one block when new rows are numbered.
NUMBERED_TOGETHER = 100_000

# Settings of the profit and loss statement accepted by validation.
PNL_KEYS = ("tax_pct", "delivery_cost")


def parse_number(text: Column) -> Column:
    """A number typed by a person: outer spaces and a decimal comma allowed. Texts such
    as ``NaN`` or ``Infinity`` are no numbers."""
    number = F.regexp_replace(F.trim(text), ",", ".").try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def validate_changes(changes: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Normalise keys and numbers of a change set and give each change the
    reason it is rejected under its target's rule (NULL when accepted)."""
    t = F.col("target")
    raw_key = F.trim(F.col("key"))
    key = (
        F.when(t == "product_costs", F.lower(raw_key))
        .when((t == "goals") & (F.coalesce(raw_key, F.lit("")) == ""), F.lit(ALL_SCOPE))
        .otherwise(raw_key)
    )
    num = parse_number(F.col("value"))
    current_month = date_literal(local_today(as_of, tz).replace(day=1))
    in_range = (
        F.when(t.isin("product_costs", "ingredient_costs"), num >= 0)
        .when(t == "channel_fees", num.between(0, 60))
        .when(t == "pnl_config", num >= 0)
        .when(t.isin("goals", "invoices"), num > 0)
        .when(t == "ingredient_stock", F.lit(True))
    )
    known = t.isin("product_costs", "channel_fees", "pnl_config", "goals", "ingredient_stock",
                   "ingredient_costs", "ingredient_suppliers", "invoices")
    reason = (
        F.when(~known | t.isNull(), F.lit("unknown_target"))
        .when(F.coalesce(key, F.lit("")) == "", F.lit("empty_key"))
        .when((t == "pnl_config") & ~key.isin(*PNL_KEYS), F.lit("unknown_key"))
        .when((t == "ingredient_suppliers") & (F.coalesce(F.trim("value"), F.lit("")) == ""), F.lit("empty_supplier"))
        .when((t != "ingredient_suppliers") & num.isNull(), F.lit("not_a_number"))
        .when((t != "ingredient_suppliers") & ~in_range, F.lit("out_of_range"))
        .when((t == "goals") & (F.coalesce(F.trunc("month", "month"), current_month) != current_month), F.lit("wrong_month"))
    )
    return changes.select(
        "change_seq", "target", key.alias("key"),
        F.when(t == "ingredient_suppliers", F.lit(None).cast("double")).otherwise(num).alias("number"),
        F.when(t == "ingredient_suppliers", F.trim("value")).alias("text"),
        reason.alias("reason"), reason.isNull().alias("accepted"),
    )


def last_change(changes: DataFrame, keys: list[str], seq: str = "change_seq") -> DataFrame:
    """The last change per key by ``seq``."""
    w = Window.partitionBy(*keys).orderBy(F.col(seq).desc())
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(table: DataFrame, changes: DataFrame, keys: list[str], stamp: str | None = None,
           as_of: datetime | None = None) -> DataFrame:
    """Insert or overwrite rows by ``keys``; changed rows get ``stamp`` = ``as_of``."""
    ch = changes
    if "change_seq" in ch.columns:
        ch = last_change(ch, keys).drop("change_seq")
    if stamp is not None:
        ch = ch.withColumn(stamp, ts_literal(as_of))
    kept = table.join(ch.select(*keys), keys, "left_anti")
    return kept.unionByName(ch.select(*table.columns))


def exclude_products(excluded: DataFrame, requests: DataFrame) -> DataFrame:
    """Insert products into the exclusion list if absent, keeping the first
    exclusion time; listed newest first."""
    both = excluded.select("product", "excluded_at").unionByName(requests.select("product", "excluded_at"))
    return both.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.min("excluded_at").alias("excluded_at")
    ).orderBy(F.col("excluded_at").desc(), "product")


def delete_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``table`` whose key is not in ``keys``; unknown keys change nothing."""
    return table.join(keys.select(*on).distinct(), on, "left_anti")


def upsert_invoices(invoices: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert invoices on supplier and number as exact text, keeping the id.

    A NULL number never matches (plain equality, not null-safe), so such an
    invoice is always appended. Of several changes for one new supplier and number
    the last one counts. New invoices get ids above the current maximum
    and ``registered_at`` = ``as_of``, in order of their change. Each block of the change
    sequence is numbered by itself and starts after the sizes of the blocks before it.
    """
    ch = changes.withColumn("_seq", F.col("change_seq"))
    inv = invoices.alias("i")
    matched = ch.alias("c").join(
        inv, (F.col("c.supplier") == F.col("i.supplier")) & (F.col("c.number") == F.col("i.number")), "inner"
    ).select(
        F.col("i.invoice_id"), F.col("i.supplier"), F.col("i.number"), F.col("c.issued_on"), F.col("c.amount"),
        F.col("c.due_on"), F.col("i.registered_at"), F.col("c._seq"),
    )
    updated = last_change(matched, ["invoice_id"], "_seq").drop("_seq")
    unmatched = ch.alias("c").join(
        inv, (F.col("c.supplier") == F.col("i.supplier")) & (F.col("c.number") == F.col("i.number")), "left_anti"
    )
    numbered = F.col("number").isNotNull()
    unmatched = last_change(unmatched.where(numbered), ["supplier", "number"], "_seq").unionByName(unmatched.where(~numbered))
    top = invoices.select(F.coalesce(F.max("invoice_id"), F.lit(0))).scalar()
    blocks = unmatched.withColumn("_block", F.floor(F.col("_seq") / NUMBERED_TOGETHER))
    sizes = blocks.groupBy("_block").agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("_block").orderBy("_seq", "supplier", "number"))
    new = blocks.withColumn("_n", within).join(sizes.select("_block", before.alias("_before")), "_block").select(
        (top + F.col("_before") + F.col("_n")).cast("long").alias("invoice_id"), "supplier", "number", "issued_on", "amount", "due_on",
        ts_literal(as_of).alias("registered_at"),
    )
    kept = invoices.join(updated.select("invoice_id"), "invoice_id", "left_anti")
    return kept.unionByName(updated).unionByName(new)


SUPPLIER_NUMBERS = {"terms_days": "int", "monthly_amount": "decimal(12,2)"}
SUPPLIER_TEXTS = ("delivery_days", "category")


def patch_suppliers(suppliers: DataFrame, changes: DataFrame) -> DataFrame:
    """Update only the given fields of existing suppliers; numbers that do not
    parse are ignored and unknown suppliers are never inserted."""
    ch = last_change(changes, ["supplier"])
    c = ch.select("supplier", *[F.col(x).alias(f"_c_{x}") for x in (*SUPPLIER_TEXTS, *SUPPLIER_NUMBERS)])
    j = suppliers.join(c, "supplier", "left")
    cols = []
    for col in suppliers.columns:
        if col in SUPPLIER_NUMBERS:
            cols.append(F.coalesce(parse_number(F.col(f"_c_{col}")).try_cast(SUPPLIER_NUMBERS[col]), F.col(col)).alias(col))
        elif col in SUPPLIER_TEXTS:
            cols.append(F.coalesce(F.nullif(F.trim(F.col(f"_c_{col}")), F.lit("")), F.col(col)).alias(col))
        else:
            cols.append(F.col(col))
    return j.select(*cols)
