"""Enrichment: brand, address, region and unit of stored orders, coverage
audits, and recipe derivation for combos and mirrored products.

Pattern rules are matched against distinct strings only: item names are
de-duplicated before the rule test, then joined back on the exact name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import blank_to_null, rule_matches
from orderlens.sources.feed import ORDER_KEY, WEB_KINDS, latest_per_order, usable, v

# Lines merged into every combo recipe after its base product's lines:
# (ingredient, quantity, unit of measure) - fries, a fry wrapper and a drink.
COMBO_EXTRAS = [
    ("batata congelada", "0.100", "kg"),
    ("embalagem batata", "1.000", "un"),
    ("refrigerante lata", "1.000", "un"),
]
QTY = "decimal(10,3)"


def classify_brand(orders: DataFrame, lines: DataFrame, rules: DataFrame, stores: DataFrame) -> DataFrame:
    """Brand per order: the rule brand of the longest pattern matched by any of
    its item names (ties: smallest brand, then pattern), else the store's brand."""
    names = lines.select("name").where(F.col("name").isNotNull())
    best_name = rule_matches(names, "name", rules, "brand", tie="value")
    per_order = (
        lines.select(*ORDER_KEY, "name")
        .join(best_name, "name", "inner")
        .groupBy(*ORDER_KEY)
        .agg(F.min(F.struct((-F.col("pattern_len")).alias("n"), F.col("brand").alias("b"), F.col("pattern").alias("p"))).alias("_r"))
        .select(*ORDER_KEY, F.col("_r.b").alias("_rule_brand"))
    )
    s = stores.select("store_id", F.col("brand").alias("_store_brand"))
    o = orders.select(*ORDER_KEY)
    return o.join(per_order, ORDER_KEY, "left").join(s, "store_id", "left").select(
        *ORDER_KEY, F.coalesce("_rule_brand", "_store_brand").alias("brand")
    )


def classify_region(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Region per order with an address: the longest matching pattern (ties:
    smallest pattern); no match gives NULL."""
    o = orders.select(*ORDER_KEY, "address_text").where(F.col("address_text").isNotNull())
    best = rule_matches(o.select("address_text"), "address_text", rules, "region", tie="pattern")
    return o.join(best.select("address_text", "region"), "address_text", "left").select(*ORDER_KEY, "region")


def assign_unit(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Fill only NULL units, from the store's unit."""
    s = stores.select("store_id", F.col("unit").alias("_store_unit"))
    return orders.select(*ORDER_KEY, "unit").join(s, "store_id", "left").select(
        *ORDER_KEY, F.coalesce("unit", "_store_unit").alias("unit")
    )


def extract_address(orders: DataFrame, events: DataFrame, stores: DataFrame) -> DataFrame:
    """Address of each stored order from its latest web payload that has one.

    A field that does not parse becomes NULL on its own; the order is kept.
    """
    latest = latest_per_order(with_address(usable(events, stores, WEB_KINDS)))
    return address_fields(latest.join(orders.select(*ORDER_KEY), ORDER_KEY, "left_semi"))


def with_address(events: DataFrame) -> DataFrame:
    """Parsed web events that hold a delivery address, which is added as ``address``."""
    ev = events.withColumn("address", F.try_variant_get("doc", "$.delivery_address", "variant"))
    return ev.where(F.try_variant_get("address", "$", "map<string,variant>").isNotNull())


def address_fields(addresses: DataFrame) -> DataFrame:
    parts = [v(f"$.{p}", "string", "address") for p in ("street", "complement", "reference", "neighborhood")]
    return addresses.select(
        *ORDER_KEY,
        blank_to_null(v("$.neighborhood", "string", "address")).alias("neighborhood"),
        F.trim(F.concat_ws(" ", *parts)).alias("address_text"),
        v("$.latitude", "decimal(10,7)", "address").alias("lat"),
        v("$.longitude", "decimal(10,7)", "address").alias("lng"),
    )


ADDRESS = ["neighborhood", "address_text", "lat", "lng"]
STAMPED = ["brand", "unit", "neighborhood", "address_text", "region", "lat", "lng"]


def enrich_orders(orders: DataFrame, lines: DataFrame, events: DataFrame, stores: DataFrame,
                  brand_rules: DataFrame, region_rules: DataFrame) -> DataFrame:
    """Brand, address fields, region and unit of every stored order, set-wise."""
    return stamp_orders(orders, lines, extract_address(orders, events, stores), stores, brand_rules, region_rules)


def stamp_orders(orders: DataFrame, lines: DataFrame, addresses: DataFrame, stores: DataFrame,
                 brand_rules: DataFrame, region_rules: DataFrame) -> DataFrame:
    """As :func:`enrich_orders`, with the address fields of orders given. Orders without
    any keep their own."""
    found = addresses.select(*ORDER_KEY, F.struct(*ADDRESS).alias("_found"))
    picked = orders.select(*ORDER_KEY, "unit", *ADDRESS).join(found, ORDER_KEY, "left").select(
        *ORDER_KEY, "unit",
        *[F.when(F.col("_found").isNotNull(), F.col(f"_found.{c}")).otherwise(F.col(c)).alias(c) for c in ADDRESS])
    texts = picked.select("address_text").where(F.col("address_text").isNotNull())
    regions = rule_matches(texts, "address_text", region_rules, "region", tie="pattern").select("address_text", "region")
    units = stores.select("store_id", F.col("unit").alias("_store_unit"))
    return (
        picked.join(regions, "address_text", "left").join(units, "store_id", "left")
        .withColumn("unit", F.coalesce("unit", "_store_unit"))
        .join(classify_brand(orders, lines, brand_rules, stores), ORDER_KEY, "left")
        .select(*ORDER_KEY, *STAMPED)
    )


def unmapped_addresses(orders: DataFrame, k: int = 25, prefix_len: int = 70) -> DataFrame:
    """The ``k`` most frequent address prefixes of delivery orders with no region."""
    cand = orders.where(
        (F.col("order_type") == "delivery") & F.col("region").isNull() & F.col("address_text").isNotNull()
    )
    g = cand.groupBy(F.substring("address_text", 1, prefix_len).alias("prefix")).agg(F.count(F.lit(1)).alias("orders"))
    top = g.orderBy(F.col("orders").desc(), "prefix").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("orders").desc(), "prefix")))


def enrichment_audit(orders: DataFrame, top_neighborhoods: int = 12, top_regions: int = 20) -> DataFrame:
    """Orders per brand (with revenue) and unit, and deliveries per neighborhood
    and region (top ones), NULL buckets included; all statuses."""
    delivery = orders.where(F.col("order_type") == "delivery")
    brand = orders.groupBy(F.col("brand").alias("value")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(12,2)").alias("revenue")
    ).withColumn("dimension", F.lit("brand")).withColumn("_k", F.lit(None).cast("int"))
    unit = orders.groupBy(F.col("unit").alias("value")).agg(F.count(F.lit(1)).alias("orders")).select(
        F.lit("unit").alias("dimension"), "value", "orders", F.lit(None).cast("int").alias("_k")
    )
    nb = delivery.groupBy(F.col("neighborhood").alias("value")).agg(F.count(F.lit(1)).alias("orders")).select(
        F.lit("neighborhood").alias("dimension"), "value", "orders", F.lit(top_neighborhoods).alias("_k")
    )
    rg = delivery.groupBy(F.col("region").alias("value")).agg(F.count(F.lit(1)).alias("orders")).select(
        F.lit("region").alias("dimension"), "value", "orders", F.lit(top_regions).alias("_k")
    )
    counts = unit.unionByName(nb).unionByName(rg).withColumn("revenue", F.lit(None).cast("decimal(12,2)"))
    allrows = brand.select("dimension", "value", "orders", "revenue", "_k").unionByName(counts)
    w = Window.partitionBy("dimension").orderBy(F.col("orders").desc(), F.col("value").asc_nulls_last())
    ranked = allrows.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_k").isNull() | (F.col("_r") <= F.col("_k"))).select("dimension", "value", "orders", "revenue")


def _merge_recipe_lines(recipes: DataFrame, merged: DataFrame) -> DataFrame:
    """Upsert recipe lines: ``merged`` rows (product, ingredient, quantity, uom,
    priority >= 1) are applied in priority order over the stored rows; an
    existing (product, ingredient) takes the later quantity and keeps its unit."""
    stored = recipes.select("product", "ingredient", "quantity", "uom", F.lit(0).alias("priority"))
    allrows = stored.unionByName(merged.select("product", "ingredient", "quantity", "uom", "priority"))
    return allrows.groupBy("product", "ingredient").agg(
        F.max_by("quantity", "priority").cast(QTY).alias("quantity"),
        F.min_by("uom", "priority").alias("uom"),
    )


def compose_combos(recipes: DataFrame, combos: DataFrame, extras: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Combo recipes: each combo takes its base product's recipe lines, then the
    ``extras`` lines, merged into the recipe table.

    ``combos`` holds (combo, base); the extras default to :data:`COMBO_EXTRAS`.
    """
    extras = COMBO_EXTRAS if extras is None else extras
    c = combos.select(F.col("combo").alias("product"), F.col("base"))
    base_lines = c.join(recipes.select(F.col("product").alias("base"), "ingredient", "quantity", "uom"), "base").select(
        "product", "ingredient", "quantity", "uom", F.lit(1).alias("priority")
    )
    extra = F.array(*[
        F.struct(F.lit(ing).alias("ingredient"), F.lit(qty).cast(QTY).alias("quantity"),
                 F.lit(uom).alias("uom"), F.lit(i + 2).alias("priority"))
        for i, (ing, qty, uom) in enumerate(extras)
    ])
    extra_lines = c.select("product", F.explode(extra).alias("x")).select("product", "x.*")
    return _merge_recipe_lines(recipes, base_lines.unionByName(extra_lines))


def mirror_recipes(recipes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Copy each source product's recipe onto its target with the same upsert
    rule; sources are read before any mirroring. ``pairs`` holds (target, source)."""
    src = recipes.select(F.col("product").alias("source"), "ingredient", "quantity", "uom")
    lines = pairs.join(src, "source").select(
        F.col("target").alias("product"), "ingredient", "quantity", "uom", F.lit(1).alias("priority")
    )
    return _merge_recipe_lines(recipes, lines)


def catalog_stats(recipes: DataFrame, costs: DataFrame) -> DataFrame:
    """Products with a recipe, recipe lines and costed products."""
    r = recipes.agg(F.count_distinct("product").alias("products_with_recipe"), F.count(F.lit(1)).alias("recipe_lines"))
    return r.select("*", costs.select(F.count(F.lit(1))).scalar().alias("costed_products"))
