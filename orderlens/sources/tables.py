"""Declared schemas of the stored tables and a lazy loader over a folder.

Tables are Parquet, one folder or file per table named ``<table>.parquet``.
Schemas are declared, never inferred, so a scan reads only the footer columns a
query projects and filters are pushed to the row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
COORD = T.DecimalType(10, 7)
PCT = T.DecimalType(5, 2)
QTY = T.DecimalType(10, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    # Raw log of every received payload (web orders, POS sales and items, chat).
    "feed_events": _schema(
        ("event_id", L), ("store_id", S), ("kind", S), ("payload", S), ("received_at", TS)
    ),
    # Current orders, one row per (store_id, order_id).
    "order_book": _schema(
        ("store_id", S), ("order_id", S), ("customer_id", S), ("status", S), ("order_type", S),
        ("channel", S), ("subtotal", MONEY), ("delivery_fee", MONEY), ("discount", MONEY),
        ("total", MONEY), ("payment_method", S), ("coupon", S), ("created_at", TS),
        ("completed_at", TS), ("cancel_reason", S), ("brand", S), ("unit", S),
        ("neighborhood", S), ("address_text", S), ("region", S), ("lat", COORD), ("lng", COORD),
    ),
    # Item lines; combo parents and their children are both rows.
    "order_lines": _schema(
        ("store_id", S), ("order_id", S), ("line_path", S), ("depth", I), ("item_id", S),
        ("name", S), ("category", S), ("quantity", I), ("unit_price", MONEY), ("total", MONEY),
    ),
    # Add-on options of item lines.
    "order_options": _schema(
        ("store_id", S), ("order_id", S), ("line_path", S), ("position", I), ("name", S),
        ("quantity", I), ("price", MONEY),
    ),
    # Stored customer counters per (store_id, customer_id).
    "diners": _schema(
        ("store_id", S), ("customer_id", S), ("name", S), ("phone", S), ("first_order_at", TS),
        ("last_order_at", TS), ("order_count", I), ("total_spent", MONEY),
    ),
    "stores": _schema(("store_id", S), ("brand", S), ("platform", S), ("unit", S)),
    "brand_rules": _schema(("pattern", S), ("brand", S)),
    "region_rules": _schema(("pattern", S), ("region", S)),
    "product_aliases": _schema(("alias", S), ("canonical", S)),
    "product_costs": _schema(("product", S), ("cost", MONEY), ("updated_at", TS)),
    "excluded_products": _schema(("product", S), ("excluded_at", TS)),
    "recipes": _schema(("product", S), ("ingredient", S), ("quantity", QTY), ("uom", S)),
    "channel_fees": _schema(("channel", S), ("commission_pct", PCT), ("updated_at", TS)),
    "invoices": _schema(
        ("invoice_id", L), ("supplier", S), ("number", S), ("issued_on", D), ("amount", MONEY),
        ("due_on", D), ("registered_at", TS),
    ),
    "suppliers": _schema(
        ("supplier", S), ("delivery_days", S), ("terms_days", I), ("monthly_amount", MONEY),
        ("category", S), ("updated_at", TS),
    ),
    "ingredient_stock": _schema(("ingredient", S), ("on_hand", T.DecimalType(12, 3)), ("updated_at", TS)),
    "ingredient_suppliers": _schema(("ingredient", S), ("supplier", S)),
    "ingredient_costs": _schema(("ingredient", S), ("unit_cost", MONEY), ("updated_at", TS)),
    "goals": _schema(("month", D), ("brand", S), ("amount", MONEY), ("updated_at", TS)),
    "pnl_config": _schema(("key", S), ("value", MONEY), ("updated_at", TS)),
    # POS code translations: field (status, type, channel), source code, shared value.
    "code_translations": _schema(("field", S), ("source", S), ("target", S)),
}


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).order_book``.

    Each table is read once per instance, so a job that uses a table twice
    shares one scan node and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._cache[name] = reader.parquet(self.path(name))
        return self._cache[name]

    def exists(self, name: str) -> bool:
        """Whether the table is stored under the folder (optional tables)."""
        try:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        except Exception:
            try:
                self.spark.read.parquet(self.path(name)).schema
                return True
            except Exception:
                return False
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)


def empty(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])
