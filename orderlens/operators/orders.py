"""Shared order predicates, scoping filters and filter-menu values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import MAX_SERVICE_MINUTES, MEASURABLE_STATUSES, MIN_SERVICE_MINUTES
from orderlens.functions.time import minutes_between


def is_valid() -> Column:
    """A valid order is not canceled; a NULL status is neither valid nor canceled."""
    return F.col("status") != "canceled"


def is_canceled() -> Column:
    return F.col("status") == "canceled"


def service_minutes() -> Column:
    return minutes_between("created_at", "completed_at")


def is_measurable() -> Column:
    """Final status, completion after creation and 1 to 180 minutes of service."""
    m = service_minutes()
    return (
        F.col("status").isin(*MEASURABLE_STATUSES)
        & (F.col("completed_at") > F.col("created_at"))
        & m.between(MIN_SERVICE_MINUTES, MAX_SERVICE_MINUTES)
    )


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def sum_if(value: str | Column, cond: Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(cond, v))


def scope(orders: DataFrame, brand: str | None = None, unit: str | None = None,
          channel: str | None = None) -> DataFrame:
    """Narrow orders by exact brand, unit and channel; ``None`` keeps every value."""
    for col, value in (("brand", brand), ("unit", unit), ("channel", channel)):
        if value is not None:
            orders = orders.where(F.col(col) == F.lit(value))
    return orders


def dimension_values(orders: DataFrame, hidden_units: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-NULL brands, channels and units, tagged by dimension."""
    stacked = orders.select(
        F.explode(
            F.array(
                F.struct(F.lit("brand").alias("dimension"), F.col("brand").alias("value")),
                F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("value")),
                F.struct(F.lit("unit").alias("dimension"), F.col("unit").alias("value")),
            )
        ).alias("d")
    ).select("d.dimension", "d.value")
    out = stacked.where(F.col("value").isNotNull()).distinct()
    if hidden_units:
        out = out.where(~((F.col("dimension") == "unit") & F.col("value").isin(*hidden_units)))
    return out


def top_k(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` runs as a per-partition top-k and a merge of ``k``
    rows per partition; the rank is then numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
