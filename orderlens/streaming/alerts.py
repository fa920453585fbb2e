"""Re-evaluate the anomaly monitor as orders arrive, and on a clock.

The order stream (:mod:`orderlens.streaming.orders`) calls :func:`evaluate` after every
batch. Silence is an alert about data that does *not* arrive, so a second stream ticks on a
schedule and evaluates the monitor even when no file lands.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import ts_literal
from orderlens.operators import monitor
from orderlens.sources import sinks
from orderlens.sources.tables import Tables
from orderlens.streaming.orders import current, latest_arrival

ALERTS = "rule string, level string, status string, evaluated_at timestamp"


def alerts_at(t: Tables, out: str, clock: datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Alert rows over the stream's current orders and latest arrival at ``clock``."""
    orders = current(t, out)
    row = monitor.baselines_row(
        monitor.volume_baseline(orders, clock, tz),
        monitor.last_hour_baseline(orders, clock, tz),
        monitor.feed_freshness(latest_arrival(t.spark, out), clock),
        monitor.service_time_baseline(orders, clock, tz),
    )
    return monitor.anomaly_alerts(row)


def evaluate(t: Tables, out: str, clock: Callable[[], datetime], tz: str = DEFAULT_TZ) -> None:
    """Append the alerts at ``clock()`` to ``out/alerts``, once the stream has written orders."""
    if sinks.exists(t.spark, f"{out}/order_book"):
        now = clock()
        alerts_at(t, out, now, tz).withColumn("evaluated_at", ts_literal(now)).write.mode("append").parquet(f"{out}/alerts")


def latest_alerts(t: Tables, out: str) -> DataFrame:
    """The alerts of the last evaluation. A repeated one at the same instant adds no rows."""
    alerts = t.spark.read.schema(ALERTS).parquet(f"{out}/alerts")
    last = alerts.select(F.max("evaluated_at")).scalar()
    return alerts.where(F.col("evaluated_at") == last).select("rule", "level", "status").distinct()


def system_clock() -> datetime:
    return datetime.now(timezone.utc)


def start_heartbeat(t: Tables, out: str, every: str | None = "5 minutes", clock: Callable[[], datetime] = system_clock,
                    tz: str = DEFAULT_TZ):
    """A stream of clock ticks that re-evaluates the monitor every ``every``, or just once
    without it. It stands beside the order stream and keeps its own checkpoint under ``out``."""
    def tick(_batch: DataFrame, _batch_id: int) -> None:
        evaluate(t, out, clock, tz)

    ticks = t.spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    writer = ticks.writeStream.foreachBatch(tick).option("checkpointLocation", f"{out}/_heartbeat")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
