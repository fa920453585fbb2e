"""Monitoring and digest jobs at the report instant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import customers as cust
from orderlens.operators import digests as dig
from orderlens.operators import finance
from orderlens.operators import monitor as ops
from orderlens.operators import sales
from orderlens.plans import menu, planning
from orderlens.plans.base import Job, job
from orderlens.sources.tables import empty

# The owners' chat group and the owners' ids the question router listens for.
CHAT_GROUP = "120363000000000001@g.chat.example"
OWNER_IDS = ["5511900000001", "5511900000002"]


def volume_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.volume_baseline(j.tables.order_book, j.as_of, j.tz)


def store_volume_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.volume_baseline(j.tables.order_book, j.as_of, j.tz, by=["store_id"])


def last_hour_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.last_hour_baseline(j.tables.order_book, j.as_of, j.tz)


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.feed_freshness(j.tables.feed_events, j.as_of)


def service_time_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.service_time_baseline(j.tables.order_book, j.as_of, j.tz)


def top_cancel_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return ops.top_cancel_reason(j.tables.order_book, j.as_of, j.tz)


def alerts_for(j: Job, orders: DataFrame, events: DataFrame) -> DataFrame:
    """The alert rows over ``orders`` and ``events`` at the job's instant."""
    row = ops.baselines_row(
        ops.volume_baseline(orders, j.as_of, j.tz),
        ops.last_hour_baseline(orders, j.as_of, j.tz),
        ops.feed_freshness(events, j.as_of),
        ops.service_time_baseline(orders, j.as_of, j.tz),
    )
    return ops.anomaly_alerts(row)


def anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return alerts_for(j, j.tables.order_book, j.tables.feed_events)


def alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dig.alert_digest(anomaly_alerts(spark, tables_dir))


def lapsed_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return dig.lapsed_digest(cust.customer_rollup(j.orders_to_date()), j.tables.diners, j.as_of)


def daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return dig.daily_close(j.tables.order_book, j.tables.order_lines, j.as_of, j.tz)


def weekly_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return dig.weekly_brief(j.tables.order_book, j.as_of, j.tz)


def cost_review_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dig.cost_review_digest(menu.uncosted_products(spark, tables_dir), menu.stale_costs(spark, tables_dir))


def product_radar_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dig.product_radar_digest(menu.stalled_products(spark, tables_dir), menu.declining_products(spark, tables_dir))


def route_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = job(spark, tables_dir)
    return dig.route_questions(j.tables.feed_events, CHAT_GROUP, OWNER_IDS)


ANSWER_PERIODS = ["today", "yesterday", "this_week", "last_week", "this_month", "last_month"]


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each routed question with what its reply needs: the sales figures of its period, or by
    intent the lapsed digest, the month's pace against its goal, or the ingredients to watch.
    Columns of other replies are NULL; so are the goal's without a stored ``goals`` table.

    The six periods are aggregated in one scan and joined to the questions;
    the other answers are one-row results attached as scalar subqueries.
    """
    j = job(spark, tables_dir)
    figures = sales.period_figures(j.tables.order_book, [j.period(p) for p in ANSWER_PERIODS])
    goals = j.tables.goals if j.tables.exists("goals") else empty(spark, "goals")
    pacing = finance.goal_pacing(j.orders_in(j.period("this_month")), goals, j.as_of, tz=j.tz)
    watch = planning.stock_cover(spark, tables_dir).where("status <> 'ok'").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("status", "rank", "ingredient"))), lambda x: x["ingredient"])
        .alias("watch"))
    kind = F.when(F.col("intent").isin("lapsed", "goal", "stock", "help"), F.col("intent")).otherwise("figures")

    def part(reply: str, source: DataFrame, columns: dict[str, str]) -> list[Column]:
        row = source.select(F.struct(*columns)).scalar()
        return [F.when(F.col("reply") == reply, row[c]).alias(name) for c, name in columns.items()]

    asked = route_questions(spark, tables_dir).withColumn("reply", kind).join(figures, "period", "left")
    return asked.select(
        "event_id", "period", "intent", "reply",
        *[F.when(F.col("reply") == "figures", F.col(c)).alias(c) for c in ("revenue", "valid_orders", "ticket", "canceled")],
        *part("lapsed", lapsed_digest(spark, tables_dir),
              {"customers": "lapsed_customers", "spend": "lapsed_spend", "top_names": "lapsed_names"}),
        *part("goal", pacing, {"actual": "month_actual", "pace": "month_pace", "goal": "month_goal", "pct": "goal_pct",
                               "gap": "goal_gap", "needed_per_day": "goal_needed_per_day"}),
        *part("stock", watch, {"watch": "stock_watch"}),
    )


def store_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert rules evaluated for every known store at once, with each store's status."""
    j = job(spark, tables_dir)
    keys = ["store_id"]
    return ops.alerts_by(ops.baselines_by(j.tables.stores, j.tables.order_book, j.tables.feed_events, j.as_of, keys, j.tz), keys)


# First day of the replay; by then the stores have eight weeks of orders behind them.
BACKTEST_FROM = date(2023, 5, 1)


def alert_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each alert rule would have fired for each store, at every full hour so far."""
    j = job(spark, tables_dir)
    return ops.alert_backtest(j.tables.order_book, BACKTEST_FROM, j.as_of, j.tz)
