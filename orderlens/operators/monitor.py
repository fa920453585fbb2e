"""Anomaly monitoring: today's volume, the last hour, feed freshness and
service time against the same weekday of the previous weeks, and the alert
rules over those baselines.

History is the same local weekday over the previous ``history_days`` days,
today excluded. Days without orders are absent from the history, not zeros.
Every baseline takes optional ``by`` keys (a store, a brand) so one job
monitors every group at once.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ, NOT_INFORMED
from orderlens.functions.stats import exact_percentiles
from orderlens.functions.text import blank_to_null
from orderlens.functions.time import (
    MICROS_PER_HOUR,
    date_literal,
    local_date,
    local_micros,
    local_midnight,
    local_minute_of_day,
    local_today,
    ts_literal,
)
from orderlens.operators.orders import MAX_SERVICE_MINUTES, count_if, is_canceled, is_measurable, is_valid, service_minutes

# Alert rules in evaluation order with their level.
RULES = [
    ("feed_stalled", "critical"),
    ("silence", "critical"),
    ("slow_day", "warning"),
    ("cancellations", "warning"),
    ("slow_service", "warning"),
    ("great_day", "good"),
]


def history_dates(as_of: datetime, tz: str = DEFAULT_TZ, days: int = 56) -> list[date]:
    """Local dates of the same weekday in the ``days`` before today."""
    today = local_today(as_of, tz)
    return [today - timedelta(days=k) for k in range(7, days + 1, 7)]


def _minute_now(as_of: datetime, tz: str) -> int:
    t = as_of.astimezone(ZoneInfo(tz))
    return t.hour * 60 + t.minute


def _history_span(as_of: datetime, tz: str, days: int) -> Column:
    today = local_today(as_of, tz)
    return (F.col("created_at") >= ts_literal(local_midnight(today - timedelta(days=days), tz))) & (
        F.col("created_at") <= ts_literal(as_of)
    )


def volume_baseline(orders: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ, by: list[str] | None = None,
                    history_days: int = 56) -> DataFrame:
    """Today's valid and canceled orders against the medians of the history
    days up to the same minute of day."""
    keys = list(by or [])
    today = local_today(as_of, tz)
    days = [date_literal(d) for d in history_dates(as_of, tz, history_days)] + [date_literal(today)]
    d = local_date("created_at", tz)
    cells = (
        orders.where(_history_span(as_of, tz, history_days))
        .withColumn("_day", d)
        .where(F.col("_day").isin(*days) & (local_minute_of_day("created_at", tz) <= _minute_now(as_of, tz)))
        .groupBy(*keys, "_day")
        .agg(count_if(is_valid()).alias("n"), count_if(is_canceled()).alias("c"))
    )
    is_today = F.col("_day") == date_literal(today)
    hist = ~is_today
    agg = (cells.groupBy(*keys) if keys else cells.groupBy()).agg(
        F.coalesce(F.sum(F.when(is_today, F.col("n"))), F.lit(0)).cast("long").alias("today_valid"),
        F.coalesce(F.sum(F.when(is_today, F.col("c"))), F.lit(0)).cast("long").alias("today_canceled"),
        F.coalesce(F.median(F.when(hist, F.col("n"))), F.lit(0.0)).alias("typical"),
        F.coalesce(F.median(F.when(hist, F.col("c"))), F.lit(0.0)).alias("typical_canceled"),
        count_if(hist).alias("samples"),
    )
    return agg


def last_hour_baseline(orders: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ, history_days: int = 56,
                       window_minutes: int = 60) -> DataFrame:
    """Valid orders in the last hour against the history median for the same
    minutes of day ``(m - 60, m]``, which does not wrap past midnight."""
    m = _minute_now(as_of, tz)
    days = [date_literal(x) for x in history_dates(as_of, tz, history_days)]
    valid = orders.where(is_valid() & _history_span(as_of, tz, history_days))
    recent = F.col("created_at") >= ts_literal(as_of - timedelta(minutes=window_minutes))
    minute = local_minute_of_day("created_at", tz)
    in_slot = local_date("created_at", tz).isin(*days) & (minute > m - window_minutes) & (minute <= m)
    tagged = valid.select(local_date("created_at", tz).alias("_day"), recent.alias("_recent"), in_slot.alias("_slot"))
    per_day = tagged.where("_slot").groupBy("_day").agg(F.count(F.lit(1)).alias("n"))
    last = tagged.agg(count_if(F.col("_recent")).alias("last_hour"))
    typical = per_day.select(F.coalesce(F.median("n"), F.lit(0.0))).scalar()
    return last.select("last_hour", typical.alias("typical"))


def feed_freshness(events: DataFrame, as_of: datetime) -> DataFrame:
    """Whole minutes since the last payload arrived; NULL for an empty log."""
    latest = events.where(F.col("received_at") <= ts_literal(as_of)).agg(F.max("received_at").alias("_t"))
    minutes = (F.unix_micros(ts_literal(as_of)) - F.unix_micros("_t")) / F.lit(60_000_000.0)
    return latest.select(F.round(minutes, 0).cast("long").alias("minutes"))


def service_time_baseline(orders: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ, history_days: int = 56,
                          window_minutes: int = 60) -> DataFrame:
    """Median service minutes of orders completed in the last hour against the
    pooled median of the same completion slot on the history days."""
    m = _minute_now(as_of, tz)
    days = [date_literal(x) for x in history_dates(as_of, tz, history_days)]
    today = local_today(as_of, tz)
    start = ts_literal(local_midnight(today - timedelta(days=history_days), tz))
    # Measurable orders complete soon after creation; the bound on created_at lets the scan skip older files.
    created = F.col("created_at") >= ts_literal(local_midnight(today - timedelta(days=history_days), tz) - timedelta(minutes=MAX_SERVICE_MINUTES + 1))
    meas = orders.where(created & is_measurable() & (F.col("completed_at") >= start) & (F.col("completed_at") <= ts_literal(as_of)))
    minute = local_minute_of_day("completed_at", tz)
    now = F.col("completed_at") >= ts_literal(as_of - timedelta(minutes=window_minutes))
    hist = local_date("completed_at", tz).isin(*days) & (minute > m - window_minutes) & (minute <= m)
    tagged = meas.select(
        F.when(now, F.lit("now")).when(hist, F.lit("hist")).alias("slot"), service_minutes().alias("minutes")
    ).where(F.col("slot").isNotNull())
    p = exact_percentiles(tagged, ["slot"], "minutes", [0.5])
    now_row = p.where(F.col("slot") == "now")
    hist_row = p.where(F.col("slot") == "hist")
    one = orders.sparkSession.range(1)
    return one.select(
        now_row.select(F.max("p50")).scalar().alias("now_median"),
        F.coalesce(now_row.select(F.max("n")).scalar(), F.lit(0)).cast("long").alias("now_n"),
        hist_row.select(F.max("p50")).scalar().alias("typical"),
        F.coalesce(hist_row.select(F.max("n")).scalar(), F.lit(0)).cast("long").alias("hist_n"),
    )


def top_cancel_reason(orders: DataFrame, as_of: datetime, tz: str = DEFAULT_TZ,
                      not_informed: str = NOT_INFORMED) -> DataFrame:
    """The most common trimmed reason among today's canceled orders (ties: smallest)."""
    today = local_today(as_of, tz)
    c = orders.where(
        is_canceled() & (F.col("created_at") >= ts_literal(local_midnight(today, tz))) & (F.col("created_at") <= ts_literal(as_of))
    )
    g = c.groupBy(F.coalesce(blank_to_null("cancel_reason"), F.lit(not_informed)).alias("reason")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return g.orderBy(F.col("orders").desc(), "reason").limit(1)


def baselines_row(volume: DataFrame, last_hour: DataFrame, freshness: DataFrame, service: DataFrame) -> DataFrame:
    """The four one-row baselines side by side: each is packed into one struct
    by a single scalar subquery, so every baseline runs once."""
    parts = {
        "v": (volume, ["today_valid", "today_canceled", "typical", "typical_canceled", "samples"], {}),
        "h": (last_hour, ["last_hour", "typical"], {"typical": "hour_typical"}),
        "f": (freshness, ["minutes"], {"minutes": "fresh_minutes"}),
        "s": (service, ["now_median", "now_n", "typical", "hist_n"], {"typical": "service_typical"}),
    }
    packed = [df.select(F.struct(*cols)).scalar().alias(tag) for tag, (df, cols, _) in parts.items()]
    row = volume.sparkSession.range(1).select(*packed)
    return row.select(*[
        F.col(f"{tag}.{c}").alias(rename.get(c, c)) for tag, (_, cols, rename) in parts.items() for c in cols
    ])


def alert_conditions() -> dict[str, Column]:
    """Rule conditions over a baselines row; comparisons with NULL are false."""
    def yes(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    stalled = yes((F.col("fresh_minutes") > 45) & (F.col("hour_typical") >= 2))
    return {
        "feed_stalled": stalled,
        "silence": ~stalled & yes((F.col("hour_typical") >= 3) & (F.col("last_hour") == 0)),
        "slow_day": yes((F.col("samples") >= 4) & (F.col("typical") >= 8) & (F.col("today_valid") < 0.6 * F.col("typical"))),
        "cancellations": yes((F.col("today_canceled") >= 3)
                             & (F.col("today_canceled") >= 3 * F.greatest(F.col("typical_canceled"), F.lit(0.5)))),
        "slow_service": yes((F.col("now_n") >= 3) & (F.col("hist_n") >= 4) & (F.col("service_typical") >= 15)
                            & (F.col("now_median") >= 1.4 * F.col("service_typical"))),
        "great_day": yes((F.col("samples") >= 4) & (F.col("typical") >= 5) & (F.col("today_valid") >= 1.5 * F.col("typical"))),
    }


def anomaly_alerts(baselines: DataFrame) -> DataFrame:
    """One row per fired rule with its level and the overall status; one 'ok'
    row when nothing fires."""
    cond = alert_conditions()
    fired = F.filter(
        F.array(*[F.when(cond[r], F.struct(F.lit(r).alias("rule"), F.lit(lvl).alias("level"), F.lit(i).alias("ord")))
                  for i, (r, lvl) in enumerate(RULES)]),
        lambda x: x.isNotNull(),
    )
    levels = F.transform(fired, lambda x: x["level"])
    status = F.when(F.array_contains(levels, "critical"), F.lit("critical")).when(
        F.array_contains(levels, "warning"), F.lit("warning")).when(
        F.array_contains(levels, "good"), F.lit("good")).otherwise(F.lit("ok"))
    row = baselines.select(fired.alias("_fired"), status.alias("status"))
    return row.select(F.explode_outer("_fired").alias("a"), "status").select(
        F.col("a.rule").alias("rule"), F.col("a.level").alias("level"), "status"
    )


def last_hour_by(orders: DataFrame, as_of: datetime, by: list[str], tz: str = DEFAULT_TZ,
                 history_days: int = 56, window_minutes: int = 60) -> DataFrame:
    """:func:`last_hour_baseline` per group of ``by`` keys."""
    m = _minute_now(as_of, tz)
    days = [date_literal(x) for x in history_dates(as_of, tz, history_days)]
    valid = orders.where(is_valid() & _history_span(as_of, tz, history_days))
    minute = local_minute_of_day("created_at", tz)
    tagged = valid.select(
        *by, local_date("created_at", tz).alias("_day"),
        (F.col("created_at") >= ts_literal(as_of - timedelta(minutes=window_minutes))).alias("_recent"),
        (local_date("created_at", tz).isin(*days) & (minute > m - window_minutes) & (minute <= m)).alias("_slot"),
    )
    last = tagged.groupBy(*by).agg(count_if(F.col("_recent")).alias("last_hour"))
    per_day = tagged.where("_slot").groupBy(*by, "_day").agg(F.count(F.lit(1)).alias("n"))
    typical = per_day.groupBy(*by).agg(F.median("n").alias("typical"))
    return last.join(typical, by, "left").select(*by, "last_hour", F.coalesce("typical", F.lit(0.0)).alias("typical"))


def freshness_by(events: DataFrame, as_of: datetime, by: list[str]) -> DataFrame:
    """:func:`feed_freshness` per group of ``by`` keys."""
    latest = events.where(F.col("received_at") <= ts_literal(as_of)).groupBy(*by).agg(F.max("received_at").alias("_t"))
    minutes = (F.unix_micros(ts_literal(as_of)) - F.unix_micros("_t")) / F.lit(60_000_000.0)
    return latest.select(*by, F.round(minutes, 0).cast("long").alias("minutes"))


def service_time_by(orders: DataFrame, as_of: datetime, by: list[str], tz: str = DEFAULT_TZ,
                    history_days: int = 56, window_minutes: int = 60) -> DataFrame:
    """:func:`service_time_baseline` per group of ``by`` keys."""
    m = _minute_now(as_of, tz)
    days = [date_literal(x) for x in history_dates(as_of, tz, history_days)]
    today = local_today(as_of, tz)
    start = ts_literal(local_midnight(today - timedelta(days=history_days), tz))
    # Measurable orders complete soon after creation; the bound on created_at lets the scan skip older files.
    created = F.col("created_at") >= ts_literal(local_midnight(today - timedelta(days=history_days), tz) - timedelta(minutes=MAX_SERVICE_MINUTES + 1))
    meas = orders.where(created & is_measurable() & (F.col("completed_at") >= start) & (F.col("completed_at") <= ts_literal(as_of)))
    minute = local_minute_of_day("completed_at", tz)
    now = F.col("completed_at") >= ts_literal(as_of - timedelta(minutes=window_minutes))
    hist = local_date("completed_at", tz).isin(*days) & (minute > m - window_minutes) & (minute <= m)
    tagged = meas.select(*by, F.when(now, F.lit("now")).when(hist, F.lit("hist")).alias("slot"),
                         service_minutes().alias("minutes")).where(F.col("slot").isNotNull())
    p = exact_percentiles(tagged, by + ["slot"], "minutes", [0.5])
    is_now, is_hist = F.col("slot") == "now", F.col("slot") == "hist"
    return p.groupBy(*by).agg(
        F.max(F.when(is_now, F.col("p50"))).alias("now_median"),
        F.coalesce(F.max(F.when(is_now, F.col("n"))), F.lit(0)).cast("long").alias("now_n"),
        F.max(F.when(is_hist, F.col("p50"))).alias("service_typical"),
        F.coalesce(F.max(F.when(is_hist, F.col("n"))), F.lit(0)).cast("long").alias("hist_n"),
    )


def baselines_by(groups: DataFrame, orders: DataFrame, events: DataFrame, as_of: datetime, by: list[str],
                 tz: str = DEFAULT_TZ) -> DataFrame:
    """All baselines for each of ``groups``, also those that never sent anything. What a
    group lacks reads as in the ungrouped baselines: no orders, and no feed to wait for."""
    vol = volume_baseline(orders, as_of, tz, by=by)
    hour = last_hour_by(orders, as_of, by, tz).withColumnRenamed("typical", "hour_typical")
    fresh = freshness_by(events, as_of, by).withColumnRenamed("minutes", "fresh_minutes")
    svc = service_time_by(orders, as_of, by, tz)
    counts = ["today_valid", "today_canceled", "typical", "typical_canceled", "samples", "last_hour", "hour_typical", "now_n", "hist_n"]
    j = groups.select(*by).join(vol, by, "left").join(hour, by, "left").join(fresh, by, "left").join(svc, by, "left")
    return j.fillna(0, subset=counts)


def alerts_by(baselines: DataFrame, by: list[str]) -> DataFrame:
    """:func:`anomaly_alerts` per group: fired rules and the group's status."""
    cond = alert_conditions()
    fired = F.filter(
        F.array(*[F.when(cond[r], F.struct(F.lit(r).alias("rule"), F.lit(lvl).alias("level")))
                  for r, lvl in RULES]),
        lambda x: x.isNotNull(),
    )
    levels = F.transform(fired, lambda x: x["level"])
    status = F.when(F.array_contains(levels, "critical"), F.lit("critical")).when(
        F.array_contains(levels, "warning"), F.lit("warning")).when(
        F.array_contains(levels, "good"), F.lit("good")).otherwise(F.lit("ok"))
    row = baselines.select(*by, fired.alias("_fired"), status.alias("status"))
    return row.select(*by, F.explode_outer("_fired").alias("a"), "status").select(
        *by, F.col("a.rule").alias("rule"), F.col("a.level").alias("level"), "status"
    )


def _instants(at: str, tz: str) -> Column:
    """Full local hours, numbered since the epoch, whose last 60 minutes hold the instant ``at``;
    one on the full hour belongs to two."""
    t = local_micros(at, tz)
    last = F.ceil(t / F.lit(MICROS_PER_HOUR))
    return F.when(t % MICROS_PER_HOUR == 0, F.array(last, last + 1)).otherwise(F.array(last))


def _day_slot(at: str, tz: str) -> Column:
    """Hour of the day, from 0, by which the minute of ``at`` has come; 24 after the last full hour."""
    return F.ceil(local_minute_of_day(at, tz) / F.lit(60))


def _median(values: Column) -> Column:
    """Interpolated median of a short array, 0 when it is empty."""
    v, n = F.sort_array(values), F.size(values)
    middle = (F.get(v, F.floor((n - 1) / 2).cast("int")) + F.get(v, F.floor(n / 2).cast("int"))) / F.lit(2.0)
    return F.when(n > 0, middle).otherwise(F.lit(0.0))


def _hourly_volumes(orders: DataFrame, first: date, last: datetime, tz: str, weeks: int) -> DataFrame:
    """Per store, local day and full hour: the volume figures that the alert rules compare.

    Orders become counts per store, day and hour first; all windows run over those.
    """
    day, valid, canceled = local_date("created_at", tz), is_valid(), is_canceled()
    start = first - timedelta(weeks=weeks)
    zero = F.lit(0)
    flags = {"any": F.lit(True), "valid": valid, "canceled": canceled}
    exact = F.ceil(F.pmod(local_micros("created_at", tz), F.lit(24 * MICROS_PER_HOUR)) / F.lit(MICROS_PER_HOUR))

    def part(name: str, when: Column, at: Column, hour: Column) -> Column:
        return F.struct(F.lit(name).alias("part"), at.alias("day"), hour.cast("int").alias("hour"), when.alias("counts"))

    recent = F.transform(_instants("created_at", tz), lambda i: part(
        "recent", valid, F.date_from_unix_date(F.floor(i / 24).cast("int")), i % 24))
    parts = F.concat(F.array(part("slot", F.lit(True), day, _day_slot("created_at", tz)), part("today", F.lit(True), day, exact)), recent)
    span = (F.col("created_at") >= ts_literal(local_midnight(start, tz))) & (F.col("created_at") <= ts_literal(last))
    counted = orders.where(span).select(
        "store_id", *[c.alias(n) for n, c in flags.items()], F.explode(parts).alias("p")
    ).where("p.counts").groupBy("store_id", "p.day", "p.hour").agg(*[
        count_if((F.col("p.part") == kind) & F.col(flag)).alias(f"{kind}_{flag}")
        for kind in ("slot", "today", "recent") for flag in flags])
    figures = counted.columns[3:]
    days = F.sequence(date_literal(start), date_literal(local_today(last, tz)))
    every_hour = orders.select("store_id").distinct().select("store_id", F.explode(days).alias("day")).select(
        "store_id", "day", F.explode(F.sequence(zero, F.lit(23))).alias("hour"), *[zero.cast("long").alias(c) for c in figures])
    cells = counted.where("hour < 24").unionByName(every_hour).groupBy("store_id", "day", "hour").agg(
        *[F.sum(c).alias(c) for c in figures])
    so_far = Window.partitionBy("store_id", "day").orderBy("hour")
    running = cells.select(
        "store_id", "day", "hour", F.col("slot_valid").alias("in_hour"), F.col("recent_valid").alias("last_hour"),
        *[F.sum(c).over(so_far).alias(c) for c in figures if not c.startswith("recent")])
    same_weekday = Window.partitionBy("store_id", "hour", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)

    def history(value: str, present: str) -> Column:
        return F.collect_list(F.when(F.col(present) > 0, F.col(value))).over(same_weekday)

    past = running.select(
        "store_id", "day", "hour", "last_hour", F.col("today_valid"), F.col("today_canceled"),
        history("slot_valid", "slot_any").alias("_valid"), history("slot_canceled", "slot_any").alias("_canceled"),
        history("in_hour", "in_hour").alias("_hour"))
    return past.where(F.col("day") >= date_literal(first)).select(
        "store_id", (F.unix_date("day") * F.lit(24).cast("long") + F.col("hour")).alias("instant"), "last_hour", "today_valid", "today_canceled",
        _median(F.col("_valid")).alias("typical"), _median(F.col("_canceled")).alias("typical_canceled"),
        F.size("_valid").alias("samples"), _median(F.col("_hour")).alias("hour_typical"))


def _hourly_service(orders: DataFrame, last: datetime, tz: str, weeks: int) -> DataFrame:
    """Per store and full hour: the service times of the last 60 minutes and of the same hour in the weeks before."""
    done = F.unix_date(local_date("completed_at", tz)) * F.lit(24).cast("long") + _day_slot("completed_at", tz)
    later = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda w: F.struct(F.lit("hist").alias("slot"), (done + w * 168).alias("instant")))
    # A slot past the last full hour of its day has no instant to be compared with.
    hist = F.when(_day_slot("completed_at", tz) < 24, later).otherwise(F.slice(later, 1, 0))
    now = F.transform(_instants("completed_at", tz), lambda i: F.struct(F.lit("now").alias("slot"), i.alias("instant")))
    meas = orders.where(is_measurable() & (F.col("created_at") <= ts_literal(last)))
    rows = meas.select("store_id", service_minutes().alias("minutes"), F.explode(F.concat(now, hist)).alias("s")).select(
        "store_id", "s.instant", "s.slot", "minutes")
    p = exact_percentiles(rows, ["store_id", "instant", "slot"], "minutes", [0.5])
    side = {s: F.col("slot") == s for s in ("now", "hist")}
    return p.groupBy("store_id", "instant").agg(
        F.max(F.when(side["now"], F.col("p50"))).alias("now_median"), F.max(F.when(side["now"], F.col("n"))).alias("now_n"),
        F.max(F.when(side["hist"], F.col("p50"))).alias("service_typical"), F.max(F.when(side["hist"], F.col("n"))).alias("hist_n"))


def alert_backtest(orders: DataFrame, first: date, as_of: datetime, tz: str = DEFAULT_TZ, weeks: int = 8) -> DataFrame:
    """How often each alert rule would have fired for each store, had it been evaluated at every
    full local hour from ``first`` up to ``as_of``: hours, days, and the last time.

    The figures are those of the baselines above, for all hours at once. The feed's freshness
    is not replayed. Orders count with the status and times that they have now.
    """
    rules = [r for r, _ in RULES if r != "feed_stalled"]
    cond = alert_conditions()
    last = int(as_of.timestamp() // 3600) * 3600
    last = datetime.fromtimestamp(last, as_of.tzinfo)
    volumes = _hourly_volumes(orders, first, last, tz, weeks).withColumn("fresh_minutes", F.lit(None).cast("long"))
    service = _hourly_service(orders, last, tz, weeks)
    by_volume = F.array(*[F.when(cond[r], F.lit(r)) for r in rules if r != "slow_service"])
    fired = volumes.select("store_id", "instant", F.explode(F.array_compact(by_volume)).alias("rule")).unionByName(
        service.where(cond["slow_service"]).select("store_id", "instant", F.lit("slow_service").alias("rule")))
    local = F.timestamp_micros(F.col("instant") * F.lit(MICROS_PER_HOUR))
    at = F.to_utc_timestamp(local, tz)
    fired = fired.select("store_id", "rule", at.alias("at"), F.floor(F.col("instant") / 24).alias("day")).where(
        F.col("at").between(ts_literal(local_midnight(first, tz)), ts_literal(last)))
    every = orders.select("store_id").distinct().select(
        "store_id", F.explode(F.array(*[F.lit(r) for r in rules])).alias("rule"),
        F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("day"))
    by_day = fired.unionByName(every).groupBy("store_id", "rule", "day").agg(F.count("at").alias("hours"), F.max("at").alias("at"))
    return by_day.groupBy("store_id", "rule").agg(
        F.sum("hours").alias("hours"), F.count("day").alias("days"), F.max("at").alias("last_fired"))
