"""Local business time as Spark columns, and reporting periods as UTC bounds.

Instants are stored as UTC timestamps. Local calendar fields are derived from
``from_utc_timestamp`` and integer arithmetic on microseconds, so they do not
depend on the session time zone and stay inside whole-stage codegen.

Period bounds are computed once on the driver from ``as_of`` and passed as
timestamp literals, so filters on ``created_at`` reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(dt: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return F.lit(dt.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def date_literal(d: date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def local_micros(ts: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Microseconds since the epoch of the local wall-clock time of an instant."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts: str | Column, tz: str = DEFAULT_TZ) -> Column:
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_hour(ts: str | Column, tz: str = DEFAULT_TZ) -> Column:
    return F.floor(F.pmod(local_micros(ts, tz), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def local_minute_of_day(ts: str | Column, tz: str = DEFAULT_TZ) -> Column:
    return F.floor(F.pmod(local_micros(ts, tz), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_MINUTE)).cast("int")


def dow(d: str | Column) -> Column:
    """Day of week of a date, 0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_MINUTE))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days (seconds / 86400) from ``start`` to ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_DAY))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour spans from ``start`` to ``end`` (floor)."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(MICROS_PER_DAY)).cast("int")


# ---------------------------------------------------------------------------
# Periods on the driver: pure Python over a handful of datetimes.


@dataclass(frozen=True)
class Period:
    """A half-open or closed range of instants ``[start, end)`` or ``[start, end]``."""

    name: str
    start: datetime
    end: datetime
    end_inclusive: bool

    def contains(self, ts: str | Column) -> Column:
        c = _col(ts)
        upper = c <= ts_literal(self.end) if self.end_inclusive else c < ts_literal(self.end)
        return (c >= ts_literal(self.start)) & upper


def local_today(as_of: datetime, tz: str = DEFAULT_TZ) -> date:
    return as_of.astimezone(ZoneInfo(tz)).date()


def local_midnight(d: date, tz: str = DEFAULT_TZ) -> datetime:
    """The UTC instant at which local date ``d`` begins."""
    return datetime.combine(d, time(0), tzinfo=ZoneInfo(tz)).astimezone(timezone.utc)


def local_dates_range(first: date, last: date, tz: str = DEFAULT_TZ, name: str = "range") -> Period:
    """Instants of local dates ``first`` .. ``last`` inclusive."""
    return Period(name, local_midnight(first, tz), local_midnight(last + timedelta(days=1), tz), False)


def _month_start(d: date) -> date:
    return d.replace(day=1)


def _prev_month_start(d: date) -> date:
    first = d.replace(day=1)
    return (first - timedelta(days=1)).replace(day=1)


def period(name: str, as_of: datetime, tz: str = DEFAULT_TZ, clamp: tuple[int, int] | None = None) -> Period:
    """Resolve a named reporting period at ``as_of``.

    Names: ``today``, ``yesterday``, ``this_week``, ``last_week``, ``this_month``,
    ``last_month``, ``calendar_<N>d`` (N local days ending today) and
    ``rolling_<N>d`` (N x 24 h ending at ``as_of``). Open periods end at
    ``as_of`` inclusive, so re-running a past report gives the same rows.
    ``clamp`` bounds N for the day-count periods.
    """
    today = local_today(as_of, tz)

    def mid(d: date) -> datetime:
        return local_midnight(d, tz)

    if name == "today":
        return Period(name, mid(today), as_of, True)
    if name == "yesterday":
        return Period(name, mid(today - timedelta(days=1)), mid(today), False)
    if name == "this_week":
        return Period(name, mid(today - timedelta(days=today.weekday())), as_of, True)
    if name == "last_week":
        monday = today - timedelta(days=today.weekday())
        return Period(name, mid(monday - timedelta(days=7)), mid(monday), False)
    if name == "this_month":
        return Period(name, mid(_month_start(today)), as_of, True)
    if name == "last_month":
        return Period(name, mid(_prev_month_start(today)), mid(_month_start(today)), False)
    for prefix in ("calendar_", "rolling_"):
        if name.startswith(prefix) and name.endswith("d"):
            n = int(name[len(prefix):-1])
            if clamp is not None:
                n = max(clamp[0], min(clamp[1], n))
            if prefix == "calendar_":
                return Period(name, mid(today - timedelta(days=n - 1)), as_of, True)
            return Period(name, as_of - timedelta(days=n), as_of, True)
    raise ValueError(f"unknown period {name!r}")


def rolling(days: float, as_of: datetime, name: str | None = None) -> Period:
    """``[as_of - days x 24 h, as_of]``."""
    return Period(name or f"rolling_{days:g}d", as_of - timedelta(days=days), as_of, True)


def up_to(as_of: datetime) -> Column:
    """Condition ``created_at <= as_of``, used to ignore orders after the report instant."""
    return F.col("created_at") <= ts_literal(as_of)
