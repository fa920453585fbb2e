"""Shared set-up of report jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from orderlens.config import report_as_of, report_tz
from orderlens.functions.time import Period, period, up_to
from orderlens.sources.months import in_months
from orderlens.sources.tables import Tables


@dataclass
class Job:
    """Tables, evaluation instant and zone of one report run."""

    spark: SparkSession
    tables: Tables
    as_of: datetime
    tz: str

    def period(self, name: str) -> Period:
        return period(name, self.as_of, self.tz)

    def orders_in(self, p: Period) -> DataFrame:
        """order_book rows created in ``p``; the bounds reach the Parquet scan."""
        return self.tables.order_book.where(p.contains("created_at"))

    def lines_in(self, p: Period) -> DataFrame:
        """Item lines that orders created in ``p`` can have; where lines are stored by month,
        only those months are read."""
        start, end = (t.astimezone(ZoneInfo(self.tz)).date() for t in (p.start, p.end))
        return in_months(self.tables.order_lines, start, end)

    def orders_to_date(self) -> DataFrame:
        """All order_book rows created up to the evaluation instant."""
        return self.tables.order_book.where(up_to(self.as_of))


def job(spark: SparkSession, tables_dir: str) -> Job:
    return Job(spark, Tables(spark, tables_dir), report_as_of(spark), report_tz(spark))
