"""Defaults shared by operators and report jobs.

Every value here is a parameter default: operators take it as an argument and
report jobs read overrides from the Spark conf (``orderlens.asOf``,
``orderlens.timeZone``).
"""

from __future__ import annotations

from datetime import datetime, timezone

# Business time zone of the restaurant group (UTC-3 all year since 2019).
DEFAULT_TZ = "America/Sao_Paulo"

# Instant at which the bundled report jobs are evaluated unless the Spark conf
# ``orderlens.asOf`` says otherwise (ISO-8601; schedulers pass the run time).
DEFAULT_AS_OF = "2024-08-27T23:00:00+00:00"

AS_OF_CONF = "orderlens.asOf"
TZ_CONF = "orderlens.timeZone"

# Display labels of the dashboards, kept in the product's language.
NOT_INFORMED = "não informado"
NO_ADDRESS = "Sem endereço"
ALL_SCOPE = "all"

# Order-count buckets of the customer frequency chart: (label, low, high).
FREQUENCY_BUCKETS = [("1 pedido", 1, 1), ("2 a 3", 2, 3), ("4 a 6", 4, 6), ("7 ou mais", 7, None)]

# Recency buckets of the customer chart: (label, max days since last order).
RECENCY_BUCKETS = [("Últimos 30 dias", 30), ("30 a 60 dias", 60), ("60 a 90 dias", 90)]
RECENCY_OLDEST = "Mais de 90 dias"

# Measurable service time: final statuses and the accepted minute range.
MEASURABLE_STATUSES = ("closed", "delivered")
MIN_SERVICE_MINUTES = 1.0
MAX_SERVICE_MINUTES = 180.0


def parse_instant(value: str | datetime) -> datetime:
    """Parse an ISO-8601 instant; text without an offset is taken as UTC."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def report_as_of(spark) -> datetime:
    """The evaluation instant of a report job: the Spark conf, else the default."""
    return parse_instant(spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF))


def report_tz(spark) -> str:
    """The business time zone of a report job: the Spark conf, else the default."""
    return spark.conf.get(TZ_CONF, DEFAULT_TZ)
