"""Sinks: the raw log of received events, and sets of tables published together.

The raw log and its rejects are written by Spark's own file sink
(:func:`orderlens.streaming.orders.start_raw_log`), which lands every event once.

Tables that belong together are written into new folders,
``<root>/<table>/v=<version>/attempt=<id>``, and count only once the marker
``<root>/_commits/<version>.<attempt>`` exists. Nothing is overwritten or removed, so
readers never see a half-written set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_TZ
from orderlens.functions.time import local_date
from orderlens.sources.tables import SCHEMAS

COMMITS = "_commits"


def new_attempt() -> str:
    return uuid.uuid4().hex[:16]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that a stream watches before anything is written there."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate rows that the caller has written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions under ``root`` and the attempt that counts for each (the smallest
    id when one was committed more than once; all of them hold the same rows)."""
    fs, p = _fs(spark, f"{root}/{COMMITS}")
    if not fs.exists(p):
        return {}
    out: dict[int, str] = {}
    for status in fs.listStatus(p):
        version, _, attempt = status.getPath().getName().partition(".")
        if version.isdigit() and attempt:
            out[int(version)] = min(out.get(int(version), attempt), attempt)
    return out


def last_committed(spark: SparkSession, root: str) -> int | None:
    return max(committed(spark, root), default=None)


def commit(spark: SparkSession, root: str, version: int, attempt: str) -> None:
    """Make an attempt count."""
    fs, p = _fs(spark, f"{root}/{COMMITS}/{version}.{attempt}")
    fs.create(p, False).close()


def version_path(root: str, table: str, version: int, attempt: str) -> str:
    return f"{root}/{table}/v={version}/attempt={attempt}"


def write_version(df: DataFrame, root: str, table: str, version: int, attempt: str) -> str:
    """Write one attempt of a table version; the folder must be new."""
    path = version_path(root, table, version, attempt)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, table: str, version: int) -> DataFrame:
    """The committed attempt of a table version."""
    return spark.read.parquet(version_path(root, table, version, committed(spark, root)[version]))


def with_received_date(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return events.withColumn("received_date", local_date("received_at", tz))


def landed_events(spark: SparkSession, log_path: str) -> DataFrame:
    """Landed payloads with ``received_date``, a partition column: only the dates that a job
    asks for are read. An absent log is an empty one."""
    if not exists(spark, log_path):
        return spark.createDataFrame([], SCHEMAS["feed_events"]).withColumn("received_date", F.lit(None).cast("date"))
    return spark.read.parquet(log_path).select(*SCHEMAS["feed_events"].fieldNames(), "received_date")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; stream jobs need a shared folder for their state")
    return root.rstrip("/")
