"""Expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row however often
    ``body`` refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole(text: Column | str) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def text_version() -> Column:
    """Tells apart rows that share a document id but not the text."""
    return F.hash(whole("text"))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE_RUN, -1), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept. ``lower`` does
    the same on pure ASCII and is much faster there."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def shared_folder(session: SparkSession) -> str:
    """The folder for intermediate results that all executors share (``spark.checkpoint.dir``)."""
    folder = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; intermediate results need a folder that all executors share")
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder, so that lost executors cost no recomputation."""
    session = df.sparkSession
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(shared_folder(session))
    return df.checkpoint()
