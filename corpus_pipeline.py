"""The corpus pipeline: raw documents in, packed training sequences out.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.

Odd rows have a defined result in every stage. NULL texts count as empty, and the quality
rules reject them. Rows that repeat a document are judged alike, and of rows that share an id
all stay or go together in the near-duplicate stage. NULL sources are a source of their own.
An empty table gives an empty one. Further columns of the documents come through unchanged,
whatever their names; only packing, the last stage, returns columns of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import line_dedup, mixing, quality, simhash
from orderlens.llm.jobs import pack_documents, table


def with_own_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """What ``operator`` makes of ``docs``, with the columns of ``docs``. Those that it does not
    use pass it under neutral names, so that none is taken for a column it adds."""
    aside = {c: f"own_column_{n}" for n, c in enumerate(docs.columns) if c not in used}
    return operator(docs.withColumnsRenamed(aside)).select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = table(spark, tables_dir, "labels")
    return with_own_columns(docs, lambda d: quality.with_quality(d, labels).where("kept"), "doc_id", "text")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeats of the lines that ten or more of them share; those of
    which nothing is left go. The first occurrence of a line stays, so that one of many
    equal documents does."""
    def reduced(d: DataFrame) -> DataFrame:
        return line_dedup.without_shared_lines(d, min_documents=10, min_chars=1, keep_first=True).where("n_dropped < n_lines")

    kept = with_own_columns(docs, reduced, "doc_id", "text")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    classes = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    return docs.join(classes.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return with_own_columns(docs, mixing.mixed_documents, "doc_id", "text", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``. Results of the stages are kept
    in a new folder under ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; the stages need a folder that all executors share")
    docs, folder = table(spark, tables_dir, "documents"), f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
