"""Corpus jobs over a folder of tables (documents, labels, pages).

Each takes (spark, tables_dir) and returns a DataFrame with one row per document,
page or packed piece. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, licenses, line_dedup, mixing, packing, phrases, quality, secret_scan, simhash, token_counts, warc
from orderlens.llm.text import shared_folder, whole

PACKING_TOKENIZER, PACKING_END_ID = "word_bpe_49k.json", 2
COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: SimHash over 3-word shingles, linked at
    two differing bits or fewer."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    counted = token_counts.with_token_counts(table(spark, tables_dir, "documents"), tokenizer_file(COUNTING_MODEL).read_bytes())
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2, 1 in
    turn and no document occurs more than three times."""
    mix = mixing.mix_sources(table(spark, tables_dir, "documents"))
    rows = mix.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality.with_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses whose notices every document holds, the best match first."""
    return licenses.with_licenses(table(spark, tables_dir, "documents")).select("doc_id", "license", "licenses")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by form, all spans, and a checksum of the spans
    that follow from fixed forms."""
    found = secret_scan.with_secrets(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *(secret_scan.count_of(F.col("secrets"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        sha256(secret_scan.spans_text(base)).alias("base_sha256"), secret_scan.spans_text(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    return packing.pack(docs, tokenizer_file(PACKING_TOKENIZER).read_text(encoding="utf-8"), PACKING_END_ID)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written to WARC archives, normalised and read back."""
    shared = shared_folder(spark)
    folder = shared if "://" in shared or shared.startswith("file:") else f"file://{shared}"
    return warc.archive_pages(table(spark, tables_dir, "pages"), f"{folder}/archives-{uuid.uuid4().hex}")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    kept = line_dedup.without_shared_lines(table(spark, tables_dir, "documents"), min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(whole("text")).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with checksums of its token ids and of the text that
    they decode to."""
    tokenizer = tokenizer_file(ENCODING_TOKENIZER).read_text(encoding="utf-8")
    encoded = bpe.with_token_ids(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), sha256(listed).alias("ids_sha256"),
                          sha256(bpe.decoded_text(encoded, tokenizer)).alias("decoded_sha256"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 phrases of two to five words of every language, by how much their
    words attract each other."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
