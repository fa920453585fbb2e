"""Line deduplication across documents, with keep bitmaps instead of copied text.

The hashes of all lines are range-partitioned and sorted by hash, document and
position. Streaming over that order gives each document's first occurrence of a
line; counting those tells how many documents share it. Only lines that go are
joined back, and they come out as one sparse bitmap per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text import SPACES, ascii_lower, let, text_version, whole

WORD_BITS = 64


def line_key(line: Column) -> Column:
    """What makes lines equal: no ASCII white space at the ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def keep_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Per document that loses lines: doc_id, text_version and ``keep``.

    A line goes if at least ``min_documents`` documents hold its key; keys under
    ``min_chars`` code points never go. With ``keep_first`` the first occurrence in
    order of document and position stays. ``keep`` lists, in order, the 64-line words
    of the bitmap that have a cleared bit, as (word, bits); all other words are full.
    Rows equal in id and text count as one document; NULL text is one empty line.
    """
    lines = (docs.select("doc_id", text_version().alias("version"), F.posexplode(F.split(whole("text"), "\n", -1)).alias("at", "line"))
             .select("doc_id", "version", "at", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("hash"), "doc_id", "version", "at"))
    by_document = ("hash", "doc_id", "version")
    ordered = lines.repartitionByRange(*by_document).sortWithinPartitions(*by_document, "at")
    place = F.struct("doc_id", "version", "at")
    firsts = ordered.withColumn("nth", F.row_number().over(Window.partitionBy(*by_document).orderBy("at"))).where("nth = 1")
    shared = (firsts.groupBy("hash").agg(F.count("*").alias("documents"), F.min(place).alias("first"))
              .where(F.col("documents") >= min_documents))
    gone = ordered.join(shared, "hash")
    if keep_first:
        gone = gone.where(~place.eqNullSafe(F.col("first")))
    word = F.floor(F.col("at") / WORD_BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, at % {WORD_BITS})")
    return (gone.groupBy("doc_id", "version", word.alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep")))


def dropped_positions(keep: Column) -> Column:
    """Positions of the cleared bits of a bitmap, from 0."""
    return F.flatten(F.transform(keep, lambda w: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda b: F.getbit(w["bits"], b) == 0),
        lambda b: w["word"] * WORD_BITS + b)))


def without_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                         keep_first: bool = False) -> DataFrame:
    """``docs`` with their text reduced to the lines that stay, plus n_lines (before)
    and n_dropped. Documents stay even when no line does; their text is then empty.
    See :func:`keep_bitmaps` for which lines go. Columns of ``docs`` named like an
    added one are replaced."""
    masks = keep_bitmaps(docs, min_documents, min_chars, keep_first).select(
        F.col("doc_id").alias("__doc_id"), F.col("version").alias("__version"), F.col("keep").alias("__keep"))
    marked = docs.drop("n_lines", "n_dropped").join(
        masks, docs["doc_id"].eqNullSafe(F.col("__doc_id")) & (text_version() == F.col("__version")), "left")

    def reduced(lines: Column) -> Column:
        gone = F.coalesce(dropped_positions(F.col("__keep")), F.array().cast("array<int>"))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(kept)).cast("long").alias("n_dropped"),
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"))

    untouched = F.struct(
        (F.char_length(whole("text")) - F.char_length(F.replace(whole("text"), F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_dropped"), whole("text").alias("text"))
    lines = F.split(whole("text"), "\n", -1)
    out = marked.withColumn("__out", F.when(F.col("__keep").isNull(), untouched).otherwise(let(lines, reduced)))
    return out.withColumns({c: F.col("__out")[c] for c in ("text", "n_lines", "n_dropped")}).drop(
        "__doc_id", "__version", "__keep", "__out")
