"""Lines that many documents share, kept in the first document only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import materialize, read_documents, unused_names

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: str | Column = "text") -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased and other letters unchanged."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def repeated_line_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """``doc_id, n_dropped, dropped`` for the documents that lose lines.

    A line of at least ``min_length`` characters that occurs in several documents stays in the one
    with the smallest ``doc_id`` (all its occurrences there) and is dropped from the others.
    ``dropped`` is a sparse bitmap: 64 lines a word, and only words with a dropped line are stored.

    Only 128-bit line hashes travel. They are range-partitioned and sorted by document and
    position, so that the first row of each hash tells which document keeps the line. To split
    very common lines, this happens first among groups of documents and then among the first
    documents of the groups. There are as many groups as each has documents, so neither step brings
    more than about the square root of all documents together for one line.
    """
    parts = 1 + math.isqrt(docs.count())
    lines = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(text_lines()).alias("line", "value"))
    lines = lines.withColumn("key", line_key(F.col("value"))).where(F.length("key") >= min_length)
    rows = lines.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                        F.pmod(F.hash("doc_id"), F.lit(parts)).cast("int").alias("part"), "doc_id", "line")
    local = materialize(_with_first(rows, ["h1", "h2", "part"]), "line-hashes")
    ahead = _with_first(local.where("doc_id = first_doc").drop("first_doc", "part"), ["h1", "h2"])
    behind = local.where("doc_id > first_doc").select("doc_id", "line")
    dropped = behind.union(ahead.where("doc_id > first_doc").select("doc_id", "line"))
    words = (dropped.groupBy("doc_id", F.shiftright("line", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, line & 63)")).alias("bits")))
    return words.groupBy("doc_id").agg(
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def _with_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add the smallest document of each key by streaming over range-partitioned, sorted rows."""
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "doc_id", "line")
    first = F.first("doc_id").over(Window.partitionBy(*keys).orderBy("doc_id", "line"))
    return ordered.withColumn("first_doc", first)


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Null texts become empty. An empty table stays empty. If rows share a ``doc_id`` they count as
    one document, and a line dropped at a position is dropped there in each of them. Rows without a
    ``doc_id`` keep all their lines and take none from others.
    """
    key, n, dropped = unused_names(docs, "dropped_id", "dropped_lines", "dropped_bits")
    bitmaps = repeated_line_bitmaps(docs, min_length).select(
        F.col("doc_id").alias(key), F.col("n_dropped").alias(n), F.col("dropped").alias(dropped))
    joined = docs.join(bitmaps.hint("shuffle_hash"), F.col("doc_id") == F.col(key), "left")
    n_lines = F.size(text_lines())
    words = F.transform(F.sequence(F.lit(0), F.shiftright(n_lines - 1, 6)),
                        lambda w: F.coalesce(F.element_at(dropped, w), F.lit(0).cast("long")))
    bits = F.flatten(F.transform(words, lambda w: F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(w, i))))
    kept = F.array_join(F.zip_with(text_lines(), bits, lambda line, bit: F.when(bit == 0, line)), "\n")  # skips nulls
    return (joined.withColumns({"n_lines": n_lines.cast("long"), "n_dropped": F.coalesce(n, F.lit(0).cast("long")),
                          "text": F.when(F.col(key).isNull(), F.coalesce("text", F.lit(""))).otherwise(kept)})
            .drop(key, n, dropped))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before dropping, dropped lines and a digest of the remaining text of every document."""
    kept = drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
