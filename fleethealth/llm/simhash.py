"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialize, read_documents, text_slices, texts_of
from .components import connected_components

BITS = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The majority of every bit over the XXH64 hashes (seed 42) of all word shingles.

    A-Z are lower-cased and words joined by one space; repeated shingles count each time.
    Fewer words than a shingle make one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) of every document's whole text."""
    def run(batches):
        for batch in text_slices(batches):
            values = [fingerprint(t, shingle_words) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "doc_id long, fingerprint long")


def hamming_links(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    If two fingerprints differ in at most ``max_bits`` bits, then some segment differs in at
    most ``max_bits // segments`` of them. Every fingerprint therefore looks up, segment by
    segment, all values within that distance of its own in the table of stored segments, and
    the pairs found are kept if the complete distance is small enough. Of two values that
    differ, only the one with a 0 in the lowest differing bit looks for the other.
    """
    width = BITS // segments
    radius = max_bits // segments
    masks = [sum(1 << bit for bit in bits) for k in range(radius + 1) for bits in combinations(range(width), k)]
    value = lambda s: F.shiftrightunsigned("fingerprint", width * s).bitwiseAND(F.lit((1 << width) - 1))
    tries = F.explode(F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(m & -m).cast("long").alias("low"))
                                for m in masks]))
    stored, asked = [], []
    for s in range(segments):
        part = prints.select(F.lit(s).cast("byte").alias("segment"), value(s).alias("value"), "fingerprint")
        stored.append(part.withColumnRenamed("fingerprint", "b"))
        asked.append(part.select("segment", "value", F.col("fingerprint").alias("a"), tries.alias("t"))
                     .where(F.col("value").bitwiseAND(F.col("t.low")) == 0)
                     .select("segment", F.col("value").bitwiseXOR(F.col("t.mask")).alias("value"), "a",
                             (F.col("t.mask") == 0).alias("same")))
    pairs = reduce(DataFrame.union, asked).join(reduce(DataFrame.union, stored).hint("merge"), ["segment", "value"])
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.where(close & (~F.col("same") | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; the
    component is the smallest ``doc_id`` reached over any number of links, the document's own
    included. Null and empty texts have fingerprint zero and are linked like any other. Equal
    fingerprints are merged before any search, so copies are never paired with each other.
    An empty table gives no rows; repeated rows are returned as often as they occur. A row without
    a ``doc_id`` joins the component of its fingerprint, null if no other row has that, and links no others.
    All joins are sorted: both sides grow with the documents, and none is gathered for a broadcast.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    links = hamming_links(nodes.select("fingerprint"), max_bits)
    for end in "ab":
        links = links.join(nodes.select(F.col("fingerprint").alias(end), F.col("node").alias(f"{end}_node")).hint("merge"), end)
    groups = connected_components(links.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    named = (nodes.join(groups.hint("merge"), "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of every near-duplicate group, and rows without a ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by SimHash: three-word shingles, at most three differing bits.

    Returns ``doc_id``, the ``fingerprint`` as 16 hexadecimal digits, and ``component_id``.
    """
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
