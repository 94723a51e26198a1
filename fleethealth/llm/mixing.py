"""Mix sources to target token shares by entropy balancing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import materialize, read_documents, text_slices, texts_of, unused_names
from .words import word_counts

MOST_COPIES = 3
_MISSING = ""


def _source_key(source: str = "source") -> Column:
    """Sources as join keys; a missing source is a source of its own, unlike the empty name."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(_MISSING))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the number of words in every whole text, zero if it is null."""
    def run(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(word_counts(texts_of(batch)), pa.int64())],
                ["doc_id", "source", "size"])
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _source_key().alias("source"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "doc_id long, source string, size long")


def target_sizes(sizes: dict[str, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str, float]:
    """Share out the total size by weights that repeat over the sources in code point order, missing last.

    No target exceeds ``MOST_COPIES`` times its source; the excess is shared among the others.
    """
    order = sorted(sizes, key=lambda s: (s == _MISSING, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_, rest = {}, set(order), float(sum(sizes.values()))
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] > MOST_COPIES * sizes[s]]
        for s in full or sorted(open_):
            targets[s] = float(MOST_COPIES * sizes[s]) if full else unit * weight[s]
            open_.discard(s)
        rest -= sum(targets[s] for s in full)
    return targets


def balance(histogram: DataFrame, sizes: dict[str, int], documents: dict[str, int], targets: dict[str, float]) -> dict[str, float]:
    """The tilt of each source: a document of x mean sizes is taken min(3, exp(tilt * x)) times.

    These rates are the closest to one copy of each document, in relative entropy, that give each
    source its target size and no document more than three copies. The tilts are the maximum of the
    convex dual problem. Each Newton step sums gradient and curvature over ``histogram`` (``source,
    size, n``) in one job for all sources at once; a step that leaves the interval known to hold the
    solution is replaced by its middle. Sums are exact decimals, so reruns give equal tilts.
    """
    spark = histogram.sparkSession
    solved = {s: math.inf for s in sizes if targets[s] >= MOST_COPIES * sizes[s]}
    state = {s: (0.0, -1e3, 1e3 * documents[s]) for s in sizes if s not in solved}
    for _ in range(100):
        if not state:
            break
        now = spark.createDataFrame([(s, tilt, sizes[s] / documents[s]) for s, (tilt, _, _) in state.items()],
                                    "source string, tilt double, mean double")
        x = F.col("size") / F.col("mean")
        words, rate = F.col("n") * F.col("size"), F.exp(F.least(F.col("tilt") * x, F.lit(2.0)))
        exact = lambda c: F.sum(c.cast("decimal(38,6)")).cast("double")
        sums = histogram.join(F.broadcast(now), "source").groupBy("source").agg(
            exact(words * F.least(rate, F.lit(float(MOST_COPIES)))).alias("value"),
            exact(F.when(rate < MOST_COPIES, words * x * rate).otherwise(0.0)).alias("slope")).collect()
        for row in sums:
            s, gap = row["source"], row["value"] - targets[row["source"]]
            tilt, low, high = state[s]
            low, high = (low, tilt) if gap > 0 else (tilt, high)
            step = tilt - gap / row["slope"] if row["slope"] else math.inf
            if abs(gap) <= 1e-7 * targets[s] + 1e-3 or high - low < 1e-12:
                solved[s] = tilt
                del state[s]
            else:
                state[s] = (step if low < step < high else (low + high) / 2, low, high)
    return solved | {s: tilt for s, (tilt, _, _) in state.items()}


def _round_rates(sizes: pd.DataFrame) -> pd.DataFrame:
    """Whole copies and further copies for each document size of one source.

    From long to short documents, words that rounding took too many or too few are carried on.
    """
    sizes = sizes.sort_values("size", ascending=False)
    whole = np.floor(sizes["rate"]).astype("int64")
    carried, extra = 0.0, []
    for size, n, part in zip(sizes["size"], sizes["n"], sizes["rate"] - whole):
        due = carried + n * part * size
        extra.append(min(max(round(due / size), 0), n if part else 0))
        carried = due - extra[-1] * size
    return sizes.assign(whole=whole, extra=extra)[["source", "size", "whole", "extra"]]


def mixing_plan(docs: DataFrame, parts: int = 64) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every row of ``docs``.

    Rates become whole copies: every document gets the whole part of its rate, and within each
    source the fractions add up, from long to short documents, to further copies. A source's taken
    size thus misses its target by little more than a short document. Which of several equally
    long documents get the copy depends on a hash of ``doc_id`` alone, so reruns agree. Documents
    without words get no copies. Only one row per source reaches Spark's driver.
    """
    rows = materialize(document_sizes(docs), "sizes")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part")
    histogram = materialize(rows.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "histogram")
    totals = {r["source"]: r for r in rows.groupBy("source").agg(
        F.sum("size").alias("size"), F.sum((F.col("size") > 0).cast("long")).alias("n")).collect()}
    sizes = {s: r["size"] for s, r in totals.items()}
    targets = target_sizes(sizes)
    tilts = balance(histogram, sizes, {s: r["n"] for s, r in totals.items()}, targets)
    sources = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], tilts[s] if sizes[s] else 0.0, sizes[s] / max(1, totals[s]["n"])) for s in sizes],
        "source string, source_size long, target double, tilt double, mean double")
    rate = F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(2.0))), F.lit(float(MOST_COPIES)))
    extra = (histogram.join(F.broadcast(sources), "source").select("source", "size", "n", rate.alias("rate"))
             .groupBy("source").applyInPandas(_round_rates, "source string, size long, whole long, extra long"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (rows.where("size > 0").groupBy("source", "size", part).agg(F.count("*").alias("n")).join(extra, ["source", "size"])
              .select("source", "size", "part", "whole",
                      (F.col("extra") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("extra")))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    return (rows.select("*", part).join(shares, ["source", "size", "part"], "left").withColumn("place", place)
            .join(F.broadcast(sources), "source")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce(F.col("whole") + (F.col("place") <= F.col("extra")).cast("long"), F.lit(0)).cast("long").alias("copies")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it, or left out.

    Rows that share a ``doc_id``, or have none, are each taken as often as the one taken most.
    """
    key, copies, copy = unused_names(docs, "taken_id", "taken_copies", "taken_copy")
    plan = mixing_plan(docs).where("copies > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies))
    taken = docs.join(plan.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col(key)))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy)).drop(copy)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    plan = mixing_plan(read_documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
