"""Newest-per-key, top-k-per-key, global ranks and positions, all without funnelling a
whole key or table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import time_bucket
from ..session import ensure_checkpoint_dir


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a lookup table after checking that it has at most ``max_rows`` rows.

    Used for lookups joined on a handful of distinct keys (channel names, failure modes),
    where a shuffle join would send each key's rows to a single task. Larger tables are
    left to the planner, which sorts or hashes both sides and splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULLs lose).

    A grouped ``max`` over a struct whose leading fields are the order: partial aggregation
    runs before the shuffle, so a key with millions of rows costs one row per task.
    """
    fields = list(dict.fromkeys(order + [p for p in payload if p not in order]))
    top = F.max(F.struct(*[F.col(c) for c in fields])).alias("_top")
    out = df.groupBy(*keys).agg(top)
    return out.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in payload if c not in keys])


def top_k_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per key in ``order``, numbered from 1.

    ``row_number() <= k`` with a small k is planned with a partial group limit before the
    shuffle, so each task forwards at most k rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` across the cluster.

    The rows are range-sorted, tagged with their partition and position in it, and
    checkpointed once so both passes see the same partitions; per-partition counts (one
    row per partition) then give each partition's offset.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + local + 1)
            .drop("_part", "_mono", "_off"))


def deal_ranges(df: DataFrame, *order: str) -> DataFrame:
    """Rows dealt to tasks by ranges of ``order``, with the number of their ``range``.

    Rows equal in ``order`` share a range. The rows are written once, so that all later passes see the
    same ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()


def running_total(dealt: DataFrame, keys: list[str], order: str, amount: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over all rows of the same keys up to this row's ``order``, ties included.

    ``dealt`` comes from :func:`deal_ranges`, by its keys and then ``order``. Each range is summed by
    itself and raised by the total of earlier ranges, one row per range and key. No key is NULL.
    """
    inside = Window.partitionBy("range", *keys).orderBy(order)
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (dealt.groupBy("range", *keys).agg(F.sum(amount).alias("total"))
               .select("range", *keys, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier")))
    return (dealt.withColumn(name, F.sum(amount).over(inside)).join(earlier, ["range", *keys])
            .withColumn(name, F.col(name) + F.col("earlier")).drop("earlier"))


def positions(df: DataFrame, keys: list[str], time_col: str, tie_col: str,
              name: str = "seq", bucket_unit: str = "day") -> DataFrame:
    """1-based position of each row within ``keys`` by ``time_col`` then ``tie_col``
    ascending, NULL times last.

    Rows are numbered per (key, time bucket) and shifted by the running count of earlier
    buckets, taken from a table with one row per bucket.
    """
    bucket = time_bucket(time_col, bucket_unit)
    tagged = df.withColumn("_b", bucket)
    counts = tagged.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*keys, "_b", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(F.col("_b").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(
        F.col(time_col).asc_nulls_last(), F.col(tie_col).asc()))
    return (tagged.withColumn("_rn", local)
            .join(offsets, [tagged[k].eqNullSafe(offsets[k]) for k in keys + ["_b"]])
            .select(tagged["*"], (F.col("_off") + F.col("_rn")).alias(name))
            .drop("_b", "_rn"))
