"""Wide telemetry, scaling, ten-step training windows and rolling features.

Per-component order matters here (fills, windows of consecutive rows), yet one component
may hold a large share of all readings. No step therefore partitions by component alone:

* Fills run per (component, time bucket). A small table with one row per bucket carries
  each channel's last value forward across buckets, and the component's first value
  backward to its leading gaps.
* Row positions come from per-bucket counts turned into running offsets, again on the
  small bucket table.
* Windows of consecutive rows are cut per (component, chunk of ``chunk_rows`` positions);
  the last ``width - 1`` rows of a chunk are copied into the next one as a halo so that
  windows crossing a chunk edge are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.channels import CHANNELS
from ..functions.exprs import time_bucket
from ..session import ensure_checkpoint_dir
from .ranking import broadcast_if_small
from .telemetry import DEFAULT_BUCKET_UNIT

WINDOW_ROWS = 10
DEFAULT_CHUNK_ROWS = 50_000
SPLIT_SEED = 42


def _bucket(unit: str) -> F.Column:
    return time_bucket("event_time", unit)


def pivot_readings(clean: DataFrame, channels=CHANNELS) -> DataFrame:
    """One row per component and time with each channel's mean value there (NULL values
    ignored), plus ``time_bucket``. Expects ``clean`` to carry ``time_bucket``."""
    # Conditional averages in one hash aggregate; this keeps the pivot in generated code.
    p, v = F.col("parameter"), F.col("value")
    return (clean.filter(v.isNotNull())
            .groupBy("component_id", "time_bucket", "event_time")
            .agg(*[F.avg(F.when(p == c, v)).alias(c) for c in channels]))


def fill_gaps(pivoted: DataFrame, channels=CHANNELS) -> DataFrame:
    """Forward fill, then backward fill, per component in time order; then drop rows that
    still hold a NULL (a component that never reports a channel disappears).
    Values never pass between components.

    The rows filled within their bucket are checkpointed once (a reliable checkpoint in
    ``spark.checkpoint.dir``): both the per-bucket summaries and the final fill read them,
    so the readings behind them are scanned and shuffled a single time.
    """
    keys = ["component_id", "time_bucket"]
    ensure_checkpoint_dir(pivoted.sparkSession)
    local = Window.partitionBy(*keys).orderBy("event_time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = pivoted.select(
        "component_id", "time_bucket", "event_time",
        *[F.last(c, ignorenulls=True).over(local).alias(c) for c in channels]).checkpoint(eager=True)
    # Per bucket: the last value (the filled value of its last row) and the first non-NULL
    # value of each channel.
    summary = filled.groupBy(*keys).agg(
        *[F.max_by(c, F.col("event_time")).alias(f"_last_{c}") for c in channels],
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("event_time"))).alias(f"_first_{c}")
          for c in channels])
    by_comp = Window.partitionBy("component_id").orderBy("time_bucket")
    before = by_comp.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_comp.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(
        *keys,
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in channels],
        *[F.first(f"_first_{c}", ignorenulls=True).over(whole).alias(f"_back_{c}") for c in channels])
    out = filled.join(carry, keys).select(
        "component_id", "event_time", "time_bucket",
        *[F.coalesce(c, f"_carry_{c}", f"_back_{c}").alias(c) for c in channels])
    return out.dropna(subset=list(channels))


def wide_telemetry(clean_with_bucket: DataFrame, channels=CHANNELS) -> DataFrame:
    """Clean readings pivoted and gap-filled: component_id, event_time, one column per
    channel (and the internal ``time_bucket``)."""
    return fill_gaps(pivot_readings(clean_with_bucket, channels), channels)


def channel_ranges(wide: DataFrame, channels=CHANNELS) -> DataFrame:
    """One row: min and max of every channel over the whole table (scaling statistics)."""
    return wide.agg(*[F.min(c).alias(f"{c}_min") for c in channels],
                    *[F.max(c).alias(f"{c}_max") for c in channels])


def scale_channels(wide: DataFrame, ranges: dict[str, tuple[float, float]],
                   channels=CHANNELS) -> DataFrame:
    """(x - min) / (max - min) per channel with fitted ranges; 0 when max = min."""
    cols = []
    for c in channels:
        lo, hi = ranges[c]
        if lo is None or hi is None or hi == lo:
            cols.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    rest = [c for c in wide.columns if c not in channels]
    return wide.select(*rest, *cols)


def fit_ranges(wide: DataFrame, channels=CHANNELS) -> dict[str, tuple[float, float]]:
    """Collect the per-channel (min, max): twenty numbers."""
    row = channel_ranges(wide, channels).first()
    return {c: (row[f"{c}_min"], row[f"{c}_max"]) for c in channels}


def ranges_frame(spark: SparkSession, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Scaling statistics as a table (channel, min, max) for storage beside a model.

    Both are NULL when no component reports all channels, since there are no wide rows then.
    """
    return spark.createDataFrame([(c, None if lo is None else float(lo), None if hi is None else float(hi))
                                  for c, (lo, hi) in ranges.items()],
                                 "channel string, min double, max double")


def label_scale(components: DataFrame) -> float:
    """y_max: the largest remaining useful life over all components, or 1 if NULL or 0."""
    y = components.agg(F.max("remaining_useful_life")).first()[0]
    return 1.0 if y is None or y == 0 else float(y)


def index_rows(wide: DataFrame, bucket_unit: str = DEFAULT_BUCKET_UNIT) -> DataFrame:
    """Add ``pos``, each row's 1-based position within its component in time order."""
    if "time_bucket" not in wide.columns:
        wide = wide.withColumn("time_bucket", _bucket(bucket_unit))
    keys = ["component_id", "time_bucket"]
    counts = wide.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(
        Window.partitionBy("component_id").orderBy("time_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy("event_time"))
    return (wide.withColumn("_rn", local).join(offsets, keys)
            .withColumn("pos", F.col("_offset") + F.col("_rn")).drop("_rn", "_offset"))


def with_halo(indexed: DataFrame, width: int = WINDOW_ROWS,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` positions; the last ``width - 1`` rows of a
    chunk also appear in the next chunk with ``halo`` true."""
    chunk = F.floor((F.col("pos") - 1) / chunk_rows)
    in_tail = ((F.col("pos") - 1) % chunk_rows) >= (chunk_rows - (width - 1))
    targets = F.when(in_tail, F.array(F.struct(chunk.alias("chunk"), F.lit(False).alias("halo")),
                                      F.struct((chunk + 1).alias("chunk"), F.lit(True).alias("halo"))))\
               .otherwise(F.array(F.struct(chunk.alias("chunk"), F.lit(False).alias("halo"))))
    return (indexed.withColumn("_t", F.explode(targets))
            .withColumn("chunk", F.col("_t.chunk")).withColumn("halo", F.col("_t.halo")).drop("_t"))


def _trailing(width: int) -> Window:
    return (Window.partitionBy("component_id", "chunk").orderBy("pos")
            .rowsBetween(-(width - 1), Window.currentRow))


def sliding_sequences(scaled: DataFrame, channels=CHANNELS, width: int = WINDOW_ROWS,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS,
                      bucket_unit: str = DEFAULT_BUCKET_UNIT) -> DataFrame:
    """Every run of ``width`` consecutive rows per component (stride 1): component_id,
    end_time and ``sequence``, the steps oldest first, each the channel values in order."""
    rows = with_halo(index_rows(scaled, bucket_unit), width, chunk_rows)
    step = F.array(*[F.col(c) for c in channels])
    seq = F.collect_list(step).over(_trailing(width))
    return (rows.withColumn("sequence", seq)
            .filter(~F.col("halo") & (F.col("pos") >= width))
            .select("component_id", F.col("event_time").alias("end_time"), "sequence"))


def training_windows(scaled: DataFrame, components: DataFrame, y_max: float,
                     channels=CHANNELS, width: int = WINDOW_ROWS,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS,
                     bucket_unit: str = DEFAULT_BUCKET_UNIT) -> DataFrame:
    """Windows of components with a known remaining useful life, labelled RUL / y_max.

    The label table has one row per component; it is broadcast when a row count proves it
    small, so a component owning most windows is not joined in a single task. Beyond the
    bound the planner's skew-join splitting takes over.
    """
    windows = sliding_sequences(scaled, channels, width, chunk_rows, bucket_unit)
    return (windows.join(broadcast_if_small(_labels(components, y_max), 1_000_000), "component_id")
            .select("component_id", "end_time", "sequence", "label"))


def _labels(components: DataFrame, y_max: float) -> DataFrame:
    return (components.filter(F.col("remaining_useful_life").isNotNull())
            .select("component_id", (F.col("remaining_useful_life") / F.lit(y_max)).alias("label")))


def window_features(scaled: DataFrame, components: DataFrame, y_max: float, channels=CHANNELS, width: int = WINDOW_ROWS,
                    bucket_unit: str = DEFAULT_BUCKET_UNIT) -> DataFrame:
    """The newest step of every training window with its label, without making the windows.

    A window ends at each row that has ``width - 1`` rows of its component before it, and its newest
    step is that row.
    """
    ends = _window_ends(scaled, width, bucket_unit, F.array(*channels).alias("features"))
    return (ends.join(broadcast_if_small(_labels(components, y_max).filter(~F.isnan("label")), 1_000_000), "component_id")
            .select("component_id", "end_time", "features", "label"))


def _window_ends(wide: DataFrame, width: int, bucket_unit: str, *more) -> DataFrame:
    return (index_rows(wide, bucket_unit).filter(F.col("pos") >= width)
            .select("component_id", F.col("event_time").alias("end_time"), *more))


def window_keys(wide: DataFrame, components: DataFrame, width: int = WINDOW_ROWS, bucket_unit: str = DEFAULT_BUCKET_UNIT) -> DataFrame:
    """Component and end time of every training window, without making the windows."""
    ends = _window_ends(wide.select("component_id", "event_time", "time_bucket"), width, bucket_unit)
    return ends.join(broadcast_if_small(_labels(components, 1.0).select("component_id"), 1_000_000), "component_id")


def newest_rows(wide: DataFrame, width: int = WINDOW_ROWS) -> DataFrame:
    """The last ``width`` rows of every component, which make up its newest window."""
    age = F.row_number().over(Window.partitionBy("component_id").orderBy(F.desc("event_time")))
    return wide.withColumn("_age", age).filter(F.col("_age") <= width).drop("_age")


def rolling_features(wide: DataFrame, channels=CHANNELS, width: int = WINDOW_ROWS,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS,
                     bucket_unit: str = DEFAULT_BUCKET_UNIT) -> DataFrame:
    """Mean and sample deviation of each channel over a row and the ``width - 1`` before it,
    for rows that have that many predecessors in their component."""
    rows = with_halo(index_rows(wide, bucket_unit), width, chunk_rows)
    w = _trailing(width)
    stats = []
    for c in channels:
        stats += [F.avg(c).over(w).alias(f"{c}_mean_{width}"),
                  F.stddev_samp(c).over(w).alias(f"{c}_std_{width}")]
    return (rows.select("component_id", "event_time", "pos", "halo", *stats)
            .filter(~F.col("halo") & (F.col("pos") >= width)).drop("pos", "halo"))


def split_side(seed: int = SPLIT_SEED, test_share: float = 0.2) -> F.Column:
    """'test' or 'train' from a digest of (seed, component_id, end_time in microseconds).

    A fixed function of the key, so partitioning, batch sizes and reruns never move a
    window to the other side.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', end_time)")
    text = F.concat_ws("|", F.lit(str(seed)), F.col("component_id").cast("string"),
                       micros.cast("string"))
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.when(bucket < F.lit(int(test_share * 2 ** 32)), F.lit("test")).otherwise(F.lit("train"))


def window_split(windows: DataFrame, seed: int = SPLIT_SEED, test_share: float = 0.2) -> DataFrame:
    """The side ('train' or 'test') of every window."""
    return windows.select("component_id", "end_time", split_side(seed, test_share).alias("split"))
