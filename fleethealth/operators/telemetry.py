"""Telemetry cleaning and per-reading rules.

Readings are de-duplicated and pivoted per (component, time bucket). The bucket is the
reading's time cut to ``bucket_unit``; partitioning by component *and* bucket keeps a
component that sends a third of all readings from landing in one task, while a single
exchange still serves de-duplication, the pivot and the per-bucket fill of ``sequences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.channels import CHANNELS
from ..functions.exprs import (channel_unit, health_flag, nan_to_null, parse_event_time,
                               time_bucket)
from .ranking import broadcast_if_small

REASONS = ("no_component", "bad_time", "bad_channel", "duplicate")
CLEAN_COLUMNS = ["sensor_id", "component_id", "tail_number", "parameter", "value", "unit",
                 "sensor_health", "event_time"]
DEFAULT_BUCKET_UNIT = "hour"


def classify_readings(sensor_data: DataFrame, channels=CHANNELS,
                      bucket_unit: str = DEFAULT_BUCKET_UNIT) -> DataFrame:
    """Every raw reading with ``event_time``, ``time_bucket`` and ``reason``.

    ``reason`` is NULL for a kept reading, else the first failing rule among missing
    component, unparseable time, unknown channel (exact, case-sensitive) and duplicate.
    A duplicate repeats the component, time and channel of a kept reading with a lower
    ``sensor_id``; the lowest one survives even when its value is NULL. Kept NaN values
    become NULL; dropped readings keep the value they came with.

    One scan and one exchange serve all rules. Readings that already failed one are spread
    by ``sensor_id``, so that many with no component or time never meet in one task.
    """
    parsed = (sensor_data
              .withColumn("event_time", parse_event_time("timestamp"))
              .withColumn("reason",
                          F.when(F.col("component_id").isNull(), F.lit("no_component"))
                           .when(F.col("event_time").isNull(), F.lit("bad_time"))
                           .when(~F.coalesce(F.col("parameter").isin(*channels), F.lit(False)),
                                 F.lit("bad_channel")))
              .withColumn("time_bucket", F.when(F.col("reason").isNull(), time_bucket("event_time", bucket_unit)))
              .withColumn("_apart", F.when(F.col("reason").isNotNull(), F.col("sensor_id")))
              .repartition("component_id", "time_bucket", "_apart"))
    first = F.min("sensor_id").over(
        Window.partitionBy("component_id", "time_bucket", "_apart", "event_time", "parameter"))
    return (parsed
            .withColumn("reason", F.coalesce("reason", F.when(F.col("sensor_id") != first, F.lit("duplicate"))))
            .withColumn("value", F.when(F.col("reason").isNull(), nan_to_null("value")).otherwise(F.col("value")))
            .drop("_apart"))


def clean_readings(sensor_data: DataFrame, channels=CHANNELS,
                   bucket_unit: str = DEFAULT_BUCKET_UNIT, keep_bucket: bool = False) -> DataFrame:
    """Readings that pass every rule, with their parsed ``event_time``."""
    parsed = (sensor_data
              .withColumn("event_time", parse_event_time("timestamp"))
              .withColumn("value", nan_to_null("value"))
              .filter(F.col("component_id").isNotNull() & F.col("event_time").isNotNull()
                      & F.col("parameter").isin(*channels))
              .withColumn("time_bucket", time_bucket("event_time", bucket_unit))
              .repartition("component_id", "time_bucket"))
    key = Window.partitionBy("component_id", "time_bucket", "event_time", "parameter")
    kept = (parsed.withColumn("_first", F.min("sensor_id").over(key))
            .filter(F.coalesce(F.col("sensor_id") == F.col("_first"), F.lit(True))).drop("_first"))
    cols = CLEAN_COLUMNS + (["time_bucket"] if keep_bucket else [])
    return kept.select(*cols)


def quarantine(classified: DataFrame) -> DataFrame:
    """Dropped readings with their reason, all raw columns kept."""
    return classified.filter(F.col("reason").isNotNull()).drop("time_bucket")


def ingest_counts(classified: DataFrame) -> DataFrame:
    """One row: rows in, rows kept, and rows dropped per reason."""
    r = F.col("reason")
    return classified.agg(
        F.count(F.lit(1)).alias("rows_in"),
        *[F.count_if(r == name).alias(name) for name in ("no_component", "bad_time", "bad_channel")],
        F.count_if(r == "duplicate").alias("duplicates"),
        F.count_if(r.isNull()).alias("rows_kept"))


def tag_units(sensor_data: DataFrame) -> DataFrame:
    """Each reading's unit from its exact channel name, and whether the stored unit differs."""
    unit = channel_unit("parameter")
    return sensor_data.select(
        "sensor_id", "parameter", unit.alias("unit"), F.col("unit").alias("stored_unit"),
        F.coalesce(F.col("unit") != unit, F.lit(True)).alias("unit_mismatch"))


def flag_sensor_health(sensor_data: DataFrame) -> DataFrame:
    """Recomputed health flag of each reading beside the flag the recorder reported."""
    flag = health_flag("value", "parameter")
    return sensor_data.select(
        "sensor_id", "value", F.col("sensor_health").alias("reported"),
        flag.alias("sensor_health"),
        F.coalesce(F.col("sensor_health") != flag, F.lit(True)).alias("disagrees"))


def channel_series(clean: DataFrame, channel: str = "oil_press") -> DataFrame:
    """One channel per component over time; readings sharing a time are averaged."""
    return (clean.filter((F.col("parameter") == channel) & F.col("value").isNotNull())
            .groupBy("component_id", "event_time").agg(F.avg("value").alias("value")))


def channel_value_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 1st, 50th and 99th percentile per channel.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so a channel with billions of readings never gathers them in one place; its answer is
    always one of the channel's values, within 1/accuracy of the requested rank.
    """
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    return (clean.filter(F.col("value").isNotNull()).groupBy("parameter")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("parameter", "readings", F.col("_q")[0].alias("p01"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99")))


# Comparisons a failure-mode rule may use; other operator texts never match.
RULE_OPERATORS = ("<", "<=", ">", ">=", "=", "!=")


def match_failure_rules(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings for which 'value <operator> threshold' holds on the rule's exact channel.

    The join is an equi-join on the channel name, so each reading meets only its own
    channel's rules; the comparison is applied after it.
    """
    v, t, op = F.col("value"), F.col("threshold_value"), F.col("operator")
    holds = (F.when(op == "<", v < t).when(op == "<=", v <= t).when(op == ">", v > t)
              .when(op == ">=", v >= t).when(op == "=", v == t).when(op == "!=", v != t))
    r = rules.filter(F.col("operator").isin(*RULE_OPERATORS) & t.isNotNull()).select(
        "rule_id", F.col("failure_mode"), F.col("sensor_parameter").alias("parameter"),
        "threshold_value", "operator")
    return (clean.filter(v.isNotNull()).select("sensor_id", "component_id", "event_time",
                                               "parameter", "value")
            .join(broadcast_if_small(r), "parameter")
            .filter(F.coalesce(holds, F.lit(False)))
            .select("sensor_id", "rule_id", "component_id", "event_time", "failure_mode",
                    "value", "threshold_value", "operator"))


def sensor_health_overview(clean: DataFrame, calibration: DataFrame, as_of: str = "2026-07-01",
                           faulty_share: float = 0.5, degraded_share: float = 0.1, parts: int = 16) -> DataFrame:
    """Per component and channel: readings, flagged, 3-sigma outliers, calibration, status.

    Mean and deviation come from one grouped aggregate; outliers are counted in a second
    pass joined on the same keys, so no window has to hold a whole channel's history. For that join
    every channel's readings are dealt by time over ``parts`` groups, each with its copy of the statistics.
    """
    keys = ["component_id", "parameter"]
    flagged = clean.withColumn("_flag", health_flag("value", "parameter"))
    stats = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("_flag").cast("long").alias("flagged"),
        F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"),
        F.count("value").alias("_n"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part")
    outliers = (flagged.filter(F.col("value").isNotNull())
        .withColumn("_part", F.pmod(F.hash("event_time"), F.lit(parts))).join(
        stats.filter(F.col("_n") >= 2).select(*keys, "_mean", "_sd", copies), [*keys, "_part"])
        .groupBy(*keys).agg(F.count_if(F.abs(F.col("value") - F.col("_mean"))
                                       > 3 * F.col("_sd")).alias("outliers")))
    cal = calibration.dropDuplicates(keys).select(*keys, "calibration_date", "next_due_date")
    share = F.col("flagged") / F.col("readings")
    status = (F.when(share >= faulty_share, F.lit("faulty"))
               .when((share >= degraded_share)
                     | F.coalesce(F.col("next_due_date") < F.lit(as_of).cast("date"), F.lit(False)),
                     F.lit("degraded"))
               .otherwise(F.lit("healthy")))
    return (stats.join(outliers, keys, "left").join(cal, keys, "left")
            .select(*keys, "readings", "flagged",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
                    "calibration_date", "next_due_date", status.alias("health_status")))
