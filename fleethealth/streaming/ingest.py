"""Continuous telemetry ingest with the batch rules and cross-batch de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.channels import CHANNELS
from ..operators.telemetry import CLEAN_COLUMNS, classify_readings
from ..sources.store import BatchLog

CLEAN_SCHEMA = ("sensor_id bigint, component_id bigint, tail_number string, parameter string, "
                "value double, unit string, sensor_health int, event_time timestamp_ntz, event_month date")

KEY = ["component_id", "event_time", "parameter"]


def ingest_batch(spark, batch: DataFrame, batch_id: int, clean: BatchLog, quarantine: BatchLog,
                 channels=CHANNELS) -> None:
    """Clean one micro-batch into the clean and quarantine logs under its batch id.

    The first-arrived reading of a key wins: within the batch the lowest sensor_id, across
    batches any reading kept by an earlier batch. The clean log is partitioned by month, and only
    the months that the batch has readings of are read back, so a late reading costs one month.
    A replayed batch that already committed writes nothing.
    """
    if clean.committed(batch_id) is not None and quarantine.committed(batch_id) is not None:
        return
    own = (classify_readings(batch, channels).drop("time_bucket")
           .withColumn("event_month", F.trunc("event_time", "month")).persist())
    decided = own
    earlier = clean.read(CLEAN_SCHEMA, before=batch_id)
    if earlier is not None:
        months = [r[0] for r in own.filter(F.col("reason").isNull()).select("event_month").distinct().collect()]
        seen = (earlier.filter(F.col("event_month").isin(months)).select(*KEY).distinct()
                .withColumn("_seen", F.lit("duplicate")))
        decided = own.join(seen, KEY, "left").withColumn("reason", F.coalesce("reason", "_seen")).drop("_seen")
    kept = decided.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "event_month")
    clean.write(batch_id, kept.hint("rebalance", "event_month"), ("event_month",))
    quarantine.write(batch_id, decided.filter(F.col("reason").isNotNull()).drop("event_time", "event_month"))
    own.unpersist()


def run_ingest_stream(readings: DataFrame, clean_root: str, quarantine_root: str, checkpoint: str,
                      available_now: bool = True, then=None, **trigger):
    """Start the continuous ingest of a stream of raw readings into the clean and
    quarantine batch logs below the given folders.

    ``then(kept, batch_id)`` gets the readings that a batch added. It is called again if the stream
    stopped before the batch was done, so it must write under the batch id too.
    """
    spark = readings.sparkSession
    clean, quarantine = BatchLog(spark, clean_root), BatchLog(spark, quarantine_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, clean, quarantine)
        if then:
            then(spark.read.schema(CLEAN_SCHEMA).parquet(clean.committed(batch_id)), batch_id)

    writer = readings.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()


def read_clean(spark, clean_root: str) -> DataFrame:
    """All clean readings written so far."""
    out = BatchLog(spark, clean_root).read(CLEAN_SCHEMA)
    return (out if out is not None else spark.createDataFrame([], CLEAN_SCHEMA)).drop("event_month")
