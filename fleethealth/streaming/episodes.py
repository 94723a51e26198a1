"""Failure episodes kept current as telemetry arrives, in order or days late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..operators.telemetry import match_failure_rules
from ..sources.store import BatchLog
from .ingest import run_ingest_stream

SPELLS = ("component_id bigint, failure_mode string, start_time timestamp_ntz, end_time timestamp_ntz, "
          "readings bigint, channels array<string>, month date")
KEYS = ["component_id", "failure_mode"]


def update_episodes(matches: DataFrame, batch_id: int, log: BatchLog) -> list:
    """Join the matches of one batch to the stored episodes; returns the months it had to load.

    Episodes are stored by month, cut where a month ends. Only months that the batch has matches in
    are loaded and written anew: usually the current one, and older ones when late readings come.
    All others stay out of the stream's work, however many there are. No watermark is needed, so a
    reading with a wrong date in the future makes no other one late.
    """
    if log.committed(batch_id) is not None:
        return []
    fresh = history.hourly_matches(matches).withColumn("month", F.trunc("start_time", "month")).persist()
    months = [r["month"] for r in fresh.select("month").distinct().collect()]
    stored = log.newest_parts(SPELLS, "month", before=batch_id)
    spells = fresh if stored is None else fresh.unionByName(stored.where(F.col("month").isin(months)))
    log.write(batch_id, history.join_spells(spells, [*KEYS, "month"]), ("month",))
    fresh.unpersist()
    return months


def read_episodes(spark: SparkSession, root: str) -> DataFrame:
    """All episodes so far, those that run over the end of a month in one piece."""
    stored = BatchLog(spark, root).newest_parts(SPELLS, "month")
    spells = spark.createDataFrame([], SPELLS) if stored is None else stored
    return history.count_channels(history.join_spells(spells.drop("month"), KEYS))


def run_episode_stream(readings: DataFrame, rules: DataFrame, root: str, available_now: bool = True, **trigger):
    """Clean a stream of raw readings and keep the episodes below ``root`` up to date after every batch."""
    log = BatchLog(readings.sparkSession, f"{root}/episodes")

    def on_clean(kept: DataFrame, batch_id: int) -> None:
        update_episodes(history.failure_matches(match_failure_rules(kept, rules), rules), batch_id, log)

    return run_ingest_stream(readings, f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint", available_now, on_clean, **trigger)
