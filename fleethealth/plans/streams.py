"""Streaming jobs run to completion over a folder of tables (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.telemetry import CLEAN_COLUMNS
from ..sources.schemas import COMPONENT_PREDICTIONS, MAINTENANCE_LOGS, SENSOR_DATA
from ..sources.store import hadoop_path
from ..sources.tables import table_path
from ..streaming.alerts import run_alert_stream
from ..streaming.episodes import read_episodes, run_episode_stream
from ..streaming.ingest import read_clean, run_ingest_stream
from ..streaming.latest import run_latest_stream
from ..streaming.outcomes import read_outcomes, run_outcome_stream
from .context import FleetContext
from .history import FAILURE_EPISODES_SQL
from .predictions import LATEST_PREDICTIONS_SQL
from .telemetry import CLEAN_READINGS_SQL, MAINTENANCE_LOG_INGEST_SQL


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, batch_bytes: int = 1 << 30) -> DataFrame:
    """A table folder (or single file) read as a stream, in micro-batches of files of ``batch_bytes`` in all.

    Every batch costs several jobs and looks up earlier ones, so many small files share one."""
    path = table_path(data_dir, name, spark)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    fs, where = hadoop_path(spark, path)
    if not fs.getFileStatus(where).isDirectory():
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictive-failure alerts raised continuously from the prediction feed, exactly once each."""
    ctx = FleetContext.of(spark, data_dir)
    root = ctx.path("streams", "alerts")
    q = run_alert_stream(table_stream(spark, data_dir, "component_predictions", COMPONENT_PREDICTIONS),
                         f"{root}/sink", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/sink")


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet's 100 newest predictions, kept current batch by batch."""
    ctx = FleetContext.of(spark, data_dir)
    store = ctx.store("streams/latest")
    q = run_latest_stream(table_stream(spark, data_dir, "component_predictions", COMPONENT_PREDICTIONS),
                          store, ctx.path("streams", "latest_checkpoint"))
    q.awaitTermination()
    return store.read("top").orderBy("rank")


def stream_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry cleaned continuously with the batch rules and cross-batch de-duplication."""
    ctx = FleetContext.of(spark, data_dir)
    root = ctx.path("streams", "sensor_ingest")
    q = run_ingest_stream(table_stream(spark, data_dir, "sensor_data", SENSOR_DATA),
                          f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return read_clean(spark, f"{root}/clean").select(*CLEAN_COLUMNS)


def stream_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure episodes as mechanics review them, brought up to date with every batch of telemetry."""
    ctx = FleetContext.of(spark, data_dir)
    root = ctx.path("streams", "failure_episodes")
    run_episode_stream(table_stream(spark, data_dir, "sensor_data", SENSOR_DATA), ctx.fleet.failure_mode_rules, root).awaitTermination()
    return read_episodes(spark, f"{root}/episodes")


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure predictions that came true, each reported as soon as prediction and repair are both known."""
    root = FleetContext.of(spark, data_dir).path("streams", "prediction_outcomes")
    run_outcome_stream(table_stream(spark, data_dir, "component_predictions", COMPONENT_PREDICTIONS),
                       table_stream(spark, data_dir, "maintenance_logs", MAINTENANCE_LOGS), root).awaitTermination()
    return read_outcomes(spark, root)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the final state of the deterministic streams equals a batch job.
# ---------------------------------------------------------------------------------------

STREAM_LATEST_PREDICTIONS_SQL = f"""
SELECT *, coalesce(prediction_type = 'failure' AND confidence > 0.9 AND NOT isnan(CAST(CAST(confidence AS VARCHAR) AS DOUBLE)), false) AS is_critical
FROM ({LATEST_PREDICTIONS_SQL}) ORDER BY rank"""

STREAM_SENSOR_INGEST_SQL = CLEAN_READINGS_SQL

STREAM_PREDICTION_OUTCOMES_SQL = rf"""WITH
f AS (SELECT DISTINCT component_id, event_date FROM ({MAINTENANCE_LOG_INGEST_SQL})
  WHERE component_id IS NOT NULL AND event_date IS NOT NULL AND lower(trim(event_type)) IN ('repair', 'replacement'))
SELECT prediction_id, model_id, component_id, prediction_time, event_date AS failure_date,
  (event_date - prediction_time::DATE)::INTEGER AS days
FROM component_predictions p JOIN f USING (component_id)
WHERE prediction_type = 'failure' AND prediction_time IS NOT NULL AND regexp_full_match(time_horizon, '[0-9]+h')
  AND event_date BETWEEN prediction_time::DATE AND (prediction_time + to_hours(replace(time_horizon, 'h', '')::BIGINT))::DATE"""

STREAM_FAILURE_EPISODES_SQL = FAILURE_EPISODES_SQL
