"""Predictive-failure alerts raised as predictions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import is_critical_prediction


def alert_stream(predictions: DataFrame, severity: str = "HIGH", level: float = 0.9) -> DataFrame:
    """Stateless: one alert per critical failure prediction, stamped with processing time."""
    return (predictions.filter(is_critical_prediction("prediction_type", "confidence", level))
            .select("prediction_id", "component_id",
                    F.lit("PREDICTIVE_FAILURE").alias("alert_type"), F.lit(severity).alias("severity"),
                    F.concat(F.lit("Predicted failure in "), F.col("time_horizon")).alias("message"),
                    F.localtimestamp().alias("generated_time"), F.lit(0).alias("resolved")))


def run_alert_stream(predictions: DataFrame, sink_path: str, checkpoint: str,
                     available_now: bool = True, **trigger):
    """Append alerts to a Parquet sink. The file sink's commit log and the checkpoint make
    each alert appear exactly once across restarts."""
    writer = (alert_stream(predictions).writeStream.format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()
