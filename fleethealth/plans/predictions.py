"""Jobs over stored predictions: filters, newest-first views, statistics, exports, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import predictions as pred
from ..operators.storage import ingest_prediction_batch
from ..sources.store import export_delimited, read_delimited
from .context import FleetContext
from .risk import PREDICTIONS_WITH_RPN_CTE
from .risk import predictions_with_rpn

LATEST_SCHEMA = ("prediction_id bigint, component_id bigint, model_id bigint, prediction_type string, "
                 "predicted_value double, confidence double, prediction_time timestamp_ntz, "
                 "failure_mode string, rank int")
RECENT_SCHEMA = ("model_id bigint, prediction_id bigint, rank int, component_id bigint, "
                 "prediction_type string, predicted_value double, confidence double, "
                 "prediction_time timestamp_ntz")


def _p(spark, data_dir):
    return FleetContext.of(spark, data_dir).fleet.component_predictions


def critical_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure predictions above 0.9 confidence: the ones that raise alerts."""
    return pred.critical_predictions(_p(spark, data_dir))


def confidence_filter(spark: SparkSession, data_dir: str, level: float = 0.7) -> DataFrame:
    """Predictions of any type at or above a confidence level."""
    return pred.confidence_filter(_p(spark, data_dir), level)


def latest_predictions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The fleet's newest predictions with their rank."""
    return pred.latest_predictions(_p(spark, data_dir), n).orderBy("rank")


def recent_predictions_per_model(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """Each model's newest predictions, ranked; the input of the model reports."""
    return pred.recent_predictions_per_model(_p(spark, data_dir), k)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence and predicted value with NaN and infinities made NULL, and how many were."""
    return pred.coerce_numeric(_p(spark, data_dir))


def latest_critical_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component's newest critical failure prediction: horizon, confidence, explanation."""
    return pred.latest_critical_prediction(_p(spark, data_dir))


def component_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: mean confidence, critical and total predictions, recorded life, condition and health."""
    f = FleetContext.of(spark, data_dir).fleet
    return pred.component_prediction_summary(f.components, f.component_predictions)


def mean_rul_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted value per component with its standard error."""
    return pred.mean_rul_by_component(_p(spark, data_dir))


def mean_rul_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted value per component and prediction time (the remaining-life trend)."""
    return pred.mean_rul_trend(_p(spark, data_dir))


def rul_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component's remaining-life predictions, oldest first, with risk priority."""
    return pred.rul_series(predictions_with_rpn(spark, data_dir))


def dashboard_prediction_export(spark: SparkSession, data_dir: str, n: int = 100,
                                level: float = 0.7) -> DataFrame:
    """The n newest predictions, then those at or above ``level``, exported as CSV."""
    ctx = FleetContext.of(spark, data_dir)
    top = pred.latest_predictions(_p(spark, data_dir), n)
    kept = top.filter(F.when(~F.isnan("confidence"), F.col("confidence")) >= level)
    path = ctx.path("exports", "dashboard_predictions")
    export_delimited(kept, path, order=["rank"])
    return read_delimited(spark, path, LATEST_SCHEMA).orderBy("rank")


def model_prediction_export(spark: SparkSession, data_dir: str, model_id: int = 99,
                            k: int = 500) -> DataFrame:
    """One model's newest predictions exported as CSV for offline review."""
    ctx = FleetContext.of(spark, data_dir)
    recent = pred.recent_predictions_per_model(
        _p(spark, data_dir).filter(F.col("model_id") == model_id), k)
    path = ctx.path("exports", f"model_{model_id}_predictions")
    export_delimited(recent, path, order=["rank"])
    return read_delimited(spark, path, RECENT_SCHEMA).orderBy("rank")


def prediction_batch_ingest(spark: SparkSession, data_dir: str,
                            as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Validate the prediction table as an incoming batch and append it to the store."""
    ctx = FleetContext.of(spark, data_dir)
    f = ctx.fleet
    store = ctx.store("prediction_ingest")
    decided, appended = ingest_prediction_batch(store, f.component_predictions, f.components,
                                                f.predictive_models, as_of)
    store.replace("ingest_report", spark.createDataFrame([(appended,)], "rows_appended bigint"))
    return decided


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.
# ---------------------------------------------------------------------------------------

_LISTED = ("prediction_id, component_id, model_id, prediction_type, predicted_value, confidence, "
           "time_horizon, prediction_time, failure_mode")
_LATEST_COLS = ("prediction_id, component_id, model_id, prediction_type, predicted_value, confidence, "
                "prediction_time, failure_mode")

CRITICAL_PREDICTIONS_SQL = f"""
SELECT {_LISTED} FROM component_predictions
WHERE prediction_type = 'failure' AND confidence > 0.9 AND NOT isnan(CAST(CAST(confidence AS VARCHAR) AS DOUBLE))"""

CONFIDENCE_FILTER_SQL = f"""
SELECT {_LISTED} FROM component_predictions WHERE confidence >= 0.7 AND NOT isnan(CAST(CAST(confidence AS VARCHAR) AS DOUBLE))"""

LATEST_PREDICTIONS_SQL = f"""
SELECT {_LATEST_COLS},
  CAST(row_number() OVER (ORDER BY prediction_time DESC NULLS LAST, prediction_id DESC) AS INTEGER) AS rank
FROM component_predictions
ORDER BY rank LIMIT 100"""

RECENT_PREDICTIONS_CTE = """
recent AS (
  SELECT model_id, prediction_id,
    CAST(row_number() OVER (PARTITION BY model_id ORDER BY prediction_time DESC NULLS LAST,
                                                   prediction_id DESC) AS INTEGER) AS rank,
    component_id, prediction_type, predicted_value, confidence, prediction_time
  FROM component_predictions WHERE model_id IS NOT NULL
  QUALIFY rank <= 500)"""

RECENT_PREDICTIONS_PER_MODEL_SQL = f"WITH {RECENT_PREDICTIONS_CTE} SELECT * FROM recent"

_FINITE = "CASE WHEN {c} IS NULL OR isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) OR isinf(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END"
COERCE_NUMERIC_SQL = f"""
SELECT prediction_id, {_FINITE.format(c='confidence')} AS confidence_num,
  {_FINITE.format(c='predicted_value')} AS value_num,
  CAST(({_FINITE.format(c='confidence')} IS NULL)::INTEGER
       + ({_FINITE.format(c='predicted_value')} IS NULL)::INTEGER AS INTEGER) AS bad_values
FROM component_predictions"""

LATEST_CRITICAL_PREDICTION_SQL = f"""
SELECT component_id, prediction_id, time_horizon, confidence, explanation, prediction_time
FROM component_predictions
WHERE prediction_type = 'failure' AND confidence > 0.9 AND NOT isnan(CAST(CAST(confidence AS VARCHAR) AS DOUBLE))
QUALIFY row_number() OVER (PARTITION BY component_id
                           ORDER BY prediction_time DESC NULLS LAST, prediction_id DESC) = 1"""

COMPONENT_PREDICTION_SUMMARY_SQL = """
SELECT c.component_id, coalesce(s.mean_conf, 0) * 100 AS mean_confidence_pct,
       coalesce(s.critical, 0) AS critical, coalesce(s.predictions, 0) AS predictions,
       c.remaining_useful_life, c.condition, c.last_health_score
FROM components c LEFT JOIN (
  SELECT component_id, avg(CASE WHEN isnan(CAST(CAST(confidence AS VARCHAR) AS DOUBLE)) THEN NULL ELSE confidence END) AS mean_conf,
         count(*) FILTER (WHERE prediction_type = 'failure' AND confidence > 0.9 AND NOT isnan(CAST(CAST(confidence AS VARCHAR) AS DOUBLE))) AS critical,
         count(*) AS predictions
  FROM component_predictions GROUP BY component_id) s USING (component_id)"""

MEAN_RUL_BY_COMPONENT_SQL = """
SELECT component_id, count(*) AS n, avg(predicted_value) AS mean_value,
       CASE WHEN count(*) >= 2 THEN stddev_samp(predicted_value) / sqrt(count(*)) END AS std_error
FROM component_predictions WHERE predicted_value IS NOT NULL AND NOT isnan(CAST(CAST(predicted_value AS VARCHAR) AS DOUBLE))
GROUP BY component_id"""

MEAN_RUL_TREND_SQL = """
SELECT component_id, prediction_time, count(*) AS n, avg(predicted_value) AS mean_value
FROM component_predictions
WHERE predicted_value IS NOT NULL AND NOT isnan(CAST(CAST(predicted_value AS VARCHAR) AS DOUBLE)) AND prediction_time IS NOT NULL
GROUP BY component_id, prediction_time"""

RUL_SERIES_SQL = f"""WITH {PREDICTIONS_WITH_RPN_CTE}
SELECT component_id, prediction_id, prediction_time, predicted_value, confidence, rpn_calc,
  row_number() OVER (PARTITION BY component_id ORDER BY prediction_time ASC NULLS LAST, prediction_id) AS seq
FROM pwr WHERE prediction_type = 'remaining_life'"""

DASHBOARD_PREDICTION_EXPORT_SQL = f"""
SELECT * FROM ({LATEST_PREDICTIONS_SQL})
WHERE confidence >= 0.7 AND NOT isnan(CAST(CAST(confidence AS VARCHAR) AS DOUBLE)) ORDER BY rank"""

MODEL_PREDICTION_EXPORT_SQL = f"""WITH {RECENT_PREDICTIONS_CTE}
SELECT * FROM recent WHERE model_id = 99 ORDER BY rank"""

PREDICTION_BATCH_INGEST_SQL = """
SELECT prediction_id, reason IS NULL AS accepted, reason,
  reason IS NULL AND coalesce(prediction_type = 'failure' AND confidence > 0.9 AND NOT isnan(CAST(CAST(confidence AS VARCHAR) AS DOUBLE)), false)
    AS raises_alert
FROM (SELECT p.*, CASE
        WHEN p.component_id IS NULL OR p.component_id NOT IN (SELECT component_id FROM components
                                                             WHERE component_id IS NOT NULL) THEN 'unknown_component'
        WHEN p.model_id IS NULL OR p.model_id NOT IN (SELECT model_id FROM predictive_models
                                                     WHERE model_id IS NOT NULL) THEN 'unknown_model'
      END AS reason FROM component_predictions p)"""
