"""Jobs over failure-mode ratings and predictions: RPN, risk labels, alerts, queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import risk
from ..operators.ranking import global_rank
from ..operators.storage import append_failure_alerts
from ..sources.schemas import ALERTS, FMEA_RATINGS
from .context import FleetContext


def _f(spark, data_dir):
    return FleetContext.of(spark, data_dir).fleet


def rpn_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against recomputed RPN per rating; writes the corrected ratings table."""
    ctx = FleetContext.of(spark, data_dir)
    ratings = ctx.fleet.fmea_ratings
    ctx.store("rpn_recompute").replace("fmea_ratings", risk.corrected_ratings(ratings))
    return risk.rpn_recompute(ratings)


def rpn_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating's RPN band and recommended action, highest RPN first."""
    out = risk.rpn_priority(_f(spark, data_dir).fmea_ratings)
    return out.orderBy(F.col("rpn").desc_nulls_last(), "fmea_id")


def fmea_rerate(spark: SparkSession, data_dir: str, failure_mode: str = "Oil Pressure Loss",
                rating: str = "occurrence", value: int = 6) -> DataFrame:
    """Set one rating of a failure mode everywhere and publish the new ratings table."""
    ctx = FleetContext.of(spark, data_dir)
    store = ctx.store("fmea_rerate")
    store.create_if_absent("fmea_ratings", ctx.fleet.fmea_ratings)
    current = store.read("fmea_ratings", FMEA_RATINGS)
    store.replace("fmea_ratings", risk.rerate(current, failure_mode, rating, value))
    return store.read("fmea_ratings", FMEA_RATINGS)


def components_needing_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component-rating pairs with low remaining life or high RPN, and why."""
    f = _f(spark, data_dir)
    return risk.components_needing_attention(f.components, f.fmea_ratings)


def predictions_with_rpn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prediction with the risk priority of its component's matching rating."""
    f = _f(spark, data_dir)
    return risk.predictions_with_rpn(f.component_predictions, f.fmea_ratings)


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component's newest remaining-life prediction with its risk priority."""
    f = _f(spark, data_dir)
    return risk.latest_prediction(f.component_predictions, f.fmea_ratings)


def component_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk label of every component: open alerts, else latest RPN, else health and remaining life."""
    f = _f(spark, data_dir)
    return risk.component_risk(f.components, f.alerts, latest_prediction(spark, data_dir)).drop("open_alerts")


def fmea_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of every (component, failure mode) pair that a prediction names."""
    f = _f(spark, data_dir)
    return risk.fmea_lookup(f.component_predictions, f.fmea_ratings)


def prediction_fmea_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confident predictions with all ratings of their component, highest RPN first."""
    f = _f(spark, data_dir)
    return risk.prediction_fmea_priority(f.component_predictions, f.fmea_ratings)


def fmea_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert level per rated prediction from its RPN band, raised when the model is very confident."""
    return risk.fmea_alerts(predictions_with_rpn(spark, data_dir))


def generate_alerts(spark: SparkSession, data_dir: str, severity: str = "HIGH",
                    as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Raise a PREDICTIVE_FAILURE alert for each critical failure prediction without one,
    appended to the alert table with new ids; a rerun appends nothing."""
    ctx = FleetContext.of(spark, data_dir)
    f = ctx.fleet
    raised = risk.raise_failure_alerts(f.component_predictions, f.alerts, as_of, severity)
    store = ctx.store("generate_alerts")
    store.create_if_absent("alerts", f.alerts)
    append_failure_alerts(store, raised)
    stored = store.read("alerts", ALERTS)
    return (stored.join(raised.select("prediction_id"), "prediction_id", "left_semi")
            .filter(F.col("alert_type") == "PREDICTIVE_FAILURE")
            .select("prediction_id", "component_id", "alert_type", "severity", "message",
                    "generated_time", "resolved"))


def maintenance_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All components ranked by max RPN, remaining life and confidence (distributed rank)."""
    f = _f(spark, data_dir)
    inputs = risk.maintenance_queue_inputs(f.components, f.fmea_ratings, latest_prediction(spark, data_dir))
    return global_rank(inputs, risk.queue_order(), "queue_rank")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.
# ---------------------------------------------------------------------------------------
RPN_EXPR = "severity * occurrence * detection"

RPN_RECOMPUTE_SQL = f"""
SELECT fmea_id, component_id, failure_mode, severity, occurrence, detection, rpn AS stored_rpn,
       {RPN_EXPR} AS rpn, rpn IS DISTINCT FROM {RPN_EXPR} AS stale
FROM fmea_ratings"""

RPN_PRIORITY_SQL = f"""
SELECT fmea_id, component_id, failure_mode, rpn,
  CASE WHEN rpn >= 300 THEN 'CRITICAL' WHEN rpn >= 200 THEN 'VERY_HIGH' WHEN rpn >= 100 THEN 'HIGH'
       WHEN rpn >= 50 THEN 'MODERATE' ELSE 'LOW' END AS priority_level,
  CASE WHEN rpn >= 300 THEN 'Immediate action, ground aircraft'
       WHEN rpn >= 200 THEN 'Urgent maintenance required'
       WHEN rpn >= 100 THEN 'Perform maintenance soon'
       WHEN rpn >= 50 THEN 'Schedule preventive maintenance'
       ELSE 'Monitor, no immediate action' END AS recommended_action
FROM (SELECT fmea_id, component_id, failure_mode, {RPN_EXPR} AS rpn FROM fmea_ratings)
ORDER BY rpn DESC NULLS LAST, fmea_id"""

FMEA_RERATE_SQL = f"""
SELECT fmea_id, component_id, failure_mode, severity,
  CASE WHEN failure_mode = 'Oil Pressure Loss' THEN 6 ELSE occurrence END AS occurrence, detection,
  CASE WHEN failure_mode = 'Oil Pressure Loss' THEN severity * 6 * detection ELSE rpn END AS rpn
FROM fmea_ratings"""

COMPONENTS_NEEDING_ATTENTION_SQL = f"""
SELECT c.component_id, c.tail_number, c.name, c.remaining_useful_life, f.fmea_id, f.rpn,
  CASE WHEN c.remaining_useful_life < 50 THEN 'LOW_RUL' WHEN f.rpn > 200 THEN 'HIGH_RPN'
       ELSE 'MONITORING' END AS attention_reason
FROM components c
LEFT JOIN (SELECT component_id, fmea_id, {RPN_EXPR} AS rpn FROM fmea_ratings) f USING (component_id)
WHERE coalesce(c.remaining_useful_life < 100, false) OR coalesce(f.rpn > 100, false)"""

PREDICTIONS_WITH_RPN_CTE = f"""
rated AS (SELECT *, {RPN_EXPR} AS rpn_calc FROM fmea_ratings),
pwr AS (
  SELECT p.prediction_id, p.component_id, p.model_id, p.prediction_type, p.predicted_value,
         p.confidence, p.prediction_time, p.failure_mode, r.fmea_id, r.rpn, r.rpn_calc,
         r.severity AS fmea_severity, r.occurrence AS fmea_occurrence_base,
         r.detection AS fmea_detection_base
  FROM component_predictions p
  LEFT JOIN rated r ON r.component_id = p.component_id
       AND (p.failure_mode IS NULL OR r.failure_mode = p.failure_mode)
  QUALIFY row_number() OVER (PARTITION BY p.prediction_id
                             ORDER BY r.rpn_calc DESC NULLS LAST, r.fmea_id ASC NULLS LAST) = 1)"""

PREDICTIONS_WITH_RPN_SQL = f"WITH {PREDICTIONS_WITH_RPN_CTE} SELECT * FROM pwr"

LATEST_PREDICTION_CTE = f"""{PREDICTIONS_WITH_RPN_CTE},
latest AS (
  SELECT component_id, prediction_id, model_id, predicted_value, confidence, prediction_time, rpn, rpn_calc
  FROM pwr WHERE prediction_type = 'remaining_life'
  QUALIFY row_number() OVER (PARTITION BY component_id
                             ORDER BY prediction_time DESC NULLS LAST, prediction_id DESC) = 1)"""

LATEST_PREDICTION_SQL = f"WITH {LATEST_PREDICTION_CTE} SELECT * FROM latest"

COMPONENT_RISK_CTE = f"""{LATEST_PREDICTION_CTE},
open_alerts AS (SELECT component_id, count(*) AS n,
                       bool_or(coalesce(lower(severity) = 'critical', false)) AS crit,
                       bool_or(coalesce(lower(severity) = 'warning', false)) AS warn
                FROM alerts WHERE resolved = 0 GROUP BY component_id),
risk AS (
  SELECT c.component_id,
    CASE WHEN a.n IS NOT NULL THEN (CASE WHEN a.crit THEN 'High' WHEN a.warn THEN 'Medium' ELSE 'Low' END)
         WHEN coalesce(l.rpn_calc, l.rpn) IS NOT NULL THEN
           (CASE WHEN coalesce(l.rpn_calc, l.rpn) >= 200 THEN 'High'
                 WHEN coalesce(l.rpn_calc, l.rpn) >= 80 THEN 'Medium' ELSE 'Low' END)
         WHEN coalesce(c.last_health_score < 60, false) OR coalesce(c.remaining_useful_life < 25, false) THEN 'High'
         WHEN coalesce(c.last_health_score < 75, false) OR coalesce(c.remaining_useful_life < 75, false) THEN 'Medium'
         ELSE 'Low' END AS risk,
    CASE WHEN a.n IS NOT NULL THEN 'alerts' WHEN coalesce(l.rpn_calc, l.rpn) IS NOT NULL THEN 'rpn'
         ELSE 'health' END AS decided_by,
    coalesce(a.n, 0) AS open_alerts
  FROM components c LEFT JOIN open_alerts a USING (component_id) LEFT JOIN latest l USING (component_id))"""

COMPONENT_RISK_SQL = f"WITH {COMPONENT_RISK_CTE} SELECT component_id, risk, decided_by FROM risk"

FMEA_LOOKUP_SQL = f"""
SELECT fmea_id, component_id, failure_mode, severity, occurrence, detection, {RPN_EXPR} AS rpn
FROM fmea_ratings r
WHERE EXISTS (SELECT 1 FROM component_predictions p
              WHERE p.component_id = r.component_id AND p.failure_mode = r.failure_mode)"""

PREDICTION_FMEA_PRIORITY_SQL = f"""
SELECT p.prediction_id, p.component_id, p.predicted_value, p.confidence, r.fmea_id, r.severity,
       r.occurrence, r.detection, r.severity * r.occurrence * r.detection AS rpn
FROM component_predictions p LEFT JOIN fmea_ratings r USING (component_id)
WHERE p.confidence > 0.8 AND NOT isnan(CAST(CAST(p.confidence AS VARCHAR) AS DOUBLE))
ORDER BY rpn DESC NULLS LAST, p.prediction_id, r.fmea_id NULLS FIRST"""

GENERATE_ALERTS_SQL = """
SELECT prediction_id, component_id, 'PREDICTIVE_FAILURE' AS alert_type, 'HIGH' AS severity,
       'Predicted failure in ' || time_horizon AS message,
       TIMESTAMP '2026-07-01 00:00:00' AS generated_time, 0 AS resolved
FROM component_predictions p
WHERE prediction_type = 'failure' AND confidence > 0.9 AND NOT isnan(CAST(CAST(confidence AS VARCHAR) AS DOUBLE))
  AND NOT EXISTS (SELECT 1 FROM alerts a WHERE a.prediction_id = p.prediction_id)"""

MAINTENANCE_QUEUE_SQL = f"""WITH {LATEST_PREDICTION_CTE},
mr AS (SELECT component_id, max({RPN_EXPR}) AS max_rpn FROM fmea_ratings GROUP BY component_id)
SELECT c.component_id, mr.max_rpn, c.remaining_useful_life, l.confidence,
  row_number() OVER (ORDER BY mr.max_rpn DESC NULLS LAST, c.remaining_useful_life ASC NULLS LAST,
                     l.confidence DESC NULLS LAST, c.component_id) AS queue_rank
FROM components c LEFT JOIN mr USING (component_id) LEFT JOIN latest l USING (component_id)"""
