"""Jobs over the model registry and model output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import monitoring as mon
from ..operators.predictions import recent_predictions_per_model
from ..sources.store import next_version_path
from .context import FleetContext
from .predictions import RECENT_PREDICTIONS_CTE


def _f(spark, data_dir):
    return FleetContext.of(spark, data_dir).fleet


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered models, newest registration first, with their position."""
    return mon.model_registry(_f(spark, data_dir).predictive_models).orderBy("position")


def validate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model's stored metrics are a strict JSON object with the four quality keys, and which keys are missing."""
    return mon.validate_metrics(_f(spark, data_dir).predictive_models)


def parse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's precision, recall, accuracy and F1 as numbers and percentages, for valid metrics only."""
    return mon.parse_metrics(_f(spark, data_dir).predictive_models)


def model_metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's metrics as one JSON text document per model_id ('{}' if invalid)."""
    ctx = FleetContext.of(spark, data_dir)
    out = mon.metrics_export(ctx.fleet.predictive_models)
    path = next_version_path(spark, ctx.path("exports", "model_metrics"))
    out.repartition("model_id").write.mode("errorifexists").partitionBy("model_id").text(path)
    back = spark.read.text(path, wholetext=True)  # one document may hold several lines
    return back.select(F.col("model_id").cast("long").alias("model_id"),
                       F.regexp_replace("value", r"\n\z", "").alias("metrics_json"))


def _recent(spark, data_dir):
    return recent_predictions_per_model(_f(spark, data_dir).component_predictions)


def model_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered model, over its 500 newest predictions: last run, distinct components, mean confidence."""
    return mon.model_activity(_f(spark, data_dir).predictive_models, _recent(spark, data_dir))


def prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered model, its 500 newest predictions counted by lower-cased type."""
    return mon.prediction_mix(_f(spark, data_dir).predictive_models, _recent(spark, data_dir))


def confidence_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence over time per model, remaining-life predictions only when the model makes some."""
    return mon.confidence_series(_recent(spark, data_dir))


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's 80 newest predictions with component labels and display texts, for review."""
    return mon.prediction_audit(_recent(spark, data_dir), _f(spark, data_dir).components)


def component_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics of the model behind each component's newest prediction."""
    f = _f(spark, data_dir)
    return mon.component_model_metrics(f.component_predictions, mon.parse_metrics(f.predictive_models))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, error of stored remaining-life predictions against recorded remaining life."""
    f = _f(spark, data_dir)
    return mon.error_metrics(mon.rul_pairs(f.component_predictions, f.components), ["model_id"])


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, residuals of stored remaining-life predictions in fifty equal bins."""
    f = _f(spark, data_dir)
    return mon.residual_histogram(mon.rul_pairs(f.component_predictions, f.components))


def rul_calibration(spark: SparkSession, data_dir: str, width: float = 50.0) -> DataFrame:
    """Per model, stored remaining-life predictions in bins of predicted hours, beside recorded remaining life."""
    f = _f(spark, data_dir)
    return mon.rul_calibration(mon.rul_pairs(f.component_predictions, f.components), width)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.
# ---------------------------------------------------------------------------------------

MODEL_REGISTRY_SQL = """
SELECT model_id, model_name, model_type AS algorithm, version, created_at,
  CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, model_id DESC) AS INTEGER) AS position
FROM predictive_models ORDER BY position"""

_KEYS = ("precision", "recall", "accuracy", "f1_score")
VALIDATED_METRICS_CTE = """
checked AS (
  SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS obj
  FROM (SELECT *, CASE WHEN json_valid(performance_metrics) THEN performance_metrics END AS valid_json
        FROM predictive_models)),
validated AS (
  SELECT * EXCLUDE (valid_json), CASE WHEN obj IS NOT NULL
    THEN list_filter(['precision', 'recall', 'accuracy', 'f1_score'],
                     lambda k: NOT list_contains(json_keys(obj), k))
    ELSE ['precision', 'recall', 'accuracy', 'f1_score'] END AS missing_keys
  FROM checked)"""

VALIDATE_METRICS_SQL = f"""WITH {VALIDATED_METRICS_CTE}
SELECT model_id, len(missing_keys) = 0 AS valid, missing_keys FROM validated"""

_VALUE = (r"CASE WHEN len(missing_keys) = 0 AND regexp_full_match(json_extract_string(obj, '$.{k}'), "
          r"'[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(json_extract_string(obj, '$.{k}') AS DOUBLE) END")
PARSED_METRICS_CTE = f"""{VALIDATED_METRICS_CTE},
parsed AS (SELECT model_id, {", ".join(_VALUE.format(k=k) + f" AS {k}" for k in _KEYS)} FROM validated)"""

PARSE_METRICS_SQL = f"""WITH {PARSED_METRICS_CTE}
SELECT model_id, {", ".join(_KEYS)}, {", ".join(f"{k} * 100 AS {k}_pct" for k in _KEYS)} FROM parsed"""

MODEL_METRICS_EXPORT_SQL = f"""WITH {VALIDATED_METRICS_CTE}
SELECT model_id, CASE WHEN len(missing_keys) = 0 THEN performance_metrics ELSE '{{}}' END AS metrics_json
FROM validated"""

MODEL_ACTIVITY_SQL = f"""WITH {RECENT_PREDICTIONS_CTE}
SELECT m.model_id, max(r.prediction_time) AS last_run, count(DISTINCT r.component_id) AS components,
       avg(CASE WHEN isnan(CAST(CAST(r.confidence AS VARCHAR) AS DOUBLE)) THEN NULL ELSE r.confidence END) AS mean_confidence,
       count(r.prediction_id) AS predictions
FROM predictive_models m LEFT JOIN recent r USING (model_id) GROUP BY m.model_id"""

PREDICTION_MIX_SQL = f"""WITH {RECENT_PREDICTIONS_CTE}
SELECT model_id, lower(prediction_type) AS prediction_type, count(*) AS predictions
FROM recent WHERE model_id IN (SELECT model_id FROM predictive_models) GROUP BY ALL"""

CONFIDENCE_SERIES_SQL = f"""WITH {RECENT_PREDICTIONS_CTE},
timed AS (SELECT * FROM recent WHERE prediction_time IS NOT NULL),
has AS (SELECT model_id, bool_or(coalesce(lower(prediction_type) = 'remaining_life', false)) AS h
        FROM timed GROUP BY model_id)
SELECT model_id, prediction_id, prediction_time, confidence FROM timed JOIN has USING (model_id)
WHERE NOT h OR coalesce(lower(prediction_type) = 'remaining_life', false)"""

_TITLE = ("array_to_string(list_transform(string_split(lower(replace(c.type, '_', ' ')), ' '), "
          "lambda w: upper(w[1]) || w[2:]), ' ')")
COMPONENT_LABEL_SQL_EXPR = (f"coalesce(c.tail_number, '') || ' • ' || coalesce({_TITLE}, '') || ' • ' || "
                            "coalesce(c.name, '') || '  (#' || c.component_id::VARCHAR || ')'")

PREDICTION_AUDIT_SQL = f"""WITH {RECENT_PREDICTIONS_CTE}
SELECT r.model_id, r.prediction_id, r.rank,
  CASE WHEN c.component_id IS NOT NULL THEN {COMPONENT_LABEL_SQL_EXPR} END AS component_label,
  CASE WHEN r.prediction_time IS NULL THEN '—'
       WHEN microsecond(r.prediction_time) % 1000000 = 0 THEN strftime(r.prediction_time, '%Y-%m-%d %H:%M:%S')
       ELSE strftime(r.prediction_time, '%Y-%m-%d %H:%M:%S.%f') END AS time_text,
  CASE WHEN r.predicted_value IS NULL OR isnan(CAST(CAST(r.predicted_value AS VARCHAR) AS DOUBLE)) THEN '—'
       ELSE CAST(CAST(round_even(r.predicted_value, 0) AS HUGEINT) AS VARCHAR) END AS value_text,
  CASE WHEN r.confidence IS NULL OR isnan(CAST(CAST(r.confidence AS VARCHAR) AS DOUBLE)) THEN '—'
       ELSE CAST(CAST(round_even(r.confidence * 100, 0) AS HUGEINT) AS VARCHAR) || '%' END AS conf_text
FROM recent r LEFT JOIN components c ON c.component_id = r.component_id
WHERE r.rank <= 80"""

COMPONENT_MODEL_METRICS_SQL = f"""WITH {PARSED_METRICS_CTE},
newest AS (SELECT component_id, model_id FROM component_predictions
           QUALIFY row_number() OVER (PARTITION BY component_id
                                      ORDER BY prediction_time DESC NULLS LAST, prediction_id DESC) = 1)
SELECT n.component_id, n.model_id, p.precision, p.recall, p.accuracy, p.f1_score
FROM newest n LEFT JOIN parsed p ON p.model_id = n.model_id"""

RUL_PAIRS_CTE = """
pairs AS (SELECT p.model_id, c.remaining_useful_life AS actual, p.predicted_value AS predicted
          FROM component_predictions p JOIN components c ON c.component_id = p.component_id
          WHERE p.prediction_type = 'remaining_life' AND p.predicted_value IS NOT NULL
            AND NOT isnan(CAST(CAST(p.predicted_value AS VARCHAR) AS DOUBLE)) AND c.remaining_useful_life IS NOT NULL)"""

REGRESSION_METRICS_SQL = f"""WITH {RUL_PAIRS_CTE}
SELECT model_id, count(*) AS n, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - predicted) ^ 2) / var_pop(actual)
            WHEN avg((actual - predicted) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM pairs GROUP BY model_id"""

RUL_CALIBRATION_SQL = f"""WITH {RUL_PAIRS_CTE},
binned AS (SELECT *, floor(predicted / 50) * 50 AS bin_low FROM pairs WHERE isfinite(predicted) AND isfinite(actual))
SELECT model_id, bin_low, count(*) AS pairs, avg(predicted) AS mean_predicted, avg(actual) AS mean_actual,
       count(*) FILTER (actual >= bin_low AND actual < bin_low + 50) AS within
FROM binned GROUP BY model_id, bin_low"""

RESIDUAL_HISTOGRAM_SQL = f"""WITH {RUL_PAIRS_CTE},
res AS (SELECT model_id, actual - predicted AS r FROM pairs),
span AS (SELECT model_id, min(r) AS lo, max(r) AS hi FROM res GROUP BY model_id),
binned AS (SELECT res.model_id, lo, hi,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((r - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) END AS bin
           FROM res JOIN span ON res.model_id IS NOT DISTINCT FROM span.model_id)
SELECT model_id, bin, lo + (bin - 1) * ((hi - lo) / 50) AS bin_low,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 50) END AS bin_high, count(*) AS pairs
FROM binned GROUP BY model_id, bin, lo, hi"""
