"""Prediction filters, newest-first views and per-component prediction statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import finite_or_null, is_critical_prediction, nan_to_null
from .ranking import global_rank, latest_per_key, positions, top_k_per_key

LISTED = ["prediction_id", "component_id", "model_id", "prediction_type", "predicted_value",
          "confidence", "time_horizon", "prediction_time", "failure_mode"]
def newest_first() -> list:
    """Sort order newest first: prediction time (NULLs last), then highest id."""
    return [F.col("prediction_time").desc_nulls_last(), F.col("prediction_id").desc()]


def critical_predictions(predictions: DataFrame, level: float = 0.9) -> DataFrame:
    """Exact 'failure' predictions with confidence strictly above ``level``."""
    return predictions.filter(is_critical_prediction("prediction_type", "confidence", level)).select(*LISTED)


def confidence_filter(predictions: DataFrame, level: float = 0.7) -> DataFrame:
    """Predictions of any type with confidence at or above ``level``."""
    return predictions.filter(nan_to_null("confidence") >= level).select(*LISTED)


def latest_predictions(predictions: DataFrame, n: int | None = 100) -> DataFrame:
    """The fleet's ``n`` newest predictions with their rank (1 newest).

    With ``n`` the plan is a bounded top-n (each task keeps n rows); ``None`` ranks all
    rows with a distributed sort.
    """
    cols = ["prediction_id", "component_id", "model_id", "prediction_type", "predicted_value",
            "confidence", "prediction_time", "failure_mode"]
    if n is None:
        return global_rank(predictions.select(*cols), newest_first(), "rank").withColumn(
            "rank", F.col("rank").cast("int"))
    top = predictions.select(*cols).orderBy(*newest_first()).limit(n)
    # The top-n is small (n rows), so numbering it in one partition is bounded by n.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))


def recent_predictions_per_model(predictions: DataFrame, k: int = 500) -> DataFrame:
    """Each non-NULL model's ``k`` newest predictions, ranked from 1."""
    ranked = top_k_per_key(predictions.filter(F.col("model_id").isNotNull()), ["model_id"],
                           newest_first(), k)
    return ranked.select("model_id", "prediction_id", F.col("rank").cast("int").alias("rank"),
                         "component_id", "prediction_type", "predicted_value", "confidence",
                         "prediction_time")


def coerce_numeric(predictions: DataFrame) -> DataFrame:
    """Confidence and value with NULL, NaN and infinities as NULL, and how many were."""
    c, v = finite_or_null("confidence"), finite_or_null("predicted_value")
    bad = c.isNull().cast("int") + v.isNull().cast("int")
    return predictions.select("prediction_id", c.alias("confidence_num"), v.alias("value_num"),
                              bad.alias("bad_values"))


def latest_critical_prediction(predictions: DataFrame) -> DataFrame:
    """Each component's newest critical failure prediction."""
    crit = predictions.filter(is_critical_prediction())
    return latest_per_key(crit, ["component_id"], ["prediction_time", "prediction_id"],
                          ["prediction_id", "time_horizon", "confidence", "explanation",
                           "prediction_time"])


def component_prediction_summary(components: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per component: mean confidence in percent (0 if none), critical and all predictions,
    and the recorded remaining life, condition and health."""
    stats = predictions.groupBy("component_id").agg(
        F.avg(nan_to_null("confidence")).alias("_mean"),
        F.count_if(is_critical_prediction()).alias("critical"),
        F.count(F.lit(1)).alias("predictions"))
    return (components.join(stats, "component_id", "left").select(
        "component_id", (F.coalesce(F.col("_mean"), F.lit(0.0)) * 100).alias("mean_confidence_pct"),
        F.coalesce("critical", F.lit(0)).cast("long").alias("critical"),
        F.coalesce("predictions", F.lit(0)).cast("long").alias("predictions"),
        "remaining_useful_life", "condition", "last_health_score"))


def _valued(predictions: DataFrame) -> DataFrame:
    return predictions.filter(nan_to_null("predicted_value").isNotNull())


def mean_rul_by_component(predictions: DataFrame) -> DataFrame:
    """Mean predicted value per component with its standard error (NULL below 2 values)."""
    return (_valued(predictions).groupBy("component_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("predicted_value").alias("mean_value"),
        F.stddev_samp("predicted_value").alias("_sd"))
        .select("component_id", "n", "mean_value",
                F.when(F.col("n") >= 2, F.col("_sd") / F.sqrt("n")).alias("std_error")))


def mean_rul_trend(predictions: DataFrame) -> DataFrame:
    """Count and mean predicted value per component and prediction time."""
    return (_valued(predictions).filter(F.col("prediction_time").isNotNull())
            .groupBy("component_id", "prediction_time")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("predicted_value").alias("mean_value")))


def rul_series(with_rpn_df: DataFrame) -> DataFrame:
    """Each component's remaining-life predictions, numbered oldest first."""
    rl = with_rpn_df.filter(F.col("prediction_type") == "remaining_life").select(
        "component_id", "prediction_id", "prediction_time", "predicted_value", "confidence",
        "rpn_calc")
    return positions(rl, ["component_id"], "prediction_time", "prediction_id", "seq")
