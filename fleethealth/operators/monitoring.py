"""Model registry, metric audits and model activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import nan_to_null
from ..functions.formats import component_label, percent_text, time_text, whole_text
from ..functions.metrics_json import REQUIRED_METRICS, metric_value, missing_metric_keys
from .ranking import broadcast_if_small, latest_per_key


def model_registry(models: DataFrame) -> DataFrame:
    """Models newest registration first; ``position`` 1 is the newest.

    The registry is a small fixed lookup table, so it is numbered in one partition.
    """
    w = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("model_id").desc())
    return models.select("model_id", "model_name", F.col("model_type").alias("algorithm"),
                         "version", "created_at",
                         F.row_number().over(w).cast("int").alias("position"))


def validate_metrics(models: DataFrame, required=REQUIRED_METRICS) -> DataFrame:
    """Per model: valid, and the required metric keys missing from its metrics text."""
    missing = missing_metric_keys("performance_metrics", required)
    return models.select("model_id", (F.size(missing) == 0).alias("valid"),
                         missing.alias("missing_keys"))


def parse_metrics(models: DataFrame, required=REQUIRED_METRICS) -> DataFrame:
    """Per model: the required metrics as numbers and percentages, NULL unless valid."""
    valid = F.size(missing_metric_keys("performance_metrics", required)) == 0
    values = [F.when(valid, metric_value("performance_metrics", k)).alias(k) for k in required]
    out = models.select("model_id", *values)
    return out.select("model_id", *required, *[(F.col(k) * 100).alias(f"{k}_pct") for k in required])


def metrics_export(models: DataFrame, required=REQUIRED_METRICS) -> DataFrame:
    """Stored metrics text when valid, else '{}'."""
    valid = F.size(missing_metric_keys("performance_metrics", required)) == 0
    return models.select("model_id", F.when(valid, F.col("performance_metrics"))
                         .otherwise(F.lit("{}")).alias("metrics_json"))


def model_activity(models: DataFrame, recent: DataFrame) -> DataFrame:
    """Per registered model over its recent predictions: last run, components, mean confidence, count."""
    stats = recent.groupBy("model_id").agg(
        F.max("prediction_time").alias("last_run"),
        F.count_distinct("component_id").alias("components"),
        F.avg(nan_to_null("confidence")).alias("mean_confidence"),
        F.count(F.lit(1)).alias("predictions"))
    return (models.select("model_id").join(stats, "model_id", "left")
            .select("model_id", "last_run", F.coalesce("components", F.lit(0)).alias("components"),
                    "mean_confidence", F.coalesce("predictions", F.lit(0)).alias("predictions")))


def prediction_mix(models: DataFrame, recent: DataFrame) -> DataFrame:
    """Per registered model, recent predictions counted by lower-cased type."""
    return (recent.join(models.select("model_id"), "model_id", "left_semi")
            .groupBy("model_id", F.lower("prediction_type").alias("prediction_type"))
            .agg(F.count(F.lit(1)).alias("predictions")))


def confidence_series(recent: DataFrame) -> DataFrame:
    """Recent predictions with a time; only remaining-life ones for models that have some."""
    timed = recent.filter(F.col("prediction_time").isNotNull())
    is_rul = F.coalesce(F.lower("prediction_type") == "remaining_life", F.lit(False))
    has_rul = (timed.groupBy("model_id").agg(F.bool_or(is_rul).alias("_has")))
    return (timed.join(has_rul, "model_id")
            .filter(~F.col("_has") | is_rul)
            .select("model_id", "prediction_id", "prediction_time", "confidence"))


def prediction_audit(recent: DataFrame, components: DataFrame, k: int = 80) -> DataFrame:
    """The first k recent predictions per model with component label and display texts."""
    c = components.select("component_id", component_label().alias("component_label"))
    return (recent.filter(F.col("rank") <= k).join(c, "component_id", "left")
            .select("model_id", "prediction_id", "rank", "component_label",
                    time_text("prediction_time").alias("time_text"),
                    whole_text("predicted_value").alias("value_text"),
                    percent_text("confidence").alias("conf_text")))


def component_model_metrics(predictions: DataFrame, parsed: DataFrame) -> DataFrame:
    """Metrics of the model behind each component's newest prediction of any type."""
    newest = latest_per_key(predictions, ["component_id"], ["prediction_time", "prediction_id"],
                            ["model_id"])
    return (newest.join(parsed.select("model_id", *REQUIRED_METRICS), "model_id", "left")
            .select("component_id", "model_id", *REQUIRED_METRICS))


def rul_pairs(predictions: DataFrame, components: DataFrame) -> DataFrame:
    """Stored remaining-life predictions paired with the component's recorded RUL."""
    p = predictions.filter((F.col("prediction_type") == "remaining_life")
                           & nan_to_null("predicted_value").isNotNull())
    c = components.filter(F.col("remaining_useful_life").isNotNull()).select(
        "component_id", F.col("remaining_useful_life").alias("actual"))
    return p.join(c, "component_id").select("model_id", "actual",
                                            F.col("predicted_value").alias("predicted"))


def error_metrics(pairs: DataFrame, keys: list[str], actual: str = "actual",
                  predicted: str = "predicted") -> DataFrame:
    """n, MAE, RMSE and R^2 = 1 - MSE / population variance of the actual values, per key.

    With a constant actual value R^2 is 1 for a perfect fit and 0 otherwise.
    """
    e = F.col(actual) - F.col(predicted)
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("_mse"),
        F.var_pop(actual).alias("_var"))
    r2 = (F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var"))
           .when(F.col("_mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(*keys, "n", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


def rul_calibration(pairs: DataFrame, width: float = 50.0) -> DataFrame:
    """Pairs in bins of ``width`` predicted hours per model: means, and how many actual values share the bin."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("predicted", "actual")]
    low = F.floor(F.col("predicted") / width) * F.lit(width)
    hit = (F.col("actual") >= F.col("bin_low")) & (F.col("actual") < F.col("bin_low") + width)
    return (pairs.where(finite[0] & finite[1]).withColumn("bin_low", low).groupBy("model_id", "bin_low")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("predicted").alias("mean_predicted"),
                 F.avg("actual").alias("mean_actual"), F.count_if(hit).alias("within")))


def residual_histogram(pairs: DataFrame, bins: int = 50) -> DataFrame:
    """Residuals (actual - predicted) in ``bins`` equal bins per model; the top bin is closed."""
    res = pairs.withColumn("_r", F.col("actual") - F.col("predicted"))
    span = res.groupBy("model_id").agg(F.min("_r").alias("_lo"), F.max("_r").alias("_hi"))
    span = span.withColumnRenamed("model_id", "_mid")
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_r") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    counted = (res.join(broadcast_if_small(span), res["model_id"].eqNullSafe(span["_mid"]))
               .select("model_id", "_lo", "_hi", b.alias("bin"))
               .groupBy("model_id", "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("pairs")))
    w = (F.col("_hi") - F.col("_lo")) / bins
    return counted.select("model_id", "bin",
                          (F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_low"),
                          F.when(F.col("_hi") == F.col("_lo"), F.col("_lo"))
                           .otherwise(F.col("_lo") + F.col("bin") * w).alias("bin_high"),
                          "pairs")
