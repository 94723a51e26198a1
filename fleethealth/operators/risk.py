"""Failure-mode ratings, risk priority numbers, risk labels and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import is_critical_prediction, nan_to_null, rpn
from .ranking import latest_per_key

PRIORITY_ACTIONS = {
    # Priority level of a risk priority number band and the action it calls for.
    "CRITICAL": "Immediate action, ground aircraft",
    "VERY_HIGH": "Urgent maintenance required",
    "HIGH": "Perform maintenance soon",
    "MODERATE": "Schedule preventive maintenance",
    "LOW": "Monitor, no immediate action",
}

PREDICTION_COLUMNS = ["prediction_id", "component_id", "model_id", "prediction_type",
                      "predicted_value", "confidence", "prediction_time", "failure_mode"]


def with_rpn(ratings: DataFrame, name: str = "rpn") -> DataFrame:
    """Ratings with ``name`` = severity x occurrence x detection (replaces a stored rpn)."""
    return ratings.withColumn(name, rpn())


def rpn_recompute(ratings: DataFrame) -> DataFrame:
    """Stored and recomputed RPN side by side; ``stale`` when they differ."""
    calc = rpn()
    return ratings.select(
        "fmea_id", "component_id", "failure_mode", "severity", "occurrence", "detection",
        F.col("rpn").alias("stored_rpn"), calc.alias("rpn"),
        (~F.col("rpn").eqNullSafe(calc)).alias("stale"))


def corrected_ratings(ratings: DataFrame) -> DataFrame:
    """The ratings table with every rpn recomputed."""
    return ratings.withColumn("rpn", rpn())


def priority_level(r: str | F.Column = "rpn") -> F.Column:
    """CRITICAL >= 300, VERY_HIGH >= 200, HIGH >= 100, MODERATE >= 50, else LOW (NULL too)."""
    r = F.col(r) if isinstance(r, str) else r
    return (F.when(r >= 300, F.lit("CRITICAL")).when(r >= 200, F.lit("VERY_HIGH"))
             .when(r >= 100, F.lit("HIGH")).when(r >= 50, F.lit("MODERATE"))
             .otherwise(F.lit("LOW")))


def recommended_action(level: F.Column) -> F.Column:
    """The recommended action of a priority level."""
    mapping = F.create_map(*[F.lit(x) for kv in PRIORITY_ACTIONS.items() for x in kv])
    return F.element_at(mapping, level)


def rpn_priority(ratings: DataFrame) -> DataFrame:
    """Every rating with its recomputed RPN, priority level and recommended action."""
    level = priority_level(rpn())
    return ratings.select("fmea_id", "component_id", "failure_mode", rpn().alias("rpn"),
                          level.alias("priority_level"),
                          recommended_action(level).alias("recommended_action"))


def rerate(ratings: DataFrame, failure_mode: str, rating: str, value: int) -> DataFrame:
    """Set one rating of an exact failure mode everywhere and recompute those rows' RPN."""
    if rating not in ("severity", "occurrence", "detection"):
        raise ValueError(f"unknown rating {rating!r}")
    hit = F.coalesce(F.col("failure_mode") == failure_mode, F.lit(False))
    out = ratings.withColumn(rating, F.when(hit, F.lit(value).cast("int")).otherwise(F.col(rating)))
    return out.withColumn("rpn", F.when(hit, rpn()).otherwise(F.col("rpn")))


def components_needing_attention(components: DataFrame, ratings: DataFrame) -> DataFrame:
    """Component-rating pairs with RUL < 100 or RPN > 100, and the reason."""
    r = ratings.select("component_id", "fmea_id", rpn().alias("rpn"))
    rul = F.col("remaining_useful_life")
    reason = (F.when(rul < 50, F.lit("LOW_RUL")).when(F.col("rpn") > 200, F.lit("HIGH_RPN"))
               .otherwise(F.lit("MONITORING")))
    return (components.join(r, "component_id", "left")
            .filter(F.coalesce(rul < 100, F.lit(False)) | F.coalesce(F.col("rpn") > 100, F.lit(False)))
            .select("component_id", "tail_number", "name", "remaining_useful_life", "fmea_id",
                    "rpn", reason.alias("attention_reason")))


def _best_ratings(ratings: DataFrame) -> DataFrame:
    """For every (component, failure mode), and for every component with the mode NULL,
    the rating with the highest computed RPN (NULLs last), then the lowest fmea_id."""
    r = ratings.withColumn("rpn_calc", rpn()).withColumn("_neg_id", -F.col("fmea_id"))
    order = ["_has", "rpn_calc", "_neg_id"]
    payload = ["fmea_id", "rpn", "rpn_calc", "severity", "occurrence", "detection"]
    r = r.withColumn("_has", F.col("rpn_calc").isNotNull())
    by_mode = latest_per_key(r, ["component_id", "failure_mode"], order, payload)
    any_mode = (latest_per_key(r, ["component_id"], order, payload)
                .withColumn("failure_mode", F.lit(None).cast("string")))
    return by_mode.unionByName(any_mode)


def predictions_with_rpn(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every prediction with its chosen rating: same component and, when the prediction
    names a failure mode, exactly that mode; highest RPN wins, then the lowest fmea_id."""
    best = _best_ratings(ratings).select(
        F.col("component_id").alias("_cid"), F.col("failure_mode").alias("_fm"), "fmea_id",
        "rpn", "rpn_calc", F.col("severity").alias("fmea_severity"),
        F.col("occurrence").alias("fmea_occurrence_base"),
        F.col("detection").alias("fmea_detection_base"))
    p = predictions.select(*PREDICTION_COLUMNS)
    cond = (p["component_id"] == best["_cid"]) & p["failure_mode"].eqNullSafe(best["_fm"])
    return p.join(best, cond, "left").drop("_cid", "_fm")


def latest_prediction(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each component's newest exact 'remaining_life' prediction (time, then id), with its rating.

    The newest is picked first, so only one prediction per component meets the ratings.
    """
    rl = predictions.filter(F.col("prediction_type") == "remaining_life")
    newest = latest_per_key(rl, ["component_id"], ["prediction_time", "prediction_id"], list(PREDICTION_COLUMNS))
    return predictions_with_rpn(newest, ratings).select(
        "component_id", "prediction_id", "model_id", "predicted_value", "confidence", "prediction_time", "rpn", "rpn_calc")


def max_rpn_per_component(ratings: DataFrame) -> DataFrame:
    """Largest recomputed RPN over each component's ratings."""
    return ratings.groupBy("component_id").agg(F.max(rpn()).alias("max_rpn"))


def open_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per component with open alerts (resolved = 0): count and severity flags."""
    sev = F.lower(F.col("severity"))
    return (alerts.filter(F.col("resolved") == 0).groupBy("component_id")
            .agg(F.count(F.lit(1)).alias("open_alerts"),
                 F.bool_or(F.coalesce(sev == "critical", F.lit(False))).alias("_crit"),
                 F.bool_or(F.coalesce(sev == "warning", F.lit(False))).alias("_warn")))


def component_risk(components: DataFrame, alerts: DataFrame, latest: DataFrame) -> DataFrame:
    """Risk label per component: open alerts decide first, then the latest prediction's
    RPN, then health and remaining life."""
    a = open_alert_summary(alerts)
    lp = latest.select("component_id", F.coalesce("rpn_calc", "rpn").alias("_rpn"))
    h, r = F.col("last_health_score"), F.col("remaining_useful_life")
    t = lambda c: F.coalesce(c, F.lit(False))
    alert_risk = F.when(F.col("_crit"), "High").when(F.col("_warn"), "Medium").otherwise("Low")
    rpn_risk = F.when(F.col("_rpn") >= 200, "High").when(F.col("_rpn") >= 80, "Medium").otherwise("Low")
    health_risk = (F.when(t(h < 60) | t(r < 25), "High").when(t(h < 75) | t(r < 75), "Medium")
                    .otherwise("Low"))
    has_alert = F.col("open_alerts").isNotNull()
    has_rpn = F.col("_rpn").isNotNull()
    risk = F.when(has_alert, alert_risk).when(has_rpn, rpn_risk).otherwise(health_risk)
    tier = F.when(has_alert, "alerts").when(has_rpn, "rpn").otherwise("health")
    return (components.select("component_id", "last_health_score", "remaining_useful_life")
            .join(a, "component_id", "left").join(lp, "component_id", "left")
            .select("component_id", risk.alias("risk"), tier.alias("decided_by"),
                    F.coalesce("open_alerts", F.lit(0)).cast("long").alias("open_alerts")))


def fmea_lookup(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings of (component, failure mode) pairs that some prediction names."""
    pairs = (predictions.filter(F.col("failure_mode").isNotNull())
             .select("component_id", "failure_mode").distinct())
    return (ratings.join(pairs, ["component_id", "failure_mode"], "left_semi")
            .select("fmea_id", "component_id", "failure_mode", "severity", "occurrence",
                    "detection", rpn().alias("rpn")))


def prediction_fmea_priority(predictions: DataFrame, ratings: DataFrame,
                             level: float = 0.8) -> DataFrame:
    """Confident predictions with every rating of their component, highest RPN first."""
    p = predictions.filter(nan_to_null("confidence") > level).select(
        "prediction_id", "component_id", "predicted_value", "confidence")
    r = ratings.select("component_id", "fmea_id", "severity", "occurrence", "detection",
                       rpn().alias("rpn"))
    return (p.join(r, "component_id", "left")
            .select("prediction_id", "component_id", "predicted_value", "confidence", "fmea_id",
                    "severity", "occurrence", "detection", "rpn")
            .orderBy(F.col("rpn").desc_nulls_last(), "prediction_id", F.col("fmea_id").asc_nulls_first()))


def fmea_alerts(with_rpn_df: DataFrame, raise_above: float = 0.9) -> DataFrame:
    """Alert level per rated prediction: its RPN band, MODERATE raised to HIGH when the
    model is very confident."""
    band = priority_level("rpn_calc")
    conf = nan_to_null("confidence")
    level = F.when((band == "MODERATE") & F.coalesce(conf > raise_above, F.lit(False)),
                   F.lit("HIGH")).otherwise(band)
    message = F.format_string("%s: failure predicted in %s hours (confidence %s)",
                              F.coalesce("failure_mode", F.lit("unspecified failure mode")),
                              F.coalesce(F.format_number("predicted_value", 0), F.lit("unknown")),
                              F.when(conf.isNull(), "unknown").otherwise(F.format_string("%.0f%%", conf * 100)))
    return (with_rpn_df.filter(F.col("rpn_calc").isNotNull())
            .select("prediction_id", "component_id", "failure_mode", "rpn_calc", "confidence",
                    level.alias("alert_level"), message.alias("message")))


def raise_failure_alerts(predictions: DataFrame, alerts: DataFrame, as_of: str,
                         severity: str = "HIGH", level: float = 0.9) -> DataFrame:
    """A PREDICTIVE_FAILURE alert for each critical failure prediction that has none."""
    have = alerts.filter(F.col("prediction_id").isNotNull()).select("prediction_id")
    return (predictions.filter(is_critical_prediction("prediction_type", "confidence", level))
            .join(have, "prediction_id", "left_anti")
            .select("prediction_id", "component_id",
                    F.lit("PREDICTIVE_FAILURE").alias("alert_type"),
                    F.lit(severity).alias("severity"),
                    F.concat(F.lit("Predicted failure in "), F.col("time_horizon")).alias("message"),
                    F.lit(as_of).cast("timestamp_ntz").alias("generated_time"),
                    F.lit(0).alias("resolved")))


def maintenance_queue_inputs(components: DataFrame, ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Per component: largest RPN, recorded remaining life and latest prediction confidence."""
    return (components.select("component_id", "remaining_useful_life")
            .join(max_rpn_per_component(ratings), "component_id", "left")
            .join(latest.select("component_id", "confidence"), "component_id", "left")
            .select("component_id", "max_rpn", "remaining_useful_life", "confidence"))


def queue_order() -> list:
    """Maintenance queue order: RPN down, remaining life up, confidence down, then id."""
    return [F.col("max_rpn").desc_nulls_last(), F.col("remaining_useful_life").asc_nulls_last(),
            F.col("confidence").desc_nulls_last(), F.col("component_id").asc()]
