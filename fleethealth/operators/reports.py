"""Fleet, aircraft and component reports, labels and display texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import health_flag, open_alert_rank, severity_class
from ..functions.formats import (component_label, date_text, model_label, one_decimal_text,
                                 whole_text)
from .ranking import top_k_per_key
from .risk import max_rpn_per_component

STATUS_RANK = ["normal", "monitoring", "attention_needed", "maintenance_required"]


def alert_severity_class(alerts: DataFrame) -> DataFrame:
    """Each alert with the display class of its severity."""
    return alerts.select("alert_id", "severity", severity_class("severity").alias("severity_class"))


def entity_labels(components: DataFrame, models: DataFrame) -> DataFrame:
    """Labels of components and models, one row each."""
    comp = components.select(F.lit("component").alias("kind"), F.col("component_id").alias("id"),
                             component_label().alias("label"))
    mod = models.select(F.lit("model").alias("kind"), F.col("model_id").alias("id"),
                        model_label().alias("label"))
    return comp.unionByName(mod)


def report_formats(components: DataFrame) -> DataFrame:
    """Display texts of each component's remaining life, health and last maintenance."""
    return components.select("component_id",
                             whole_text("remaining_useful_life").alias("rul_text"),
                             one_decimal_text("last_health_score").alias("health_text"),
                             date_text("last_maintenance").alias("maintenance_text"))


def fleet_snapshot(aircraft: DataFrame, components: DataFrame, alerts: DataFrame,
                   ratings: DataFrame, clean: DataFrame, predictions: DataFrame,
                   due: DataFrame) -> DataFrame:
    """One row per aircraft. Every fact table is first reduced to one row per component
    (partial aggregates), then joined to components and rolled up per tail."""
    per_comp = (components.select("component_id", "tail_number", "last_health_score")
                .join(alerts.filter(F.col("resolved") == 0).groupBy("component_id")
                      .agg(F.count(F.lit(1)).alias("_alerts")), "component_id", "left")
                .join(max_rpn_per_component(ratings), "component_id", "left")
                .join(clean.groupBy("component_id")
                      .agg(F.sum(health_flag("value", "parameter")).alias("_flagged")),
                      "component_id", "left")
                .join(predictions.groupBy("component_id")
                      .agg(F.max("prediction_time").alias("_last")), "component_id", "left"))
    per_tail = per_comp.groupBy("tail_number").agg(
        F.sum("_alerts").alias("active_alerts"), F.avg("last_health_score").alias("health_score"),
        F.count(F.lit(1)).alias("component_count"), F.max("max_rpn").alias("max_rpn"),
        F.sum("_flagged").alias("flagged_readings"), F.max("_last").alias("last_prediction_time"))
    due_tail = due.groupBy("tail_number").agg(F.count(F.lit(1)).alias("due_tasks"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (aircraft.select("tail_number", "predictive_status")
            .join(per_tail, "tail_number", "left").join(due_tail, "tail_number", "left")
            .select("tail_number", "predictive_status", zero("active_alerts"), "health_score",
                    zero("component_count"), "max_rpn", zero("flagged_readings"),
                    zero("due_tasks"), "last_prediction_time"))


def fleet_kpis(snapshot: DataFrame) -> DataFrame:
    """Fleet headline figures over the aircraft snapshot."""
    status = F.lower("predictive_status")
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STATUS_RANK]), status),
                      F.lit(1)).cast("int")
    agg = snapshot.agg(F.sum("active_alerts").alias("total_alerts"),
                       F.avg("health_score").alias("mean_health"),
                       F.max("last_prediction_time").alias("last_prediction_time"),
                       F.max(F.greatest(rank, F.lit(1))).alias("_worst"))
    names = F.array(*[F.lit(s) for s in STATUS_RANK])
    return agg.select(
        F.coalesce("total_alerts", F.lit(0)).cast("long").alias("total_alerts"), "mean_health",
        F.coalesce(F.least(F.greatest("mean_health", F.lit(0.0)), F.lit(100.0)), F.lit(0.0))
        .alias("mean_health_clamped"),
        "last_prediction_time",
        F.element_at(names, F.coalesce("_worst", F.lit(1))).alias("worst_status"))


def alert_burden(alerts: DataFrame, components: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Alerts by aircraft and week (its Monday). An alert without state counts as raised only."""
    tails = components.select("component_id", "tail_number").join(aircraft.select("tail_number"), "tail_number")
    week = F.to_date(F.date_trunc("week", "generated_time")).alias("week")
    weekly = alerts.groupBy("component_id", week).agg(
        F.count(F.lit(1)).alias("raised"), F.count_if(F.col("resolved") == 1).alias("resolved"),
        F.count_if(F.col("resolved") == 0).alias("still_open"))
    return weekly.join(tails, "component_id").groupBy("tail_number", "week").agg(
        *[F.sum(c).alias(c) for c in ("raised", "resolved", "still_open")])


def engine_health(components: DataFrame, clean: DataFrame, latest: DataFrame,
                  logs: DataFrame) -> DataFrame:
    """Engines: health, newest oil pressure, CHT and rpm, latest confidence, maintenance."""
    engines = components.filter(F.col("type") == "engine").select(
        "component_id", "tail_number", "name", "last_health_score")
    p = F.col("parameter")
    newest = lambda ch: F.max(F.when(p == ch, F.struct("event_time", "sensor_id", "value")))
    readings = (clean.filter(F.col("value").isNotNull() & p.isin("oil_press", "cht", "rpm"))
                .join(engines.select("component_id"), "component_id", "left_semi")
                .groupBy("component_id")
                .agg(newest("oil_press").alias("_o"), newest("cht").alias("_c"), newest("rpm").alias("_r")))
    history = logs.groupBy("component_id").agg(F.count(F.lit(1)).alias("maintenance_events"),
                                               F.max("event_date").alias("last_event_date"))
    return (engines.join(readings, "component_id", "left")
            .join(latest.select("component_id", "confidence"), "component_id", "left")
            .join(history, "component_id", "left")
            .select("component_id", "tail_number", "name", "last_health_score",
                    F.col("_o.value").alias("latest_oil_press"), F.col("_c.value").alias("latest_cht"),
                    F.col("_r.value").alias("latest_rpm"), "confidence",
                    F.coalesce("maintenance_events", F.lit(0)).cast("long").alias("maintenance_events"),
                    "last_event_date"))


def component_risk_report(components: DataFrame, risk: DataFrame, latest: DataFrame,
                          models: DataFrame, ratings: DataFrame) -> DataFrame:
    """One dashboard row per component from its risk, latest prediction, model and ratings."""
    m = models.select("model_id", "model_name", "version", "model_type")
    lp = (latest.select("component_id", "model_id", F.col("predicted_value").alias("latest_rul"),
                        F.col("confidence").alias("latest_confidence"))
          .join(m, "model_id", "left"))
    return (components.select("component_id", component_label().alias("label"))
            .join(risk, "component_id", "left").join(lp, "component_id", "left")
            .join(max_rpn_per_component(ratings), "component_id", "left")
            .select("component_id", "label", "risk", "decided_by",
                    F.coalesce("open_alerts", F.lit(0)).cast("long").alias("open_alerts"),
                    "latest_rul", "latest_confidence", model_label().alias("model_label"), "max_rpn"))


def alert_cube(alerts: DataFrame, components: DataFrame) -> DataFrame:
    """Alerts by component type, severity class and month, at every level of detail in one pass.

    ``all_types``, ``all_severities`` and ``all_months`` tell totals over an attribute from rows where
    it is NULL. Alerts are first counted per component, so that only these counts are multiplied.
    """
    levels = {"component_type": "all_types", "severity_class": "all_severities", "month": "all_months"}
    counted = (alerts.groupBy("component_id", severity_class().alias("severity_class"), F.trunc("generated_time", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("resolved") == 0).alias("open_alerts"))
               .join(components.select("component_id", F.col("type").alias("component_type")), "component_id", "left"))
    return (counted.cube(*levels).agg(
                *[(F.grouping(c) == 1).alias(flag) for c, flag in levels.items()],
                F.sum("alerts").alias("alerts"), F.sum("open_alerts").alias("open_alerts"), F.count_distinct("component_id").alias("components"))
            .select(*levels, *levels.values(), "alerts", "open_alerts", "components"))


def component_directory(components: DataFrame, tail: str = "All", ctype: str = "All") -> DataFrame:
    """Components with optional exact tail and type filters ('All' = none), sorted by
    tail, type and name (NULLs last), then id."""
    if tail != "All":
        components = components.filter(F.col("tail_number") == tail)
    if ctype != "All":
        components = components.filter(F.col("type") == ctype)
    return (components.select("component_id", "tail_number", "type", "name", "remaining_useful_life",
                              "last_health_score", "condition")
            .orderBy(F.col("tail_number").asc_nulls_last(), F.col("type").asc_nulls_last(),
                     F.col("name").asc_nulls_last(), "component_id"))


def open_alerts(alerts: DataFrame, k: int = 12) -> DataFrame:
    """Each component's k most urgent open alerts: exact 'critical', exact 'warning', the
    rest; newest first; then highest id."""
    order = [open_alert_rank("severity"), F.col("generated_time").desc_nulls_last(),
             F.col("alert_id").desc()]
    ranked = top_k_per_key(alerts.filter(F.col("resolved") == 0), ["component_id"], order, k)
    return ranked.select("component_id", "alert_id", F.col("rank").cast("int").alias("rank"),
                         "severity", "alert_type", "message", "generated_time")
