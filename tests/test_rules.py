"""Hand-written cases for each threshold and decision rule."""

import math

from pyspark.sql import functions as F

from fleethealth.operators import monitoring, predictions, reports, risk, tasks, telemetry

from .rows import NAN, alerts, components, models, predictions as preds, ratings, readings, ts


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_rpn_and_priority_bands(spark):
    # Worked examples of severity, occurrence and detection.
    df = ratings(spark, [
        {"fmea_id": 1, "component_id": 1, "failure_mode": "a", "severity": 8, "occurrence": 4, "detection": 3},
        {"fmea_id": 2, "component_id": 1, "failure_mode": "b", "severity": 9, "occurrence": 3, "detection": 5},
        {"fmea_id": 3, "component_id": 1, "failure_mode": "c", "severity": 3, "occurrence": 6, "detection": 1},
        {"fmea_id": 4, "component_id": 1, "failure_mode": "d", "severity": 8, "occurrence": 6, "detection": 4},
        {"fmea_id": 5, "component_id": 1, "failure_mode": "e", "severity": None, "occurrence": 6, "detection": 4},
        {"fmea_id": 6, "component_id": 1, "failure_mode": "f", "severity": 10, "occurrence": 10, "detection": 3},
    ])
    out = by_key(risk.rpn_priority(df), "fmea_id")
    assert [(out[i]["rpn"], out[i]["priority_level"]) for i in range(1, 7)] == [
        (96, "MODERATE"), (135, "HIGH"), (18, "LOW"), (192, "HIGH"), (None, "LOW"), (300, "CRITICAL")]
    assert out[6]["recommended_action"] == "Immediate action, ground aircraft"


def test_rerate_recomputes_only_the_exact_mode(spark):
    df = ratings(spark, [
        {"fmea_id": 1, "component_id": 1, "failure_mode": "Oil Pressure Loss", "severity": 8,
         "occurrence": 4, "detection": 3, "rpn": 96},
        {"fmea_id": 2, "component_id": 1, "failure_mode": "oil pressure loss", "severity": 8,
         "occurrence": 4, "detection": 3, "rpn": 7},
        {"fmea_id": 3, "component_id": 2, "failure_mode": "Oil Pressure Loss", "severity": None,
         "occurrence": 4, "detection": 3, "rpn": 5},
    ])
    out = by_key(risk.rerate(df, "Oil Pressure Loss", "occurrence", 6), "fmea_id")
    assert (out[1]["occurrence"], out[1]["rpn"]) == (6, 144)
    assert (out[2]["occurrence"], out[2]["rpn"]) == (4, 7)
    assert (out[3]["occurrence"], out[3]["rpn"]) == (6, None)


def test_attention_reasons_at_the_boundaries(spark):
    comps = components(spark, [
        {"component_id": 1, "remaining_useful_life": 49.0}, {"component_id": 2, "remaining_useful_life": 50.0},
        {"component_id": 3, "remaining_useful_life": 99.0}, {"component_id": 4, "remaining_useful_life": 100.0},
        {"component_id": 5, "remaining_useful_life": None}])
    r = ratings(spark, [
        {"fmea_id": 10, "component_id": 1, "failure_mode": "m", "severity": 10, "occurrence": 10, "detection": 3},
        {"fmea_id": 20, "component_id": 2, "failure_mode": "m", "severity": 67, "occurrence": 3, "detection": 1},
        {"fmea_id": 40, "component_id": 4, "failure_mode": "m", "severity": 10, "occurrence": 10, "detection": 1},
        {"fmea_id": 50, "component_id": 5, "failure_mode": "m", "severity": 101, "occurrence": 1, "detection": 1},
        {"fmea_id": 99, "component_id": 77, "failure_mode": "m", "severity": 10, "occurrence": 10, "detection": 10}])
    out = {(x["component_id"], x["fmea_id"]): x["attention_reason"]
           for x in risk.components_needing_attention(comps, r).collect()}
    assert out == {(1, 10): "LOW_RUL", (2, 20): "HIGH_RPN", (3, None): "MONITORING", (5, 50): "MONITORING"}


def test_component_risk_tiers(spark):
    comps = components(spark, [
        {"component_id": 1, "last_health_score": 10.0},   # open advisory alert, RPN 900
        {"component_id": 2, "last_health_score": 10.0},   # RPN 79
        {"component_id": 3, "last_health_score": 10.0},   # RPN 80
        {"component_id": 4, "last_health_score": 10.0},   # RPN 200
        {"component_id": 5, "last_health_score": 59.0, "remaining_useful_life": 100.0},
        {"component_id": 6, "last_health_score": 60.0, "remaining_useful_life": 25.0},
        {"component_id": 7, "last_health_score": 75.0, "remaining_useful_life": 75.0},
        {"component_id": 8},
        {"component_id": 9},   # open 'Critical' (other case) alert
    ])
    a = alerts(spark, [
        {"alert_id": 1, "component_id": 1, "severity": "advisory", "resolved": 0},
        {"alert_id": 2, "component_id": 9, "severity": "Critical", "resolved": 0},
        {"alert_id": 3, "component_id": 5, "severity": "critical", "resolved": 1},
        {"alert_id": 4, "component_id": 6, "severity": "critical", "resolved": None}])
    rpn_of = {1: (10, 10, 9), 2: (79, 1, 1), 3: (80, 1, 1), 4: (200, 1, 1)}
    r = ratings(spark, [{"fmea_id": c, "component_id": c, "failure_mode": "m", "severity": s,
                         "occurrence": o, "detection": d} for c, (s, o, d) in rpn_of.items()])
    p = preds(spark, [{"prediction_id": c, "component_id": c, "prediction_type": "remaining_life",
                       "prediction_time": ts("2026-01-01 00:00:00"), "failure_mode": "m"} for c in rpn_of])
    latest = risk.latest_prediction(p, r)
    out = by_key(risk.component_risk(comps, a, latest), "component_id")
    got = {c: (out[c]["risk"], out[c]["decided_by"]) for c in out}
    assert got == {1: ("Low", "alerts"), 2: ("Low", "rpn"), 3: ("Medium", "rpn"), 4: ("High", "rpn"),
                   5: ("High", "health"), 6: ("Medium", "health"), 7: ("Low", "health"),
                   8: ("Low", "health"), 9: ("High", "alerts")}


def test_prediction_confidence_boundaries(spark):
    p = preds(spark, [
        {"prediction_id": 1, "component_id": 1, "prediction_type": "failure", "confidence": 0.9},
        {"prediction_id": 2, "component_id": 1, "prediction_type": "failure", "confidence": 0.8},
        {"prediction_id": 3, "component_id": 1, "prediction_type": "failure", "confidence": 0.7},
        {"prediction_id": 4, "component_id": 1, "prediction_type": "failure", "confidence": NAN},
        {"prediction_id": 5, "component_id": 1, "prediction_type": "failure", "confidence": 1.2},
        {"prediction_id": 6, "component_id": 1, "prediction_type": "Failure", "confidence": 0.95},
        {"prediction_id": 7, "component_id": 1, "prediction_type": "failure", "confidence": None},
    ])
    assert {r.prediction_id for r in predictions.critical_predictions(p).collect()} == {5}
    assert {r.prediction_id for r in predictions.confidence_filter(p, 0.7).collect()} == {1, 2, 3, 5, 6}
    recs = tasks.maintenance_recommendations(
        p, spark.createDataFrame([(1, None, 1)], "mapping_id long, failure_mode string, task_id long"))
    assert recs.count() == 0   # no failure mode to map


def test_due_tasks_keep_repeated_mappings_and_exclude_boundary(spark):
    comps = components(spark, [{"component_id": 1, "tail_number": "N1", "name": "Engine"}])
    air = spark.createDataFrame([("N1",)], "tail_number string")
    p = preds(spark, [
        {"prediction_id": 1, "component_id": 1, "prediction_type": "failure", "confidence": 0.81,
         "failure_mode": "Brake Wear"},
        {"prediction_id": 2, "component_id": 1, "prediction_type": "failure", "confidence": 0.8,
         "failure_mode": "Brake Wear"}])
    mapping = spark.createDataFrame([(1, "Brake Wear", 7), (2, "Brake Wear", 7), (3, "brake wear", 7)],
                                    "mapping_id long, failure_mode string, task_id long")
    t = spark.createDataFrame([(7, "Brake Lining Replacement", "Replace linings", "ref", 0, 1.0, "hydraulic")],
                              "task_id long, task_name string, description string, "
                              "ac_43_12c_reference string, pilot_allowed int, estimated_time double, system string")
    due = tasks.due_preventive_tasks(p, comps, air, mapping, t).collect()
    assert sorted((r.prediction_id, r.mapping_id) for r in due) == [(1, 1), (1, 2)]
    recs = tasks.maintenance_recommendations(p, mapping).collect()
    assert [(r.prediction_id, r.task_id) for r in recs] == [(1, 7)]


def test_health_flags_and_units(spark):
    rows = readings(spark, [
        {"sensor_id": 1, "parameter": "oil_press", "value": 28.0, "unit": "psi", "sensor_health": 1},
        {"sensor_id": 2, "parameter": "oil_press", "value": 30.0, "unit": "PSI", "sensor_health": 1},
        {"sensor_id": 3, "parameter": "fuel_flow", "value": 19.9, "unit": "gph", "sensor_health": None},
        {"sensor_id": 4, "parameter": "cht", "value": NAN, "unit": None, "sensor_health": 1},
        {"sensor_id": 5, "parameter": "Oil_Press", "value": 25.0, "unit": "psi", "sensor_health": 0},
        {"sensor_id": 6, "parameter": None, "value": None, "unit": "psi", "sensor_health": 1},
    ])
    flags = by_key(telemetry.flag_sensor_health(rows), "sensor_id")
    assert [flags[i]["sensor_health"] for i in range(1, 7)] == [1, 0, 1, 1, 0, 1]
    assert [flags[i]["disagrees"] for i in range(1, 7)] == [False, True, True, False, False, False]
    units = by_key(telemetry.tag_units(rows), "sensor_id")
    assert [units[i]["unit"] for i in range(1, 7)] == ["psi", "psi", "gph", "°C", "psi", "psi"]
    assert [units[i]["unit_mismatch"] for i in range(1, 7)] == [False, True, False, True, False, False]


def test_ingest_reasons_and_first_arrival_wins(spark):
    rows = readings(spark, [
        {"sensor_id": 1, "component_id": 1, "parameter": "rpm", "value": None, "timestamp": "2026-01-01 00:00:00"},
        {"sensor_id": 2, "component_id": 1, "parameter": "rpm", "value": 2400.0, "timestamp": "2026-01-01T00:00:00.000"},
        {"sensor_id": 3, "component_id": None, "parameter": "rpm", "value": 1.0, "timestamp": "junk"},
        {"sensor_id": 4, "component_id": 1, "parameter": "rpm", "value": 1.0, "timestamp": "2026-02-30 00:00:00"},
        {"sensor_id": 5, "component_id": 1, "parameter": "RPM", "value": 1.0, "timestamp": "2026-01-01 00:00:10"},
        {"sensor_id": 6, "component_id": 1, "parameter": "cht", "value": NAN, "timestamp": "2026-01-01 00:00:10.5"},
        {"sensor_id": 7, "component_id": 1, "parameter": "cht", "value": 1.0, "timestamp": "01/01/2026 00:00:10"},
        {"sensor_id": 8, "component_id": 1, "parameter": "cht", "value": 1.0, "timestamp": None},
    ])
    out = by_key(telemetry.classify_readings(rows), "sensor_id")
    assert [out[i]["reason"] for i in range(1, 9)] == [
        None, "duplicate", "no_component", "bad_time", "bad_channel", None, "bad_time", "bad_time"]
    clean = by_key(telemetry.clean_readings(rows), "sensor_id")
    assert set(clean) == {1, 6}
    assert clean[1]["value"] is None and clean[6]["value"] is None
    assert clean[6]["event_time"] == ts("2026-01-01 00:00:10.500000")


def test_metrics_validation_and_parsing(spark):
    texts = [
        '{"precision": 0.9, "recall": 0.8, "accuracy": 0.85, "f1_score": 0.84}',
        '{"precision": null, "recall": null, "accuracy": null, "f1_score": null}',
        '{"precision": 0.9, "recall": 0.8, "accuracy": 0.85}',
        '{"precision": 0.9, "recall": 0.8, "accuracy":',
        None,
        '["precision", "recall", "accuracy", "f1_score"]',
        "{'precision': 0.9, 'recall': 0.8, 'accuracy': 0.85, 'f1_score': 0.84}",
        '{"precision": 0.9, "recall": 0.8, "accuracy": 0.85, "f1_score": 0.84} trailing',
        '{"precision": "0.9", "recall": "high", "accuracy": true, "f1_score": 1}',
        '{"precision": 1, "precision": 2, "recall": 0.8, "accuracy": 0.85, "f1_score": 0.84}',
        "",
    ]
    m = models(spark, [{"model_id": i, "performance_metrics": t} for i, t in enumerate(texts)])
    valid = by_key(monitoring.validate_metrics(m), "model_id")
    assert [valid[i]["valid"] for i in range(len(texts))] == [
        True, True, False, False, False, False, False, False, True, False, False]
    assert valid[2]["missing_keys"] == ["f1_score"]
    assert valid[4]["missing_keys"] == ["precision", "recall", "accuracy", "f1_score"]
    parsed = by_key(monitoring.parse_metrics(m), "model_id")
    assert (parsed[0]["precision"], parsed[0]["f1_score_pct"]) == (0.9, 84.0)
    assert parsed[1]["precision"] is None
    assert (parsed[8]["precision"], parsed[8]["recall"], parsed[8]["accuracy"], parsed[8]["f1_score"]) == (
        0.9, None, None, 1.0)
    assert parsed[3]["precision"] is None
    exported = by_key(monitoring.metrics_export(m), "model_id")
    assert exported[0]["metrics_json"] == texts[0] and exported[3]["metrics_json"] == "{}"


def test_labels_and_formats(spark):
    comps = components(spark, [
        {"component_id": 7, "tail_number": "N123", "type": "landing_gear", "name": "Main Gear",
         "remaining_useful_life": 2.5, "last_health_score": 59.65},
        {"component_id": 8, "tail_number": None, "type": " electrical", "name": None,
         "remaining_useful_life": NAN, "last_health_score": 105.0},
        {"component_id": 9, "type": "ENGINE", "remaining_useful_life": 3.5, "last_health_score": None},
    ])
    m = models(spark, [
        {"model_id": 1, "model_name": " rul_forest ", "version": "1.0", "model_type": "random_forest"},
        {"model_id": 2, "model_name": "watch", "version": "", "model_type": None},
        {"model_id": 3, "model_name": "  ", "version": "2", "model_type": "lstm"}])
    labels = {(r.kind, r.id): r.label for r in reports.entity_labels(comps, m).collect()}
    assert labels[("component", 7)] == "N123 • Landing Gear • Main Gear  (#7)"
    assert labels[("component", 8)] == " •  Electrical •   (#8)"
    assert labels[("component", 9)] == " • Engine •   (#9)"
    assert labels[("model", 1)] == "rul_forest v1.0 (random_forest)"
    assert labels[("model", 2)] == "watch"
    assert labels[("model", 3)] == "Model: —"
    fmt = by_key(reports.report_formats(comps), "component_id")
    assert (fmt[7]["rul_text"], fmt[7]["health_text"]) == ("2", "59.7")
    assert (fmt[8]["rul_text"], fmt[8]["health_text"]) == ("—", "105.0")
    assert (fmt[9]["rul_text"], fmt[9]["health_text"], fmt[9]["maintenance_text"]) == ("4", "—", "—")


def test_severity_class_and_open_alert_order(spark):
    a = alerts(spark, [
        {"alert_id": 1, "component_id": 1, "severity": "warning", "resolved": 0, "generated_time": ts("2026-01-03 00:00:00")},
        {"alert_id": 2, "component_id": 1, "severity": "critical", "resolved": 0, "generated_time": ts("2026-01-01 00:00:00")},
        {"alert_id": 3, "component_id": 1, "severity": "Critical", "resolved": 0, "generated_time": ts("2026-01-05 00:00:00")},
        {"alert_id": 4, "component_id": 1, "severity": "critical", "resolved": 0, "generated_time": None},
        {"alert_id": 5, "component_id": 1, "severity": "critical", "resolved": 1, "generated_time": ts("2026-01-09 00:00:00")},
        {"alert_id": 6, "component_id": 1, "severity": None, "resolved": None},
        {"alert_id": 7, "component_id": 1, "severity": " warning", "resolved": 0, "generated_time": ts("2026-01-04 00:00:00")},
    ])
    cls = by_key(reports.alert_severity_class(a), "alert_id")
    assert [cls[i]["severity_class"] for i in range(1, 8)] == [
        "Warning", "Critical", "Critical", "Critical", "Critical", "Advisory", "Advisory"]
    ranked = sorted(reports.open_alerts(a, k=3).collect(), key=lambda r: r["rank"])
    assert [r.alert_id for r in ranked] == [2, 4, 1]


def test_task_authorization(spark):
    t = spark.createDataFrame([(1, "Visual Inspection", None), (2, "Visual Inspection", 0),
                               (3, "Strut Servicing", 1), (4, "Oil Level Check", 7), (5, "Cowl Repair", None)],
                              "task_id long, task_name string, pilot_allowed int")
    out = by_key(tasks.task_authorization(t), "task_id")
    assert [out[i]["performer"] for i in range(1, 6)] == ["pilot", "mechanic", "pilot", "pilot", "mechanic"]


def test_fmea_alert_raised_when_very_confident(spark):
    p = preds(spark, [
        {"prediction_id": 1, "component_id": 1, "failure_mode": "m", "confidence": 0.91, "predicted_value": 120.0},
        {"prediction_id": 2, "component_id": 1, "failure_mode": "m", "confidence": 0.9, "predicted_value": 120.0},
        {"prediction_id": 3, "component_id": 2, "failure_mode": "m", "confidence": 0.99}])
    r = ratings(spark, [
        {"fmea_id": 1, "component_id": 1, "failure_mode": "m", "severity": 8, "occurrence": 4, "detection": 3},
        {"fmea_id": 2, "component_id": 2, "failure_mode": "m", "severity": 1, "occurrence": 1, "detection": 1}])
    out = by_key(risk.fmea_alerts(risk.predictions_with_rpn(p, r)), "prediction_id")
    assert (out[1]["alert_level"], out[2]["alert_level"], out[3]["alert_level"]) == ("HIGH", "MODERATE", "LOW")
    assert "m" in out[1]["message"] and "120" in out[1]["message"]


def test_predictions_with_rpn_chooses_highest_then_lowest_id(spark):
    p = preds(spark, [
        {"prediction_id": 1, "component_id": 1, "failure_mode": "Brake Wear"},
        {"prediction_id": 2, "component_id": 1, "failure_mode": None},
        {"prediction_id": 3, "component_id": 1, "failure_mode": "brake wear"},
        {"prediction_id": 4, "component_id": 2, "failure_mode": None}])
    r = ratings(spark, [
        {"fmea_id": 5, "component_id": 1, "failure_mode": "Brake Wear", "severity": 2, "occurrence": 2, "detection": 2},
        {"fmea_id": 4, "component_id": 1, "failure_mode": "Brake Wear", "severity": 2, "occurrence": 2, "detection": 2},
        {"fmea_id": 3, "component_id": 1, "failure_mode": "Other", "severity": 9, "occurrence": 9, "detection": 9},
        {"fmea_id": 1, "component_id": 2, "failure_mode": "x", "severity": None, "occurrence": 1, "detection": 1},
        {"fmea_id": 2, "component_id": 2, "failure_mode": "y", "severity": 1, "occurrence": 1, "detection": 1}])
    out = by_key(risk.predictions_with_rpn(p, r), "prediction_id")
    assert (out[1]["fmea_id"], out[1]["rpn_calc"]) == (4, 8)
    assert (out[2]["fmea_id"], out[2]["rpn_calc"]) == (3, 729)
    assert out[3]["fmea_id"] is None
    assert (out[4]["fmea_id"], out[4]["rpn_calc"]) == (2, 1)


def test_regression_metrics_and_histogram(spark):
    pairs = spark.createDataFrame([(1, 10.0, 8.0), (1, 20.0, 19.95), (1, 30.0, 33.0), (2, 5.0, 5.0), (2, 5.0, 5.0),
                                   (None, 7.0, 6.0)], "model_id long, actual double, predicted double")
    m = by_key(monitoring.error_metrics(pairs, ["model_id"]), "model_id")
    mse = (4 + 0.05 ** 2 + 9) / 3
    assert math.isclose(m[1]["mae"], 5.05 / 3) and math.isclose(m[1]["rmse"], math.sqrt(mse))
    assert math.isclose(m[1]["r2"], 1 - mse / (200 / 3))
    assert m[2]["r2"] == 1.0 and m[None]["r2"] == 0.0
    hist = monitoring.residual_histogram(pairs, bins=50).collect()
    h1 = sorted((r.bin, r.pairs) for r in hist if r.model_id == 1)
    # Residuals -3, 0.05 and 2 over [-3, 2] in bins of 0.1: bins 1, 31 and the closed top bin.
    assert h1 == [(1, 1), (31, 1), (50, 1)]
    h2 = [r for r in hist if r.model_id == 2]
    assert len(h2) == 1 and (h2[0].bin, h2[0].bin_low, h2[0].bin_high, h2[0].pairs) == (1, 0.0, 0.0, 2)


def test_component_summary_counts_replays_and_ignores_nan(spark):
    comps = components(spark, [{"component_id": 1}, {"component_id": 2}])
    p = preds(spark, [
        {"prediction_id": 1, "component_id": 1, "prediction_type": "failure", "confidence": 0.95},
        {"prediction_id": 2, "component_id": 1, "prediction_type": "failure", "confidence": 0.95},
        {"prediction_id": 3, "component_id": 1, "prediction_type": "anomaly", "confidence": NAN}])
    out = by_key(predictions.component_prediction_summary(comps, p), "component_id")
    assert (out[1]["mean_confidence_pct"], out[1]["critical"], out[1]["predictions"]) == (95.0, 2, 3)
    assert (out[2]["mean_confidence_pct"], out[2]["critical"], out[2]["predictions"]) == (0.0, 0, 0)


def test_coerce_numeric(spark):
    p = preds(spark, [{"prediction_id": 1, "confidence": float("inf"), "predicted_value": NAN},
                      {"prediction_id": 2, "confidence": 0.5, "predicted_value": -float("inf")},
                      {"prediction_id": 3, "confidence": 0.5, "predicted_value": 1.0}])
    out = by_key(predictions.coerce_numeric(p), "prediction_id")
    assert [out[i]["bad_values"] for i in (1, 2, 3)] == [2, 1, 0]
    assert out[2]["confidence_num"] == 0.5 and out[2]["value_num"] is None


def test_match_failure_rules_operators(spark):
    clean = spark.createDataFrame([(1, 1, "oil_press", 29.0), (2, 1, "oil_press", 30.0), (3, 1, "Oil_Press", 1.0),
                                   (4, 1, "oil_press", None)],
                                  "sensor_id long, component_id long, parameter string, value double") \
        .withColumn("event_time", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    rules = spark.createDataFrame([(1, "Oil Pressure Loss", "oil_press", 30.0, "<"),
                                   (2, "Oil Pressure Loss", "oil_press", 30.0, "<="),
                                   (3, "x", "oil_press", 30.0, "=>"), (4, "x", "oil_press", None, "<"),
                                   (5, "x", "oil_press", 29.0, "!=")],
                                  "rule_id long, failure_mode string, sensor_parameter string, "
                                  "threshold_value double, operator string")
    got = sorted((r.sensor_id, r.rule_id) for r in telemetry.match_failure_rules(clean, rules).collect())
    assert got == [(1, 1), (1, 2), (2, 2), (2, 5)]


def test_parameterised_sql_over_fleet_tables(spark):
    from fleethealth.sources.tables import Fleet

    from .compare import data_dir
    fleet = Fleet(spark, data_dir("sf0.001"))
    named = fleet.sql("SELECT count(*) AS n FROM components WHERE type = :t", {"t": "engine"}).first().n
    positional = fleet.sql("SELECT count(*) AS n FROM components WHERE type = ?", ["engine"]).first().n
    assert named == positional == fleet.components.filter(F.col("type") == "engine").count()
