"""Fixed schemas of the twelve fleet tables.

Every reader passes one of these to ``spark.read.schema``, so a file with a drifting column
type fails loudly instead of changing a job's result types.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()
TS, DT = TimestampNTZType(), DateType()

AIRCRAFT = _schema(("tail_number", S), ("model", S), ("manufacturer", S), ("total_hours", D),
                   ("last_annual_date", DT), ("predictive_status", S),
                   ("last_predictive_analysis", TS))

COMPONENTS = _schema(("component_id", L), ("tail_number", S), ("name", S), ("type", S),
                     ("condition", S), ("remaining_useful_life", D), ("last_health_score", D),
                     ("installation_date", DT), ("last_maintenance", DT))

SENSOR_DATA = _schema(("sensor_id", L), ("tail_number", S), ("component_id", L),
                      ("parameter", S), ("value", D), ("unit", S), ("timestamp", S),
                      ("sensor_health", I))

MAINTENANCE_LOGS = _schema(("log_id", L), ("tail_number", S), ("component_id", L),
                           ("event_date", S), ("event_type", S), ("description", S),
                           ("technician", S), ("cost", D))

PREDICTIVE_MODELS = _schema(("model_id", L), ("model_name", S), ("model_type", S),
                            ("version", S), ("created_at", TS), ("performance_metrics", S),
                            ("data_snapshot_id", S))

COMPONENT_PREDICTIONS = _schema(("prediction_id", L), ("component_id", L), ("model_id", L),
                                ("prediction_type", S), ("predicted_value", D),
                                ("confidence", D), ("time_horizon", S), ("explanation", S),
                                ("prediction_time", TS), ("input_data_hash", S),
                                ("feature_vector_summary", S), ("model_input_features", S),
                                ("failure_mode", S))

FMEA_RATINGS = _schema(("fmea_id", L), ("component_id", L), ("failure_mode", S),
                       ("severity", I), ("occurrence", I), ("detection", I), ("rpn", I))

FAILURE_MODE_RULES = _schema(("rule_id", L), ("failure_mode", S), ("sensor_parameter", S),
                             ("threshold_value", D), ("operator", S))

PREVENTIVE_TASKS = _schema(("task_id", L), ("task_name", S), ("description", S),
                           ("ac_43_12c_reference", S), ("pilot_allowed", I),
                           ("estimated_time", D), ("system", S))

PDM_TASK_MAPPING = _schema(("mapping_id", L), ("failure_mode", S), ("task_id", L))

ALERTS = _schema(("alert_id", L), ("component_id", L), ("alert_type", S), ("severity", S),
                 ("rpn", I), ("message", S), ("generated_time", TS), ("resolved", I),
                 ("prediction_id", L))

SENSOR_CALIBRATION = _schema(("component_id", L), ("parameter", S), ("calibration_date", DT),
                             ("next_due_date", DT))

SENSOR_HISTORY = _schema(("history_id", L), ("component_id", L), ("parameter", S), ("value", D), ("timestamp", S))

MAINTENANCE_RECOMMENDATIONS = _schema(("prediction_id", L), ("component_id", L),
                                      ("task_id", L), ("model_alert", S), ("confidence", D),
                                      ("timestamp", TS))

FLEET_SCHEMAS: dict[str, StructType] = {
    "aircraft": AIRCRAFT,
    "components": COMPONENTS,
    "sensor_data": SENSOR_DATA,
    "maintenance_logs": MAINTENANCE_LOGS,
    "predictive_models": PREDICTIVE_MODELS,
    "component_predictions": COMPONENT_PREDICTIONS,
    "fmea_ratings": FMEA_RATINGS,
    "failure_mode_rules": FAILURE_MODE_RULES,
    "preventive_tasks": PREVENTIVE_TASKS,
    "pdm_task_mapping": PDM_TASK_MAPPING,
    "alerts": ALERTS,
    "sensor_calibration": SENSOR_CALIBRATION,
}

FLEET_TABLES: tuple[str, ...] = tuple(FLEET_SCHEMAS)

# Key column of each table, the first column.
TABLE_KEYS = {name: schema.fields[0].name for name, schema in FLEET_SCHEMAS.items()}
