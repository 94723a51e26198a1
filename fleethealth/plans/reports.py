"""Fleet and component reports, labels, audits and stored-table maintenance jobs."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import parse_event_date
from ..operators import quality, reports, risk
from ..operators.storage import resolve_stale_alerts, seed_tables
from ..operators import reports as rep
from ..operators.reports import alert_burden
from ..sources.schemas import ALERTS, FLEET_TABLES
from ..sources.tables import read_view
from .context import FleetContext
from .monitoring import COMPONENT_LABEL_SQL_EXPR
from .risk import (COMPONENT_RISK_CTE, LATEST_PREDICTION_CTE, components_needing_attention, latest_prediction,
                   predictions_with_rpn)
from .tasks import DUE_PREVENTIVE_TASKS_SQL, due_preventive_tasks
from .telemetry import CLEAN_READINGS_CTE, HEALTH_FLAG_SQL, sensor_health_overview


def _f(spark, data_dir):
    return FleetContext.of(spark, data_dir).fleet


def _tables(spark, data_dir) -> dict[str, DataFrame]:
    f = _f(spark, data_dir)
    return {name: getattr(f, name) for name in FLEET_TABLES}


def alert_severity_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display class (Critical, Warning, Advisory) of every alert's severity."""
    return reports.alert_severity_class(_f(spark, data_dir).alerts)


def entity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-readable labels of every component and model."""
    f = _f(spark, data_dir)
    return reports.entity_labels(f.components, f.predictive_models)


def report_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display texts of component figures: whole hours, one-decimal health, dates."""
    return reports.report_formats(_f(spark, data_dir).components)


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per aircraft: status, open alerts, health, components, worst RPN, flagged readings, due tasks, newest prediction."""
    ctx = FleetContext.of(spark, data_dir)
    f = ctx.fleet
    return reports.fleet_snapshot(f.aircraft, f.components, f.alerts, f.fmea_ratings, ctx.clean(),
                                  f.component_predictions, due_preventive_tasks(spark, data_dir))


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet headline figures over the aircraft snapshot."""
    return reports.fleet_kpis(fleet_snapshot(spark, data_dir))


def engine_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engines: health, newest oil pressure, head temperature and rpm, latest confidence, maintenance history."""
    ctx = FleetContext.of(spark, data_dir)
    f = ctx.fleet
    logs = f.maintenance_logs.withColumn("event_date", parse_event_date("event_date"))
    return reports.engine_health(f.components, ctx.clean(), latest_prediction(spark, data_dir), logs)


def component_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-component dashboard row: label, risk, latest remaining-life prediction, open alerts, worst RPN."""
    f = _f(spark, data_dir)
    latest = latest_prediction(spark, data_dir)
    labels = risk.component_risk(f.components, f.alerts, latest)
    return reports.component_risk_report(f.components, labels, latest, f.predictive_models, f.fmea_ratings)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken key, reference, range, required-value and tail-length rule, once per row and rule."""
    return quality.constraint_violations(_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every fleet table, for an inventory report."""
    return quality.table_row_counts(_tables(spark, data_dir))


def seed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the twelve tables into the catalog, only where a table is absent.

    Every data folder has a database of its own, see :func:`catalog_database`.
    """
    ctx = FleetContext.of(spark, data_dir)
    return seed_tables(spark, _tables(spark, data_dir), ctx.path("catalog"), catalog_database(data_dir))


def catalog_database(data_dir: str) -> str:
    """The catalog database that holds the tables loaded from ``data_dir``."""
    return "fleet_" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def analytic_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analytic views by name (temporary views of this session) and count their rows."""
    views = {"component_predictions_with_rpn": predictions_with_rpn, "components_needing_attention": components_needing_attention,
             "engine_health_view": engine_health, "sensor_health_overview": sensor_health_overview,
             "dashboard_snapshot_view": fleet_snapshot, "due_preventive_tasks": due_preventive_tasks}
    for name, job in views.items():
        job(spark, data_dir).createOrReplaceTempView(name)
    counts = [read_view(spark, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows") for name in views]
    return reduce(DataFrame.unionByName, counts)


def alert_burden_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and week, the alerts raised and how many of them are resolved or still open."""
    f = _f(spark, data_dir)
    return alert_burden(f.alerts, f.components, f.aircraft)


def alert_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts for fleet reviews, from single types, severities and months up to the whole fleet."""
    f = _f(spark, data_dir)
    return rep.alert_cube(f.alerts, f.components)


def stale_alert_resolution(spark: SparkSession, data_dir: str,
                           cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Resolve open alerts older than ``cutoff``; the new alert table and a change count."""
    ctx = FleetContext.of(spark, data_dir)
    store = ctx.store("stale_alerts")
    store.create_if_absent("alerts", ctx.fleet.alerts)
    changed = resolve_stale_alerts(store, cutoff)
    store.replace("resolution_report", spark.createDataFrame([(changed,)], "rows_changed bigint"))
    return store.read("alerts", ALERTS)


def component_directory(spark: SparkSession, data_dir: str, tail: str = "All",
                        ctype: str = "engine") -> DataFrame:
    """Components filtered by optional tail and type, sorted for display."""
    return reports.component_directory(_f(spark, data_dir).components, tail, ctype)


def open_alerts(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Each component's most urgent open alerts, at most k."""
    return reports.open_alerts(_f(spark, data_dir).alerts, k)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.
# ---------------------------------------------------------------------------------------

ALERT_SEVERITY_CLASS_SQL = """
SELECT alert_id, severity, CASE WHEN lower(severity) = 'critical' THEN 'Critical'
  WHEN lower(severity) = 'warning' THEN 'Warning' ELSE 'Advisory' END AS severity_class
FROM alerts"""

ALERT_CUBE_SQL = f"""WITH a AS (SELECT a.*, s.severity_class, c.type AS component_type, date_trunc('month', a.generated_time)::DATE AS month
  FROM alerts a JOIN ({ALERT_SEVERITY_CLASS_SQL}) s USING (alert_id) LEFT JOIN components c ON c.component_id = a.component_id)
SELECT component_type, severity_class, month, grouping(component_type) = 1 AS all_types, grouping(severity_class) = 1 AS all_severities,
  grouping(month) = 1 AS all_months, count(*) AS alerts, count(*) FILTER (resolved = 0) AS open_alerts, count(DISTINCT component_id) AS components
FROM a GROUP BY CUBE (component_type, severity_class, month)"""

MODEL_LABEL_SQL_EXPR = """CASE WHEN coalesce(trim(m.model_name), '') = '' THEN 'Model: —'
  ELSE trim(m.model_name)
       || CASE WHEN coalesce(trim(m.version), '') <> '' THEN ' v' || trim(m.version) ELSE '' END
       || CASE WHEN coalesce(trim(m.model_type), '') <> '' THEN ' (' || trim(m.model_type) || ')' ELSE '' END END"""

ENTITY_LABELS_SQL = f"""
SELECT 'component' AS kind, c.component_id AS id, {COMPONENT_LABEL_SQL_EXPR} AS label FROM components c
UNION ALL
SELECT 'model', m.model_id, {MODEL_LABEL_SQL_EXPR} FROM predictive_models m"""

REPORT_FORMATS_SQL = """
SELECT component_id,
  CASE WHEN remaining_useful_life IS NULL OR isnan(CAST(CAST(remaining_useful_life AS VARCHAR) AS DOUBLE)) THEN '—'
       ELSE CAST(CAST(round_even(remaining_useful_life, 0) AS HUGEINT) AS VARCHAR) END AS rul_text,
  CASE WHEN last_health_score IS NULL OR isnan(CAST(CAST(last_health_score AS VARCHAR) AS DOUBLE)) THEN '—'
       ELSE CAST(CAST(round(CAST(last_health_score AS DECIMAL(38, 10)), 1) AS DECIMAL(38, 1)) AS VARCHAR) END AS health_text,
  coalesce(strftime(last_maintenance, '%Y-%m-%d'), '—') AS maintenance_text
FROM components"""

FLEET_SNAPSHOT_CTE = f"""{CLEAN_READINGS_CTE},
due AS ({DUE_PREVENTIVE_TASKS_SQL}),
per_comp AS (
  SELECT c.component_id, c.tail_number, c.last_health_score,
    (SELECT count(*) FROM alerts a WHERE a.component_id = c.component_id AND a.resolved = 0) AS n_alerts,
    (SELECT max(severity * occurrence * detection) FROM fmea_ratings f WHERE f.component_id = c.component_id) AS max_rpn,
    (SELECT sum({HEALTH_FLAG_SQL}) FROM clean r WHERE r.component_id = c.component_id) AS flagged,
    (SELECT max(prediction_time) FROM component_predictions p WHERE p.component_id = c.component_id) AS last_pred
  FROM components c),
snapshot AS (
  SELECT a.tail_number, a.predictive_status,
    coalesce((SELECT sum(n_alerts) FROM per_comp p WHERE p.tail_number = a.tail_number), 0)::BIGINT AS active_alerts,
    (SELECT avg(last_health_score) FROM per_comp p WHERE p.tail_number = a.tail_number) AS health_score,
    (SELECT count(*) FROM per_comp p WHERE p.tail_number = a.tail_number) AS component_count,
    (SELECT max(max_rpn) FROM per_comp p WHERE p.tail_number = a.tail_number) AS max_rpn,
    coalesce((SELECT sum(flagged) FROM per_comp p WHERE p.tail_number = a.tail_number), 0)::BIGINT AS flagged_readings,
    (SELECT count(*) FROM due d WHERE d.tail_number = a.tail_number) AS due_tasks,
    (SELECT max(last_pred) FROM per_comp p WHERE p.tail_number = a.tail_number) AS last_prediction_time
  FROM aircraft a)"""

FLEET_SNAPSHOT_SQL = f"WITH {FLEET_SNAPSHOT_CTE} SELECT * FROM snapshot"

FLEET_KPIS_SQL = f"""WITH {FLEET_SNAPSHOT_CTE}
SELECT coalesce(sum(active_alerts), 0)::BIGINT AS total_alerts, avg(health_score) AS mean_health,
  coalesce(least(greatest(avg(health_score), 0.0), 100.0), 0.0) AS mean_health_clamped,
  max(last_prediction_time) AS last_prediction_time,
  CASE max(CASE lower(predictive_status) WHEN 'maintenance_required' THEN 4 WHEN 'attention_needed' THEN 3
                                         WHEN 'monitoring' THEN 2 ELSE 1 END)
    WHEN 4 THEN 'maintenance_required' WHEN 3 THEN 'attention_needed' WHEN 2 THEN 'monitoring'
    ELSE 'normal' END AS worst_status
FROM snapshot"""

ENGINE_HEALTH_SQL = f"""WITH {CLEAN_READINGS_CTE}, {LATEST_PREDICTION_CTE.lstrip()},
newest AS (SELECT component_id, parameter, value FROM clean
           WHERE value IS NOT NULL AND parameter IN ('oil_press', 'cht', 'rpm')
           QUALIFY row_number() OVER (PARTITION BY component_id, parameter
                                      ORDER BY event_time DESC, sensor_id DESC) = 1),
logs AS (SELECT component_id, count(*) AS n,
           max(CASE WHEN regexp_full_match(event_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(event_date AS DATE)
                    WHEN regexp_full_match(event_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]([01]\\d|2[0-3]):\\d{{2}}:\\d{{2}}(\\.\\d+)?')
                      THEN CAST(try_cast(event_date AS TIMESTAMP) AS DATE) END) AS last_date
         FROM maintenance_logs GROUP BY component_id)
SELECT c.component_id, c.tail_number, c.name, c.last_health_score,
  (SELECT value FROM newest n WHERE n.component_id = c.component_id AND parameter = 'oil_press') AS latest_oil_press,
  (SELECT value FROM newest n WHERE n.component_id = c.component_id AND parameter = 'cht') AS latest_cht,
  (SELECT value FROM newest n WHERE n.component_id = c.component_id AND parameter = 'rpm') AS latest_rpm,
  l.confidence, coalesce(g.n, 0) AS maintenance_events, g.last_date AS last_event_date
FROM components c LEFT JOIN latest l USING (component_id) LEFT JOIN logs g USING (component_id)
WHERE c.type = 'engine'"""

COMPONENT_RISK_REPORT_SQL = f"""WITH {COMPONENT_RISK_CTE},
mr AS (SELECT component_id, max(severity * occurrence * detection) AS max_rpn FROM fmea_ratings GROUP BY component_id)
SELECT c.component_id, {COMPONENT_LABEL_SQL_EXPR} AS label, r.risk, r.decided_by, r.open_alerts,
  l.predicted_value AS latest_rul, l.confidence AS latest_confidence,
  {MODEL_LABEL_SQL_EXPR} AS model_label, mr.max_rpn
FROM components c JOIN risk r USING (component_id) LEFT JOIN latest l USING (component_id)
LEFT JOIN predictive_models m ON m.model_id = l.model_id LEFT JOIN mr USING (component_id)"""

COMPONENT_DIRECTORY_SQL = """
SELECT component_id, tail_number, type, name, remaining_useful_life, last_health_score, condition
FROM components WHERE type = 'engine'
ORDER BY tail_number NULLS LAST, type NULLS LAST, name NULLS LAST, component_id"""

OPEN_ALERTS_SQL = """
SELECT component_id, alert_id, CAST(rank AS INTEGER) AS rank, severity, alert_type, message, generated_time
FROM (SELECT *, row_number() OVER (PARTITION BY component_id ORDER BY
        CASE WHEN severity = 'critical' THEN 0 WHEN severity = 'warning' THEN 1 ELSE 2 END,
        generated_time DESC NULLS LAST, alert_id DESC) AS rank
      FROM alerts WHERE resolved = 0)
WHERE rank <= 12"""

STALE_ALERT_RESOLUTION_SQL = """
SELECT alert_id, component_id, alert_type, severity, rpn, message, generated_time,
  CASE WHEN resolved = 0 AND generated_time < TIMESTAMP '2026-01-01 00:00:00' THEN 1 ELSE resolved END AS resolved,
  prediction_id
FROM alerts"""

_TABLES = ("aircraft", "components", "sensor_data", "maintenance_logs", "predictive_models",
           "component_predictions", "fmea_ratings", "failure_mode_rules", "preventive_tasks",
           "pdm_task_mapping", "alerts", "sensor_calibration")
TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in _TABLES)
SEED_TABLE_LOAD_SQL = TABLE_ROW_COUNTS_SQL

ALERT_BURDEN_BY_TAIL_SQL = """
SELECT c.tail_number, CAST(date_trunc('week', generated_time) AS DATE) AS week, count(*) AS raised,
       count(*) FILTER (resolved = 1) AS resolved, count(*) FILTER (resolved = 0) AS still_open
FROM alerts a JOIN components c USING (component_id) JOIN aircraft t ON t.tail_number = c.tail_number
GROUP BY 1, 2"""

_KEYED = {"aircraft": "tail_number", "components": "component_id", "sensor_data": "sensor_id",
          "maintenance_logs": "log_id", "predictive_models": "model_id",
          "component_predictions": "prediction_id", "fmea_ratings": "fmea_id",
          "failure_mode_rules": "rule_id", "preventive_tasks": "task_id",
          "pdm_task_mapping": "mapping_id", "alerts": "alert_id"}
_CHILDREN = {"sensor_data": "sensor_id", "maintenance_logs": "log_id",
             "component_predictions": "prediction_id", "fmea_ratings": "fmea_id",
             "alerts": "alert_id", "sensor_calibration": "component_id"}
CONSTRAINT_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, 'duplicate_key' AS rule FROM {t} "
     f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1" for t, k in _KEYED.items()]
    + ["SELECT 'components', CAST(component_id AS VARCHAR), 'fk_aircraft' FROM components c "
       "WHERE tail_number IS NOT NULL AND tail_number NOT IN (SELECT tail_number FROM aircraft WHERE tail_number IS NOT NULL)"]
    + [f"SELECT '{t}', CAST({k} AS VARCHAR), 'fk_component' FROM {t} WHERE component_id IS NOT NULL "
       f"AND component_id NOT IN (SELECT component_id FROM components WHERE component_id IS NOT NULL)"
       for t, k in _CHILDREN.items()]
    + ["SELECT 'component_predictions', CAST(prediction_id AS VARCHAR), 'fk_model' FROM component_predictions "
       "WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM predictive_models WHERE model_id IS NOT NULL)",
       "SELECT 'pdm_task_mapping', CAST(mapping_id AS VARCHAR), 'fk_task' FROM pdm_task_mapping "
       "WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT task_id FROM preventive_tasks WHERE task_id IS NOT NULL)",
       "SELECT 'alerts', CAST(alert_id AS VARCHAR), 'fk_prediction' FROM alerts WHERE prediction_id IS NOT NULL "
       "AND prediction_id NOT IN (SELECT prediction_id FROM component_predictions WHERE prediction_id IS NOT NULL)",
       "SELECT 'fmea_ratings', CAST(fmea_id AS VARCHAR), 'rating_range' FROM fmea_ratings "
       "WHERE severity NOT BETWEEN 1 AND 10 OR occurrence NOT BETWEEN 1 AND 10 OR detection NOT BETWEEN 1 AND 10",
       "SELECT 'fmea_ratings', CAST(fmea_id AS VARCHAR), 'not_null' FROM fmea_ratings WHERE failure_mode IS NULL",
       "SELECT 'aircraft', tail_number, 'tail_length' FROM aircraft "
       "WHERE length(tail_number) < 2 OR length(tail_number) > 10"]) + ")"
