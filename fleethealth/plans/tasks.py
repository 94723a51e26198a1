"""Jobs over preventive tasks: due tasks, filters, facets, exports, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tasks
from ..operators.storage import append_recommendations
from ..sources.store import export_delimited, read_delimited
from .context import FleetContext

DUE_SCHEMA = ("prediction_id bigint, mapping_id bigint, tail_number string, component string, "
              "task_name string, ac_43_12c_reference string, pilot_allowed int, confidence double, "
              "timestamp timestamp_ntz, system string")


def due_preventive_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preventive tasks due because of confident failure predictions, with aircraft and task details."""
    f = FleetContext.of(spark, data_dir).fleet
    return tasks.due_preventive_tasks(f.component_predictions, f.components, f.aircraft,
                                      f.pdm_task_mapping, f.preventive_tasks)


def filter_due_tasks(spark: SparkSession, data_dir: str, system: str = "hydraulic",
                     tail: str = "All") -> DataFrame:
    """Due tasks narrowed by optional system and tail, newest first."""
    return tasks.filter_due_tasks(due_preventive_tasks(spark, data_dir), system, tail)


def tasks_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due tasks per system, largest first, plus the overall total."""
    return tasks.tasks_by_system(due_preventive_tasks(spark, data_dir))


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct systems, tails and component types offered as filters."""
    f = FleetContext.of(spark, data_dir).fleet
    return tasks.filter_facets(due_preventive_tasks(spark, data_dir), f.components)


def tasks_for_failure_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preventive tasks mapped to each failure mode with instructions and pilot flag."""
    f = FleetContext.of(spark, data_dir).fleet
    return tasks.tasks_for_failure_mode(f.pdm_task_mapping, f.preventive_tasks)


def task_authorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a pilot may do each task or a certified mechanic must."""
    return tasks.task_authorization(FleetContext.of(spark, data_dir).fleet.preventive_tasks)


def due_task_export(spark: SparkSession, data_dir: str, system: str = "engine",
                    tail: str = "All") -> DataFrame:
    """Due tasks of one system exported as CSV, newest first."""
    ctx = FleetContext.of(spark, data_dir)
    due = tasks.filter_due_tasks(due_preventive_tasks(spark, data_dir), system, tail)
    path = ctx.path("exports", f"due_tasks_{system}_{tail}")
    export_delimited(due, path, order=tasks.due_order())
    return read_delimited(spark, path, DUE_SCHEMA).orderBy(*tasks.due_order())


def maintenance_recommendations_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations from confident failure predictions, appended without repeats."""
    ctx = FleetContext.of(spark, data_dir)
    f = ctx.fleet
    recs = tasks.maintenance_recommendations(f.component_predictions, f.pdm_task_mapping)
    stored = append_recommendations(ctx.store("recommendations"), recs)
    return (stored.join(recs.select("prediction_id", "task_id"), ["prediction_id", "task_id"], "left_semi")
            .select("prediction_id", "component_id", "task_id", "model_alert", "confidence", "timestamp"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.
# ---------------------------------------------------------------------------------------
DUE_PREVENTIVE_TASKS_SQL = """
SELECT p.prediction_id, m.mapping_id, a.tail_number, c.name AS component, t.task_name,
       t.ac_43_12c_reference, t.pilot_allowed, p.confidence, p.prediction_time AS timestamp, t.system
FROM component_predictions p
JOIN components c ON c.component_id = p.component_id
JOIN aircraft a ON a.tail_number = c.tail_number
JOIN pdm_task_mapping m ON m.failure_mode = p.failure_mode
JOIN preventive_tasks t ON t.task_id = m.task_id
WHERE p.prediction_type = 'failure' AND p.confidence > 0.8 AND NOT isnan(CAST(CAST(p.confidence AS VARCHAR) AS DOUBLE))"""

_DUE_ORDER = "ORDER BY timestamp DESC NULLS LAST, prediction_id DESC, mapping_id"

FILTER_DUE_TASKS_SQL = f"SELECT * FROM ({DUE_PREVENTIVE_TASKS_SQL}) WHERE system = 'hydraulic' {_DUE_ORDER}"

DUE_TASK_EXPORT_SQL = f"SELECT * FROM ({DUE_PREVENTIVE_TASKS_SQL}) WHERE system = 'engine' {_DUE_ORDER}"

TASKS_BY_SYSTEM_SQL = f"""
SELECT system, tasks FROM (
  SELECT system, count(*) AS tasks, 0 AS total_row FROM ({DUE_PREVENTIVE_TASKS_SQL})
  WHERE system IS NOT NULL GROUP BY system
  UNION ALL
  SELECT NULL, count(*), 1 FROM ({DUE_PREVENTIVE_TASKS_SQL}))
ORDER BY total_row, tasks DESC, system"""

FILTER_FACETS_SQL = f"""
SELECT facet, value FROM (
  SELECT DISTINCT 'system' AS facet, system AS value FROM ({DUE_PREVENTIVE_TASKS_SQL}) WHERE system IS NOT NULL
  UNION SELECT DISTINCT 'tail_number', tail_number FROM components WHERE tail_number IS NOT NULL
  UNION SELECT DISTINCT 'type', type FROM components WHERE type IS NOT NULL)
ORDER BY facet, value"""

TASKS_FOR_FAILURE_MODE_SQL = """
SELECT m.mapping_id, m.failure_mode, m.task_id, t.task_name, t.description, t.ac_43_12c_reference,
       t.pilot_allowed
FROM pdm_task_mapping m JOIN preventive_tasks t ON t.task_id = m.task_id"""

TASK_AUTHORIZATION_SQL = """
SELECT task_id, task_name,
  CASE WHEN pilot_allowed = 1 THEN 'pilot' WHEN pilot_allowed = 0 THEN 'mechanic'
       WHEN task_name IN ('Visual Inspection', 'Oil Level Check', 'Tire Pressure Check',
                          'Landing Light Replacement') THEN 'pilot'
       ELSE 'mechanic' END AS performer
FROM preventive_tasks"""

MAINTENANCE_RECOMMENDATIONS_BUILD_SQL = """
SELECT p.prediction_id, p.component_id, m.task_id, p.failure_mode AS model_alert, p.confidence,
       p.prediction_time AS timestamp
FROM component_predictions p
JOIN (SELECT DISTINCT failure_mode, task_id FROM pdm_task_mapping) m ON m.failure_mode = p.failure_mode
WHERE p.prediction_type = 'failure' AND p.confidence > 0.8 AND NOT isnan(CAST(CAST(p.confidence AS VARCHAR) AS DOUBLE))"""
