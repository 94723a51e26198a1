"""Preventive tasks that predictions make due, and who may perform them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import confident_failure
from .ranking import broadcast_if_small

# Tasks a pilot may do when the task table does not say.
PILOT_TASKS = ("Visual Inspection", "Oil Level Check", "Tire Pressure Check",
               "Landing Light Replacement")

def due_order() -> list:
    """Due-task order: newest prediction first, then highest prediction id, then mapping id."""
    return [F.col("timestamp").desc_nulls_last(), F.col("prediction_id").desc(),
            F.col("mapping_id").asc()]


def due_preventive_tasks(predictions: DataFrame, components: DataFrame, aircraft: DataFrame,
                         mapping: DataFrame, tasks: DataFrame, level: float = 0.8) -> DataFrame:
    """Failure predictions above ``level`` joined to their component, aircraft, mapped tasks.

    Exact-equality inner joins, no de-duplication. The mapping and task tables are small
    lookups keyed by a handful of failure modes: they are broadcast after a size check, so
    a common failure mode never lands in one task.
    """
    p = predictions.filter(confident_failure(level=level)).select(
        "prediction_id", "component_id", "failure_mode", "confidence",
        F.col("prediction_time").alias("timestamp"))
    c = components.select("component_id", F.col("tail_number").alias("_tail"),
                          F.col("name").alias("component"))
    a = aircraft.select(F.col("tail_number").alias("_tail"), "tail_number")
    m = broadcast_if_small(mapping.select("mapping_id", "failure_mode", "task_id"))
    t = broadcast_if_small(tasks.select("task_id", "task_name", "ac_43_12c_reference", "pilot_allowed", "system"))
    return (p.join(c, "component_id").join(a, "_tail").join(m, "failure_mode").join(t, "task_id")
            .select("prediction_id", "mapping_id", "tail_number", "component", "task_name",
                    "ac_43_12c_reference", "pilot_allowed", "confidence", "timestamp", "system"))


def filter_due_tasks(due: DataFrame, system: str = "All", tail: str = "All") -> DataFrame:
    """Optional exact filters ('All' = none), newest first."""
    if system != "All":
        due = due.filter(F.col("system") == system)
    if tail != "All":
        due = due.filter(F.col("tail_number") == tail)
    return due.orderBy(*due_order())


def tasks_by_system(due: DataFrame) -> DataFrame:
    """Due tasks per non-NULL system, largest first, then a total row with system NULL."""
    per = (due.filter(F.col("system").isNotNull()).groupBy("system")
           .agg(F.count(F.lit(1)).alias("tasks")))
    total = due.agg(F.count(F.lit(1)).alias("tasks")).select(F.lit(None).cast("string").alias("system"), "tasks")
    return per.unionByName(total).orderBy(F.col("system").isNull(), F.col("tasks").desc(), "system")


def filter_facets(due: DataFrame, components: DataFrame) -> DataFrame:
    """Sorted distinct systems of due tasks, and tails and types of components."""
    def facet(df, column, label):
        return (df.filter(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
                .select(F.lit(label).alias("facet"), "value"))
    return (facet(due, "system", "system").unionByName(facet(components, "tail_number", "tail_number"))
            .unionByName(facet(components, "type", "type")).orderBy("facet", "value"))


def tasks_for_failure_mode(mapping: DataFrame, tasks: DataFrame) -> DataFrame:
    """Mapping rows joined to their existing tasks."""
    return (mapping.join(tasks, "task_id")
            .select("mapping_id", "failure_mode", "task_id", "task_name", "description",
                    "ac_43_12c_reference", "pilot_allowed"))


def task_authorization(tasks: DataFrame, pilot_tasks=PILOT_TASKS) -> DataFrame:
    """'pilot' or 'mechanic' from the task's flag, else from the list of pilot tasks."""
    flag = F.col("pilot_allowed")
    performer = (F.when(flag == 1, F.lit("pilot")).when(flag == 0, F.lit("mechanic"))
                  .when(F.col("task_name").isin(*pilot_tasks), F.lit("pilot"))
                  .otherwise(F.lit("mechanic")))
    return tasks.select("task_id", "task_name", performer.alias("performer"))


def maintenance_recommendations(predictions: DataFrame, mapping: DataFrame,
                                level: float = 0.8) -> DataFrame:
    """One recommendation per confident failure prediction and distinct mapped task."""
    p = predictions.filter(confident_failure(level=level)).select(
        "prediction_id", "component_id", "failure_mode", "confidence", "prediction_time")
    m = broadcast_if_small(mapping.select("failure_mode", "task_id").distinct())
    return p.join(m, "failure_mode").select(
        "prediction_id", "component_id", "task_id", F.col("failure_mode").alias("model_alert"),
        "confidence", F.col("prediction_time").alias("timestamp"))
