"""Schema audits: keys, references, rating ranges, required values, tail lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import TABLE_KEYS

KEYED_TABLES = ("aircraft", "components", "sensor_data", "maintenance_logs", "predictive_models",
                "component_predictions", "fmea_ratings", "failure_mode_rules", "preventive_tasks",
                "pdm_task_mapping", "alerts")
COMPONENT_CHILDREN = ("sensor_data", "maintenance_logs", "component_predictions", "fmea_ratings",
                      "alerts", "sensor_calibration")


def _rows(df: DataFrame, table: str, key: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                     F.lit(rule).alias("rule"))


def _dangling(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    ref = parent.select(F.col(parent_column).alias(column))
    return child.filter(F.col(column).isNotNull()).join(ref, column, "left_anti")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, rule) for every broken constraint, each once."""
    parts = []
    for name in KEYED_TABLES:
        key = TABLE_KEYS[name]
        dup = (tables[name].filter(F.col(key).isNotNull()).groupBy(key).count()
               .filter(F.col("count") > 1))
        parts.append(_rows(dup, name, key, "duplicate_key"))
    comps = tables["components"]
    parts.append(_rows(_dangling(comps, "tail_number", tables["aircraft"], "tail_number"),
                       "components", "component_id", "fk_aircraft"))
    for name in COMPONENT_CHILDREN:
        parts.append(_rows(_dangling(tables[name], "component_id", comps, "component_id"),
                           name, TABLE_KEYS[name], "fk_component"))
    parts.append(_rows(_dangling(tables["component_predictions"], "model_id",
                                 tables["predictive_models"], "model_id"),
                       "component_predictions", "prediction_id", "fk_model"))
    parts.append(_rows(_dangling(tables["pdm_task_mapping"], "task_id", tables["preventive_tasks"],
                                 "task_id"), "pdm_task_mapping", "mapping_id", "fk_task"))
    parts.append(_rows(_dangling(tables["alerts"], "prediction_id", tables["component_predictions"],
                                 "prediction_id"), "alerts", "alert_id", "fk_prediction"))
    r = tables["fmea_ratings"]
    out_of_range = reduce(lambda a, b: a | b, [F.coalesce((F.col(c) < 1) | (F.col(c) > 10), F.lit(False))
                                               for c in ("severity", "occurrence", "detection")])
    parts.append(_rows(r.filter(out_of_range), "fmea_ratings", "fmea_id", "rating_range"))
    parts.append(_rows(r.filter(F.col("failure_mode").isNull()), "fmea_ratings", "fmea_id", "not_null"))
    tail_len = F.length("tail_number")
    parts.append(_rows(tables["aircraft"].filter((tail_len < 2) | (tail_len > 10)),
                       "aircraft", "tail_number", "tail_length"))
    return reduce(DataFrame.unionByName, parts).distinct()


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every given table."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)
