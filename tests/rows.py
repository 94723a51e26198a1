"""Small DataFrames with the fleet schemas, built from a few rows."""

from __future__ import annotations

import datetime as dt

from fleethealth.sources import schemas

NAN = float("nan")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def components(spark, rows):
    return frame(spark, schemas.COMPONENTS, rows)


def ratings(spark, rows):
    return frame(spark, schemas.FMEA_RATINGS, rows)


def predictions(spark, rows):
    return frame(spark, schemas.COMPONENT_PREDICTIONS, rows)


def alerts(spark, rows):
    return frame(spark, schemas.ALERTS, rows)


def readings(spark, rows):
    return frame(spark, schemas.SENSOR_DATA, rows)


def models(spark, rows):
    return frame(spark, schemas.PREDICTIVE_MODELS, rows)
