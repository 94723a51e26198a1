"""Results over zoneless times do not depend on the session time zone."""

from fleethealth.functions.exprs import time_bucket
from fleethealth.operators import predictions as pred
from fleethealth.operators import risk
from fleethealth.operators import sequences as seq
from fleethealth.operators import telemetry as tel
from fleethealth.operators.segments import channel_segments
from fleethealth.sources.tables import Fleet

from .compare import data_dir
from .rows import ts


def _run(spark):
    f = Fleet(spark, data_dir("odd"))
    wide = seq.wide_telemetry(tel.clean_readings(f.sensor_data, keep_bucket=True)).drop("time_bucket")
    series = pred.rul_series(risk.predictions_with_rpn(f.component_predictions, f.fmea_ratings))
    return sorted(map(repr, wide.collect())), sorted(map(repr, series.collect()))


def test_session_time_zone_does_not_change_results(spark):
    before = _run(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = _run(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_hours_that_clocks_skip_are_kept_apart(spark):
    """02:30 does not exist in New York on this day, but does on a recorder without a time zone."""
    times = [ts(f"2026-03-08 0{hour}:30:00.250000") for hour in (1, 2, 3, 4)]
    readings = spark.createDataFrame([(1, "rpm", 1.0, t) for t in times], "component_id long, parameter string, value double, event_time timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = [r[0] for r in readings.orderBy("event_time").select(time_bucket("event_time")).collect()]
        segments = [tuple(r)[2:5] for r in channel_segments(readings).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == list(range(hours[0], hours[0] + 4)) and segments == [(times[0], times[-1], 4)]
