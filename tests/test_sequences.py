"""Properties of the wide table, fills, windows and split."""

import datetime as dt

from pyspark.sql import functions as F

from fleethealth.functions.channels import CHANNELS
from fleethealth.functions.exprs import time_bucket
from fleethealth.operators import sequences as seq

from .compare import data_dir


def _wide_rows(spark, comp_rows: dict[int, int], start="2026-01-01 00:00:00", step_s=10):
    """Wide rows with every channel set: ``n`` rows per component, ``step_s`` seconds apart."""
    t0 = dt.datetime.fromisoformat(start)
    rows = []
    for cid, n in comp_rows.items():
        for i in range(n):
            rows.append((cid, t0 + dt.timedelta(seconds=step_s * i), *[float(cid * 1000 + i + k) for k in range(10)]))
    schema = "component_id long, event_time timestamp_ntz, " + ", ".join(f"{c} double" for c in CHANNELS)
    return spark.createDataFrame(rows, schema)


def test_windows_per_history_length(spark):
    wide = _wide_rows(spark, {1: 9, 2: 10, 3: 12})
    got = {r["component_id"]: r["count"] for r in seq.sliding_sequences(wide).groupBy("component_id").count().collect()}
    assert got == {2: 1, 3: 3}


def test_window_contents_oldest_first(spark):
    wide = _wide_rows(spark, {3: 12})
    rows = sorted(seq.sliding_sequences(wide).collect(), key=lambda r: r.end_time)
    first = rows[0].sequence
    assert len(first) == 10 and all(len(step) == 10 for step in first)
    assert [step[0] for step in first] == [3000.0 + i for i in range(10)]
    assert rows[-1].sequence[-1][9] == 3000.0 + 11 + 9


def test_chunked_windows_equal_unchunked(spark):
    """Tiny chunks and minute buckets exercise the halo and offset paths."""
    wide = _wide_rows(spark, {1: 57, 2: 23, 3: 5}, step_s=17)
    plain = {(r.component_id, r.end_time): r.sequence for r in seq.sliding_sequences(wide).collect()}
    small = {(r.component_id, r.end_time): r.sequence
             for r in seq.sliding_sequences(wide, chunk_rows=11, bucket_unit="minute").collect()}
    assert plain == small and len(plain) == 48 + 14
    roll_plain = seq.rolling_features(wide).collect()
    roll_small = seq.rolling_features(wide, chunk_rows=10, bucket_unit="minute").collect()
    assert sorted(map(tuple, roll_plain)) == sorted(map(tuple, roll_small))


def test_fill_forward_then_backward_within_component(spark):
    # Component 1 ends on 7 for cht; component 2 starts with a gap and then reads 3.
    schema = "sensor_id long, component_id long, parameter string, value double, event_time timestamp_ntz"
    t = lambda s: dt.datetime(2026, 1, 1, 0, 0, s)
    rows = [(1, 1, "cht", 5.0, t(0)), (2, 1, "cht", 7.0, t(10))]
    rows += [(10 + i, 1, c, 1.0, t(0)) for i, c in enumerate(CHANNELS[1:])]
    rows += [(30 + i, 2, c, 2.0, t(0)) for i, c in enumerate(CHANNELS[1:])]
    rows += [(50, 2, "cht", 3.0, t(20)), (51, 2, "cht", None, t(30))]
    clean = spark.createDataFrame(rows, schema).withColumn("time_bucket", time_bucket("event_time", "minute"))
    wide = {(r.component_id, r.event_time): r for r in seq.wide_telemetry(clean).collect()}
    assert wide[(1, t(10))]["cht"] == 7.0 and wide[(1, t(10))]["rpm"] == 1.0
    assert wide[(2, t(0))]["cht"] == 3.0 and wide[(2, t(20))]["cht"] == 3.0
    assert (2, t(30)) not in wide   # a NULL value is ignored, so that time has no row


def test_fill_crosses_time_buckets(spark):
    schema = "sensor_id long, component_id long, parameter string, value double, event_time timestamp_ntz"
    base = dt.datetime(2026, 1, 1)
    rows = [(i, 1, c, float(i), base) for i, c in enumerate(CHANNELS)]
    rows += [(100, 1, "rpm", 2500.0, base + dt.timedelta(hours=5))]
    clean = spark.createDataFrame(rows, schema).withColumn("time_bucket", time_bucket("event_time", "hour"))
    later = [r for r in seq.wide_telemetry(clean).collect() if r.event_time > base][0]
    assert later["rpm"] == 2500.0 and later["cht"] == 0.0 and later["oil_temp"] == 9.0


def test_component_missing_a_channel_disappears(spark):
    schema = "sensor_id long, component_id long, parameter string, value double, event_time timestamp_ntz"
    rows = [(i, 1, c, 1.0, dt.datetime(2026, 1, 1)) for i, c in enumerate(CHANNELS[:-1])]
    clean = spark.createDataFrame(rows, schema).withColumn("time_bucket", time_bucket("event_time", "hour"))
    assert seq.wide_telemetry(clean).count() == 0


def test_scaling_bounds_and_constant_channel(spark):
    wide = _wide_rows(spark, {1: 20, 2: 15}).withColumn("oil_temp", F.lit(5.0))
    ranges = seq.fit_ranges(wide)
    scaled = seq.scale_channels(wide, ranges)
    stats = scaled.agg(*[F.min(c) for c in CHANNELS], *[F.max(c) for c in CHANNELS]).first()
    assert all(0.0 <= v <= 1.0 for v in stats)
    assert scaled.filter(F.col("oil_temp") != 0.0).count() == 0


def test_labels_use_guarded_y_max(spark):
    comps = spark.createDataFrame([(1, 0.0), (2, None)], "component_id long, remaining_useful_life double")
    assert seq.label_scale(comps) == 1.0
    comps = spark.createDataFrame([(1, -5.0), (2, 250.0)], "component_id long, remaining_useful_life double")
    assert seq.label_scale(comps) == 250.0
    wide = _wide_rows(spark, {1: 10, 2: 10, 3: 10})
    labels = {r.component_id: r.label for r in seq.training_windows(wide, comps, 250.0).collect()}
    assert labels == {1: -0.02, 2: 1.0}


def test_newest_rows_give_the_newest_window_of_each_component(spark):
    wide = _wide_rows(spark, {1: 9, 2: 10, 3: 40})
    all_windows = {(r.component_id, r.end_time): r.sequence for r in seq.sliding_sequences(wide).collect()}
    newest = seq.sliding_sequences(seq.newest_rows(wide)).collect()
    assert sorted(r.component_id for r in newest) == [2, 3]
    for r in newest:
        assert r.end_time == max(t for c, t in all_windows if c == r.component_id)
        assert r.sequence == all_windows[r.component_id, r.end_time]
