"""Streams over several micro-batches, with a stop and restart, equal the batch jobs."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from fleethealth.operators import predictions as pred
from fleethealth.operators import telemetry as tel
from fleethealth.sources import schemas
from fleethealth.sources.schemas import COMPONENT_PREDICTIONS, SENSOR_DATA
from fleethealth.sources.store import BatchLog, TableStore
from fleethealth.sources.tables import table_path
from fleethealth.streaming.alerts import run_alert_stream
from fleethealth.streaming.episodes import read_episodes, run_episode_stream, update_episodes
from fleethealth.streaming.ingest import read_clean, run_ingest_stream
from fleethealth.streaming.latest import merge_top, run_latest_stream

from .compare import data_dir
from .rows import frame, readings, ts


def _feed(table: str, key: str, folder: str, parts: int):
    """Split a table into ``parts`` files in key order, oldest file first."""
    data = pq.read_table(table_path(data_dir("odd"), table)).sort_by(key)
    size = -(-data.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def _arrive(paths, folder):
    """Move staged files into the watched folder one by one with increasing times."""
    for n, path in enumerate(paths):
        target = os.path.join(folder, os.path.basename(path))
        os.replace(path, target)
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_sensor_stream_equals_batch_across_restart(spark, scratch):
    staged = _feed("sensor_data", "sensor_id", f"{scratch}/staged", 5)
    live = f"{scratch}/live"
    os.makedirs(live)
    _arrive(staged[:2], live)
    args = (f"{scratch}/clean", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    run_ingest_stream(_stream(spark, SENSOR_DATA, live), *args).awaitTermination()
    _arrive(staged[2:], live)
    run_ingest_stream(_stream(spark, SENSOR_DATA, live), *args).awaitTermination()
    streamed = read_clean(spark, f"{scratch}/clean").select(*tel.CLEAN_COLUMNS)
    batch = tel.clean_readings(spark.read.schema(SENSOR_DATA).parquet(table_path(data_dir("odd"), "sensor_data")))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    quarantined = spark.read.parquet(*BatchLog(spark, f"{scratch}/quarantine").paths())
    raw_rows = pq.read_metadata(table_path(data_dir("odd"), "sensor_data")).num_rows
    assert quarantined.count() + streamed.count() == raw_rows   # every raw row lands exactly once
    assert quarantined.filter(F.col("reason") == "duplicate").count() > 0
    # Replaying committed batches writes nothing new.
    from fleethealth.streaming.ingest import ingest_batch
    log = BatchLog(spark, f"{scratch}/clean")
    ingest_batch(spark, spark.read.schema(SENSOR_DATA).parquet(f"{live}/part-000.parquet"), 0,
                 log, BatchLog(spark, f"{scratch}/quarantine"))
    assert read_clean(spark, f"{scratch}/clean").count() == streamed.count()


def test_alert_stream_exactly_once_across_restart(spark, scratch):
    staged = _feed("component_predictions", "prediction_id", f"{scratch}/staged", 4)
    live = f"{scratch}/live"
    os.makedirs(live)
    _arrive(staged[:1], live)
    run_alert_stream(_stream(spark, COMPONENT_PREDICTIONS, live), f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    _arrive(staged[1:], live)
    run_alert_stream(_stream(spark, COMPONENT_PREDICTIONS, live), f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    run_alert_stream(_stream(spark, COMPONENT_PREDICTIONS, live), f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/sink")
    source = spark.read.schema(COMPONENT_PREDICTIONS).parquet(table_path(data_dir("odd"), "component_predictions"))
    want = pred.critical_predictions(source).select("prediction_id")
    assert got.count() == want.count() == got.select("prediction_id").distinct().count()
    assert got.select("prediction_id").exceptAll(want).count() == 0


def test_latest_stream_equals_batch_top_and_replays_cleanly(spark, scratch):
    staged = _feed("component_predictions", "prediction_id", f"{scratch}/staged", 6)
    live = f"{scratch}/live"
    os.makedirs(live)
    store = TableStore(spark, f"{scratch}/store")
    _arrive(staged[:3], live)
    run_latest_stream(_stream(spark, COMPONENT_PREDICTIONS, live), store, f"{scratch}/ck").awaitTermination()
    _arrive(staged[3:], live)
    run_latest_stream(_stream(spark, COMPONENT_PREDICTIONS, live), store, f"{scratch}/ck").awaitTermination()
    source = spark.read.schema(COMPONENT_PREDICTIONS).parquet(table_path(data_dir("odd"), "component_predictions"))
    want = [tuple(r) for r in pred.latest_predictions(source, 100).orderBy("rank").collect()]
    got_df = store.read("top").orderBy("rank")
    got = [tuple(r)[:-1] for r in got_df.collect()]
    assert got == want
    # Replaying a batch whose rows are already kept leaves the set unchanged.
    again = merge_top(got_df, got_df.drop("rank", "is_critical"), 100).orderBy("rank")
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in got_df.collect()]


def test_episode_stream_joins_late_readings(spark, scratch):
    """Readings come in no order over several batches and a restart; old months stay untouched unless late ones come."""
    channel, at = "rpm", lambda day, hour, minute=0: f"2026-{day} {hour:02d}:{minute:02d}:00"
    times = [at("01-31", 23, 30), at("02-01", 0, 15), at("03-05", 10), at("03-05", 12), at("03-05", 11), at("01-31", 22, 45), "2031-01-01 00:00:00", at("03-05", 11)]
    rules = frame(spark, schemas.FAILURE_MODE_RULES, [{"rule_id": 1, "failure_mode": "Wear", "sensor_parameter": channel, "threshold_value": 5.0, "operator": "<"}])
    live = f"{scratch}/live"
    for n, text in enumerate(times):
        batch = readings(spark, [{"sensor_id": n, "component_id": 1, "parameter": channel, "value": 1.0, "timestamp": text}])
        batch.coalesce(1).write.mode("append").parquet(live)
        if n in (2, 3, 7):
            run_episode_stream(_stream(spark, SENSOR_DATA, live), rules, f"{scratch}/state").awaitTermination()
    got = sorted((r["start_time"].isoformat(" "), r["end_time"].isoformat(" "), r["readings"]) for r in read_episodes(spark, f"{scratch}/state/episodes").collect())
    assert got == [(at("01-31", 22, 45), at("02-01", 0, 15), 3), (at("03-05", 10), at("03-05", 12), 3), ("2031-01-01 00:00:00", "2031-01-01 00:00:00", 1)]
    log = BatchLog(spark, f"{scratch}/more")
    match = lambda i, time: spark.createDataFrame([(1, "Wear", ts(time), i, channel)], "component_id long, failure_mode string, event_time timestamp_ntz, sensor_id long, parameter string")
    for n in range(1, 10):
        assert [m.month for m in update_episodes(match(n, f"2026-{n:02d}-02 00:00:00"), n, log)] == [n]
    written = os.listdir(log.committed(9))
    assert [name for name in written if name.startswith("month=")] == ["month=2026-09-01"]  # nothing older is carried along
