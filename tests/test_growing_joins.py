"""Joins whose sides grow with the tables are never planned as broadcasts, however small the tables look."""

import contextlib
import datetime as dt
import io

from fleethealth.llm import components, simhash
from fleethealth.operators import distributions
from fleethealth.plans import streams, telemetry
from fleethealth.sources.schemas import SENSOR_DATA
from fleethealth.streaming.outcomes import CLAIMS, FAILURES, match_outcomes

from .compare import data_dir


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_near_duplicates_are_joined_without_broadcasts(spark):
    docs = spark.createDataFrame([(i, f"text number {i // 2} made up for the test") for i in range(6)], "doc_id long, text string")
    links = spark.createDataFrame([(1, 2), (2, 3)], "u long, v long")
    for df in (simhash.near_duplicate_groups(docs), simhash.drop_near_duplicates(docs),
               simhash.hamming_links(simhash.fingerprints(docs).select("fingerprint"), 3), components._relink(links, links)):
        assert "Join" in _plan(df) and "Broadcast" not in _plan(df)


def test_days_before_failures_are_not_broadcast(spark):
    day = dt.date(2026, 3, 1)
    failures = spark.createDataFrame([(1, day)], FAILURES)
    readings = spark.createDataFrame([(1, dt.datetime(2026, 2, d), 1.0) for d in (1, 28)] + [(2, dt.datetime(2026, 2, 28), 1.0)],
                                     "component_id long, event_time timestamp_ntz, value double")
    marked = distributions.mark_bad(readings, failures, 3)
    assert "Broadcast" not in _plan(marked)
    assert sorted((r["component_id"], r["event_time"].day, r["bad"]) for r in marked.collect() if r["bad"]) == [(1, 28, 1)]


def test_claims_and_failures_are_not_broadcast(spark):
    claims = spark.createDataFrame([(1, 1, 1, dt.datetime(2026, 1, 1), dt.date(2026, 1, 1), dt.date(2026, 1, 3))], CLAIMS)
    found = match_outcomes(claims, spark.createDataFrame([(1, dt.date(2026, 1, 2)), (1, dt.date(2026, 1, 4))], FAILURES))
    assert "Broadcast" not in _plan(found) and [r["days"] for r in found.collect()] == [1]


def test_window_sides_come_without_the_windows(spark):
    """The split has a row for each training window, yet reads no sequence of values."""
    split = telemetry.window_split(spark, data_dir("sf0.001"))
    assert "sequence" not in _plan(split) and "training_windows" not in _plan(split)
    keys = lambda df: sorted((r["component_id"], r["end_time"]) for r in df.select("component_id", "end_time").collect())
    assert keys(split) == keys(telemetry.training_windows(spark, data_dir("sf0.001"))) != []


def test_small_files_share_a_batch(spark, scratch):
    spark.read.schema(SENSOR_DATA).parquet(f"{data_dir('sf0.001')}/sensor_data.parquet").repartition(5).write.parquet(f"{scratch}/sensor_data.parquet")
    sizes = []
    (streams.table_stream(spark, scratch, "sensor_data", SENSOR_DATA).writeStream
     .foreachBatch(lambda batch, _: sizes.append(batch.count())).trigger(availableNow=True)
     .option("checkpointLocation", f"{scratch}/checkpoint").start().awaitTermination())
    assert len(sizes) == 1 and sizes[0] > 0
