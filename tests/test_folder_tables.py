"""Tables stored as folders of part files, incomplete telemetry and other awkward inputs."""

import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F
from fleethealth.operators import risk
from fleethealth.plans import monitoring, reports, streams, telemetry
from fleethealth.sources.schemas import FLEET_TABLES, PREDICTIVE_MODELS
from fleethealth.sources.tables import read_table, read_view, table_path

from .compare import data_dir
from .rows import frame


def copy_tables(spark, target, changes):
    """The smallest tables in a new folder, some of them replaced; each is a folder of part files.

    Readings and predictions are written one file after the other, as they arrive.
    """
    for name in FLEET_TABLES:
        df = changes.get(name, lambda d: d)(read_table(spark, data_dir("sf0.001"), name))
        path = os.path.join(target, f"{name}.parquet")
        if name in ("sensor_data", "component_predictions"):
            third = F.ntile(3).over(Window.orderBy(df.columns[0]))
            for i in (1, 2, 3):
                df.withColumn("_third", third).where(f"_third = {i}").drop("_third").coalesce(1).write.mode("append").parquet(path)
        else:
            df.repartition(3).write.parquet(path)
    return target


def test_streams_read_every_part_file(spark, scratch):
    folder = copy_tables(spark, f"{scratch}/t", {})
    same = lambda a, b: a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    single = data_dir("sf0.001")
    assert same(streams.stream_sensor_ingest(spark, folder), streams.stream_sensor_ingest(spark, single))
    assert same(streams.stream_latest_predictions(spark, folder), streams.stream_latest_predictions(spark, single))
    ids = lambda d: {r[0] for r in streams.stream_alerts(spark, d).select("prediction_id").collect()}
    assert ids(folder) == ids(single) != set()


def test_readings_that_arrive_later_are_seen(spark, scratch):
    folder = copy_tables(spark, f"{scratch}/t", {})
    before = telemetry.sensor_readings_ingest(spark, folder).count()
    wide = telemetry.wide_telemetry(spark, folder)
    rows, component = wide.count(), wide.first()["component_id"]
    kept = telemetry.sensor_readings_ingest(spark, folder).where(F.col("component_id") == component)
    late = read_table(spark, folder, "sensor_data").where(F.col("sensor_id") == kept.where("value IS NOT NULL").first()["sensor_id"])
    late = late.withColumns({"sensor_id": F.lit(10 ** 9).cast("long"), "timestamp": F.lit("2031-01-01 00:00:00")})
    late.write.mode("append").parquet(f"{folder}/sensor_data.parquet")
    assert telemetry.sensor_readings_ingest(spark, folder).count() == before + 1
    assert telemetry.wide_telemetry(spark, folder).count() == rows + 1
    assert telemetry.cleaning_report(spark, folder).first()["rows_kept"] == before + 1


def test_no_component_with_all_channels(spark, scratch):
    lacking = {"sensor_data": lambda d: d.where(F.lower(F.trim("parameter")) != "oil_temp")}
    folder = copy_tables(spark, f"{scratch}/t", lacking)
    report = telemetry.cleaning_report(spark, folder).collect()
    assert len(report) == 1 and report[0]["rows_kept"] > 0
    assert (report[0]["wide_rows"], report[0]["windows"], report[0]["components"]) == (0, 0, 0)
    assert telemetry.scaled_telemetry(spark, folder).count() == 0
    assert telemetry.training_windows(spark, folder).count() == 0


def test_metrics_of_several_lines_stay_one_document(spark, scratch):
    text = '{"precision": 0.9,\n "recall": 0.8,\n "accuracy": 0.7, "f1_score": 0.6}'
    rows = [{"model_id": i, "performance_metrics": text} for i in (1, 2)]
    folder = copy_tables(spark, f"{scratch}/t", {"predictive_models": lambda _: frame(spark, PREDICTIVE_MODELS, rows)})
    assert sorted(map(tuple, monitoring.model_metrics_export(spark, folder).collect())) == [(1, text), (2, text)]


def test_missing_confidence_is_named_unknown(spark):
    rows = spark.createDataFrame([(1, 1, "leak", 120, None, 10.0), (2, 1, "leak", 120, 0.5, 10.0)],
                                 "prediction_id long, component_id long, failure_mode string, rpn_calc int, confidence double, predicted_value double")
    messages = [r["message"] for r in risk.fmea_alerts(rows).orderBy("prediction_id").collect()]
    assert "confidence unknown" in messages[0] and "confidence 50%" in messages[1]


def test_catalog_tables_and_views_by_name(spark):
    folder = data_dir("sf0.001")
    first = reports.seed_table_load(spark, folder).collect()
    assert first == reports.seed_table_load(spark, folder).collect() and len(first) == 12
    database = reports.catalog_database(folder)
    assert spark.table(f"{database}.alerts").count() == spark.read.parquet(table_path(folder, "alerts")).count()
    views = {r["view_name"]: r["rows"] for r in reports.analytic_views(spark, folder).collect()}
    assert len(views) == 6 and views["dashboard_snapshot_view"] == spark.table("dashboard_snapshot_view").count() > 0
    assert read_view(spark, "no_such_view").count() == 0
