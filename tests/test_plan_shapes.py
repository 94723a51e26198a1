"""Physical plans: JVM-only, no whole-table single partitions, pruned scans."""

import contextlib
import io
import re

import pytest

from fleethealth.operators import sequences as seq
from fleethealth.operators import telemetry as tel
from fleethealth.plans import monitoring, predictions, reports, risk, tasks, telemetry
from fleethealth.sources.tables import Fleet

from .compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")

JOBS = [telemetry.channel_series, telemetry.match_failure_rules, telemetry.sensor_health_overview,
        telemetry.tag_units, risk.predictions_with_rpn, risk.component_risk, risk.components_needing_attention,
        predictions.recent_predictions_per_model, predictions.rul_series, predictions.component_prediction_summary,
        tasks.due_preventive_tasks, reports.fleet_snapshot, reports.open_alerts, reports.engine_health,
        monitoring.model_activity, monitoring.regression_metrics, reports.constraint_violations]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jobs_stay_on_the_jvm_and_never_gather_a_table(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_top_k_jobs_limit_before_the_shuffle(spark):
    for job in (predictions.recent_predictions_per_model, reports.open_alerts):
        assert "WindowGroupLimit" in _plan(job(spark, data_dir("sf0.001")))


def test_telemetry_scans_read_only_needed_columns(spark):
    plan = _plan(telemetry.channel_series(spark, data_dir("sf0.001")))
    fleet = Fleet(spark, data_dir("sf0.001"))
    plan = _plan(tel.channel_series(tel.clean_readings(fleet.sensor_data)))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "unit" not in schema and "tail_number" not in schema


def test_all_cleaning_rules_share_one_scan_and_one_exchange(spark):
    plan = _plan(tel.classify_readings(Fleet(spark, data_dir("sf0.001")).sensor_data))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_wide_table_reads_the_readings_once(spark):
    fleet = Fleet(spark, data_dir("sf0.001"))
    pivoted = seq.pivot_readings(tel.clean_readings(fleet.sensor_data, keep_bucket=True))
    # Cleaning and pivoting shuffle the readings once, by (component, bucket).
    assert _plan(pivoted).count("REPARTITION_BY_COL") == 1
    wide = seq.fill_gaps(pivoted)
    # The fill starts from the checkpointed bucket-filled rows: no second scan of readings.
    assert "Scan parquet" not in _plan(wide)
