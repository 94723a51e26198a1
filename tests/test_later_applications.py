"""Jobs that store their results go on where an earlier Spark application stopped."""

import json
import os
import subprocess
import sys

from .compare import data_dir

JOBS = """
import json, sys
from fleethealth.plans import history, risk, streams, tasks
from fleethealth.session import build_session

folder, shared = sys.argv[1:]
spark = build_session("later", "local[2]", {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": shared})
jobs = [streams.stream_alerts, streams.stream_latest_predictions, streams.stream_sensor_ingest, risk.generate_alerts,
        tasks.maintenance_recommendations_build, history.telemetry_retention]
found = {job.__name__: sorted(map(str, job(spark, folder).collect())) for job in jobs}
files = spark.read.parquet(f"{shared}/fleethealth/*/jobs/streams/alerts/sink").inputFiles()
print(json.dumps([found, sorted(files)]))
"""


def run_application(shared):
    out = subprocess.run([sys.executable, "-c", JOBS, data_dir("sf0.001"), shared], capture_output=True, text=True, check=True,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}, cwd=os.path.dirname(os.path.dirname(__file__)))
    return json.loads(out.stdout.strip().splitlines()[-1])


def test_a_second_application_repeats_nothing(scratch):
    first, files = run_application(scratch)
    again, files_after = run_application(scratch)
    assert all(first.values())
    assert again == first
    assert files_after == files
