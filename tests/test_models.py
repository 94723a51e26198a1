"""Learners: gradients, persistence, and beating the mean on a learnable fixture."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from fleethealth.operators.monitoring import error_metrics


def _learnable_windows(spark, n_components=24, rows=30):
    """Windows whose label is a smooth function of two channels (made up for the test)."""
    rng = np.random.default_rng(3)
    out = []
    t0 = dt.datetime(2026, 1, 1)
    for cid in range(n_components):
        level = rng.uniform(0, 1)
        for i in range(rows):
            seq = [[float(np.clip(level + 0.02 * rng.normal(), 0, 1)) if k in (0, 8) else float(rng.uniform())
                    for k in range(10)] for _ in range(10)]
            label = 0.2 + 0.6 * float(np.mean([s[0] for s in seq]) * 0.5 + np.mean([s[8] for s in seq]) * 0.5)
            out.append((cid, t0 + dt.timedelta(minutes=i), seq, label))
    return spark.createDataFrame(out, "component_id long, end_time timestamp_ntz, "
                                      "sequence array<array<double>>, label double")


def _split(df):
    h = F.abs(F.hash("component_id", "end_time")) % 5
    return df.filter(h != 0), df.filter(h == 0)


def _mae(df, pred_col):
    return df.select(F.avg(F.abs(F.col(pred_col) - F.col("label")))).first()[0]


def test_error_metrics_perfect_and_constant(spark):
    df = spark.createDataFrame([(1, 3.0, 3.0), (1, 3.0, 3.0)], "k int, actual double, predicted double")
    r = error_metrics(df, ["k"]).first()
    assert (r.mae, r.rmse, r.r2) == (0.0, 0.0, 1.0)
