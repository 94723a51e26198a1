"""Jobs over time, against results worked out by hand. All rows are made up for the tests."""

import datetime as dt
import random

from fleethealth.operators import distributions
from fleethealth.sources import schemas

from .compare import data_dir
from .rows import alerts, frame

CLEAN = "sensor_id long, component_id long, parameter string, value double, event_time timestamp_ntz"
MATCH = "component_id long, failure_mode string, event_time timestamp_ntz, sensor_id long, parameter string"


def test_thresholds_are_tuned_to_foretell_failures(spark):
    """Readings below 3 come before the failure; the last channel's component never fails."""
    day = lambda d: dt.datetime(2026, 1, d)
    rows = [(1, "rpm", float(v), day(10)) for v in (1, 2, 2)] + [(1, "rpm", v, day(20)) for v in (3.0, 9.0)] + [(2, "cht", 1.0, day(10))]
    readings = spark.createDataFrame(rows, "component_id long, parameter string, value double, event_time timestamp_ntz")
    rules = frame(spark, schemas.FAILURE_MODE_RULES, [
        {"rule_id": i, "sensor_parameter": p, "operator": o, "threshold_value": t}
        for i, (p, o, t) in enumerate([("rpm", "<", 2.0), ("rpm", "<=", None), ("rpm", ">=", 0.5), ("cht", "<", 5.0), ("rpm", "=", 1.0), ("oil", "<", 1.0)])])
    failures = spark.createDataFrame([(1, dt.date(2026, 1, 20)), (1, dt.date(2026, 1, 11))], "component_id long, event_date date")
    got = sorted(map(tuple, distributions.tune_thresholds(readings, rules, failures).collect()))
    assert got == [(0, 5, 3, 0.5, 3.0, 1.0), (1, 5, 3, None, 2.0, 1.0), (2, 5, 3, 0.75, 1.0, 0.75), (3, 1, 0, None, None, None)]


def test_drift_is_free_of_shifts_and_sees_every_value(spark):
    rng = random.Random(3)
    values = [(p, float(rng.randint(0, 30)), dt.datetime(2025, m, 5)) for p in ("rpm", "cht") for m in (8, 9, 10, 11, 12) for _ in range(rng.randint(1, 60))]
    values += [("oil_temp", 1.0, dt.datetime(2025, 12, 1))]
    schema = "parameter string, value double, event_time timestamp_ntz"
    drift = lambda by: {(r[0], r[1].month): r[4] for r in distributions.monthly_drift(
        spark.createDataFrame([(p, v + by, t) for p, v, t in values], schema), "2025-10-01").collect()}
    share = lambda rows, x: sum(v <= x for v in rows) / len(rows)
    got = drift(0)
    assert got.pop(("oil_temp", 12)) is None and len(got) == 6 and drift(1000) == {("oil_temp", 12): None, **got}
    for (parameter, month), gap in got.items():
        early, late = ([v for p, v, t in values if p == parameter and keep(t.month)] for keep in (lambda m: m < 10, lambda m: m == month))
        assert abs(gap - max(abs(share(early, x) - share(late, x)) for x in range(31))) < 1e-12
