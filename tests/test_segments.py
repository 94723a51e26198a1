"""Straight segments against brute force over all pairs of readings. The readings are made up."""

import datetime as dt
import math
import random
from itertools import combinations

from fleethealth.operators.segments import Corridor, channel_segments, cut_segments

START = dt.datetime(2026, 1, 30)


def some_line_fits(points, tolerance):
    """A slope fits if no pair of readings forbids it."""
    steepest = min(((v - u + 2 * tolerance) / (y - x) for (x, u), (y, v) in combinations(points, 2)), default=math.inf)
    gentlest = max(((v - u - 2 * tolerance) / (y - x) for (x, u), (y, v) in combinations(points, 2)), default=-math.inf)
    return gentlest <= steepest


def test_corridor_equals_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        tolerance, bend = rng.choice((0.5, 2.0)), rng.uniform(-0.02, 0.02)
        points = [(float(x), bend * x * x + rng.uniform(-1, 1)) for x in sorted(rng.sample(range(1, 90), 40))]
        corridor, taken = Corridor(tolerance, 0.0), [(0.0, 0.0)]
        for x, value in points:
            fits = some_line_fits(taken + [(x, value)], tolerance)
            assert corridor.add(x, value) == fits
            if not fits:
                break
            taken.append((x, value))
        slope, first = corridor.line()
        assert all(abs(first + slope * x - v) <= tolerance + 1e-9 for x, v in taken)


def test_segments_hold_every_reading_and_stop_only_when_they_must(spark):
    rng = random.Random(9)
    rows = [(c, p, rng.choice((0.0, 9.0, 65535.0)) if rng.random() < 0.02 else 60 + 30 * math.sin(i / 40) + rng.uniform(-3, 3), START + dt.timedelta(minutes=10 * i))
            for c in (1, 2) for p in ("rpm", "oil_press") for i in range(600)]
    odd = [(3, "rpm", 5.0, START), (4, "rpm", None, START), (4, "rpm", float("inf"), START + dt.timedelta(1))]
    readings = spark.createDataFrame(rows + odd, "component_id long, parameter string, value double, event_time timestamp_ntz")
    segments = sorted(map(tuple, channel_segments(readings.repartition(7)).collect()))
    assert sum(s[4] for s in segments) == len(rows) + 1 and (3, "rpm", START, START, 1, 5.0, 5.0) in segments
    for segment, following in zip(segments, segments[1:] + [None]):
        component, parameter, start, end, count, first, last = segment
        tolerance = {"rpm": 250.0001, "oil_press": 7.5001}[parameter]
        own = [((t - start).total_seconds(), v) for c, p, v, t in rows + odd if (c, p) == (component, parameter) and v is not None and start <= t <= end]
        length = (end - start).total_seconds() or 1.0
        assert len(own) == count and start.month == end.month
        assert all(abs(first + (last - first) * x / length - v) <= tolerance + 1e-6 for x, v in own)
        if following and following[:2] == segment[:2] and following[2].month == start.month:
            value = next(v for c, p, v, t in rows if (c, p, t) == following[:3])
            assert not some_line_fits(own + [((following[2] - start).total_seconds(), value)], tolerance)
    assert channel_segments(readings.limit(0)).count() == 0


def test_one_pass_cuts_many_channels_and_months():
    """Readings of several groups in a row, as a task gets them; a straight line runs through all of them."""
    groups = [(1, "cht", "2026-01"), (1, "cht", "2026-02"), (1, "rpm", "2026-02"), (2, "rpm", "2026-02")]
    rows = [(*key, (3 * g + i) * 1_000_000, float(3 * g + i), 0.5) for g, key in enumerate(groups) for i in range(3)]
    cut = list(cut_segments(rows))
    assert [(c, p, start // 1_000_000, end // 1_000_000, n) for c, p, start, end, n, *_ in cut] == [
        (*key[:2], 3 * g, 3 * g + 2, 3) for g, key in enumerate(groups)]
    assert list(cut_segments([])) == []
