"""Telemetry reduced to few straight segments that stay close to every reading."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import finite_or_null, healthy_minimum, zoneless_seconds

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
SEGMENT = "component_id long, parameter string, start long, end long, readings long, start_value double, end_value double"
SEGMENT_COLUMNS = [field.split()[0] for field in SEGMENT.split(", ")]


def add_corner(chain: list[tuple[float, float]], x: float, y: float) -> None:
    """Add a point on the right to a chain that runs below all its points and bends upwards only."""
    while len(chain) > 1:
        (x1, y1), (x2, y2) = chain[-2:]
        if (y2 - y1) / (x2 - x1) < (y - y2) / (x - x2):
            break
        chain.pop()
    chain.append((x, y))


def least_slope(chain: list[tuple[float, float]], x: float, y: float) -> float:
    """Smallest (y + corner's y) / (x - corner's x) over the corners of a chain left of ``x``.

    Along such a chain the value falls and then rises, so its lowest place is found by halving."""
    slope = lambda i: (y + chain[i][1]) / (x - chain[i][0])
    low, high = 0, len(chain) - 1
    while low < high:
        middle = (low + high) // 2
        if slope(middle + 1) >= slope(middle):
            high = middle
        else:
            low = middle + 1
    return slope(low)


class Corridor:
    """All straight lines that pass within ``tolerance`` of every point added so far.

    A line must pass below each point's upper limit and above its lower one. Only the corners of the
    limits' hulls are kept: ``above`` for upper limits, ``below`` for lower ones with their sign turned.
    ``rise`` and ``fall`` are the steepest slopes, up and down, that still fit.
    """

    def __init__(self, tolerance: float, value: float):
        self.tolerance = tolerance
        self.above, self.below = [(0.0, value + tolerance)], [(0.0, tolerance - value)]
        self.rise = self.fall = float("inf")

    def add(self, x: float, value: float) -> bool:
        """Add a point right of all others, or return False if no line fits it too."""
        top, bottom = value + self.tolerance, self.tolerance - value
        rise = min(self.rise, least_slope(self.below, x, top))
        fall = min(self.fall, least_slope(self.above, x, bottom))
        if rise < -fall:
            return False
        self.rise, self.fall = rise, fall
        add_corner(self.above, x, top)
        add_corner(self.below, x, bottom)
        return True

    def line(self) -> tuple[float, float]:
        """Slope and value at 0 of a line in the middle of those that fit."""
        slope = (self.rise - self.fall) / 2 if len(self.above) > 1 else 0.0
        highest = min(y - slope * x for x, y in self.above)
        lowest = -min(y + slope * x for x, y in self.below)
        return slope, (highest + lowest) / 2


def cut_segments(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Cut readings, given channel by channel, month by month and in time order, into segments.

    A segment ends only where its channel or month does, or where no line fits its readings and the next
    one. Readings are taken one by one and only hull corners stay in memory."""
    key = corridor = None

    def finished():
        slope, first = corridor.line()
        return *key[:2], start, end, readings, first, first + slope * (end - start) / 1e6

    for *new_key, at, value, tolerance in rows:
        if new_key != key or not corridor.add((at - start) / 1e6, value):
            if corridor:
                yield finished()
            key, start, readings, corridor = new_key, at, 0, Corridor(tolerance, value)
        end = at
        readings += 1
    if corridor:
        yield finished()


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole batches of readings in and of segments out, which spares a call for each reading."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    segments = cut_segments(rows)
    while some := list(islice(segments, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some)], names=SEGMENT_COLUMNS)


def channel_segments(clean: DataFrame) -> DataFrame:
    """Straight segments per component, channel and calendar month that no reading is far from.

    The tolerance is a quarter of the channel's healthy minimum, plus 0.0001. Readings without a finite value are
    left out; the others have distinct times within a channel. Months keep a long history in many tasks.
    """
    keys = ["component_id", "parameter", "month"]
    fraction = (F.date_part(F.lit("SECOND"), "event_time") * 1_000_000).cast("long") % 1_000_000
    placed = clean.withColumn("value", finite_or_null("value")).where("value is not null").select(
        "component_id", "parameter", F.trunc(F.to_date("event_time"), "month").alias("month"),
        (zoneless_seconds("event_time") * 1_000_000 + fraction).alias("at"), "value",
        (healthy_minimum("parameter") / 4 + 0.0001).alias("tolerance"))
    when = lambda c: F.expr(f"timestampadd(MICROSECOND, {c}, {EPOCH})")
    return placed.repartition(*keys).sortWithinPartitions(*keys, "at").mapInArrow(_cut_batches, SEGMENT).select(
        "component_id", "parameter", when("start").alias("start_time"), when("end").alias("end_time"), "readings", "start_value", "end_value")
