"""Scalar column expressions: numbers, risk priority, time parsing and text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .channels import CHANNEL_UNITS, DEFAULT_HEALTHY_MINIMUM, DEFAULT_UNIT, HEALTHY_MINIMUM

# Zoneless date-time text accepted from recorders: date, a space or 'T', time, optional
# fraction. Anything else (other orders, slashes, junk) is rejected before the cast.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
# A calendar date, optionally followed by such a time.
EVENT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"
# Decimal number text, as a metric value may be stored in quotes.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons like ``> 0.9`` never accept it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and for positive or negative infinity."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def rpn(severity: str | Column = "severity", occurrence: str | Column = "occurrence",
        detection: str | Column = "detection") -> Column:
    """Risk priority number S x O x D; NULL if any rating is NULL or the product overflows."""
    return F.try_multiply(F.try_multiply(col(severity), col(occurrence)), col(detection))


def parse_event_time(text: str | Column) -> Column:
    """Strict zoneless date-time parse: NULL for junk, impossible dates and NULL."""
    text = col(text)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_event_date(text: str | Column) -> Column:
    """Calendar date from 'YYYY-MM-DD', alone or followed by a valid time; else NULL."""
    text = col(text)
    date_only = F.length(text) == 10
    return (F.when(text.rlike(EVENT_DATE_PATTERN) & date_only, text.try_cast("date"))
             .when(text.rlike(EVENT_DATE_PATTERN), F.to_date(text.try_cast("timestamp_ntz"))))


def zoneless_seconds(time: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zoneless time.

    Spark's own difference of two times goes through the session time zone, where hours are missing or doubled."""
    time = col(time)
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60 + F.second(time)


_BUCKET_SECONDS = {"minute": 60, "hour": 3_600, "day": 86_400, "week": 604_800}


def time_bucket(time: str | Column, unit: str = "hour") -> Column:
    """Whole ``unit``s since 1970-01-01 of a zoneless time, as a number.

    Plain arithmetic on the zoneless value, so buckets never depend on the session time
    zone, and a later time never falls in an earlier bucket. NULL stays NULL.
    """
    return F.floor(zoneless_seconds(time) / F.lit(_BUCKET_SECONDS[unit])).cast("long")


def channel_unit(parameter: str | Column = "parameter") -> Column:
    """Engineering unit of a reading, by exact channel name; psi for anything else."""
    mapping = F.create_map(*[F.lit(x) for kv in CHANNEL_UNITS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col(parameter)), F.lit(DEFAULT_UNIT))


def healthy_minimum(parameter: str | Column = "parameter") -> Column:
    """Minimum healthy value of a reading's channel, by exact name; 20 for anything else."""
    mapping = F.create_map(*[F.lit(x) for kv in HEALTHY_MINIMUM.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col(parameter)), F.lit(DEFAULT_HEALTHY_MINIMUM))


def health_flag(value: str | Column = "value", parameter: str | Column = "parameter") -> Column:
    """0 when the value reaches its channel's minimum, else 1 (NULL and NaN give 1)."""
    value = col(value)
    ok = value.isNotNull() & ~F.isnan(value) & (value >= healthy_minimum(parameter))
    return F.when(ok, F.lit(0)).otherwise(F.lit(1))


def severity_class(severity: str | Column = "severity") -> Column:
    """Display class of an alert severity: Critical, Warning, else Advisory."""
    low = F.lower(col(severity))
    return (F.when(low == "critical", F.lit("Critical"))
             .when(low == "warning", F.lit("Warning"))
             .otherwise(F.lit("Advisory")))


def open_alert_rank(severity: str | Column = "severity") -> Column:
    """Urgency group of an open alert: exact 'critical' 0, exact 'warning' 1, others 2."""
    s = col(severity)
    return F.when(s == "critical", 0).when(s == "warning", 1).otherwise(2)


def is_critical_prediction(prediction_type: str | Column = "prediction_type",
                           confidence: str | Column = "confidence",
                           level: float = 0.9) -> Column:
    """Failure prediction above the critical confidence (NULL and NaN never are)."""
    conf = nan_to_null(confidence)
    return F.coalesce((col(prediction_type) == "failure") & (conf > F.lit(level)), F.lit(False))


def confident_failure(prediction_type: str | Column = "prediction_type",
                      confidence: str | Column = "confidence", level: float = 0.8) -> Column:
    """Failure prediction with confidence strictly above ``level``."""
    return is_critical_prediction(prediction_type, confidence, level)
