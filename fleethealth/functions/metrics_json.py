"""Checks and parsing of a model's stored metrics text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import DECIMAL_PATTERN, col

# Keys a model's metrics must hold, in reporting order.
REQUIRED_METRICS: tuple[str, ...] = ("precision", "recall", "accuracy", "f1_score")


def is_strict_json_object(text: str | Column) -> Column:
    """True when the whole text is one strict JSON object.

    ``try_parse_json`` rejects single quotes, bare NaN and duplicate keys but ignores text
    after the first value; wrapping the text in brackets and asking for exactly one array
    element rejects that trailing text as well.
    """
    t = col(text)
    parsed = F.try_parse_json(t)
    wrapped = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    return F.coalesce(t.rlike(r"^\s*\{") & parsed.isNotNull() & (wrapped == 1), F.lit(False))


def missing_metric_keys(text: str | Column, required: tuple[str, ...] = REQUIRED_METRICS) -> Column:
    """Required keys absent from the text, in order; all of them unless it is an object."""
    t = col(text)
    req = F.array(*[F.lit(k) for k in required])
    keys = F.coalesce(F.json_object_keys(t), F.array().cast("array<string>"))
    return F.when(is_strict_json_object(t), F.array_except(req, keys)).otherwise(req)


def metric_value(text: str | Column, key: str) -> Column:
    """A metric as a double: a JSON number, or a string holding a decimal; else NULL."""
    raw = F.get_json_object(col(text), f"$.{key}")
    return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
