"""Display texts and labels for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import col

DASH = "—"


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def whole_text(value: str | Column) -> Column:
    """Number rounded half to even to an integer, as text; a dash when missing."""
    v = col(value)
    return F.when(_missing(v), F.lit(DASH)).otherwise(
        F.bround(v, 0).cast("decimal(38,0)").cast("string"))


def one_decimal_text(value: str | Column) -> Column:
    """Number rounded half up to one decimal, always shown with one decimal."""
    v = col(value)
    return F.when(_missing(v), F.lit(DASH)).otherwise(
        F.round(v.cast("decimal(38,10)"), 1).cast("decimal(38,1)").cast("string"))


def percent_text(fraction: str | Column) -> Column:
    """Fraction x 100 rounded half to even, followed by '%'; a dash when missing."""
    v = col(fraction)
    return F.when(_missing(v), F.lit(DASH)).otherwise(
        F.concat(F.bround(v * 100, 0).cast("decimal(38,0)").cast("string"), F.lit("%")))


def date_text(value: str | Column) -> Column:
    """A date as 'YYYY-MM-DD'; a dash when missing."""
    return F.coalesce(F.date_format(col(value), "yyyy-MM-dd"), F.lit(DASH))


def time_text(value: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' when the microseconds are not zero."""
    v = col(value)
    return (F.when(v.isNull(), F.lit(DASH))
             .when(F.date_format(v, "SSSSSS") == "000000", F.date_format(v, "yyyy-MM-dd HH:mm:ss"))
             .otherwise(F.date_format(v, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def title_words(text: str | Column) -> Column:
    """Underscores to spaces; each space-separated word capitalised, the rest lower case."""
    return F.initcap(F.replace(col(text), F.lit("_"), F.lit(" ")))


def component_label(tail: str | Column = "tail_number", ctype: str | Column = "type",
                    name: str | Column = "name", cid: str | Column = "component_id") -> Column:
    """'<tail> • <Type Words> • <name>  (#<id>)', NULL parts shown as empty text."""
    part = lambda c: F.coalesce(c, F.lit(""))
    return F.concat(part(col(tail)), F.lit(" • "), part(title_words(ctype)), F.lit(" • "),
                    part(col(name)), F.lit("  (#"), part(col(cid).cast("string")), F.lit(")"))


def model_label(name: str | Column = "model_name", version: str | Column = "version",
                mtype: str | Column = "model_type") -> Column:
    """'<name> v<version> (<type>)' leaving out empty parts; 'Model: —' without a name."""
    n = F.coalesce(F.trim(col(name)), F.lit(""))
    v = F.coalesce(F.trim(col(version)), F.lit(""))
    t = F.coalesce(F.trim(col(mtype)), F.lit(""))
    label = F.concat(n, F.when(v != "", F.concat(F.lit(" v"), v)).otherwise(F.lit("")),
                     F.when(t != "", F.concat(F.lit(" ("), t, F.lit(")"))).otherwise(F.lit("")))
    return F.when(n == "", F.lit(f"Model: {DASH}")).otherwise(label)
