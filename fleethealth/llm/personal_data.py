"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import materialize, read_documents

_LOCAL = r"A-Za-z0-9._%+-"
# Countries by the length of their account numbers (IBAN), those that use them unregistered included.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(rf"(?:{'|'.join(names.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, names in _IBAN_COUNTRIES.items())


class Kind(NamedTuple):
    """A kind of personal data. A match counts if its score, raised by 0.3 when one of the context
    words stands within 40 characters, reaches 0.5."""

    name: str
    pattern: str
    gate: str  # a pattern found in every text that has a match, and quick to look for
    score: float
    context: str


# The first four kinds count wherever their pattern and check hold. Patterns begin at the start of
# a run, or where the last match ended, and never give characters back: this leaves the matches as
# they are, but takes linear time and a fixed stack on very long runs.
KINDS = [
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, r"\bip\b|address|server|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|tel|call|mobile"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", 0.6, "iban|bank|account"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]", 0.3, r"\bssn\b|social security"),
]
BASE_KINDS = 4


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Card checksum: every second digit from the right is doubled and its digits summed."""
    steps = F.split(F.reverse(digits), "")
    doubled = F.transform(steps, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Bank account checksum: first four characters moved to the end, letters as 10 to 35."""
    bare = F.regexp_replace(value, " ", "")
    symbols = F.split(F.concat(F.substring(bare, 5, 64), F.substring(bare, 1, 4)), "")

    def step(rest, c):
        number = F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97
    return F.aggregate(symbols, F.lit(0), step) == 1


def _confirmed(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    count = F.length(digits)
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(kind == "ip", value.rlike(rf"\A{small}(?:\.{small}){{3}}\z"))
            .when(kind == "card", F.when(count.between(13, 19), luhn_valid(digits)).otherwise(False))
            .when(kind == "phone", count.between(9, 15))
            .when(kind == "iban", mod97_valid(value)).otherwise(True))


def _proposals(kind: Kind) -> Column:
    """Matches of one pattern with the length of the text before each and the words around it.

    Splitting at a pattern gives the texts between its matches, so both lists line up.
    """
    found = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)).alias("value")
    between = F.split("text", kind.pattern, -1)
    after = F.slice(F.split("text", kind.pattern, -1), F.lit(2), F.size(found) + 1).alias("after")
    zipped = F.filter(F.arrays_zip(found, between.alias("before"), after), lambda m: m["value"].isNotNull())
    listed = F.transform(zipped, lambda m, i: F.struct(
        F.lit(kind.name).alias("kind"), i.alias("i"), F.length(m["before"]).alias("gap"), m["value"].alias("value"),
        F.lower(F.concat(F.right(m["before"], F.lit(40)), F.lit(" "), F.left(m["after"], F.lit(40)))).alias("near")))
    none = F.array().cast("array<struct<kind:string,i:int,gap:int,value:string,near:string>>")
    return F.when(F.col("text").rlike(kind.gate), listed).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, findings`` for every row of ``docs``; no findings give an empty list.

    ``findings`` lists kind, start, end (in characters, end exclusive) and score, in the order of
    ``KINDS`` and then of the text. Null texts count as empty. Every text is read whole and once;
    afterwards only the matches travel. Rows that repeat a document get equal findings,
    and rows without a ``doc_id`` get theirs too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    proposed = materialize(rows.select("doc_id", F.xxhash64("text").alias("version"),
                                       F.concat(*[_proposals(k) for k in KINDS]).alias("found")), "proposals")
    each = (proposed.where(F.size("found") > 0).select("doc_id", "version", F.explode("found").alias("f"))
            .select("doc_id", "version", "f.*").distinct())
    earlier = Window.partitionBy("doc_id", "version", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(earlier).cast("int")
    names = F.array(*[F.lit(k.name) for k in KINDS])
    scores = reduce(lambda c, k: c.when(F.col("kind") == k.name, k.score + F.when(F.col("near").rlike(k.context), 0.3).otherwise(0.0)),
                    KINDS, F.when(F.lit(False), 0.0))
    spans = (each.withColumn("end", end).where(_confirmed(F.col("kind"), F.col("value")))
             .select("doc_id", "version", F.struct(
                 F.array_position(names, F.col("kind")).cast("int").alias("order"), (F.col("end") - F.length("value")).alias("start"),
                 "end", "kind", F.least(scores, F.lit(1.0)).alias("score")).alias("span")).where("span.score >= 0.5"))
    grouped = spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list("span")).alias("findings"))
    empty = F.array().cast(grouped.schema["findings"].dataType)
    grouped = grouped.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "findings")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return (proposed.select("doc_id", "version").join(grouped, same, "left")
            .select("doc_id", F.coalesce("findings", empty).alias("findings")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_documents(spark, data_dir))
    count = lambda name: F.size(F.filter("findings", lambda f: f["kind"] == name)).cast("long").alias(f"n_{name}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["order"] <= BASE_KINDS)
    return found.select("doc_id", *[count(k.name) for k in KINDS[:BASE_KINDS]],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
