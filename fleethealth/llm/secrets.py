"""Passwords, keys and tokens left in texts: known forms, and strings too random to be anything else."""

from __future__ import annotations

import re
from math import erfc, exp, log, log2, log10, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialize, read_documents, text_slices, texts_of
from .positions import MultibyteIndex

#: Kinds in the order in which findings with one start are listed.
KINDS = ["assign", "access", "hex", "random"]
# Lower-cased texts are searched, so that letters match in either case.
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_NAMES = (b"passw", b"secret", b"token", b"api")
_IN_RUNS = [(1, re.compile(rb"AKIA[A-Z0-9]{14,}")), (2, re.compile(rb"[0-9a-f]{16,}"))]


class Encoding(NamedTuple):
    """An alphabet, and how often ordinary names written in it change between a-z, A-Z, 0-9 and signs."""

    symbols: bytes
    ordinary_changes: float


_LOWER, _UPPER, _DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
#: The first alphabet that has all symbols of a string is taken for its encoding.
ENCODINGS = [Encoding(_DIGITS + b"abcdef", 0.10), Encoding(_DIGITS + b"ABCDEF", 0.10), Encoding(_UPPER + b"234567", 0.10),
             Encoding(_DIGITS + _LOWER, 0.10), Encoding(_DIGITS + _UPPER, 0.10), Encoding(_DIGITS + _UPPER + _LOWER, 0.36),
             Encoding(_UPPER + _LOWER + _DIGITS + b"+/-_", 0.36)]
#: Chance that two symbols of an ordinary name are equal; 0.066 for English prose, less across cases.
ORDINARY_REPEATS = 0.055
_CLASS = np.full(256, 3, np.uint8)
for _i, _symbols in enumerate((_LOWER, _UPPER, _DIGITS)):
    _CLASS[list(_symbols)] = _i
_IN_RUN = np.zeros(256, bool)
_IN_RUN[list(ENCODINGS[-1].symbols)] = True
MIN_RUN = 16


def _below(z: float) -> float:
    """Chance that a standard normal value is at most ``z``; never quite zero."""
    return max(erfc(-z / sqrt(2)) / 2, 1e-60)


def randomness(run: bytes) -> float | None:
    """``-log10`` of the chance that an ordinary name of this length looks as random as ``run``.

    None if the string fails as a random one in its encoding: its symbols are not uniform
    (chi-squared), it stays too long or too short within letters, digits or cases (runs), or
    neighbours depend on each other (serial correlation), each at 3.5 standard deviations. Strings of
    digits only are numbers, not secrets.
    """
    n, data = len(run), np.frombuffer(run, np.uint8)
    encoding = next((e for e in ENCODINGS if not run.translate(None, e.symbols)), None)
    if encoding is None or run.isdigit():
        return None
    k = len(encoding.symbols)
    place = np.zeros(256, np.int64)
    place[list(encoding.symbols)] = np.arange(k)
    counts = np.bincount(place[data], minlength=k)
    repeats = ((counts ** 2).sum() - n) / (n * (n - 1))
    chi_squared = k * (1 + (n - 1) * repeats) - n
    shares = np.bincount(_CLASS[list(encoding.symbols)]) / k
    expected = 1 - (shares ** 2).sum()
    changes = np.count_nonzero(np.diff(_CLASS[data])) / (n - 1)
    centred = place[data] - (k - 1) / 2
    serial = (centred[1:] * centred[:-1]).sum() / (k * k - 1) * 12 / sqrt(n - 1)
    if (abs(chi_squared - k + 1) > 3.5 * sqrt(2 * k - 2) or abs(serial) > 3.5
            or abs(changes - expected) > 3.5 * sqrt(expected * (1 - expected) / (n - 1))):
        return None
    chances = [_below((repeats - ORDINARY_REPEATS) * sqrt(n) / 0.1), _below((encoding.ordinary_changes - changes) * sqrt(n) / 0.36),
               _below(serial - 0.2 * sqrt(n))]
    half = -sum(map(log, chances))  # Fisher: twice this is chi-squared with six degrees of freedom
    return half / log(10) - log10(1 + half + half * half / 2) if half < 600 else 250.0


def _search(texts: list[bytes]) -> tuple[list[list[dict]], list[list[dict]]]:
    """Spans of known forms, and of other long runs with their length class and randomness."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    edges = np.flatnonzero(np.diff(_IN_RUN[data], prepend=False, append=False)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= MIN_RUN]
    owner = np.searchsorted(ends, edges[:, 0], "right")
    runs: dict[int, list[tuple[int, int]]] = {}
    for i, (a, b) in zip(owner.tolist(), edges.tolist()):
        base = int(ends[i]) - len(texts[i]) - 1
        runs.setdefault(i, []).append((a - base, b - base))
    known, tested = [], []
    for i, text in enumerate(texts):
        low = text.lower()
        spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(low) if len(m[1]) >= 12] if any(n in low for n in _NAMES) else []
        assigned, at, others = sorted((a, b) for a, _, b in spans), 0, []
        for a, b in runs.get(i, ()):
            found = [(a + m.start(), kind, a + m.end()) for kind, form in _IN_RUNS for m in form.finditer(text[a:b])]
            while at < len(assigned) and assigned[at][1] <= a:
                at += 1
            if not found and (at == len(assigned) or assigned[at][0] >= b) and (score := randomness(text[a:b])) is not None:
                others.append((a, b, min(int(2 * log2(b - a)), 20), max(0, int(10 * score))))
            spans += found
        points = lambda found, k: found
        if spans or others:
            index = MultibyteIndex(np.frombuffer(text, np.uint8))
            points = lambda found, k: index.to_points(np.array([f[k] for f in found], np.int64)).tolist()
        spans.sort()
        known.append([{"start": a, "order": s[1], "end": b} for s, a, b in zip(spans, points(spans, 0), points(spans, 2))])
        tested.append([{"start": a, "end": b, "size": s[2], "score": s[3]} for s, a, b in zip(others, points(others, 0), points(others, 1))])
    return known, tested


def score_limits(tested: DataFrame, rate: float) -> dict[int, int]:
    """The lowest score per length class at which at most a share ``rate`` of the strings is ordinary.

    Benjamini-Hochberg over all strings of the class in the corpus: of ``m`` ordinary ones
    ``m * p`` would score as high as this, and ``n`` strings do. Only counts per score are collected.
    """
    counts: dict[int, dict[int, int]] = {}
    for r in tested.groupBy("size", "score").count().collect():
        counts.setdefault(r["size"], {})[r["score"]] = r["count"]
    limits = {}
    for size, by_score in counts.items():
        total, reached = sum(by_score.values()), 0
        for score in sorted(by_score, reverse=True):
            reached += by_score[score]
            if total * 10 ** (-score / 10) <= rate * reached:
                limits[size] = score
    return limits


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """``doc_id, findings`` for every row of ``docs``; no findings give an empty list.

    ``findings`` lists start and end (in characters, end exclusive) and kind, by start: assignments to
    names such as ``password`` or ``api_key``, access key ids, hexadecimal strings of at least 16
    digits, and ``random`` strings of at least 16 characters that none of these overlaps. How random a
    string must be depends on its length and on how many strings of that length the corpus has, so
    that at most a share ``false_discovery_rate`` of those reported are ordinary names.

    Null texts count as empty. Repeated rows get equal findings, rows without a ``doc_id`` get theirs.
    Other columns are not read; an empty table gives no rows.
    """
    span = pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32())])
    scored = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("size", pa.int32()), ("score", pa.int32())])

    def run(batches):
        for batch in text_slices(batches):
            known, tested = _search(texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, pa.list_(span)), pa.array(tested, pa.list_(scored))],
                                             ["doc_id", "known", "tested"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = materialize(rows.mapInArrow(run, "doc_id long, known array<struct<start:int,order:int,end:int>>, "
                                             "tested array<struct<start:int,end:int,size:int,score:int>>"), "secrets")
    limits = score_limits(found.select(F.explode("tested").alias("t")).select("t.*"), false_discovery_rate)
    limit = F.create_map(*[F.lit(v) for pair in {-1: 0, **limits}.items() for v in pair])
    random = F.transform(F.filter("tested", lambda t: t["score"] >= limit[t["size"]]),
                         lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("order"), t["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(F.array_sort(F.concat("known", random)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), names[s["order"]].alias("kind"))).alias("findings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = find_secrets(read_documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(F.filter("findings", lambda f: f["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
