"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents, text_slices, texts_of
from .words import mix, split_words

_KINDS = np.full(256, 5, np.uint8)  # 0 white space, 1 lower case, 2 upper case, 3 digit, 4 , . ' -, 5 other signs, 6 beyond ASCII
_KINDS[[32, 9, 10, 11, 12, 13]] = 0
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 6
_KINDS[[44, 46, 39, 45]] = 4
FEATURES = 11


class Lines(NamedTuple):
    """Lines of several texts in order: the text each belongs to, its length in bytes, its features."""

    text: np.ndarray
    length: np.ndarray
    features: np.ndarray


def line_features(texts: list[bytes]) -> Lines:
    """Shares of character kinds, word statistics and repetition of every line.

    Words count as repeated if the same text has them 1 to 8 or 16 to 64 words before.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    stop = np.flatnonzero(data == 10)
    start = np.concatenate([[0], stop[:-1] + 1])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
    length = stop - start
    kinds = _KINDS[data]
    share = np.stack([np.add.reduceat(kinds == k, start, dtype=np.int64) for k in range(1, 7)], 1) / np.maximum(length, 1)[:, None]
    words = split_words(texts)
    line = np.searchsorted(stop, words.start)
    near, far = np.zeros(len(words.hash), bool), np.zeros(len(words.hash), bool)
    for lag in (*range(1, 9), *range(16, 65)):
        same = (words.hash[lag:] == words.hash[:-lag]) & (words.text[lag:] == words.text[:-lag])
        (near if lag < 9 else far)[lag:] |= same
    n = np.bincount(line, minlength=len(stop))
    per_word = lambda v: np.bincount(line, v, len(stop)) / np.maximum(n, 1)
    size = per_word(words.end - words.start)
    return Lines(text, length, np.column_stack([share, np.log1p(n) / 5, size / 10, per_word(near), per_word(far), n == 0]).astype(np.float32))


def with_neighbours(lines: Lines) -> np.ndarray:
    """A constant, each line's features, and those of the lines before and after it in its text."""
    x, same = lines.features, lines.text[1:] == lines.text[:-1]
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:][same], after[:-1][same] = x[:-1][same], x[1:][same]
    return np.column_stack([np.ones(len(x), np.float32), x, before, after])


class Field(NamedTuple):
    """Weights of the random field: per label (bad, good) for the features, and between neighbours."""

    lines: np.ndarray
    pairs: np.ndarray


def marginals(field: Field, x: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for every line, and the expected label pairs of neighbouring lines.

    Forward and backward passes run over all texts side by side, one line of each at a time.
    """
    score = x @ field.lines
    first = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff(np.append(first, len(text)))
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    ahead, back = np.zeros_like(score), np.zeros_like(score)
    for step in range(1, int(count.max(initial=0))):
        at = first[:np.searchsorted(-count, -step, "left")] + step
        ahead[at] = _log_sum((ahead[at - 1] + score[at - 1])[:, :, None] + field.pairs, 1)
        ahead[at] -= ahead[at].max(1, keepdims=True)
    last = first + count - 1
    for step in range(1, int(count.max(initial=0))):
        at = last[:np.searchsorted(-count, -step, "left")] - step
        back[at] = _log_sum(field.pairs + (back[at + 1] + score[at + 1])[:, None, :], 2)
        back[at] -= back[at].max(1, keepdims=True)
    total = ahead + score + back
    each = np.exp(total - _log_sum(total, 1)[:, None])
    i = np.flatnonzero(text[1:] == text[:-1])
    joint = (ahead + score)[i][:, :, None] + field.pairs + (back + score)[i + 1][:, None, :]
    joint = np.exp(joint - joint.max((1, 2), keepdims=True))
    return each, (joint / joint.sum((1, 2), keepdims=True)).sum(0)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def sample_lines(text: np.ndarray, ids: np.ndarray, most: int, run: int = 8) -> np.ndarray:
    """Numbers of at most ``most`` lines of each text, in order.

    Longer texts give runs of ``run`` lines from anywhere in them, those with the smallest hash of
    the text's id and the run's number.
    """
    at = np.arange(len(text))
    place = at - np.searchsorted(text, text)
    rank = mix(mix(ids[text].astype(np.uint64)) + (place // run).astype(np.uint64))
    return np.sort(np.lexsort((at, rank, text))[place < most])


def fit_field(x: np.ndarray, run: np.ndarray, label: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Fit by gradient ascent on the likelihood of the lines' labels; ``run`` numbers runs of neighbouring lines."""
    x = x.astype(np.float64)
    truth = np.eye(2)[label]
    neighbours = run[1:] == run[:-1]
    pairs_true = truth[:-1][neighbours].T @ truth[1:][neighbours]
    field = Field(np.zeros((x.shape[1], 2)), np.zeros((2, 2)))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in field]
    for step in range(1, steps + 1):
        each, pairs = marginals(field, x, run)
        slopes = x.T @ (truth - each) / len(label), (pairs_true - pairs) / len(label)
        for value, slope, m in zip(field, slopes, moments):
            slope = slope - decay * value
            m[0] += 0.1 * (slope - m[0])
            m[1] += 0.01 * (slope * slope - m[1])
            value += rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
    return field


def quality_scores(field: Field, texts: list[bytes]) -> np.ndarray:
    """Mean probability of a good line, weighted by line length (each line counts one byte more)."""
    lines = line_features(texts)
    each, _ = marginals(field, with_neighbours(lines), lines.text)
    weight = lines.length + 1.0
    return np.bincount(lines.text, each[:, 1] * weight, len(texts)) / np.bincount(lines.text, weight, len(texts))


def is_held_out(doc_id: str = "doc_id"):
    """A third of all documents, by a checksum of the id, never takes part in training.

    Rows without an id have no label and are not held out.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, most_documents: int = 3000,
                  most_lines: int = 64) -> Field:
    """Fit the field on a sample of the labelled documents that are not held out.

    The sample has at most ``most_documents`` of each label, those with the smallest hash of their
    ids and each with ``most_lines`` lines from all its parts, so reruns agree. Every line takes its
    text's label. Only the features of these lines reach Spark's driver. Without labels of both
    kinds every line is good.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    sides = [labels.where(is_held_out() == F.lit(False)).where(F.col("quality") == q).orderBy(*order).limit(most_documents) for q in (0, 1)]
    chosen = sides[0].union(sides[1])
    sample = docs.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("quality").cast("int").alias("quality"))

    def run(batches):
        for batch in text_slices(batches):
            lines = line_features(texts_of(batch))
            kept = sample_lines(lines.text, batch.column("doc_id").to_numpy(), most_lines)
            text = lines.text[kept]
            begins = (np.diff(kept, prepend=-2) > 1) | (np.diff(text, prepend=-1) > 0)
            parts = np.split(np.column_stack([begins, with_neighbours(lines)[kept]]), np.flatnonzero(np.diff(text)) + 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"),
                                              pa.array([p.astype("<f4").tobytes() for p in parts], pa.binary())], ["doc_id", "quality", "lines"])
    rows = sorted(sample.mapInArrow(run, "doc_id long, quality int, lines binary").collect())
    good = np.array([r["quality"] for r in rows])
    if len(set(good.tolist())) < 2:
        weights = np.zeros((3 * FEATURES + 1, 2))
        weights[0, 1] = 5.0
        return Field(weights, np.zeros((2, 2)))
    parts = [np.frombuffer(r["lines"], "<f4").reshape(-1, 3 * FEATURES + 2) for r in rows]
    table = np.concatenate(parts)
    return fit_field(table[:, 1:], np.cumsum(table[:, 0] > 0), np.repeat(good, [len(p) for p in parts]))


def score_quality(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id, score`` of every row; only the text counts. Null and empty texts are an empty line."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality_scores(shared.value, texts_of(batch)), pa.float64())],
                                             ["doc_id", "score"])
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score below one half; rows without a ``doc_id`` stay."""
    bad = score_quality(docs, train_quality(docs, labels)).where("score < 0.5").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label could have been used to learn."""
    docs = read_documents(spark, data_dir)
    scores = score_quality(docs, train_quality(docs, read_documents(spark, data_dir, "labels")))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
