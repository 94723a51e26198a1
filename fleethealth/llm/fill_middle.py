"""Documents reordered so that a language model learns to fill in a missing middle."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents, text_slices, texts_of
from .positions import MultibyteIndex

#: Written before the prefix, the suffix and the middle.
MARKERS = (b"<P>", b"<S>", b"<M>")
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _boundaries(texts: list[bytes], whole_words: bool, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and its two cuts as bytes and as code points from its start."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    begins = np.concatenate([np.zeros(1, np.int64), ends[:-1]])
    index = MultibyteIndex(data)
    base = index.to_points(begins)
    if whole_words:
        letter = _LETTER[data]
        opens = (data & 0xC0) != 0x80
        opens[1:] &= ~(letter[1:] & letter[:-1])
        opens[begins[begins < len(data)]] = True
        units = np.append(np.flatnonzero(opens), len(data))
        first = np.searchsorted(units[:-1], begins)
        n = np.searchsorted(units[:-1], ends) - first
    else:
        n = index.to_points(ends) - base
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    if whole_words:
        offsets = units[first[:, None] + cuts]
        points = index.to_points(offsets) - base[:, None]
    else:
        points = cuts
        offsets = index.to_bytes(base[:, None] + cuts)
    return n, offsets - begins[:, None], points


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20,
                   whole_words: bool = True) -> DataFrame:
    """Move the middle of ``percent`` of the documents to their end.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, text`` for every row. A text of ``n`` units
    (runs of A-Z letters and single other characters, or all single characters without
    ``whole_words``) is cut at two random places between units. ``form`` says how its parts follow:
    ``psm`` prefix, suffix, middle; ``spm`` suffix, prefix, middle; ``plain`` the text as it was, with
    null lengths. Draws depend on ``seed`` and ``doc_id`` only, so reruns and repeated rows agree.

    Null texts count as empty. Empty texts and texts that hold a marker themselves stay plain. Rows
    without a ``doc_id`` share one draw. Other columns are not read; an empty table gives no rows.
    """
    def run(batches):
        for batch in text_slices(batches):
            texts, ids = texts_of(batch), batch.column("doc_id").to_pylist()
            keys = (sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
            draws = np.frombuffer(b"".join(keys), ">u4").reshape(-1, 4).astype(np.int64)
            n, cuts, points = _boundaries(texts, whole_words, draws)
            forms, out = [], []
            for text, (a, b), draw in zip(texts, cuts.tolist(), draws.tolist()):
                plain = not text or draw[2] % 100 >= percent or any(m in text for m in MARKERS)
                suffix_first = draw[3] % 100 < suffix_first_percent
                forms.append("plain" if plain else "spm" if suffix_first else "psm")
                prefix, suffix = MARKERS[0] + text[:a], MARKERS[1] + text[b:]
                out.append(text if plain else b"".join([suffix, prefix, MARKERS[2], text[a:b]] if suffix_first
                                                       else [prefix, suffix, MARKERS[2], text[a:b]]))
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(forms), pa.array(points[:, 0], pa.int64(), mask=plain),
                 pa.array(points[:, 1] - points[:, 0], pa.int64(), mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def original_text(text: Column, form: Column) -> Column:
    """The text that a reordered one was made from."""
    parts = F.split(text, "<[PSM]>", -1)
    part = lambda i: F.element_at(parts, i)
    return (F.when(form == "psm", F.concat(part(2), part(4), part(3)))
            .when(form == "spm", F.concat(part(3), part(4), part(2))).otherwise(text))


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every reordered document, and of the text restored from it."""
    moved = fill_in_middle(read_documents(spark, data_dir))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
