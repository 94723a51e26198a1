"""Reordered documents against a version that follows the rules character by character."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleethealth.llm.fill_middle import fill_in_middle, middles_moved, original_text
from fleethealth.llm.positions import MultibyteIndex

from .rows import awkward, documents
from .test_tokens import odd_texts


def reordered(doc_id, text, words=True):
    units = re.findall("[A-Za-z]+|[^A-Za-z]" if words else "(?s:.)", text)
    h = [int(sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("words", [True, False])
def test_reordering_matches_brute_force(spark, words):
    texts = awkward() + odd_texts(400) + ["a<P>b", "<M>", "<P", "<<S", "S><", "é", "😀😀 é a"] * 3
    docs = documents(spark, texts)
    moved = fill_in_middle(docs.union(docs.limit(5)), whole_words=words)
    back = moved.withColumn("back", original_text(F.col("text"), F.col("form"))).collect()
    assert len(back) == len(texts) + 5 and {r["form"] for r in back} == {"plain", "psm", "spm"}
    for r in back:
        text = texts[r["doc_id"]] or ""
        assert tuple(r)[1:6] == reordered(r["doc_id"], text, words) and r["back"] == text
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert fill_in_middle(docs.limit(3).withColumn("doc_id", F.lit(None))).count() == 3


def test_digests_of_a_folder(spark, scratch):
    texts = awkward()
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    digest = lambda text: sha256(text.encode()).hexdigest()
    for r in middles_moved(spark, scratch).collect():
        *columns, output = reordered(r["doc_id"], texts[r["doc_id"]] or "")
        assert list(r)[1:] == [*columns, digest(output), digest(texts[r["doc_id"]] or "")]


def test_positions_convert_both_ways():
    text = "aé😀b你\n" * 5 + "plain"
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    points = np.arange(len(text) + 1)
    offsets = np.array([len(text[:p].encode()) for p in points])
    assert (index.to_bytes(points) == offsets).all() and (index.to_points(offsets) == points).all()
