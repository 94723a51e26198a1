"""Whole jobs over a folder of tables, compared with plain Python. Addresses and numbers in the added texts are made up."""

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleethealth.llm import decontaminate, exact_dedup, line_dedup, mixing, personal_data, quality, simhash, token_counts, token_files

from .rows import awkward
from .test_duplicates import plain_fingerprint, smallest_reachable

LEAK, COPY, COPIED = 5000, 5001, 3


def contacts(n):
    """Random texts full of things that are nearly addresses, cards or phone numbers."""
    rng = random.Random(8)
    pool = [*"0145 .-+()@_é😀\n", "a", "com", "10.", "255", "256", "+1", "4111 1111 1111 1111", "4111-1111-1111-1112", "a.b@c-d.org", "555 0100"]
    return ["".join(rng.choices(pool, k=rng.randint(1, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder of tables, and the texts of its documents by id."""
    given = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = tempfile.mkdtemp(prefix="fleethealth-corpus-")
    docs = spark.read.parquet(f"{given}/documents.parquet").select("doc_id", "text", "source")
    item = spark.read.parquet(f"{given}/benchmark.parquet").orderBy("item_id").first()["text"]
    copied = docs.where(f"doc_id = {COPIED}").first()["text"]
    own = [*awkward(), *contacts(150)]
    added = [(1000 + i, t, "ß" if i % 3 else None) for i, t in enumerate(own)] + [
        (LEAK, f"{copied[:200]} {item} {copied[-200:]}", "a"), (COPY, copied, "a")]
    docs.union(spark.createDataFrame(added, docs.schema)).repartition(3).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder, {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_document(df, *columns):
    rows = df.collect()
    out = {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}
    assert len(out) == len(rows)
    return out


def test_near_and_exact_duplicates(spark, corpus):
    folder, texts = corpus
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = smallest_reachable(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert by_document(simhash.near_duplicates(spark, folder), "fingerprint", "component_id") == {
        i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    same = defaultdict(list)
    for i, text in texts.items():
        same[text].append(i)
    assert by_document(exact_dedup.exact_duplicates(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == {
        i: (max(same[t]), len(same[t]), i == max(same[t]), sha(t)) for i, t in texts.items()}


def test_repeated_lines(spark, corpus):
    folder, texts = corpus
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    first = {}
    for i in sorted(texts):
        for line in texts[i].split("\n"):
            first.setdefault(key(line), i)
    want = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        want[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert by_document(line_dedup.repeated_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256") == want


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, corpus):
    folder, texts = corpus
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    want = {}
    for i, text in texts.items():
        found = [[f"{name}:{m.start()}:{m.end()}" for m in re.finditer(form, text) if right(m[0])] if len(text) < 50_000 else []
                 for name, form, right in kinds]
        want[i] = (*map(len, found), sha(",".join(sum(found, []))))
    assert sum(sum(w[:4]) for w in want.values()) > 50
    assert by_document(personal_data.personal_data(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


def test_token_counts_and_files(spark, corpus):
    folder, texts = corpus
    count, encode = (Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f)) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    sizes = {i: len(count.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert by_document(token_counts.document_tokens(spark, folder), "n_bytes", "n_tokens", "over_limit") == {
        i: (len(t.encode()), sizes[i], sizes[i] > 512) for i, t in texts.items()}
    want, start = {}, 0
    for i in sorted(texts):
        ids = np.array(encode.encode(texts[i], add_special_tokens=False).ids + [2], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert by_document(token_files.corpus_token_files(spark, folder), "start", "n_tokens", "ids_crc32") == want


def test_source_mix(spark, corpus):
    folder, texts = corpus
    rows = mixing.source_mix(spark, folder).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == words
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    sources = defaultdict(list)
    for r in rows:
        sources[r["source_size"], r["target"]].append(r)
    assert sum(size for size, _ in sources) == sum(words.values())
    for (_, target), own in sources.items():  # whole documents are taken, so the longest one bounds the miss
        assert abs(sum(r["taken"] for r in own) - target) < max(r["size"] for r in own)


def test_quality_and_leaks(spark, corpus):
    folder, texts = corpus
    scores = by_document(quality.document_quality(spark, folder), "held_out", "score", "predicted")
    assert set(scores) == set(texts)
    assert all(held == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= s <= 1 and p == (s >= 0.5) for i, (held, s, p) in scores.items())
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [(labels[i], s[1]) for i, s in scores.items() if s[0] and i in labels]
    assert np.mean([s for y, s in held if y]) > 0.5 > np.mean([s for y, s in held if not y])
    assert LEAK in {r["doc_id"] for r in decontaminate.contaminated_documents(spark, folder).collect()}


def test_pipeline_drops_copies_and_leaks_and_keeps_the_order(spark, corpus):
    folder, texts = corpus
    rows = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids) and set(ids) <= set(texts) and len(set(ids)) > 50
    assert LEAK not in ids and not {COPIED, COPY} <= set(ids)
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()
