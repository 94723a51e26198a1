"""Token counts, token files and source mixing."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleethealth.llm import mixing, token_counts, token_files

from .rows import awkward, by_id, documents

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def odd_texts(n, seed=1):
    """Random texts of letters, marks, odd white space and special token strings."""
    rng = random.Random(seed)
    pool = list(" \n\t'sret  ..,!<|>1234aAÉñ你😀　\x1c\x85\xa0​́²½\0İΣ") + ["<|endoftext|>", "<|ENDOFTEXT|>", " the", "ing"]
    return ["".join(rng.choices(pool, k=rng.randint(0, 30))) for _ in range(n)]


def test_machine_counts_as_the_library_does():
    with open(BYTES, encoding="utf-8") as file:
        machine = token_counts.CountingMachine(file.read(), most_words=20_000)
    library = Tokenizer.from_file(BYTES)
    for text in odd_texts(1500):
        want = len(library.encode(text, add_special_tokens=False).ids)
        for size in (3, 7, 1000):
            maps = [token_counts.chunk_map(machine, part) for part in machine.cut(text, size)]
            assert token_counts.finish(machine, token_counts.scan(machine, maps)) == want, (text, size)


def test_token_counts_of_awkward_rows(spark):
    texts = awkward()
    library = Tokenizer.from_file(BYTES)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    docs = documents(spark, texts)
    for chunk in (1 << 16, 50):
        assert by_id(token_counts.token_counts(docs, BYTES, chunk), "doc_id", "n_bytes", "n_tokens") == want
    twice = token_counts.token_counts(docs.union(docs), BYTES)
    assert by_id(twice, "doc_id", "n_bytes", "n_tokens") == [row for row in want for _ in range(2)]
    assert token_counts.token_counts(docs.limit(0), BYTES).count() == 0


def test_token_files_round_trip(spark, scratch):
    texts = awkward() + odd_texts(300)
    library = Tokenizer.from_file(WORDS)
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, start, len(ids), ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(documents(spark, texts).repartition(5), WORDS, f"{scratch}/t", shard_tokens=20_000)
    back = token_files.read_token_files(spark, f"{scratch}/t")
    assert [(a, b, c, bytes(d)) for a, b, c, d in by_id(back, "doc_id", "start", "n_tokens", "ids")] == want
    digest = token_files.read_token_files(spark, f"{scratch}/t", digest=True)
    assert by_id(digest, "doc_id", "ids_crc32") == [(i, zlib.crc32(raw)) for i, _, _, raw in want]
    token_files.write_token_files(documents(spark, texts).limit(0), WORDS, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("counts", [{5: 1}, {5: 1, 6: 1}, {i: 1 << min(i, 40) for i in range(60)}, {i: 1 + i % 7 for i in range(40_000)}])
def test_codes_are_complete_and_limited(counts):
    tokens, lengths, limit = token_files.code_lengths(counts)
    assert sorted(tokens.tolist()) == sorted(counts) and lengths.max() <= limit
    assert len(counts) == 1 or np.left_shift(1, limit - lengths).sum() == 1 << limit


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    sources = rng.choices(["a", "b", "c", "", None], [10, 3, 1, 1, 1], k=900)
    docs = documents(spark, ["w " * rng.randint(0, 40) for _ in sources], sources).cache()
    plan = mixing.mixing_plan(docs)
    rows = plan.collect()
    sizes, targets, taken = {}, {}, {}
    for r in rows:
        s = sources[r["doc_id"]]
        sizes[s] = sizes.get(s, 0) + r["size"]
        targets[s] = (r["source_size"], r["target"])
        taken[s] = taken.get(s, 0) + r["copies"] * r["size"]
    assert all(r["copies"] <= 3 for r in rows)
    assert all(targets[s][0] == sizes[s] and abs(taken[s] - targets[s][1]) <= 3 for s in sizes)
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(rows) == sorted(mixing.mixing_plan(docs.repartition(7)).collect())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mixing_plan(docs.limit(0)).count() == 0


def test_targets_share_out_the_excess():
    got = mixing.target_sizes({"=a": 100, "=b": 10, "=c": 10, "": 0})
    assert got == {"=a": 60.0, "=b": 30.0, "=c": 30.0, "": 0.0}
