"""Near duplicates, exact duplicates and repeated lines against brute force."""

import hashlib
from collections import Counter

import pytest
import xxhash

from fleethealth.llm import exact_dedup, line_dedup, simhash
from fleethealth.llm.components import connected_components

from .rows import awkward, by_id, documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    groups = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and groups[b] < groups[a]:
                    groups[a], changed = groups[b], True
    return groups


def test_near_duplicates_equal_brute_force(spark):
    texts = awkward()
    prints = [plain_fingerprint(t) for t in texts]
    groups = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = by_id(simhash.near_duplicate_groups(documents(spark, texts)), "doc_id", "fingerprint", "component_id")
    assert got == [(i, p - (1 << 64) if p >> 63 else p, groups[i]) for i, p in enumerate(prints)]
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values())


@pytest.mark.parametrize("max_bits,segments", [(3, 2), (3, 4), (5, 2)])
def test_every_close_pair_is_found_once(spark, max_bits, segments):
    values = sorted({0, 1, 3, 7, 15, 1 << 63, 3 << 62, (1 << 32) + 1, 5 << 31, 0xFF << 28, 0xFF << 28 ^ 9})
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.hamming_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), max_bits, segments)
    found = Counter(frozenset(r) for r in links.collect())
    close = {frozenset((signed(a), signed(b))) for a in values for b in values if a < b and (a ^ b).bit_count() <= max_bits}
    assert set(found) == close


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_exact_duplicates_equal_brute_force(spark):
    texts = awkward()
    same = {t or "": [i for i, u in enumerate(texts) if (u or "") == (t or "")] for t in texts}
    want = [(i, max(same[t or ""]), len(same[t or ""]), i == max(same[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
            for i, t in enumerate(texts)]
    out = exact_dedup.exact_duplicate_groups(documents(spark, texts))
    assert by_id(out, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_repeated_lines_equal_brute_force(spark):
    texts = awkward() + ["\n".join(f"shared line {i}" for i in range(150)), "\n".join(f"shared line {i}" for i in range(40, 190))]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = [[line.strip(" \t\n\v\f\r").translate(lower) for line in (t or "").split("\n")] for t in texts]
    first = {}
    for i, own in enumerate(keys):
        for key in own:
            first.setdefault(key, i)
    want = []
    for i, (text, own) in enumerate(zip(texts, keys)):
        kept = [line for line, key in zip((text or "").split("\n"), own) if len(key) < 10 or first[key] == i]
        want.append((i, len(own), len(own) - len(kept), "\n".join(kept)))
    assert by_id(line_dedup.drop_repeated_lines(documents(spark, texts)), "doc_id", "n_lines", "n_dropped", "text") == want


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a b c d", "a b c d"])
    for job in (simhash.near_duplicate_groups, exact_dedup.exact_duplicate_groups, line_dedup.drop_repeated_lines):
        assert job(docs.union(docs)).count() == 4
        assert job(docs.limit(0)).count() == 0
