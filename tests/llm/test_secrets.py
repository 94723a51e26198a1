"""Secrets in texts. All passwords, keys and names here are made up for the tests."""

import random
import re
import string
from hashlib import sha256

from fleethealth.llm import secrets

from .rows import awkward, documents

FORMS = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
         ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16)]
NAMES = ("get user account service handler manager factory config request response session identifier controller database "
         "connection pool buffer stream reader writer input output path index table column query result error message").split()


def known(text):
    found = [(m.start(), i, m.end()) for i, (_, form, holds) in enumerate(FORMS) for m in re.finditer(form, text, re.ASCII) if holds(m)]
    return [f"{FORMS[i][0]}:{a}:{b}" for a, i, b in sorted(found)]


def odd_assignments(n):
    rng = random.Random(5)
    pool = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", "=", ":", " ", '"', "'", "=", "abcdef", "0123456789abcdef", "AKIA",
            "ABCDEFGHIJ2345", "é", "😀", "\n", ".", "-", "ſecret", "toKen", "Zx9", "deadbeefdeadbeef", "aB3"]
    return ["".join(rng.choices(pool, k=rng.randint(1, 25))) for _ in range(n)]


def test_known_forms_match_a_plain_search(spark, scratch):
    texts = awkward() + odd_assignments(1500) + ["token=" + "x" * 11, "token=" + "x" * 12, "0123456789abcdef" * 9000]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = secrets.document_secrets(spark, scratch).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = known(texts[r["doc_id"]] or "")
        assert [s for s in r["spans"].split(",") if s and not s.startswith("random")] == want, texts[r["doc_id"]]
        assert r["base_sha256"] == sha256(",".join(want).encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]


def test_random_strings_are_told_from_names(spark):
    rng = random.Random(8)
    symbols = string.ascii_letters + string.digits
    name = lambda: rng.choice(["", "_", "-", "/"]).join(w.capitalize() if rng.random() < 0.5 else w for w in rng.choices(NAMES, k=rng.randint(3, 6)))
    texts, keys = [], {}
    for i in range(3000):
        words = [name() if rng.random() < 0.3 else rng.choice(NAMES) for _ in range(20)]
        if i % 5 == 0:
            keys[i] = "".join(rng.choices(symbols, k=rng.choice([24, 32, 40, 64])))
            words.insert(rng.randrange(20), "é " + keys[i])
        texts.append(" ".join(words))
    docs = documents(spark, texts + ["abcdefghijklmnopqrstuvwxyz0123456789", "12345678901234567890", "ab" * 20, "-" * 40])
    found = {(r["doc_id"], (texts + [""] * 4)[r["doc_id"]][f["start"]:f["end"]]) for r in secrets.find_secrets(docs).collect() for f in r["findings"]}
    right = found & set(keys.items())
    assert len(right) >= 0.9 * len(keys) and len(found - right) <= 0.02 * len(found), (len(right), len(found), list(found - right)[:9])


def test_odd_tables(spark):
    docs = documents(spark, ["token = abcdefghijklmnop"] * 2)
    assert secrets.find_secrets(docs.limit(0)).count() == 0
    same = secrets.find_secrets(docs.union(docs).selectExpr("cast(null as long) doc_id", "text", "1 as findings")).collect()
    assert len(same) == 4 and all(len(r["findings"]) == 1 for r in same)
