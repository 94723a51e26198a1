"""Personal data, benchmark leaks, quality and licences. All personal data here are made up."""

import random

from fleethealth.llm import decontaminate, licences, personal_data, quality

from .rows import awkward, by_id, documents


def test_personal_data_positions(spark):
    texts = ["é mail a.b@c-d.org.uk! 10.0.0.256 10.0.0.25", "card 4111 1111 1111 1111, 4111 1111 1111 1112", "call +1 (555) 010-9999 x",
             "IBAN GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "SSN 078-05-1120", "code 078-05-1120",
             "a@b.c_x@d.e", None, "", "1" * 100_000, "a" * 200_000, "1.2." * 30_000]
    found = personal_data.find_personal_data(documents(spark, texts))
    spans = [[(f["kind"], f["start"], f["end"]) for f in r["findings"]] for r in found.orderBy("doc_id").collect()]
    assert spans[:9] == [[("email", 7, 21), ("ip", 34, 43)], [("card", 5, 24)], [("phone", 5, 22)], [("iban", 5, 32)], [("ssn", 4, 15)], [],
                         [("email", 0, 5), ("email", 5, 11)], [], []]
    assert spans[9:11] == [[], []] and len(spans[11]) == 15_000
    twice = documents(spark, texts[:1]).union(documents(spark, texts[:1]))
    assert [len(r["findings"]) for r in personal_data.find_personal_data(twice).collect()] == [2, 2]
    assert personal_data.find_personal_data(twice.limit(0)).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers; the words around them are made up for the test.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947",
               "MT84MALT011000012345MTLCAST001S", "BE68 5390 0754 7034"]
    texts = [f"IBAN: {n} BIC: COBADEFFXXX" for n in numbers] + [f"IBAN {numbers[0]} {numbers[1]} EUR 100", "IBAN DE89 3704 0044 0532 0130 01 BIC"]
    rows = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    found = [[texts[i][f["start"]:f["end"]] for f in r["findings"] if f["kind"] == "iban"] for i, r in enumerate(rows)]
    assert found == [[n] for n in numbers] + [numbers[:2], []]


def test_benchmark_items_are_found_anywhere(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(f"v{rng.randint(0, 5000)}" for _ in range(n))
    items = [say(n) for n in (3, 9, 20, 59, 400)] + [None, ""]
    texts = awkward() + [say(3000) + " " + i.upper().replace("V", "v") + " " + say(3000) for i in items[1:5]] + [items[0], items[3][:len(items[3]) // 2]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = set()
    for i, text in enumerate(texts):
        there = decontaminate.shingles((text or "").encode(), 5)
        for k, item in enumerate(items):
            own = decontaminate.shingles((item or "").encode(), 5)
            if own and len(own & there) >= 0.8 * len(own):
                want.add((i, k))
    docs = documents(spark, texts)
    assert len(want) == 5 and {(r[0], r[1]) for r in decontaminate.benchmark_matches(docs, table).collect()} == want
    assert {(r[0], r[1]) for r in decontaminate.benchmark_matches(docs, table, block_bytes=1000).collect()} == want
    clean = decontaminate.remove_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == len(texts) - 5
    assert decontaminate.benchmark_matches(docs, table.limit(0)).count() == 0


def test_shortest_benchmark_items_are_found():
    rng = random.Random(6)
    say = lambda n: " ".join(f"v{rng.randint(0, 50_000)}" for _ in range(n)).encode()
    items = [(i, say(5 + i % 4)) for i in range(2000)]
    texts = [say(i % 7) + b" " + item + b" " + say(40) for i, item in items]
    found = decontaminate.ItemIndex(items, 5).matches(texts, 0.8)
    assert [f[:2] for f in found] == [(i, i) for i, _ in items]


def test_quality_learns_from_labels(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    good = lambda: "\n".join(" ".join(word() for _ in range(20)) + "." for _ in range(rng.randint(1, 6)))
    bad = lambda: "\n".join(" ".join(word().upper() + "!!" for _ in range(20)) for _ in range(rng.randint(1, 6)))
    texts = [good() if i % 2 else bad() for i in range(400)] + awkward()
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(400)] + [(401, None, None)], "doc_id long, quality int, toxic int")
    scores = quality.score_quality(docs, quality.train_quality(docs, labels))
    got = by_id(scores, "doc_id", "score")
    assert len(got) == len(texts) and all(0 <= s <= 1 for _, s in got)
    assert sum((s >= 0.5) == (i % 2 == 1) for i, s in got[:400]) >= 396
    assert quality.score_quality(docs.limit(0), quality.train_quality(docs, labels.limit(0))).count() == 0


def test_quality_learns_from_all_parts_of_long_texts(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    good = lambda n: [" ".join(word() for _ in range(9)) + "." for _ in range(n)]
    bad = lambda n: [" ".join(word().upper() + "!!" for _ in range(9)) for _ in range(n)]
    texts = ["\n".join(good(464) if i % 2 else good(64) + bad(400)) for i in range(120)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(120)], "doc_id long, quality int, toxic int")
    field = quality.train_quality(docs, labels)
    lines = [quality.quality_scores(field, ["\n".join(kind(30)).encode()])[0] for kind in (good, bad)]
    assert lines[0] > 0.8 and lines[1] < 0.2


def test_marginals_equal_enumeration():
    import itertools

    import numpy as np
    rng = np.random.default_rng(1)
    field = quality.Field(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    x, text = rng.normal(size=(7, 3)), np.array([0, 0, 0, 0, 1, 2, 2])
    each, pairs = quality.marginals(field, x, text)
    total, weight, joint = np.zeros((7, 2)), 0.0, np.zeros((2, 2))
    for labels in itertools.product((0, 1), repeat=7):
        linked = [(a, b) for a, b, s in zip(labels, labels[1:], text[1:] == text[:-1]) if s]
        p = np.exp(sum((x @ field.lines)[range(7), labels]) + sum(field.pairs[a, b] for a, b in linked))
        weight += p
        total[range(7), labels] += p
        for a, b in linked:
            joint[a, b] += p
    assert np.allclose(each, total / weight) and np.allclose(pairs, joint / weight)


def test_licence_families(spark):
    filler = "some plain words that say nothing about terms of use " * 4
    texts = [filler + "\n" + filler + "Released under the MIT License. " + filler, "Licensed under the Apache License, Version 2.0.",
             "This work is licensed under the GNU General Public License, version 3. " + filler, "Licensed under the Grumbleworks License.",
             filler, *awkward()]
    got = by_id(licences.licence_notices(documents(spark, texts)), "doc_id", "line", "family")
    assert got == [(0, 1, "MIT"), (1, 0, "Apache-2.0"), (2, 0, "GPL-3.0"), (3, 0, "unknown")]
    assert licences.licence_notices(documents(spark, texts).limit(0)).count() == 0


def test_licence_notices_run_over_lines():
    model = licences.train_classifier(["some plain words that say nothing about terms of use"])
    header = """#!/bin/sh
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
    texts = [header, "plain words, released under\nthe MIT\nLicense.", "licensed under the\nGrumbleworks License.",
             "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.",
             "Released under\n\nthe MIT\n\nLicense."]
    got = [found[:3] for found in licences.find_notices(model, [t.encode() for t in texts])]
    assert got == [(0, 2, "GPL-3.0"), (1, 0, "MIT"), (2, 0, "unknown"), (3, 0, "MIT"), (3, 1, "Apache-2.0"), (3, 2, "MIT")]


def test_licence_versions_and_tags():
    model = licences.train_classifier(["some plain words that say nothing about terms of use"])
    header = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU {} Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version.

You should have received a copy of the GNU {} Public License
along with this program."""
    cases = {header.format("General", 2, "General"): ["GPL-2.0"], header.format("General", 3, "General"): ["GPL-3.0"],
             header.format("Lesser General", "2.1", "Lesser General"): ["LGPL"],
             "This work is licensed under the GNU General Public License, version 1.": ["unknown"],
             "// SPDX-License-Identifier: MIT": ["MIT"], "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH GCC-exception-2.0 OR BSD-3-Clause) */": ["BSD", "GPL-2.0"],
             "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA"], "SPDX-License-Identifier: CC-BY-ND-4.0": ["unknown"],
             **{notice: [family] for family, notices in licences.NOTICES.items() for notice in notices}}
    found = licences.find_notices(model, [text.encode() for text in cases])
    assert [[f[2] for f in found if f[0] == i] for i in range(len(cases))] == list(cases.values())
    assert {f[1] for f in found} == {0}


def test_common_notices_are_told_from_ordinary_sentences():
    """Most of these wordings differ from those that the classifier learns from."""
    model = licences.train_classifier(["some plain words that say nothing about terms of use"])
    notices = {
        "MIT License\n\nCopyright (c) 2020 Some Body": "MIT", "Licensed under MIT.": "MIT", "licensed under the terms of the MIT license": "MIT",
        '"license": "MIT",': "MIT", "Apache License, Version 2.0": "Apache-2.0", "Code is under the Apache License 2.0": "Apache-2.0",
        "Licensed under GPLv3": "GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0", "This project has the GPL-2.0 license": "GPL-2.0",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD", "Under the 3-Clause BSD License": "BSD",
        "ISC License\n\nCopyright (c) 2019": "ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "ISC",
        "Subject to the Mozilla Public License, version 2.0": "MPL-2.0", "Distributed under the Foobar Public License.": "unknown", "Licensed under the Quux License.": "unknown"}
    ordinary = ["He is licensed under the Fisheries Act", "The pilot was licensed by the state.", "The record was released under the Bluebird label in May.",
                "My fishing licence has expired.", "The license plate was bent.", "They studied under MIT professors.", "The system runs under BSD and Linux.",
                "She was released under strict conditions.", "The bank is licensed under federal law.", "It is sold under the counter."]
    found = licences.find_notices(model, [text.encode() for text in [*notices, *ordinary]])
    assert [[f[2] for f in found if f[0] == i] for i in range(len(notices) + len(ordinary))] == [[f] for f in notices.values()] + [[] for _ in ordinary]
