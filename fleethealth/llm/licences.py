"""Licence notices in texts: a trained passage classifier, confirmed against known notices."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents, text_slices, texts_of
from .words import mix, split_words

# The opening of the file headers of the GNU licences.
_HEADER = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the [GNU {}] Public License "
           "as published by the Free Software Foundation; either [version {}] of the License, or (at your option) any later version.")
# Usual notices of each licence family, as their publishers or common practice word them. Every
# group of two or three words in brackets must stand in a text for the notice to be confirmed.
NOTICES = {
    "MIT": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Distributed under the Apache 2.0 License.",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at"],
    "GPL-3.0": ["This work is licensed under the [GNU General] Public License, [version 3].", "Released under the GNU [GPL v3].",
                "under the terms of the [GNU General] Public License as published by the Free Software Foundation, either [version 3] of the License",
                _HEADER.format("program", ":", "General", 3)],
    "GPL-2.0": ["This work is licensed under the [GNU General] Public License, [version 2].", "Released under the GNU [GPL v2].",
                "under the terms of the [GNU General] Public License as published by the Free Software Foundation, either [version 2] of the License",
                _HEADER.format("program", ";", "General", 2)],
    "LGPL": ["Licensed under the [GNU Lesser] General Public License.", "Released under the [GNU LGPL].",
             *[_HEADER.format("library", ";", kind, version) for kind, version in (("Lesser General", "2.1"), ("Lesser General", 3), ("Library General", 2))]],
    "BSD": ["Released under the BSD License.", "Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0.", "Released under CC0 1.0 Universal."],
    "CC-BY": ["Licensed under CC BY 4.0.", "Licensed under the Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."],
}
# Names that only stand in notices of their licence, such as its title above a copyright line.
TITLES = {
    "MIT": ["MIT License", "MIT Licence"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache License 2.0", "under Apache 2.0"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3", "under GPLv3", "under the GPLv3", "GNU GPLv3", "GPL 3.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2", "under GPLv2", "under the GPLv2", "GNU GPLv2", "GPL 2.0"],
    "LGPL": ["under LGPLv3", "under the LGPLv3", "LGPL 3.0", "LGPL 2.1"],
    "BSD": ["BSD License", "BSD Licence", "BSD style license", "BSD 3 Clause", "BSD 2 Clause"],
    "ISC": ["ISC License", "ISC Licence"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
}
for _family, _titles in TITLES.items():
    NOTICES[_family] += [f"[{title}]" for title in _titles]
# These also name a school, systems and a committee, so a word of licensing must stand before them.
for _family in ("MIT", "BSD", "ISC"):
    NOTICES[_family] += [f"[{verb} under {_family}]" for verb in ("licensed", "released", "distributed", "available")] + [f"[License {_family}]"]
# Notices whose licence is none of these; {} stands for an invented name.
OTHER = ["Licensed under the {} License.", "Released under the {} Public License, version 1.", "Distributed under the terms of the {} licence.",
         "This work is licensed under the {} Community License Agreement.", "Use is subject to the {} license terms."]
# Sentences that follow a notice and speak of its licence, but are none themselves.
MENTIONS = ["See the GNU General Public License for more details.", "See the GNU Lesser General Public License for more details.",
            "You should have received a copy of the GNU General Public License along with this program.",
            "You should have received a copy of the GNU Lesser General Public License along with this library.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
            "See the License for the specific language governing permissions and limitations under the License."]
# Sentences that use the words of notices for other things.
ORDINARY = ["He is licensed under the {} Act.", "The firm is licensed under state law to sell {}.", "The inn was licensed in 1920.", "She holds a driving license.",
            "You need a licence to fish in {}.", "His license was suspended for a year.", "The album was released under the {} label.",
            "He was released under police guard.", "Leaflets were distributed under the door of {}.", "Food was distributed under the terms of the {} treaty.",
            "The license fee for {} went up.", "She is a licensed {} teacher.", "This work is subject to the weather in {}.",
            "A {} license.", "The {} licence.", "She taught under MIT staff.", "He trained under MIT engineers.", "Both learned under MIT tutors.", "It boots under BSD and {}.", "She works under ISC rules.", "Coats are available under the stairs.",
            "It was available under another name."]
# Single words that tell the two apart.
TELLING = ["license", "licence", "act", "law", "label", "treaty"]
NONE, UNKNOWN = "none", "unknown"
CLASSES = [NONE, UNKNOWN, *NOTICES]
_PLAIN = bytes(c if chr(c).isalnum() or c == 10 or c > 127 else 32 for c in range(256))
PASSAGE = 32
_ID = rb"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?"
_TAG = re.compile(rb"SPDX-License-Identifier:[ \t(]*(" + _ID + rb"(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+" + _ID + rb")*)")


def tagged_families(expression: str) -> set[str]:
    """Families of the licences in an SPDX expression such as ``MIT OR GPL-2.0-or-later``."""
    found = set()
    for name in re.split(r"[\s()]+(?:AND|OR)[\s()]+", re.sub(r"[\s()]+WITH[\s()]+\S+", "", expression)):
        family = max((f for f in NOTICES if re.match(re.escape(f) + r"(?![A-Za-z0-9.])", name, re.I)), key=len, default=UNKNOWN)
        if family == "CC-BY" and not re.match(r"CC-BY-\d", name, re.I):
            family = UNKNOWN
        if name not in ("NONE", "NOASSERTION"):
            found.add(family)
    return found


class Grams(NamedTuple):
    """Hashes of all words, word pairs and triples, with the numbers of their first and last words."""

    word: np.ndarray
    last: np.ndarray
    hash: np.ndarray


def grams(hashes: np.ndarray, group: np.ndarray) -> Grams:
    """Words, word pairs and triples inside each group of words."""
    found = []
    for n in (1, 2, 3):
        value = np.full(max(0, len(hashes) - n + 1), n, np.uint64)
        for i in range(n):
            value = value * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + len(value)]
        at = np.flatnonzero(group[:len(value)] == group[n - 1:])
        found.append((at, at + n - 1, mix(value[at])))
    return Grams(*map(np.concatenate, zip(*found)))


def text_grams(text: str) -> Grams:
    words = split_words([text.encode().translate(_PLAIN)])
    return grams(words.hash, words.text)


def word_groups(text: str) -> Grams:
    """Pairs and triples of a text alone."""
    own = text_grams(text)
    return Grams(*(part[own.last > own.word] for part in own))


def gram_set(text: str) -> np.ndarray:
    return np.unique(word_groups(text).hash)


class Template(NamedTuple):
    """A known notice: its family, the first word, end and feature number of its word groups, and
    the features that no copy may lack."""

    family: str
    groups: list[tuple[int, int, int]]
    required: set[int]

    @classmethod
    def of(cls, family: str, notice: str, features: np.ndarray) -> Template:
        own = word_groups(notice)
        return cls(family, list(zip(own.word.tolist(), (own.last + 1).tolist(), np.searchsorted(features, own.hash).tolist())),
                   {int(f) for group in re.findall(r"\[(.*?)\]", notice) for f in np.searchsorted(features, gram_set(group))})

    def copies(self, where: dict[int, list[int]], likeness: float) -> list[tuple[float, int, int]]:
        """Likeness, first word and end of every copy, given the words where each feature stands.

        Each group says where its copy would start. Groups that agree on that, give or take a few
        words put in or left out, make up one copy.
        """
        size = len({f for _, _, f in self.groups})
        if sum(f in where for f in {f for _, _, f in self.groups}) < likeness * size:
            return []
        hits = sorted((w - first, w, w + end - first, f) for first, end, f in self.groups for w in where.get(f, ()))
        slack = 1 + max(end for _, end, _ in self.groups) // 3
        copy = lambda i: hits[i:bisect_left(hits, (hits[i][0] + slack + 1,))]

        def share(i: int) -> float:
            there = {h[3] for h in copy(i)}
            return len(there) / size if self.required <= there else 0.0
        found, i = [], 0
        while i < len(hits):
            if share(i) >= likeness:
                i = max(range(i, i + len(copy(i))), key=share)
                found.append((share(i), min(h[1] for h in copy(i)), max(h[2] for h in copy(i))))
                i += len(copy(i))
            else:
                i += 1
        return found


class Classifier(NamedTuple):
    """Sparse logistic regression: only the word groups in ``features`` have weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    templates: list[Template]

    def probabilities(self, passage: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        """Class probabilities of ``n`` passages, given pairs of passage and feature found in it."""
        score = np.stack([np.bincount(passage, w[feature], n) for w in self.weights.T], 1) + self.bias
        score = np.exp((score - score.max(1, keepdims=True)) / self.temperature)
        return score / score.sum(1, keepdims=True)


def train_classifier(background: list[str], per_notice: int = 60, steps: int = 400, seed: int = 5) -> Classifier:
    """Learn from notices (a third as many examples of mere names) cut at random and set between words of ``background`` texts.

    A fifth of the examples sets the temperature that makes the probabilities match the outcomes,
    so that uncertain notices fall to the unknown class.
    """
    rng = np.random.default_rng(seed)
    words = " ".join(background).split() or ["text"]
    some = lambda n: [words[i] for i in (rng.integers(len(words)) + np.arange(n)) % len(words)]
    examples = []
    for label, name in enumerate(CLASSES):
        for notice in NOTICES.get(name, OTHER if name == UNKNOWN else []):
            for _ in range(per_notice if notice[0] != "[" else per_notice // 3):
                own = notice.replace("{}", " ".join(w.strip(".,").title() for w in some(rng.integers(1, 3)))).split()
                cut = rng.integers(0, max(1, len(own) // 5 + 1), 2) if len(own) > 10 else (0, 0)
                examples.append((label, " ".join(some(rng.integers(0, 12)) + own[cut[0]:len(own) - cut[1]] + some(rng.integers(0, 12)))))
    examples += [(0, " ".join(some(rng.integers(0, 12)) + own.replace("{}", some(1)[0]).split() + some(rng.integers(0, 12))))
                 for own in MENTIONS + ORDINARY for _ in range(per_notice)]
    examples += [(0, " ".join(some(PASSAGE))) for _ in range(len(examples))]
    examples = [examples[i] for i in rng.permutation(len(examples))]
    known = [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    features = np.unique(np.concatenate([gram_set(notice) for _, notice in known] + [gram_set(o.replace("{}", "\n")) for o in OTHER + MENTIONS + ORDINARY]
                                        + [text_grams(word).hash for word in TELLING]))
    templates = [Template.of(name, notice, features) for name, notice in known]
    x = np.stack([np.isin(features, text_grams(text).hash) for _, text in examples])
    truth = np.eye(len(CLASSES), dtype=bool)[[label for label, _ in examples]]
    held, weights, bias = slice(0, len(x) // 5), np.zeros((len(features), len(CLASSES))), np.zeros(len(CLASSES))
    # Examples that differ only in words that are no features are one row with a weight.
    rows, count = np.unique(np.hstack([x, truth])[len(x) // 5:], axis=0, return_counts=True)
    seen, right, share = rows[:, :len(features)].astype(np.float64), rows[:, len(features):], (count / count.sum())[:, None]
    for _ in range(steps):
        score = np.exp(seen @ weights + bias)
        gap = share * (right - score / score.sum(1, keepdims=True))
        weights += 5.0 * seen.T @ gap
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 5e-4, 0)
        bias += 5.0 * gap.sum(0)
    score = x[held] @ weights + bias
    loss = lambda t: (np.log(np.exp(score / t).sum(1)) - (score * truth[held]).sum(1) / t).mean()
    return Classifier(features, weights, bias, min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss), templates)


class Notice(NamedTuple):
    """A notice of a known family: its first word and end, probability and likeness."""

    start: int
    end: int
    family: str
    probability: float
    likeness: float


def likely_passages(classifier: Classifier, unit: np.ndarray, word: np.ndarray, feature: np.ndarray, least: float) -> list[tuple[int, float]]:
    """First word that speaks for a notice, and probability, of every passage likely to hold one.

    ``unit`` numbers the line or paragraph of every word; each is read in passages of 32 words that
    start every 16. ``feature`` was found at ``word``.
    """
    if not len(word):
        return []
    part = (word - np.searchsorted(unit, unit[word])) // (PASSAGE // 2)
    key = np.stack([np.concatenate([unit[word]] * 2), np.concatenate([part, np.maximum(part - 1, 0)]), np.concatenate([feature] * 2)], 1)
    key, at = np.unique(key, axis=0, return_index=True)
    passages, number = np.unique(key[:, :2], axis=0, return_inverse=True)
    number = number.reshape(-1)
    chance = classifier.probabilities(number, key[:, 2], len(passages))
    bounds = np.searchsorted(number, np.arange(len(passages) + 1))
    speaks = classifier.weights[:, 1:].max(1) > classifier.weights[:, 0]
    found = []
    for i in np.flatnonzero(chance[:, 0] < least).tolist():
        own = slice(bounds[i], bounds[i + 1])
        places = word[at[own] % len(word)]
        told = places[speaks[key[own, 2]]]
        found.append((int((told if len(told) else places).min()), float(1 - chance[i, 0])))
    return found


def known_notices(classifier: Classifier, word: np.ndarray, feature: np.ndarray, least: float, likeness: float) -> list[Notice]:
    """Notices of known families in one paragraph; where families overlap, the most alike counts."""
    where = defaultdict(list)
    for w, f in zip(word.tolist(), feature.tolist()):
        where[f].append(w)
    copies = [(*copy, t.family) for t in classifier.templates for copy in t.copies(where, likeness)]
    kept: list[Notice] = []
    for alike, start, end, family in sorted(copies, key=lambda c: (-c[0], c[1] - c[2], c[1])):
        own = np.unique(feature[np.searchsorted(word, start):np.searchsorted(word, end)])
        chance = classifier.probabilities(np.zeros(len(own), np.int64), own, 1)[0]
        over = [k for k in kept if start < k.end and k.start < end]
        if chance[CLASSES.index(family)] < least or any(k.family != family for k in over):
            continue
        new = Notice(start, end, family, float(1 - chance[0]), alike)
        kept = [k for k in kept if k not in over] + [Notice(
            min(k.start for k in (new, *over)), max(k.end for k in (new, *over)), family,
            max(k.probability for k in (new, *over)), max(k.likeness for k in (new, *over)))]
    return kept


def find_notices(classifier: Classifier, texts: list[bytes], least: float = 0.5, likeness: float = 0.6) -> list[tuple]:
    """Text, line, family, probability and likeness of every notice; at most one a line and family.

    Notices may run over several lines of a paragraph (the lines between two without words) and
    count where they start. Paragraphs with a passage likely to hold a notice are compared with the
    known ones. A family is reported if its probability is at least ``least`` and ``likeness`` of
    the word pairs and triples of one of its notices are there; other notices are of an unknown
    family. SPDX tags are read as they are and certain.
    """
    plain = [t.translate(_PLAIN) for t in texts]
    words = split_words(plain)
    breaks = np.flatnonzero(np.frombuffer(b"\n".join(plain) + b"\n", np.uint8) == 10)
    line = np.searchsorted(breaks, words.start)
    paragraph = np.cumsum((np.diff(line, prepend=-2) > 1) | (np.diff(words.text, prepend=-1) > 0))
    found = grams(words.hash, paragraph)
    feature = np.minimum(np.searchsorted(classifier.features, found.hash), len(classifier.features) - 1)
    known = np.flatnonzero(classifier.features[feature] == found.hash)
    known = known[np.argsort(found.word[known], kind="stable")]
    word, last, feature = found.word[known], found.last[known], feature[known]
    whole = line[word] == line[last]
    on_lines = likely_passages(classifier, line, word[whole], feature[whole], least)
    likely = on_lines + likely_passages(classifier, paragraph, word, feature, least)

    starts = np.concatenate([[0], np.cumsum([t.count(b"\n") + 1 for t in texts])])
    best: dict[tuple[int, int, str], tuple[float, float]] = {}

    def report(start: int, family: str, probability: float, alike: float) -> None:
        text = int(words.text[start])
        place = (text, int(line[start] - starts[text]), family)
        best[place] = max(best.get(place, (0.0, 0.0)), (probability, alike))
    taken = np.zeros(len(breaks), bool)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    for i, text in enumerate(texts):
        for tag in _TAG.finditer(text):
            at = np.searchsorted(breaks, offsets[i] + tag.start())
            taken[at] = True
            best.update({(i, int(at - starts[i]), family): (1.0, float(family != UNKNOWN)) for family in tagged_families(tag[1].decode())})
    for number in sorted({int(paragraph[start]) for start, _ in likely}):
        own = slice(*np.searchsorted(paragraph[word], [number, number + 1]))
        for notice in known_notices(classifier, word[own], feature[own], least, likeness):
            report(notice.start, notice.family, notice.probability, notice.likeness)
            taken[line[notice.start]:line[notice.end - 1] + 1] = True
    others = [(start, chance) for start, chance in on_lines if not taken[line[start]]]
    taken[[line[start] for start, _ in others]] = True
    free = ~taken[line[word]] & ~taken[line[last]]
    for start, chance in others + likely_passages(classifier, paragraph, word[free], feature[free], least):
        report(start, UNKNOWN, chance, 0.0)
    return [(*place, *values) for place, values in sorted(best.items())]


def licence_notices(docs: DataFrame, background_documents: int = 300) -> DataFrame:
    """``doc_id, line, family, probability, likeness`` of every licence notice in whole texts.

    Lines count from 0. Null and empty texts and an empty table give no rows; repeated rows give
    theirs each. The classifier learns ordinary language from at most ``background_documents``
    documents, those with the smallest hash of their ids, and 2,000 characters of each.
    """
    named = docs.where("doc_id is not null and text is not null")
    chosen = [r[0] for r in named.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(background_documents).collect()]
    sample = named.where(F.col("doc_id").isin(chosen)).groupBy("doc_id").agg(F.min(F.substring("text", 1, 2000)).alias("text"))
    known = "licen|copyright|creative commons|free software"
    background = [r[0] for r in sample.select("text").collect()]
    lines = [line for text in sorted(background) for line in text.split("\n") if not any(k in line.lower() for k in known.split("|"))]
    shared = docs.sparkSession.sparkContext.broadcast(train_classifier(lines))

    def run(batches):
        for batch in text_slices(batches):
            found = find_notices(shared.value, texts_of(batch))
            rows = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.string()),
                 *[pa.array([f[k] for f in found], pa.float64()) for k in (3, 4)]], ["doc_id", "line", "family", "probability", "likeness"])
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "doc_id long, line long, family string, probability double, likeness double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their family."""
    return licence_notices(read_documents(spark, data_dir))
