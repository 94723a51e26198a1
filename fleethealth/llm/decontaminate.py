"""Documents that contain benchmark items, by MinHash containment search over sized windows."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents, text_slices, texts_of
from .words import mix, shingle_hashes, split_words

_SALTS = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, size: int) -> set[bytes]:
    """All runs of ``size`` words, A-Z lower-cased; fewer words are one run."""
    words = text.lower().split()
    if len(words) < size:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(size)))))


class ItemIndex:
    """MinHash signatures of a bounded block of items, partitioned by item size.

    Partition ``u`` holds the items of more than u/2 and at most u shingles. They are compared with
    windows of 2u shingles that start every u shingles, so an item copied into a text of any length
    lies whole inside a window at most four times its size. An item with 0.8 of its shingles in
    such a window has a Jaccard similarity of 0.19 or more with it, and at least one of 64 minima
    agrees with a probability above 0.999998.

    Minima are kept in sorted arrays, about 0.8 KB an item, and items as texts.
    """

    def __init__(self, items: list[tuple[int, bytes]], size: int):
        self.items, self.size = items, size
        parts = [self._signatures(i, [text for _, text in items[i:i + 2000]]) for i in range(0, len(items), 2000)]
        owner, partition, signatures, minima = (np.concatenate(p, axis=-1) for p in zip(*parts)) if parts else [np.zeros(0, np.uint64)] * 4
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for u in np.unique(partition).tolist():
            members = np.flatnonzero(partition == u)
            values = signatures[:, members].ravel()
            order = np.argsort(values)
            self.tables[u] = values[order], np.tile(owner[members], len(_SALTS))[order]
        self.minima = np.unique(minima)
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[(self.minima >> np.uint64(44)).astype(np.int64)] = True

    def _signatures(self, start: int, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number, size partition and 64 minima of each item that has words, and the shingles behind the minima."""
        hashes, owner = shingle_hashes(split_words(texts), self.size)
        order = np.lexsort([hashes, owner])
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        hashes, owner = hashes[new], owner[new]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        counts = np.diff(first, append=len(owner))
        signatures, minima = np.zeros((len(_SALTS), len(first)), np.uint64), [np.zeros(0, np.uint64)]
        for k, salt in enumerate(_SALTS if len(first) else ()):
            ranked = mix(hashes * salt)
            signatures[k] = np.minimum.reduceat(ranked, first)
            minima.append(hashes[ranked == np.repeat(signatures[k], counts)])
        partition = np.array([1 << int(n - 1).bit_length() for n in counts.tolist()], np.int64)
        return (start + owner[first]).astype(np.int32), partition, signatures, np.unique(np.concatenate(minima))

    def candidates(self, hashes: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item with an equal minimum in some window of the item's size.

        A window can only agree with an item if it holds a shingle that is one of the items' minima,
        so signatures are computed for the windows around those shingles alone.
        """
        hits = np.flatnonzero(self.sieve[(hashes >> np.uint64(44)).astype(np.int64)])
        hits = hits[np.isin(hashes[hits], self.minima)]
        if not len(hits):
            return set()
        first = np.searchsorted(owner, owner[hits])
        last = np.searchsorted(owner, owner[hits], "right")
        found = set()
        for u, (stored, items) in self.tables.items():
            step = (hits - first) // u
            start = np.concatenate([first + step * u, first + np.maximum(step - 1, 0) * u])
            stop = np.minimum(start + 2 * u, np.concatenate([last, last]))
            windows = np.unique(np.stack([start, stop], 1), axis=0)
            for block in np.array_split(windows, -(-len(windows) * 2 * u // 500_000)):
                cells = np.minimum(block[:, :1] + np.arange(2 * u), block[:, 1:] - 1)
                values = hashes[cells]
                for salt in _SALTS:
                    least = mix(values * salt).min(1)
                    low, high = np.searchsorted(stored, least), np.searchsorted(stored, least, "right")
                    for i in np.flatnonzero(high > low).tolist():
                        text = int(owner[block[i, 0]])
                        found.update((text, item) for item in items[low[i]:high[i]].tolist())
        return found

    def matches(self, texts: list[bytes], threshold: float) -> list[tuple[int, int, float]]:
        """Text number, item id and exact containment of every confirmed candidate."""
        by_text = defaultdict(list)
        for text, item in self.candidates(*shingle_hashes(split_words(texts), self.size)):
            by_text[text].append(item)
        out = []
        for text, candidates in sorted(by_text.items()):
            there = shingles(texts[text], self.size)
            for item_id, text_of_item in (self.items[i] for i in sorted(candidates)):
                own = shingles(text_of_item, self.size)
                share = len(own & there) / len(own)
                if share >= threshold:
                    out.append((text, item_id, share))
        return out


def benchmark_matches(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                      block_bytes: int = 32 << 20) -> DataFrame:
    """``doc_id, item_id, containment`` for every document that contains a benchmark item.

    Containment is the share of the item's distinct word shingles that the document has, and must
    reach ``threshold``. An item of fewer words than a shingle only matches a text of the same words;
    items and documents without words match nothing. Repeated rows match each on their own.

    The items are the query set: they are sent to the tasks in blocks of about ``block_bytes`` of
    text, and the documents are read once for each block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast((uuid4().hex, [(r["item_id"], r["text"].encode()) for r in rows]))
        found.append(docs.mapInArrow(_search(index, shingle_words, threshold), "doc_id long, item_id long, containment double"))
    return reduce(DataFrame.union, found)


_INDEX: dict[tuple[str, int], ItemIndex] = {}


def worker_index(name: str, items: list[tuple[int, bytes]], size: int) -> ItemIndex:
    """The index of one block, built once for all tasks that a Python worker runs in a row."""
    if (name, size) not in _INDEX:
        _INDEX.clear()
        _INDEX[name, size] = ItemIndex(items, size)
    return _INDEX[name, size]


def _search(items, shingle_words: int, threshold: float):
    def run(batches):
        index = worker_index(*items.value, shingle_words)
        for batch in text_slices(batches):
            found = index.matches(texts_of(batch), threshold)
            rows = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.float64())], ["doc_id", "item_id", "containment"])
    return run


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without a ``doc_id`` stay."""
    return docs.join(benchmark_matches(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains at least 0.8 of the five-word shingles of a benchmark item."""
    return benchmark_matches(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
