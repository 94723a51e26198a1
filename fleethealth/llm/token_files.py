"""Corpora as files of Huffman-coded token ids.

A token file set is a folder with two Parquet tables, so that any store Spark writes to can hold it
and files of failed tasks never show:

* ``codes``: ``token``, ``length``. The canonical code: shorter codes first, equally long ones in the
  order of their tokens, no code longer than the row with token -1 says.
* ``blocks``: independently readable blocks in ascending order of ``doc_id``. ``shard`` and
  ``first_token`` place a block, ``doc_ids`` and ``n_tokens`` list its documents, ``payload`` holds
  their bits (every document starts on a byte), and ``checkpoints`` the bit offsets of each
  document's tokens 0, 512, 1024 and so on.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import shared_dir
from .common import materialize, read_documents, text_slices, texts_of

_LETTERS_AND_SIGNS = re.compile(rb"([a-z]+)([!-&(-/:-@\[-`{-~]*)")  # any sign but the apostrophe
STRIDE = 512
MIN_BITS = 16
_BLOCKS = ("shard int, first_token long, tokens long, doc_ids array<long>, n_tokens array<int>, "
           "checkpoints array<int>, payload binary")


class WordEncoder(dict):
    """Token ids of whole texts, each distinct word encoded by the tokenizer once.

    This suits tokenizers that drop white space: their ids for a text are those of its words in a
    row. Other tokenizers are noticed at the start and given whole texts.
    """

    def __init__(self, spec: str, end_id: int, most_words: int = 900_000, most_bytes: int = 64 << 20):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.end_id, self.most_words, self.most_bytes = end_id, most_words, most_bytes
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids(" ab,\n\tcd  e") == ids("ab,") + ids("cd") + ids("e") and not any(s.split()[1:] for s in self.special)
        self.folds_case = ids("ABC Def") == ids("abc def")
        self.mark = ids("\0") if self.by_word else []
        self.letters, self.closes = self._letter_words(json.loads(spec))
        self._reset()

    def _letter_words(self, spec: dict) -> tuple[Tokenizer | None, np.ndarray]:
        """The same vocabulary for words of a-z alone, without the steps that leave these as they are.

        Such words need no mark between them if the vocabulary tells the last token of a word.
        """
        suffix = spec["model"].get("end_of_word_suffix")
        closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if not (self.by_word and suffix):
            return None, closes
        closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        letters = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}))
        ids = lambda tokenizer, text: tokenizer.encode(text, add_special_tokens=False).ids
        sample = "a the abcxyz qqqzzz unbelievably"
        apart = all(ids(self.tokenizer, f"abc{s}") == ids(letters, "abc") + ids(self.tokenizer, s) for s in (",", "...", '!"', "-", "_", "#&"))
        return (letters if apart and ids(letters, sample) == ids(self.tokenizer, sample) else None), closes

    def _reset(self) -> None:
        self.clear()
        self.fresh: list[bytes] = []
        self[None] = 0
        self.ids = np.array([self.end_id], np.uint32)
        self.start, self.size = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.kept, self.used = [], 1  # ids not yet joined to the others, and the number of all
        self.bytes = 0  # size of all known words

    def __missing__(self, word: bytes) -> int:
        self.fresh.append(word)
        self[word] = number = len(self)
        return number

    def _learn(self) -> None:
        """Encode the new words. Letters with signs after them are put together from both parts."""
        first, letters, others, joined, parts = len(self.size), [], [], [], []
        for number, word in enumerate(self.fresh, first):  # grows as parts are looked up
            match = _LETTERS_AND_SIGNS.fullmatch(word) if self.letters else None
            if match and match[2]:
                joined.append(number)
                parts += [self[match[1]], self[match[2]]]
            else:
                (letters if match else others).append(number)
        more = np.zeros(len(self.fresh), np.int64)
        self.start, self.size = np.concatenate([self.start, more]), np.concatenate([self.size, more])
        for numbers, encode in ((letters, self._encode_letters), (others, self._encode_marked)):
            for i in range(0, len(numbers), 1000):
                some = numbers[i:i + 1000]
                self._keep(some, *encode([self.fresh[n - first].decode() for n in some]))
        self._keep(joined, self._ids_at(np.array(parts, np.int64)), self.size[parts].reshape(-1, 2).sum(1))
        self.bytes += sum(map(len, self.fresh))
        self.fresh = []

    def _keep(self, numbers: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.start[numbers] = self.used + np.cumsum(sizes) - sizes
        self.size[numbers] = sizes
        self.kept.append(ids)
        self.used += len(ids)

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)

    def _encode_marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many words in one text, told apart by a mark between them."""
        ids = np.array(self.tokenizer.encode_batch_fast([" \0 ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else ()
        if len(marks) == len(words) - 1:
            return np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1
        parts = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]  # a word holds the mark
        return np.fromiter(chain.from_iterable(parts), np.uint32), np.fromiter(map(len, parts), np.int64, len(parts))

    def _ids_at(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of known words end to end."""
        if self.kept:
            self.ids, self.kept = np.concatenate([self.ids, *self.kept]), []
        size = self.size[numbers]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.start[numbers] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each followed by the end id, and how many each text has."""
        if not self.by_word:
            parts = [e.ids + [self.end_id] for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(parts), np.uint32), np.fromiter(map(len, parts), np.int64, len(parts))
        if len(self) > self.most_words or self.bytes > self.most_bytes:
            self._reset()
        words, last = [], []
        for text in texts:
            low = text.lower()
            plain = self.folds_case and not any(s in low for s in self.special)
            words += (low if plain else text).split()
            words.append(None)
            last.append(len(words) - 1)
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.fresh:
            self._learn()
        return self._ids_at(at), np.diff(np.cumsum(self.size[at])[last], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(spec: str, end_id: int) -> WordEncoder:
    """The encoder of a tokenizer, kept for all tasks of a Python worker."""
    return WordEncoder(spec, end_id)


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, n_tokens, ids``: little-endian ids of 16 bits, or of 32 for larger vocabularies."""
    with open(tokenizer, encoding="utf-8") as file:
        text = file.read()
    wide = max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) > 1 << 16
    spec = docs.sparkSession.sparkContext.broadcast(text)

    def run(batches):
        encoder = word_encoder(spec.value, end_id)
        for batch in text_slices(batches):
            ids, sizes = encoder.encode(texts_of(batch))
            data = ids.astype("<u4" if wide else "<u2")
            cuts = np.concatenate([[0], np.cumsum(sizes) * data.itemsize])
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), raw.cast(pa.binary())], ["doc_id", "n_tokens", "ids"])
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch and the number of each document's, which tells the width of an id."""
    sizes = batch.column("n_tokens").to_numpy()
    raw = batch.column("ids").cast(pa.large_binary())
    cuts = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2], np.uint8)[cuts[0]:cuts[-1]]
    return data.view("<u2" if len(data) == 2 * sizes.sum() else "<u4"), sizes


def count_ids(encoded: DataFrame) -> dict[int, int]:
    """How often every id occurs in the corpus; one number per id of the vocabulary."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in text_slices(batches, "ids"):
            found = np.bincount(_ids_of(batch)[0])
            total, found = (found, total) if len(found) > len(total) else (total, found)
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token", "n"])
    sums = encoded.select("n_tokens", "ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {r["token"]: r["n"] for r in sums.collect()}


def code_lengths(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, int]:
    """Tokens in canonical order, the lengths of their codes, and the limit that holds for these.

    Package-merge: the cheapest code without a length above the limit. At every length the tokens
    are merged with pairs of the entries one bit longer; a token's length is the number of
    times it is among the entries needed.
    """
    tokens = np.array(sorted(counts), np.int64)
    n = len(tokens)
    limit = max(MIN_BITS, n.bit_length())
    if n < 2:
        return tokens, np.ones(n, np.int64), limit
    weight = np.array([counts[t] for t in tokens.tolist()], np.int64)
    order = np.argsort(weight, kind="stable")
    levels, entries = [], np.zeros(0, np.int64)
    for _ in range(limit):
        pairs = entries[:len(entries) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weight[order], pairs])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)
        entries = merged[rank]
    length, need = np.zeros(n, np.int64), 2 * n - 2
    for is_token in reversed(levels):
        chosen = int(is_token[:need].sum())
        length[order[:chosen]] += 1
        need = 2 * (need - chosen)
    canonical = np.lexsort([tokens, length])
    return tokens[canonical], length[canonical], limit


class Code(NamedTuple):
    """A canonical code as tables: by token for writing, by the next ``limit`` bits for reading."""

    tokens: np.ndarray
    lengths: np.ndarray
    limit: int

    def writing(self) -> tuple[np.ndarray, np.ndarray]:
        span = np.left_shift(1, self.limit - self.lengths)
        words = np.right_shift(np.cumsum(span) - span, self.limit - self.lengths)
        code, length = (np.zeros(int(self.tokens.max(initial=0)) + 1, np.int64) for _ in range(2))
        code[self.tokens], length[self.tokens] = words, self.lengths
        return code, length

    def reading(self) -> tuple[np.ndarray, np.ndarray]:
        span = np.left_shift(1, self.limit - self.lengths)
        pad = (0, (1 << self.limit) - int(span.sum()))
        return np.pad(np.repeat(self.tokens, span), pad).astype(np.uint32), np.pad(np.repeat(self.lengths, span), pad).astype(np.uint8)


def pack(ids: np.ndarray, sizes: np.ndarray, code: np.ndarray, length: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
    """The bits of every document and the bit offset of each ``STRIDE``-th token."""
    bits = length[ids]
    ends = np.cumsum(bits)
    first = np.cumsum(sizes) - sizes
    before = ends[first] - bits[first]
    used = -(-(ends[first + sizes - 1] - before) // 8)
    base = np.cumsum(used) - used
    at = ends - bits + np.repeat(8 * base - before, sizes)
    word, room = at >> 6, 64 - (at & 63) - bits
    value = code[ids].astype(np.uint64)
    inside = np.where(room >= 0, value << np.maximum(room, 0).astype(np.uint64), value >> np.maximum(-room, 0).astype(np.uint64))
    groups = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(int(used.sum()) // 8 + 2, np.uint64)
    out[word[groups]] = np.bitwise_or.reduceat(inside, groups)
    over = np.flatnonzero(room < 0)
    out[word[over] + 1] |= value[over] << (64 + room[over]).astype(np.uint64)
    raw = out.astype(">u8").tobytes()
    return [(raw[b:b + u], at[f:f + n:STRIDE] - 8 * b) for b, u, f, n in zip(base.tolist(), used.tolist(), first.tolist(), sizes.tolist())]


def unpack(payload: bytes, starts: np.ndarray, sizes: np.ndarray, token: np.ndarray, length: np.ndarray, limit: int) -> np.ndarray:
    """Decode runs of tokens side by side, given the bit offset and the number of tokens of each."""
    data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint64)
    window = np.zeros(len(data) - 7, np.uint64)  # the five bytes from each position on
    for i in range(5):
        window = window << np.uint64(8) | data[i:i + len(window)]
    order = np.argsort(-sizes, kind="stable")
    at, left = starts[order].astype(np.int64), sizes[order]
    out = np.zeros((int(sizes.max(initial=0)), len(sizes)), np.uint32)
    running = len(at)
    for step in range(len(out)):
        running = int(np.searchsorted(-left[:running], -step, "left"))
        now = at[:running]
        shift = (40 - limit - (now & 7)).astype(np.uint64)
        key = (window[now >> 3] >> shift & np.uint64((1 << limit) - 1)).astype(np.int64)
        out[step, :running] = token[key]
        at[:running] += length[key]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return out.T[back][np.arange(len(out)) < sizes[:, None]]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2, shard_tokens: int = 1 << 24) -> None:
    """Encode every whole text (null: empty), append ``end_id``, and write a new token file set.

    Texts are tokenized once. The ids are counted over the whole corpus for the code, packed, and
    only then moved to their place in the order of ``doc_id``; rows with equal ids stay side by side
    in no certain order, and rows without one come first. An empty table gives an empty set. ``path`` must not exist yet.
    """
    spark = docs.sparkSession
    encoded = materialize(token_ids(docs, tokenizer, end_id), "token-ids")
    counts = count_ids(encoded)
    code = Code(*code_lengths(counts))
    rows = [(-1, code.limit), *zip(code.tokens.tolist(), code.lengths.tolist())]
    spark.createDataFrame(rows, "token long, length long").coalesce(1).write.parquet(f"{path}/codes")
    shards = 1 + sum(counts.values()) // shard_tokens
    cuts = encoded.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    shared = spark.sparkContext.broadcast((code, np.array(cuts)))

    def packed(batches):
        (own, bounds) = shared.value
        tables = own.writing()
        for batch in text_slices(batches, "ids"):
            found = pack(*_ids_of(batch), *tables)
            shard = np.searchsorted(bounds, pc.fill_null(batch.column("doc_id"), -1 << 63).to_numpy(), "left")
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), batch.column("doc_id"), batch.column("n_tokens"),
                 pa.array([f[1] for f in found], pa.list_(pa.int64())), pa.array([f[0] for f in found], pa.binary())],
                ["shard", "doc_id", "n_tokens", "checkpoints", "payload"])
    parts = encoded.mapInArrow(packed, "shard int, doc_id long, n_tokens long, checkpoints array<long>, payload binary")
    ordered = parts.repartitionById(shards, F.col("shard")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def _blocks(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Join neighbouring documents to blocks of about ``most_bytes``; a longer document is a block."""
    first = 0
    for batch in text_slices(batches, "payload", most_bytes):
        payloads = batch.column("payload").to_pylist()
        sizes = batch.column("n_tokens").to_pylist()
        base = 8 * np.cumsum([0, *map(len, payloads)])
        checkpoints = np.concatenate([np.array(c) + b for c, b in zip(batch.column("checkpoints").to_pylist(), base)])
        row = {"shard": TaskContext.get().partitionId(), "first_token": first, "tokens": sum(sizes), "doc_ids": batch.column("doc_id").to_pylist(),
               "n_tokens": sizes, "checkpoints": checkpoints.tolist(), "payload": b"".join(payloads)}
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))
        first += sum(sizes)


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a token file set.

    ``start`` is the number of ids before the document. ``ids`` are little-endian 32-bit integers;
    with ``digest`` their CRC-32 comes instead, as ``ids_crc32``.
    """
    codes = spark.read.parquet(f"{path}/codes").orderBy("length", "token").collect()
    limit = next(r["length"] for r in codes if r["token"] == -1)
    lengths = [(r["token"], r["length"]) for r in codes if r["token"] >= 0]
    code = spark.sparkContext.broadcast(Code(*np.array(lengths, np.int64).reshape(-1, 2).T, limit))
    name, kind, arrow = ("ids_crc32", "long", pa.int64()) if digest else ("ids", "binary", pa.binary())

    def run(batches):
        tables = code.value.reading()
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["n_tokens"], np.int64)
                runs = -(-n // STRIDE)
                sizes = np.full(int(runs.sum()), STRIDE)
                sizes[np.cumsum(runs) - 1] = n - (runs - 1) * STRIDE
                ids = unpack(row["payload"], np.array(row["checkpoints"]), sizes, *tables, code.value.limit).astype("<u4")
                ends = np.cumsum(n)
                texts = [ids[e - k:e].tobytes() for e, k in zip(ends.tolist(), n.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(n), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["first_token"] + ends - n, pa.int64()), pa.array(n, pa.int64()),
                     pa.array(map(zlib.crc32, texts) if digest else texts, arrow)], ["shard", "doc_id", "at", "n_tokens", name])
    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # one row per file
    decoded = blocks.mapInArrow(run, f"shard int, doc_id long, at long, n_tokens long, {name} {kind}")
    return decoded.join(shards, "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", name)


def encode_corpus(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write ``docs`` as token files below the shared folder, read them back and return a digest."""
    path = f"{shared_dir(docs.sparkSession)}/fleethealth-llm/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_files(docs.sparkSession, path, digest=True)


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read from the files written for it."""
    return encode_corpus(read_documents(spark, data_dir))
