"""Exact token counts by a finite-state machine compiled from a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents, text_slices, texts_of

_WHITE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level BPE vocabularies of this family cut a text before merging.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
#: White space after other text: no piece reaches across the start of it.
_FIRST_BREAK, _LAST_BREAK = (regex.compile(rf"{flag}(?<=[^{_WHITE}])[{_WHITE}]") for flag in ("", "(?r)"))
#: Longer words are counted anew each time, so that the words kept have a bounded size.
_LONGEST_KEPT = 64


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class CountingMachine(dict):
    """A deterministic transducer whose transitions carry the change in the number of tokens.

    After each byte of a piece, the last token of the text so far is settled by two facts: which
    token ends here, and which token ended where it began. A state therefore holds, for every
    position where a longer token could still begin, the place in the token tree reached since,
    the token that ended there and the number of tokens up to it, relative to now. There are
    finitely many states; they and their transitions are compiled when a text first needs them.

    As a dict, it maps each word seen after a space to its count, so that a frequent word follows its
    path through the machine once. Memory is bounded by ``most_words``.
    """

    def __init__(self, spec: str, most_words: int = 500_000):
        super().__init__()
        data = json.loads(spec)
        symbols = byte_symbols()
        raw = lambda token: bytes(symbols[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in reversed(list(enumerate(pairs)))}
        self.special = [t["content"] for t in data["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.children: list[dict[int, int]] = [{}]
        self.token: list[bytes | None] = [None]
        for token in {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}:
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][byte]
            self.token[node] = token
        self.follows: dict[tuple[bytes | None, bytes], bool] = {}
        self.states: list[tuple] = [((0, None, 0),)]
        self.number = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.known: dict[str, int] = {}
        self.most_words = most_words

    def merged(self, text: bytes) -> list[bytes]:
        """Merge the adjacent pair of the lowest rank until no pair is left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, last: bytes | None, token: bytes) -> bool:
        key = (last, token)
        if key not in self.follows:
            self.follows[key] = self.merged((last or b"") + token) == [t for t in key if t]
        return self.follows[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        going, ended = [], None
        for node, last, count in self.states[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            going.append((node, last, count))
            token = self.token[node]
            if ended is None and token and self._may_follow(last, token):
                ended = (token, count + 1)
        token, change = ended
        after = tuple((n, t, c - change) for n, t, c in going if self.children[n]) + ((0, token, 0),)
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        self.moves[state << 8 | byte] = move = (self.number[after], change)
        return move

    def run(self, piece: str) -> int:
        """Feed one piece to the machine from its start state and add up the changes."""
        total = self.known.get(piece)
        if total is None:
            state = total = 0
            for byte in piece.encode():
                state, change = self.moves.get(state << 8 | byte) or self._compile(state, byte)
                total += change
            if len(self.known) < self.most_words and len(piece) <= _LONGEST_KEPT:
                self.known[piece] = total
            if len(self.states) > self.most_words:
                self.states, self.number, self.moves = self.states[:1], {self.states[0]: 0}, {}
        return total

    def __missing__(self, word: str) -> int:
        total = sum(map(self.run, PIECES.findall(" " + word)))
        if len(self) < self.most_words and len(word) <= _LONGEST_KEPT:
            self[word] = total
        return total

    def pieces(self, text: str) -> int:
        """Tokens of a text without special tokens.

        A piece starts at every space, unless the space stands inside longer white space.
        """
        if _INNER_SPACE.search(text):
            return sum(map(self.run, PIECES.findall(text)))
        first, *words = text.split(" ")
        return sum(map(self.run, PIECES.findall(first))) + sum(map(self.__getitem__, words))

    def plain(self, text: str) -> list[str]:
        """The parts of a text between special tokens."""
        return self.specials.split(text) if any(s in text for s in self.special) else [text]

    def cut(self, text: str, size: int) -> list[str]:
        """Chunks of ``size`` characters; a cut inside a special token moves to its start."""
        cuts = set(range(size, len(text), size))
        for token in self.specials.finditer(text) if any(s in text for s in self.special) else ():
            inside = range(token.start() // size * size + size, token.end(), size)
            if inside:
                cuts.difference_update(inside)
                cuts.add(token.start())
        return [text[a:b] for a, b in pairwise([0, *sorted(cuts - {0}), len(text)])]


@lru_cache(maxsize=1)
def counting_machine(spec: str) -> CountingMachine:
    """The machine of a vocabulary, compiled once for all tasks of a Python worker."""
    return CountingMachine(spec)


class ChunkMap(NamedTuple):
    """What a chunk does to the machine, whatever its state at the chunk's start.

    ``head`` is the text up to the first place where the machine always returns to its start state;
    its count depends on the state before. From there on the count is fixed, up to ``tail``, which
    determines the state at the end. Without such a place, ``count`` is None and all is head.
    Special tokens are such places and count as one each.
    """

    head: str
    count: int | None
    tail: str


def chunk_map(machine: CountingMachine, text: str) -> ChunkMap:
    plain = machine.plain(text)
    first, last = _FIRST_BREAK.search(plain[0]), _LAST_BREAK.search(plain[-1])
    if len(plain) == 1:
        if not first:
            return ChunkMap(text, None, "")
        return ChunkMap(text[:first.start()], machine.pieces(text[first.start():last.start()]), text[last.start():])
    head = first.start() if first else len(plain[0])
    tail = last.start() if last else 0
    between = [plain[0][head:], *plain[1:-1], plain[-1][:tail]]
    return ChunkMap(plain[0][:head], len(plain) - 1 + sum(map(machine.pieces, between)), plain[-1][tail:])


def compose(machine: CountingMachine, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The map of two neighbouring chunks; composition is associative."""
    if a.count is None or b.count is None:
        joined = chunk_map(machine, a.tail + b.head if a.count is not None else a.head + b.head)
        if a.count is not None:
            return a._replace(tail=a.tail + b.head) if joined.count is None else ChunkMap(
                a.head, a.count + machine.pieces(joined.head) + joined.count, joined.tail)
        if b.count is None:
            return joined
        return b._replace(head=a.head + b.head) if joined.count is None else ChunkMap(
            joined.head, joined.count + machine.pieces(joined.tail) + b.count, b.tail)
    return ChunkMap(a.head, a.count + machine.pieces(a.tail + b.head) + b.count, b.tail)


def scan(machine: CountingMachine, maps: list[ChunkMap]) -> ChunkMap:
    """Compose neighbours pairwise, in about log2(n) passes."""
    while len(maps) > 1:
        maps = [reduce(lambda a, b: compose(machine, a, b), maps[i:i + 2]) for i in range(0, len(maps), 2)]
    return maps[0]


def finish(machine: CountingMachine, whole: ChunkMap) -> int:
    return machine.pieces(whole.head) + (whole.count or 0) + machine.pieces(whole.tail)


def token_counts(docs: DataFrame, vocabulary: str, chunk: int = 1 << 16) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row's whole text; null counts as empty.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers`` library on Spark's
    driver. Counts equal that library's, without begin, end or added special tokens.

    Texts are cut into chunks of ``chunk`` characters. The first chunk of a text is mapped where the
    text is read, later ones are dealt over all tasks, so that a very long text keeps no task busy
    alone. Only chunk maps, a few words each, are then brought together by text and composed.
    Rows are told apart by their place in the input, so equal rows and missing ids are counted too;
    ``docs`` must give its rows in the same order when a lost task reads them again, as files do.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    mapped = pa.struct([("head", pa.string()), ("count", pa.int64()), ("tail", pa.string())])

    def read(batches):
        machine = counting_machine(spec.value)
        for batch in text_slices(batches):
            texts = texts_of(batch)
            chunks = [machine.cut(t.decode(), chunk) for t in texts]
            owner = pa.array([i for i, own in enumerate(chunks) for _ in own], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(owner), batch.column("doc_id").take(owner), pa.array(map(len, texts), pa.int64()).take(owner),
                 pa.array([n for own in chunks for n in range(len(own))], pa.int32()),
                 pa.array([t if n else None for own in chunks for n, t in enumerate(own)], pa.string()),
                 pa.array([None if n else chunk_map(machine, t)._asdict() for own in chunks for n, t in enumerate(own)], mapped)],
                ["row", "doc_id", "n_bytes", "position", "text", "map"])

    def map_others(batches):
        machine = counting_machine(spec.value)
        for batch in text_slices(batches):
            maps = [known if text is None else chunk_map(machine, text)._asdict()
                    for text, known in zip(batch.column("text").to_pylist(), batch.column("map").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(maps, mapped)], ["row", "doc_id", "n_bytes", "position", "map"])

    def put_together(batches):
        machine = counting_machine(spec.value)
        for batch in batches:
            totals = [finish(machine, scan(machine, [ChunkMap(**m["map"]) for m in maps])) for maps in batch.column("maps").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kinds = "row long, doc_id long, n_bytes long, position int"
    kept = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    chunks = kept.mapInArrow(read, f"{kinds}, text string, map struct<head: string, count: long, tail: string>")
    maps = chunks.repartition("row", "position").mapInArrow(map_others, f"{kinds}, map struct<head: string, count: long, tail: string>")
    whole = maps.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.min("n_bytes").alias("n_bytes"),
                                    F.sort_array(F.collect_list(F.struct("position", "map"))).alias("maps"))
    return whole.select("doc_id", "n_bytes", "maps").mapInArrow(put_together, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    counts = token_counts(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
