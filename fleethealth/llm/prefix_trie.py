"""The tree of shared beginnings of conversations.

Conversations are sorted by their turns, so that those with a common beginning lie side by side. The
number of turns that neighbours share are the edges of a forest: taken from the deepest to the
shallowest, each merges two groups of conversations at the node where they part. Sorted rows are cut
into blocks, each built on its own. Only nodes on the paths of a block's first and last conversation
can go on in other blocks; these paths, with what the block knows of them, are all that the next
round merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .common import materialize

_TURN = 16  # bytes of a turn's digest
_BLOCK = 10_000  # conversations merged at a time
_PART = "depth int, conv_id long, end_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"
_PATH = f"key binary, chars array<int>, parts array<struct<{_PART}>>"
_NODE = f"{_PART}, parent_conv_id long, name binary, parent binary"
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "end_conv_id"]


def conversation_paths(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """``conv_id, key, chars``: the digests of each conversation's turns in order, and their lengths.

    Null roles and texts count as empty. Turns without a number come first; turns with equal numbers
    follow in the order of their digests. 20 bytes a turn are gathered here, never its text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * _TURN))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").alias("turn"), digest.alias("digest"), F.length(text).alias("chars")).alias("t"))
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.digest", "")).alias("key"), F.col("t.chars").alias("chars"))
    if without_turns is None:
        return paths
    bare = without_turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return paths.union(bare.join(paths, "conv_id", "left_anti").select("conv_id", F.unhex(F.lit("")), F.array().cast("array<int>")))


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two conversations have in common at their start."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * _TURN:middle * _TURN] == b[low * _TURN:middle * _TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def _names(key: bytes) -> list[bytes]:
    """A name for every node on a path: the digest of the turns that lead to it."""
    running, names = md5(), []
    for end in range(0, len(key) + 1, _TURN):
        names.append(running.digest())
        running.update(key[end:end + _TURN])
    return names


def _joined(old: dict | None, new: dict) -> dict:
    """What two groups know of one node: smallest ids, and sums."""
    if old is None:
        return new
    ids = {k: min((i for i in (old[k], new[k]) if i is not None), default=None) for k in ("conv_id", "end_conv_id")}
    return {k: old[k] + new[k] for k in ("n_convs", "n_children", "n_leaves", "saved_chars")} | ids | {"depth": new["depth"]}


class Forest:
    """Groups of neighbouring conversations, merged from the deepest shared turns to the root.

    ``paths`` are sorted and distinct. Their ``parts`` hold what is known of the nodes on them: the
    conversations that end there and, after the first round, the finished subtrees below. Results are
    ``nodes``, finished, and ``open``, the paths at the edges with the parts known of them.
    """

    def __init__(self, paths: list[dict], first_round: bool, last_round: bool):
        n = len(paths)
        self.paths, self.nodes, self.open = paths, [], {} if last_round else {i: [] for i in (0, n - 1)}
        self.names = {i: _names(paths[i]["key"]) for i in (self.open if first_round else range(n))}
        self.group, self.first, self.last = list(range(n)), list(range(n)), list(range(n))
        self.depth = [len(p["key"]) // _TURN for p in paths]
        self.known = [{part["depth"]: part for part in p["parts"]} for p in paths]
        self.children: list[list[dict]] = [[] for _ in paths]  # finished nodes that wait for their parent's id
        shared = [_shared(a["key"], b["key"]) for a, b in zip(paths, paths[1:])]
        for i in sorted(range(n - 1), key=shared.__getitem__, reverse=True):
            self._merge(self._find(i), self._find(i + 1), shared[i])
        root = self._find(0)
        self._finish(root, -1)
        self.nodes += self.children[root]

    def _find(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def _merge(self, left: int, right: int, depth: int) -> None:
        """Join two neighbouring groups at the node where they part."""
        self._finish(left, depth)
        self._finish(right, depth)
        span = self.first[left], self.last[right]
        size = lambda group: len(self.known[group]) + len(self.children[group])
        into, other = (left, right) if size(left) >= size(right) else (right, left)
        self.group[other] = into
        self.first[into], self.last[into] = span
        for at, part in self.known[other].items():
            self.known[into][at] = _joined(self.known[into].get(at), part)
        self.children[into] += self.children[other]
        self.known[other], self.children[other] = {}, []

    def _finish(self, group: int, depth: int) -> None:
        """Finish the nodes on top of a group that lie deeper than ``depth``."""
        first, last = self.first[group], self.last[group]
        edge = first if first in self.open else last if last in self.open else None
        for at in range(self.depth[group], depth, -1):
            node = self.known[group].pop(at, None)
            if edge is not None:  # this node and those above may go on in a neighbouring block
                self.nodes += [child | {"parent": self.names[edge][at]} for child in self.children[group]]
                self.open[edge] += [node] if node else []
                self.children[group] = []
                continue
            node["n_leaves"] += node["n_children"] == 0
            node["saved_chars"] += (node["n_convs"] - 1) * self.paths[first]["chars"][at - 1] if at else 0
            self.nodes += [child | {"parent_conv_id": node["conv_id"]} for child in self.children[group]]
            self.children[group] = [node | {"name": self.names[first][at] if first in self.names else None}]
            if at:
                self.known[group][at - 1] = _joined(self.known[group].get(at - 1), node | {"depth": at - 1, "end_conv_id": None, "n_children": 1})
        self.depth[group] = min(self.depth[group], depth)


def _merge_round(paths: DataFrame, left: int, first_round: bool, last_round: bool) -> DataFrame:
    """``node`` or ``path`` in every row: finished nodes, and the paths that the next round merges."""
    schema = f"node struct<{_NODE}>, path struct<{_PATH}>"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[dict] = []
        for batch in batches:
            block += batch.to_pylist()
            if len(block) >= _BLOCK and not last_round:
                yield result(block)
                block = []
        if block:
            yield result(block)

    def result(block: list[dict]) -> pa.RecordBatch:
        forest = Forest(block, first_round, last_round)
        rows = [{"node": node} for node in forest.nodes]
        rows += [{"path": forest.paths[i] | {"parts": parts}} for i, parts in forest.open.items()]
        return pa.RecordBatch.from_pylist(rows, schema=arrow)
    if last_round:
        ordered = paths.coalesce(1)
    elif first_round:
        ordered = paths.repartitionByRange("key")
    else:
        ordered = paths.repartitionByRange(1 + left // (2 * _BLOCK), "key")
    return materialize(ordered.sortWithinPartitions("key").mapInArrow(run, schema), "prefix-trie")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the tree of all beginnings of the conversations in ``paths``.

    Every distinct sequence of first turns is a node, the empty one included. A node is named by
    ``conv_id``, the smallest conversation that begins with it, and ``depth``, its number of turns.
    ``parent_conv_id`` names its parent. ``n_convs`` conversations begin with it. ``n_children`` nodes
    follow it, and ``n_leaves`` nodes below it, or it itself, have none. ``saved_chars`` are the
    characters that its subtree spares by storing shared turns once. ``end_conv_id`` is the smallest
    conversation that ends at it, or null. An empty table has no nodes.

    Equal conversations are counted before anything is sorted. Each round leaves two paths of every
    block of 10,000; once that few are left, one task merges them.
    """
    part = F.struct(F.size("chars").alias("depth"), F.col("conv_id"), F.col("conv_id").alias("end_conv_id"), "n_convs",
                    *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_chars")])
    rest = materialize(paths.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"))
                       .select("key", "chars", F.array(part).alias("parts")), "conversation-paths")
    rounds, last_round = [], False
    while not last_round:
        left = rest.count()
        last_round = bool(rounds) and left <= _BLOCK
        rounds.append(_merge_round(rest, left, not rounds, last_round))
        rest = rounds[-1].where("path is not null").select("path.*")
    nodes = reduce(DataFrame.union, [r.where("node is not null").select("node.*") for r in rounds])
    later = reduce(DataFrame.union, [r.where("node.name is not null").select("node.name", "node.conv_id") for r in rounds[1:]])
    parents = later.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_id"))
    waiting = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("parent_id"))
    return nodes.where("parent is null").select(_COLUMNS).union(waiting.select(_COLUMNS))


def equal_conversations(paths: DataFrame) -> DataFrame:
    """``end_conv_id, ends_sha256``: each group of equal conversations, by its smallest id, with the
    SHA-256 of all its ids in ascending order, joined by commas.

    Ids are first joined in ranges of 4096, so that even a group with a third of all conversations
    passes its task as a stream of few rows.
    """
    ranges = (paths.groupBy(F.md5("key").alias("path"), F.shiftright("conv_id", 12).alias("range"))
              .agg(F.min("conv_id").alias("least"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = digest = least = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["path"] == path:
                    digest.update(b",")
                else:
                    done += [(least, digest.hexdigest())] if path else []
                    path, digest, least = row["path"], sha256(), row["least"]
                digest.update(row["ids"].encode())
            yield result(done)
        if path:
            yield result([(least, digest.hexdigest())])

    def result(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                          ["end_conv_id", "ends_sha256"])
    return ranges.repartition("path").sortWithinPartitions("path", "range").mapInArrow(run, "end_conv_id long, ends_sha256 string")


def shared_beginnings(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that end at each."""
    paths = materialize(conversation_paths(turns, without_turns), "conversations")
    nodes = materialize(prefix_trie(paths), "prefix-nodes")
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
               F.col("saved_chars").alias("saved_tokens"), "ends_sha256"]
    none = nodes.where("end_conv_id is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return (nodes.where("end_conv_id is not null").join(equal_conversations(paths), "end_conv_id").select(columns).union(none.select(columns)))
