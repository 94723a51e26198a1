"""A folder of Parquet tables with atomic replacement, and delimited-text exports.

Plain Parquet has no transactions. Each table here is a folder of numbered snapshots, and
each snapshot a folder of segments: ``<root>/<table>/v=00000003/s=00000``. Spark writes the
``_SUCCESS`` marker only when a write job commits, so readers take the newest snapshot
whose first segment committed, and of it only the committed segments:

* a replacement writes the next snapshot and becomes visible all at once; a failed write
  leaves the previous snapshot in charge;
* an append writes one more segment of the current snapshot, visible when it commits;
* replacing the rows with one value of a column writes only the new rows, as a segment below a
  folder named for the value (``v=00000003/model_id=99/s=00002``). Readers take it in place of
  the rows with that value in earlier segments.

Reads name the committed segments explicitly, so a DataFrame read before an append never
shares its file listing with one read after it. Old snapshots are kept; removing them is
left to the storage's own retention rules.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = "v="
_SEGMENT = "s="


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbered(spark: SparkSession, path: str, prefix: str, last_part: str = "") -> list[tuple[int, bool]]:
    """(number, committed) of the child folders ``<prefix><number>`` of ``path``.

    A folder that several jobs write parts of is committed when its ``last_part`` is."""
    fs, folder = hadoop_path(spark, path)
    if not fs.exists(folder):
        return []
    out = []
    for status in fs.listStatus(folder):
        child = status.getPath()
        label = child.getName()
        if status.isDirectory() and label.startswith(prefix) and label[len(prefix):].isdigit():
            out.append((int(label[len(prefix):]), bool(fs.exists(child.suffix(f"/{last_part}/_SUCCESS" if last_part else "/_SUCCESS")))))
    return sorted(out)


def next_version_path(spark: SparkSession, folder: str) -> str:
    """A new, never used ``<folder>/v=<n>`` one above every existing version."""
    taken = [n for n, _ in _numbered(spark, folder, _VERSION)]
    return f"{folder.rstrip('/')}/{_VERSION}{max(taken, default=0) + 1:08d}"


def latest_version_path(spark: SparkSession, folder: str, last_part: str = "") -> str:
    """The newest committed ``<folder>/v=<n>``."""
    committed = [n for n, ok in _numbered(spark, folder, _VERSION, last_part) if ok]
    if not committed:
        raise FileNotFoundError(f"no committed version in {folder}")
    return f"{folder.rstrip('/')}/{_VERSION}{committed[-1]:08d}"


class TableStore:
    """Named tables below ``root``, each replaced as a whole or appended to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbered(self, path: str, prefix: str) -> list[tuple[int, bool]]:
        return _numbered(self.spark, path, prefix)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{_VERSION}{version:08d}"

    def _current_version(self, name: str) -> int | None:
        committed = [v for v, _ in self._numbered(f"{self.root}/{name}", _VERSION)
                     if (0, True) in self._numbered(self._version_path(name, v), _SEGMENT)]
        return committed[-1] if committed else None

    # -- public API ------------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self._current_version(name) is not None

    def segment_paths(self, name: str) -> list[str]:
        """Committed segment folders of the table's current snapshot."""
        version = self._current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed snapshot in {self.root}")
        base = self._version_path(name, version)
        return [f"{base}/{_SEGMENT}{n:05d}" for n, ok in self._numbered(base, _SEGMENT) if ok]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        paths = self.segment_paths(name)
        base = paths[0].rsplit("/", 1)[0]
        newest = {part: n for part, n, ok in self._parts(base) if ok}
        if not newest:
            return reader.parquet(*paths)
        frames = [reader.parquet(f"{base}/{part}/{_SEGMENT}{n:05d}") for part, n in newest.items()]
        by_replaced = defaultdict(list)
        for path in paths:
            number = int(path.rsplit(_SEGMENT, 1)[1])
            by_replaced[tuple(part for part, n in newest.items() if n > number)].append(path)
        for replaced, members in by_replaced.items():
            rows = reader.parquet(*members)
            for part in replaced:
                column, value = part.split("=")
                rows = rows.filter(~F.col(column).eqNullSafe(F.lit(int(value))))
            frames.append(rows)
        return reduce(DataFrame.unionByName, frames)

    def _parts(self, base: str) -> list[tuple[str, int, bool]]:
        """(``<column>=<value>``, segment number, committed) of the replaced parts of a snapshot."""
        fs, folder = hadoop_path(self.spark, base)
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        return [(part, n, ok) for part in names if "=" in part and not part.startswith(_SEGMENT)
                for n, ok in self._numbered(f"{base}/{part}", _SEGMENT)]

    def _next_segment(self, base: str) -> str:
        taken = [n for n, _ in self._numbered(base, _SEGMENT)] + [n for _, n, _ in self._parts(base)]
        return f"{_SEGMENT}{max(taken) + 1:05d}"

    def replace_part(self, name: str, column: str, value: int, df: DataFrame) -> None:
        """Replace the rows whose ``column`` is ``value`` by ``df``; other rows are not written again."""
        base = self.segment_paths(name)[0].rsplit("/", 1)[0]
        df.write.mode("errorifexists").parquet(f"{base}/{column}={value}/{self._next_segment(base)}")

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's next snapshot; readers switch when it commits.

        The input may be read from the current snapshot: it is never overwritten. With
        ``partition_by`` the snapshot is laid out in Hive-style partition folders, which
        reads discover and prune.
        """
        taken = [v for v, _ in self._numbered(f"{self.root}/{name}", _VERSION)]
        path = f"{self._version_path(name, max(taken, default=0) + 1)}/{_SEGMENT}{0:05d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def create_if_absent(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` only when the table has no committed snapshot. True if written."""
        if self.exists(name):
            return False
        self.replace(name, df)
        return True

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows as a new segment of the current snapshot (creating the table if absent)."""
        version = self._current_version(name)
        if version is None:
            self.replace(name, df)
            return
        base = self._version_path(name, version)
        df.write.mode("errorifexists").parquet(f"{base}/{self._next_segment(base)}")


_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Text is exported exactly as stored: no trimming, microsecond times, quoted line breaks,
# and NULL written as \N so that it stays distinct from empty text.
_TEXT_OPTIONS = {"header": True, "timestampNTZFormat": _TS_FORMAT, "nullValue": "\\N",
                 "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_delimited(df: DataFrame, folder: str, order: list | None = None, sep: str = ",") -> str:
    """Write one delimited text file set with a header row as the folder's next version.

    Earlier exports are kept and superseded: :func:`read_delimited` returns the newest
    committed one. With ``order`` the rows are range-partitioned and sorted first, so part
    files follow each other in that order and no single task holds the whole export.
    Returns the folder written.
    """
    path = next_version_path(df.sparkSession, folder)
    if order:
        df = df.orderBy(*order)
    df.write.mode("errorifexists").options(**_TEXT_OPTIONS).option("sep", sep).csv(path)
    return path


def read_delimited(spark: SparkSession, folder: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read back the newest export written by :func:`export_delimited` with a fixed schema."""
    return (spark.read.schema(schema).options(**_TEXT_OPTIONS).option("sep", sep)
            .option("multiLine", True).csv(latest_version_path(spark, folder)))


class BatchLog:
    """Output of a stream's micro-batches, one committed folder per batch id.

    A batch writes to a fresh attempt folder ``b=<batch id>/a=<n>``; a replayed batch whose
    earlier attempt committed writes nothing, so replays after a restart neither repeat nor
    delete rows. Readers take the first committed attempt of every batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batch(self, batch_id: int) -> str:
        return f"{self.root}/b={batch_id:010d}"

    def committed(self, batch_id: int) -> str | None:
        done = [n for n, ok in _numbered(self.spark, self._batch(batch_id), "a=") if ok]
        return f"{self._batch(batch_id)}/a={done[0]:04d}" if done else None

    def write(self, batch_id: int, df: DataFrame, partition_by: tuple[str, ...] = ()) -> bool:
        """Write the batch unless an earlier attempt committed. True if written."""
        if self.committed(batch_id) is not None:
            return False
        taken = [n for n, _ in _numbered(self.spark, self._batch(batch_id), "a=")]
        path = f"{self._batch(batch_id)}/a={max(taken, default=0) + 1:04d}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return True

    def paths(self, before: int | None = None) -> list[str]:
        """Committed folders of all batches (or of batches below ``before``)."""
        out = []
        for batch_id, _ in _numbered(self.spark, self.root, "b="):
            if before is not None and batch_id >= before:
                continue
            path = self.committed(batch_id)
            if path:
                out.append(path)
        return out

    def newest_parts(self, schema: str, column: str, before: int | None = None) -> DataFrame | None:
        """For a log whose batches write whole parts (folders ``<column>=<value>``) anew: the last
        version of every part."""
        newest = {}
        for path in self.paths(before):
            fs, folder = hadoop_path(self.spark, path)
            names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
            newest.update({name: path for name in names if name.startswith(f"{column}=")})
        if not newest:
            return None
        frames = [self.spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{n}" for n, p in newest.items() if p == path])
                  for path in dict.fromkeys(newest.values())]
        return reduce(DataFrame.unionByName, frames)

    def read(self, schema: StructType, before: int | None = None) -> DataFrame | None:
        paths = self.paths(before)
        if not paths:
            return None
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths).drop("b", "a")
