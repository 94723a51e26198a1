"""Readers for the fleet tables kept as one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import FLEET_SCHEMAS
from .store import hadoop_path


def table_path(data_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """``<data_dir>/<name>.parquet``, or ``<data_dir>/<name>`` when only that exists.

    With a session, paths are looked up in whatever store they name, else on the local disk.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"

    def exists(p: str) -> bool:
        if spark is None:
            return os.path.exists(p)
        fs, found = hadoop_path(spark, p)
        return bool(fs.exists(found))
    return path[:-8] if not exists(path) and exists(path[:-8]) else path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one fleet table with its fixed schema."""
    return spark.read.schema(FLEET_SCHEMAS[name]).parquet(table_path(data_dir, name, spark))


def table_state(spark: SparkSession, data_dir: str, name: str) -> tuple[int, int, int]:
    """Files, bytes and, for a table in a single file, its time. Changes when rows are added."""
    fs, path = hadoop_path(spark, table_path(data_dir, name, spark))
    if not fs.exists(path):
        return 0, 0, 0
    content, status = fs.getContentSummary(path), fs.getFileStatus(path)
    return content.getFileCount(), content.getLength(), 0 if status.isDirectory() else status.getModificationTime()


class Fleet:
    """The tables of one data folder as they are now: ``Fleet(spark, d).components``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FLEET_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def register_views(self) -> None:
        """Expose every table as a temporary view for ``spark.sql``."""
        for name in FLEET_SCHEMAS:
            getattr(self, name).createOrReplaceTempView(name)

    def sql(self, query: str, args: dict | list | None = None) -> DataFrame:
        """Run a parameterised SELECT over the fleet tables (named ``:p`` or ``?`` markers).

        Values travel as parameters, never spliced into the text.
        """
        self.register_views()
        return self.spark.sql(query, args=args)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """A table or view by name; a name that does not exist gives an empty result without columns."""
    return spark.table(name) if spark.catalog.tableExists(name) else spark.createDataFrame([], "")
