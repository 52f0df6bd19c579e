"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchbook.sources.schemas import LEGACY_SCHEMAS, SOURCE_SCHEMAS


def scan_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read one Parquet table with an explicit schema.

    With a schema nothing is inferred, so column pruning and filter pushdown reach
    the Parquet scan and a month key stays text.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Sources:
    """The tables of one data set folder, each read lazily with its declared schema.

    ``Sources(spark, root).table("appln")`` reads ``<root>/appln.parquet``.  A table
    can also be supplied directly (``overrides``), which is how tests feed small
    hand-built frames through the same operators.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._supplied = set(self._frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no folder given and no frame supplied for table {name!r}")
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.path(name), (SOURCE_SCHEMAS | LEGACY_SCHEMAS).get(name))
        return self._frames[name]

    def files(self, name: str) -> list[str]:
        """The files that hold the table; none if it was supplied as a frame."""
        if name in self._supplied:
            return []
        jvm = self.spark._jvm
        return [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString()
                for f in self.table(name).inputFiles()]

    def exists(self, name: str) -> bool:
        if name in self._frames:
            return True
        if self.root is None:
            return False
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return bool(fs.exists(jvm_path))

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy of these sources with one table replaced."""
        frames = dict(self._frames)
        frames[name] = df
        return Sources(self.spark, self.root, frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
