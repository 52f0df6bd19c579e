"""Stored tables partitioned by month (and batch), with atomic commits on plain Parquet.

Each write goes to a new version folder laid out for Spark's partition discovery
(``<root>/v=<id>/recon_month=M/batch_run_id=B/part-*.parquet``); one scan reads
any number of them.  A commit is a small JSON manifest under ``<root>/_commits/``
naming, for every live (month, batch) partition, the folders that hold its rows; the commit with the
highest number is the table.  Commit files are created exclusively, so two
writers cannot both publish the same commit number.

This gives all-or-nothing publishing (a failed job or gate leaves no commit),
idempotent month replacement (the month's entries are swapped, and an empty
input leaves the month empty), batch rollback without rewriting other data, and
reading the month being replaced while the new version is written.  Nothing is
deleted: superseded folders simply stop being referenced.

Where a run changes few columns of stored rows, only these columns are written, as amendments that
are joined to the rows when they are read.  A table can also begin as a view of another table's files,
so that changing few columns of it takes no copy of the rest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchbook.session import join_path

_COMMITS = "_commits"
_AMENDED = "amended:"  # before the keys of partitions of amendments
_LINKED = "linked:"  # the entry that names files of another table


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def _write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file that must not exist yet (raises if it does).

    The text is written under another name first, so a crash leaves no half-written file.
    """
    fs, p = _fs(spark, path)
    draft = p.suffix(f".{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(draft, p):
        raise FileExistsError(path)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    try:
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
    finally:
        reader.close()
    return "\n".join(lines)


class PartitionedTable:
    """A Parquet table partitioned by ``partition_cols`` with manifest commits."""

    def __init__(self, spark: SparkSession, root: str, schema: str,
                 partition_cols: Sequence[str] = ("recon_month", "batch_run_id"),
                 row_key: Sequence[str] = (), changing: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = tuple(partition_cols)
        self.row_key = [*partition_cols, *row_key]  # names one row, so that it can be amended
        self._changing = changing

    # -- manifest ------------------------------------------------------------------
    def _commit_dir(self) -> str:
        return join_path(self.root, _COMMITS)

    def version(self) -> int:
        names = [n for n in _list_files(self.spark, self._commit_dir()) if n.endswith(".json")]
        return max((int(n[:-5]) for n in names), default=0)

    def manifest(self, version: int | None = None) -> dict[str, list[str]]:
        """Live partitions: ``"M/B"`` keys to the version folders holding their rows."""
        v = self.version() if version is None else version
        if v == 0:
            return {}
        text = _read_text(self.spark, join_path(self._commit_dir(), f"{v:020d}.json"))
        return json.loads(text)["partitions"]

    def _commit(self, partitions: dict[str, list[str]], base_version: int, note: str) -> int:
        new = base_version + 1
        body = json.dumps({"version": new, "note": note, "partitions": partitions}, sort_keys=True)
        _write_new_text(self.spark, join_path(self._commit_dir(), f"{new:020d}.json"), body)
        return new

    # -- reading -------------------------------------------------------------------
    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def read(self, partitions: dict[str, list[str]] | None = None,
             version: int | None = None) -> DataFrame:
        """The live rows (or those of a given manifest or version), with the declared types."""
        parts = self.manifest(version) if partitions is None else partitions
        amended = _amendments(parts)
        if not amended:
            return self._rows(parts)
        months = {k.split("/")[0] for k in amended}
        of_months = F.coalesce(F.col(self.partition_cols[0]).isin(sorted(months)), F.lit(False))
        older, others = ({k: f for k, f in parts.items() if k == _LINKED or (k in amended) == hit}
                         for hit in (True, False))
        newer = self._scan(amended).select(
            *[F.col(c).alias(f"_k_{c}") for c in self.row_key],
            *[F.col(c).alias(f"_n_{c}") for c in self.changing], F.lit(True).alias("_hit"))
        same = [F.col(c) == F.col(f"_k_{c}") for c in self.row_key]
        rows = self._rows(older, of_months).join(newer, same, "left").withColumns({
            c: F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)) for c in self.changing})
        return self._rows(others, ~of_months).unionByName(rows.select(*self._fields.names))

    def keys(self, version: int | None = None) -> DataFrame:
        """The keys of the live rows; amendments never change them."""
        return self._rows(self.manifest(version)).select(self.row_key)

    @cached_property
    def changing(self) -> list[str]:
        """The columns that amendments can change: those declared, or all outside the key."""
        return [*self._changing] or [n for n in self._fields.names if n not in self.row_key]

    def _rows(self, parts: dict[str, list[str]], of_linked: Column | None = None) -> DataFrame:
        """Rows as first written, with those of linked files that ``of_linked`` selects."""
        stored = self._scan({k: f for k, f in parts.items() if k != _LINKED and not k.startswith(_AMENDED)})
        if _LINKED not in parts:
            return stored
        linked = self.spark.read.schema(self.schema).parquet(*parts[_LINKED])
        return stored.unionByName(linked if of_linked is None else linked.filter(of_linked))

    def _scan(self, parts: dict[str, list[str]]) -> DataFrame:
        paths = sorted({join_path(self.root, folder, self._partition_path(key)).rstrip("/")
                        for key, folders in parts.items() for folder in folders})
        if not paths:
            # Known to be empty when a query is planned, so that joins with it cost nothing.
            return self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                                for f in self._fields]).filter(F.lit(False))
        return (self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)
                .select(*self._fields.names))

    def read_staged(self, folder: str) -> DataFrame:
        """Rows of a written but uncommitted version folder."""
        keys = self._written_keys(folder)
        return self.read({k: [folder] for k in keys})

    # -- writing -------------------------------------------------------------------
    def _partition_path(self, key: str) -> str:
        if not self.partition_cols:
            return ""
        values = key.split("/")
        return "/".join(f"{c}={v}" for c, v in zip(self.partition_cols, values))

    def _written_keys(self, folder: str) -> list[str]:
        if not self.partition_cols:
            return [""] if _exists(self.spark, join_path(self.root, folder)) else []
        keys = [""]
        base = join_path(self.root, folder)
        for c in self.partition_cols:
            nxt = []
            for k in keys:
                sub = join_path(base, *(self._partition_path(k).split("/") if k else []))
                for name in _list_dirs(self.spark, sub):
                    if name.startswith(c + "="):
                        v = name[len(c) + 1:]
                        nxt.append(f"{k}/{v}" if k else v)
            keys = nxt
        return keys

    def stage(self, df: DataFrame, columns: Sequence[str] | None = None) -> str:
        """Write rows to a new version folder without publishing them; returns the folder.

        Columns of the table that the rows lack are null.  With ``columns`` only these are written.
        """
        folder = f"v=v{uuid.uuid4().hex}"  # a letter first, or it may be read as a number
        cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in self._fields if columns is None or f.name in columns]
        writer = df.select(*cols).write.mode("errorifexists")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(join_path(self.root, folder))
        return folder

    def publish(self, folder: str, replace: Iterable[str] = (), drop: Iterable[str] = (),
                note: str = "") -> int:
        """Commit a staged folder.

        ``replace``: month values (first partition column) whose live partitions are
        swapped for the staged ones (cleared when the folder has none).  ``drop``:
        partition keys removed outright.  Other staged partitions are appended.
        """
        base_version = self.version()
        parts = self.manifest()
        replace = set(replace)
        if replace and _LINKED in parts:
            raise ValueError("rows of linked files can't be replaced")
        for key in list(parts):
            stored = key.removeprefix(_AMENDED)
            if stored.split("/")[0] in replace or stored in set(drop):
                del parts[key]
        if folder:
            for key in self._written_keys(folder):
                parts.setdefault(key, []).append(folder)
        return self._commit(parts, base_version, note)

    def append(self, df: DataFrame) -> int:
        """Append rows; earlier batches stay."""
        return self.publish(self.stage(df), note="append")

    def replace_months(self, df: DataFrame, months: Iterable[str]) -> int:
        """Replace the given months with the rows of ``df`` (empty input clears them)."""
        return self.publish(self.stage(df), replace=months, note="replace")

    def link(self, files: Sequence[str]) -> int:
        """Begin the table with the rows of another table's Parquet files, which are not copied.

        They must stay as they are, as long as this table is read.  Their rows can be amended but not replaced.
        """
        return self._commit({_LINKED: list(files)}, self.version(), "link")

    def amend(self, df: DataFrame, changed: DataFrame) -> None:
        """Store what changed in the rows of ``df`` whose keys are in ``changed``.

        ``df`` is the whole new table.
        """
        months = distinct_months(changed, self.partition_cols[0])
        if not months:
            return
        before = {k: f for k, f in _amendments(self.manifest()).items() if k.split("/")[0] in months}
        keys = changed.select(self.row_key).unionByName(self._scan(before).select(self.row_key))
        self.amend_months(df.join(keys, self.row_key, "left_semi"), months)

    def amend_months(self, df: DataFrame, months: Iterable[str]) -> None:
        """Store the changing columns of the months' rows in ``df``, in place of earlier amendments."""
        base_version = self.version()
        parts = self.manifest()
        folder = self.stage(df.filter(F.col(self.partition_cols[0]).isin(list(months))),
                            [*self.row_key, *self.changing])
        parts.update({_AMENDED + key: [folder] for key in self._written_keys(folder)})
        self._commit(parts, base_version, "amend")

    def drop_partitions(self, keys: Iterable[str]) -> int:
        """Remove partitions (e.g. one batch of a month) from the live table."""
        return self.publish("", drop=keys, note="drop")


def _amendments(parts: dict[str, list[str]]) -> dict[str, list[str]]:
    """The folders of amendments by the partition that they amend."""
    return {k.removeprefix(_AMENDED): f for k, f in parts.items() if k.startswith(_AMENDED)}


def partition_key(*values) -> str:
    return "/".join(str(v) for v in values)


def distinct_months(df: DataFrame, column: str = "recon_month") -> list[str]:
    """The months present in a frame (one small aggregate, bounded by the month count)."""
    return [r[0] for r in df.select(F.col(column)).distinct().collect() if r[0] is not None]


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Record a finished step (created exclusively; a second writer fails)."""
    _write_new_text(spark, path, json.dumps(payload, sort_keys=True))


def read_marker(spark: SparkSession, path: str) -> dict | None:
    if not _exists(spark, path):
        return None
    return json.loads(_read_text(spark, path))
