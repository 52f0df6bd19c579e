"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_ROWS = 512  # documents turned into Python objects at a time


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are held as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as Python strings; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_id(column: str = "doc_id") -> Column:
    """The id as text, as the sampling rules hash it; a null id hashes as empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def release_shuffle_files(spark: SparkSession) -> None:
    """Let executors delete shuffle files that no live DataFrame needs.

    Spark deletes them once the driver's garbage is collected, which it does by itself only
    every half hour.  Between the steps of a long job that would hold all steps' files on disk.
    Plans go in a first collection and what they refer to in a second.
    """
    gc.collect()
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
