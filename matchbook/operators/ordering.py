"""Ordering operators: surrogate sequence numbers, top-k reports, previews and the
month's last file date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.session import cut_lineage


def assign_seq_num(df: DataFrame, order: Sequence[Column], start: int = 1,
                   out: str = "new_seq") -> DataFrame:
    """Unique, gap-free increasing numbers in a stated total order, without a global window.

    The frame is range-partitioned and sorted by ``order`` (a distributed sort),
    each row is tagged with its partition and its position inside it, and the
    tagged frame is checkpointed so that later passes see the very same
    partitioning.  Per-partition row counts (one row per partition, a size
    bounded by the partition count) give each partition its offset.
    ``order`` must end with a unique column so the numbering is repeatable.
    """
    # The range partitioner samples its input before shuffling it; keeping the input
    # avoids computing the upstream plan twice.
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (base.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    base.unpersist()
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    # One row per partition: a global running sum over it is tiny.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out_df = tagged.join(F.broadcast(sizes.select("_pid", "_off", "_m0")), "_pid")
    return out_df.withColumn(
        out, (F.lit(start) + F.col("_off") + F.col("_mid") - F.col("_m0")).cast("long")
    ).drop("_pid", "_mid", "_m0", "_off")


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       out: str = "_rank") -> DataFrame:
    """``row_number()`` within groups of equal ``keys`` (nulls equal), in ``order``.

    A window would send each group to one task; here the rows are numbered by one
    distributed sort on (keys, order), which spreads a hot group over many tasks,
    and each group's first number (a partial aggregation, one row per group) is
    subtracted.  ``order`` must end with a unique column.
    """
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    numbered = assign_seq_num(df, sort, start=0, out="_global")
    firsts = numbered.groupBy(*keys).agg(F.min("_global").alias("_first"))
    firsts = firsts.select(*[F.col(k).alias(f"_gk_{k}") for k in keys], "_first")
    cond = None
    for k in keys:
        term = numbered[k].eqNullSafe(firsts[f"_gk_{k}"])
        cond = term if cond is None else cond & term
    joined = numbered.join(firsts, cond, "inner")
    return joined.withColumn(out, (F.col("_global") - F.col("_first") + 1).cast("long")).drop(
        "_global", "_first", *[f"_gk_{k}" for k in keys])


ASSIGN_SEQ_NUM_SQL = """
SELECT seq_num,
       CAST({start} - 1 + row_number() OVER (ORDER BY file_process_dt, source_file_name, seq_num)
            AS BIGINT) AS new_seq
FROM carrier_feed
"""


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """A small unordered sample of whole rows."""
    return df.limit(n)


def last_file_date(carrier: DataFrame) -> DataFrame:
    """Each month's file process date, from its reported (``S``) row with the highest seq_num."""
    rows = carrier.filter(F.col("processing_status") == "S")
    return rows.groupBy("recon_month").agg(
        F.max_by("file_process_dt", "seq_num").alias("file_process_dt"))


LAST_FILE_DATE_SQL = """
SELECT recon_month, file_process_dt
FROM carrier_feed WHERE processing_status = 'S'
QUALIFY row_number() OVER (PARTITION BY recon_month ORDER BY seq_num DESC) = 1
"""
