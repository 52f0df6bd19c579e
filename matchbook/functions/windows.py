"""Top-1 per group, the one window shape the reconciliation rules use.

``row_number() == 1`` over a keyed window is planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle, so only one row per key and
partition crosses the network.  Every order ends with a unique id, so the pick
is deterministic whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top1(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
         rank_col: str = "_rn") -> DataFrame:
    """Keep the first row per key under ``order`` (null order must be spelled out)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)


def desc_nulls_first(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def desc_nulls_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc_nulls_last(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def flag_first(flag: Column) -> Column:
    """Order rows where ``flag`` holds before the others (null counts as false)."""
    return F.when(flag, F.lit(0)).otherwise(F.lit(1)).asc()
