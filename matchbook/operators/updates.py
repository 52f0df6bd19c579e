"""Keyed updates, backfills and write guards, as pure DataFrame rewrites.

Parquet has no UPDATE or MERGE, so an update is a left join to the keyed
changes with a hit marker, choosing the new value where the key was hit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions.dates import is_valid_month
from matchbook.functions.windows import top1
from matchbook.sources.schemas import CARRIER_TEXT_LIMITS


def apply_updates(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                  who: str | None = None, now=None) -> DataFrame:
    """Keyed update that may write nulls; stamps ``updated_by``/``updated_dt`` on hits.

    ``updates`` holds the keys and the new values of the columns to set (one row
    per key).  Keys that match no target row are ignored.  Every target row comes
    out once, in the target's columns.
    """
    keys = list(keys)
    cols = [c for c in updates.columns if c not in keys]
    upd = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys],
                         *[F.col(c).alias(f"_n_{c}") for c in cols],
                         F.lit(True).alias("_hit"))
    cond = None
    for k in keys:
        term = target[k] == upd[f"_u_{k}"]
        cond = term if cond is None else cond & term
    rows = target.join(upd, cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    changes = {c: F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)) for c in cols}
    if who is not None and "updated_by" in target.columns:
        changes["updated_by"] = F.when(hit, F.lit(who)).otherwise(F.col("updated_by"))
    if now is not None and "updated_dt" in target.columns:
        changes["updated_dt"] = F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(
            F.col("updated_dt"))
    return rows.withColumns(changes).select(*target.columns)


BACKFILL_COLUMNS = ("logical_id", "subscr_id", "mbr_id", "relationship_cd", "mul_match_sw",
                    "comments", "extnd_cov_end_dt")
BACKFILL_KEYS = ("recon_month", "appln_id", "person_mbrsh_id")


def backfill_merge(snapshot: DataFrame, latest: DataFrame, who: str, now,
                   columns: Sequence[str] = BACKFILL_COLUMNS,
                   keys: Sequence[str] = BACKFILL_KEYS) -> DataFrame:
    """Overwrite columns with the non-null values of the newest reported carrier record.

    Joined rows get ``hit`` true and the stamp even when no value changed.  The
    source has one row per key (it is a top-1), so the join never multiplies rows.
    """
    src = latest.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                        *[F.col(c).alias(f"_v_{c}") for c in columns],
                        F.lit(True).alias("_hit"))
    cond = None
    for k in keys:
        term = snapshot[k] == src[f"_k_{k}"]
        cond = term if cond is None else cond & term
    rows = snapshot.join(src, cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    changes = {c: F.coalesce(F.col(f"_v_{c}"), F.col(c)) for c in columns}
    changes["updated_by"] = F.when(hit, F.lit(who)).otherwise(F.col("updated_by"))
    changes["updated_dt"] = F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(
        F.col("updated_dt"))
    changes["hit"] = hit
    return rows.withColumns(changes).select(*snapshot.columns, "hit")


# Snapshot rows ({snapshot}) filled from the newest reported carrier records ({latest}).
BACKFILL_MERGE_SQL = """
WITH t AS ({snapshot}),
src AS (SELECT *, TRUE AS _hit FROM ({latest}) l)
SELECT t.person_mbrsh_id, t.recon_month, t.appln_id,
       """ + ",\n       ".join(f"coalesce(src.{c}, t.{c}) AS {c}" for c in BACKFILL_COLUMNS) + """,
       CASE WHEN src._hit THEN '{who}' ELSE t.updated_by END AS updated_by,
       CASE WHEN src._hit THEN TIMESTAMP '{now}' ELSE t.updated_dt END AS updated_dt,
       coalesce(src._hit, FALSE) AS hit
FROM t LEFT JOIN src
  ON """ + " AND ".join(f"t.{k} = src.{k}" for k in BACKFILL_KEYS) + """
"""


INSERT_KEY = ("person_mbrsh_id", "plan_cd", "recon_month", "cov_str_dt")


def insert_if_absent(new: DataFrame, existing: DataFrame,
                     keys: Sequence[str] = INSERT_KEY) -> DataFrame:
    """Rows to insert: one per key (nulls equal) with no stored pending row of that key."""
    keys = list(keys)
    first = top1(new, keys, [F.col(keys[0]).asc()])
    stored = existing.filter(F.col("processing_status") == "P").select(
        *[F.col(k).alias(f"_e_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        term = first[k].eqNullSafe(stored[f"_e_{k}"])
        cond = term if cond is None else cond & term
    return first.join(stored, cond, "left_anti")


def mark_obsolete(snapshot: DataFrame, month: str, status: str,
                  carriers: Sequence[str]) -> DataFrame:
    """Soft-delete: rows of the month with the status and a listed carrier become ``O``."""
    hit = ((F.col("recon_month") == month) & (F.col("processing_status") == status)
           & F.col("carrier_name").isin(list(carriers)))
    return snapshot.withColumn("processing_status",
                               F.when(hit, F.lit("O")).otherwise(F.col("processing_status")))


def enforce_schema(carrier: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Each (row, column, rule) that breaks the staging contract, with the offending value.

    Rules: ``too_long`` (characters, blanks included), ``bad_month`` (not a real
    ``yyyyMM``), ``bad_number`` (membership id not all digits), ``null_key``.
    """
    limits = limits or CARRIER_TEXT_LIMITS
    checks = []
    for c, n in limits.items():
        checks.append(F.when(F.char_length(c) > n, F.struct(
            F.lit(c).alias("column_name"), F.lit("too_long").alias("rule"),
            F.col(c).alias("value"))))
    checks.append(F.when(F.col("recon_month").isNull() | ~is_valid_month(F.col("recon_month")),
                         F.struct(F.lit("recon_month").alias("column_name"),
                                  F.lit("bad_month").alias("rule"),
                                  F.col("recon_month").alias("value"))))
    checks.append(F.when(F.col("person_mbrsh_id").isNotNull()
                         & ~F.col("person_mbrsh_id").rlike("^[0-9]+$"),
                         F.struct(F.lit("person_mbrsh_id").alias("column_name"),
                                  F.lit("bad_number").alias("rule"),
                                  F.col("person_mbrsh_id").alias("value"))))
    checks.append(F.when(F.col("seq_num").isNull(), F.struct(
        F.lit("seq_num").alias("column_name"), F.lit("null_key").alias("rule"),
        F.lit(None).cast("string").alias("value"))))
    found = carrier.select("seq_num", F.explode(F.filter(F.array(*checks),
                                                         lambda x: x.isNotNull())).alias("_v"))
    return found.select("seq_num", "_v.column_name", "_v.rule", "_v.value")
