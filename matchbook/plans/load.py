"""Loading the month snapshot: replace the month, insert the batch, backfill from
reported carrier records, and publish all or nothing behind the quality gates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchbook.functions.dates import month_bounds
from matchbook.operators.ordering import assign_seq_num
from matchbook.operators.picks import LATEST_CARRIER_RECORD_SQL, latest_carrier_record
from matchbook.operators.quality import DEFAULT_GATES, Gate, quality_gates
from matchbook.operators.updates import BACKFILL_COLUMNS, BACKFILL_MERGE_SQL, backfill_merge
from matchbook.plans.snapshot import BUILD_MONTH_SNAPSHOT_SQL, SNAPSHOT_JOB, build_month_snapshot
from matchbook.sources.schemas import SNAPSHOT_SCHEMA
from matchbook.sources.storage import PartitionedTable
from matchbook.sources.tables import Sources

# Stored snapshot: the snapshot columns, partitioned by month and batch, and for rows that stand for one
# enrollment of a membership that enrollment's id.
SNAPSHOT_TABLE_SCHEMA = SNAPSHOT_SCHEMA + ", plan_enrt_mbr_id long"
# What matching and reporting change in stored snapshot rows.
SNAPSHOT_CHANGES = ("logical_id", "processing_status", "matched_sw", "mul_match_sw", "subscr_id", "mbr_id",
                    "updated_by", "updated_dt")

COUNTS_SCHEMA = "recon_month string, batch_run_id long, inserted_count long, updated_count long"


def snapshot_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, SNAPSHOT_TABLE_SCHEMA, ("recon_month", "batch_run_id"), ("seq_num",),
                            SNAPSHOT_CHANGES)


def backfilled_snapshot(src: Sources, month: str, batch_run_id: int, now: dt.datetime,
                        builder=None, seq_start: int = 1) -> DataFrame:
    """The month's snapshot rows with the newest reported carrier values filled in (``hit``)."""
    builder = builder or build_month_snapshot
    snap = builder(src, month, batch_run_id, now, seq_start=seq_start)
    latest = latest_carrier_record(src.carrier_feed, month)
    return backfill_merge(snap, latest, SNAPSHOT_JOB, now)


def backfilled_snapshot_sql(month: str, batch_run_id: int, now: dt.datetime,
                            all_columns: bool = False) -> str:
    """SQL for ``backfilled_snapshot`` (its key, backfilled and stamp columns and ``hit``;
    with ``all_columns``, every snapshot column and ``hit``)."""
    def fill(text: str, **params) -> str:
        for k, v in params.items():
            text = text.replace("{" + k + "}", str(v))
        return text

    first, last = month_bounds(month)
    snap = fill(BUILD_MONTH_SNAPSHOT_SQL, month=month, first_day=first.isoformat(),
                last_day=last.isoformat(), seq_start=1, batch_run_id=batch_run_id, now=now)
    latest = fill(LATEST_CARRIER_RECORD_SQL, month=month)
    sql = BACKFILL_MERGE_SQL
    if all_columns:
        replaced = ", ".join(BACKFILL_COLUMNS + ("updated_by", "updated_dt"))
        sql = sql.replace("SELECT t.person_mbrsh_id, t.recon_month, t.appln_id,",
                          f"SELECT t.* EXCLUDE ({replaced}),")
    return fill(sql, who=SNAPSHOT_JOB, now=now).replace("{snapshot}", snap).replace(
        "{latest}", latest)


@dataclass
class LoadResult:
    recon_month: str
    batch_run_id: int
    inserted_count: int
    updated_count: int
    folder: str


def stage_snapshot(table: PartitionedTable, rows: DataFrame, month: str,
                   batch_run_id: int) -> LoadResult:
    """Write the batch to a new, unpublished version; count rows and hits on the way."""
    obs = Observation("load_counts")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("inserted"),
                            F.count(F.when(F.col("hit"), 1)).alias("updated"))
    folder = table.stage(observed)
    metrics = obs.get
    return LoadResult(month, batch_run_id, int(metrics.get("inserted", 0) or 0),
                      int(metrics.get("updated", 0) or 0), folder)


def counts_frame(spark: SparkSession, res: LoadResult) -> DataFrame:
    return spark.createDataFrame(
        [(res.recon_month, res.batch_run_id, res.inserted_count, res.updated_count)],
        COUNTS_SCHEMA)


def next_seq_num(table: PartitionedTable, month: str) -> int:
    """The first snapshot number after those of all other stored months."""
    others = table.keys().filter(F.col("recon_month") != month)
    return others.agg(F.coalesce(F.max("seq_num"), F.lit(0))).first()[0] + 1


def load_snapshot(spark: SparkSession, src: Sources, table: PartitionedTable, month: str,
                  batch_run_id: int, now: dt.datetime, builder=None, backfill: bool = True) -> DataFrame:
    """Replace the month with the new backfilled batch in one commit; return both counts.

    Every stored row of the month goes, whatever its carrier or batch; rerunning
    gives the same table and counts; with no covered members the month is empty.
    Without ``backfill`` nothing comes from carrier records.
    """
    start = next_seq_num(table, month)
    if backfill:
        rows = backfilled_snapshot(src, month, batch_run_id, now, builder, start)
    else:
        rows = (builder or build_month_snapshot)(src, month, batch_run_id, now, seq_start=start).withColumn(
            "hit", F.lit(False))
    res = stage_snapshot(table, rows, month, batch_run_id)
    table.publish(res.folder, replace=[month], note=f"load {month}/{batch_run_id}")
    return counts_frame(spark, res)


def gated_publish(spark: SparkSession, src: Sources, table: PartitionedTable, month: str,
                  batch_run_id: int, now: dt.datetime, gates: Sequence[Gate] = DEFAULT_GATES,
                  builder=None) -> DataFrame:
    """Stage the load, run the gates on the staged rows, publish only if all pass.

    On failure the published table keeps exactly its earlier content.
    """
    rows = backfilled_snapshot(src, month, batch_run_id, now, builder, next_seq_num(table, month))
    res = stage_snapshot(table, rows, month, batch_run_id)
    staged = table.read_staged(res.folder).filter(F.col("recon_month") == month)
    verdict = quality_gates(staged, gates)
    failed = verdict.filter(F.col("first_failure")).select("gate").collect()
    failed_gate = failed[0]["gate"] if failed else None
    if failed_gate is None:
        table.publish(res.folder, replace=[month], note=f"gated load {month}/{batch_run_id}")
    return spark.createDataFrame(
        [(month, batch_run_id, res.inserted_count, res.updated_count, failed_gate is None,
          failed_gate)],
        COUNTS_SCHEMA + ", published boolean, failed_gate string")


# --- snapshot audit ------------------------------------------------------------------

AUDIT_SCHEMA = ("seq_num long, carrier_name string, snapshot_run_dt date, source string, "
                "create_dt timestamp_ntz, created_by_nb string, batch_run_id long")
AUDIT_OUTPUT = ["seq_num", "carrier_name", "snapshot_run_dt", "source", "batch_run_id"]


def audit_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, AUDIT_SCHEMA, ("batch_run_id",))


def snapshot_audit(table: PartitionedTable, snapshot: DataFrame, run_date: dt.date, now,
                   carriers: Sequence[str] | None = None) -> DataFrame:
    """Append one audit row per carrier of the run and return this run's rows.

    The source is ``BATCH-PARAM`` when carriers were passed, else ``INBOUND-FILE``.
    Sequence numbers continue after the highest stored one.
    """
    rows = snapshot
    if carriers:
        rows = rows.filter(F.col("carrier_name").isin(list(carriers)))
    source = "BATCH-PARAM" if carriers else "INBOUND-FILE"
    stored = table.read()
    start = stored.agg(F.coalesce(F.max("seq_num"), F.lit(0))).first()[0] + 1
    runs = rows.select("carrier_name", "batch_run_id").distinct().select(
        "carrier_name", F.lit(run_date).cast("date").alias("snapshot_run_dt"),
        F.lit(source).alias("source"), F.lit(now).cast("timestamp_ntz").alias("create_dt"),
        F.lit(SNAPSHOT_JOB).alias("created_by_nb"), "batch_run_id")
    runs = assign_seq_num(runs, [F.col("carrier_name").asc_nulls_first(),
                                 F.col("batch_run_id").asc()], start=start, out="seq_num")
    folder = table.stage(runs)
    table.publish(folder, note="audit")
    return table.read_staged(folder).select(*AUDIT_OUTPUT)
