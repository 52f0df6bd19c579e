"""The month-end run: load the snapshot, match the inbound rows, reprocess unmatched
snapshots, write the outbound comparison, set final statuses and count plans.

Each stage reads the stored tables at the versions recorded when the previous
stage finished, writes new table versions and records its own marker.  A restart
skips finished stages and reruns an unfinished one from the same inputs, so the
result does not depend on where a run stopped.

``restate_months`` runs every month of the carrier rows in one workspace, each on what the
earlier ones left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.functions.dates import is_valid_month
from matchbook.operators import compare
from matchbook.operators.matching import apply_enrollment_writebacks
from matchbook.operators.ordering import last_file_date
from matchbook.plans import inbound
from matchbook.plans.load import load_snapshot, snapshot_table
from matchbook.plans.snapshot import build_history_snapshot, build_month_snapshot, member_details
from matchbook.session import cut_lineage, join_path, run_together
from matchbook.sources.schemas import SOURCE_SCHEMAS
from matchbook.sources.storage import PartitionedTable, distinct_months, read_marker, write_marker
from matchbook.sources.tables import Sources

CARRIER_STAGING_SCHEMA = SOURCE_SCHEMAS["carrier_feed"] + ", snap_person_mbrsh_id long"
# What a run changes in carrier rows.
CARRIER_CHANGES = ("processing_status", "snap_person_mbrsh_id", "snap_rec_seq_num", "mul_match_sw", "comments",
                   "updated_by", "updated_dt")
OUTBOUND_SCHEMA = ", ".join(
    [f"{c} long" if c in ("menr_rec_seq_num", "snap_person_mbrsh_id") else f"{c} string"
     for c in compare.OUTBOUND_COLUMNS] + [f"{compare.SNAPSHOT_ROW} long"])
# Carrier ids written back to enrollment rows by a month's run; null leaves the id as it is.
WRITEBACK_SCHEMA = ("plan_enrt_mbr_id long, issuer_assigned_subscriber_id string, "
                    "issuer_assigned_member_id string, recon_month string")
PLAN_COUNTS_SCHEMA = ("recon_month string, carrier_name string, pshb_plan_cd string, "
                      "pshb_plan_cd_cnt long, carrier_plan_cd_cnt long, menr_file_prcss_dt date, "
                      "processing_status string")
OUTBOUND_JOB = "INT-ENRL-RECON-OUT"


class ReconTables:
    """The stored tables of one reconciliation workspace."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.snapshot = snapshot_table(spark, join_path(root, "snapshot"))
        self.carrier = PartitionedTable(spark, join_path(root, "carrier_staging"),
                                        CARRIER_STAGING_SCHEMA, ("recon_month",), ("seq_num",),
                                        CARRIER_CHANGES)
        self.writebacks = PartitionedTable(spark, join_path(root, "enrollment_ids"),
                                           WRITEBACK_SCHEMA, ("recon_month",))
        self.outbound = PartitionedTable(spark, join_path(root, "outbound"), OUTBOUND_SCHEMA,
                                         ("recon_month",))
        self.plan_counts = PartitionedTable(spark, join_path(root, "plan_counts"),
                                            PLAN_COUNTS_SCHEMA, ("recon_month",))

    def all(self) -> dict[str, PartitionedTable]:
        return {"snapshot": self.snapshot, "carrier": self.carrier,
                "writebacks": self.writebacks, "outbound": self.outbound,
                "plan_counts": self.plan_counts}

    def enrollments(self, source: DataFrame) -> DataFrame:
        """The enrollment rows of ``source`` with the ids that the runs of all months wrote back."""
        ids = ["issuer_assigned_subscriber_id", "issuer_assigned_member_id"]
        newest = [self.writebacks.read().dropna(subset=[c]).groupBy("plan_enrt_mbr_id")
                  .agg(F.max_by(c, "recon_month").alias(c)) for c in ids]
        return apply_enrollment_writebacks(source, *newest)

    def versions(self) -> dict[str, int]:
        return {k: t.version() for k, t in self.all().items()}

    def at(self, versions: dict[str, int], name: str) -> DataFrame:
        return self.all()[name].read(version=versions.get(name, 0))


STAGES = ("seed", "load_snapshot", "match_inbound", "reprocess", "outbound", "finalize",
          "plan_counts")


def _rows_of(t: ReconTables, v: dict[str, int], numbers: DataFrame) -> DataFrame:
    """Month and number of the carrier rows whose number is in ``numbers(seq_num)``."""
    return t.carrier.keys(v["carrier"]).join(numbers, "seq_num", "left_semi")


@dataclass
class RunState:
    """Stored tables of a run, the versions after the last finished stage, and the
    outcome frames of the stages run in this invocation."""
    tables: ReconTables
    versions: dict[str, int]
    outcomes: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.tables.at(self.versions, name)


def run_month(spark: SparkSession, src: Sources, root: str, month: str, batch_run_id: int,
              now: dt.datetime, builder: Callable | None = None, mode: str = "relaxed",
              upto: str | None = None, backfill: bool = True) -> RunState:
    """Run (or resume) the stages in order under ``root``, optionally stopping after ``upto``.

    ``builder`` makes the snapshot, by default that of seven years of coverage; with ``backfill`` its
    gaps are filled from reported carrier records.
    """
    t = ReconTables(spark, root)
    marker_dir = join_path(root, "_stages", f"{month}-{batch_run_id}")
    state = RunState(t, {})
    for i, name in enumerate(STAGES):
        path = join_path(marker_dir, f"{i:02d}-{name}.json")
        done = read_marker(spark, path)
        if done is not None:
            state.versions = done["versions"]
        else:
            outcome = _run_stage(name, t, state.versions, src, month, batch_run_id, now,
                                 builder or build_history_snapshot, mode, backfill)
            if outcome is not None:
                state.outcomes[name] = outcome
            state.versions = t.versions()
            write_marker(spark, path, {"stage": name, "versions": state.versions})
        if name == upto:
            break
    return state


def reconcile_month(spark: SparkSession, src: Sources, root: str, month: str, batch_run_id: int,
                    now: dt.datetime, builder: Callable | None = None,
                    mode: str = "relaxed", backfill: bool = True) -> DataFrame:
    """Run (or resume) the month end to end under ``root``; returns the outbound rows."""
    state = run_month(spark, src, root, month, batch_run_id, now, builder, mode, backfill=backfill)
    return state.table("outbound").filter(F.col("recon_month") == month)


def carrier_months(carrier: DataFrame) -> list[str]:
    """The valid months of the carrier rows in order."""
    return sorted(distinct_months(carrier.filter(is_valid_month(F.col("recon_month")))))


def restate_months(spark: SparkSession, src: Sources, root: str, batch_run_id: int,
                   now: dt.datetime) -> DataFrame:
    """Run (or resume) every month of the carrier rows under ``root``; returns all outbound rows.

    All carrier rows start as pending, whatever came of them before, and take part from their own
    month on.  A later month finds the statuses and links that earlier ones left, so a snapshot
    row can take a carrier row reported before, which is then reported again.  Finished months
    are not repeated, and a later month never changes the rows of an earlier one.
    """
    tables = ReconTables(spark, root)
    if tables.carrier.version() == 0:
        text = F.lit(None).cast("string")
        tables.carrier.append(src.carrier_feed.withColumns({
            "processing_status": F.lit("P"), "snap_rec_seq_num": F.lit(None).cast("long"),
            "mul_match_sw": text, "comments": text}))
    details = member_details(src).persist()
    for month in carrier_months(src.carrier_feed):
        run_month(spark, src, root, month, batch_run_id, now, partial(build_month_snapshot, details=details),
                  upto="finalize", backfill=False)
    details.unpersist()
    return tables.outbound.read()


def _arrived(carrier: DataFrame, month: str) -> DataFrame:
    """Carrier rows of the month and before; later ones have not taken part yet."""
    return carrier.filter(is_valid_month(F.col("recon_month")) & (F.col("recon_month") <= month))


def _run_stage(name: str, t: ReconTables, v: dict[str, int], src: Sources, month: str,
               batch_run_id: int, now, builder, mode: str, backfill: bool) -> DataFrame | None:
    if name == "seed":
        # The run works on the carrier staging rows as they are now and keeps its changes apart.
        if t.carrier.version() == 0:
            files = src.files("carrier_feed")
            t.carrier.link(files) if files else t.carrier.append(src.carrier_feed)
        return None
    if name == "load_snapshot":
        carrier = t.at(v, "carrier").drop("snap_person_mbrsh_id")
        return load_snapshot(t.spark, src.with_table("carrier_feed", carrier), t.snapshot, month,
                             batch_run_id, now, builder, backfill)
    if name == "match_inbound":
        snap = t.at(v, "snapshot").filter(F.col("recon_month") == month)
        res = inbound.match_inbound(t.at(v, "carrier"), snap, src.plan_enrt_mbr, month, now, mode)
        ids = res.subscriber_writeback.drop("person_mbrsh_id").join(
            res.member_writeback.drop("person_mbrsh_id"), "plan_enrt_mbr_id", "full_outer")
        ids = ids.withColumn("recon_month", F.lit(month))
        new_carrier = res.carrier.filter(F.col("recon_month") == month)
        run_together(t.spark, lambda: t.carrier.amend_months(new_carrier, [month]),
                     lambda: t.snapshot.amend_months(res.snapshot, [month]),
                     lambda: t.writebacks.replace_months(ids, [month]))
        return res.rows
    if name == "reprocess":
        snap = inbound.with_logical_id(
            t.at(v, "snapshot").filter(F.col("recon_month") == month), src.appln)
        res = inbound.reprocess(t.at(v, "carrier"), snap, now)
        changed = _rows_of(t, v, res.pairs.select("seq_num"))
        run_together(t.spark, lambda: t.carrier.amend(res.carrier, changed),
                     lambda: t.snapshot.amend_months(res.snapshot, [month]))
        return res.pairs
    if name == "outbound":
        snap = t.at(v, "snapshot").filter(F.col("recon_month") == month)
        out = compare.build_outbound(_arrived(t.at(v, "carrier"), month), snap, month)
        t.outbound.replace_months(out, [month])
        return None
    if name == "finalize":
        snap = t.at(v, "snapshot").filter(F.col("recon_month") == month)
        carrier = t.at(v, "carrier")
        out = t.at(v, "outbound").filter(F.col("recon_month") == month)
        reported = cut_lineage(compare.outbound_detail(_arrived(carrier, month), snap, month).select(
            "menr_rec_seq_num", "s_seq_num"))
        new_carrier, new_snap = compare.apply_final_statuses(carrier, snap, reported, OUTBOUND_JOB, now)
        changed = _rows_of(t, v, reported.select(F.col("menr_rec_seq_num").alias("seq_num")))
        run_together(t.spark, lambda: t.carrier.amend(new_carrier, changed),
                     lambda: t.snapshot.amend_months(new_snap, [month]))
        return compare.finalize_statuses(out)
    if name == "plan_counts":
        snap = t.at(v, "snapshot").filter(F.col("recon_month") == month)
        carrier = t.at(v, "carrier")
        counts = compare.plan_counts(snap, carrier, month, last_file_date(carrier))
        t.plan_counts.replace_months(counts, [month])
        return None
    raise ValueError(name)
