"""Runnable jobs: each takes a session and a data set folder and returns a DataFrame.

The keyword defaults are example run parameters (the December 2026 carrier
month, batch 1001 and a fixed clock, so reruns repeat exactly); pass others for
real runs.  Jobs that store tables write under the session's shared checkpoint
folder, in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchbook.functions.dates import month_bounds, years_before
from matchbook.operators import enrich, ordering, picks, temporal
from matchbook.plans import snapshot
from matchbook.session import cut_lineage
from matchbook.sources.tables import Sources

# Example run parameters.
MONTH = "202612"
PRIOR_MONTH = "202611"
BATCH = 1001
SECOND_BATCH = 1002
CLOCK = dt.datetime(2027, 1, 5, 0, 0, 0)
RUN_DATE = dt.date(2027, 1, 5)
RECON_DATE = dt.date(2026, 12, 31)
LOOKBACK_YEARS = 7
HISTORY_FIRST_MONTH = "201901"


def sources(spark: SparkSession, sf_dir: str) -> Sources:
    return Sources(spark, sf_dir)


def render_sql(template: str, **params) -> str:
    """Fill ``{name}`` fields of a SQL text (only the given names are touched)."""
    out = template
    if "month" in params and "first_day" not in params:
        first, last = month_bounds(params["month"])
        params.setdefault("first_day", first.isoformat())
        params.setdefault("last_day", last.isoformat())
    for k, v in params.items():
        out = out.replace("{" + k + "}", str(v))
    return out


# --- picks -------------------------------------------------------------------------

def latest_plan(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    s = sources(spark, sf_dir)
    return picks.latest_plan(s.plan_enrt_mbr, s.plan_catalog, month)


def latest_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    return picks.latest_name(sources(spark, sf_dir).person_name)


def latest_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return picks.latest_attributes(sources(spark, sf_dir).person_addl_attr)


def preferred_phone(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return picks.preferred_phone(s.person_contact, s.ref_code)


def preferred_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return picks.preferred_email(s.person_contact, s.ref_code)


def preferred_mail_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return picks.preferred_mail_address(s.person_adr, s.ref_code)


def preferred_home_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return picks.preferred_home_address(s.person_adr, s.ref_code)


def latest_employment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return picks.latest_employment(sources(spark, sf_dir).person_employment)


def primary_subscriber(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return picks.primary_subscriber(s.person_mbrsh, s.person_addl_attr, s.ref_code)


def dedupe_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return picks.dedupe_history(s.plan_enrt_mbr, s.person_mbrsh, s.plan_catalog)


def latest_carrier_record(spark: SparkSession, sf_dir: str, month: str = PRIOR_MONTH) -> DataFrame:
    return picks.latest_carrier_record(sources(spark, sf_dir).carrier_feed, month)


# --- enrichment ----------------------------------------------------------------------

def eligible_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return enrich.eligible_members(s.person_mbrsh, s.appln, s.ref_code)


def subscriber_ssn(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return enrich.subscriber_ssn(s.person_mbrsh, s.person_addl_attr, s.ref_code)


def home_phone(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return enrich.home_phone(s.person_contact, s.ref_code)


def newest_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich.newest_email(sources(spark, sf_dir).person_contact)


def mailing_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return enrich.mailing_address(s.person_mbrsh, s.person_addl_attr, s.person_adr, s.ref_code)


def home_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return enrich.home_address(s.person_mbrsh, s.person_addl_attr, s.person_adr, s.ref_code)


def relationship_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return enrich.relationship_code(s.person_mbrsh, s.ref_code)


def translate_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return enrich.translate_codes(s.person_addl_attr, s.person_employment, s.ref_code)


# --- coverage ------------------------------------------------------------------------

def continuous_coverage_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return temporal.continuous_coverage_start(s.plan_enrt_mbr, s.ref_code)


def enrollment_carrier(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = sources(spark, sf_dir)
    return temporal.enrollment_carrier(s.plan_enrt_mbr, s.plan_catalog)


def covered_enrollments(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    return temporal.covered_enrollments(sources(spark, sf_dir).plan_enrt_mbr, month)


def member_months(spark: SparkSession, sf_dir: str, first_month: str = HISTORY_FIRST_MONTH,
                  last_month: str = MONTH) -> DataFrame:
    s = sources(spark, sf_dir)
    return temporal.member_months(s.plan_enrt_mbr, s.plan_catalog, first_month, last_month)


def last_file_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ordering.last_file_date(sources(spark, sf_dir).carrier_feed)


# --- snapshots -----------------------------------------------------------------------

def build_month_snapshot(spark: SparkSession, sf_dir: str, month: str = MONTH,
                         batch_run_id: int = BATCH, now: dt.datetime = CLOCK) -> DataFrame:
    return snapshot.build_month_snapshot(sources(spark, sf_dir), month, batch_run_id, now)


def preload_latest_plans(spark: SparkSession, sf_dir: str, recon_date: dt.date = RECON_DATE,
                         years: int = LOOKBACK_YEARS) -> DataFrame:
    return snapshot.preload_latest_plans(sources(spark, sf_dir), recon_date, years)


def lookback_day(recon_date: dt.date = RECON_DATE, years: int = LOOKBACK_YEARS) -> str:
    return years_before(recon_date, years).isoformat()


# --- storage -------------------------------------------------------------------------

def _snapshot_of(spark: SparkSession, sf_dir: str, month: str, batch: int = BATCH,
                 now: dt.datetime = CLOCK) -> DataFrame:
    return snapshot.build_month_snapshot(sources(spark, sf_dir), month, batch, now)


def _append_months(spark: SparkSession, sf_dir: str, table, batches: list[tuple[str, int]]) -> None:
    """Store the snapshots of several (month, batch) pairs; members are looked up once for all."""
    s = sources(spark, sf_dir)
    details = snapshot.member_details(s).persist()
    for month, batch in batches:
        table.append(snapshot.build_month_snapshot(s, month, batch, CLOCK, details=details))
    details.unpersist()


def _snapshot_store(spark: SparkSession, purpose: str):
    from matchbook.plans.load import snapshot_table
    from matchbook.session import new_work_dir
    return snapshot_table(spark, new_work_dir(spark, purpose))


def append_batch(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """Append the month's snapshot as two batches; read the stored table back."""
    table = _snapshot_store(spark, "append-batch")
    _append_months(spark, sf_dir, table, [(month, BATCH), (month, SECOND_BATCH)])
    return table.read().select("recon_month", "batch_run_id", "person_mbrsh_id")


def replace_month(spark: SparkSession, sf_dir: str, month: str = MONTH,
                  other_month: str = PRIOR_MONTH) -> DataFrame:
    """Store two months, then replace one with a new batch; read the table back."""
    table = _snapshot_store(spark, "replace-month")
    _append_months(spark, sf_dir, table, [(other_month, BATCH), (month, BATCH)])
    table.replace_months(_snapshot_of(spark, sf_dir, month, SECOND_BATCH), [month])
    return table.read().select("recon_month", "batch_run_id", "person_mbrsh_id")


def rollback_batch(spark: SparkSession, sf_dir: str, month: str = MONTH,
                   batch: int = SECOND_BATCH) -> DataFrame:
    """Store the month as two batches, remove one, and count before and after."""
    from pyspark.sql import functions as F
    from matchbook.sources.storage import partition_key
    table = _snapshot_store(spark, "rollback-batch")
    _append_months(spark, sf_dir, table, [(month, BATCH), (month, batch)])
    before_version = table.version()
    table.drop_partitions([partition_key(month, batch)])
    before = table.read(version=before_version).filter(F.col("recon_month") == month)
    after = table.read().filter(F.col("recon_month") == month)
    b = before.agg(F.count(F.when(F.col("batch_run_id") == batch, 1)).alias("batch_rows_before"),
                   F.count(F.lit(1)).alias("month_rows_before")).withColumn("_k", F.lit(month))
    a = after.agg(F.count(F.lit(1)).alias("month_rows_after")).withColumn("_k", F.lit(month))
    return b.join(a, "_k").select(F.col("_k").alias("recon_month"),
                                  F.lit(batch).cast("long").alias("batch_run_id"),
                                  "batch_rows_before", "month_rows_before", "month_rows_after")


def rerun_month_obsolete(spark: SparkSession, sf_dir: str, month: str = MONTH,
                         status: str = "P", carriers: tuple[str, ...] = ("KAPA", "MERI")
                         ) -> DataFrame:
    """Mark the month's rows of the given carriers and status obsolete; rewrite the month."""
    from matchbook.operators.updates import mark_obsolete
    table = _snapshot_store(spark, "rerun-obsolete")
    table.append(_snapshot_of(spark, sf_dir, month, BATCH))
    stored_version = table.version()
    rows = mark_obsolete(table.read(version=stored_version), month, status, carriers)
    table.replace_months(rows, [month])
    return table.read().select("person_mbrsh_id", "carrier_name", "processing_status")


def snapshot_row_counts(spark: SparkSession, sf_dir: str, first_month: str = "202607",
                        last_month: str = MONTH) -> DataFrame:
    """Store each month's snapshot as one batch (and the last again as a second); count."""
    from matchbook.functions.dates import month_range
    from matchbook.operators.quality import row_counts
    table = _snapshot_store(spark, "row-counts")
    _append_months(spark, sf_dir, table, [(m, BATCH) for m in month_range(first_month, last_month)]
                   + [(last_month, SECOND_BATCH)])
    return row_counts(table.read(), ["recon_month", "batch_run_id"])


def backfill_merge(spark: SparkSession, sf_dir: str, month: str = PRIOR_MONTH) -> DataFrame:
    from matchbook.plans.load import backfilled_snapshot
    rows = backfilled_snapshot(sources(spark, sf_dir), month, BATCH, CLOCK)
    return rows.select("person_mbrsh_id", "recon_month", "appln_id", "logical_id", "subscr_id",
                       "mbr_id", "relationship_cd", "mul_match_sw", "comments",
                       "extnd_cov_end_dt", "updated_by", "updated_dt", "hit")


def load_snapshot(spark: SparkSession, sf_dir: str, month: str = PRIOR_MONTH) -> DataFrame:
    from matchbook.plans.load import load_snapshot as load
    return load(spark, sources(spark, sf_dir), _snapshot_store(spark, "load-snapshot"), month,
                BATCH, CLOCK)


def gated_snapshot_publish(spark: SparkSession, sf_dir: str, month: str = PRIOR_MONTH
                           ) -> DataFrame:
    from matchbook.plans.load import gated_publish
    return gated_publish(spark, sources(spark, sf_dir), _snapshot_store(spark, "gated-publish"),
                         month, BATCH, CLOCK)


def quality_gates(spark: SparkSession, sf_dir: str, month: str = PRIOR_MONTH) -> DataFrame:
    from matchbook.operators.quality import quality_gates as gates
    from matchbook.plans.load import backfilled_snapshot
    return gates(backfilled_snapshot(sources(spark, sf_dir), month, BATCH, CLOCK))


def fill_rates(spark: SparkSession, sf_dir: str, month: str = PRIOR_MONTH) -> DataFrame:
    from matchbook.operators.quality import fill_rates as rates
    from matchbook.plans.load import backfilled_snapshot
    return rates(backfilled_snapshot(sources(spark, sf_dir), month, BATCH, CLOCK))


def snapshot_audit(spark: SparkSession, sf_dir: str, month: str = MONTH,
                   carriers: tuple[str, ...] | None = None) -> DataFrame:
    from matchbook.plans.load import audit_table, snapshot_audit as audit
    from matchbook.session import new_work_dir
    table = audit_table(spark, new_work_dir(spark, "snapshot-audit"))
    return audit(table, _snapshot_of(spark, sf_dir, month, BATCH), RUN_DATE, CLOCK, carriers)


# --- carrier staging -----------------------------------------------------------------

def assign_seq_num(spark: SparkSession, sf_dir: str, start: int = 1) -> DataFrame:
    from pyspark.sql import functions as F
    carrier = sources(spark, sf_dir).carrier_feed
    out = ordering.assign_seq_num(carrier.select("seq_num", "file_process_dt",
                                                 "source_file_name"),
                                  # Ascending with nulls last, the source database's default.
                                  [F.col("file_process_dt").asc_nulls_last(),
                                   F.col("source_file_name").asc_nulls_last(),
                                   F.col("seq_num").asc()], start=start)
    return out.select("seq_num", "new_seq")


def enforce_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.operators.updates import enforce_schema as check
    return check(sources(spark, sf_dir).carrier_feed)


def status_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.operators.quality import status_breakdown as breakdown
    return breakdown(sources(spark, sf_dir).carrier_feed)


def duplicate_keys(spark: SparkSession, sf_dir: str, limit: int = 100) -> DataFrame:
    from matchbook.operators.quality import duplicate_keys as dups
    return dups(sources(spark, sf_dir).carrier_feed, limit=limit)


def preview_rows(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    return ordering.preview(sources(spark, sf_dir).carrier_feed, n)


# --- data set audits -----------------------------------------------------------------

AUDITED_TABLES = ("ref_code", "plan_catalog", "appln", "person_mbrsh", "plan_enrt_mbr",
                  "person_name", "person_addl_attr", "person_contact", "person_adr",
                  "person_employment", "carrier_feed", "change_log")


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.operators.quality import table_row_counts as counts
    s = sources(spark, sf_dir)
    return counts({t: s.table(t) for t in AUDITED_TABLES})


def key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.operators.quality import key_audit as audit
    s = sources(spark, sf_dir)
    return audit({t: s.table(t) for t in AUDITED_TABLES})


def schema_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored columns and types (read without a declared schema) against the expected ones."""
    import os
    from matchbook.operators.quality import schema_audit as audit
    s = sources(spark, sf_dir)
    actual = {t: (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) if s.exists(t)
                  else None) for t in AUDITED_TABLES}
    return audit(spark, actual)


def temporal_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.operators.quality import temporal_profile as profile
    s = sources(spark, sf_dir)
    return profile({t: s.table(t) for t in AUDITED_TABLES})


# --- matching and outbound -----------------------------------------------------------

def _validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.operators.matching import validate_carrier_rows as validate
    return validate(sources(spark, sf_dir).carrier_feed)


def _ready(spark: SparkSession, sf_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    return _validated(spark, sf_dir).filter(F.col("processing_status") == "P")


def validate_carrier_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reject pending rows of the latest month that lack a mandatory field, storing the
    new statuses in a working copy of the staging table."""
    from pyspark.sql import functions as F
    from matchbook.operators.updates import apply_updates
    from matchbook.plans.reconcile import CARRIER_STAGING_SCHEMA
    from matchbook.session import new_work_dir
    from matchbook.sources.storage import PartitionedTable, distinct_months
    carrier = sources(spark, sf_dir).carrier_feed
    staging = PartitionedTable(spark, new_work_dir(spark, "validate"), CARRIER_STAGING_SCHEMA,
                               ("recon_month",))
    staging.append(carrier.withColumn("snap_person_mbrsh_id", F.lit(None).cast("long")))
    base = staging.read()
    checked = _validated(spark, sf_dir).select("seq_num", "recon_month", "processing_status",
                                                "comments")
    months = distinct_months(checked)
    updated = apply_updates(base, checked.drop("recon_month"), ["seq_num"],
                            "INT-ENRL-RECON-IN", CLOCK)
    staging.replace_months(updated.filter(F.col("recon_month").isin(months)), months)
    return checked


def carrier_driving_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.operators.matching import driving_groups
    return driving_groups(_validated(spark, sf_dir))


def tiered_candidates(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from matchbook.operators.matching import tiered_candidates as tiers
    return tiers(_ready(spark, sf_dir), cut_lineage(_snapshot_of(spark, sf_dir, month)))


def narrow_candidates(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from matchbook.operators.matching import narrow_candidates as narrow
    return narrow(_ready(spark, sf_dir), cut_lineage(_snapshot_of(spark, sf_dir, month)))


def match_links(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from matchbook.operators.matching import match_links as links
    return links(_ready(spark, sf_dir), _snapshot_of(spark, sf_dir, month))


def plan_start_candidates(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from matchbook.operators.matching import plan_start_candidates as pairs
    return pairs(_ready(spark, sf_dir), _snapshot_of(spark, sf_dir, month))


def flag_out_of_month(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from matchbook.operators.matching import flag_out_of_month as flag, match_links as links
    checked = _validated(spark, sf_dir)
    from pyspark.sql import functions as F
    ready = checked.filter(F.col("processing_status") == "P")
    out = flag(checked.select("seq_num", "processing_status", "cov_start_dt", "cov_end_dt"),
               links(ready, _snapshot_of(spark, sf_dir, month)), month)
    return out.select("seq_num", "processing_status")


def hot_key_blocks(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """Keys that many carrier rows or snapshots share, to spot placeholders before matching."""
    from matchbook.operators.matching import hot_key_blocks as blocks
    return blocks(_ready(spark, sf_dir), cut_lineage(_snapshot_of(spark, sf_dir, month)))


def carrier_file_profile(spark: SparkSession, sf_dir: str, month: str = "202701") -> DataFrame:
    """Profile the delivered carrier files of a month that is not loaded yet."""
    from matchbook.sources.carrier_files import profile_carrier_files
    return profile_carrier_files(sources(spark, sf_dir).carrier_file_line, month)


def _run(spark: SparkSession, sf_dir: str, upto: str, month: str = MONTH, mode: str = "relaxed",
         builder=None):
    from matchbook.plans.reconcile import run_month
    from matchbook.session import new_work_dir
    return run_month(spark, sources(spark, sf_dir), new_work_dir(spark, f"month-{upto}"), month,
                     BATCH, CLOCK, builder or snapshot.build_month_snapshot, mode, upto)


def match_inbound(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """Run the inbound batch on stored working tables; one row per pending row of the month."""
    return _run(spark, sf_dir, "match_inbound", month).outcomes["match_inbound"]


def match_inbound_strict(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """The inbound batch under the older strict rule."""
    return _run(spark, sf_dir, "match_inbound", month, "strict").outcomes["match_inbound"]


def _writebacks(spark: SparkSession, sf_dir: str, month: str):
    from pyspark.sql import functions as F
    from matchbook.operators import matching as m
    s = sources(spark, sf_dir)
    ready = _ready(spark, sf_dir)
    snap = cut_lineage(_snapshot_of(spark, sf_dir, month))
    links = m.match_links(ready, snap)
    return s.plan_enrt_mbr, links, ready, snap.filter(F.col("recon_month") == month)


def writeback_subscriber_id(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from matchbook.operators.matching import writeback_subscriber_id as wb
    return wb(*_writebacks(spark, sf_dir, month))


def writeback_member_id(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from matchbook.operators.matching import writeback_member_id as wb
    return wb(*_writebacks(spark, sf_dir, month))


def reprocess_unmatched(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """Reprocess after the inbound batch; stores the requeued rows and matched snapshots."""
    return _run(spark, sf_dir, "reprocess", month).outcomes["reprocess"]


def field_match_flags(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from pyspark.sql import functions as F
    from matchbook.operators.compare import field_match_flags as flags
    state = _run(spark, sf_dir, "reprocess", month)
    snap = state.table("snapshot").filter(F.col("recon_month") == month)
    return flags(state.table("carrier"), snap)


def build_outbound(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """Outbound comparison rows after inbound matching and reprocessing (stored as P)."""
    from pyspark.sql import functions as F
    from matchbook.operators.compare import OUTBOUND_COLUMNS
    state = _run(spark, sf_dir, "outbound", month)
    return state.table("outbound").filter(F.col("recon_month") == month).select(*OUTBOUND_COLUMNS)


def finalize_statuses(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    return _run(spark, sf_dir, "finalize", month).outcomes["finalize"]


def plan_counts(spark: SparkSession, sf_dir: str, month: str = PRIOR_MONTH) -> DataFrame:
    from matchbook.operators.compare import plan_counts as counts
    carrier = sources(spark, sf_dir).carrier_feed
    return counts(_snapshot_of(spark, sf_dir, month), carrier, month,
                  ordering.last_file_date(carrier))


def _outbound_detail(spark: SparkSession, sf_dir: str, month: str):
    from pyspark.sql import functions as F
    from matchbook.operators.compare import outbound_detail
    state = _run(spark, sf_dir, "reprocess", month)
    snap = state.table("snapshot").filter(F.col("recon_month") == month)
    return outbound_detail(state.table("carrier"), snap, month)


def discrepancy_long_form(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from matchbook.operators.compare import discrepancy_long_form as long_form
    return long_form(_outbound_detail(spark, sf_dir, month))


def discrepancy_summary(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    from matchbook.operators.compare import OUTBOUND_COLUMNS, discrepancy_summary as summary
    return summary(_outbound_detail(spark, sf_dir, month).select(*OUTBOUND_COLUMNS))


def reconcile_month(spark: SparkSession, sf_dir: str, month: str = MONTH,
                    builder=snapshot.build_month_snapshot) -> DataFrame:
    """The month end to end on stored working tables; returns the outbound rows.

    ``builder`` makes the snapshot; here it holds the members covered in the month.
    """
    from matchbook.operators.compare import OUTBOUND_COLUMNS
    from matchbook.plans.reconcile import reconcile_month as run
    from matchbook.session import new_work_dir
    return run(spark, sources(spark, sf_dir), new_work_dir(spark, "reconcile"), month, BATCH,
               CLOCK, builder).select(*OUTBOUND_COLUMNS)


def reconcile_month_history(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """The month end to end against seven years of coverage, ended and cancelled included.

    A membership can have several snapshot rows; ``snap_plan_enrt_mbr_id`` tells them apart.
    """
    from matchbook.operators.compare import HEADER_COLUMNS, FLAG_COLUMNS, SNAPSHOT_ROW
    from matchbook.plans.reconcile import reconcile_month as run
    from matchbook.session import new_work_dir
    rows = run(spark, sources(spark, sf_dir), new_work_dir(spark, "reconcile-history"), month, BATCH,
               CLOCK, backfill=False)
    return rows.select(*HEADER_COLUMNS[:2], SNAPSHOT_ROW, *HEADER_COLUMNS[2:], *FLAG_COLUMNS)


def _restated(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.plans.reconcile import restate_months as restate
    from matchbook.session import new_work_dir
    return restate(spark, sources(spark, sf_dir), new_work_dir(spark, "restate"), BATCH, CLOCK)


def restate_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every carrier month again, first to last, each on what the earlier ones left."""
    from matchbook.operators.compare import OUTBOUND_COLUMNS
    return _restated(spark, sf_dir).select(*OUTBOUND_COLUMNS)


def persistent_discrepancies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discrepancies open in the latest month, with the month since which each has stood."""
    from matchbook.operators.compare import persistent_discrepancies as persistent
    from matchbook.plans.reconcile import carrier_months
    return persistent(_restated(spark, sf_dir), carrier_months(sources(spark, sf_dir).carrier_feed))


def outbound_extract(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """Store the month's outbound rows, then read the stored table in full for reporting."""
    state = _run(spark, sf_dir, "outbound", month)
    return state.tables.outbound.read().select(
        "menr_rec_seq_num", "snap_person_mbrsh_id", "recon_month", "carrier_name",
        "subscr_id_match_flag")


# --- change data capture -------------------------------------------------------------

def parse_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.streaming import cdc
    return cdc.parse_changes(sources(spark, sf_dir).change_log).select(*cdc.EVENT_COLUMNS)


def route_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.streaming import cdc
    events = cdc.parse_changes(sources(spark, sf_dir).change_log)
    return cdc.route_changes(events).select(*cdc.EVENT_COLUMNS)


def project_published_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.streaming import cdc
    return cdc.project_published_columns(cdc.parse_changes(sources(spark, sf_dir).change_log))


def change_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.streaming import cdc
    return cdc.change_keys(cdc.parse_changes(sources(spark, sf_dir).change_log))


def materialize_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.streaming import cdc
    return cdc.materialize_changes(sources(spark, sf_dir).change_log)


def change_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    from matchbook.streaming import cdc
    return cdc.change_event_counts(sources(spark, sf_dir).change_log)


def build_history_snapshot(spark: SparkSession, sf_dir: str, month: str = MONTH,
                           batch_run_id: int = BATCH, now: dt.datetime = CLOCK,
                           recon_date: dt.date = RECON_DATE,
                           years: int = LOOKBACK_YEARS) -> DataFrame:
    rows = snapshot.build_history_snapshot(sources(spark, sf_dir), month, batch_run_id, now,
                                           recon_date, None, years)
    return rows.select(*snapshot.SNAPSHOT_COLUMNS)


def match_outcome_summary(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """Carrier rows of the month's inbound batch per carrier, outcome and tier used."""
    from pyspark.sql import functions as F
    from matchbook.functions.expressions import normalize_key
    from matchbook.operators.matching import match_links as links
    checked = _validated(spark, sf_dir)
    ready = checked.filter(F.col("processing_status") == "P")
    outcome = links(ready, _snapshot_of(spark, sf_dir, month)).select(
        "seq_num", "match_kind", "tier")
    rows = checked.select("seq_num", "carrier_name", "processing_status").join(
        outcome, "seq_num", "left")
    kind = F.coalesce(F.col("match_kind"), F.when(F.col("processing_status") == "R",
                                                  F.lit("rejected")))
    return (rows.groupBy(normalize_key("carrier_name", "upper").alias("carrier_name"),
                         kind.alias("outcome"), "tier")
            .agg(F.count(F.lit(1)).alias("rows")))


# --- looking back and looking after ---------------------------------------------------

SNAPSHOT_TIME = dt.datetime(2026, 12, 15)


def snapshot_as_of(spark: SparkSession, sf_dir: str, month: str = "202606",
                   day: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """A month's snapshot as the exchange's records stood on a past day."""
    from matchbook.plans.past import snapshot_as_of as as_of
    return as_of(sources(spark, sf_dir), month, day)


def retroactive_changes(spark: SparkSession, sf_dir: str, now: dt.date = RECON_DATE) -> DataFrame:
    """What has changed in each reported month since its carrier files were processed."""
    from pyspark.sql import functions as F
    from matchbook.functions.dates import is_valid_month
    from matchbook.plans import past
    s = sources(spark, sf_dir)
    return past.retroactive_changes(s, past.reported_days(s.carrier_feed, is_valid_month(F.col("recon_month"))), now)


def enrollment_history(spark: SparkSession, sf_dir: str, recon_date: dt.date = RECON_DATE,
                       years: int = LOOKBACK_YEARS) -> DataFrame:
    """Active and ended coverage of today's and the legacy system, each span once."""
    from matchbook.plans.coverage_history import enrollment_history as history
    return history(sources(spark, sf_dir), recon_date, years)


def duplicate_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """People registered under several person ids."""
    from matchbook.operators.people import duplicate_people as duplicates
    return duplicates(sources(spark, sf_dir))


def overlapping_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When people are covered by two enrollments at once."""
    from matchbook.operators.people import overlapping_coverage as overlapping
    s = sources(spark, sf_dir)
    return overlapping(s.plan_enrt_mbr, s.person_mbrsh, s.ref_code)


def near_miss_candidates(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """Unmatched carrier rows and snapshots that a typing error or two keeps apart."""
    from matchbook.operators.matching import reserve_links
    from matchbook.operators.review import near_miss_candidates as near
    ready, snap = _ready(spark, sf_dir), cut_lineage(_snapshot_of(spark, sf_dir, month))
    found = reserve_links(ready, snap)
    return near(ready.join(found.links.filter("match_kind = 'none'").select("seq_num"), "seq_num"),
                snap.join(found.taken.select("person_mbrsh_id"), "person_mbrsh_id", "left_anti"))


def match_accuracy(spark: SparkSession, sf_dir: str, month: str = MONTH) -> DataFrame:
    """The month's matches against the membership ids that carriers send back."""
    from matchbook.operators.matching import match_links as links
    from matchbook.operators.review import match_accuracy as accuracy
    ready, snap = _ready(spark, sf_dir), cut_lineage(_snapshot_of(spark, sf_dir, month))
    return accuracy(links(ready, snap), ready, snap)


def audit_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How full and varied carrier columns are per month; the last month is added to stored summaries."""
    from matchbook.operators import drift
    from matchbook.session import new_work_dir
    from matchbook.sources.storage import distinct_months
    carrier = sources(spark, sf_dir).carrier_feed
    table = drift.summary_table(spark, new_work_dir(spark, "drift"))
    months = sorted(distinct_months(carrier))
    for some in (months[:-1], months[-1:]):
        drift.add_months(table, carrier, some)
    return drift.audit_drift(table.read())


def members_to_refresh(spark: SparkSession, sf_dir: str, since: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Members whose records changed after a snapshot was taken, from the stream of changes."""
    from matchbook.session import join_path, new_work_dir
    from matchbook.streaming import cdc, refresh
    s, root = sources(spark, sf_dir), new_work_dir(spark, "refresh")
    table = refresh.changed_table(spark, join_path(root, "changed"))
    refresh.watch_changes(cdc.read_change_files(spark, s.path("change_log") + "*"), table,
                          join_path(root, "checkpoint"), since).awaitTermination()
    return refresh.members_to_refresh(table.read(), s.person_mbrsh, s.plan_enrt_mbr)
