"""Load gates, fill rates and audits."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from builders import snapshot_rows
from matchbook.operators import quality
from matchbook.plans import jobs
from oracle import assert_same, connect


def test_fill_rate_rounds_half_away_from_zero(spark):
    rows = snapshot_rows(spark, [{"person_mbrsh_id": i, "claim_num": "C" if i == 0 else None}
                                 for i in range(800)])
    got = quality.fill_rates(rows).first()
    assert got["total_rows"] == 800 and got["claim_num_pct"] == decimal.Decimal("0.13")


def test_gates_on_empty_batch_fail_only_row_count(spark):
    empty = snapshot_rows(spark, [])
    gates = {r["gate"]: (r["passed"], r["first_failure"]) for r in
             quality.quality_gates(empty).collect()}
    assert gates["row_count"] == (False, True)
    assert all(p for g, (p, _) in gates.items() if g != "row_count")


def test_gates_first_failure_in_order(spark):
    rows = snapshot_rows(spark, [{"person_mbrsh_id": i, "logical_id": "L", "claim_num": "C",
                                  "member_type": "M", "payroll_office_number": "1",
                                  "email": None} for i in range(1200)])
    gates = quality.quality_gates(rows).orderBy("gate_order").collect()
    assert [g["gate"] for g in gates if not g["passed"]] == ["email_fill"]
    assert [g["gate"] for g in gates if g["first_failure"]] == ["email_fill"]


def test_status_breakdown_and_duplicates_match_sql(spark, sf001):
    con = connect(sf001)
    assert_same(jobs.status_breakdown(spark, sf001), con, quality.STATUS_BREAKDOWN_SQL)
    assert_same(jobs.duplicate_keys(spark, sf001), con, quality.DUPLICATE_KEYS_SQL)


def test_key_audit_counts(spark, sf001):
    audit = {r["table_name"]: r for r in jobs.key_audit(spark, sf001).collect()}
    log = audit["change_log"]
    assert log["rows"] == log["distinct_keys"] + log["null_keys"] + log["extra_rows"]
    assert audit["appln"]["repeated_keys"] == 0


def test_schema_audit_flags_expected_columns(spark, sf001):
    rows = jobs.schema_audit(spark, sf001)
    assert rows.filter(~F.col("present")).count() == 0
    assert rows.filter(~F.col("type_ok")).count() == 0


def test_table_row_counts_match_sql(spark, odd):
    assert_same(jobs.table_row_counts(spark, odd), connect(odd),
                quality.table_row_counts_sql(jobs.AUDITED_TABLES))


def test_key_audit_and_temporal_profile_match_sql(spark, odd):
    con = connect(odd)
    assert_same(jobs.key_audit(spark, odd), con, quality.key_audit_sql(jobs.AUDITED_TABLES))
    assert_same(jobs.temporal_profile(spark, odd), con,
                quality.temporal_profile_sql(jobs.AUDITED_TABLES))


def test_backfill_and_fill_rates_match_sql(spark, odd):
    from matchbook.plans.load import backfilled_snapshot_sql
    con = connect(odd)
    args = (jobs.PRIOR_MONTH, jobs.BATCH, jobs.CLOCK)
    assert_same(jobs.backfill_merge(spark, odd), con, backfilled_snapshot_sql(*args))
    assert_same(jobs.fill_rates(spark, odd), con, quality.fill_rates_sql().replace(
        "{rows}", backfilled_snapshot_sql(*args, all_columns=True)))
