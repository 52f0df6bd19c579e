"""Months, coverage overlap and continuous coverage chains."""

from __future__ import annotations

import datetime as dt

from builders import frame
from matchbook.functions.dates import month_bounds, resolve_recon_month
from matchbook.operators import temporal
from matchbook.sources.schemas import SOURCE_SCHEMAS


def test_resolve_month():
    assert resolve_recon_month(as_of=dt.date(2026, 3, 31)) == "202602"
    assert resolve_recon_month("202612") == "202612"
    assert month_bounds("202602") == (dt.date(2026, 2, 1), dt.date(2026, 2, 28))


def _span(i, start, end, plan="A11", member=1, status=201):
    return {"plan_enrt_mbr_id": i, "plan_enrt_id": 1, "person_mbrsh_id": member, "enrt_cd": plan,
            "hpf_plan_id": 9002, "member_enrt_status_cd": status, "member_cov_start_dt": start,
            "member_cov_end_dt": end}


def test_overlap_edges(spark):
    rows = frame(spark, SOURCE_SCHEMAS["plan_enrt_mbr"], [
        _span(1, dt.date(2026, 11, 1), dt.date(2026, 12, 1)),
        _span(2, dt.date(2026, 12, 31), None),
        _span(3, None, None),
    ])
    got = sorted(r[0] for r in temporal.covered_enrollments(rows, "202612").collect())
    assert got == [1, 2]


def test_chain_start_follows_exact_adjacency(spark):
    ref = frame(spark, SOURCE_SCHEMAS["ref_code"], [
        {"reference_data_id": 201, "reference_type": "EnrollmentStatus", "reference_code": "ACT",
         "reference_desc": "Active"}])
    rows = frame(spark, SOURCE_SCHEMAS["plan_enrt_mbr"], [
        _span(1, dt.date(2026, 1, 1), dt.date(2026, 3, 31)),
        _span(2, dt.date(2026, 4, 1), dt.date(2026, 6, 30)),
        _span(3, dt.date(2026, 8, 1), None),
        _span(4, dt.date(2026, 7, 1), dt.date(2026, 7, 31), plan="B"),
        _span(5, dt.date(2026, 2, 1), dt.date(2026, 3, 31)),
    ])
    got = {r["plan_enrt_mbr_id"]: r["continuous_start"]
           for r in temporal.continuous_coverage_start(rows, ref).collect()}
    assert got[2] == dt.date(2026, 1, 1) and got[3] == dt.date(2026, 8, 1)
    assert got[4] == dt.date(2026, 7, 1) and got[5] == dt.date(2026, 2, 1)
