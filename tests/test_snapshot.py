"""The month snapshot's codes on hand-written rows, and the laws of a restatement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import frame
from matchbook.plans import jobs, snapshot
from matchbook.plans.reconcile import restate_months
from matchbook.session import new_work_dir
from matchbook.sources.schemas import SOURCE_SCHEMAS
from matchbook.sources.tables import Sources
from oracle import rows_of


def test_sex_and_primary_codes(spark):
    rows = {
        "ref_code": [{"reference_data_id": i, "reference_type": t, "reference_code": c, "rcno_code": r}
                     for i, t, c, r in ((1, "YesNo", "YES", None), (2, "YesNo", "NO", None), (601, "Gender", "FEM", "F"),
                                        (604, "Gender", "NONE", None))],
        "plan_catalog": [{"hpf_plan_id": 1, "plan_cd": "A", "carrier_name": "KAPA"}],
        "person_mbrsh": [{"person_membership_id": i, "application_id": i, "is_primary_application_code": p}
                         for i, p in ((1, 1), (2, 2), (3, None), (4, 99))],
        "plan_enrt_mbr": [{"plan_enrt_mbr_id": i, "person_mbrsh_id": i, "enrt_cd": "A", "hpf_plan_id": 1,
                           "member_cov_start_dt": dt.date(2026, 1, 1)} for i in (1, 2, 3, 4)],
        "person_addl_attr": [{"person_additional_attribute_id": i, "person_membership_id": i, "gender_code": g}
                             for i, g in ((1, 601), (2, 999), (3, None), (4, 604))],
    }
    src = Sources(spark, None, {t: frame(spark, SOURCE_SCHEMAS[t], rows.get(t, [])) for t in SOURCE_SCHEMAS})
    got = snapshot.build_month_snapshot(src, "202612", 1, jobs.CLOCK).collect()
    assert [(r["seq_num"], r["sex_cd"], r["is_primary"], r["relationship_cd"]) for r in sorted(got)] == [
        (1, "F", "Y", "18"), (2, "U", "N", None), (3, "U", None, None), (4, "U", None, None)]


def test_a_later_month_restates_no_earlier_row(spark, sf0001):
    src = jobs.sources(spark, sf0001)

    def upto(month: str) -> Sources:
        return src.with_table("carrier_feed", src.carrier_feed.filter(F.col("recon_month") <= month))

    one = restate_months(spark, upto("202607"), new_work_dir(spark, "one"), 1, jobs.CLOCK).collect()
    root = new_work_dir(spark, "two")
    both = restate_months(spark, upto("202608"), root, 1, jobs.CLOCK).collect()
    assert one and rows_of(one) == rows_of(r for r in both if r["recon_month"] == "202607") and len(both) > len(one)
    assert rows_of(restate_months(spark, upto("202608"), root, 1, jobs.CLOCK).collect()) == rows_of(both)


def test_members_looked_up_once_serve_every_month(spark, sf0001):
    src = jobs.sources(spark, sf0001)
    details = snapshot.member_details(src).persist()
    for month in (jobs.PRIOR_MONTH, jobs.MONTH):
        alone = snapshot.build_month_snapshot(src, month, 1, jobs.CLOCK, 5)
        shared = snapshot.build_month_snapshot(src, month, 1, jobs.CLOCK, 5, details)
        assert sorted(map(str, alone.collect())) == sorted(map(str, shared.collect()))
    # Nobody is looked up again.
    assert any("person_adr" in f for f in alone.inputFiles())
    assert not any("person_adr" in f for f in shared.inputFiles())
    details.unpersist()
