"""Seven years of coverage from today's and the legacy enrollment system in one history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions.codes import current_codes
from matchbook.functions.windows import top1
from matchbook.operators.enrich import eligible_members
from matchbook.operators.picks import (LATEST_ATTRIBUTES_SQL, LATEST_NAME_SQL, latest_attributes,
                                       latest_name)
from matchbook.operators.temporal import current_rows, valid_coverage
from matchbook.plans.snapshot import ACTIVE_STATUSES, HISTORY_STATUSES, preload_latest_plans
from matchbook.sources.schemas import column_types, SOURCE_SCHEMAS
from matchbook.sources.tables import Sources

# Legacy membership columns under today's names.
LEGACY_MEMBERSHIP = {"person_mbrsh_id": "person_membership_id", "appln_id": "application_id",
                     "is_prim_appl_cd": "is_primary_application_code",
                     "is_cov_reqd_cd": "is_cover_required_code"}

OUTPUT = ["source_system", "plan_enrt_mbr_id", "plan_enrt_id", "person_mbrsh_id", "person_id", "appln_id",
          "logical_id", "first_na", "middle_na", "last_na", "birth_dt", "gender_code", "mbr_ssn_num", "claim_num",
          "plan_cd", "carrier_name", "cov_start_dt", "cov_end_dt", "status_cd"]


def harmonize(rows: DataFrame, names: dict[str, str], layout: str) -> DataFrame:
    """Rows with columns renamed by ``names`` and in the columns of ``layout``; lacking ones are null."""
    rows = rows.withColumnsRenamed(names)
    return rows.select(*[F.col(c).cast(kind).alias(c) if c in rows.columns else F.lit(None).cast(kind).alias(c)
                         for c, kind in column_types(layout)])


def legacy_sources(src: Sources) -> Sources:
    """The legacy memberships and enrollments in the layout of today's tables."""
    return (src.with_table("person_mbrsh", harmonize(src.legacy_mbrsh, LEGACY_MEMBERSHIP,
                                                     SOURCE_SCHEMAS["person_mbrsh"]))
            .with_table("plan_enrt_mbr", harmonize(src.legacy_plan_enrt_mbr, {}, SOURCE_SCHEMAS["plan_enrt_mbr"])))


def _spans(src: Sources, system: str, recon_date: dt.date, years: int) -> DataFrame:
    """Valid spans of members who require coverage, with their current status text."""
    plans = valid_coverage(preload_latest_plans(src, recon_date, years)).filter(
        F.col("member_cov_start_dt").isNotNull()).drop("status_cd")
    status = current_codes(src.ref_code).filter(F.col("reference_type") == "EnrollmentStatus").select(
        F.col("reference_data_id").alias("member_enrt_status_cd"), F.col("reference_code").alias("status_cd"))
    members = eligible_members(src.person_mbrsh, src.appln, src.ref_code).select(
        F.col("person_membership_id").alias("person_mbrsh_id"), F.col("application_id").alias("appln_id"), "active")
    people = src.person_mbrsh.select(F.col("person_membership_id").alias("person_mbrsh_id"), "person_id")
    return (plans.join(status, "member_enrt_status_cd").join(members, "person_mbrsh_id")
            .join(people, "person_mbrsh_id").withColumn("source_system", F.lit(system)))


def enrollment_history(src: Sources, recon_date: dt.date, years: int = 7) -> DataFrame:
    """Each span of active or ended coverage once, whichever system it stands in.

    Active spans come from today's system.  Ended ones of both systems are compared by person,
    plan and dates; the newest application's stays, and today's record before the legacy one.
    """
    current = _spans(src, "current", recon_date, years)
    legacy = _spans(legacy_sources(src), "legacy", recon_date, years)
    active = current.filter(F.col("status_cd").isin(ACTIVE_STATUSES) & F.col("active"))
    ended = top1(current.unionByName(legacy).filter(F.col("status_cd").isin(HISTORY_STATUSES)),
                 ["person_id", "plan_cd", "member_cov_start_dt", "member_cov_end_dt"],
                 [F.col("appln_id").desc(), F.col("source_system").asc(), F.col("plan_enrt_mbr_id").desc()])

    names = latest_name(src.person_name).select(
        "person_membership_id", F.col("first_name").alias("first_na"), F.col("middle_name").alias("middle_na"),
        F.col("last_name").alias("last_na"))
    attrs = latest_attributes(src.person_addl_attr).select(
        "person_membership_id", F.col("birth_date").alias("birth_dt"), "gender_code",
        F.col("ssn_tx").alias("mbr_ssn_num"), F.col("csa_csf_num").alias("claim_num"))
    today = names.join(attrs, "person_membership_id", "full_outer").withColumnRenamed(
        "person_membership_id", "person_mbrsh_id").withColumn("source_system", F.lit("current"))
    before = top1(current_rows(src.legacy_person, "effv_end_dt"), ["person_mbrsh_id"],
                  [F.col("legacy_person_id").desc()])
    before = before.select("person_mbrsh_id", "first_na", "middle_na", "last_na", F.col("dob_dt").alias("birth_dt"),
                           F.col("gender_cd").alias("gender_code"), F.col("ssn_tx").alias("mbr_ssn_num"),
                           F.col("csa_csf_num").alias("claim_num"), F.lit("legacy").alias("source_system"))
    logical = src.appln.select("appln_id", F.col("logcl_appln_id_tx").alias("logical_id"))
    return (active.unionByName(ended).join(logical, "appln_id", "left")
            .join(today.unionByName(before), ["source_system", "person_mbrsh_id"], "left")
            .withColumnsRenamed({"member_cov_start_dt": "cov_start_dt", "member_cov_end_dt": "cov_end_dt"})
            .select(*OUTPUT))


def _spans_sql(system: str, spans: str, members: str, member: str, application: str, cover: str) -> str:
    return f"""
  SELECT '{system}' AS source_system, e.plan_enrt_mbr_id, e.plan_enrt_id, e.person_mbrsh_id, m.person_id,
         a.appln_id, a.logcl_appln_id_tx AS logical_id, e.enrt_cd AS plan_cd, c.carrier_name,
         e.member_cov_start_dt AS cov_start_dt, e.member_cov_end_dt AS cov_end_dt, r.reference_code AS status_cd,
         a.appln_rtrd_cd IS NULL AND a.appln_status_cd IN (
           SELECT reference_data_id FROM ref_code WHERE effective_end_date IS NULL
             AND reference_code = 'SMT' AND reference_type = 'ApplicationStatus') AS active
  FROM (SELECT p.* FROM {spans} p JOIN plan_catalog x ON p.enrt_cd = x.plan_cd AND p.hpf_plan_id = x.hpf_plan_id
        WHERE effv_end_dt IS NULL AND (member_cov_end_dt IS NULL OR member_cov_end_dt >= DATE '{{lookback_day}}')
        QUALIFY row_number() OVER (PARTITION BY person_mbrsh_id, enrt_cd, member_cov_start_dt
                                   ORDER BY plan_enrt_mbr_id DESC) = 1) e
  JOIN plan_catalog c ON e.enrt_cd = c.plan_cd AND e.hpf_plan_id = c.hpf_plan_id
  JOIN {members} m ON m.{member} = e.person_mbrsh_id
  JOIN appln a ON a.appln_id = m.{application}
  JOIN ref_code r ON r.reference_data_id = e.member_enrt_status_cd AND r.effective_end_date IS NULL
  WHERE e.member_cov_start_dt IS NOT NULL
    AND (e.member_cov_end_dt IS NULL OR e.member_cov_end_dt >= e.member_cov_start_dt)
    AND m.{cover} IN (SELECT reference_data_id FROM ref_code
                      WHERE reference_code = 'YES' AND effective_end_date IS NULL)"""


ENROLLMENT_HISTORY_SQL = "WITH spans AS (" + _spans_sql(
    "current", "plan_enrt_mbr", "person_mbrsh", "person_membership_id", "application_id",
    "is_cover_required_code") + """
  UNION ALL""" + _spans_sql(
    "legacy", "legacy_plan_enrt_mbr", "legacy_mbrsh", "person_mbrsh_id", "appln_id", "is_cov_reqd_cd") + """
),
kept AS (
  SELECT * FROM spans WHERE source_system = 'current' AND status_cd = 'ACT' AND active
  UNION ALL
  (SELECT * FROM spans WHERE status_cd IN ('DEN_INI', 'CNC', 'SUSP')
   QUALIFY row_number() OVER (PARTITION BY person_id, plan_cd, cov_start_dt, cov_end_dt
                              ORDER BY appln_id DESC, source_system, plan_enrt_mbr_id DESC) = 1)
),
n AS (""" + LATEST_NAME_SQL + """),
t AS (""" + LATEST_ATTRIBUTES_SQL + """),
l AS (SELECT * FROM legacy_person WHERE effv_end_dt IS NULL
      QUALIFY row_number() OVER (PARTITION BY person_mbrsh_id ORDER BY legacy_person_id DESC) = 1)
SELECT k.source_system, k.plan_enrt_mbr_id, k.plan_enrt_id, k.person_mbrsh_id, k.person_id, k.appln_id, k.logical_id,
       coalesce(n.first_name, l.first_na) AS first_na, coalesce(n.middle_name, l.middle_na) AS middle_na,
       coalesce(n.last_name, l.last_na) AS last_na, coalesce(t.birth_date, l.dob_dt) AS birth_dt,
       coalesce(t.gender_code, l.gender_cd) AS gender_code, coalesce(t.ssn_tx, l.ssn_tx) AS mbr_ssn_num,
       coalesce(t.csa_csf_num, l.csa_csf_num) AS claim_num, k.plan_cd, k.carrier_name, k.cov_start_dt, k.cov_end_dt,
       k.status_cd
FROM kept k
LEFT JOIN n ON k.source_system = 'current' AND n.person_membership_id = k.person_mbrsh_id
LEFT JOIN t ON k.source_system = 'current' AND t.person_membership_id = k.person_mbrsh_id
LEFT JOIN l ON k.source_system = 'legacy' AND l.person_mbrsh_id = k.person_mbrsh_id
"""
