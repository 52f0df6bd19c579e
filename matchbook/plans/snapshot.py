"""Snapshot builds: the one-month snapshot and the shared lookback relation.

The month snapshot joins each current membership to its plan for the month and
to one row of each lookup.  Every lookup is a top-1 keyed by membership, so the
shuffles of the picks already partition the data by the join key and the join
chain adds no further exchange on the member side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.functions.dates import month_bounds
from matchbook.functions.codes import code_ids, decode_code, flag_code, is_code, translate_by_id, translate_by_text
from matchbook.functions.windows import top1
from matchbook.operators.enrich import with_primary_flag
from matchbook.operators.ordering import assign_seq_num
from matchbook.operators.picks import (latest_attributes, latest_employment, latest_name,
                                       latest_plan, plans_with_carrier, preferred_addresses,
                                       preferred_contacts, primary_subscriber)
from matchbook.operators.temporal import current_rows, lookback_filter
from matchbook.sources.schemas import column_names, SNAPSHOT_SCHEMA
from matchbook.sources.tables import Sources

# Job name stamped on snapshot rows by the monthly load.
SNAPSHOT_JOB = "INT-REC-MST-DATA-MLY-PRC"

SNAPSHOT_COLUMNS = column_names(SNAPSHOT_SCHEMA)


def _lookup(df: DataFrame, key: str, columns: dict[str, str], prefix: str) -> DataFrame:
    """A lookup frame with its key renamed to ``<prefix>_key`` and columns renamed."""
    return df.select(F.col(key).alias(f"{prefix}_key"),
                     *[F.col(src).alias(dst) for src, dst in columns.items()])


def _left(base: DataFrame, lookup: DataFrame, base_key: str, prefix: str) -> DataFrame:
    return base.join(lookup, base[base_key] == lookup[f"{prefix}_key"], "left").drop(
        f"{prefix}_key")


def _primary_letter(ref: DataFrame) -> Column:
    """``Y`` for the YES id, ``N`` for the NO id, else null."""
    code = "is_primary_application_code"
    return (F.when(is_code(code, code_ids(ref, "YES")), F.lit("Y"))
            .when(is_code(code, code_ids(ref, "NO")), F.lit("N")))


def build_month_snapshot(src: Sources, month: str, batch_run_id: int, now: dt.datetime,
                         seq_start: int = 1, details: DataFrame | None = None) -> DataFrame:
    """One row per current membership covered in the month, numbered in the order of their ids.

    ``details``: ``member_details`` of the same tables, kept by callers that build several months.
    """
    # Lookups add one row at most, so the members are numbered while their rows are still short.
    members = assign_seq_num(_covered_members(src, month), [F.col("person_membership_id").asc()],
                             start=seq_start, out="seq_num")
    return _month_rows(src, members, month, batch_run_id, now, details).select(*SNAPSHOT_COLUMNS)


def month_snapshot_rows(src: Sources, month: str, batch_run_id: int, now: dt.datetime) -> DataFrame:
    """The rows of the month snapshot without their numbers, so that a reader of few columns
    computes only those."""
    return _month_rows(src, _covered_members(src, month), month, batch_run_id, now).drop("seq_num")


def _covered_members(src: Sources, month: str) -> DataFrame:
    """Current memberships with their plan for the month."""
    members = with_primary_flag(current_rows(src.person_mbrsh), src.ref_code).select(
        "person_membership_id", "application_id", "is_primary_application_code", "is_primary")
    plan = _lookup(latest_plan(src.plan_enrt_mbr, src.plan_catalog, month), "person_mbrsh_id", {
        "plan_cd": "plan_cd", "carrier_name": "carrier_name",
        "member_cov_start_dt": "cov_str_dt", "member_cov_end_dt": "cov_end_dt",
        "issuer_assigned_subscriber_id": "subscr_id", "issuer_assigned_member_id": "mbr_id"},
        "lp")
    return members.join(plan, members["person_membership_id"] == plan["lp_key"], "inner").drop("lp_key")


def member_details(src: Sources) -> DataFrame:
    """What the month snapshot looks up for each current membership, whatever the month."""
    return _with_details(src, current_rows(src.person_mbrsh).select(
        "person_membership_id", "application_id").distinct())


def _with_details(src: Sources, base: DataFrame) -> DataFrame:
    """Memberships with names, attributes, employment, contacts, addresses and subscriber SSN."""
    ref = src.ref_code
    name = _lookup(latest_name(src.person_name), "person_membership_id", {
        "first_name": "first_na", "middle_name": "_middle", "last_name": "last_na"}, "ln")
    attrs = latest_attributes(src.person_addl_attr)
    la = _lookup(translate_by_id(attrs, "gender_code", ref, "Gender", "_sex", current_only=False),
                 "person_membership_id", {"birth_date": "birth_dt", "_sex": "sex_cd",
                                          "ssn_tx": "mbr_ssn_num", "csa_csf_num": "claim_num"}, "la")
    emp = _lookup(latest_employment(src.person_employment), "person_mbrsh_id", {
        "member_type": "member_type", "payroll_office_number": "payroll_office_number"}, "le")
    contact = _lookup(preferred_contacts(src.person_contact, ref), "person_membership_id",
                      {"phone_number": "phone_num", "email": "email"}, "pc")
    addr = _lookup(preferred_addresses(src.person_adr, ref), "person_membership_id", {
        "m_line1_address": "adr_str_1", "m_line2_address": "adr_str_2",
        "m_line3_address": "adr_str_3", "m_city": "city_na", "m_state_code": "state_cd",
        "m_zip_code": "zip_code", "m_country_code": "ctry_cd",
        "h_line1_address": "home_adr_str_1", "h_line2_address": "home_adr_str_2",
        "h_line3_address": "home_adr_str_3", "h_city": "home_city_na",
        "h_state_code": "home_state_cd", "h_zip_code": "home_zip_code",
        "h_country_code": "home_ctry_cd"}, "pa")
    pss = _lookup(primary_subscriber(src.person_mbrsh, src.person_addl_attr, ref, attrs),
                  "application_id", {"subscr_ssn_num": "subscr_ssn_num"}, "ps")

    base = _left(base, pss, "application_id", "ps")
    for lookup, prefix in ((name, "ln"), (la, "la"), (emp, "le"), (contact, "pc"),
                           (addr, "pa")):
        base = _left(base, lookup, "person_membership_id", prefix)
    return base


def _month_rows(src: Sources, members: DataFrame, month: str, batch_run_id: int, now: dt.datetime,
                details: DataFrame | None = None) -> DataFrame:
    """Snapshot rows of the covered ``members``, with their ``seq_num`` if they have one."""
    if details is None:
        base = _with_details(src, members)
    else:
        known = details.withColumnsRenamed({"person_membership_id": "_d_id", "application_id": "_d_app"})
        base = members.join(known, (F.col("person_membership_id") == F.col("_d_id"))
                            & F.col("application_id").eqNullSafe(F.col("_d_app")), "left")
    null_s = F.lit(None).cast("string")
    number = F.col("seq_num") if "seq_num" in members.columns else F.lit(None).cast("long").alias("seq_num")
    return base.select(
        number,
        F.lit(month).alias("recon_month"),
        F.lit(batch_run_id).cast("long").alias("batch_run_id"),
        F.col("person_membership_id").alias("person_mbrsh_id"),
        F.col("application_id").alias("appln_id"),
        null_s.alias("logical_id"),
        _primary_letter(src.ref_code).alias("is_primary"),
        "first_na",
        F.coalesce(F.col("_middle"), F.lit("")).alias("middle_na"),
        "last_na", "birth_dt",
        F.coalesce("sex_cd", F.lit("U")).alias("sex_cd"),
        "mbr_ssn_num", "subscr_ssn_num", "claim_num", "member_type", "payroll_office_number",
        "plan_cd", "carrier_name", "cov_str_dt", "cov_end_dt",
        F.lit(None).cast("date").alias("extnd_cov_end_dt"),
        "subscr_id", "mbr_id", "phone_num", "email",
        "adr_str_1", "adr_str_2", "adr_str_3", "city_na", "state_cd", "zip_code", "ctry_cd",
        "home_adr_str_1", "home_adr_str_2", "home_adr_str_3", "home_city_na", "home_state_cd",
        "home_zip_code", "home_ctry_cd",
        F.when(F.col("is_primary"), F.lit("18")).otherwise(null_s).alias("relationship_cd"),
        null_s.alias("matched_sw"), null_s.alias("mul_match_sw"), null_s.alias("mapped_sw"),
        F.lit("P").alias("processing_status"), null_s.alias("comments"),
        F.lit(SNAPSHOT_JOB).alias("created_by"),
        F.lit(now).cast("timestamp_ntz").alias("created_dt"),
        F.lit(SNAPSHOT_JOB).alias("updated_by"),
        F.lit(now).cast("timestamp_ntz").alias("updated_dt"),
    )


def preload_latest_plans(src: Sources, recon_date: dt.date, years: int = 7) -> DataFrame:
    """Current enrollments within the lookback, one per (membership, plan, start).

    The shared relation the history snapshot reads several times; callers persist it.
    """
    rows = current_rows(src.plan_enrt_mbr, "effv_end_dt")
    rows = plans_with_carrier(lookback_filter(rows, recon_date, years), src.plan_catalog)
    rows = rows.withColumn("plan_cd", F.col("enrt_cd"))
    picked = top1(rows, ["person_mbrsh_id", "plan_cd", "member_cov_start_dt"],
                  [F.col("plan_enrt_mbr_id").desc()])
    picked = decode_code(picked, "member_enrt_status_cd", src.ref_code, "status_cd")
    return picked.select("person_mbrsh_id", "plan_cd", "member_cov_start_dt", "plan_enrt_mbr_id",
                         "plan_enrt_id", "carrier_name", "member_cov_end_dt",
                         "member_enrt_status_cd", "status_cd", "issuer_assigned_subscriber_id",
                         "issuer_assigned_member_id")


PRELOAD_LATEST_PLANS_SQL = """
SELECT e.person_mbrsh_id, e.enrt_cd AS plan_cd, e.member_cov_start_dt, e.plan_enrt_mbr_id,
       e.plan_enrt_id, c.carrier_name, e.member_cov_end_dt, e.member_enrt_status_cd,
       r.reference_code AS status_cd, e.issuer_assigned_subscriber_id,
       e.issuer_assigned_member_id
FROM plan_enrt_mbr e
JOIN plan_catalog c ON e.enrt_cd = c.plan_cd AND e.hpf_plan_id = c.hpf_plan_id
LEFT JOIN ref_code r ON r.reference_data_id = e.member_enrt_status_cd
WHERE e.effv_end_dt IS NULL
  AND (e.member_cov_end_dt IS NULL OR e.member_cov_end_dt >= DATE '{lookback_day}')
QUALIFY row_number() OVER (PARTITION BY e.person_mbrsh_id, e.enrt_cd, e.member_cov_start_dt
                           ORDER BY e.plan_enrt_mbr_id DESC) = 1
"""


def _month_snapshot_sql() -> str:
    from matchbook.operators import picks as p
    return """
WITH lp AS (""" + p.LATEST_PLAN_SQL + """),
ln AS (""" + p.LATEST_NAME_SQL + """),
la AS (""" + p.LATEST_ATTRIBUTES_SQL + """),
le AS (""" + p.LATEST_EMPLOYMENT_SQL + """),
ph AS (""" + p.PREFERRED_PHONE_SQL + """),
em AS (""" + p.PREFERRED_EMAIL_SQL + """),
ma AS (""" + p.PREFERRED_MAIL_ADDRESS_SQL + """),
ha AS (""" + p.PREFERRED_HOME_ADDRESS_SQL + """),
ps AS (""" + p.PRIMARY_SUBSCRIBER_SQL + """),
base AS (
  SELECT m.person_membership_id, m.application_id,
         CASE WHEN m.is_primary_application_code IN """ + p._YES_ID_SQL + """ THEN 'Y'
              WHEN m.is_primary_application_code IN """ + p._NO_ID_SQL + """ THEN 'N' END AS prim,
         lp.plan_cd, lp.carrier_name, lp.member_cov_start_dt, lp.member_cov_end_dt,
         lp.issuer_assigned_subscriber_id, lp.issuer_assigned_member_id,
         ln.first_name, ln.middle_name, ln.last_name, la.birth_date, g.rcno_code AS sex, la.ssn_tx,
         la.csa_csf_num, le.member_type, le.payroll_office_number, ph.phone_number, em.email,
         ma.line1_address AS a1, ma.line2_address AS a2, ma.line3_address AS a3, ma.city AS ac,
         ma.state_code AS ast, ma.zip_code AS az, ma.country_code AS actry,
         ha.line1_address AS h1, ha.line2_address AS h2, ha.line3_address AS h3, ha.city AS hc,
         ha.state_code AS hst, ha.zip_code AS hz, ha.country_code AS hctry,
         ps.subscr_ssn_num
  FROM person_mbrsh m
  JOIN lp ON lp.person_mbrsh_id = m.person_membership_id
  LEFT JOIN ln ON ln.person_membership_id = m.person_membership_id
  LEFT JOIN la ON la.person_membership_id = m.person_membership_id
  LEFT JOIN ref_code g ON g.reference_data_id = la.gender_code AND g.reference_type = 'Gender'
  LEFT JOIN le ON le.person_mbrsh_id = m.person_membership_id
  LEFT JOIN ph ON ph.person_membership_id = m.person_membership_id
  LEFT JOIN em ON em.person_membership_id = m.person_membership_id
  LEFT JOIN ma ON ma.person_membership_id = m.person_membership_id
  LEFT JOIN ha ON ha.person_membership_id = m.person_membership_id
  LEFT JOIN ps ON ps.application_id = m.application_id
  WHERE m.effective_end_date IS NULL
)
SELECT CAST({seq_start} - 1 + row_number() OVER (ORDER BY person_membership_id) AS BIGINT)
         AS seq_num,
       '{month}' AS recon_month, CAST({batch_run_id} AS BIGINT) AS batch_run_id,
       person_membership_id AS person_mbrsh_id, application_id AS appln_id,
       CAST(NULL AS VARCHAR) AS logical_id, prim AS is_primary,
       first_name AS first_na, coalesce(middle_name, '') AS middle_na, last_name AS last_na,
       birth_date AS birth_dt, coalesce(sex, 'U') AS sex_cd, ssn_tx AS mbr_ssn_num,
       subscr_ssn_num, csa_csf_num AS claim_num, member_type, payroll_office_number, plan_cd,
       carrier_name, member_cov_start_dt AS cov_str_dt, member_cov_end_dt AS cov_end_dt,
       CAST(NULL AS DATE) AS extnd_cov_end_dt, issuer_assigned_subscriber_id AS subscr_id,
       issuer_assigned_member_id AS mbr_id, phone_number AS phone_num, email,
       a1 AS adr_str_1, a2 AS adr_str_2, a3 AS adr_str_3, ac AS city_na, ast AS state_cd,
       az AS zip_code, actry AS ctry_cd, h1 AS home_adr_str_1, h2 AS home_adr_str_2,
       h3 AS home_adr_str_3, hc AS home_city_na, hst AS home_state_cd, hz AS home_zip_code,
       hctry AS home_ctry_cd, CASE WHEN prim = 'Y' THEN '18' END AS relationship_cd,
       CAST(NULL AS VARCHAR) AS matched_sw, CAST(NULL AS VARCHAR) AS mul_match_sw,
       CAST(NULL AS VARCHAR) AS mapped_sw, 'P' AS processing_status,
       CAST(NULL AS VARCHAR) AS comments, '""" + SNAPSHOT_JOB + """' AS created_by,
       TIMESTAMP '{now}' AS created_dt, '""" + SNAPSHOT_JOB + """' AS updated_by,
       TIMESTAMP '{now}' AS updated_dt
FROM base
"""


BUILD_MONTH_SNAPSHOT_SQL = _month_snapshot_sql()


# Enrollment statuses of the two branches of the history snapshot.
ACTIVE_STATUSES = ["ACT"]
HISTORY_STATUSES = ["DEN_INI", "CNC", "SUSP"]
NAME_WIDTH = 30


def build_history_snapshot(src: Sources, month: str, batch_run_id: int, now: dt.datetime,
                           recon_date: dt.date | None = None, carriers=None,
                           years: int = 7, seq_start: int = 1) -> DataFrame:
    """The seven-year snapshot: active plus deduplicated historical enrollments, enriched.

    Active rows: submitted, non-retired applications whose member requires coverage,
    with an ``ACT`` enrollment in the lookback.  Historical rows: ``DEN_INI``,
    ``CNC`` or ``SUSP`` enrollments, one per (person, plan, span) from the newest
    application.  Both carry names (cut to 30), SSNs, subscriber SSN, home phone,
    newest email, the address owner's mailing and home addresses, relationship and
    the outbound gender and payroll codes, projected to the snapshot columns and the
    ``plan_enrt_mbr_id`` that each row stands for.
    """
    from matchbook.operators import enrich
    from matchbook.operators.temporal import valid_coverage

    ref = src.ref_code
    recon_date = recon_date or month_bounds(month)[1]
    plans = valid_coverage(preload_latest_plans(src, recon_date, years))
    if carriers:
        plans = plans.filter(F.col("carrier_name").isin(list(carriers)))
    plans = flag_code(plans, "member_enrt_status_cd",
                      code_ids(ref, ACTIVE_STATUSES, "EnrollmentStatus"), "_act")
    plans = flag_code(plans, "member_enrt_status_cd",
                      code_ids(ref, HISTORY_STATUSES, "EnrollmentStatus"), "_hist")
    plans = plans.filter(F.col("_act") | F.col("_hist"))

    members = flag_code(src.person_mbrsh, "is_cover_required_code", code_ids(ref, "YES"),
                        "_cover").filter(F.col("_cover"))
    apps = flag_code(src.appln, "appln_status_cd", code_ids(ref, "SMT", "ApplicationStatus"),
                     "_smt").select(F.col("appln_id").alias("_app_id"), "logcl_appln_id_tx",
                                    (F.col("_smt") & F.col("appln_rtrd_cd").isNull())
                                    .alias("_submitted"))
    base = (members.join(apps, members["application_id"] == apps["_app_id"], "inner")
            .join(plans, members["person_membership_id"] == plans["person_mbrsh_id"], "inner"))
    base = base.select("person_membership_id", "person_id", "application_id",
                       "is_primary_application_code", "logcl_appln_id_tx", "plan_cd",
                       "member_cov_start_dt", "member_cov_end_dt", "plan_enrt_id",
                       "plan_enrt_mbr_id", "issuer_assigned_member_id",
                       "issuer_assigned_subscriber_id", "carrier_name", "_act", "_hist",
                       "_submitted")
    active = base.filter(F.col("_act") & F.col("_submitted"))
    history = top1(base.filter(F.col("_hist")),
                   ["person_id", "plan_cd", "member_cov_start_dt", "member_cov_end_dt"],
                   [F.col("application_id").desc(), F.col("plan_enrt_mbr_id").desc()])
    rows = active.unionByName(history).drop("_act", "_hist", "_submitted").distinct()
    # Lookups add one row at most, so the rows are numbered while they are still short.
    rows = assign_seq_num(rows, [F.col("person_membership_id").asc(), F.col("plan_enrt_mbr_id").asc()],
                          start=seq_start, out="seq_num")

    # Ended memberships are looked up like current ones.
    people = src.person_mbrsh.withColumn("effective_end_date", F.lit(None).cast("date"))
    name = _lookup(latest_name(src.person_name), "person_membership_id", {
        "first_name": "_first", "middle_name": "_middle", "last_name": "_last"}, "ln")
    attrs = latest_attributes(src.person_addl_attr)
    la = _lookup(translate_by_id(attrs, "gender_code", ref, "Gender", "_sex",
                                 current_only=False, default="U"),
                 "person_membership_id", {"birth_date": "birth_dt", "ssn_tx": "mbr_ssn_num",
                                          "csa_csf_num": "claim_num", "_sex": "sex_cd"}, "la")
    emp = _lookup(translate_by_text(latest_employment(src.person_employment),
                                    "payroll_office_number", ref, "PayrollOfficeNumber", "_po",
                                    current_only=False),
                  "person_mbrsh_id", {"member_type": "member_type",
                                      "_po": "payroll_office_number"}, "le")
    sub = _lookup(enrich.subscriber_ssn(people, src.person_addl_attr, ref),
                  "person_membership_id", {"subscr_ssn_num": "subscr_ssn_num",
                                           "is_primary": "_primary"}, "ss")
    phone = _lookup(enrich.home_phone(src.person_contact, ref), "person_membership_id",
                    {"phone_number": "phone_num"}, "ph")
    email = _lookup(enrich.newest_email(src.person_contact), "person_membership_id",
                    {"email": "email"}, "em")
    mail = _lookup(enrich.mailing_address(people, src.person_addl_attr, src.person_adr,
                                          ref), "person_membership_id", {
        "adr_str_1": "adr_str_1", "adr_str_2": "adr_str_2", "adr_str_3": "adr_str_3",
        "city_na": "city_na", "state_cd": "state_cd", "zip_code": "zip_code",
        "ctry_cd": "ctry_cd"}, "ma")
    home = _lookup(enrich.home_address(people, src.person_addl_attr, src.person_adr,
                                       ref), "person_membership_id", {
        "adr_str_1": "home_adr_str_1", "adr_str_2": "home_adr_str_2",
        "adr_str_3": "home_adr_str_3", "city_na": "home_city_na", "state_cd": "home_state_cd",
        "zip_code": "home_zip_code", "ctry_cd": "home_ctry_cd"}, "ha")
    rel = _lookup(enrich.relationship_code(people, ref), "person_membership_id",
                  {"relationship_cd": "relationship_cd"}, "rc")
    for lookup, prefix in ((name, "ln"), (la, "la"), (emp, "le"), (sub, "ss"), (phone, "ph"),
                           (email, "em"), (mail, "ma"), (home, "ha"), (rel, "rc")):
        rows = _left(rows, lookup, "person_membership_id", prefix)
    rows = with_primary_flag(rows, ref, "_is_primary")

    null_s = F.lit(None).cast("string")
    return rows.select(
        "seq_num", F.lit(month).alias("recon_month"),
        F.lit(batch_run_id).cast("long").alias("batch_run_id"),
        F.col("person_membership_id").alias("person_mbrsh_id"),
        F.col("application_id").alias("appln_id"),
        F.col("logcl_appln_id_tx").alias("logical_id"),
        _primary_letter(ref).alias("is_primary"),
        F.substring("_first", 1, NAME_WIDTH).alias("first_na"),
        F.substring("_middle", 1, NAME_WIDTH).alias("middle_na"),
        F.substring("_last", 1, NAME_WIDTH).alias("last_na"),
        "birth_dt", F.coalesce("sex_cd", F.lit("U")).alias("sex_cd"), "mbr_ssn_num",
        "subscr_ssn_num", "claim_num", "member_type", "payroll_office_number", "plan_cd",
        "carrier_name", F.col("member_cov_start_dt").alias("cov_str_dt"),
        F.col("member_cov_end_dt").alias("cov_end_dt"),
        F.lit(None).cast("date").alias("extnd_cov_end_dt"),
        F.col("issuer_assigned_subscriber_id").alias("subscr_id"),
        F.col("issuer_assigned_member_id").alias("mbr_id"), "phone_num", "email",
        "adr_str_1", "adr_str_2", "adr_str_3", "city_na", "state_cd", "zip_code", "ctry_cd",
        "home_adr_str_1", "home_adr_str_2", "home_adr_str_3", "home_city_na", "home_state_cd",
        "home_zip_code", "home_ctry_cd",
        F.when(F.col("_is_primary"), F.lit("18")).otherwise(F.col("relationship_cd"))
        .alias("relationship_cd"),
        null_s.alias("matched_sw"), null_s.alias("mul_match_sw"), null_s.alias("mapped_sw"),
        F.lit("P").alias("processing_status"), null_s.alias("comments"),
        F.lit(SNAPSHOT_JOB).alias("created_by"),
        F.lit(now).cast("timestamp_ntz").alias("created_dt"),
        F.lit(SNAPSHOT_JOB).alias("updated_by"),
        F.lit(now).cast("timestamp_ntz").alias("updated_dt"),
        "plan_enrt_mbr_id",
    ).select(*SNAPSHOT_COLUMNS, "plan_enrt_mbr_id")
