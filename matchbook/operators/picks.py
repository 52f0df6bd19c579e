"""One row per key: the current plan, name, attributes, contacts, addresses,
employment, primary subscriber, deduplicated history and newest carrier record.

Each pick is a ``top1`` over a keyed window whose order ends with a unique id,
so ties are broken the same way on every run.  Filters on the current version
(``effective_end_date IS NULL``) and on the month are applied before the
window, and reach the Parquet scan.

The ``*_SQL`` constants state the same results in plain SQL over the source
tables; ``{first_day}``-style fields are filled with the run parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.functions.codes import code_ids, flag_code
from matchbook.functions.dates import month_bounds
from matchbook.functions.windows import top1
from matchbook.operators.temporal import coverage_overlaps, current_rows

_YES_ID_SQL = ("(SELECT reference_data_id FROM ref_code "
               "WHERE reference_code = 'YES' AND effective_end_date IS NULL)")
_NO_ID_SQL = ("(SELECT reference_data_id FROM ref_code "
              "WHERE reference_code = 'NO' AND effective_end_date IS NULL)")


def plans_with_carrier(enrollments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrollment rows inner-joined to the plan catalog on plan code and plan id."""
    cat = catalog.select(F.col("plan_cd").alias("_cat_plan_cd"),
                         F.col("hpf_plan_id").alias("_cat_plan_id"), "issuer_id", "carrier_name")
    joined = enrollments.join(
        cat, (enrollments["enrt_cd"] == cat["_cat_plan_cd"])
        & (enrollments["hpf_plan_id"] == cat["_cat_plan_id"]), "inner")
    return joined.drop("_cat_plan_cd", "_cat_plan_id")


def latest_plan(enrollments: DataFrame, catalog: DataFrame, month: str) -> DataFrame:
    """Each member's one plan enrollment for the month, with its carrier.

    Current rows overlapping the month; latest end (open-ended first), latest
    start, highest enrollment id.  No status filter.
    """
    first, last = month_bounds(month)
    rows = coverage_overlaps(current_rows(enrollments, "effv_end_dt"), first, last)
    rows = plans_with_carrier(rows, catalog)
    picked = top1(rows, ["person_mbrsh_id"], [
        F.col("member_cov_end_dt").desc_nulls_first(),
        F.col("member_cov_start_dt").desc_nulls_last(),
        F.col("plan_enrt_mbr_id").desc(),
    ])
    return picked.select(
        "person_mbrsh_id", "plan_enrt_mbr_id", "plan_enrt_id",
        F.col("enrt_cd").alias("plan_cd"), "carrier_name", "member_cov_start_dt",
        "member_cov_end_dt", "member_enrt_status_cd", "issuer_assigned_subscriber_id",
        "issuer_assigned_member_id")


LATEST_PLAN_SQL = """
SELECT person_mbrsh_id, plan_enrt_mbr_id, plan_enrt_id, enrt_cd AS plan_cd, carrier_name,
       member_cov_start_dt, member_cov_end_dt, member_enrt_status_cd,
       issuer_assigned_subscriber_id, issuer_assigned_member_id
FROM (
  SELECT e.*, c.carrier_name,
         row_number() OVER (PARTITION BY e.person_mbrsh_id
                            ORDER BY e.member_cov_end_dt DESC NULLS FIRST,
                                     e.member_cov_start_dt DESC, e.plan_enrt_mbr_id DESC) AS rn
  FROM plan_enrt_mbr e
  JOIN plan_catalog c ON e.enrt_cd = c.plan_cd AND e.hpf_plan_id = c.hpf_plan_id
  WHERE e.effv_end_dt IS NULL
    AND e.member_cov_start_dt IS NOT NULL
    AND e.member_cov_start_dt <= DATE '{last_day}'
    AND (e.member_cov_end_dt IS NULL OR e.member_cov_end_dt >= DATE '{first_day}')
) t
WHERE rn = 1
"""


def versioned_order(id_col: str) -> list[Column]:
    """The newest version first."""
    return [
        F.col("effective_start_date").desc_nulls_first(),
        F.col("update_datetime").desc_nulls_last(),
        F.col("create_datetime").desc_nulls_last(),
        F.col(id_col).desc(),
    ]


def latest_name(names: DataFrame) -> DataFrame:
    """Each membership's current name version, as stored."""
    picked = top1(current_rows(names), ["person_membership_id"], versioned_order("person_name_id"))
    return picked.select("person_membership_id", "person_name_id", "first_name",
                         "middle_name", "last_name")


LATEST_NAME_SQL = """
SELECT person_membership_id, person_name_id, first_name, middle_name, last_name
FROM (
  SELECT *, row_number() OVER (PARTITION BY person_membership_id
            ORDER BY effective_start_date DESC NULLS FIRST, update_datetime DESC NULLS LAST,
                     create_datetime DESC NULLS LAST, person_name_id DESC) AS rn
  FROM person_name WHERE effective_end_date IS NULL
) t WHERE rn = 1
"""


def latest_attributes(attrs: DataFrame) -> DataFrame:
    """Each membership's birth date, sex, SSN and claim number from one current version."""
    picked = top1(current_rows(attrs), ["person_membership_id"],
                  versioned_order("person_additional_attribute_id"))
    return picked.select("person_membership_id", "person_additional_attribute_id", "birth_date",
                         "gender_code", "ssn_tx", "csa_csf_num", "itprwy_code")


LATEST_ATTRIBUTES_SQL = """
SELECT person_membership_id, person_additional_attribute_id, birth_date, gender_code, ssn_tx,
       csa_csf_num, itprwy_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY person_membership_id
            ORDER BY effective_start_date DESC NULLS FIRST, update_datetime DESC NULLS LAST,
                     create_datetime DESC NULLS LAST, person_additional_attribute_id DESC) AS rn
  FROM person_addl_attr WHERE effective_end_date IS NULL
) t WHERE rn = 1
"""


def _preferred_contact(contacts: DataFrame, ref: DataFrame, kind: str, value: str) -> DataFrame:
    rows = current_rows(contacts).filter(F.col("contact_kind") == kind)
    rows = flag_code(rows, "is_primary_code", code_ids(ref, "YES"), "_primary")
    picked = top1(rows, ["person_membership_id"], [
        F.col("_primary").desc(),
        F.col("effective_start_date").desc_nulls_first(),
        F.col("update_datetime").desc_nulls_last(),
        F.col("person_contact_id").desc(),
    ])
    return picked.select("person_membership_id", "person_contact_id", value)


def preferred_phone(contacts: DataFrame, ref: DataFrame) -> DataFrame:
    """Each membership's preferred current phone of any type: primary first, then newest."""
    return _preferred_contact(contacts, ref, "PHONE", "phone_number")


def preferred_email(contacts: DataFrame, ref: DataFrame) -> DataFrame:
    """Each membership's preferred current email: primary first, then newest."""
    return _preferred_contact(contacts, ref, "EMAIL", "email")


_PREFERRED_CONTACT_SQL = """
SELECT person_membership_id, person_contact_id, {value}
FROM (
  SELECT *, row_number() OVER (PARTITION BY person_membership_id
            ORDER BY CASE WHEN is_primary_code IN """ + _YES_ID_SQL + """ THEN 0 ELSE 1 END,
                     effective_start_date DESC NULLS FIRST, update_datetime DESC NULLS LAST,
                     person_contact_id DESC) AS rn
  FROM person_contact WHERE effective_end_date IS NULL AND contact_kind = '{kind}'
) t WHERE rn = 1
"""
PREFERRED_PHONE_SQL = _PREFERRED_CONTACT_SQL.replace("{value}", "phone_number").replace("{kind}", "PHONE")
PREFERRED_EMAIL_SQL = _PREFERRED_CONTACT_SQL.replace("{value}", "email").replace("{kind}", "EMAIL")

ADDRESS_COLUMNS = ["line1_address", "line2_address", "line3_address", "city", "state_code",
                   "zip_code", "country_code"]


def preferred_mail_address(addresses: DataFrame, ref: DataFrame) -> DataFrame:
    """Each membership's mailing address, falling back to any current address."""
    rows = flag_code(current_rows(addresses), "is_mailing_address_code",
                     code_ids(ref, "YES"), "_lead")
    picked = top1(rows, ["person_membership_id"], [
        F.col("_lead").desc(),
        F.col("effective_start_date").desc_nulls_first(),
        F.col("person_address_id").desc(),
    ])
    return picked.select("person_membership_id", "person_address_id", *ADDRESS_COLUMNS)


def preferred_home_address(addresses: DataFrame, ref: DataFrame) -> DataFrame:
    """Each membership's home address (mailing flag NO or null first), else any current one."""
    rows = flag_code(current_rows(addresses), "is_mailing_address_code",
                     code_ids(ref, "NO"), "_no")
    rows = rows.withColumn("_lead", F.col("_no") | F.col("is_mailing_address_code").isNull())
    picked = top1(rows, ["person_membership_id"], [
        F.col("_lead").desc(),
        F.col("effective_start_date").desc_nulls_first(),
        F.col("person_address_id").desc(),
    ])
    return picked.select("person_membership_id", "person_address_id", *ADDRESS_COLUMNS)


_PREFERRED_ADDRESS_SQL = """
SELECT person_membership_id, person_address_id, line1_address, line2_address, line3_address,
       city, state_code, zip_code, country_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY person_membership_id
            ORDER BY CASE WHEN {lead} THEN 0 ELSE 1 END,
                     effective_start_date DESC NULLS FIRST, person_address_id DESC) AS rn
  FROM person_adr WHERE effective_end_date IS NULL
) t WHERE rn = 1
"""
PREFERRED_MAIL_ADDRESS_SQL = _PREFERRED_ADDRESS_SQL.replace(
    "{lead}", "is_mailing_address_code IN " + _YES_ID_SQL)
PREFERRED_HOME_ADDRESS_SQL = _PREFERRED_ADDRESS_SQL.replace(
    "{lead}", "(is_mailing_address_code IS NULL OR is_mailing_address_code IN " + _NO_ID_SQL + ")")


def latest_employment(employment: DataFrame) -> DataFrame:
    """Each membership's latest member type and payroll office (no current-row filter)."""
    picked = top1(employment, ["person_mbrsh_id"], [
        F.col("updtd_dt").desc_nulls_last(),
        F.col("crtd_dt").desc_nulls_last(),
        F.col("person_employment_id").desc_nulls_last(),
    ])
    return picked.select("person_mbrsh_id", "person_employment_id", "member_type",
                         "payroll_office_number")


LATEST_EMPLOYMENT_SQL = """
SELECT person_mbrsh_id, person_employment_id, member_type, payroll_office_number
FROM (
  SELECT *, row_number() OVER (PARTITION BY person_mbrsh_id
            ORDER BY updtd_dt DESC NULLS LAST, crtd_dt DESC NULLS LAST,
                     person_employment_id DESC NULLS LAST) AS rn
  FROM person_employment
) t WHERE rn = 1
"""


def current_primaries(members: DataFrame, ref: DataFrame) -> DataFrame:
    """Current memberships flagged primary (``is_primary_application_code`` is the YES id)."""
    rows = flag_code(current_rows(members), "is_primary_application_code",
                     code_ids(ref, "YES"), "_primary")
    return rows.filter(F.col("_primary")).drop("_primary")


def primary_subscriber(members: DataFrame, attrs: DataFrame, ref: DataFrame,
                       latest_attrs: DataFrame | None = None) -> DataFrame:
    """Each application's primary (lowest membership id among current primaries) and SSN."""
    prim = top1(current_primaries(members, ref), ["application_id"],
                [F.col("person_membership_id").asc()])
    la = latest_attrs if latest_attrs is not None else latest_attributes(attrs)
    la = la.select(F.col("person_membership_id").alias("_la_id"),
                   F.col("ssn_tx").alias("subscr_ssn_num"))
    out = prim.join(la, prim["person_membership_id"] == la["_la_id"], "left")
    return out.select("application_id", F.col("person_membership_id").alias("primary_mbrsh_id"),
                      "subscr_ssn_num")


PRIMARY_SUBSCRIBER_SQL = """
WITH la AS (""" + LATEST_ATTRIBUTES_SQL + """),
prim AS (
  SELECT application_id, min(person_membership_id) AS primary_mbrsh_id
  FROM person_mbrsh
  WHERE effective_end_date IS NULL AND is_primary_application_code IN """ + _YES_ID_SQL + """
  GROUP BY application_id
)
SELECT p.application_id, p.primary_mbrsh_id, la.ssn_tx AS subscr_ssn_num
FROM prim p LEFT JOIN la ON la.person_membership_id = p.primary_mbrsh_id
"""


def dedupe_history(enrollments: DataFrame, members: DataFrame, catalog: DataFrame) -> DataFrame:
    """One historical enrollment per person, plan and span: the one on the newest application."""
    rows = plans_with_carrier(current_rows(enrollments, "effv_end_dt"), catalog)
    mem = members.select(F.col("person_membership_id").alias("_m_id"), "person_id",
                         "application_id")
    rows = rows.join(mem, rows["person_mbrsh_id"] == mem["_m_id"], "inner")
    rows = rows.withColumn("plan_cd", F.col("enrt_cd"))
    # Null spans form their own groups: null-safe grouping via the window keys.
    picked = top1(rows, ["person_id", "plan_cd", "member_cov_start_dt", "member_cov_end_dt"], [
        F.col("application_id").desc(),
        F.col("plan_enrt_mbr_id").desc(),
    ])
    return picked.select("person_id", "plan_cd", "member_cov_start_dt", "member_cov_end_dt",
                         "application_id", "person_mbrsh_id", "plan_enrt_mbr_id")


DEDUPE_HISTORY_SQL = """
SELECT person_id, plan_cd, member_cov_start_dt, member_cov_end_dt, application_id,
       person_mbrsh_id, plan_enrt_mbr_id
FROM (
  SELECT m.person_id, e.enrt_cd AS plan_cd, e.member_cov_start_dt, e.member_cov_end_dt,
         m.application_id, e.person_mbrsh_id, e.plan_enrt_mbr_id,
         row_number() OVER (PARTITION BY m.person_id, e.enrt_cd, e.member_cov_start_dt,
                                         e.member_cov_end_dt
                            ORDER BY m.application_id DESC, e.plan_enrt_mbr_id DESC) AS rn
  FROM plan_enrt_mbr e
  JOIN plan_catalog c ON e.enrt_cd = c.plan_cd AND e.hpf_plan_id = c.hpf_plan_id
  JOIN person_mbrsh m ON m.person_membership_id = e.person_mbrsh_id
  WHERE e.effv_end_dt IS NULL
) t WHERE rn = 1
"""


def latest_carrier_record(carrier: DataFrame, month: str) -> DataFrame:
    """Per (month, application, membership), the newest reported (``S``) carrier record.

    The membership id arrives as text; it is read as a number (a leading zero
    gives the same id, non-numeric text gives null).
    """
    rows = carrier.filter((F.col("recon_month") == month) & (F.col("processing_status") == "S"))
    rows = rows.withColumn("person_mbrsh_id", F.expr("try_cast(trim(person_mbrsh_id) AS BIGINT)"))
    picked = top1(rows, ["recon_month", "appln_id", "person_mbrsh_id"], [
        F.col("updated_dt").desc_nulls_last(),
        F.col("created_dt").desc_nulls_last(),
        F.col("seq_num").desc(),
    ])
    return picked.select("recon_month", "appln_id", "person_mbrsh_id", "seq_num", "logical_id",
                         "subscr_id", "mbr_id", F.col("mbr_rlshp_cd").alias("relationship_cd"),
                         "mul_match_sw", "comments", "extnd_cov_end_dt")


LATEST_CARRIER_RECORD_SQL = """
SELECT recon_month, appln_id, pm_id AS person_mbrsh_id, seq_num, logical_id, subscr_id, mbr_id,
       mbr_rlshp_cd AS relationship_cd, mul_match_sw, comments, extnd_cov_end_dt
FROM (
  SELECT *, TRY_CAST(trim(person_mbrsh_id) AS BIGINT) AS pm_id
  FROM carrier_feed
  WHERE recon_month = '{month}' AND processing_status = 'S'
) s
QUALIFY row_number() OVER (PARTITION BY recon_month, appln_id, pm_id
                           ORDER BY updated_dt DESC NULLS LAST, created_dt DESC NULLS LAST,
                                    seq_num DESC) = 1
"""


def _two_picks(rows: DataFrame, key: str, first: list, second: list, keep: dict[str, str],
               first_cols: dict[str, str], second_cols: dict[str, str]) -> DataFrame:
    """Two top-1 picks over one shuffle: both windows share the partitioning by ``key``,
    and the final per-key aggregation needs no further exchange."""
    w1 = Window.partitionBy(key).orderBy(*first)
    w2 = Window.partitionBy(key).orderBy(*second)
    ranked = rows.withColumn("_r1", F.row_number().over(w1)).withColumn(
        "_r2", F.row_number().over(w2))
    ranked = ranked.filter((F.col("_r1") == 1) | (F.col("_r2") == 1))
    aggs = []
    for src, dst in first_cols.items():
        aggs.append(F.max(F.when(F.col("_r1") == 1, F.col(src))).alias(dst))
    for src, dst in second_cols.items():
        aggs.append(F.max(F.when(F.col("_r2") == 1, F.col(src))).alias(dst))
    aggs += [F.max(F.when(F.col("_r1") == 1, F.lit(True))).alias(keep["first"]),
             F.max(F.when(F.col("_r2") == 1, F.lit(True))).alias(keep["second"])]
    return ranked.groupBy(key).agg(*aggs)


def preferred_contacts(contacts: DataFrame, ref: DataFrame) -> DataFrame:
    """Preferred phone and preferred email per membership from one pass over contacts.

    Same picks as ``preferred_phone`` and ``preferred_email``: each kind's rows come
    first in their own ordering, and a pick only counts when it is of that kind.
    """
    rows = current_rows(contacts).filter(F.col("contact_kind").isin("PHONE", "EMAIL"))
    rows = flag_code(rows, "is_primary_code", code_ids(ref, "YES"), "_primary")
    rest = [F.col("_primary").desc(), F.col("effective_start_date").desc_nulls_first(),
            F.col("update_datetime").desc_nulls_last(), F.col("person_contact_id").desc()]
    phone_first = [(F.col("contact_kind") == "PHONE").desc()] + rest
    email_first = [(F.col("contact_kind") == "EMAIL").desc()] + rest
    rows = rows.withColumns({
        "_phone": F.when(F.col("contact_kind") == "PHONE", F.col("phone_number")),
        "_email": F.when(F.col("contact_kind") == "EMAIL", F.col("email")),
    })
    return _two_picks(rows, "person_membership_id", phone_first, email_first,
                      {"first": "_has_phone", "second": "_has_email"},
                      {"_phone": "phone_number"}, {"_email": "email"})


def preferred_addresses(addresses: DataFrame, ref: DataFrame) -> DataFrame:
    """Preferred mailing and home address per membership from one pass over addresses.

    Same picks as ``preferred_mail_address`` (``m_`` columns) and
    ``preferred_home_address`` (``h_`` columns).
    """
    rows = flag_code(current_rows(addresses), "is_mailing_address_code", code_ids(ref, "YES"),
                     "_mail")
    rows = flag_code(rows, "is_mailing_address_code", code_ids(ref, "NO"), "_no")
    rows = rows.withColumn("_home", F.col("_no") | F.col("is_mailing_address_code").isNull())
    tail = [F.col("effective_start_date").desc_nulls_first(), F.col("person_address_id").desc()]
    return _two_picks(rows, "person_membership_id", [F.col("_mail").desc()] + tail,
                      [F.col("_home").desc()] + tail,
                      {"first": "_has_mail", "second": "_has_home"},
                      {c: f"m_{c}" for c in ADDRESS_COLUMNS},
                      {c: f"h_{c}" for c in ADDRESS_COLUMNS})
