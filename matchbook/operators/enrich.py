"""Lookups that enrich memberships: eligibility, subscriber SSN, phones, email,
address ownership and addresses, relationship and translated codes.

Each lateral "top-1 per member" lookup of a row-at-a-time database query becomes
a top-1 table keyed by membership (or address owner), joined on a plain key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions.codes import (code_ids, flag_code, is_code, translate_by_id,
                                       translate_by_text)
from matchbook.functions.windows import top1
from matchbook.operators.picks import (_NO_ID_SQL, _YES_ID_SQL, LATEST_ATTRIBUTES_SQL,
                                       LATEST_EMPLOYMENT_SQL, PRIMARY_SUBSCRIBER_SQL,
                                       latest_attributes, latest_employment, primary_subscriber)
from matchbook.operators.temporal import current_rows

# Outbound widths (characters) of address fields.
ADDRESS_WIDTHS = {"adr_str_1": 64, "adr_str_2": 64, "adr_str_3": 64, "city_na": 35,
                  "zip_code": 10}


def eligible_members(members: DataFrame, applications: DataFrame, ref: DataFrame) -> DataFrame:
    """Memberships that require coverage; ``active`` marks a submitted, non-retired application."""
    apps = applications.select(F.col("appln_id").alias("_app_id"), "appln_status_cd",
                               "appln_rtrd_cd")
    rows = members.join(apps, members["application_id"] == apps["_app_id"], "inner")
    rows = flag_code(rows, "is_cover_required_code", code_ids(ref, "YES"), "_cover")
    rows = rows.filter(F.col("_cover"))
    rows = flag_code(rows, "appln_status_cd", code_ids(ref, "SMT", "ApplicationStatus"), "_smt")
    return rows.select("person_membership_id", "application_id",
                       (F.col("_smt") & F.col("appln_rtrd_cd").isNull()).alias("active"))


ELIGIBLE_MEMBERS_SQL = """
SELECT m.person_membership_id, m.application_id,
       (a.appln_status_cd IS NOT NULL AND a.appln_status_cd IN (
          SELECT reference_data_id FROM ref_code WHERE effective_end_date IS NULL
            AND reference_code = 'SMT' AND reference_type = 'ApplicationStatus')
        AND a.appln_rtrd_cd IS NULL) AS active
FROM person_mbrsh m JOIN appln a ON m.application_id = a.appln_id
WHERE m.is_cover_required_code IN """ + _YES_ID_SQL + """
"""


def with_primary_flag(members: DataFrame, ref: DataFrame, out: str = "is_primary") -> DataFrame:
    """Add boolean ``is_primary``: the primary-application code is the YES id."""
    return flag_code(members, "is_primary_application_code", code_ids(ref, "YES"), out)


def subscriber_ssn(members: DataFrame, attrs: DataFrame, ref: DataFrame) -> DataFrame:
    """Every current membership's subscriber SSN: a primary's own, else its primary's."""
    la = latest_attributes(attrs)
    rows = with_primary_flag(current_rows(members), ref)
    own = la.select(F.col("person_membership_id").alias("_own_id"),
                    F.col("ssn_tx").alias("_own_ssn"))
    prim = primary_subscriber(members, attrs, ref, la).select(
        F.col("application_id").alias("_ps_app"), F.col("subscr_ssn_num").alias("_ps_ssn"))
    rows = rows.join(own, rows["person_membership_id"] == own["_own_id"], "left")
    rows = rows.join(prim, rows["application_id"] == prim["_ps_app"], "left")
    return rows.select("person_membership_id", "is_primary",
                       F.when(F.col("is_primary"), F.col("_own_ssn"))
                       .otherwise(F.col("_ps_ssn")).alias("subscr_ssn_num"))


SUBSCRIBER_SSN_SQL = """
WITH la AS (""" + LATEST_ATTRIBUTES_SQL + """),
ps AS (""" + PRIMARY_SUBSCRIBER_SQL + """)
SELECT m.person_membership_id,
       coalesce(m.is_primary_application_code IN """ + _YES_ID_SQL + """, false) AS is_primary,
       CASE WHEN coalesce(m.is_primary_application_code IN """ + _YES_ID_SQL + """, false)
            THEN la.ssn_tx ELSE ps.subscr_ssn_num END AS subscr_ssn_num
FROM person_mbrsh m
LEFT JOIN la ON la.person_membership_id = m.person_membership_id
LEFT JOIN ps ON ps.application_id = m.application_id
WHERE m.effective_end_date IS NULL
"""


def home_phone(contacts: DataFrame, ref: DataFrame) -> DataFrame:
    """Current home phone flagged YES or NO (null flags excluded): YES first, then newest id."""
    rows = current_rows(contacts).filter(F.col("contact_kind") == "PHONE")
    rows = rows.filter(is_code("phone_type_code", code_ids(ref, "HOME_PHONE"))
                       & is_code("is_primary_code", code_ids(ref, ["YES", "NO"])))
    rows = flag_code(rows, "is_primary_code", code_ids(ref, "YES"), "_yes")
    picked = top1(rows, ["person_membership_id"],
                  [F.col("_yes").desc(), F.col("person_contact_id").desc()])
    return picked.select("person_membership_id", "person_contact_id", "phone_number")


HOME_PHONE_SQL = """
SELECT person_membership_id, person_contact_id, phone_number
FROM person_contact
WHERE contact_kind = 'PHONE' AND effective_end_date IS NULL
  AND phone_type_code IN (SELECT reference_data_id FROM ref_code
                          WHERE reference_code = 'HOME_PHONE' AND effective_end_date IS NULL)
  AND (is_primary_code IN """ + _YES_ID_SQL + """ OR is_primary_code IN """ + _NO_ID_SQL + """)
QUALIFY row_number() OVER (PARTITION BY person_membership_id
          ORDER BY CASE WHEN is_primary_code IN """ + _YES_ID_SQL + """ THEN 0 ELSE 1 END,
                   person_contact_id DESC) = 1
"""


def newest_email(contacts: DataFrame) -> DataFrame:
    """Each membership's newest current email (highest contact id), as stored."""
    rows = current_rows(contacts).filter(F.col("contact_kind") == "EMAIL")
    picked = top1(rows, ["person_membership_id"], [F.col("person_contact_id").desc()])
    return picked.select("person_membership_id", "person_contact_id", "email")


NEWEST_EMAIL_SQL = """
SELECT person_membership_id, person_contact_id, email
FROM person_contact WHERE contact_kind = 'EMAIL' AND effective_end_date IS NULL
QUALIFY row_number() OVER (PARTITION BY person_membership_id ORDER BY person_contact_id DESC) = 1
"""


def address_owner(members: DataFrame, attrs: DataFrame, ref: DataFrame) -> DataFrame:
    """Whose address a membership uses: a dependent sharing the primary's address
    (``itprwy_code`` is YES) uses the application's primary, with no fallback; anyone
    else uses their own."""
    la = latest_attributes(attrs)
    rows = with_primary_flag(current_rows(members), ref)
    shares = flag_code(la.select("person_membership_id", "itprwy_code"), "itprwy_code",
                       code_ids(ref, "YES"), "_shares").select(
        F.col("person_membership_id").alias("_sh_id"), "_shares")
    prim = primary_subscriber(members, attrs, ref, la).select(
        F.col("application_id").alias("_ps_app"), "primary_mbrsh_id")
    rows = rows.join(shares, rows["person_membership_id"] == shares["_sh_id"], "left")
    rows = rows.join(prim, rows["application_id"] == prim["_ps_app"], "left")
    sharing = ~F.col("is_primary") & F.coalesce(F.col("_shares"), F.lit(False))
    return rows.select("person_membership_id", "application_id",
                       F.when(sharing, F.col("primary_mbrsh_id"))
                       .otherwise(F.col("person_membership_id")).alias("owner_mbrsh_id"))


def _owner_address(members: DataFrame, attrs: DataFrame, addresses: DataFrame,
                   ref: DataFrame, candidates: DataFrame) -> DataFrame:
    best = top1(candidates, ["person_membership_id"], [F.col("person_address_id").desc()])
    intl = code_ids(ref, "YES")
    best = flag_code(best, "is_international_address_code", intl, "_intl")
    best = translate_by_text(best, "country_code", ref, "2DigitCountryCode", "_ctry")
    best = best.select(
        F.col("person_membership_id").alias("_owner"), "person_address_id",
        F.substring("line1_address", 1, ADDRESS_WIDTHS["adr_str_1"]).alias("adr_str_1"),
        F.substring("line2_address", 1, ADDRESS_WIDTHS["adr_str_2"]).alias("adr_str_2"),
        F.substring("line3_address", 1, ADDRESS_WIDTHS["adr_str_3"]).alias("adr_str_3"),
        F.substring("city", 1, ADDRESS_WIDTHS["city_na"]).alias("city_na"),
        F.col("state_code").alias("state_cd"),
        F.substring("zip_code", 1, ADDRESS_WIDTHS["zip_code"]).alias("zip_code"),
        F.when(F.col("_intl"), F.col("_ctry")).otherwise(F.lit("US")).alias("ctry_cd"))
    owners = address_owner(members, attrs, ref)
    out = owners.join(best, owners["owner_mbrsh_id"] == best["_owner"], "inner")
    return out.select("person_membership_id", "owner_mbrsh_id", "person_address_id", "adr_str_1",
                      "adr_str_2", "adr_str_3", "city_na", "state_cd", "zip_code", "ctry_cd")


def mailing_address(members: DataFrame, attrs: DataFrame, addresses: DataFrame,
                    ref: DataFrame) -> DataFrame:
    """The owner's newest current mailing address (or home address marked same as
    mailing), cut to outbound widths, with outbound country codes."""
    rows = current_rows(addresses)
    rows = flag_code(rows, "address_type_code", code_ids(ref, "MAILING_ADDRESS"), "_mail")
    rows = flag_code(rows, "address_type_code", code_ids(ref, "HOME_ADDRESS"), "_home")
    rows = flag_code(rows, "is_physical_adr_same_as_mailing_adr", code_ids(ref, "YES"), "_same")
    rows = rows.filter(F.col("_mail") | (F.col("_home") & F.col("_same")))
    return _owner_address(members, attrs, addresses, ref, rows)


def home_address(members: DataFrame, attrs: DataFrame, addresses: DataFrame,
                 ref: DataFrame) -> DataFrame:
    """The owner's newest current home address, cut to outbound widths."""
    rows = flag_code(current_rows(addresses), "address_type_code",
                     code_ids(ref, "HOME_ADDRESS"), "_home").filter(F.col("_home"))
    return _owner_address(members, attrs, addresses, ref, rows)


_OWNER_ADDRESS_SQL = """
WITH la AS (""" + LATEST_ATTRIBUTES_SQL + """),
ps AS (""" + PRIMARY_SUBSCRIBER_SQL + """),
owners AS (
  SELECT m.person_membership_id,
         CASE WHEN NOT coalesce(m.is_primary_application_code IN """ + _YES_ID_SQL + """, false)
                   AND coalesce(la.itprwy_code IN """ + _YES_ID_SQL + """, false)
              THEN ps.primary_mbrsh_id ELSE m.person_membership_id END AS owner_mbrsh_id
  FROM person_mbrsh m
  LEFT JOIN la ON la.person_membership_id = m.person_membership_id
  LEFT JOIN ps ON ps.application_id = m.application_id
  WHERE m.effective_end_date IS NULL
),
ctry AS (
  SELECT reference_code, min_by(rcno_code, reference_data_id) AS rcno_code FROM ref_code
  WHERE reference_type = '2DigitCountryCode' AND effective_end_date IS NULL GROUP BY 1
),
best AS (
  SELECT * FROM person_adr a
  WHERE a.effective_end_date IS NULL AND ({condition})
  QUALIFY row_number() OVER (PARTITION BY person_membership_id
                             ORDER BY person_address_id DESC) = 1
)
SELECT o.person_membership_id, o.owner_mbrsh_id, b.person_address_id,
       left(b.line1_address, 64) AS adr_str_1, left(b.line2_address, 64) AS adr_str_2,
       left(b.line3_address, 64) AS adr_str_3, left(b.city, 35) AS city_na,
       b.state_code AS state_cd, left(b.zip_code, 10) AS zip_code,
       CASE WHEN coalesce(b.is_international_address_code IN """ + _YES_ID_SQL + """, false)
            THEN c.rcno_code ELSE 'US' END AS ctry_cd
FROM owners o
JOIN best b ON b.person_membership_id = o.owner_mbrsh_id
LEFT JOIN ctry c ON c.reference_code = b.country_code
"""
_ADDRESS_TYPE_SQL = ("(SELECT reference_data_id FROM ref_code "
                     "WHERE reference_code = '{code}' AND effective_end_date IS NULL)")
MAILING_ADDRESS_SQL = _OWNER_ADDRESS_SQL.replace(
    "{condition}",
    "a.address_type_code IN " + _ADDRESS_TYPE_SQL.replace("{code}", "MAILING_ADDRESS")
    + " OR (a.address_type_code IN " + _ADDRESS_TYPE_SQL.replace("{code}", "HOME_ADDRESS")
    + " AND a.is_physical_adr_same_as_mailing_adr IN " + _YES_ID_SQL + ")")
HOME_ADDRESS_SQL = _OWNER_ADDRESS_SQL.replace(
    "{condition}", "a.address_type_code IN " + _ADDRESS_TYPE_SQL.replace("{code}", "HOME_ADDRESS"))


def relationship_code(members: DataFrame, ref: DataFrame) -> DataFrame:
    """Outbound relationship: ``18`` for the primary, else the translated relationship."""
    rows = with_primary_flag(current_rows(members), ref)
    rows = translate_by_id(rows, "reln_cd", ref, "Relationship", "_rel")
    return rows.select("person_membership_id",
                       F.when(F.col("is_primary"), F.lit("18"))
                       .otherwise(F.col("_rel")).alias("relationship_cd"))


RELATIONSHIP_CODE_SQL = """
SELECT m.person_membership_id,
       CASE WHEN coalesce(m.is_primary_application_code IN """ + _YES_ID_SQL + """, false)
            THEN '18' ELSE r.rcno_code END AS relationship_cd
FROM person_mbrsh m
LEFT JOIN ref_code r ON r.reference_data_id = m.reln_cd AND r.reference_type = 'Relationship'
                    AND r.effective_end_date IS NULL
WHERE m.effective_end_date IS NULL
"""


def translate_codes(attrs: DataFrame, employment: DataFrame, ref: DataFrame) -> DataFrame:
    """Gender and payroll office translated to the carrier interface codes."""
    la = latest_attributes(attrs).select("person_membership_id", "gender_code")
    le = latest_employment(employment).select(
        F.col("person_mbrsh_id").alias("person_membership_id"), "payroll_office_number")
    rows = la.join(le, "person_membership_id", "full_outer")
    rows = translate_by_id(rows, "gender_code", ref, "Gender", "sex_cd", current_only=False,
                           default="U")
    rows = translate_by_text(rows, "payroll_office_number", ref, "PayrollOfficeNumber",
                             "pyrl_off_num", current_only=False)
    return rows.select("person_membership_id", "sex_cd", "pyrl_off_num")


TRANSLATE_CODES_SQL = """
WITH la AS (""" + LATEST_ATTRIBUTES_SQL + """),
le AS (""" + LATEST_EMPLOYMENT_SQL + """),
po AS (SELECT reference_code, min_by(rcno_code, reference_data_id) AS rcno_code FROM ref_code
       WHERE reference_type = 'PayrollOfficeNumber' GROUP BY 1)
SELECT coalesce(la.person_membership_id, le.person_mbrsh_id) AS person_membership_id,
       coalesce(g.rcno_code, 'U') AS sex_cd, po.rcno_code AS pyrl_off_num
FROM la FULL OUTER JOIN le ON le.person_mbrsh_id = la.person_membership_id
LEFT JOIN ref_code g ON g.reference_data_id = la.gender_code AND g.reference_type = 'Gender'
LEFT JOIN po ON po.reference_code = le.payroll_office_number
"""
