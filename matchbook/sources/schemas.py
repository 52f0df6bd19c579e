"""Declared schemas of the source, staging and output tables.

Every table is read with an explicit schema so that nothing is inferred: a
month key stays text (``202612``) even when it is a partition column, and ids
stay 64-bit longs.  The schemas are Spark DDL strings in column order.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Exchange-side enrollment sources, the carrier staging table and the change log.
SOURCE_SCHEMAS: dict[str, str] = {
    "ref_code": (
        "reference_data_id long, reference_type string, reference_code string, "
        "reference_desc string, effective_end_date date, rcno_code string"
    ),
    "plan_catalog": (
        "hpf_plan_id long, plan_cd string, plan_na string, issuer_id long, carrier_name string"
    ),
    "appln": (
        "appln_id long, logcl_appln_id_tx string, appln_status_cd long, appln_rtrd_cd string, "
        "created_dt timestamp_ntz, updated_dt timestamp_ntz"
    ),
    "person_mbrsh": (
        "person_membership_id long, person_id long, application_id long, "
        "is_primary_application_code long, is_cover_required_code long, reln_cd long, "
        "effective_start_date date, effective_end_date date, update_datetime timestamp_ntz"
    ),
    "plan_enrt_mbr": (
        "plan_enrt_mbr_id long, plan_enrt_id long, person_mbrsh_id long, enrt_cd string, "
        "hpf_plan_id long, member_enrt_status_cd long, member_cov_start_dt date, "
        "member_cov_end_dt date, issuer_assigned_subscriber_id string, "
        "issuer_assigned_member_id string, effv_end_dt date, update_datetime timestamp_ntz"
    ),
    "person_name": (
        "person_name_id long, person_membership_id long, first_name string, middle_name string, "
        "last_name string, effective_start_date date, effective_end_date date, "
        "create_datetime timestamp_ntz, update_datetime timestamp_ntz"
    ),
    "person_addl_attr": (
        "person_additional_attribute_id long, person_membership_id long, birth_date date, "
        "gender_code long, ssn_tx string, csa_csf_num string, itprwy_code long, "
        "effective_start_date date, effective_end_date date, create_datetime timestamp_ntz, "
        "update_datetime timestamp_ntz"
    ),
    "person_contact": (
        "person_contact_id long, person_membership_id long, contact_kind string, "
        "phone_number long, phone_type_code long, email string, is_primary_code long, "
        "effective_start_date date, effective_end_date date, update_datetime timestamp_ntz"
    ),
    "person_adr": (
        "person_address_id long, person_membership_id long, address_type_code long, "
        "is_mailing_address_code long, is_physical_adr_same_as_mailing_adr long, "
        "line1_address string, line2_address string, line3_address string, city string, "
        "state_code string, zip_code string, country_code string, "
        "is_international_address_code long, effective_start_date date, effective_end_date date"
    ),
    "person_employment": (
        "person_employment_id long, person_mbrsh_id long, member_type string, "
        "payroll_office_number string, payroll_office string, crtd_dt timestamp_ntz, "
        "updtd_dt timestamp_ntz"
    ),
    "carrier_feed": (
        "seq_num long, source_file_name string, file_process_dt date, recon_month string, "
        "carrier_name string, processing_status string, subscr_id string, mbr_id string, "
        "subscr_ssn_num string, mbr_ssn_num string, annuitant_num string, logical_id string, "
        "appln_id long, person_mbrsh_id string, first_na string, middle_na string, "
        "last_na string, birth_dt date, sex_cd string, mbr_rlshp_cd string, pat_cd string, "
        "plan_cd string, cov_start_dt date, cov_end_dt date, extnd_cov_end_dt date, "
        "term_rsn_cd string, pyrl_ofc_num string, adr_str_1 string, adr_str_2 string, "
        "adr_str_3 string, city_na string, state_cd string, zip_code string, ctry_cd string, "
        "phone_num long, email string, snap_rec_seq_num long, mul_match_sw string, "
        "comments string, created_by string, created_dt timestamp_ntz, updated_by string, "
        "updated_dt timestamp_ntz"
    ),
    "change_log": (
        "topic string, kafka_partition int, kafka_offset long, msg_key string, "
        "msg_value string, msg_ts timestamp_ntz"
    ),
}

# The enrollment system used before this one.
LEGACY_SCHEMAS: dict[str, str] = {
    "legacy_mbrsh": (
        "person_mbrsh_id long, person_id long, appln_id long, is_prim_appl_cd long, "
        "is_cov_reqd_cd long, crtd_dt timestamp_ntz"
    ),
    "legacy_person": (
        "legacy_person_id long, person_mbrsh_id long, first_na string, middle_na string, "
        "last_na string, ssn_tx string, csa_csf_num string, dob_dt date, gender_cd long, "
        "effv_end_dt date"
    ),
    "legacy_plan_enrt_mbr": (
        "plan_enrt_mbr_id long, plan_enrt_id long, person_mbrsh_id long, enrt_cd string, "
        "hpf_plan_id long, member_enrt_status_cd long, member_cov_start_dt date, "
        "member_cov_end_dt date, effv_end_dt date"
    ),
}

# Declared key of each source table; storage enforces none of them.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "ref_code": ("reference_data_id",),
    "plan_catalog": ("hpf_plan_id",),
    "appln": ("appln_id",),
    "person_mbrsh": ("person_membership_id",),
    "plan_enrt_mbr": ("plan_enrt_mbr_id",),
    "person_name": ("person_name_id",),
    "person_addl_attr": ("person_additional_attribute_id",),
    "person_contact": ("person_contact_id",),
    "person_adr": ("person_address_id",),
    "person_employment": ("person_employment_id",),
    "carrier_feed": ("seq_num",),
    "change_log": ("topic", "kafka_partition", "kafka_offset"),
}

# The month snapshot: one row per member and plan per month (51 columns plus seq_num).
SNAPSHOT_SCHEMA = (
    "seq_num long, recon_month string, batch_run_id long, person_mbrsh_id long, appln_id long, "
    "logical_id string, is_primary string, first_na string, middle_na string, last_na string, "
    "birth_dt date, sex_cd string, mbr_ssn_num string, subscr_ssn_num string, claim_num string, "
    "member_type string, payroll_office_number string, plan_cd string, carrier_name string, "
    "cov_str_dt date, cov_end_dt date, extnd_cov_end_dt date, subscr_id string, mbr_id string, "
    "phone_num long, email string, adr_str_1 string, adr_str_2 string, adr_str_3 string, "
    "city_na string, state_cd string, zip_code string, ctry_cd string, home_adr_str_1 string, "
    "home_adr_str_2 string, home_adr_str_3 string, home_city_na string, home_state_cd string, "
    "home_zip_code string, home_ctry_cd string, relationship_cd string, matched_sw string, "
    "mul_match_sw string, mapped_sw string, processing_status string, comments string, "
    "created_by string, created_dt timestamp_ntz, updated_by string, updated_dt timestamp_ntz"
)

# Staging limits in characters (the declared varchar widths of the carrier table).
CARRIER_TEXT_LIMITS: dict[str, int] = {
    "subscr_ssn_num": 9,
    "mbr_ssn_num": 9,
    "first_na": 30,
    "middle_na": 30,
    "last_na": 30,
    "carrier_name": 4,
    "recon_month": 6,
    "email": 1000,
    "adr_str_1": 64,
    "adr_str_2": 64,
    "adr_str_3": 64,
    "city_na": 35,
    "zip_code": 10,
    "pyrl_ofc_num": 8,
}


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def column_types(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL column list, in order (no session needed)."""
    out = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(None, 1)
        out.append((name, dtype.strip()))
    return out


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL column list, in order."""
    return [n for n, _ in column_types(ddl)]
