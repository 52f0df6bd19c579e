"""Comparison of carrier rows with snapshots, and the update operators around it.

All people, SSNs and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import JAN, MAR, carrier_rows, frame, snapshot_rows
from matchbook.operators import compare, updates

NOW = dt.datetime(2026, 12, 31, 12)
ALIKE = {"mbr_ssn_num": "999000001", "subscr_ssn_num": "999000001", "plan_cd": "A1",
         "first_na": "Ann", "last_na": "Lee", "birth_dt": dt.date(1980, 5, 1), "city_na": "Reno"}


@pytest.fixture(scope="module")
def carrier(spark):
    rows = carrier_rows(spark, [
        # Linked; the name differs in case and blanks only, the city and the end date differ.
        {**ALIKE, "seq_num": 1, "cov_start_dt": JAN, "cov_end_dt": MAR, "first_na": " ANN ",
         "city_na": "Elko", "snap_rec_seq_num": 11, "carrier_name": "kapa"},
        {**ALIKE, "seq_num": 2, "processing_status": "MI"},                  # nobody's
        {**ALIKE, "seq_num": 3, "processing_status": "S"},                   # reported before
    ])
    # Matching adds the membership of the linked snapshot.
    return rows.withColumn("snap_person_mbrsh_id", F.when(F.col("seq_num") == 1, F.lit(501)).cast("long"))


@pytest.fixture(scope="module")
def snapshot(spark):
    return snapshot_rows(spark, [
        {**ALIKE, "seq_num": 11, "person_mbrsh_id": 501, "cov_str_dt": JAN},
        {**ALIKE, "seq_num": 12, "person_mbrsh_id": 501, "cov_str_dt": JAN},  # same membership, own row
        {**ALIKE, "seq_num": 13, "person_mbrsh_id": 502, "recon_month": "202611"},
    ])


def outbound(carrier, snapshot):
    rows = compare.build_outbound(carrier, snapshot, "202612").collect()
    return {(r.menr_rec_seq_num, r.snap_person_mbrsh_id): r for r in rows}


def test_outbound_has_pairs_carrier_only_and_snapshot_only_rows(carrier, snapshot):
    rows = outbound(carrier, snapshot)
    assert set(rows) == {(1, 501), (2, None), (None, 501)}
    assert {(r.recon_month, r.processing_status, r.carrier_name) for r in rows.values()} \
        == {("202612", "P", "KAPA")}
    record = {k: (r.subscr_id_match_flag, r.mbr_id_match_flag) for k, r in rows.items()}
    assert record == {(1, 501): ("M", "M"), (2, None): ("N", "N"), (None, 501): ("F", "F")}


def test_fields_of_a_pair_are_flagged_one_by_one(carrier, snapshot):
    rows = outbound(carrier, snapshot)
    differ = {c for c in compare.FLAG_COLUMNS if rows[1, 501][c] == "N"}
    assert differ == {"city_match_flag", "cov_end_dt_match_flag"}
    assert {rows[2, None][c] for c in compare.FLAG_COLUMNS} == {"N"}
    assert {rows[None, 501][c] for c in compare.FLAG_COLUMNS} == {"I"}
    [pair] = compare.field_match_flags(carrier, snapshot).collect()
    assert [pair[c] for c in compare.FLAG_COLUMNS] == [rows[1, 501][c] for c in compare.FLAG_COLUMNS]


def test_discrepancies_name_the_field_and_both_values(carrier, snapshot):
    detail = compare.outbound_detail(carrier, snapshot, "202612")
    found = {(r.menr_rec_seq_num, r.field): (r.snapshot_value, r.carrier_value)
             for r in compare.discrepancy_long_form(detail).collect()}
    assert found == {(1, "city"): ("Reno", "Elko"), (1, "cov_end_dt"): (None, "2026-03-31")}
    summary = {r.field: r for r in compare.discrepancy_summary(detail).collect()}
    city, last = summary["city"], summary["last_na"]
    assert (city.rows, city.matched, city.mismatched, city.snapshot_only) == (3, 0, 2, 1)
    assert (last.rows, last.matched, last.mismatched, last.snapshot_only) == (3, 1, 1, 1)


def test_reported_rows_get_their_final_status(carrier, snapshot):
    detail = compare.outbound_detail(carrier, snapshot, "202612")
    final = {(r.menr_rec_seq_num, r.snap_person_mbrsh_id): (r.menr_status, r.snap_status)
             for r in compare.finalize_statuses(detail).collect()}
    assert final == {(1, 501): ("S", "I"), (2, None): ("S", None), (None, 501): (None, "I")}
    sent, seen = compare.apply_final_statuses(carrier, snapshot, detail, "test", NOW)
    assert {r.seq_num: r.processing_status for r in sent.collect()} == {1: "S", 2: "S", 3: "S"}
    assert {r.seq_num: r.processing_status for r in seen.collect()} == {11: "I", 12: "I", 13: "P"}


def test_plans_are_counted_on_both_sides(spark, carrier, snapshot):
    more = carrier.unionByName(carrier_rows(spark, [
        {"seq_num": 4, "plan_cd": None}, {"seq_num": 5, "plan_cd": "B2"}]), allowMissingColumns=True)
    dates = frame(spark, "recon_month string, file_process_dt date",
                  [{"recon_month": "202612", "file_process_dt": MAR}])
    rows = compare.plan_counts(snapshot, more, "202612", dates).collect()
    assert {(r.carrier_name, r.pshb_plan_cd, r.pshb_plan_cd_cnt, r.carrier_plan_cd_cnt) for r in rows} \
        == {("KAPA", "A1", 2, 3), ("KAPA", None, 0, 1), ("KAPA", "B2", 0, 1)}
    assert {r.menr_file_prcss_dt for r in rows} == {MAR}


def test_rows_with_a_stored_pending_key_are_not_inserted_again(spark):
    new = snapshot_rows(spark, [
        {"person_mbrsh_id": 1, "plan_cd": "A"}, {"person_mbrsh_id": 1, "plan_cd": "A"},
        {"person_mbrsh_id": 2, "plan_cd": None}, {"person_mbrsh_id": 3, "plan_cd": "A"}])
    stored = snapshot_rows(spark, [
        {"person_mbrsh_id": 2, "plan_cd": None},
        {"person_mbrsh_id": 3, "plan_cd": "A", "processing_status": "I"}])
    kept = updates.insert_if_absent(new, stored).collect()
    assert sorted(r.person_mbrsh_id for r in kept) == [1, 3]


def test_only_the_listed_carriers_rows_of_the_month_become_obsolete(spark):
    rows = snapshot_rows(spark, [
        {"person_mbrsh_id": 1}, {"person_mbrsh_id": 2, "carrier_name": "OTHER"},
        {"person_mbrsh_id": 3, "recon_month": "202611"},
        {"person_mbrsh_id": 4, "processing_status": "I"}])
    out = updates.mark_obsolete(rows, "202612", "P", ["KAPA"]).collect()
    assert {r.person_mbrsh_id: r.processing_status for r in out} == {1: "O", 2: "P", 3: "P", 4: "I"}


def test_schema_violations_name_row_column_and_rule(spark):
    rows = carrier_rows(spark, [
        {"seq_num": 1, "person_mbrsh_id": "12"}, {"seq_num": 2, "person_mbrsh_id": "1x"},
        {"seq_num": 3, "recon_month": "202613"}, {"seq_num": 4, "recon_month": None},
        {"seq_num": None}, {"seq_num": 5, "city_na": "abcd"}])
    found = updates.enforce_schema(rows, {"city_na": 3}).collect()
    assert {(r.seq_num, r.column_name, r.rule, r.value) for r in found} == {
        (2, "person_mbrsh_id", "bad_number", "1x"), (3, "recon_month", "bad_month", "202613"),
        (4, "recon_month", "bad_month", None), (None, "seq_num", "null_key", None),
        (5, "city_na", "too_long", "abcd")}
