"""Inbound matching: golden cases, the one-at-a-time rule on random and real data,
and the skip-if-empty narrowing."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import APR, JAN, MAR, carrier_rows, ids, snapshot_rows
from matchbook.operators import matching as m
from matchbook.plans import jobs
from matchbook.plans.inbound import reprocess
from sequential_model import sequential_matches


def _carrier(num, ssn=None, claim=None, n=None, plan="A", start=JAN, end=None):
    row = ids(ssn, claim, n, plan, start, end)
    row.update({"seq_num": num, "annuitant_num": claim, "cov_start_dt": start})
    return row


def _snap(num, ssn=None, claim=None, n=None, plan="A", start=JAN, end=None):
    row = ids(ssn, claim, n, plan, start, end)
    row.update({"person_mbrsh_id": num, "claim_num": claim, "cov_str_dt": start})
    return row


@pytest.fixture(scope="module")
def golden(spark):
    carrier = carrier_rows(spark, [
        _carrier(101, "100000001", "C1", 1, plan="B"),
        _carrier(102, None, "C2", 2),
        _carrier(103, None, None, 3),
        _carrier(104, "100000004", "C4", 4, plan="B"),
        _carrier(105, "100000006", "C6", 6),
        _carrier(106, "100000008", "CX", 8, start=APR),
        _carrier(107, "100000010", "C10", 10),
        _carrier(108, "100000010", "C10", 10),
        _carrier(109, "100000099", "C99", 99),
    ])
    snaps = snapshot_rows(spark, [
        _snap(1, "100000001", "C1", 1),
        _snap(2, "100000002", "C2", 2),
        _snap(3, None, None, 3),
        _snap(4, "100000004", "C4", 4),
        _snap(5, "100000004", "C4", 4, plan="B"),
        _snap(6, "100000006", "C6", 6),
        _snap(7, "100000006", "C6", 6),
        _snap(8, "100000008", "C8", 8, end=MAR),
        _snap(9, "100000008", "C8", 8, start=APR),
        _snap(10, "100000010", "C10", 10),
        _snap(11, "100000011", "C11", 11),
    ])
    return carrier, snaps


def test_golden_links(golden):
    carrier, snaps = golden
    got = {r["seq_num"]: (r["match_kind"], r["tier"], r["snap_person_mbrsh_id"])
           for r in m.match_links(carrier, snaps).collect()}
    assert got == {
        101: ("exact", 1, 1), 102: ("exact", 2, 2), 103: ("exact", 3, 3),
        104: ("exact", 1, 5), 105: ("multi", 1, 7), 106: ("exact", 1, 9),
        107: ("exact", 1, 10), 108: ("none", None, None), 109: ("none", None, None),
    }


def test_golden_switches(golden):
    carrier, snaps = golden
    res = m.reserve_links(carrier, snaps)
    after = {r["person_mbrsh_id"]: (r["matched_sw"], r["mul_match_sw"]) for r in
             m.apply_snapshot_switches(snaps, m.snapshot_switches(res.links, res.taken,
                                                                  carrier)).collect()}
    assert after[6] == (None, "Y") and after[7] == ("Y", "Y")
    assert after[1] == ("Y", "N") and after[4] == (None, None) and after[11] == (None, None)


def test_golden_strict_mode_stops_at_one_to_one(spark, golden):
    from matchbook.plans.inbound import strict_edges
    carrier, snaps = golden
    links = m.match_with_reservation(strict_edges(carrier, m.open_snapshots(snaps)), carrier)
    got = {r["seq_num"]: r["match_kind"] for r in links.collect()}
    assert got[106] == "none" and got[101] == "exact" and got[107] == "exact"


def test_narrowing_keeps_pool_when_filter_would_empty_it(golden):
    carrier, snaps = golden
    got = {(r["seq_num"], r["person_mbrsh_id"]) for r in
           m.narrow_candidates(carrier, snaps).collect()}
    assert (101, 1) in got and (106, 9) in got and (106, 8) not in got
    assert {(105, 6), (105, 7)} <= got


def _random_case(rng: random.Random, n_rows: int, n_snaps: int):
    """Made-up high-collision inputs: few distinct SSNs, claims, names and plans."""
    def pick(*xs):
        return rng.choice(xs)

    carrier, snaps = [], []
    for i in range(n_snaps):
        snaps.append(_snap(i + 1, pick("100000001", "100000002", None),
                           pick("C1", "C2", None), pick(1, 2), pick("A", "B"),
                           pick(JAN, APR), pick(None, MAR)))
    for i in range(n_rows):
        carrier.append(_carrier(1000 + i, pick("100000001", "100000002", None, " "),
                                pick("C1", "C2", None, ""), pick(1, 2), pick("A", "B"),
                                pick(JAN, APR), pick(None, MAR)))
    return carrier, snaps


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rounds_equal_one_at_a_time_rule(spark, seed):
    rng = random.Random(seed)
    carrier, snaps = _random_case(rng, 40, 25)
    c_df, s_df = carrier_rows(spark, carrier), snapshot_rows(spark, snaps)
    got = {r["seq_num"]: (r["match_kind"], r["tier"], r["survivors"], r["snap_person_mbrsh_id"])
           for r in m.match_links(c_df, s_df).collect()}
    want = sequential_matches([r.asDict() for r in c_df.collect()],
                              [r.asDict() for r in s_df.collect()])
    assert got == want


def test_month_links_equal_one_at_a_time_rule(spark, sf001):
    ready = jobs._ready(spark, sf001)
    snap = jobs._snapshot_of(spark, sf001, jobs.MONTH)
    got = {r["seq_num"]: (r["match_kind"], r["tier"], r["survivors"], r["snap_person_mbrsh_id"])
           for r in jobs.match_links(spark, sf001).collect()}
    want = sequential_matches([r.asDict() for r in ready.collect()],
                              [r.asDict() for r in snap.collect()])
    assert got == want


def test_no_snapshot_taken_twice(spark, sf001):
    res = m.reserve_links(jobs._ready(spark, sf001), jobs._snapshot_of(spark, sf001, jobs.MONTH))
    taken = [r["person_mbrsh_id"] for r in res.taken.collect()]
    assert len(taken) == len(set(taken))
    # Every matched row's survivors left the pool, and nothing else did.
    counts = {r["seq_num"]: r["survivors"] for r in res.links.collect() if r["survivors"]}
    per_row = {}
    for r in res.taken.collect():
        per_row[r["seq_num"]] = per_row.get(r["seq_num"], 0) + 1
    assert per_row == counts


def test_validation_rejects_missing_birth_date(spark):
    rows = carrier_rows(spark, [
        {**_carrier(1, "100000001", "C1", 1), "birth_dt": None},
        {**_carrier(2, "100000002", "C2", 2), "first_na": "  "},
        _carrier(3, "100000003", "C3", 3),
    ])
    got = {r["seq_num"]: (r["processing_status"], r["comments"])
           for r in m.validate_carrier_rows(rows).collect()}
    assert got[1] == ("R", m.MISSING_FIELDS_COMMENT) and got[2][0] == "R" and got[3] == ("P", None)


def test_out_of_month_flag(spark):
    rows = carrier_rows(spark, [
        {**_carrier(1, None, None, 1), "cov_start_dt": dt.date(2027, 1, 1)},
        {**_carrier(2, None, None, 2), "cov_start_dt": dt.date(2026, 12, 31)},
        {**_carrier(3, None, None, 3), "cov_start_dt": JAN, "cov_end_dt": dt.date(2026, 11, 30)},
    ])
    links = rows.select("seq_num").withColumn("match_kind", F.lit("none"))
    got = {r["seq_num"]: r["processing_status"] for r in m.flag_out_of_month(
        rows.select("seq_num", "processing_status", "cov_start_dt", "cov_end_dt"), links,
        "202612").collect()}
    assert got == {1: "NM", 2: "P", 3: "NM"}


def _with_month_snapshot(sql: str) -> str:
    from matchbook.plans import snapshot
    snap = jobs.render_sql(snapshot.BUILD_MONTH_SNAPSHOT_SQL, month=jobs.MONTH, seq_start=1,
                           batch_run_id=jobs.BATCH, now=jobs.CLOCK)
    return sql.replace("{snapshot}", snap)


CANDIDATE_CASES = [
    ("tiered_candidates", jobs.tiered_candidates, m.TIERED_CANDIDATES_SQL),
    ("narrow_candidates", jobs.narrow_candidates, m.NARROW_CANDIDATES_SQL),
    ("plan_start_candidates", jobs.plan_start_candidates, m.PLAN_START_CANDIDATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CANDIDATE_CASES, ids=[c[0] for c in CANDIDATE_CASES])
def test_candidates_match_sql(spark, odd, name, job, sql):
    from oracle import assert_same, connect
    assert_same(job(spark, odd), connect(odd), _with_month_snapshot(sql))


def test_reprocess_pairs_by_rank_within_equal_values(spark):
    """Within a group of equal values the n-th open snapshot (ascending id) takes the
    n-th reported carrier row (descending seq_num); text compares trimmed and
    case-insensitive, null equals null, and leftovers stay unpaired."""
    common = {"logical_id": "LG1", "mbr_ssn_num": "900000001", "plan_cd": "A"}
    snaps = snapshot_rows(spark, [
        {"person_mbrsh_id": 11, **common, "claim_num": None, "cov_str_dt": JAN},
        {"person_mbrsh_id": 12, **common, "claim_num": None, "cov_str_dt": JAN},
        {"person_mbrsh_id": 13, **common, "claim_num": None, "cov_str_dt": JAN},
        {"person_mbrsh_id": 14, **common, "claim_num": "C1", "cov_str_dt": JAN},
        {"person_mbrsh_id": 15, **common, "claim_num": None, "cov_str_dt": JAN,
         "matched_sw": "Y"},
    ])
    carrier = carrier_rows(spark, [
        {"seq_num": 1, "logical_id": " lg1 ", "mbr_ssn_num": "900000001", "plan_cd": "a",
         "carrier_name": "kapa ", "processing_status": "S", "cov_start_dt": JAN,
         "recon_month": "202611"},
        {"seq_num": 2, **common, "processing_status": "S", "cov_start_dt": JAN},
        {"seq_num": 3, **common, "processing_status": "P", "cov_start_dt": JAN},
        {"seq_num": 4, **common, "annuitant_num": "C1", "processing_status": "S",
         "cov_start_dt": JAN, "cov_end_dt": MAR},
    ])
    got = {(r["person_mbrsh_id"], r["seq_num"])
           for r in m.reprocess_pairs(snaps, carrier).collect()}
    assert got == {(11, 2), (12, 1)}


def test_reprocessed_pairs_are_worked_out_once(spark):
    """Both tables and the outcome read the pairs, so none of them may repeat the search."""
    common = {"logical_id": "LG1", "mbr_ssn_num": "900000001", "plan_cd": "A"}
    snaps = snapshot_rows(spark, [{"person_mbrsh_id": 11, **common, "cov_str_dt": JAN}])
    carrier = carrier_rows(spark, [{"seq_num": 1, **common, "cov_start_dt": JAN, "processing_status": "S"}])
    found = reprocess(carrier.selectExpr("*", "CAST(NULL AS LONG) AS snap_person_mbrsh_id"), snaps, None)
    assert [(r["person_mbrsh_id"], r["seq_num"]) for r in found.pairs.collect()] == [(11, 1)]
    assert "Join" not in found.pairs._jdf.queryExecution().optimizedPlan().toString()


def test_many_rows_with_one_key_each_take_their_own_best_match(spark):
    n = 1000
    pairs = spark.range(n).selectExpr("id AS seq_num").crossJoin(
        spark.range(n).selectExpr("id AS person_mbrsh_id"))
    edges = pairs.selectExpr("seq_num", "person_mbrsh_id", "1 AS tier",
                             "IF(seq_num = person_mbrsh_id, 31, 7) AS score")
    links = m.match_with_reservation(edges, spark.range(n).selectExpr("id AS seq_num"))
    assert links.where("match_kind = 'exact' AND snap_person_mbrsh_id = seq_num").count() == n


def test_a_value_shared_by_many_rows_on_both_sides_makes_few_candidates(spark):
    """Made-up placeholder rows: 20,000 equal carrier rows and 20,000 equal snapshots, and one
    snapshot of another plan, which is left for the second carrier row."""
    n = 20000
    one_row = carrier_rows(spark, [_carrier(1, "100000001", "C1", 1)]).drop("seq_num")
    one_snap = snapshot_rows(spark, [_snap(1, "100000001", "C1", 1)]).drop("person_mbrsh_id")
    carrier = spark.range(1, n + 1).withColumnRenamed("id", "seq_num").join(one_row)
    snaps = spark.range(1, n + 1).withColumnRenamed("id", "person_mbrsh_id").join(one_snap).unionByName(
        snapshot_rows(spark, [_snap(n + 5, "100000001", "C1", 1, plan="B")]))
    res = m.reserve_links(carrier, snaps)
    got = [tuple(r) for r in res.links.where("match_kind <> 'none'").orderBy("seq_num").collect()]
    assert got == [(1, "multi", 1, n, n), (2, "exact", 1, 1, n + 5)]
    assert res.links.count() == n and res.taken.distinct().count() == n + 1


def test_ids_that_several_snapshots_share_count_once(spark):
    snaps = snapshot_rows(spark, [_snap(7, "100000001", "C1", 1), _snap(7, "100000001", "C1", 1),
                                  _snap(8, "100000002", "C2", 2), _snap(8, "100000002", "C2", 2, plan="B")])
    carrier = carrier_rows(spark, [_carrier(1, "100000001", "C1", 1), _carrier(2, "100000002", "C2", 2),
                                   _carrier(2, "100000002", "C2", 2)])
    res = m.reserve_links(carrier, snaps)
    assert sorted(map(tuple, res.links.distinct().collect())) == [(1, "exact", 1, 1, 7), (2, "exact", 1, 1, 8)]
    assert sorted(map(tuple, res.taken.collect())) == [(1, 7), (2, 8)]


def test_subscriber_id_reaches_the_whole_household(spark):
    """Two memberships share household enrollment 50; two carrier rows compete for it."""
    from builders import frame
    from matchbook.sources.schemas import SOURCE_SCHEMAS
    rows = [(1, 50, 7), (2, 50, 8), (3, 51, 7), (4, 52, 9), (5, 50, 8)]
    enrollments = frame(spark, SOURCE_SCHEMAS["plan_enrt_mbr"], [
        {"plan_enrt_mbr_id": i, "plan_enrt_id": e, "person_mbrsh_id": p, "enrt_cd": "A"} for i, e, p in rows])
    snaps = snapshot_rows(spark, [{**_snap(i, f"10000000{i}", None, i), "is_primary": p}
                                  for i, p in ((7, "Y"), (8, "Y"), (9, "N"))])
    carrier = carrier_rows(spark, [{**_carrier(100 + i, f"10000000{i}", None, i), "subscr_id": f"S{i}", "mbr_id": f"M{i}"}
                                   for i in (7, 8, 9)])
    links = m.match_links(carrier, snaps)
    sub = m.writeback_subscriber_id(enrollments, links, carrier, snaps)
    assert sorted(map(tuple, sub.collect())) == [(1, 7, "S8"), (2, 8, "S8"), (3, 7, "S7"), (5, 8, "S8")]
    mem = m.writeback_member_id(enrollments, links, carrier, snaps)
    assert sorted(map(tuple, mem.collect())) == [(1, 7, "M7"), (2, 8, "M8"), (3, 7, "M7"), (4, 9, "M9"), (5, 8, "M8")]


def test_every_survivor_takes_the_carrier_ids(spark):
    snaps = snapshot_rows(spark, [{**_snap(i, "100000006", "C6", 6), "subscr_id": "old"} for i in (6, 7)])
    carrier = carrier_rows(spark, [{**_carrier(105, "100000006", "C6", 6), "subscr_id": None, "mbr_id": "M"}])
    res = m.reserve_links(carrier, snaps)
    after = m.apply_snapshot_switches(snaps, m.snapshot_switches(res.links, res.taken, carrier)).collect()
    assert {(r["person_mbrsh_id"], r["subscr_id"], r["mbr_id"], r["matched_sw"]) for r in after} == {
        (6, None, "M", None), (7, None, "M", "Y")}


def test_peers_with_nulls_in_other_places_are_told_apart(spark):
    from matchbook.plans.inbound import strict_edges
    carrier = carrier_rows(spark, [_carrier(1, "100000001", "C1", 1, end=None), _carrier(2, "100000001", None, 1, end=MAR)])
    snaps = snapshot_rows(spark, [_snap(1, "100000001", "C1", 1)])
    got = {r["seq_num"]: r["match_kind"] for r in m.match_with_reservation(strict_edges(carrier, snaps), carrier).collect()}
    assert got == {1: "exact", 2: "none"}
