"""Past snapshots, duplicate people, double cover, near misses, drift and members to refresh."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import carrier_rows, frame, snapshot_rows
from matchbook.operators import compare, drift, people, review
from matchbook.plans import coverage_history, jobs, past
from matchbook.session import new_work_dir
from matchbook.sources.schemas import SOURCE_SCHEMAS
from matchbook.streaming import refresh
from oracle import assert_same, connect, rows_of

DAY = dt.date(2026, 1, 1)


def _day(n: int | None) -> dt.date | None:
    return None if n is None else DAY + dt.timedelta(days=n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enrollment_history_equals_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    sql = jobs.render_sql(coverage_history.ENROLLMENT_HISTORY_SQL, lookback_day=jobs.lookback_day())
    assert_same(jobs.enrollment_history(spark, path), connect(path), sql)


def test_past_snapshot_after_every_date_equals_the_month_snapshot(spark, sf0001):
    src = jobs.sources(spark, sf0001)
    late = past.snapshot_as_of(src, jobs.MONTH, dt.date(2999, 1, 1))
    now = jobs.build_month_snapshot(spark, sf0001).select(*past.AS_OF_COLUMNS)
    assert rows_of(late.collect()) == rows_of(now.collect())


def test_retroactive_changes_equal_two_past_snapshots(spark, sf001):
    src, then = jobs.sources(spark, sf001), dt.date(2026, 8, 8)
    found = past.retroactive_changes(src, {"202607": then}, jobs.RECON_DATE).collect()
    old, new = ({r["person_mbrsh_id"]: r.asDict() for r in past.snapshot_as_of(src, "202607", day).collect()}
                for day in (then, jobs.RECON_DATE))

    def key(v):
        return None if v is None or not str(v).strip() else str(v).strip().lower()

    want = {(i, "removed", None) for i in old.keys() - new.keys()} | {(i, "added", None) for i in new.keys() - old.keys()}
    want |= {(i, "changed", c) for i in old.keys() & new.keys() for c in past.COMPARED if key(old[i][c]) != key(new[i][c])}
    assert want and {(r["person_mbrsh_id"], r["change"], r["field"]) for r in found} == want and len(found) == len(want)


def test_duplicate_people_equal_a_union_of_all_pairs(spark, sf001):
    src = jobs.sources(spark, sf001)
    got = {r["person_id"]: r.asDict() for r in people.duplicate_people(src).collect()}
    held = defaultdict(set)  # people by SSN, and by name and birth date
    con = connect(sf001)
    from matchbook.operators.picks import LATEST_ATTRIBUTES_SQL, LATEST_NAME_SQL
    records = con.sql(f"""
      SELECT m.person_id, n.first_name, n.last_name, a.birth_date, a.ssn_tx FROM person_mbrsh m
      LEFT JOIN ({LATEST_NAME_SQL}) n USING (person_membership_id)
      LEFT JOIN ({LATEST_ATTRIBUTES_SQL}) a USING (person_membership_id)
      UNION ALL SELECT m.person_id, p.first_na, p.last_na, p.dob_dt, p.ssn_tx FROM legacy_mbrsh m
      JOIN legacy_person p ON p.person_mbrsh_id = m.person_mbrsh_id AND p.effv_end_dt IS NULL""").fetchall()
    for person, first, last, born, ssn in records:
        digits = "".join(c for c in ssn or "" if c in "0123456789")
        if len(digits) == 9 and len(set(digits)) > 1:
            held[digits].add(person)
        if (first or "").strip() and (last or "").strip() and born:
            held[first.strip().lower(), last.strip().lower(), born].add(person)
    group = {p: p for p, *_ in records}
    for _ in range(20):
        for members in held.values():
            least = min(group[p] for p in members)
            group.update((p, min(group[p], least)) for p in members)
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    shares = {p for k, members in held.items() if isinstance(k, str) and len(members) > 1 for p in members}
    assert {p: (r["group_id"], r["group_size"], r["shares_ssn"]) for p, r in got.items()} == {
        p: (g, sizes[g], p in shares) for p, g in group.items() if sizes[g] > 1}


def test_a_long_chain_of_people_is_one_group(spark):
    held = spark.range(60).select(F.col("id").alias("person_id"), F.explode(
        F.array(F.col("id"), F.col("id") + 1)).alias("key"))
    assert {r["group_id"] for r in people.group_by_shared_keys(held).collect()} == {0}


def test_double_cover_equals_a_count_of_every_day(spark, sf0001):
    rng, rows = random.Random(3), []
    for i in range(160):
        start = rng.choice([None, *range(0, 60)])
        end = None if rng.random() < .1 or start is None else start + rng.randint(-3, 25)
        rows.append({"plan_enrt_mbr_id": i, "plan_enrt_id": rng.randint(1, 4), "person_mbrsh_id": rng.randint(1, 24),
                     "member_cov_start_dt": _day(start), "member_cov_end_dt": _day(end)})
    members = [{"person_membership_id": i, "person_id": i % 12} for i in range(1, 25)]
    got = people.overlapping_coverage(frame(spark, SOURCE_SCHEMAS["plan_enrt_mbr"], rows),
                                      frame(spark, SOURCE_SCHEMAS["person_mbrsh"], members),
                                      jobs.sources(spark, sf0001).ref_code)
    want = []
    for person in range(12):
        on = defaultdict(set)
        for r in rows:
            first, last = r["member_cov_start_dt"], r["member_cov_end_dt"]
            if first and r["person_mbrsh_id"] % 12 == person:
                for n in range(200):
                    if first <= _day(n) and (last is None or _day(n) <= last):
                        on[n].add(r["plan_enrt_id"])
        twice = [n for n in range(200) if len(on[n]) > 1]
        for _, run in itertools.groupby(enumerate(twice), lambda x: x[1] - x[0]):
            run = [n for _, n in run]
            want.append((person, _day(run[0]), None if run[-1] == 199 else _day(run[-1]),
                         len(set().union(*(on[n] for n in run)))))
    assert rows_of(got.collect()) == rows_of(want)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_misses_equal_all_pairs(spark):
    rng = random.Random(4)

    def person(i: int, key: str) -> dict:  # made-up names with typing errors
        def name():
            return "".join(rng.choice("aeé") for _ in range(rng.randint(1, 5)))
        return {key: i, "first_na": rng.choice([name().upper(), f" {name()}", None]), "last_na": name(),
                "birth_dt": dt.date(rng.choice([1980, 1981, 2080]), rng.choice([1, 2, 11]), rng.randint(1, 12))}

    left, right = ([person(i, key) for i in range(120)] for key in ("seq_num", "person_mbrsh_id"))
    got = review.near_miss_candidates(carrier_rows(spark, left), snapshot_rows(spark, right)).collect()
    want = []
    for a, b in itertools.product(left, right):
        if a["first_na"] and b["first_na"]:
            found = [_edits(a[c].strip().lower(), b[c].strip().lower()) for c in ("first_na", "last_na")]
            found.append(_edits(f"{a['birth_dt']:%Y%m%d}", f"{b['birth_dt']:%Y%m%d}"))
            if sum(found) <= 2:
                want.append((a["seq_num"], b["person_mbrsh_id"], *found))
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_match_accuracy_tells_wrong_from_missed(spark):
    carrier = carrier_rows(spark, [{"seq_num": i, "person_mbrsh_id": m, "carrier_name": c} for i, m, c in [
        (1, "07", "kapa "), (2, "8", "KAPA"), (3, "9", "KAPA"), (4, "99", "KAPA"), (5, "x", " "), (6, None, None)]])
    links = spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, None, None), (4, None, None), (5, 1, 8), (6, 1, 8)],
                                  "seq_num long, tier int, snap_person_mbrsh_id long")
    snaps = snapshot_rows(spark, [{"person_mbrsh_id": i} for i in (7, 8, 9)])
    got = sorted(map(tuple, review.match_accuracy(links, carrier, snaps).collect()), key=str)
    assert got == sorted([("KAPA", 1, 2, 1, 1, 0, 0), ("KAPA", None, 2, 1, 0, 1, 0), (None, 1, 2, 0, 0, 0, 2)], key=str)


def test_a_later_month_changes_no_earlier_audit(spark, sf001):
    carrier = jobs.sources(spark, sf001).carrier_feed
    table = drift.summary_table(spark, new_work_dir(spark, "test-drift"))
    drift.add_months(table, carrier, ["202607", "202608"])
    before = drift.audit_drift(table.read()).collect()
    drift.add_months(table, carrier, ["202609"])
    after = drift.audit_drift(table.read()).collect()
    assert rows_of(before) == rows_of(r for r in after if r["recon_month"] < "202609") and len(after) > len(before)
    exact = connect(sf001).sql("""
      SELECT upper(nullif(trim(carrier_name), '')), count(DISTINCT lower(nullif(trim(mbr_ssn_num), ''))),
             round(100.0 * count(nullif(trim(mbr_ssn_num), '')) FILTER (recon_month = '202609')
                   / count(*) FILTER (recon_month = '202609'), 2)
      FROM carrier_feed WHERE recon_month BETWEEN '202607' AND '202609' GROUP BY 1""").fetchall()
    got = {r["carrier_name"]: r for r in after if (r["recon_month"], r["column_name"]) == ("202609", "mbr_ssn_num")}
    for carrier_name, different, filled in exact:
        assert got[carrier_name]["distinct_to_date"] == pytest.approx(different, rel=0.05)
        assert float(got[carrier_name]["filled_pct"]) == pytest.approx(filled)


def test_runs_of_discrepancies_equal_a_loop_over_months(spark):
    rng, months = random.Random(5), ["202609", "202610", "202611", "202612"]
    rows, seen = [], defaultdict(dict)
    for member, month in itertools.product(range(40), months):
        kind = rng.choice(["none", "alone", "paired", "paired"])
        if kind == "none":
            continue
        flags = {c: "I" if kind == "alone" else rng.choice("MN") if c == "zip_match_flag" else "M"
                 for c in compare.FLAG_COLUMNS}
        carrier = rng.choice(["KAPA", "MERI"])
        rows.append((None if kind == "alone" else 1, member, month, carrier, *flags.values()))
        seen[member][month] = ({"record"} if kind == "alone" else {"zip"} if flags["zip_match_flag"] == "N" else set(),
                               carrier)
    outbound = spark.createDataFrame(rows + [(5, None, "202612", "KAPA", *["N"] * 22)],
                                     "menr_rec_seq_num long, snap_person_mbrsh_id long, recon_month string, "
                                     "carrier_name string, " + ", ".join(f"{c} string" for c in compare.FLAG_COLUMNS))
    want = []
    for member, field in itertools.product(seen, ("record", "zip")):
        run = list(itertools.takewhile(lambda m: field in seen[member].get(m, ((),))[0], reversed(months)))
        if run:
            want.append((member, field, seen[member]["202612"][1], run[-1], len(run)))
    assert rows_of(compare.persistent_discrepancies(outbound, months).collect()) == rows_of(want)
