"""Top-1 picks, enrichment lookups and coverage queries against their SQL statements."""

from __future__ import annotations

import pytest

from matchbook.operators import enrich, ordering, picks, temporal
from matchbook.plans import jobs, snapshot
from oracle import assert_same, connect

R = jobs.render_sql

CASES = [
    ("latest_plan", jobs.latest_plan, R(picks.LATEST_PLAN_SQL, month=jobs.MONTH)),
    ("latest_name", jobs.latest_name, picks.LATEST_NAME_SQL),
    ("latest_attributes", jobs.latest_attributes, picks.LATEST_ATTRIBUTES_SQL),
    ("preferred_phone", jobs.preferred_phone, picks.PREFERRED_PHONE_SQL),
    ("preferred_email", jobs.preferred_email, picks.PREFERRED_EMAIL_SQL),
    ("preferred_mail_address", jobs.preferred_mail_address, picks.PREFERRED_MAIL_ADDRESS_SQL),
    ("preferred_home_address", jobs.preferred_home_address, picks.PREFERRED_HOME_ADDRESS_SQL),
    ("latest_employment", jobs.latest_employment, picks.LATEST_EMPLOYMENT_SQL),
    ("primary_subscriber", jobs.primary_subscriber, picks.PRIMARY_SUBSCRIBER_SQL),
    ("dedupe_history", jobs.dedupe_history, picks.DEDUPE_HISTORY_SQL),
    ("latest_carrier_record", jobs.latest_carrier_record,
     R(picks.LATEST_CARRIER_RECORD_SQL, month=jobs.PRIOR_MONTH)),
    ("eligible_members", jobs.eligible_members, enrich.ELIGIBLE_MEMBERS_SQL),
    ("subscriber_ssn", jobs.subscriber_ssn, enrich.SUBSCRIBER_SSN_SQL),
    ("home_phone", jobs.home_phone, enrich.HOME_PHONE_SQL),
    ("newest_email", jobs.newest_email, enrich.NEWEST_EMAIL_SQL),
    ("mailing_address", jobs.mailing_address, enrich.MAILING_ADDRESS_SQL),
    ("home_address", jobs.home_address, enrich.HOME_ADDRESS_SQL),
    ("relationship_code", jobs.relationship_code, enrich.RELATIONSHIP_CODE_SQL),
    ("translate_codes", jobs.translate_codes, enrich.TRANSLATE_CODES_SQL),
    ("continuous_coverage_start", jobs.continuous_coverage_start,
     temporal.CONTINUOUS_COVERAGE_START_SQL),
    ("enrollment_carrier", jobs.enrollment_carrier, temporal.ENROLLMENT_CARRIER_SQL),
    ("covered_enrollments", jobs.covered_enrollments,
     R(temporal.COVERED_ENROLLMENTS_SQL, month=jobs.MONTH)),
    ("member_months", jobs.member_months,
     R(temporal.MEMBER_MONTHS_SQL, first_day="2019-01-01", end_day="2027-01-01")),
    ("last_file_date", jobs.last_file_date, ordering.LAST_FILE_DATE_SQL),
    ("build_month_snapshot", jobs.build_month_snapshot,
     R(snapshot.BUILD_MONTH_SNAPSHOT_SQL, month=jobs.MONTH, seq_start=1,
       batch_run_id=jobs.BATCH, now=jobs.CLOCK)),
    ("preload_latest_plans", jobs.preload_latest_plans,
     R(snapshot.PRELOAD_LATEST_PLANS_SQL, lookback_day=jobs.lookback_day())),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), connect(sf001), sql)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in {
    "latest_plan", "latest_name", "preferred_phone", "mailing_address", "build_month_snapshot",
    "continuous_coverage_start", "member_months"}], ids=lambda x: x if isinstance(x, str) else "")
def test_against_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), connect(odd), sql)


def test_rank_within_groups_equals_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    # One hot group (a third of the rows), null keys and single-row groups.
    rows = ([(1, "a", i) for i in range(300)] + [(None, None, 1000 + i) for i in range(50)]
            + [(2, None, 2000 + i) for i in range(40)] + [(i, "b", 3000 + i) for i in range(500)])
    df = spark.createDataFrame(rows, "k1 int, k2 string, id long").repartition(7)
    got = ordering.rank_within_groups(df, ["k1", "k2"], [F.col("id").desc()], out="r")
    want = df.withColumn("r", F.row_number().over(
        Window.partitionBy("k1", "k2").orderBy(F.col("id").desc())))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())
