"""Versioned rows and coverage intervals.

A version is current when its effective end date is null.  Coverage is a closed
interval ``[start, end]`` whose null end is open-ended; it is separate from the
version dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.functions.codes import code_ids, is_code
from matchbook.functions.dates import lit_date, month_bounds, years_before
from matchbook.session import cut_lineage


def current_rows(df: DataFrame, end_col: str = "effective_end_date") -> DataFrame:
    """Versions with no effective end date."""
    return df.filter(F.col(end_col).isNull())


def overlaps(start: Column, end: Column, first: dt.date, last: dt.date) -> Column:
    """Coverage ``[start, end]`` touches ``[first, last]``; a null start never does."""
    return (start.isNotNull() & (start <= lit_date(last))
            & (end.isNull() | (end >= lit_date(first))))


def coverage_overlaps(df: DataFrame, first: dt.date, last: dt.date,
                      start_col: str = "member_cov_start_dt",
                      end_col: str = "member_cov_end_dt") -> DataFrame:
    """Rows whose coverage overlaps the period (ends on its first day or starts on its last: kept)."""
    return df.filter(overlaps(F.col(start_col), F.col(end_col), first, last))


def lookback_filter(df: DataFrame, recon_date: dt.date, years: int = 7,
                    end_col: str = "member_cov_end_dt") -> DataFrame:
    """End is null or no older than the lookback; future starts are kept."""
    floor = years_before(recon_date, years)
    return df.filter(F.col(end_col).isNull() | (F.col(end_col) >= lit_date(floor)))


def valid_coverage(df: DataFrame, start_col: str = "member_cov_start_dt",
                   end_col: str = "member_cov_end_dt") -> DataFrame:
    """Drop intervals that end before they start."""
    return df.filter(F.col(end_col).isNull() | (F.col(end_col) >= F.col(start_col)))


def covered_enrollments(enrollments: DataFrame, month: str) -> DataFrame:
    """Current enrollment rows whose coverage overlaps the month."""
    first, last = month_bounds(month)
    rows = coverage_overlaps(current_rows(enrollments, "effv_end_dt"), first, last)
    return rows.select("plan_enrt_mbr_id", "person_mbrsh_id", "member_cov_start_dt",
                       "member_cov_end_dt")


COVERED_ENROLLMENTS_SQL = """
SELECT plan_enrt_mbr_id, person_mbrsh_id, member_cov_start_dt, member_cov_end_dt
FROM plan_enrt_mbr
WHERE effv_end_dt IS NULL AND member_cov_start_dt IS NOT NULL
  AND member_cov_start_dt <= DATE '{last_day}'
  AND (member_cov_end_dt IS NULL OR member_cov_end_dt >= DATE '{first_day}')
"""


def enrollment_carrier(enrollments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every enrollment row resolved to its plan's carrier (plan code and plan id both agree)."""
    from matchbook.operators.picks import plans_with_carrier
    return plans_with_carrier(enrollments, catalog).select(
        "plan_enrt_mbr_id", "enrt_cd", "hpf_plan_id", "issuer_id", "carrier_name")


ENROLLMENT_CARRIER_SQL = """
SELECT e.plan_enrt_mbr_id, e.enrt_cd, e.hpf_plan_id, c.issuer_id, c.carrier_name
FROM plan_enrt_mbr e
JOIN plan_catalog c ON e.enrt_cd = c.plan_cd AND e.hpf_plan_id = c.hpf_plan_id
"""


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def member_months(enrollments: DataFrame, catalog: DataFrame, first_month: str,
                  last_month: str) -> DataFrame:
    """Covered members and enrollment rows per month and carrier over a range of months.

    Each current span is expanded into the months it overlaps (clipped to the
    range) with ``sequence`` + ``explode``: one pass over the enrollments and one
    aggregation, instead of one scan per month.
    """
    from matchbook.operators.picks import plans_with_carrier
    lo_first, _ = month_bounds(first_month)
    _, hi_last = month_bounds(last_month)
    lo_idx = lo_first.year * 12 + lo_first.month - 1
    hi_idx = hi_last.year * 12 + hi_last.month - 1
    rows = current_rows(enrollments, "effv_end_dt").filter(
        overlaps(F.col("member_cov_start_dt"), F.col("member_cov_end_dt"), lo_first, hi_last))
    rows = plans_with_carrier(rows, catalog)
    lo = F.greatest(_month_index(F.col("member_cov_start_dt")), F.lit(lo_idx))
    hi = F.least(F.coalesce(_month_index(F.col("member_cov_end_dt")), F.lit(hi_idx)),
                 F.lit(hi_idx))
    rows = rows.select("person_mbrsh_id", "carrier_name", lo.alias("_lo"), hi.alias("_hi"))
    rows = rows.filter(F.col("_lo") <= F.col("_hi"))
    months = rows.select("person_mbrsh_id", "carrier_name",
                         F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    months = months.withColumn(
        "recon_month",
        F.format_string("%04d%02d", (F.col("_m") / 12).cast("int"), F.col("_m") % 12 + 1))
    return (months.groupBy("recon_month", "carrier_name")
            .agg(F.countDistinct("person_mbrsh_id").alias("members"),
                 F.count(F.lit(1)).alias("enrollments")))


MEMBER_MONTHS_SQL = """
WITH months AS (
  SELECT strftime(d, '%Y%m') AS recon_month, d AS first_day, last_day(d) AS last_day
  FROM range(DATE '{first_day}', DATE '{end_day}', INTERVAL 1 MONTH) t(d)
)
SELECT m.recon_month, c.carrier_name, count(DISTINCT e.person_mbrsh_id) AS members,
       count(*) AS enrollments
FROM months m
JOIN plan_enrt_mbr e
  ON e.effv_end_dt IS NULL AND e.member_cov_start_dt IS NOT NULL
 AND e.member_cov_start_dt <= m.last_day
 AND (e.member_cov_end_dt IS NULL OR e.member_cov_end_dt >= m.first_day)
JOIN plan_catalog c ON e.enrt_cd = c.plan_cd AND e.hpf_plan_id = c.hpf_plan_id
GROUP BY m.recon_month, c.carrier_name
"""

# Enrollment statuses whose spans chain into continuous coverage.
CHAIN_STATUSES = ["ACT", "DEN_INI", "CNC", "SUSP"]


def continuous_coverage_start(enrollments: DataFrame, ref: DataFrame,
                              statuses: list[str] | None = None) -> DataFrame:
    """For each span, the earliest start of the unbroken chain of same-plan spans before it.

    Span B continues span A (same member and plan) when B starts exactly one day
    after A ends; overlapping spans do not link.  The chain is followed by pointer
    doubling over start dates: after round k every node knows the minimum start
    within distance 2^k and the set of nodes exactly 2^k links back, so a chain of
    length L needs about log2(L) rounds (each a join), not L.  Several spans may
    end on the same day, so the backward links form a DAG and the frontier is a set.
    """
    ids = code_ids(ref, statuses or CHAIN_STATUSES, ref_type="EnrollmentStatus")
    spans = current_rows(enrollments, "effv_end_dt").filter(
        F.col("member_cov_start_dt").isNotNull())
    spans = valid_coverage(spans)
    spans = spans.filter(is_code("member_enrt_status_cd", ids))
    spans = spans.select("plan_enrt_mbr_id", "person_mbrsh_id", "enrt_cd",
                         "member_cov_start_dt", "member_cov_end_dt")

    key = ["person_mbrsh_id", "enrt_cd"]
    # Nodes are distinct start dates per (member, plan); a link goes from a start d
    # to the start s of every span that ends on d - 1.
    ends = (spans.filter(F.col("member_cov_end_dt").isNotNull())
            .select(*key, F.date_add("member_cov_end_dt", 1).alias("d"),
                    F.col("member_cov_start_dt").alias("s")).distinct())
    nodes = spans.select(*key, F.col("member_cov_start_dt").alias("d")).distinct()
    frontier = nodes.join(ends, key + ["d"], "inner").select(*key, "d", "s")
    label = nodes.withColumn("lab", F.col("d"))

    frontier = cut_lineage(frontier)
    label = cut_lineage(label)
    while True:
        if frontier.isEmpty():
            break
        # Minimum over the frontier's own labels.
        lab_u = label.select(*key, F.col("d").alias("s"), F.col("lab").alias("lab_u"))
        reach = (frontier.join(lab_u, key + ["s"], "inner")
                 .groupBy(*key, "d").agg(F.min("lab_u").alias("lab_f")))
        label = (label.join(reach, key + ["d"], "left")
                 .select(*key, "d", F.least("lab", F.coalesce("lab_f", "lab")).alias("lab")))
        # Double the jump: nodes two frontiers back.
        nxt = frontier.select(*key, F.col("s").alias("m"), F.col("d"))
        hop = frontier.select(*key, F.col("d").alias("m"), F.col("s"))
        frontier = nxt.join(hop, key + ["m"], "inner").select(*key, "d", "s").distinct()
        frontier = cut_lineage(frontier)
        label = cut_lineage(label)

    out = spans.join(label.withColumnRenamed("d", "member_cov_start_dt"),
                     key + ["member_cov_start_dt"], "left")
    return out.select("plan_enrt_mbr_id", "person_mbrsh_id", "enrt_cd", "member_cov_start_dt",
                      F.col("lab").alias("continuous_start"))


CONTINUOUS_COVERAGE_START_SQL = """
WITH RECURSIVE spans AS (
  SELECT e.plan_enrt_mbr_id, e.person_mbrsh_id, e.enrt_cd, e.member_cov_start_dt,
         e.member_cov_end_dt
  FROM plan_enrt_mbr e
  WHERE e.effv_end_dt IS NULL AND e.member_cov_start_dt IS NOT NULL
    AND (e.member_cov_end_dt IS NULL OR e.member_cov_end_dt >= e.member_cov_start_dt)
    AND e.member_enrt_status_cd IN (
      SELECT reference_data_id FROM ref_code
      WHERE effective_end_date IS NULL AND reference_type = 'EnrollmentStatus'
        AND reference_code IN ('ACT', 'DEN_INI', 'CNC', 'SUSP'))
),
nodes AS (SELECT DISTINCT person_mbrsh_id, enrt_cd, member_cov_start_dt AS d FROM spans),
back(person_mbrsh_id, enrt_cd, d, s) AS (
  SELECT person_mbrsh_id, enrt_cd, d, d FROM nodes
  UNION
  SELECT b.person_mbrsh_id, b.enrt_cd, b.d, p.member_cov_start_dt
  FROM back b JOIN spans p
    ON p.person_mbrsh_id = b.person_mbrsh_id AND p.enrt_cd = b.enrt_cd
   AND p.member_cov_end_dt = b.s - INTERVAL 1 DAY
)
SELECT sp.plan_enrt_mbr_id, sp.person_mbrsh_id, sp.enrt_cd, sp.member_cov_start_dt,
       CAST(min(b.s) AS DATE) AS continuous_start
FROM spans sp JOIN back b
  ON b.person_mbrsh_id = sp.person_mbrsh_id AND b.enrt_cd = sp.enrt_cd
 AND b.d = sp.member_cov_start_dt
GROUP BY ALL
"""
