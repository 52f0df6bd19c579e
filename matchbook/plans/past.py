"""The exchange's records as they stood on a past day, and what has changed since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.functions.codes import translate_by_id
from matchbook.functions.dates import lit_date, month_bounds
from matchbook.functions.expressions import as_text, loose_equals
from matchbook.functions.windows import top1
from matchbook.operators.ordering import last_file_date
from matchbook.operators.picks import plans_with_carrier, versioned_order
from matchbook.plans.snapshot import month_snapshot_rows
from matchbook.sources.tables import Sources

VERSIONED = ("person_mbrsh", "person_name", "person_addl_attr", "person_contact", "person_adr")

AS_OF_COLUMNS = [
    "person_mbrsh_id", "appln_id", "is_primary", "first_na", "middle_na", "last_na", "birth_dt", "sex_cd",
    "mbr_ssn_num", "subscr_ssn_num", "claim_num", "plan_cd", "carrier_name", "cov_str_dt", "cov_end_dt",
    "subscr_id", "mbr_id", "phone_num", "email", "adr_str_1", "adr_str_2", "adr_str_3", "city_na", "state_cd",
    "zip_code", "ctry_cd", "relationship_cd"]

# Columns whose later corrections matter to a carrier.
COMPARED = {"plan_cd": "string", "carrier_name": "string", "cov_str_dt": "date", "cov_end_dt": "date",
            "first_na": "string", "last_na": "string", "birth_dt": "date", "sex_cd": "string",
            "mbr_ssn_num": "string", "claim_num": "string"}


def _was_current(day: Column) -> Column:
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    return (start.isNull() | (start <= day)) & (end.isNull() | (end > day))


def _enrollments_on(rows: DataFrame, day: Column, *case: str) -> DataFrame:
    """Enrollment versions in force on ``day``.

    They have no start, so of the versions of one span that had not ended yet, the one that ended
    first was in force.
    """
    open_ = rows.filter(F.col("effv_end_dt").isNull() | (F.col("effv_end_dt") > day))
    span = Window.partitionBy(*case, "person_mbrsh_id", "plan_enrt_id", "member_cov_start_dt")
    return (open_.withColumn("_r", F.rank().over(span.orderBy(F.col("effv_end_dt").asc_nulls_last())))
            .filter(F.col("_r") == 1).drop("_r"))


def sources_as_of(src: Sources, day: dt.date) -> Sources:
    """The sources with the versions in force on ``day`` marked as current and all others gone."""
    for name in VERSIONED:
        rows = src.table(name).filter(_was_current(lit_date(day)))
        src = src.with_table(name, rows.withColumn("effective_end_date", F.lit(None).cast("date")))
    rows = _enrollments_on(src.plan_enrt_mbr, lit_date(day))
    return src.with_table("plan_enrt_mbr", rows.withColumn("effv_end_dt", F.lit(None).cast("date")))


def snapshot_as_of(src: Sources, month: str, day: dt.date) -> DataFrame:
    """The snapshot of ``month`` from the records as they stood on ``day``.

    Code table and plan catalog count as they are now.  With a day after every date in the tables
    the rows equal those of the month snapshot.
    """
    rows = month_snapshot_rows(sources_as_of(src, day), month, 0, dt.datetime(1970, 1, 1))
    return rows.select(*AS_OF_COLUMNS)


def _compared_rows(src: Sources, cases: list[tuple[str, dt.date, bool]]) -> DataFrame:
    """The compared columns of several snapshots in one pass, with their month and side.

    ``cases`` holds month, day and side.  Each record is laid beside the cases in which it was in
    force, and every pick is made per case.
    """
    case = F.array(*[F.struct(
        F.lit(month).alias("recon_month"), F.lit(later).alias("later"), lit_date(day).alias("day"),
        lit_date(month_bounds(month)[0]).alias("first"), lit_date(month_bounds(month)[1]).alias("last"))
        for month, day, later in cases])
    names = ["recon_month", "later"]

    def in_force(table: str, order: list[Column], *columns: Column) -> DataFrame:
        rows = src.table(table).withColumn("case", F.explode(case)).filter(_was_current(F.col("case.day")))
        rows = rows.select("*", "case.recon_month", "case.later")
        return top1(rows, [*names, "person_membership_id"], order).select(
            *names, F.col("person_membership_id").alias("person_mbrsh_id"), *columns)

    plans = src.plan_enrt_mbr.withColumn("case", F.explode(case)).select("*", "case.*")
    plans = _enrollments_on(plans, F.col("day"), *names)
    start, end = F.col("member_cov_start_dt"), F.col("member_cov_end_dt")
    plans = plans.filter(start.isNotNull() & (start <= F.col("last")) & (end.isNull() | (end >= F.col("first"))))
    plans = top1(plans_with_carrier(plans, src.plan_catalog), [*names, "person_mbrsh_id"], [
        end.desc_nulls_first(), start.desc_nulls_last(), F.col("plan_enrt_mbr_id").desc()])
    plans = plans.select(*names, "person_mbrsh_id", F.col("enrt_cd").alias("plan_cd"), "carrier_name",
                         start.alias("cov_str_dt"), end.alias("cov_end_dt"))
    members = in_force("person_mbrsh", [F.col("person_membership_id").asc()])
    people = in_force("person_name", versioned_order("person_name_id"), F.col("first_name").alias("first_na"),
                      F.col("last_name").alias("last_na"))
    attrs = in_force("person_addl_attr", versioned_order("person_additional_attribute_id"),
                     F.col("birth_date").alias("birth_dt"), F.col("gender_code"),
                     F.col("ssn_tx").alias("mbr_ssn_num"), F.col("csa_csf_num").alias("claim_num"))
    attrs = translate_by_id(attrs, "gender_code", src.ref_code, "Gender", "sex_cd", current_only=False)
    key = [*names, "person_mbrsh_id"]
    rows = members.join(plans, key).join(people, key, "left").join(attrs, key, "left")
    return rows.withColumn("sex_cd", F.coalesce("sex_cd", F.lit("U"))).select(*key, *COMPARED)


def retroactive_changes(src: Sources, reported: dict[str, dt.date], now: dt.date) -> DataFrame:
    """What differs between each month's snapshot as known when it was reported and as known ``now``.

    ``reported`` holds the day on which each month's carrier files were processed.  One row per
    membership that came or went, else one per changed field with both values as text.
    """
    rows = _compared_rows(src, [(m, day, False) for m, day in reported.items()] + [(m, now, True) for m in reported])
    key = ["recon_month", "person_mbrsh_id"]

    def side(later: bool, prefix: str) -> DataFrame:
        return rows.filter(F.col("later") == later).select(
            *key, F.lit(True).alias(prefix), *[F.col(c).alias(f"{prefix}_{c}") for c in COMPARED])

    both = side(False, "old").join(side(True, "new"), key, "full_outer")
    text = F.lit(None).cast("string")
    whole = F.array(F.struct(text.alias("field"), text.alias("old_value"), text.alias("new_value")))
    fields = F.array(*[F.when(~loose_equals(f"old_{c}", f"new_{c}"), F.struct(
        F.lit(c).alias("field"), as_text(f"old_{c}", kind).alias("old_value"),
        as_text(f"new_{c}", kind).alias("new_value"))) for c, kind in COMPARED.items()])
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    found = both.select(*key, change.alias("change"), F.explode(
        F.when(change == "changed", F.filter(fields, lambda f: f.isNotNull())).otherwise(whole)).alias("_f"))
    days = F.create_map(*[x for m, day in reported.items() for x in (F.lit(m), lit_date(day))])
    return found.select(*key, "change", "_f.*", days[F.col("recon_month")].alias("reported_dt"))


def reported_days(carrier: DataFrame, valid: Column) -> dict[str, dt.date]:
    """The day on which each valid month's carrier files were processed (a row per month)."""
    return {r["recon_month"]: r["file_process_dt"] for r in last_file_date(carrier).filter(
        valid & F.col("file_process_dt").isNotNull()).collect()}
