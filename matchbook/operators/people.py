"""People who stand in the records more than once, and cover that they hold twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.functions.codes import code_ids, is_code
from matchbook.functions.expressions import normalize_key
from matchbook.operators.picks import latest_attributes, latest_name
from matchbook.operators.temporal import current_rows, valid_coverage
from matchbook.session import cut_lineage
from matchbook.sources.tables import Sources

NEVER = 2**30  # day number of an open end


def group_by_shared_keys(held: DataFrame) -> DataFrame:
    """``person_id, group_id`` for ``held(person_id, key)``: the lowest person reached over shared keys.

    Every round a key learns the lowest group among its holders and a person the lowest among its
    keys; then each group takes over the group of the person it is named after, so that long
    chains shrink by leaps.  Keys and persons are only ever aggregated, never paired.
    """
    held = cut_lineage(held.distinct())
    groups = cut_lineage(held.groupBy("person_id").agg(F.min("person_id").alias("group_id")))
    while True:
        by_key = held.join(groups, "person_id").groupBy("key").agg(F.min("group_id").alias("group_id"))
        near = held.join(by_key, "key").groupBy("person_id").agg(F.min("group_id").alias("near"))
        heads = near.select(F.col("person_id").alias("near"), F.col("near").alias("far"))
        new = cut_lineage(near.join(heads, "near").select("person_id", F.least("near", "far").alias("group_id")))
        moved = new.join(groups.withColumnRenamed("group_id", "old"), "person_id").filter("group_id <> old")
        done = moved.isEmpty()
        groups = new
        if done:
            return groups


def _ssn(text: str) -> Column:
    """The nine digits of a usable SSN, else null."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(digits.rlike("^[0-9]{9}$") & ~digits.rlike(r"^([0-9])\1{8}$"), digits)


def duplicate_people(src: Sources) -> DataFrame:
    """People under several person ids, in today's or the legacy system, with their group.

    Two persons belong together if records of theirs hold the same SSN, or the same first name,
    last name and birth date; links chain.  Only groups of two and more are returned.
    """
    names = latest_name(src.person_name).select("person_membership_id", "first_name", "last_name")
    attrs = latest_attributes(src.person_addl_attr).select("person_membership_id", "birth_date", "ssn_tx")
    today = (src.person_mbrsh.select("person_id", "person_membership_id")
             .join(names, "person_membership_id", "left").join(attrs, "person_membership_id", "left")
             .select("person_id", F.col("first_name").alias("first"), F.col("last_name").alias("last"),
                     F.col("birth_date").alias("born"), "ssn_tx"))
    legacy = (src.legacy_mbrsh.select("person_id", "person_mbrsh_id")
              .join(current_rows(src.legacy_person, "effv_end_dt"), "person_mbrsh_id")
              .select("person_id", F.col("first_na").alias("first"), F.col("last_na").alias("last"),
                      F.col("dob_dt").alias("born"), "ssn_tx"))
    records = today.unionByName(legacy).filter(F.col("person_id").isNotNull())
    named = F.when(normalize_key("first").isNotNull() & normalize_key("last").isNotNull() & F.col("born").isNotNull(),
                   F.struct(normalize_key("first").alias("a"), normalize_key("last").alias("b"),
                            F.col("born").cast("string").alias("c")))
    none = F.lit("")
    ssn = F.when(_ssn("ssn_tx").isNotNull(), F.struct(_ssn("ssn_tx").alias("a"), none.alias("b"), none.alias("c")))
    held = cut_lineage(records.select("person_id", F.explode(F.array(named, ssn)).alias("key"))
                       .filter(F.col("key").isNotNull()).distinct())
    # Keys of a single person link nothing.
    shared = held.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    linked = held.join(shared, "key")
    groups = group_by_shared_keys(linked)
    with_ssn = linked.filter(F.col("key.c") == "").select("person_id", F.lit(True).alias("shares_ssn")).distinct()
    memberships = (src.person_mbrsh.select("person_id").unionByName(src.legacy_mbrsh.select("person_id"))
                   .groupBy("person_id").agg(F.count("*").alias("memberships")))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (groups.join(sizes, "group_id").join(with_ssn, "person_id", "left").join(memberships, "person_id")
            .select("person_id", "group_id", "group_size",
                    F.coalesce("shares_ssn", F.lit(False)).alias("shares_ssn"), "memberships"))


def overlapping_coverage(enrollments: DataFrame, members: DataFrame, ref: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a person is covered by two or more household enrollments.

    Denied spans don't count, nor do two spans of one enrollment.  The spans of each enrollment
    are merged first; a sweep over the days on which they start and stop then gives the number
    that hold at any time.  ``enrollments`` counts those that hold on any day of the run.
    """
    spans = valid_coverage(current_rows(enrollments, "effv_end_dt")).filter(
        F.col("member_cov_start_dt").isNotNull()
        & ~is_code("member_enrt_status_cd", code_ids(ref, "DEN_INI", current_only=False)))
    people = members.select(F.col("person_membership_id").alias("person_mbrsh_id"), "person_id")
    spans = spans.join(people, "person_mbrsh_id").select(
        "person_id", "plan_enrt_id", F.unix_date("member_cov_start_dt").alias("first"),
        F.coalesce(F.unix_date("member_cov_end_dt"), F.lit(NEVER)).alias("last"))

    own = Window.partitionBy("person_id", "plan_enrt_id").orderBy("first", "last")
    latest = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    merged = (spans.withColumn("new", F.coalesce(F.col("first") > latest + 1, F.lit(True)).cast("int"))
              .withColumn("part", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("person_id", "plan_enrt_id", "part")
              .agg(F.min("first").alias("first"), F.max("last").alias("last")))
    changes = merged.select("person_id", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("day"), F.lit(-1).alias("step")))).alias("c")).select("person_id", "c.*")
    by_day = Window.partitionBy("person_id").orderBy("day")
    depth = (changes.groupBy("person_id", "day").agg(F.sum("step").alias("step"))
             .withColumn("twice", F.sum("step").over(by_day) >= 2)
             .withColumn("before", F.coalesce(F.lag("twice").over(by_day), F.lit(False))))
    turns = depth.filter("twice <> before").withColumn("until", F.lead("day").over(by_day) - 1)
    runs = turns.filter("twice").select("person_id", F.col("day").alias("start"), "until")
    within = runs.join(merged, "person_id").filter("first <= until and last >= start")
    return within.groupBy("person_id", "start", "until").agg(
        F.countDistinct("plan_enrt_id").alias("enrollments")).select(
        "person_id", F.date_from_unix_date("start").alias("overlap_start"),
        F.when(F.col("until") < NEVER, F.date_from_unix_date(F.when(F.col("until") < NEVER, F.col("until"))))
        .alias("overlap_end"), "enrollments")
