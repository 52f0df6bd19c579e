"""Outbound comparison: pair carrier rows with their linked snapshots, flag each of
22 fields, add carrier-only and snapshot-only rows, count per plan and report
discrepancies in long form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.functions.expressions import as_text, loose_equals, normalize_key, open_end
from matchbook.operators.matching import open_snapshots


@dataclass(frozen=True)
class Field:
    """One compared field: snapshot column, carrier column and how to compare them."""
    name: str
    snapshot_col: str
    carrier_col: str
    kind: str = "text"   # text (trimmed, case-insensitive), date, end_date, number


# The 22 compared fields, in outbound column order.
FIELDS = (
    Field("annuitant", "claim_num", "annuitant_num"),
    Field("mem_ssn", "mbr_ssn_num", "mbr_ssn_num"),
    Field("subscr_ssn", "subscr_ssn_num", "subscr_ssn_num"),
    Field("plan_cd", "plan_cd", "plan_cd"),
    Field("cov_start_dt", "cov_str_dt", "cov_start_dt", "date"),
    Field("cov_end_dt", "cov_end_dt", "cov_end_dt", "end_date"),
    Field("extnd_cov_end_dt", "extnd_cov_end_dt", "extnd_cov_end_dt", "end_date"),
    Field("first_na", "first_na", "first_na"),
    Field("last_na", "last_na", "last_na"),
    Field("dob", "birth_dt", "birth_dt", "date"),
    Field("sex_cd", "sex_cd", "sex_cd"),
    Field("addr_ln1", "adr_str_1", "adr_str_1"),
    Field("addr_ln2", "adr_str_2", "adr_str_2"),
    Field("addr_ln3", "adr_str_3", "adr_str_3"),
    Field("city", "city_na", "city_na"),
    Field("state", "state_cd", "state_cd"),
    Field("zip", "zip_code", "zip_code"),
    Field("cntry", "ctry_cd", "ctry_cd"),
    Field("phone", "phone_num", "phone_num", "number"),
    Field("email", "email", "email"),
    Field("pyrl_off_num", "payroll_office_number", "pyrl_ofc_num"),
    Field("reln_cd", "relationship_cd", "mbr_rlshp_cd"),
)

FLAG_COLUMNS = [f"{f.name}_match_flag" for f in FIELDS]
HEADER_COLUMNS = ["menr_rec_seq_num", "snap_person_mbrsh_id", "recon_month",
                  "original_menr_recon_month", "carrier_name", "processing_status",
                  "subscr_id_match_flag", "mbr_id_match_flag"]
OUTBOUND_COLUMNS = HEADER_COLUMNS + FLAG_COLUMNS
# Names the snapshot row where a membership has several.
SNAPSHOT_ROW = "snap_plan_enrt_mbr_id"


def field_equal(f: Field, s: str, c: str) -> Column:
    """True when the two sides agree for this field (never null)."""
    if f.kind == "text":
        return loose_equals(s, c)
    if f.kind == "end_date":
        return open_end(s).eqNullSafe(open_end(c))
    return F.col(s).eqNullSafe(F.col(c))


def _side(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


SNAPSHOT_SIDE = ["person_mbrsh_id", "plan_enrt_mbr_id", "seq_num", "recon_month", "carrier_name"] + [
    f.snapshot_col for f in FIELDS]
CARRIER_SIDE = ["seq_num", "recon_month", "carrier_name", "processing_status",
                "snap_person_mbrsh_id", "snap_rec_seq_num"] + sorted({f.carrier_col for f in FIELDS})


def pair_records(carrier: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each carrier row beside its linked snapshot (``c_`` and ``s_`` prefixed sides)."""
    c = _side(carrier, "c_", CARRIER_SIDE)
    s = _side(snapshot, "s_", [c for c in SNAPSHOT_SIDE if c in snapshot.columns])
    return c.join(s, c["c_snap_rec_seq_num"] == s["s_seq_num"], "left")


def with_field_flags(pairs: DataFrame) -> DataFrame:
    """Add the 22 ``<field>_match_flag`` columns (``M`` or ``N``) to paired rows."""
    return pairs.withColumns({
        f"{f.name}_match_flag": F.when(field_equal(f, "s_" + f.snapshot_col, "c_" + f.carrier_col),
                                       F.lit("M")).otherwise(F.lit("N"))
        for f in FIELDS})


def field_match_flags(carrier: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Flags for every linked pair of carrier row and snapshot."""
    linked = carrier.filter(F.col("snap_rec_seq_num").isNotNull())
    pairs = with_field_flags(pair_records(linked, snapshot).filter(
        F.col("s_person_mbrsh_id").isNotNull()))
    return pairs.select(F.col("c_seq_num").alias("menr_rec_seq_num"),
                        F.col("s_person_mbrsh_id").alias("snap_person_mbrsh_id"), *FLAG_COLUMNS)


def outbound_detail(carrier: DataFrame, snapshot: DataFrame, month: str) -> DataFrame:
    """Outbound rows with both sides' values kept (``c_``/``s_``), flags and headers.

    Carrier side: every carrier row whose status is ``MI`` or ``P``, with its linked
    snapshot if any.  Snapshot side: open snapshots of the month linked by no
    carrier row.  ``snap_plan_enrt_mbr_id`` is the enrollment of a snapshot row that has one.
    """
    if "plan_enrt_mbr_id" not in snapshot.columns:
        snapshot = snapshot.withColumn("plan_enrt_mbr_id", F.lit(None).cast("long"))
    reported = carrier.filter(F.col("processing_status").isin("MI", "P"))
    pairs = pair_records(reported, snapshot)
    paired = F.col("s_person_mbrsh_id").isNotNull()
    flags = {f"{f.name}_match_flag": F.when(~paired, F.lit("N"))
             .when(field_equal(f, "s_" + f.snapshot_col, "c_" + f.carrier_col), F.lit("M"))
             .otherwise(F.lit("N")) for f in FIELDS}
    record = F.when(paired, F.lit("M")).otherwise(F.lit("N"))
    carrier_rows = pairs.withColumns(flags).withColumns({
        "subscr_id_match_flag": record, "mbr_id_match_flag": record,
        "menr_rec_seq_num": F.col("c_seq_num"),
        "snap_person_mbrsh_id": F.col("s_person_mbrsh_id"),
        "original_menr_recon_month": F.col("c_recon_month"),
        "carrier_name": F.coalesce(normalize_key("c_carrier_name", "upper"),
                                   F.col("s_carrier_name")),
    })

    linked_ids = carrier.filter(F.col("snap_rec_seq_num").isNotNull()).select(
        F.col("snap_rec_seq_num").alias("seq_num")).distinct()
    lonely = open_snapshots(snapshot.filter(F.col("recon_month") == month)).join(
        linked_ids, "seq_num", "left_anti")
    s = _side(lonely, "s_", SNAPSHOT_SIDE)
    snap_rows = s.withColumns({f"{f.name}_match_flag": F.lit("I") for f in FIELDS}).withColumns({
        "subscr_id_match_flag": F.lit("F"), "mbr_id_match_flag": F.lit("F"),
        "menr_rec_seq_num": F.lit(None).cast("long"),
        "snap_person_mbrsh_id": F.col("s_person_mbrsh_id"),
        "original_menr_recon_month": F.lit(None).cast("string"),
        "carrier_name": F.col("s_carrier_name"),
    })
    both = carrier_rows.unionByName(snap_rows, allowMissingColumns=True)
    return both.withColumns({"recon_month": F.lit(month), "processing_status": F.lit("P"),
                             SNAPSHOT_ROW: F.col("s_plan_enrt_mbr_id")})


def build_outbound(carrier: DataFrame, snapshot: DataFrame, month: str) -> DataFrame:
    """The outbound comparison rows of the month."""
    return outbound_detail(carrier, snapshot, month).select(*OUTBOUND_COLUMNS, SNAPSHOT_ROW)


def finalize_statuses(outbound: DataFrame) -> DataFrame:
    """Per outbound row: the carrier row becomes ``S`` and the snapshot ``I``."""
    return outbound.select(
        "menr_rec_seq_num", "snap_person_mbrsh_id",
        F.when(F.col("menr_rec_seq_num").isNotNull(), F.lit("S")).alias("menr_status"),
        F.when(F.col("snap_person_mbrsh_id").isNotNull(), F.lit("I")).alias("snap_status"))


def apply_final_statuses(carrier: DataFrame, snapshot: DataFrame, detail: DataFrame,
                         who: str, now) -> tuple[DataFrame, DataFrame]:
    """Reported carrier rows go to ``S``; reported snapshots go to ``I``.

    ``detail`` holds the rows of ``outbound_detail``, which number the snapshot rows.
    """
    from matchbook.operators.updates import apply_updates
    sent = detail.filter(F.col("menr_rec_seq_num").isNotNull()).select(
        F.col("menr_rec_seq_num").alias("seq_num"), F.lit("S").alias("processing_status"))
    seen = detail.filter(F.col("s_seq_num").isNotNull()).select(
        F.col("s_seq_num").alias("seq_num"),
        F.lit("I").alias("processing_status")).distinct()
    return (apply_updates(carrier, sent, ["seq_num"], who, now),
            apply_updates(snapshot, seen, ["seq_num"], who, now))


def plan_counts(snapshot: DataFrame, carrier: DataFrame, month: str,
                file_dates: DataFrame) -> DataFrame:
    """Snapshot and carrier row counts per (carrier, plan) of the month, side by side."""
    s = (snapshot.filter(F.col("recon_month") == month)
         .groupBy(F.col("carrier_name").alias("_carrier"), F.col("plan_cd").alias("_plan"))
         .agg(F.count(F.lit(1)).alias("pshb_plan_cd_cnt")))
    c = (carrier.filter(F.col("recon_month") == month)
         .groupBy(normalize_key("carrier_name", "upper").alias("_carrier"),
                  F.col("plan_cd").alias("_plan"))
         .agg(F.count(F.lit(1)).alias("carrier_plan_cd_cnt")))
    cond = s["_carrier"].eqNullSafe(c["_carrier"]) & s["_plan"].eqNullSafe(c["_plan"])
    both = s.join(c, cond, "full_outer")
    fd = file_dates.filter(F.col("recon_month") == month).select(
        "recon_month", F.col("file_process_dt").alias("menr_file_prcss_dt"))
    out = both.select(
        F.lit(month).alias("recon_month"),
        F.coalesce(s["_carrier"], c["_carrier"]).alias("carrier_name"),
        F.coalesce(s["_plan"], c["_plan"]).alias("pshb_plan_cd"),
        F.coalesce("pshb_plan_cd_cnt", F.lit(0)).cast("long").alias("pshb_plan_cd_cnt"),
        F.coalesce("carrier_plan_cd_cnt", F.lit(0)).cast("long").alias("carrier_plan_cd_cnt"))
    # At most one row per month: a broadcast equi-join on the month.
    out = out.join(F.broadcast(fd), "recon_month", "left")
    return out.select("recon_month", "carrier_name", "pshb_plan_cd", "pshb_plan_cd_cnt",
                      "carrier_plan_cd_cnt", "menr_file_prcss_dt",
                      F.lit("P").alias("processing_status"))


def _value_text(f: Field, side: str, dtypes: dict[str, str]) -> Column:
    col = (f"s_{f.snapshot_col}" if side == "s" else f"c_{f.carrier_col}")
    return as_text(col, dtypes[col])


def discrepancy_long_form(detail: DataFrame) -> DataFrame:
    """Every mismatched field of a paired outbound row, with both values as text."""
    paired = detail.filter(F.col("menr_rec_seq_num").isNotNull()
                           & F.col("snap_person_mbrsh_id").isNotNull())
    dtypes = dict(paired.dtypes)
    items = F.array(*[F.struct(F.lit(f.name).alias("field"),
                               F.col(f"{f.name}_match_flag").alias("flag"),
                               _value_text(f, "s", dtypes).alias("snapshot_value"),
                               _value_text(f, "c", dtypes).alias("carrier_value"))
                      for f in FIELDS])
    long = paired.select("menr_rec_seq_num", "snap_person_mbrsh_id", "carrier_name",
                         F.explode(items).alias("_it"))
    return long.filter(F.col("_it.flag") == "N").select(
        "menr_rec_seq_num", F.col("_it.field").alias("field"), "snap_person_mbrsh_id",
        "carrier_name", F.col("_it.snapshot_value").alias("snapshot_value"),
        F.col("_it.carrier_value").alias("carrier_value"))


def discrepancy_summary(outbound: DataFrame) -> DataFrame:
    """Flag counts per carrier and field: matched, mismatched and snapshot-only."""
    items = F.array(*[F.struct(F.lit(f.name).alias("field"),
                               F.col(f"{f.name}_match_flag").alias("flag")) for f in FIELDS])
    long = outbound.select("carrier_name", F.explode(items).alias("_it"))
    flag = F.col("_it.flag")
    return long.groupBy("carrier_name", F.col("_it.field").alias("field")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(flag == "M", 1)).alias("matched"),
        F.count(F.when(flag == "N", 1)).alias("mismatched"),
        F.count(F.when(flag == "I", 1)).alias("snapshot_only"))


def persistent_discrepancies(outbound: DataFrame, months: list[str]) -> DataFrame:
    """Discrepancies of the last of ``months`` with the start and length of their unbroken run.

    A membership has a discrepancy for each field that its carrier row gives otherwise, or the
    single one ``record`` if no carrier row reports it.  A month without the discrepancy, or
    without the membership, breaks a run; another plan, carrier or value does not.
    """
    if not months:
        months = [""]
    fields = F.array(*[F.when(F.col(f"{f.name}_match_flag") == "N", F.lit(f.name)) for f in FIELDS])
    found = F.when(F.col("menr_rec_seq_num").isNull(), F.array(F.lit("record"))).otherwise(fields)
    place = F.array_position(F.array(*[F.lit(m) for m in months]), F.col("recon_month"))
    rows = (outbound.filter(F.col("snap_person_mbrsh_id").isNotNull())
            .select("snap_person_mbrsh_id", "carrier_name", place.alias("place"), F.explode(found).alias("field"))
            .filter(F.col("field").isNotNull()))
    rows = rows.groupBy("snap_person_mbrsh_id", "field", "place").agg(F.max("carrier_name").alias("carrier_name"))
    # Counted back from the last month, an unbroken run has as many rows as months.
    back = F.row_number().over(Window.partitionBy("snap_person_mbrsh_id", "field").orderBy(F.desc("place")))
    run = rows.withColumn("back", back).filter(F.col("place") + F.col("back") == len(months) + 1)
    return run.groupBy("snap_person_mbrsh_id", "field").agg(
        F.max_by("carrier_name", "place").alias("carrier_name"), F.min("place").alias("first"),
        F.count(F.lit(1)).cast("int").alias("months")).select(
        "snap_person_mbrsh_id", "field", "carrier_name",
        F.element_at(F.array(*[F.lit(m) for m in months]), F.col("first").cast("int")).alias("since_month"), "months")
