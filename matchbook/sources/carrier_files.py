"""Loading monthly carrier files into the staging table.

Files are header CSV with the staging columns.  A large file can come in parts, in a
folder ``source_file_name=<name>`` and without that column.  Files are read with the declared
schema (nothing inferred); a record whose value does not fit its type goes to a
quarantine table with its file name and raw text instead of failing the load.
Files whose names are already in staging for the month are skipped, and rejects of
a file are stored once, so reading the same files again adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.functions.dates import month_bounds
from matchbook.operators.ordering import assign_seq_num
from matchbook.sources.schemas import SOURCE_SCHEMAS, column_names, column_types
from matchbook.sources.storage import PartitionedTable

CARRIER_COLUMNS = column_names(SOURCE_SCHEMAS["carrier_feed"])
# Columns a carrier file carries; control columns are set on load.
CONTROL_COLUMNS = ("seq_num", "source_file_name", "recon_month", "processing_status",
                   "snap_rec_seq_num", "mul_match_sw")
QUARANTINE_SCHEMA = "source_file_name string, recon_month string, record string"
CORRUPT = "_corrupt_record"


@dataclass
class IngestResult:
    loaded: DataFrame        # staging rows added by this load
    quarantined: DataFrame   # records that did not parse


def quarantine_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, QUARANTINE_SCHEMA, ("recon_month",))


def read_carrier_files(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV read with the staging schema; unparsable records keep their raw text."""
    schema = SOURCE_SCHEMAS["carrier_feed"] + f", {CORRUPT} string"
    in_parts = F.col("_metadata.file_path").contains("/source_file_name=")
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).option("escape", '"')
            # A missing value is an empty field; a quoted empty field is blank text.
            .option("nullValue", "\x00").option("emptyValue", "").csv(path)
            .withColumns({"_file": F.when(in_parts, F.col("source_file_name"))
                          .otherwise(F.col("_metadata.file_name")),
                          "_part": F.col("_metadata.file_name"),
                          "_block": F.col("_metadata.file_block_start"),
                          "_pos": F.monotonically_increasing_id()}))


def ingest_carrier_files(spark: SparkSession, staging: PartitionedTable,
                         quarantine: PartitionedTable, path: str, month: str) -> IngestResult:
    """Append the month's new carrier files to staging as pending rows.

    Each readable record gets the file's name, the month, status ``P``, null links
    and switches, and a new seq_num after the highest stored one, increasing in
    file order.  Unreadable records go to quarantine.
    """
    raw = read_carrier_files(spark, path).cache()
    stored = staging.read()
    seen = stored.filter(F.col("recon_month") == month).select(F.col("source_file_name").alias("_file")).distinct()
    fresh = raw.join(seen, "_file", "left_anti")

    bad = fresh.filter(F.col(CORRUPT).isNotNull()).select(
        F.col("_file").alias("source_file_name"), F.lit(month).alias("recon_month"),
        F.col(CORRUPT).alias("record")).join(
        quarantine.read().filter(F.col("recon_month") == month).select("source_file_name").distinct(),
        "source_file_name", "left_anti")
    good = fresh.filter(F.col(CORRUPT).isNull())
    start = stored.agg(F.coalesce(F.max("seq_num"), F.lit(0))).first()[0] + 1
    good = good.withColumns({
        "source_file_name": F.col("_file"), "recon_month": F.lit(month),
        "processing_status": F.lit("P"), "snap_rec_seq_num": F.lit(None).cast("long"),
        "mul_match_sw": F.lit(None).cast("string"),
    }).drop("seq_num")
    good = assign_seq_num(good, [F.col("_file").asc(), F.col("_part").asc(),
                                 F.col("_block").asc(), F.col("_pos").asc()], start=start, out="seq_num")
    extra = dict(column_types(staging.schema))
    rows = good.select(*CARRIER_COLUMNS, *[F.lit(None).cast(extra[c]).alias(c)
                                           for c in staging_extra(staging)])
    folder = staging.stage(rows)
    qfolder = quarantine.stage(bad)
    # Rejects first: a load that stops in between is repeated and finds them there.
    quarantine.publish(qfolder, note=f"ingest {month}")
    staging.publish(folder, note=f"ingest {month}")
    raw.unpersist()
    return IngestResult(staging.read_staged(folder), quarantine.read_staged(qfolder))


LINE_FIELDS = ("subscr_id", "mbr_id", "subscr_ssn_num", "mbr_ssn_num", "annuitant_num", "first_na",
               "last_na", "birth_dt", "sex_cd", "mbr_rlshp_cd", "plan_cd", "cov_start_dt",
               "cov_end_dt", "email")
LINE_DATES = ("birth_dt", "cov_start_dt", "cov_end_dt")


def profile_carrier_files(lines: DataFrame, month: str) -> DataFrame:
    """What each delivered file of ``lines(source_file_name, line_tx)`` would bring, before loading.

    Per file: lines, lines that cannot be read (``quarantined``), readable lines without a
    mandatory field (``rejected``), how many percent have each mandatory field, the range of
    coverage months and the lines whose coverage misses the month.
    """
    first, last = month_bounds(month)
    parts = F.split("line_tx", r"\|", -1)
    field = {c: F.nullif(F.trim(F.get(parts, F.lit(i))), F.lit("")) for i, c in enumerate(LINE_FIELDS)}
    rows = lines.select("source_file_name", F.size(parts).alias("_n"),
                        *[field[c].alias(c) for c in ("first_na", "subscr_ssn_num")],
                        *[field[c].alias(f"_{c}") for c in LINE_DATES])
    for c in LINE_DATES:
        text = F.when(F.col(f"_{c}").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col(f"_{c}"))
        rows = rows.withColumn(c, text.try_cast("date"))
    readable = F.coalesce(F.col("_n") == len(LINE_FIELDS), F.lit(False))
    for c in LINE_DATES:
        readable &= F.col(f"_{c}").isNull() | F.col(c).isNotNull()
    mandatory = ("first_na", "subscr_ssn_num", "birth_dt", "cov_start_dt")
    lacking = F.greatest(*[F.col(c).isNull() for c in mandatory])
    outside = (F.col("cov_start_dt").isNull() | (F.col("cov_start_dt") > F.lit(last))
               | F.coalesce(F.col("cov_end_dt") < F.lit(first), F.lit(False)))
    good = F.count_if("_ok")
    start = F.when(F.col("_ok"), F.col("cov_start_dt"))
    return rows.withColumn("_ok", readable).groupBy("source_file_name").agg(
        F.count("*").alias("lines"), F.count_if(~F.col("_ok")).alias("quarantined"),
        F.count_if(F.col("_ok") & lacking).alias("rejected"),
        *[F.round(F.try_divide(F.count_if(F.col("_ok") & F.col(c).isNotNull()).cast("decimal(20,0)") * 100,
                               good.cast("decimal(20,0)")), 2).cast("decimal(5,2)").alias(f"{c}_pct")
          for c in mandatory],
        F.date_format(F.min(start), "yyyyMM").alias("first_cov_month"),
        F.date_format(F.max(start), "yyyyMM").alias("last_cov_month"),
        F.count_if(F.col("_ok") & outside).alias("out_of_month"))


def staging_extra(staging: PartitionedTable) -> list[str]:
    """Working columns of a staging table beyond the carrier columns (null on load)."""
    return [c for c in column_names(staging.schema) if c not in set(CARRIER_COLUMNS)]
