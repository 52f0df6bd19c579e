"""Follow how full and how varied the columns of carrier files are from month to month.

Each month leaves a small summary per carrier and column: exact counts and a sketch of the
different values.  Sketches merge, so a new month is compared with all earlier ones without
reading their rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchbook.functions.expressions import normalize_key, percent
from matchbook.sources.storage import PartitionedTable

AUDITED = ("subscr_id", "mbr_id", "mbr_ssn_num", "annuitant_num", "logical_id", "person_mbrsh_id", "plan_cd", "email")
SUMMARY_SCHEMA = ("carrier_name string, column_name string, total_rows long, filled long, sketch binary, "
                  "recon_month string")
SKETCH_BITS = 14  # log2 of a sketch's registers; its standard error is below 1 %


def summary_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, SUMMARY_SCHEMA, ("recon_month",))


def summarize(carrier: DataFrame) -> DataFrame:
    """Per carrier, month and column: rows, filled values and a sketch of the different ones."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), normalize_key(c).alias("value")) for c in AUDITED])
    long = carrier.select("recon_month", normalize_key("carrier_name", "upper").alias("carrier_name"),
                          F.inline(values))
    return long.groupBy("carrier_name", "recon_month", "column_name").agg(
        F.count("*").alias("total_rows"), F.count("value").alias("filled"),
        F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch"))


def add_months(table: PartitionedTable, carrier: DataFrame, months: list[str]) -> None:
    """Store the summaries of some months, in place of earlier ones of the same months."""
    table.replace_months(summarize(carrier.filter(F.col("recon_month").isin(months))), months)


def audit_drift(summaries: DataFrame) -> DataFrame:
    """Each month's columns beside the carrier's previous month and all its months so far."""
    months = Window.partitionBy("carrier_name", "column_name").orderBy("recon_month")
    filled = percent(F.col("filled"), F.col("total_rows")).cast("decimal(5,2)")
    rows = summaries.withColumn("filled_pct", filled)
    # A carrier has few months, so their sketches fit one group.
    so_far = F.hll_union_agg("sketch").over(months.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("all", so_far).select(
        "carrier_name", "recon_month", "column_name", "total_rows", "filled_pct",
        (F.col("filled_pct") - F.lag("filled_pct").over(months)).cast("decimal(5,2)").alias("filled_change"),
        F.hll_sketch_estimate("sketch").cast("double").alias("distinct_values"),
        F.hll_sketch_estimate("all").cast("double").alias("distinct_to_date"))
