"""Loading carrier files that are delivered whole or in parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchbook.plans.reconcile import CARRIER_STAGING_SCHEMA
from matchbook.session import join_path, new_work_dir
from matchbook.sources.carrier_files import CARRIER_COLUMNS, ingest_carrier_files, quarantine_table
from matchbook.sources.storage import PartitionedTable


@pytest.mark.parametrize("in_parts", [True, False])
def test_each_file_is_loaded_once_under_its_name(spark, in_parts):
    root = new_work_dir(spark, "test-carrier-files")
    files = join_path(root, "files")
    # Made-up records: only the name and the birth date are filled; one date is broken.
    rows = spark.range(0, 60, 1, 3).select(*[
        {"first_na": F.format_string(" N%02d ", "id"), "source_file_name": F.concat(F.lit("00"), F.col("id") % 2),
         "birth_dt": F.when(F.col("id") == 7, "not-a-date").otherwise("1990-01-31")}
        .get(c, F.lit(None).cast("string")).alias(c) for c in CARRIER_COLUMNS])
    out = rows.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False)
    (out.partitionBy("source_file_name") if in_parts else out).csv(files)
    staging = PartitionedTable(spark, join_path(root, "staging"), CARRIER_STAGING_SCHEMA, ("recon_month",))
    quarantine = quarantine_table(spark, join_path(root, "quarantine"))
    for _ in range(2):
        ingest_carrier_files(spark, staging, quarantine, files, "202612")
    loaded = staging.read().orderBy("seq_num").select("first_na", "source_file_name").collect()
    assert quarantine.read().count() == 1 and len(loaded) == 59
    if in_parts:
        want = [(f" N{i:02d} ", f"00{i % 2}") for i in [*range(0, 60, 2), *range(1, 60, 2)] if i != 7]
        assert [tuple(r) for r in loaded] == want
    else:
        assert len({r["source_file_name"] for r in loaded}) == 3
