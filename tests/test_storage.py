"""Stored tables: month replacement, rollback, atomic gated publish."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import snapshot_rows
from matchbook.plans import jobs
from matchbook.plans.load import gated_publish, snapshot_table
from matchbook.session import new_work_dir
from matchbook.sources.storage import PartitionedTable, partition_key


def _table(spark):
    return snapshot_table(spark, new_work_dir(spark, "test-storage"))


def _rows(spark, month, batch, n):
    return snapshot_rows(spark, [{"person_mbrsh_id": i, "recon_month": month,
                                  "batch_run_id": batch} for i in range(n)])


def test_month_stays_text_and_batches_accumulate(spark):
    t = _table(spark)
    t.append(_rows(spark, "202612", 1001, 3))
    t.append(_rows(spark, "202612", 1002, 2))
    df = t.read()
    assert dict(df.dtypes)["recon_month"] == "string"
    assert sorted((r[0], r[1]) for r in df.groupBy("recon_month", "batch_run_id").count()
                  .select("batch_run_id", "count").collect()) == [(1001, 3), (1002, 2)]


def test_replace_is_idempotent_and_empty_input_clears(spark):
    t = _table(spark)
    t.append(_rows(spark, "202611", 1001, 4))
    t.append(_rows(spark, "202612", 1001, 3))
    t.replace_months(_rows(spark, "202612", 1002, 5), ["202612"])
    t.replace_months(_rows(spark, "202612", 1002, 5), ["202612"])
    counts = {(r[0], r[1]): r[2] for r in t.read().groupBy("recon_month", "batch_run_id")
              .count().collect()}
    assert counts == {("202611", 1001): 4, ("202612", 1002): 5}
    t.replace_months(_rows(spark, "202612", 1003, 0), ["202612"])
    assert t.read().filter(F.col("recon_month") == "202612").count() == 0
    assert t.read().count() == 4


def test_rollback_removes_only_that_batch(spark):
    t = _table(spark)
    t.append(_rows(spark, "202612", 1001, 3))
    t.append(_rows(spark, "202612", 1002, 2))
    t.drop_partitions([partition_key("202612", 1002)])
    t.drop_partitions([partition_key("202612", 1009)])
    assert t.read().count() == 3


def test_failed_gate_leaves_published_month_intact(spark, sf001):
    t = _table(spark)
    before = _rows(spark, jobs.PRIOR_MONTH, 999, 7)
    t.append(before)
    out = gated_publish(spark, jobs.sources(spark, sf001), t, jobs.PRIOR_MONTH, jobs.BATCH,
                        jobs.CLOCK).first()
    # The sf0.01 month has fewer than 1,000 rows, so the first gate fails.
    assert out["published"] is False and out["failed_gate"] == "row_count"
    assert t.read().count() == 7


def test_load_snapshot_counts_repeat_on_rerun(spark, sf001):
    from matchbook.plans.load import load_snapshot
    t = _table(spark)
    src = jobs.sources(spark, sf001)
    first = load_snapshot(spark, src, t, jobs.PRIOR_MONTH, jobs.BATCH, jobs.CLOCK).first()
    rows_after_first = t.read().count()
    second = load_snapshot(spark, src, t, jobs.PRIOR_MONTH, jobs.BATCH, jobs.CLOCK).first()
    assert first == second and t.read().count() == rows_after_first == first["inserted_count"]
    assert 0 < first["updated_count"] <= first["inserted_count"]


def test_many_batches_are_read_in_one_scan(spark):
    t = _table(spark)
    assert t.read().count() == 0
    for batch in (1, 2, 3):
        t.append(_rows(spark, "202612", batch, 2))
    plan = t.read()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert t.read().count() == 6


def test_amending_stores_only_the_changed_rows(spark):
    t = PartitionedTable(spark, new_work_dir(spark, "test-amend"),
                         "seq_num long, note string, recon_month string", ("recon_month",), ("seq_num",))
    rows = [(i, "old", month) for month in ("202611", "202612") for i in [None, *range(50)]]
    t.append(spark.createDataFrame(rows, t.schema))

    def amend(numbers, note):
        hit = F.col("seq_num").isin(numbers) & (F.col("recon_month") == "202611")
        t.amend(t.read().withColumn("note", F.when(hit, note).otherwise(F.col("note"))), t.read().filter(hit))

    amend([1, 2], "new")
    amend([2, 3], "newer")
    assert t.read().count() == len(rows)
    assert sorted(map(tuple, t.read().filter("note <> 'old'").collect())) == [
        (1, "new", "202611"), (2, "newer", "202611"), (3, "newer", "202611")]
    written = [f for key, folders in t.manifest().items() if key.startswith("amended") for f in folders]
    assert t.read_staged(written[0]).count() == 3 and len(written) == 1
    t.replace_months(spark.createDataFrame([(1, "again", "202611")], t.schema), ["202611"])
    assert [tuple(r) for r in t.read().filter("recon_month = '202611'").collect()] == [(1, "again", "202611")]


def test_linked_files_are_amended_without_a_copy(spark):
    folder = new_work_dir(spark, "test-link")
    rows = [(i, "old", "text", month) for month in ("202611", "202612", None) for i in (None, 1, 2)]
    t = PartitionedTable(spark, folder + "/table", "seq_num long, note string, text string, recon_month string",
                         ("recon_month",), ("seq_num",), ("note",))
    spark.createDataFrame(rows, t.schema).write.parquet(folder + "/source")
    t.link([folder + "/source"])
    for note in ("new", "newer"):
        t.amend_months(t.read().withColumn("note", F.lit(note)), ["202612"])
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, t.read().collect()), key=key) == sorted(
        [(i, "newer" if i and month == "202612" else note, text, month) for i, note, text, month in rows], key=key)
    written = t.manifest()["amended:202612"]
    assert sorted(spark.read.parquet(f"{t.root}/{written[0]}").columns) == ["note", "recon_month", "seq_num"]
    with pytest.raises(ValueError):
        t.replace_months(t.read(), ["202612"])
