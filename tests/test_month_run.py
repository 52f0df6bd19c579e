"""Month runs in one workspace, with either snapshot builder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchbook.plans import jobs
from matchbook.plans.reconcile import reconcile_month, run_month
from matchbook.plans.snapshot import build_month_snapshot
from matchbook.session import new_work_dir
from matchbook.sources.storage import _list_dirs


@pytest.mark.parametrize("builder", [build_month_snapshot, None], ids=["month", "history"])
def test_two_months_in_one_workspace(spark, sf0001, builder):
    src, root = jobs.sources(spark, sf0001), new_work_dir(spark, "two-months")
    before = src.carrier_feed.count()
    counts = [reconcile_month(spark, src, root, month, batch, jobs.CLOCK, builder).count()
              for month, batch in ((jobs.PRIOR_MONTH, 1), (jobs.MONTH, 2))]
    assert all(counts)
    tables = run_month(spark, src, root, jobs.MONTH, 2, jobs.CLOCK, builder).tables
    assert tables.carrier.read().count() == before
    numbers = tables.snapshot.read().groupBy("seq_num").count().where("count > 1")
    assert numbers.isEmpty()
    linked = tables.carrier.read().where("snap_rec_seq_num is not null")
    assert linked.groupBy("snap_rec_seq_num").count().where(F.col("count") > 1).isEmpty()


def test_a_run_makes_no_copy_of_the_carrier_rows(spark, sf0001):
    src = jobs.sources(spark, sf0001)
    carrier = run_month(spark, src, new_work_dir(spark, "seed"), jobs.MONTH, 1, jobs.CLOCK, upto="seed").tables.carrier
    assert carrier.read().drop("snap_person_mbrsh_id").exceptAll(src.carrier_feed).isEmpty()
    assert carrier.read().count() == src.carrier_feed.count()
    assert _list_dirs(spark, carrier.root) == ["_commits"]
