"""Session settings and the shared working folder.

Jobs that store tables or cut lineage write under the folder that the cluster
names in ``spark.checkpoint.dir``; only when it is unset (a local test session)
is a private folder created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC clock, adaptive execution with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "matchbook",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # getCheckpointDir() appends a per-application folder; keep its parent.
            root = current.rsplit("/", 1)[0]
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="matchbook-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return join_path(root, "matchbook-work", f"{purpose}-{uuid.uuid4().hex[:12]}")


def join_path(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = out + "/" + p.strip("/")
    return out


def run_together(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run writes that don't need each other at the same time, so that none leaves cores idle."""
    with_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(writes)) as pool:
        for done in [pool.submit(with_properties(w)) for w in writes]:
            done.result()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame reliably (to the shared checkpoint folder) and cut its lineage.

    Used between rounds of iterative jobs so plans stay small and a lost executor
    does not recompute earlier rounds.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
