"""Watch the change stream for members who must be rebuilt since a snapshot was taken.

Every micro-batch leaves the latest change per table and key under its own batch number.  A
batch that is replayed replaces what it left, and the latest change does not depend on order, so
stops, restarts and redelivery make no difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchbook.operators.temporal import current_rows
from matchbook.sources.storage import PartitionedTable
from matchbook.streaming.cdc import ENVELOPE_SCHEMA, PUBLISHED_TABLES

CHANGED_SCHEMA = "source_table string, row_key long, changed_ms long, batch long"


def changed_keys(messages: DataFrame, since: dt.datetime) -> DataFrame:
    """The latest change of each published row that was created, updated or deleted since then."""
    since_ms = int(since.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    env = messages.select(F.from_json("msg_value", ENVELOPE_SCHEMA).alias("e")).select("e.*")
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    key = F.coalesce(*[F.when((F.col("source.schema") == schema) & (F.col("source.table") == table), image[k])
                       for (schema, table), k in PUBLISHED_TABLES.items()])
    rows = env.filter(F.col("op").isin("c", "u", "d") & (F.col("source.ts_ms") >= since_ms)).select(
        F.col("source.table").alias("source_table"), key.cast("long").alias("row_key"),
        F.col("source.ts_ms").alias("changed_ms"))
    return (rows.filter(F.col("row_key").isNotNull()).groupBy("source_table", "row_key")
            .agg(F.max("changed_ms").alias("changed_ms")))


def changed_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, CHANGED_SCHEMA, ("batch",))


def watch_changes(stream: DataFrame, table: PartitionedTable, checkpoint: str, since: dt.datetime) -> StreamingQuery:
    """Store the changes of every micro-batch that has arrived; a restart resumes after the last one."""
    def each(batch: DataFrame, number: int) -> None:
        table.replace_months(changed_keys(batch, since).withColumn("batch", F.lit(number).cast("long")), [str(number)])

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def members_to_refresh(changed: DataFrame, members: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Current memberships whose application, person or enrollment changed, and when last."""
    current = current_rows(members)
    covered = current_rows(enrollments, "effv_end_dt").select(
        F.col("person_mbrsh_id").alias("person_membership_id"), F.col("plan_enrt_id").alias("row_key"))
    keys = (current.select("person_membership_id", F.inline(F.array(
        F.struct(F.lit("application").alias("source_table"), F.col("application_id").alias("row_key")),
        F.struct(F.lit("person").alias("source_table"), F.col("person_id").alias("row_key")))))
        .unionByName(covered.join(current.select("person_membership_id"), "person_membership_id", "left_semi")
                     .withColumn("source_table", F.lit("plan_enrollment"))))
    latest = changed.groupBy("source_table", "row_key").agg(F.max("changed_ms").alias("changed_ms"))
    reached = keys.join(latest, ["source_table", "row_key"])
    kinds = {"application": "application_changed", "person": "person_changed", "plan_enrollment": "enrollment_changed"}
    return reached.groupBy("person_membership_id").agg(
        *[F.bool_or(F.col("source_table") == table).alias(name) for table, name in kinds.items()],
        F.timestamp_millis(F.max("changed_ms")).cast("timestamp_ntz").alias("last_change_ts"))


MEMBERS_TO_REFRESH_SQL = """
WITH e AS (
  SELECT json_extract_string(msg_value, '$.source.schema') || '.'
           || json_extract_string(msg_value, '$.source.table') AS tab,
         json_extract_string(msg_value, '$.op') AS op,
         CAST(json_extract(msg_value, '$.source.ts_ms') AS BIGINT) AS ms, msg_value
  FROM change_log WHERE msg_value IS NOT NULL
),
k AS (
  SELECT tab, ms, CAST(json_extract(msg_value, CASE WHEN op = 'd' THEN '$.before.' ELSE '$.after.' END
    || CASE tab WHEN 'hbe.application' THEN 'appln_id' WHEN 'hbe.plan_enrollment' THEN 'plan_enrt_id'
                ELSE 'person_id' END) AS BIGINT) AS id
  FROM e WHERE op IN ('c', 'u', 'd') AND ms >= epoch_ms(TIMESTAMP '{since}')
    AND tab IN ('hbe.application', 'hbe.plan_enrollment', 'person_management.person')
),
m AS (SELECT * FROM person_mbrsh WHERE effective_end_date IS NULL),
r AS (
  SELECT m.person_membership_id, k.* FROM m JOIN k ON tab = 'hbe.application' AND id = application_id
  UNION ALL
  SELECT m.person_membership_id, k.* FROM m JOIN k ON tab = 'person_management.person' AND id = person_id
  UNION ALL
  SELECT m.person_membership_id, k.* FROM m
  JOIN plan_enrt_mbr p ON p.person_mbrsh_id = m.person_membership_id AND p.effv_end_dt IS NULL
  JOIN k ON tab = 'hbe.plan_enrollment' AND id = p.plan_enrt_id
)
SELECT person_membership_id, bool_or(tab = 'hbe.application') AS application_changed,
       bool_or(tab = 'person_management.person') AS person_changed,
       bool_or(tab = 'hbe.plan_enrollment') AS enrollment_changed,
       CAST(make_timestamp(max(ms) * 1000) AS TIMESTAMP) AS last_change_ts
FROM r GROUP BY 1
"""
