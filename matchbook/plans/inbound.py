"""The inbound batch: validate pending carrier rows, match them with reservation,
write links and carrier ids back, and flag out-of-month rows.

Every step is a pure function from the old tables to new ones; callers store the
results (see ``plans.reconcile``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions.expressions import blank_to_null, normalize_key
from matchbook.operators import matching as m
from matchbook.operators.updates import apply_updates
from matchbook.session import cut_lineage


@dataclass
class InboundResult:
    """Tables after the inbound batch, plus the per-row outcome."""
    carrier: DataFrame          # whole staging table with new statuses and links
    snapshot: DataFrame         # snapshot rows with switches and carrier ids
    links: DataFrame            # match outcome per validated carrier row
    rows: DataFrame             # one row per pending carrier row of the month
    subscriber_writeback: DataFrame
    member_writeback: DataFrame


def month_pending(carrier: DataFrame, month: str) -> DataFrame:
    """Pending carrier rows of the month, validated (missing mandatory fields become R)."""
    rows = carrier.filter((F.col("recon_month") == month) & (F.col("processing_status") == "P"))
    bad = m.missing_mandatory()
    return rows.withColumns({
        "processing_status": F.when(bad, F.lit("R")).otherwise(F.col("processing_status")),
        "comments": F.when(bad, F.lit(m.MISSING_FIELDS_COMMENT)).otherwise(F.col("comments")),
    })


def strict_edges(carrier_rows: DataFrame, pool: DataFrame) -> DataFrame:
    """Edges under the older strict rule, with full scores for the candidates that remain.

    A carrier row looks only in the tier of its first identifier (SSN, else claim, else name
    and birth date).  Then the snapshots found and the carrier rows with the same values are
    narrowed side by side, stage by stage.  Narrowing stops with a match once both are down to
    one; an emptied pool is no match; after the last stage all remaining snapshots count.
    """
    first_id = (F.when(blank_to_null("mbr_ssn_num").isNotNull(), F.lit(1))
                .when(blank_to_null("annuitant_num").isNotNull(), F.lit(2)).otherwise(F.lit(3)))
    rows = carrier_rows.withColumn("_first", first_id)
    edges = None
    for t in m.DEFAULT_TIERS:
        one = m.candidate_edges(rows.filter(F.col("_first") == t.number), pool, (t,), scored=True)
        edges = one if edges is None else edges.unionByName(one)
    n = len(m.NARROW_STAGES)
    # Stages passed without a gap, from the first on.
    passed = sum(F.when(F.shiftright("score", n - k) == (1 << k) - 1, 1).otherwise(0)
                 for k in range(1, n + 1))
    edges = edges.withColumn("passed", passed)
    found = edges.groupBy("seq_num").agg(*[
        F.count(F.when(F.col("passed") >= k, 1)).alias(f"snaps_{k}") for k in range(n + 1)])

    first_keys = [F.when(F.col("_first") == t.number,
                         F.concat_ws("\x1f", *[F.lower(F.trim(F.col(c).cast("string")))
                                              for c in t.carrier_cols])) for t in m.DEFAULT_TIERS]
    keys = [F.col("recon_month"), normalize_key("carrier_name"), F.col("_first"), F.coalesce(*first_keys)]
    peers = rows
    for k in range(n + 1):
        if k:
            keys += [F.lower(F.trim(F.col(c).cast("string"))) for c, _ in m.NARROW_STAGES[k - 1][1]]
        group = F.struct(*[key.alias(f"k{i}") for i, key in enumerate(keys)])  # nulls in it are equal
        sizes = rows.groupBy(group.alias(f"_g{k}")).agg(F.count(F.lit(1)).alias(f"peers_{k}"))
        peers = peers.withColumn(f"_g{k}", group).join(sizes, f"_g{k}").drop(f"_g{k}")
    alone = F.coalesce(*[F.when((F.col(f"snaps_{k}") == 1) & (F.col(f"peers_{k}") == 1), F.lit(k))
                         for k in range(n + 1)], F.lit(n))
    stop = found.join(peers.select("seq_num", *[f"peers_{k}" for k in range(n + 1)]), "seq_num").select(
        "seq_num", alone.alias("stop"))
    return (edges.join(stop, "seq_num").filter(F.col("passed") >= F.col("stop"))
            .select("seq_num", "person_mbrsh_id", "tier", "score"))


def _by_number(snapshot: DataFrame) -> DataFrame:
    """The snapshot with its own row number in place of the membership id.

    A history snapshot holds several rows of one membership, and each is matched by itself.
    """
    return snapshot.withColumns({"_membership": F.col("person_mbrsh_id"),
                                 "person_mbrsh_id": F.col("seq_num")})


def _by_membership(numbered: DataFrame) -> DataFrame:
    return numbered.withColumn("person_mbrsh_id", F.col("_membership")).drop("_membership")


def match_inbound(carrier: DataFrame, snapshot: DataFrame, enrollments: DataFrame, month: str,
                  now, mode: str = "relaxed") -> InboundResult:
    """Run the inbound batch for the month (``mode`` is ``relaxed`` or ``strict``)."""
    checked = month_pending(carrier, month)
    ready = checked.filter(F.col("processing_status") == "P")
    numbered = _by_number(snapshot)
    of_month = numbered.filter(F.col("recon_month") == month)
    if mode == "strict":
        reservation = m.reserve(strict_edges(ready, m.open_snapshots(of_month)), ready)
    else:
        reservation = m.reserve_links(ready, of_month)
    members = snapshot.select(F.col("seq_num").alias("snap_rec_seq_num"),
                              F.col("person_mbrsh_id").alias("snap_person_mbrsh_id"))
    # Every table written from here on joins the links, so they are worked out once.
    links = cut_lineage(reservation.links.withColumnRenamed("snap_person_mbrsh_id", "snap_rec_seq_num")
                        .join(members, "snap_rec_seq_num", "left"))

    statuses = m.flag_out_of_month(
        checked.select("seq_num", "processing_status", "cov_start_dt", "cov_end_dt"), links, month)
    rows = (statuses.join(links.drop("tier", "survivors"), "seq_num", "left")
            .join(checked.select("seq_num", "comments"), "seq_num", "left").select(
        "seq_num", "processing_status", "snap_person_mbrsh_id", "snap_rec_seq_num",
        F.when(F.col("match_kind") == "multi", F.lit("Y")).otherwise(F.lit("N"))
        .alias("mul_match_sw"), "comments"))

    staged = carrier if "snap_person_mbrsh_id" in carrier.columns else carrier.withColumn(
        "snap_person_mbrsh_id", F.lit(None).cast("long"))
    new_carrier = apply_updates(staged, rows, ["seq_num"], m.INBOUND_JOB, now)

    switches = m.snapshot_switches(reservation.links, reservation.taken, ready)
    new_snapshot = _by_membership(m.apply_snapshot_switches(numbered, switches))
    sub = m.writeback_subscriber_id(enrollments, links, ready, snapshot)
    mem = m.writeback_member_id(enrollments, links, ready, snapshot)
    return InboundResult(new_carrier, new_snapshot, links,
                         rows.drop("comments"), sub, mem)


def with_logical_id(snapshot: DataFrame, applications: DataFrame) -> DataFrame:
    """Snapshot rows with ``logical_id`` set to their application's trimmed logical id."""
    apps = applications.select(F.col("appln_id").alias("_app"),
                               F.trim("logcl_appln_id_tx").alias("_logical"))
    rows = snapshot.join(apps, snapshot["appln_id"] == apps["_app"], "left")
    return rows.withColumn("logical_id", F.col("_logical")).select(*snapshot.columns)


@dataclass
class ReprocessResult:
    carrier: DataFrame
    snapshot: DataFrame
    pairs: DataFrame


def reprocess(carrier: DataFrame, snapshot: DataFrame, now) -> ReprocessResult:
    """Retry open snapshots against reported carrier rows of any month, then requeue them."""
    found = m.reprocess_unmatched(_by_number(snapshot), carrier).withColumnRenamed(
        "person_mbrsh_id", "snap_rec_seq_num")
    members = snapshot.select(F.col("seq_num").alias("snap_rec_seq_num"), "person_mbrsh_id")
    pairs = cut_lineage(found.join(members, "snap_rec_seq_num"))  # both tables and the outcome read them
    c_upd = pairs.select("seq_num", F.col("carrier_status").alias("processing_status"),
                         F.col("person_mbrsh_id").alias("snap_person_mbrsh_id"), "snap_rec_seq_num")
    new_carrier = apply_updates(carrier, c_upd, ["seq_num"], m.INBOUND_JOB, now)
    s_upd = pairs.select(F.col("snap_rec_seq_num").alias("seq_num"), "matched_sw", "mul_match_sw",
                         "subscr_id", "mbr_id")
    new_snapshot = apply_updates(snapshot, s_upd, ["seq_num"], m.INBOUND_JOB, now)
    return ReprocessResult(new_carrier, new_snapshot, pairs.select(
        "person_mbrsh_id", "seq_num", "carrier_status", "matched_sw", "mul_match_sw", "subscr_id",
        "mbr_id"))
