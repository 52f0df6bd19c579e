"""Record matching: carrier rows against the open snapshot rows of a month.

* Candidates come from three equi-joins (member SSN; claim number; first name,
  last name and birth date), each also on month and carrier.  A blank key never
  creates a candidate, so the placeholder group of rows with no SSN is never
  joined as one block.
* Narrowing ("filter by claim, then name and birth date, then plan, start, end,
  skipping any filter that would empty the pool") selects exactly the candidates
  whose flag vector is lexicographically greatest, so it is one ranking instead
  of five passes.
* Reservation (a matched snapshot leaves the pool for later carrier rows) is
  order dependent.  All rows claim their best candidates at once and a snapshot
  keeps its earliest claimant; whoever loses a claim claims again, which ends
  with the same result as the one-at-a-time rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.functions.dates import lit_date, month_bounds
from matchbook.functions.expressions import (blank_to_null, key_or_missing, loose_equals,
                                             normalize_key, open_end, switch_is_off)
from matchbook.operators.ordering import rank_within_groups
from matchbook.session import cut_lineage

MANDATORY_FIELDS = ("first_na", "subscr_ssn_num", "birth_dt", "cov_start_dt")
MISSING_FIELDS_COMMENT = "Missing mandatory fields"
INBOUND_JOB = "INT-ENRL-RECON-IN"


# --- validation and driving groups ---------------------------------------------------

def pending_latest_month(carrier: DataFrame) -> DataFrame:
    """Pending rows of the greatest month among pending rows (earlier pending months unread)."""
    pending = carrier.filter(F.col("processing_status") == "P")
    latest = pending.agg(F.max("recon_month").alias("_latest"))
    return pending.join(F.broadcast(latest), pending["recon_month"] == latest["_latest"],
                        "left_semi")


def missing_mandatory(fields=MANDATORY_FIELDS, dtypes: dict[str, str] | None = None) -> Column:
    """Any mandatory field null, or (for text) blank after trimming."""
    dtypes = dtypes or {"birth_dt": "date", "cov_start_dt": "date"}
    cond = F.lit(False)
    for f in fields:
        if dtypes.get(f, "string") == "string":
            cond = cond | blank_to_null(f).isNull()
        else:
            cond = cond | F.col(f).isNull()
    return cond


def validate_carrier_rows(carrier: DataFrame) -> DataFrame:
    """Pending rows of the latest month; those missing a mandatory field become ``R``."""
    rows = pending_latest_month(carrier)
    bad = missing_mandatory()
    return rows.withColumns({
        "processing_status": F.when(bad, F.lit("R")).otherwise(F.col("processing_status")),
        "comments": F.when(bad, F.lit(MISSING_FIELDS_COMMENT)).otherwise(F.col("comments")),
    })


def _mandatory_sql() -> str:
    return ("(first_na IS NULL OR trim(first_na) = '' OR subscr_ssn_num IS NULL "
            "OR trim(subscr_ssn_num) = '' OR birth_dt IS NULL OR cov_start_dt IS NULL)")


VALIDATE_CARRIER_ROWS_SQL = """
SELECT seq_num, recon_month,
       CASE WHEN """ + _mandatory_sql() + """ THEN 'R' ELSE processing_status END
         AS processing_status,
       CASE WHEN """ + _mandatory_sql() + """ THEN 'Missing mandatory fields' ELSE comments END
         AS comments
FROM carrier_feed
WHERE processing_status = 'P'
  AND recon_month = (SELECT max(recon_month) FROM carrier_feed WHERE processing_status = 'P')
"""


def driving_groups(validated: DataFrame) -> DataFrame:
    """Validated pending rows grouped by (trimmed member SSN or ``~``, birth date)."""
    rows = validated.filter(F.col("processing_status") == "P")
    return (rows.groupBy(key_or_missing("mbr_ssn_num").alias("ssn_key"), "birth_dt")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("seq_num").alias("first_seq"),
                 F.max("seq_num").alias("last_seq")))


CARRIER_DRIVING_GROUPS_SQL = """
WITH v AS (""" + VALIDATE_CARRIER_ROWS_SQL.replace(
    "SELECT seq_num, recon_month,", "SELECT seq_num, recon_month, mbr_ssn_num, birth_dt,") + """)
SELECT coalesce(nullif(trim(mbr_ssn_num), ''), '~') AS ssn_key, birth_dt, count(*) AS rows,
       min(seq_num) AS first_seq, max(seq_num) AS last_seq
FROM v WHERE processing_status = 'P'
GROUP BY ALL
"""


def hot_key_blocks(carrier_rows: DataFrame, snapshot: DataFrame, least: int = 3) -> DataFrame:
    """Lookup keys that ``least`` or more carrier rows or snapshots share, with both counts.

    Placeholder values stand out here before they slow matching down.  Both sides are counted
    per key before they meet, so a hot key costs no more than another.
    """
    sides = []
    for rows, side, ids in ((carrier_rows, "carrier_rows", ("mbr_ssn_num", "annuitant_num")),
                            (snapshot, "snapshots", ("mbr_ssn_num", "claim_num"))):
        names = [normalize_key(c, "lower").alias(c) for c in ("first_na", "last_na")]
        no_names = [F.lit(None).cast("string").alias(c) for c in ("first_na", "last_na")]
        kinds = [rows.select(F.lit(kind).alias("key_kind"), normalize_key(c, "none").alias("key_value"),
                             *no_names, F.lit(None).cast("date").alias("birth_dt")).dropna(
                                 subset=["key_value"]) for kind, c in zip(("ssn", "claim"), ids)]
        kinds.append(rows.select(F.lit("name_dob").alias("key_kind"),
                                 F.lit(None).cast("string").alias("key_value"), *names, "birth_dt")
                     .dropna(subset=["first_na", "last_na", "birth_dt"]))
        sides += [k.withColumn("_side", F.lit(side)) for k in kinds]
    rows = sides[0]
    for other in sides[1:]:
        rows = rows.unionByName(other)
    return (rows.groupBy("key_kind", "key_value", "first_na", "last_na", "birth_dt")
            .agg(F.count_if(F.col("_side") == "carrier_rows").alias("carrier_rows"),
                 F.count_if(F.col("_side") == "snapshots").alias("snapshots"))
            .filter(F.greatest("carrier_rows", "snapshots") >= least))


# --- candidates ----------------------------------------------------------------------

@dataclass(frozen=True)
class Tier:
    """One candidate lookup: carrier columns equal to snapshot columns (normalised)."""
    number: int
    carrier_cols: tuple[str, ...]
    snapshot_cols: tuple[str, ...]
    case_insensitive: bool


# Lookup tiers in priority order; every tier also requires equal month and carrier.
DEFAULT_TIERS = (
    Tier(1, ("mbr_ssn_num",), ("mbr_ssn_num",), False),
    Tier(2, ("annuitant_num",), ("claim_num",), False),
    Tier(3, ("first_na", "last_na", "birth_dt"), ("first_na", "last_na", "birth_dt"), True),
)


def _tier_key(c: str, case_insensitive: bool, dtype: str) -> Column:
    if dtype != "string":
        return F.col(c)
    return normalize_key(c, "lower" if case_insensitive else "none")


def open_snapshots(snapshot: DataFrame) -> DataFrame:
    """Status ``P`` with both match switches null or ``N``."""
    return snapshot.filter((F.col("processing_status") == "P") & switch_is_off("matched_sw")
                           & switch_is_off("mul_match_sw"))


def candidate_edges(carrier: DataFrame, snapshot: DataFrame, tiers=DEFAULT_TIERS,
                    scored: bool = False) -> DataFrame:
    """Every (carrier row, snapshot) pair found by any tier, with its lowest tier.

    Each tier is an equi-join on normalised keys after dropping rows with a null
    key; adaptive execution splits a hot key's partitions (skew join).  With
    ``scored`` the narrowing score is computed inside each tier join, from the
    match columns carried along, so no second join back to either side is needed.
    """
    c_types = dict(carrier.dtypes)
    s_types = dict(snapshot.dtypes)
    c_extra = [F.col(x).alias(f"c_{x}") for x in CARRIER_MATCH_COLS if x != "seq_num"] if scored else []
    s_extra = [F.col(x).alias(f"s_{x}") for x in SNAPSHOT_MATCH_COLS
               if x != "person_mbrsh_id"] if scored else []
    edges = None
    for t in tiers:
        ck = [_tier_key(c, t.case_insensitive, c_types[c]).alias(f"_k{i}")
              for i, c in enumerate(t.carrier_cols)]
        sk = [_tier_key(c, t.case_insensitive, s_types[c]).alias(f"_k{i}")
              for i, c in enumerate(t.snapshot_cols)]
        left = carrier.select("seq_num", F.col("recon_month").alias("_month"),
                              normalize_key("carrier_name").alias("_carrier"), *ck, *c_extra)
        right = snapshot.select("person_mbrsh_id", F.col("recon_month").alias("_month"),
                                normalize_key("carrier_name").alias("_carrier"), *sk, *s_extra)
        keys = ["_month", "_carrier"] + [f"_k{i}" for i in range(len(ck))]
        left = left.dropna(subset=keys)
        right = right.dropna(subset=keys)
        joined = left.join(right, keys, "inner")
        cols = ["seq_num", "person_mbrsh_id", F.lit(t.number).alias("tier")]
        if scored:
            cols.append(_score_expr().alias("score"))
        pairs = joined.select(*cols)
        edges = pairs if edges is None else edges.unionByName(pairs)
    aggs = [F.min("tier").alias("tier")]
    if scored:
        aggs.append(F.max("score").alias("score"))
    return edges.groupBy("seq_num", "person_mbrsh_id").agg(*aggs)


def lowest_tier(edges: DataFrame) -> DataFrame:
    """Keep each carrier row's candidates from its lowest non-empty tier."""
    w = Window.partitionBy("seq_num")
    return edges.withColumn("_min_tier", F.min("tier").over(w)).filter(
        F.col("tier") == F.col("_min_tier")).drop("_min_tier")


# Narrowing stages in order: (carrier column, snapshot column) pairs compared loosely.
NARROW_STAGES = (
    ("claim", (("annuitant_num", "claim_num"),)),
    ("name_dob", (("first_na", "first_na"), ("last_na", "last_na"), ("birth_dt", "birth_dt"))),
    ("plan", (("plan_cd", "plan_cd"),)),
    ("start", (("cov_start_dt", "cov_str_dt"),)),
    ("end", (("cov_end_dt", "cov_end_dt"),)),
)

CARRIER_MATCH_COLS = ["seq_num", "mbr_ssn_num", "annuitant_num", "first_na", "last_na",
                      "birth_dt", "plan_cd", "cov_start_dt", "cov_end_dt"]
SNAPSHOT_MATCH_COLS = ["person_mbrsh_id", "claim_num", "first_na", "last_na", "birth_dt",
                       "plan_cd", "cov_str_dt", "cov_end_dt"]


def _score_expr(stages=NARROW_STAGES) -> Column:
    """The stage flags as bits, first stage highest, over ``c_``/``s_`` match columns."""
    no_ids = blank_to_null("c_mbr_ssn_num").isNull() & blank_to_null("c_annuitant_num").isNull()
    score = F.lit(0)
    n = len(stages)
    for i, (name, pairs) in enumerate(stages):
        flag = F.lit(True)
        for ccol, scol in pairs:
            flag = flag & loose_equals(f"c_{ccol}", f"s_{scol}")
        if name == "claim":
            flag = flag | no_ids
        score = score + F.when(flag, F.lit(1 << (n - 1 - i))).otherwise(F.lit(0))
    return score


def narrowing_score(edges: DataFrame, carrier: DataFrame, snapshot: DataFrame,
                    stages=NARROW_STAGES) -> DataFrame:
    """Add ``score``: the stage flags as bits, first stage highest.

    A flag holds when both values are equal after trimming and ignoring case, or
    both are null or blank.  The claim stage counts as passed when the carrier row
    has neither SSN nor claim.  The greatest score among a row's candidates marks
    exactly the survivors of "filter, but skip a filter that would empty the pool".
    """
    c = carrier.select(*[F.col(x).alias(f"c_{x}") for x in CARRIER_MATCH_COLS])
    s = snapshot.select(*[F.col(x).alias(f"s_{x}") for x in SNAPSHOT_MATCH_COLS])
    rows = (edges.join(c, edges["seq_num"] == c["c_seq_num"], "inner")
            .join(s, edges["person_mbrsh_id"] == s["s_person_mbrsh_id"], "inner"))
    return rows.select(*edges.columns, _score_expr(stages).alias("score"))


def survivors(scored: DataFrame) -> DataFrame:
    """Candidates with the greatest score of their carrier row, with the survivor count."""
    w = Window.partitionBy("seq_num")
    out = scored.withColumn("_best", F.max("score").over(w)).filter(
        F.col("score") == F.col("_best")).drop("_best")
    return out.withColumn("survivors", F.count(F.lit(1)).over(w).cast("int"))


# --- one-at-a-time rule by claims ------------------------------------------------------

@dataclass
class Reservation:
    """Outcome of matching with reservation.

    ``links``: one row per carrier row (seq_num, match_kind, tier, survivors,
    snap_person_mbrsh_id).  ``taken``: one row per (seq_num, person_mbrsh_id) survivor
    that left the pool, kept as rows so no survivor group is gathered into one value.
    """
    links: DataFrame
    taken: DataFrame


def reserve(edges: DataFrame, carrier_rows: DataFrame, sizes: DataFrame | None = None) -> Reservation:
    """Decide every carrier row as if rows were taken one at a time in seq_num order.

    ``edges``: (seq_num, person_mbrsh_id, tier, score) over the open pool.  All rows claim their
    best candidates at once (lowest tier, then greatest score), and a snapshot keeps its
    earliest claimant.  A claimant is only ever replaced by an earlier one, so whoever comes
    after it has lost the snapshot for good and claims again among what is left.  Once no row
    loses anything, every row holds what it would have taken in its turn.

    ``sizes(person_mbrsh_id, snapshots)`` tells how many snapshots an id stands for, 1 by default.
    """
    active = cut_lineage(edges.select("seq_num", "person_mbrsh_id", "tier", "score"))
    left = active.count()
    while True:
        claims = _best_candidates(active)
        holders = claims.groupBy("person_mbrsh_id").agg(F.min("seq_num").alias("_holder"))
        kept = cut_lineage(active.join(holders, "person_mbrsh_id", "left")
                           .filter(F.col("_holder").isNull() | (F.col("seq_num") <= F.col("_holder")))
                           .select(*active.columns))
        before, left = left, kept.count()
        active = kept
        if left == before:
            break
    taken = cut_lineage(_best_candidates(active).select("seq_num", "person_mbrsh_id", "tier"))
    counted = (taken.withColumn("snapshots", F.lit(1)) if sizes is None
               else taken.join(sizes, "person_mbrsh_id"))
    decided = counted.groupBy("seq_num").agg(
        F.min("tier").alias("tier"), F.sum("snapshots").cast("int").alias("survivors"),
        F.max("person_mbrsh_id").alias("snap_person_mbrsh_id"))
    out = carrier_rows.select("seq_num").join(decided, "seq_num", "left")
    kind = (F.when(F.col("survivors") == 1, F.lit("exact"))
            .when(F.col("survivors") > 1, F.lit("multi")).otherwise(F.lit("none")))
    links = out.select("seq_num", kind.alias("match_kind"), "tier",
                       F.coalesce("survivors", F.lit(0)).cast("int").alias("survivors"),
                       "snap_person_mbrsh_id")
    return Reservation(links, taken.drop("tier"))


def _best_candidates(edges: DataFrame) -> DataFrame:
    """Each carrier row's candidates of the lowest tier and, within it, the greatest score."""
    best = edges.groupBy("seq_num").agg(
        F.min(F.struct("tier", (-F.col("score")).alias("lack"))).alias("_best"))
    return edges.join(best, "seq_num").filter(
        (F.col("tier") == F.col("_best.tier")) & (F.col("score") == -F.col("_best.lack"))).drop("_best")


def match_with_reservation(edges: DataFrame, carrier_rows: DataFrame) -> DataFrame:
    """One row per carrier row: seq_num, match_kind (exact, multi, none), tier, survivors
    and the linked snapshot, under the one-at-a-time rule (see ``reserve``)."""
    return reserve(edges, carrier_rows).links


def _repeats(id_col: str) -> Column:
    """The id where several rows share it, else null; such rows stay out of classes."""
    return F.when(F.count(F.lit(1)).over(Window.partitionBy(id_col)) > 1, F.col(id_col))


def _snapshot_classes(pool: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Snapshots with equal match columns as one row, under the greatest of their ids.

    Returns the classes, with their number of ``snapshots``, and the class of each id.
    """
    rows = cut_lineage(pool.select("person_mbrsh_id", *columns, _repeats("person_mbrsh_id").alias("_own")))
    key = F.struct(*columns, "_own")  # nulls in it are equal
    classes = cut_lineage(rows.groupBy(key.alias("_class")).agg(
        F.max("person_mbrsh_id").alias("person_mbrsh_id"),
        F.when(F.max("_own").isNull(), F.count(F.lit(1))).otherwise(1).alias("snapshots")))
    members = (rows.select(F.col("person_mbrsh_id").alias("_member"), key.alias("_class"))
               .join(classes.select("_class", "person_mbrsh_id"), "_class")
               .select("person_mbrsh_id", "_member").distinct())
    return classes.select("person_mbrsh_id", "snapshots", "_class.*").drop("_own"), members


def _first_of_equals(carrier_rows: DataFrame, columns: list[str], most: int) -> DataFrame:
    """The ``most`` earliest of the carrier rows with equal match columns, with the first as ``_head``.

    Spark applies the limit before it shuffles, so a class of any size stays small.
    """
    equals = Window.partitionBy(*columns, "_own").orderBy("seq_num")
    so_far = equals.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = carrier_rows.select("seq_num", *columns, _repeats("seq_num").alias("_own"))
    return rows.select("*", F.row_number().over(equals).alias("_place"),
                       F.min("seq_num").over(so_far).alias("_head")).filter(F.col("_place") <= most)


def reserve_links(carrier_rows: DataFrame, snapshot: DataFrame,
                  tiers=DEFAULT_TIERS) -> Reservation:
    """Match pending carrier rows to open snapshots in load order, with reservation.

    Equal snapshots get the same score from any carrier row, so they leave the pool together and
    are matched as one.  Of equal carrier rows, each takes all that is left at the best pair of
    tier and score, so no more of them can match than there are such pairs.  A value that many
    rows share on both sides therefore makes few candidates.
    """
    s_cols = sorted({"recon_month", "carrier_name", *SNAPSHOT_MATCH_COLS[1:],
                     *[c for t in tiers for c in t.snapshot_cols]})
    c_cols = sorted({"recon_month", "carrier_name", *CARRIER_MATCH_COLS[1:],
                     *[c for t in tiers for c in t.carrier_cols]})
    classes, members = _snapshot_classes(open_snapshots(snapshot), s_cols)
    firsts = cut_lineage(_first_of_equals(carrier_rows, c_cols, len(tiers) << len(NARROW_STAGES)))
    heads = firsts.filter(F.col("_place") == 1)
    edges = (candidate_edges(heads, classes, tiers, scored=True).withColumnRenamed("seq_num", "_head")
             .join(firsts.select("_head", "seq_num").distinct(), "_head"))
    sizes = classes.groupBy("person_mbrsh_id").agg(F.max("snapshots").alias("snapshots"))
    found = reserve(edges, carrier_rows, sizes)
    taken = found.taken.join(members, "person_mbrsh_id").select(
        "seq_num", F.col("_member").alias("person_mbrsh_id"))
    return Reservation(found.links, taken)


def match_links(carrier_rows: DataFrame, snapshot: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Match pending carrier rows to open snapshots in load order, with reservation."""
    return reserve_links(carrier_rows, snapshot, tiers).links


def tiered_candidates(carrier_rows: DataFrame, snapshot: DataFrame,
                      tiers=DEFAULT_TIERS) -> DataFrame:
    """Each carrier row's candidates from the lowest tier that finds any."""
    edges = candidate_edges(carrier_rows, open_snapshots(snapshot), tiers)
    return lowest_tier(edges).select("seq_num", "person_mbrsh_id",
                                     F.col("tier").cast("int").alias("tier"))


def narrow_candidates(carrier_rows: DataFrame, snapshot: DataFrame,
                      tiers=DEFAULT_TIERS) -> DataFrame:
    """The surviving candidates of each carrier row after narrowing (no reservation)."""
    pool = open_snapshots(snapshot)
    scored = narrowing_score(lowest_tier(candidate_edges(carrier_rows, pool, tiers)),
                             carrier_rows, pool)
    return survivors(scored).select("seq_num", "person_mbrsh_id", "survivors")


def plan_start_candidates(carrier_rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshots sharing a carrier row's plan, coverage start and month, across carriers.

    Only snapshots with both switches ``Y`` drop out.  The most common plan and
    start form large blocks whose pairs are all part of the answer; the join is
    an equi-join that adaptive execution splits when a key is skewed.
    """
    snaps = snapshot.filter(~((F.coalesce(F.col("matched_sw"), F.lit("N")) == "Y")
                              & (F.coalesce(F.col("mul_match_sw"), F.lit("N")) == "Y")))
    left = carrier_rows.select("seq_num", F.col("plan_cd").alias("_plan"),
                               F.col("cov_start_dt").alias("_start"),
                               F.col("recon_month").alias("_month")).dropna(
        subset=["_plan", "_start", "_month"])
    right = snaps.select("person_mbrsh_id", F.col("plan_cd").alias("_plan"),
                         F.col("cov_str_dt").alias("_start"),
                         F.col("recon_month").alias("_month")).dropna(
        subset=["_plan", "_start", "_month"])
    return left.join(right, ["_plan", "_start", "_month"], "inner").select("seq_num", "person_mbrsh_id")


def _loose_sql(a: str, b: str) -> str:
    """SQL form of ``loose_equals``: trimmed, case-insensitive, blank equal to null."""
    def k(x):
        return f"lower(nullif(trim(CAST({x} AS VARCHAR)), ''))"
    return f"({k(a)} IS NOT DISTINCT FROM {k(b)})"


def _key_sql(x: str, lower: bool = False) -> str:
    t = f"nullif(trim({x}), '')"
    return f"lower({t})" if lower else t


# Pending, valid carrier rows of the latest pending month and the open snapshots of
# the month ({snapshot} is the month snapshot's SQL), then each carrier row's
# candidates from its lowest tier.
_CANDIDATE_CTES = """
c AS (
  SELECT * FROM carrier_feed
  WHERE processing_status = 'P'
    AND recon_month = (SELECT max(recon_month) FROM carrier_feed WHERE processing_status = 'P')
    AND NOT """ + _mandatory_sql() + """
),
s AS (
  SELECT * FROM ({snapshot}) snap
  WHERE processing_status = 'P' AND coalesce(matched_sw, 'N') = 'N'
    AND coalesce(mul_match_sw, 'N') = 'N'
),
edges AS (
  SELECT c.seq_num, s.person_mbrsh_id, 1 AS tier FROM c JOIN s
    ON c.recon_month = s.recon_month
   AND """ + _key_sql("c.carrier_name", True) + " = " + _key_sql("s.carrier_name", True) + """
   AND """ + _key_sql("c.mbr_ssn_num") + " = " + _key_sql("s.mbr_ssn_num") + """
  UNION ALL
  SELECT c.seq_num, s.person_mbrsh_id, 2 FROM c JOIN s
    ON c.recon_month = s.recon_month
   AND """ + _key_sql("c.carrier_name", True) + " = " + _key_sql("s.carrier_name", True) + """
   AND """ + _key_sql("c.annuitant_num") + " = " + _key_sql("s.claim_num") + """
  UNION ALL
  SELECT c.seq_num, s.person_mbrsh_id, 3 FROM c JOIN s
    ON c.recon_month = s.recon_month
   AND """ + _key_sql("c.carrier_name", True) + " = " + _key_sql("s.carrier_name", True) + """
   AND """ + _key_sql("c.first_na", True) + " = " + _key_sql("s.first_na", True) + """
   AND """ + _key_sql("c.last_na", True) + " = " + _key_sql("s.last_na", True) + """
   AND c.birth_dt = s.birth_dt
),
tiered AS (
  SELECT seq_num, person_mbrsh_id, tier
  FROM (SELECT seq_num, person_mbrsh_id, min(tier) AS tier FROM edges GROUP BY ALL) pairs
  QUALIFY tier = min(tier) OVER (PARTITION BY seq_num)
)"""

TIERED_CANDIDATES_SQL = "WITH " + _CANDIDATE_CTES + """
SELECT seq_num, person_mbrsh_id, CAST(tier AS INTEGER) AS tier FROM tiered
"""

# Stage flags as bits, first stage highest; survivors hold their row's greatest score.
NARROW_CANDIDATES_SQL = "WITH " + _CANDIDATE_CTES + """,
scored AS (
  SELECT t.seq_num, t.person_mbrsh_id,
    16 * CAST((""" + _loose_sql("c.annuitant_num", "s.claim_num") + """
               OR (""" + _key_sql("c.mbr_ssn_num") + " IS NULL AND " + _key_sql(
    "c.annuitant_num") + """ IS NULL)) AS INTEGER)
    + 8 * CAST((""" + _loose_sql("c.first_na", "s.first_na") + " AND " + _loose_sql(
    "c.last_na", "s.last_na") + " AND " + _loose_sql("c.birth_dt", "s.birth_dt") + """)
               AS INTEGER)
    + 4 * CAST(""" + _loose_sql("c.plan_cd", "s.plan_cd") + """ AS INTEGER)
    + 2 * CAST(""" + _loose_sql("c.cov_start_dt", "s.cov_str_dt") + """ AS INTEGER)
    + CAST(""" + _loose_sql("c.cov_end_dt", "s.cov_end_dt") + """ AS INTEGER) AS score
  FROM tiered t JOIN c ON t.seq_num = c.seq_num
  JOIN s ON t.person_mbrsh_id = s.person_mbrsh_id
),
best AS (SELECT * FROM scored QUALIFY score = max(score) OVER (PARTITION BY seq_num))
SELECT seq_num, person_mbrsh_id,
       CAST(count(*) OVER (PARTITION BY seq_num) AS INTEGER) AS survivors
FROM best
"""

PLAN_START_CANDIDATES_SQL = "WITH " + _CANDIDATE_CTES.replace(
    """  WHERE processing_status = 'P' AND coalesce(matched_sw, 'N') = 'N'
    AND coalesce(mul_match_sw, 'N') = 'N'""",
    """  WHERE NOT (coalesce(matched_sw, 'N') = 'Y' AND coalesce(mul_match_sw, 'N') = 'Y')""") + """
SELECT DISTINCT c.seq_num, s.person_mbrsh_id
FROM c JOIN s ON c.plan_cd = s.plan_cd AND c.cov_start_dt = s.cov_str_dt
             AND c.recon_month = s.recon_month
"""


# --- applying the outcome ------------------------------------------------------------

def flag_out_of_month(statuses: DataFrame, links: DataFrame, month: str) -> DataFrame:
    """Final status per carrier row: R stays, exact or multi is MI, an unmatched pending
    row whose coverage misses the month is NM, else P.

    ``statuses`` holds seq_num, processing_status, cov_start_dt, cov_end_dt.
    """
    first, last = month_bounds(month)
    rows = statuses.join(links.select("seq_num", "match_kind"), "seq_num", "left")
    outside = (F.col("cov_start_dt").isNull() | (F.col("cov_start_dt") > lit_date(last))
               | (F.col("cov_end_dt").isNotNull() & (F.col("cov_end_dt") < lit_date(first))))
    status = (F.when(F.col("processing_status") == "R", F.lit("R"))
              .when(F.col("match_kind").isin("exact", "multi"), F.lit("MI"))
              .when((F.col("processing_status") == "P") & outside, F.lit("NM"))
              .otherwise(F.col("processing_status")))
    return rows.withColumn("processing_status", status).drop("match_kind")


def snapshot_switches(links: DataFrame, taken: DataFrame, carrier_rows: DataFrame) -> DataFrame:
    """Per snapshot touched by a match: its new switches and carrier ids.

    Every survivor of a multi-match gets ``mul_match_sw=Y``; the linked snapshot
    also gets ``matched_sw=Y``; an exact match sets ``matched_sw=Y``,
    ``mul_match_sw=N``.  All of them take the carrier row's ids.
    """
    matched = links.filter(F.col("match_kind").isin("exact", "multi")).select(
        "seq_num", "match_kind", "snap_person_mbrsh_id")
    taken = taken.join(matched, "seq_num", "inner")
    ids = carrier_rows.select("seq_num", F.col("subscr_id").alias("_subscr_id"),
                              F.col("mbr_id").alias("_mbr_id"))
    taken = taken.join(ids, "seq_num", "left")
    linked = F.col("person_mbrsh_id") == F.col("snap_person_mbrsh_id")
    return taken.select(
        "person_mbrsh_id", F.col("seq_num").alias("menr_seq_num"),
        F.when(linked, F.lit("Y")).otherwise(F.lit(None).cast("string")).alias("new_matched_sw"),
        F.when(F.col("match_kind") == "multi", F.lit("Y")).otherwise(F.lit("N"))
        .alias("new_mul_match_sw"),
        F.col("_subscr_id").alias("new_subscr_id"), F.col("_mbr_id").alias("new_mbr_id"))


def apply_snapshot_switches(snapshot: DataFrame, switches: DataFrame) -> DataFrame:
    """Snapshot rows with the switches and ids of ``snapshot_switches`` applied."""
    sw = switches.withColumnRenamed("person_mbrsh_id", "_sw_id")
    rows = snapshot.join(sw, snapshot["person_mbrsh_id"] == sw["_sw_id"], "left")
    hit = F.col("_sw_id").isNotNull()
    out = rows.withColumns({
        "matched_sw": F.when(hit, F.coalesce(F.col("new_matched_sw"), F.col("matched_sw")))
        .otherwise(F.col("matched_sw")),
        "mul_match_sw": F.when(hit, F.col("new_mul_match_sw")).otherwise(F.col("mul_match_sw")),
        "subscr_id": F.when(hit, F.col("new_subscr_id")).otherwise(F.col("subscr_id")),
        "mbr_id": F.when(hit, F.col("new_mbr_id")).otherwise(F.col("mbr_id")),
    })
    return out.select(*snapshot.columns)


def _exactly_linked(links: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Membership (``_pm``) and plan (``_plan``) of each exact match.

    Links that carry the snapshot's own number (``snap_rec_seq_num``) are joined by it, because a
    snapshot may hold several rows of one membership.
    """
    by_number = "snap_rec_seq_num" in links.columns
    exact = links.filter(F.col("match_kind") == "exact").select(
        "seq_num", F.col("snap_rec_seq_num" if by_number else "snap_person_mbrsh_id").alias("_link"))
    rows = snapshot.select(F.col("seq_num" if by_number else "person_mbrsh_id").alias("_link"),
                           F.col("person_mbrsh_id").alias("_pm"), F.col("plan_cd").alias("_plan"))
    return exact.join(rows, "_link").drop("_link")


def writeback_subscriber_id(enrollments: DataFrame, links: DataFrame, carrier_rows: DataFrame,
                            snapshot: DataFrame) -> DataFrame:
    """Exact matches of primary members write the carrier's subscriber id onto the household.

    A household enrollment (``plan_enrt_id``) is shared by the members covered together, so every
    row of each one that the matched membership stands in is reached: any member, plan or
    version.  The highest carrier seq_num wins.  One row per enrollment row reached, also where
    it held the same id before."""
    ids = carrier_rows.select("seq_num", "subscr_id").filter(F.col("subscr_id").isNotNull())
    newest = F.max_by(F.struct("seq_num", "subscr_id"), "seq_num").alias("_best")
    matched = (_exactly_linked(links, snapshot.filter(F.col("is_primary") == "Y"))
               .join(ids, "seq_num", "inner").groupBy("_pm").agg(newest))
    households = (enrollments.select("plan_enrt_id", F.col("person_mbrsh_id").alias("_pm"))
                  .join(matched, "_pm").select("plan_enrt_id", "_best.*").groupBy("plan_enrt_id").agg(newest))
    return enrollments.join(households, "plan_enrt_id").select(
        "plan_enrt_mbr_id", "person_mbrsh_id", F.col("_best.subscr_id").alias("issuer_assigned_subscriber_id"))


def writeback_member_id(enrollments: DataFrame, links: DataFrame, carrier_rows: DataFrame,
                        snapshot: DataFrame) -> DataFrame:
    """Exact matches write the carrier's member id onto the membership's enrollment rows
    of the matched plan; the highest carrier seq_num wins."""
    ids = carrier_rows.select("seq_num", "mbr_id").filter(F.col("mbr_id").isNotNull())
    best = (_exactly_linked(links, snapshot).join(ids, "seq_num", "inner")
            .groupBy("_pm", "_plan").agg(F.max_by("mbr_id", "seq_num").alias("_new")))
    rows = enrollments.join(best, (enrollments["person_mbrsh_id"] == best["_pm"])
                            & (enrollments["enrt_cd"] == best["_plan"]), "inner")
    return rows.select("plan_enrt_mbr_id", "person_mbrsh_id",
                       F.col("_new").alias("issuer_assigned_member_id"))


def apply_enrollment_writebacks(enrollments: DataFrame, subscriber: DataFrame,
                                member: DataFrame) -> DataFrame:
    """Enrollment rows with written-back subscriber and member ids."""
    sub = subscriber.select(F.col("plan_enrt_mbr_id").alias("_s_id"),
                            F.col("issuer_assigned_subscriber_id").alias("_s_new"))
    mem = member.select(F.col("plan_enrt_mbr_id").alias("_m_id"),
                        F.col("issuer_assigned_member_id").alias("_m_new"))
    rows = (enrollments.join(sub, enrollments["plan_enrt_mbr_id"] == sub["_s_id"], "left")
            .join(mem, enrollments["plan_enrt_mbr_id"] == mem["_m_id"], "left"))
    rows = rows.withColumns({
        "issuer_assigned_subscriber_id": F.when(F.col("_s_id").isNotNull(), F.col("_s_new"))
        .otherwise(F.col("issuer_assigned_subscriber_id")),
        "issuer_assigned_member_id": F.when(F.col("_m_id").isNotNull(), F.col("_m_new"))
        .otherwise(F.col("issuer_assigned_member_id")),
    })
    return rows.select(*enrollments.columns)


# --- reprocessing of unmatched snapshots ---------------------------------------------

REPROCESS_TEXT_KEYS = (("logical_id", "logical_id"), ("carrier_name", "carrier_name"),
                       ("mbr_ssn_num", "mbr_ssn_num"), ("claim_num", "annuitant_num"),
                       ("plan_cd", "plan_cd"))


def reprocess_pairs(snapshot: DataFrame, carrier: DataFrame) -> DataFrame:
    """Open snapshots paired with reported (``S``) carrier rows of any month.

    A pair needs equal logical id, carrier, member SSN, claim, plan and coverage
    start, and equal ends with null read as 9999-12-31 (text trimmed and
    case-insensitive, null equal to null).  Within one group of equal values the
    n-th snapshot by ascending membership id takes the n-th carrier row by
    descending seq_num; leftovers stay unmatched.
    """
    snaps = open_snapshots(snapshot)
    reported = carrier.filter(F.col("processing_status") == "S")
    s_keys = [F.lower(F.trim(F.col(s))).alias(f"_g{i}")
              for i, (s, _) in enumerate(REPROCESS_TEXT_KEYS)]
    c_keys = [F.lower(F.trim(F.col(c))).alias(f"_g{i}")
              for i, (_, c) in enumerate(REPROCESS_TEXT_KEYS)]
    n = len(REPROCESS_TEXT_KEYS)
    s = snaps.select("person_mbrsh_id", *s_keys, F.col("cov_str_dt").alias(f"_g{n}"),
                     open_end("cov_end_dt").alias(f"_g{n + 1}"))
    c = reported.select("seq_num", *c_keys, F.col("cov_start_dt").alias(f"_g{n}"),
                        open_end("cov_end_dt").alias(f"_g{n + 1}"))
    keys = [f"_g{i}" for i in range(n + 2)]
    # Most reported rows share their values with no open snapshot; those are not ranked.
    wanted = s.select(*[F.col(k).alias(f"_w{k}") for k in keys]).distinct()
    c = c.join(wanted, [F.col(k).eqNullSafe(F.col(f"_w{k}")) for k in keys], "left_semi")
    # Ranks by a distributed sort, so one large group of equal values is not one task.
    both = (s.select(F.lit(0).alias("_side"), F.col("person_mbrsh_id").alias("_place"), *keys)
            .unionByName(c.select(F.lit(1).alias("_side"), (-F.col("seq_num")).alias("_place"), *keys)))
    ranked = rank_within_groups(both, ["_side", *keys], [F.col("_place").asc()])
    s = ranked.filter(F.col("_side") == 0)
    c = ranked.filter(F.col("_side") == 1).select(
        F.col("_rank").alias("_c_rank"), (-F.col("_place")).alias("seq_num"),
        *[F.col(k).alias(f"_c{k}") for k in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_c{k}")) for k in keys] + [F.col("_rank") == F.col("_c_rank")]
    return s.join(c, cond, "inner").select(F.col("_place").alias("person_mbrsh_id"), "seq_num")


def reprocess_unmatched(snapshot: DataFrame, carrier: DataFrame) -> DataFrame:
    """Reprocessed pairs: the carrier row returns to P; the snapshot is matched with its ids."""
    pairs = reprocess_pairs(snapshot, carrier)
    ids = carrier.select("seq_num", "subscr_id", "mbr_id")
    return pairs.join(ids, "seq_num", "inner").select(
        "person_mbrsh_id", "seq_num", F.lit("P").alias("carrier_status"),
        F.lit("Y").alias("matched_sw"), F.lit("N").alias("mul_match_sw"), "subscr_id", "mbr_id")
