"""After matching: pairs that a typing error kept apart, and how far matches can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.functions.expressions import normalize_key

MAX_EDITS = 2


def _one_deleted(text: str) -> Column:
    """A text and what is left of it without any one of its characters.

    Two texts that are one edit apart have one of these in common.
    """
    place = F.sequence(F.lit(1), F.char_length(text))
    return F.array_distinct(F.concat(F.array(text), F.transform(place, lambda i: F.concat(
        F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.char_length(text))))))


def _lookup_keys() -> Column:
    """Keys of which any two names with birth dates within two edits have one in common.

    Two edits leave one of the three parts as it is.  Then either another part is within one
    edit, which a deleted character shows, or it is equal.
    """
    def keys(kind: str, same: str, near: str) -> Column:
        return F.transform(_one_deleted(near), lambda v: F.struct(
            F.lit(kind).alias("kind"), F.col(same).alias("same"), v.alias("near")))

    both = F.array(F.struct(F.lit("first-born").alias("kind"), F.col("first").alias("same"), F.col("born").alias("near")))
    return F.concat(keys("first", "first", "last"), keys("last", "last", "first"), keys("born", "born", "last"), both)


def near_miss_candidates(unmatched: DataFrame, pool: DataFrame) -> DataFrame:
    """Pairs of unmatched carrier rows and snapshots of one carrier that two typing errors explain.

    First name, last name and birth date may differ by two inserted, deleted or replaced
    characters in all.  Rows with a missing part are left out.
    """
    def side(rows: DataFrame, key: str) -> DataFrame:
        parts = rows.select(key, "recon_month", normalize_key("carrier_name").alias("carrier"),
                            normalize_key("first_na").alias("first"), normalize_key("last_na").alias("last"),
                            F.date_format("birth_dt", "yyyyMMdd").alias("born")).dropna()
        return parts.withColumn("key", F.explode(_lookup_keys()))

    left = side(unmatched, "seq_num")
    right = side(pool, "person_mbrsh_id").withColumnsRenamed({c: f"s_{c}" for c in ("first", "last", "born")})
    edits = {f"{name}_edits": F.levenshtein(c, f"s_{c}") for c, name in
             (("first", "first_na"), ("last", "last_na"), ("born", "birth_dt"))}
    pairs = left.join(right, ["recon_month", "carrier", "key"]).withColumns(edits)
    total = sum((F.col(c) for c in edits), F.lit(0))
    return pairs.filter(total <= MAX_EDITS).select("seq_num", "person_mbrsh_id", *edits).distinct()


def match_accuracy(links: DataFrame, carrier: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Matches against the membership ids that carriers send back, per carrier and lookup tier.

    ``correct``: linked to that membership, or not linked while the snapshot lacks it.  ``missed``:
    not linked although the snapshot holds it.  ``unchecked``: the carrier sent no usable id.
    """
    sent = carrier.select("seq_num", normalize_key("carrier_name", "upper").alias("carrier_name"),
                          F.expr("try_cast(trim(person_mbrsh_id) AS BIGINT)").alias("true_id"))
    held = snapshot.select(F.col("person_mbrsh_id").alias("true_id"), F.lit(True).alias("held")).distinct()
    rows = links.join(sent, "seq_num").join(held, "true_id", "left")
    link, true = F.col("snap_person_mbrsh_id"), F.col("true_id")
    outcome = (F.when(true.isNull(), "unchecked").when(link == true, "correct").when(link.isNotNull(), "wrong")
               .when(F.col("held"), "missed").otherwise("correct"))
    return rows.withColumn("outcome", outcome).groupBy("carrier_name", "tier").agg(
        F.count("*").alias("carrier_rows"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("correct", "wrong", "missed", "unchecked")])
