"""Mix documents from several sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Every document first gets the whole copies that
its expected number of copies makes certain.  What is left of the target is drawn without
replacement: documents are ranked by the odds of a random number divided by the odds of
their remaining inclusion probability, and the lowest ranks are taken until the source's
words are reached.  The random numbers are hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table
from matchbook.session import cut_lineage

WEIGHTS = (5, 2, 1)  # of the sources in the order of their names, repeating
SHARE = 1.5  # words of the mix as a share of all words
MAX_COPIES = 2
BINS = 64  # of ranks, per unit of their logarithm
BANDS = 32  # of importance, per doubling


def count_words(text: str = "text") -> Column:
    """Words parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, size)``, one row per source.

    Targets are in proportion to the weights, but none is above ``max_copies`` times its
    source; the excess goes to the others by weight.  In the order of target limit over
    weight, the sources up to some place are at their limit and the rest share what is
    left; of the levels that each place would give, the highest is the right one.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(ordered) - 1) % len(weights)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = totals.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(max_copies))).alias("most"),
        F.array(*[F.lit(float(w)) for w in weights])[place].alias("weight"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    return (rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _levels(sized: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``targets`` with ``level``: the copies that a document of importance 1 can expect.

    Expected copies are the level times the importance, ``max_copies`` at most, and their words
    meet the target.  The most important bands reach the limit first, so the level follows as that
    of the sources does; each source has a row per band.
    """
    bands = sized.groupBy("source", "importance").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy(F.col("importance").desc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    bands = bands.select(F.col("source").alias("of"),
                         (F.coalesce(F.sum("words").over(before), F.lit(0)) * max_copies).alias("most"),
                         F.sum(F.col("words") * F.col("importance")).over(onward).alias("weight"))
    level = F.try_divide(F.col("target") - F.col("most"), F.col("weight"))
    return (targets.join(bands, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source", "source_size", "target").agg(F.max(level).alias("level")))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def mix_sources(docs: DataFrame, importance: Column | None = None, share: float = SHARE,
                weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 7) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    Returns ``doc_id, text_key, size, source_size, target, copies, taken`` for each row.
    A document's expected copies within its source are in proportion to its ``importance``, up to
    ``max_copies``.  By default that is the logarithm of its size: long texts hold more context and
    are drawn more often.  It is rounded to bands of about 2 %; what is not positive counts as 1.
    Repeated rows have the same rank and are taken one after another.  Null and empty texts have
    size 0 and are never drawn; a source without words has target 0.  Ranks are counted in bins, so
    that only the bin in which a source reaches its target is ordered; a source of any size is
    spread over all tasks.
    """
    sized = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        F.col("source").cast("string").alias("source"), count_words().alias("size"),
        (F.lit(None) if importance is None else importance).cast("double").alias("given"))
        .withColumn("importance", F.log2(F.col("size") + 2) if importance is None else F.col("given"))
        .withColumn("importance", F.coalesce(
            F.pow(F.lit(2.0), F.round(F.log2("importance") * BANDS) / BANDS), F.lit(1.0))).drop("given"))
    targets = cut_lineage(_levels(sized, source_targets(sized, share, weights, max_copies), max_copies))
    expected = F.least(F.lit(float(max_copies)),
                       F.coalesce(F.col("level") * F.col("importance"), F.lit(0.0)))
    # A hash as a number strictly between 0 and 1.
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.lit(2**40)) + 0.5) / 2.0**40
    rest = F.greatest(F.least(F.col("expected") - F.col("certain"), F.lit(1 - 1e-9)), F.lit(1e-9))
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .drop(targets["source"]).withColumn("expected", expected)
            .withColumn("certain", F.floor("expected"))
            .withColumn("rank", _odds(draw) / _odds(rest))
            .withColumn("bin", F.floor(F.log("rank") * BINS))
            .withColumn("more", F.when(F.col("certain") < max_copies, F.col("size")).otherwise(0)))

    bins = rows.groupBy("source", "bin").agg(
        F.sum("more").alias("words"), F.first("target").alias("target"),
        F.sum(F.col("certain") * F.col("size")).alias("surely"))
    by_bin = Window.partitionBy("source").orderBy("bin")
    sure = F.sum("surely").over(Window.partitionBy("source"))
    reach = F.sum("words").over(by_bin)
    bins = bins.select("source", "bin", (F.col("target") - sure - reach + F.col("words")).alias("left"),
                       "words")
    rows = (rows.join(bins, rows["source"].eqNullSafe(bins["source"]) & (rows["bin"] == bins["bin"]))
            .drop(bins["source"]).drop(bins["bin"]))
    # A bin that fits is taken whole; the one that doesn't is taken up to the target.
    within = (Window.partitionBy("source", "bin").orderBy("rank", "doc_id", "text_key")
              .rowsBetween(Window.unboundedPreceding, 0))  # repeated rows one by one
    inside = (F.col("left") > 0) & (F.col("words") > F.col("left"))
    split = rows.where(inside).withColumn(
        "extra", (F.sum("more").over(within) - F.col("more") / 2 <= F.col("left")))
    whole = rows.where(~inside).withColumn("extra", F.col("left") > 0)
    copies = F.col("certain") + (F.col("extra") & (F.col("more") > 0)).cast("long")
    return split.unionByName(whole).select(
        "doc_id", "text_key", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, in the same columns.

    Rows that repeat id and text share what the mix takes of them, give or take a copy.
    """
    taken = (mix_sources(docs).groupBy("doc_id", "text_key").agg(F.avg("copies").alias("share"))
             .where("share > 0"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.xxhash64("text").alias("key"),
                       (F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(2**40)) / 2.0**40).alias("draw"))
    return (rows.join(taken, rows["id"].eqNullSafe(taken["doc_id"]) & (rows["key"] == taken["text_key"]))
            .withColumn("copies", F.floor(F.col("share") + F.col("draw")).cast("int")).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
