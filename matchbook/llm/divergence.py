"""Audit how far apart the vocabularies of a corpus's sources are.

The divergence of two sources sums a term over the whole vocabulary of their language.  Where
both counts are zero the term is a constant, and where one is zero it depends on a single count,
so only terms that both sources use need a look at pairs.  Those come from a frequent-pattern tree:
a vocabulary term is inserted as the counts of the sources that use it, in the order of the
sources, with the number of terms that have the same counts.  Terms that agree on their first
counts share a path, and each node adds its correction for each of its ancestors once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table, shuffle_partitions, slices
from matchbook.llm.word_arrays import split_words
from matchbook.session import cut_lineage

MIN_DOCS = 10  # documents of a language that hold a term of its vocabulary
TOP_TERMS = 10
TREE_ROWS = 4096  # rows that one piece of the tree is built from

_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def _count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences, and documents with any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            words = split_words(batch.column("text"), _NO_LETTERS)
            if not len(words.ids):
                continue
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            wide, size = len(source.dictionary), len(words.distinct)
            group = lang.indices.to_numpy().astype(np.int64) * wide + source.indices.to_numpy()
            of_doc, times = np.unique(words.text * size + words.ids, return_counts=True)
            pairs, place = np.unique(group[of_doc // size] * size + of_doc % size, return_inverse=True)
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, place, times)
            group, term = pairs // size, pairs % size
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // wide)), source.dictionary.take(pa.array(group % wide)),
                 words.distinct.take(pa.array(term)), pa.array(n), pa.array(np.bincount(place))],
                ["lang", "source", "term", "n", "docs"])

    return (docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a count in billionths, plus one; exact."""
    return F.expr(f"1L + (cast({n} + 2 as decimal(19,0)) * 1000000000BD) "
                  f"div nullif(cast({total} + 2 * {terms} as decimal(19,0)), 0BD)")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def grow_tree(size: np.ndarray, counts: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Corrections for pairs of sources from rows of ``(source, share, share of zero)``.

    ``counts`` holds the items of all rows end to end and ``size`` how many each has.  The rows are
    sorted, so those that share a path stand together.  Returns the sources of ancestor and node
    and the correction of both: what their gap differs by from the sum of the gaps that each has
    with a zero of the other.
    """
    items = np.full((len(size), max(size.max(initial=0), 1), 3), -1, np.int64)
    items[np.arange(items.shape[1]) < size[:, None]] = counts
    source, p, zero = (np.ascontiguousarray(items[:, :, i]) for i in range(3))
    same = (source[1:] == source[:-1]) & (p[1:] == p[:-1]) & (source[1:] >= 0)
    shared = np.concatenate([[0], np.cumprod(same, axis=1).sum(axis=1)])  # of a row's path with the last
    found = [np.zeros((3, 0), np.int64)]
    for depth in range(1, items.shape[1]):
        on = np.flatnonzero(size > depth)
        # A node opens where a path leaves the one before it at this depth or above.
        opens = np.minimum.reduceat(shared[:on[-1] + 1], np.append(0, on[:-1] + 1)) <= depth
        opens[0] = True
        node = on[opens]
        weight = np.add.reduceat(times[on], np.flatnonzero(opens))
        for above in range(depth):
            a, b = (node, above), (node, depth)
            value = (_gaps(p[a], p[b]) - _gaps(p[a], zero[b]) - _gaps(zero[a], p[b]) + _gaps(zero[a], zero[b]))
            found.append(np.stack([source[a], source[b], value * weight]))
    return tuple(np.concatenate(found, axis=1))


def _tree_corrections(patterns: DataFrame) -> DataFrame:
    """``lang, source, other, value`` summed over pieces of the tree; ``source`` comes before ``other``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TREE_ROWS):
            items, lang = batch.column("items"), batch.column("lang").dictionary_encode()
            size, flat = items.value_lengths().to_numpy(), items.flatten()
            source = flat.field("source").dictionary_encode()
            wide = len(source.dictionary)
            code = np.repeat(lang.indices.to_numpy().astype(np.int64), size) * wide + source.indices.to_numpy()
            a, b, value = grow_tree(size, np.stack([code, *(flat.field(c).to_numpy() for c in ("p", "zero"))], axis=1),
                                    batch.column("times").to_numpy())
            pairs, place = np.unique(a * wide + b % wide, return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, value)
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(pairs // wide // wide)),
                 source.dictionary.take(pa.array(pairs // wide % wide)),
                 source.dictionary.take(pa.array(pairs % wide)), pa.array(total)], ["lang", "source", "other", "value"])

    # Any cut of the sorted rows gives whole results, so equal first counts need not share a task.
    return (patterns.repartitionByRange(shuffle_partitions(patterns.sparkSession), "lang", "items")
            .sortWithinPartitions("lang", "items")
            .mapInArrow(run, "lang string, source string, other string, value long"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from each other one, and the terms it overuses most.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has a row per other source
    of the language and part ``term`` the ``top`` terms that the source uses more than its language.
    A term is a run of letters or characters outside ASCII and counts if ``min_docs`` documents of
    the language hold it.  Null text, language and source are empty.  A source without terms is
    compared like any other; in a language without vocabulary all values are 0.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vocabulary = cut_lineage(
        _count_terms(docs).groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"),
             F.sort_array(F.collect_list(F.struct("source", "n"))).alias("items"))  # an item per source
        .where(F.col("docs") >= min_docs).drop("docs"))
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = vocabulary.select("lang", F.inline("items")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = {c: F.coalesce(c, F.lit(0)) for c in ("total", "terms", "lang_total")}
    groups = cut_lineage(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                         .join(sizes, "lang", "left").withColumns(none)
                         .withColumn("zero", _share("0", "total", "terms")))
    by_lang = groups.groupBy("lang", "terms", "lang_total").agg(
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("total", "zero")))).alias("sources"))
    shared = F.expr("transform(items, i -> struct(i.source as source, "
                    "1L + (cast(i.n + 2 as decimal(19,0)) * 1000000000BD) "
                    "div cast(sources[i.source].total + 2 * terms as decimal(19,0)) as p, "
                    "sources[i.source].zero as zero))")
    vocabulary = cut_lineage(vocabulary.join(by_lang, "lang").withColumn("items", shared).drop("sources"))
    used = vocabulary.select("lang", "term", "in_lang", "terms", "lang_total", F.inline("items"))

    q = _share("in_lang", "lang_total", "terms")
    terms = (used.withColumn("q", q).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _gap("p", "q").alias("value")))

    others = groups.select("lang", F.col("source").alias("other"), F.col("zero").alias("other_zero"))
    both = groups.join(others, "lang").where("source <> other")
    constant = both.select("lang", "source", "other",
                           (F.col("terms") * F.coalesce(_gap("zero", "other_zero"), F.lit(0))).alias("value"))
    single = used.groupBy("lang", "source", "p", "zero").agg(F.count("*").alias("times"))
    single = (single.join(others, "lang").where("source <> other")
              .select("lang", "source", "other",
                      (F.col("times") * (_gap("p", "other_zero") - _gap("zero", "other_zero"))).alias("value")))
    patterns = vocabulary.where(F.size("items") > 1).groupBy("lang", "items").agg(F.count("*").alias("times"))
    one_way = single.unionByName(_tree_corrections(patterns))
    turned = one_way.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    pairs = (constant.unionByName(one_way).unionByName(turned).groupBy("lang", "source", "other")
             .agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = terms.withColumn("rank", place).where(F.col("rank") <= top)
    return pairs.withColumn("rank", place).unionByName(best)


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of ``documents``, and their characteristic terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))
