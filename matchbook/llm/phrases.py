"""Mine phrases whose words occur together far more often than apart.

Every word opens a window of itself and the next words of its piece, padded with nulls at the
piece's end.  Only these longest windows are counted; a ROLLUP over the window's columns then
sums them over their last words, which gives the count of every shorter phrase.

Most windows open with words that are too rare together to stand in any phrase that counts.  So
hashes of words and pairs are counted first, then those of the triples that frequent pairs make,
and a bit filter of the frequent ones cuts windows short where nothing frequent can follow.  The
filter never misses a frequent pair or triple, so no count changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table, slices
from matchbook.llm.rolling_hash import scramble
from matchbook.llm.word_arrays import Words, split_words, word_hashes
from matchbook.session import cut_lineage

LONGEST = 5
MIN_COUNT = 100
TOP = 2000  # phrases reported per language
SLICE_DOCS = 1024  # documents whose words a task holds at a time
BITS_PER_KEY = 32
MAX_FILTER_BITS = 2**28  # 32 MB; a fuller filter cuts fewer windows, with the same result

GAPS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


class _Slice:
    """The words of some documents with hashes of each word and pair in its language."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.words: Words = split_words(batch.column("text"), GAPS, BREAKS)
        langs = batch.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[self.words.text]
        word = word_hashes(self.words.distinct)[self.words.ids]
        lang = word_hashes(self.langs)[self.lang]
        self.single = scramble(word + lang)
        self.paired = self.words.piece[1:] == self.words.piece[:-1]  # with the next word
        self.pair = scramble(self.single[:-1] * np.uint64(3) + word[1:])
        self.word = word

    def triples(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, whether it makes a known pair with the next; and the hashes of all triples."""
        return self.paired & _known(bits, self.pair), scramble(self.pair[:-1] * np.uint64(3) + self.word[2:])


def _by_slice(work: Callable[[_Slice], pa.RecordBatch],
              batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The results of ``work`` for some documents at a time, whose words are gone before the next are read."""
    for batch in slices(batches, SLICE_DOCS):
        some = _Slice(batch)
        found = work(some) if len(some.words.ids) else None
        del some
        if found is not None:
            yield found


def _frequent_keys(docs: DataFrame, min_count: int, bits: np.ndarray | None = None) -> DataFrame:
    """``key`` of the words and pairs that occur ``min_count`` times or more in a language.

    With a filter of these, the triples instead.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(s: _Slice) -> pa.RecordBatch:
        if shared.value is None:
            keys = np.concatenate([s.single, s.pair[s.paired]])
        else:
            goes_on, triple = s.triples(shared.value)
            keys = triple[goes_on[:-1] & goes_on[1:]]
        keys, counts = np.unique(keys, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    counted = docs.mapInArrow(partial(_by_slice, count), "key long, n long")
    return cut_lineage(counted.groupBy("key").agg(F.sum("n").alias("n"))
                       .where(F.col("n") >= min_count).select("key"))


def _bit_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each key, at its lowest bits, in 64-bit words."""
    size = 2 ** int(np.ceil(np.log2(max(keys.count(), 2) * BITS_PER_KEY)))
    size = min(size, MAX_FILTER_BITS)
    place = F.col("key").bitwiseAND(size - 1)
    rows = (keys.groupBy(F.shiftright(place, 6).cast("int").alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast((key & {size - 1}) & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(size // 64, np.int64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bits.view(np.uint64)


def _known(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(len(bits) * 64 - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_windows(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """``lang, w1 ... w5, n``: how often each padded window occurs among some documents.

    A word too rare for any phrase counts as null, so that it still adds to all words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(s: _Slice) -> pa.RecordBatch:
        bits = shared.value
        n = len(s.words.ids)
        ids = np.append(s.words.ids.astype(np.int64) + 1, np.zeros(LONGEST, np.int64))  # 0 is null
        pair, triple = s.triples(bits)
        more = np.append(_known(bits, triple), np.zeros(LONGEST + 2, bool))
        window, reached = [np.where(_known(bits, s.single), ids[:n], 0)], np.append(pair, False)
        for k in range(1, LONGEST):
            if k > 1:
                reached &= more[k - 2:k - 2 + n] & np.append(pair, np.zeros(k, bool))[k - 1:k - 1 + n]
            window.append(np.where(reached, ids[k:k + n], 0))
        code = s.lang.astype(np.int64)
        for column in window:  # equal windows get equal numbers
            code = np.unique(code * (len(s.words.distinct) + 1) + column, return_inverse=True)[1]
        _, first, counts = np.unique(code, return_index=True, return_counts=True)
        columns = [s.words.distinct.take(pa.array(w[first] - 1, mask=w[first] == 0)) for w in window]
        return pa.RecordBatch.from_arrays(
            [s.langs.take(pa.array(s.lang[first])), *columns, pa.array(counts)], ["lang", *WORDS, "n"])

    schema = ", ".join(["lang string", *(f"{w} string" for w in WORDS), "n long"])
    return docs.mapInArrow(partial(_by_slice, count), schema)


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, f`` for phrases of ``docs(lang, text)`` with ``min_count`` occurrences or more.

    A row with no words holds the number of all words of the language.
    """
    keys = _frequent_keys(docs, min_count)
    triples = _frequent_keys(docs, min_count, _bit_filter(keys))
    windows = _count_windows(docs, _bit_filter(keys.unionByName(triples)))
    size = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), size.alias("size"))
    words = F.slice(F.array(*WORDS), 1, F.greatest("size", F.lit(0)))
    return (sums.where("size >= 0").select("lang", words.alias("words"), "f")
            .where((F.size("words") == 0) | (F.col("f") >= min_count))
            .where(~F.exists("words", lambda w: w.isNull())))


def _phrase(words: str | Column) -> Column:
    return F.array_join(words, " ").alias("phrase")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of each language whose parts belong together most.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for phrases of two to five words that occur
    ``a >= min_count`` times.  ``score`` is the least ``1000 * a * n / (l * r)`` over all cuts in two
    parts that occur l and r times, n being all words of the language, rounded down.  A phrase that only
    occurs inside one longer phrase is left out.  A null ``lang`` counts as ``und`` and a null text
    as empty; a table without words gives no rows.  Repeated rows count as often as they stand.
    """
    docs = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")
    counted = cut_lineage(count_phrases(docs, min_count))
    parts = counted.where(F.size("words") > 0).select("lang", _phrase("words"), "f")
    phrases = counted.where(F.size("words") > 1).select("lang", "words", F.col("f").alias("a"))

    # All that a phrase loses to a longer one it loses to one with a single word more.
    longer = phrases.where(F.size("words") > 2)
    n_words = F.size("words") - 1
    inside = (longer.select("lang", "a", F.explode(F.array(
        F.slice("words", 1, n_words), F.slice("words", 2, n_words))).alias("words"))
        .groupBy("lang", "words").agg(F.max("a").alias("in_one")))
    free = (phrases.join(inside, ["lang", "words"], "left")
            .where(F.col("in_one").isNull() | (F.col("in_one") < F.col("a"))))

    cuts = free.select("lang", _phrase("words"), "a", "words", F.explode(F.sequence(F.lit(1), n_words)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut",
                       F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    total = counted.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n")}
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang")
              .withColumn("over", wide["a"] * wide["n"]).withColumn("under", wide["l"] * wide["r"])
              .withColumn("score", F.expr("(over * 1000BD) div under")))
    best = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(place).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of ``documents``."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
