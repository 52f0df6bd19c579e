"""Identify languages with one bit-sliced Bloom filter over byte n-grams.

The filter is an array of slots; each slot holds one bit per language.  Looking up an n-gram
reads a few slots and combines them with AND: the result is the set of all languages that
contain the n-gram.  A text's n-grams are looked up at once, the set bits are counted per
language, the counts are corrected for the filter's false positives, and the highest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table, slices, text_id, texts_of
from matchbook.llm.rolling_hash import scramble

GRAM = 4  # bytes
MIN_SHARE = 2e-5  # of a language's n-grams; so a language keeps 50,000 n-grams at most
SLOTS = 1 << 20
PROBES = 3

UNKNOWN = "und"


@dataclass
class LanguageFilter:
    """``lanes[i]`` holds the bits of languages ``8 * i`` to ``8 * i + 7`` for every slot."""

    languages: list[str]
    lanes: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        lanes = np.zeros(((len(languages) + 7) // 8, SLOTS), np.uint8)
        for i, language in enumerate(languages):
            for slot in _slots(grams[language]):
                lanes[i // 8][slot] |= np.uint8(1 << i % 8)
        filled = np.array([np.mean(lanes[i // 8] >> np.uint8(i % 8) & 1) for i in range(len(languages))])
        return cls(languages, lanes, filled ** PROBES)

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """For each language the share of a text's n-grams that it contains."""
        slots = _slots(grams)
        hits = []
        for lane in self.lanes:
            sets = lane[slots[0]]
            for slot in slots[1:]:
                sets = sets & lane[slot]
            hits.append(np.bincount(sets, minlength=256) @ _MEMBERS)
        found = np.concatenate(hits)[:len(self.languages)] / max(len(grams), 1)
        return np.clip((found - self.false_rate) / (1 - self.false_rate), 0, 1)


# Row s tells which of eight languages are in the set s.
_MEMBERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = scramble(grams.astype(np.uint64) + np.uint64(1))
    return [(mixed >> np.uint64(20 * i) & np.uint64(SLOTS - 1)).astype(np.int32) for i in range(PROBES)]


def byte_grams(text: str) -> np.ndarray:
    """The n-grams of a lower-cased text between two blanks, as 32-bit integers."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    n = max(len(data) - GRAM + 1, 0)
    out = np.zeros(n, np.uint32)
    for i in range(GRAM):
        out = (out << np.uint32(8)) | data[i:i + n]
    return out


def _count_grams(docs: DataFrame) -> DataFrame:
    """How often each language of ``docs(lang, text)`` uses each n-gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = texts_of(batch)
            for lang in sorted(set(langs)):
                grams = np.concatenate([byte_grams(texts[i]) for i in np.flatnonzero(langs == lang)])
                gram, count = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)),
                     pa.array(count.astype(np.int64))], ["lang", "gram", "count"])

    return (docs.select("lang", "text").mapInArrow(run, "lang string, gram long, count long")
            .groupBy("lang", "gram").agg(F.sum("count").alias("count")))


def train(docs: DataFrame) -> LanguageFilter:
    """A filter from all rows of ``docs(lang, text)`` that have a language.

    Only n-grams with a share of ``MIN_SHARE`` in their language are kept, which bounds what
    reaches the driver for any number of documents.
    """
    counts = _count_grams(docs.where("lang is not null"))
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    kept = counts.join(totals, "lang").where(F.col("count") >= F.col("total") * MIN_SHARE)
    rows = kept.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilter.build({r["lang"]: np.array(r["grams"], np.int64) for r in rows})


def identify(docs: DataFrame, model: LanguageFilter, *keep: Column) -> DataFrame:
    """``lang_pred`` and ``score`` for each row of ``docs(text)``, beside the columns ``keep``.

    ``score`` is the winning language's part of all languages' shares.  Texts that are null or
    have no letter are ``und`` with score 0; where no n-gram is known, or languages tie, the
    first language by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                if text is None or not model.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                shares = model.shares(byte_grams(text))
                best = int(shares.argmax())
                names.append(model.languages[best])
                scores.append(float(shares[best] / (shares.sum() or len(shares))))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names), pa.array(scores)],
                                             ["row", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    rows = docs.select(F.struct(*keep).alias("row"), lettered)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(run, schema).select("row.*", "lang_pred", "score")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(text_id()) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs, model, F.col("doc_id"), held_out.alias("held_out"))
