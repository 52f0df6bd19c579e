"""Score toxicity by multiple-instance learning.

Labels mark documents, but toxicity sits in sentences.  Each sentence gets a probability from
its words; a document is toxic if any of its sentences is (noisy-or):
``P(doc) = 1 - product(1 - P(sentence))``.  Fitting that to document labels also teaches which
sentences carry the label, so the model can point at them.

A word counts by itself and by its first letters, which catches inflected and compound forms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table, slices, text_id
from matchbook.session import cut_lineage

SAMPLE = 1000  # labelled documents of each class that a model is fitted on, at most
STEMS = (5, 6)  # lengths of word starts that count as features
MIN_Z = 5.0  # of a feature's lead among toxic documents
CACHED_WORDS = 200_000

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


def sentences(text: str) -> list[tuple[int, str]]:
    """The sentences of a text and where they start."""
    return [(m.start(), m.group()) for m in _SENTENCE.finditer(text)]


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


class ToxicityModel:
    """Weights of words and word starts, and the weight of a sentence without any of them."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias = weights, bias
        self.known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "known": {}}

    def weight(self, word: str) -> float:
        """The weight of a word, remembered for a bounded number of words."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            found = self.known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def sentence_scores(self, text: str) -> list[tuple[int, str, float]]:
        """Start, text and probability of the sentences that hold words with a weight."""
        out = []
        for start, sentence in sentences(text.lower()):
            total = sum(map(self.weight, _WORD.findall(sentence)))
            if total:
                out.append((start, sentence, _sigmoid(total + self.bias)))
        return out

    def score(self, text: str) -> float:
        """The probability that a document is toxic; one without known words scores 0."""
        return 1 - math.prod(1 - p for _, _, p in self.sentence_scores(text))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _bags(text: str) -> Iterator[set[str]]:
    """The features of each sentence, one sentence at a time."""
    for sentence in _SENTENCE.finditer(text.lower()):
        yield {f for w in _WORD.findall(sentence.group()) for f in features(w)}


def _telling_features(rows: DataFrame, clean: int, toxic: int) -> list[str]:
    """Features that occur in clearly more toxic documents of ``rows(toxic, text)`` than chance would have it.

    A feature needs some 25 toxic documents for that, so few pass however long the texts are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 32):
            seen = (Counter(), Counter())
            for label, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                seen[label].update({f for bag in _bags(text) for f in bag})
            for label, counts in enumerate(seen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts, pa.string()), pa.array([label] * len(counts), pa.int32()),
                     pa.array(counts.values(), pa.int64())], ["feature", "toxic", "n"])

    counts = (rows.select("toxic", "text").mapInArrow(run, "feature string, toxic int, n long")
              .groupBy("feature").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("k1"),
                                      F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("k0")))
    p = (F.col("k0") + F.col("k1") + 1) / (clean + toxic + 2)
    lead = (F.col("k1") / toxic - F.col("k0") / clean) / F.sqrt(p * (1 - p) * (1 / clean + 1 / toxic))
    return sorted(counts.where(lead >= MIN_Z).select("feature").toArrow().column("feature").to_pylist())


def _telling_sentences(rows: DataFrame, names: list[str]) -> DataFrame:
    """Each row's sentences that hold features in ``names``, as their numbers, and how often they occur."""
    shared = rows.sparkSession.sparkContext.broadcast({f: i for i, f in enumerate(names)})
    kind = pa.list_(pa.struct([("known", pa.list_(pa.int32())), ("times", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in slices(batches, 32):
            found = []
            for text in batch.column("text").to_pylist():
                bags = Counter(tuple(sorted(index[f] for f in s if f in index)) for s in _bags(text))
                found.append([{"known": k, "times": n} for k, n in sorted(bags.items()) if k])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, kind)],
                                             ["doc_id", "toxic", "sentences"])

    return rows.select("doc_id", "toxic", "text").mapInArrow(
        run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, toxic int, "
             "sentences array<struct<known: array<int>, times: long>>")


def fit(documents: list[dict], names: list[str], odds: float = 1.0, steps: int = 400) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient steps on the noisy-or likelihood.

    ``documents`` are rows of ``_telling_sentences``; ``odds`` is how much rarer toxic documents are
    than among them.
    """
    labels = np.array([d["toxic"] for d in documents], int)
    rows = {(i, tuple(s["known"])): s["times"] for i, d in enumerate(documents) for s in d["sentences"]}
    if not rows:
        return ToxicityModel({}, -30.0)
    doc = np.array([d for d, _ in rows])
    times = np.array(list(rows.values()), float)
    sizes = [len(known) for _, known in rows]
    row, col = np.repeat(np.arange(len(rows)), sizes), np.concatenate([k for _, k in rows])
    weight = np.where(labels == 1, 1.0, odds)
    w, bias = np.full(len(names), 1.0), -3.0
    moments = [np.zeros(len(names) + 1), np.zeros(len(names) + 1)]
    for step in range(1, steps + 1):
        p = _sigmoid(np.bincount(row, w[col], len(doc)) + bias)
        clean = np.bincount(doc, times * np.log1p(-p), len(labels))  # log P(no toxic sentence)
        some = -np.expm1(clean)
        pull = np.where(labels == 1, np.exp(clean) / np.maximum(some, 1e-9), -1.0) * weight
        by_row = times * p * pull[doc] / weight.sum()
        grad = np.append(np.bincount(col, by_row[row], len(w)) - 1e-4 * w, by_row.sum())
        moments = [0.9 * moments[0] + 0.1 * grad, 0.99 * moments[1] + 0.01 * grad ** 2]
        move = 0.1 * (moments[0] / (1 - 0.9 ** step)
                      / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8))
        w, bias = w + move[:-1], bias + move[-1]
    return ToxicityModel(dict(zip(names, w.tolist())), float(bias))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    At most ``sample`` documents of each class are used, chosen by a hash of their id; null
    labels and texts are left out.  Texts stay with the tasks, however long they are.  Without
    documents of both classes all texts score 0.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    known = (marked.groupBy("toxic").count()).collect()
    counts = {r["toxic"]: r["count"] for r in known}
    picked = [marked.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              for t in (0, 1)]
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(picked[0].unionByName(picked[1]), "doc_id").select("doc_id", "text", "toxic"))
    rows = cut_lineage(rows)
    used = dict(rows.groupBy("toxic").count().toArrow().to_pandas().itertuples(index=False))
    if len(used) < 2:
        return ToxicityModel({}, -30.0)
    names = _telling_features(rows, used[0], used[1])
    found = _telling_sentences(rows, names).toArrow().to_pylist()
    taken = [min(counts[t], sample) / counts[t] for t in (0, 1)]
    return fit(sorted(found, key=lambda d: (d["doc_id"], d["toxic"], str(d["sentences"]))), names,
               odds=taken[1] / taken[0])


def score_texts(docs: DataFrame, model: ToxicityModel, *keep: Column) -> DataFrame:
    """``score``, ``predicted`` and ``worst_sentence`` for each row of ``docs(text)``.

    The columns ``keep`` come first.  Null and empty texts score 0.  ``worst_sentence`` has start
    and length, in characters, of the sentence with the highest score (null if none has any).
    """
    rows = docs.select(F.struct(*keep).alias("row"))
    inside = "text" in rows.schema["row"].dataType.names  # then each text travels once
    rows = rows if inside else docs.select(F.struct(*keep).alias("row"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            scores, worst = [], []
            texts = batch.column("row").field("text") if inside else batch.column("text")
            for text in (t or "" for t in texts.to_pylist()):
                found = model.sentence_scores(text)
                top = max(found, key=lambda s: s[2], default=None)
                scores.append(float(1 - math.prod(1 - p for _, _, p in found)))
                worst.append(top and {"start": top[0], "length": len(top[1])})
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(scores, pa.float64()),
                 pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(worst, span)],
                ["row", "score", "predicted", "worst_sentence"])

    kind = rows.schema["row"].dataType.simpleString()
    schema = (f"row {kind}, score double, predicted int, "
              "worst_sentence struct<start: long, length: long>")
    return rows.mapInArrow(run, schema)


def _learned(docs: DataFrame, spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels")
    return train(docs, labels.where(F.crc32(text_id()) % 5 != 0))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, _learned(docs, spark, data_dir), F.col("doc_id"),
                         (F.crc32(text_id()) % 5 == 0).alias("held_out"))
    return scored.select("row.*", "score", "predicted", "worst_sentence")


def drop_toxic(docs: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are not predicted toxic, in the same columns."""
    scored = score_texts(docs, _learned(docs, spark, data_dir), F.col("*"))
    return scored.where("predicted = 0").select("row.*")
