"""Document fingerprints by winnowing.

Every k-gram of a text is hashed; from each window of consecutive hashes the smallest is
kept, the rightmost among equals.  Any passage of ``K + WINDOW - 1`` characters that two
texts share therefore leaves a common hash in both fingerprints, and the kept positions
tell where it stands.  Short texts have narrower windows and shorter grams, so a shared
passage of half the longer text's length is enough for them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table, shuffle_partitions
from matchbook.llm.rolling_hash import gram_hashes, prefix_sums, window_minima

K = 16
WINDOW = 17

EDIT_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double")


def winnow(text: str, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and positions that stand for a text, in text order.

    The window is never wider than half of the text allows.  A text shorter than 2k
    characters keeps all its grams, from half its length to k.  Narrower windows keep
    what wider ones keep, so texts of different lengths stay comparable.  An empty text
    has no fingerprint.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    prefix, half = prefix_sums(codes), (len(codes) + 1) // 2
    if half >= k:
        hashes = gram_hashes(prefix, k)
        at = window_minima(hashes, min(window, half - k + 1))
        return (hashes[at] >> 32).astype(np.uint32), at
    sizes = range(max(half, 1), min(k, len(codes)) + 1)
    grams = [gram_hashes(prefix, size) for size in sizes]
    hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
    at = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])
    order = np.argsort(at, kind="stable")
    return (hashes[order] >> 32).astype(np.uint32), at[order]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes of two fingerprints (sets); two empty ones are alike."""
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def fingerprint_documents(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``hashes`` and ``positions`` for each row of ``docs(doc_id, text)``.

    Null and empty texts have empty arrays; repeated rows stay; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(t or "", k, window) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([h.astype(np.int64) for h, _ in found],
                                                  pa.list_(pa.int64())),
                 pa.array([p for _, p in found], pa.list_(pa.int64()))],
                ["doc_id", "hashes", "positions"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, hashes array<long>, positions array<long>")


def with_next_document(docs: DataFrame) -> DataFrame:
    """Deal documents into ranges of ascending doc_id in which each row's successor follows.

    Returns ``part, borrowed, doc_id, text``, sorted within partitions.  The first document
    of a range is also lent to the range before it (``borrowed``), and the very first one
    to the last range, so no range needs another one's rows.  A null id sorts first; rows
    with equal ids are ordered by text.
    """
    parts = shuffle_partitions(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("place"))
    at = [i / parts for i in range(parts)]
    lowest, cuts = keyed.agg(F.min("place"), F.percentile_approx("place", at)).first()
    starts = sorted({lowest, *cuts}) if cuts else [0]
    bounds = F.array(*[F.lit(s).cast("long") for s in starts])
    part = F.size(F.filter(bounds, lambda s: s <= F.col("place"))) - 1
    lent = (F.when(F.col("place") == starts[0], F.array(F.lit(len(starts) - 1)))
            .when(F.array_contains(bounds, F.col("place")), F.array(part - 1))
            .otherwise(F.array().cast("array<int>")))
    homes = F.concat(F.array(F.struct(part.alias("part"), F.lit(False).alias("borrowed"))),
                     F.transform(lent, lambda p: F.struct(p.alias("part"),
                                                          F.lit(True).alias("borrowed"))))
    return (keyed.select("doc_id", "text", "place", F.explode(homes).alias("home"))
            .select("home.part", "home.borrowed", "doc_id", "text", "place")
            .repartitionByRange(len(starts), "part")
            .sortWithinPartitions("part", "borrowed", "place", "text").drop("place"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and the next document.

    The edited copy replaces the last half of the characters by the start of the next
    document.  Texts of any length are taken whole, one at a time; a null text is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for its successor
        for batch in batches:
            out = []
            for part, borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                prints = _Printed(text)
                if held and held[0] == part and not held[1]:
                    out.append(_compare(held[2], held[3], prints))
                held = (part, borrowed, doc_id, prints)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*out)],
                    schema=pa.schema(list(zip(_EDIT_NAMES, _EDIT_TYPES))))

    return with_next_document(docs).mapInArrow(run, EDIT_COLUMNS)


_EDIT_NAMES = [c.split()[0] for c in EDIT_COLUMNS.split(", ")]
_EDIT_TYPES = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]]
               for c in EDIT_COLUMNS.split(", ")]


class _Printed:
    """A text with its set of hashes."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.hashes = np.unique(winnow(text)[0])

    def hex(self) -> str:
        return self.hashes.astype(">u4").tobytes().hex()


def _compare(doc_id: int | None, doc: _Printed, following: _Printed) -> tuple:
    n = len(doc.text)
    edited = _Printed(doc.text[: n - n // 2] + following.text[: n // 2])
    return (doc_id, n, hashlib.sha256(edited.text.encode()).hexdigest(), doc.hex(), edited.hex(),
            likeness(doc.hashes, edited.hashes), likeness(doc.hashes, following.hashes))


def compare_edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to its edited copy and to the next document."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
