"""Near-duplicate documents by SimHash fingerprints and a table of pivot distances.

A fingerprint's Hamming distances to fixed reference fingerprints (the pivots) are
computed once.  Two fingerprints that differ in d bits have distances to any pivot that
differ by d at most, so a pair with a larger difference in any coordinate is discarded
before its bits are compared.  Pairs are looked for only within cells: with the 64 bits cut
into d + 3 bands, fingerprints within d bits agree on some three whole bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table, slices, texts_of
from matchbook.llm.components import connected_components
from matchbook.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIVOTS = 16

# Row b holds the eight bits of byte b, most significant first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as an unsigned integer.

    ASCII letters are lower-cased; words are parted by ASCII white space; a text with fewer
    words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    ends = ends[shingle_words - 1:] if len(words) > shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts.tolist(), (ends - 1).tolist())], np.uint64)
    lanes = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_key, bits`` for each row of ``docs``: a hash of the text, and its
    fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts_of(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(bits.view(np.int64))],
                ["doc_id", "text_key", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, bits long")


def _pivots() -> list[int]:
    """Reference fingerprints: hashes of 0, 1, 2 ..., as signed longs."""
    return [xxhash.xxh64_intdigest(str(i), SEED) - 2**63 for i in range(PIVOTS)]


def _cells(max_bits: int) -> Column:
    """One key for each choice of three of the ``max_bits + 3`` bands of bits."""
    edges = [64 * i // (max_bits + 3) for i in range(max_bits + 4)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for i, bands in enumerate(combinations(masks, 3)):
        mask = sum(bands)
        signed = mask - 2**64 if mask >= 2**63 else mask
        keys.append(F.struct(F.lit(i).alias("bands"),
                             F.col("bits").bitwiseAND(F.lit(signed).cast("long")).alias("value")))
    return F.explode(F.array(*keys))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of distinct ``prints(bits, node)`` that differ in 1 to ``max_bits`` bits.

    A pair may come out once for each cell that it shares.
    """
    table = [F.bit_count(F.col("bits").bitwiseXOR(F.lit(p).cast("long"))).cast("tinyint")
             for p in _pivots()]
    rows = prints.select("node", "bits", F.array(*table).alias("far"), _cells(max_bits).alias("cell"))
    shared = rows.groupBy("cell").count().where("count > 1").select("cell")
    rows = rows.join(shared, "cell", "left_semi")
    a, b = rows.alias("a"), rows.alias("b")
    close = F.lit(True)
    for i in range(PIVOTS):
        close &= F.abs(F.col("a.far")[i] - F.col("b.far")[i]) <= max_bits
    verified = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits
    return (a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.bits") < F.col("b.bits"))
                   & close & verified)
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """The group of each document: ``doc_id, fingerprint, component_id``, a row per input row.

    Fingerprints that differ in ``max_bits`` bits or fewer are linked; ``component_id`` is
    the smallest doc_id reachable over links.  Equal fingerprints are compared once, however
    many documents share them.  Null and empty texts share fingerprint zero.  A null doc_id
    never names a group; other columns are ignored.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_key, bits, first`` for each row of ``docs``; ``first`` is the ``doc_id, bits`` that
    names the group, so that different texts under one id keep groups of their own."""
    marked = cut_lineage(fingerprint_documents(docs, shingle_words))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "bits"))
    prints = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
                         .select("bits", named.alias("node")))
    found = connected_components(near_pairs(prints.where("node is not null"), max_bits))
    groups = (prints.join(found, "node", "left")
              .select("bits", F.coalesce("component", "node").alias("first")))
    return marked.join(groups, "bits")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, one with the smallest id stays.

    Rows without an id are kept.  Different texts under one id stay if their groups differ.
    """
    kept = (_grouped(docs).where("doc_id = first.doc_id and bits = first.bits")
            .groupBy("doc_id", "bits").agg(F.min("text_key").alias("kept_key"))
            .select(F.col("doc_id").alias("kept_id"), "kept_key"))
    named = docs.where("doc_id is not null").select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    return (named.join(kept, (F.col("id") == F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi")
            .dropDuplicates(["id", "key"]).select("row.*").unionByName(docs.where("doc_id is null")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
