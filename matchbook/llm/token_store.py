"""Token ids in binary blocks with Elias-Fano encoded document boundaries.

A block holds the ids of consecutive documents end to end.  Where each document ends is stored
in Elias-Fano form: the low bits of the offsets are packed, the high bits are written in unary,
and a select structure over the unary part finds any offset without decoding the others.  That
takes about 2 + log2(tokens / documents) bits per document instead of 64.

Blocks are rows of Parquet files, so that any store that Spark can write to holds them and a lost
task leaves no partial file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchbook.llm.batches import read_table, shuffle_partitions, slices
from matchbook.llm.word_cache import WordCache
from matchbook.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_TOKENS = 2_000_000  # a document is never cut, so a longer one has a block of its own
SELECT_STEP = 64

BLOCK = ("shard int, block int, first_token long, n_tokens long, width int, doc_ids array<long>, "
         "ids binary, low_bits int, low binary, high binary")


@dataclass
class EliasFano:
    """A rising sequence of ``count`` integers."""

    count: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count, last = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(int(last // max(count, 1)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = np.zeros((last >> low_bits) + count + 1, np.uint8)
        ones[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(ones, bitorder="little").tobytes())

    def __post_init__(self) -> None:
        """Count the ones before every ``SELECT_STEP`` bytes of the high part."""
        self._bytes = np.frombuffer(self.high, np.uint8)
        ones = np.add.reduceat(np.bitwise_count(self._bytes).astype(np.int64),
                               np.arange(0, len(self._bytes), SELECT_STEP)) if self.count else []
        self._before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int64)

    def select(self, i: int) -> int:
        """The i-th value."""
        piece = int(np.searchsorted(self._before, i, side="right")) - 1
        bits = np.unpackbits(self._bytes[piece * SELECT_STEP:(piece + 1) * SELECT_STEP], bitorder="little")
        place = piece * SELECT_STEP * 8 + int(np.flatnonzero(bits)[i - self._before[piece]])
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
        return (place - i) << self.low_bits | window >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self._bytes, bitorder="little"))[:self.count]
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")
        low = low[:self.count * self.low_bits].reshape(self.count, self.low_bits).astype(np.int64)
        return (ones - np.arange(self.count) << self.low_bits) + low @ (1 << np.arange(self.low_bits))


class WordEncoder:
    """The ids that a tokenizer gives whole texts, found word by word.

    The tokenizer never joins characters across a space, nor a letter and a punctuation mark.  So
    marks are parted from the letters before them, and a text's ids are those of its words.
    Words are encoded many at a time, parted by a sign that is a token of its own.
    """

    SIGN, TOGETHER, WORDS = "|", 1000, 1_000_000
    # ASCII marks without the apostrophe; the capital dotted I is folded to a letter and an accent.
    MARK_AFTER_LETTER = r"([^\PL\x{130}])([!-&(-/:-@\[-`{-~])"

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        (self.sign,) = self._encode([self.SIGN])[0]
        self.wide = self.tokenizer.get_vocab_size() > 0x10000
        upper, lower = self._encode(["WORD", "word"])
        self.ignores_case = upper == lower
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = WordCache(self._encode_words, self.WORDS)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each has."""
        signed = [i for i, w in enumerate(words) if self.SIGN in w]
        plain = words.copy()
        for i in signed:
            plain[i] = ""
        joined = [f" {self.SIGN} ".join([*plain[i:i + self.TOGETHER], ""])
                  for i in range(0, len(plain), self.TOGETHER)]
        ids = np.concatenate([np.array(i, np.uint32) for i in self._encode(joined)])
        cuts = np.flatnonzero(ids == self.sign)
        sizes = np.diff(cuts, prepend=-1) - 1
        ids = ids[ids != self.sign]
        if signed:
            alone = [np.array(i, np.uint32) for i in self._encode([words[i] for i in signed])]
            before = np.cumsum(sizes)[signed]
            ids = np.insert(ids, np.repeat(before, [len(a) for a in alone]), np.concatenate(alone))
            sizes[signed] = [len(a) for a in alone]
        return ids, sizes

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; null counts as empty.

        The tokenizer finds its added tokens before it looks at words, so texts that hold one go to
        it as they are.
        """
        texts = pc.fill_null(texts, "")
        special = np.zeros(len(texts), bool)
        for token in self.added:
            special |= pc.match_substring(texts, token, ignore_case=True).to_numpy(zero_copy_only=False)
        if special.any():
            ids = self.encode_plain(pc.if_else(pa.array(special), "", texts))
            for i in np.flatnonzero(special).tolist():
                ids[i] = np.array(self._encode([texts[i].as_py()])[0], np.uint32)
            return ids
        return self.encode_plain(texts)

    def encode_plain(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of texts without added tokens."""
        if self.ignores_case:  # ASCII letters only; the tokenizer folds the others
            texts = pc.ascii_lower(texts)
        texts = pc.replace_substring_regex(texts, self.MARK_AFTER_LETTER, r"\1 \2")
        return self.cache.ids(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the ids of ``docs(doc_id, text)`` in ascending order of doc_id to the folder ``path``.

    Each document is followed by ``END_ID``; a null text has only that.  A null doc_id sorts
    first; rows with equal ids are ordered by text.  Each task writes one shard of blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        kind = np.dtype("<u4" if encoder.wide else "<u2")
        block, first, held, doc_ids, size = 0, 0, [], [], 0
        for batch in slices(batches, 4096):  # few words are new in a large slice
            shard = batch.column("shard")[0].as_py()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                if held and size + len(ids) >= BLOCK_TOKENS:
                    yield _block(shard, block, first, held, doc_ids, kind)
                    block, first, held, doc_ids, size = block + 1, first + size, [], [], 0
                held.append(np.append(ids, END_ID).astype(kind))
                doc_ids.append(doc_id)
                size += len(held[-1])
        if held:
            yield _block(shard, block, first, held, doc_ids, kind)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange(shuffle_partitions(docs.sparkSession), F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .withColumn("shard", F.spark_partition_id()).mapInArrow(run, BLOCK).write.parquet(path))


def _block(shard, block, first, held, doc_ids, kind) -> pa.RecordBatch:
    ends = EliasFano.encode(np.cumsum([len(h) for h in held]))
    row = {"shard": shard, "block": block, "first_token": first, "n_tokens": sum(map(len, held)),
           "width": kind.itemsize, "doc_ids": doc_ids, "ids": np.concatenate(held).tobytes(),
           "low_bits": ends.low_bits, "low": ends.low, "high": ends.high}
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays(
        [pa.array([row[c.split()[0]]], kinds[c.split()[1]]) for c in BLOCK.split(", ")],
        [c.split()[0] for c in BLOCK.split(", ")])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of blocks: ``doc_id, start, ids`` (little-endian, 32 bits each).

    ``start`` counts the ids of all documents before it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"]).values()
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return (blocks.join(F.broadcast(shards), "shard")  # one row per task that wrote
            .select((F.col("base") + F.col("first_token")).alias("start"), "doc_ids", "width", "ids",
                    "low_bits", "low", "high")
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def find_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """``doc_id, ids`` of the documents with one id, cut out of their blocks by two offsets each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"])
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                found = [ids[ends.select(i - 1) if i else 0:ends.select(i)].astype("<u4").tobytes()
                         for i, d in enumerate(row["doc_ids"]) if d == doc_id]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * len(found), pa.int64()), pa.array(found, pa.binary())], ["doc_id", "ids"])

    return (spark.read.parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
            .select("doc_ids", "width", "ids", "low_bits", "low", "high").mapInArrow(run, "doc_id long, ids binary"))


def store_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document and read place, number and checksum back from the files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER_FILE), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
