"""Remove passages that an earlier document already holds, by sorting suffix buckets.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts in a document with
a smaller id.  The work has three steps, none of which sees more than a share of the data:

1. Each document is cut down to anchors: the least q-gram hash of every ``LENGTH`` bytes.
   Equal strings have equal anchors, so only suffixes near shared anchors matter.  An anchor
   whose whole surroundings stand in an earlier document settles all strings around it.
2. Where surroundings differ, the suffixes within them are sorted by bucket-pointer
   refinement: buckets of equal 8-grams are split by the bucket of the suffix 8 bytes later,
   the new buckets are used for the next, longer step, and so on up to ``LENGTH`` bytes.
   Surroundings that are too many for that in one task are compared one offset at a time.
3. The findings are joined to the documents and the covered bytes are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchbook.llm.batches import (read_table, release_shuffle_files, shuffle_partitions,
                                   slices)
from matchbook.llm.rolling_hash import (gram_hashes, prefix_sums, scramble, substring_hashes,
                                        window_minima)
from matchbook.session import cut_lineage

LENGTH = 50
GRAM = 20
BUCKETS_PER_PARTITION = 4  # a task holds one bucket at a time
BUCKET_BYTES = 4 << 20  # of text, for each bucket at most on average
REFINED_BYTES = 4 << 20  # of surroundings; refining takes about 80 times as much memory
REACH = LENGTH - GRAM  # bytes on either side of an anchor that a string with it can cover

_BUCKETS = "bucket int, keys binary, contexts binary, docs binary, starts binary, texts binary"
_FOUND = "doc_id long, text_key int, settled array<int>, open array<int>, open_keys array<long>"


def _anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, q-gram hashes and hashes of the surroundings of a text's anchors."""
    prefix = prefix_sums(np.frombuffer(text, np.uint8))
    grams = gram_hashes(prefix, GRAM)
    at = window_minima(grams, REACH + 1)
    lo, hi = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(text))
    around = substring_hashes(prefix, lo, hi) ^ scramble((at - lo).astype(np.uint64))
    return at, grams[at], around


def _bytes(a: np.ndarray) -> bytes:
    """An integer array by byte planes, which compress well where upper bytes repeat."""
    return np.ascontiguousarray(a.view(np.uint8).reshape(len(a), -1).T).tobytes()


def _array(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts keys of one bucket together, and where each bucket starts."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _find_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """The anchors of all documents, dealt into buckets by q-gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            found, ids = [], []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode("utf-8", "surrogatepass")
                if len(data) >= LENGTH:
                    found.append(_anchors(data))
                    ids.append((doc_id, key))
            if not found:
                continue
            starts, keys, around = (np.concatenate(c) for c in zip(*found))
            row = np.repeat(np.arange(len(ids), dtype=np.int32), [len(f[0]) for f in found])
            names = np.array(ids, np.int64)
            order, edges = _dealt(keys, buckets)
            rows = []
            for b in range(buckets):
                o = order[edges[b]:edges[b + 1]]
                if len(o):
                    rows.append((b, _bytes((keys[o] >> np.uint64(32)).astype(np.uint32)),
                                 _bytes(around[o]), _bytes(names[row[o], 0]),
                                 _bytes(starts[o].astype(np.int32)),
                                 _bytes(names[row[o], 1].astype(np.int32))))
            yield _rows(rows)

    return docs.select("doc_id", "text_key", "text").mapInArrow(run, _BUCKETS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _BUCKETS.split(", ")]
    kinds = [pa.int32()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([_array(x, kind) for x in table.column(column).to_pylist()])


def _new(*sorted_columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    out = np.ones(len(sorted_columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return out


def _settle(table: pa.Table) -> pa.Table:
    """Compare the anchors of one bucket of q-grams.

    An anchor whose surroundings also stand in a document with a smaller id is settled.
    Otherwise it stays open if documents share its q-gram with other surroundings.
    """
    key, around = _joined(table, "keys", np.uint32), _joined(table, "contexts", np.uint64)
    doc, text_key = _joined(table, "docs", np.int64), _joined(table, "texts", np.int32)
    start = _joined(table, "starts", np.int32)
    order = np.lexsort((doc, around, key))
    key, around, doc, text_key, start = (a[order] for a in (key, around, doc, text_key, start))
    new_key, new_around = _new(key), _new(key, around)
    first_doc = doc[new_around][np.cumsum(new_around) - 1]
    settled = doc > first_doc
    keys_at = np.flatnonzero(new_key)
    of_key = np.cumsum(new_key) - 1
    several = np.add.reduceat(new_around.astype(np.int32), keys_at) > 1
    shared = np.minimum.reduceat(doc, keys_at) < np.maximum.reduceat(doc, keys_at)
    is_open = (several & shared)[of_key] & ~settled
    bucket = table.column("bucket")[0].as_py()
    name = (key.astype(np.int64) << 16) ^ bucket
    return _by_document(doc, text_key, start, settled, is_open, name)


def _by_document(doc, text_key, start, settled, is_open, name) -> pa.Table:
    """One row per document with its settled and open positions."""
    keep = np.flatnonzero(settled | is_open)
    keep = keep[np.lexsort((start[keep], text_key[keep], doc[keep]))]
    rows = np.flatnonzero(_new(doc[keep], text_key[keep])) if len(keep) else keep

    def lists(mask: np.ndarray, values: np.ndarray) -> pa.Array:
        before = np.concatenate([[0], np.cumsum(mask[keep])])
        offsets = before[np.concatenate([rows, [len(keep)]])].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[keep][mask[keep]]))

    return pa.Table.from_arrays(
        [pa.array(doc[keep][rows]), pa.array(text_key[keep][rows]), lists(settled, start),
         lists(is_open, start), lists(is_open, name)],
        ["doc_id", "text_key", "settled", "open", "open_keys"])


def _cut_surroundings(docs: DataFrame, buckets: int) -> DataFrame:
    """The bytes around open anchors, dealt into buckets by q-gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            pieces, keys, ids, starts, anchors = [], [], [], [], []
            for doc_id, key, text, open_, names in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode("utf-8", "surrogatepass")
                for at, name in zip(open_, names):
                    lo = max(at - REACH, 0)
                    pieces.append(data[lo:at + LENGTH])
                    keys.append(name)
                    ids.append((doc_id, key))
                    starts.append(lo)
                    anchors.append(at - lo)
            if not pieces:
                continue
            names, ids = np.array(keys, np.int64), np.array(ids, np.int64)
            begin = np.array(starts, np.int32)
            # Length of the surroundings, then where the anchor is in them.
            shape = np.array([len(p) for p in pieces], np.uint16) | np.array(anchors, np.uint16) << 8
            order, edges = _dealt(scramble(names.astype(np.uint64)), buckets)
            rows = []
            for b in range(buckets):
                o = order[edges[b]:edges[b + 1]]
                if len(o):
                    rows.append((b, b"".join([pieces[i] for i in o.tolist()]), _bytes(shape[o]),
                                 _bytes(ids[o, 0]), _bytes(begin[o]),
                                 _bytes(ids[o, 1].astype(np.int32))))
            yield _rows(rows)

    return docs.select("doc_id", "text_key", "text", "open", "open_keys").mapInArrow(run, _BUCKETS)


def sort_into_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """A number for each start in ``data`` that is equal for equal strings of ``length`` bytes.

    Buckets of equal 8-grams are refined by the bucket of a later offset: two suffixes that
    agree on m bytes and whose suffixes m bytes later agree on m bytes agree on 2m.  Each
    step reuses the buckets of the last one.  ``length`` is at least 8.
    """
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    first = np.zeros(len(data), np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i:i + len(data)]
    bucket, depth = np.unique(first, return_inverse=True)[1].astype(np.uint64), 8
    while depth < length:
        step = min(depth, length - depth)
        later = np.concatenate([bucket[step:], np.zeros(step, np.uint64)])
        bucket = np.unique((bucket << np.uint64(32)) | later, return_inverse=True)[1]
        bucket, depth = bucket.astype(np.uint64), depth + step
    return bucket


def _refine(table: pa.Table) -> pa.Table:
    """Strings of ``LENGTH`` bytes in one bucket of surroundings that an earlier document holds."""
    data = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8)
    shape = _joined(table, "contexts", np.uint16)
    size, anchor = (shape & 255).astype(np.int64), (shape >> 8).astype(np.int64)
    doc, text_key = _joined(table, "docs", np.int64), _joined(table, "texts", np.int32)
    begin = _joined(table, "starts", np.int32)
    if len(data) > REFINED_BYTES:
        return pa.concat_tables(_compare_offsets(data, size, anchor, doc, text_key, begin))
    piece = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
    whole = np.flatnonzero(offset + LENGTH <= size[piece])
    bucket = sort_into_buckets(data, LENGTH)[whole]
    owner = np.full(int(bucket.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, bucket.astype(np.int64), doc[piece[whole]])
    late = whole[owner[bucket.astype(np.int64)] < doc[piece[whole]]]
    doc, text_key = doc[piece[late]], text_key[piece[late]]
    start = (begin[piece[late]] + offset[late]).astype(np.int32)
    everywhere = np.ones(len(late), bool)
    return _by_document(doc, text_key, start, everywhere, ~everywhere, np.zeros(len(late), np.int64))


def _compare_offsets(data, size, anchor, doc, text_key, begin) -> Iterator[pa.Table]:
    """What ``_refine`` finds, with few bytes of memory for each of the surroundings.

    Equal strings have their least q-gram at the same offset, so strings with the anchor at
    different offsets need no comparison.
    """
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))  # the 8 bytes from each start on
    first = np.cumsum(size) - size
    for offset in range(REACH + 1):
        piece = np.flatnonzero((anchor >= offset) & (anchor - offset + LENGTH <= size))
        if not len(piece):
            continue
        start = (first + anchor - offset)[piece]
        text = [words[start + i] for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
        order = np.lexsort((doc[piece], *text))
        new = _new(*[word[order] for word in text])
        piece = piece[order]
        late = piece[doc[piece] > doc[piece][new][np.cumsum(new) - 1]]
        everywhere = np.ones(len(late), bool)
        yield _by_document(doc[late], text_key[late], (begin + anchor - offset)[late].astype(np.int32),
                           everywhere, ~everywhere, np.zeros(len(late), np.int64))


def _spans(n: int, settled: list[int], strings: list[int]) -> np.ndarray:
    """Maximal covered runs of a text of n bytes, as rows of start and end."""
    lo = np.concatenate([np.array(settled, np.int64) - REACH, np.array(strings, np.int64)])
    hi = np.concatenate([np.array(settled, np.int64), np.array(strings, np.int64)]) + LENGTH
    change = (np.bincount(np.maximum(lo, 0), minlength=n + 1)
              - np.bincount(np.minimum(hi, n), minlength=n + 1))
    edge = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
    return np.stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)], axis=1)


def find_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Add what earlier documents already hold to each row of ``docs``.

    Returns ``row`` (all input columns), ``n_bytes``, ``spans`` (maximal removed byte ranges)
    and ``kept`` (the remaining bytes; with ``as_text`` a string, in which a character that was
    cut in two goes as a whole).  A null text is empty.  Rows without an id neither
    lose bytes nor count as earlier; rows that repeat an id never shorten one another.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession), n_bytes // BUCKET_BYTES)
    doc_id, text_key = F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("text_key")
    keyed = docs.select(F.struct("*").alias("row"), doc_id, text_key)
    named = docs.select(doc_id, text_key, text.alias("text")).where("doc_id is not null")
    found = cut_lineage(_find_anchors(named, buckets).groupBy("bucket").applyInArrow(_settle, _FOUND))
    release_shuffle_files(docs.sparkSession)

    def gathered(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("doc_id", "text_key").agg(
            *[F.flatten(F.collect_list(c)).alias(c) for c in columns])

    unsettled = gathered(found.where("size(open) > 0"), "open", "open_keys")
    refined = cut_lineage(
        _cut_surroundings(named.join(unsettled, ["doc_id", "text_key"]), buckets)
        .groupBy("bucket").applyInArrow(_refine, _FOUND))
    release_shuffle_files(docs.sparkSession)
    none = F.array().cast("array<int>")
    covered = gathered(
        found.where("size(settled) > 0").select("doc_id", "text_key", "settled", none.alias("strings"))
        .unionByName(refined.select("doc_id", "text_key", none.alias("settled"),
                                    F.col("settled").alias("strings"))), "settled", "strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, spans, kept = [], [], []
            for t, settled, strings in zip(batch.column("row").field("text").to_pylist(),
                                           *(batch.column(c).to_pylist() for c in ("settled", "strings"))):
                data = (t or "").encode("utf-8", "surrogatepass")
                gone = _spans(len(data), settled or [], strings or []).tolist()
                edges = [0, *(e for span in gone for e in span), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(spans, span),
                 pa.array([k.decode("utf-8", "ignore") for k in kept] if as_text else kept,
                          pa.string() if as_text else pa.binary())],
                ["row", "n_bytes", "spans", "kept"])

    added = StructType.fromDDL("n_bytes long, spans array<struct<start: long, end: long>>, "
                               f"kept {'string' if as_text else 'binary'}")
    schema = StructType(keyed.select("row").schema.fields + added.fields)
    return (keyed.join(covered, ["doc_id", "text_key"], "left")
            .select("row", "settled", "strings").mapInArrow(cut, schema))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages that earlier documents hold, in the same columns.

    A text that held nothing else becomes empty; a null text stays null.
    """
    text = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    changed = find_repeats(docs, as_text=True).withColumn("row", F.col("row").withField("text", text))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn(
            "row", F.col("row").withField("n_chars", F.length("row.text").cast(kind)))
    return changed.select("row.*")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    found = find_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row.doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
