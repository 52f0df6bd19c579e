"""Find the largest inner products of query vectors with all vectors, exactly.

Vectors are kept in chunks by descending length, because ``q . v <= |q| |v|``.  Each query first
meets the longest vectors of all; its k-th best score there decides which chunks can still hold
something better, and the query is sent to those alone.  Inside a chunk, vectors are turned by the
singular vectors of the longest ones, which moves most of their length into the first
coordinates.  After these the Cauchy-Schwarz inequality bounds what the others can add, and only
vectors that may still reach the k-th best score are multiplied out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table, shuffle_partitions
from matchbook.session import cut_lineage

TOP = 5
SCALE = 256
QUERY_STEP = 50
HEAD_ROWS = 2048  # longest vectors, which every query meets first
CHUNK_ROWS = 32768  # vectors that one task holds
BLOCK_ROWS = 1024  # queries and vectors multiplied at a time
BANDS_PER_OCTAVE = 4  # of lengths, which the chunks are cut from
EXACT = 2.0**53  # whole numbers below this are exact in double precision

_FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector, length`` with components ``floor(scale * x)``, for usable rows."""
    good = ("vec_id is not null and embedding is not null"
            " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding")).where(good))
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return rows.select("vec_id", whole.alias("vector")).withColumn("length", length)


def _matrix(vectors: list[list[float]], size: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, clipped to 64 bits."""
    longest = [np.sqrt((m * m).sum(axis=1)).max(initial=0) for m in (a, b)]
    if longest[0] * longest[1] < EXACT:  # then no partial sum is larger
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m.tolist()], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -2**63, 2**63 - 1).astype(np.int64)


class TopScores:
    """The k best scores so far of a block of queries, equal ones by smaller id."""

    def __init__(self, queries: np.ndarray, k: int, least: np.ndarray) -> None:
        self.queries, self.k, self.least = queries, k, least.copy()
        self.rows, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer the scores of the queries ``rows`` with the vectors ``ids``."""
        good = (scores >= self.least[rows][:, None]) & (ids != self.queries[rows][:, None])
        r, c = np.nonzero(good)
        rows, ids, scores = (np.concatenate(x) for x in (
            (self.rows, rows[r]), (self.ids, ids[c]), (self.scores, scores[r, c])))
        order = np.lexsort((ids, ~scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        keep = place < self.k
        self.rows, self.ids, self.scores = rows[keep], ids[keep], scores[keep]
        full = place == self.k - 1
        self.least[rows[full]] = np.maximum(self.least[rows[full]], scores[full])

    def found(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.queries[self.rows]), pa.array(self.ids), pa.array(self.scores)],
            ["query_id", "vec_id", "score"])


class Chunk:
    """Vectors of similar length, longest first, with their rotated leading coordinates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int) -> None:
        length = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.lexsort((ids, -length))
        ids, vectors, length = ids[order], vectors[order], length[order]
        # Of equal vectors only the k smallest ids, and one more for a query among them, can win.
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by_copy = np.lexsort((ids, same.ravel()))
        grouped = same.ravel()[by_copy]
        place = np.arange(len(ids)) - np.searchsorted(grouped, grouped)
        keep = np.sort(by_copy[place <= k])
        self.ids, self.vectors, self.length = ids[keep], vectors[keep], length[keep]
        self.lead, self.rest = rotate(self.vectors, self.length, turn)

    def search(self, top: TopScores, queries: np.ndarray, turn: np.ndarray) -> None:
        length = np.sqrt((queries * queries).sum(axis=1))
        lead, rest = rotate(queries, length, turn)
        for i in range(0, len(self.ids), BLOCK_ROWS):
            block = slice(i, i + BLOCK_ROWS)
            slack = 1e-9 * length * self.length[i] + 1
            rows = np.flatnonzero(length * self.length[i] + slack >= top.least)
            if not len(rows):
                return
            bound = lead[rows] @ self.lead[block].T + rest[rows, None] * self.rest[block]
            near = bound + slack[rows, None] >= top.least[rows, None]
            some, any_row = near.any(axis=0), near.any(axis=1)
            if some.any():
                rows = rows[any_row]
                top.add(rows, self.ids[block][some], _products(queries[rows], self.vectors[block][some]))


def rotate(vectors: np.ndarray, length: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading coordinates after a rotation, and the length of what the others hold."""
    lead = vectors @ turn
    return lead, np.sqrt(np.maximum(length ** 2 - (lead * lead).sum(axis=1), 0) + 1e-9 * length ** 2)


def _unpack(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    return batch.column("vec_id").to_numpy(), _matrix(batch.column("vector").to_pylist(), size)


def _first_bounds(queries: DataFrame, head: Chunk, turn: np.ndarray, size: int, k: int) -> DataFrame:
    """``vec_id, vector, length, least``: each query with its k-th best score in the head."""
    shared = queries.sparkSession.sparkContext.broadcast((head, turn))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, turn = shared.value
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(i, BLOCK_ROWS)
                ids, vectors = _unpack(block, size)
                top = TopScores(ids, k, np.full(len(ids), -2**63))
                head.search(top, vectors, turn)
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(top.least)],
                                                 ["vec_id", "vector", "length", "least"])

    return queries.mapInArrow(run, "vec_id long, vector array<double>, length double, least long")


def _search_chunks(sent: DataFrame, turn: np.ndarray, size: int, k: int) -> DataFrame:
    """The best scores of each query within each chunk; a chunk's vectors come before its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, vectors, chunk = None, [], [], None
        for batch in batches:
            key = batch.column("chunk").to_numpy() * 2 + batch.column("visits").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if key[a] // 2 != place:
                    place, ids, vectors, chunk = key[a] // 2, [], [], None
                for i in range(a, b, BLOCK_ROWS):
                    block = batch.slice(i, min(BLOCK_ROWS, b - i))
                    new = _unpack(block, size)
                    if not key[a] % 2:
                        ids.append(new[0])
                        vectors.append(new[1])
                        continue
                    if chunk is None and ids:
                        chunk = Chunk(np.concatenate(ids), np.concatenate(vectors), turn, k)
                        ids, vectors = [], []
                    if chunk is not None:
                        top = TopScores(new[0], k, block.column("least").to_numpy())
                        chunk.search(top, new[1], turn)
                        yield top.found()

    return sent.mapInArrow(run, _FOUND)


def search(vectors: DataFrame, is_query: str = f"vec_id % {QUERY_STEP} = 0", k: int = TOP,
           scale: int = SCALE) -> DataFrame:
    """The k largest inner products of each query with all other vectors.

    ``vectors(vec_id, embedding)`` become whole numbers ``floor(scale * x)``; queries are the rows
    where ``is_query`` holds.  Returns ``query_id, rank, vec_id, score``, equal scores by smaller
    ``vec_id``, and fewer than k rows only if there are fewer vectors.  Vectors without an id, and
    those that are null or hold null or non-finite components, take no part.  Rows that repeat id
    and vector count once, and no vector with a query's id answers it.  Shorter vectors are
    filled up with zeros, and scores are clipped to 64 bits.
    """
    spark = vectors.sparkSession
    whole = cut_lineage(whole_vectors(vectors, scale).dropDuplicates(["vec_id", "vector"]))
    band = F.when(F.col("length") > 0, F.floor(F.log2("length") * BANDS_PER_OCTAVE)).otherwise(-1).cast("int")
    banded = whole.withColumn("band", band)
    bands = (banded.groupBy("band").agg(F.count("*").alias("rows"), F.max("length").alias("longest"),
                                        F.max(F.size("vector")).alias("size")).collect())  # a row per band
    if not bands:
        return _ranked(spark.createDataFrame([], _FOUND), k)
    size = max(1, *(b["size"] for b in bands))
    head = whole.orderBy(F.desc("length"), "vec_id").limit(HEAD_ROWS).toArrow().combine_chunks()
    ids, longest = _unpack(head.to_batches()[0], size)
    turn = np.linalg.svd(longest, full_matrices=False)[2][:max(size // 4, 1)].T
    queries = cut_lineage(_first_bounds(whole.where(is_query), Chunk(ids, longest, turn, k), turn, size, k))

    slices = {b["band"]: math.ceil(b["rows"] / CHUNK_ROWS) for b in bands}
    first, total = {}, 0
    for b in sorted(slices):
        first[b], total = total, total + slices[b]
    table = spark.createDataFrame([(b, first[b], slices[b]) for b in slices], "band int, first int, slices int")
    chunk = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("slices"))).cast("int")
    stay = (banded.join(F.broadcast(table), "band")  # a row per band of lengths
            .select(chunk.alias("chunk"), F.lit(False).alias("visits"), "vec_id", "vector",
                    F.lit(0).cast("long").alias("least")))
    lengths = F.array(*[F.struct(F.lit(b["longest"]).alias("longest"), F.lit(first[b["band"]]).alias("first"),
                                 F.lit(first[b["band"]] + slices[b["band"]] - 1).alias("last")) for b in bands])
    near = F.filter(lengths, lambda b: F.col("length") * b["longest"] * (1 + 1e-9) + 1 >= F.col("least"))
    visit = queries.select(
        F.explode(F.flatten(F.transform(near, lambda b: F.sequence(b["first"], b["last"])))).alias("chunk"),
        F.lit(True).alias("visits"), "vec_id", "vector", "least")
    sent = (stay.unionByName(visit).repartition(max(total, shuffle_partitions(spark)), "chunk")
            .sortWithinPartitions("chunk", "visits"))
    return _ranked(_search_chunks(sent, turn, size, k), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth row of ``embeddings`` among all rows."""
    return search(read_table(spark, data_dir, "embeddings"))
