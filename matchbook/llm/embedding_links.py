"""Near-duplicate vectors by an exact metric range join.

Pivots partition the unit vectors: each vector's home is the cell of its nearest pivot.  If u
lives in the cell of pivot p and v in that of q, and u and v are within distance r, then by
the triangle inequality v is nearer to p than its distance to q plus 2r.  So v is also sent
to the cells of all pivots within that boundary, and each cell is joined on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import read_table, shuffle_partitions
from matchbook.llm.components import connected_components
from matchbook.session import cut_lineage

MIN_COSINE = 0.9
MAX_PIVOTS = 1024
CELL_ROWS = 32768  # home vectors that one task holds; larger cells are cut into slices
BLOCK_ROWS = 1024  # vectors compared with a cell at a time

_SENT = "cell int, slice int, visitor boolean, node long, copies long, vector binary"
_LINKED = "node long, links long, root long"


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct vectors ``node, copies, embedding`` that can link with others.

    ``node`` is the smallest id of the equal vectors and ``copies`` their number.
    """
    good = ("embedding is not null and vec_id is not null and size(embedding) > 0"
            " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
            " and exists(embedding, x -> x <> 0)")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where(good).groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))


def _normalised(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Vectors of length one; scaled by their largest component first, so none overflows."""
    out = []
    for v in batch.column("embedding").to_pylist():
        v = np.array(v, np.float64)
        v /= np.abs(v).max()
        out.append(v / math.sqrt(v @ v))
    return out


def _send(units: DataFrame, pivots: np.ndarray, reach: float, slices: list[int]) -> DataFrame:
    """Each vector as resident of its home slice and as visitor of all it may link with.

    Visitors only go to cells and slices before their own, so a pair meets once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = np.array(_normalised(batch)).reshape(batch.num_rows, -1)
            node, copies = (batch.column(c).to_numpy() for c in ("node", "copies"))
            far = np.sqrt(np.maximum(2 - 2 * unit @ pivots.T, 0))
            home = far.argmin(axis=1)
            own = node % np.array(slices)[home]
            near = far <= far[np.arange(len(home)), home][:, None] + reach + 1e-9
            for cell, parts in enumerate(slices):
                for part in range(parts):
                    stays = (home == cell) & (own == part)
                    visits = (near[:, cell] & (home > cell)) | ((home == cell) & (own > part))
                    for visitor, rows in ((False, np.flatnonzero(stays)), (True, np.flatnonzero(visits))):
                        if len(rows):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(rows), cell, np.int32)),
                                 pa.array(np.full(len(rows), part, np.int32)),
                                 pa.array([visitor] * len(rows)), pa.array(node[rows]),
                                 pa.array(copies[rows]), pa.array([unit[i].tobytes() for i in rows])],
                                ["cell", "slice", "visitor", "node", "copies", "vector"])

    return units.mapInArrow(run, _SENT)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of n places that each place reaches over the pairs a, b."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(residents: list[tuple], others: list[tuple], same: bool, min_cosine: float):
    """Links between residents and others: per node their number and a node it is joined to."""
    unit, node, copies = (np.array(c) for c in zip(*residents))
    unit2, node2, copies2 = (np.array(c) for c in zip(*others))
    close = unit2 @ unit.T >= min_cosine
    if same:  # a block of the residents themselves, against all of them
        close &= node2[:, None] != node[None, :]
    b, a = np.nonzero(close)
    if not len(a):
        return None
    everyone = np.concatenate([node, node2])
    links = np.zeros(len(everyone), np.int64)
    np.add.at(links, b + len(node), copies[a])
    if not same:
        np.add.at(links, a, copies2[b])
    root = everyone[_roots(a, b + len(node), len(everyone))]
    linked = np.zeros(len(everyone), bool)
    linked[a] = linked[b + len(node)] = True
    return pa.RecordBatch.from_arrays([pa.array(everyone[linked]), pa.array(links[linked]),
                                       pa.array(root[linked])], ["node", "links", "root"])


def _join_cells(sent: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the residents of each slice with one another and with its visitors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, residents, waiting = None, [], []

        def compared(same: bool):
            rows = residents if same else waiting
            for i in range(0, len(rows), BLOCK_ROWS):
                out = _compare(residents, rows[i:i + BLOCK_ROWS], same, min_cosine)
                if out is not None:
                    yield out

        for batch in batches:
            for cell, part, visitor, node, copies, vector in zip(*(c.to_pylist() for c in batch.columns)):
                if (cell, part) != place:
                    if residents:
                        yield from compared(same=True)
                        yield from compared(same=False)
                    place, residents, waiting = (cell, part), [], []
                row = (np.frombuffer(vector), node, copies)
                if visitor:
                    waiting.append(row)
                    if len(waiting) == BLOCK_ROWS and residents:
                        yield from compared(same=False)
                        waiting = []
                else:
                    residents.append(row)
        if residents:
            yield from compared(same=True)
            yield from compared(same=False)

    return sent.mapInArrow(run, _LINKED)


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and component of each row of ``vectors(vec_id, embedding)``.

    Returns ``vec_id, n_links, component_id, kept``.  Vectors with a cosine of ``min_cosine`` or
    more (computed in double precision) are linked; vectors that are null, zero or hold null
    or non-finite components link with nothing.  Equal vectors are compared once and counted
    as often as they occur.  Vectors of another length than most link with nothing, equal ones
    included; of lengths that are equally frequent the smaller counts.  Other columns are ignored.
    """
    units = cut_lineage(_unit_vectors(vectors))
    lengths = units.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.col("count").desc(), "length").first()
    total = usual["count"] if usual else 0
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    units = units.where(F.size("embedding") == usual["length"])
    count = min(MAX_PIVOTS, math.ceil(math.sqrt(total) / 16))
    picked = units.orderBy(F.xxhash64("node"), "node").limit(count).toArrow().to_batches()
    pivots = np.array([v for b in picked for v in _normalised(b)])
    reach = 2 * math.sqrt(2 - 2 * min_cosine)

    residents = _send(units, pivots, reach, [1] * len(pivots)).where("not visitor")
    sizes = {r["cell"]: r["count"] for r in residents.groupBy("cell").count().collect()}
    slices = [math.ceil(sizes.get(c, 1) / CELL_ROWS) for c in range(len(pivots))]
    sent = (_send(units, pivots, reach, slices)
            .repartition(max(sum(slices), shuffle_partitions(vectors.sparkSession)), "cell", "slice")
            .sortWithinPartitions("cell", "slice", "visitor"))
    linked = cut_lineage(_join_cells(sent, min_cosine))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    found = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = (units.join(links, "node", "left").join(found, "node", "left")
               .select("embedding", F.coalesce("component", "node").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("component", "vec_id")
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all near-duplicate rows of ``embeddings`` and keep one of each component."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
