"""Clusters of vectors around centroids, over dictionaries of subvectors.

Vectors are stored in chunks. In each chunk, neighbouring dimensions form blocks, and
a block keeps its distinct subvectors once and a code for each vector. A round
computes the distance of every distinct subvector to each centroid once and sums
these partial distances by code. Nothing is rounded, so distances are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from cardwatch.llm.storage import stored
from cardwatch.llm.vectors import as_matrix, finite_vectors, whole_numbers

#: Vectors become whole numbers: steps per unit, and the largest number of steps, whose squares still add up in 64 bits.
STEPS, MOST_STEPS = 1024, 1 << 27
#: Vectors in a chunk at most, so that codes take two bytes.
CHUNK_ROWS = 10_000
#: Two blocks become one if their distinct subvectors are at most this share of the chunk's vectors.
WORTH_JOINING = 0.25

#: A chunk besides its ids: each block's dimensions and number of subvectors, then all subvectors and all codes.
_CHUNK = "dimensions array<int>, subvectors array<int>, dictionary binary, codes binary"


@dataclass
class Clusters:
    """``assigned``: id, ``cluster`` and ``distance`` (squared) of each vector; ``clusters``: ``cluster``,
    ``centroid`` (whole numbers), ``n`` (vectors), ``cluster_inertia`` and ``inertia``."""

    assigned: DataFrame
    clusters: DataFrame


def encode_blocks(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Blocks of neighbouring dimensions: their distinct subvectors, and each row's code.

    Blocks start as single dimensions and are joined in pairs as long as their
    subvectors stay few, so that repetitive vectors take few and wide blocks.
    """
    def distinct(codes):
        _, first, own = np.unique(codes, return_index=True, return_inverse=True)
        return first, own.reshape(-1)

    blocks = [(i, i + 1, *distinct(x[:, i])) for i in range(x.shape[1])]
    joined = True
    while joined:
        joined, before, blocks = False, blocks, []
        while before:
            a = before.pop(0)
            if before:
                b = before[0]
                first, own = distinct(a[3].astype(np.int64) * len(b[2]) + b[3])
                if len(first) <= WORTH_JOINING * len(x):
                    before.pop(0)
                    a, joined = (a[0], b[1], first, own), True
            blocks.append(a)
    return [(x[first, start:end], own) for start, end, first, own in blocks]


def _encoded(rows: DataFrame) -> DataFrame:
    """A row for each chunk of ``rows`` (``id`` and whole-number vectors ``x``)."""
    ids = T.StructField("ids", T.ArrayType(rows.schema["id"].dataType))
    schema = T.StructType([ids, *T.StructType.fromDDL(_CHUNK).fields])

    def chunks(batches):
        for batch in batches:
            for part in (batch.slice(i, CHUNK_ROWS) for i in range(0, len(batch), CHUNK_ROWS)):
                blocks = encode_blocks(as_matrix(part.column(1)))
                joined = lambda arrays, kind: pa.array([np.concatenate([a.ravel() for a in arrays]).astype(kind).tobytes()], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0)),
                     pa.array([[entries.shape[1] for entries, _ in blocks]], pa.list_(pa.int32())),
                     pa.array([[len(entries) for entries, _ in blocks]], pa.list_(pa.int32())),
                     joined([entries for entries, _ in blocks], np.int32), joined([codes for _, codes in blocks], np.uint16)],
                    schema.names)

    return rows.mapInArrow(chunks, schema)


def _decoded(batch: pa.RecordBatch):
    """Each chunk's ids and blocks, as :func:`encode_blocks` made them."""
    for i in range(len(batch)):
        ids, dimensions, subvectors, dictionary, codes = (batch.column(c)[i] for c in range(5))
        dictionary = np.frombuffer(dictionary.as_buffer(), dtype=np.int32).astype(np.int64)
        codes = np.frombuffer(codes.as_buffer(), dtype=np.uint16).reshape(len(dimensions), -1)
        blocks, at = [], 0
        for width, count, own in zip(dimensions.as_py(), subvectors.as_py(), codes):
            blocks.append((dictionary[at:at + width * count].reshape(count, width), own))
            at += width * count
        yield ids.values, blocks


def nearest_centroids(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (the first, if tied) and its squared distance."""
    total, at = 0, 0
    for entries, codes in blocks:
        own = centroids[:, at:at + entries.shape[1]]
        partial = sum((entries[:, i, None] - own[None, :, i]) ** 2 for i in range(entries.shape[1]))
        total = total + partial[codes]
        at += entries.shape[1]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(nearest)), nearest]


def _assign(chunks: DataFrame, centroids: np.ndarray) -> tuple[list[int], np.ndarray, list[int]]:
    """Per centroid: its vectors, their sums per dimension and the sum of their distances."""
    shared = chunks.sparkSession.sparkContext.broadcast(centroids)
    k, size = centroids.shape

    def partial(batches):
        totals = np.zeros((k, size + 2), dtype=np.int64)
        for batch in batches:
            for _, blocks in _decoded(batch):
                nearest, distance = nearest_centroids(blocks, shared.value)
                at = 0
                for entries, codes in blocks:
                    rows = np.bincount(codes.astype(np.int64) * k + nearest, minlength=len(entries) * k).reshape(-1, k)
                    totals[:, at:at + entries.shape[1]] += rows.T @ entries
                    at += entries.shape[1]
                totals[:, size] += np.bincount(nearest, minlength=k)
                np.add.at(totals[:, size + 1], nearest, distance)
        cluster, what = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(what), pa.array(totals[cluster, what])], ["cluster", "what", "part"])

    totals = [[0] * (size + 2) for _ in range(k)]
    parts = chunks.mapInArrow(partial, "cluster long, what long, part long").groupBy("cluster", "what")
    for cluster, what, total in parts.agg(F.sum("part")).collect():
        totals[cluster][what] = total
    return [t[size] for t in totals], [t[:size] for t in totals], [t[size + 1] for t in totals]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Cluster vectors around ``k`` centroids in a fixed number of rounds.

    Components become whole numbers of 1/1024, rounded down (beyond 2**27 steps they
    count as that). The first centroids are the vectors whose ids have the lowest
    hashes with ``seed``; then each round moves every centroid to the mean of its
    vectors, rounded down, unless it has none. Ties go to the lower cluster number.

    Only vectors of ``dimensions`` entries take part, without null, NaN or infinite
    ones. With fewer vectors than ``k`` there are fewer clusters, with none no rows.
    Rows that repeat an id or a vector stay apart. Other columns are ignored.
    """
    rows = finite_vectors(vectors, id_col, vector_col).where(F.size("vector") == dimensions)
    rows = rows.select("id", whole_numbers(F.col("vector"), STEPS, MOST_STEPS).alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "x").limit(k).select("x").collect()
    centroids = np.array([r["x"] for r in first], dtype=np.int64).reshape(-1, dimensions)

    chunks, counts, inertia = stored(_encoded(rows)), [], []
    if len(centroids):
        for _ in range(rounds):
            counts, sums, _ = _assign(chunks, centroids)
            means = [[total // n for total in own] if n else list(before) for n, own, before in zip(counts, sums, centroids)]
            centroids = np.array(means, dtype=np.int64)
        counts, _, inertia = _assign(chunks, centroids)
    clusters = vectors.sparkSession.createDataFrame(
        [(i, [int(v) for v in centroid], counts[i], inertia[i], sum(inertia)) for i, centroid in enumerate(centroids)],
        "cluster int, centroid array<long>, n long, cluster_inertia long, inertia long")
    return Clusters(_nearest(chunks, centroids, T.StructField(id_col, vectors.schema[id_col].dataType)), clusters)


def _nearest(chunks: DataFrame, centroids: np.ndarray, id_field: T.StructField) -> DataFrame:
    shared = chunks.sparkSession.sparkContext.broadcast(centroids)
    schema = T.StructType([id_field, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def assign(batches):
        for batch in batches:
            for ids, blocks in _decoded(batch):
                nearest, distance = nearest_centroids(blocks, shared.value)
                yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], schema.names)

    return chunks.mapInArrow(assign, schema)
