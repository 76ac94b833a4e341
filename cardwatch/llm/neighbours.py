"""Nearest neighbours by cosine, from a forest of random-projection trees.

Each tree halves the space again and again, by hyperplanes between two random
vectors. The trees are grown on a bounded sample, then every vector is put into
one leaf of each tree. A query walks all trees through one priority queue, which
always opens the branch that lies closest to the query, until the open leaves hold
enough vectors, a share of the table that falls as it grows. Those vectors are ranked
by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from cardwatch.llm.storage import stored

TREES = 12
#: Vectors of the sample that a leaf holds at least.
LEAF_SAMPLE = 10
#: Vectors that the trees are grown on (those with the lowest hash of their id).
SAMPLE = 20_000
#: A query is compared with a share of all vectors that falls as they grow in number: SHARE * n ** GROWTH of n.
SHARE, GROWTH = 6, 0.8
#: Trees are as deep as it takes for about so many leaves to hold them, whatever the table's size.
OPENED = 200
#: Distinct vectors that a query is compared with at least, for each neighbour wanted; if there are fewer, with all.
COMPARED = 10
#: Vectors of one leaf that a task compares with the leaf's queries.
BLOCK_ROWS = 20_000


@dataclass
class Forest:
    """Per tree, the ``2**depth - 1`` hyperplanes in heap order."""

    normals: np.ndarray
    offsets: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf (0 to ``2**depth - 1``) of each vector in each tree."""
        found = np.empty((len(vectors), len(self.normals)), dtype=np.int32)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            sides = vectors @ normals.T > offsets
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + sides[np.arange(len(vectors)), node]
            found[:, tree] = node - len(offsets)
        return found

    def opened(self, vector: np.ndarray, held: list[list[int]], wanted: int, least: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs closest to a query, over all trees: until they hold ``wanted`` vectors,
        and those of one tree, which share none, hold ``least``.

        ``held`` has the number of vectors in each leaf of each tree.
        """
        margins = self.normals @ vector - self.offsets
        inner = margins.shape[1]
        queue, found = [(0.0, tree, 0) for tree in range(len(margins))], []
        distinct = [0] * len(margins)
        while queue and (sum(distinct) < wanted or max(distinct) < least):
            far, tree, node = heappop(queue)
            if node >= inner:
                if held[tree][node - inner]:
                    found.append((tree, node - inner))
                    distinct[tree] += held[tree][node - inner]
                continue
            margin = margins[tree, node]
            near = 2 * node + 1 + int(margin > 0)
            heappush(queue, (far, tree, near))
            heappush(queue, (max(far, abs(margin)), tree, 4 * node + 3 - near))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_compared(count: int) -> int:
    """How many of ``count`` vectors a query is compared with; those in leaves of several trees count for each."""
    return int(SHARE * count ** GROWTH) + 1


def grow_forest(sample: np.ndarray, count: int, seed: int = 7) -> Forest:
    """Grow trees for ``count`` unit vectors on a sample of them; each hyperplane leaves half of a
    node's vectors on either side."""
    random = np.random.default_rng(seed)
    depth = max(1, int(np.log2(max(min(OPENED * count / vectors_compared(count), len(sample) / LEAF_SAMPLE), 1)) + 0.5))
    inner = (1 << depth) - 1
    normals, offsets = np.zeros((TREES, inner, sample.shape[1])), np.zeros((TREES, inner))
    for tree in range(TREES):
        held = {0: np.arange(len(sample))}
        for node in range(inner):
            own = held.pop(node)
            ends = sample[random.choice(own if len(own) > 1 else np.arange(len(sample)), 2)]
            normal = ends[0] - ends[1]
            if not normal.any():
                normal = random.standard_normal(sample.shape[1])
            normals[tree, node] = normal / np.linalg.norm(normal)
            along = sample[own] @ normals[tree, node]
            offsets[tree, node] = np.median(along) if len(own) else 0
            held[2 * node + 1], held[2 * node + 2] = own[along <= offsets[tree, node]], own[along > offsets[tree, node]]
    return Forest(normals, offsets, depth)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` (a column) holds.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (cosine in
    double precision), ties by smaller id; fewer rows if there are fewer others.
    Vectors that are null, empty, zero or hold a null, infinite or NaN component
    take no part, nor do null ids or vectors of another length than the most
    common one. Equal vectors are searched once. Other columns are ignored.
    """
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asked"))
              .where(F.col("id").isNotNull() & F.forall("vector", component) & F.exists("vector", lambda x: x != 0)))
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], _result_schema(vectors, id_col))
    usable = usable.where(F.size("vector") == size["size"])

    # A vector that many rows share is one node with its k + 1 smallest ids: enough for any query's k others.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = stored(usable.withColumn("nth", nth).where(F.col("nth") <= k + 1)
                   .groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")))
    asked = stored(usable.where("asked").select("vector", "id").join(nodes.select("vector", "node"), "vector").select("node", "id"))

    sample = np.array([r["vector"] for r in nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toLocalIterator()])
    count = nodes.count()
    forest = vectors.sparkSession.sparkContext.broadcast(grow_forest(_unit(sample), count))
    placed, leaves = stored(_in_leaves(nodes.select("node", "vector"), forest)), 1 << forest.value.depth
    held = [[0] * leaves for _ in range(TREES)]
    for leaf, size in placed.groupBy("leaf").count().collect():
        held[leaf // leaves][leaf % leaves] = size
    budget = (vectors_compared(count), COMPARED * (k + 1))
    queries = _in_leaves(nodes.join(asked.select("node").distinct(), "node").select("node", "vector"), forest, held, budget)

    blocks = F.broadcast(placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    rows = placed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).drop("blocks")
    queries = queries.join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    node_type = nodes.schema["node"].dataType
    pairs = T.StructType([T.StructField("query", node_type), T.StructField("node", node_type), T.StructField("score", T.DoubleType())])
    found = (queries.groupBy("leaf", "block").cogroup(rows.groupBy("leaf", "block"))
             .applyInArrow(lambda q, r: _nearest_in_leaf(q, r, k + 1), pairs))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    nearest = (found.groupBy("query", "node").agg(F.max("score").alias("score"))
               .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1))
    others = nearest.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("other"))
    first = others.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "other"))).where(F.col("nth") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("nth"))
    return (first.join(asked.select(F.col("node").alias("query"), F.col("id").alias("query_id")), "query")
            .where("query_id <> other").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("other").alias(id_col), "score"))


def _result_schema(vectors: DataFrame, id_col: str) -> T.StructType:
    kind = vectors.schema[id_col].dataType
    return T.StructType([T.StructField("query_id", kind), T.StructField("rank", T.IntegerType()),
                         T.StructField(id_col, kind), T.StructField("score", T.DoubleType())])


def _matrix(column) -> np.ndarray:
    chunks = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunks.flatten().to_numpy(zero_copy_only=False).reshape(len(chunks), -1)


def _in_leaves(nodes: DataFrame, forest, held: list[list[int]] | None = None, budget: tuple[int, int] = (0, 0)) -> DataFrame:
    """Rows of ``nodes`` once per leaf: the leaves they lie in, or with ``held`` the leaves to search for them."""
    def rows(batches):
        depth = forest.value.depth
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                units = _unit(_matrix(part.column(1)))
                if held is None:
                    leaves = list(forest.value.leaves(units) + (np.arange(TREES) << depth))
                else:
                    leaves = [[tree << depth | leaf for tree, leaf in forest.value.opened(u, held, *budget)] for u in units]
                take = pa.array(np.repeat(np.arange(len(part)), [len(own) for own in leaves]))
                yield pa.RecordBatch.from_arrays([part.column(0).take(take), part.column(1).take(take), pa.array(np.concatenate(leaves).astype(np.int32))],
                                                 ["node", "vector", "leaf"])

    return nodes.mapInArrow(rows, T.StructType([*nodes.schema.fields, T.StructField("leaf", T.IntegerType())]))


def _nearest_in_leaf(queries: pa.Table, rows: pa.Table, most: int) -> pa.Table:
    """The ``most`` rows of a leaf nearest to each of its queries, ties by smaller node."""
    if not len(queries) or not len(rows):
        return pa.table({"query": queries.column("node").slice(0, 0), "node": queries.column("node").slice(0, 0), "score": pa.array([], pa.float64())})
    rows = rows.sort_by("node")
    asked, held = _matrix(queries.column("vector")), _matrix(rows.column("vector"))
    units = _unit(held)
    x, y = [], []
    for i, query in enumerate(_unit(asked)):
        near = units @ query
        if len(near) > most:
            least = np.partition(near, -most)[-most] - 1e-12
            candidates = np.flatnonzero(near >= least)
        else:
            candidates = np.arange(len(near))
        x.extend([i] * len(candidates))
        y.extend(candidates)
    a, b = asked[x], held[y]
    score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return pa.table({"query": queries.column("node").take(pa.array(x)), "node": rows.column("node").take(pa.array(y)), "score": score})
