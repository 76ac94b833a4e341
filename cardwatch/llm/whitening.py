"""Whitening of vectors: uncorrelated components of unit variance.

The covariance is taken over distinct vectors, so that copies don't count more than
once. Its leading components come from :mod:`cardwatch.llm.spectrum`. Sums over the
vectors are made by Spark; only matrices of the vectors' own size reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from cardwatch.llm.spectrum import leading_components
from cardwatch.llm.storage import stored
from cardwatch.llm.vectors import as_matrix, finite_vectors, whole_numbers

#: Vectors become whole numbers: steps per unit, what is added, and the largest number of steps.
STEPS, SHIFT, MOST_STEPS = 64, 1_000_000, 1 << 31


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums`` per dimension; components as columns, with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean, from an exact difference of whole numbers."""
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def _moments(x: DataFrame, whitening: Whitening, project: bool) -> np.ndarray:
    """The mean outer product of the centred vectors, or of the whitened ones."""
    shared = x.sparkSession.sparkContext.broadcast(whitening)

    def partial(batches):
        total = 0
        for batch in batches:
            if len(batch):
                rows = as_matrix(batch.column(0))
                rows = shared.value.whitened(rows) if project else shared.value.centred(rows)
                total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "part"])

    size = len(whitening.variances) if project else len(whitening.sums)
    found = np.zeros((size, size))
    for i, j, total in x.mapInArrow(partial, "i long, j long, part double").groupBy("i", "j").agg(F.sum("part")).collect():
        found[i, j] = found[j, i] = total
    return found / whitening.n


def whiten(vectors: DataFrame, most: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The leading ``most`` whitened components of every vector.

    Returns a row per vector and component: ``id_col``, ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors), ``deviation`` (the vector's squared
    distance from the mean, times n squared; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's part of all variance) and ``identity_error`` (how
    far the whitened vectors' covariance is from the identity at most).

    Vectors that are null, empty or hold a null, NaN or infinite entry take no part,
    nor do those of another length than the most common one (the shorter, if tied).
    Components without variance are left out, so equal vectors, and an empty table,
    give no rows. Repeated ids stay apart. Other columns are ignored.
    """
    rows = finite_vectors(vectors, id_col, vector_col).where(F.size("vector") > 0)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = T.StructType([T.StructField(id_col, vectors.schema[id_col].dataType), T.StructField("component", T.IntegerType()),
                           *[T.StructField(c, T.LongType()) for c in ("n", "deviation")],
                           *[T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error")]])
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == length["length"]).select("id", whole_numbers(F.col("vector"), STEPS, MOST_STEPS, SHIFT).alias("x"))
    distinct = stored(rows.select("x").distinct())

    totals = distinct.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    totals = sorted(totals.collect())
    size = len(totals)
    fitted = Whitening(totals[0]["n"], np.array([t["total"] for t in totals]), np.eye(size), np.ones(size), 0.0)
    covariance = _moments(distinct, fitted, project=False)
    fitted.variances, fitted.components = leading_components(covariance, most)
    fitted.total_variance = float(np.trace(covariance))
    if not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error = float(np.abs(_moments(distinct, fitted, project=True) - np.eye(len(fitted.variances))).max())
    return _project(rows, fitted, error, schema)


def _project(rows: DataFrame, fitted: Whitening, error: float, schema: T.StructType) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def project(batches):
        model = shared.value
        width = len(model.variances)
        for batch in batches:
            x = as_matrix(batch.column(1))
            apart = model.n * x - model.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            take = pa.array(np.repeat(np.arange(len(x)), width))
            every = lambda values: pa.array(np.tile(values, len(x)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), every(np.arange(1, width + 1, dtype=np.int32)), every(np.full(width, model.n)),
                 deviation.take(take), pa.array(model.whitened(x).ravel()), every(model.variances / model.total_variance),
                 every(np.full(width, error))], schema.names)

    return rows.mapInArrow(project, schema)
