"""Vector columns as whole numbers, so that sums and comparisons over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector isn't null and holds no null, NaN or infinite entry."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & F.forall("vector", finite)))


def whole_numbers(vector: Column, scale: int, most: int, shift: int = 0) -> Column:
    """``floor(scale * entry) + shift`` for each entry; numbers beyond ``most`` before the shift count as ``most``."""
    limit = float(most)
    return F.transform(vector, lambda x: F.floor(F.least(F.greatest(x * scale, F.lit(-limit)), F.lit(limit))) + F.lit(shift))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
