"""Results kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cardwatch.config import checkpoint_root
from cardwatch.operators.joins import small_side


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from shared storage.

    The copy survives the loss of an executor, and joins on it start from plain
    shuffles, which adaptive execution can split where a key is hot.
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def without_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` isn't in the only column of ``keys``; null keys stay.

    Few keys are broadcast, so that texts aren't shuffled; more are joined by a shuffle.
    """
    dropped = small_side(stored(keys.toDF("dropped_key").distinct()))
    return docs.join(dropped, key == dropped["dropped_key"], "left_anti")
