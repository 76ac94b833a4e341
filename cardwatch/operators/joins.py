"""Joins that hold at any size: broadcasts of a checked size, lookups with hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Largest row count broadcast on the strength of a count check.
DEFAULT_BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large
    input; above the bound the planner and adaptive execution choose the join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_join(df: DataFrame, side: DataFrame, key: str, side_key: str, row_id: str,
                how: str = "left", parts: int = 8) -> DataFrame:
    """Add the columns of ``side``, whose ``side_key`` is unique, to the rows of ``df``
    with the same ``key``; one key may hold a large share of the rows.

    The rows of a key are dealt over ``parts`` groups by the hash of ``row_id``, and
    ``side`` is repeated for each group. Both inputs are then shuffled right below
    the join, where adaptive execution can split a group that is still too large,
    or broadcast ``side`` if it turns out to be small.
    """
    dealt = df.withColumn("_group", F.pmod(F.xxhash64(row_id), F.lit(parts)))
    copies = side.withColumnRenamed(side_key, "_side_key").withColumn(
        "_side_group", F.explode(F.array(*[F.lit(n).cast("bigint") for n in range(parts)])))
    match = (F.col(key) == F.col("_side_key")) & (F.col("_group") == F.col("_side_group"))
    return dealt.join(copies, match, how).drop("_group", "_side_key", "_side_group")
