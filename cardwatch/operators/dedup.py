"""Keep the first row per key, where "first" is the lowest value of an order
column set that identifies a row (a file position such as ``row_seq``).

Both reduce a key to one row per map task before the shuffle (a partial
top-1 per key, or a hash aggregate with map-side combining), so a key that
holds a third of all rows never arrives whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def first_rows(df: DataFrame, keys, order) -> DataFrame:
    """One row per distinct ``keys`` value: the one with the lowest ``order``.

    ``order`` columns must identify a row, so "first" is never a tie. A null key
    is one key value, like any other. Written as ``row_number() == 1`` so that
    Catalyst prunes the columns nobody reads before the shuffle, and inserts a
    partial per-key top-1 (``WindowGroupLimit``) on the map side: a hot key
    reaches the shuffle as one row per map task. The result is partitioned by
    ``keys``, which a later join on them reuses.
    """
    keys, order = _as_list(keys), _as_list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def mark_first(df: DataFrame, keys, order, flag: str = "is_first", among=None) -> DataFrame:
    """Every row of ``df`` plus boolean ``flag``: whether it is the first of its key
    (of the key's rows that meet the condition ``among``, if given).

    Most keys have a single row, which is the first without a look at others. Only the
    keys that repeat are joined back: few enough, as a rule, for adaptive execution to
    broadcast them, so that whole rows aren't shuffled. If they aren't, it splits the
    rows of a hot key over several tasks.
    """
    keys, order = _as_list(keys), _as_list(order)
    candidate = F.lit(True) if among is None else F.coalesce(among, F.lit(False))
    key_names = [f"_key{i}" for i in range(len(keys))]
    repeated = (df.where(candidate).groupBy(*[F.col(k).alias(n) for k, n in zip(keys, key_names)])
                .agg(F.min(F.struct(*order)).alias("_lowest"), F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1).drop("_rows"))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, key_names)])
    is_lowest = F.col("_lowest").isNull() | (F.struct(*order) == F.col("_lowest"))
    return df.join(repeated, same_key, "left").select(*df.columns, (candidate & is_lowest).alias(flag))
