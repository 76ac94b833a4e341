"""How far transactions have moved from an earlier pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.functions.measures import clip_upper, equal_width_bin
from cardwatch.operators.reuse import computed_once

#: Columns compared as they are; amounts are compared by bin.
FEATURES = ["use_chip", "merchant_state", "mcc_group", "card_type"]


def feature_drift(m: DataFrame, bins: int = 60, cap: int = 2000) -> DataFrame:
    """The population stability index of each feature and month against the earliest year.

    Returns ``feature, month, n_txn, psi`` for the months after that year. Shares are
    smoothed by one row per value, so a value that one side lacks has a finite part;
    null is a value of its own. All features are counted in one scan; what follows
    works on the counts per value and month.
    """
    values = {name: F.col(name) for name in FEATURES}
    values["amount"] = equal_width_bin(clip_upper("amount", cap), 0, cap, bins).cast("string")
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in values.items()])
    counts = computed_once(m.select("year", "month", F.inline(pairs))
                           .groupBy("feature", "value", "year", "month").agg(F.count("*").alias("n")))

    start = counts.agg(F.min("year")).first()[0]
    early = F.sum(F.when(F.col("year") == F.lit(start), F.col("n")).otherwise(0))
    known = counts.groupBy("feature", "value").agg(early.alias("early"))
    sizes = known.groupBy("feature").agg(F.sum("early").alias("n_early"), F.count("*").alias("n_values"))
    later = counts.where(F.col("year") > F.lit(start))
    months = later.groupBy("feature", "month").agg(F.sum("n").alias("n_txn"))

    # every value in every month, also those that the month lacks
    grid = known.join(sizes, "feature").join(months, "feature").alias("g")
    seen = later.select("feature", "value", "month", F.col("n").alias("now")).alias("s")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("feature", "month", "value")]
    q = (F.coalesce("now", F.lit(0)) + 1) / (F.col("n_txn") + F.col("n_values"))
    p = (F.col("early") + 1) / (F.col("n_early") + F.col("n_values"))
    return (grid.join(seen, same, "left").select("g.feature", "g.month", "n_txn", ((q - p) * F.ln(q / p)).alias("part"))
            .groupBy("feature", "month", "n_txn").agg(F.sum("part").alias("psi")))
