"""Fraud probabilities from model scores, by isotonic regression.

The best probabilities that never fall as the score rises are the fraud rates of blocks
of neighbouring scores: wherever a block's rate isn't above that of the block below it,
the two are pooled. Pooling may start anywhere, so every range of scores pools its own
first, and only what is left of each range is pooled over the whole model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cardwatch.operators.evaluation import score_counts
from cardwatch.operators.ranges import score_ranges


def pooled(pairs: list[int], frauds: list[int]) -> np.ndarray:
    """The number of each row's block, in rising order of scores; rates are compared exactly."""
    blocks: list[list[int]] = []
    for n, f in zip(pairs, frauds):
        block = [n, f, 1]
        while blocks and blocks[-1][1] * block[0] >= block[1] * blocks[-1][0]:
            before = blocks.pop()
            block = [a + b for a, b in zip(before, block)]
        blocks.append(block)
    return np.repeat(np.arange(len(blocks)), [rows for _, _, rows in blocks])


def _pool_range(scores: pd.DataFrame) -> pd.DataFrame:
    scores = scores.sort_values("score")
    block = pooled((scores["pos"] + scores["neg"]).tolist(), scores["pos"].tolist())
    return scores.assign(block=block)


def _pool_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values(["cut", "block"], ascending=[False, True])
    own = pooled(blocks["n"].tolist(), blocks["f"].tolist())
    sums = blocks.groupby(own)[["n", "f"]].sum()
    return blocks.assign(fraud_probability=(sums["f"] / sums["n"]).to_numpy()[own])[["model_id", "cut", "block", "fraud_probability"]]


def calibrated_scores(pairs: DataFrame) -> DataFrame:
    """``model_id, fraud_score, n_pairs, n_fraud, fraud_probability`` per distinct score.

    ``pairs`` are scored pairs with known labels. What the ranges leave for the last
    step are blocks of rising fraud rates: far fewer than scores, since each needs a
    rate of its own between two others.
    """
    ranged = score_ranges(score_counts(pairs))
    local = ranged.groupBy("model_id", "cut").applyInPandas(_pool_range, "model_id long, score double, pos long, neg long, cut long, block long")
    blocks = local.groupBy("model_id", "cut", "block").agg(F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("f"))
    rates = blocks.groupBy("model_id").applyInPandas(_pool_blocks, "model_id long, cut long, block long, fraud_probability double")
    return local.join(rates, ["model_id", "cut", "block"]).select(
        "model_id", F.col("score").alias("fraud_score"), (F.col("pos") + F.col("neg")).alias("n_pairs"),
        F.col("pos").alias("n_fraud"), "fraud_probability")
