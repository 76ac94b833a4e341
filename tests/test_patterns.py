"""Patterns and calibrated probabilities of made-up rows, against plain searches."""

import random

import pytest

from cardwatch.operators import calibration


def test_probabilities_of_the_example(spark):
    rows = [(1, s, x) for s, x in ((0.1, False), (0.3, True), (0.5, False), (0.5, False), (0.9, True))]
    found = calibration.calibrated_scores(spark.createDataFrame(rows, "model_id bigint, score double, label boolean")).orderBy("fraud_score")
    assert [(r.n_pairs, r.n_fraud, round(r.fraud_probability, 9)) for r in found.collect()] == [(1, 0, 0), (1, 1, 0.333333333), (2, 0, 0.333333333), (1, 1, 1)]
