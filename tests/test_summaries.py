"""Answers from stored summaries, held against the transactions themselves."""

import numpy as np
import pytest

from cardwatch.operators import summaries
from cardwatch.plans import queries


def close(row, amounts, clients):
    """Whether sketched figures lie within their allowed errors."""
    n = len(amounts)
    low, high = np.searchsorted(amounts, row.amount_p99, "left") + 1, np.searchsorted(amounts, row.amount_p99, "right")
    off = max(low - 0.99 * n, 0.99 * n - high, 0)
    return (row.n_txn == n and abs(row.n_clients - clients) <= 0.05 * clients + 1
            and high >= low and off <= 0.005 * n + 1)


def test_months_without_transactions(spark):
    # made-up payments with a gap longer than the span
    rows = [("2020-11", "Credit", "Retail", 1, 5.0), ("2020-11", None, "Retail", 2, 7.0), ("2021-03", "Credit", "Retail", 1, 9.0)]
    stored = summaries.monthly_summaries(spark.createDataFrame(rows, "month string, card_type string, mcc_group string, client_id bigint, amount double"))
    found = {r[:3]: r[3:] for r in summaries.rolling_selections(stored, months=2).collect()}
    assert found["2020-12", None, None] == (2, 2, 7.0) and found["2020-12", "Credit", None] == (1, 1, 5.0)
    assert {m for m, *_ in found} == {"2020-11", "2020-12", "2021-03"}
    assert summaries.rolling_selections(stored.limit(0)).count() == 0
    one = summaries.selection_from_summaries(stored, "2020-11", "2021-03", "Credit").first()
    assert tuple(one) == (2, 1, 9.0)
    assert summaries.selection_from_summaries(stored, "2019-01", "2019-12").count() == 0
