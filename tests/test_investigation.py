"""Rings, compromised merchants and drift over small made-up payments, against plain loops."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from cardwatch.operators import drift, investigation
from cardwatch.operators.components import connected_components

SCHEMA = "id bigint, card_id bigint, merchant_id bigint, date timestamp_ntz, year int, month string, amount decimal(18,2), is_fraud boolean"


def payments(seed, n, cards, merchants, fraud):
    pick, start = random.Random(seed), dt.datetime(2019, 11, 1)
    rows = []
    for i in range(n):
        date = start + dt.timedelta(hours=pick.randrange(24 * 120))
        merchant = pick.choice([None, 1, 1, *range(merchants)])  # merchant 1 is busy
        rows.append((i, pick.randrange(cards), merchant, date, date.year, f"{date:%Y-%m}", pick.randrange(9000) / 100, pick.random() < fraud))
    return rows


def amount(rows):
    from decimal import Decimal
    return [(*r[:6], Decimal(str(r[6])), r[7]) for r in rows]


@pytest.mark.parametrize("seed, fraud", [(1, 0.05), (2, 0.2), (3, 0.0)])
def test_rings_equal_plain_search(spark, seed, fraud):
    rows = payments(seed, 600, 80, 60, fraud)
    groups, amounts, ring = defaultdict(set), Counter(), {}
    for r in rows:
        if r[7] and r[2] is not None:
            groups[r[2], r[5]].add(r[1])
            amounts[r[1]] += round(r[6] * 100)
            ring[r[1]] = {r[1]}
    for cards in groups.values():
        joined = set().union(*(ring[c] for c in cards))
        for c in joined:
            ring[c] = joined
    found = investigation.fraud_rings(spark.createDataFrame(amount(rows), SCHEMA).repartition(4)).collect()
    assert sorted((r.card_id, r.ring_id, r.ring_size, int(r.fraud_amount * 100)) for r in found) == sorted(
        (c, min(own), len(own), amounts[c]) for c, own in ring.items() if len(own) > 1)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 300)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (1, 2), (2, 1)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 300)]}, 1: 1, 2: 1}


@pytest.mark.parametrize("days", [30, 2])
def test_compromised_merchants_equal_plain_search(spark, days):
    rows = payments(5, 900, 40, 50, 0.03)
    # on the edges: exactly the whole span before the fraud, and in its second
    edge = dt.datetime(2019, 12, 31)
    rows += [(9001, 900, 77, edge - dt.timedelta(days=days), 2019, "2019-12", 1, False), (9002, 900, 78, edge, 2019, "2019-12", 1, True),
             (9003, 900, 79, edge - dt.timedelta(days=days, seconds=1), 2019, "2019-12", 1, False)]
    first = {}
    for r in sorted(rows, key=lambda r: r[3]):
        if r[7]:
            first.setdefault(r[1], r[3])
    cards, exposed = defaultdict(set), defaultdict(dict)
    for _, card, merchant, date, *_ in rows:
        if merchant is not None:
            cards[merchant].add(card)
            if card in first and dt.timedelta(0) < first[card] - date <= dt.timedelta(days=days):
                exposed[merchant].setdefault(card, []).append(date)
    found = investigation.compromised_merchants(spark.createDataFrame(amount(rows), SCHEMA).repartition(4), days).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        (m, len(cards[m]), len(own), 100 * len(own) / len(cards[m]), min(min(d) for d in own.values()), max(max(d) for d in own.values()))
        for m, own in exposed.items())
    assert 77 in exposed and not {78, 79} & set(exposed)


def test_drift_by_hand(spark):
    # two channels and no channel; the sector never changes
    rows = [(2019, "2019-05", c, "Retail", 10.0) for c in ["chip"] * 6 + ["swipe"] * 2]
    rows += [(2020, "2020-01", c, "Retail", 10.0) for c in ["chip", None, None]] + [(2020, "2020-03", "chip", "Retail", 5000.0)]
    df = spark.createDataFrame(rows, "year int, month string, use_chip string, mcc_group string, amount double").selectExpr(
        "*", "cast(null as string) merchant_state", "'Credit' card_type").withColumn("amount", drift.F.col("amount").cast("decimal(18,2)"))
    found = {(r.feature, r.month): (r.n_txn, r.psi) for r in drift.feature_drift(df).collect()}
    assert len(found) == 10 and found["mcc_group", "2020-01"] == (3, 0) and found["merchant_state", "2020-03"] == (1, 0)
    before = {"chip": 7 / 11, "swipe": 3 / 11, None: 1 / 11}
    now = {"chip": 2 / 6, "swipe": 1 / 6, None: 3 / 6}
    assert found["use_chip", "2020-01"][1] == pytest.approx(sum((now[c] - before[c]) * math.log(now[c] / before[c]) for c in now))
    assert found["amount", "2020-01"][1] == pytest.approx(2 * (4 / 5 - 9 / 10) * math.log((4 / 5) / (9 / 10)) / 2
                                                          + (1 / 5 - 1 / 10) * math.log((1 / 5) / (1 / 10)))
