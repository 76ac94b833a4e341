"""Surroundings of made-up merchants, against a comparison of all pairs."""

import math
import random

import pytest

from cardwatch.operators import references, surroundings


def km(a, b):
    x = (math.sin(math.radians(b[0] - a[0]) / 2) ** 2
         + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(x, 1)))


@pytest.mark.parametrize("radius", [0, 50, 700, 30_000])
def test_surroundings_cross_poles_and_the_date_line(spark, radius):
    pick = random.Random(4)
    places = [(89.9, 10), (89.9, -170), (-90, 0), (-89.8, 77), (0, 180), (0, -180), (0.1, -179.9), (10, 20), (10, 20), (10.2, 20.3)]
    places += [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(60)]
    merchants = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(places)] + [(900, 91.0, 0.0)],
                                      "merchant_id bigint, latitude double, longitude double")
    rows = [(i, pick.choice([*range(len(places)), 900, None]), pick.choice([None, "Chip Transaction", "Online Transaction"]), pick.random() < 0.3)
            for i in range(500)]
    own = {}
    for _, merchant, channel, fraud in rows:
        if merchant not in (None, 900) and channel != "Online Transaction":
            n, frauds = own.get(merchant, (0, 0))
            own[merchant] = (n + 1, frauds + fraud)
    expected = {}
    for a in own:
        near = [own[b] for b in own if km(places[a], places[b]) <= radius + 1e-9]
        expected[a] = (len(near), sum(n for n, _ in near), sum(f for _, f in near))
    m = spark.createDataFrame(rows, "id bigint, merchant_id bigint, use_chip string, is_fraud boolean")
    found = {r.merchant_id: (r.n_merchants, r.n_txn, r.n_fraud) for r in surroundings.nearby_fraud(m, merchants, radius + 1e-9).collect()}
    assert found == expected


def test_broken_references_by_hand(spark):
    cards = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None)], "id bigint, client_id bigint")
    codes = spark.createDataFrame([("0742",), (None,)], "code string")
    payments = spark.createDataFrame([(1, "742"), (1, "0742"), (9, "742"), (None, None)], "card_id bigint, mcc string")
    tables = {"cards": cards, "codes": codes, "payments": payments, "users": spark.createDataFrame([(10,)], "id bigint")}
    found = references.broken_references(tables, {"payments.card_id": "cards.id", "payments.mcc": "codes.code", "cards.client_id": "users.id"})
    assert sorted(map(tuple, found.collect())) == [("cards.client_id", "11", 1), ("payments.card_id", "9", 1), ("payments.mcc", "742", 2)]
