"""Distances and journeys of made-up payments, checked by hand."""

import math

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import places

ONLINE = "Online Transaction"
MERCHANTS = [(1, 48.8566, 2.3522), (2, 51.5074, -0.1278), (3, 95.5, 0.0), (4, None, 1.0), (5, 0.0, 180.0), (6, 0.0, -180.0)]


@pytest.fixture(scope="module")
def merchants(spark):
    return spark.createDataFrame(MERCHANTS, "merchant_id bigint, latitude double, longitude double")


def payments(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, card_id bigint, client_id bigint, merchant_id bigint, use_chip string, date string")
    return df.withColumn("date", F.col("date").cast("timestamp_ntz"))


def test_every_payment_has_a_row(spark, merchants):
    users = spark.createDataFrame([(10, 51.5074, -0.1278), (None, 1.0, 1.0)], "id bigint, latitude double, longitude double")
    day = "2020-01-01 00:00:00"
    rows = payments(spark, [(1, 1, 10, 1, "Chip Transaction", day), (2, 1, 10, 1, ONLINE, day), (3, 1, 10, 1, None, day),
                            (4, 1, 10, 3, None, day), (5, 1, 10, 4, None, day), (6, 1, 10, 99, None, day), (7, 1, 11, 1, None, day),
                            (8, 1, 10, None, None, day), (9, 1, 10, 2, None, day)])
    got = {r.id: r.distance_km for r in places.distance_from_home(rows, users, merchants).collect()}
    assert sorted(got) == list(range(1, 10))
    assert got[1] == got[3] == pytest.approx(343.56, abs=0.1) and got[9] == 0  # Paris to London
    assert {i: km for i, km in got.items() if km is None} == dict.fromkeys((2, 4, 5, 6, 7, 8))


def test_journeys_too_fast(spark, merchants):
    rows = payments(spark, [
        (1, 1, 0, 1, None, "2020-01-01 23:50:00"), (2, 1, 0, 1, ONLINE, "2020-01-02 00:00:00"),
        (3, 1, 0, 3, None, "2020-01-02 00:01:00"), (4, 1, 0, 2, None, "2020-01-02 00:10:00"),  # London, 20 minutes after Paris
        (5, 1, 0, 2, None, "2020-01-02 00:10:00"),  # same merchant and second
        (6, 1, 0, 1, None, "2020-01-02 00:10:00"),  # no time at all
        (7, 1, 0, 2, None, "2020-01-02 01:00:00"),  # 50 minutes are enough
        (8, 2, 0, 5, None, "2020-01-02 01:00:00"), (9, 2, 0, 6, None, "2020-01-02 01:00:00")])  # the same meridian
    got = {r.id: r for r in places.impossible_travel(rows, merchants).where("distance_km > 1e-6").collect()}
    assert {i: (r.previous_id, round(r.hours, 6)) for i, r in got.items()} == {4: (1, round(1 / 3, 6)), 6: (5, 0)}
    assert places.impossible_travel(rows, merchants, 300).where("id = 7").count() == 1


def test_distance_of_opposite_points(spark):
    km = spark.range(1).select(places.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0))).first()[0]
    assert km == pytest.approx(math.pi * 6371)
