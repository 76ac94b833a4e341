"""Fraud in the surroundings of every merchant, regardless of borders.

Merchants become points on the unit sphere, and space is cut into cubes as wide as the
radius. All merchants within the radius then lie in the same or a neighbouring cube,
also across the poles and the 180th meridian, where degrees are of no use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.operators.places import EARTH_RADIUS_KM, haversine_km, with_places
from cardwatch.operators.reuse import computed_once


def nearby_fraud(m: DataFrame, merchants: DataFrame, radius_km: float = 50) -> DataFrame:
    """Per merchant with payments in person: merchants within ``radius_km`` (itself
    included), their payments, frauds and fraud rate.

    Payments are summed up per merchant first, and merchants at one place are one
    point, so a shopping centre isn't compared with itself merchant by merchant.
    """
    own = with_places(m.select("id", "merchant_id", "use_chip", "is_fraud"), merchants).groupBy(
        "merchant_id", "merchant_lat", "merchant_lon").agg(F.count("*").alias("n_txn"), F.count_if("is_fraud").alias("n_fraud"))
    own = computed_once(own)
    points = own.groupBy(F.col("merchant_lat").alias("lat"), F.col("merchant_lon").alias("lon")).agg(
        F.count("*").alias("n_merchants"), F.sum("n_txn").alias("n_txn"), F.sum("n_fraud").alias("n_fraud"))

    # a straight line is shorter than the way around; a little more width makes up for rounding
    width = max(radius_km / EARTH_RADIUS_KM, 1e-6) * (1 + 1e-9) + 1e-12
    lat, lon = F.radians("lat"), F.radians("lon")
    cube = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = computed_once(points.select("*", *[F.floor(place / F.lit(width)).alias(axis) for axis, place in cube.items()]))
    near = points.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "n_merchants", "n_txn", "n_fraud", *cube)
    for axis in cube:
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    sums = (points.select("lat", "lon", *cube).join(near, list(cube)).where(km <= F.lit(float(radius_km)))
            .groupBy("lat", "lon").agg(*[F.sum(c).alias(c) for c in ("n_merchants", "n_txn", "n_fraud")]))
    place = own.select("merchant_id", F.col("merchant_lat").alias("lat"), F.col("merchant_lon").alias("lon"))
    return place.join(sums, ["lat", "lon"]).select(
        "merchant_id", "n_merchants", "n_txn", "n_fraud", (F.lit(100.0) * F.col("n_fraud") / F.col("n_txn")).alias("fraud_rate_pct"))
