"""Where payments happen: distances between merchants and homes, and journeys too fast to be real."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardwatch.functions.measures import clip_upper
from cardwatch.operators.joins import lookup_join
from cardwatch.operators.risk import ONLINE, clock_micros, previous_per_card

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clip_upper(a, 1.0)))


def merchant_places(merchants: DataFrame) -> DataFrame:
    """``merchant_lat`` and ``merchant_lon`` of the merchants whose coordinates are on the globe."""
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return merchants.where(on_globe).select(
        F.col("merchant_id").alias("_merchant"), F.col("latitude").alias("merchant_lat"), F.col("longitude").alias("merchant_lon"))


def in_person() -> Column:
    """Whether a payment took place at the merchant; one of an unknown channel did."""
    return ~F.col("use_chip").eqNullSafe(F.lit(ONLINE))


def with_places(txn: DataFrame, merchants: DataFrame) -> DataFrame:
    """The payments made at a merchant whose place is known, with that place."""
    return lookup_join(txn.where(in_person()), merchant_places(merchants), "merchant_id", "_merchant", row_id="id", how="inner")


def distance_from_home(txn: DataFrame, users: DataFrame, merchants: DataFrame) -> DataFrame:
    """``id, client_id, merchant_id, distance_km`` of every payment: how far its merchant
    is from the card holder's home. The distance is null for online payments, and
    when the merchant, its place or the card holder is unknown."""
    homes = users.select(F.col("id").alias("_user"), F.col("latitude").alias("home_lat"), F.col("longitude").alias("home_lon"))
    rows = lookup_join(txn.select("id", "client_id", "merchant_id", "use_chip"), merchant_places(merchants),
                       "merchant_id", "_merchant", row_id="id")
    rows = lookup_join(rows, homes, "client_id", "_user", row_id="id")
    km = haversine_km(F.col("home_lat"), F.col("home_lon"), F.col("merchant_lat"), F.col("merchant_lon"))
    return rows.select("id", "client_id", "merchant_id", F.when(in_person(), km).alias("distance_km"))


def impossible_travel(txn: DataFrame, merchants: DataFrame, max_speed_kmh: float = 900) -> DataFrame:
    """Payments farther from the card's previous one than ``max_speed_kmh`` allows in the time between.

    Only payments at a merchant with a known place count; others are passed over.
    Returns ``id, card_id, date, previous_id, distance_km, hours``, in clock hours.
    """
    placed = with_places(txn.select("id", "card_id", "date", "merchant_id", "use_chip"), merchants)
    pairs = previous_per_card(placed.drop("merchant_id", "use_chip"), ["id", "merchant_lat", "merchant_lon"])
    km = haversine_km(F.col("prev_merchant_lat"), F.col("prev_merchant_lon"), F.col("merchant_lat"), F.col("merchant_lon"))
    hours = (clock_micros("date") - clock_micros("prev_date")) / F.lit(3.6e9)
    return (pairs.select("id", "card_id", "date", F.col("prev_id").alias("previous_id"), km.alias("distance_km"), hours.alias("hours"))
            .where(F.col("distance_km") > F.lit(float(max_speed_kmh)) * F.col("hours")))
