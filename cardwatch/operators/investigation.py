"""Following fraud from card to card and back to where it started."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.operators.components import connected_components
from cardwatch.operators.joins import lookup_join
from cardwatch.operators.reuse import computed_once


def fraud_rings(m: DataFrame) -> DataFrame:
    """Cards that were defrauded at the same merchants in the same months, grouped into rings.

    Returns ``card_id, ring_id, ring_size, fraud_amount`` for every card in a ring;
    ``ring_id`` is the ring's smallest card. The cards of one merchant and month are
    all linked to the smallest of them, never in pairs, so links grow with the frauds.
    """
    frauds = computed_once(m.where(F.col("is_fraud") & F.col("merchant_id").isNotNull() & F.col("card_id").isNotNull())
                           .groupBy("merchant_id", "month", "card_id").agg(F.sum("amount").alias("amount")))
    first = computed_once(frauds.groupBy("merchant_id", "month").agg(F.min("card_id").alias("first_card")))
    links = frauds.join(first, ["merchant_id", "month"]).select("card_id", "first_card")
    rings = connected_components(links, "card_id", "first_card")
    rings = computed_once(rings.select(F.col("node").alias("card_id"), F.col("component").alias("ring_id")))
    sizes = computed_once(rings.groupBy("ring_id").agg(F.count("*").alias("ring_size")))
    amounts = frauds.groupBy("card_id").agg(F.sum("amount").cast("decimal(38,2)").alias("fraud_amount"))
    return (rings.join(sizes, "ring_id").join(amounts, "card_id")
            .select("card_id", "ring_id", "ring_size", "fraud_amount"))


def compromised_merchants(m: DataFrame, days: int = 30) -> DataFrame:
    """Merchants where cards were used within ``days`` before their first fraud anywhere.

    Per merchant with such a card: ``n_cards`` (all that paid there), ``n_exposed``,
    their share ``exposed_pct``, and the first and last date that exposed a card.
    Payments are first brought down to one row per merchant and card, so a busy
    merchant's or card's payments are never gathered in one task.
    """
    payments = m.where(F.col("merchant_id").isNotNull()).select("id", "merchant_id", "card_id", "date")
    first = m.where("is_fraud").groupBy(F.col("card_id").alias("_card")).agg(F.min("date").alias("first_fraud"))
    dated = lookup_join(payments, first, "card_id", "_card", row_id="id")
    exposing = (F.col("date") < F.col("first_fraud")) & (
        F.col("date") >= F.col("first_fraud") - F.make_dt_interval(F.lit(days)))
    exposure = F.when(exposing, F.col("date"))
    cards = dated.groupBy("merchant_id", "card_id").agg(F.min(exposure).alias("first"), F.max(exposure).alias("last"))
    found = cards.groupBy("merchant_id").agg(
        F.count("card_id").alias("n_cards"), F.count("first").alias("n_exposed"),
        F.min("first").alias("first_exposure"), F.max("last").alias("last_exposure"))
    return found.where("n_exposed > 0").select(
        "merchant_id", "n_cards", "n_exposed", (F.lit(100.0) * F.col("n_exposed") / F.col("n_cards")).alias("exposed_pct"),
        "first_exposure", "last_exposure")
