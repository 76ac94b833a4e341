"""Reports and composite jobs checked against brute force or their parts."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from cardwatch.plans import queries


def _pandas_missing(pdf: pd.DataFrame) -> dict:
    out = {}
    for c in pdf.columns:
        col = pdf[c]
        n = int(col.isna().sum()) if col.dtype.kind == "f" else int(col.map(lambda v: v is None or (isinstance(v, float) and math.isnan(v))).sum())
        if n:
            out[c] = n
    return out


def test_dashboard_panels_equal_standalone_queries(spark, small_dir):
    panels = queries.dashboard_refresh(spark, small_dir).collect()
    value = {(r.panel, r.key, r.metric): r.value for r in panels}
    kpis = queries.fraud_kpis(spark, small_dir).first()
    assert value[("fraud_kpis", "", "n_txn")] == kpis.n_txn
    assert value[("fraud_kpis", "", "fraud_amount")] == pytest.approx(float(kpis.fraud_amount))
    for r in queries.monthly_trend(spark, small_dir).collect():
        key = f"{r.month}|{str(r.is_fraud).lower()}"
        assert value[("monthly_trend", key, "n_txn")] == r.n_txn
    cards = queries.card_kpis(spark, small_dir).first()
    assert value[("card_kpis", "", "n_cards")] == cards.n_cards


def test_filters_that_read_cards_or_sectors_still_join_them(spark, small_dir):
    kept = queries.apply_filters(spark, small_dir, card_type="Credit", mcc_group="Retail")
    rows = kept.select("card_type", "mcc_group").distinct().collect()
    assert [tuple(r) for r in rows] == [("Credit", "Retail")]
    counts = queries.selection_counts(spark, small_dir, card_type="Credit", mcc_group="Retail").first()
    assert counts.n_txn == kept.count() > 0
    lean = queries.fraud_kpis(spark, small_dir).first()
    full = queries.filtered_fraud_kpis(spark, small_dir).first()
    assert lean == full
