import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from cardwatch.operators import analytics, filters
from cardwatch.operators.master import build_master
from cardwatch.plans import inputs

MASTER = ("id bigint, date timestamp_ntz, client_id bigint, amount decimal(18,2), "
          "use_chip string, merchant_state string, month string, is_labeled boolean, "
          "is_fraud boolean, mcc_desc string, mcc_group string, card_type string")


def _m(spark, rows):
    return spark.createDataFrame(rows, MASTER)


def _row(i, amount, fraud, desc="Groceries", group="Retail", client=1,
         date=dt.datetime(2020, 3, 31, 23, 59, 59), card_type="Debit"):
    return (i, date, client, Decimal(amount), "Chip Transaction", "CA", date.strftime("%Y-%m"),
            True, fraud, desc, group, card_type)


def test_kpis_on_no_rows_are_zero(spark):
    r = analytics.fraud_kpis(_m(spark, [])).first()
    assert (r.n_txn, r.n_fraud, r.fraud_rate_pct, r.total_amount, r.is_high) == (0, 0, 0.0, 0, False)
    split = analytics.class_split(_m(spark, [])).collect()
    assert [(s.is_fraud, s.n_txn, s.pct_txn) for s in split] == [(False, 0, 0.0), (True, 0, 0.0)]


def test_exactly_five_percent_is_not_high(spark):
    rows = [_row(i, "10.00", i < 5) for i in range(100)]
    assert analytics.fraud_kpis(_m(spark, rows)).first().is_high is False
    rows = [_row(i, "10.00", i < 6) for i in range(100)]
    assert analytics.fraud_kpis(_m(spark, rows)).first().is_high is True


def test_histogram_clips_into_last_bin(spark):
    rows = [_row(0, "2000.00", False), _row(1, "9999.00", False), _row(2, "0.00", False),
            _row(3, "33.33", True)]
    got = {(r.is_fraud, r.bin): r.n for r in analytics.amount_histogram(_m(spark, rows)).collect()}
    assert got == {(False, 60): 2, (False, 1): 1, (True, 1): 1}


def test_top_by_amount_only_among_top_by_count(spark):
    rows = []
    for c in range(21):
        for j in range(21 - c):
            rows.append(_row(len(rows), "1.00", True, desc=f"cat{c:02d}"))
    rows.append(_row(len(rows), "9999.00", False, desc="cat20"))
    rows[-2] = _row(len(rows) - 2, "5000.00", True, desc="cat20")
    m = _m(spark, rows)
    top = analytics.top_categories(m).collect()
    assert [r.rank for r in top] == list(range(1, 21)) and "cat20" not in {r.mcc_desc for r in top}
    by_amount = analytics.top_categories_by_amount(m).collect()
    assert len(by_amount) == 15 and "cat20" not in {r.mcc_desc for r in by_amount}


def test_end_day_counts_whole(spark):
    m = _m(spark, [_row(1, "1.00", False), _row(2, "1.00", False, date=dt.datetime(2020, 4, 1))])
    kept = filters.apply_filters(m, "2020-03-01", "2020-03-31")
    assert [r.id for r in kept.collect()] == [1]


def test_exact_quantile_matches_linear_interpolation(spark):
    import numpy as np
    values = [Decimal(f"{v:.2f}") for v in np.random.default_rng(3).gamma(2.0, 50.0, 3001)]
    values += values[:50]
    m = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, amount decimal(18,2)")
    got = analytics.amount_quantile(m.repartition(5), 0.99).first().amount_p99
    assert abs(got - float(np.percentile([float(v) for v in values], 99))) < 1e-9
    approx = analytics.amount_quantile_approx(m, 0.99).first().amount_p99
    ranks = sorted(float(v) for v in values)
    n = len(ranks)
    lo = sum(1 for v in ranks if v < approx) + 1
    hi = sum(1 for v in ranks if v <= approx)
    assert min(abs(r - 0.99 * n) for r in range(lo, hi + 1)) <= 0.001 * n + 1


def test_master_keeps_row_count_and_defaults(spark, small_dir):
    txn = inputs.transactions(spark, small_dir)
    master = build_master(txn, inputs.labels(spark, small_dir),
                          inputs.mcc_catalog(spark, small_dir), inputs.cards(spark, small_dir))
    assert master.count() == txn.count()
    bare = build_master(txn)
    r = bare.agg(F.count_if("is_fraud").alias("f"), F.count_if(F.col("mcc_desc") == "Unknown").alias("u"),
                 F.count_if(F.col("card_type").isNull()).alias("c")).first()
    assert (r.f, r.u, r.c) == (0, txn.count(), txn.count())


def test_solvency_sample_is_stable_and_exact(spark, small_dir):
    users = inputs.users(spark, small_dir)
    a = {r.id for r in analytics.solvency_sample(users, n=20, seed=1).collect()}
    b = {r.id for r in analytics.solvency_sample(users.repartition(3), n=20, seed=1).collect()}
    c = {r.id for r in analytics.solvency_sample(users, n=20, seed=2).collect()}
    assert a == b and len(a) == 20 and a != c
    assert analytics.solvency_sample(users, n=10_000).count() == users.where("id is not null").count()


def test_exact_quantile_edges_and_heavy_ties(spark):
    import numpy as np
    schema = "id bigint, amount decimal(18,2)"
    empty = spark.createDataFrame([], schema)
    assert analytics.amount_quantile(empty).first().amount_p99 is None
    one = spark.createDataFrame([(1, Decimal("5.00"))], schema)
    assert analytics.amount_quantile(one).first().amount_p99 == 5.0
    rng = np.random.default_rng(7)
    values = [Decimal("10.00")] * 20000 + [Decimal(f"{v:.2f}") for v in rng.uniform(0, 500, 40000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], schema).repartition(6)
    floats = [float(v) for v in values]
    for q in (0.0, 0.2, 0.5, 0.99, 1.0):
        got = analytics.amount_quantile(df, q).first().amount_p99
        assert got == pytest.approx(float(np.percentile(floats, q * 100)), abs=1e-9)
