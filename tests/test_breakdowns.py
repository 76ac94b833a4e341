"""Breakdowns of payments, cards and users on rows small enough to count by hand.

All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from cardwatch.operators import analytics, filters

PAYMENTS = ("id bigint, date string, client_id bigint, card_id bigint, merchant_id bigint, amount string, use_chip string, "
            "merchant_state string, errors string, is_labeled boolean, is_fraud boolean, mcc_desc string, mcc_group string, card_type string")
SWIPE, ONLINE = "Swipe Transaction", "Online Transaction"


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        (1, "2020-01-31 23:59:59", 10, 100, 7, "10.00", SWIPE, "TX", "None", True, True, "Bakeries", "Food", "Debit"),
        (2, "2020-01-01 00:00:00", 10, 100, 7, "20.00", SWIPE, "TX", "Bad PIN,Insufficient Balance", True, False, "Bakeries", "Food", "Debit"),
        (3, "2020-02-29 12:00:00", 11, 101, 8, "30.00", ONLINE, None, "Bad PIN", True, True, "Hotels", "Travel", "Credit"),
        (4, "2020-02-10 12:00:00", 11, 101, None, "40.00", None, "CA", "None", False, False, None, None, None),
        (5, "2020-02-11 12:00:00", 12, 999, 7, "0.50", SWIPE, "CA", "None", True, True, "Butchers", "Food", "Debit (Prepaid)"),
        (6, "2020-02-12 12:00:00", 10, 100, 7, "4.50", SWIPE, "TX", "None", True, True, "Bakeries", "Food", "Debit"),
    ]
    return spark.createDataFrame(rows, PAYMENTS).selectExpr(
        "* except (date, amount)", "cast(date as timestamp_ntz) date", "cast(amount as decimal(18,2)) amount", "substr(date, 1, 7) month").cache()


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(10, 300, "100.00"), (12, 850, None), (13, 314, "1.00"), (14, None, "1.00"), (15, 313, "1.00")],
                                 "id bigint, credit_score int, yearly_income string")


@pytest.fixture(scope="module")
def cards(spark):
    rows = [(100, "Visa", "Debit", True, True, "40.00"), (101, "Visa", "Credit", False, None, "0.00"),
            (102, "Amex", "Credit", None, False, None), (103, None, None, True, True, "10.00")]
    return spark.createDataFrame(rows, "id bigint, card_brand string, card_type string, card_on_dark_web boolean, has_chip boolean, "
                                       "credit_limit string").selectExpr("* except (credit_limit)", "cast(credit_limit as decimal(18,2)) credit_limit")


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def _sorted(*rows):
    return sorted(rows, key=str)


def test_days_and_choices(payments):
    assert tuple(analytics.date_bounds(payments).first()) == (dt.date(2020, 1, 1), dt.date(2020, 2, 29))
    assert tuple(analytics.date_bounds(payments.limit(0)).first()) == (None, None)
    assert _rows(filters.filter_choices(payments, "2020-02-01", "2020-02-29", "Credit"), "filter", "value") == _sorted(
        ("card_type", "Credit"), ("card_type", "Debit"), ("card_type", "Debit (Prepaid)"), ("mcc_group", "Travel"))


def test_channels_and_states(payments):
    assert _rows(analytics.channel_breakdown(payments), "use_chip", "is_fraud", "n_txn") == _sorted(
        (SWIPE, True, 3), (SWIPE, False, 1), (ONLINE, True, 1))
    assert _rows(analytics.state_fraud(payments), "merchant_state", "n_fraud", "fraud_amount") == _sorted(
        ("TX", 2, Decimal("14.50")), ("CA", 1, Decimal("0.50")))


def test_sectors_hold_the_sums_of_their_categories(payments):
    assert _rows(analytics.category_hierarchy(payments), "level", "mcc_group", "mcc_desc", "n_fraud", "fraud_amount") == _sorted(
        ("desc", "Food", "Bakeries", 2, Decimal("14.50")), ("desc", "Food", "Butchers", 1, Decimal("0.50")),
        ("desc", "Travel", "Hotels", 1, Decimal("30.00")),
        ("group", "Food", None, 3, Decimal("15.00")), ("group", "Travel", None, 1, Decimal("30.00")))


def test_merchants_and_errors(payments):
    merchants = {r.merchant_id: r for r in analytics.merchant_fraud(payments, prior_rate=0.1, prior_weight=10.0).collect()}
    assert set(merchants) == {7, 8}
    busy = merchants[7]
    assert (busy.n_txn, busy.n_fraud, busy.fraud_amount, busy.fraud_rate_pct) == (4, 3, Decimal("15.00"), 75.0)
    assert busy.smoothed_rate_pct == pytest.approx(100 * (3 + 1) / (4 + 10))
    assert merchants[8].smoothed_rate_pct == pytest.approx(100 * (1 + 1) / (1 + 10))
    assert _rows(analytics.error_fraud_rate(payments), "error", "n_txn", "n_fraud", "fraud_rate_pct") == _sorted(
        ("None", 4, 3, 75.0), ("Bad PIN", 2, 1, 50.0), ("Insufficient Balance", 1, 0, 0.0))


def test_clients_with_most_frauds(payments, users):
    assert _rows(analytics.user_fraud(payments), "client_id", "n_fraud", "fraud_amount") == _sorted(
        (10, 2, Decimal("14.50")), (11, 1, Decimal("30.00")), (12, 1, Decimal("0.50")))
    # 11 and 12 tie, the lower id comes first; 11 isn't among the users
    assert _rows(analytics.top_fraud_users(payments, users, 2), "rank", "client_id", "n_fraud", "credit_score", "yearly_income") == _sorted(
        (1, 10, 2, 300, "100.00"), (2, 11, 1, None, None))


def test_share_of_labelled_payments(payments):
    assert _rows(analytics.label_coverage(payments), "month", "n_txn", "n_labeled", "n_fraud", "pct_labeled") == _sorted(
        ("2020-01", 2, 2, 1, 100.0), ("2020-02", 4, 3, 3, 75.0))


def test_brands_and_dark_web(cards):
    assert _rows(analytics.brand_distribution(cards), "card_brand", "n_cards") == _sorted(("Visa", 2), ("Amex", 1))
    assert {r.card_brand: r.pct for r in analytics.brand_distribution(cards).collect()} == pytest.approx({"Visa": 200 / 3, "Amex": 100 / 3})
    # a card with an unknown flag counts as a card that isn't exposed
    assert _rows(analytics.dark_web_by_type(cards), "card_type", "n_cards", "n_dark_web", "risk_rate_pct") == _sorted(
        ("Debit", 1, 1, 100.0), ("Credit", 2, 0, 0.0))


def test_credit_scores_fall_into_bins(users):
    # bins are 13.75 wide: 300 and 313 in the first, 314 in the second, 850 in the last
    assert _rows(analytics.credit_score_histogram(users), "bin", "lo", "hi", "n") == _sorted(
        (1, 300.0, 313.75, 2), (2, 313.75, 327.5, 1), (40, 836.25, 850.0, 1))
