"""Every analysis as a job over a data folder: ``f(spark, data_dir) -> DataFrame``.

Keyword arguments carry the dashboard's parameters with their defaults; the
cleaning, enrichment and aggregation all stay one lazy plan per call.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.config import new_run_folder, work_folder
from cardwatch.operators import (analytics, calibration, cleaning, drift, filters, investigation, places,
                                 references, revisions, summaries, surroundings)
from cardwatch.operators.master import with_calendar
from cardwatch.plans import inputs
from cardwatch.plans.dashboard import dashboard_refresh as _dashboard_refresh
from cardwatch.schemas import RAW_TABLES
from cardwatch.sources import read_label_entries, read_tables

ALL = filters.ALL
log = logging.getLogger("cardwatch")


def _filtered(spark, data_dir, start=None, end=None, card_type=ALL, mcc_group=ALL,
              min_amount=0, keep_columns: bool = False) -> DataFrame:
    """Master after the dashboard filters. Unless ``keep_columns``, the category
    and card joins run only when a filter reads them."""
    m = inputs.master(spark, data_dir,
                      with_mcc=keep_columns or mcc_group not in (None, ALL),
                      with_cards=keep_columns or card_type not in (None, ALL))
    return filters.apply_filters(m, start, end, card_type, mcc_group, min_amount)


# ------------------------------------------------------------------ cleaning

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid row per transaction id - the first valid row in file order - with money, date and errors parsed."""
    return inputs.transactions(spark, data_dir)


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cards: both keys present, the first row per card id, money, month dates and yes/no flags parsed."""
    return inputs.cards(spark, data_dir)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean users: in-range credit score and age (null allowed), valid coordinates, the first row per id."""
    return inputs.users(spark, data_dir)


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boolean fraud label per transaction id, the first valid entry in (file, position) order."""
    return inputs.labels(spark, data_dir)


def build_mcc_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant category catalogue with each code's sector."""
    return inputs.mcc_catalog(spark, data_dir)


def read_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every label document: file, position, layout, raw id and raw label (JSON text)."""
    return read_label_entries(inputs.raw(spark, data_dir, "fraud_label_files"))


def label_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` parsed label entries, to see that each layout was detected."""
    return read_label_files(spark, data_dir).orderBy("file_id", "position").limit(n)


# ------------------------------------------------------------ data quality

def _raw_tables(spark, data_dir):
    return read_tables(spark, data_dir, RAW_TABLES, required=False)


# -------------------------------------------------------------- master, filters

def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean transaction with calendar keys, fraud label, merchant category and card type."""
    return inputs.master(spark, data_dir)


def apply_filters(spark: SparkSession, data_dir: str, start=None, end=None, card_type=ALL,
                  mcc_group=ALL, min_amount=0) -> DataFrame:
    """Master rows passing the dashboard filters: date range (whole end day), card type, sector, minimum amount."""
    return _filtered(spark, data_dir, start, end, card_type, mcc_group, min_amount,
                     keep_columns=True)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last transaction day, the default date range of the filters."""
    return analytics.date_bounds(inputs.lean_master(spark, data_dir))


def filter_choices(spark: SparkSession, data_dir: str, start=None, end=None,
                   card_type=ALL) -> DataFrame:
    """Card types offered after the date filter and sectors offered after the date and card type filters."""
    return filters.filter_choices(inputs.master(spark, data_dir), start, end, card_type)


def amount_p99(spark: SparkSession, data_dir: str, start=None, end=None, card_type=ALL,
               mcc_group=ALL) -> DataFrame:
    """Exact, interpolated 99th percentile of amount over the filtered rows (minimum amount not applied)."""
    m = _filtered(spark, data_dir, start, end, card_type, mcc_group, min_amount=0)
    return analytics.amount_quantile(m, 0.99)


def amount_p99_approx(spark: SparkSession, data_dir: str, start=None, end=None,
                      card_type=ALL, mcc_group=ALL) -> DataFrame:
    """Approximate 99th percentile of amount, within 0.1% of the rows in rank."""
    m = _filtered(spark, data_dir, start, end, card_type, mcc_group, min_amount=0)
    return analytics.amount_quantile_approx(m, 0.99)


def selection_counts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Transactions and frauds after the dashboard filters."""
    return analytics.selection_counts(_filtered(spark, data_dir, **params))


def filtered_fraud_kpis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Headline fraud figures after the dashboard filters."""
    return analytics.fraud_kpis(_filtered(spark, data_dir, **params))


def filtered_monthly_trend(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Monthly counts and amounts per class after the dashboard filters."""
    return analytics.monthly_trend(_filtered(spark, data_dir, **params))


# ------------------------------------------------------------ fraud analytics

def fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline fraud figures over master: counts, rate, amounts, class means, high-rate flag."""
    return analytics.fraud_kpis(inputs.lean_master(spark, data_dir))


def labeled_fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline fraud figures over labelled transactions only."""
    return analytics.fraud_kpis(inputs.lean_master(spark, data_dir).where(F.col("is_labeled")))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and amount per calendar month and class."""
    return analytics.monthly_trend(inputs.lean_master(spark, data_dir))


def class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and amount of legitimate and fraudulent transactions (always two rows)."""
    return analytics.class_split(inputs.lean_master(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 60,
                     cap: int = 2000) -> DataFrame:
    """Amounts per class in equal bins over [0, cap], larger amounts clipped into the last bin."""
    return analytics.amount_histogram(inputs.lean_master(spark, data_dir), bins, cap)


def channel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per payment channel and class."""
    return analytics.channel_breakdown(inputs.lean_master(spark, data_dir))


def category_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, amount and rate per category description."""
    return analytics.category_fraud(inputs.master(spark, data_dir, with_cards=False))


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and amount per (sector, description) and per sector."""
    return analytics.category_hierarchy(inputs.master(spark, data_dir, with_cards=False))


def state_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and amount per merchant state, foreign names included."""
    return analytics.state_fraud(inputs.lean_master(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` categories with most frauds, ranked."""
    return analytics.top_categories(inputs.master(spark, data_dir, with_cards=False), k)


def top_categories_by_amount(spark: SparkSession, data_dir: str, k: int = 15,
                             within: int = 20) -> DataFrame:
    """The ``k`` largest fraud amounts among the ``within`` categories with most frauds."""
    return analytics.top_categories_by_amount(inputs.master(spark, data_dir, with_cards=False), k, within)


def merchant_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, amount, rate and smoothed rate per merchant."""
    return analytics.merchant_fraud(inputs.lean_master(spark, data_dir))


def error_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per error reason."""
    return analytics.error_fraud_rate(inputs.lean_master(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: transactions, labelled ones, frauds and the labelled share."""
    return analytics.label_coverage(inputs.lean_master(spark, data_dir))


def user_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and amount per client."""
    return analytics.user_fraud(inputs.lean_master(spark, data_dir))


def top_fraud_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with most frauds, with credit score and income."""
    return analytics.top_fraud_users(inputs.lean_master(spark, data_dir),
                                     inputs.users(spark, data_dir), k)


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: activity, mean amount, frequency, frauds and a risk score in [0, 1]."""
    return analytics.user_risk_profile(inputs.lean_master(spark, data_dir))


# -------------------------------------------------------------- cards, users

def card_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card portfolio exposure: cards, dark-web exposure, cards without chip, mean credit limit."""
    return analytics.card_kpis(inputs.cards(spark, data_dir))


def brand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards per brand and each brand's share."""
    return analytics.brand_distribution(inputs.cards(spark, data_dir))


def dark_web_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark-web exposure rate per card type."""
    return analytics.dark_web_by_type(inputs.cards(spark, data_dir))


def credit_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' credit scores in forty equal bins over 300-850."""
    return analytics.credit_score_histogram(inputs.users(spark, data_dir))


def debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's debt over income, capped at five."""
    return analytics.debt_to_income(inputs.users(spark, data_dir))


def solvency_sample(spark: SparkSession, data_dir: str, n: int = 2000,
                    seed: int = 0) -> DataFrame:
    """A seeded sample of at most ``n`` users with income, score and debt-to-income ratio."""
    return analytics.solvency_sample(inputs.users(spark, data_dir), n, seed)


# --------------------------------------------------------- model evaluation


def dashboard_refresh(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Every dashboard panel for one filter setting, in long form."""
    return _dashboard_refresh(spark, data_dir, **params)


# -------------------------------------------------------------------- alerts


# ------------------------------------------------------------- investigation

def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards defrauded at the same merchants in the same months, grouped into rings."""
    return investigation.fraud_rings(inputs.lean_master(spark, data_dir))


def compromised_merchants(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Merchants where cards were used shortly before their first fraud."""
    return investigation.compromised_merchants(inputs.lean_master(spark, data_dir), days)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and month: how far transactions have moved from the first year's pattern."""
    return drift.feature_drift(inputs.master(spark, data_dir))


def fraud_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's fraud figures as they were known after every delivery of labels."""
    txn = inputs.transactions(spark, data_dir)
    return revisions.fraud_revisions(with_calendar(txn), inputs.raw(spark, data_dir, "fraud_label_files"))


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference between the clean tables that leads nowhere."""
    tables = inputs.clean_tables(spark, data_dir)
    tables["catalogue"] = tables.pop("mcc")
    tables |= {name: inputs.raw(spark, data_dir, table)
               for name, table in (("scores", "fraud_scores"), ("models", "fraud_models"), ("merchants", "merchants"))}
    return references.broken_references(tables)


# ------------------------------------------------------------------ geography

def nearby_fraud(spark: SparkSession, data_dir: str, radius_km: float = 50) -> DataFrame:
    """Fraud rate in the surroundings of every merchant."""
    return surroundings.nearby_fraud(inputs.lean_master(spark, data_dir), inputs.raw(spark, data_dir, "merchants"), radius_km)


def impossible_travel(spark: SparkSession, data_dir: str, max_speed_kmh: float = 900) -> DataFrame:
    """Payments too far from the card's previous one for the time between them."""
    return places.impossible_travel(inputs.transactions(spark, data_dir), inputs.raw(spark, data_dir, "merchants"),
                                    max_speed_kmh)


def distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from the card holder's home to the merchant of each payment, null for online ones."""
    return places.distance_from_home(inputs.transactions(spark, data_dir), inputs.users(spark, data_dir),
                                     inputs.raw(spark, data_dir, "merchants"))


# ---------------------------------------------------------------------- model
