"""Fraud, card and user analytics over master and the clean dimensions.

Every operator is one aggregate (partial on the map side, final after the
shuffle) whose result is small; related measures share one ``agg`` so the
input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cardwatch.operators.reuse import computed_once
from cardwatch.operators.running import running_totals
from cardwatch.functions import clip_upper, equal_width_bin, percent, safe_ratio

MONEY_SUM = "decimal(38,2)"


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _fraud_amount() -> F.Column:
    return _money_sum(F.when(F.col("is_fraud"), F.col("amount")))


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a consecutive ``rank``.

    The limit runs as a per-partition top-k then one merge of at most k rows
    per partition, so the window that numbers them sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


# ----------------------------------------------------------- headline figures

def fraud_kpi_aggs() -> list:
    """The aggregate expressions behind :func:`fraud_kpis`; they also run as a
    streaming aggregation, whose state keeps them current."""
    fraud, amount = F.col("is_fraud"), F.col("amount")
    return [
        F.count(F.lit(1)).alias("n_txn"),
        F.count_if(fraud).alias("n_fraud"),
        _money_sum(amount).alias("total_amount"),
        _fraud_amount().alias("fraud_amount"),
        F.avg(F.when(fraud, amount)).alias("_avg_fraud"),
        F.avg(F.when(~fraud, amount)).alias("_avg_legit"),
    ]


def fraud_kpi_columns(agg: DataFrame, high_rate_pct: float = 5.0) -> DataFrame:
    """Rates, means with zero defaults and the high-rate flag from the aggregates."""
    rate = percent("n_fraud", "n_txn")
    return agg.select(
        "n_txn", "n_fraud", rate.alias("fraud_rate_pct"), "total_amount", "fraud_amount",
        F.coalesce(F.col("_avg_fraud").cast("double"), F.lit(0.0)).alias("avg_fraud_amount"),
        F.coalesce(F.col("_avg_legit").cast("double"), F.lit(0.0)).alias("avg_legit_amount"),
        (rate > high_rate_pct).alias("is_high"))


def fraud_kpis(m: DataFrame, high_rate_pct: float = 5.0) -> DataFrame:
    """Counts, fraud rate, amounts and class means; zeros on no rows."""
    return fraud_kpi_columns(m.agg(*fraud_kpi_aggs()), high_rate_pct)


def selection_counts(m: DataFrame) -> DataFrame:
    return m.agg(F.count(F.lit(1)).alias("n_txn"), F.count_if("is_fraud").alias("n_fraud"))


def date_bounds(m: DataFrame) -> DataFrame:
    """First and last calendar day of ``date``."""
    return m.agg(F.min(F.to_date("date")).alias("min_date"),
                 F.max(F.to_date("date")).alias("max_date"))


# ------------------------------------------------------------ trends, shares

def monthly_trend(m: DataFrame) -> DataFrame:
    """Count and amount per (month, class); months without rows are absent."""
    return m.groupBy("month", "is_fraud").agg(
        F.count(F.lit(1)).alias("n_txn"), _money_sum("amount").alias("amount"))


def class_split(m: DataFrame) -> DataFrame:
    """Always two rows, legitimate then fraud, with count, share and amount."""
    fraud, amount = F.col("is_fraud"), F.col("amount")
    agg = m.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~fraud).alias("n0"), F.count_if(fraud).alias("n1"),
        _money_sum(F.when(~fraud, amount)).alias("a0"), _fraud_amount().alias("a1"))
    rows = F.array(
        F.struct(F.lit(False).alias("is_fraud"), F.col("n0").alias("n_txn"),
                 percent("n0", "n").alias("pct_txn"), F.col("a0").alias("amount")),
        F.struct(F.lit(True).alias("is_fraud"), F.col("n1").alias("n_txn"),
                 percent("n1", "n").alias("pct_txn"), F.col("a1").alias("amount")))
    return agg.select(F.inline(rows))


def label_coverage(m: DataFrame) -> DataFrame:
    """Per month: transactions, labelled ones, frauds and the labelled share."""
    agg = m.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_if("is_labeled").alias("n_labeled"),
        F.count_if("is_fraud").alias("n_fraud"))
    return agg.withColumn("pct_labeled", percent("n_labeled", "n_txn"))


def amount_histogram(m: DataFrame, bins: int = 60, cap: int = 2000) -> DataFrame:
    """Amounts per class in ``bins`` equal bins over [0, cap]; larger amounts
    are clipped into the last bin, never dropped. Bins are exact decimals."""
    clipped = clip_upper(F.col("amount"), F.lit(cap).cast("decimal(18,2)"))
    b = equal_width_bin(clipped, F.lit(0).cast("decimal(18,2)"),
                        F.lit(cap).cast("decimal(18,2)"), bins)
    agg = m.groupBy("is_fraud", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return agg.select("is_fraud", "bin",
                      ((F.col("bin") - 1) * F.lit(cap / bins)).cast("double").alias("lo"),
                      (F.col("bin") * F.lit(cap / bins)).cast("double").alias("hi"), "n")


def channel_breakdown(m: DataFrame) -> DataFrame:
    return (m.where(F.col("use_chip").isNotNull())
            .groupBy("use_chip", "is_fraud").agg(F.count(F.lit(1)).alias("n_txn")))


# ----------------------------------------------------------------- categories

def category_fraud(m: DataFrame) -> DataFrame:
    """Per category description: transactions, frauds, fraud amount and rate."""
    agg = (m.where(F.col("mcc_desc").isNotNull()).groupBy("mcc_desc").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_if("is_fraud").alias("n_fraud"),
        _fraud_amount().alias("fraud_amount")))
    return agg.withColumn("fraud_rate_pct", percent("n_fraud", "n_txn"))


def top_categories(m: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` categories with most frauds, ties by description."""
    top = _ranked(category_fraud(m), [F.desc("n_fraud"), F.asc("mcc_desc")], k)
    return top.select("rank", "mcc_desc", "n_txn", "n_fraud", "fraud_amount", "fraud_rate_pct")


def top_categories_by_amount(m: DataFrame, k: int = 15, within: int | None = 20) -> DataFrame:
    """The ``k`` largest fraud amounts among the ``within`` categories with
    most frauds (all categories when ``within`` is None)."""
    base = category_fraud(m) if within is None else top_categories(m, within).drop("rank")
    top = _ranked(base, [F.desc("fraud_amount"), F.asc("mcc_desc")], k)
    return top.select("rank", "mcc_desc", "n_txn", "n_fraud", "fraud_amount", "fraud_rate_pct")


def category_hierarchy(m: DataFrame) -> DataFrame:
    """Fraud count and amount per (sector, description) and per sector.

    The description level is aggregated from the fraud rows; the sector level
    from that small result, so the large input is aggregated only once.
    """
    desc = (m.where(F.col("is_fraud")).groupBy("mcc_group", "mcc_desc").agg(
        F.count(F.lit(1)).alias("n_fraud"), _money_sum("amount").alias("fraud_amount")))
    groups = desc.groupBy("mcc_group").agg(
        F.sum("n_fraud").alias("n_fraud"), _money_sum("fraud_amount").alias("fraud_amount"))
    return (desc.select(F.lit("desc").alias("level"), "mcc_group", "mcc_desc",
                        "n_fraud", "fraud_amount")
            .unionByName(groups.select(F.lit("group").alias("level"), "mcc_group",
                                       F.lit(None).cast("string").alias("mcc_desc"),
                                       "n_fraud", "fraud_amount")))


def state_fraud(m: DataFrame) -> DataFrame:
    return (m.where(F.col("is_fraud") & F.col("merchant_state").isNotNull())
            .groupBy("merchant_state").agg(F.count(F.lit(1)).alias("n_fraud"),
                                           _money_sum("amount").alias("fraud_amount")))


def merchant_fraud(m: DataFrame, prior_rate: float = 0.03, prior_weight: float = 50.0) -> DataFrame:
    """Per merchant: transactions, frauds, fraud amount, raw fraud rate and a
    rate shrunk toward ``prior_rate`` with the weight of ``prior_weight``
    transactions, so a merchant with one fraud in two payments does not rank
    above one with fifty in a thousand. A busy merchant is combined on the map
    side before the shuffle."""
    agg = (m.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_if("is_fraud").alias("n_fraud"),
        _fraud_amount().alias("fraud_amount")))
    shrunk = ((F.col("n_fraud") + F.lit(prior_weight * prior_rate))
              / (F.col("n_txn") + F.lit(prior_weight)))
    return agg.select("merchant_id", "n_txn", "n_fraud", "fraud_amount",
                      percent("n_fraud", "n_txn").alias("fraud_rate_pct"),
                      (F.lit(100.0) * shrunk).alias("smoothed_rate_pct"))


def error_fraud_rate(m: DataFrame) -> DataFrame:
    """Per reason in the comma-separated ``errors`` text (``None`` for no error):
    transactions, frauds and fraud rate. A transaction with two reasons counts
    under each."""
    reasons = m.select(F.explode(F.split("errors", ",")).alias("error"), "is_fraud")
    agg = reasons.groupBy("error").agg(F.count(F.lit(1)).alias("n_txn"),
                                       F.count_if("is_fraud").alias("n_fraud"))
    return agg.withColumn("fraud_rate_pct", percent("n_fraud", "n_txn"))


# ---------------------------------------------------------------------- users

def user_fraud(m: DataFrame) -> DataFrame:
    return (m.where(F.col("is_fraud")).groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("n_fraud"), _money_sum("amount").alias("fraud_amount")))


def top_fraud_users(m: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with most frauds (ties by id) with credit score and
    income. The k clients are broadcast to the users, then their rows to the ranking."""
    top = computed_once(_ranked(user_fraud(m), [F.desc("n_fraud"), F.asc("client_id")], k))
    profile = users.select(F.col("id").alias("_uid"), "credit_score", "yearly_income").join(
        F.broadcast(top.select(F.col("client_id").alias("_uid"))), "_uid")
    out = top.join(F.broadcast(profile), F.col("client_id") == F.col("_uid"), "left")
    return out.select("rank", "client_id", "n_fraud", "fraud_amount", "credit_score",
                      "yearly_income")


def debt_to_income(users: DataFrame, cap: float = 5.0) -> DataFrame:
    """Debt over income per user, null without both or with zero income,
    capped at ``cap``."""
    dti = safe_ratio("total_debt", "yearly_income")
    return (users.where(F.col("id").isNotNull())
            .select("id", "yearly_income", "total_debt", "credit_score",
                    clip_upper(dti, cap).alias("dti")))


def solvency_sample(users: DataFrame, n: int = 2000, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` users, each equally likely, chosen by a seeded
    hash of the id: the same seed gives the same rows however the input is
    partitioned. The top-n runs per partition first, so at most n rows per
    partition reach the final merge."""
    key = F.xxhash64(F.lit(seed), F.col("id"))
    return (debt_to_income(users).orderBy(key, F.col("id")).limit(n)
            .select("id", "yearly_income", "total_debt", "credit_score", "dti"))


def credit_score_histogram(users: DataFrame, bins: int = 40, lo: int = 300,
                           hi: int = 850) -> DataFrame:
    width = (hi - lo) / bins
    b = equal_width_bin(F.col("credit_score"), lo, hi, bins)
    agg = (users.where(F.col("credit_score").isNotNull())
           .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    return agg.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lo"),
                      (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("hi"), "n")


def profile_aggs(distinct_months=None) -> list:
    """Per-client aggregate expressions of :func:`user_risk_profile`.

    ``distinct_months`` replaces the distinct count of months (a stream keeps
    the set of months instead, since it cannot count distinct values)."""
    months = distinct_months if distinct_months is not None else \
        F.count_distinct("month").cast("int")
    return [
        F.count(F.lit(1)).alias("n_txn"),
        F.avg("amount").cast("double").alias("avg_amount"),
        F.count_if("is_fraud").alias("n_fraud"),
        _fraud_amount().alias("fraud_amount"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        months.alias("active_months"),
    ]


def user_risk_profile(m: DataFrame, prior_rate: float = 0.03,
                      prior_weight: float = 20.0) -> DataFrame:
    """Per client: activity, mean amount, frequency, frauds and a risk score.

    ``risk_score`` is the client's fraud rate shrunk toward ``prior_rate`` with
    the weight of ``prior_weight`` transactions, so one fraud in two
    transactions does not outrank ten in twenty: (frauds + w p) / (n + w),
    always within [0, 1].
    """
    agg = m.groupBy("client_id").agg(*profile_aggs())
    return profile_columns(agg, prior_rate, prior_weight)


def profile_columns(agg: DataFrame, prior_rate: float = 0.03,
                    prior_weight: float = 20.0) -> DataFrame:
    """Derived columns of a client profile from its counts."""
    risk = ((F.col("n_fraud") + F.lit(prior_weight * prior_rate))
            / (F.col("n_txn") + F.lit(prior_weight)))
    return agg.select(
        "client_id", "n_txn", "avg_amount", "n_fraud", "fraud_amount", "first_date",
        "last_date", "active_months",
        safe_ratio("n_txn", "active_months").alias("txn_per_month"),
        risk.cast("double").alias("risk_score"))


# ---------------------------------------------------------------------- cards

def card_kpis(cards: DataFrame) -> DataFrame:
    """Portfolio exposure over all clean cards; a null flag is not counted."""
    agg = cards.agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count_if(F.col("card_on_dark_web")).alias("n_dark_web"),
        F.count_if(F.col("has_chip") == F.lit(False)).alias("n_no_chip"),
        F.avg("credit_limit").cast("double").alias("avg_credit_limit"))
    return agg.select("n_cards", "n_dark_web", percent("n_dark_web", "n_cards").alias("pct_dark_web"),
                      "n_no_chip", "avg_credit_limit")


def _with_share(df: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add each row's percentage of the column total (``df`` is a small result)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(share_col, percent(F.col(count_col), total))


def brand_distribution(cards: DataFrame) -> DataFrame:
    agg = (cards.where(F.col("card_brand").isNotNull())
           .groupBy("card_brand").agg(F.count(F.lit(1)).alias("n_cards")))
    return _with_share(agg, "n_cards", "pct")


def dark_web_by_type(cards: DataFrame) -> DataFrame:
    agg = (cards.where(F.col("card_type").isNotNull()).groupBy("card_type").agg(
        F.count(F.lit(1)).alias("n_cards"), F.count_if("card_on_dark_web").alias("n_dark_web")))
    return agg.withColumn("risk_rate_pct", percent("n_dark_web", "n_cards"))


# --------------------------------------------------------- amount quantiles

def amount_quantile(m: DataFrame, q: float = 0.99, col: str = "amount",
                    alias: str = "amount_p99") -> DataFrame:
    """Exact, linearly interpolated quantile ``q`` of ``col``.

    With n values sorted, p = 1 + q (n - 1), k = floor(p): the result is
    v_k + (p - k)(v_(k+1) - v_k). One row; null on no rows.

    Rows are counted per distinct value before they are ranked, and the running
    counts are taken range by range, so no task sorts the whole column.
    """
    counts = (m.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("c")))
    p = F.lit(1.0) + F.lit(q) * (F.col("total_c") - 1)
    k = F.floor(p)
    holds = lambda rank: (F.col("cum_c") - F.col("c") < rank) & (rank <= F.col("cum_c"))
    found = running_totals(counts, [], "_v", ["c"]).agg(
        F.max(F.when(holds(k), F.col("_v"))).alias("vk"),
        F.max(F.when(holds(k + 1), F.col("_v"))).alias("vk1"),
        F.max(p - k).alias("part"))
    above = F.coalesce(F.col("vk1"), F.col("vk"))
    return found.select((F.col("vk") + F.col("part") * (above - F.col("vk"))).alias(alias))


def amount_quantile_approx(m: DataFrame, q: float = 0.99, col: str = "amount",
                           alias: str = "amount_p99", accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile ``q``: one of the input values whose rank is within
    n / ``accuracy`` of q n. Mergeable sketches, fixed memory per task."""
    return m.agg(F.percentile_approx(F.col(col).cast("double"), q, accuracy).alias(alias))
