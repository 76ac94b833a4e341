"""Every dashboard panel for one filter setting, as one plan.

The panels share the filtered master. Each panel reads other columns, so the
branches of one union would not share their scans; instead the filtered master is
projected to the columns the panels read and stored once, as are the model scores of
its transactions, and every panel aggregates these.
The result is in long form - ``panel, key, metric, value`` - which any chart
layer can pivot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.functions import safe_ratio
from cardwatch.operators import analytics, evaluation, filters
from cardwatch.operators.reuse import computed_once
from cardwatch.plans import inputs


def to_long(df: DataFrame, panel: str, keys: list[str]) -> DataFrame:
    """One row per (row of ``df``, numeric column): panel, key text, metric, value."""
    numeric = [c for c, t in df.dtypes if c not in keys
               and (t in ("bigint", "int", "double", "boolean") or t.startswith("decimal"))]
    key = (F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
           if keys else F.lit(""))
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                      for c in numeric])
    return df.select(F.lit(panel).alias("panel"), key.alias("key"), F.inline(pairs))


def curve_points(pairs: DataFrame) -> DataFrame:
    """Each model's ROC and precision-recall curves at a hundred thresholds, enough to draw them."""
    sweep = evaluation.threshold_sweep(pairs)
    return sweep.select("model_id", "threshold", safe_ratio("fp", F.col("fp") + F.col("tn")).alias("fpr"),
                        safe_ratio("tp", F.col("tp") + F.col("fn")).alias("tpr"), "precision", "recall")


def filter_controls(m: DataFrame) -> DataFrame:
    """What the filters offer: first and last day (as days since 1970) and the largest minimum amount."""
    days = analytics.date_bounds(m)
    return days.select(*[F.unix_date(F.to_date(c)).alias(c) for c in days.columns]).crossJoin(analytics.amount_quantile(m, 0.99))


def dashboard_panels(m: DataFrame, cards: DataFrame, users: DataFrame, pairs: DataFrame,
                     threshold: float = 0.5) -> DataFrame:
    """All panels over an already filtered master (cards and users ignore filters)."""
    choices = filters.filter_choices(m)
    panels = [
        to_long(filter_controls(m), "filter_controls", []),
        to_long(choices.withColumn("offered", F.lit(1)), "filter_choices", choices.columns),
        to_long(analytics.solvency_sample(users), "solvency_sample", ["id"]),
        to_long(curve_points(pairs), "curves", ["model_id", "threshold"]),
        to_long(evaluation.areas(evaluation.score_counts(pairs)), "curve_areas", ["model_id"]),
        to_long(analytics.selection_counts(m), "selection_counts", []),
        to_long(analytics.fraud_kpis(m), "fraud_kpis", []),
        to_long(analytics.monthly_trend(m), "monthly_trend", ["month", "is_fraud"]),
        to_long(analytics.class_split(m), "class_split", ["is_fraud"]),
        to_long(analytics.amount_histogram(m), "amount_histogram", ["is_fraud", "bin"]),
        to_long(analytics.channel_breakdown(m), "channel_breakdown", ["use_chip", "is_fraud"]),
        to_long(analytics.top_categories(m), "top_categories", ["rank", "mcc_desc"]),
        to_long(analytics.top_categories_by_amount(m), "top_categories_by_amount",
                ["rank", "mcc_desc"]),
        to_long(analytics.category_hierarchy(m), "category_hierarchy",
                ["level", "mcc_group", "mcc_desc"]),
        to_long(analytics.state_fraud(m), "state_fraud", ["merchant_state"]),
        to_long(analytics.card_kpis(cards), "card_kpis", []),
        to_long(analytics.brand_distribution(cards), "brand_distribution", ["card_brand"]),
        to_long(analytics.dark_web_by_type(cards), "dark_web_by_type", ["card_type"]),
        to_long(analytics.credit_score_histogram(users), "credit_score_histogram", ["bin"]),
        to_long(analytics.top_fraud_users(m, users), "top_fraud_users", ["rank", "client_id"]),
        to_long(evaluation.threshold_metrics(pairs, threshold), "threshold_metrics",
                ["model_id"]),
        to_long(evaluation.confusion_matrix(pairs, threshold), "confusion_matrix",
                ["model_id"]),
        to_long(evaluation.score_histogram(pairs), "score_histogram",
                ["model_id", "is_fraud", "bin"]),
    ]
    return reduce(lambda a, b: a.unionByName(b), panels)


#: Master columns the panels read.
PANEL_COLUMNS = ["id", "date", "client_id", "amount", "use_chip", "merchant_state", "month",
                 "is_fraud", "mcc_desc", "mcc_group", "card_type"]


def dashboard_refresh(spark: SparkSession, data_dir: str, start=None, end=None,
                      card_type=filters.ALL, mcc_group=filters.ALL, min_amount=0,
                      threshold: float = 0.5) -> DataFrame:
    """Recompute every panel for one filter setting; model metrics use the
    scores of the filtered transactions."""
    m = filters.apply_filters(inputs.master(spark, data_dir), start, end, card_type,
                              mcc_group, min_amount)
    m = computed_once(m.select(*PANEL_COLUMNS))
    cards = computed_once(inputs.cards(spark, data_dir))
    users = computed_once(inputs.users(spark, data_dir))
    pairs = computed_once(evaluation.scored_pairs(inputs.raw(spark, data_dir, "fraud_scores"), m))
    return dashboard_panels(m, cards, users, pairs, threshold)
