"""The master table: every clean transaction with its calendar keys, fraud
label, merchant category and card type. All analytics read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.functions import OTHER_SECTOR, UNKNOWN_DESCRIPTION
from cardwatch.operators.joins import lookup_join, small_side
from cardwatch.schemas import CLEAN_CARD_COLUMNS, CLEAN_TRANSACTION_COLUMNS, names

#: Catalogues are a few hundred codes; broadcast them up to this many rows.
MCC_BROADCAST_ROWS = 100_000


def with_calendar(df: DataFrame, col: str = "date") -> DataFrame:
    """Add ``year`` (int) and ``month`` (``YYYY-MM``) of ``col``."""
    return (df.withColumn("year", F.year(col))
            .withColumn("month", F.date_format(col, "yyyy-MM")))


def attach_labels(txn: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add ``is_labeled`` and ``is_fraud`` (false when unlabelled).

    Both sides are large and the clean labels are already hash-partitioned by
    transaction id, so this is a sort-merge join without a second label shuffle.
    """
    if labels is None:
        return txn.withColumn("is_labeled", F.lit(False)).withColumn("is_fraud", F.lit(False))
    lab = labels.select(F.col("transaction_id").alias("_tid"),
                        F.col("is_fraud").alias("_label"))
    out = txn.join(lab, txn["id"] == lab["_tid"], "left")
    return (out.withColumn("is_labeled", F.col("_tid").isNotNull())
            .withColumn("is_fraud", F.coalesce(F.col("_label"), F.lit(False)))
            .drop("_tid", "_label"))


def attach_mcc(txn: DataFrame, mcc: DataFrame | None) -> DataFrame:
    """Add ``mcc_desc`` and ``mcc_group`` by exact text match of ``mcc`` to a
    catalogue code; an unknown code gets ``Unknown`` / ``Other``."""
    if mcc is None:
        return (txn.withColumn("mcc_desc", F.lit(UNKNOWN_DESCRIPTION))
                .withColumn("mcc_group", F.lit(OTHER_SECTOR)))
    cat = mcc.select(F.col("code").alias("_code"), F.col("description").alias("_desc"),
                     F.col("category_group").alias("_group"))
    cat = small_side(cat, MCC_BROADCAST_ROWS)
    out = txn.join(cat, txn["mcc"] == cat["_code"], "left")
    matched = F.col("_code").isNotNull()
    return (out.withColumn("mcc_desc", F.when(matched, F.col("_desc"))
                           .otherwise(F.lit(UNKNOWN_DESCRIPTION)))
            .withColumn("mcc_group", F.when(matched, F.col("_group"))
                        .otherwise(F.lit(OTHER_SECTOR)))
            .drop("_code", "_desc", "_group"))


def attach_card_columns(txn: DataFrame, cards: DataFrame | None,
                        columns=("card_type",)) -> DataFrame:
    """Add card columns of the clean card whose id equals ``card_id`` (null when
    there is none). The payments of a hot card are spread over several tasks."""
    columns = list(columns)
    if cards is None:
        kinds = dict(CLEAN_CARD_COLUMNS)
        return txn.withColumns({c: F.lit(None).cast(kinds[c]) for c in columns})
    side = cards.select(F.col("id").alias("_card_id"), *columns)
    return lookup_join(txn, side, "card_id", "_card_id", row_id="id")


def build_master(txn: DataFrame, labels: DataFrame | None = None,
                 mcc: DataFrame | None = None, cards: DataFrame | None = None) -> DataFrame:
    """Enrich clean transactions into master; the row count never changes
    because every right-hand key is unique after cleaning."""
    m = with_calendar(txn)
    m = attach_labels(m, labels)
    m = attach_mcc(m, mcc)
    m = attach_card_columns(m, cards, ["card_type"])
    order = names(CLEAN_TRANSACTION_COLUMNS) + ["year", "month", "is_labeled", "is_fraud",
                                                "mcc_desc", "mcc_group", "card_type"]
    extra = [c for c in txn.columns if c not in order]
    return m.select(*order, *extra)
