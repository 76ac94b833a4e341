"""The clean tables and master of a data folder, as lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import cleaning
from cardwatch.operators.master import build_master
from cardwatch.operators.revisions import labels_known_at
from cardwatch.schemas import RAW_TRANSACTION_COLUMNS
from cardwatch.sources import read_table


#: Raw tables read with a declared schema rather than the file's own.
DECLARED = {"transactions_raw": RAW_TRANSACTION_COLUMNS}


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, columns=DECLARED.get(name))


def transactions(spark, data_dir) -> DataFrame:
    return cleaning.clean_transactions(raw(spark, data_dir, "transactions_raw"))


def cards(spark, data_dir) -> DataFrame:
    return cleaning.clean_cards(raw(spark, data_dir, "cards_raw"))


def users(spark, data_dir) -> DataFrame:
    return cleaning.clean_users(raw(spark, data_dir, "users_raw"))


def labels(spark, data_dir) -> DataFrame:
    return cleaning.clean_labels(raw(spark, data_dir, "fraud_label_files"))


def mcc_catalog(spark, data_dir) -> DataFrame:
    return cleaning.build_mcc_catalog(raw(spark, data_dir, "mcc_codes"))


def master(spark, data_dir, with_mcc: bool = True, with_cards: bool = True, known_at=None) -> DataFrame:
    """Master over the data folder; with ``known_at`` (a time), only labels received by then count.

    Every join of master is a left join on a unique key, so it never changes
    the rows. A job that reads neither the category columns nor the card type
    can leave those joins out (``with_mcc`` / ``with_cards`` False) and gets the
    same rows without shuffling every transaction by card; the left-out columns
    then hold their defaults.
    """
    known = labels(spark, data_dir) if known_at is None else labels_known_at(raw(spark, data_dir, "fraud_label_files"), known_at)
    return build_master(transactions(spark, data_dir), known,
                        mcc_catalog(spark, data_dir) if with_mcc else None,
                        cards(spark, data_dir) if with_cards else None)


def lean_master(spark, data_dir) -> DataFrame:
    """Master without the category and card joins, for jobs that read neither."""
    return master(spark, data_dir, with_mcc=False, with_cards=False)


def clean_tables(spark, data_dir) -> dict[str, DataFrame]:
    return {"transactions": transactions(spark, data_dir), "cards": cards(spark, data_dir),
            "users": users(spark, data_dir), "labels": labels(spark, data_dir),
            "mcc": mcc_catalog(spark, data_dir)}
