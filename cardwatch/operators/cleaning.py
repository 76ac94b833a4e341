"""Cleaning rules for the five raw sources.

Each source has two views of the same rules:

* ``*_outcomes(raw)`` gives every raw row exactly one outcome - the first rule
  it fails, or ``kept`` - for audits and quarantine tables;
* ``clean_*(raw)`` gives the kept rows with parsed, typed columns.

Rows are assessed in file order (``row_seq``): among valid rows with the same
key, the lowest ``row_seq`` is kept and the others are ``duplicate``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from cardwatch.functions import (
    parse_money, parse_timestamp, parse_month_year, parse_upper_yes_no,
    parse_trimmed_yes_no, parse_label_value, parse_id_text, mcc_group,
)
from cardwatch.operators.dedup import first_rows, mark_first
from cardwatch.schemas import (
    CLEAN_TRANSACTION_COLUMNS, CLEAN_CARD_COLUMNS, CLEAN_USER_COLUMNS, names,
)
from cardwatch.sources.labels import read_label_entries

KEPT = "kept"
DUPLICATE = "duplicate"

#: Outcomes in the order they are tested, per source.
TRANSACTION_OUTCOMES = ["empty_row", "missing_key", "invalid_amount", "invalid_date",
                        DUPLICATE, KEPT]
CARD_OUTCOMES = ["missing_key", DUPLICATE, KEPT]
USER_OUTCOMES = ["invalid_credit_score", "invalid_age", "invalid_coordinates",
                 DUPLICATE, KEPT]
LABEL_OUTCOMES = ["invalid_id", "invalid_label", DUPLICATE, KEPT]
MCC_OUTCOMES = [KEPT]


def first_failure(rules) -> F.Column:
    """The name of the first rule in ``rules`` (name, failed) that fails, or null."""
    expr = None
    for name, failed in rules:
        expr = F.when(failed, name) if expr is None else expr.when(failed, name)
    return expr


def _assess(rejects, keys, order, df: DataFrame) -> DataFrame:
    """Add ``outcome``: the first failed rule, else kept / duplicate by key."""
    df = mark_first(df.withColumn("_reject", first_failure(rejects)), keys, order,
                    flag="_first", among=F.col("_reject").isNull())
    outcome = F.coalesce(
        F.col("_reject"), F.when(F.col("_first"), F.lit(KEPT)).otherwise(F.lit(DUPLICATE)))
    return df.withColumn("outcome", outcome).drop("_reject", "_first")


def _count_outcomes(rejects, keys, df: DataFrame) -> DataFrame:
    """``outcome, n_rows``: rows per outcome from one scan. Of each key's valid rows
    one is kept and the others are duplicates, whichever comes first."""
    assessed = df.select(first_failure(rejects).alias("_reject"), *keys)
    key = F.when(F.col("_reject").isNull(), F.struct(*keys))
    per_key = assessed.groupBy("_reject", key.alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    sums = per_key.groupBy("_reject").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("keys"))
    row = lambda name, n: F.struct(name.alias("outcome"), n.alias("n_rows"))
    rows = F.when(F.col("_reject").isNotNull(), F.array(row(F.col("_reject"), F.col("n")))).otherwise(
        F.array(row(F.lit(KEPT), F.col("keys")), row(F.lit(DUPLICATE), F.col("n") - F.col("keys"))))
    return sums.select(F.inline(rows)).where(F.col("n_rows") > 0)


# ---------------------------------------------------------------- transactions

def transaction_rules(raw: DataFrame):
    data_cols = [c for c in raw.columns if c != "row_seq"]
    empty = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in data_cols])
    missing_key = F.col("id").isNull() | F.col("client_id").isNull() | F.col("card_id").isNull()
    amount = parse_money("amount")
    return [
        ("empty_row", empty),
        ("missing_key", missing_key),
        ("invalid_amount", amount.isNull() | (amount < 0)),
        ("invalid_date", parse_timestamp("date").isNull()),
    ]


def transaction_outcomes(raw: DataFrame) -> DataFrame:
    """Every raw transaction with its ``outcome`` (see ``TRANSACTION_OUTCOMES``)."""
    return _assess(transaction_rules(raw), ["id"], ["row_seq"], raw)


def count_transaction_outcomes(raw: DataFrame) -> DataFrame:
    """Raw transactions per outcome: ``outcome, n_rows``."""
    return _count_outcomes(transaction_rules(raw), ["id"], raw)


def typed_transactions(df: DataFrame) -> DataFrame:
    extra = [c for c in df.columns if c not in names(CLEAN_TRANSACTION_COLUMNS)]
    cols = []
    for name, kind in CLEAN_TRANSACTION_COLUMNS:
        if name == "amount":
            cols.append(parse_money("amount").alias("amount"))
        elif name == "date":
            cols.append(parse_timestamp("date").alias("date"))
        elif name == "errors":
            cols.append(F.coalesce(F.col("errors"), F.lit("None")).alias("errors"))
        else:
            cols.append(F.col(name).cast(kind).alias(name))
    return df.select(*cols, *extra)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """One valid row per transaction id, the first valid one in file order.

    Money becomes ``decimal(18,2)``, the date a timestamp without time zone and
    a missing ``errors`` the text ``None``; text is never trimmed or re-cased.
    """
    # An empty row has a null id, so the key rule already rejects it; leaving the
    # every-column emptiness test out lets the scan read only the columns used.
    rules = [f for name, f in transaction_rules(raw) if name != "empty_row"]
    valid = raw.where(~F.coalesce(reduce(lambda a, b: a | b, rules), F.lit(False)))
    return typed_transactions(first_rows(valid, ["id"], ["row_seq"]))


# ---------------------------------------------------------------------- cards

def _card_rules():
    return [("missing_key", F.col("id").isNull() | F.col("client_id").isNull())]


def card_outcomes(raw: DataFrame) -> DataFrame:
    """Every raw card row with its ``outcome`` (see ``CARD_OUTCOMES``)."""
    return _assess(_card_rules(), ["id"], ["row_seq"], raw)


def typed_cards(df: DataFrame) -> DataFrame:
    parsed = {
        "credit_limit": parse_money("credit_limit"),
        "expires": parse_month_year("expires"),
        "acct_open_date": parse_month_year("acct_open_date"),
        "has_chip": parse_upper_yes_no("has_chip"),
        "card_on_dark_web": parse_trimmed_yes_no("card_on_dark_web"),
    }
    extra = [c for c in df.columns if c not in names(CLEAN_CARD_COLUMNS)]
    cols = [parsed.get(n, F.col(n)).cast(k).alias(n) for n, k in CLEAN_CARD_COLUMNS]
    return df.select(*cols, *extra)


def clean_cards(raw: DataFrame) -> DataFrame:
    """Cards with both keys, the first row per card id, money, month dates and
    the two yes/no flags parsed (``has_chip`` upper-cased without trimming,
    ``card_on_dark_web`` trimmed with its case kept)."""
    valid = raw.where(F.col("id").isNotNull() & F.col("client_id").isNotNull())
    return typed_cards(first_rows(valid, ["id"], ["row_seq"]))


# ---------------------------------------------------------------------- users

def _user_rules():
    score, age = F.col("credit_score"), F.col("current_age")
    lat, lon = F.col("latitude"), F.col("longitude")
    return [
        ("invalid_credit_score", score.isNotNull() & ~score.between(300, 850)),
        ("invalid_age", age.isNotNull() & ~age.between(18, 110)),
        ("invalid_coordinates",
         ~F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))),
    ]


def user_outcomes(raw: DataFrame) -> DataFrame:
    """Every raw user row with its ``outcome`` (see ``USER_OUTCOMES``)."""
    return _assess(_user_rules(), ["id"], ["row_seq"], raw)


def typed_users(df: DataFrame) -> DataFrame:
    money = ("per_capita_income", "yearly_income", "total_debt")
    extra = [c for c in df.columns if c not in names(CLEAN_USER_COLUMNS)]
    cols = [(parse_money(n) if n in money else F.col(n)).cast(k).alias(n)
            for n, k in CLEAN_USER_COLUMNS]
    return df.select(*cols, *extra)


def clean_users(raw: DataFrame) -> DataFrame:
    """Users with in-range credit score and age (null allowed) and valid,
    present coordinates; the first row per id (a null id is one key value)."""
    failed = reduce(lambda a, b: a | b, [f for _, f in _user_rules()])
    valid = raw.where(~F.coalesce(failed, F.lit(False)))
    return typed_users(first_rows(valid, ["id"], ["row_seq"]))


# --------------------------------------------------------------------- labels

def parsed_labels(label_files: DataFrame, carry=()) -> DataFrame:
    """Label entries with ``transaction_id`` and ``is_fraud`` converted (either
    may be null), in document order: ``file_id, position``; ``carry`` columns of
    the files pass through."""
    entries = read_label_entries(label_files, keep_values=True, carry=carry)
    return entries.select(
        "file_id", "position",
        parse_id_text("raw_id").alias("transaction_id"),
        parse_label_value("label_value").alias("is_fraud"), *carry)


def label_outcomes(entries: DataFrame) -> DataFrame:
    """Every entry of :func:`parsed_labels` with its ``outcome`` (see ``LABEL_OUTCOMES``)."""
    rules = [("invalid_id", F.col("transaction_id").isNull()),
             ("invalid_label", F.col("is_fraud").isNull())]
    return _assess(rules, ["transaction_id"], ["file_id", "position"], entries)


def clean_labels(label_files: DataFrame) -> DataFrame:
    """One boolean label per transaction id: its first valid entry in
    (``file_id``, position) order. Hash-partitioned by ``transaction_id``."""
    entries = parsed_labels(label_files).where(
        F.col("transaction_id").isNotNull() & F.col("is_fraud").isNotNull())
    first = entries.groupBy("transaction_id").agg(
        F.min(F.struct("file_id", "position", "is_fraud")).alias("_f"))
    return first.select("transaction_id", F.col("_f.is_fraud").alias("is_fraud"))


# ------------------------------------------------------------ category codes

def build_mcc_catalog(mcc_codes: DataFrame) -> DataFrame:
    """Catalogue codes with their description and merchant sector."""
    return mcc_codes.select(
        F.col("code").cast("string").alias("code"),
        F.col("description").cast("string").alias("description"),
        mcc_group("code").alias("category_group"))


def mcc_outcomes(mcc_codes: DataFrame) -> DataFrame:
    """Every catalogue row is kept."""
    return mcc_codes.withColumn("outcome", F.lit(KEPT))
