"""Column layouts of the raw and clean tables, and of the derived ones."""

from __future__ import annotations

#: Clean transactions, in output order. Raw rows carry money and dates as text.
CLEAN_TRANSACTION_COLUMNS = [
    ("row_seq", "bigint"), ("id", "bigint"), ("date", "timestamp_ntz"),
    ("client_id", "bigint"), ("card_id", "bigint"), ("amount", "decimal(18,2)"),
    ("use_chip", "string"), ("merchant_id", "bigint"), ("merchant_name", "string"),
    ("merchant_city", "string"), ("merchant_state", "string"), ("zip", "string"),
    ("mcc", "string"), ("errors", "string"),
]

CLEAN_CARD_COLUMNS = [
    ("row_seq", "bigint"), ("id", "bigint"), ("client_id", "bigint"),
    ("card_brand", "string"), ("card_type", "string"), ("card_number", "string"),
    ("expires", "date"), ("has_chip", "boolean"), ("num_cards_issued", "int"),
    ("credit_limit", "decimal(18,2)"), ("acct_open_date", "date"),
    ("year_pin_last_changed", "int"), ("card_on_dark_web", "boolean"),
]

CLEAN_USER_COLUMNS = [
    ("row_seq", "bigint"), ("id", "bigint"), ("current_age", "int"),
    ("retirement_age", "int"), ("birth_year", "int"), ("birth_month", "int"),
    ("gender", "string"), ("address", "string"), ("latitude", "double"),
    ("longitude", "double"), ("per_capita_income", "decimal(18,2)"),
    ("yearly_income", "decimal(18,2)"), ("total_debt", "decimal(18,2)"),
    ("credit_score", "int"), ("num_credit_cards", "int"),
]

CLEAN_LABEL_COLUMNS = [("transaction_id", "bigint"), ("is_fraud", "boolean")]

MCC_CATALOG_COLUMNS = [("code", "string"), ("description", "string"),
                       ("category_group", "string")]

#: Columns master adds to a clean transaction.
MASTER_EXTRA_COLUMNS = [
    ("year", "int"), ("month", "string"), ("is_labeled", "boolean"),
    ("is_fraud", "boolean"), ("mcc_desc", "string"), ("mcc_group", "string"),
    ("card_type", "string"),
]

MASTER_COLUMNS = CLEAN_TRANSACTION_COLUMNS + MASTER_EXTRA_COLUMNS

#: Clean tables by short name, as used in reports and exports.
CLEAN_TABLES = {
    "transactions": CLEAN_TRANSACTION_COLUMNS,
    "cards": CLEAN_CARD_COLUMNS,
    "users": CLEAN_USER_COLUMNS,
    "labels": CLEAN_LABEL_COLUMNS,
    "mcc": MCC_CATALOG_COLUMNS,
}

#: Declared types of raw transactions: money and dates stay text for the cleaner.
RAW_TRANSACTION_COLUMNS = [
    ("row_seq", "bigint"), ("id", "bigint"), ("date", "string"), ("client_id", "bigint"),
    ("card_id", "bigint"), ("amount", "string"), ("use_chip", "string"),
    ("merchant_id", "bigint"), ("merchant_name", "string"), ("merchant_city", "string"),
    ("merchant_state", "string"), ("zip", "string"), ("mcc", "string"), ("errors", "string"),
]

#: Raw tables the jobs read, by file name in a data folder.
RAW_TABLES = ["transactions_raw", "cards_raw", "users_raw", "fraud_label_files",
              "fraud_scores", "mcc_codes", "fraud_models"]


def ddl(columns) -> str:
    """A DDL schema string from (name, type) pairs."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def names(columns) -> list[str]:
    return [name for name, _ in columns]
