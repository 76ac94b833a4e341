from pyspark.sql import functions as F

from cardwatch.operators import cleaning
from cardwatch.operators.dedup import first_rows, mark_first

TXN_SCHEMA = ("row_seq bigint, id bigint, date string, client_id bigint, card_id bigint, "
              "amount string, use_chip string, merchant_id bigint, merchant_name string, "
              "merchant_city string, merchant_state string, zip string, mcc string, errors string")


def _txn(rows):
    full = []
    for seq, (tid, date, amount) in enumerate(rows):
        keys = (5, 9) if tid is not None or date is not None or amount is not None else (None, None)
        full.append((seq, tid, date, keys[0], keys[1], amount, "Chip Transaction" if keys[0] else None,
                     None, None, None, None, None, None, None))
    return full


def test_transaction_outcomes_follow_file_order(spark):
    rows = _txn([
        (1, "2020-01-05 10:00:00", "$-5.00"),
        (1, "2020-01-05 11:00:00", "$20.00"),
        (1, "2020-01-05 09:00:00", "$30.00"),
        (2, "2020-02-30 00:00:00", "$10.00"),
        (3, "2020-02-01 00:00:00", "$0.00"),
        (4, "junk", "junk"),
        (None, "2020-02-02 00:00:00", "$1.00"),
        (None, None, None),
    ])
    raw = spark.createDataFrame(rows, TXN_SCHEMA)
    got = {r.row_seq: r.outcome for r in cleaning.transaction_outcomes(raw).collect()}
    assert got == {0: "invalid_amount", 1: "kept", 2: "duplicate", 3: "invalid_date",
                   4: "kept", 5: "invalid_amount", 6: "missing_key", 7: "empty_row"}
    clean = {r.id: r for r in cleaning.clean_transactions(raw).collect()}
    assert sorted(clean) == [1, 3]
    assert str(clean[1].amount) == "20.00" and clean[1].row_seq == 1
    assert clean[1].errors == "None"


def test_card_and_user_rules(spark):
    cards = spark.createDataFrame([
        (0, 1, 10, "Visa", "Debit", "4", "12/2022", "yes", 1, "$1,000", "1/2020", 2020, " Yes "),
        (1, 1, 10, "Visa", "Debit", "4", "13/2020", "NO", 1, "unknown", "x", 2020, "YES"),
        (2, 2, None, "Amex", "Credit", "4", None, " YES", 1, "$0", None, 2020, "No"),
        (3, 3, 11, "Amex", "Credit", "4", None, "Y", 1, None, None, 2020, None),
    ], "row_seq bigint, id bigint, client_id bigint, card_brand string, card_type string, "
       "card_number string, expires string, has_chip string, num_cards_issued int, "
       "credit_limit string, acct_open_date string, year_pin_last_changed int, "
       "card_on_dark_web string")
    outcomes = {r.row_seq: r.outcome for r in cleaning.card_outcomes(cards).collect()}
    assert outcomes == {0: "kept", 1: "duplicate", 2: "missing_key", 3: "kept"}
    clean = {r.id: r for r in cleaning.clean_cards(cards).collect()}
    assert clean[1].has_chip is True and clean[1].card_on_dark_web is True
    assert str(clean[1].credit_limit) == "1000.00" and clean[1].expires.month == 12
    assert clean[3].has_chip is None

    users = spark.createDataFrame([
        (0, 1, 17, 300, 90.0, 10.0, "$1"), (1, 1, 18, 850, 90.0, 10.0, "$2"),
        (2, 2, 110, None, 90.1, 10.0, "$3"), (3, 3, None, 299, 1.0, 1.0, "$4"),
        (4, None, 30, 500, 1.0, 1.0, "n/a"), (5, None, 30, 500, 1.0, 1.0, "$6"),
        (6, 4, 30, None, None, 1.0, "$7"),
    ], "row_seq bigint, id bigint, current_age int, credit_score int, latitude double, "
       "longitude double, yearly_income string")
    outcomes = {r.row_seq: r.outcome for r in cleaning.user_outcomes(users).collect()}
    assert outcomes == {0: "invalid_age", 1: "kept", 2: "invalid_coordinates",
                        3: "invalid_credit_score", 4: "kept", 5: "duplicate",
                        6: "invalid_coordinates"}
    clean = cleaning.clean_users(users.select(
        "row_seq", "id", "current_age", F.lit(None).cast("int").alias("retirement_age"),
        F.lit(None).cast("int").alias("birth_year"), F.lit(None).cast("int").alias("birth_month"),
        F.lit(None).cast("string").alias("gender"), F.lit(None).cast("string").alias("address"),
        "latitude", "longitude", F.lit(None).cast("string").alias("per_capita_income"),
        "yearly_income", F.lit(None).cast("string").alias("total_debt"), "credit_score",
        F.lit(None).cast("int").alias("num_credit_cards")))
    assert sorted(r.row_seq for r in clean.collect()) == [1, 4]


def test_first_rows_match_brute_force_with_hot_key(spark):
    # one key holds most rows; keys include null
    rows = [(i, 7 if i % 3 else (None if i % 5 == 0 else i % 11), f"v{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "seq bigint, k bigint, v string").repartition(7)
    expected = {}
    for seq, k, v in rows:
        if k not in expected or seq < expected[k][0]:
            expected[k] = (seq, v)
    got = {r.k: (r.seq, r.v) for r in first_rows(df, ["k"], ["seq"]).collect()}
    assert got == expected
    marked = {r.seq: r.is_first for r in mark_first(df, ["k"], ["seq"]).collect()}
    assert {s for s, f in marked.items() if f} == {s for s, _ in expected.values()}


def test_audit_adds_up_on_odd_tables(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/transactions_raw.parquet")
    assessed = cleaning.transaction_outcomes(raw)
    counts = {r.outcome: r["count"] for r in assessed.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == raw.count()
    clean = cleaning.clean_transactions(raw)
    assert counts["kept"] == clean.count() == clean.select("id").distinct().count()
