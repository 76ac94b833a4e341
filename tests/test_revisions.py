"""Labels as known at a past time, over made-up label files."""

import datetime as dt

import pytest

from cardwatch.operators import cleaning, revisions
from pyspark.sql import functions as F

# the file received last comes first in order, two arrive at once, and one changes nothing
FILES = [(2, '{"1": "Yes", "2": "No"}', "2024-01-01"), (3, '{"1": "No", "3": "Yes"}', "2024-01-02"), (4, '{"4": "Yes"}', "2024-01-02"),
         (5, '{"1": "No"}', "2024-01-03"), (1, '{"1": "No", "2": "Yes", "9": "Yes"}', "2024-01-04")]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_id bigint, body string, received_at string").withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))


def test_figures_follow_each_delivery(spark, files):
    txn = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, "b", 40), (4, "b", 80), (5, "c", 1)], "id bigint, month string, amount int")
    got = {(r.known_at.day, r.month): (r.n_txn, r.n_labeled, r.n_fraud, int(r.fraud_amount))
           for r in revisions.fraud_revisions(txn, files).collect()}
    assert got == {(1, "a"): (2, 2, 1, 10), (2, "a"): (2, 2, 1, 10), (3, "a"): (2, 2, 1, 10), (4, "a"): (2, 2, 1, 20),
                   (1, "b"): (2, 0, 0, 0), (2, "b"): (2, 2, 2, 120), (3, "b"): (2, 2, 2, 120), (4, "b"): (2, 2, 2, 120),
                   **{(day, "c"): (1, 0, 0, 0) for day in range(1, 5)}}


def test_labels_are_not_broadcast(spark, files, capsys):
    # a few documents can hold more labels than fit one machine
    txn = spark.createDataFrame([(1, "a", 10)], "id bigint, month string, amount int")
    revisions.label_changes(files).explain()
    assert "Broadcast" not in capsys.readouterr().out
    revisions.fraud_revisions(txn, files).explain()
    assert "SortMergeJoin [transaction_id" in capsys.readouterr().out


@pytest.mark.parametrize("day", [0, 1, 2, 4])
def test_changes_lead_to_the_labels_known(spark, files, day):
    time = dt.datetime(2023, 12, 31) + dt.timedelta(days=day)
    known = {r.transaction_id: r.is_fraud for r in revisions.labels_known_at(files, time).collect()}
    changes = revisions.label_changes(files).where(F.col("known_at") <= F.lit(str(time)).cast("timestamp_ntz")).orderBy("known_at")
    assert known == {r.transaction_id: r.is_fraud for r in changes.collect()}
    if day == 4:
        assert known == {r.transaction_id: r.is_fraud for r in cleaning.clean_labels(files).collect()}
