"""What was known when: fraud labels, and the figures they lead to, as of a past time.

A label counts from the moment its file was received. Among the files known at a
time, file order decides which label of a transaction holds, so a file that arrives
later but comes earlier in order can still change a known label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from cardwatch.operators.cleaning import clean_labels, parsed_labels
from cardwatch.operators.reuse import computed_once


def labels_known_at(label_files: DataFrame, known_at: dt.datetime | str) -> DataFrame:
    """The clean labels of the files received at or before ``known_at``."""
    return clean_labels(label_files.where(F.col("received_at") <= F.lit(str(known_at)).cast("timestamp_ntz")))


def label_changes(label_files: DataFrame) -> DataFrame:
    """When each transaction's label became known or changed.

    Returns ``transaction_id, known_at, is_fraud`` and ``was_fraud``, the label that
    held before (null for the first one). Replaying the changes up to a time gives
    :func:`labels_known_at` that time.
    """
    entries = parsed_labels(label_files, carry=["received_at"]).where(F.col("transaction_id").isNotNull() & F.col("is_fraud").isNotNull())
    label = F.struct("file_id", "position", "is_fraud")
    # the first label in file order of each delivery, then of each delivery and those before it
    first = entries.groupBy("transaction_id", F.col("received_at").alias("known_at")).agg(F.min(label).alias("own"))
    so_far = Window.partitionBy("transaction_id").orderBy("known_at")
    held = (first.withColumn("held", F.min("own").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("before", F.min("own").over(so_far.rowsBetween(Window.unboundedPreceding, -1))))
    return (held.where(~F.col("held").eqNullSafe(F.col("before")))
            .select("transaction_id", "known_at", F.col("held.is_fraud").alias("is_fraud"), F.col("before.is_fraud").alias("was_fraud")))


def fraud_revisions(txn: DataFrame, label_files: DataFrame) -> DataFrame:
    """Each month's fraud figures as known after every delivery of labels.

    ``txn`` has ``id, month, amount``. Returns ``known_at, month, n_txn, n_labeled,
    n_fraud, fraud_amount`` for every time at which files were received and every
    month with transactions. Each label is matched with its transaction once; the
    figures are running totals of what each delivery changed, so their cost doesn't
    grow with the number of deliveries times that of transactions.
    """
    months = txn.groupBy("month").agg(F.count("*").alias("n_txn"))
    now, was = F.col("is_fraud").cast("int"), F.coalesce(F.col("was_fraud").cast("int"), F.lit(0))
    # a few documents hold millions of labels: the planner takes them for a small table, so the join is named
    changes = (label_changes(label_files).hint("merge").join(txn.select("id", "month", "amount"), F.col("transaction_id") == F.col("id"))
               .groupBy("known_at", "month").agg(
                   F.count_if(F.col("was_fraud").isNull()).alias("labeled"), F.sum(now - was).alias("frauds"),
                   F.sum(F.col("amount") * (now - was)).alias("fraud_money")))
    times = label_files.select(F.col("received_at").alias("known_at")).distinct()
    grid = computed_once(months).crossJoin(F.broadcast(computed_once(times)))  # the result has a row for each pair
    so_far = Window.partitionBy("month").orderBy("known_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name, kind: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind)
    return grid.join(changes, ["known_at", "month"], "left").select(
        "known_at", "month", "n_txn", total("labeled", "bigint").alias("n_labeled"),
        total("frauds", "bigint").alias("n_fraud"), total("fraud_money", "decimal(38,2)").alias("fraud_amount"))
