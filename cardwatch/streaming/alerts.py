"""Fraud alerts raised from a stream of model scores.

Master is static. A transaction's alert appears with its first qualifying
score; a later, higher score updates that alert's score and severity instead
of adding another. The per-transaction maximum lives in Spark's state store;
each micro-batch appends the alerts it changed with its batch number, and the
alert table is the latest version per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.operators.risk import severity
from cardwatch.streaming.state import keep_state_on_disk, latest_rows, run_available, write_batch


def alert_updates(scores_stream: DataFrame, master_static: DataFrame, model_id: int,
                  threshold: float) -> DataFrame:
    """Per transaction, the highest qualifying score so far (update mode)."""
    s = scores_stream.where((F.col("model_id") == F.lit(model_id))
                            & F.col("fraud_score").isNotNull() & ~F.isnan("fraud_score")
                            & (F.col("fraud_score") >= F.lit(threshold)))
    ids = master_static.select(F.col("id").alias("transaction_id"), "client_id", "amount")
    joined = s.join(ids, "transaction_id")
    return joined.groupBy("transaction_id").agg(
        F.max("fraud_score").alias("fraud_score"), F.first("client_id").alias("client_id"),
        F.first("amount").alias("amount"))


def run_alert_stream(spark: SparkSession, landing_dir: str, master_static: DataFrame,
                     alert_dir: str, checkpoint: str, model_id: int, threshold: float,
                     files_per_batch: int = 1) -> DataFrame:
    """Process every score file that has arrived and stop; returns the alerts."""
    keep_state_on_disk(spark)
    schema = spark.read.parquet(landing_dir).schema
    scores = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    updates = alert_updates(scores, master_static, model_id, threshold)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "transaction_id", F.lit(model_id).cast("bigint").alias("model_id"), "fraud_score",
            "client_id", "amount", F.lit("open").alias("status"),
            severity(F.col("fraud_score")).alias("severity"))
        write_batch(rows, alert_dir, batch_id)

    run_available(updates.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return latest_rows(spark, alert_dir, "transaction_id")
