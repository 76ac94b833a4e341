from pyspark.sql import functions as F

from cardwatch.operators.master import attach_labels
from cardwatch.plans import queries
from cardwatch.sources.buckets import read_buckets, write_buckets


def test_labels_join_without_a_shuffle(spark, scratch):
    # payments and labels made up for the test; some ids are null or unknown on the other side
    payments = spark.range(5_000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("id"), F.lit(1.5).alias("amount"))
    labels = spark.range(0, 9_000, 3).select(F.col("id").alias("transaction_id"), (F.col("id") % 2 == 0).alias("is_fraud"))
    write_buckets(payments, f"{scratch}/payments", "id", 4)
    write_buckets(labels, f"{scratch}/labels", "transaction_id", 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = attach_labels(read_buckets(spark, f"{scratch}/payments", [("id", "bigint"), ("amount", "double")], "id", 4),
                               read_buckets(spark, f"{scratch}/labels", [("transaction_id", "bigint"), ("is_fraud", "boolean")],
                                            "transaction_id", 4))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        rows = sorted(joined.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert rows == sorted(attach_labels(payments, labels).collect(), key=str)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("buckets_")]
