from pyspark.sql import functions as F

from cardwatch.config import finish_run, job_folder, latest_run, new_run_folder
from cardwatch.operators.joins import lookup_join
from cardwatch.operators.master import attach_card_columns

SPREAD = {"spark.sql.autoBroadcastJoinThreshold": "-1",
          "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
          "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_equals_plain_join_with_null_and_unknown_keys(spark):
    rows = spark.createDataFrame([(1, 7), (2, 7), (3, None), (4, 8), (5, 9), (None, 7)], "id bigint, k bigint")
    side = spark.createDataFrame([(7, "a"), (8, None), (10, "b"), (None, "c")], "k bigint, v string")
    for how in ("left", "inner"):
        got = lookup_join(rows, side, "k", "k", row_id="id", how=how)
        assert got.columns == ["id", "k", "v"]
        assert sorted(map(str, got.collect())) == sorted(
            map(str, rows.join(side, rows["k"] == side["k"], how).select("id", rows["k"], "v").collect()))


def test_a_hot_card_is_spread_over_tasks(spark):
    before = {key: spark.conf.get(key, None) for key in SPREAD}
    for key, value in SPREAD.items():
        spark.conf.set(key, value)
    try:
        payments = spark.range(20_000).select("id", F.lit(5).cast("bigint").alias("card_id"))
        cards = spark.range(10).select("id", F.lit("Debit").alias("card_type"))
        joined = attach_card_columns(payments, cards).select("card_type", F.spark_partition_id().alias("task"))
        per_task = [r["count"] for r in joined.groupBy("task", "card_type").count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sum(per_task) == 20_000 and len(per_task) >= 3


def test_latest_run_finds_the_newest_run_of_a_job(spark):
    base = job_folder(spark, "test_runs")
    assert base == job_folder(spark, "test_runs")
    run = new_run_folder(base)
    spark.range(1).write.parquet(f"{run}/t")
    finish_run(spark, run)
    assert latest_run(spark, base).endswith(run.rsplit("/", 1)[1])
