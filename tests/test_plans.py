"""The physical plans keep the properties that matter at scale."""

from cardwatch.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_before_the_shuffle_and_scan_is_pruned(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(queries.monthly_trend(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "row_seq" in line]
    assert scan and all("merchant_name" not in line for line in scan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
