"""Results that must hold for small selections, huge counts and damaged input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.functions import parsing
from cardwatch.operators import analytics


@pytest.mark.parametrize("n", [1, 2, 3, 50, 150, 251])
def test_quantile_of_any_number_of_rows(spark, n):
    values = [float((i * 7919) % 101) for i in range(n)]
    got = analytics.amount_quantile(spark.createDataFrame([(v,) for v in values], "amount double")).first()[0]
    assert got == pytest.approx(np.quantile(values, 0.99))


def test_parsers_take_whole_values(spark):
    row = spark.range(1).select(
        parsing.parse_timestamp(F.lit("2019-02-03 04:05:06\n")).alias("time"),
        parsing.parse_month_year(F.lit("02/2019\n")).alias("month"),
        parsing.parse_id_text(F.lit("12.9999999")).alias("id")).first()
    assert (row.time, row.month, row.id) == (None, None, 12)
