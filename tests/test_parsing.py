import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.functions import (
    parse_money, parse_timestamp, parse_month_year, parse_upper_yes_no,
    parse_trimmed_yes_no, parse_label_value, parse_id_text, mcc_group, equal_width_bin,
    clip_upper, safe_ratio,
)
from cardwatch.functions.parsing import has_rewritten_numbers


def _apply(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_money(spark):
    values = ["$1,234.56", "$-77.00", "1e3", "1.005", "", "nan", "inf", "($5)", "$12d",
              "$1 234.00", " $5.00 ", "-0.001", "N/A", " $3.00　", None]
    expected = [Decimal("1234.56"), Decimal("-77.00"), Decimal("1000.00"), Decimal("1.01"),
                None, None, None, None, None, Decimal("1234.00"), Decimal("5.00"),
                Decimal("0.00"), None, Decimal("3.00"), None]
    assert _apply(spark, values, parse_money) == expected


def test_timestamp(spark):
    values = ["2010-01-01 00:01:00", "2010-02-30 00:00:00", "2010-01-01T00:01:00", "2010",
              "2010-1-01 00:00:00", "2016-02-29 23:59:59", "", None]
    got = _apply(spark, values, parse_timestamp)
    assert got == [dt.datetime(2010, 1, 1, 0, 1), None, None, None, None,
                   dt.datetime(2016, 2, 29, 23, 59, 59), None, None]


def test_month_year(spark):
    values = ["12/2022", "1/2020", "13/2020", "2020-01", "00/2011", "", None]
    assert _apply(spark, values, parse_month_year) == [
        dt.date(2022, 12, 1), dt.date(2020, 1, 1), None, None, None, None, None]


def test_yes_no_flags(spark):
    assert _apply(spark, ["yes", "NO", " YES", "Y", None], parse_upper_yes_no) == [
        True, False, None, None, None]
    assert _apply(spark, [" Yes ", "No", "YES", "no", "No\t", None], parse_trimmed_yes_no) == [
        True, False, None, None, False, None]


def test_label_values(spark):
    # JSON label values of every kind the label files carry
    values = ['" YES "', '"1"', "true", "2", '"No"', '"maybe"', '"2"', '""', "0", "null",
              "[1]", '{"a": 1}', "1.5", "0.0", '"TRUE"']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_label_value(F.parse_json("v"))).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, None, None, None,
                   True, False, True]


def test_id_text(spark):
    assert _apply(spark, ["12", "12.7", "-12.7", "abc", "", "7000001.0", None],
                  parse_id_text) == [12, 12, -12, None, None, 7000001, None]


def test_sector_ranges(spark):
    codes = ["1000", "1799", "999", "1800", "1999", "10000", "abc", "9999", "0742", "5411",
             " 5411", "5411.0"]
    assert _apply(spark, codes, mcc_group) == [
        "Construction", "Construction", "Other", "Other", "Other", "Other", "Other",
        "Government / Public Services", "Other", "Retail", "Retail", "Other"]


def test_equal_width_bins_on_decimals(spark):
    values = [Decimal("0.00"), Decimal("33.33"), Decimal("33.34"), Decimal("1999.99"),
              Decimal("2000.00")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v decimal(18,2)")
    lo, hi = F.lit(0).cast("decimal(18,2)"), F.lit(2000).cast("decimal(18,2)")
    got = [r[0] for r in df.orderBy("i").select(equal_width_bin(F.col("v"), lo, hi, 60)).collect()]
    assert got == [1, 1, 2, 60, 60]


def test_clip_keeps_null_and_ratio_guards_zero(spark):
    assert _apply(spark, [1.0, 7.0, None], lambda c: clip_upper(c, 5.0), "double") == [1.0, 5.0, None]
    df = spark.createDataFrame([(50.0, 100.0), (900.0, 100.0), (50.0, 0.0), (None, 100.0)],
                               "d double, i double")
    got = [r[0] for r in df.select(clip_upper(safe_ratio("d", "i"), 5.0)).collect()]
    assert got == [0.5, 5.0, None, None]


def test_only_numbers_outside_quotes_are_rewritten(spark):
    # ids made up for the test
    quoted, plain = '[{"id": "7.10", "v": 3}, {"id": "1e2"}]', ['{"id":7.10}', "[ -1e2]", '{"id": 7,\n "v": 0.5}', "[1,\t2.0]"]
    assert _apply(spark, [quoted, *plain], has_rewritten_numbers) == [False, True, True, True, True]
