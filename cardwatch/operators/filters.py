"""The dashboard's filters over master, each a plain ``where`` so Catalyst
pushes it down to the Parquet scan when master is read from storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

ALL = "all"


def _to_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_date_range(m: DataFrame, start=None, end=None) -> DataFrame:
    """``start <= date < end + 1 day`` (the whole end day counts); applied only
    when both ends are given."""
    start, end = _to_date(start), _to_date(end)
    if start is None or end is None:
        return m
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    lo_ts = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_ts = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return m.where((F.col("date") >= lo_ts) & (F.col("date") < hi_ts))


def with_value(m: DataFrame, col: str, value=ALL) -> DataFrame:
    """Exact equality on ``col``; ``all`` (or None) skips the filter."""
    if value is None or value == ALL:
        return m
    return m.where(F.col(col) == F.lit(value))


def min_amount(m: DataFrame, value=0) -> DataFrame:
    """``amount >= value``; always applied."""
    return m.where(F.col("amount") >= F.lit(value).cast("decimal(18,2)"))


def apply_filters(m: DataFrame, start=None, end=None, card_type=ALL, mcc_group=ALL,
                  min_amount_value=0) -> DataFrame:
    """Date range, card type, merchant sector and minimum amount, in that order."""
    out = in_date_range(m, start, end)
    out = with_value(out, "card_type", card_type)
    out = with_value(out, "mcc_group", mcc_group)
    return min_amount(out, min_amount_value)


def filter_choices(m: DataFrame, start=None, end=None, card_type=ALL) -> DataFrame:
    """The card type choices after the date filter, and the sector choices after
    the date and card type filters: ``filter, value`` rows, sorted."""
    dated = in_date_range(m, start, end)
    types = (dated.where(F.col("card_type").isNotNull())
             .select(F.lit("card_type").alias("filter"), F.col("card_type").alias("value"))
             .distinct())
    groups = (with_value(dated, "card_type", card_type)
              .where(F.col("mcc_group").isNotNull())
              .select(F.lit("mcc_group").alias("filter"), F.col("mcc_group").alias("value"))
              .distinct())
    return types.unionByName(groups)
