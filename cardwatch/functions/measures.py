"""Ratios, caps, equal-width bins and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(part, whole) -> Column:
    """``part / whole`` as double; null when ``whole`` is zero or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def percent(part, whole, empty=0.0) -> Column:
    """``100 * part / whole``; ``empty`` when ``whole`` is zero."""
    return F.coalesce(F.lit(100.0) * safe_ratio(part, whole), F.lit(empty))


def clip_upper(c, cap) -> Column:
    """Caps a value at ``cap``; null stays null (unlike ``least``)."""
    c = _col(c)
    return F.when(c > F.lit(cap), F.lit(cap)).otherwise(c)


def equal_width_bin(c, lo, hi, bins: int) -> Column:
    """The 1-based bin of ``c`` among ``bins`` equal bins over ``[lo, hi]``.

    Bin b holds ``lo + (b-1)w <= c < lo + bw``; ``hi`` itself falls in the last
    bin. Works on decimals exactly when ``lo``, ``hi`` and ``c`` are decimals.
    Values outside the range are clamped into the first or last bin.
    """
    c = _col(c)
    raw = F.floor((c - F.lit(lo)) * F.lit(bins) / (F.lit(hi) - F.lit(lo))) + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int")


def is_missing(c, data_type: str) -> Column:
    """Null, or NaN in a floating-point column."""
    c = _col(c)
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()
