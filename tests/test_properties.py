"""Property tests: column parsers against plain-Python readings of the same
rules, and results that must not depend on how the input is partitioned."""

import decimal
import unicodedata

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from cardwatch.functions import parse_money
from cardwatch.operators.dedup import first_rows

SLOW = settings(max_examples=25, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

MONEY_CHARS = st.sampled_from(list("0123456789$,.-+eE ") + [" ", "\t", "x", "(", ")"])


def money_by_hand(text):
    """The money rule in plain Python: drop $, commas and Unicode white space,
    read a finite decimal, round half up to cents; null when that fails."""
    if text is None:
        return None
    kept = "".join(ch for ch in text if ch not in "$," and not (ch.isspace()
                   or unicodedata.category(ch) == "Zs"))
    if not kept or any(c in kept for c in "xX()") or kept.lower() in ("nan", "inf"):
        return None
    try:
        value = decimal.Decimal(kept)
    except decimal.InvalidOperation:
        return None
    if not value.is_finite():
        return None
    if abs(value) >= decimal.Decimal("1e16"):
        return None
    return value.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


@SLOW
@given(st.lists(st.text(MONEY_CHARS, min_size=0, max_size=12), min_size=1, max_size=40))
def test_money_parser_matches_hand_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_money("t")).collect()]
    assert got == [money_by_hand(t) for t in texts]


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.text(max_size=3)),
                min_size=1, max_size=60),
       st.integers(1, 7))
def test_first_rows_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(seq, k, v) for seq, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k int, v string")
    one = sorted(tuple(r) for r in first_rows(df.coalesce(1), ["k"], ["seq"]).collect())
    many = sorted(tuple(r) for r in first_rows(df.repartition(parts, F.col("v")), ["k"], ["seq"]).collect())
    assert one == many
    expected = {}
    for seq, k, v in data:
        expected.setdefault(k, (seq, k, v))
    assert sorted(one, key=lambda r: r[0]) == sorted(expected.values(), key=lambda r: r[0])
