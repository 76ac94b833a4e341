"""Small stored summaries that answer questions about any run of whole months.

A summary holds, for one month, card type and sector, the number of transactions and
two sketches: one of the clients, one of the amounts. Sketches of several summaries
merge into one of all their transactions, so clients active in two months count once.
Summaries don't grow with the number of transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.operators.reuse import computed_once

#: Sketch sizes. Clients: a standard error of 0.8%. Amounts: a rank error of 0.25% of the rows, in 99 of 100 cases.
CLIENT_BITS, AMOUNT_ITEMS = 14, 2000
KEYS = ["card_type", "mcc_group"]


def monthly_summaries(m: DataFrame) -> DataFrame:
    """One summary per month, card type and sector: ``n_txn, clients, amounts``."""
    return m.groupBy("month", *KEYS).agg(
        F.count("*").alias("n_txn"), F.hll_sketch_agg("client_id", F.lit(CLIENT_BITS)).alias("clients"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), F.lit(AMOUNT_ITEMS)).alias("amounts"))


def _merged() -> dict[str, Column]:
    return {"n_txn": F.sum("n_txn"), "clients": F.hll_union_agg("clients"),
            "amounts": F.kll_merge_agg_double("amounts", F.lit(AMOUNT_ITEMS))}


def _merge(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys).agg(*[column.alias(name) for name, column in _merged().items()])


def _answers(quantile: float) -> list[Column]:
    return [F.col("n_txn"), F.hll_sketch_estimate("clients").alias("n_clients"),
            F.kll_sketch_get_quantile_double("amounts", F.lit(quantile)).alias("amount_p99")]


def selection_from_summaries(summaries: DataFrame, first_month: str, last_month: str, card_type: str | None = None,
                             mcc_group: str | None = None, quantile: float = 0.99) -> DataFrame:
    """``n_txn, n_clients, amount_p99`` of the transactions from ``first_month`` to
    ``last_month``, both whole, of one card type and sector if given. One row, or none
    if the selection is empty."""
    chosen = summaries.where(F.col("month").between(first_month, last_month))
    for name, value in zip(KEYS, (card_type, mcc_group)):
        chosen = chosen if value is None else chosen.where(F.col(name) == F.lit(value))
    return _merge(chosen).where(F.col("n_txn") > 0).select(*_answers(quantile))


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def rolling_selections(summaries: DataFrame, months: int = 12, quantile: float = 0.99) -> DataFrame:
    """Every selection of card type and sector, each one or all, over the last ``months`` months.

    Returns ``month, card_type, mcc_group, n_txn, n_clients, amount_p99`` for every
    calendar month from the first to the last one with transactions; null means all
    card types or all sectors. Selections without transactions are left out.
    """
    number = _month_number(F.col("month"))
    # all card types and all sectors are merged first, so that each month is carried on once per selection
    every = lambda c: F.array(F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("value")),
                              F.struct(F.lit(False).alias("all"), F.col(c).alias("value")))
    dealt = summaries.select(number.alias("number"), "n_txn", "clients", "amounts", F.explode(every(KEYS[0])).alias("a"), *KEYS[1:])
    dealt = dealt.select("*", F.explode(every(KEYS[1])).alias("b")).where("(a.all or a.value is not null) and (b.all or b.value is not null)")
    selections = computed_once(_merge(dealt, "number", F.col("a.value").alias(KEYS[0]), F.col("b.value").alias(KEYS[1])))

    # an empty row for every month and selection, from which to look back; a selection's months are few
    first, last = selections.agg(F.min("number"), F.max("number")).first()
    empty = selections.select(*KEYS).distinct().select(F.explode(F.sequence(F.lit(first or 0), F.lit(last or 0))).alias("number"), *KEYS)
    rows = selections.withColumn("end", F.lit(False)).unionByName(empty.withColumn("end", F.lit(True)), allowMissingColumns=True)
    back = Window.partitionBy(*KEYS).orderBy("number").rangeBetween(1 - months, 0)
    merged = [column.over(back).alias(name) for name, column in _merged().items()]
    month = F.concat(F.lpad(F.floor(F.col("number") / 12).cast("string"), 4, "0"), F.lit("-"),
                     F.lpad((F.col("number") % 12 + 1).cast("string"), 2, "0"))
    return (rows.select("number", "end", *KEYS, *merged).where("end and n_txn > 0")
            .select(month.alias("month"), *KEYS, *_answers(quantile)))
