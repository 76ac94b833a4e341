"""References between tables that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

#: Each referring column, and the column it refers to.
RELATIONS = {
    "transactions.client_id": "users.id", "cards.client_id": "users.id", "transactions.card_id": "cards.id",
    "transactions.mcc": "catalogue.code", "transactions.merchant_id": "merchants.merchant_id",
    "labels.transaction_id": "transactions.id", "scores.transaction_id": "transactions.id", "scores.model_id": "models.model_id",
}


def broken_references(tables: dict[str, DataFrame], relations: dict[str, str] = RELATIONS) -> DataFrame:
    """``relation, value, n_rows`` of every value that no referred row has.

    Each referring column is counted by value before it is compared, so a value that
    very many rows share is one row in the join. Null references aren't broken.
    """
    found = []
    for relation, referred in relations.items():
        (table, column), (other, key) = relation.split("."), referred.split(".")
        values = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_rows"))
        missing = values.join(tables[other].select(F.col(key).alias("value")), "value", "left_anti")
        found.append(missing.select(F.lit(relation).alias("relation"), F.col("value").cast("string").alias("value"), "n_rows"))
    return reduce(DataFrame.unionAll, found)
