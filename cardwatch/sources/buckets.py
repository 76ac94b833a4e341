"""Tables stored in buckets of a key, which join on that key without a shuffle.

Clean transactions and labels are joined by transaction id each time master is
built. Stored in the same number of buckets, both are read in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import ddl


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` as Parquet files in ``buckets`` buckets by ``key``, each sorted by it.

    ``path`` must be new. Choose so many buckets that one fits a task's memory.
    """
    name = f"buckets_{uuid.uuid4().hex}"
    # rows of a bucket meet in one task first, so that each bucket is one file
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .format("parquet").option("path", path).saveAsTable(name))
    _forget(df.sparkSession, name)


def read_buckets(spark: SparkSession, path: str, columns: list[tuple[str, str]], key: str, buckets: int) -> DataFrame:
    """The table that :func:`write_buckets` wrote to ``path`` with the same ``key`` and ``buckets``.

    ``columns`` are its names and types. Spark learns of the buckets from its catalogue,
    so the table is entered there for this plan and taken out again; the files stay.
    """
    name = f"buckets_{uuid.uuid4().hex}"
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({ddl(columns)}) USING parquet OPTIONS (path '{place}') "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS")
    table = spark.table(name)
    table.schema  # resolved now, while the entry exists
    _forget(spark, name)
    return table


def _forget(spark: SparkSession, name: str) -> None:
    """Take an external table out of the catalogue; its files aren't touched."""
    spark.sql(f"DROP TABLE {name}")
