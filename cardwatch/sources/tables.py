"""Raw tables stored as Parquet in one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import ddl


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(found))


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether ``<data_dir>/<name>.parquet`` exists, on any Hadoop file system."""
    return path_exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str, required: bool = True,
               columns=None) -> DataFrame | None:
    """Scan one raw table. An absent optional table gives None and a warning.
    With ``columns`` ((name, type) pairs) the scan uses that declared schema."""
    if not required and not table_exists(spark, data_dir, name):
        warnings.warn(f"table {name} not found in {data_dir}; skipped", stacklevel=2)
        return None
    reader = spark.read
    if columns is not None:
        reader = reader.schema(ddl(columns))
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names, required: bool = True):
    """Scan several raw tables; a dict by name (absent optional ones left out)."""
    out = {}
    for name in names:
        df = read_table(spark, data_dir, name, required=required)
        if df is not None:
            out[name] = df
    return out
