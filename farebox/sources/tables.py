"""Reading the stored tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table ``<root>/<name>.parquet``. Parquet gives column pruning,
    predicate pushdown and vectorized reads to every plan built on it."""
    return spark.read.parquet(table_path(root, name))
