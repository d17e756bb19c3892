"""Intermediate tables in the shared checkpoint folder.

Operators that use a result several times write it as Parquet to the folder
that all executors share, so an executor may be lost at any time and nothing
is computed again from the first step. :func:`drop_staged` removes the tables
of this process once the results built on them are written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.session import checkpoint_dir

#: Whether Spark removes the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: list[str] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder and returns the table read from there. Nothing reads
    the shuffle files of the write again, so they go as soon as the table is there."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def drop_staged(spark: SparkSession) -> None:
    """Removes the tables that :func:`stage` wrote in this process."""
    jvm = spark._jvm
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
