"""Writing tables: clustered fact layout, all-or-nothing publication of a set
of products, and replacing a table in an external database."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT_POINTER = "_CURRENT"

#: Ending of the folder with the key ranges of a clustered table's files.
RANGES = "_ranges"

#: Tables of more columns are written without dictionaries.
WIDE = 100


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``keys``, so that each file covers a narrow
    range of them. Without a number of partitions, adaptive execution sizes the files by their
    data. The range of every file is written beside the table, see :func:`lookup`."""
    ranges = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    write_ranges(ranges.sortWithinPartitions(*keys), path, keys)


def write_ranges(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write rows that are clustered already, a file for each partition, and beside them the
    range of ``keys`` in every file."""
    df.write.mode("overwrite").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path).select("_metadata.file_name", *keys)
    bounds = [f(k).alias(f"{name}_{k}") for k in keys for name, f in (("min", F.min), ("max", F.max))]
    written.groupBy("file_name").agg(*bounds).coalesce(1).write.mode("overwrite").parquet(f"{path}{RANGES}")


def lookup(spark: SparkSession, path: str, **values: object) -> DataFrame:
    """The rows of a clustered table whose keys have the given values. Only files whose ranges
    hold all of them are opened."""
    inside = [F.lit(v).between(F.col(f"min_{k}"), F.col(f"max_{k}")) for k, v in values.items()]
    files = [r["file_name"] for r in spark.read.parquet(f"{path}{RANGES}").filter(reduce(Column.__and__, inside)).collect()]
    table = spark.read.parquet(path)
    rows = spark.read.schema(table.schema).parquet(*[f"{path}/{f}" for f in files]) if files else table.limit(0)
    return rows.filter(reduce(Column.__and__, [F.col(k) == v for k, v in values.items()]))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system. One rename puts it
    in place of the old file, so a reader finds either the old text or the new."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    options = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(options, 1)
    overwrite[0] = options.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(tmp), fs.makeQualified(target), overwrite)


def _read_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class Publication:
    """A new version of a set of tables, published all together or not at all.

    Tables are written to a fresh folder ``<root>/v=<id>/<name>`` and can be read from there
    to build and check further ones. Only :meth:`publish` replaces the pointer file
    ``<root>/_CURRENT`` (a rename) to name the new version. Readers resolve tables through
    the pointer, so a run that fails or dies before leaves the previous publication as it is,
    and no row of an older version is visible afterwards."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        self.folder = f"{self.root}/v={self.version}"
        self.tables: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Write a table and read it back. If its rows are clustered by ``keys``, the ranges of its
        files are kept for :func:`lookup`.

        A table of very many columns is written without dictionaries: one for each column and
        task costs more time than all the rest of the write, for files a fifth smaller."""
        path = f"{self.folder}/{name}"
        if keys:
            write_ranges(df, path, keys)
        else:
            df.write.mode("errorifexists").option("parquet.enable.dictionary", str(len(df.columns) <= WIDE).lower()).parquet(path)
        self.tables[name] = self.spark.read.schema(df.schema).parquet(path)
        return self.tables[name]

    def publish(self) -> dict:
        """Make the written tables the current ones. Returns their manifest with row counts."""
        counts = {name: df.count() for name, df in self.tables.items()}
        manifest = {"version": self.version, "folder": self.folder, "row_counts": counts}
        _write_text(self.spark, f"{self.root}/{CURRENT_POINTER}", json.dumps(manifest))
        return manifest


def publish(spark: SparkSession, root: str, products: Mapping[str, DataFrame]) -> dict:
    """Publish finished tables in one go, see :class:`Publication`."""
    new = Publication(spark, root)
    for name, df in products.items():
        new.write(name, df)
    return new.publish()


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    text = _read_text(spark, f"{root.rstrip('/')}/{CURRENT_POINTER}")
    return None if text is None else json.loads(text)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the current publication under ``root``."""
    manifest = current_manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{manifest['folder']}/{name}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, on any file system that Spark can reach."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def merge_partitions(path: str, incoming: DataFrame, partition: str, combine: Callable[[DataFrame], DataFrame] | None) -> None:
    """Merge rows into a stored table that has a folder for each value of ``partition``.

    Only the folders of values that occur in ``incoming`` are read and replaced; all others
    keep their files. ``combine`` reduces the stored and the incoming rows together to the
    rows to keep. If it gives the same result when rows are merged again, a merge that died
    halfway is mended by repeating it. Without ``combine`` the rows become the whole table.
    A folder with more rows than a task should hold is written by several."""
    rows = incoming
    if combine:
        spark = incoming.sparkSession
        touched = [r[0] for r in incoming.select(partition).distinct().collect()]
        inside = F.col(partition).isin([v for v in touched if v is not None])
        if None in touched:
            inside = inside | F.col(partition).isNull()
        rows = combine(rows.unionByName(spark.read.schema(incoming.schema).parquet(path).filter(inside)))
    (rows.hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if combine else "static").partitionBy(partition).parquet(path))


def replace_table_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> int:
    """Replace ``table`` in a relational database with ``df`` and return the
    rows written. Each partition is written by its own task; the count comes
    from an observed metric of the same write, not a second scan."""
    from pyspark.sql import Observation

    obs = Observation("jdbc_write")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("overwrite").option("truncate", "false")
     .jdbc(url, table, properties=dict(properties or {})))
    return int(obs.get["rows"])
