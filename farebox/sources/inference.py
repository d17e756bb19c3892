"""Column type inference for text tables.

A CSV export arrives as text. The load treats null tokens as missing and then
types each column from all its values: ``bigint`` when every value is an
integer, ``double`` when every value is a decimal number (an all-missing
column is ``double`` too), otherwise ``string``.

A column of integers that holds one beyond bigint stays text, so that the casts of the
products, not the load, decide about that cell.

Inference needs one pass over the data. Every task counts its cells a column at a
time, as Arrow arrays, which is much faster than turning each cell into a row. It leaves
one row per column and file to shuffle, and only the counts per column reach the driver.

Counts add up over files. :func:`remembered_stats` keeps those of each file in a table on
shared storage, so no file is counted twice, whichever session or job reads it next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.shipping import pickle_by_value
from farebox.functions.text import NULL_TOKENS

pickle_by_value(__name__)

# an optionally signed run of ASCII digits, surrounding white space allowed
INTEGER_VALUE = r"^\s*[+-]?[0-9]+\s*$"
# digits with optional point and fraction, or point and fraction; optional exponent
DECIMAL_VALUE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# a plain number: optional spaces, optional sign, digits, optional fraction, optional spaces
PLAIN_NUMBER = r"^\s*[-+]?[0-9]+(\.[0-9]+)?\s*$"


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


NULL_TOKEN_LIST = ", ".join(sql_string(t) for t in NULL_TOKENS)


def value_sql(expr: str) -> str:
    """SQL for a text cell with null tokens made null."""
    return f"CASE WHEN {expr} IN ({NULL_TOKEN_LIST}) THEN NULL ELSE {expr} END"


@dataclass(frozen=True)
class ColumnStats:
    name: str
    n_values: int
    n_integer: int
    n_decimal: int
    n_beyond_bigint: int = 0

    @property
    def inferred_type(self) -> str:
        if self.n_values > 0 and self.n_integer == self.n_values:
            return "string" if self.n_beyond_bigint else "bigint"
        if self.n_decimal == self.n_values:
            return "double"
        return "string"


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string, names kept."""
    return df.selectExpr(*[f"CAST({sql_name(c)} AS STRING) AS {sql_name(c)}" for c in df.columns])


def cells(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, cell)`` for every cell of the chosen text columns,
    nulls kept."""
    columns = list(df.columns if columns is None else columns)
    return df.unpivot([], columns, "column_name", "cell")


#: What is counted of each column's values.
COUNTS = ("n_values", "n_integer", "n_decimal", "n_beyond_bigint")


def _arrow_pattern(pattern: str) -> str:
    """A pattern of this module for Arrow, with the white space and line ends that Spark accepts."""
    return pattern.replace(r"\s", r"[ \t\n\v\f\r]").replace("$", r"[\x{85}\x{2028}\x{2029}]?$")


_INTEGER, _DECIMAL, _PLAIN = map(_arrow_pattern, (INTEGER_VALUE, DECIMAL_VALUE, PLAIN_NUMBER))


def _counted(cells: pa.Array) -> list[int]:
    """:data:`COUNTS` of an array of text cells. Only cells that are not plain digits are
    matched with patterns; every integer is a decimal number too."""
    values = cells.filter(pc.invert(pc.is_in(cells, value_set=pa.array([None, *NULL_TOKENS], pa.string()))))
    digits = pc.ascii_is_decimal(values)
    rest = values.filter(pc.invert(digits))
    decimal = rest.filter(pc.match_substring_regex(rest, _DECIMAL))
    integer = decimal.filter(pc.match_substring_regex(decimal, _INTEGER))
    # only long integers can be beyond bigint
    long = [v for a in (values.filter(digits), integer) for v in a.filter(pc.greater(pc.binary_length(a), 18)).to_pylist()]
    beyond = sum(not -(1 << 63) <= int(v) < 1 << 63 for v in long)
    return [len(values), digits.true_count + len(integer), digits.true_count + len(decimal), beyond]


def plain_numbers(cells: pa.Array) -> list[int]:
    """The cells that are not null, and those of them that are not plain numbers."""
    cells = cells.drop_null()
    rest = cells.filter(pc.invert(pc.ascii_is_decimal(cells)))
    return [len(cells), len(rest) - pc.match_substring_regex(rest, _PLAIN).true_count]


def count_cells(df: DataFrame, columns: list[str], by: str | None = None,
                counted: Callable[[pa.Array], list[int]] = _counted, counts: Sequence[str] = COUNTS) -> DataFrame:
    """``column_name`` and the ``counts`` that ``counted`` finds in text columns, for each value of the column ``by``."""
    def count(batches):
        totals: dict[int | None, np.ndarray] = {}
        for batch in batches:
            keys = batch.column(len(columns))
            for key in keys.unique().to_pylist():
                rows = batch if len(keys.unique()) == 1 else batch.filter(pc.equal(keys, key))
                found = np.array([counted(rows.column(k)) for k in range(len(columns))], np.int64)
                totals[key] = totals.get(key, 0) + found
        for key, found in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(columns), pa.int64()), pa.array(columns), *map(pa.array, found.T.copy())],
                                             ["_by", "column_name", *counts])

    cells = df.select(*[F.col(sql_name(c)).alias(f"_{k}") for k, c in enumerate(columns)], (F.col(by) if by else F.lit(0)).cast("long").alias("_by"))
    found = cells.mapInArrow(count, ", ".join(["_by long, column_name string", *(f"{n} long" for n in counts)]))
    if by:
        found = found.withColumnRenamed("_by", by)
    return found.groupBy(*[by] if by else [], "column_name").agg(*[F.sum(n).alias(n) for n in counts])


def stats_table(df: DataFrame) -> DataFrame:
    """``(column_name, n_values, n_integer, n_decimal, inferred_type)`` for
    every column of a text table, as a distributed table."""
    counted = count_cells(as_text(df), df.columns)
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    out = names.join(counted, "column_name", "left").fillna(0, list(COUNTS))
    return out.withColumn(
        "inferred_type",
        F.when((F.col("n_values") > 0) & (F.col("n_integer") == F.col("n_values")), F.lit("bigint"))
        .when(F.col("n_decimal") == F.col("n_values"), F.lit("double"))
        .otherwise(F.lit("string")))


def _collected(counts: DataFrame, columns: list[str]) -> list[ColumnStats]:
    rows = {r["column_name"]: r for r in counts.collect()}
    return [ColumnStats(c, *(rows[c][n] if c in rows else 0 for n in COUNTS)) for c in columns]


def column_stats(df: DataFrame) -> list[ColumnStats]:
    """Collect :class:`ColumnStats` for every column of a text table (one job;
    one small row per column reaches the driver)."""
    return _collected(count_cells(as_text(df), df.columns), df.columns)


def with_file_version(df: DataFrame) -> DataFrame | None:
    """The table with ``_file``, which names the file of each row together with its size and
    time of change; None if the table is not read from files."""
    try:
        return df.withColumn("_file", F.expr("xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"))
    except AnalysisException:
        return None


def remembered_stats(df: DataFrame, columns: list[str], store: str) -> list[ColumnStats]:
    """:class:`ColumnStats` of text columns of a table with ``_file`` (see
    :func:`with_file_version`). Counts of its files that the table at ``store`` holds are
    taken from there; only the others are counted, and added to it. A file that was changed
    counts as new. Two jobs that count a file at the same time add equal rows, which are
    taken once."""
    spark = df.sparkSession
    versions = df.select("_file").distinct()

    def known() -> tuple[dict[str, ColumnStats], DataFrame]:
        """The columns whose counts are stored for every file, and the stored counts."""
        stored = spark.read.parquet(store).filter(F.col("column_name").isin(columns)).dropDuplicates(["_file", "column_name"])
        totals = versions.join(stored, "_file", "left").rollup("column_name").agg(
            F.grouping("column_name").alias("total"), F.count_distinct("_file").alias("files"), *[F.sum(n).alias(n) for n in COUNTS]).collect()
        files = max((r["files"] for r in totals if r["total"]), default=0)
        return {r["column_name"]: ColumnStats(r["column_name"], *(r[n] for n in COUNTS))
                for r in totals if not r["total"] and r["column_name"] and r["files"] == files}, stored

    try:
        found, stored = known()
    except AnalysisException:
        found, stored = {}, None
    if len(found) < len(columns):
        new = df
        if stored is not None:
            whole = stored.groupBy("_file").count().filter(F.col("count") == len(columns))
            new = df.filter(F.col("_file").isin([r["_file"] for r in versions.join(whole, "_file", "left_anti").collect()]))
        counts = count_cells(new.select("_file", *[F.col(sql_name(c)) for c in columns]), columns, "_file")
        counts.coalesce(1).write.mode("append").parquet(store)
        found, _ = known()
    return [found.get(c, ColumnStats(c, 0, 0, 0)) for c in columns]


def typed_sql(name: str, inferred: str) -> str:
    """The typed column. An integer beyond bigint fails the job instead of becoming null."""
    v = value_sql(sql_name(name))
    if inferred == "bigint":
        return f"cast(trim({v}) AS BIGINT) AS {sql_name(name)}"
    if inferred == "double":
        return f"try_cast(trim({v}) AS DOUBLE) AS {sql_name(name)}"
    return f"{v} AS {sql_name(name)}"


def apply_types(df: DataFrame, stats: list[ColumnStats]) -> DataFrame:
    """Project every column to its inferred type in one ``select``."""
    return df.selectExpr(*[typed_sql(s.name, s.inferred_type) for s in stats])
