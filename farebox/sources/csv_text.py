"""CSV files that arrive as the text of a table cell, one row for each file.

A landing table keeps every download as it was sent: with or without a byte-order mark,
with LF or CR LF line ends, with columns that come and go. :func:`csv_table` reads all
files of such a table at once. Records are cut at line breaks outside quotes and parsed by
Spark's own CSV parser; each file's header tells where its columns are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.sources.inference import sql_name

# A record: cells and commas up to a line break. A cell that begins with a quote runs to
# the closing quote, line breaks and doubled quotes included.
RECORD = r'(?:"(?:[^"]++|"")*+"?[^,\n]*+|[^",\n][^,\n]*+|,)++'

CSV_OPTIONS = {"escape": '"', "multiLine": "true"}


def _parsed(record: Column, width: int) -> Column:
    """The cells of a record as a struct of ``width`` texts."""
    schema = ", ".join(f"_{k} string" for k in range(max(width, 1)))
    return F.from_csv(F.regexp_replace(record, r"\r$", ""), schema, CSV_OPTIONS)


def _cells(parsed: str, width: int) -> Column:
    """A parsed record as an array; empty cells are null."""
    return F.array(*[F.nullif(F.col(f"{parsed}._{k}"), F.lit("")) for k in range(max(width, 1))])


def headers(files: DataFrame, text: str = "content") -> DataFrame:
    """``position, name`` of every header cell of every file, without byte-order mark and
    surrounding white space."""
    first = F.regexp_extract(F.regexp_replace(F.col(text), "^\uFEFF", ""), RECORD, 0)
    return files.select(F.posexplode(F.split(F.regexp_replace(first, r"\r$", ""), ",")).alias("position", "name")).select(
        "position", F.regexp_replace("name", r'^[\s"]+|[\s"]+$', "").alias("name"))


def column_names(files: DataFrame, text: str = "content") -> tuple[list[str], int]:
    """The different column names of all files by their first position, and the width of the
    widest header. Columns with an empty header have no name."""
    rows = headers(files, text).groupBy("name").agg(F.min("position").alias("first"), F.max("position").alias("last")).collect()
    names = [r["name"] for r in sorted(rows, key=lambda r: (r["first"], r["name"])) if r["name"]]
    return names, max((r["last"] for r in rows), default=-1) + 1


def csv_table(files: DataFrame, keep: Sequence[str] = (), text: str = "content", line: str | None = None) -> DataFrame:
    """The records of all files as one table of text columns, by header name.

    Files may lack columns or order them differently; what a file lacks is null, as are
    empty cells. Columns without a header and blank lines are left out. A file without text
    or with nothing but a header gives no rows. ``keep`` names columns of ``files`` that every
    record repeats, and ``line`` a column for the number of the record in its file.
    Finding the names reads the first record of each file."""
    names, width = column_names(files, text)
    taken = {*keep, line} & set(names)
    if taken:
        raise ValueError(f"the files have columns of their own named {', '.join(sorted(map(str, taken)))}")
    records = F.regexp_extract_all(F.regexp_replace(F.col(text), "^\uFEFF", ""), F.lit(RECORD), F.lit(0))
    split = files.select(*[F.col(sql_name(c)) for c in keep], records.alias("_records"))
    kept = [F.col(sql_name(c)) for c in keep]
    headed = split.withColumn("_first", _parsed(F.get("_records", F.lit(0)), width)).withColumn(
        "_header", F.transform(_cells("_first", width), lambda name: F.trim(name)))
    rows = headed.select(*kept, "_header", F.posexplode("_records").alias("_line", "_record"))
    rows = rows.filter((F.col("_line") > 0) & (F.col("_record") != "\r")).withColumn("_parsed", _parsed(F.col("_record"), width))
    cells = rows.withColumn("_cells", _cells("_parsed", width))
    # a name that a file lacks has position 0, before the first cell
    values = [F.get("_cells", (F.array_position("_header", F.lit(n)) - 1).cast("int")).alias(n) for n in names]
    number = [F.col("_line").alias(line)] if line else []
    return cells.select(*kept, *number, *values)
