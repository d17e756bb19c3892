"""Schema operators and reshaping: header repair, required columns, choosing
columns by type or name, and unpivoting wide tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# headers a CSV reader invents for blank header cells
UNNAMED_HEADER = re.compile(r"^(?:[Uu]nnamed[:_ ]\s*\d+|_c\d+)$")


def q(name: str) -> Column:
    """A column by its exact name, spaces and slashes included."""
    return F.col("`" + name.replace("`", "``") + "`")


class MissingColumnsError(ValueError):
    pass


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space (and a byte-order mark) around each column name.
    Names that collide after trimming are an error."""
    names = [c.replace("﻿", "").strip() for c in df.columns]
    seen = set()
    for n in names:
        if n in seen:
            raise ValueError(f"column name {n!r} occurs twice after trimming")
        seen.add(n)
    if names == df.columns:
        return df
    return df.toDF(*names)


def unnamed_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if UNNAMED_HEADER.match(c)]


def require_columns(df: DataFrame, required: Iterable[str], what: str = "table") -> DataFrame:
    """Fail with the sorted list of missing column names (case-sensitive);
    extra columns are allowed."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def select_by_name(df: DataFrame, pattern: str) -> list[str]:
    """Names of the columns whose whole name matches the regex ``pattern``."""
    rx = re.compile(pattern)
    return [c for c in df.columns if rx.fullmatch(c)]


def unpivot_keep_nulls(df: DataFrame, ids: Sequence[str | Column], columns: Sequence[str],
                       key: str = "key", value: str = "value") -> DataFrame:
    """Wide to long: one row per input row and chosen column, nulls kept.
    The values must share a type (cast them first). Plans as a single
    ``Expand`` with no shuffle."""
    id_cols = [q(i) if isinstance(i, str) else i for i in ids]
    if not columns:
        schema_value = T.StringType()
        return df.select(*id_cols, F.lit(None).cast("string").alias(key),
                         F.lit(None).cast(schema_value).alias(value)).limit(0)
    return df.unpivot(id_cols, [q(c) for c in columns], key, value)
