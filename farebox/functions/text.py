"""Text cell functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The spellings a CSV load treats as a missing value (the default NA list of
# the pandas CSV reader, which produced the curated exports).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def null_tokens_to_null(c: Column) -> Column:
    """Null for a cell that is exactly one of :data:`NULL_TOKENS`."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def normalize_text(c: Column) -> Column:
    """Trim spaces (not tabs) and upper-case."""
    return F.upper(F.trim(c))


def prefix_code(c: Column) -> Column:
    """The first character as a code; null for null or empty text."""
    return F.when(F.length(c) >= 1, F.substring(c, 1, 1))


def strip_characters(c: Column, keep: str) -> Column:
    """Delete every character outside the regex character class body ``keep``
    (for example ``"0-9.+-"``)."""
    return F.regexp_replace(c, f"[^{keep}]", "")


def blank_to_null(c: Column) -> Column:
    """``NULLIF(c, '')``."""
    return F.nullif(c, F.lit(""))


def _trim_fraction_zeros(s: Column) -> Column:
    # "12.3400" -> "12.34", "12.000" -> "12"; text without a point is unchanged
    return F.when(s.contains("."), F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)


def value_to_text(c: Column, dtype: T.DataType) -> Column:
    """Render a typed cell as plain text, the way a database renders a value
    cast to text: strings unchanged, integers as digits, doubles in plain
    notation without exponent or trailing zeros (``12345678.0`` -> ``12345678``,
    ``4.50`` -> ``4.5``)."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        shown = c.cast("string")
        via_decimal = _trim_fraction_zeros(c.try_cast(T.DecimalType(38, 18)).cast("string"))
        return (
            F.when(shown.rlike("[Ee]") & via_decimal.isNotNull(), via_decimal)
            .when(shown.rlike("[Ee]"), F.format_string("%.0f", c))
            .otherwise(F.regexp_replace(shown, r"\.0$", ""))
        )
    if isinstance(dtype, T.DecimalType):
        return _trim_fraction_zeros(c.cast("string"))
    return c.cast("string")


def value_to_text_sql(expr: str, dtype: T.DataType) -> str:
    """SQL text of :func:`value_to_text` for the SQL expression ``expr``."""
    if isinstance(dtype, T.StringType):
        return expr
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        shown = f"CAST({expr} AS STRING)"
        dec = f"CAST(try_cast({expr} AS DECIMAL(38,18)) AS STRING)"
        dec_trim = f"CASE WHEN {dec} LIKE '%.%' THEN regexp_replace({dec}, '\\\\.?0+$', '') ELSE {dec} END"
        return (f"CASE WHEN {shown} RLIKE '[Ee]' AND {dec} IS NOT NULL THEN {dec_trim} "
                f"WHEN {shown} RLIKE '[Ee]' THEN format_string('%.0f', {expr}) "
                f"ELSE regexp_replace({shown}, '\\\\.0$', '') END")
    if isinstance(dtype, T.DecimalType):
        s = f"CAST({expr} AS STRING)"
        return f"CASE WHEN {s} LIKE '%.%' THEN regexp_replace({s}, '\\\\.?0+$', '') ELSE {s} END"
    return f"CAST({expr} AS STRING)"
