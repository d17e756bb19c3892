"""Number cleaning and arithmetic.

The master stores numbers as formatted text. Three cleaning rules exist and
must stay separate, because they disagree on the same cell (``1,000.5`` is
``1000.50`` as money but ``10005`` as a mileage count):

* :func:`clean_decimal` keeps ``0-9 . + -`` and casts strictly to a decimal;
* :func:`clean_integer` keeps digits and signs only (a point is deleted) and
  casts strictly to bigint;
* :func:`clean_decimal_guarded` keeps ``0-9 . + -`` and parses only text that
  looks like a plain number, giving null otherwise.

Strict casts raise an error inside the running job (``raise_error``) rather
than relying on the session's ANSI flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.text import blank_to_null, strip_characters

# text a decimal cast accepts once only 0-9 . + - remain
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# text an integer cast accepts
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# the lenient guard for service-area figures: sign, digits, optional point, digits
GUARDED_DECIMAL_TEXT = r"^[+-]?[0-9]*\.?[0-9]+$"


def _fail(message: Column | str) -> Column:
    return F.raise_error(message if isinstance(message, Column) else F.lit(message))


def strict_cast(text: Column, target: T.DataType, pattern: str | None, what: str,
                on_error: str = "fail") -> Column:
    """Cast cleaned text to ``target``; null text stays null. Text that does not
    match ``pattern`` (when given) or does not fit the type fails the job
    (``on_error="fail"``) or becomes null (``on_error="null"``)."""
    cast = text.try_cast(target) if pattern is None else F.when(text.rlike(pattern), text.try_cast(target))
    if on_error == "null":
        return cast
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    message = F.concat(F.lit(f"cannot cast {what} value to {target.simpleString()}: '"), text, F.lit("'"))
    return F.coalesce(cast, F.when(text.isNotNull(), _fail(message).cast(target)))


def stripped_decimal_text(text: Column) -> Column:
    return blank_to_null(strip_characters(text, "0-9.+-"))


def stripped_integer_text(text: Column, allow_plus: bool = True) -> Column:
    return blank_to_null(strip_characters(text, "0-9+-" if allow_plus else "0-9-"))


def clean_decimal(text: Column, precision: int, scale: int = 2, what: str = "measure",
                  on_error: str = "fail") -> Column:
    """Money and lengths: keep ``0-9 . + -``, empty -> null, cast to
    ``decimal(precision, scale)`` rounding half away from zero."""
    return strict_cast(stripped_decimal_text(text), T.DecimalType(precision, scale),
                       DECIMAL_TEXT, what, on_error)


def clean_integer(text: Column, allow_plus: bool = True, what: str = "count",
                  on_error: str = "fail") -> Column:
    """Counts: keep digits and signs (``+`` only when ``allow_plus``), so a
    decimal point is deleted; empty -> null; strict bigint cast."""
    # most cells are plain or grouped digits, which need no pattern to be read
    plain = F.translate(text, ",", "").try_cast(T.LongType())
    # once only digits and signs remain, the integer cast itself rejects
    # malformed text ('-', '1-2', '1+2') and overflow, so no pattern is needed
    return F.coalesce(plain, strict_cast(stripped_integer_text(text, allow_plus), T.LongType(), None, what, on_error))


def clean_decimal_guarded(text: Column) -> Column:
    """Service-area figures: trim spaces, keep ``0-9 . + -``, empty -> null;
    parse to ``decimal(38,10)`` only when the rest is a plain number, else null."""
    stripped = stripped_decimal_text(F.trim(text))
    return F.when(stripped.rlike(GUARDED_DECIMAL_TEXT), stripped.try_cast(T.DecimalType(38, 10)))


def guarded_text(text: Column) -> Column:
    """The stripped text :func:`clean_decimal_guarded` parses."""
    return stripped_decimal_text(F.trim(text))


def int_key(c: Column, dtype: T.DataType, what: str = "ntd_id", on_error: str = "fail") -> Column:
    """An id cell as ``int``; null stays null, malformed or out-of-range ids
    fail the job (or become null, see :func:`strict_cast`). Doubles are rounded half to even first."""
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        c = F.bround(c, 0)
        text = F.coalesce(c.try_cast(T.DecimalType(38, 0)).cast("string"), c.cast("string"))
    else:
        text = F.trim(c.cast("string"))
    return strict_cast(text, T.IntegerType(), INTEGER_TEXT, what, on_error)


def ratio_sql(a: str, b: str) -> str:
    """SQL for the exact quotient of two amounts with up to two decimals, rounded half away
    from zero to ten; null if either is null or ``b`` is zero. A decimal division rounds
    on its own first, so the places after the point come from the remainder, in whole units."""
    x, y = (f"cast(abs(cast({v} as decimal(26,2))) * 100 as decimal(27,0))" for v in (a, b))
    rest = f"({x} % {y} * 20000000000BD + {y})"
    whole = f"cast(({x} - {x} % {y}) / {y} as decimal(27,0))"
    units = f"cast(({rest} - {rest} % (2BD * {y})) / (2BD * {y}) as decimal(11,0))"
    value = f"cast({whole} + {units} * 0.0000000001BD as decimal(38,10))"
    return f"CASE WHEN {b} <> 0 THEN if(({a} < 0) <> ({b} < 0), -{value}, {value}) END"


def currency_sql(c: str) -> str:
    """SQL for an amount as ``$1,234.50``: dollar sign, minus sign when negative, grouped
    absolute value with exactly two decimals; null stays null."""
    return f"concat('$', if({c} < 0, '-', ''), format_number(abs({c}), 2))"
