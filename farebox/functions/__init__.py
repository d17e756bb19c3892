"""Column expressions used by the products. Every function returns a
``Column`` built from built-in Spark expressions, so it stays inside
whole-stage code generation."""

from farebox.functions.numeric import (
    clean_decimal,
    clean_decimal_guarded,
    clean_integer,
    currency_sql,
    int_key,
    ratio_sql,
)
from farebox.functions.text import (
    NULL_TOKENS,
    blank_to_null,
    normalize_text,
    null_tokens_to_null,
    prefix_code,
    strip_characters,
    value_to_text,
)
