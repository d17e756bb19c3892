from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from farebox.functions.numeric import clean_decimal, clean_decimal_guarded, clean_integer, currency_sql, ratio_sql
from farebox.functions.text import value_to_text

VECTORS = [
    # text, money decimal(10,2), miles (keeps +), riders (digits and -), lenient guard
    ("$1,234.50", D("1234.50"), 123450, 123450, D("1234.5")),
    ("($20.00)", D("20.00"), 2000, 2000, D("20")),
    ("-1.005", D("-1.01"), -1005, -1005, D("-1.005")),
    (".5", D("0.50"), 5, 5, D("0.5")),
    ("5.", D("5.00"), 5, 5, None),
    ("unknown", None, None, None, None),
    ("123456789", "error", 123456789, 123456789, D("123456789")),
    ("1.2.3", "error", 123, 123, None),
    ("1+2", "error", "error", 12, None),
    ("$-", "error", "error", "error", None),
    (None, None, None, None, None),
]


@pytest.mark.parametrize("text,money,miles,riders,guarded", VECTORS)
def test_cleaners(spark, text, money, miles, riders, guarded):
    df = spark.createDataFrame([(text,)], "s string")
    for expr, want in [(clean_decimal(F.col("s"), 10), money), (clean_integer(F.col("s")), miles),
                       (clean_integer(F.col("s"), allow_plus=False), riders),
                       (clean_decimal_guarded(F.col("s")), guarded)]:
        if want == "error":
            with pytest.raises(Exception, match="cannot cast"):
                df.select(expr).collect()
        else:
            got = df.select(expr.alias("v")).first().v
            assert (got is None and want is None) or got == want, (text, got, want)


def test_lenient_cleaning_does_not_fail(spark):
    df = spark.createDataFrame([("1.2.3",), ("$-",)], "s string")
    assert df.select(clean_decimal(F.col("s"), 10, on_error="null").alias("v")).collect() == [(None,), (None,)]


def test_value_to_text_renders_doubles_plainly(spark):
    df = spark.createDataFrame([(12345678.0,), (4.5,), (0.00001,), (None,), (-2.0,)], "d double")
    got = [r.t for r in df.select(value_to_text(F.col("d"), df.schema["d"].dataType).alias("t")).collect()]
    assert got == ["12345678", "4.5", "0.00001", None, "-2"]


def test_format_currency(spark):
    df = spark.createDataFrame([(D("1000.00"),), (D("-30.00"),), (D("0.50"),), (None,), (D("1234567.89"),)],
                               "m decimal(14,2)")
    got = [r.f for r in df.select(F.expr(currency_sql("m")).alias("f")).collect()]
    assert got == ["$1,000.00", "$-30.00", "$0.50", None, "$1,234,567.89"]


def test_ratios_are_exact_quotients(spark):
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    pairs = [("1.00", "3.00"), ("-2.00", "3.00"), ("99999999999999999999.99", "0.01"), ("0.01", "99999999999999.99"), ("1.00", "8.00"), ("5.00", "0.00"),
             (None, "1.00"), ("0.00", "-7.00"), ("12345678901234567890.12", "98765432109876.54"), ("-1.00", "-3.00"), ("4.00", "12800000000.00")]
    df = spark.createDataFrame([(a and Decimal(a), b and Decimal(b)) for a, b in pairs], "a decimal(24,2), b decimal(24,2)")
    with localcontext() as context:
        context.prec = 80
        want = [None if a is None or not Decimal(b) else (Decimal(a) / Decimal(b)).quantize(Decimal("1e-10"), ROUND_HALF_UP) for a, b in pairs]
    assert [r.r for r in df.select(F.expr(ratio_sql("a", "b")).alias("r")).collect()] == want


def test_large_doubles_are_written_in_full(spark):
    from pyspark.sql.types import DoubleType

    from farebox.functions.text import value_to_text, value_to_text_sql

    df = spark.createDataFrame([(1e21,), (12345678.0,), (4.5,), (1.5e-7,), (1e300,), (None,)], "d double")
    want = ["1000000000000000000000", "12345678", "4.5", "0.00000015", "%.0f", None]
    for expr in (value_to_text(F.col("d"), DoubleType()), F.expr(value_to_text_sql("d", DoubleType()))):
        got = [r.t for r in df.select(expr.alias("t")).collect()]
        assert got[:4] == want[:4] and got[4] == "1" + "0" * 300 and got[5] is None
