"""Boardings summed a year at a time equal the sums of the long fact."""

import pytest
from pyspark.sql import functions as F

from farebox.plans.facts import ridership_long, ridership_sums
from farebox.plans.master import Master
from farebox.plans.ridership import agency_month_coverage

COLUMNS = "agency_id int, tos string, upt_2020_01 string, upt_2020_02 string, upt_2021_01 long, upt_2021_13 string"
ROWS = [
    (1, "DO", "1,468", "—", 5, "7"),
    (1, "DO", "2", None, None, ""),
    (1, "PT", "-3", "10", 9, None),
    (2, None, None, "", None, None),
    (2, None, None, "4.5", None, None),
    (None, "DO", "1000", "1", 1, "1"),
]


def master(spark, rows=ROWS, columns=COLUMNS):
    return Master(spark.createDataFrame(rows, columns), ())


@pytest.mark.parametrize("totals_rows", [False, True])
def test_sums_equal_those_of_the_long_fact(spark, totals_rows):
    staging = master(spark)
    long = ridership_long(staging, extra=[("tos", F.col("tos"))])
    if not totals_rows:
        long = long.filter("agency_id is not null")
    expected = long.groupBy("agency_id", "tos", "year", "month").agg(F.sum("rider"), F.count("*"), F.count("rider"))
    keys = [("agency_id", F.col("agency_id")), ("tos", F.col("tos"))]
    found = ridership_sums(staging, keys, totals_rows).collect()
    assert len(found) == (16 if totals_rows else 12)
    assert set(map(tuple, found)) == set(map(tuple, expected.collect()))


def test_coverage_counts_totals_rows_but_no_agency_for_them(spark):
    rows = {(r.year, r.month): tuple(r)[2:] for r in agency_month_coverage(master(spark)).collect()}
    assert rows == {(2020, 1): (6, 2, 1, 1), (2020, 2): (6, 3, 2, 0), (2021, 1): (6, 3, 1, 1), (2021, 13): (6, 4, 1, 1)}


def test_a_malformed_cell_fails(spark):
    staging = master(spark, [(1, "1-2")], "agency_id int, upt_2020_01 string")
    with pytest.raises(Exception, match="cannot cast rider value"):
        ridership_sums(staging, [("agency_id", F.col("agency_id"))]).collect()


def test_a_master_without_months_has_no_sums(spark):
    found = ridership_sums(master(spark, [(1, "DO")], "agency_id int, tos string"), [("agency_id", F.col("agency_id"))])
    assert found.columns == ["agency_id", "year", "month", "riders", "long_rows", "reported"] and found.isEmpty()
