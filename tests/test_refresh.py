"""Publishing the model: all products together, checks, and the tables that readers find."""

import os

import pytest

from farebox.operators.quality import Rule, count_violations
from farebox.plans import facts
from farebox.plans.master import Master
from farebox.sources.sinks import lookup, write_clustered

PRODUCTS = {"clean_master", "numeric_profile", "org_types", "agencies", "modes", "types_of_service", "locations",
            "ridership_staging", "ridership_unpivoted", "costs_and_trips", "costs_and_trips_metrics"}


def test_every_rule_counts_its_own_violations(spark):
    people = spark.createDataFrame([(1, "a", 5), (1, "b", 6), (None, "abcd ", None), (None, None, 9), (2, "abcde", 9)], "id int, name string, home int")
    homes = spark.createDataFrame([(5,), (6,)], "home int")
    rules = (Rule("people", "not_null", "id"), Rule("people", "not_null", "name"), Rule("people", "max_length", "name", width=4),
             Rule("people", "unique", "id"), Rule("homes", "unique", "home"), Rule("people", "foreign_key", "home", parent=("homes", "home")))
    rows = {tuple(r)[:3]: r.violations for r in count_violations({"people": people, "homes": homes}, rules).collect()}
    assert [rows[r[:3]] for r in rules] == [2, 1, 1, 2, 0, 2]


def test_a_lookup_opens_only_the_files_that_can_hold_it(spark, tmp_path):
    rows = spark.range(4000).selectExpr("cast(id % 40 as int) as agency_id", "cast(2015 + id % 7 as int) as year", "id as rider")
    write_clustered(rows, f"{tmp_path}/fact", ["agency_id", "year"], partitions=20)
    found = lookup(spark, f"{tmp_path}/fact", agency_id=7, year=2018)
    assert found.exceptAll(rows.filter("agency_id = 7 and year = 2018")).isEmpty() and found.count() == rows.filter("agency_id = 7 and year = 2018").count()
    assert len(found.inputFiles()) <= 2 < len(spark.read.parquet(f"{tmp_path}/fact").inputFiles())
    assert lookup(spark, f"{tmp_path}/fact", agency_id=99).count() == 0


def test_the_clustered_fact_has_the_same_rows_in_order(spark):
    rows = [(a, "1,468", None, "-7", str(n)) for n, a in enumerate([5, None, 3, 5, -2, 3, 2147483647, None])]
    staging = Master(spark.createDataFrame(rows, "agency_id int, upt_2020_01 string, upt_2020_02 string, upt_2021_01 string, upt_2021_13 string"), ())
    long = facts.ridership_long(staging).select(*facts.RIDERSHIP_COLUMNS)
    found = facts.ridership_clustered(staging)
    assert found.dtypes == long.dtypes and found.exceptAll(long).isEmpty() and found.count() == long.count() == 32
    for part in found.rdd.glom().collect():
        keys = [(r.agency_id is not None, r.agency_id or 0, r.year, r.month) for r in part]
        assert keys == sorted(keys)
