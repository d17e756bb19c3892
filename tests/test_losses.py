"""Values, rows and publications that must not get lost on the way."""

import pytest

from farebox.operators.graph import components, connected_components
from farebox.plans.costs import cost_per_trip_rank_in_state
from farebox.plans.master import load_master
from farebox.plans.models import agency_profile_clusters
from farebox.sources.inference import typed_sql
from farebox.sources.sinks import _read_text, _write_text
from farebox.sources.snapshots import read_snapshot, write_csv_snapshot
from tests.golden import golden_frame


def test_a_chain_of_more_than_a_hundred_names_is_one_group(spark):
    edges = [(k, f"name{k + d}") for k in range(130) for d in (0, 1)] + [(500, "alone")]
    found = {r.agency_id: r.component for r in connected_components(spark.createDataFrame(edges, "agency_id long, name string"), "agency_id", "name").collect()}
    assert found == {k: 0 for k in range(130)} | {500: 500}


def test_components_of_loops_cycles_and_repeated_edges(spark):
    edges = [(5, 5), (1, 2), (2, 3), (3, 1), (2, 1), (9, 8), (None, 1)]
    found = components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert {r.node: r.component for r in found} == {5: 5, 1: 1, 2: 1, 3: 1, 8: 8, 9: 8}


def test_an_integer_beyond_bigint_fails_instead_of_becoming_null(spark):
    cells = spark.createDataFrame([("99999999999999999999",)], "trips string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|OVERFLOW"):
        cells.selectExpr(typed_sql("trips", "bigint")).collect()


def test_near_equal_means_keep_their_own_rank(spark):
    costs = spark.createDataFrame([(1, "1.00"), (1, "1.00"), (1, "1.01"), (2, "1.00"), (2, "1.01")], "agency_id int, c string")
    costs = costs.selectExpr("agency_id", "cast(c as decimal(10,2)) as avg_cost_per_trip_fy")
    agencies = spark.createDataFrame([(1, "TX"), (2, "tx ")], "agency_id int, state string")
    rows = {r.agency_id: r for r in cost_per_trip_rank_in_state(costs, agencies).collect()}
    assert rows[1].avg_cost == 3.01 / 3 and (rows[1].cost_rank, rows[2].cost_rank) == (1, 2)


def test_snapshot_cells_with_line_breaks_come_back_whole(spark, tmp_path):
    rows = [("1", 'two\nlines, a "quote"'), ("2", "plain")]
    path, n = write_csv_snapshot(spark.createDataFrame(rows, "id string, notes string"), str(tmp_path))
    assert n == 2 and sorted(tuple(r) for r in read_snapshot(spark, path).collect()) == rows


def test_a_pointer_is_replaced_in_one_step(spark, tmp_path):
    for text in ("one", "two\nlines"):
        _write_text(spark, f"{tmp_path}/pointer", text)
        assert _read_text(spark, f"{tmp_path}/pointer") == text


def test_clusters_keep_agencies_without_early_boardings(spark):
    rows = [(a, y, m, 100 * a + m) for a in (1, 2, 3) for y in (2018, 2024) for m in range(1, 13) if a > 1 or y > 2019]
    found = agency_profile_clusters(spark.createDataFrame(rows, "agency_id int, year int, month int, riders long"), k=2)
    assert sorted(r.agency_id for r in found.collect()) == [1, 2, 3]


def test_master_without_months_types_other_columns_alike(spark):
    every = load_master(golden_frame(spark))
    narrow = load_master(golden_frame(spark), months=False)
    assert every.month_columns and not narrow.month_columns
    assert narrow.df.dtypes == [t for t in every.df.dtypes if t[0] not in every.month_columns]
    assert narrow.df.collect() == every.df.drop(*every.month_columns).collect()
