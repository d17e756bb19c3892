"""Agency peers, feed vintages and the cost benchmark against plain calculations."""

import datetime as dt
import math
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from farebox.plans.costs import service_cost_benchmark
from farebox.plans.peers import _nearest, nearest_agencies


@pytest.mark.parametrize("block", [500, 4])
def test_nearest_agencies_equal_a_comparison_of_all(spark, block):
    rng = random.Random(2)
    rows = []
    for k in range(60):
        parts = {m: rng.choice([0, 1, 2, 5]) for m in ["B", "R", None]}
        total = sum(parts.values()) or 1
        rows.append((k, rng.choice([1.0, 1.0, rng.random() * 9]), [(m, n / total) for m, n in parts.items() if n]))
    schema = "agency_id int, size double, mix array<struct<mode_id:string,share:double>>"
    got = defaultdict(list)
    for r in sorted(nearest_agencies(spark.createDataFrame(rows, schema), block=block).collect(), key=lambda r: r.peer_rank):
        got[r.agency_id].append((r.distance, r.peer_id))
    for k, size, mix in rows:
        far = [(round(abs(size - s) + sum(abs(dict(mix).get(m, 0) - dict(x).get(m, 0)) for m in ["B", "R", None]), 9), j) for j, s, x in rows if j != k]
        assert got[k] == [(pytest.approx(d), j) for d, j in sorted(far)[:5]]
    assert nearest_agencies(spark.createDataFrame(rows[:3], schema)).count() == 6
    assert nearest_agencies(spark.createDataFrame(rows[:1], schema)).count() == 0
    assert nearest_agencies(spark.createDataFrame([], schema)).count() == 0


def test_comparing_a_block_needs_little_memory():
    """The memory follows the agencies of a block, not their square."""
    n = 3000
    rows = pa.table({
        "agency_id": pa.array(range(n), pa.int32()), "size": np.arange(n) / 100, "open": np.arange(n) < 300, "offered": [True] * n,
        "is_first": [True] * n, "is_last": [True] * n,
        "mix": pa.array([[{"mode_id": m, "share": 1 / 3} for m in ("B", "R", None)]] * n, pa.list_(pa.struct([("mode_id", pa.string()), ("share", pa.float64())])))})
    tracemalloc.start()
    try:
        found = _nearest(rows, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.num_rows == 1500 and peak < 60e6


def test_expected_costs_are_the_least_squares_fit(spark):
    rng, rows = np.random.default_rng(1), []
    for k in range(120):
        mode, trips, miles = [None, "MB", "DR"][k % 3], int(rng.integers(1, 10_000)), int(rng.integers(1, 90_000))
        rows.append((k, mode, "DO" if k % 2 else "PT", trips, miles, int(1 + trips**0.4 * miles**0.5 * (1 + k % 3) * rng.uniform(0.5, 2))))
    rows += [(200, "MB", "DO", 0, 5, 9), (201, "MB", None, 4, None, 9), (202, "XX", "DO", 4, 5, None)]
    schema = "filing_id long, mode string, tos string, trips long, vehicle_miles long, operating_expenses long"
    got = {r.filing_id: r for r in service_cost_benchmark(spark.createDataFrame(rows, schema)).collect()}
    kinds = sorted({r[1:3] for r in rows[:120]}, key=str)
    design = np.array([[math.log(r[3]), math.log(r[4]), *(r[1:3] == k for k in kinds)] for r in rows[:120]], float)
    fit = design @ np.linalg.lstsq(design, np.log([r[5] for r in rows[:120]]), rcond=None)[0]
    for r, y in zip(rows, fit):
        assert got[r[0]].expected_expenses == pytest.approx(math.exp(y)) and got[r[0]].ratio == pytest.approx(r[5] / math.exp(y))
    assert len(got) == 123 and all(got[k].expected_expenses is None and got[k].ratio is None for k in (200, 201, 202))
    assert service_cost_benchmark(spark.createDataFrame([], schema)).count() == 0
