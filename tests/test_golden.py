from decimal import Decimal as D

import pytest

from farebox.operators.schema import MissingColumnsError
from farebox.plans import dimensions as dims
from farebox.plans import facts
from farebox.plans.master import clean_master, load_master
from farebox.plans.profiles import numeric_profile
from tests.golden import COLUMNS, ROWS, golden_frame


@pytest.fixture(scope="module")
def model(spark):
    raw = load_master(golden_frame(spark))
    clean = clean_master(raw)
    types = dims.org_types(clean)
    agencies = dims.agencies(raw, types)
    return raw, clean, types, agencies


def test_load_repairs_headers_and_types(model):
    raw, *_ = model
    assert raw.df.columns == [c.strip() for c in COLUMNS if c != "unnamed_19"]
    types = {f.name: f.dataType.simpleString() for f in raw.df.schema.fields}
    assert types["ntd_id"] == "bigint" and types["avg_trip_length_fy"] == "double"
    assert types["agency"] == "string" and types["upt_2021_12"] == "string"


def test_unnamed_column_with_a_value_is_kept(spark):
    rows = [r[:-1] + (["x"] if i == 0 else [""]) for i, r in enumerate(ROWS)]
    raw = load_master(golden_frame(spark, rows))
    assert "unnamed_19" in raw.df.columns


def test_missing_columns_are_listed(spark):
    cols = [c for c in COLUMNS if c not in ("tos", "mode")]
    rows = [[v for c, v in zip(COLUMNS, r) if c in cols] for r in ROWS]
    with pytest.raises(MissingColumnsError, match="mode, tos"):
        load_master(golden_frame(spark, rows, cols))


def test_clean_master(model):
    _, clean, *_ = model
    got = [(r.hq_city, r.hq_state) for r in clean.df.select("hq_city", "hq_state").collect()]
    assert got[:3] == [("OAKTON", "WA")] * 3 and got[4] == ("ELM", "OR")


def test_org_types(model):
    *_, types, _ = model
    assert sorted(map(tuple, types.collect())) == [(1, "Authority"), (2, "City"), (3, "County"), (4, "Tribe")]


def test_agencies(model):
    *_, agencies = model
    assert sorted(map(tuple, agencies.collect())) == [
        (1, "Zenith Metro", "Oakton", "WA", 1),
        (2, "Birch Express", "Elm", "OR", 2),
        (3, "Cedar Vans", "Elm", "OR", None),
    ]


def test_modes_and_types_of_service(model):
    _, clean, *_ = model
    modes = {r.mode_id: (r.mode_name, r.mode_desc) for r in dims.modes(clean).collect()}
    assert sorted(modes) == ["B", "F", "O", "R"] and modes["B"][0] == "Bike" and modes["O"][1] is None
    assert modes["F"][1] == " includes only Ferryboat mode"
    tos = {r.tos_id: r.tos_name for r in dims.types_of_service(clean).collect()}
    assert sorted(tos) == ["DO", "PT", "TN", "TX", "XX"] and tos["XX"] is None
    assert tos["TX"] == "Purchased Transportation – Taxi (TX)"


def test_locations(model):
    _, clean, *_ = model
    got = [tuple(r) for r in dims.locations(clean).orderBy("location_id").collect()]
    dec = lambda v: None if v is None else D(v).quantize(D("0.0000000001"))
    assert got == [
        (1, "ELM", "OR", dec("0.5"), None),
        (2, "OAKTON", "WA", dec("2134"), dec("50000")),
        (3, "OAKTON", "WA", dec("2134"), dec("50000")),
        (4, None, None, None, None),
        (5, None, None, None, None),
    ]


def test_ridership_unpivoted(model):
    _, clean, *_ = model
    long = facts.ridership_unpivoted(facts.ridership_staging(clean)).collect()
    assert len(long) == 14
    dec = {(r.agency_id, r.year, r.month): [] for r in long}
    for r in long:
        dec[(r.agency_id, r.year, r.month)].append(r.rider)
    assert sorted(dec[(2, 2021, 12)], key=str) == [125, None]
    assert dec[(None, 2022, 1)] == [1209]
    assert sorted(dec[(1, 2022, 1)], key=str) == [1200, 7, None]


def test_costs_and_metrics(model):
    _, clean, _, agencies = model
    costs = facts.costs_and_trips(clean, agencies)
    rows = {(r.agency_id, r.rider_miles_fy): r for r in facts.costs_and_trips_metrics(costs).collect()}
    assert len(rows) == 6
    r = rows[(1, 0)]
    assert r.avg_trip_length_fy == D("1.01") and r.cost_recovery_ratio is None and r.avg_net_cost_per_trip == D("-2.25")
    r = rows[(2, 10005)]
    assert r.fares_fy == D("20.00") and r.fare_per_mile == D("0.0019990005") and r.fares_fy_fmt == "$20.00"
    r = rows[(2, 10)]
    assert r.fares_fy_fmt == "$-30.00" and r.cost_recovery_ratio == D("-0.5000000000")
    assert rows[(1, 2500)].ops_exps_fy_fmt == "$4,000.00"


def test_numeric_profile(model):
    _, clean, *_ = model
    got = {r.column_name: (r.bad_rows, r.total_checked) for r in numeric_profile(clean).collect()}
    assert got["agency"] == (7, 7) and got["tos"] == (6, 6) and got["hq_city"] == (5, 5)
    assert got["service_area_population"] == (4, 6) and got["passenger_miles_fy"] == (2, 5)
    assert got["upt_2021_12"] == (2, 6) and got["upt_2022_01"] == (2, 5)
    assert "ntd_id" not in got and "avg_trip_length_fy" not in got


def test_bad_id_fails(spark):
    rows = [list(r) for r in ROWS]
    rows[5][0] = "A12"
    raw = load_master(golden_frame(spark, rows))
    with pytest.raises(Exception, match="ntd_id"):
        dims.agencies(raw, dims.org_types(clean_master(raw))).collect()


def test_null_agency_name_fails(spark):
    rows = [list(r) for r in ROWS]
    rows[5][1] = ""
    raw = load_master(golden_frame(spark, rows))
    with pytest.raises(Exception, match="agency name is null"):
        dims.agencies(raw, dims.org_types(clean_master(raw))).collect()


def test_wide_mode_name_fails(spark):
    rows = [list(r) for r in ROWS]
    rows[5][6] = "Trolleybus"
    raw = load_master(golden_frame(spark, rows))
    with pytest.raises(Exception, match="wider than 8"):
        dims.modes(clean_master(raw)).collect()
