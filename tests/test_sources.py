import datetime as dt
import json
import os
import tempfile

import pytest
from farebox.sources.paged_json import read_paged_json
from farebox.sources.snapshots import reusable_snapshot, snapshot_name, write_csv_snapshot


def pages(sizes, trailing_empty=4):
    """Page files of made-up flat records, some keys missing; pages past the
    end are empty, as the endpoint answers them."""
    folder = tempfile.mkdtemp(prefix="pages-")
    n = 0
    for p, size in enumerate(list(sizes) + [0] * trailing_empty):
        records = []
        for _ in range(size):
            rec = {"id": str(n), "name": f"row {n}"}
            if n % 2:
                rec["extra"] = n
            records.append(rec)
            n += 1
        with open(os.path.join(folder, f"page_{p * 2}.json"), "w") as f:
            json.dump(records, f)
    return "file://" + folder + "/page_{offset}.json"


def test_failed_page_fails(spark):
    url = pages([2, 2, 2])
    os.remove(url[len("file://"):].format(offset=2))
    with pytest.raises(Exception):
        read_paged_json(spark, url, page_size=2, partitions=2).collect()


def test_snapshot_written_and_named(spark):
    folder = tempfile.mkdtemp(prefix="snap-")
    now = dt.datetime(2025, 7, 1, 17, 5, 9, tzinfo=dt.timezone.utc)
    assert snapshot_name(now) == "monthly_ridership_20250701_120509.csv"
    df = spark.createDataFrame([("1", None), ("2", "x")], "a string, b string")
    path, n = write_csv_snapshot(df, folder, now)
    assert n == 2 and path.endswith(".csv")
    assert write_csv_snapshot(df.limit(0), folder, now) == (None, 0)


def test_snapshot_reuse_window(spark):
    now = dt.datetime(2025, 3, 1)
    rows = [("raw/monthly_ridership_a.csv", now - dt.timedelta(days=1), 10),
            ("raw/monthly_ridership_b.csv", now - dt.timedelta(days=30), 0),
            ("raw/monthly_ridership_c.csv", now - dt.timedelta(days=61), 10),
            ("raw/monthly_ridership_d.csv.part", now, 10),
            ("raw/archive/monthly_ridership_e.csv", now, 10),
            ("raw/monthly_ridership_f.CSV", now, 10)]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint")
    assert [r.path for r in reusable_snapshot(listing, now).collect()] == ["raw/monthly_ridership_a.csv"]
    exact = listing.filter("path LIKE '%_c.csv'")
    assert reusable_snapshot(exact, now).count() == 0
    edge = spark.createDataFrame([("raw/x.csv", now - dt.timedelta(days=60), 0)], listing.schema)
    assert reusable_snapshot(edge, now).count() == 1
