import os

import duckdb
import pytest

from farebox import jobs
from farebox.plans.dimensions_sql import MODES_SQL, ORG_TYPES_SQL, TYPES_OF_SERVICE_SQL


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("org_types", ORG_TYPES_SQL), ("modes", MODES_SQL),
                                      ("types_of_service", TYPES_OF_SERVICE_SQL)])
def test_matches_sql_definition(spark, data_dir, size, name, sql):
    root = os.path.join(data_dir, size)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW transit_master AS SELECT * FROM read_parquet('{root}/transit_master.parquet')")
    want = sorted(con.execute(sql).fetchall(), key=str)
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, root).collect()), key=str)
    assert got == want
