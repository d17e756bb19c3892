"""Products compared with straightforward pandas versions over the stored
test tables (the medium size and the copy with odd rows)."""

import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

from farebox import jobs

TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
          "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def master(root):
    df = pd.read_parquet(os.path.join(root, "transit_master.parquet"))
    return df.map(lambda v: None if v is None or v in TOKENS else v)


def as_int(v):
    return None if v is None else int(str(v).strip())


def test_org_types(spark, root):
    m = master(root)
    labels = sorted({v for v in m.organization_type if v is not None})
    got = [tuple(r) for r in jobs.org_types(spark, root).orderBy("org_type_id").collect()]
    assert got == [(i + 1, v) for i, v in enumerate(labels)]


def test_agencies(spark, root):
    m = master(root)
    rows = m[m.ntd_id.notna()].copy()
    rows["agency_id"] = rows.ntd_id.map(as_int)
    labels = {v: i + 1 for i, v in enumerate(sorted({v for v in m.organization_type if v is not None}))}
    want = {}
    for aid, g in rows.groupby("agency_id"):
        def key(r):
            act = 0 if r.status is not None and r.status.lower().startswith("active") else 1
            return (act, *[(x is None, x or "") for x in (r.agency, r.hq_city, r.hq_state)])
        best = min(g.itertuples(), key=key)
        votes = Counter(labels[v] for v in g.organization_type if v in labels)
        org = min(votes, key=lambda k: (-votes[k], k)) if votes else None
        want[aid] = (aid, best.agency, best.hq_city, best.hq_state, org)
    got = {r.agency_id: tuple(r) for r in jobs.agencies(spark, root).collect()}
    assert got == want


def test_costs_row_count_and_totals(spark, root):
    m = master(root)
    kept = m[m.ntd_id.notna()]
    out = jobs.costs_and_trips(spark, root)
    assert out.count() == len(kept)

    def money(v):
        if v is None:
            return 0.0
        s = re.sub(r"[^0-9.+-]", "", v)
        return float(s) if s else 0.0
    total = sum(money(v) for v in kept.fares_fy)
    got = out.agg({"fares_fy": "sum"}).first()[0] or 0
    assert math.isclose(float(got), total, rel_tol=1e-9, abs_tol=0.01)


def test_ridership_totals(spark, root):
    m = master(root)
    months = [c for c in m.columns if re.fullmatch(r"upt_[0-9]{4}_[0-9]{2}", c)]
    total, non_null = 0, 0
    for c in months:
        for v in m[c]:
            if v is None:
                continue
            s = re.sub(r"[^0-9-]", "", v)
            if s:
                total += int(s)
                non_null += 1
    long = jobs.ridership_unpivoted(spark, root)
    agg = long.agg({"rider": "sum", "*": "count"}).first()
    assert agg["count(1)"] == len(m) * len(months)
    assert agg["sum(rider)"] == total
    assert long.filter("rider IS NOT NULL").count() == non_null


def test_duplicate_master_rows(spark, root):
    raw = pd.read_parquet(os.path.join(root, "transit_master.parquet"))
    counts = Counter(tuple(r) for r in raw.itertuples(index=False))
    want = sorted(((k[0], k[1], n) for k, n in counts.items() if n > 1), key=str)
    got = sorted((tuple(r) for r in jobs.duplicate_master_rows(spark, root).collect()), key=str)
    assert got == want


def test_feed_latest_values(spark, root):
    f = pd.read_parquet(os.path.join(root, "feed_records.parquet"))
    f = f[(f.http_status == 200) & f.record.notna()].drop_duplicates(["fetch_id", "page_offset", "record_index"])
    import json
    best, runs = {}, {}
    for r in f.itertuples():
        o = json.loads(r.record)
        if not isinstance(o, dict) or any(o.get(k) is None for k in ("ntd_id", "mode", "tos", "month")):
            continue
        key = (o["ntd_id"], o["mode"], o["tos"], o["month"][:10])
        order = (r.fetched_at, r.fetch_id, r.page_offset, r.record_index)
        runs.setdefault(key, set()).add(r.fetch_id)
        if key not in best or order > best[key][0]:
            upt = o.get("upt")
            best[key] = (order, None if upt is None or not str(upt).lstrip("-").isdigit() else int(upt))
    got = {(r.ntd_id, r.mode, r.tos, str(r.month_start)): (r.upt, r.runs)
           for r in jobs.feed_latest_values(spark, root).collect()}
    assert got == {k: (v[1], len(runs[k])) for k, v in best.items()}


def test_page_audit_counts(spark, root):
    f = pd.read_parquet(os.path.join(root, "feed_records.parquet"))
    got = {r.fetch_id: r for r in jobs.feed_page_audit(spark, root).collect()}
    for fid, g in f.groupby("fetch_id"):
        distinct = g.drop_duplicates(["page_offset", "record_index"])
        assert got[fid].records == distinct.record.notna().sum()
        assert got[fid].duplicate_lines == len(g) - len(distinct)
        assert got[fid].failed_pages == g[g.http_status != 200].page_offset.nunique()
