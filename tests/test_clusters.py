"""Nearby repeat clusters against a brute-force answer: all linked pairs, then union-find."""

import os

import pytest

from casework.operators.cleaning import STAGED_REQUESTS_SQL, stage_requests
from casework.operators.clusters import nearby_repeat_clusters
from casework.sources import tables
from tests.oracle import normalised

REPORTS = f"""
SELECT DISTINCT sr_number, sr_type, created_date, latitude, longitude FROM ({STAGED_REQUESTS_SQL})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

def brute_force(root):
    """Every report pair within reach, then union-find on the driver (small test data only)."""
    import duckdb

    con = duckdb.connect()
    for t in ("service_requests", "request_categories"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    con.execute(f"CREATE TABLE n AS SELECT row_number() OVER () AS id, * FROM ({REPORTS})")
    rows = con.execute("SELECT id, sr_number, sr_type, created_date, latitude, longitude FROM n").fetchall()
    pairs = con.execute(
        "SELECT a.id, b.id FROM n a JOIN n b ON a.sr_type = b.sr_type AND a.created_date = b.created_date "
        "AND abs(a.latitude - b.latitude) <= 0.0005 AND abs(a.longitude - b.longitude) <= 0.0005 AND a.id < b.id"
    ).fetchall()
    by_id = {r[0]: r[1:] for r in rows}
    parent = {i: i for i in by_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    members = {}
    for i in by_id:
        members.setdefault(find(i), []).append(by_id[i])
    out = []
    for group in members.values():
        ids = {m[0] for m in group}
        out += [(*m, min(ids), len(ids)) for m in group]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    staged = stage_requests(tables.requests(spark, root), tables.categories(spark, root))
    got = nearby_repeat_clusters(spark, staged).collect()
    assert normalised(got) == normalised(brute_force(root))


def test_long_chain_is_one_cluster(spark):
    """Made-up reports every 0.0004 degrees along a line: one cluster spanning many cells."""
    import datetime as dt

    rows = [
        (f"SR{i:04d}", "Pothole", "Open", dt.date(2025, 5, 1), None, None, "Streets", "Potholes", None, 1,
         41.0 + 0.0004 * i, -87.0)
        for i in range(120)
    ] + [("SR9999", "Pothole", "Open", dt.date(2025, 5, 1), None, None, "Streets", "Potholes", None, 1, 41.0 + 0.0004 * 119 + 0.0006, -87.0)]
    staged = spark.createDataFrame(
        rows,
        "sr_number string, sr_type string, status string, created_date date, closed_date date, completion_days double, "
        "sr_category string, sr_subcategory string, street_address string, area_number bigint, latitude double, longitude double",
    )
    out = {r.sr_number: (r.cluster_id, r.cluster_size) for r in nearby_repeat_clusters(spark, staged).collect()}
    assert out["SR0000"] == ("SR0000", 120) and out["SR0119"] == ("SR0000", 120)
    assert out["SR9999"] == ("SR9999", 1)
