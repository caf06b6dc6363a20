"""Approximate reports stay within their stated error of the exact answer."""

import os

import pytest

from casework import jobs
from tests.oracle import duckdb_rows

EXACT_DISTINCT = """
SELECT CAST(date_trunc('month', f.created_date) AS DATE) AS m, p.side, count(DISTINCT f.sr_number) AS n
FROM fact_history f LEFT JOIN (SELECT area_number, min(side) AS side FROM area_population GROUP BY 1) p USING (area_number)
GROUP BY 1, 2
"""

VALUES = """
SELECT sr_type, sr_number, max(completion_days) AS d FROM fact_history
WHERE status = 'Completed' AND completion_days IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_unique_requests_error_bound(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    _, exact = duckdb_rows(EXACT_DISTINCT, root)
    exact = {(m, s): n for m, s, n in exact}
    got = {(r["month_start"], r["side"]): r["approx_requests"] for r in jobs.approx_unique_requests(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.02 * n), (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completion_percentiles_rank_bound(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    _, rows = duckdb_rows(VALUES, root)
    by_type = {}
    for t, _, d in rows:
        by_type.setdefault(t, []).append(d)
    got = jobs.completion_time_percentiles(spark, root).collect()
    assert {r["sr_type"] for r in got} == set(by_type)
    for r in got:
        values = by_type[r["sr_type"]]
        n = len(values)
        assert r["completed_requests"] == n
        for q, v in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_approx_unique_requests_large_groups(spark):
    """Groups of 100k distinct ids, past the sketch's exact range; repeated rows must not count."""
    from pyspark.sql import functions as F

    from casework.operators.reports import approx_unique_requests

    ids = spark.range(0, 300_000).select(
        F.format_string("SR%09d", "id").alias("sr_number"),
        F.make_date(F.lit(2025), (F.col("id") % 3 + 1).cast("int"), F.lit(1)).alias("created_date"),
        F.lit(1).cast("long").alias("area_number"),
    )
    fact = ids.unionByName(ids.where(F.col("sr_number") < "SR000050000"))
    pop = spark.createDataFrame([("North", 1, 10)], "side string, area_number bigint, population bigint")
    for r in approx_unique_requests(fact, pop).collect():
        assert abs(r["approx_requests"] - 100_000) <= 2_000, r
