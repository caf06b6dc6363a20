"""Plan shape: no Python UDFs, broadcast lookups, one shuffle for the collapse, pushdown to the scan."""

import os

from pyspark.sql import functions as F

from casework import jobs
from casework.operators.cleaning import stage_requests
from casework.operators.dedup import collapse_repeats
from casework.sources import tables


def _staged(spark, root):
    return stage_requests(tables.requests(spark, root), tables.categories(spark, root))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_broadcasts_catalog_and_has_no_python(spark, data_root):
    plan = _plan(_staged(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan


def test_collapse_shuffles_once(spark, data_root):
    staged = _staged(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(collapse_repeats(staged))
    assert plan.count("Exchange hashpartitioning") == 1


def test_requests_since_pushes_filter_and_prunes(spark, data_root):
    df = jobs.requests_since(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(created_date), GreaterThanOrEqual(created_date" in plan


def test_reports_have_no_python_nodes(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for job in (jobs.unique_requests, jobs.volume_trend, jobs.year_over_year, jobs.change_drivers, jobs.api_page_audit):
        assert "Python" not in _plan(job(spark, root)), job.__name__


def test_an_arriving_extract_rewrites_no_state(spark, scratch):
    """Each extract stores its own requests alone; reading the state takes one shuffle."""
    import datetime as dt

    from casework.plans.store import TableStore
    from casework.streaming import extracts
    from tests.fixtures import REQUESTS, requests_df

    store, manifests = TableStore(spark, f"{scratch}/tables"), f"{scratch}/manifests"
    for k, rows in ((1, REQUESTS[:3]), (2, REQUESTS[2:4])):
        arriving = requests_df(spark, rows)
        at = dt.datetime(2025, 3, 9 + 7 * k, 19)
        extracts.land_extract(spark, arriving, f"{scratch}/data", manifests, k, at)
    state = extracts.current_state_on_arrival(spark, store, manifests, f"{scratch}/checkpoint", seed=requests_df(spark))
    assert [spark.read.parquet(p.path).count() for p in store.parts("versions")] == [len(REQUESTS), 3, 2]
    assert _plan(state).count("Exchange hashpartitioning") == 1 and state.count() == len(REQUESTS)


def test_version_history_sorts_only_after_its_one_shuffle(spark):
    """No task sorts all of its input before the shuffle, and none gets all periods of one extract after it."""
    import datetime as dt

    from casework.operators.versions import version_history
    from casework.streaming.extracts import newest_versions
    from tests.fixtures import requests_df

    rows = requests_df(spark).select(F.lit(0).cast("long").alias("extract_id"), "*")
    rows = rows.unionByName(rows.withColumn("status", F.lit("Open")))
    keys = ("sr_number", "extract_id")
    times = spark.createDataFrame([(0, dt.datetime(2025, 1, 1))], "extract_id long, extracted_at timestamp_ntz")
    narrow, whole = newest_versions(rows, keys, ["status", "closed_date"]), newest_versions(rows, keys)
    plan = _plan(version_history(narrow, times))
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan[plan.index("Exchange hashpartitioning") :]
    assert sorted(map(tuple, narrow.collect()), key=repr) == sorted(map(tuple, whole.select(narrow.columns).collect()), key=repr)
