"""Hot keys: one location, day and type holding a third of all rows, and one request id repeated many times."""

import datetime as dt
import random

import pandas as pd

from casework.operators.cleaning import stage_requests
from casework.operators.clusters import nearby_repeat_clusters
from casework.operators.dedup import COLLAPSE_REPEATS_SQL, collapse_repeats
from casework.schemas import CATEGORY_SCHEMA, REQUEST_COLUMNS, REQUEST_SCHEMA
from casework.streaming.extracts import newest_versions
from tests.oracle import assert_same_rows


def _rows(n=3000, seed=7):
    """Made-up requests: a third at one spot, a run of copies of one id, and some odd rows."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 5, 1, 8)
    out = []
    for i in range(n):
        rec = dict.fromkeys(REQUEST_COLUMNS)
        hot = i % 3 == 0
        rec.update(
            sr_number=f"SR{i:06d}" if i % 10 else "SR999999",
            sr_type="Pothole" if hot or i % 2 else "Tree Debris",
            status=rnd.choice(["Open", "Completed", "Completed", "open", None]),
            created_date=base + dt.timedelta(minutes=rnd.randint(0, 600) if hot else rnd.randint(0, 5000)),
            community_area=rnd.choice([1, 2, None]) if i % 17 == 0 else 1,
            latitude=41.0 if hot else 41.0 + rnd.randint(0, 40) * 0.0001,
            longitude=-87.0 if hot else (None if i % 23 == 0 else -87.0 - rnd.randint(0, 40) * 0.0001),
            last_modified_date=base + dt.timedelta(hours=rnd.randint(0, 3)) if i % 5 else None,
        )
        if rec["status"] == "Completed" or i % 11 == 0:
            rec["closed_date"] = rec["created_date"] + dt.timedelta(seconds=rnd.randint(-3600, 400000))
        out.append(tuple(rec[c] for c in REQUEST_COLUMNS))
    return out


CATS = [("Streets", "Potholes", "Pothole"), ("Parks", "Trees", "Tree Debris"), ("Sanitation", None, "Tree Debris")]


def test_collapse_with_hot_location(spark, scratch):
    rows = _rows()
    reqs = spark.createDataFrame(rows, REQUEST_SCHEMA).repartition(8)
    cats = spark.createDataFrame(CATS, CATEGORY_SCHEMA)
    views = {
        "service_requests": pd.DataFrame(rows, columns=REQUEST_COLUMNS),
        "request_categories": pd.DataFrame(CATS, columns=["sr_category", "sr_subcategory", "sr_type"]),
    }
    assert_same_rows(collapse_repeats(stage_requests(reqs, cats)), COLLAPSE_REPEATS_SQL, scratch, views)


def test_clusters_with_hot_location(spark):
    reqs = spark.createDataFrame(_rows(1200), REQUEST_SCHEMA)
    staged = stage_requests(reqs, spark.createDataFrame(CATS, CATEGORY_SCHEMA)).cache()
    out = nearby_repeat_clusters(spark, staged).collect()
    reports = staged.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "sr_number", "sr_type", "created_date", "latitude", "longitude").distinct().count()
    assert len(out) == reports
    # Every report at the hot spot on one day shares one cluster.
    hot = {(r.sr_type, r.created_date): r.cluster_id for r in out if r.latitude == 41.0 and r.longitude == -87.0}
    by_key = {}
    for r in out:
        if r.latitude == 41.0 and r.longitude == -87.0:
            by_key.setdefault((r.sr_type, r.created_date), set()).add(r.cluster_id)
    assert hot and all(len(v) == 1 for v in by_key.values())


def test_newest_version_of_a_hot_id(spark):
    rows = _rows(2000)
    df = spark.createDataFrame([(i % 4, *r) for i, r in enumerate(rows)], "extract_id bigint, " + REQUEST_SCHEMA.simpleString()[7:-1].replace(":", " "))
    got = {r.sr_number: r for r in newest_versions(df).collect()}
    hot = [(i % 4, r) for i, r in enumerate(rows) if r[0] == "SR999999"]
    best_extract = max(e for e, _ in hot)
    assert got["SR999999"]["extract_id"] == best_extract
    assert len(got) == len({r[0] for r in rows})
