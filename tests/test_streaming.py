"""Extracts applied as they arrive: in order, once each, the same however they are grouped or restarted."""

import datetime as dt
import os

from pyspark.sql import functions as F

from casework.operators.history import replace_from_cutoff
from casework.plans.refresh import recent_batch
from casework.plans.store import TableStore
from casework.schemas import REQUEST_COLUMNS, UPDATE_SCHEMA
from casework.streaming import extracts
from tests.fixtures import REQUESTS, categories_df, request_rows, requests_df


def _extract_rows(k, rows):
    at = dt.datetime(2025, 3, 9 + 7 * k, 19, 0)
    return [(k, at, *r) for r in request_rows(rows)]


def _land(spark, folder, ks):
    # Made-up extracts: overlapping slices of the hand-made requests, later ones with changed statuses.
    slices = {1: REQUESTS[:8], 2: REQUESTS[4:12], 3: [r[:2] + ("Completed",) + r[3:] for r in REQUESTS[8:]]}
    for k in ks:
        df = spark.createDataFrame(_extract_rows(k, slices[k]), UPDATE_SCHEMA)
        extracts.land_extract(spark, df, f"{folder}/data", f"{folder}/manifests", k, dt.datetime(2025, 3, 9 + 7 * k, 19))
    return f"{folder}/manifests"


def _fold(spark, folder, start):
    fact = start
    for k in (1, 2, 3):
        rows = spark.read.parquet(f"{folder}/data/extract_id={k}").select(*REQUEST_COLUMNS)
        batch = recent_batch(rows, categories_df(spark), dt.date(2025, 3, 9 + 7 * k)).cache()
        fact = replace_from_cutoff(fact, batch).cache()
    return sorted(map(tuple, fact.collect()), key=repr)


def _start(spark, store):
    start = recent_batch(requests_df(spark), categories_df(spark), dt.date(2025, 3, 9))
    store.write("fact", start, "start")
    return store.read("fact")


def test_refresh_on_arrival_restarts_and_grouping(spark, scratch):
    results = []
    for per_trigger in (1, None):
        folder = os.path.join(scratch, f"g{per_trigger}")
        store = TableStore(spark, f"{folder}/tables")
        start = _start(spark, store)
        manifests = _land(spark, folder, [1, 2])
        extracts.refresh_on_arrival(spark, store, manifests, f"{folder}/ckpt", categories_df(spark), max_files_per_trigger=per_trigger)
        _land(spark, folder, [3])  # arrives after a stop; the restart resumes from the checkpoint
        extracts.refresh_on_arrival(spark, store, manifests, f"{folder}/ckpt", categories_df(spark), max_files_per_trigger=per_trigger)
        extracts.refresh_on_arrival(spark, store, manifests, f"{folder}/ckpt", categories_df(spark))  # nothing new
        assert sorted(store.applied_extracts("fact")) == [1, 2, 3]
        got = sorted(map(tuple, store.read("fact").collect()), key=repr)
        assert got == _fold(spark, folder, start)
        results.append(got)
    assert results[0] == results[1]


def test_replayed_manifests_apply_once(spark, scratch):
    folder = os.path.join(scratch, "r")
    store = TableStore(spark, f"{folder}/tables")
    manifests = _land(spark, folder, [1, 2, 3])
    extracts.current_state_on_arrival(spark, store, manifests, f"{folder}/ckpt1", seed=requests_df(spark))
    first = sorted(map(tuple, extracts.current_state(store).collect()), key=repr)
    # A new checkpoint replays every manifest; applied extracts are skipped.
    extracts.current_state_on_arrival(spark, store, manifests, f"{folder}/ckpt2", seed=requests_df(spark))
    assert sorted(map(tuple, extracts.current_state(store).collect()), key=repr) == first
    state = {r["sr_number"]: r for r in extracts.current_state(store).collect()}
    assert state["T09"]["extract_id"] == 3 and state["T09"]["status"] == "Completed"
    assert state["T01"]["extract_id"] == 1


def test_backlog_counts_new_ids_once(spark, scratch):
    folder = os.path.join(scratch, "b")
    store = TableStore(spark, f"{folder}/tables")
    manifests = _land(spark, folder, [1, 2, 3])
    seed = requests_df(spark).where(F.col("sr_number") <= "T03")
    out = {r["extract_id"]: r for r in extracts.backlog_on_arrival(spark, store, manifests, f"{folder}/ckpt", seed).collect()}
    assert (out[1]["extract_rows"], out[1]["new_requests"]) == (8, 5)
    assert out[2]["new_requests"] == 4 and out[3]["new_requests"] == 4
    again = extracts.backlog_on_arrival(spark, store, manifests, f"{folder}/ckpt2", seed)
    assert again.count() == 3


def test_late_extracts_take_their_place(spark, scratch):
    folder = os.path.join(scratch, "late")
    store = TableStore(spark, f"{folder}/tables")
    start = _start(spark, store)
    seed = requests_df(spark).where(F.col("sr_number") <= "T03")
    for k in (3, 1, 2):
        manifests = _land(spark, folder, [k])
        extracts.refresh_on_arrival(spark, store, manifests, f"{folder}/fact", categories_df(spark))
        counts = extracts.backlog_on_arrival(spark, store, manifests, f"{folder}/backlog", seed)
    assert sorted(map(tuple, store.read("fact").collect()), key=repr) == _fold(spark, folder, start)
    assert {r["extract_id"]: r["new_requests"] for r in counts.collect()} == {1: 5, 2: 4, 3: 4}
