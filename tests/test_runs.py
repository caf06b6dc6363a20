"""Versioned storage and whole runs: first run, rerun, failure part-way, full rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from casework.operators.history import replace_from_cutoff
from casework.plans import refresh
from casework.plans.store import TableStore
from casework.rules import CALENDAR_DAY
from tests.fixtures import AS_OF, categories_df, history_df, requests_df


def _areas(spark):
    names = spark.createDataFrame([(1, "EAST PARK", 1.0, 1.0), (2, "O'HARE", 1.0, 1.0)], "area_numbe bigint, community string, shape_area double, shape_len double")
    pop = spark.createDataFrame([("North", 1, 100), ("South", 3, 50)], "side string, area_number bigint, population bigint")
    return names, pop


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_store_switches_versions_atomically(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    assert store.read("x") is None
    store.write("x", spark.range(3), "v1")
    store.write("x", spark.range(5), "v2")
    assert store.current_version("x") == "v2" and store.read("x").count() == 5
    with pytest.raises(ValueError):
        store.write("x", spark.range(1), "v2")


def test_first_run_then_rerun(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    names, pop = _areas(spark)
    first = refresh.initial_load(spark, store, requests_df(spark), categories_df(spark), names, pop, AS_OF)
    assert first.fact.count() == 8 and store.read("fact_backup") is None
    assert store.read("area_dimension").count() == 1  # inner join: only area 1 is in both files
    second = refresh.weekly_refresh(spark, store, requests_df(spark), categories_df(spark), names, pop, AS_OF)
    assert _rows(second.fact) == _rows(first.fact)
    backup = store.parts("fact_backup")
    assert [p.path for p in backup] == [store.version_path("fact", first.version)]  # named, not copied
    assert _rows(store.read("fact_backup")) == _rows(first.fact)
    third = refresh.weekly_refresh(spark, store, requests_df(spark).limit(5), categories_df(spark), names, pop, AS_OF)
    assert _rows(third.fact) != _rows(first.fact)
    # The earlier backup still reads the fact it was taken from, although the fact has moved on twice.
    assert _rows(store.read_parts(backup)) == _rows(first.fact)
    assert _rows(store.read("fact_backup")) == _rows(second.fact)


def test_failed_run_leaves_previous_fact_current(spark, scratch, monkeypatch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    names, pop = _areas(spark)
    done = refresh.weekly_refresh(spark, store, requests_df(spark), categories_df(spark), names, pop, AS_OF,
                                  history=history_df(spark))
    before = _rows(store.read("fact"))
    real_write = TableStore.write

    def failing(self, name, df, version, sort_by=None, publish=True):
        if name == "fact":
            raise RuntimeError("executor lost")  # made-up failure for the test
        return real_write(self, name, df, version, sort_by, publish)

    dims_before = {t: store.current_version(t) for t in ("calendar", "area_dimension", "fact_backup", "staged")}
    monkeypatch.setattr(TableStore, "write", failing)
    with pytest.raises(RuntimeError):
        refresh.weekly_refresh(spark, store, requests_df(spark).limit(3), categories_df(spark), names, pop, AS_OF)
    monkeypatch.undo()
    assert store.current_version("fact") == done.version
    assert _rows(store.read("fact")) == before
    assert {t: store.current_version(t) for t in dims_before} == dims_before


@pytest.mark.parametrize("step", ["publish", "rename"])
def test_run_stopped_at_the_switch_leaves_all_tables(spark, scratch, monkeypatch, step):
    store = TableStore(spark, os.path.join(scratch, "t"))
    names, pop = _areas(spark)
    refresh.weekly_refresh(spark, store, requests_df(spark), categories_df(spark), names, pop, AS_OF, history=history_df(spark))
    tables = ("fact", "fact_backup", "calendar", "area_dimension", "staged", "recent")
    before = {t: _rows(store.read(t)) for t in tables}

    def stop(*_):
        raise RuntimeError("stopped")  # made-up failure for the test

    if step == "publish":
        monkeypatch.setattr(TableStore, "publish", stop)
    else:  # a draft of the marker is left behind, its rename never comes
        with open(os.path.join(store.root, "_runs", "_draft"), "w") as draft:
            draft.write("{")
        monkeypatch.setattr(TableStore, "_marker", lambda self, number, real=TableStore._marker: real(self, number) if number == 1 else stop())
    with pytest.raises(RuntimeError):
        refresh.weekly_refresh(spark, store, requests_df(spark).limit(3), categories_df(spark), names, pop, AS_OF)
    monkeypatch.undo()
    assert {t: _rows(TableStore(spark, store.root).read(t)) for t in tables} == before


def test_refresh_writes_its_batch_alone(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    names, pop = _areas(spark)
    first = refresh.weekly_refresh(spark, store, requests_df(spark), categories_df(spark), names, pop, AS_OF, history=history_df(spark))
    late = requests_df(spark).where(F.col("created_date") >= F.lit("2025-03-05").cast("timestamp_ntz"))
    second = refresh.weekly_refresh(spark, store, late, categories_df(spark), names, pop, AS_OF)
    batch = spark.read.parquet(store.version_path("fact", second.version))
    assert _rows(batch) == _rows(store.read("recent"))
    assert _rows(second.fact) == _rows(replace_from_cutoff(store.read("fact_backup"), batch))
    assert _rows(store.read("fact_backup")) == _rows(store.read_parts(store.parts("fact_backup")))
    assert {p.path for p in store.parts("fact_backup")} >= {store.version_path("fact", first.version)}


def test_missing_fact_gives_no_backup(spark, scratch):
    from casework import jobs

    assert jobs.snapshot_backup(spark, scratch).count() == 0


def test_runs_in_one_store_continue(spark, scratch, data_root):
    from casework import jobs

    data, kept = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "kept")
    first = _rows(jobs.weekly_refresh(spark, data, store=kept))
    assert _rows(jobs.weekly_refresh(spark, data, store=kept)) == first
    assert _rows(TableStore(spark, kept).read("fact_backup")) == first


def test_empty_batch_keeps_history(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    names, pop = _areas(spark)
    out = refresh.weekly_refresh(spark, store, requests_df(spark).where(F.lit(False)), categories_df(spark), names, pop,
                                 AS_OF, history=history_df(spark))
    assert sorted(r[0] for r in out.fact.select("sr_number").collect()) == ["OLD1", "OLD2", "OLD3", "OLD4"]


def test_full_rebuild_title_cases_addresses(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"))
    rows = requests_df(spark).withColumn("street_address", F.lit("93RD O'HARE ST"))
    out = refresh.full_rebuild(spark, store, rows, categories_df(spark), AS_OF, CALENDAR_DAY).fact
    assert {r[0] for r in out.select("street_address").collect()} == {"93Rd O'Hare St"}


def test_one_run_serves_all_due_times():
    import datetime as dt

    from casework.plans.scheduled import due_times, weekly_schedule

    sched = weekly_schedule(dt.datetime(2025, 3, 2, 19), dt.datetime(2025, 4, 6, 19))
    assert len(sched) == 6
    assert due_times(sched, None, dt.datetime(2025, 3, 20)) == sched[:3]
    assert due_times(sched, sched[2], dt.datetime(2025, 3, 20)) == []
    assert due_times(sched, sched[2], dt.datetime(2025, 4, 6, 19)) == sched[3:]
