"""Requests over time: their versions, repeated refreshes, edited catalogs and forecasts. All rows are made up."""

import datetime as dt
import math
import random

import pytest

from casework.operators import outlook, reconciliation, versions
from casework.plans import refresh, run_log
from casework.plans.store import TableStore
from casework.schemas import CATEGORY_SCHEMA, FACT_COLUMNS, FACT_SCHEMA
from tests.fixtures import AS_OF, REQUESTS, categories_df, fact_row, requests_df

VERSIONS = "sr_number string, extract_id long, status string, closed_date timestamp_ntz, community_area long"
AT = [dt.datetime(2025, 1, 5) + dt.timedelta(7 * k) for k in range(5)]


def _extracts(spark, ids):
    return spark.createDataFrame([(k, AT[k]) for k in ids], "extract_id long, extracted_at timestamp_ntz")


def test_a_returning_state_is_a_new_period(spark):
    closed = dt.datetime(2025, 1, 3)
    states = [("A", 0, "Open", None), ("A", 1, "Completed", closed), ("A", 3, "Completed", closed), ("A", 4, "Open", None), ("B", 2, None, None), ("B", 4, None, None)]
    rows = spark.createDataFrame([(*s, 1) for s in states], VERSIONS).repartition(4)
    found = sorted(map(tuple, versions.version_history(rows, _extracts(spark, range(5))).collect()))
    assert found == [
        ("A", 1, "Open", None, 0, 0, AT[0], AT[1]), ("A", 2, "Completed", closed, 1, 3, AT[1], AT[4]),
        ("A", 3, "Open", None, 4, 4, AT[4], None), ("B", 1, None, None, 2, 4, AT[2], None),
    ]


def test_backlog_shows_every_side_at_every_extract(spark):
    rows = [("A", 0, "Open", None, 1), ("A", 2, "Open", None, 2), ("B", 1, "Open", None, 9), ("B", 2, "Completed", None, 9)]
    areas = spark.createDataFrame([("North", 1, 10), ("South", 2, 10), ("South", 2, 10)], "side string, area_number long, population long")
    found = versions.open_backlog_trend(spark.createDataFrame(rows, VERSIONS), _extracts(spark, range(3)), areas).collect()
    assert {(r[0], r[2]): tuple(r)[3:] for r in found} == {
        (0, "North"): (1, 0, None), (0, "South"): (0, 0, None), (0, None): (0, 0, None),
        (1, "North"): (1, 1, 0), (1, "South"): (0, 0, 0), (1, None): (1, 0, 1),
        (2, "North"): (0, 0, -1), (2, "South"): (1, 0, 1), (2, None): (0, 0, -1),
    }


def test_stopped_runs_are_done_again_and_finished_ones_are_not(spark, scratch, monkeypatch):
    names = spark.createDataFrame([(k, f"AREA {k}") for k in range(1, 6)], "area_numbe long, community string")
    people = spark.createDataFrame([("North", k, 10) for k in range(1, 6)], "side string, area_number long, population long")
    later = [r[:2] + ("Completed", "2025-03-05 10:00", "2025-03-08 10:00") + r[5:] for r in REQUESTS[3:6]]
    extracts = [run_log.Extract(k, AS_OF + dt.timedelta(7 * k), lambda rows=rows: requests_df(spark, rows)) for k, rows in enumerate([REQUESTS, later, []])]
    apply = lambda folder, waiting: run_log.refresh_each(spark, folder, waiting, categories_df(spark), names, people)
    whole = apply(f"{scratch}/whole", extracts)
    log = [tuple(r) for r in whole.read("run_log").orderBy("run").collect()]
    assert [r[1] for r in log] == [None, 1, 2] and [r[2] for r in log] == [e.as_of for e in extracts]
    assert all(r[7] == r[5] + r[6] for r in log) and [r[4] for r in log] == [None, log[0][7], log[1][7]]
    assert log[0][5] == 0 and log[1][3] == dt.date(2025, 3, 5) and 0 < log[1][5] < log[0][7] and log[2][3] is None and log[2][6] == 0

    publish = TableStore.publish
    apply(f"{scratch}/parts", extracts[:1])
    monkeypatch.setattr(TableStore, "publish", lambda *a, **k: (_ for _ in ()).throw(IOError("stopped")))
    with pytest.raises(IOError):
        apply(f"{scratch}/parts", extracts)
    monkeypatch.setattr(TableStore, "publish", publish)
    assert TableStore(spark, f"{scratch}/parts").read("run_log").count() == 1
    parts = apply(f"{scratch}/parts", extracts)
    assert [tuple(r) for r in parts.read("run_log").orderBy("run").collect()] == log
    rows = lambda store: sorted(map(tuple, store.read("fact").collect()), key=repr)
    assert rows(parts) == rows(whole) and rows(apply(f"{scratch}/parts", extracts)) == rows(whole)
    assert parts.read("run_log").count() == 3


def test_facts_that_agree_have_no_findings(spark):
    fact = refresh.recent_batch(requests_df(spark), categories_df(spark), AS_OF)
    older = refresh.recent_batch(requests_df(spark), categories_df(spark), AS_OF - dt.timedelta(9))
    assert reconciliation.compare_facts(fact.union(fact), older).count() == 0
    mine = spark.createDataFrame([fact_row("A", "2025-01-01"), fact_row("B", "2025-01-01", "Open"), fact_row("C", "2025-01-01")], FACT_SCHEMA)
    new = spark.createDataFrame([fact_row("B", "2025-01-01"), fact_row("C", "2025-01-01"), fact_row("D", "2025-01-01", "Open")], FACT_SCHEMA)
    assert sorted(map(tuple, reconciliation.compare_facts(mine, new).collect())) == [
        ("A", "surplus", "Completed", None), ("B", "outdated", "Open", "Completed"), ("D", "missing", None, "Open"),
    ]


def test_recategorising_twice_changes_nothing(spark):
    catalog = [("Streets", None, "Pothole"), ("Roads", "Holes", "Pothole"), ("Roads", "Holes", "Pothole"), ("Noise", "Air", "Aircraft Noise Complaint")]
    rows = [
        fact_row("A", "2025-01-02", sr_category="Streets"), fact_row("A", "2025-01-01", sr_category="Old"),
        fact_row("B", "2025-01-01", sr_category="Roads", sr_subcategory="Holes"), fact_row("B", "2025-01-01", sr_category="Roads", sr_subcategory="Holes"),
        ("C", "Aircraft Noise Complaint", *fact_row("C", "2025-01-01", sr_category="Noise", sr_subcategory="Air")[2:]),
        ("D", "Unknown", *fact_row("D", "2025-01-01")[2:]),
    ]
    fact, lines = spark.createDataFrame(rows, FACT_SCHEMA), spark.createDataFrame(catalog, CATEGORY_SCHEMA)
    kept, removed = reconciliation.recategorise(fact, lines)
    at = [FACT_COLUMNS.index(c) for c in ("sr_number", "created_date", "sr_category")]
    brief = lambda df: sorted((r[at[0]], r[at[1]].day, r[at[2]]) for r in df.collect())
    assert brief(kept) == [("A", 1, "Roads"), ("A", 2, "Streets"), ("B", 1, "Roads"), ("B", 1, "Roads"), ("B", 1, "Streets")]
    assert sorted(r["sr_number"] for r in removed.collect()) == ["A", "C", "D"]
    again, nothing = reconciliation.recategorise(kept, lines)
    assert brief(again) == brief(kept) and nothing.count() == 0


def _weekly_fact(spark, weeks, later=lambda n: n):
    """A made-up yearly wave of requests with noise; ``later`` changes the counts of the last eight weeks."""
    draw, rows = random.Random(3), []
    for week in range(weeks):
        n = round(20 + 10 * math.cos(2 * math.pi * week / 52.18) + draw.gauss(0, 4))
        for k in range(later(n) if week >= weeks - 8 else n):
            day = dt.date(2023, 1, 2) + dt.timedelta(7 * week + k % 7)
            rows += [fact_row(f"S{week}-{k}", day.isoformat())] * (1 + k % 2)
    return spark.createDataFrame([*rows, ("X", "Rare", *fact_row("X", "2023-01-01")[2:])], FACT_SCHEMA)


def test_forecast_beats_last_year_and_ignores_later_rows(spark):
    rows = outlook.volume_forecast(spark, _weekly_fact(spark, 120)).collect()
    found = {r["week_start"]: r for r in rows if r["sr_type"] == "Pothole"}
    first = dt.date(2023, 1, 2) + dt.timedelta(7 * 112)
    assert sorted(found) == [first + dt.timedelta(7 * k) for k in range(16)] and len(rows) == 32
    assert all(r["forecast"] == 0 for r in rows if r["sr_type"] == "Rare")
    tests = [found[first + dt.timedelta(7 * k)] for k in range(8)]
    assert all(r["actual"] is not None for r in tests) and all(found[w]["actual"] is None for w in sorted(found)[8:])
    errors = [abs(r["forecast"] - 20 - 10 * math.cos(2 * math.pi * (112 + k) / 52.18)) for k, r in enumerate(tests)]
    assert max(errors) < 3
    changed = {r["week_start"]: r for r in outlook.volume_forecast(spark, _weekly_fact(spark, 120, lambda n: 3 * n)).collect() if r["sr_type"] == "Pothole"}
    assert all(abs(changed[r["week_start"]]["forecast"] - r["forecast"]) < 1e-9 for r in tests)
    assert outlook.volume_forecast(spark, _weekly_fact(spark, 59)).count() == 0
    assert outlook.volume_forecast(spark, spark.createDataFrame([], FACT_SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_error_is_below_that_of_last_year(spark, data_root, folder):
    from casework import jobs
    from casework.sources.tables import fact_history
    from pyspark.sql import functions as F

    root = f"{data_root}/{folder}"
    found = [r for r in jobs.volume_forecast(spark, root).collect() if r["actual"] is not None]
    week = F.date_sub("created_date", F.weekday("created_date"))
    counts = {(r[0], r[1]): r[2] for r in fact_history(spark, root).groupBy("sr_type", week).agg(F.countDistinct("sr_number")).collect()}
    assert all(counts.get((r["sr_type"], r["week_start"]), 0) == r["actual"] for r in found)
    ours = sum((r["forecast"] - r["actual"]) ** 2 for r in found)
    last_year = sum((counts.get((r["sr_type"], r["week_start"] - dt.timedelta(364)), 0) - r["actual"]) ** 2 for r in found)
    assert ours <= 0.81 * last_year
