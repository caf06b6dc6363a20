"""Hand-made edge cases under both rule sets."""

import datetime as dt

from pyspark.sql import functions as F

from casework.operators.cleaning import filter_funnel, quarantine_rejects, stage_requests
from casework.operators.dedup import collapse_repeats
from casework.operators.dimensions import calendar_dimension
from casework.operators.history import replace_from_cutoff
from casework.operators.lifecycle import with_lifecycle
from casework.rules import CALENDAR_DAY, ELAPSED
from tests.fixtures import AS_OF, categories_df, history_df, requests_df

D = dt.date.fromisoformat


def _fact(spark, rules):
    staged = stage_requests(requests_df(spark), categories_df(spark), rules)
    return with_lifecycle(collapse_repeats(staged, rules), AS_OF)


def _summary(df):
    cols = ["sr_number", "sr_category", "status", "created_date", "completion_days", "closed_date", "open_days"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_fact_current_rules(spark):
    expected = [
        ("T02", "Streets", "Completed", D("2025-03-02"), 2.5, D("2025-03-05"), None),
        ("T04", "Streets", "Open", D("2025-03-02"), None, None, 8),
        ("T06", "Parks", "Completed", D("2025-03-03"), 0.08, D("2025-03-03"), None),
        ("T06", "Sanitation", "Completed", D("2025-03-03"), 0.08, D("2025-03-03"), None),
        ("T10", "Streets", "Open", D("2025-03-04"), None, None, 6),
        ("T13", "Streets", "Open", D("2025-03-05"), None, None, 5),
        ("T14", "Streets", "Completed", D("2025-03-06"), 1.5, D("2025-03-08"), None),
        ("T15", "Streets", "Completed", D("2025-03-07"), -0.5, D("2025-03-06"), None),
    ]
    assert _summary(_fact(spark, ELAPSED)) == sorted(expected)


def test_fact_calendar_day_rules(spark):
    expected = [
        ("T02", "Streets", "Completed", D("2025-03-02"), 2.0, D("2025-03-04"), None),
        ("T04", "Streets", "Open", D("2025-03-02"), None, None, 8),
        ("T06", "Parks", "Completed", D("2025-03-03"), 1.0, D("2025-03-04"), None),
        ("T06", "Sanitation", "Completed", D("2025-03-03"), 1.0, D("2025-03-04"), None),
        ("T12", "Streets", "Open", D("2025-03-05"), None, None, 5),
        ("T13", "Streets", "Open", D("2025-03-05"), None, None, 5),
        ("T14", "Streets", "Completed", D("2025-03-06"), 1.0, D("2025-03-07"), None),
        ("T15", "Streets", "Completed", D("2025-03-07"), 0.0, D("2025-03-07"), None),
    ]
    fact = _fact(spark, CALENDAR_DAY)
    assert _summary(fact) == sorted(expected)
    assert fact.select(F.countDistinct("sr_number")).first()[0] == 7


def test_rejects_and_kept_rows_make_up_the_input(spark):
    reqs, cats = requests_df(spark), categories_df(spark)
    rejects = {r["sr_number"]: r["reject_reason"] for r in quarantine_rejects(reqs, cats).collect()}
    assert rejects == {
        "T07": "excluded_type", "T16": "excluded_type", "T08": "uncatalogued_type",
        "T11": "no_coordinates", "T09": "status", "T12": "no_area",
    }
    kept = stage_requests(reqs, cats).select("sr_number").distinct().count()
    assert kept + len(rejects) == reqs.count()
    funnel = [tuple(r) for r in filter_funnel(reqs, cats).orderBy("step").collect()]
    assert [(s, rule, n_in, removed) for s, rule, n_in, removed, _ in funnel] == [
        (1, "excluded_type", 16, 2), (2, "uncatalogued_type", 14, 1), (3, "no_coordinates", 13, 1),
        (4, "status", 12, 1), (5, "no_area", 11, 1), (6, "kept", 10, 10),
    ]
    assert abs(funnel[5][4] - 10 / 16) < 1e-12


def test_history_merge_cases(spark):
    batch = _fact(spark, ELAPSED).cache()
    history = history_df(spark)
    merged = replace_from_cutoff(history, batch)
    ids = sorted(r[0] for r in merged.select("sr_number").collect())
    assert ids == sorted(["OLD1", "OLD2"] + [r[0] for r in batch.select("sr_number").collect()])
    again = replace_from_cutoff(merged, batch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    empty = replace_from_cutoff(history, batch.limit(0))
    assert sorted(r[0] for r in empty.select("sr_number").collect()) == ["OLD1", "OLD2", "OLD3", "OLD4"]
    assert replace_from_cutoff(None, batch).count() == 8


def test_calendar_bounds_and_week_starts(spark):
    reqs = requests_df(spark)
    staged = stage_requests(reqs, categories_df(spark))
    cal = calendar_dimension(spark, reqs, history_df(spark), ELAPSED, fact=staged)
    days = [r["date"] for r in cal.orderBy("date").collect()]
    assert (days[0], days[-1], len(days)) == (D("2025-02-27"), D("2025-03-09"), 11)
    sunday = cal.where(F.col("date") == D("2025-03-02")).first()
    assert (sunday["week_start"], sunday["month_name"], sunday["quarter"]) == (D("2025-02-24"), "Mar", "Q1")
    old = calendar_dimension(spark, reqs, None, CALENDAR_DAY)
    days = [r["date"] for r in old.orderBy("date").collect()]
    assert (days[0], days[-1], len(days)) == (D("2025-03-01"), D("2025-03-09"), 9)
    sunday = old.where(F.col("date") == D("2025-03-02")).first()
    assert (sunday["week_start"], sunday["month_name"]) == (D("2025-03-02"), "March")
    assert all(
        r["month_start"] == r["date"].replace(day=1) and r["year_start"] == D(f"{r['date'].year}-01-01")
        for r in old.collect()
    )


def test_elapsed_time_edges(spark):
    """Made-up timestamps: fractions cut toward zero, ties of hundredths away from zero, negatives."""
    from casework.functions import completion_hundredths, elapsed_seconds
    from casework.operators.quality import quick_close_share

    T = dt.datetime.fromisoformat
    rows = [
        ("A", T("2025-01-01 10:00:00.500"), T("2025-01-01 10:00:00")),  # half a second before creation
        ("A", T("2025-01-01 10:00:00"), T("2025-01-01 10:59:59.999")),  # just under an hour
        ("A", T("2025-01-01 10:00:00"), T("2025-01-01 10:07:12")),  # 432 s: exactly half a hundredth
        ("A", T("2025-01-01 10:07:12"), T("2025-01-01 10:00:00")),  # and its negative
        ("A", T("2025-03-08 12:00:00"), T("2025-03-10 12:00:00")),  # across a daylight-saving change elsewhere
    ]
    df = spark.createDataFrame(rows, "sr_type string, created_date timestamp_ntz, closed_date timestamp_ntz")
    got = [
        (r[0], r[1])
        for r in df.select(elapsed_seconds("created_date", "closed_date"), completion_hundredths("created_date", "closed_date")).collect()
    ]
    assert got == [(0, 0), (3599, 4), (432, 1), (-432, -1), (172800, 200)]
    q = quick_close_share(df.withColumn("status", F.lit("Completed"))).first()
    assert (q["completed_rows"], q["quick_rows"], q["negative_rows"]) == (5, 2, 2)
