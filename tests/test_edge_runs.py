"""Rows that real extracts bring sooner or later: unfinished months, empty extracts, broken page bodies, equal durations."""

import datetime as dt

from pyspark.sql import functions as F

from casework.operators import reports
from casework.operators.dimensions import calendar_dimension
from casework.operators.history import replace_from_cutoff
from casework.schemas import FACT_SCHEMA, REQUEST_SCHEMA
from casework.sources.api_replay import parse_records


def _fact(spark, rows):
    names = [f.name for f in FACT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FACT_SCHEMA)


def _row(number, day, days=None, **more):
    return {"sr_number": number, "sr_type": "Pothole", "status": "Open" if days is None else "Completed", "created_date": day, "completion_days": days, "sr_category": "Roads"} | more


def test_seasonality_without_a_complete_month_is_empty(spark):
    fact = _fact(spark, [_row("a", dt.date(2025, 1, 5)), _row("b", dt.date(2025, 2, 20))])
    assert reports.seasonality(fact).collect() == []


def test_calendar_covers_the_fact_after_an_empty_extract(spark):
    history = _fact(spark, [_row("a", dt.date(2025, 1, 5)), _row("b", dt.date(2025, 1, 9))])
    empty = spark.createDataFrame([], REQUEST_SCHEMA)
    fact = replace_from_cutoff(history, _fact(spark, []))
    assert fact.count() == 2
    assert calendar_dimension(spark, empty, history, fact=fact).count() == 5


def test_bodies_with_null_records_or_trailing_text_are_rejected(spark):
    bodies = {'[{"a": "1"}]': 1, "[]": 0, '[{"a": "1"}, null]': None, '[{"a": "1"}] junk': None, '{"a": "1"}': None, "[1]": None, "": None, "[], []": None}
    rows = spark.createDataFrame(list(bodies.items()), "body string, n int")
    parsed = parse_records("body")
    found = {r["body"]: r["n"] for r in rows.select("body", F.when(parsed.isNotNull(), F.size(parsed)).alias("n")).collect()}
    assert found == bodies


def test_equal_durations_in_another_order_share_a_mean(spark):
    days = [0.1, 0.2, 0.3, 12.07, 5.55]
    rows = [_row(f"{area}{i}", dt.date(2025, 1, 1), d, area_number=area) for area, order in ((1, days), (2, days[::-1])) for i, d in enumerate(order)]
    means = _fact(spark, rows).coalesce(1).groupBy("area_number").agg(reports.mean_days("completion_days").alias("m")).collect()
    assert len({r["m"] for r in means}) == 1
