"""Laws of the collapse and the merge over generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casework.operators.dedup import collapse_repeats
from casework.operators.history import replace_from_cutoff
from casework.operators.lifecycle import with_lifecycle
from casework.schemas import FACT_SCHEMA

STAGED = (
    "sr_number string, sr_type string, status string, created_date date, closed_date date, completion_days double, "
    "sr_category string, sr_subcategory string, street_address string, area_number bigint, latitude double, longitude double"
)

row = st.tuples(
    st.sampled_from(["S1", "S2", "S3", "S4"]),
    st.sampled_from(["A", "B"]),
    st.sampled_from(["Open", "Completed"]),
    st.dates(dt.date(2025, 1, 1), dt.date(2025, 1, 4)),
    st.none(),
    st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.25, -0.5, 2.0])),
    st.sampled_from(["C1", "C2"]),
    st.one_of(st.none(), st.just("S")),
    st.one_of(st.none(), st.sampled_from(["1 A ST", "2 B ST"])),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.sampled_from([41.0, 41.5])),
    st.sampled_from([-87.0, -87.5]),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(st.lists(row, min_size=0, max_size=25), st.randoms())
def test_collapse_is_idempotent_and_order_free(spark, rows, rnd):
    df = spark.createDataFrame(rows, STAGED)
    once = collapse_repeats(df)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    other = collapse_repeats(spark.createDataFrame(shuffled + shuffled[:3], STAGED).repartition(3))
    assert _rows(once) == _rows(other)
    staged_again = once.selectExpr(
        "sr_number", "sr_type", "status", "created_date", "CAST(NULL AS DATE) AS closed_date", "completion_days",
        "sr_category", "sr_subcategory", "street_address", "area_number", "latitude", "longitude",
    )
    assert _rows(collapse_repeats(staged_again)) == _rows(once)
    keys = [tuple(r[k] for k in ("latitude", "longitude", "created_date", "sr_category", "sr_subcategory", "sr_type", "status"))
            for r in once.collect()]
    assert len(keys) == len(set(keys))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=20), st.lists(st.dates(dt.date(2024, 12, 25), dt.date(2025, 1, 8)), max_size=10))
def test_merge_is_idempotent(spark, rows, history_dates):
    batch = with_lifecycle(collapse_repeats(spark.createDataFrame(rows, STAGED)), dt.date(2025, 1, 10)).cache()
    hist = spark.createDataFrame(
        [(f"H{i}", "A", "Open", d, None, None, 1, "C1", None, None, 1, 41.0, -87.0) for i, d in enumerate(history_dates)],
        FACT_SCHEMA,
    )
    once = replace_from_cutoff(hist, batch).cache()
    assert _rows(replace_from_cutoff(once, batch)) == _rows(once)
    cutoff = min(r["created_date"] for r in batch.collect())
    assert sum(1 for d in history_dates if d < cutoff) + batch.count() == once.count()
