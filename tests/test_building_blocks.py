"""Small operators: display names, paging, membership lookup, weekday codes."""

import pytest
from pyspark.sql import functions as F

from casework.functions import decode_weekday
from casework.operators.dimensions import attach_side_by_membership, sides_from_lists
from casework.operators.display import FACT_DISPLAY_NAMES, page_of, with_display_names, with_names_in_order
from casework.schemas import FACT_COLUMNS


def test_display_names_cover_the_fact(spark):
    df = spark.createDataFrame([tuple([None] * 13)], ", ".join(f"{c} string" for c in FACT_COLUMNS))
    out = with_display_names(df, FACT_DISPLAY_NAMES)
    assert out.columns[:3] == ["SR Number", "SR Type", "Status"] and "Open SR Time in Days" in out.columns
    assert with_names_in_order(spark.range(1), ["x"]).columns == ["x"]
    with pytest.raises(ValueError):
        with_names_in_order(spark.range(1), ["x", "y"])


def test_pages_are_disjoint_and_complete(spark):
    df = spark.range(0, 4500).withColumn("k", F.format_string("SR%05d", "id"))
    pages = [page_of(df, ["k"], off, 2000).collect() for off in (0, 2000, 4000, 6000)]
    assert [len(p) for p in pages] == [2000, 2000, 500, 0]
    assert len({r.k for p in pages for r in p}) == 4500


def test_membership_lookup(spark):
    areas = spark.createDataFrame([(1,), (2,), (3,)], "area_number bigint")
    sides = sides_from_lists(spark, {"North": [1, 2], "South": [4]})
    got = {r.area_number: r.side for r in attach_side_by_membership(areas, sides).collect()}
    assert got == {1: "North", 2: "North", 3: None}


def test_decode_weekday(spark):
    df = spark.createDataFrame([(1,), (7,), (0,), (None,)], "d bigint")
    assert [r[0] for r in df.select(decode_weekday("d")).collect()] == ["Sunday", "Saturday", None, None]
