"""Nearby places, follow-ups, partly fetched extracts, published tables and completion times. All rows are made up."""

import datetime as dt
import math
import os
import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from casework import jobs
from casework.operators import clusters, follow_ups, locations, outlook
from casework.operators.cleaning import stage_requests
from casework.plans import partial
from casework.plans.dashboard import publish_dashboard
from casework.plans.store import TableStore
from casework.schemas import FACT_SCHEMA, REQUEST_COLUMNS, REQUEST_SCHEMA
from casework.sources import tables
from tests.fixtures import categories_df, fact_row, request_rows
from tests.test_clusters import brute_force


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_profile_counts_the_clusters(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.cluster_size_profile(spark, root).collect()}
    reports = brute_force(root)
    ids = {(r[1], r[6]): set() for r in reports}
    for r in reports:
        ids[r[1], r[6]].add((r[0], r[2], r[3], r[4]))
    assert set(found) == set(ids)
    assert all(n >= 1 and places >= n and missed == places - n for n, places, missed in found.values())
    assert all(found[key][0] == len(ids[key]) for key in ids if key[1] == 1 and found[key][2] == 0)
    assert all(key[1] * found[key][0] <= len(ids[key]) for key in ids)


def test_each_connected_set_is_one_cluster(spark):
    day = dt.date(2025, 5, 1)
    rows = [("A", "P", day, 1.0, 1.0), ("B", "P", day, 1.0004, 1.0), ("B", "P", day, 1.0004, 1.0), ("A", "P", day, 2.0, 1.0), ("C", "P", day, 2.0, 1.0),
            ("D", "P", day, math.nan, 1.0), ("D", "P", day, math.nan, 2.0), ("E", "P", day, None, 1.0)]
    staged = spark.createDataFrame(rows, "sr_number string, sr_type string, created_date date, latitude double, longitude double")
    assert sorted(map(tuple, clusters.cluster_size_profile(spark, staged).collect())) == [("P", 1, 2, 2, 0), ("P", 2, 2, 3, 1)]


def test_nearest_donor_is_exact_also_for_ties_and_outliers(spark):
    draw = random.Random(5)
    spot = lambda: (draw.randrange(40) / 8, draw.randrange(40) / 8)
    donors = [(*spot(), draw.randrange(1, 9)) for _ in range(300)] + [(80.0, -170.0, 3), (0.0, 0.0, 2)]
    asked = [spot() for _ in range(60)] + [(79.0, 10.0), (-50.0, 3.0), (2.51, 2.49)]
    near = locations.nearest_area(
        spark.createDataFrame(asked, "latitude double, longitude double"),
        spark.createDataFrame(donors, "latitude double, longitude double, community_area long"),
    )
    expected = {p: min(((p[0] - y) ** 2 + (p[1] - x) ** 2, a) for y, x, a in donors)[1] for p in asked}
    assert {(r[0], r[1]): r[2] for r in near.collect()} == expected


def test_recovered_rows_keep_what_they_know(spark):
    def row(sr, address, area, lat, lon):
        return (sr, "Pothole", "Open", "2025-03-01 08:00", None, area, lat, lon), address

    given = [
        row("A1", "1 Main  St ", 4, 1.0, 2.0), row("A2", "1 MAIN ST", 4, 1.0, 2.0), row("A2", "1 MAIN ST", 5, 1.1, 2.0), row("A2", "1 MAIN ST", 5, 1.1, 2.0),
        row("M1", "1 main\tst", None, None, None), row("M1", "1 main\tst", None, None, None), row("M2", "1 main st", 5, None, math.nan),
        row("M3", "1 main st", 9, None, 2.0), row("M4", " ", 0, 1.09, 2.0), row("M5", None, 0, math.nan, 2.0),
    ]
    at = REQUEST_COLUMNS.index("street_address")
    full = [r[:at] + (address,) + r[at + 1 :] for r, (_, address) in zip(request_rows([r for r, _ in given]), given)]
    requests = spark.createDataFrame(full, REQUEST_SCHEMA)
    found = locations.recover_locations(requests)
    assert found.count() == len(given)
    missing = found.where("incomplete").select("sr_number", *locations.LOCATION, "found_by").collect()
    assert sorted(map(tuple, missing), key=repr) == [
        ("M1", 1.0, 2.0, 4, "address"), ("M1", 1.0, 2.0, 4, "address"), ("M2", 1.1, 2.0, 5, "address"),
        ("M3", None, 2.0, 9, None), ("M4", 1.09, 2.0, 5, "nearest"), ("M5", None, 2.0, None, None),
    ]
    assert locations.recover_locations(requests.where("sr_number LIKE 'M%'")).where("found_by IS NOT NULL").count() == 0
    assert stage_requests(found, categories_df(spark)).count() == 9  # all but M5, still without an area


def test_follow_ups_match_all_pairs_at_a_busy_place(spark):
    draw, start = random.Random(7), dt.datetime(2025, 1, 1)
    rows = []
    for k in range(400):
        created = start + dt.timedelta(hours=draw.randrange(24 * 90))
        closed = draw.choice([None, created + dt.timedelta(hours=draw.randrange(-5, 600))])
        place = (41.0, -87.0) if k % 2 else (41 + draw.randrange(6) * 0.0002, -87 + draw.randrange(6) * 0.0002)
        rows.append((f"S{k:03d}", draw.choice(["Pothole", "Tree"]), draw.choice(["Completed", "Open"]), created, closed, *place))
    rows += [("N1", None, "Completed", start, start, 41.0, -87.0), ("N2", "Tree", "Completed", start, start, math.nan, -87.0)]
    table = spark.createDataFrame(
        rows, "sr_number string, sr_type string, status string, created_date timestamp_ntz, closed_date timestamp_ntz, latitude double, longitude double"
    )
    expected = []
    for sr, kind, status, created, closed, lat, lon in rows[:400]:
        if status == "Completed" and closed and closed >= created:
            after = sorted((o[3], o[0]) for o in rows[:400] if o[1] == kind and abs(o[5] - lat) <= 0.0005 and abs(o[6] - lon) <= 0.0005
                           and closed < o[3] <= closed + dt.timedelta(30))
            if after:
                expected.append((sr, kind, closed, len(after), after[0][1], (after[0][0] - closed).days))
    assert sorted(map(tuple, follow_ups.reported_again(table).collect())) == sorted(expected) and len(expected) > 50


def test_only_dates_without_gaps_are_fresh(spark):
    at = lambda day, hour=0: dt.datetime(2025, 3, day, hour)
    slices = [(at(1, 6), at(3)), (at(3), at(3, 9)), (at(3, 8), at(4, 12)), (at(4, 13), at(5)), (at(6), at(6, 19)), (at(8), at(8))]
    table = spark.createDataFrame(slices, "slice_start timestamp_ntz, slice_end timestamp_ntz")
    days = lambda latest: sorted(r[0].day for r in partial.fresh_dates(table, latest).collect())
    assert days(at(6, 19)) == [2, 3, 6] and days(at(6, 20)) == [2, 3]


def test_applying_a_partial_extract_twice_changes_nothing(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    rows = lambda df: Counter(map(repr, df.collect()))
    once = rows(jobs.refresh_partial_extract(spark, root, scratch))
    assert rows(jobs.refresh_partial_extract(spark, root, scratch)) == once
    store = TableStore(spark, scratch)
    assert rows(store.read("fact_backup")) == once and store.read("fresh_dates").join(store.read("dates_to_fetch"), "date").count() == 0

    failed = tables.api_pages(spark, root).where("outcome <> 'ok'")
    history = tables.fact_history(spark, root)
    kept = partial.refresh_partial_extract(
        spark, TableStore(spark, f"{scratch}/failed"), failed, tables.categories(spark, root), jobs.EXTRACT_AS_OF, history=history
    )
    assert rows(kept) == rows(history)


def test_dashboard_tables_agree(spark, scratch):
    rows = [
        fact_row("A", "2025-02-01", sr_category="Streets", completion_days=2.0, area_number=1, closed_date=dt.date(2025, 4, 2)),
        fact_row("A", "2025-02-01", "Open", sr_category="Roads", area_number=2), fact_row("A", "2025-01-01", sr_category="Roads", completion_days=9.0),
        fact_row("B", "2023-01-01", "Open", area_number=7), fact_row("C", "2022-12-31"), fact_row("D", "2025-03-11"),
    ]
    store, as_of = TableStore(spark, scratch), dt.date(2025, 3, 10)
    store.write("fact", spark.createDataFrame(rows, FACT_SCHEMA), "v1")
    names = spark.createDataFrame([(1, "NEAR NORTH")], "area_numbe long, community string")
    people = spark.createDataFrame([("North", 1, 10)], "side string, area_number long, population long")
    found = sorted(map(tuple, publish_dashboard(store, names, people, as_of).collect()))
    assert found == [
        ("A", "Pothole", "Completed", dt.date(2025, 2, 1), 2.0, None, ["Roads", "Streets"], 1, "North", "Near North"),
        ("B", "Pothole", "Open", dt.date(2023, 1, 1), None, 799, [], 7, None, None),
    ]
    read = lambda name: store.read(f"dashboard_{name}")
    assert read("requests").count() == 2 and read("categories").count() == 4 and read("areas").count() == 1
    days = [r[0] for r in read("calendar").select("date").orderBy("date").collect()]
    assert days[0] == dt.date(2023, 1, 1) and days[-1] == dt.date(2025, 4, 2) and len(days) == (days[-1] - days[0]).days + 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_completion_forecasts_beat_the_median(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    found = jobs.completion_time_prediction(spark, root).collect()
    assert len({r["sr_number"] for r in found}) == len(found) and all(r["predicted_days"] >= 0 for r in found)
    past = spark.read.parquet(f"{root}/service_requests.parquet").where(
        "status = 'Completed' AND created_date < '2025-09-01' AND closed_date < '2025-09-01'"
    ).select("sr_number", "created_date", "closed_date").distinct().collect()
    usual = median(max((r[2] - r[1]).total_seconds() / 86400, 0) for r in past)
    error = lambda guess: sum(abs(math.log1p(guess(r)) - math.log1p(r["actual_days"])) for r in found if r["role"] == "test")
    assert error(lambda r: r["predicted_days"]) <= 0.75 * error(lambda r: usual)


def test_completion_forecasts_ignore_other_test_requests(spark):
    def table(later_days):
        at = dt.datetime(2025, 1, 1)
        rows = [(f"K{k}", "Pothole" if k % 2 else "Tree", "Completed", at, at + dt.timedelta(k % 2 * 9 + k / 100)) for k in range(60)]
        rows += [(f"T{k}", "Pothole", "Completed", dt.datetime(2025, 9, 2), dt.datetime(2025, 9, 2) + dt.timedelta(later_days)) for k in range(50)]
        rows += [("O1", "Pothole", "Open", dt.datetime(2025, 9, 21), None), ("O2", "Tree", "Open", at, None), ("O3", None, "Open", dt.datetime(2025, 9, 30), None)]
        return spark.createDataFrame(rows, "sr_number string, sr_type string, status string, created_date timestamp_ntz, closed_date timestamp_ntz")

    forecast = lambda df: {r[0]: (r[1], round(r[3], 2)) for r in outlook.completion_times(df, dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 30)).collect()}
    found = forecast(table(3))
    assert found == forecast(table(20)) and len(found) == 53
    assert found["T1"][0] == "test" and abs(found["T1"][1] - 9.3) < 0.05 and found["O2"] == ("open", 272.0)
    assert 9.2 <= found["O1"][1] <= 9.4 and found["O3"][0] == "open"
    assert outlook.completion_times(table(3).where("sr_number NOT LIKE 'K%'"), dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 30)).count() == 0


def test_few_cells_hold_all_places_within_reach(spark):
    reach = 0.0005
    places = spark.range(2000).select((F.rand(3) * 2 - 1).alias("at"))
    found = places.select(
        F.size(follow_ups.cells_within("at", reach)).alias("n"),
        *[F.array_contains(follow_ups.cells_within("at", reach), follow_ups.cell(F.col("at") + k * reach, reach)).alias(f"has_{k + 1}") for k in (-1, 0, 1)],
    ).agg(F.max("n"), F.avg("n"), F.bool_and(F.expr("has_0 AND has_1 AND has_2"))).first()
    assert found[0] == 2 and found[1] < 1.6 and found[2]


def test_locations_are_compared_only_as_incomplete_rows_ask(spark):
    """Addresses without incomplete rows, and known values that no row has, take no part."""
    donors = spark.createDataFrame(
        [("a", "1 MAIN", 41.0, -87.0, 1), ("b", "1 MAIN", 41.0, -87.0, 1), ("c", "1 MAIN", 42.0, -87.5, 2), ("d", "2 MAIN", 41.0, -87.0, 3)],
        "sr_number string, address string, latitude double, longitude double, community_area long",
    )
    rows = spark.createDataFrame(
        [("1 MAIN", None, None, None), ("1 MAIN", None, None, 2), ("1 MAIN", None, None, 9), ("3 MAIN", None, None, None), (None, 41.0, None, None)],
        "address string, has_latitude double, has_longitude double, has_community_area long",
    )
    found = {(r["address"], r["has_latitude"], r["has_longitude"], r["has_community_area"]): tuple(r["best"]) for r in locations.most_shared(donors, rows).collect()}
    assert found == {
        ("1 MAIN", None, None, None): (-2, 41.0, -87.0, 1), ("1 MAIN", None, None, 1): (-2, 41.0, -87.0, 1), ("1 MAIN", None, None, 2): (-1, 42.0, -87.5, 2),
    }
