"""Sources: the parallel paged reader, retries, CSV landing and the recorded-API replay."""

import datetime as dt
import json
import os
import textwrap
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from casework.schemas import REQUEST_COLUMNS, REQUEST_SCHEMA
from casework.sources import api_replay, landing
from casework.sources.paged_api import PagedRequestReader, PagedRequestSource, fetch_with_retry, record_to_row, time_slices


# --- retries (no Spark) -----------------------------------------------------------
class FlakyFetch:
    """Made-up API stub: raises the given errors in turn, then returns a page."""

    def __init__(self, errors):
        self.errors = list(errors)
        self.calls = 0

    def __call__(self, *args):
        self.calls += 1
        if self.errors:
            raise self.errors.pop(0)
        return [{"sr_number": "X"}]


def test_four_timeouts_then_success():
    fetch = FlakyFetch([TimeoutError()] * 4)
    assert fetch_with_retry(fetch, "a", "b", 0, 10, [], ["sr_number"], 5, pause_base=0) == [{"sr_number": "X"}]
    assert fetch.calls == 5


def test_five_timeouts_fail():
    fetch = FlakyFetch([TimeoutError()] * 5)
    with pytest.raises(TimeoutError):
        fetch_with_retry(fetch, "a", "b", 0, 10, [], ["sr_number"], 5, pause_base=0)
    assert fetch.calls == 5


def test_other_error_fails_at_once():
    fetch = FlakyFetch([ValueError("bad gateway")])
    with pytest.raises(ValueError):
        fetch_with_retry(fetch, "a", "b", 0, 10, [], ["sr_number"], 5, pause_base=0)
    assert fetch.calls == 1


def test_record_parsing_absent_and_bad_values():
    row = dict(zip(REQUEST_COLUMNS, record_to_row(
        {"sr_number": "SR1", "created_date": "2025-01-02T03:04:05.000", "community_area": "12", "latitude": "x", "extra": "1"}
    )))
    assert row["sr_number"] == "SR1" and row["created_date"] == dt.datetime(2025, 1, 2, 3, 4, 5)
    assert row["community_area"] == 12 and row["latitude"] is None and row["status"] is None


def test_time_slices_cover_range():
    a, b = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    s = time_slices(a, b, 4)
    assert s[0][0] == a and s[-1][1] == b and all(x[1] == y[0] for x, y in zip(s, s[1:]))


@pytest.mark.parametrize("end", ["2025-03-01T00:00:00", None])
def test_pages_pass_over_few_earlier_records(monkeypatch, end):
    """However long a slice is, its source skips few records for each page; bursts and the newest records are read too."""
    at = [dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i) for i in range(80_000)] + [dt.datetime(2025, 2, 1)] * 3000
    dates = sorted(a.isoformat() for a in at if end is None or a.isoformat() < end) + ([] if end else ["2999-01-01T00:00:00"])
    skipped = []

    def fetch(slice_start, slice_end, offset, limit, columns, order_by):
        skipped.append(offset)
        first, last = bisect_left(dates, slice_start), len(dates) if slice_end is None else bisect_left(dates, slice_end)
        return [{"created_date": d} for d in dates[first:last][offset : offset + limit]]

    monkeypatch.setattr("casework.sources.paged_api.load_fetch", lambda path: fetch)
    reader = PagedRequestReader({"fetch": "", "start": "2025-01-01T00:00:00", "slices": "1", "page_size": "100", "columns": "created_date"} | ({"end": end} if end else {}))
    found = [row[0].isoformat() for part in reader.partitions() for row in reader.read(part)]
    assert found == dates
    assert sum(skipped) < 20 * len(dates)


# --- the data source on executors, with a file-backed fetch function -----------------
FETCH_MODULE = '''
import json, os
ROOT = {root!r}

def fetch(slice_start, slice_end, offset, limit, columns, order_by):
    """Serves made-up records of a slice from a JSON file."""
    name = os.path.join(ROOT, slice_start.replace(":", "-") + ".json")
    records = json.load(open(name)) if os.path.exists(name) else []
    records = sorted(records, key=lambda r: [r.get(c, '') for c in order_by])
    return [{{k: r[k] for k in columns if k in r}} for r in records[offset:offset + limit]]
'''


@pytest.mark.parametrize("counts", [(0, 1), (2000, 2001)])
def test_paged_source_reads_every_record_in_parallel(spark, scratch, counts):
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3)
    slices = time_slices(start, end, 2)
    expected = 0
    for (a, _), n in zip(slices, counts):
        # Made-up records; every third lacks its address, one carries an extra key.
        recs = [
            {"sr_number": f"SR{a:%d}-{i:06d}", "created_date": (a + dt.timedelta(seconds=i)).isoformat(), "status": "Open",
             **({} if i % 3 == 0 else {"street_address": f"{i} MAIN ST"}), **({"extra": "1"} if i == 1 else {})}
            for i in range(n)
        ]
        expected += n
        with open(os.path.join(scratch, a.isoformat().replace(":", "-") + ".json"), "w") as fh:
            json.dump(recs, fh)
    module = os.path.join(scratch, f"fake_api_{counts[1]}.py")
    with open(module, "w") as fh:
        fh.write(textwrap.dedent(FETCH_MODULE.format(root=scratch)))
    spark.sparkContext.addPyFile(module)
    spark.dataSource.register(PagedRequestSource)
    source = (
        spark.read.format("paged_requests")
        .option("fetch", f"fake_api_{counts[1]}:fetch")
        .option("start", start.isoformat()).option("end", end.isoformat())
        .option("slices", "2").option("page_size", "2000").option("pause_base", "0")
    )
    df = source.load()
    assert df.schema == REQUEST_SCHEMA
    assert df.rdd.getNumPartitions() == 2
    rows = df.collect()
    assert len(rows) == expected and len({r.sr_number for r in rows}) == expected
    assert all((r.street_address is None) == (int(r.sr_number[-6:]) % 3 == 0) for r in rows)
    narrowed = df.where(F.col("created_date") >= dt.datetime(2025, 1, 2))
    assert narrowed.count() == counts[1]
    few = source.option("columns", "created_date, sr_number").load()
    assert few.columns == ["created_date", "sr_number"]
    assert sorted(map(tuple, few.collect())) == sorted((r.created_date, r.sr_number) for r in rows)


# --- CSV landing -----------------------------------------------------------------------
def test_csv_round_trip_binds_by_name(spark, scratch):
    # Made-up text with commas, doubled quotes, line breaks and blanks.
    texts = ['12 "A" ST, APT 4', "LINE ONE\nLINE TWO", "  PADDED  ", "O'HARE", None, "x" * 400]
    rows = []
    for i, t in enumerate(texts):
        rec = dict.fromkeys(REQUEST_COLUMNS)
        rec.update(sr_number=f"SR{i}", street_address=t, created_date=dt.datetime(2025, 1, 1, 0, 0, i, 123456),
                   community_area=i, latitude=41.0 + i / 7, longitude=None)
        rows.append(tuple(rec[c] for c in REQUEST_COLUMNS))
    df = spark.createDataFrame(rows + rows[:2], REQUEST_SCHEMA)
    path = os.path.join(scratch, "requests")
    landing.write_csv(df, path, columns=list(reversed(REQUEST_COLUMNS)))
    back = landing.load_requests(spark, path)
    assert back.schema == REQUEST_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_categories_load_with_declared_schema(spark, scratch):
    cats = spark.createDataFrame([("A", None, "T1 "), ("B", "b", "t1")], "sr_category string, sr_subcategory string, sr_type string")
    path = os.path.join(scratch, "cats")
    landing.write_csv(cats.select("sr_type", "sr_category", "sr_subcategory"), path)
    back = landing.load_categories(spark, path)
    assert [f.name for f in back.schema.fields] == ["sr_category", "sr_subcategory", "sr_type"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, cats.collect()), key=repr)


# --- replay of recorded pages ---------------------------------------------------------------
PAGE_COLUMNS = "fetch_id bigint, query_id bigint, slice_start timestamp_ntz, slice_end timestamp_ntz, page_offset bigint, page_limit bigint, attempt bigint, requested_at timestamp_ntz, outcome string, http_status bigint, body string"


def _body(*ids):
    return json.dumps([{"sr_number": i, "created_date": "2025-01-01T00:00:00.000"} for i in ids])


def test_replay_decides_each_query(spark):
    t = dt.datetime(2025, 1, 1)
    pages = [
        # query 1: two pages of rows then an empty page, a timeout before the second page; repeat kept
        (1, 1, 0, 1, "ok", _body("A", "B")), (2, 1, 2, 1, "timeout", None), (3, 1, 2, 2, "ok", _body("B")),
        (4, 1, 4, 1, "ok", "[]"),
        # query 2: five timeouts on its first page
        *[(10 + a, 2, 0, a, "timeout", None) for a in range(1, 6)],
        # query 3: an error after a page of rows
        (20, 3, 0, 1, "ok", _body("C")), (21, 3, 2, 1, "error", '{"error":true}'),
        # query 4: a missing page (offset 2 absent)
        (30, 4, 0, 1, "ok", _body("D")), (31, 4, 4, 1, "ok", "[]"),
        # query 5: a body that is not an array of objects
        (40, 5, 0, 1, "ok", "[1, 2]"), (41, 5, 2, 1, "ok", "[]"),
        # query 6: an empty first page
        (50, 6, 0, 1, "ok", "[]"),
    ]
    rows = [(f, q, t, t, off, 2, a, t, o, None, b) for f, q, off, a, o, b in pages]
    df = spark.createDataFrame(rows, PAGE_COLUMNS)
    records, failures = api_replay.replay_extract(df)
    assert sorted(r.sr_number for r in records.collect()) == ["A", "B", "B"]
    assert {r.query_id: r.stop_offset for r in failures.collect()} == {2: 0, 3: 2, 4: 2, 5: 0}
    audit = {r.query_id: r for r in api_replay.api_page_audit(df).collect()}
    assert audit[1].completed and audit[6].completed and not audit[4].completed
    assert (audit[1].pages_ok, audit[1].timeouts, audit[1].records) == (3, 1, 3)
    assert (audit[2].timeouts, audit[3].errors, audit[5].records) == (5, 1, 0)


def test_files_of_one_folder_bind_by_their_own_headers(spark, scratch):
    rows = spark.createDataFrame([("SR1", "a,b", 3)], "sr_number string, street_address string, community_area long")
    path = os.path.join(scratch, "mixed")
    landing.write_csv(rows, f"{path}/one", ["sr_number", "community_area", "street_address"])
    landing.write_csv(rows.withColumn("ward", F.lit("x\ny")), f"{path}/two", ["ward", "street_address", "sr_number"])
    landing.write_csv(rows, f"{path}/three", ["sr_number", "community_area", "street_address"])
    loaded = landing.load_requests(spark, path)
    assert loaded.schema == REQUEST_SCHEMA
    found = sorted(map(tuple, loaded.select("sr_number", "street_address", "community_area").collect()), key=repr)
    assert found == [("SR1", "a,b", 3), ("SR1", "a,b", 3), ("SR1", "a,b", None)]
    assert len(landing.files_by_header(spark, path)) == 2
    os.makedirs(os.path.join(scratch, "nothing"))
    assert landing.load_requests(spark, os.path.join(scratch, "nothing")).count() == 0
