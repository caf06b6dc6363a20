"""Small hand-made inputs that pin the edge cases of cleaning, collapse and lifecycle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from casework.schemas import CATEGORY_SCHEMA, FACT_SCHEMA, REQUEST_COLUMNS, REQUEST_SCHEMA

AS_OF = dt.date(2025, 3, 10)

CATEGORIES = [
    ("Streets", "Potholes", "Pothole"),
    ("Parks", "Trees", "Tree Debris"),
    ("Sanitation", "Debris", "Tree Debris"),
    ("Noise", "Aircraft", "Aircraft Noise Complaint"),
]


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


# sr_number, sr_type, status, created, closed, area, latitude, longitude
REQUESTS = [
    ("T01", "Pothole", "Completed", "2025-03-02 08:00", "2025-03-02 09:00", 1, 41.1, -87.1),
    ("T02", "Pothole", "Completed", "2025-03-02 10:00", "2025-03-04 22:00", 1, 41.1, -87.1),
    ("T03", "Pothole", "Completed", "2025-03-02 11:00", "2025-03-04 23:00", 1, 41.1, -87.1),
    ("T04", "Pothole", "Open", "2025-03-02 11:00", None, 1, 41.1, -87.1),
    ("T05", "Pothole", "Open", "2025-03-02 12:00", None, 1, 41.1, -87.1),
    ("T06", "Tree Debris", "Completed", "2025-03-03 23:00", "2025-03-04 01:00", 2, 41.2, -87.2),
    ("T07", "Aircraft Noise Complaint", "Completed", "2025-03-01 09:00", "2025-03-01 09:00", 2, 41.2, -87.2),
    ("T08", "Information Call", "Completed", "2025-03-03 09:00", "2025-03-03 09:00", 2, 41.2, -87.2),
    ("T09", "Pothole", "Canceled", "2025-03-09 09:00", None, 2, 41.2, -87.2),
    ("T10", "Pothole", "Open", "2025-03-04 09:00", None, 3, None, -87.3),
    ("T11", "Pothole", "Open", "2025-03-04 09:00", None, 3, None, None),
    ("T12", "Pothole", "Open", "2025-03-05 09:00", None, None, 41.4, -87.4),
    ("T13", "Pothole", "Completed", "2025-03-05 09:00", None, 4, 41.5, -87.5),
    ("T14", "Pothole", "Open", "2025-03-06 00:00", "2025-03-07 11:55", 4, 41.5, -87.5),
    ("T15", "Pothole", "Completed", "2025-03-07 18:00", "2025-03-07 06:00", 5, 41.6, -87.6),
    ("T16", None, "Open", "2025-03-07 09:00", None, 5, 41.6, -87.6),
]


def request_rows(rows=REQUESTS):
    out = []
    for sr, typ, status, created, closed, area, lat, lon in rows:
        rec = dict.fromkeys(REQUEST_COLUMNS)
        rec.update(
            sr_number=sr, sr_type=typ, status=status, created_date=_ts(created), closed_date=_ts(closed),
            community_area=area, latitude=lat, longitude=lon,
        )
        out.append(tuple(rec[c] for c in REQUEST_COLUMNS))
    return out


def requests_df(spark: SparkSession, rows=REQUESTS):
    return spark.createDataFrame(request_rows(rows), REQUEST_SCHEMA)


def categories_df(spark: SparkSession):
    return spark.createDataFrame(CATEGORIES, CATEGORY_SCHEMA)


def fact_row(sr, created, status="Completed", **kw):
    rec = dict.fromkeys(f.name for f in FACT_SCHEMA.fields)
    rec.update(sr_number=sr, sr_type="Pothole", status=status, created_date=dt.date.fromisoformat(created), **kw)
    return tuple(rec[f.name] for f in FACT_SCHEMA.fields)


def history_df(spark: SparkSession):
    rows = [fact_row("OLD1", "2025-02-27"), fact_row("OLD2", "2025-03-01"), fact_row("OLD3", "2025-03-02"),
            fact_row("OLD4", "2025-03-20")]
    return spark.createDataFrame(rows, FACT_SCHEMA)
