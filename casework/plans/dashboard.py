"""Publish the dashboard's tables from the current fact, for one reporting window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import open_age_days
from casework.operators.dimensions import AREA_DIMENSION_SQL, area_dimension, calendar_from_bounds
from casework.operators.history import retention_window
from casework.plans.store import TableStore
from casework.rules import ELAPSED, Rules
from casework.schemas import FACT_COLUMNS


def one_row_per_request(rows: DataFrame, areas: DataFrame, as_of: dt.date) -> DataFrame:
    """The fact rows of each request as one, with all of its categories and its area's side and name.

    Where the rows differ, the latest created date decides, then completed before open, then the longest completion, then
    the smallest row in table order, nulls first.
    """
    days = F.col("completion_days")
    best = F.struct(
        (-F.unix_date("created_date")).alias("newest"), (F.col("status") != "Completed").alias("unfinished"),
        days.isNull().alias("no_days"), (~F.isnan(days)).alias("plain"), (-days).alias("longest"), *FACT_COLUMNS,
    )
    requests = rows.groupBy("sr_number").agg(F.min(best).alias("row"), F.array_sort(F.collect_set("sr_category")).alias("categories"))
    named = areas.where("area_number IS NOT NULL").groupBy("area_number").agg(F.min(F.struct("side", "community_area")).alias("area"))
    chosen = requests.select("sr_number", *[f"row.{c}" for c in ("sr_type", "status", "created_date", "completion_days", "area_number")], "categories")
    return chosen.join(named, "area_number", "left").select(
        "sr_number", "sr_type", "status", "created_date", "completion_days", open_age_days("created_date", "status", as_of).alias("open_days"),
        "categories", "area_number", "area.side", "area.community_area",
    )


def publish_dashboard(
    store: TableStore, area_names: DataFrame, area_population: DataFrame, as_of: dt.date, rules: Rules = ELAPSED
) -> DataFrame:
    """Write the tables of the dashboard and make them current together; returns the request table.

    ``dashboard_requests`` has one row per request, ``dashboard_categories`` the fact rows behind it, ``dashboard_calendar`` every day
    that they name, and ``dashboard_areas`` the areas. The window is two full years before ``as_of``'s, and its year up to it.
    """
    version = store.new_version(f"dashboard{as_of}")
    keep = lambda name, rows: store.write(f"dashboard_{name}", rows, version, publish=False)
    rows = keep("categories", retention_window(store.read("fact").select(*FACT_COLUMNS), as_of))
    areas = keep("areas", area_dimension(area_names, area_population, rules))
    requests = keep("requests", one_row_per_request(rows, areas, as_of))
    bound = lambda pick, of: of(*[rows.select(pick(c)).scalar() for c in ("created_date", "closed_date")])
    keep("calendar", calendar_from_bounds(store.spark, bound(F.min, F.least), bound(F.max, F.greatest), rules))
    store.publish(version, {f"dashboard_{n}": [store.part(f"dashboard_{n}", version)] for n in ("requests", "categories", "areas", "calendar")})
    return requests


def dashboard_requests_sql(fact: str) -> str:
    """Reference SQL: the request table for the fact rows selected by ``fact``, as of the newest extract."""
    order = ", ".join(f"{c} NULLS FIRST" for c in FACT_COLUMNS)
    return f"""
WITH t AS (SELECT coalesce(CAST(max(extracted_at) AS DATE), DATE '2025-11-30') AS as_of FROM request_updates),
w AS (SELECT f.*, as_of FROM ({fact}) f, t WHERE created_date BETWEEN make_date(year(as_of) - 2, 1, 1) AND as_of),
c AS (SELECT sr_number, coalesce(list_sort(list(DISTINCT sr_category) FILTER (WHERE sr_category IS NOT NULL)), []) AS categories FROM w GROUP BY 1),
b AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY created_date DESC, status = 'Open',
        completion_days DESC NULLS LAST, {order}) = 1)
SELECT b.sr_number, sr_type, status, created_date, completion_days,
       CASE WHEN status = 'Open' THEN date_diff('day', created_date, as_of) END AS open_days, categories, b.area_number, a.side, a.community_area
FROM b JOIN c USING (sr_number) LEFT JOIN ({AREA_DIMENSION_SQL}) a ON a.area_number = b.area_number
"""
