"""Checks on the raw extract and on the cleaning steps.

These find the dirt the pipeline copes with: types missing from the catalog,
records returned twice, statuses that contradict closed dates, derived fields
that disagree with the timestamp, areas missing from the area files, and how
much the collapse of repeat reports removes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import derived_closed_date, wall_clock_micros, weekday_name
from casework.operators.cleaning import STAGED_REQUESTS_SQL
from casework.operators.dedup import COLLAPSE_REPEATS_SQL
from casework.schemas import REQUEST_COLUMNS


def catalog_check(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Types requested but not catalogued, catalogued but never requested, and their near matches."""
    req = requests.where(F.col("sr_type").isNotNull()).groupBy("sr_type").agg(F.count(F.lit(1)).alias("request_rows"))
    cat = categories.where(F.col("sr_type").isNotNull()).groupBy("sr_type").agg(F.count(F.lit(1)).alias("catalog_lines"))
    cat_small = cat
    both = req.join(cat_small, "sr_type", "full_outer").select(
        "sr_type",
        F.coalesce("request_rows", F.lit(0)).cast("long").alias("request_rows"),
        F.coalesce("catalog_lines", F.lit(0)).cast("long").alias("catalog_lines"),
    )
    missing = both.where((F.col("request_rows") == 0) | (F.col("catalog_lines") == 0)).withColumn(
        "origin", F.when(F.col("catalog_lines") == 0, F.lit("request")).otherwise(F.lit("catalog"))
    )
    # Near matches come from the other table: blanks trimmed at both ends, case ignored.
    blank = "[\\s]"
    key = F.lower(F.regexp_replace(F.col("sr_type"), f"^{blank}+|{blank}+$", ""))
    req_keys = req.select(key.alias("_k"), F.col("sr_type").alias("_t"), F.lit("catalog").alias("_for"))
    cat_keys = cat.select(key.alias("_k"), F.col("sr_type").alias("_t"), F.lit("request").alias("_for"))
    other = (
        req_keys.unionByName(cat_keys)
        .groupBy(F.col("_k").alias("_ok"), F.col("_for").alias("origin"))
        .agg(F.min("_t").alias("near_match"))
    )
    out = missing.withColumn("_ok", key).join(other, ["_ok", "origin"], "left")
    return out.select("origin", "sr_type", "request_rows", "catalog_lines", "near_match")


def duplicate_records(requests: DataFrame) -> DataFrame:
    """Request ids returned more than once: copies, distinct versions, statuses and latest change."""
    row = F.struct(*[F.col(c) for c in REQUEST_COLUMNS])
    grouped = requests.groupBy("sr_number").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(row).alias("versions"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.max("last_modified_date").alias("latest_modified"),
    )
    return grouped.where(F.col("copies") > 1).select("sr_number", "copies", "versions", "statuses", "latest_modified")


def status_contradictions(requests: DataFrame) -> DataFrame:
    """Raw rows whose status contradicts their closed date, with the status the fact gives them."""
    closed = F.col("closed_date").isNotNull()
    bad = ((F.col("status") == "Completed") & ~closed) | ((F.col("status") == "Open") & closed)
    return requests.where(bad).select(
        "sr_number", "sr_type", "status", "created_date", "closed_date",
        F.when(closed, F.lit("Completed")).otherwise(F.lit("Open")).alias("fact_status"),
    )


def derived_field_check(requests: DataFrame) -> DataFrame:
    """Rows whose derived hour, weekday (1 = Sunday) or month disagree with the created timestamp."""
    ts = F.col("created_date")
    hour_ok = F.coalesce(F.col("created_hour") == F.hour(ts), F.lit(False))
    weekday_ok = F.coalesce(F.col("created_day_of_week") == F.dayofweek(ts), F.lit(False))
    month_ok = F.coalesce(F.col("created_month") == F.month(ts), F.lit(False))
    return (
        requests.where(ts.isNotNull())
        .select(
            "sr_number", "created_date", "created_hour", "created_day_of_week", "created_month",
            hour_ok.alias("hour_ok"), weekday_ok.alias("weekday_ok"), month_ok.alias("month_ok"),
            weekday_name(ts).alias("weekday_name"),
        )
        .where(~(F.col("hour_ok") & F.col("weekday_ok") & F.col("month_ok")))
    )


def area_join_gaps(requests: DataFrame, area_names: DataFrame, area_population: DataFrame) -> DataFrame:
    """Area numbers used by requests or either area file but missing from at least one of the three."""
    req = (
        requests.where(F.col("community_area").isNotNull())
        .groupBy(F.col("community_area").alias("area_number"))
        .agg(F.count(F.lit(1)).alias("request_rows"))
    )
    names = area_names.where(F.col("area_numbe").isNotNull()).select(
        F.col("area_numbe").alias("area_number")
    ).distinct().withColumn("in_names", F.lit(True))
    pop = area_population.where(F.col("area_number").isNotNull()).select("area_number").distinct().withColumn(
        "in_population", F.lit(True)
    )
    out = req.join(names, "area_number", "full_outer").join(pop, "area_number", "full_outer").select(
        "area_number",
        F.coalesce("request_rows", F.lit(0)).cast("long").alias("request_rows"),
        F.coalesce("in_names", F.lit(False)).alias("in_names"),
        F.coalesce("in_population", F.lit(False)).alias("in_population"),
    )
    return out.where((F.col("request_rows") == 0) | ~F.col("in_names") | ~F.col("in_population"))


def requests_since(requests: DataFrame, start) -> DataFrame:
    """Raw rows created at or after ``start``; the filter and the 19-column projection reach the scan."""
    if isinstance(start, _dt.datetime):
        start = start.isoformat(sep=" ")
    # A text literal cast to a zone-less timestamp, so no time zone touches the bound.
    return requests.select(*REQUEST_COLUMNS).where(F.col("created_date") >= F.lit(start).cast("timestamp_ntz"))


def quick_close_share(requests: DataFrame) -> DataFrame:
    """Per type: completed rows, those closed within an hour, and those closed before creation.

    Elapsed time is compared exactly (in microseconds), so a close a fraction
    of a second before creation counts as negative, not quick.
    """
    us = wall_clock_micros("closed_date") - wall_clock_micros("created_date")
    done = requests.where(
        (F.col("status") == "Completed") & F.col("created_date").isNotNull() & F.col("closed_date").isNotNull()
    ).select("sr_type", us.alias("us"))
    return done.groupBy("sr_type").agg(
        F.count(F.lit(1)).alias("completed_rows"),
        F.count_if((F.col("us") >= 0) & (F.col("us") < 3_600_000_000)).alias("quick_rows"),
        F.count_if(F.col("us") < 0).alias("negative_rows"),
    ).select(
        "sr_type", "completed_rows", "quick_rows", "negative_rows",
        (F.col("quick_rows") / F.col("completed_rows")).alias("quick_share"),
    )


def closed_date_drift(staged: DataFrame) -> DataFrame:
    """Days between the closed date rebuilt from the rounded duration and the real closed date."""
    derived = derived_closed_date("created_date", "completion_days")
    return (
        staged.where(F.col("completion_days").isNotNull())
        .select(F.datediff(derived, F.col("closed_date")).cast("int").alias("drift_days"))
        .groupBy("drift_days")
        .agg(F.count(F.lit(1)).alias("staged_rows"))
    )


def repeat_report_rate(staged: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Per type: staged rows, rows left after the collapse, and the share removed."""
    s = staged.groupBy("sr_type").agg(F.count(F.lit(1)).alias("staged_rows"))
    k = collapsed.groupBy("sr_type").agg(F.count(F.lit(1)).alias("kept_rows"))
    out = s.join(k, "sr_type", "left").select(
        "sr_type", "staged_rows", F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows")
    )
    removed = F.col("staged_rows") - F.col("kept_rows")
    return out.select(
        "sr_type", "staged_rows", "kept_rows", removed.alias("removed"),
        (removed / F.col("staged_rows")).alias("removed_share"),
    )


def weekday_hour_profile(cleaned: DataFrame) -> DataFrame:
    """Distinct cleaned requests by weekday (1 = Sunday) and hour of creation."""
    ts = F.col("created_date")
    return cleaned.groupBy(
        F.dayofweek(ts).cast("int").alias("weekday"), weekday_name(ts).alias("weekday_name"), F.hour(ts).cast("int").alias("hour")
    ).agg(F.countDistinct("sr_number").alias("requests")).select("weekday", "weekday_name", "hour", "requests")


def repeat_hotspots(staged: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` (location, type) groups with the most distinct reports, ranked."""
    located = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    groups = located.groupBy("latitude", "longitude", "sr_type").agg(
        F.countDistinct("sr_number").alias("reports"), F.countDistinct("created_date").alias("days")
    )
    order = [F.desc("reports"), F.asc("sr_type"), F.asc("latitude"), F.asc("longitude")]
    best = groups.orderBy(*order).limit(top)
    # At most ``top`` rows reach this window.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("hotspot_rank"),
        "latitude", "longitude", "sr_type", "reports", "days",
    )


def origin_mix(cleaned: DataFrame) -> DataFrame:
    """Distinct cleaned requests per origin channel and year, with the channel's share of the year."""
    per = cleaned.groupBy(F.year("created_date").cast("int").alias("year"), "origin").agg(
        F.countDistinct("sr_number").alias("requests")
    )
    return per.select(
        "year", "origin", "requests",
        (F.col("requests") / F.sum("requests").over(Window.partitionBy("year"))).alias("share"),
    )


def department_workload(current: DataFrame) -> DataFrame:
    """Per owner department and month of creation: requests, and how many are completed or still open now.

    ``current`` holds one row per request in its newest known state.
    """
    status = F.col("status")
    return current.groupBy(
        "owner_department", F.trunc(F.col("created_date").cast("date"), "month").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == "Completed").alias("completed"),
        F.count_if(status == "Open").alias("open"),
    )


def status_reversals(versions: DataFrame) -> DataFrame:
    """Per request type: requests seen in two or more extracts, and those that went from Completed back to Open.

    ``versions`` holds one row per (request, extract), in extract order per
    request; the type is the request's newest one.  Each window holds one
    request's few extract states, so no window partition grows with the data.
    """
    w = Window.partitionBy("sr_number").orderBy("extract_id")
    steps = versions.select(
        "sr_number", "extract_id", "sr_type", "status", F.lag("status").over(w).alias("_prev")
    )
    per_request = steps.groupBy("sr_number").agg(
        F.count(F.lit(1)).alias("_extracts"),
        F.max_by("sr_type", "extract_id").alias("sr_type"),
        F.max(F.coalesce((F.col("_prev") == "Completed") & (F.col("status") == "Open"), F.lit(False))).alias("_reopened"),
    )
    per_type = per_request.groupBy("sr_type").agg(
        F.count_if(F.col("_extracts") >= 2).alias("tracked_requests"),
        F.count_if(F.col("_reopened")).alias("reopened_requests"),
    )
    return per_type.select(
        "sr_type", "tracked_requests", "reopened_requests",
        F.when(F.col("tracked_requests") > 0, F.col("reopened_requests") / F.col("tracked_requests")).alias("reopen_share"),
    )


# --- reference SQL (DuckDB over the stored tables) ------------------------------
CATALOG_CHECK_SQL = """
WITH r AS (SELECT sr_type, count(*) AS n FROM service_requests WHERE sr_type IS NOT NULL GROUP BY 1),
c AS (SELECT sr_type, count(*) AS n FROM request_categories WHERE sr_type IS NOT NULL GROUP BY 1),
m AS (
  SELECT 'request' AS origin, r.sr_type, r.n AS request_rows, 0 AS catalog_lines FROM r WHERE r.sr_type NOT IN (SELECT sr_type FROM c)
  UNION ALL
  SELECT 'catalog', c.sr_type, 0, c.n FROM c WHERE c.sr_type NOT IN (SELECT sr_type FROM r)
)
SELECT m.origin, m.sr_type, CAST(m.request_rows AS BIGINT) AS request_rows, CAST(m.catalog_lines AS BIGINT) AS catalog_lines,
       CASE WHEN m.origin = 'request'
            THEN (SELECT min(c.sr_type) FROM c WHERE lower(trim(c.sr_type)) = lower(trim(m.sr_type)))
            ELSE (SELECT min(r.sr_type) FROM r WHERE lower(trim(r.sr_type)) = lower(trim(m.sr_type))) END AS near_match
FROM m
"""

STATUS_CONTRADICTIONS_SQL = """
SELECT sr_number, sr_type, status, created_date, closed_date,
       CASE WHEN closed_date IS NULL THEN 'Open' ELSE 'Completed' END AS fact_status
FROM service_requests
WHERE (status = 'Completed' AND closed_date IS NULL) OR (status = 'Open' AND closed_date IS NOT NULL)
"""

DERIVED_FIELD_CHECK_SQL = """
WITH c AS (
  SELECT sr_number, created_date, created_hour, created_day_of_week, created_month,
         coalesce(created_hour = hour(created_date), false) AS hour_ok,
         coalesce(created_day_of_week = dayofweek(created_date) + 1, false) AS weekday_ok,
         coalesce(created_month = month(created_date), false) AS month_ok,
         strftime(created_date, '%A') AS weekday_name
  FROM service_requests WHERE created_date IS NOT NULL
)
SELECT * FROM c WHERE NOT (hour_ok AND weekday_ok AND month_ok)
"""

AREA_JOIN_GAPS_SQL = """
WITH r AS (SELECT community_area AS a, count(*) AS n FROM service_requests WHERE community_area IS NOT NULL GROUP BY 1),
n AS (SELECT DISTINCT area_numbe AS a FROM area_names WHERE area_numbe IS NOT NULL),
p AS (SELECT DISTINCT area_number AS a FROM area_population WHERE area_number IS NOT NULL),
u AS (SELECT a FROM r UNION SELECT a FROM n UNION SELECT a FROM p)
SELECT u.a AS area_number, CAST(coalesce(r.n, 0) AS BIGINT) AS request_rows, n.a IS NOT NULL AS in_names,
       p.a IS NOT NULL AS in_population
FROM u LEFT JOIN r ON r.a = u.a LEFT JOIN n ON n.a = u.a LEFT JOIN p ON p.a = u.a
WHERE r.a IS NULL OR n.a IS NULL OR p.a IS NULL
"""

REQUESTS_SINCE_SQL = """
SELECT * FROM service_requests WHERE created_date >= TIMESTAMP '2025-03-01 00:00:00'
"""

QUICK_CLOSE_SHARE_SQL = """
WITH s AS (SELECT sr_type, epoch_us(closed_date) - epoch_us(created_date) AS us FROM service_requests
           WHERE status = 'Completed' AND created_date IS NOT NULL AND closed_date IS NOT NULL)
SELECT sr_type, count(*) AS completed_rows, count(*) FILTER (WHERE us >= 0 AND us < 3600000000) AS quick_rows,
       count(*) FILTER (WHERE us < 0) AS negative_rows,
       count(*) FILTER (WHERE us >= 0 AND us < 3600000000) / count(*) AS quick_share
FROM s GROUP BY 1
"""

DUPLICATE_RECORDS_SQL = """
SELECT sr_number, count(*) AS copies,
       count(DISTINCT row(sr_number, sr_type, sr_short_code, owner_department, status, origin, created_date,
                          last_modified_date, closed_date, street_address, street_direction, street_name, street_type,
                          community_area, created_hour, created_day_of_week, created_month, latitude, longitude)) AS versions,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), CAST([] AS VARCHAR[])) AS statuses,
       max(last_modified_date) AS latest_modified
FROM service_requests GROUP BY sr_number HAVING count(*) > 1
"""

CLOSED_DATE_DRIFT_SQL = f"""
WITH staged AS ({STAGED_REQUESTS_SQL})
SELECT CAST(date_diff('day', closed_date, CAST(created_date + CAST(round(completion_days) AS INTEGER) AS DATE)) AS INTEGER)
         AS drift_days,
       count(*) AS staged_rows
FROM staged WHERE completion_days IS NOT NULL GROUP BY 1
"""

REPEAT_REPORT_RATE_SQL = f"""
WITH staged AS ({STAGED_REQUESTS_SQL}), collapsed AS ({COLLAPSE_REPEATS_SQL}),
s AS (SELECT sr_type, count(*) AS staged_rows FROM staged GROUP BY 1),
k AS (SELECT sr_type, count(*) AS kept_rows FROM collapsed GROUP BY 1)
SELECT s.sr_type, s.staged_rows, CAST(coalesce(k.kept_rows, 0) AS BIGINT) AS kept_rows,
       s.staged_rows - coalesce(k.kept_rows, 0) AS removed, (s.staged_rows - coalesce(k.kept_rows, 0)) / s.staged_rows AS removed_share
FROM s LEFT JOIN k USING (sr_type)
"""

WEEKDAY_HOUR_PROFILE_SQL = """
WITH c AS (
  SELECT * FROM service_requests
  WHERE sr_type IS NOT NULL AND sr_type <> 'Aircraft Noise Complaint'
    AND sr_type IN (SELECT sr_type FROM request_categories WHERE sr_type IS NOT NULL)
    AND (latitude IS NOT NULL OR longitude IS NOT NULL)
    AND status IN ('Open', 'Completed') AND community_area IS NOT NULL
)
SELECT CAST(dayofweek(created_date) + 1 AS INTEGER) AS weekday, strftime(created_date, '%A') AS weekday_name,
       CAST(hour(created_date) AS INTEGER) AS hour, count(DISTINCT sr_number) AS requests
FROM c GROUP BY 1, 2, 3
"""

REPEAT_HOTSPOTS_SQL = f"""
WITH staged AS ({STAGED_REQUESTS_SQL}),
g AS (SELECT latitude, longitude, sr_type, count(DISTINCT sr_number) AS reports, count(DISTINCT created_date) AS days
      FROM staged WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (ORDER BY reports DESC, sr_type, latitude, longitude) AS rn FROM g)
SELECT CAST(rn AS INTEGER) AS hotspot_rank, latitude, longitude, sr_type, reports, days FROM r WHERE rn <= 20
"""

ORIGIN_MIX_SQL = WEEKDAY_HOUR_PROFILE_SQL.split("SELECT CAST(dayofweek")[0] + """
SELECT CAST(year(created_date) AS INTEGER) AS year, origin, count(DISTINCT sr_number) AS requests,
       count(DISTINCT sr_number) / sum(count(DISTINCT sr_number)) OVER (PARTITION BY year(created_date)) AS share
FROM c GROUP BY year(created_date), origin
"""
