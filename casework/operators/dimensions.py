"""Calendar and area dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import date_series, month_name, period_start, quarter_label, title_case_letters, title_case_words, week_start
from casework.functions.text import title_case_letters_sql, title_case_words_sql
from casework.operators.cleaning import STAGED_REQUESTS_SQL
from casework.rules import ELAPSED, Rules
from casework.schemas import AREA_DIM_COLUMNS, CALENDAR_COLUMNS


def calendar_from_bounds(spark: SparkSession, lo: Column, hi: Column, rules: Rules = ELAPSED) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive; ``lo``/``hi`` are scalar (subquery) columns.

    The calendar grows with the time span, not with the data, so one generator row is enough.
    """
    days = spark.range(1).select(F.explode(date_series(lo, hi)).alias("date"))
    return calendar_columns(days, rules)


def calendar_columns(days: DataFrame, rules: Rules = ELAPSED) -> DataFrame:
    d = F.col("date")
    return days.select(
        d.alias("date"),
        F.month(d).cast("int").alias("month"),
        month_name(d, rules.month_name).alias("month_name"),
        F.year(d).cast("int").alias("year"),
        quarter_label(d).alias("quarter"),
        week_start(d, rules.week_start).alias("week_start"),
        period_start(d, "month").alias("month_start"),
        period_start(d, "quarter").alias("quarter_start"),
        period_start(d, "year").alias("year_start"),
    ).select(*CALENDAR_COLUMNS)


def calendar_bounds(
    requests: DataFrame,
    history: DataFrame | None = None,
    rules: Rules = ELAPSED,
    fact: DataFrame | None = None,
) -> tuple[Column, Column]:
    """Calendar bounds as scalar subqueries.

    Current rules: from the earliest history date (the raw extract's earliest
    when there is no history) to the latest raw date, filtered or not.  Older
    rules: the raw extract's span only.  A refreshed ``fact`` widens the
    bounds so every fact date has a calendar row.
    """
    raw = requests.select(F.col("created_date").cast("date").alias("d"))
    raw_lo = raw.select(F.min("d")).scalar()
    raw_hi = raw.select(F.max("d")).scalar()
    if history is not None and rules.calendar_span == "history":
        lo = F.coalesce(history.select(F.min("created_date")).scalar(), raw_lo)
    else:
        lo = raw_lo
    hi = raw_hi
    if fact is not None:
        lo = F.least(lo, fact.select(F.min("created_date")).scalar())
        hi = F.greatest(hi, fact.select(F.max("created_date")).scalar())
    return lo, hi


def calendar_dimension(
    spark: SparkSession,
    requests: DataFrame,
    history: DataFrame | None = None,
    rules: Rules = ELAPSED,
    fact: DataFrame | None = None,
) -> DataFrame:
    lo, hi = calendar_bounds(requests, history, rules, fact)
    return calendar_from_bounds(spark, lo, hi, rules)


def area_dimension(area_names: DataFrame, area_population: DataFrame, rules: Rules = ELAPSED) -> DataFrame:
    """Side, area number, title-cased community name and population.

    Current rules: areas found in both files (inner join), words start after
    white space or punctuation.  Older rules: every named area (left join),
    words start after any non-letter.
    """
    names = area_names.select(F.col("area_numbe").alias("area_number"), F.col("community"))
    pop = area_population.select("side", "area_number", "population")
    joined = names.join(pop, "area_number", rules.area_join)
    community = (title_case_words if rules.area_title_case == "words" else title_case_letters)("community")
    return joined.select(
        "side", "area_number", community.alias("community_area"), F.col("population").cast("long").alias("population")
    ).select(*AREA_DIM_COLUMNS)


def sides_from_lists(spark: SparkSession, members: dict[str, list[int]]) -> DataFrame:
    """(area_number, side) rows from a mapping of each side to its list of area numbers."""
    rows = [(side, list(areas)) for side, areas in members.items()]
    df = spark.createDataFrame(rows, "side string, areas array<bigint>")
    return df.select(F.explode("areas").alias("area_number"), "side")


def attach_side_by_membership(areas: DataFrame, side_lists: DataFrame) -> DataFrame:
    """Look each area's side up in the inverted membership lists; an area in no list gets null."""
    lookup = side_lists.groupBy("area_number").agg(F.min("side").alias("side"))
    return areas.join(lookup, "area_number", "left")


# Reference SQL: the Monday-week calendar from the earliest history (or batch) date to the latest raw date.
CALENDAR_DIMENSION_SQL = """
WITH staged AS (""" + STAGED_REQUESTS_SQL + """),
b AS (
  SELECT least(coalesce((SELECT min(created_date) FROM fact_history),
                        (SELECT min(CAST(created_date AS DATE)) FROM service_requests)),
               (SELECT min(created_date) FROM staged)) AS lo,
         (SELECT max(CAST(created_date AS DATE)) FROM service_requests) AS hi
),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo <= hi)
SELECT date, CAST(month(date) AS INTEGER) AS month, strftime(date, '%b') AS month_name,
       CAST(year(date) AS INTEGER) AS year, 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
       CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', date) AS DATE) AS quarter_start, CAST(date_trunc('year', date) AS DATE) AS year_start
FROM d
"""

# Reference SQL: the Sunday-week calendar over the raw extract's span.
SUNDAY_CALENDAR_SQL = """
WITH b AS (SELECT min(CAST(created_date AS DATE)) AS lo, max(CAST(created_date AS DATE)) AS hi FROM service_requests),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo <= hi)
SELECT date, CAST(month(date) AS INTEGER) AS month, strftime(date, '%B') AS month_name,
       CAST(year(date) AS INTEGER) AS year, 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
       CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start,
       CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', date) AS DATE) AS quarter_start, CAST(date_trunc('year', date) AS DATE) AS year_start
FROM d
"""

# Reference SQL: areas in both files, community names title-cased after blanks and punctuation.
AREA_DIMENSION_SQL = f"""
SELECT p.side, p.area_number, {title_case_words_sql("n.community")} AS community_area, p.population
FROM area_names n JOIN area_population p ON p.area_number = n.area_numbe
"""

# Reference SQL: every named area, title-cased after any non-letter.
AREA_DIMENSION_LEGACY_SQL = f"""
SELECT p.side, n.area_numbe AS area_number, {title_case_letters_sql("n.community")} AS community_area, p.population
FROM area_names n LEFT JOIN area_population p ON p.area_number = n.area_numbe
"""
