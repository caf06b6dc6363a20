"""Refresh the fact from an extract of which some queries failed.

Only dates that the completed queries cover whole are replaced; history stays
around and between them. The fact keeps its earlier parts: the refresh writes
the rows from the first replaced date on, and nothing before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.operators.lifecycle import lifecycle_columns_sql
from casework.plans.refresh import conform_requests, recent_batch
from casework.plans.store import TableStore, merged
from casework.rules import ELAPSED, Rules
from casework.schemas import FACT_COLUMNS
from casework.sources.api_replay import EXTRACT_REQUESTS_SQL, OUTCOMES_SQL, replay_extract


def _dates_of(slices: DataFrame) -> DataFrame:
    """Each slice of time once per date that it touches, cut to that date (``date, since, until``)."""
    last = (F.col("slice_end") - F.expr("INTERVAL '0.000001' SECOND")).cast("date")
    days = slices.where("slice_start < slice_end").select("*", F.explode(F.sequence(F.col("slice_start").cast("date"), last)).alias("date"))
    midnight = lambda days_on: F.date_add("date", days_on).cast("timestamp_ntz")
    return days.select("date", F.greatest("slice_start", midnight(0)).alias("since"), F.least("slice_end", midnight(1)).alias("until"))


def fresh_dates(slices: DataFrame, latest: dt.datetime | None) -> DataFrame:
    """Dates of which ``slices`` (``slice_start``, ``slice_end``) leave no time before ``latest`` uncovered."""
    earlier = Window.partitionBy("date").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    start, end = F.col("date").cast("timestamp_ntz"), F.date_add("date", 1).cast("timestamp_ntz")
    gap = F.col("since") > F.coalesce(F.max("until").over(earlier), start)
    covered = _dates_of(slices).distinct().select("date", "until", gap.alias("gap")).groupBy("date").agg(
        F.bool_or("gap").alias("gap"), F.max("until").alias("until")
    )
    return covered.where(~F.col("gap") & (F.col("until") >= F.least(end, F.lit(latest)))).select("date")


def refresh_partial_extract(
    spark: SparkSession, store: TableStore, api_pages: DataFrame, categories: DataFrame, as_of: dt.date,
    history: DataFrame | None = None, rules: Rules = ELAPSED,
) -> DataFrame:
    """Replace the fact's rows of freshly fetched dates by the extract's, and return the new fact.

    ``history`` defaults to the store's fact. The fact before the run becomes ``fact_backup``, and ``dates_to_fetch``
    lists dates of failed queries that stay as they were. All switch together. If all queries failed, the fact keeps its rows.
    """
    version = store.new_version(f"partial{as_of}")
    before = store.parts("fact")
    if history is not None:
        store.write("fact_backup", history.select(*FACT_COLUMNS), version, publish=False)
        before = [store.part("fact_backup", version)]

    records, failures = replay_extract(api_pages)
    slices = api_pages.select("query_id", "slice_start", "slice_end").distinct()
    latest = slices.agg(F.max("slice_end")).first()[0]
    fresh = store.write("fresh_dates", fresh_dates(slices.join(failures, "query_id", "left_anti"), latest), version, publish=False)
    missed = _dates_of(slices.join(failures, "query_id", "left_semi")).select("date").distinct().join(fresh, "date", "left_anti")
    store.write("dates_to_fetch", missed, version, publish=False)
    tables = {name: [store.part(name, version)] for name in ("fresh_dates", "dates_to_fetch")}

    first = fresh.agg(F.min("date")).first()[0]
    after = before
    if first is not None:
        replaced = fresh.withColumnRenamed("date", "created_date")
        rows = recent_batch(conform_requests(records), categories, as_of, rules).select(*FACT_COLUMNS).join(replaced, "created_date", "left_semi")
        if before:
            later = store.read_parts(before).select(*FACT_COLUMNS).where(F.col("created_date") >= F.lit(first))
            rows = rows.unionByName(later.join(replaced, "created_date", "left_anti"))
        store.write("fact", rows.select(*FACT_COLUMNS), version, sort_by=["created_date"], publish=False)
        after = merged(before, store.part("fact", version, first))
    if before:
        tables["fact_backup"] = before
    store.publish(version, tables | {"fact": after})
    return store.read("fact")


# Reference SQL: a date is fresh if no moment of it that starts a gap is uncovered.
REFRESH_PARTIAL_EXTRACT_SQL = f"""
WITH {OUTCOMES_SQL},
c AS (SELECT DISTINCT slice_start AS s, slice_end AS e FROM api_pages JOIN done USING (query_id) WHERE completed AND slice_start < slice_end),
top AS (SELECT max(slice_end) AS latest FROM api_pages),
days AS (SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS d FROM c),
moments AS (SELECT d, CAST(d AS TIMESTAMP) AS t FROM days UNION SELECT d, e FROM days JOIN c ON CAST(e AS DATE) = d),
fresh AS (
  SELECT d FROM days WHERE d NOT IN (
    SELECT m.d FROM moments m, top WHERE m.t < top.latest AND NOT EXISTS (SELECT 1 FROM c WHERE c.s <= m.t AND m.t < c.e))
),
batch AS ({lifecycle_columns_sql(f"({EXTRACT_REQUESTS_SQL}) AS extracted")})
SELECT * FROM fact_history WHERE created_date NOT IN (SELECT d FROM fresh)
UNION ALL
SELECT * FROM batch WHERE created_date IN (SELECT d FROM fresh)
"""
