"""Repeated refreshes of one lasting store, with a log of what each run did.

Each run opens the store anew and knows nothing but it and the run's own extract. The log row
becomes current in the same step as the run's tables, so a run that stops part-way leaves no trace and is
done again by the next call, and a finished one is never repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.cleaning import staged_requests_sql
from casework.operators.dedup import collapsed_requests_sql
from casework.operators.lifecycle import LIFECYCLE_COLUMNS_SQL, lifecycle_columns_sql
from casework.plans.refresh import weekly_refresh
from casework.plans.store import TableStore
from casework.schemas import FACT_COLUMNS
from casework.streaming.extracts import NEWEST_VERSIONS_SQL


class Extract(NamedTuple):
    """An extract's id (0 for the first load), the day it was taken and how to read its requests."""

    extract_id: int
    as_of: dt.date
    read: Callable[[], DataFrame]


def refresh_each(
    spark: SparkSession, folder: str, extracts: Iterable[Extract], categories: DataFrame, area_names: DataFrame, area_population: DataFrame
) -> TableStore:
    """Refresh the store in ``folder`` once for every extract that it does not hold yet, and return the store."""
    for extract in sorted(extracts, key=lambda e: e.extract_id):
        store = TableStore(spark, folder)
        if extract.extract_id not in store.applied_extracts("fact"):
            weekly_refresh(
                spark, store, extract.read(), categories, area_names, area_population, extract.as_of, extract_id=extract.extract_id, log_run=True
            )
    return TableStore(spark, folder)


# Reference SQL: what the runs write. Extract 0 is the first load; a row of source k survives until a later batch starts on or before its date.
_RUNS_SQL = f"""
st AS ({staged_requests_sql("request_updates", ("extract_id", "extracted_at"))}),
co AS ({collapsed_requests_sql("st", ("extract_id", "extracted_at"))}),
src AS (
  SELECT CAST(0 AS BIGINT) AS k, * EXCLUDE (open_days) FROM ({LIFECYCLE_COLUMNS_SQL})
  UNION ALL BY NAME
  SELECT extract_id AS k, * EXCLUDE (extract_id, extracted_at),
         CASE WHEN completion_days IS NOT NULL THEN CAST(created_date + CAST(round(completion_days) AS INTEGER) AS DATE) END AS closed_date
  FROM co
),
cut AS (SELECT k, min(created_date) AS cutoff FROM src GROUP BY 1),
runs AS (
  SELECT k, as_of, row_number() OVER (ORDER BY k) AS run FROM (
    SELECT CAST(0 AS BIGINT) AS k, DATE '2025-11-30' AS as_of
    UNION ALL SELECT extract_id, CAST(max(extracted_at) AS DATE) FROM request_updates GROUP BY 1)
)"""
_ALIVE = "NOT EXISTS (SELECT 1 FROM cut c WHERE c.k > s.k AND c.k <= r.k AND s.created_date >= c.cutoff)"

REFRESH_RUN_LOG_SQL = f"""
WITH {_RUNS_SQL},
n AS (SELECT r.k, count(*) FILTER (WHERE s.k < r.k) AS kept_rows, count(*) FILTER (WHERE s.k = r.k) AS batch_rows
      FROM runs r JOIN src s ON s.k <= r.k WHERE {_ALIVE} GROUP BY 1)
SELECT r.run, nullif(r.k, 0) AS extract_id, r.as_of, cut.cutoff,
       lag(coalesce(n.kept_rows + n.batch_rows, 0)) OVER (ORDER BY r.k) AS backup_rows,
       coalesce(n.kept_rows, 0) AS kept_rows, coalesce(n.batch_rows, 0) AS batch_rows, coalesce(n.kept_rows + n.batch_rows, 0) AS fact_rows
FROM runs r LEFT JOIN n USING (k) LEFT JOIN cut USING (k)
"""

_COMPARED = ", ".join(c for c in FACT_COLUMNS if c != "open_days")
FACT_RECONCILIATION_SQL = f"""
WITH newest AS ({NEWEST_VERSIONS_SQL}), {_RUNS_SQL},
m AS (SELECT DISTINCT {_COMPARED} FROM src s, (SELECT max(k) AS k FROM runs) r WHERE {_ALIVE}),
b AS (SELECT DISTINCT {_COMPARED} FROM ({lifecycle_columns_sql("newest")})),
d AS (SELECT sr_number FROM (FROM m EXCEPT FROM b) UNION SELECT sr_number FROM (FROM b EXCEPT FROM m)),
status AS (
  SELECT sr_number, max(CASE WHEN old THEN status END) AS maintained_status, max(CASE WHEN NOT old THEN status END) AS rebuilt_status
  FROM (SELECT sr_number, status, true AS old FROM m UNION ALL SELECT sr_number, status, false FROM b) GROUP BY 1
)
SELECT sr_number, CASE WHEN maintained_status IS NULL THEN 'missing' WHEN rebuilt_status IS NULL THEN 'surplus' ELSE 'outdated' END AS finding,
       maintained_status, rebuilt_status
FROM d JOIN status USING (sr_number)
"""
