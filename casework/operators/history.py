"""Merging a new batch into the stored history, and history windows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.lifecycle import LIFECYCLE_COLUMNS_SQL, lifecycle_columns_sql
from casework.schemas import FACT_COLUMNS, FACT_SCHEMA


def _as_date(value) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def replace_from_cutoff(
    history: DataFrame | None, batch: DataFrame, date_col: str = "created_date", columns: list[str] = FACT_COLUMNS
) -> DataFrame:
    """History rows before the batch's first date, plus the whole batch.

    Not an upsert: later history is deleted even where the batch lacks it.  An
    empty batch leaves the history unchanged; no history gives the batch.  The
    batch should be materialised, since it is read for the cutoff and for the union.
    """
    batch = batch.select(*columns)
    if history is None:
        return batch
    # A plain comparison reaches the Parquet scan; an empty batch compares with the last date there is.
    cutoff = batch.select(F.coalesce(F.min(date_col), F.lit(_dt.date(9999, 12, 31)))).scalar()
    kept = history.select(*columns).where(F.col(date_col) < cutoff)
    return kept.unionByName(batch)


def retention_window(fact: DataFrame, as_of, years: int = 2, date_col: str = "created_date") -> DataFrame:
    """Rows from January 1 of ``years`` before ``as_of``'s year up to ``as_of`` inclusive."""
    as_of = _as_date(as_of)
    start = _dt.date(as_of.year - years, 1, 1)
    return fact.where(F.col(date_col).between(F.lit(start), F.lit(as_of))).select(*fact.columns)


def refresh_impact(history: DataFrame | None, batch: DataFrame, date_col: str = "created_date") -> DataFrame:
    """Dry run of ``replace_from_cutoff``: cutoff and row counts kept, deleted and added, in one row.

    The three batch figures are scalar subqueries over one relation, which
    the optimizer merges into a single aggregate.
    """
    if history is None:
        history = batch.sparkSession.createDataFrame([], FACT_SCHEMA)
    cutoff = batch.select(F.min(date_col)).scalar()
    batch_max = batch.select(F.max(date_col)).scalar()
    batch_rows = batch.select(F.count(F.lit(1))).scalar()
    h = history.agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count_if(cutoff.isNull() | (F.col(date_col) < cutoff)).alias("kept_rows"),
        F.count_if(batch_max.isNotNull() & (F.col(date_col) > batch_max)).alias("deleted_beyond_batch"),
    )
    return h.select(
        cutoff.alias("cutoff"),
        F.col("history_rows").cast("long").alias("history_rows"),
        F.col("kept_rows").cast("long").alias("kept_rows"),
        (F.col("history_rows") - F.col("kept_rows")).cast("long").alias("deleted_rows"),
        batch_rows.cast("long").alias("batch_rows"),
        (F.col("kept_rows") + batch_rows).cast("long").alias("result_rows"),
        F.col("deleted_beyond_batch").cast("long").alias("deleted_beyond_batch"),
    )


# Reference SQL: the reporting window for 2026-01-11.
RETENTION_WINDOW_SQL = """
SELECT * FROM fact_history WHERE created_date BETWEEN DATE '2024-01-01' AND DATE '2026-01-11'
"""


def replace_from_cutoff_sql(source: str = "service_requests") -> str:
    """Reference SQL: history before the first date of the batch made from ``source``, plus that batch."""
    return f"""
WITH recent AS ({lifecycle_columns_sql(source)}), b AS (SELECT min(created_date) AS cutoff FROM recent)
SELECT f.* FROM fact_history f, b WHERE b.cutoff IS NULL OR f.created_date < b.cutoff
UNION ALL
SELECT * FROM recent
"""


# Reference SQL: history before the recent batch's first date plus the whole batch.
REPLACE_FROM_CUTOFF_SQL = replace_from_cutoff_sql()

# Reference SQL: the dry-run counts of that merge.
REFRESH_IMPACT_SQL = f"""
WITH recent AS ({LIFECYCLE_COLUMNS_SQL}),
b AS (SELECT min(created_date) AS cutoff, max(created_date) AS hi, count(*) AS n FROM recent),
h AS (SELECT count(*) AS history_rows,
             count(*) FILTER (WHERE (SELECT cutoff FROM b) IS NULL OR created_date < (SELECT cutoff FROM b)) AS kept_rows,
             count(*) FILTER (WHERE created_date > (SELECT hi FROM b)) AS beyond
      FROM fact_history)
SELECT b.cutoff, h.history_rows, h.kept_rows, h.history_rows - h.kept_rows AS deleted_rows, b.n AS batch_rows,
       h.kept_rows + b.n AS result_rows, h.beyond AS deleted_beyond_batch
FROM b, h
"""
