"""Lifecycle columns: derived closed date and open age."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casework.functions import derived_closed_date, open_age_days
from casework.operators.cleaning import staged_requests_sql
from casework.operators.dedup import COLLAPSED_REQUESTS_SQL
from casework.schemas import FACT_COLUMNS


def with_lifecycle(collapsed: DataFrame, as_of) -> DataFrame:
    """Add ``closed_date`` (created + rounded duration) and ``open_days``; 13-column fact layout."""
    return collapsed.select(
        "sr_number",
        "sr_type",
        "status",
        "created_date",
        "completion_days",
        derived_closed_date("created_date", "completion_days").alias("closed_date"),
        open_age_days("created_date", "status", as_of).alias("open_days"),
        "sr_category",
        "sr_subcategory",
        "street_address",
        "area_number",
        "latitude",
        "longitude",
    )


def refresh_open_ages(fact: DataFrame, as_of) -> DataFrame:
    """Recompute ``open_days`` of every fact row for one reporting date; other columns unchanged."""
    return fact.withColumn("open_days", open_age_days("created_date", "status", as_of)).select(*FACT_COLUMNS)


# Reference SQL over the collapsed rows (view ``collapsed``), as_of = 2025-11-30.
RECENT_BATCH_SQL = """
SELECT sr_number, sr_type, status, created_date, completion_days,
       CASE WHEN completion_days IS NULL THEN NULL
            ELSE CAST(created_date + CAST(round(completion_days) AS INTEGER) AS DATE) END AS closed_date,
       CASE WHEN status = 'Open' THEN CAST(date_diff('day', created_date, DATE '2025-11-30') AS BIGINT) END AS open_days,
       sr_category, sr_subcategory, street_address, area_number, latitude, longitude
FROM collapsed
"""

# Reference SQL: open ages of the stored fact recomputed for 2025-11-30.
REFRESHED_OPEN_AGES_SQL = """
SELECT sr_number, sr_type, status, created_date, completion_days, closed_date,
       CASE WHEN status = 'Open' THEN CAST(date_diff('day', created_date, DATE '2025-11-30') AS BIGINT) END AS open_days,
       sr_category, sr_subcategory, street_address, area_number, latitude, longitude
FROM fact_history
"""

def lifecycle_columns_sql(source: str = "service_requests") -> str:
    """Reference SQL: the recent batch made from raw rows of ``source``, as of 2025-11-30."""
    return (
        f"WITH staged AS ({staged_requests_sql(source)}), collapsed AS ({COLLAPSED_REQUESTS_SQL}) {RECENT_BATCH_SQL}"
    )


# Reference SQL over the raw tables: the recent batch, as of 2025-11-30.
LIFECYCLE_COLUMNS_SQL = lifecycle_columns_sql()
