"""Display names for the published tables, applied as the last, optional step.

Inside the library every column is snake_case; dashboards read the tables
under these names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Display names of the raw request columns.
REQUEST_DISPLAY_NAMES = {
    "sr_number": "SR Number", "sr_type": "SR Type", "sr_short_code": "SR Code",
    "owner_department": "Owner Department", "status": "Status", "origin": "Origin",
    "created_date": "Created Date", "last_modified_date": "Last Modified Date", "closed_date": "Closed Date",
    "street_address": "Street Address", "street_direction": "Street Direction", "street_name": "Street Name",
    "street_type": "Street Type", "community_area": "Area Number", "created_hour": "Created Hour",
    "created_day_of_week": "Created Day of Week", "created_month": "Created Month",
    "latitude": "Latitude", "longitude": "Longitude",
}

# Display names of the fact (and of the staged and recent tables).
FACT_DISPLAY_NAMES = {
    "sr_number": "SR Number", "sr_type": "SR Type", "status": "Status", "created_date": "Created Date",
    "completion_days": "Completion Time in Days", "closed_date": "Closed Date", "open_days": "Open SR Time in Days",
    "sr_category": "SR Category", "sr_subcategory": "SR Sub-Category", "street_address": "Street Address",
    "area_number": "Area Number", "latitude": "Latitude", "longitude": "Longitude",
}

# Display names of the calendar dimension.
CALENDAR_DISPLAY_NAMES = {
    "date": "Date", "month": "Month", "month_name": "Month Name", "year": "Year", "quarter": "Quarter",
    "week_start": "Week Start", "month_start": "Month Start", "quarter_start": "Quarter Start", "year_start": "Year Start",
}

# Display names of the area dimension.
AREA_DISPLAY_NAMES = {"side": "Side", "area_number": "Area Number", "community_area": "Community Area", "population": "Population"}


def with_display_names(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename the columns found in ``names``; other columns keep their names."""
    return df.withColumnsRenamed({k: v for k, v in names.items() if k in df.columns})


def with_names_in_order(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace every column name by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def page_of(df: DataFrame, order_by: list[str], offset: int, limit: int) -> DataFrame:
    """One page of rows in a stable key order (``limit`` rows after skipping ``offset``)."""
    return df.orderBy(*order_by).offset(offset).limit(limit)
