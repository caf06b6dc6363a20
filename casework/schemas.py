"""Column layouts of the raw extract, the staged rows, the fact and the dimensions."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a raw request record, in the order the source API returns them.
REQUEST_FIELDS: list[tuple[str, T.DataType]] = [
    ("sr_number", T.StringType()),
    ("sr_type", T.StringType()),
    ("sr_short_code", T.StringType()),
    ("owner_department", T.StringType()),
    ("status", T.StringType()),
    ("origin", T.StringType()),
    ("created_date", T.TimestampNTZType()),
    ("last_modified_date", T.TimestampNTZType()),
    ("closed_date", T.TimestampNTZType()),
    ("street_address", T.StringType()),
    ("street_direction", T.StringType()),
    ("street_name", T.StringType()),
    ("street_type", T.StringType()),
    ("community_area", T.LongType()),
    ("created_hour", T.LongType()),
    ("created_day_of_week", T.LongType()),
    ("created_month", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
]
REQUEST_COLUMNS = [name for name, _ in REQUEST_FIELDS]
REQUEST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REQUEST_FIELDS])

# A later extract carries its batch id and extraction time before the request columns.
UPDATE_SCHEMA = T.StructType(
    [T.StructField("extract_id", T.LongType(), True), T.StructField("extracted_at", T.TimestampNTZType(), True)]
    + list(REQUEST_SCHEMA.fields)
)
UPDATE_COLUMNS = [f.name for f in UPDATE_SCHEMA.fields]

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("sr_category", T.StringType(), True),
        T.StructField("sr_subcategory", T.StringType(), True),
        T.StructField("sr_type", T.StringType(), True),
    ]
)

STAGED_COLUMNS = [
    "sr_number", "sr_type", "status", "created_date", "closed_date", "completion_days",
    "sr_category", "sr_subcategory", "street_address", "area_number", "latitude", "longitude",
]

COLLAPSED_COLUMNS = [
    "sr_number", "sr_type", "status", "created_date", "completion_days",
    "sr_category", "sr_subcategory", "street_address", "area_number", "latitude", "longitude",
]

FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("sr_number", T.StringType()),
    ("sr_type", T.StringType()),
    ("status", T.StringType()),
    ("created_date", T.DateType()),
    ("completion_days", T.DoubleType()),
    ("closed_date", T.DateType()),
    ("open_days", T.LongType()),
    ("sr_category", T.StringType()),
    ("sr_subcategory", T.StringType()),
    ("street_address", T.StringType()),
    ("area_number", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
]
FACT_COLUMNS = [name for name, _ in FACT_FIELDS]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_FIELDS])

# The collapse key: one location, day, category line and type; open and completed rows apart.
COLLAPSE_KEYS = ["latitude", "longitude", "created_date", "sr_category", "sr_subcategory", "sr_type"]

CALENDAR_COLUMNS = [
    "date", "month", "month_name", "year", "quarter", "week_start", "month_start", "quarter_start", "year_start",
]

AREA_DIM_COLUMNS = ["side", "area_number", "community_area", "population"]
