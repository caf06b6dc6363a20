"""Collapsing repeat reports of one issue.

Per location, day, category line and type, the longest completed report and
one open report survive.  The survivor is chosen with a ``min`` over a struct
whose leading fields encode the preference order, so the plan is a single
hash-partitioned aggregation with a map-side partial step: a location that
holds a large share of all rows is reduced inside each map task before the
shuffle instead of being sorted whole in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.cleaning import STAGED_REQUESTS_SQL
from casework.rules import ELAPSED, Rules
from casework.schemas import COLLAPSE_KEYS, COLLAPSED_COLUMNS


def fact_status(completion_days) -> F.Column:
    """Status derived from the duration: no duration means Open, else Completed."""
    c = F.col(completion_days) if isinstance(completion_days, str) else completion_days
    return F.when(c.isNull(), F.lit("Open")).otherwise(F.lit("Completed"))


def collapse_repeats(staged: DataFrame, rules: Rules = ELAPSED, keys: list[str] | None = None) -> DataFrame:
    """Keep, per key and open/completed state, the preferred whole row.

    Completed rows: largest ``completion_days``, then smallest ``sr_number``,
    ``street_address``, ``area_number`` (nulls first).  Open rows: smallest
    ``sr_number``, then the same tie-breakers.  Under the older rules a row
    with a null key column is dropped, and the open survivor takes
    ``street_address`` and ``area_number`` each from the first non-null value
    in ``sr_number`` order.
    """
    keys = list(keys or COLLAPSE_KEYS)
    df = staged
    if not rules.null_keys_form_groups:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    is_open = F.col("completion_days").isNull()
    df = df.withColumn("_open", is_open)
    preference = F.struct(
        F.when(~F.col("_open"), -F.col("completion_days")).alias("neg_days"),
        F.col("sr_number").alias("sr_number"),
        F.col("street_address").alias("street_address"),
        F.col("area_number").alias("area_number"),
        F.col("completion_days").alias("completion_days"),
    )
    aggs = [F.min(preference).alias("_best")]
    if rules.open_survivor == "first_non_null":
        aggs += [
            F.min(
                F.when(F.col("street_address").isNotNull(), F.struct("sr_number", "street_address"))
            ).alias("_addr"),
            F.min(F.when(F.col("area_number").isNotNull(), F.struct("sr_number", "area_number"))).alias("_area"),
        ]
    grouped = df.groupBy(*keys, "_open").agg(*aggs)
    if rules.open_survivor == "first_non_null":
        address = F.when(F.col("_open"), F.col("_addr.street_address")).otherwise(F.col("_best.street_address"))
        area = F.when(F.col("_open"), F.col("_area.area_number")).otherwise(F.col("_best.area_number"))
    else:
        address = F.col("_best.street_address")
        area = F.col("_best.area_number")
    return grouped.select(
        F.col("_best.sr_number").alias("sr_number"),
        "sr_type",
        fact_status(F.col("_best.completion_days")).alias("status"),
        "created_date",
        F.col("_best.completion_days").alias("completion_days"),
        "sr_category",
        "sr_subcategory",
        address.alias("street_address"),
        area.alias("area_number"),
        "latitude",
        "longitude",
    ).select(*COLLAPSED_COLUMNS)


def collapsed_requests_sql(staged: str = "staged", partition: tuple[str, ...] = ()) -> str:
    """Reference SQL for DuckDB over the staged rows of view ``staged``, extra ``partition`` columns kept first."""
    extra = "".join(f"{c}, " for c in partition)
    return f"""
SELECT {extra}sr_number, sr_type, CASE WHEN completion_days IS NULL THEN 'Open' ELSE 'Completed' END AS status,
       created_date, completion_days, sr_category, sr_subcategory, street_address, area_number, latitude, longitude
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {extra}latitude, longitude, created_date, sr_category, sr_subcategory, sr_type, completion_days IS NULL
    ORDER BY completion_days DESC NULLS LAST, sr_number, street_address NULLS FIRST, area_number NULLS FIRST) AS rn
  FROM {staged}
) WHERE rn = 1
"""


# Reference SQL over the staged rows (view ``staged``): the collapsed rows.
COLLAPSED_REQUESTS_SQL = collapsed_requests_sql()

# Reference SQL over the raw tables: the collapsed rows.
COLLAPSE_REPEATS_SQL = f"WITH staged AS ({STAGED_REQUESTS_SQL}) {COLLAPSED_REQUESTS_SQL}"
