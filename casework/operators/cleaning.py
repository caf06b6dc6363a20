"""Cleaning and categorising raw requests.

The cleaning rules run in a fixed order; a row removed by one rule is charged
to that rule only.  ``stage_requests`` keeps the rows that pass every rule and
attaches their catalog lines (one output row per matching line, since a type
may belong to several categories).  ``quarantine_rejects`` and
``filter_funnel`` account for the removed rows, so that kept plus rejected
rows are always exactly the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import calendar_day_duration, completion_hundredths, hundredths_to_days, title_case_letters
from casework.rules import ELAPSED, Rules
from casework.schemas import REQUEST_COLUMNS, STAGED_COLUMNS


def _missing(c: Column, nan_is_missing: bool) -> Column:
    return (c.isNull() | F.isnan(c)) if nan_is_missing else c.isNull()


def _catalog_types(categories: DataFrame) -> DataFrame:
    return categories.where(F.col("sr_type").isNotNull()).select("sr_type").distinct()


def _with_catalog_flag(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``_catalogued``: whether the type matches some catalog line exactly."""
    known = _catalog_types(categories).withColumn("_catalogued", F.lit(True))
    return requests.join(known, "sr_type", "left").withColumn(
        "_catalogued", F.coalesce(F.col("_catalogued"), F.lit(False))
    )


def rule_failures(rules: Rules = ELAPSED) -> list[tuple[str, Column]]:
    """(rule name, fail condition) in checking order; expects the ``_catalogued`` flag."""
    t = F.col("sr_type")
    lat, lon = F.col("latitude"), F.col("longitude")
    nan_missing = rules.coordinates == "all"
    if rules.coordinates == "any":
        no_coords = _missing(lat, nan_missing) & _missing(lon, nan_missing)
    else:
        no_coords = _missing(lat, nan_missing) | _missing(lon, nan_missing)
    checks = [
        ("excluded_type", t.isNull() | t.isin(*rules.excluded_types)),
        ("uncatalogued_type", ~F.col("_catalogued")),
        ("no_coordinates", no_coords),
        ("status", F.col("status").isNull() | ~F.col("status").isin(*rules.allowed_statuses)),
    ]
    if rules.require_area:
        checks.append(("no_area", F.col("community_area").isNull()))
    return checks


def first_failed_rule(rules: Rules = ELAPSED) -> Column:
    """Name of the first rule a row fails, null when it passes all."""
    expr = None
    for name, failed in rule_failures(rules):
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def _passes(rules: Rules) -> Column:
    """Row-level cleaning rules except the catalog match, which the join enforces."""
    cond = F.lit(True)
    for name, failed in rule_failures(rules):
        if name != "uncatalogued_type":
            cond = cond & ~failed
    return cond


def clean_requests(requests: DataFrame, categories: DataFrame, rules: Rules = ELAPSED) -> DataFrame:
    """Raw rows passing every cleaning rule, before the catalog fan-out (19 columns)."""
    return (
        _with_catalog_flag(requests, categories)
        .where(F.col("_catalogued") & _passes(rules))
        .select(*REQUEST_COLUMNS)
    )


def stage_requests(requests: DataFrame, categories: DataFrame, rules: Rules = ELAPSED) -> DataFrame:
    """Cleaned requests, one row per matching catalog line, in the 12-column staged layout.

    The catalog match is the inner join itself; a separate semi-join would be redundant.
    """
    lines = (
        categories.where(F.col("sr_type").isNotNull()).select("sr_type", "sr_category", "sr_subcategory")
    )
    kept = requests.where(_passes(rules)).join(lines, "sr_type", "inner")
    if rules.duration == "elapsed":
        days = hundredths_to_days(completion_hundredths("created_date", "closed_date"))
    else:
        days = calendar_day_duration("created_date", "closed_date")
    address = title_case_letters("street_address") if rules.title_case_address else F.col("street_address")
    return kept.select(
        "sr_number",
        "sr_type",
        "status",
        F.col("created_date").cast("date").alias("created_date"),
        F.col("closed_date").cast("date").alias("closed_date"),
        days.alias("completion_days"),
        "sr_category",
        "sr_subcategory",
        address.alias("street_address"),
        F.col("community_area").alias("area_number"),
        "latitude",
        "longitude",
    ).select(*STAGED_COLUMNS)


def quarantine_rejects(requests: DataFrame, categories: DataFrame, rules: Rules = ELAPSED) -> DataFrame:
    """Every raw row that cleaning removes, unchanged, tagged with the first rule it fails."""
    return (
        _with_catalog_flag(requests, categories)
        .withColumn("reject_reason", first_failed_rule(rules))
        .where(F.col("reject_reason").isNotNull())
        .select(*REQUEST_COLUMNS, "reject_reason")
    )


def filter_funnel(requests: DataFrame, categories: DataFrame, rules: Rules = ELAPSED) -> DataFrame:
    """Rows reaching and removed by each cleaning step in turn, then the rows kept; one pass."""
    names = [name for name, _ in rule_failures(rules)]
    flagged = _with_catalog_flag(requests, categories).select(first_failed_rule(rules).alias("_reason"))
    aggs = [F.count(F.lit(1)).alias("_all")]
    aggs += [F.count_if(F.col("_reason") == F.lit(n)).alias(n) for n in names]
    aggs.append(F.count_if(F.col("_reason").isNull()).alias("kept"))
    totals = flagged.agg(*aggs)
    steps = names + ["kept"]
    rows_in = []
    removed_before = F.lit(0).cast("long")
    for n in steps:
        rows_in.append(F.col("_all") - removed_before)
        removed_before = removed_before + F.col(n)
    stacked = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(n).alias("rule"),
                rows_in[i].cast("long").alias("rows_in"),
                F.col(n).cast("long").alias("removed"),
            )
            for i, n in enumerate(steps)
        ]
    )
    return totals.select(F.col("_all"), F.inline(stacked)).select(
        F.col("step").cast("int").alias("step"),
        "rule",
        "rows_in",
        "removed",
        F.try_divide(F.col("removed").cast("double"), F.col("_all").cast("double")).alias("share_of_all"),
    )


def staged_requests_sql(source: str = "service_requests", carry: tuple[str, ...] = ()) -> str:
    """Reference SQL for DuckDB: the staged rows of ``source``, with extra ``carry`` columns first."""
    extra = "".join(f"r.{c}, " for c in carry)
    return f"""
WITH r AS (
  SELECT *, date_sub('second', created_date, closed_date) AS s FROM {source}
  WHERE sr_type IS NOT NULL AND sr_type <> 'Aircraft Noise Complaint'
    AND (latitude IS NOT NULL OR longitude IS NOT NULL)
    AND status IN ('Open', 'Completed') AND community_area IS NOT NULL
)
SELECT {extra}r.sr_number, r.sr_type, r.status, CAST(r.created_date AS DATE) AS created_date,
       CAST(r.closed_date AS DATE) AS closed_date,
       CAST(sign(r.s) * ((abs(r.s) + 432) // 864) AS DOUBLE) / 100 AS completion_days,
       c.sr_category, c.sr_subcategory, r.street_address, r.community_area AS area_number,
       r.latitude, r.longitude
FROM r JOIN request_categories c ON c.sr_type = r.sr_type
"""


# Reference SQL for DuckDB over the raw tables: the staged rows.
STAGED_REQUESTS_SQL = staged_requests_sql()

# Reference SQL: raw rows removed by cleaning, with the first rule they fail.
QUARANTINE_REJECTS_SQL = """
WITH t AS (SELECT DISTINCT sr_type FROM request_categories WHERE sr_type IS NOT NULL),
f AS (
  SELECT r.*, CASE
    WHEN r.sr_type IS NULL OR r.sr_type = 'Aircraft Noise Complaint' THEN 'excluded_type'
    WHEN r.sr_type NOT IN (SELECT sr_type FROM t) THEN 'uncatalogued_type'
    WHEN r.latitude IS NULL AND r.longitude IS NULL THEN 'no_coordinates'
    WHEN r.status IS NULL OR r.status NOT IN ('Open', 'Completed') THEN 'status'
    WHEN r.community_area IS NULL THEN 'no_area'
  END AS reject_reason
  FROM service_requests r
)
SELECT * FROM f WHERE reject_reason IS NOT NULL
"""

# Reference SQL: removal counts per cleaning step.
FILTER_FUNNEL_SQL = """
WITH q AS (""" + QUARANTINE_REJECTS_SQL.replace("WHERE reject_reason IS NOT NULL", "") + """),
steps(step, rule) AS (VALUES (1, 'excluded_type'), (2, 'uncatalogued_type'), (3, 'no_coordinates'),
                             (4, 'status'), (5, 'no_area'), (6, 'kept')),
counts AS (
  SELECT s.step, s.rule,
         (SELECT count(*) FROM q WHERE coalesce(q.reject_reason, 'kept') = s.rule) AS removed
  FROM steps s
),
n AS (SELECT count(*) AS total FROM service_requests)
SELECT CAST(c.step AS INTEGER) AS step, c.rule,
       CAST(n.total - coalesce(sum(c.removed) OVER (ORDER BY c.step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rows_in,
       CAST(c.removed AS BIGINT) AS removed,
       CASE WHEN n.total = 0 THEN NULL ELSE c.removed / n.total END AS share_of_all
FROM counts c, n
"""
