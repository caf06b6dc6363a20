"""The weekly refresh and its variants, as one lazily planned DataFrame job per table.

Order of a weekly run: back up the current fact, stage the extract, collapse
and age it into the recent batch, build the calendar and area dimensions,
then make them current together with the fact, which the batch extends.  Every
intermediate table is written once and read back, so no plan is recomputed
and lineage stays short.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.cleaning import stage_requests
from casework.operators.dedup import collapse_repeats
from casework.operators.dimensions import area_dimension, calendar_dimension
from casework.operators.lifecycle import with_lifecycle
from casework.plans.store import Part, TableStore, merged
from casework.rules import CALENDAR_DAY, ELAPSED, Rules
from casework.functions.text import title_case_letters_sql
from casework.schemas import FACT_COLUMNS, REQUEST_SCHEMA


def conform_requests(df: DataFrame) -> DataFrame:
    """Bind the 19 request columns by name and cast them to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST_SCHEMA.fields])


def recent_batch(requests: DataFrame, categories: DataFrame, as_of, rules: Rules = ELAPSED) -> DataFrame:
    """Stage → collapse → lifecycle, as one lazy plan."""
    return with_lifecycle(collapse_repeats(stage_requests(requests, categories, rules), rules), as_of)


@dataclass
class RefreshResult:
    fact: DataFrame
    version: str


def weekly_refresh(
    spark: SparkSession,
    store: TableStore,
    requests: DataFrame,
    categories: DataFrame,
    area_names: DataFrame,
    area_population: DataFrame,
    as_of,
    history: DataFrame | None = None,
    rules: Rules = ELAPSED,
    use_stored_history: bool = True,
    extract_id: int | None = None,
    log_run: bool = False,
) -> RefreshResult:
    """Run one refresh and make its fact current.

    ``history`` defaults to the store's current fact; with neither, this is a
    first run: no backup is made and the fact is the recent batch alone.
    ``extract_id`` marks the extract as included; ``log_run`` adds a row about this run to the table ``run_log``.
    """
    version = store.new_version(f"asof{as_of}")
    requests = conform_requests(requests)
    before = store.parts("fact") if history is None and use_stored_history else []
    if history is not None:
        # An outside table may change later: copy it first; the copy is the history this run reads.
        store.write("fact_backup", history.select(*FACT_COLUMNS), version, publish=False)
        before = [store.part("fact_backup", version)]

    staged = store.write("staged", stage_requests(requests, categories, rules), version, publish=False)
    after, batch = add_batch(store, before, with_lifecycle(collapse_repeats(staged, rules), as_of), version, extract_id)
    calendar = calendar_dimension(spark, requests, store.read_parts(before), rules, fact=store.read_parts(after))
    store.write("calendar", calendar, version, publish=False)
    store.write("area_dimension", area_dimension(area_names, area_population, rules), version, publish=False)

    # All tables switch together, so a run that stops part-way leaves the previous fact, dimensions and backup.
    tables = {name: [store.part(name, version)] for name in ("staged", "calendar", "area_dimension")}
    if before:
        tables["fact_backup"] = before
    if log_run:
        store.write("run_log", _run_summary(store, before, after, batch, as_of), version, publish=False)
        tables["run_log"] = [*store.parts("run_log"), store.part("run_log", version)]
    store.publish(version, tables | {"recent": [batch], "fact": after}, extract_id)
    return RefreshResult(fact=store.read("fact"), version=version)


RUN_LOG_SCHEMA = (
    "run bigint, extract_id bigint, as_of date, cutoff date, backup_rows bigint, kept_rows bigint, batch_rows bigint, fact_rows bigint"
)


def _run_summary(store: TableStore, before: list[Part], after: list[Part], batch: Part, as_of: dt.date) -> DataFrame:
    """One row with the counts of a run, each taken from the stored rows; the first load has no extract id and no backup."""
    cutoff = dt.date.fromisoformat(batch.first) if batch.first else None
    backup, kept = None, 0
    if before:
        stays = F.lit(True) if cutoff is None else F.col("created_date") < F.lit(cutoff)
        backup, kept = store.read_parts(before).agg(F.count("*"), F.count_if(stays)).first()
    added, total = store.read_parts([batch]).count(), store.read_parts(after).count()
    row = (len(store.parts("run_log")) + 1, batch.extract or None, as_of, cutoff, backup, kept, added, total)
    return store.spark.createDataFrame([row], RUN_LOG_SCHEMA)


def add_batch(
    store: TableStore, before: list[Part], recent: DataFrame, version: str, extract: int | None = None
) -> tuple[list[Part], Part]:
    """Write a batch and replace history from its first date: the fact's parts after it, and the batch's own.

    Only the batch is written; ``publish`` makes the parts current.
    """
    rows = store.write("fact", recent.select(*FACT_COLUMNS), version, sort_by=["created_date"], publish=False)
    batch = store.part("fact", version, rows.agg(F.min("created_date")).first()[0], extract)
    return merged(before, batch), batch


def initial_load(
    spark: SparkSession,
    store: TableStore,
    requests: DataFrame,
    categories: DataFrame,
    area_names: DataFrame,
    area_population: DataFrame,
    as_of,
    rules: Rules = ELAPSED,
) -> RefreshResult:
    """First run without a stored fact: the fact is the recent batch; no backup."""
    return weekly_refresh(
        spark, store, requests, categories, area_names, area_population, as_of,
        history=None, rules=rules, use_stored_history=False,
    )


def full_rebuild(
    spark: SparkSession, store: TableStore, requests: DataFrame, categories: DataFrame, as_of, rules: Rules = CALENDAR_DAY
) -> RefreshResult:
    """Rebuild the whole fact from the extract alone (no history), replacing any previous fact."""
    version = store.new_version(f"rebuild{as_of}")
    batch = recent_batch(conform_requests(requests), categories, as_of, rules)
    fact = store.write("fact", batch, version, sort_by=["created_date"])
    return RefreshResult(fact=fact, version=version)


# Reference SQL: the full rebuild under the calendar-day rules, as of 2025-11-30.
FULL_REBUILD_SQL = f"""
WITH s AS (
  SELECT r.sr_number, r.sr_type, CAST(r.created_date AS DATE) AS created_date,
         CAST(date_diff('day', CAST(r.created_date AS DATE), CAST(r.closed_date AS DATE)) AS DOUBLE) AS completion_days,
         c.sr_category, c.sr_subcategory, {title_case_letters_sql("r.street_address")} AS street_address,
         r.community_area AS area_number, r.latitude, r.longitude
  FROM service_requests r JOIN request_categories c ON c.sr_type = r.sr_type
  WHERE r.sr_type IS NOT NULL AND r.sr_type <> 'Aircraft Noise Complaint'
    AND r.latitude IS NOT NULL AND NOT isnan(r.latitude) AND r.longitude IS NOT NULL AND NOT isnan(r.longitude)
    AND r.status IN ('Open', 'Completed')
),
k AS (SELECT * FROM s WHERE created_date IS NOT NULL AND sr_category IS NOT NULL AND sr_subcategory IS NOT NULL),
done AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, created_date, sr_category, sr_subcategory, sr_type
                                 ORDER BY completion_days DESC, sr_number, street_address NULLS FIRST, area_number NULLS FIRST) AS rn
    FROM k WHERE completion_days IS NOT NULL) WHERE rn = 1
),
open AS (
  SELECT min(sr_number) AS sr_number, sr_type, created_date, CAST(NULL AS DOUBLE) AS completion_days, sr_category, sr_subcategory,
         (min({{'s': sr_number, 'a': street_address}}) FILTER (WHERE street_address IS NOT NULL)).a AS street_address,
         (min({{'s': sr_number, 'n': area_number}}) FILTER (WHERE area_number IS NOT NULL)).n AS area_number,
         latitude, longitude
  FROM k WHERE completion_days IS NULL GROUP BY latitude, longitude, created_date, sr_category, sr_subcategory, sr_type
),
u AS (SELECT * FROM done UNION ALL BY NAME SELECT * FROM open)
SELECT sr_number, sr_type, CASE WHEN completion_days IS NULL THEN 'Open' ELSE 'Completed' END AS status, created_date,
       completion_days,
       CASE WHEN completion_days IS NULL THEN NULL ELSE CAST(created_date + CAST(round(completion_days) AS INTEGER) AS DATE) END AS closed_date,
       CASE WHEN completion_days IS NULL THEN CAST(date_diff('day', created_date, DATE '2025-11-30') AS BIGINT) END AS open_days,
       sr_category, sr_subcategory, street_address, area_number, latitude, longitude
FROM u
"""
