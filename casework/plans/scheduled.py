"""The scheduled weekly run, from the API to the refreshed fact.

Steps: replay the paged extract (failed queries are reported and add no
rows), land it as a header CSV dataset, load it back binding columns by name,
then run the weekly refresh with the loaded extract.  Every table is written
as a new version and switched only after it is complete, so a run that fails
after the extract leaves the previous fact, dimensions and backup current,
and the next run starts again from the extract.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.plans.refresh import RefreshResult, weekly_refresh
from casework.plans.store import TableStore
from casework.rules import ELAPSED, Rules
from casework.schemas import REQUEST_COLUMNS
from casework.sources import landing
from casework.operators.history import replace_from_cutoff_sql
from casework.sources.api_replay import EXTRACT_REQUESTS_SQL, replay_extract

log = logging.getLogger(__name__)


def due_times(schedule: list[dt.datetime], last_run: dt.datetime | None, now: dt.datetime) -> list[dt.datetime]:
    """Schedule times after the last completed run and not after ``now``; one run serves them all."""
    return sorted(t for t in schedule if (last_run is None or t > last_run) and t <= now)


def weekly_schedule(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Every seventh day from ``first`` up to ``last``."""
    out, t = [], first
    while t <= last:
        out.append(t)
        t += dt.timedelta(days=7)
    return out


def extract_to_landing(
    spark: SparkSession, store: TableStore, api_pages: DataFrame, version: str
) -> tuple[DataFrame, DataFrame, str]:
    """Replay the API into the landing folder as header CSV; returns records, failures and the folder."""
    records, failures = replay_extract(api_pages)
    failures = store.write("extract_failures", failures, version)
    for row in failures.collect():  # one row per failed query, a bounded report
        log.warning("query %s failed; stopped at offset %s", row["query_id"], row["stop_offset"])
    extract = store.write("extract", records.select(*REQUEST_COLUMNS), version)
    path = store.version_path("landing_requests", version)
    landing.write_csv(extract, path)
    return extract, failures, path


def last_run_time(store: TableStore) -> dt.datetime | None:
    runs = store.read("runs")
    if runs is None:
        return None
    return runs.agg(F.max("scheduled_for")).first()[0]


def scheduled_run(
    spark: SparkSession,
    store: TableStore,
    api_pages: DataFrame,
    categories: DataFrame,
    area_names: DataFrame,
    area_population: DataFrame,
    as_of,
    history: DataFrame | None = None,
    rules: Rules = ELAPSED,
    schedule: list[dt.datetime] | None = None,
    now: dt.datetime | None = None,
) -> RefreshResult | None:
    """One run for all due schedule times: extract, land, load, back up, refresh.

    With a ``schedule``, the times due since the last recorded run (up to
    ``now``) are served by this single run; with none due nothing runs and
    None is returned.  The run is recorded only after the refresh is current,
    so a failed run is retried from the extract next time.
    """
    due = None
    if schedule is not None:
        due = due_times(schedule, last_run_time(store), now or dt.datetime.now())
        if not due:
            return None
    version = store.new_version(f"extract{as_of}")
    _, _, path = extract_to_landing(spark, store, api_pages, version)
    landed = {"requests": path}
    for name, table in (("areas", area_names), ("categories", categories)):
        landed[name] = store.version_path(f"landing_{name}", version)
        landing.write_csv(table, landed[name])
    loaded = landing.load_landing_tables(spark, store, landed, version)
    result = weekly_refresh(
        spark, store, loaded["requests"], loaded["categories"], loaded["areas"], area_population, as_of, history=history, rules=rules
    )
    if due:
        previous = store.read("runs")
        served = spark.createDataFrame([(t,) for t in due], "scheduled_for timestamp_ntz")
        store.write("runs", served if previous is None else previous.unionByName(served), version)
    return result


# Reference SQL: the weekly refresh over the replayed extract; the CSV landing turns empty text into null.
_TEXT = ["sr_number", "sr_type", "sr_short_code", "owner_department", "status", "origin", "street_address",
         "street_direction", "street_name", "street_type"]
_LANDED = "(SELECT * REPLACE (" + ", ".join(f"nullif({c}, '') AS {c}" for c in _TEXT) + f") FROM ({EXTRACT_REQUESTS_SQL})) AS landed"
SCHEDULED_RUN_SQL = replace_from_cutoff_sql(_LANDED)
