"""Ready-to-run jobs over a data folder of stored tables.

Each job takes a session and the folder holding the tables
(``service_requests``, ``request_categories``, ``area_names``,
``area_population``, ``fact_history``, ``request_updates``, ``api_pages``),
runs one operator or pipeline over the whole tables and returns the result as
a DataFrame.  Jobs that write tables do so under the session's shared work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import (
    cleaning, clusters, dedup, dimensions, follow_ups, history, lifecycle, locations, outlook, quality, reconciliation, reports, versions,
)
from casework.plans import partial, refresh, run_log, scheduled
from casework.plans.store import TableStore
from casework.rules import CALENDAR_DAY, ELAPSED
from casework.schemas import FACT_SCHEMA, REQUEST_COLUMNS
from casework.session import run_folder, work_root
from casework.sources import api_replay, tables
from casework.streaming import extracts

# Reporting dates of the standard runs.
EXTRACT_AS_OF = dt.date(2025, 11, 30)
HISTORY_AS_OF = dt.date(2025, 6, 29)
RETENTION_AS_OF = dt.date(2026, 1, 11)
SINCE = dt.datetime(2025, 3, 1)
#: Completion times are learnt from requests created and closed before this day.
LEARNT_BEFORE = dt.datetime(2025, 9, 1)
#: When the current extract was taken; it counts as extract 0, before all later ones.
EXTRACTED_AT = dt.datetime(2025, 11, 30, 19)


def _store(spark: SparkSession, label: str, folder: str | None = None) -> TableStore:
    """The lasting tables in ``folder``, or a new store for this run alone."""
    return TableStore(spark, folder or run_folder(spark, label))


def _earlier_fact(spark: SparkSession, root: str, store: TableStore) -> DataFrame | None:
    """The data folder's fact for a store without one; None lets the run go on from the store's own."""
    return None if store.current_version("fact") else tables.earlier_fact(spark, root)


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage (read twice afterwards)."""
    work_root(spark)
    return df.checkpoint()


# --- cleaning ------------------------------------------------------------------
def _staged(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.stage_requests(tables.requests(spark, root), tables.categories(spark, root))


def _recent(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.with_lifecycle(dedup.collapse_repeats(_staged(spark, root)), EXTRACT_AS_OF)


def _written(spark: SparkSession, label: str, name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` in a fresh store and return the stored rows."""
    store = _store(spark, label)
    return store.write(name, df, store.new_version(name), sort_by=sort_by)


def stage_requests(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw extract and attach catalog lines; writes and returns the staged table."""
    return _written(spark, "stage-requests", "staged", _staged(spark, root))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows removed by cleaning, each tagged with the first rule it fails; written apart from the staged table."""
    rejects = cleaning.quarantine_rejects(tables.requests(spark, root), tables.categories(spark, root))
    return _written(spark, "quarantine-rejects", "quarantine", rejects)


def filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows reaching and removed by each cleaning step in turn, and the rows kept."""
    return cleaning.filter_funnel(tables.requests(spark, root), tables.categories(spark, root))


def collapse_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeat reports collapsed: the longest completed and one open request per location, day, category and type."""
    return dedup.collapse_repeats(_staged(spark, root))


def lifecycle_columns(spark: SparkSession, root: str) -> DataFrame:
    """The recent batch: collapsed requests with derived closed date and open age; writes the recent table."""
    return _written(spark, "lifecycle-columns", "recent", _recent(spark, root), sort_by=["created_date"])


def refresh_open_ages(spark: SparkSession, root: str) -> DataFrame:
    """Open ages of the whole stored fact recomputed for one reporting date."""
    return lifecycle.refresh_open_ages(tables.fact_history(spark, root), EXTRACT_AS_OF)


# --- dimensions ------------------------------------------------------------------
def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar from the earliest history date to the latest raw date, Monday weeks; writes the calendar."""
    reqs, past = tables.requests(spark, root), tables.fact_history(spark, root)
    dates = history.replace_from_cutoff(past, _staged(spark, root), columns=["created_date"])
    cal = dimensions.calendar_dimension(spark, reqs, past, ELAPSED, fact=dates)
    return _written(spark, "calendar", "calendar", cal)


def calendar_dimension_sunday(spark: SparkSession, root: str) -> DataFrame:
    """Calendar over the raw extract's span under the older rules (Sunday weeks, full month names)."""
    cal = dimensions.calendar_dimension(spark, tables.requests(spark, root), None, CALENDAR_DAY)
    return _written(spark, "calendar-sunday", "calendar", cal)


def _area_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.area_dimension(tables.area_names(spark, root), tables.area_population(spark, root), ELAPSED)


def area_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Areas found in both area files, with side, title-cased name and population; writes the dimension."""
    return _written(spark, "area-dimension", "area_dimension", _area_dimension(spark, root))


def area_dimension_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Every named area under the older rules (title case after any non-letter, left join)."""
    dim = dimensions.area_dimension(tables.area_names(spark, root), tables.area_population(spark, root), CALENDAR_DAY)
    return _written(spark, "area-dimension-legacy", "area_dimension", dim)


# --- history -------------------------------------------------------------------
def replace_from_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """The merged fact, written as a new version next to (never over) the history it reads."""
    store = _store(spark, "replace-from-cutoff")
    version = store.new_version("merge")
    recent = store.write("recent", _recent(spark, root), version, sort_by=["created_date"])
    merged = history.replace_from_cutoff(tables.fact_history(spark, root), recent)
    return store.write("fact", merged, version, sort_by=["created_date"])


def retention_window(spark: SparkSession, root: str) -> DataFrame:
    """The reporting window: two full prior years plus the current year to the reporting date."""
    return history.retention_window(tables.fact_history(spark, root), RETENTION_AS_OF)


def refresh_impact(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the merge: cutoff and how many history rows are kept, deleted and added."""
    return history.refresh_impact(tables.fact_history(spark, root), _materialise(spark, _recent(spark, root)))


# --- runs --------------------------------------------------------------------------
def weekly_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The weekly run: backup, dimensions, staged and recent tables and the merged fact, made current together.

    ``store`` is the folder of lasting tables: the next run there goes on from this one's fact.
    """
    kept = _store(spark, "weekly-refresh", store)
    return refresh.weekly_refresh(
        spark, kept,
        tables.requests(spark, root), tables.categories(spark, root),
        tables.area_names(spark, root), tables.area_population(spark, root),
        EXTRACT_AS_OF, history=_earlier_fact(spark, root, kept),
    ).fact


def snapshot_backup(spark: SparkSession, root: str) -> DataFrame:
    """Copy of the current fact as the backup table; before the first run there is no fact, no backup and no row."""
    store, fact = _store(spark, "snapshot-backup"), tables.earlier_fact(spark, root)
    if fact is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return store.write("fact_backup", fact, store.new_version("backup"))


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """First run without a stored fact: the fact is the recent batch alone, with dimensions, no backup."""
    store = _store(spark, "initial-load")
    return refresh.initial_load(
        spark, store,
        tables.requests(spark, root), tables.categories(spark, root),
        tables.area_names(spark, root), tables.area_population(spark, root),
        EXTRACT_AS_OF,
    ).fact


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The whole fact rebuilt from the extract under the older calendar-day rules."""
    store = _store(spark, "full-rebuild")
    return refresh.full_rebuild(
        spark, store, tables.requests(spark, root), tables.categories(spark, root), EXTRACT_AS_OF
    ).fact


# --- raw-data checks ---------------------------------------------------------------
def catalog_check(spark: SparkSession, root: str) -> DataFrame:
    """Request types missing from the catalog, catalog types never requested, and near matches."""
    return quality.catalog_check(tables.requests(spark, root), tables.categories(spark, root))


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Request ids returned more than once, with copies, distinct versions and statuses."""
    return quality.duplicate_records(tables.requests(spark, root))


def status_contradictions(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose status contradicts their closed date, with the status the fact gives them."""
    return quality.status_contradictions(tables.requests(spark, root))


def derived_field_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose derived hour, weekday or month disagree with the created timestamp."""
    return quality.derived_field_check(tables.requests(spark, root))


def area_join_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Area numbers used by requests or either area file but missing from one of them."""
    return quality.area_join_gaps(
        tables.requests(spark, root), tables.area_names(spark, root), tables.area_population(spark, root)
    )


def requests_since(spark: SparkSession, root: str) -> DataFrame:
    """The raw extract from a start time on, filter and projection pushed into the scan."""
    return quality.requests_since(tables.read_table(spark, root, "service_requests"), SINCE)


def quick_close_share(spark: SparkSession, root: str) -> DataFrame:
    """Per type, completed rows closed within an hour and those closed before creation."""
    return quality.quick_close_share(tables.requests(spark, root))


def closed_date_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the closed date rebuilt from rounded durations lies from the real one."""
    return quality.closed_date_drift(_staged(spark, root))


def repeat_report_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per type, staged rows and how many the collapse of repeat reports removes."""
    staged = _materialise(spark, _staged(spark, root))
    return quality.repeat_report_rate(staged, dedup.collapse_repeats(staged))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned requests by weekday and hour of creation."""
    return quality.weekday_hour_profile(cleaning.clean_requests(tables.requests(spark, root), tables.categories(spark, root)))


def repeat_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The twenty locations and types with the most distinct repeat reports."""
    return quality.repeat_hotspots(_staged(spark, root))


# --- reports over the fact -----------------------------------------------------------
def star_view(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with calendar attributes of their date and side, name and population of their area."""
    return reports.star_view(tables.fact_history(spark, root), _area_dimension(spark, root))


def unique_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests and fact rows per year and side."""
    return reports.unique_requests(tables.fact_history(spark, root), tables.area_population(spark, root))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct requests by category, sub-category and type with subtotals and a total."""
    return reports.category_breakdown(tables.fact_history(spark, root))


def side_category_cube(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests for every side and category combination, with totals."""
    return reports.side_category_cube(tables.fact_history(spark, root), tables.area_population(spark, root))


def volume_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly distinct requests per category, empty weeks as zero."""
    return reports.volume_trend(tables.fact_history(spark, root))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly distinct requests per category by month of year over complete months."""
    return reports.seasonality(tables.fact_history(spark, root))


def geographic_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Areas ranked by distinct requests across the city and within their side."""
    return reports.geographic_ranking(tables.fact_history(spark, root), _area_dimension(spark, root))


def requests_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per thousand residents by side."""
    return reports.requests_per_capita(tables.fact_history(spark, root), tables.area_population(spark, root))


def per_capita_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per thousand residents for every area."""
    return reports.per_capita_by_area(tables.fact_history(spark, root), _area_dimension(spark, root))


def top_category_per_side(spark: SparkSession, root: str) -> DataFrame:
    """Most common category per side and its most common sub-category there."""
    return reports.top_category_per_side(tables.fact_history(spark, root), tables.area_population(spark, root))


def avg_completion_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean completion days of completed requests per side, type and year."""
    return reports.avg_completion_time(tables.fact_history(spark, root), tables.area_population(spark, root))


def monthly_completion_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean completion days of completed requests per type and month of creation."""
    return reports.monthly_completion_time(tables.fact_history(spark, root))


def completion_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of completion days per type."""
    return reports.completion_time_percentiles(tables.fact_history(spark, root))


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Per type and year, volume and mean completion time against the year before."""
    return reports.year_over_year(tables.fact_history(spark, root))


def volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Months where a type's volume exceeds twice the mean of its three preceding months."""
    return reports.volume_spikes(tables.fact_history(spark, root), lookback=3, factor=2.0)


def contribution_share(spark: SparkSession, root: str) -> DataFrame:
    """Each side's share of a year's distinct requests and its change from the year before."""
    return reports.contribution_share(tables.fact_history(spark, root), tables.area_population(spark, root))


def change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each side's part in a type's year-over-year change in distinct requests."""
    return reports.change_drivers(tables.fact_history(spark, root), tables.area_population(spark, root))


def year_to_date_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per category this year to date against the same span last year."""
    return reports.year_to_date_comparison(tables.fact_history(spark, root), HISTORY_AS_OF)


def approx_unique_requests(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct requests per month and side from mergeable sketches."""
    return reports.approx_unique_requests(tables.fact_history(spark, root), tables.area_population(spark, root))


def open_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open requests per side and category by age band on a reporting date."""
    return reports.open_backlog(tables.fact_history(spark, root), tables.area_population(spark, root), HISTORY_AS_OF)


def multi_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Per type, how far category fan-out inflates fact rows."""
    return reports.multi_category_share(tables.fact_history(spark, root))


# --- sources ---------------------------------------------------------------------------
def api_page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per API query: pages, retries, errors, records, completion and last offset."""
    return api_replay.api_page_audit(tables.api_pages(spark, root))


def extract_requests(spark: SparkSession, root: str) -> DataFrame:
    """Replay of the paged API into one raw extract, landed as header CSV; failed queries reported."""
    store = _store(spark, "extract-requests")
    extract, _, _ = scheduled.extract_to_landing(spark, store, tables.api_pages(spark, root), store.new_version("extract"))
    return extract


# The weekly schedule: Sundays 19:00 from March to December 2025; the run at the extract time serves all due.
SCHEDULE = scheduled.weekly_schedule(dt.datetime(2025, 3, 2, 19), dt.datetime(2025, 12, 28, 19))
EXTRACT_TIME = dt.datetime(2025, 11, 30, 19)


def scheduled_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The scheduled run from the API to the refreshed fact, one run for all due times.

    ``store`` is the folder of lasting tables; where no time is due since its last run, its fact stays as it is.
    """
    kept = _store(spark, "scheduled-run", store)
    done = scheduled.scheduled_run(
        spark, kept, tables.api_pages(spark, root), tables.categories(spark, root),
        tables.area_names(spark, root), tables.area_population(spark, root),
        EXTRACT_AS_OF, history=_earlier_fact(spark, root, kept), schedule=SCHEDULE, now=EXTRACT_TIME,
    )
    return done.fact if done else kept.read("fact")


def refresh_partial_extract(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The fact refreshed on those dates alone that the API's completed queries cover whole."""
    kept = _store(spark, "partial-extract", store)
    return partial.refresh_partial_extract(
        spark, kept, tables.api_pages(spark, root), tables.categories(spark, root), EXTRACT_AS_OF, history=_earlier_fact(spark, root, kept)
    )


def latest_extract(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest waiting extract only."""
    return extracts.latest_extract(tables.request_updates(spark, root))


def nearby_repeat_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Repeat reports a few metres apart grouped into clusters by transitive closeness."""
    return clusters.nearby_repeat_clusters(spark, _staged(spark, root), eps=clusters.DEFAULT_EPS)


def cluster_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per type, the clusters of nearby repeat reports by size, and the merges that exact coordinates miss."""
    return clusters.cluster_size_profile(spark, _staged(spark, root))


def recover_locations(spark: SparkSession, root: str) -> DataFrame:
    """Requests that lack coordinates or area, filled from others at their address or nearby; writes the whole filled extract."""
    filled = _written(spark, "recover-locations", "requests_located", locations.recover_locations(tables.requests(spark, root)))
    return filled.where("incomplete").select("sr_number", *locations.LOCATION, "found_by")


def completion_sla_share(spark: SparkSession, root: str) -> DataFrame:
    """Per type and year, the share of completed requests closed within 1, 7 and 30 days."""
    return reports.completion_sla_share(tables.fact_history(spark, root))


def origin_mix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned requests per origin channel and year, with the channel's share."""
    return quality.origin_mix(cleaning.clean_requests(tables.requests(spark, root), tables.categories(spark, root)))


def department_workload(spark: SparkSession, root: str) -> DataFrame:
    """Workload from the newest state of every request across the current and all later extracts."""
    current = tables.requests(spark, root).select(F.lit(0).cast("long").alias("extract_id"), *REQUEST_COLUMNS)
    later = tables.request_updates(spark, root).select("extract_id", *REQUEST_COLUMNS)
    return quality.department_workload(extracts.newest_versions(current.unionByName(later)))


def status_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Per type, requests tracked over several extracts and those reopened (Completed, then Open)."""
    current = tables.requests(spark, root).select(F.lit(0).cast("long").alias("extract_id"), *REQUEST_COLUMNS)
    later = tables.request_updates(spark, root).select("extract_id", *REQUEST_COLUMNS)
    per_extract = extracts.newest_versions(current.unionByName(later), keys=("sr_number", "extract_id"))
    return quality.status_reversals(per_extract)


def area_completion_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Areas ranked within their side by mean completion days of completed requests, slowest first."""
    return reports.area_completion_ranking(tables.fact_history(spark, root), _area_dimension(spark, root))


# --- all extracts together -------------------------------------------------------------
def _all_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Requests of the current extract (0) and all later ones, with their ``extract_id``."""
    current = tables.requests(spark, root).select(F.lit(0).cast("long").alias("extract_id"), "*")
    return current.unionByName(tables.request_updates(spark, root).select("extract_id", *REQUEST_COLUMNS))


def _extract_times(spark: SparkSession, root: str) -> DataFrame:
    first = spark.createDataFrame([(0, EXTRACTED_AT)], "extract_id long, extracted_at timestamp_ntz")
    return first.unionByName(tables.request_updates(spark, root).groupBy("extract_id").agg(F.max("extracted_at").alias("extracted_at")))


def request_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a request's status and closed date stayed the same, across all extracts."""
    seen = extracts.newest_versions(_all_extracts(spark, root), ("sr_number", "extract_id"), ["status", "closed_date"])
    return versions.version_history(seen, _extract_times(spark, root))


def open_backlog_trend(spark: SparkSession, root: str) -> DataFrame:
    """Open requests per side at every extract, each in its newest state known by then."""
    seen = extracts.newest_versions(_all_extracts(spark, root), ("sr_number", "extract_id"), ["status", "community_area"])
    return versions.open_backlog_trend(seen, _extract_times(spark, root), tables.area_population(spark, root))


def reported_again(spark: SparkSession, root: str) -> DataFrame:
    """Completed requests whose issue was reported again at the same place within 30 days of closing."""
    return follow_ups.reported_again(extracts.newest_versions(_all_extracts(spark, root)))


def _refresh_with_all(spark: SparkSession, root: str, store: str | None) -> TableStore:
    """A lasting store after the first load and a refresh by each later extract."""
    updates = tables.request_updates(spark, root)
    later = updates.groupBy("extract_id").agg(F.max("extracted_at").alias("at")).collect()  # one row per weekly extract
    read = lambda extract_id: lambda: updates.where(F.col("extract_id") == extract_id).select(*REQUEST_COLUMNS)
    waiting = [run_log.Extract(0, EXTRACTED_AT.date(), lambda: tables.requests(spark, root))]
    waiting += [run_log.Extract(row["extract_id"], row["at"].date(), read(row["extract_id"])) for row in later]
    return run_log.refresh_each(
        spark, store or run_folder(spark, "all-extracts"), waiting,
        tables.categories(spark, root), tables.area_names(spark, root), tables.area_population(spark, root),
    )


def refresh_run_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One refresh per extract against one lasting store, each going on from the last; one log row per run."""
    return _refresh_with_all(spark, root, store).read("run_log")


def fact_reconciliation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Requests that the refreshes lost or left outdated, against a fact rebuilt from every request's newest state."""
    kept = _refresh_with_all(spark, root, store)
    newest = extracts.newest_versions(_all_extracts(spark, root)).select(*REQUEST_COLUMNS)
    rebuilt = kept.write("fact_rebuilt", refresh.recent_batch(newest, tables.categories(spark, root), EXTRACT_AS_OF), kept.new_version("rebuilt"))
    return reconciliation.compare_facts(kept.read("fact"), rebuilt)


def recategorise_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact under the current catalog, as a new version; rows that leave it go to a side table."""
    store = _store(spark, "recategorise")
    version = store.new_version("catalog")
    fact, removed = reconciliation.recategorise(tables.fact_history(spark, root), tables.categories(spark, root))
    store.write("fact_removed", removed, version)
    return store.write("fact", fact, version, sort_by=["created_date"])


# --- outlook -----------------------------------------------------------------------------
def time_to_close_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per type, the share of requests still open after each number of days."""
    return outlook.time_to_close_curve(tables.fact_history(spark, root), HISTORY_AS_OF)


def volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly requests per type for the coming eight weeks, and the method's forecasts of the last eight."""
    return outlook.volume_forecast(spark, tables.fact_history(spark, root))


def completion_time_prediction(spark: SparkSession, root: str) -> DataFrame:
    """How long every open request will take, and the same forecasts for requests closed since September."""
    current = tables.requests(spark, root).select(F.lit(0).cast("long").alias("extract_id"), "*")
    return outlook.completion_times(extracts.newest_versions(current), LEARNT_BEFORE, EXTRACTED_AT)
