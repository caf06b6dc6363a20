"""Applying weekly extracts as they arrive.

An extract is complete only when all its files are written, and the history
merge is correct only on complete extracts (half an extract would delete good
history).  So the stream does not read the data files: each finished extract
is announced by one small manifest file (``extract_id``, ``extracted_at``,
``path``), written after the extract's data.  A file-source stream over the
manifest folder, run with ``trigger(availableNow=True)``, hands new manifests
to ``foreachBatch``, which applies the announced extracts in ascending id.

Exactly-once: Spark's checkpoint records which manifests each micro-batch
held, and the target table records which extracts it includes, in the same step
that makes a new version current.  A batch replayed after a failure skips
extracts that are already applied, so no extract is applied twice.  Results
depend neither on how manifests are grouped into micro-batches nor on the order
in which extracts arrive: a late one takes the place its id gives it.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.functions import wall_clock_micros
from casework.plans.refresh import add_batch, recent_batch
from casework.plans.store import TableStore
from casework.rules import ELAPSED, Rules
from casework.schemas import REQUEST_COLUMNS, UPDATE_SCHEMA

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType(), False),
        T.StructField("extracted_at", T.TimestampNTZType(), True),
        T.StructField("path", T.StringType(), False),
    ]
)


def land_extract(
    spark: SparkSession, rows: DataFrame, data_root: str, manifest_root: str, extract_id: int, extracted_at
) -> str:
    """Write one extract's rows, then announce it with a manifest; returns the data folder."""
    path = f"{data_root.rstrip('/')}/extract_id={extract_id}"
    rows.write.mode("errorifexists").parquet(path)
    manifest = {"extract_id": int(extract_id), "extracted_at": extracted_at.isoformat() if extracted_at else None, "path": path}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{manifest_root.rstrip('/')}/{int(extract_id):08d}"
    )
    return path


def manifest_stream(spark: SparkSession, manifest_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(manifest_root)


def _read_extract(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(UPDATE_SCHEMA).parquet(path)


def run_on_arrivals(
    spark: SparkSession,
    manifest_root: str,
    checkpoint: str,
    apply: Callable[[int, dt.datetime | None, str], None],
    applied: Callable[[], set[int]],
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply every announced extract not yet applied, in ascending id within a micro-batch, and stop when caught up."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per announced extract: a bounded list of manifests, not data rows.
        manifests = sorted(
            {(r["extract_id"], r["extracted_at"], r["path"]) for r in batch.collect()}, key=lambda m: m[0]
        )
        for extract_id, extracted_at, path in manifests:
            if extract_id not in applied():  # else a replayed manifest
                apply(extract_id, extracted_at, path)

    query = (
        manifest_stream(spark, manifest_root, max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- the fact, refreshed per extract ---------------------------------------------------
def refresh_on_arrival(
    spark: SparkSession,
    store: TableStore,
    manifest_root: str,
    checkpoint: str,
    categories: DataFrame,
    rules: Rules = ELAPSED,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the store's fact current: each extract's batch (as of its extraction date) replaces history from its cutoff.

    The store must hold a current fact to start from (for example the weekly refresh's).
    """

    def apply(extract_id: int, extracted_at, path: str) -> None:
        rows = _read_extract(spark, path).select(*REQUEST_COLUMNS)
        if extracted_at is None:
            raise ValueError(f"manifest of extract {extract_id} has no extraction time")
        version = store.new_version(f"extract-{extract_id}")
        recent = recent_batch(rows, categories, extracted_at.date(), rules)
        after, batch = add_batch(store, store.parts("fact"), recent, version, extract_id)
        store.publish(version, {"recent": [batch], "fact": after}, extract_id)

    run_on_arrivals(spark, manifest_root, checkpoint, apply, lambda: store.applied_extracts("fact"), max_files_per_trigger)
    return store.read("fact")


# --- current state per request ----------------------------------------------------------
def newest_versions(rows: DataFrame, keys: tuple[str, ...] = ("sr_number",), columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` (default: request id): largest extract id, then latest modification (nulls lowest), then smallest row.

    A ``min`` over a struct whose leading fields encode that preference. Rows are dealt by request id first, so
    that only the versions of a task's own requests are sorted there, and whatever follows per request needs no further shuffle.
    ``columns`` lists the request columns that are needed; those that come after all of them in a row cannot
    change them and are left out.
    """
    others = [c for c in REQUEST_COLUMNS if c != "sr_number"]
    if columns is not None:
        others = others[: 1 + max(map(others.index, columns))]
    pref = F.struct(
        (-F.col("extract_id")).alias("neg_extract"),
        F.col("last_modified_date").isNull().alias("no_modified"),
        (-wall_clock_micros("last_modified_date")).alias("neg_modified"),
        *[F.col(c).alias(c) for c in others],
    )
    best = rows.repartition("sr_number").groupBy(*keys).agg(F.min(pref).alias("_b"))
    extra = [k for k in keys if k not in ("sr_number", "extract_id")]
    return best.select(
        "sr_number", (-F.col("_b.neg_extract")).alias("extract_id"), *[F.col(f"_b.{c}").alias(c) for c in others], *extra
    )


def current_state(store: TableStore) -> DataFrame:
    """The newest version of every request among all stored extracts: one scan of them and one shuffle on the request id."""
    return newest_versions(store.read("versions")).select("sr_number", "extract_id", *[c for c in REQUEST_COLUMNS if c != "sr_number"])


def current_state_on_arrival(
    spark: SparkSession,
    store: TableStore,
    manifest_root: str,
    checkpoint: str,
    seed: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the current state of every request as extracts arrive; ``seed`` is extract 0.

    Each extract adds its own newest versions to the table ``versions`` and rewrites none, so its cost does not
    grow with the state; the newest of them are picked on reading. Extracts may come in any order.
    """
    if store.current_version("versions") is None and seed is not None:
        seeded = seed.select(F.lit(0).cast("long").alias("extract_id"), *REQUEST_COLUMNS)
        store.write("versions", newest_versions(seeded), store.new_version("seed"))

    def apply(extract_id: int, extracted_at, path: str) -> None:
        arrived = _read_extract(spark, path).select(F.lit(extract_id).cast("long").alias("extract_id"), *REQUEST_COLUMNS)
        version = store.new_version(f"extract-{extract_id}")
        store.write("versions", newest_versions(arrived), version, publish=False)
        store.publish(version, {"versions": [*store.parts("versions"), store.part("versions", version)]}, extract_id)

    run_on_arrivals(spark, manifest_root, checkpoint, apply, lambda: store.applied_extracts("versions"), max_files_per_trigger)
    return current_state(store)


# --- per-extract counts with seen ids as state ---------------------------------------
def backlog_on_arrival(
    spark: SparkSession,
    store: TableStore,
    manifest_root: str,
    checkpoint: str,
    seen_seed: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per arriving extract: rows, open and completed requests, and ids in neither ``seen_seed`` nor an earlier extract.

    The seen ids are state, kept with the extract that held them: each extract adds its own ids and rewrites none.
    An id counts as new in the earliest extract that holds it, whenever that one arrives.
    """
    if store.current_version("seen") is None:
        seed = seen_seed.select("sr_number", F.lit(None).cast("long").alias("extract_id")).distinct()
        store.write("seen", seed, store.new_version("seed"))

    def apply(extract_id: int, extracted_at, path: str) -> None:
        rows, this = _read_extract(spark, path), F.lit(extract_id).cast("long").alias("extract_id")
        version = store.new_version(f"extract-{extract_id}")
        counted = rows.agg(
            F.max("extracted_at").alias("extracted_at"),
            F.count(F.lit(1)).alias("extract_rows"),
            F.countDistinct(F.when(F.col("status") == "Open", F.col("sr_number"))).alias("open_requests"),
            F.countDistinct(F.when(F.col("status") == "Completed", F.col("sr_number"))).alias("completed_requests"),
        ).select(this, "*")
        store.write("backlog", counted, version, publish=False)
        store.write("seen", rows.select("sr_number", this).distinct(), version, publish=False)
        grown = {name: [*store.parts(name), store.part(name, version)] for name in ("backlog", "seen")}
        store.publish(version, grown, extract_id)

    run_on_arrivals(spark, manifest_root, checkpoint, apply, lambda: store.applied_extracts("backlog"), max_files_per_trigger)
    counts = store.read("backlog")
    if counts is None:
        schema = "extract_id bigint, extracted_at timestamp_ntz, extract_rows bigint, open_requests bigint, completed_requests bigint, new_requests bigint"
        return spark.createDataFrame([], schema)
    first = store.read("seen").where("sr_number IS NOT NULL").groupBy("sr_number").agg(
        F.min("extract_id").alias("extract_id"), F.bool_or(F.col("extract_id").isNull()).alias("seeded")
    )
    new = first.where("NOT seeded").groupBy("extract_id").agg(F.count(F.lit(1)).alias("new_requests"))
    return counts.join(new, "extract_id", "left").fillna(0, ["new_requests"])


# --- the newest waiting extract -----------------------------------------------------
def latest_extract(updates: DataFrame, batch_col: str = "extract_id") -> DataFrame:
    """Rows of the newest extract only (largest ``batch_col``), unchanged."""
    newest = updates.select(F.max(batch_col)).scalar()
    return updates.where(F.col(batch_col) == newest)


LATEST_EXTRACT_SQL = """
SELECT * FROM request_updates WHERE extract_id = (SELECT max(extract_id) FROM request_updates)
"""


def newest_versions_sql(partition: str = "sr_number") -> str:
    """Reference SQL: the newest version per ``partition`` over the current extract (extract 0) and all later ones."""
    return f"""
WITH u AS (
  SELECT CAST(0 AS BIGINT) AS extract_id, * FROM service_requests
  UNION ALL
  SELECT extract_id, sr_number, sr_type, sr_short_code, owner_department, status, origin, created_date, last_modified_date,
         closed_date, street_address, street_direction, street_name, street_type, community_area, created_hour,
         created_day_of_week, created_month, latitude, longitude FROM request_updates
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY extract_id DESC, last_modified_date DESC NULLS LAST,
    sr_type NULLS FIRST, sr_short_code NULLS FIRST, owner_department NULLS FIRST, status NULLS FIRST, origin NULLS FIRST,
    created_date NULLS FIRST, last_modified_date NULLS FIRST, closed_date NULLS FIRST, street_address NULLS FIRST,
    street_direction NULLS FIRST, street_name NULLS FIRST, street_type NULLS FIRST, community_area NULLS FIRST,
    created_hour NULLS FIRST, created_day_of_week NULLS FIRST, created_month NULLS FIRST, latitude NULLS FIRST,
    longitude NULLS FIRST) AS rn
  FROM u
)
SELECT sr_number, extract_id, sr_type, sr_short_code, owner_department, status, origin, created_date, last_modified_date,
       closed_date, street_address, street_direction, street_name, street_type, community_area, created_hour,
       created_day_of_week, created_month, latitude, longitude
FROM r WHERE rn = 1
"""


# Reference SQL: the newest version of each request over the current extract (extract 0) and all later extracts.
NEWEST_VERSIONS_SQL = newest_versions_sql()

# Reference SQL: the periods of every request in which status and closed date stayed the same.
REQUEST_VERSION_HISTORY_SQL = f"""
WITH v AS ({newest_versions_sql("sr_number, extract_id")}),
x AS (SELECT 0 AS extract_id, TIMESTAMP '2025-11-30 19:00:00' AS at UNION ALL SELECT extract_id, max(extracted_at) FROM request_updates GROUP BY 1),
l AS (SELECT *, row_number() OVER w AS i, lag(status) OVER w AS s, lag(closed_date) OVER w AS c FROM v WINDOW w AS (PARTITION BY sr_number ORDER BY extract_id)),
p AS (SELECT *, sum(CASE WHEN i = 1 OR status IS DISTINCT FROM s OR closed_date IS DISTINCT FROM c THEN 1 ELSE 0 END)
                OVER (PARTITION BY sr_number ORDER BY extract_id) AS version FROM l),
g AS (SELECT sr_number, version, min(extract_id) AS first_extract, max(extract_id) AS last_extract FROM p GROUP BY 1, 2)
SELECT g.sr_number, g.version, v.status, v.closed_date, g.first_extract, g.last_extract, x.at AS valid_from,
       lead(x.at) OVER (PARTITION BY g.sr_number ORDER BY g.version) AS valid_to
FROM g JOIN v ON v.sr_number = g.sr_number AND v.extract_id = g.first_extract JOIN x ON x.extract_id = g.first_extract
"""

# Reference SQL: the state at every extract worked out anew from all versions up to it.
OPEN_BACKLOG_TREND_SQL = f"""
WITH v AS ({newest_versions_sql("sr_number, extract_id")}),
x AS (SELECT 0 AS extract_id, TIMESTAMP '2025-11-30 19:00:00' AS at UNION ALL SELECT extract_id, max(extracted_at) FROM request_updates GROUP BY 1),
s AS (SELECT x.extract_id AS at_extract, v.*, row_number() OVER (PARTITION BY x.extract_id, v.sr_number ORDER BY v.extract_id DESC) AS newest
      FROM x JOIN v ON v.extract_id <= x.extract_id),
a AS (SELECT area_number, min(side) AS side FROM area_population GROUP BY 1),
o AS (SELECT s.at_extract, a.side, count(*) AS n, count(*) FILTER (WHERE s.extract_id < s.at_extract) AS carried
      FROM s LEFT JOIN a ON a.area_number = s.community_area WHERE newest = 1 AND status = 'Open' GROUP BY 1, 2),
d AS (SELECT x.*, side FROM x, (SELECT DISTINCT side FROM area_population UNION ALL SELECT NULL))
SELECT d.extract_id, d.at AS extracted_at, d.side, coalesce(o.n, 0) AS open_requests, coalesce(o.carried, 0) AS carried_over,
       coalesce(o.n, 0) - lag(coalesce(o.n, 0)) OVER (PARTITION BY d.side ORDER BY d.extract_id) AS change
FROM d LEFT JOIN o ON o.at_extract = d.extract_id AND o.side IS NOT DISTINCT FROM d.side
"""

# Reference SQL: workload per department and month from the newest state of every request.
DEPARTMENT_WORKLOAD_SQL = f"""
WITH n AS ({NEWEST_VERSIONS_SQL})
SELECT owner_department, CAST(date_trunc('month', created_date) AS DATE) AS month_start, count(*) AS requests,
       count(*) FILTER (WHERE status = 'Completed') AS completed, count(*) FILTER (WHERE status = 'Open') AS open
FROM n GROUP BY 1, 2
"""

# Reference SQL: per type, requests seen in two or more extracts and those reopened between consecutive ones.
STATUS_REVERSALS_SQL = f"""
WITH v AS ({newest_versions_sql("sr_number, extract_id")}),
s AS (SELECT *, lag(status) OVER (PARTITION BY sr_number ORDER BY extract_id) AS prev FROM v),
p AS (SELECT sr_number, count(*) AS n, arg_max_null(sr_type, extract_id) AS sr_type,
             bool_or(coalesce(prev = 'Completed' AND status = 'Open', false)) AS reopened
      FROM s GROUP BY 1)
SELECT sr_type, count(*) FILTER (WHERE n >= 2) AS tracked_requests, count(*) FILTER (WHERE reopened) AS reopened_requests,
       CASE WHEN count(*) FILTER (WHERE n >= 2) > 0
            THEN count(*) FILTER (WHERE reopened) / count(*) FILTER (WHERE n >= 2) END AS reopen_share
FROM p GROUP BY 1
"""
