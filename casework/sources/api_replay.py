"""Replaying recorded responses of the paged request API as Spark jobs.

Each query of the API covers a half-open slice of created time and is read in
pages of ``page_limit`` records at offsets 0, limit, 2·limit, …  A page is
retried only after a timeout, at most five attempts; an error, a fifth
timeout, a missing page or a body that is not a JSON array of objects fails
the whole query, which then adds no rows.  A query completes at its first
empty page.

The replay never loops over pages on the driver: page outcomes are decided by
an aggregation per (query, offset), query outcomes by an aggregation per
query, and the records of completed queries are parsed from the page bodies
with ``from_json`` + ``explode`` on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.schemas import REQUEST_FIELDS
from casework.session import run_folder, work_root

MAX_ATTEMPTS = 5
RECORDS_TYPE = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def parse_records(body) -> F.Column:
    """A body as an array of string maps; null when it is not a JSON array of objects.

    Parsed as the only element of an outer array, so that text after the array or a null record makes it null.
    """
    c = F.col(body) if isinstance(body, str) else body
    outer = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(RECORDS_TYPE))
    sound = (F.size(outer) == 1) & ~F.exists(F.get(outer, F.lit(0)), lambda record: record.isNull())
    return F.when(sound, F.get(outer, F.lit(0)))


def record_columns(record) -> list[F.Column]:
    """The 19 request columns from a string map: text unchanged, other types parsed, bad values null."""
    rec = F.col(record) if isinstance(record, str) else record
    cols = []
    for name, dtype in REQUEST_FIELDS:
        raw = rec.getItem(name)
        value = raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)
        cols.append(value.alias(name))
    return cols


def _pages(api_pages: DataFrame) -> DataFrame:
    """Per (query, offset): the deciding attempt and the page's state."""
    ok = F.col("outcome") == "ok"
    rows = api_pages.select(
        "query_id", "page_offset", "page_limit", "attempt", "outcome",
        F.when(ok, F.size(parse_records("body"))).alias("n"),  # only ok bodies are parsed
    )
    decisive = F.col("outcome").isin("ok", "error")
    pages = rows.groupBy("query_id", "page_offset").agg(
        F.min("page_limit").alias("page_limit"),
        F.min(F.when(decisive, F.struct("attempt", "outcome", "n"))).alias("_d"),
    )
    d = F.col("_d")
    state = (
        F.when(d.isNull() | (d["attempt"] > MAX_ATTEMPTS), F.lit("failed"))
        .when(d["outcome"] == "error", F.lit("failed"))
        .when(d["n"].isNull() | (d["n"] < 0), F.lit("failed"))  # not a JSON array of objects
        .when(d["n"] == 0, F.lit("empty"))
        .otherwise(F.lit("rows"))
    )
    return pages.select(
        "query_id", "page_offset", "page_limit",
        (F.col("page_offset") / F.col("page_limit")).cast("long").alias("page_index"),
        (F.col("page_offset") % F.col("page_limit") == 0).alias("aligned"),
        d["attempt"].alias("decided_at"),
        state.alias("state"),
    )


def extract_outcomes(api_pages: DataFrame) -> DataFrame:
    """Per query: ``completed``, ``end_index`` (its empty page) and, when failed, ``stop_offset``.

    The replay walks page indexes 0, 1, 2, … and stops at the first page that
    is missing or does not hold rows; the query completes only if that page is
    an empty array.
    """
    pages = _pages(api_pages).where(F.col("aligned"))
    present = pages.select("query_id", "page_index")
    # Smallest missing index: 0 if absent, else the first i + 1 that is absent after a present i.
    following = present.select("query_id", (F.col("page_index") - 1).alias("page_index"), F.lit(True).alias("_next"))
    holes = (
        present.join(following, ["query_id", "page_index"], "left")
        .where(F.col("_next").isNull())
        .groupBy("query_id")
        .agg(F.min(F.col("page_index") + 1).alias("_after_last"))
    )
    per = pages.groupBy("query_id").agg(
        F.min("page_limit").alias("page_limit"),
        F.min("page_index").alias("_min_index"),
        F.min(F.when(F.col("state") != "rows", F.struct("page_index", "state"))).alias("_stop"),
    )
    out = per.join(holes, "query_id", "left")
    first_hole = F.when(F.col("_min_index") > 0, F.lit(0).cast("long")).otherwise(F.col("_after_last"))
    stop_index = F.least(F.col("_stop.page_index"), first_hole)
    completed = (
        F.col("_stop").isNotNull() & (F.col("_stop.page_index") < first_hole) & (F.col("_stop.state") == "empty")
    )
    return out.select(
        "query_id",
        completed.alias("completed"),
        F.col("_stop.page_index").alias("end_index"),
        F.when(completed, F.lit(None).cast("long")).otherwise(stop_index * F.col("page_limit")).alias("stop_offset"),
    )


def replay_extract(api_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of the completed queries (19 columns) and the failed queries with their stop offsets.

    The pages to read are decided first from page metadata (one small row per
    page), and that decision is checkpointed, so every body is parsed once to
    decide and once more only if its page is read.  The page list is
    broadcast when its size allows.
    """
    work_root(api_pages.sparkSession)
    outcomes = extract_outcomes(api_pages).checkpoint()
    done = outcomes.where(F.col("completed")).select("query_id", "end_index")
    deciding = (
        api_pages.where(F.col("outcome").isin("ok", "error"))
        .groupBy("query_id", "page_offset")
        .agg(F.min("attempt").alias("attempt"), F.min("page_limit").alias("page_limit"))
    )
    keep = (
        deciding.join(done, "query_id")
        .where(
            (F.col("page_offset") % F.col("page_limit") == 0)
            & ((F.col("page_offset") / F.col("page_limit")).cast("long") < F.col("end_index"))
        )
        .select("query_id", "page_offset", "attempt")
    )
    # A written table has a known size: Spark broadcasts this narrow list and leaves the page bodies in place.
    path = run_folder(api_pages.sparkSession, "pages-to-keep")
    keep.write.parquet(path)
    keep = api_pages.sparkSession.read.schema(keep.schema).parquet(path)
    pages = api_pages.where(F.col("outcome") == "ok").join(
        keep, ["query_id", "page_offset", "attempt"], "left_semi"
    )
    records = pages.select(F.explode(parse_records("body")).alias("r")).select(*record_columns("r"))
    failures = outcomes.where(~F.col("completed")).select("query_id", "stop_offset")
    return records, failures


def api_page_audit(api_pages: DataFrame) -> DataFrame:
    """Per query: pages by outcome, records in ok bodies, completion, last offset and request times."""
    n_records = F.coalesce(F.size(parse_records("body")), F.lit(-1))
    per = api_pages.groupBy("query_id").agg(
        F.count_if(F.col("outcome") == "ok").alias("pages_ok"),
        F.count_if(F.col("outcome") == "timeout").alias("timeouts"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.sum(F.when((F.col("outcome") == "ok") & (n_records > 0), n_records).otherwise(0)).cast("long").alias("records"),
        F.max("page_offset").alias("stop_offset"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )
    done = extract_outcomes(api_pages).select("query_id", "completed")
    return per.join(done, "query_id", "left").select(
        "query_id", "pages_ok", "timeouts", "errors", "records",
        F.coalesce("completed", F.lit(False)).alias("completed"),
        "stop_offset", "first_request", "last_request",
    )


# Reference SQL: the page decisions and query outcomes, shared by the audit and the replay.
OUTCOMES_SQL = """
p AS (
  SELECT *, CASE WHEN outcome = 'ok' AND json_valid(body) AND json_type(body) = 'ARRAY'
                  AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
             THEN json_array_length(body) END AS n
  FROM api_pages
),
dec AS (SELECT query_id, page_offset, min(attempt) AS att FROM p WHERE outcome IN ('ok', 'error') GROUP BY 1, 2),
pg AS (
  SELECT k.query_id, k.page_offset, k.lim, k.page_offset // k.lim AS idx,
         CASE WHEN d.att IS NULL OR d.att > 5 THEN 'failed' WHEN r.outcome = 'error' THEN 'failed'
              WHEN r.n IS NULL THEN 'failed' WHEN r.n = 0 THEN 'empty' ELSE 'rows' END AS state
  FROM (SELECT query_id, page_offset, min(page_limit) AS lim FROM p GROUP BY 1, 2) k
  LEFT JOIN dec d ON d.query_id = k.query_id AND d.page_offset = k.page_offset
  LEFT JOIN p r ON r.query_id = d.query_id AND r.page_offset = d.page_offset AND r.attempt = d.att
  WHERE k.page_offset % k.lim = 0
),
holes AS (
  SELECT a.query_id, min(a.idx + 1) AS after_last FROM pg a
  WHERE NOT EXISTS (SELECT 1 FROM pg b WHERE b.query_id = a.query_id AND b.idx = a.idx + 1) GROUP BY 1
),
q AS (
  SELECT g.query_id, min(g.lim) AS lim, min(g.idx) AS min_idx, min(g.idx) FILTER (WHERE g.state <> 'rows') AS stop_idx
  FROM pg g GROUP BY 1
),
outc AS (
  SELECT q.query_id, q.lim, q.stop_idx,
         CASE WHEN q.min_idx > 0 THEN 0 ELSE h.after_last END AS first_hole,
         (SELECT state FROM pg WHERE pg.query_id = q.query_id AND pg.idx = q.stop_idx) AS stop_state
  FROM q LEFT JOIN holes h USING (query_id)
),
done AS (
  SELECT query_id, stop_idx, lim,
         coalesce(stop_idx IS NOT NULL AND stop_idx < first_hole AND stop_state = 'empty', false) AS completed
  FROM outc
)
"""

API_PAGE_AUDIT_SQL = f"""
WITH {OUTCOMES_SQL}
SELECT a.query_id, count(*) FILTER (WHERE outcome = 'ok') AS pages_ok, count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
       count(*) FILTER (WHERE outcome = 'error') AS errors,
       CAST(coalesce(sum(n) FILTER (WHERE outcome = 'ok'), 0) AS BIGINT) AS records,
       coalesce(any_value(d.completed), false) AS completed, max(page_offset) AS stop_offset,
       min(requested_at) AS first_request, max(requested_at) AS last_request
FROM p a LEFT JOIN done d USING (query_id) GROUP BY a.query_id
"""

EXTRACT_REQUESTS_SQL = f"""
WITH {OUTCOMES_SQL},
rec AS (
  SELECT unnest(from_json(r.body, '["MAP(VARCHAR, VARCHAR)"]')) AS m
  FROM p r JOIN dec d ON d.query_id = r.query_id AND d.page_offset = r.page_offset AND d.att = r.attempt
  JOIN done x ON x.query_id = r.query_id
  WHERE x.completed AND r.outcome = 'ok' AND r.page_offset % x.lim = 0 AND r.page_offset // x.lim < x.stop_idx
)
SELECT m['sr_number'] AS sr_number, m['sr_type'] AS sr_type, m['sr_short_code'] AS sr_short_code,
       m['owner_department'] AS owner_department, m['status'] AS status, m['origin'] AS origin,
       TRY_CAST(m['created_date'] AS TIMESTAMP) AS created_date, TRY_CAST(m['last_modified_date'] AS TIMESTAMP) AS last_modified_date,
       TRY_CAST(m['closed_date'] AS TIMESTAMP) AS closed_date, m['street_address'] AS street_address,
       m['street_direction'] AS street_direction, m['street_name'] AS street_name, m['street_type'] AS street_type,
       TRY_CAST(m['community_area'] AS BIGINT) AS community_area, TRY_CAST(m['created_hour'] AS BIGINT) AS created_hour,
       TRY_CAST(m['created_day_of_week'] AS BIGINT) AS created_day_of_week, TRY_CAST(m['created_month'] AS BIGINT) AS created_month,
       TRY_CAST(m['latitude'] AS DOUBLE) AS latitude, TRY_CAST(m['longitude'] AS DOUBLE) AS longitude
FROM rec
"""
