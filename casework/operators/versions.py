"""The history of requests across extracts: their versions, the periods in which nothing changed, and the backlog over time.

Everything starts from one version per request and extract, so a request has at
most as many rows as there are extracts, however often the source repeats it.
Results depend on the set of versions alone, not on how or when extracts were added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.sources.tables import area_lookup

HISTORY_COLUMNS = ["sr_number", "version", "status", "closed_date", "first_extract", "last_extract", "valid_from", "valid_to"]


def version_history(versions: DataFrame, extracts: DataFrame) -> DataFrame:
    """One row per request and period in which its status and closed date stayed the same.

    ``versions`` has one row per ``sr_number, extract_id``, ``extracts`` one per ``extract_id, extracted_at``. Extracts without
    the request end no period; a state that returns starts a new one. The last period is open: ``valid_to`` is null.
    """
    request = Window.partitionBy("sr_number").orderBy("extract_id")
    state = F.struct("status", "closed_date")
    changed = ~state.eqNullSafe(F.lag(state).over(request))
    numbered = versions.select("sr_number", "extract_id", "status", "closed_date", changed.cast("long").alias("changed")).withColumn(
        "version", F.sum("changed").over(request)
    )
    # Both the grouping and the last window keep the rows where the first window put them.
    periods = numbered.groupBy("sr_number", "version").agg(
        F.min(F.struct("extract_id", "status", "closed_date")).alias("first"), F.max("extract_id").alias("last_extract")
    )
    following = F.lead("first.extract_id").over(Window.partitionBy("sr_number").orderBy("version"))
    # One row per extract; dealing the periods by extract would put nearly all of them into one task.
    at = lambda name: F.broadcast(extracts.select(F.col("extract_id").alias(f"_{name}"), F.col("extracted_at").alias(name)))
    dated = (
        periods.select("sr_number", "version", "first.*", "last_extract", following.alias("next_extract"))
        .join(at("valid_from"), F.col("extract_id") == F.col("_valid_from"))
        .join(at("valid_to"), F.col("next_extract") == F.col("_valid_to"), "left")
    )
    return dated.withColumnRenamed("extract_id", "first_extract").select(*HISTORY_COLUMNS)


def open_backlog_trend(versions: DataFrame, extracts: DataFrame, area_population: DataFrame) -> DataFrame:
    """Open requests per side at every extract, each request in its newest state known by then.

    A version adds its request to a side at its extract and takes it away at the request's next one, so
    running sums over these changes give every extract's state from one pass. All sides appear at every extract, and null for
    requests without one. ``carried_over`` counts open requests whose state is from an earlier extract.
    """
    following = F.lead("extract_id").over(Window.partitionBy("sr_number").orderBy("extract_id"))
    is_open = versions.select("sr_number", "extract_id", "community_area", "status", following.alias("next_extract")).where("status = 'Open'")
    changes = is_open.select("community_area", F.inline(F.array(
        F.struct("extract_id", F.lit(1).alias("step"), F.lit(1).alias("fresh")),
        F.struct(F.col("next_extract").alias("extract_id"), F.lit(-1).alias("step"), F.lit(0).alias("fresh")),
    ))).where("extract_id IS NOT NULL")
    by_area = changes.groupBy("extract_id", "community_area").agg(F.sum("step").alias("step"), F.sum("fresh").alias("fresh"))
    by_side = (
        by_area.join(area_lookup(area_population), F.col("community_area") == F.col("area_number"), "left")
        .groupBy("extract_id", "side").agg(F.sum("step").alias("step"), F.sum("fresh").alias("fresh"))
    )
    # A row for every extract and side, even without a change.
    known = area_population.select(F.collect_set("side")).scalar()
    sides = F.explode(F.concat(known, F.array(F.lit(None).cast("string"))))
    none = F.lit(0).cast("long")
    every = extracts.select("extract_id", sides.alias("side"), none.alias("step"), none.alias("fresh")).unionByName(by_side)
    totals = every.groupBy("extract_id", "side").agg(F.sum("step").alias("step"), F.sum("fresh").alias("fresh"))
    side = Window.partitionBy("side").orderBy("extract_id")
    counted = totals.withColumn("open_requests", F.sum("step").over(side))
    return counted.withColumn("change", F.col("open_requests") - F.lag("open_requests").over(side)).join(extracts, "extract_id").select(
        "extract_id", "extracted_at", "side", "open_requests", (F.col("open_requests") - F.col("fresh")).alias("carried_over"), "change"
    )
