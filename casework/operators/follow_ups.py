"""Issues reported again after their request was closed.

Requests at one point with the same type and second count as one event, so a
busy point has at most one event for each second. For every closing and every
nearby point, running counts over the events of one period say how many came
after it; requests are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import wall_clock_micros
from casework.streaming.extracts import NEWEST_VERSIONS_SQL

_DAY = 86_400_000_000
#: Width of a cell of the grid that finds nearby points, in multiples of the reach.
CELL_REACHES = 4


def cell(place: str | Column, reach: float) -> Column:
    return F.floor((F.col(place) if isinstance(place, str) else place) / (reach * CELL_REACHES)).cast("long")


def cells_within(place: str, reach: float) -> Column:
    """All cells with places at most ``reach`` away: one or two, since cells are wide against it. The margin covers rounding."""
    return F.sequence(cell(F.col(place) - reach * 1.01, reach), cell(F.col(place) + reach * 1.01, reach))


def reported_again(requests: DataFrame, within_days: int = 30, reach: float = 0.0005) -> DataFrame:
    """Completed requests with follow-ups: requests of their type created within ``within_days`` after closing.

    ``requests`` has one row per ``sr_number``. Each coordinate of a follow-up is at most ``reach`` away. The first follow-up is the
    one created first, ties to the smallest request id. Requests without type or coordinates neither have nor are follow-ups.
    """
    span = within_days * _DAY
    located = requests.where("sr_type IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND latitude IS NOT NULL AND longitude IS NOT NULL")
    finished = located.where("status = 'Completed' AND closed_date >= created_date").select(
        "sr_number", "sr_type", "closed_date", "latitude", "longitude", wall_clock_micros("closed_date").alias("closed")
    )
    created = wall_clock_micros("created_date")
    events = located.groupBy(
        "sr_type", F.col("latitude").alias("y"), F.col("longitude").alias("x"), created.alias("at")
    ).agg(F.count("*").alias("n"), F.min("sr_number").alias("sr_number"))
    period = F.floor(F.col("at") / span).alias("period")
    points = events.select("sr_type", "y", "x", period).distinct().select("*", cell("y", reach).alias("row"), cell("x", reach).alias("column"))

    # Follow-ups of a closing lie in its period, after it, or in the next one, up to the same offset.
    asked = finished.select("sr_type", "latitude", "longitude", "closed").distinct()
    asked = asked.select("*", F.explode(cells_within("latitude", reach)).alias("row")).select("*", F.explode(cells_within("longitude", reach)).alias("column")).select("*", F.inline(F.array(
        F.struct(F.lit(False).alias("until"), F.col("closed").alias("at"), F.floor(F.col("closed") / span).alias("period")),
        F.struct(F.lit(True).alias("until"), (F.col("closed") + span).alias("at"), (F.floor(F.col("closed") / span) + 1).alias("period")),
    )))
    near = asked.join(points, ["sr_type", "row", "column", "period"]).where(
        (F.abs(F.col("latitude") - F.col("y")) <= reach) & (F.abs(F.col("longitude") - F.col("x")) <= reach)
    )
    told = events.select("sr_type", "y", "x", "at", period, "n", F.struct("at", "sr_number").alias("first"))
    line = near.select("sr_type", "y", "x", "at", "period", "until", "latitude", "longitude", "closed").unionByName(told, allowMissingColumns=True)
    place = Window.partitionBy("sr_type", "y", "x", "period")
    before, after = place.orderBy("at"), place.orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    either = lambda value: F.when(F.col("until"), value.over(before)).otherwise(value.over(after))
    answers = line.select("*", either(F.sum("n")).alias("found"), either(F.min("first")).alias("earliest")).where("until IS NOT NULL AND found > 0")
    per_closing = answers.groupBy("sr_type", "latitude", "longitude", "closed").agg(F.sum("found").alias("follow_ups"), F.min("earliest").alias("next"))
    return finished.join(per_closing, ["sr_type", "latitude", "longitude", "closed"]).select(
        "sr_number", "sr_type", "closed_date", "follow_ups", F.col("next.sr_number").alias("first_follow_up"),
        F.floor((F.col("next.at") - F.col("closed")) / _DAY).cast("long").alias("days_to_first"),
    )


# Reference SQL: every completed request against every later one of its type.
REPORTED_AGAIN_SQL = f"""
WITH s AS (SELECT * FROM ({NEWEST_VERSIONS_SQL}) WHERE NOT isnan(latitude) AND NOT isnan(longitude))
SELECT a.sr_number, a.sr_type, a.closed_date, count(*) AS follow_ups, min({{'at': b.created_date, 'sr': b.sr_number}}).sr AS first_follow_up,
       CAST(floor(epoch(min(b.created_date) - a.closed_date) / 86400) AS BIGINT) AS days_to_first
FROM s a JOIN s b ON b.sr_type = a.sr_type AND abs(a.latitude - b.latitude) <= 0.0005 AND abs(a.longitude - b.longitude) <= 0.0005
  AND b.created_date > a.closed_date AND b.created_date <= a.closed_date + INTERVAL 720 HOUR AND b.sr_number <> a.sr_number
WHERE a.status = 'Completed' AND a.closed_date >= a.created_date GROUP BY 1, 2, 3
"""
