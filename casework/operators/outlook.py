"""What to expect: how long requests stay open, and how many will come."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions import wall_clock_micros

#: Weeks needed before a forecast is made, and weeks of a year.
LEAST_WEEKS, YEAR_WEEKS = 60, 365.25 / 7


def time_to_close_curve(fact: DataFrame, as_of) -> DataFrame:
    """Per type and number of days, the share of requests still open after them (product-limit estimate).

    A request closed after its longest completion time; one that is only open counts as at risk up to its age on ``as_of``.
    Times are whole days, at least 0. One row for each number of days on which a request of the type closed.
    """
    done = F.when((F.col("status") == "Completed") & ~F.isnan("completion_days"), F.col("completion_days"))
    opened = F.when(F.col("status") == "Open", F.col("created_date"))
    requests = fact.groupBy("sr_number", "sr_type").agg(F.max(done).alias("done"), F.min(opened).alias("opened"))
    days = F.greatest(F.coalesce(F.floor("done"), F.datediff(F.lit(as_of), "opened").cast("long")), F.lit(0).cast("long"))
    counts = (
        requests.where("done IS NOT NULL OR opened IS NOT NULL").groupBy("sr_type", days.alias("days"))
        .agg(F.count("*").alias("ended"), F.count("done").alias("closed"))
    )
    later = Window.partitionBy("sr_type").orderBy(F.desc("days"))
    earlier = Window.partitionBy("sr_type").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("ended").over(later)).where("closed > 0")
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(earlier)
    return at_risk.select("sr_type", "days", "at_risk", "closed", share.alias("still_open_share"))


# Reference SQL: the same curve as of 2025-06-29, with its product as a self-join.
TIME_TO_CLOSE_CURVE_SQL = """
WITH r AS (
  SELECT sr_number, sr_type, max(completion_days) FILTER (WHERE status = 'Completed') AS done,
         min(created_date) FILTER (WHERE status = 'Open') AS opened
  FROM fact_history GROUP BY 1, 2
),
t AS (SELECT sr_type, done IS NOT NULL AS is_closed,
             greatest(coalesce(CAST(floor(done) AS BIGINT), date_diff('day', opened, DATE '2025-06-29')), 0) AS days
      FROM r WHERE done IS NOT NULL OR opened IS NOT NULL),
d AS (SELECT sr_type, days, count(*) AS closed FROM t WHERE is_closed GROUP BY 1, 2),
k AS (SELECT d.sr_type, d.days, d.closed, count(*) AS at_risk FROM d JOIN t ON t.sr_type = d.sr_type AND t.days >= d.days GROUP BY 1, 2, 3)
SELECT a.sr_type, a.days, a.at_risk, a.closed, product(1 - b.closed / b.at_risk) AS still_open_share
FROM k a JOIN k b ON b.sr_type = a.sr_type AND b.days <= a.days GROUP BY 1, 2, 3, 4
"""


def seasonal_weights(known: int, ahead: int, harmonics: int = 2) -> np.ndarray:
    """How much each of ``known`` weekly counts adds to the forecast of each of the ``ahead`` weeks after them.

    Least squares with a level and yearly waves. It is linear in the counts, so the weights depend on the number of weeks alone
    and serve all types.
    """

    def waves(weeks: np.ndarray) -> np.ndarray:
        angles = 2 * np.pi * np.outer(weeks, np.arange(1, harmonics + 1)) / YEAR_WEEKS
        return np.hstack([np.ones((len(weeks), 1)), np.cos(angles), np.sin(angles)])

    return waves(np.arange(known, known + ahead)) @ np.linalg.pinv(waves(np.arange(known)))


def volume_forecast(spark: SparkSession, fact: DataFrame, ahead: int = 8) -> DataFrame:
    """Weekly requests per type: forecasts of the last ``ahead`` complete weeks beside their actual numbers, and of those after.

    Weeks start on Monday and are complete if all their days lie within the fact's dates. Test weeks are forecast from the weeks before
    them only. Forecasts are never negative. With fewer than LEAST_WEEKS complete weeks there are no rows.
    """
    schema = "sr_type string, week_start date, actual bigint, forecast double"
    first_day, last_day = fact.agg(F.min("created_date"), F.max("created_date")).first()
    if first_day is None:
        return spark.createDataFrame([], schema)
    first = first_day + dt.timedelta(days=-first_day.weekday() % 7)
    weeks = ((last_day - first).days + 1) // 7
    if weeks < LEAST_WEEKS:
        return spark.createDataFrame([], schema)
    number = F.floor(F.datediff("created_date", F.lit(first)) / 7).cast("int").alias("week")
    inside = fact.where(F.col("created_date").between(F.lit(first), F.lit(first + dt.timedelta(days=7 * weeks - 1))))
    counts = inside.groupBy("sr_type", number).agg(F.countDistinct("sr_number").alias("n"))

    # One small row for each known week: its weights in the forecasts of both spans.
    tested = np.pad(seasonal_weights(weeks - ahead, ahead), ((0, 0), (0, ahead)))
    weights = np.vstack([tested, seasonal_weights(weeks, ahead)]).T
    table = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(weights)], "week int, weights array<double>")
    shares = counts.join(table, "week").select("sr_type", "week", "n", F.posexplode("weights").alias("place", "weight"))
    target = F.col("place") + weeks - ahead
    summed = shares.groupBy("sr_type", target.alias("target")).agg(
        F.sum(F.col("n") * F.col("weight")).alias("forecast"), F.sum(F.when(F.col("week") == target, F.col("n"))).alias("actual")
    )
    # Types without a request in a complete week are forecast as 0.
    every = fact.select("sr_type").distinct().select("sr_type", F.explode(F.sequence(F.lit(weeks - ahead), F.lit(weeks + ahead - 1))).alias("target"))
    known = F.when(F.col("target") < weeks, F.coalesce("actual", F.lit(0)))
    return every.join(summed, ["sr_type", "target"], "left").select(
        "sr_type", F.date_add(F.lit(first), F.col("target") * 7).alias("week_start"), known.cast("long").alias("actual"),
        F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0)).alias("forecast"),
    )


def completion_times(requests: DataFrame, since: dt.datetime, as_of: dt.datetime, least: int = 20) -> DataFrame:
    """Days from creation to closing: forecasts for completed requests created from ``since`` on (``test``) and for ``open`` ones.

    ``requests`` has one row per ``sr_number``. A type's closing times before ``since`` are kept as 199 percentiles. The forecast is their
    median; for an open request, the median of those beyond its age, or its age if there are none. Types with fewer than
    ``least`` such requests share the percentiles of all. Without any there are no rows.
    """
    micros = 86_400_000_000
    elapsed = lambda start, end: F.greatest((wall_clock_micros(end) - wall_clock_micros(start)) / micros, F.lit(0.0))
    known = (F.col("status") == "Completed") & F.col("closed_date").isNotNull()
    dated = requests.where(F.col("created_date").isNotNull())
    past = dated.where(known & (F.col("created_date") < F.lit(since)) & (F.col("closed_date") < F.lit(since)))
    closing = F.percentile_approx(elapsed("created_date", "closed_date"), [k / 200 for k in range(1, 200)], 10_000)
    # One row per type, and one for all together.
    usual = past.rollup("sr_type").agg(F.grouping("sr_type").alias("all"), F.count("*").alias("n"), closing.alias("times"))
    of_type = usual.where(f"all = 0 AND n >= {least}").select(F.col("sr_type").alias("_type"), F.col("times").alias("own"))
    of_all = usual.where("all = 1 AND n > 0").select("times").scalar()

    is_open = (F.col("status") == "Open") & F.col("closed_date").isNull()
    asked = dated.where(is_open | (known & (F.col("created_date") >= F.lit(since)))).select(
        "sr_number", "sr_type", F.when(is_open, "open").otherwise("test").alias("role"), elapsed("created_date", "closed_date").alias("days"),
        F.when(is_open, elapsed("created_date", F.lit(as_of))).alias("age"),
    )
    times = asked.join(of_type, F.col("sr_type").eqNullSafe(F.col("_type")), "left").select("*", F.coalesce("own", of_all).alias("times"))
    ahead = F.when(F.col("age").isNull(), F.col("times")).otherwise(F.filter("times", lambda t: t > F.col("age")))
    middle = F.get(ahead, F.floor(F.size(ahead) / 2).cast("int"))
    return times.where("times IS NOT NULL").select(
        "sr_number", "role", F.when(F.col("role") == "test", F.col("days")).alias("actual_days"), F.coalesce(middle, "age").alias("predicted_days")
    )
