"""Reports over the fact table.

A request filed under several categories has several fact rows, so every
volume here counts distinct ``sr_number`` values, never rows.  Distinct counts
plan as a two-step aggregation (deduplicate on the group plus id, then count),
so a group holding a large share of all requests is spread over many tasks
before its final count.  Dense series (every week, month or year, with zeros)
are generated per group from a bounded date range with ``explode(sequence)``,
never by crossing two tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import period_start, week_start
from casework.operators.dimensions import AREA_DIMENSION_SQL
from casework.sources.tables import area_lookup


def _as_date(value) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def with_side(fact: DataFrame, area_population: DataFrame) -> DataFrame:
    """Add ``side`` from the area table by area number; null when the area has none."""
    return fact.join(area_lookup(area_population), "area_number", "left")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys where null equals null; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _completed(fact: DataFrame) -> DataFrame:
    return fact.where((F.col("status") == "Completed") & F.col("completion_days").isNotNull())


def _year(col: str = "created_date") -> Column:
    return F.year(F.col(col)).cast("int")


def star_view(fact: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Fact rows with calendar attributes of their created date and the attributes of their area.

    Calendar columns are computed from the date itself (no join needed); the
    area dimension is reduced to one row per area before the join, so no fact
    row is lost or repeated.
    """
    d = F.col("created_date")
    dim = (
        area_dim.where(F.col("area_number").isNotNull())
        .groupBy("area_number")
        .agg(F.min(F.struct("side", "community_area", "population")).alias("_a"))
    )
    return fact.join(dim, "area_number", "left").select(
        *[F.col(c) for c in fact.columns],
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.year(d).cast("int").alias("year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        week_start(d, "monday").alias("week_start"),
        F.col("_a.side").alias("side"),
        F.col("_a.community_area").alias("community_area"),
        F.col("_a.population").alias("population"),
    )


# --- volume by group ---------------------------------------------------------
def unique_requests(fact: DataFrame, area_population: DataFrame) -> DataFrame:
    """Distinct requests and fact rows per (year, side)."""
    return (
        with_side(fact, area_population)
        .groupBy(_year().alias("year"), "side")
        .agg(F.countDistinct("sr_number").alias("unique_requests"), F.count(F.lit(1)).alias("fact_rows"))
    )


def category_breakdown(fact: DataFrame) -> DataFrame:
    """Rows and distinct requests per category → sub-category → type, with subtotals and a total."""
    gid = F.grouping_id("sr_category", "sr_subcategory", "sr_type")
    g = F.col("_gid")
    level = F.when(g == 0, 0).when(g == 1, 1).when(g == 3, 2).otherwise(3)
    return (
        fact.rollup("sr_category", "sr_subcategory", "sr_type")
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("sr_number").alias("unique_requests"), gid.alias("_gid"))
        .select(
            level.cast("int").alias("grouping_level"),
            "sr_category", "sr_subcategory", "sr_type", "fact_rows", "unique_requests",
        )
    )


def side_category_cube(fact: DataFrame, area_population: DataFrame) -> DataFrame:
    """Distinct requests for every (side, category), per side, per category and overall."""
    return (
        with_side(fact, area_population)
        .cube("side", "sr_category")
        .agg(
            F.countDistinct("sr_number").alias("unique_requests"),
            F.grouping("side").alias("_gs"),
            F.grouping("sr_category").alias("_gc"),
        )
        .select(
            "side", "sr_category",
            (F.col("_gs") == 1).alias("side_all"),
            (F.col("_gc") == 1).alias("category_all"),
            "unique_requests",
        )
    )


def volume_trend(fact: DataFrame) -> DataFrame:
    """Distinct requests per Monday week and category, every week of the span, zeros included."""
    weekly = fact.select("sr_number", "sr_category", week_start("created_date", "monday").alias("week_start"))
    lo = weekly.select(F.min("week_start")).scalar()
    hi = weekly.select(F.max("week_start")).scalar()
    counts = weekly.groupBy("week_start", "sr_category").agg(F.countDistinct("sr_number").alias("unique_requests"))
    grid = (
        fact.select("sr_category").distinct()
        .select("sr_category", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    )
    out = _null_safe_join(grid, counts, ["week_start", "sr_category"])
    return out.select(
        "week_start", "sr_category", F.coalesce(F.col("unique_requests"), F.lit(0)).cast("long").alias("unique_requests")
    )


def seasonality(fact: DataFrame) -> DataFrame:
    """Mean monthly distinct requests per category by month of year, over the complete months of the fact."""
    lo = fact.select(F.min("created_date")).scalar()
    hi = fact.select(F.max("created_date")).scalar()
    # Complete months: from the first month starting on or after lo to the last month ending on or before hi.
    first = F.when(F.dayofmonth(lo) == 1, lo).otherwise(F.add_months(F.trunc(lo, "month"), 1))
    last = F.add_months(F.trunc(F.date_add(hi, 1), "month"), -1)
    monthly = fact.select("sr_number", "sr_category", F.trunc("created_date", "month").alias("month_start"))
    counts = monthly.groupBy("month_start", "sr_category").agg(F.countDistinct("sr_number").alias("n"))
    grid = (
        fact.select("sr_category").distinct()
        .select("sr_category", F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))).alias("month_start"))
        .where(F.col("month_start") <= last)
    )
    dense = _null_safe_join(grid, counts, ["month_start", "sr_category"]).select(
        "month_start", "sr_category", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    return dense.groupBy(F.month("month_start").cast("int").alias("month"), "sr_category").agg(
        F.count(F.lit(1)).alias("months_counted"), F.avg("n").cast("double").alias("avg_monthly_requests")
    )


# --- geography ---------------------------------------------------------------
def geographic_ranking(fact: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Areas ranked by distinct requests, across the city and within their side (ties share a rank)."""
    counts = (
        fact.where(F.col("area_number").isNotNull())
        .groupBy("area_number")
        .agg(F.countDistinct("sr_number").alias("unique_requests"))
    )
    dim = area_dim.groupBy("area_number").agg(F.min(F.struct("side", "community_area")).alias("_d"))
    ranked = counts.join(dim, "area_number", "left").select(
        "area_number", F.col("_d.side").alias("side"), F.col("_d.community_area").alias("community_area"), "unique_requests"
    )
    # One row per area after aggregation, so these windows see at most one row per area.
    city = Window.orderBy(F.desc("unique_requests"))
    side = Window.partitionBy("side").orderBy(F.desc("unique_requests"))
    return ranked.select(
        "area_number", "side", "community_area", "unique_requests",
        F.rank().over(city).cast("int").alias("city_rank"),
        F.rank().over(side).cast("int").alias("side_rank"),
    )


def requests_per_capita(fact: DataFrame, area_population: DataFrame) -> DataFrame:
    """Distinct requests per thousand residents by side; population summed from the area table."""
    lookup = area_lookup(area_population)
    counts = (
        fact.join(lookup, "area_number", "inner")
        .groupBy("side")
        .agg(F.countDistinct("sr_number").alias("unique_requests"))
    )
    pop = area_population.groupBy("side").agg(F.sum("population").cast("long").alias("population"))
    out = pop.join(counts, "side", "left")
    n = F.coalesce(F.col("unique_requests"), F.lit(0)).cast("long")
    return out.select(
        "side",
        n.alias("unique_requests"),
        "population",
        F.when(F.col("population") != 0, F.try_divide(n * F.lit(1000.0), F.col("population").cast("double"))).alias("per_1000"),
    )


def per_capita_by_area(fact: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Distinct requests per thousand residents for every area of the area dimension."""
    counts = fact.groupBy("area_number").agg(F.countDistinct("sr_number").alias("unique_requests"))
    out = area_dim.join(counts, "area_number", "left")
    n = F.coalesce(F.col("unique_requests"), F.lit(0)).cast("long")
    return out.select(
        "area_number", "side", "community_area", "population",
        n.alias("unique_requests"),
        F.when(F.col("population") != 0, F.try_divide(n * F.lit(1000.0), F.col("population").cast("double"))).alias("per_1000"),
    )


def top_category_per_side(fact: DataFrame, area_population: DataFrame) -> DataFrame:
    """Most common category per side, then its most common sub-category there.

    Ties go to the smallest name by code point; a null name sorts last.  Both
    picks work on aggregated counts, so the fact is never joined back to them.
    """
    sided = fact.join(area_lookup(area_population), "area_number", "inner").where(
        F.col("side").isNotNull()
    )
    by_category = sided.groupBy("side", "sr_category").agg(F.countDistinct("sr_number").alias("n"))
    by_sub = sided.groupBy("side", "sr_category", "sr_subcategory").agg(F.countDistinct("sr_number").alias("n"))

    def top(counts: DataFrame, group: list[str], col: str) -> DataFrame:
        best = counts.groupBy(*group).agg(
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(col).isNull().alias("is_null"), F.col(col).alias("v"))).alias("_t")
        )
        return best.select(*group, F.col("_t.v").alias(col), (-F.col("_t.neg_n")).alias("n"))

    cats = top(by_category, ["side"], "sr_category").select(
        "side", F.col("sr_category").alias("top_category"), F.col("n").alias("category_requests")
    )
    subs_of_top = _null_safe_join(
        by_sub.withColumnRenamed("sr_category", "top_category"), cats.select("side", "top_category"),
        ["side", "top_category"], "inner",
    )
    subs = top(subs_of_top, ["side"], "sr_subcategory").select(
        "side", F.col("sr_subcategory").alias("top_subcategory"), F.col("n").alias("subcategory_requests")
    )
    return cats.join(subs, "side", "left").select(
        "side", "top_category", "category_requests", "top_subcategory", "subcategory_requests"
    )


# --- completion times ---------------------------------------------------------
def mean_days(column: str) -> Column:
    """Mean of durations kept in hundredths of a day, from a whole-number sum: equal groups give equal means in any row order."""
    return F.sum(F.round(F.col(column) * 100).cast("long")) / (100 * F.count(column))


def _request_durations(fact: DataFrame, keys: list[Column | str]) -> DataFrame:
    """One completion time per request and key: its largest when its rows disagree."""
    return _completed(fact).groupBy("sr_number", *keys).agg(F.max("completion_days").alias("completion_days"))


def avg_completion_time(fact: DataFrame, area_population: DataFrame) -> DataFrame:
    per_request = _request_durations(with_side(fact, area_population), ["side", "sr_type", _year().alias("year")])
    return per_request.groupBy("side", "sr_type", "year").agg(
        F.count(F.lit(1)).alias("completed_requests"), mean_days("completion_days").alias("avg_completion_days")
    )


def monthly_completion_time(fact: DataFrame) -> DataFrame:
    per_request = _request_durations(fact, ["sr_type", period_start("created_date", "month").alias("month_start")])
    return per_request.groupBy("sr_type", "month_start").agg(
        F.count(F.lit(1)).alias("completed_requests"), mean_days("completion_days").alias("avg_completion_days")
    )


def completion_time_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of completion days per type (a mergeable sketch per group)."""
    per_request = _request_durations(fact, ["sr_type"])
    q = F.percentile_approx("completion_days", [0.5, 0.9], accuracy)
    return per_request.groupBy("sr_type").agg(F.count(F.lit(1)).alias("completed_requests"), q.alias("_q")).select(
        "sr_type", "completed_requests", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")
    )


# --- change over time ---------------------------------------------------------
def year_over_year(fact: DataFrame) -> DataFrame:
    """Per type and year (every year of the span), volume and mean completion time against the year before."""
    typed = fact.where(F.col("sr_type").isNotNull())
    years = fact.select(_year().alias("y"))
    lo, hi = years.select(F.min("y")).scalar(), years.select(F.max("y")).scalar()
    vol = typed.groupBy("sr_type", _year().alias("year")).agg(F.countDistinct("sr_number").alias("unique_requests"))
    dur = (
        _request_durations(typed, ["sr_type", _year().alias("year")])
        .groupBy("sr_type", "year")
        .agg(mean_days("completion_days").alias("avg_completion_days"))
    )
    grid = (
        typed.select("sr_type").distinct()
        .select("sr_type", F.explode(F.sequence(lo, hi)).alias("year"))
        .withColumn("year", F.col("year").cast("int"))
    )
    dense = grid.join(vol, ["sr_type", "year"], "left").join(dur, ["sr_type", "year"], "left").select(
        "sr_type", "year", F.coalesce("unique_requests", F.lit(0)).cast("long").alias("unique_requests"), "avg_completion_days"
    )
    w = Window.partitionBy("sr_type").orderBy("year")
    prev_n = F.lag("unique_requests").over(w)
    prev_d = F.lag("avg_completion_days").over(w)
    out = dense.select("*", prev_n.alias("prev_unique_requests"), prev_d.alias("prev_avg_completion_days"))
    return out.select(
        "sr_type", "year", "unique_requests", "prev_unique_requests",
        F.when(F.col("prev_unique_requests") != 0, F.col("unique_requests") / F.col("prev_unique_requests")).alias("request_ratio"),
        "avg_completion_days", "prev_avg_completion_days",
        (F.col("avg_completion_days") - F.col("prev_avg_completion_days")).alias("completion_change"),
    )


def volume_spikes(fact: DataFrame, lookback: int = 3, factor: float = 2.0) -> DataFrame:
    """Months where a type's distinct volume exceeds ``factor`` × the mean of its preceding ``lookback`` months."""
    typed = fact.where(F.col("sr_type").isNotNull())
    months = fact.select(F.trunc("created_date", "month").alias("m"))
    lo, hi = months.select(F.min("m")).scalar(), months.select(F.max("m")).scalar()
    counts = typed.groupBy("sr_type", F.trunc("created_date", "month").alias("month_start")).agg(
        F.countDistinct("sr_number").alias("n")
    )
    grid = typed.select("sr_type").distinct().select(
        "sr_type", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    dense = grid.join(counts, ["sr_type", "month_start"], "left").select(
        "sr_type", "month_start", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    w = Window.partitionBy("sr_type").orderBy("month_start").rowsBetween(-lookback, -1)
    scored = dense.select(
        "*", F.avg("n").over(w).alias("baseline"), F.count(F.lit(1)).over(w).alias("_prior")
    )
    spikes = scored.where(
        (F.col("_prior") == lookback) & (F.col("baseline") > 0) & (F.col("n") > F.lit(factor) * F.col("baseline"))
    )
    return spikes.select(
        "sr_type", "month_start", F.col("n").alias("requests"), F.col("baseline").cast("double").alias("baseline"),
        (F.col("n") / F.col("baseline")).alias("ratio"),
    )


def contribution_share(fact: DataFrame, area_population: DataFrame) -> DataFrame:
    """Each side's share of a year's distinct requests, and its change from the year before."""
    per = unique_requests(fact, area_population).select("year", "side", "unique_requests")
    total = Window.partitionBy("year")
    prev = per.select((F.col("year") + 1).alias("year"), "side", F.col("unique_requests").alias("_prev"))
    out = _null_safe_join(per, prev, ["year", "side"])
    return out.select(
        "year", "side", "unique_requests",
        (F.col("unique_requests") / F.sum("unique_requests").over(total)).alias("share"),
        (F.col("unique_requests") - F.col("_prev")).cast("long").alias("change"),
    )


def change_drivers(fact: DataFrame, area_population: DataFrame) -> DataFrame:
    """Each side's part in a type's change of distinct requests from one year to the next."""
    typed = with_side(fact.where(F.col("sr_type").isNotNull()), area_population)
    years = fact.select(_year().alias("y"))
    lo, hi = years.select(F.min("y")).scalar(), years.select(F.max("y")).scalar()
    counts = typed.groupBy("sr_type", "side", _year().alias("year")).agg(F.countDistinct("sr_number").alias("n"))
    current = counts.select("sr_type", "side", "year", F.col("n").alias("cur"), F.lit(0).cast("long").alias("prev"))
    shifted = counts.select(
        "sr_type", "side", (F.col("year") + 1).alias("year"), F.lit(0).cast("long").alias("cur"), F.col("n").alias("prev")
    )
    both = (
        current.unionByName(shifted)
        .groupBy("sr_type", "side", "year")
        .agg(F.sum("cur").cast("long").alias("unique_requests"), F.sum("prev").cast("long").alias("prev_unique_requests"))
        .where((F.col("year") >= lo + 1) & (F.col("year") <= hi))
        .withColumn("change", (F.col("unique_requests") - F.col("prev_unique_requests")).cast("long"))
    )
    total = F.sum("change").over(Window.partitionBy("sr_type", "year"))
    return both.select(
        "sr_type", F.col("year").cast("int").alias("year"), "side", "unique_requests", "prev_unique_requests", "change",
        F.when(total != 0, F.col("change") / total).alias("share_of_change"),
    )


def year_to_date_comparison(fact: DataFrame, as_of) -> DataFrame:
    """Distinct requests per category from January 1 to ``as_of`` against the same span a year earlier."""
    as_of = _as_date(as_of)
    cur_lo = _dt.date(as_of.year, 1, 1)
    prior_hi = as_of.replace(year=as_of.year - 1) if not (as_of.month == 2 and as_of.day == 29) else _dt.date(as_of.year - 1, 2, 28)
    prior_lo = _dt.date(as_of.year - 1, 1, 1)
    d = F.col("created_date")
    in_cur = d.between(F.lit(cur_lo), F.lit(as_of))
    in_prior = d.between(F.lit(prior_lo), F.lit(prior_hi))
    out = (
        fact.where(in_cur | in_prior)
        .groupBy("sr_category")
        .agg(
            F.countDistinct(F.when(in_cur, F.col("sr_number"))).alias("ytd_requests"),
            F.countDistinct(F.when(in_prior, F.col("sr_number"))).alias("prior_ytd_requests"),
        )
    )
    return out.where((F.col("ytd_requests") > 0) | (F.col("prior_ytd_requests") > 0)).select(
        "sr_category", "ytd_requests", "prior_ytd_requests",
        F.when(F.col("prior_ytd_requests") != 0, F.col("ytd_requests") / F.col("prior_ytd_requests")).alias("ratio"),
    )


def approx_unique_requests(fact: DataFrame, area_population: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct requests per (month, side) with a mergeable HyperLogLog sketch per group.

    With ``lg_config_k`` = 16 the relative standard error is about 0.4%; small
    groups are counted exactly.  Sketches start small and grow with their
    group, so partial aggregation ships little per group and task.
    """
    sketch = F.hll_sketch_agg("sr_number", lg_config_k)
    return (
        with_side(fact, area_population)
        .groupBy(F.trunc("created_date", "month").alias("month_start"), "side")
        .agg(F.hll_sketch_estimate(sketch).cast("long").alias("approx_requests"))
    )


# --- backlog and fan-out -------------------------------------------------------
def open_backlog(fact: DataFrame, area_population: DataFrame, as_of) -> DataFrame:
    """Open requests per side and category on ``as_of``, by age band, with ages recomputed."""
    as_of = _as_date(as_of)
    per_request = (
        with_side(fact.where(F.col("status") == "Open"), area_population)
        .groupBy("sr_number", "side", "sr_category")
        .agg(F.min("created_date").alias("created_date"))
        .withColumn("age", F.datediff(F.lit(as_of), F.col("created_date")))
    )
    age = F.col("age")
    return per_request.groupBy("side", "sr_category").agg(
        F.count(F.lit(1)).alias("open_requests"),
        F.count_if(age <= 7).alias("age_0_7"),
        F.count_if(age.between(8, 30)).alias("age_8_30"),
        F.count_if(age.between(31, 90)).alias("age_31_90"),
        F.count_if(age > 90).alias("age_over_90"),
        F.min("created_date").alias("oldest_created"),
    )


def multi_category_share(fact: DataFrame) -> DataFrame:
    """Per type: rows, distinct requests, distinct category lines, and requests under several lines."""
    pair = F.struct("sr_category", "sr_subcategory")
    per_request = fact.groupBy("sr_type", "sr_number").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(pair).alias("pairs")
    )
    per_type = per_request.groupBy("sr_type").agg(
        F.sum("rows").cast("long").alias("fact_rows"),
        F.count(F.lit(1)).alias("unique_requests"),
        F.count_if(F.col("pairs") > 1).alias("multi_requests"),
    )
    cats = fact.groupBy("sr_type").agg(F.countDistinct(pair).alias("categories"))
    return _null_safe_join(per_type, cats, ["sr_type"]).select(
        "sr_type", "fact_rows", "unique_requests", "categories",
        (F.col("fact_rows") - F.col("unique_requests")).alias("extra_rows"), "multi_requests",
    )


def completion_sla_share(fact: DataFrame, thresholds: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per type and year, completed requests and the share closed within each threshold of days.

    One value per request (its largest when its rows disagree); a negative
    duration counts as within every threshold.
    """
    per_request = _request_durations(fact, ["sr_type", _year().alias("year")])
    n = F.count(F.lit(1))
    shares = [
        (F.count_if(F.col("completion_days") <= F.lit(float(t))) / n).alias(f"within_{t}_days") for t in thresholds
    ]
    return per_request.groupBy("sr_type", "year").agg(n.alias("completed_requests"), *shares)


def area_completion_ranking(fact: DataFrame, area_dim: DataFrame) -> DataFrame:
    """Areas ranked within their side by mean completion days, slowest first (ties share a rank).

    One value per (request, area), its largest when the request's rows disagree.
    """
    per_request = _request_durations(fact.where(F.col("area_number").isNotNull()), ["area_number"])
    per_area = per_request.groupBy("area_number").agg(
        F.count(F.lit(1)).alias("completed_requests"), mean_days("completion_days").alias("avg_completion_days")
    )
    dim = area_dim.groupBy("area_number").agg(F.min(F.struct("side", "community_area")).alias("_d"))
    out = per_area.join(dim, "area_number", "left").select(
        "area_number", F.col("_d.side").alias("side"), F.col("_d.community_area").alias("community_area"),
        "completed_requests", "avg_completion_days",
    )
    # One row per area after aggregation, so the window sees at most one row per area.
    w = Window.partitionBy("side").orderBy(F.desc("avg_completion_days"))
    return out.withColumn("side_rank", F.rank().over(w).cast("int"))


# --- reference SQL (DuckDB over the stored tables) ------------------------------
_SIDE_JOIN = "LEFT JOIN (SELECT area_number, min(side) AS side FROM area_population GROUP BY 1) p ON p.area_number = f.area_number"

UNIQUE_REQUESTS_SQL = f"""
SELECT CAST(year(f.created_date) AS INTEGER) AS year, p.side, count(DISTINCT f.sr_number) AS unique_requests,
       count(*) AS fact_rows
FROM fact_history f {_SIDE_JOIN} GROUP BY 1, 2
"""

CATEGORY_BREAKDOWN_SQL = """
SELECT CAST(CASE grouping(sr_category, sr_subcategory, sr_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS grouping_level,
       sr_category, sr_subcategory, sr_type, count(*) AS fact_rows, count(DISTINCT sr_number) AS unique_requests
FROM fact_history GROUP BY ROLLUP (sr_category, sr_subcategory, sr_type)
"""

SIDE_CATEGORY_CUBE_SQL = f"""
SELECT p.side, f.sr_category, grouping(p.side) = 1 AS side_all, grouping(f.sr_category) = 1 AS category_all,
       count(DISTINCT f.sr_number) AS unique_requests
FROM fact_history f {_SIDE_JOIN} GROUP BY CUBE (p.side, f.sr_category)
"""

VOLUME_TREND_SQL = """
WITH w AS (SELECT sr_number, sr_category, CAST(date_trunc('week', created_date) AS DATE) AS week_start FROM fact_history),
weeks AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM w),
cats AS (SELECT DISTINCT sr_category FROM w),
c AS (SELECT week_start, sr_category, count(DISTINCT sr_number) AS n FROM w GROUP BY 1, 2)
SELECT g.week_start, g.sr_category, CAST(coalesce(c.n, 0) AS BIGINT) AS unique_requests
FROM (SELECT * FROM weeks, cats) g
LEFT JOIN c ON c.week_start = g.week_start AND c.sr_category IS NOT DISTINCT FROM g.sr_category
"""

SEASONALITY_SQL = """
WITH b AS (SELECT min(created_date) AS lo, max(created_date) AS hi FROM fact_history),
m AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE),
                                         INTERVAL 1 MONTH)) AS DATE) AS month_start FROM b),
full_months AS (SELECT month_start FROM m, b
                WHERE month_start >= b.lo AND CAST(month_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) <= b.hi),
cats AS (SELECT DISTINCT sr_category FROM fact_history),
c AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS month_start, sr_category, count(DISTINCT sr_number) AS n
      FROM fact_history GROUP BY 1, 2),
g AS (SELECT fm.month_start, cats.sr_category, coalesce(c.n, 0) AS n
      FROM full_months fm CROSS JOIN cats
      LEFT JOIN c ON c.month_start = fm.month_start AND c.sr_category IS NOT DISTINCT FROM cats.sr_category)
SELECT CAST(month(month_start) AS INTEGER) AS month, sr_category, count(*) AS months_counted,
       CAST(avg(n) AS DOUBLE) AS avg_monthly_requests
FROM g GROUP BY 1, 2
"""

AVG_COMPLETION_TIME_SQL = f"""
WITH r AS (
  SELECT f.sr_number, p.side, f.sr_type, CAST(year(f.created_date) AS INTEGER) AS year, max(f.completion_days) AS d
  FROM fact_history f {_SIDE_JOIN}
  WHERE f.status = 'Completed' AND f.completion_days IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT side, sr_type, year, count(*) AS completed_requests, avg(d) AS avg_completion_days FROM r GROUP BY 1, 2, 3
"""

MONTHLY_COMPLETION_TIME_SQL = """
WITH r AS (
  SELECT sr_number, sr_type, CAST(date_trunc('month', created_date) AS DATE) AS month_start, max(completion_days) AS d
  FROM fact_history WHERE status = 'Completed' AND completion_days IS NOT NULL GROUP BY 1, 2, 3
)
SELECT sr_type, month_start, count(*) AS completed_requests, avg(d) AS avg_completion_days FROM r GROUP BY 1, 2
"""

REQUESTS_PER_CAPITA_SQL = """
WITH a AS (SELECT area_number, min(side) AS side FROM area_population GROUP BY 1),
c AS (SELECT a.side, count(DISTINCT f.sr_number) AS n FROM fact_history f JOIN a ON a.area_number = f.area_number GROUP BY 1),
p AS (SELECT side, CAST(sum(population) AS BIGINT) AS population FROM area_population GROUP BY 1)
SELECT p.side, CAST(coalesce(c.n, 0) AS BIGINT) AS unique_requests, p.population,
       CASE WHEN p.population = 0 THEN NULL ELSE coalesce(c.n, 0) * 1000.0 / p.population END AS per_1000
FROM p LEFT JOIN c ON c.side = p.side
"""

YEAR_OVER_YEAR_SQL = """
WITH t AS (SELECT * FROM fact_history WHERE sr_type IS NOT NULL),
y AS (SELECT unnest(generate_series(min(year(created_date)), max(year(created_date)))) AS year FROM fact_history),
g AS (SELECT DISTINCT t.sr_type, CAST(y.year AS INTEGER) AS year FROM t, y),
v AS (SELECT sr_type, CAST(year(created_date) AS INTEGER) AS year, count(DISTINCT sr_number) AS n FROM t GROUP BY 1, 2),
r AS (SELECT sr_number, sr_type, CAST(year(created_date) AS INTEGER) AS year, max(completion_days) AS d
      FROM t WHERE status = 'Completed' AND completion_days IS NOT NULL GROUP BY 1, 2, 3),
a AS (SELECT sr_type, year, avg(d) AS avg_d FROM r GROUP BY 1, 2),
d AS (SELECT g.sr_type, g.year, CAST(coalesce(v.n, 0) AS BIGINT) AS unique_requests, a.avg_d AS avg_completion_days
      FROM g LEFT JOIN v USING (sr_type, year) LEFT JOIN a USING (sr_type, year)),
l AS (SELECT *, lag(unique_requests) OVER (PARTITION BY sr_type ORDER BY year) AS prev_unique_requests,
             lag(avg_completion_days) OVER (PARTITION BY sr_type ORDER BY year) AS prev_avg_completion_days FROM d)
SELECT sr_type, year, unique_requests, prev_unique_requests,
       CASE WHEN prev_unique_requests = 0 THEN NULL ELSE unique_requests / prev_unique_requests END AS request_ratio,
       avg_completion_days, prev_avg_completion_days, avg_completion_days - prev_avg_completion_days AS completion_change
FROM l
"""

VOLUME_SPIKES_SQL = """
WITH t AS (SELECT * FROM fact_history WHERE sr_type IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(min(date_trunc('month', created_date)), max(date_trunc('month', created_date)),
                                        INTERVAL 1 MONTH)) AS DATE) AS month_start FROM fact_history),
g AS (SELECT DISTINCT t.sr_type, m.month_start FROM t, m),
c AS (SELECT sr_type, CAST(date_trunc('month', created_date) AS DATE) AS month_start, count(DISTINCT sr_number) AS n
      FROM t GROUP BY 1, 2),
d AS (SELECT g.sr_type, g.month_start, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (sr_type, month_start)),
s AS (SELECT *, avg(n) OVER w AS baseline, count(*) OVER w AS prior
      FROM d WINDOW w AS (PARTITION BY sr_type ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT sr_type, month_start, CAST(n AS BIGINT) AS requests, CAST(baseline AS DOUBLE) AS baseline, n / baseline AS ratio
FROM s WHERE prior = 3 AND baseline > 0 AND n > 2.0 * baseline
"""

CONTRIBUTION_SHARE_SQL = f"""
WITH u AS (SELECT CAST(year(f.created_date) AS INTEGER) AS year, p.side, count(DISTINCT f.sr_number) AS unique_requests
           FROM fact_history f {_SIDE_JOIN} GROUP BY 1, 2)
SELECT a.year, a.side, a.unique_requests, a.unique_requests / sum(a.unique_requests) OVER (PARTITION BY a.year) AS share,
       CAST(a.unique_requests - b.unique_requests AS BIGINT) AS change
FROM u a LEFT JOIN u b ON b.year = a.year - 1 AND b.side IS NOT DISTINCT FROM a.side
"""

CHANGE_DRIVERS_SQL = f"""
WITH c AS (SELECT f.sr_type, p.side, CAST(year(f.created_date) AS INTEGER) AS year, count(DISTINCT f.sr_number) AS n
           FROM fact_history f {_SIDE_JOIN} WHERE f.sr_type IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT min(year(created_date)) AS lo, max(year(created_date)) AS hi FROM fact_history),
k AS (SELECT sr_type, side, year FROM c UNION SELECT sr_type, side, year + 1 FROM c),
j AS (SELECT k.sr_type, k.side, k.year, CAST(coalesce(cur.n, 0) AS BIGINT) AS unique_requests,
             CAST(coalesce(prv.n, 0) AS BIGINT) AS prev_unique_requests
      FROM k LEFT JOIN c cur ON cur.sr_type = k.sr_type AND cur.side IS NOT DISTINCT FROM k.side AND cur.year = k.year
             LEFT JOIN c prv ON prv.sr_type = k.sr_type AND prv.side IS NOT DISTINCT FROM k.side AND prv.year = k.year - 1, b
      WHERE k.year BETWEEN b.lo + 1 AND b.hi)
SELECT sr_type, year, side, unique_requests, prev_unique_requests, unique_requests - prev_unique_requests AS change,
       CASE WHEN sum(unique_requests - prev_unique_requests) OVER (PARTITION BY sr_type, year) = 0 THEN NULL
            ELSE (unique_requests - prev_unique_requests) / sum(unique_requests - prev_unique_requests) OVER (PARTITION BY sr_type, year)
       END AS share_of_change
FROM j
"""

YEAR_TO_DATE_COMPARISON_SQL = """
WITH c AS (
  SELECT sr_category,
         count(DISTINCT CASE WHEN created_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-29' THEN sr_number END) AS ytd_requests,
         count(DISTINCT CASE WHEN created_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-29' THEN sr_number END) AS prior_ytd_requests
  FROM fact_history GROUP BY 1
)
SELECT sr_category, ytd_requests, prior_ytd_requests,
       CASE WHEN prior_ytd_requests = 0 THEN NULL ELSE ytd_requests / prior_ytd_requests END AS ratio
FROM c WHERE ytd_requests > 0 OR prior_ytd_requests > 0
"""

OPEN_BACKLOG_SQL = f"""
WITH r AS (SELECT f.sr_number, p.side, f.sr_category, min(f.created_date) AS created_date
           FROM fact_history f {_SIDE_JOIN} WHERE f.status = 'Open' GROUP BY 1, 2, 3),
a AS (SELECT *, date_diff('day', created_date, DATE '2025-06-29') AS age FROM r)
SELECT side, sr_category, count(*) AS open_requests,
       count(*) FILTER (WHERE age <= 7) AS age_0_7, count(*) FILTER (WHERE age BETWEEN 8 AND 30) AS age_8_30,
       count(*) FILTER (WHERE age BETWEEN 31 AND 90) AS age_31_90, count(*) FILTER (WHERE age > 90) AS age_over_90,
       min(created_date) AS oldest_created
FROM a GROUP BY 1, 2
"""

MULTI_CATEGORY_SHARE_SQL = """
WITH r AS (SELECT sr_type, sr_number, count(*) AS rows,
                  count(DISTINCT (coalesce(sr_category, chr(1)) || chr(0) || coalesce(sr_subcategory, chr(1)))) AS pairs
           FROM fact_history GROUP BY 1, 2),
t AS (SELECT sr_type, count(DISTINCT (coalesce(sr_category, chr(1)) || chr(0) || coalesce(sr_subcategory, chr(1)))) AS categories
      FROM fact_history GROUP BY 1)
SELECT r.sr_type, CAST(sum(rows) AS BIGINT) AS fact_rows, count(*) AS unique_requests, any_value(t.categories) AS categories,
       CAST(sum(rows) - count(*) AS BIGINT) AS extra_rows, count(*) FILTER (WHERE pairs > 1) AS multi_requests
FROM r JOIN t ON t.sr_type IS NOT DISTINCT FROM r.sr_type GROUP BY r.sr_type
"""

TOP_CATEGORY_PER_SIDE_SQL = """
WITH a AS (SELECT area_number, min(side) AS side FROM area_population GROUP BY 1),
s AS (SELECT f.*, a.side FROM fact_history f JOIN a ON a.area_number = f.area_number WHERE a.side IS NOT NULL),
c AS (SELECT side, sr_category, count(DISTINCT sr_number) AS n FROM s GROUP BY 1, 2),
tc AS (SELECT side, sr_category AS top_category, n AS category_requests FROM (
         SELECT *, row_number() OVER (PARTITION BY side ORDER BY n DESC, sr_category ASC NULLS LAST) AS rn FROM c) WHERE rn = 1),
sc AS (SELECT s.side, s.sr_subcategory, count(DISTINCT s.sr_number) AS n FROM s
       JOIN tc ON tc.side = s.side AND s.sr_category IS NOT DISTINCT FROM tc.top_category GROUP BY 1, 2),
ts AS (SELECT side, sr_subcategory, n FROM (
         SELECT *, row_number() OVER (PARTITION BY side ORDER BY n DESC, sr_subcategory ASC NULLS LAST) AS rn FROM sc) WHERE rn = 1)
SELECT tc.side, tc.top_category, tc.category_requests, ts.sr_subcategory AS top_subcategory, ts.n AS subcategory_requests
FROM tc LEFT JOIN ts USING (side)
"""

_AREA_DIM = f"(SELECT area_number, min({{'side': side, 'community_area': community_area, 'population': population}}) AS a FROM ({AREA_DIMENSION_SQL}) GROUP BY 1)"

STAR_VIEW_SQL = f"""
SELECT f.*, CAST(month(f.created_date) AS INTEGER) AS month, strftime(f.created_date, '%b') AS month_name,
       CAST(year(f.created_date) AS INTEGER) AS year, 'Q' || CAST(quarter(f.created_date) AS VARCHAR) AS quarter,
       CAST(date_trunc('week', f.created_date) AS DATE) AS week_start,
       d.a.side AS side, d.a.community_area AS community_area, d.a.population AS population
FROM fact_history f LEFT JOIN {_AREA_DIM} d ON d.area_number = f.area_number
"""

GEOGRAPHIC_RANKING_SQL = f"""
WITH c AS (SELECT area_number, count(DISTINCT sr_number) AS unique_requests FROM fact_history
           WHERE area_number IS NOT NULL GROUP BY 1),
j AS (SELECT c.area_number, d.a.side AS side, d.a.community_area AS community_area, c.unique_requests
      FROM c LEFT JOIN {_AREA_DIM} d ON d.area_number = c.area_number)
SELECT *, CAST(rank() OVER (ORDER BY unique_requests DESC) AS INTEGER) AS city_rank,
       CAST(rank() OVER (PARTITION BY side ORDER BY unique_requests DESC) AS INTEGER) AS side_rank
FROM j
"""

PER_CAPITA_BY_AREA_SQL = f"""
WITH c AS (SELECT area_number, count(DISTINCT sr_number) AS n FROM fact_history GROUP BY 1)
SELECT d.area_number, d.side, d.community_area, d.population, CAST(coalesce(c.n, 0) AS BIGINT) AS unique_requests,
       CASE WHEN d.population = 0 THEN NULL ELSE coalesce(c.n, 0) * 1000.0 / d.population END AS per_1000
FROM ({AREA_DIMENSION_SQL}) d LEFT JOIN c ON c.area_number = d.area_number
"""

COMPLETION_SLA_SHARE_SQL = """
WITH r AS (SELECT sr_number, sr_type, CAST(year(created_date) AS INTEGER) AS year, max(completion_days) AS d
           FROM fact_history WHERE status = 'Completed' AND completion_days IS NOT NULL GROUP BY 1, 2, 3)
SELECT sr_type, year, count(*) AS completed_requests,
       count(*) FILTER (WHERE d <= 1) / count(*) AS within_1_days,
       count(*) FILTER (WHERE d <= 7) / count(*) AS within_7_days,
       count(*) FILTER (WHERE d <= 30) / count(*) AS within_30_days
FROM r GROUP BY 1, 2
"""

AREA_COMPLETION_RANKING_SQL = f"""
WITH r AS (SELECT sr_number, area_number, max(completion_days) AS d FROM fact_history
           WHERE status = 'Completed' AND completion_days IS NOT NULL AND area_number IS NOT NULL GROUP BY 1, 2),
a AS (SELECT area_number, count(*) AS completed_requests, avg(d) AS avg_completion_days FROM r GROUP BY 1),
j AS (SELECT a.area_number, d.a.side AS side, d.a.community_area AS community_area, a.completed_requests, a.avg_completion_days
      FROM a LEFT JOIN {_AREA_DIM} d ON d.area_number = a.area_number)
SELECT *, CAST(rank() OVER (PARTITION BY side ORDER BY avg_completion_days DESC) AS INTEGER) AS side_rank FROM j
"""
