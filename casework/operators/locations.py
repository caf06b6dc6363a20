"""Missing coordinates and areas of requests, found from complete requests at the same address or nearby.

Nothing is compared pair by pair. Donors are counted once for each address and
location, and that count is looked up by whatever a row still knows. The nearest
donor is found by descending a grid over all donors: of the cells that a point
still considers, those farther away than the farthest corner of another are
given up, and the rest are split again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import run_folder

LOCATION = ["latitude", "longitude", "community_area"]
#: The grid is split into 8 x 8 cells this many times.
LEVELS, SPLIT = 5, 8


def _known(name: str) -> Column:
    """A location value, null where it counts as missing (NaN coordinates, area 0)."""
    value = F.col(name)
    return F.when(value != 0, value) if name == "community_area" else F.when(~F.isnan(value), value)


def _address(column: str) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(column), r"\s+", " "))
    return F.when(plain != "", plain)


def most_shared(donors: DataFrame, rows: DataFrame) -> DataFrame:
    """For each address and set of known location values that ``rows`` have: the location with them that most requests share.

    Locations are compared only in the ways that incomplete rows at their address ask for.
    """
    counted = donors.where("address IS NOT NULL").groupBy("address", *LOCATION).agg(F.countDistinct("sr_number").alias("n"))
    asked = rows.where("address IS NOT NULL").select("address", *[F.col(f"has_{c}").isNotNull().alias(f"knows_{c}") for c in LOCATION]).distinct()
    best = F.struct((-F.col("n")).alias("votes"), *LOCATION)
    return counted.join(asked, "address").groupBy(
        "address", *[F.when(F.col(f"knows_{c}"), F.col(c)).alias(f"has_{c}") for c in LOCATION]
    ).agg(F.min(best).alias("best"))


def _square(value: Column) -> Column:
    return value * value


def nearest_area(points: DataFrame, donors: DataFrame) -> DataFrame:
    """``latitude, longitude, nearest`` for every distinct point: the area of the nearest donor, ties to the smallest area.

    Rounding never lets a bound pass the distance that it stands for, so the result is exact, ties included.
    """
    spark = donors.sparkSession
    bounds = donors.agg(F.min("latitude"), F.min("longitude"), F.max("latitude"), F.max("longitude")).first()
    found = points.select("latitude", "longitude").distinct()
    if bounds[0] is None:
        return found.withColumn("nearest", F.lit(None).cast("long"))
    steps = SPLIT**LEVELS
    place = lambda c, first, last: F.least(F.floor((F.col(c) - first) / ((last - first) or 1.0) * steps), F.lit(steps - 1)).cast("long")
    located = donors.groupBy("latitude", "longitude").agg(F.min("community_area").alias("area")).select(
        F.col("latitude").alias("y"), F.col("longitude").alias("x"), "area",
        place("latitude", bounds[0], bounds[2]).alias("row"), place("longitude", bounds[1], bounds[3]).alias("column"),
    )
    path = run_folder(spark, "donor-points")
    located.write.parquet(path)
    located = spark.read.schema(located.schema).parquet(path)

    # The least and greatest distance from a point to the box around a cell's donors.
    off = lambda at, lo, hi: F.greatest(F.col(lo) - F.col(at), F.col(at) - F.col(hi), F.lit(0.0))
    far = lambda at, lo, hi: F.greatest(F.abs(F.col(lo) - F.col(at)), F.abs(F.col(at) - F.col(hi)))
    least = _square(off("latitude", "y0", "y1")) + _square(off("longitude", "x0", "x1"))
    most = _square(far("latitude", "y0", "y1")) + _square(far("longitude", "x0", "x1"))
    point = Window.partitionBy("latitude", "longitude")

    # A cell farther away than what the level above found is given up before it is sent anywhere.
    open_cells = found.select("*", F.lit(0).cast("long").alias("up_row"), F.lit(0).cast("long").alias("up_column"), F.lit(float("inf")).alias("reach"))
    for level in range(1, LEVELS + 1):
        size = SPLIT ** (LEVELS - level)
        boxes = located.groupBy(F.floor(F.col("row") / size).alias("row"), F.floor(F.col("column") / size).alias("column")).agg(
            F.min("y").alias("y0"), F.max("y").alias("y1"), F.min("x").alias("x0"), F.max("x").alias("x1")
        ).select("*", F.floor(F.col("row") / SPLIT).alias("up_row"), F.floor(F.col("column") / SPLIT).alias("up_column"))
        near = open_cells.join(boxes, ["up_row", "up_column"]).where(least <= F.col("reach")).select(
            "latitude", "longitude", "row", "column", least.alias("least"), most.alias("most")
        )
        open_cells = near.withColumn("bound", F.min("most").over(point)).where("least <= bound").select(
            "latitude", "longitude", F.col("row").alias("up_row"), F.col("column").alias("up_column"), F.col("bound").alias("reach")
        )
    last = open_cells.withColumnsRenamed({"up_row": "row", "up_column": "column"}).join(located, ["row", "column"])
    distance = _square(F.col("latitude") - F.col("y")) + _square(F.col("longitude") - F.col("x"))
    return last.groupBy("latitude", "longitude").agg(F.min(F.struct(distance.alias("distance"), "area"))["area"].alias("nearest"))


def recover_locations(requests: DataFrame) -> DataFrame:
    """All requests with missing location values filled in, plus ``incomplete`` and ``found_by``.

    Donors are requests with coordinates and area. A row takes the location most requests share among donors at its address that
    agree with what it knows (``address``), else the area of the nearest donor if it has both coordinates (``nearest``). Values that
    a row has never change; missing ones that nothing fills are null.
    """
    columns = requests.columns
    lacks = F.lit(False)
    for name in LOCATION:
        lacks = lacks | _known(name).isNull()
    marked = requests.select("*", lacks.alias("incomplete"))
    donors = marked.where("NOT incomplete").select("sr_number", _address("street_address").alias("address"), *LOCATION)
    rows = marked.where("incomplete").withColumns({"address": _address("street_address")} | {f"has_{c}": _known(c) for c in LOCATION})

    shared = most_shared(donors, rows).withColumnsRenamed({"address": "_address"} | {f"has_{c}": f"_{c}" for c in LOCATION})
    same = F.col("address") == F.col("_address")
    for name in LOCATION:
        same = same & F.col(f"has_{name}").eqNullSafe(F.col(f"_{name}"))
    matched = rows.join(shared, same, "left")
    # Written once: the grid and the result both read it.
    path = run_folder(requests.sparkSession, "matched-addresses")
    matched.select(*columns, "incomplete", "best", *[f"has_{c}" for c in LOCATION]).write.parquet(path)
    matched = requests.sparkSession.read.parquet(path)

    alone = F.col("best").isNull() & F.col("has_latitude").isNotNull() & F.col("has_longitude").isNotNull()
    areas = nearest_area(matched.where(alone).select("latitude", "longitude"), donors)
    areas = areas.select(F.col("latitude").alias("_y"), F.col("longitude").alias("_x"), "nearest")
    joined = matched.join(areas, alone & (F.col("latitude") == F.col("_y")) & (F.col("longitude") == F.col("_x")), "left")
    filled = {c: F.coalesce(f"has_{c}", f"best.{c}") for c in LOCATION}
    filled["community_area"] = F.coalesce("has_community_area", "best.community_area", "nearest")
    found_by = F.when(F.col("best").isNotNull(), "address").when(F.col("nearest").isNotNull(), "nearest")
    recovered = joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in columns], "incomplete", found_by.alias("found_by"))
    return marked.where("NOT incomplete").select("*", F.lit(None).cast("string").alias("found_by")).unionByName(recovered)


# Reference SQL: every incomplete row against every donor.
RECOVER_LOCATIONS_SQL = r"""
WITH r AS (
  SELECT row_number() OVER () AS id, sr_number, nullif(trim(regexp_replace(lower(street_address), '\s+', ' ', 'g')), '') AS address,
         CASE WHEN NOT isnan(latitude) THEN latitude END AS y, CASE WHEN NOT isnan(longitude) THEN longitude END AS x,
         nullif(community_area, 0) AS a
  FROM service_requests
),
d AS (SELECT * FROM r WHERE y IS NOT NULL AND x IS NOT NULL AND a IS NOT NULL),
m AS (SELECT * FROM r WHERE y IS NULL OR x IS NULL OR a IS NULL),
v AS (
  SELECT m.id, d.y, d.x, d.a, count(DISTINCT d.sr_number) AS n
  FROM m JOIN d ON d.address = m.address AND (m.y IS NULL OR m.y = d.y) AND (m.x IS NULL OR m.x = d.x) AND (m.a IS NULL OR m.a = d.a)
  GROUP BY ALL
),
b AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, y, x, a) = 1),
p AS (SELECT DISTINCT y, x, a FROM d),
w AS (
  SELECT m.id, min({'d': (m.y - p.y) * (m.y - p.y) + (m.x - p.x) * (m.x - p.x), 'a': p.a}).a AS a
  FROM m, p WHERE m.y IS NOT NULL AND m.x IS NOT NULL AND m.id NOT IN (SELECT id FROM b) GROUP BY 1
)
SELECT m.sr_number, coalesce(m.y, b.y) AS latitude, coalesce(m.x, b.x) AS longitude, coalesce(m.a, b.a, w.a) AS community_area,
       CASE WHEN b.id IS NOT NULL THEN 'address' WHEN w.id IS NOT NULL THEN 'nearest' END AS found_by
FROM m LEFT JOIN b USING (id) LEFT JOIN w USING (id)
"""
