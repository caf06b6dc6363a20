"""Clusters of repeat reports that lie a few metres apart.

Two reports are linked when they have the same type and day and each
coordinate differs by at most ``eps``; clusters are the connected components
of these links.

Exact and without enumerating all pairs of a group:

1. Reports collapse to distinct points (type, day, latitude, longitude), so a
   location reported many times is one point.
2. Points fall on a grid of cells of side ``eps / 2.5``.  Two points of one
   cell are always linked, so a cell is joined as a whole, with no pairs.
3. Linked points lie at most three cells apart.  Whether two nearby cells are
   linked is decided from a few points per cell: for cells in one row (or
   column) the facing extremes, for diagonal cells the facing Pareto frontier
   of each cell, which holds a linking pair whenever any pair links.
4. Components of the cell graph come from label propagation: every cell
   starts with its smallest request id (and its own position, to keep labels
   of different components apart) and takes the smallest label of its
   neighbours until nothing changes; each round's labels are checkpointed to
   the shared work folder, so lineage stays short and lost executors only
   cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.session import work_root

DEFAULT_EPS = 0.0005
_CELL_FRACTION = 2.5
_REACH = 3  # cells: ceil(_CELL_FRACTION)
_GROUP = ["sr_type", "created_date"]
_CELL = _GROUP + ["ci", "cj"]


def _with_cells(points: DataFrame, eps: float) -> DataFrame:
    h = eps / _CELL_FRACTION
    return points.select(
        "*",
        F.floor(F.col("latitude") / F.lit(h)).cast("long").alias("ci"),
        F.floor(F.col("longitude") / F.lit(h)).cast("long").alias("cj"),
    )


def _frontier_flags(points: DataFrame) -> DataFrame:
    """Per cell, flag the points on its four Pareto frontiers (max/min latitude × max/min longitude)."""
    out = points
    for name, slat, slon in [("f_pp", 1, 1), ("f_pm", 1, -1), ("f_mp", -1, 1), ("f_mm", -1, -1)]:
        x = F.col("latitude") * F.lit(float(slat))
        y = F.col("longitude") * F.lit(float(slon))
        w = Window.partitionBy(*_CELL).orderBy(x.desc(), y.desc()).rowsBetween(Window.unboundedPreceding, -1)
        best_before = F.max(y).over(w)
        out = out.withColumn(name, best_before.isNull() | (y > best_before))
    return out


def _targets(df: DataFrame, dis: list[int], djs: list[int]) -> DataFrame:
    """Each row once per neighbouring cell offset (target cell columns ti, tj)."""
    offsets = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a in dis for b in djs])
    return df.select("*", F.explode(offsets).alias("_o")).select(
        "*", (F.col("ci") + F.col("_o.di")).alias("ti"), (F.col("cj") + F.col("_o.dj")).alias("tj")
    ).drop("_o")


def _cell_edges(cells: DataFrame, points: DataFrame, eps: float) -> DataFrame:
    """Linked pairs of distinct cells (a → b with b after a), as (type, day, ai, aj, bi, bj)."""
    e = F.lit(eps)
    rng = list(range(1, _REACH + 1))
    a_cells = cells.select(*_GROUP, "ci", "cj", "max_lat", "max_lon")
    b_cells = cells.select(
        *_GROUP, F.col("ci").alias("ti"), F.col("cj").alias("tj"), "min_lat", "min_lon"
    )
    key = _GROUP + ["ti", "tj"]
    row = (
        _targets(a_cells, [0], rng).join(b_cells, key)
        .where(F.col("min_lon") - F.col("max_lon") <= e)
    )
    col = (
        _targets(a_cells, rng, [0]).join(b_cells, key)
        .where(F.col("min_lat") - F.col("max_lat") <= e)
    )

    def diagonal(a_flag: str, b_flag: str, djs: list[int], lon_cond) -> DataFrame:
        a = points.where(F.col(a_flag)).select(*_GROUP, "ci", "cj", F.col("latitude").alias("plat"), F.col("longitude").alias("plon"))
        b = points.where(F.col(b_flag)).select(
            *_GROUP, F.col("ci").alias("ti"), F.col("cj").alias("tj"),
            F.col("latitude").alias("qlat"), F.col("longitude").alias("qlon"),
        )
        return _targets(a, rng, djs).join(b, key).where((F.col("qlat") - F.col("plat") <= e) & lon_cond)

    up_right = diagonal("f_pp", "f_mm", rng, F.col("qlon") - F.col("plon") <= e)
    up_left = diagonal("f_pm", "f_mp", [-d for d in rng], F.col("plon") - F.col("qlon") <= e)
    cols = [*_GROUP, F.col("ci").alias("ai"), F.col("cj").alias("aj"), F.col("ti").alias("bi"), F.col("tj").alias("bj")]
    return row.select(*cols).unionByName(col.select(*cols)).unionByName(up_right.select(*cols)).unionByName(
        up_left.select(*cols)
    ).distinct()


def _components(spark: SparkSession, labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest label per connected component, by label propagation with pointer jumping.

    A label names the cell it started in, so each round a cell takes the
    smallest label among itself and its neighbours, and then also the label
    currently held by the cell its label names.  The jump lets labels travel
    along long chains of cells in a logarithmic number of rounds.  Only cells
    with an edge take part; isolated cells keep their label.
    """
    work_root(spark)
    both = edges.select(*_GROUP, "ai", "aj", "bi", "bj").unionByName(
        edges.select(*_GROUP, F.col("bi").alias("ai"), F.col("bj").alias("aj"), F.col("ai").alias("bi"), F.col("aj").alias("bj"))
    ).checkpoint()
    linked = both.select(*_GROUP, F.col("ai").alias("ci"), F.col("aj").alias("cj")).distinct()
    current = labels.join(linked, _CELL, "left_semi").checkpoint()
    while True:
        sent = both.join(
            current.select(*_GROUP, F.col("ci").alias("ai"), F.col("cj").alias("aj"), "label"), _GROUP + ["ai", "aj"]
        ).select(*_GROUP, F.col("bi").alias("ci"), F.col("bj").alias("cj"), "label")
        stepped = current.unionByName(sent).groupBy(*_CELL).agg(F.min("label").alias("label"))
        pointed = stepped.select(
            F.col("sr_type").alias("_t"), F.col("created_date").alias("_d"),
            F.col("ci").alias("_pi"), F.col("cj").alias("_pj"), F.col("label").alias("_jump"),
        )
        target = (
            (F.col("sr_type") == F.col("_t")) & (F.col("created_date") == F.col("_d"))
            & (F.col("label.ci") == F.col("_pi")) & (F.col("label.cj") == F.col("_pj"))
        )
        proposed = (
            stepped.join(pointed, target, "left")
            .select(*_CELL, F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = (
            proposed.join(current.withColumnRenamed("label", "_old"), _CELL)
            .where(F.col("label") < F.col("_old"))
            .count()
        )
        current = proposed
        if changed == 0:
            break
    isolated = labels.join(linked, _CELL, "left_anti")
    return isolated.unionByName(current)


def _clustered(spark: SparkSession, staged: DataFrame, eps: float) -> tuple[DataFrame, DataFrame]:
    """Distinct reports with a ``label`` that is unique per cluster of their type and day, and those that are near nothing."""
    reports = (
        staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("sr_number", "sr_type", "created_date", "latitude", "longitude")
        .distinct()
    )
    finite = ~F.isnan("latitude") & ~F.isnan("longitude")
    work_root(spark)
    # Both are read several times below; checkpoints keep the staged input from being recomputed.
    located = _with_cells(reports.where(finite), eps).checkpoint()
    points = _frontier_flags(
        located.groupBy(*_CELL, "latitude", "longitude").agg(F.min("sr_number").alias("min_sr"))
    ).checkpoint()
    # A label is unique per component: its smallest request id, then the cell that holds it.
    # The id alone is not, since one request may be reported at two places or days.
    cells = points.groupBy(*_CELL).agg(
        F.struct(F.min("min_sr").alias("sr_number"), F.col("ci"), F.col("cj")).alias("label"),
        F.max("latitude").alias("max_lat"), F.min("latitude").alias("min_lat"),
        F.max("longitude").alias("max_lon"), F.min("longitude").alias("min_lon"),
    ).checkpoint()
    edges = _cell_edges(cells, points, eps)
    labels = _components(spark, cells.select(*_CELL, "label"), edges)
    # A NaN coordinate is never within reach of anything.
    return located.join(labels, _CELL), reports.where(~finite)


def nearby_repeat_clusters(spark: SparkSession, staged: DataFrame, eps: float = DEFAULT_EPS) -> DataFrame:
    """One row per distinct report with its cluster id (smallest request id) and size (distinct requests)."""
    tagged, lone = _clustered(spark, staged, eps)
    sizes = tagged.groupBy(*_GROUP, "label").agg(F.countDistinct("sr_number").alias("cluster_size"))
    out = tagged.join(sizes, _GROUP + ["label"]).select(
        "sr_number", "sr_type", "created_date", "latitude", "longitude",
        F.col("label.sr_number").alias("cluster_id"), "cluster_size",
    )
    return out.unionByName(
        lone.select("*", F.col("sr_number").alias("cluster_id"), F.lit(1).cast("long").alias("cluster_size"))
    )


def cluster_size_profile(spark: SparkSession, staged: DataFrame, eps: float = DEFAULT_EPS) -> DataFrame:
    """Per type and cluster size (distinct requests): clusters, their distinct locations, and the merges that exact coordinates miss.

    Collapsing by exact coordinates leaves one group for each location of a cluster, so all but one of them are missed merges.
    """
    tagged, lone = _clustered(spark, staged, eps)
    found = tagged.groupBy(*_GROUP, "label").agg(
        F.countDistinct("sr_number").alias("cluster_size"), F.countDistinct("latitude", "longitude").alias("locations")
    )
    one = F.lit(1).cast("long")
    every = found.select("sr_type", "cluster_size", "locations").unionByName(
        lone.select("sr_type", one.alias("cluster_size"), one.alias("locations"))
    )
    return every.groupBy("sr_type", "cluster_size").agg(
        F.count("*").alias("clusters"), F.sum("locations").alias("exact_locations"), (F.sum("locations") - F.count("*")).alias("missed_merges")
    )
