"""Density clusters of places on Earth, by great-circle distance.

Places become points in space, measured in cubes whose diagonal is the search radius:
two places in one cube are always near each other.  So a well-filled cube is decided by
its count alone, and clusters are built from cubes, never from all pairs of places.  The
poles and the date line need no special treatment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.components import connected_components
from farebox.sinks.tables import settled

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
# The search radius in cube edges, squared: the diagonal of a cube.
RADIUS_SQUARED = 3.0
# A box that is neither surely near nor surely far is cut into this many parts along each axis.
CUTS = 4


def _cube_edge(radius_m: float) -> float:
    """Edge of the cube whose diagonal is the straight line below an arc of ``radius_m``."""
    return 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M)) / math.sqrt(3)


def _box(cuts: int = 1) -> Column:
    """The cube of a place, or the part of it when every edge is cut ``cuts`` times."""
    return F.struct(*[F.floor(F.col(a) * cuts).alias(a) for a in AXES])


def _span(box: Column | None = None) -> Column:
    """Lowest and highest point of a whole cube, or of the places of a group."""
    if box is None:
        return F.struct(*[F.min(a).alias(f"{a}0") for a in AXES], *[F.max(a).alias(f"{a}1") for a in AXES])
    return F.struct(*[box[a].alias(f"{a}0") for a in AXES], *[(box[a] + 1).alias(f"{a}1") for a in AXES])


def _squared(gaps: list[Column]) -> Column:
    return F.pow(gaps[0], F.lit(2.0)) + F.pow(gaps[1], F.lit(2.0)) + F.pow(gaps[2], F.lit(2.0))


def _nearest(a: Column, b: Column) -> Column:
    """Squared distance below which no two points of two spans lie."""
    gaps = [F.greatest(F.lit(0.0), b[f"{x}0"] - a[f"{x}1"], a[f"{x}0"] - b[f"{x}1"]) for x in AXES]
    return _squared(gaps)


def _farthest(a: Column, b: Column) -> Column:
    """Squared distance above which no two points of two spans lie."""
    gaps = [F.greatest(b[f"{x}1"] - a[f"{x}0"], a[f"{x}1"] - b[f"{x}0"]) for x in AXES]
    return _squared(gaps)


def _with_cubes_around(frame: DataFrame, span: Column, edge: float) -> DataFrame:
    """Each row once for every cube on the Earth's surface that its ``span`` can reach, as ``other``."""
    along = [F.sequence(F.col("cube")[a] - 2, F.col("cube")[a] + 2) for a in AXES]
    around = F.flatten(F.flatten(F.transform(along[0], lambda x: F.transform(along[1], lambda y: F.transform(
        along[2], lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))
    out = frame.withColumn("other", F.explode(around))
    centre = F.struct(*[F.lit(0.0).alias(f"{a}{end}") for end in (0, 1) for a in AXES])
    surface, cube = (EARTH_RADIUS_M / edge) ** 2, _span(F.col("other"))
    # The margin covers the rounding of places that lie on the surface.
    crosses = (_nearest(centre, cube) <= surface * (1 + 1e-12)) & (_farthest(centre, cube) >= surface * (1 - 1e-12))
    return out.where(crosses & (_nearest(span, cube) <= RADIUS_SQUARED))


def _places(points: DataFrame, key: str, lat: str, lon: str, edge: float) -> DataFrame:
    """One row per distinct valid place: its number of points, smallest key, position and cube."""
    valid = points.where(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180))
    places = valid.groupBy(F.col(lat).alias("lat"), F.col(lon).alias("lon")).agg(F.count("*").alias("n"), F.min(key).alias("first"))
    phi, lam, r = F.radians("lat"), F.radians("lon"), EARTH_RADIUS_M / edge
    return places.select(
        "*", (F.cos(phi) * F.cos(lam) * r).alias("x"), (F.cos(phi) * F.sin(lam) * r).alias("y"), (F.sin(phi) * r).alias("z")
    ).withColumn("cube", _box())


def _dense(places: DataFrame, min_near: int, edge: float) -> DataFrame:
    """Places with at least ``min_near`` points near them, their own included.

    Only places in cubes with fewer points are compared with others: at most ``min_near - 1``
    places a cube, each with the places of the cubes around it.
    """
    filled = places.groupBy("cube").agg(F.sum("n").alias("in_cube"))
    crowded = places.join(filled.where(F.col("in_cube") >= min_near), "cube", "left_semi")
    lone = places.join(filled.where(F.col("in_cube") < min_near), "cube", "left_semi")
    own = F.struct(*[F.col(a).alias(f"{a}{end}") for end in (0, 1) for a in AXES])
    asking = _with_cubes_around(lone.withColumn("own", own), F.col("own"), edge).select("lat", "lon", "own", F.col("other").alias("cube"))
    answers = places.select("cube", "n", own.alias("theirs"))
    near = asking.join(answers, "cube").where(_nearest(F.col("own"), F.col("theirs")) <= RADIUS_SQUARED)
    enough = near.groupBy("lat", "lon").agg(F.sum("n").alias("near")).where(F.col("near") >= min_near)
    return crowded.unionByName(lone.join(enough, ["lat", "lon"], "left_semi"))


def _linked_cubes(dense: DataFrame, cubes: DataFrame, edge: float) -> DataFrame:
    """Pairs of cubes (``a``, ``b``) that hold two places near each other.

    The spans of two cubes' places often tell.  Where they do not, both are cut into smaller
    boxes until a pair of boxes is surely near or all are surely far; single places always are
    one or the other.  Two crowded cubes are thus never compared place by place.
    """
    spans = cubes.select("cube", "node", "span")
    asking = _with_cubes_around(spans, F.col("span"), edge).where("cube < other")
    theirs = spans.select(F.col("cube").alias("other"), F.col("node").alias("b"), F.col("span").alias("span_b"))
    pairs = asking.join(theirs, "other").select(
        F.col("node").alias("a"), "b", F.col("cube").alias("box_a"), F.col("other").alias("box_b"), F.col("span").alias("span_a"), "span_b"
    )
    links, cuts = [], 1
    while True:
        near = pairs.where(_nearest(F.col("span_a"), F.col("span_b")) <= RADIUS_SQUARED)
        judged = settled(near.withColumn("sure", _farthest(F.col("span_a"), F.col("span_b")) <= RADIUS_SQUARED), "near-boxes")
        links.append(judged.where("sure").select("a", "b").distinct())
        unsure = judged.where("NOT sure").join(links[-1], ["a", "b"], "left_anti").select("a", "b", "box_a", "box_b")
        if unsure.isEmpty():
            break
        parts = dense.groupBy(_box(cuts).alias("whole"), _box(cuts * CUTS).alias("part")).agg(_span().alias("span"))
        for side in ("a", "b"):
            cut = parts.select(F.col("whole").alias(f"box_{side}"), F.col("part").alias(f"part_{side}"), F.col("span").alias(f"span_{side}"))
            unsure = unsure.join(cut, f"box_{side}").drop(f"box_{side}").withColumnRenamed(f"part_{side}", f"box_{side}")
        pairs, cuts = unsure, cuts * CUTS
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def dense_clusters(points: DataFrame, key: str, lat: str, lon: str, radius_m: float, min_near: int) -> DataFrame:
    """Clusters of dense points: ``cluster`` (smallest key), ``points``, ``center_lat``, ``center_lon``.

    A point is dense if at least ``min_near`` points, itself included, lie within ``radius_m``
    of it.  Dense points within ``radius_m`` of each other share a cluster, and so do chains of
    them.  Other points belong to none, and points without a valid place are left out.  The
    centre is the mean of the coordinates.  No points give no clusters.
    """
    edge = _cube_edge(radius_m)
    places = settled(_places(points, key, lat, lon, edge), "places")
    dense = settled(_dense(places, min_near, edge), "dense-places")
    cubes = settled(dense.groupBy("cube").agg(
        F.min("first").alias("node"), F.sum("n").alias("n"), _span().alias("span"),
        F.sum(F.col("lat") * F.col("n")).alias("lats"), F.sum(F.col("lon") * F.col("n")).alias("lons"),
    ), "dense-cubes")
    roots = connected_components(_linked_cubes(dense, cubes, edge))
    return cubes.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("cluster")).agg(
        F.sum("n").alias("points"), (F.sum("lats") / F.sum("n")).alias("center_lat"), (F.sum("lons") / F.sum("n")).alias("center_lon")
    )
