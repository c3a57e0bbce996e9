"""Density clusters of places against a brute-force version, and the hotspots of rides against SQL."""

from __future__ import annotations

import math
import random

from farebox.operators.components import connected_components
from farebox.operators.proximity import EARTH_RADIUS_M, dense_clusters
from farebox.plans.pickup_hotspots import PICKUP_HOTSPOTS_SQL, run_pickup_hotspots
from oracle import assert_matches_sql

SCHEMA = "key string, lat double, lon double"


def _metres(a, b) -> float:
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def _brute_force(rows, radius, min_near) -> dict[str, int]:
    """Smallest key and size of every cluster, from all pairs of points."""
    near = {a[0]: {b[0] for b in rows if _metres(a, b) <= radius} for a in rows}
    open_keys = {k for k, others in near.items() if len(others) >= min_near}
    found = {}
    while open_keys:
        members, edge = set(), {min(open_keys)}
        while edge:
            members |= edge
            edge = {o for k in edge for o in near[k] if o in open_keys} - members
        found[min(members)] = len(members)
        open_keys -= members
    return found


def _clusters(spark, rows, radius=500.0, min_near=5):
    found = dense_clusters(spark.createDataFrame(rows, SCHEMA), "key", "lat", "lon", radius, min_near).collect()
    return {r["cluster"]: r["points"] for r in found}


def test_clusters_equal_a_brute_force_version(spark):
    rng = random.Random(5)
    rows = []
    # A town, the north pole and both sides of the date line.
    for n, (lat, lon, spread_lat, spread_lon) in enumerate([(40.7, -74.0, 0.03, 0.04), (89.99, 0.0, 0.0099, 180.0), (-17.0, 179.999, 0.01, 0.02)]):
        for i in range(220):
            east = lon + rng.uniform(-spread_lon, spread_lon)
            rows.append((f"{n}-{i:03d}", lat + rng.uniform(-spread_lat, spread_lat), (east + 180) % 360 - 180))
    expected = _brute_force(rows, 500.0, 5)
    assert len(expected) > 3
    assert _clusters(spark, rows) == expected


def test_two_crowded_stands_join_only_within_the_radius(spark):
    """Both stands fill less than a cube; their nearest rides are 499 or 501 metres apart."""
    per_metre = math.degrees(1 / EARTH_RADIUS_M)
    for gap, clusters in ((499.0, 1), (501.0, 2)):
        west = [(f"a{i:03d}", 0.0, -i * 0.5 * per_metre) for i in range(200)]
        east = [(f"b{i:03d}", 0.0, (gap + i * 0.5) * per_metre) for i in range(200)]
        found = _clusters(spark, west + east)
        assert len(found) == clusters and sum(found.values()) == 400


def test_one_place_shared_by_many_and_places_that_are_not_on_earth(spark):
    same = [(f"s{i:04d}", 40.5, -73.9) for i in range(3000)]
    odd = [("a", None, 1.0), ("b", 91.0, 1.0), ("c", 1.0, -181.0), ("d", float("nan"), 1.0), ("e", 1.0, None)] * 5
    assert _clusters(spark, same + odd) == {"s0000": 3000}
    assert _clusters(spark, odd) == {}
    assert _clusters(spark, []) == {}


def test_hotspots_match_sql(spark, sf001):
    assert_matches_sql(run_pickup_hotspots(spark, sf001), sf001, PICKUP_HOTSPOTS_SQL)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, k) for k in range(1001, 1050)]
    random.Random(1).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, 0) for i in range(61)} | {(k, 1000) for k in range(1000, 1050)}
