"""Groups of neighbouring points equal a plain search over all pairs."""

import math
import random

import pytest

from tablecraft.operators import groups
from tablecraft.operators.graph import connected_components


def _plain_groups(points, radius):
    group = {p[0]: p[0] for p in points}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (a, ax, ay) in enumerate(points):
        for b, bx, by in points[i + 1 :]:
            if math.sqrt((ax - bx) ** 2 + (ay - by) ** 2) < radius:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    roots = [root(p[0]) for p in points]
    return {(p[0], r, roots.count(r)) for p, r in zip(points, roots)}


def _check(spark, points, radius=10.0):
    got = groups.radius_groups(spark.createDataFrame(points, "id string, x double, y double"), radius).collect()
    assert len(got) == len(points) and {tuple(r) for r in got} == _plain_groups(points, radius)


def test_chains_gaps_and_shared_positions(spark):
    chain = [(f"c{i * 37 % 101}", 9.99 * i, -3.0) for i in range(101)]
    apart = [("far1", -50.0, 0.0), ("far2", -60.0, 0.0), ("same1", -100.0, 5.0), ("same2", -100.0, 5.0)]
    _check(spark, chain + apart)


@pytest.mark.parametrize("gap", [9.9, 10.0, 10.1])
def test_crowded_clusters_side_by_side(spark, gap, monkeypatch):
    monkeypatch.setattr(groups, "PAIRS_AT_ONCE", 16)  # cut cells early, as very crowded ones are
    rng = random.Random(3)
    left = [(f"l{i}", -rng.random() * 4, rng.random() * 4) for i in range(150)] + [("l", 0.0, 2.0)]
    right = [(f"r{i}", gap + rng.random() * 4, rng.random() * 4) for i in range(150)] + [("r", gap, 2.0)]
    _check(spark, left + right)


def test_random_points_and_empty_table(spark):
    rng = random.Random(5)
    _check(spark, [(str(i), rng.uniform(-150, 150), rng.uniform(-150, 150)) for i in range(500)])
    assert groups.radius_groups(spark.createDataFrame([], "id string, x double, y double"), 10.0).collect() == []


def test_components_of_a_star_a_ring_and_loops(spark):
    star = [(500, i) for i in range(501, 700)]
    ring = [(i, i % 90 + 1) for i in range(1, 91)]
    links = spark.createDataFrame([*star, *ring, (9000, 9000), (1, 2)], "a int, b int")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 500 for i in range(500, 700)}, **{i: 1 for i in range(1, 91)}}
