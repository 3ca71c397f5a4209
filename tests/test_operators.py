"""Generic operators checked against brute-force versions on small built inputs."""

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecraft.operators.ordered import max_before, with_index, zip_rows
from tablecraft.operators.ranking import most_frequent, top_k, top_k_per_key
from tablecraft.operators.sampling import poisson_thresholds, sample_distinct, sample_with_replacement
from tablecraft.operators.spatial import crowded_points, farthest_pair, neighbour_counts, radius_pairs
from tablecraft.plans.stars import densest


def test_with_index_has_no_gaps_for_sparse_ids(spark):
    ids = sorted(random.Random(3).sample(range(10**9), 2000))
    df = spark.createDataFrame([(i,) for i in ids], "k bigint").repartition(7)
    got = sorted((r["k"], r["row_index"]) for r in with_index(df, "k", width=1000).collect())
    assert got == [(k, i) for i, k in enumerate(ids)]


def test_with_index_tiny_inputs(spark):
    assert with_index(spark.createDataFrame([], "k bigint"), "k").count() == 0
    assert [tuple(r) for r in with_index(spark.createDataFrame([(5,)], "k bigint"), "k").collect()] == [(5, 0)]
    words = spark.createDataFrame([("cat", 1), ("dog", 2)], "w string, k int")
    assert sorted((r["w"], r["row_index"]) for r in with_index(words, "k").collect()) == [("cat", 0), ("dog", 1)]


def test_max_before_equals_running_maximum(spark):
    rnd = random.Random(7)
    rows = [(i * 30 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(0, 50)])) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, v int").repartition(4)
    got = {r["k"]: r["m"] for r in max_before(df, "k", "v", "m", width=7).collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_zip_rows_pairs_by_position(spark):
    a = spark.createDataFrame([("pear", 1), ("fig", 2), ("plum", 3), ("lime", 4), ("date", 5)], "w string, o int")
    b = spark.createDataFrame([(i, i * 10) for i in range(1, 6)], "n int, o2 int")
    got = sorted((r["w"], r["n"]) for r in zip_rows(a, b, "o", "o2").collect())
    assert got == [("date", 5), ("fig", 2), ("lime", 4), ("pear", 1), ("plum", 3)]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(w,) for w in ["b", "a", "c", "a", "b", "d"]], "w string")
    got = [tuple(r) for r in most_frequent(df, "w", 3).orderBy("rank").select("rank", "w", "n").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    ranked = top_k(spark.createDataFrame([(x,) for x in [6, 9, 4, 7, 5, 8]], "x int"), [F.col("x").desc()], 2)
    assert [r["x"] for r in ranked.orderBy("rank").collect()] == [9, 8]


def test_top_k_per_key(spark):
    df = spark.createDataFrame([("u", i, float(i % 3)) for i in range(10)] + [("v", 1, 1.0)], "u string, i int, r double")
    got = top_k_per_key(df, ["u"], [F.col("r").desc(), F.col("i").asc()], 3).collect()
    assert sorted((r["u"], r["rank"], r["i"]) for r in got) == [("u", 1, 2), ("u", 2, 5), ("u", 3, 8), ("v", 1, 1)]


def test_sampling_is_seeded_and_partition_independent(spark):
    df = spark.createDataFrame([(i, f"h{i % 97}") for i in range(20000)], "id bigint, host string")
    a = sorted(tuple(r) for r in sample_with_replacement(df, 0.8, 2, ["id"]).collect())
    b = sorted(tuple(r) for r in sample_with_replacement(df.repartition(13), 0.8, 2, ["id"]).collect())
    assert a == b
    n = len(a)
    assert abs(n - 0.8 * 20000) <= 5 * math.sqrt(0.8 * 20000) + 5
    hosts_a = sorted(r["host"] for r in sample_distinct(df, "host", 10, 1).collect())
    hosts_b = sorted(r["host"] for r in sample_distinct(df.repartition(5), "host", 10, 1).collect())
    assert hosts_a == hosts_b and len(set(hosts_a)) == 10
    assert sample_distinct(df, "host", 1000, 1).count() == 97
    assert abs(poisson_thresholds(0.8)[-1] - 1.0) < 1e-12


def _brute_pairs(points, radius):
    out = {}
    for i, (a, xa, ya) in enumerate(points):
        for b, xb, yb in points[i + 1 :]:
            d = math.sqrt((xa - xb) ** 2 + (ya - yb) ** 2)
            if d < radius:
                out[tuple(sorted((a, b)))] = d
    return out


def test_radius_fixture_points(spark):
    pts = [("a", 0.0, 0.0), ("b", 3.0, 4.0), ("c", 0.0, 1.0)]
    df = spark.createDataFrame(pts, "id string, x double, y double")
    counts = {r["id"]: r["n"] for r in neighbour_counts(df, 5.0).collect()}
    assert counts == {"a": 2, "b": 2, "c": 3}
    far = farthest_pair(df).first()
    assert (far["id_a"], far["id_b"], far["distance"]) == ("a", "b", 5.0)
    lone = farthest_pair(df.where("id = 'c'")).first()
    assert (lone["id_a"], lone["id_b"], lone["distance"]) == ("c", "c", 0.0)
    same = spark.createDataFrame([("z", 1.0, 1.0), ("m", 1.0, 1.0), ("q", 1.0, 1.0)], "id string, x double, y double")
    row = farthest_pair(same.repartition(2)).first()
    assert (row["id_a"], row["id_b"], row["distance"]) == ("m", "q", 0.0)
    dup = spark.createDataFrame([("b", 0.0, 0.0), ("a", 0.0, 0.0), ("c", 3.0, 4.0), ("d", 3.0, 4.0)], "id string, x double, y double")
    row = farthest_pair(dup.repartition(3)).first()
    assert (row["id_a"], row["id_b"], row["distance"]) == ("a", "c", 5.0)


coords = st.floats(min_value=-60, max_value=60, allow_nan=False).map(lambda v: round(v, 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=60))
def test_radius_operators_equal_brute_force(spark, xy):
    pts = [(f"p{i:03d}", float(x), float(y)) for i, (x, y) in enumerate(xy)]
    # clustered copies make cells dense, exercising the whole-cell counting
    pts += [(f"q{i:03d}", float(x) + 0.01, float(y)) for i, (x, y) in enumerate(xy[:10])]
    df = spark.createDataFrame(pts, "id string, x double, y double").repartition(3)
    radius = 10.0
    want = _brute_pairs(pts, radius)
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in radius_pairs(df, radius).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-12) for k in want)
    counts = {r["id"]: r["n"] for r in neighbour_counts(df, radius).collect()}
    expect = {p[0]: 1 for p in pts}
    for a, b in want:
        expect[a] += 1
        expect[b] += 1
    assert counts == expect


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=80))
def test_farthest_pair_equals_brute_force(spark, xy):
    pts = [(f"p{i:03d}", float(x), float(y)) for i, (x, y) in enumerate(xy)]
    df = spark.createDataFrame(pts, "id string, x double, y double").repartition(4)
    best = None
    for i, (a, xa, ya) in enumerate(pts):
        for b, xb, yb in pts[i + 1 :]:
            d = math.sqrt((xa - xb) * (xa - xb) + (ya - yb) * (ya - yb))
            cand = (-d, *sorted((a, b)))
            best = cand if best is None or cand < best else best
    if best is None:
        best = (0.0, pts[0][0], pts[0][0])
    row = farthest_pair(df).first()
    assert (row["id_a"], row["id_b"]) == (best[1], best[2])
    assert math.isclose(row["distance"], -best[0], rel_tol=1e-15)


def test_farthest_pair_tree_reduction_over_many_partitions(spark):
    rnd = random.Random(11)
    pts = [(f"s{i:04d}", rnd.uniform(-100, 100), rnd.uniform(-100, 100)) for i in range(1500)]
    df = spark.createDataFrame(pts, "id string, x double, y double").repartition(150)
    best = max(
        (math.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2), tuple(sorted((a[0], b[0]))))
        for i, a in enumerate(pts)
        for b in pts[i + 1 :]
    )
    row = farthest_pair(df).first()
    assert (row["id_a"], row["id_b"]) == best[1] and math.isclose(row["distance"], best[0], rel_tol=1e-12)


def test_farthest_pair_on_a_large_hull_equals_brute_force(spark):
    import numpy as np

    from tablecraft.operators import spatial

    rnd = np.random.default_rng(5)
    for n, noise in ((6000, 0.0), (5000, 1e-3)):
        angles = rnd.uniform(0, 2 * np.pi, n)
        xs = np.round(1000 * np.cos(angles) + rnd.normal(0, noise, n), 6)
        ys = np.round(700 * np.sin(angles) + rnd.normal(0, noise, n), 6)
        ids = np.array([f"c{i:05d}" for i in range(n)], dtype=object)
        d = np.sqrt((xs[:, None] - xs[None, :]) ** 2 + (ys[:, None] - ys[None, :]) ** 2)
        top = d.max()
        want = min(tuple(sorted((ids[i], ids[j]))) for i, j in zip(*np.nonzero(d == top)) if i != j)
        df = spark.createDataFrame(list(zip(ids.tolist(), xs.tolist(), ys.tolist())), "id string, x double, y double")
        row = farthest_pair(df.repartition(6)).first()
        assert (row["id_a"], row["id_b"]) == want and row["distance"] == top
        order = spatial._hull_indices(xs, ys)
        assert len(order) > 2000


def test_consecutive_pairs_equal_sorted_neighbours(spark):
    import datetime as dt

    from tablecraft.operators.ordered import consecutive_pairs

    rnd = random.Random(17)
    start = dt.datetime(2025, 3, 1, 23, 58, 0)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 7}"
        stamp = start + dt.timedelta(seconds=rnd.randint(0, 3 * 86400)) if i % 11 else None
        rows.append((key, stamp))
    rows += [("hot", start), ("hot", start)]  # equal timestamps form a zero gap
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz").repartition(5)
    got = sorted((r["k"], r["prev_ts"], r["ts"]) for r in consecutive_pairs(df, ["k"], "ts").collect())
    want = []
    for key in {k for k, _ in rows}:
        stamps = sorted(t for k, t in rows if k == key and t is not None)
        want += [(key, a, b) for a, b in zip(stamps, stamps[1:])]
    assert got == sorted(want)


def test_consecutive_pairs_ignore_the_session_time_zone(spark):
    import datetime as dt

    from tablecraft.operators.ordered import consecutive_pairs

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:00-03:00 on 9 March 2025 does not exist in New York; clock times are kept as written
        stamps = [dt.datetime(2025, 3, 9, 2, 59, 30), dt.datetime(2025, 3, 9, 3, 10), dt.datetime(2025, 3, 9, 1, 59)]
        df = spark.createDataFrame([("h", t) for t in stamps], "k string, ts timestamp_ntz")
        got = sorted((r["prev_ts"], r["ts"]) for r in consecutive_pairs(df, ["k"], "ts").collect())
        ordered = sorted(stamps)
        assert got == list(zip(ordered, ordered[1:]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_densest_points_are_found_among_few(spark):
    """Most points are left out before neighbours are counted, and the best stay the same."""
    dice = random.Random(6)
    spots = [(dice.gauss(-300, 9), dice.gauss(40, 9)) for _ in range(300)] + [(dice.uniform(-2000, 2000), dice.uniform(-2000, 2000)) for _ in range(3000)]
    points = spark.createDataFrame([(f"p{i}", x, y) for i, (x, y) in enumerate(spots)], "id string, x double, y double")
    assert 0 < crowded_points(points, 10.0, 10).count() < 600
    best = neighbour_counts(points, 10.0).orderBy(F.col("n").desc(), "id").limit(10).collect()
    assert [(r["id"], r["n"]) for r in densest(points).collect()] == [(r["id"], r["n"]) for r in best]
    assert densest(points.limit(4)).count() == 4


def test_crowded_points_of_wide_clusters(spark):
    """Only the fullest of many clusters wider than a cell stays, with its best points and all their neighbours."""
    dice = np.random.default_rng(7)
    sizes = [300] + [200] * 30
    spots = [dice.normal((100 * i, -100), 8, (size, 2)) for i, size in enumerate(sizes)]
    rows = [(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(np.concatenate(spots))]
    points = spark.createDataFrame(rows, "id string, x double, y double")
    crowded = crowded_points(points, 10.0, 5)
    assert crowded.count() <= 300
    best = [df.orderBy(F.col("n").desc(), "id").limit(5).collect() for df in (neighbour_counts(d, 10.0) for d in (points, crowded))]
    assert best[0] == best[1]
