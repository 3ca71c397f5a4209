"""Generic operators on small literal tables with hand-worked answers."""

from pyspark.sql import functions as F

from tablecraft.operators.relational import (
    collect_by_key,
    concat_by_key,
    describe,
    fold_sum,
    histogram,
    hit_rate,
    sample_n,
    subtract_all,
    two_level_aggregate,
)


def _ints(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def test_subtract_keeps_surviving_duplicates(spark):
    got = sorted(r["x"] for r in subtract_all(_ints(spark, [1, 1, 2, 2, None]), _ints(spark, [2, None])).collect())
    assert got == [1, 1]
    got = sorted(r["x"] for r in subtract_all(_ints(spark, range(1, 8)), _ints(spark, range(5, 9))).collect())
    assert got == [1, 2, 3, 4]


def test_set_operations_on_ranges(spark):
    a, b = _ints(spark, range(1, 8)), _ints(spark, range(5, 9))
    assert a.unionByName(b).count() == 11
    assert sorted(r["x"] for r in a.intersect(b).collect()) == [5, 6, 7]


def test_joins_of_repeated_keys(spark):
    left = spark.createDataFrame([(k, f"l{i}") for i, k in enumerate([1, 2, 2, 5])], "k int, lv string")
    right = spark.createDataFrame([(k, f"r{i}") for i, k in enumerate([2, 2, 2, 1, 7])], "k int, rv string")
    assert left.join(right, "k").count() == 7
    assert left.join(right, "k", "left").count() == 8
    assert left.join(right, "k", "right").count() == 8


def test_values_are_joined_in_order_per_key(spark):
    # each device reports its state changes out of order, one without a time and one without a state
    rows = [("pump", 40, "off;"), ("fan", 12, "slow;"), ("pump", 10, "on;"), ("pump", None, "boot;"), ("fan", 11, None), ("lamp", 5, "dim;"),
            ("pump", 25, "on;"), ("fan", 30, "fast;")]
    states = spark.createDataFrame(rows, "device string, at int, state string")
    joined = concat_by_key(states, ["device"], "state", ["at"]).collect()
    assert {r["device"]: r["text"] for r in joined} == {"pump": "boot;on;on;off;", "fan": "slow;fast;", "lamp": "dim;"}


def test_values_are_collected_per_key(spark):
    readings = spark.createDataFrame([("north", 9), ("south", 4), ("north", 2), ("north", 9)], "site string, level int")
    kept = collect_by_key(readings, ["site"], "level").collect()
    assert {r["site"]: r["values"] for r in kept} == {"north": [2, 9, 9], "south": [4]}
    distinct = collect_by_key(readings, ["site"], "level", distinct=True).collect()
    assert {r["site"]: r["values"] for r in distinct} == {"north": [2, 9], "south": [4]}


def test_fold_and_two_level_aggregate(spark):
    df = spark.createDataFrame([(x, x % 2) for x in range(1, 11)], "x int, b int")
    assert fold_sum(df, "x", 1.0, "b").first()["total"] == 58.0
    df3 = spark.createDataFrame([(x, x % 3) for x in range(1, 11)], "x int, b int")
    assert fold_sum(df3, "x", 1.0, "b").first()["total"] == 59.0
    two = spark.createDataFrame([(x, 0 if x <= 3 else 1) for x in range(1, 7)], "x int, b int")
    assert two_level_aggregate(two, "x", 0.0, "b").first()["total"] == 9.0
    assert two_level_aggregate(two, "x", 5.0, "b").first()["total"] == 16.0


def test_histogram_truncates_toward_zero(spark):
    df = spark.createDataFrame([(12.65,), (-0.5,), (-1.5,), (12.0,)], "m double")
    assert [tuple(r) for r in histogram(df, "m").collect()] == [(-1, 1), (0, 1), (12, 2)]


def test_hit_rate_and_describe(spark):
    df = _ints(spark, range(1, 101))
    row = hit_rate(df, F.col("x") % 10 == 1, 4.0).first()
    assert (row["n"], row["hits"], row["share"]) == (100, 10, 0.4)
    assert hit_rate(_ints(spark, []), F.col("x") > 0).first()["share"] is None
    d = describe(df, "x").first()
    assert (d["n"], d["mean"], d["min"], d["max"]) == (100, 50.5, 1, 100)
    assert describe(_ints(spark, [3]), "x").first()["stddev"] is None


def test_sample_n_does_not_depend_on_partitions(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)], "id long")
    a = sorted(r["id"] for r in sample_n(df, 7, ["id"], 3).collect())
    b = sorted(r["id"] for r in sample_n(df.repartition(9), 7, ["id"], 3).collect())
    assert a == b and len(set(a)) == 7
    assert sample_n(df, 5000, ["id"], 3).count() == 1000
