"""Physical plans: no pairwise joins, no Python in native jobs, no whole-table windows."""

from oracle import data_dir
from pyspark.sql import functions as F

from tablecraft.operators.ordered import with_index
from tablecraft.operators.spatial import neighbour_counts, radius_pairs
from tablecraft.plans import corpus, meter, stars, weblog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_operators_use_equi_joins(spark):
    points = stars.load_points(spark, data_dir("sf0.01"))
    for df in (radius_pairs(points, 10.0), neighbour_counts(points, 10.0)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_native_jobs_have_no_python(spark):
    base = data_dir("sf0.01")
    for df in (
        weblog.load_requests(spark, base),
        corpus.word_counts(corpus.load_lines(spark, base)),
        meter.daily_usage(meter.load_readings(spark, base)),
        stars.densest(stars.load_points(spark, base)),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_parse_filters_stay_above_the_spread(spark):
    plan = _plan(weblog.load_requests(spark, data_dir("sf0.1")).where(F.col("ts").isNotNull()))
    scan_side = plan.split("Exchange RoundRobinPartitioning")[-1]
    assert "split(" not in scan_side


def test_row_index_windows_hold_one_id_range(spark):
    df = spark.range(0, 10000).withColumnRenamed("id", "k")
    plan = _plan(with_index(df, "k", width=100))
    assert "hashpartitioning(_id_range" in plan
