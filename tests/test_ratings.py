"""Rating parsing, merging and the latent-factor model's laws."""

import math

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from tablecraft.plans import ratings
from tablecraft.session import source_table_path
from tablecraft.sources.tables import read_raw


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, line string")


def test_parse_and_quarantine_rules(spark):
    rows = [
        (0, "1\t2\t4\t100"),
        (1, "1\t2\t4.5\t90\textra"),
        (2, ""),
        (3, "1\t2"),
        (4, "1\t2\tNA\t5"),
        (5, "1\t2\t0\t5"),
        (6, "0\t2\t3\t5"),
        (7, "3\t4\t5"),
        (8, "2147483648\t1\t3\t1"),
    ]
    df = _lines(spark, rows)
    kept = {r["line_id"]: (r["user"], r["item"], r["rating"], r["ts"]) for r in ratings.parse_ratings(df).collect()}
    assert kept == {0: (1, 2, 4.0, 100), 1: (1, 2, 4.5, 90), 7: (3, 4, 5.0, None)}
    rejected = {r["line_id"]: r["reason"] for r in ratings.rating_rejects(df).collect()}
    assert set(rejected) == {2, 3, 4, 5, 6, 8}
    assert rejected[2] == "empty line" and rejected[3] == "too few fields"


def test_current_rating_rules(spark):
    rows = [
        (0, "1\t2\t1\t100"),
        (1, "1\t2\t2"),  # no timestamp: older than any timestamp
        (2, "1\t2\t3\t100"),  # same timestamp, later line wins
        (3, "5\t6\t4"),
        (4, "5\t6\t5"),  # both without timestamp: later line wins
    ]
    got = {(r["user"], r["item"]): (r["rating"], r["ts"]) for r in ratings.current_ratings(ratings.parse_ratings(_lines(spark, rows))).collect()}
    assert got == {(1, 2): (3.0, 100), (5, 6): (5.0, None)}


def test_batched_upserts_equal_one_merge(spark, tmp_path):
    lines = read_raw(spark, data_dir("odd"), "rating_lines")
    parsed = ratings.parse_ratings(lines)
    whole = sorted(tuple(r) for r in ratings.current_ratings(parsed).select(*ratings.CURRENT_COLUMNS).collect())
    path = str(tmp_path / "ratings")
    batches = [parsed.where(F.col("line_id") % 3 == i) for i in (2, 0, 1)]
    for b in batches:
        out = ratings.upsert_ratings_into(spark, path, b)
    out = ratings.upsert_ratings_into(spark, path, batches[1])  # the same batch again changes nothing
    got = sorted(tuple(r) for r in out.select(*ratings.CURRENT_COLUMNS).collect())
    assert got == whole
    versions = spark.read.parquet(path).select("bucket", "version").distinct().count()
    one_user = parsed.where(F.col("user") == parsed.agg(F.min("user")).first()[0])
    out = ratings.upsert_ratings_into(spark, path, one_user)
    assert len(out.inputFiles()) <= 64 * 4 and sorted(tuple(r) for r in out.select(*ratings.CURRENT_COLUMNS).collect()) == whole
    assert spark.read.parquet(path).select("bucket", "version").distinct().count() == versions + 1


def test_rating_text(spark):
    df = spark.createDataFrame([(4.0,), (4.5,), (1.0,)], "r double")
    assert [r[0] for r in df.select(ratings.rating_text(F.col("r"))).collect()] == ["4", "4.5", "1"]


@pytest.fixture(scope="module")
def fitted(spark):
    current = ratings.load_current(spark, data_dir("sf0.01")).persist()
    model = ratings.train_als(current, rank=8, iterations=8)
    yield current, model
    current.unpersist()


def test_training_error_below_rating_variance(fitted):
    current, model = fitted
    mse = ratings.training_mse(model, current).first()["mse"]
    var = current.agg(F.var_pop("rating")).first()[0]
    assert 0 <= mse < var


def test_prediction_is_factor_dot_product(spark, fitted):
    current, model = fitted
    factors = ratings.latent_factors(model)
    users = {r["id"]: r["features"] for r in factors.where("side = 'user'").collect()}
    items = {r["id"]: r["features"] for r in factors.where("side = 'item'").collect()}
    assert set(users) == {r["user"] for r in current.select("user").distinct().collect()}
    for r in ratings.predict_pairs(model, current).limit(50).collect():
        dot = sum(a * b for a, b in zip(users[r["user"]], items[r["item"]]))
        assert math.isclose(dot, r["prediction"], rel_tol=1e-4, abs_tol=1e-4)


def test_unseen_recommendations_exclude_rated_items(spark, fitted):
    current, model = fitted
    unseen = ratings.recommend_unseen(model, current, 10)
    assert unseen.join(current, ["user", "item"]).count() == 0
    rows = unseen.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user"], []).append((r["rank"], r["score"], r["item"]))
    n_items = current.select("item").distinct().count()
    rated = {r["user"]: r["n"] for r in current.groupBy("user").agg(F.count("*").alias("n")).collect()}
    for user, recs in by_user.items():
        recs.sort()
        assert [x[0] for x in recs] == list(range(1, len(recs) + 1))
        assert all(a[1] >= b[1] for a, b in zip(recs, recs[1:]))
        assert len(recs) == min(10, n_items - rated[user])
    # equals the full ranking with rated items removed, for one user
    user = rows[0]["user"]
    full = ratings._explode_ranked(model.recommendForUserSubset(current.where(F.col("user") == user).select("user").distinct(), n_items))
    expect = [r["item"] for r in full.join(current, ["user", "item"], "left_anti").orderBy(F.desc("score"), "item").limit(10).collect()]
    assert [x[2] for x in sorted(by_user[user])] == expect


def test_top_items_are_sorted_and_distinct(fitted):
    _, model = fitted
    recs = ratings.recommend(model, 10).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user"], []).append((r["rank"], r["score"], r["item"]))
    for recs in by_user.values():
        recs.sort()
        assert len({x[2] for x in recs}) == len(recs)
        assert all(a[1] >= b[1] for a, b in zip(recs, recs[1:]))


@pytest.mark.parametrize("job", [ratings.movie_recommendation_report_job, ratings.titled_recommendations_job])
def test_every_user_gets_titled_items_in_order(spark, job):
    base = data_dir("sf0.001")
    by_user = {}
    titles = {r["item"]: r["title"] for r in ratings.load_titles(spark, base).collect()}
    for r in job(spark, base).orderBy("user", "rank").collect():
        by_user.setdefault(r["user"], []).append(r)
        assert r["title"] == titles.get(r["item"])
    current = ratings.load_current(spark, base)
    items = {r["item"] for r in current.select("item").distinct().collect()}
    assert set(by_user) == {r["user"] for r in current.select("user").distinct().collect()}
    for recs in by_user.values():
        assert [r["rank"] for r in recs] == list(range(1, min(10, len(items)) + 1))
        assert len({r["item"] for r in recs} & items) == len(recs)
        assert all(a["score"] >= b["score"] for a, b in zip(recs, recs[1:]))


def test_rejected_lines_are_stored(spark):
    base = data_dir("odd")
    ratings.ingest_ratings_job(spark, base)
    stored = spark.read.parquet(source_table_path(spark, base, "quarantine", "rating_lines")).collect()
    rejects = ratings.rating_rejects(read_raw(spark, base, "rating_lines")).collect()
    assert rejects and sorted(map(tuple, stored)) == sorted(map(tuple, rejects))


def test_newcomer_gets_unseen_items(spark):
    current = ratings.load_current(spark, data_dir("sf0.001"))
    out = ratings.recommend_for_new_user(current, 10, rank=4, iterations=3).collect()
    new_id = current.agg(F.max("user")).first()[0] + 1
    built = {r["item"] for r in ratings.newcomer_ratings(current, 10).collect()}
    assert {r["user"] for r in out} == {new_id}
    assert not built & {r["item"] for r in out}
    assert [r["rank"] for r in sorted(out, key=lambda r: r["rank"])] == list(range(1, len(out) + 1))


def test_iteration_sweep_laws(spark):
    current = ratings.load_current(spark, data_dir("sf0.001"))
    sweep = dict(ratings.als_iteration_sweep(current, iterations=(1, 3, 11)).collect())
    var = current.agg(F.var_pop("rating")).first()[0]
    assert sweep[11] < sweep[1]
    assert all(0 <= v < var for v in sweep.values())


def test_saved_model_scores_the_best_known_items(spark, tmp_path, monkeypatch):
    base = data_dir("sf0.001")
    spark.conf.set("spark.tablecraft.output.dir", str(tmp_path))
    try:
        first = {(r["user"], r["item"]): r["prediction"] for r in ratings.score_with_saved_model_job(spark, base).collect()}
        monkeypatch.setattr(ratings, "train_als", None)  # a stored model isn't fitted again
        again = {(r["user"], r["item"]): r["prediction"] for r in ratings.score_with_saved_model_job(spark, base).collect()}
    finally:
        spark.conf.unset("spark.tablecraft.output.dir")
    users = ratings.load_current(spark, base).select("user").distinct().count()
    assert first == again and len(first) == users * len({i for _, i in first}) == users * 10
    assert None not in first.values()


def test_user_blocks_do_not_follow_the_shuffle_partitions(spark):
    """More partitions for more data leave the model's blocks at one for each task slot, ten at least."""
    slots = max(10, spark.sparkContext.defaultParallelism)
    rows = [(user, user % 7 + 1, float(user % 5 + 1)) for user in range(1, 200)]
    current = spark.createDataFrame(rows, "user int, item int, rating double")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * slots)
    try:
        assert ratings.train_als(current, rank=2, iterations=1).userFactors.rdd.getNumPartitions() == slots
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
