"""Similar items and the tuning report, on small ratings and against plain computations."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import similarity, tuning

SCHEMA = "user int, item int, rating double, ts bigint"


def _plain_similar(rows, k):
    by_item = defaultdict(dict)
    for user, item, rating, _ in rows:
        by_item[item][user] = rating
    size = {i: math.sqrt(sum(r * r for r in users.values())) for i, users in by_item.items()}
    found = {}
    for a in by_item:
        alike = []
        for b in by_item:
            common = by_item[a].keys() & by_item[b].keys()
            if a != b and common:
                product = sum(by_item[a][u] * by_item[b][u] for u in common)
                alike.append((-round(product / (size[a] * size[b]), 9), b, len(common)))
        found.update({(a, n + 1): (b, c, pytest.approx(-s)) for n, (s, b, c) in enumerate(sorted(alike)[:k])})
    return found


def test_similar_items_with_a_user_who_rated_everything(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ITEMS_AT_ONCE", 7)  # deal the long history over many pieces
    rng = random.Random(1)
    rows = [(1, item, float(rng.randint(1, 5)), 0) for item in range(1, 61)]
    rows += [(u, i, float(rng.randint(1, 5)), 0) for u in range(2, 30) for i in rng.sample(range(1, 61), 4)]
    rows += [(99, 1000, 5.0, 0)]  # an item without partners has no rows
    got = similarity.similar_items(spark.createDataFrame(rows, SCHEMA), 5).collect()
    assert {(r["item"], r["rank"]): (r["similar_item"], r["n_common"], r["similarity"]) for r in got} == _plain_similar(rows, 5)


def test_newest_rating_is_held_out(spark):
    rows = [(1, 10, 3.0, 5), (1, 11, 4.0, 9), (1, 12, 4.0, 9), (2, 10, 2.0, 1), (3, 10, 1.0, None), (3, 9, 1.0, -4), (4, 7, 1.0, None), (4, 8, 1.0, None)]
    training, held_out = tuning.hold_out_newest(spark.createDataFrame(rows, SCHEMA))
    assert {(r["user"], r["item"]) for r in held_out.collect()} == {(1, 12), (3, 9), (4, 8)}
    assert {(r["user"], r["item"]) for r in training.collect()} == {(1, 10), (1, 11), (2, 10), (3, 10), (4, 7)}


def test_no_held_out_rating_reaches_a_fit(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(u, i, float(rng.randint(1, 5)), rng.randint(0, 99)) for u in range(1, 40) for i in rng.sample(range(1, 25), 6)]
    rows += [(1, 500, 4.0, 1000)]  # rated by nobody else, so it can't be scored
    current = spark.createDataFrame(rows, SCHEMA)
    fitted, fit = [], tuning.train_als

    def watched(ratings, **settings):
        fitted.append({(r["user"], r["item"]) for r in ratings.collect()})
        return fit(ratings, **settings)

    monkeypatch.setattr(tuning, "train_als", watched)
    report = tuning.tuning_report(current, ranks=(2, 3), regularisations=(0.01, 0.2)).collect()
    held_out = {(r["user"], r["item"]) for r in tuning.hold_out_newest(current)[1].collect()}
    assert len(fitted) == 4 and len(held_out) == 39
    assert all(not seen & held_out and len(seen) == len(rows) - 39 for seen in fitted)
    assert [(r["rank"], r["regularisation"]) for r in report] == [(2, 0.01), (2, 0.2), (3, 0.01), (3, 0.2)]
    assert {(r["n_train"], r["n_scored"], r["n_unscored"]) for r in report} == {(len(rows) - 39, 38, 1)}
    assert report[0]["train_mse"] < report[1]["train_mse"] and report[2]["train_mse"] < report[3]["train_mse"]
    assert [r["best"] for r in report].index(True) == min(range(4), key=lambda i: report[i]["test_mse"])


def test_report_without_ratings(spark):
    report = tuning.tuning_report(spark.createDataFrame([], SCHEMA), ranks=(2,), regularisations=(0.1,)).collect()
    assert [tuple(r) for r in report] == [(2, 0.1, 0, 0, 0, None, None, None, False)]


def test_tuning_report_computes_its_ratings_once(spark):
    """However often the report needs the ratings, each row is made once."""
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(rating):
        made.add(1)
        return rating

    rows = [(user, item, float((user + item) % 5 + 1), user + item) for user in range(1, 21) for item in range(1, 6)]
    current = spark.createDataFrame(rows, SCHEMA).withColumn("rating", counted("rating"))
    tuning.tuning_report(current, ranks=(2,), regularisations=(0.1,), iterations=1).collect()
    assert made.value == len(rows)
