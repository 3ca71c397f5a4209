"""Choosing the recommender's settings by its errors on ratings it has not seen."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.plans.ratings import fit_at_once, load_current, train_als, training_mse

REPORT_SCHEMA = (
    "rank int, regularisation double, n_train bigint, n_scored bigint, n_unscored bigint, "
    "train_mse double, test_mse double, baseline_mse double, best boolean"
)


def hold_out_newest(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current ratings into training rows and the newest row of every user with two or more.

    A missing time is older than any other, and of equally new rows the one of
    the largest item is held out.
    """
    age = F.struct(F.col("ts").isNotNull(), F.col("ts"), F.col("item"))
    newest = current.groupBy("user").agg(F.max_by("item", age).alias("item"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    pairs = newest.select("user", "item")
    return current.join(pairs, ["user", "item"], "left_anti"), current.join(pairs, ["user", "item"], "left_semi")


def tuning_report(
    current: DataFrame, ranks: Sequence[int] = (10, 20), regularisations: Sequence[float] = (0.01, 0.05, 0.2), **als_params
) -> DataFrame:
    """Errors on training and held-out ratings for every rank and regularisation, the best marked.

    A held-out rating whose item nobody else rated can't be predicted and counts
    as unscored.  ``baseline_mse`` is the error of predicting each item's mean
    training rating.  The ratings are parsed once, and all fits share one cached
    training set.  Without training or scored rows the errors over them are
    NULL, and no setting is best.
    """
    current = current.select("user", "item", "rating", "ts").persist()
    training, held_out = (part.select("user", "item", "rating") for part in hold_out_newest(current))
    training = training.persist()
    means = training.groupBy("item").agg(F.avg("rating").alias("mean"))
    scored = held_out.join(means, "item").persist()
    try:
        n_train, n_held_out = training.count(), held_out.count()
        off = F.col("rating") - F.col("mean")
        n_scored, baseline = scored.agg(F.count(F.lit(1)), F.avg(off * off)).first()

        def errors(setting):
            if not n_train:
                return None, None
            model = train_als(training, rank=setting[0], reg=setting[1], **als_params)
            return tuple(training_mse(model, part).first()["mse"] for part in (training, scored))

        settings = list(product(ranks, regularisations))
        found = fit_at_once(current.sparkSession, errors, settings)
    finally:
        current.unpersist()
        training.unpersist()
        scored.unpersist()
    best = min(((test, *setting) for setting, (_, test) in zip(settings, found) if test is not None), default=())
    rows = [
        (*setting, n_train, n_scored, n_held_out - n_scored, *error, baseline, setting == best[1:])
        for setting, error in zip(settings, found)
    ]
    return current.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def recommender_tuning_report_job(spark, base_dir):
    """Errors of six recommendation models on each user's newest rating, which no model has seen."""
    return tuning_report(load_current(spark, base_dir))
