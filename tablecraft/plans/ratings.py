"""Ratings, titles and latent-factor (ALS) recommendations.

Rating lines are ``user<TAB>item<TAB>rating<TAB>unix_seconds``; title lines are
``item|title|...``.  Repeated ratings of the same (user, item) are merged into
one current rating: the latest timestamp wins, a missing timestamp counts as
older than any, and equal timestamps go to the later line.  The merge is an
associative, commutative reduction (a max over a struct), so merging lines in
any batches, or the same batch twice, gives the same table.

The model is Spark ML's explicit-feedback ALS, whose regularisation is scaled
by each user's and item's rating count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import signed_whole, split_fields, strict_double, whole_number
from tablecraft.operators.ranking import top_k, top_k_per_key
from tablecraft.operators.relational import concat_by_key
from tablecraft.session import checkpoint_dir, source_table_path
from tablecraft.sources.store import is_missing, overwrite_table
from tablecraft.sources.tables import read_raw

MAX_ID = 2**31 - 1
RATING_COLUMNS = ["line_id", "user", "item", "rating", "ts"]
CURRENT_COLUMNS = ["user", "item", "rating", "ts"]


# ---------------------------------------------------------------------------
# Parsing and merging
# ---------------------------------------------------------------------------


def _classified_ratings(lines: DataFrame) -> DataFrame:
    f = split_fields(F.col("line"), "\t")
    typed = lines.select(
        "line_id",
        "line",
        F.size(f).alias("_n"),
        whole_number(F.get(f, 0), 1, MAX_ID).cast("int").alias("user"),
        whole_number(F.get(f, 1), 1, MAX_ID).cast("int").alias("item"),
        strict_double(F.get(f, 2)).alias("rating"),
        signed_whole(F.get(f, 3)).alias("ts"),
    )
    reason = (
        F.when(F.col("line") == "", "empty line")
        .when(F.col("_n") < 3, "too few fields")
        .when(F.col("user").isNull(), "user is not an id")
        .when(F.col("item").isNull(), "item is not an id")
        .when(F.col("rating").isNull(), "rating is not a number")
        .when((F.col("rating") < 1) | (F.col("rating") > 5), "rating out of range")
    )
    return typed.withColumn("reason", reason)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Every valid rating line: ``line_id, user, item, rating, ts`` (ts NULL when absent)."""
    return _classified_ratings(lines).where(F.col("reason").isNull()).select(*RATING_COLUMNS)


def rating_rejects(lines: DataFrame) -> DataFrame:
    """Rating lines that cannot be ratings, with line_id, line and the reason."""
    return _classified_ratings(lines).where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): latest ts wins, NULL ts oldest, ties to the larger line_id.

    Input and output carry ``line_id`` so that results can be merged again.
    """
    latest = ratings.groupBy("user", "item").agg(
        F.max(F.struct(F.col("ts").isNotNull().alias("_has"), "ts", "line_id", "rating")).alias("_r")
    )
    return latest.select("user", "item", F.col("_r.rating").alias("rating"), F.col("_r.ts").alias("ts"),
                         F.col("_r.line_id").alias("line_id"))


def merge_ratings(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of parsed ratings into a current-ratings table (idempotent)."""
    cols = ["user", "item", "rating", "ts", "line_id"]
    return current_ratings(table.select(*cols).unionByName(batch.select(*cols)))


MERGE_COLUMNS = ["user", "item", "rating", "ts", "line_id"]


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("user"), F.lit(buckets)).cast("int")


def _newest_versions(stored: DataFrame) -> dict[int, int]:
    """The newest version of each bucket, from the names of the table's folders."""
    found: dict[int, int] = {}
    for file in stored.inputFiles():
        bucket, version = map(int, re.search(r"/bucket=(\d+)/version=(\d+)/", file).groups())
        found[bucket] = max(version, found.get(bucket, 0))
    return found


def _at_versions(stored: DataFrame, versions: dict[int, int]) -> DataFrame:
    """The rows of the given version of each bucket; no other folder is read."""
    chosen = F.lit(False)
    for version in sorted(set(versions.values())):
        buckets = [b for b, v in versions.items() if v == version]
        chosen = chosen | ((F.col("version") == version) & F.col("bucket").isin(buckets))
    return stored.where(chosen).select(*MERGE_COLUMNS)


def read_ratings_table(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a ratings table kept by :func:`upsert_ratings_into`."""
    stored = spark.read.parquet(path)
    return _at_versions(stored, _newest_versions(stored))


def upsert_ratings_into(spark: SparkSession, path: str, batch: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge parsed ratings ``batch`` into the table under ``path``; returns the current table.

    The table is split into ``buckets`` by a hash of the user and every bucket
    keeps numbered versions (``bucket=B/version=N``).  A merge reads the newest
    version of only the buckets the batch touches and adds a newer one; other
    buckets are not rewritten.  Readers take each bucket's newest version, so
    applying the same batch twice gives the same content.
    """
    merged, version = current_ratings(batch), 1
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
    else:
        newest = _newest_versions(stored)
        touched = {r["bucket"] for r in batch.select(_bucket(buckets).alias("bucket")).distinct().collect()}
        merged = merge_ratings(_at_versions(stored, {b: v for b, v in newest.items() if b in touched}), batch)
        version = max(newest.values()) + 1
    placed = merged.select(*MERGE_COLUMNS, _bucket(buckets).alias("bucket"), F.lit(version).alias("version"))
    # a few files per bucket, however many tasks merged it
    placed = placed.repartition("bucket", F.pmod(F.xxhash64("item"), F.lit(4)))
    placed.write.mode("append").partitionBy("bucket", "version").parquet(path)
    return read_ratings_table(spark, path)


def parse_titles(lines: DataFrame) -> DataFrame:
    """One title per item; the first line (smallest line_id) of an item wins."""
    f = split_fields(F.col("line"), "|")
    typed = lines.select(
        "line_id", whole_number(F.get(f, 0), 1, MAX_ID).cast("int").alias("item"), F.get(f, 1).alias("title")
    ).where(F.col("item").isNotNull())
    first = typed.groupBy("item").agg(F.min(F.struct("line_id", "title")).alias("_r"))
    return first.select("item", F.col("_r.title").alias("title"))


def title_rejects(lines: DataFrame) -> DataFrame:
    """Title lines whose first field is not an item id, with line_id and line."""
    f = split_fields(F.col("line"), "|")
    return lines.where(whole_number(F.get(f, 0), 1, MAX_ID).isNull()).select("line_id", "line")


# ---------------------------------------------------------------------------
# Catalogue reports
# ---------------------------------------------------------------------------


def with_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``title`` by item (NULL when unknown).

    No broadcast is forced: the catalogue grows with the data, so Spark's
    adaptive planner broadcasts it only when its measured size is small.
    """
    return df.join(titles, "item", "left")


def most_rated(current: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most current ratings, with titles; ties by item."""
    counts = current.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    best = top_k(counts, [F.col("n").desc(), F.col("item").asc()], k)
    return with_titles(best, titles).select("rank", "item", "title", "n")


def title_mean_ratings(current: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings and mean rating of every rated item, with its title."""
    stats = current.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    return with_titles(stats, titles).select("item", "title", "n", "mean_rating")


def rated_items_without_title(current: DataFrame, titles: DataFrame) -> DataFrame:
    """Rated items the catalogue does not know, with their rating counts."""
    counts = current.groupBy("item").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.join(titles, "item", "left_anti")


def titles_never_rated(current: DataFrame, titles: DataFrame) -> DataFrame:
    """Catalogue items that nobody has rated."""
    return titles.join(current.select("item").distinct(), "item", "left_anti").select("item", "title")


def rating_value_counts(current: DataFrame) -> DataFrame:
    """How often each rating value is given among current ratings."""
    return current.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def rating_count_distribution(current: DataFrame) -> DataFrame:
    """Users grouped by how many items they rated, in power-of-two buckets [low, high].

    Shows the activity skew a recommender has to cope with: users and
    ratings per bucket 1, 2-3, 4-7, 8-15, ...
    """
    per_user = current.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    # the largest power of two not above n, from n's bit length (exact, unlike log2)
    low = F.expr("shiftleft(1L, length(bin(n)) - 1)")
    return per_user.groupBy(low.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("ratings")
    ).select("bucket_low", (F.col("bucket_low") * 2 - 1).alias("bucket_high"), "users", "ratings")


def rating_text(rating: F.Column) -> F.Column:
    """A whole rating without decimals ('4'), any other as its shortest decimal ('4.5')."""
    return F.when(rating == F.floor(rating), F.floor(rating).cast("bigint").cast("string")).otherwise(
        rating.cast("string")
    )


def rating_strings_by_user(ratings: DataFrame, piece_seconds: int = 30 * 86_400) -> DataFrame:
    """Each user's ratings joined as text with no separator, by ts (NULL first) then line_id.

    Texts are built per ``piece_seconds`` of time and then joined, so a user with
    very many ratings is spread over tasks and only short texts come together.
    """
    texts = ratings.select(
        "user", "ts", "line_id", rating_text(F.col("rating")).alias("_t"), F.floor(F.col("ts") / piece_seconds).alias("_piece")
    )
    count = F.count(F.lit(1)).alias("n")
    pieces = concat_by_key(texts, ["user", "_piece"], "_t", ["ts", "line_id"], also=[count])
    joined = concat_by_key(pieces, ["user"], "text", ["_piece"], out="history", also=[F.sum("n").alias("n")])
    return joined.select("user", "n", "history")


def user_rating_history(current: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """Per user: items rated and the ``k`` highest-rated items (ties by item) with titles."""
    per_user = current.groupBy("user").agg(F.count(F.lit(1)).alias("n_rated"))
    best = top_k_per_key(current, ["user"], [F.col("rating").desc(), F.col("item").asc()], k)
    out = best.join(per_user, "user")
    return with_titles(out, titles).select("user", "n_rated", "rank", "item", "title", "rating")


# ---------------------------------------------------------------------------
# Latent-factor model
# ---------------------------------------------------------------------------


def _user_blocks(spark: SparkSession) -> int:
    return max(10, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def train_als(
    current: DataFrame,
    rank: int = 20,
    iterations: int = 15,
    reg: float = 0.01,
    seed: int = 0,
    item_blocks: int = 10,
) -> ALSModel:
    """Explicit-feedback ALS; lineage is cut at the session's checkpoint folder.

    There is a block of users for every task slot.  Each iteration sends the item
    factors to all user blocks, so blocks that follow the shuffle partitions,
    which grow with the data, would make iterations slower than the data does.
    """
    spark = current.sparkSession
    checkpoint_dir(spark)
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
        implicitPrefs=False,
        nonnegative=False,
        seed=seed,
        numUserBlocks=max(10, spark.sparkContext.defaultParallelism),
        numItemBlocks=item_blocks,
        checkpointInterval=10,
    )
    return als.fit(current.select("user", "item", "rating"))


def latent_factors(model: ALSModel) -> DataFrame:
    """The fitted user and item factor vectors as ``side, id, features``."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def predict_pairs(model: ALSModel, current: DataFrame) -> DataFrame:
    """Predicted score beside the true rating for every given (user, item) pair."""
    return model.transform(current.select("user", "item", "rating")).select(
        "user", "item", "rating", F.col("prediction").cast("float").alias("prediction")
    )


def score_best_known(model: ALSModel, current: DataFrame, k: int = 10) -> DataFrame:
    """Predicted score of the ``k`` most rated items for every user, rated or not: (user, item, prediction)."""
    counts = current.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    items = top_k(counts, [F.col("n").desc(), F.col("item").asc()], k).agg(F.collect_list("item")).scalar()
    pairs = current.select("user").distinct().select("user", F.explode(items).alias("item"))
    return model.transform(pairs).select("user", "item", F.col("prediction").cast("float").alias("prediction"))


def training_mse(model: ALSModel, current: DataFrame) -> DataFrame:
    """Rows and mean squared error of the model on the given ratings."""
    scored = predict_pairs(model, current)
    err = F.col("rating") - F.col("prediction")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))


def _explode_ranked(recs: DataFrame) -> DataFrame:
    """Recommendation arrays to rows, ordered by score descending then item ascending."""
    ordered = F.array_sort(
        "recommendations",
        lambda a, b: F.when(a["rating"] > b["rating"], -1)
        .when(a["rating"] < b["rating"], 1)
        .when(a["item"] < b["item"], -1)
        .when(a["item"] > b["item"], 1)
        .otherwise(0),
    )
    return recs.select("user", F.posexplode(ordered).alias("pos", "r")).select(
        "user",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.item").alias("item"),
        F.col("r.rating").cast("float").alias("score"),
    )


def recommend(model: ALSModel, k: int = 10) -> DataFrame:
    """Every user's ``k`` best-scored items, rated items included (blocked top-k per user)."""
    return _explode_ranked(model.recommendForAllUsers(k))


#: Scores that a task holds at once, a few users times a block of items.
SCORES_AT_ONCE = 4_000_000


def _best_unseen(users: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each user's ``k`` best-scored items of a block but for those in ``rated``; items that tie with the last stay."""
    items = items.sort_values("item")
    ids, factors = items["item"].to_numpy(), np.array(items["features"].tolist(), dtype=np.float32)
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    found = [pd.DataFrame({"user": [], "item": [], "score": []})]
    for start in range(0, len(users) if len(ids) else 0, step):
        part = users.iloc[start : start + step]
        scores = np.array(part["features"].tolist(), dtype=np.float32) @ factors.T
        rated = np.concatenate(part["rated"].to_list())
        row, column = np.repeat(np.arange(len(part)), part["rated"].map(len)), np.searchsorted(ids, rated)
        known = np.append(ids, -1)[column] == rated
        scores[row[known], column[known]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
        found.append(pd.DataFrame({"user": part["user"].to_numpy()[row], "item": ids[column], "score": scores[row, column]}))
    return pd.concat(found[1:] or found)


def recommend_unseen(model: ALSModel, current: DataFrame, k: int = 10, item_blocks: int = 10) -> DataFrame:
    """Every user's ``k`` best-scored items among those the user has not rated."""
    return best_unseen_items(model.userFactors, model.itemFactors, current, k, item_blocks)


def best_unseen_items(
    user_factors: DataFrame, item_factors: DataFrame, current: DataFrame, k: int = 10, item_blocks: int = 10
) -> DataFrame:
    """The ``k`` best-scored items that each user of ``user_factors`` has no rating for in ``current``.

    Users and items are dealt over blocks, and a task scores one block of users
    against one of items.  Rated items are masked before the best are chosen, so
    a user with a long history costs no more than others; of such a user, a task
    sees only the rated items of its block.
    """
    user_blocks = _user_blocks(current.sparkSession)
    item_block = F.pmod(F.xxhash64("item"), F.lit(item_blocks)).alias("item_block")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rated = current.groupBy("user", item_block).agg(F.collect_list("item").alias("rated"))
    users = (
        user_factors.select(F.col("id").alias("user"), "features", every(item_blocks).alias("item_block"))
        .join(rated, ["user", "item_block"], "left")
        .withColumn("rated", F.coalesce("rated", F.array().cast("array<int>")))
        .withColumn("user_block", F.pmod(F.xxhash64("user"), F.lit(user_blocks)))
    )
    items = item_factors.withColumnRenamed("id", "item").select(
        "item", "features", item_block, every(user_blocks).alias("user_block")
    )
    blocks = ["user_block", "item_block"]
    best = users.groupBy(*blocks).cogroup(items.groupBy(*blocks)).applyInPandas(
        lambda u, i: _best_unseen(u, i, k), "user int, item int, score float"
    )
    ranked = top_k_per_key(best, ["user"], [F.col("score").desc(), F.col("item").asc()], k)
    return ranked.select("user", "rank", "item", "score")


def newcomer_ratings(current: DataFrame, k: int = 10, rating: float = 5.0) -> DataFrame:
    """A new user (largest id + 1) who gives ``rating`` to the ``k`` most-rated items."""
    counts = current.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, [F.col("n").desc(), F.col("item").asc()], k)
    new_id = current.select(F.max("user") + 1).scalar()
    return top.select(
        new_id.cast("int").alias("user"),
        "item",
        F.lit(rating).alias("rating"),
        F.lit(None).cast("bigint").alias("ts"),
        F.lit(None).cast("bigint").alias("line_id"),
    )


def recommend_for_new_user(current: DataFrame, k: int = 10, **als_params) -> DataFrame:
    """Add a newcomer who rates the ``k`` most-rated items, refit, and recommend ``k`` unseen items."""
    newcomer = newcomer_ratings(current, k).persist()
    try:
        new_id = newcomer.agg(F.max("user")).first()[0]
        if new_id is None or new_id > MAX_ID:
            raise ValueError("no id left for a new user")
        merged = merge_ratings(current, newcomer)
        model = train_als(merged, **als_params)
        recs = _explode_ranked(model.recommendForUserSubset(newcomer.select("user").distinct(), 2 * k))
        unseen = recs.drop("rank").join(newcomer.select("user", "item"), ["user", "item"], "left_anti")
        ranked = top_k_per_key(unseen, ["user"], [F.col("score").desc(), F.col("item").asc()], k)
        return ranked.select("user", "rank", "item", "score")
    finally:
        newcomer.unpersist()


def fit_at_once(spark: SparkSession, fit: Callable, settings: Sequence, at_once: int = 4) -> list:
    """``fit(setting)`` for every setting, a few at a time, so that one fit's small stages don't leave the cluster idle."""
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), settings, chunksize=1)


def als_iteration_sweep(current: DataFrame, iterations=(1, 2, 3, 5, 7, 9, 11), rank: int = 20, reg: float = 0.01) -> DataFrame:
    """Training error after each iteration count, every fit on the same cached ratings."""
    spark = current.sparkSession
    current = current.select("user", "item", "rating").persist()
    try:
        error = lambda it: training_mse(train_als(current, rank=rank, iterations=it, reg=reg), current).first()["mse"]
        rows = list(zip(iterations, fit_at_once(spark, error, iterations)))
    finally:
        current.unpersist()
    return spark.createDataFrame(rows, "iterations int, training_mse double")


# ---------------------------------------------------------------------------
# Job entry points
# ---------------------------------------------------------------------------


def load_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid rating line of the ``rating_lines`` table below ``base_dir``."""
    return parse_ratings(read_raw(spark, base_dir, "rating_lines"))


def load_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rating per (user, item) from the ``rating_lines`` table below ``base_dir``."""
    return current_ratings(load_ratings(spark, base_dir))


def load_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One title per item from the ``title_lines`` table below ``base_dir``."""
    return parse_titles(read_raw(spark, base_dir, "title_lines"))


def ingest_ratings_job(spark, base_dir):
    """Parse rating lines, quarantine rejects with a reason, store and return the ratings."""
    lines = read_raw(spark, base_dir, "rating_lines")
    overwrite_table(rating_rejects(lines), source_table_path(spark, base_dir, "quarantine", "rating_lines"))
    return overwrite_table(parse_ratings(lines), source_table_path(spark, base_dir, "ratings"))


def upsert_ratings_job(spark, base_dir):
    """Merge every rating line into the current-ratings table kept for this source and return it.

    Running it again merges the same lines again, which leaves the table as it was.
    """
    path = source_table_path(spark, base_dir, "current_ratings")
    return upsert_ratings_into(spark, path, load_ratings(spark, base_dir)).select(*CURRENT_COLUMNS)


def ingest_titles_job(spark, base_dir):
    """Parse the title catalogue, quarantine lines without an item id, store and return titles."""
    lines = read_raw(spark, base_dir, "title_lines")
    overwrite_table(title_rejects(lines), source_table_path(spark, base_dir, "quarantine", "title_lines"))
    return overwrite_table(parse_titles(lines), source_table_path(spark, base_dir, "titles"))


def _fit(spark, base_dir, **params):
    current = load_current(spark, base_dir)
    return current, train_als(current, **params)


def _fit_and_store(spark, base_dir, current):
    model = train_als(current)
    model.write().overwrite().save(source_table_path(spark, base_dir, "models", "als"))
    return model


def score_with_saved_model_job(spark, base_dir):
    """How each user would like the ten most rated items, by the stored model; fits one only if none is stored."""
    current = load_current(spark, base_dir)
    try:
        model = ALSModel.load(source_table_path(spark, base_dir, "models", "als"))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        model = _fit_and_store(spark, base_dir, current)
    return score_best_known(model, current, 10)


def movie_recommendation_report_job(spark, base_dir):
    """Whole recommendation job: ingest, merge, fit, save the model, titled top-10 per user."""
    ingest_ratings_job(spark, base_dir)
    current = upsert_ratings_job(spark, base_dir)
    titles = ingest_titles_job(spark, base_dir)
    model = _fit_and_store(spark, base_dir, current)
    recs = recommend(model, 10)
    return with_titles(recs, titles).select("user", "rank", "item", "title", "score")


def als_iteration_sweep_job(spark, base_dir):
    """Training error of the rank-20 model after 1, 2, 3, 5, 7, 9 and 11 iterations."""
    return als_iteration_sweep(load_current(spark, base_dir))


def als_latent_factors_job(spark, base_dir):
    """User and item factors of the rank-20, 15-iteration model."""
    _, model = _fit(spark, base_dir)
    return latent_factors(model)


def predict_rating_pairs_job(spark, base_dir):
    """Prediction beside the current rating for every rated pair."""
    current, model = _fit(spark, base_dir)
    return predict_pairs(model, current)


def als_training_mse_job(spark, base_dir):
    """Mean squared error of the model on its own training ratings."""
    current, model = _fit(spark, base_dir)
    return training_mse(model, current)


def recommend_top_items_job(spark, base_dir):
    """Every user's ten best-scored items, rated items included."""
    _, model = _fit(spark, base_dir)
    return recommend(model, 10)


def recommend_unseen_items_job(spark, base_dir):
    """Every user's ten best-scored items among those not yet rated."""
    current, model = _fit(spark, base_dir)
    return recommend_unseen(model, current, 10)


def titled_recommendations_job(spark, base_dir):
    """Every user's ten best-scored items with their titles."""
    _, model = _fit(spark, base_dir)
    return with_titles(recommend(model, 10), load_titles(spark, base_dir)).select(
        "user", "rank", "item", "title", "score"
    )


def user_rating_history_job(spark, base_dir):
    """Items rated per user and their ten highest-rated items with titles."""
    return user_rating_history(load_current(spark, base_dir), load_titles(spark, base_dir), 10)


def recommend_for_new_user_job(spark, base_dir):
    """Ten unseen recommendations for a newcomer who rates the ten most-rated items 5."""
    return recommend_for_new_user(load_current(spark, base_dir), 10)


def most_rated_titles_job(spark, base_dir):
    """The ten items with the most current ratings, with titles."""
    return most_rated(load_current(spark, base_dir), load_titles(spark, base_dir), 10)


def title_mean_ratings_job(spark, base_dir):
    """Ratings and mean rating of every rated item with its title."""
    return title_mean_ratings(load_current(spark, base_dir), load_titles(spark, base_dir))


def rated_items_without_title_job(spark, base_dir):
    """Rated items missing from the title catalogue."""
    return rated_items_without_title(load_current(spark, base_dir), load_titles(spark, base_dir))


def titles_never_rated_job(spark, base_dir):
    """Catalogue titles nobody has rated."""
    return titles_never_rated(load_current(spark, base_dir), load_titles(spark, base_dir))


def rating_value_counts_job(spark, base_dir):
    """How often each rating value is given."""
    return rating_value_counts(load_current(spark, base_dir))


def rating_count_distribution_job(spark, base_dir):
    """Users and ratings per power-of-two bucket of items rated."""
    return rating_count_distribution(load_current(spark, base_dir))


def rating_strings_by_user_job(spark, base_dir):
    """Each user's ratings in time order as one text."""
    return rating_strings_by_user(load_ratings(spark, base_dir))
