"""The pipeline's stages keep clean documents and take out what they are for; texts and credentials are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_in_turn(spark, tmp_path):
    prose = [" ".join(f"word{(i * 31 + k * k) % 997}" for k in range(150)) for i in range(20)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(prose)]
    rows += [(20, prose[3] + " end", "en", "s0", 1), (21, "again " * 50, "en", "s1", 1), (22, None, None, None, None)]
    rows += [(23, prose[5][::-1] + " password = hunter2hunter2", "en", "s0", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    got = {r["doc_id"]: r for r in out.collect()}
    assert set(got) <= {*range(20), 23} and len(got) >= 10
    assert all("hunter2" not in r["text"] and len(r["token_ids"]) > 0 for r in got.values())


def test_quality_stage_learns_from_every_labelled_text(spark, tmp_path):
    """Good texts that compress unusually well are few among many short ones, and still kept."""
    dice = random.Random(5)
    words = [letter * 40 for letter in "abcdefghijkl"]
    unusual = [(i, " ".join(dice.choices(words, k=40))) for i in range(30_000, 30_050)]
    short = spark.range(30_000).select("id", F.lit("one two three four five six seven eight nine ten").alias("text"))
    docs = short.unionByName(spark.createDataFrame(unusual, "id long, text string")).withColumnRenamed("id", "doc_id")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path))
    assert kept.count() == 30_050
