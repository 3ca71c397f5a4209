"""Classify documents by their text and by the sites they come from.

A logistic regression on a text's form gives each document a probability of
being good.  Sites differ, and most have few documents, so their averages are
shrunk: a host's towards that of all documents, a path's (a part of a host)
towards its host's.  How strongly follows from the data: the less hosts differ
beyond chance, the more documents it takes to move away from the average.
A document's score joins the odds of its own text with those of its path, from
which its own share is taken out.

Sites are aggregated per task before the shuffle and joined back as small
tables, so a site with a third of all documents is no bottleneck.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.sampling import hash_uniform
from tablecraft.session import checkpoint_dir

#: Labelled documents that the regression is fitted on at most.
SAMPLE = 20_000

_FEATURES = ["size", "variety", "line_variety", "word_length", "symbols", "capitals", "digits", "marks"]


def text_features(text: Column) -> list[Column]:
    """Numbers between 0 and about 1 that describe a text's form; all 0 for a null or blank text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")
    count = F.greatest(F.length(text), F.lit(1))
    share = lambda chars: (F.length(text) - F.length(F.translate(text, chars, ""))) / count
    variety = lambda items: F.size(F.array_distinct(items)) / F.greatest(F.size(items), F.lit(1))
    values = [
        F.log1p(F.size(words).cast("double")) / 10,
        variety(words),
        variety(lines),
        F.least(count / F.greatest(F.size(words), F.lit(1)), F.lit(50.0)) / 50,
        share("#*$%&|<>{}\\^~"),
        share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        share("0123456789"),
        share("!?"),
    ]
    blank = F.size(words) == 0
    return [F.when(blank, 0.0).otherwise(v).alias(n) for n, v in zip(_FEATURES, values, strict=True)]


def _logit(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(safe / (1 - safe))


def _with_text_odds(rows: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """Add ``p``, the probability by text alone, from a regression on at most ``sample`` labelled rows."""
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = known.orderBy(hash_uniform(3, "doc_id"), "doc_id").limit(sample)
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    labelled = assembler.transform(rows.join(chosen, "doc_id")).select("label", "features").checkpoint()
    classes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(classes) < 2:  # nothing to tell apart
        return rows.withColumn("p", F.lit(float(next(iter(classes), 0.5))))
    model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50).fit(labelled)
    return model.transform(assembler.transform(rows)).withColumn("p", vector_to_array("probability")[1])


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """Score every row: (doc_id, text_score, host_score, path_score, score, kept).

    ``host`` and ``path`` name the columns of the two levels; null is a value
    of its own.  ``labels`` has doc_id and quality (1 good, 0 bad; others are
    ignored); without labels of both classes the text tells nothing and every
    score is the labels' only class, or 0.5 and kept.  A null text is judged as
    a blank one.  Rows that repeat a doc_id are judged one by one.
    """
    checkpoint_dir(docs.sparkSession)  # checkpoint() needs the shared folder to be set
    level = lambda c: F.coalesce(F.concat(F.lit("="), docs[c].cast("string")), F.lit(""))
    rows = docs.select("doc_id", level(host).alias("host"), level(path).alias("path"), *text_features(docs["text"]))
    scored = _with_text_odds(rows.checkpoint(), labels, sample).select("doc_id", "host", "path", "p")

    paths = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q"))
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(f"host_{c}") for c in "nsq"))
    # moments of the host averages: what they vary by beyond the chance of few documents
    mean = F.sum("host_s") / F.sum("host_n")
    inside = F.greatest((F.sum("host_q") - F.sum(F.col("host_s") * F.col("host_s") / F.col("host_n"))) / F.sum("host_n"), F.lit(1e-9))
    squares = F.sum(F.col("host_s") * F.col("host_s") / F.col("host_n")) / F.sum("host_n") - mean * mean
    between = F.greatest(squares - inside * F.count(F.lit(1)) / F.sum("host_n"), F.lit(1e-9))
    world = hosts.agg(mean.alias("mean"), F.least(F.greatest(inside / between, F.lit(2.0)), F.lit(1e6)).alias("weight")).first()
    overall, weight = F.lit(world["mean"] if world["mean"] is not None else 0.5), F.lit(world["weight"] or 2.0)

    sites = paths.drop("q").join(hosts.drop("host_q"), "host")
    host_score = (F.col("host_s") - F.col("p") + weight * overall) / (F.col("host_n") - 1 + weight)
    path_score = (F.col("s") - F.col("p") + weight * F.col("host_score")) / (F.col("n") - 1 + weight)
    odds = _logit(F.col("p")) + _logit(F.col("path_score")) - _logit(overall)
    return (
        scored.join(sites, ["host", "path"])
        .withColumn("host_score", host_score)
        .withColumn("path_score", path_score)
        .withColumn("score", 1 / (1 + F.exp(-odds)))
        .select("doc_id", F.col("p").alias("text_score"), "host_score", "path_score", "score", (F.col("score") >= 0.5).alias("kept"))
    )
