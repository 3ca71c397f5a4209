"""Word statistics over a text corpus.

Tokens are produced by splitting each line at single spaces (see
:func:`tablecraft.functions.split_words`): case, punctuation and all Unicode
characters stay as written.  Counting explodes tokens inside the scan stage
and aggregates partially before the shuffle, so the most frequent words of a
Zipf-like vocabulary are pre-counted in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import characters, split_words
from tablecraft.operators.ranking import top_k
from tablecraft.session import source_table_path
from tablecraft.sources.store import overwrite_table
from tablecraft.sources.tables import read_raw


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_id``, ``position`` (from 0) and ``word``."""
    return lines.select("line_id", F.posexplode(split_words(F.col("line"))).alias("position", "word")).select(
        "line_id", F.col("position").cast("int").alias("position"), "word"
    )


def words(lines: DataFrame) -> DataFrame:
    """Just the tokens, for counting."""
    return lines.select(F.explode(split_words(F.col("line"))).alias("word"))


def token_count(lines: DataFrame) -> DataFrame:
    """Total number of tokens, summed from array sizes without exploding."""
    return lines.agg(F.coalesce(F.sum(F.size(split_words(F.col("line")))), F.lit(0)).cast("bigint").alias("n"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token (the empty token included)."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """Number of distinct tokens."""
    return word_counts(lines).agg(F.count(F.lit(1)).alias("n"))


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (deterministic)."""
    return words(lines).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("estimate"))


def top_words(lines: DataFrame, k: int = 10, min_len: int = 0) -> DataFrame:
    """The ``k`` most frequent tokens, optionally of at least ``min_len`` code points."""
    toks = words(lines)
    if min_len > 0:
        toks = toks.where(F.length("word") >= min_len)
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


def term_weights(lines: DataFrame) -> DataFrame:
    """How characteristic each word is of each line that holds it: (line_id, word, n, n_lines, weight).

    The weight is the word's count in the line times the logarithm of the share
    of lines it is in, inverted.  Empty tokens are no words, and lines without
    words don't count.  Lines are counted from per-line counts, partially in each
    task, so a word of every line is no bottleneck.
    """
    tokens = lines.select("line_id", F.explode(split_words(F.col("line"))).alias("word")).where("word != ''")
    per_line = tokens.groupBy("line_id", "word").agg(F.count(F.lit(1)).alias("n"))
    per_word = per_line.groupBy("word").agg(F.count(F.lit(1)).alias("n_lines"))
    has_word = F.exists(split_words(F.col("line")), lambda w: w != "")
    total = lines.agg(F.count_if(has_word)).scalar()
    return per_line.join(per_word, "word").select(
        "line_id", "word", "n", "n_lines", (F.col("n") * F.ln(total / F.col("n_lines"))).alias("weight")
    )


def character_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every code point inside tokens (spaces never occur).

    Words are counted first, so a word's characters are taken apart only once.
    """
    chars = word_counts(lines).select(F.explode(characters(F.col("word"))).alias("ch"), "n")
    return chars.groupBy("ch").agg(F.sum("n").alias("n"))


def corpus_word_report(lines: DataFrame, k: int = 10, min_len: int = 6) -> DataFrame:
    """Token total, vocabulary size, top words and top long words as one table.

    Every section derives from one word-count aggregation, whose shuffle
    Spark computes once and reuses across the union.
    """
    counts = word_counts(lines)
    totals = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("vocabulary"))
    sections = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("tokens").alias("section"), F.lit(1).alias("rank"),
                         F.lit(None).cast("string").alias("word"), F.coalesce("tokens", F.lit(0)).alias("n")),
                F.struct(F.lit("vocabulary").alias("section"), F.lit(1).alias("rank"),
                         F.lit(None).cast("string").alias("word"), F.col("vocabulary").alias("n")),
            )
        )
    )
    order = [F.col("n").desc(), F.col("word").asc()]
    top = top_k(counts, order, k).select(F.lit("top_words").alias("section"), "rank", "word", "n")
    long = top_k(counts.where(F.length("word") >= min_len), order, k).select(
        F.lit("top_long_words").alias("section"), "rank", "word", "n"
    )
    out = sections.unionByName(top).unionByName(long)
    return out.select(
        "section", F.col("rank").cast("int").alias("rank"), "word", F.col("n").cast("bigint").alias("n")
    )


# ---------------------------------------------------------------------------
# Job entry points
# ---------------------------------------------------------------------------


def load_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``corpus_lines`` table below ``base_dir``."""
    return read_raw(spark, base_dir, "corpus_lines")


def tokenize_corpus_job(spark, base_dir):
    """Write the token table (line_id, position, word) and return it."""
    tokens = tokenize(load_lines(spark, base_dir))
    return overwrite_table(tokens, source_table_path(spark, base_dir, "corpus_tokens"))


def corpus_word_report_job(spark, base_dir):
    """Token total, vocabulary, top words and top long words of the corpus as one table."""
    return corpus_word_report(load_lines(spark, base_dir))


def token_count_job(spark, base_dir):
    """Total number of tokens in the corpus."""
    return token_count(load_lines(spark, base_dir))


def word_counts_job(spark, base_dir):
    """Occurrences of every distinct corpus token."""
    return word_counts(load_lines(spark, base_dir))


def vocabulary_size_job(spark, base_dir):
    """Number of distinct corpus tokens."""
    return vocabulary_size(load_lines(spark, base_dir))


def top_words_job(spark, base_dir):
    """The ten most frequent corpus tokens, ties by token."""
    return top_words(load_lines(spark, base_dir), 10)


def top_long_words_job(spark, base_dir):
    """The ten most frequent corpus tokens of at least six characters, ties by token."""
    return top_words(load_lines(spark, base_dir), 10, min_len=6)


def approx_vocabulary_size_job(spark, base_dir):
    """HyperLogLog estimate of the number of distinct corpus tokens."""
    return approx_vocabulary_size(load_lines(spark, base_dir))


def character_counts_job(spark, base_dir):
    """Occurrences of every character inside corpus tokens."""
    return character_counts(load_lines(spark, base_dir))


def corpus_term_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search index of the corpus: the weight of every word in every line that holds it."""
    return term_weights(read_raw(spark, base_dir, "corpus_lines"))
