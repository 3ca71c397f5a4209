"""Quality rules that judge a text by its words and by how well it compresses.

Repetitive text compresses far better than prose, random characters hardly at
all.  A text is rejected when its zstandard ratio (compressed / plain bytes)
leaves the band for its length, or when too many of its fixed-size chunks do:
chunks catch long texts of which only a part is repetitive or random, and they
are alike in length, so one band serves them all.

Texts go through Arrow batches, one at a time, with no state kept between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class CompressionBands:
    """Limits of the compression ratio.

    ``whole`` lists (bytes from, least ratio, greatest ratio) by rising length;
    texts shorter than the first entry aren't judged, because a short text has
    too little to repeat and the frame's header weighs too much.  A chunk
    outside ``chunk`` counts as bad, and a text with more than ``bad_chunks`` of
    its full chunks bad is rejected.
    """

    whole: Sequence[tuple[int, float, float]] = ((300, 0.22, 0.92), (1_000, 0.22, 0.82), (8_000, 0.20, 0.75), (64_000, 0.16, 0.72))
    chunk_bytes: int = 4_096
    chunk: tuple[float, float] = (0.20, 0.78)
    bad_chunks: float = 0.25
    level: int = 3


def fit_bands(docs: DataFrame, labels: DataFrame, least: int = 40, margin: float = 0.015) -> CompressionBands:
    """Bands around the ratios of all texts that are labelled good and pass the word rules.

    ``labels`` has doc_id and quality (1 for good).  Lengths are classed by powers
    of two from 256 bytes on; the limits of a class, and of chunks, leave out half a
    percent at each end and then widen by ``margin``.  Where fewer than ``least``
    texts or chunks are at hand, the default limits hold.  Ratios are counted to
    four decimals, so a class takes no more memory with more texts.
    """
    usual = CompressionBands()
    good = labels.where("quality = 1").select("doc_id").distinct()

    @F.pandas_udf("array<struct<length_class: int, ratio: double>>")
    def ratios(texts: pd.Series) -> pd.Series:
        squeeze = zstandard.ZstdCompressor(level=usual.level)
        out = []
        for text in texts:
            data = (text or "").encode()
            words, size = data.split(), usual.chunk_bytes
            if len(words) < 10 or 100 * _repeated_words(words) > 20 * len(words):
                out.append([])
                continue
            chunks = [data[i * size : (i + 1) * size] for i in range(len(data) // size)]
            parts = [(len(data).bit_length() - 1, data), *((-1, chunk) for chunk in chunks)]
            out.append([{"length_class": c, "ratio": len(squeeze.compress(part)) / len(part)} for c, part in parts])
        return pd.Series(out, dtype=object)

    # measured before the join, so that ratios are shuffled and not texts
    measured = docs.select("doc_id", ratios("text").alias("ratios")).join(good, "doc_id").select(F.inline("ratios"))
    counted = measured.groupBy("length_class", F.round("ratio", 4).alias("ratio")).agg(F.count(F.lit(1)).alias("n"))
    ends = F.percentile("ratio", F.array(F.lit(0.005), F.lit(0.995)), F.col("n")).alias("ends")
    limits = counted.groupBy("length_class").agg(F.sum("n").alias("n"), ends)
    # one row per length class
    found = {r.length_class: (r.ends[0] - margin, r.ends[1] + margin) for r in limits.where(F.col("n") >= least).collect()}
    starts = {size for size, _, _ in usual.whole} | {1 << c for c in range(8, 32)}
    whole = []
    for start in sorted(starts):
        default = next((band[1:] for band in reversed(usual.whole) if start >= band[0]), (0.0, float("inf")))
        whole.append((start, *found.get(start.bit_length() - 1, default)))
    return replace(usual, whole=whole, chunk=found.get(-1, usual.chunk))


def _repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of ``window`` words that occur more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    repeated = bytearray(len(windows))
    for i, w in enumerate(windows):
        first = seen.setdefault(w, i)
        if first != i:
            repeated[first] = repeated[i] = 1
    covered, end = 0, 0
    for i, hit in enumerate(repeated):
        if hit:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def _repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def _in_bands(data: bytes, bands: CompressionBands, squeeze: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Whole ratio, share of bad chunks, and whether both are within the limits."""
    if not data:
        return 0.0, 0.0, True
    ratio = len(squeeze.compress(data)) / len(data)
    low, high = next(((a, b) for size, a, b in reversed(bands.whole) if len(data) >= size), (0.0, float("inf")))
    size = bands.chunk_bytes
    full = len(data) // size
    ratios = (len(squeeze.compress(data[i * size : (i + 1) * size])) / size for i in range(full))
    bad = sum(not bands.chunk[0] <= r <= bands.chunk[1] for r in ratios) / max(full, 1)
    return ratio, bad, low <= ratio <= high and bad <= bands.bad_chunks


_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks double, in_bands boolean"
)


def text_measures(text: Column | str, bands: CompressionBands | None = None) -> Column:
    """A struct of word counts, repetition counts and compression figures of a text.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines equal to an earlier line, and
    ``n_repeat_words`` the words in 5-word windows found twice or more.  A null
    text counts as empty: all counts are 0.
    """
    limits = bands or CompressionBands()

    @F.pandas_udf(_MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        squeeze = zstandard.ZstdCompressor(level=limits.level)
        rows = []
        for text in texts:
            data = (text or "").encode()
            words = data.split()  # bytes split at exactly the six ASCII white-space characters
            joined = b"".join(words)
            symbols = len(joined) - len(joined.translate(None, _SYMBOLS))
            ratio, bad, fits = _in_bands(data, limits, squeeze)
            rows.append(
                (len(words), len(joined.decode()), symbols, _repeated_lines(data), _repeated_words(words), ratio, bad, fits)
            )
        return pd.DataFrame(rows, columns=[x.split()[0] for x in _MEASURES.split(", ")])

    return measure(text)


def judge(docs: DataFrame, bands: CompressionBands | None = None) -> DataFrame:
    """The measures and verdict of every row: doc_id, counts, ``base_failed``, ``kept``, ratio and bad_chunks.

    A text fails the base rules with fewer than 10 words, or with more than a
    fifth of its words in repeated windows.  It is kept if it passes them and
    its compression ratios are within the bands.
    """
    m = docs.select("doc_id", text_measures("text", bands).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return m.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_bands")).alias("kept"), "ratio", "bad_chunks",
    )


def keep_good(docs: DataFrame, bands: CompressionBands | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with the same columns."""
    m = text_measures(docs["text"], bands)
    measured = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), m.alias("m"))
    good = (F.col("m.n_words") >= 10) & (F.col("m.n_repeat_words") * 100 <= F.col("m.n_words") * 20) & F.col("m.in_bands")
    return measured.where(good).select("row.*")
