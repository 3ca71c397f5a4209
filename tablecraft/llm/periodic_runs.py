"""Find stretches of a text that repeat with a fixed period, and collapse them to one copy.

A run is a stretch of words in which every word equals the one ``period`` words
on, that repeats at least ``REPEATS`` times and can't be made longer.  Menus,
tables of the same row and stuck generators leave such stretches.

The search uses a dictionary of basic factors: for each power of two, equal
stretches of that many words have equal names, made from the names of their
halves.  Inside a window of twice their length, the occurrences of a stretch form
an arithmetic progression, whose step is the period.  So the next occurrence of
each stretch proposes a period, neighbouring stretches with the same proposal are
one run, and the first and last of them tell where it begins and ends.

The texts of a block are searched together in arrays.  Stretches without a second
occurrence drop out, so prose costs little beyond its first levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS, LEAST_WORDS = 4, 6

#: Characters of the texts that are searched together; a longer text is searched by itself.
BLOCK_CHARS = 2_000_000


def _names(keys: np.ndarray) -> np.ndarray:
    """Equal keys as equal numbers from 0 on, in the order of the keys; -1 for a key that occurs once."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(counts[names] > 1, names, -1)


def _progressions(at: np.ndarray, names: np.ndarray, size: int) -> np.ndarray:
    """Runs whose period is above half of ``size`` and up to ``size``, from the places and names of stretches that long."""
    order = np.argsort(names, kind="stable")  # places stay in order under each name
    step = np.zeros(len(at), dtype=np.int64)
    step[order[:-1]] = np.where(names[order[1:]] == names[order[:-1]], at[order[1:]] - at[order[:-1]], 0)
    near = (step > size // 2) & (step <= size)  # shorter periods were found with shorter stretches
    at, step = at[near], step[near]
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    border = np.flatnonzero((np.diff(at) != 1) | (np.diff(step) != 0))
    first, last = np.append(0, border + 1), np.append(border, len(at) - 1)
    length = at[last] - at[first] + step[first] + size
    long = length >= np.maximum(LEAST_WORDS, REPEATS * step[first])
    return np.stack([at[first], length, step[first]], axis=1)[long]


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows of start, length and period, by start, then period.

    ``codes`` holds a number for each word.  Words of different texts have
    different numbers, so no run crosses a border; ``longest`` is the number of
    words of the longest text.
    """
    at, size = np.arange(len(codes)), 1
    names = _names(codes)
    found = []
    while True:
        at, names = at[names >= 0], names[names >= 0]
        found.append(_progressions(at, names, size))
        # a period up to the next size must fit in REPEATS times
        if not len(at) or size * REPEATS >= longest:
            break
        second = np.searchsorted(at, at + size)
        whole = at[np.minimum(second, len(at) - 1)] == at + size
        at, names = at[whole], names[whole] * (len(codes) + 1) + names[second[whole]]
        names = _names(names)
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search(texts: Iterable[str | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of each text, in UTF-8, and its runs."""

    def searched(block: list[list[bytes]]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        codes: list[int] = []
        for words in block:
            known: dict[bytes, int] = {}
            start = len(codes)
            codes += [known.setdefault(word, start + i) for i, word in enumerate(words)]
        runs = find_runs(np.array(codes, dtype=np.int64), max(map(len, block)))
        starts = np.cumsum([0, *map(len, block)])
        cuts = np.searchsorted(runs[:, 0], starts)
        for i, words in enumerate(block):
            yield words, runs[cuts[i] : cuts[i + 1]] - [starts[i], 0, 0]

    block, size = [], 0
    for text in texts:
        if block and size + len(text or "") > BLOCK_CHARS:
            yield from searched(block)
            block, size = [], 0
        block.append((text or "").encode().split())  # bytes split at exactly the six ASCII white-space characters
        size += len(text or "")
    if block:
        yield from searched(block)


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run holds after its first period, joined by one space."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def runs(docs: DataFrame) -> DataFrame:
    """One row per run of every text: doc_id, start (word number from 0), length and period in words.

    Words are runs of anything but ASCII white space.  A null or empty text has
    no runs; rows that repeat a doc_id are searched each by itself.
    """

    @F.pandas_udf("array<struct<start: bigint, length: bigint, period: bigint>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = ([dict(zip(("start", "length", "period"), run, strict=True)) for run in r.tolist()] for _, r in search(texts))
            yield pd.Series(list(rows), dtype=object)

    return docs.select("doc_id", found("text").alias("runs")).select("doc_id", F.inline("runs"))


def collapse(docs: DataFrame) -> DataFrame:
    """``docs`` with each run cut down to its first period, the same rows and columns.

    A text without runs stays as it is, null included; in others, white space
    becomes single spaces.  Other columns aren't touched.
    """

    @F.pandas_udf("string")
    def shortened(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = zip(texts, search(texts), strict=True)
            yield pd.Series([_collapsed(*f).decode() if len(f[1]) else text for text, f in found], dtype=object)

    return docs.withColumn("text", shortened("text"))


_REPORT = (
    "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
)


def _summary(words: list[bytes], found: np.ndarray) -> tuple:
    listed = "".join([f"{start},{length},{period}\n" for start, length, period in found.tolist()])
    best = (None,) * 4
    if len(found):
        # the first of the greatest; quotients of numbers below 10**7 are told apart by doubles
        start, length, period = found[np.argmax(found[:, 1] / found[:, 2])].tolist()
        best = (start, length, period, 1000 * length // period)
    return len(found), *best, sha256(listed.encode()).hexdigest(), sha256(_collapsed(words, found)).hexdigest()


def report(docs: DataFrame) -> DataFrame:
    """How repetitive each text is: its number of runs, the one that repeats most often, and two checksums.

    start, length, period and exponent_milli (thousandths of length / period)
    describe the run with the most repeats, the first of equal ones; they are null
    for a text without runs.  runs_sha256 covers a line ``start,length,period``
    per run, collapsed_sha256 the words that :func:`collapse` keeps, joined by one
    space.  A null text counts as empty.
    """

    @F.pandas_udf(_REPORT)
    def summaries(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in _REPORT.split(", ")]
        for texts in batches:
            yield pd.DataFrame([_summary(*found) for found in search(texts)], columns=names, dtype=object)

    return docs.select("doc_id", summaries("text").alias("r")).select("doc_id", "r.*")
