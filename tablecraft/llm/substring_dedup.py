"""Remove passages that occur more than once, in one text or across texts.

A window is a run of consecutive words.  Each window has a minimiser, the least
hash of the short runs inside it, and neighbouring windows mostly share it, so
they travel as one packed string (a super-k-mer) to the minimiser's bucket.
Equal windows have equal minimisers and meet there, where sorting gives equal
word sequences equal ranks and so counts each window exactly.

Most minimisers occur once in the whole corpus, and no window with such a
minimiser can be repeated.  They are counted first, as bare numbers, and only
strings with a repeated one are packed and shuffled.  A minimiser that occurs
very often would make one large bucket; its windows are counted one by one, by
an aggregation that starts before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.words import shingle_hashes, word_bounds, word_count, word_hashes
from tablecraft.session import checkpoint_dir

#: Words in the short runs from which a window's minimiser is chosen.
RUN = 8
#: Windows in a packed string at most, so that a text of one repeated word is cut as well.
LONGEST = 512
#: Occurrences from which a minimiser's windows are counted one by one.
OFTEN = 100_000
#: Words that a task ranks together.
BLOCK_WORDS = 2_000_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span, least = 1, values
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - span : width - span + n])


def super_kmers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each stretch that shares one; and the hashes of all short runs."""
    starts, ends = word_bounds(data)
    if len(starts) < window:
        return (np.zeros(0, dtype=np.int64),) * 4
    run = min(RUN, window)
    runs = shingle_hashes(word_hashes(data, starts, ends), run)
    least, runs = _least(runs, window - run + 1).view(np.int64), runs.view(np.int64)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    size = np.diff(np.append(first, len(least)))
    if size.max() > LONGEST:
        first = np.concatenate([np.arange(f, f + s, LONGEST) for f, s in zip(first, size, strict=True)])
        size = np.diff(np.append(first, len(least)))
    return least[first], first, size, runs


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def _minimisers(docs: DataFrame, window: int) -> DataFrame:
    """Each document's minimisers and how often they occur in it as a short run: (doc_id, minimiser, n)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                least, _, _, runs = super_kmers(_bytes(text.as_py()), window)
                values, runs = np.unique(least), np.sort(runs)
                found.append((values, np.searchsorted(runs, values, "right") - np.searchsorted(runs, values)))
            lengths = [len(v) for v, _ in found]
            columns = [
                batch["doc_id"].take(pa.array(np.repeat(np.arange(batch.num_rows), lengths))),
                pa.array(np.concatenate([*(v for v, _ in found), np.zeros(0, dtype=np.int64)])),
                pa.array(np.concatenate([*(n for _, n in found), np.zeros(0, dtype=np.int64)])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "minimiser", "n"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, minimiser long, n long")


_PIECE = "doc_id long, at int, bucket long, words string"


def _pieces(candidates: DataFrame, minimisers: str, window: int, single: bool) -> DataFrame:
    """Packed strings of the super-k-mers with the listed ``minimisers``, or all their windows one by one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ats, buckets, words = [], [], [], []
            for doc, text, wanted in zip(batch["doc_id"], batch["text"], batch["minimisers"], strict=True):
                if not len(wanted):
                    continue
                raw = text.as_py().encode()
                least, first, size, _ = super_kmers(np.frombuffer(raw, dtype=np.uint8), window)
                own = raw.split()
                for i in np.flatnonzero(np.isin(least, wanted.values.to_numpy())).tolist():
                    a, b = int(first[i]), int(first[i] + size[i])
                    for start, stop in [(j, j + 1) for j in range(a, b)] if single else [(a, b)]:
                        ids.append(doc.as_py())
                        ats.append(start)
                        buckets.append(int(least[i]))
                        words.append(b" ".join(own[start : stop + window - 1]).decode())
            columns = [pa.array(ids, pa.int64()), pa.array(ats, pa.int32()), pa.array(buckets, pa.int64()), pa.array(words, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "at", "bucket", "words"])

    return candidates.select("doc_id", "text", F.col(minimisers).alias("minimisers")).mapInArrow(rows, _PIECE)


def repeated_windows(pieces: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of repeated windows: (piece, first word, end word), counted over all ``pieces`` together.

    Words get numbers, and sorting pairs of numbers gives every run of two
    words a rank that equal runs share, then every run of four, and so on.
    """
    split = [p.split(" ") for p in pieces]
    lengths = np.array([len(w) for w in split])
    ranks = pd.factorize(np.array([w for words in split for w in words], dtype=object))[0].astype(np.int64)
    ends = np.cumsum(lengths)

    def joined(ranks: np.ndarray, step: int) -> np.ndarray:
        pairs = ranks[: len(ranks) - step] * (int(ranks.max()) + 1) + ranks[step:]
        return np.unique(pairs, return_inverse=True)[1]

    span = 1
    while span * 2 <= window:
        ranks = joined(ranks, span)
        span *= 2
    if span < window:
        ranks = joined(ranks, window - span)
    owner = np.repeat(np.arange(len(pieces)), lengths)[: len(ranks)]
    inside = np.arange(len(ranks)) + window <= ends[owner]  # other windows run over a piece's end
    counts = np.bincount(ranks[inside], minlength=1)
    hit = np.flatnonzero(inside & (counts[np.minimum(ranks, len(counts) - 1)] > 1))
    if not len(hit):
        return (np.zeros(0, dtype=np.int64),) * 3
    new = np.append(True, (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]]))
    first, last = hit[new], hit[np.append(new[1:], True)]
    begin = (ends - lengths)[owner[first]]
    return owner[first], first - begin, last - begin + window


_RANGE = "doc_id long, start int, end int"


def _bucket_ranges(pieces: DataFrame, window: int) -> DataFrame:
    """Ranges of words covered by windows that occur more than once in their bucket."""

    def ranges(table: pa.Table) -> pa.RecordBatch:
        piece, start, end = repeated_windows(table["words"].to_pylist(), window)
        at = table["at"].to_numpy()[piece]
        columns = [table["doc_id"].combine_chunks().take(pa.array(piece)), pa.array((at + start).astype(np.int32)), pa.array((at + end).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "end"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch["words"].nbytes // 6
            if size > BLOCK_WORDS:  # rank all buckets but the last, which may go on
                table = pa.Table.from_batches(held)
                bucket = table["bucket"].to_numpy()
                last = int(np.searchsorted(bucket, bucket[-1]))
                if last:
                    yield ranges(table.slice(0, last))
                    held = table.slice(last).to_batches()
                    size = 0
        if held:
            yield ranges(pa.Table.from_batches(held))

    return pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(rows, _RANGE)


def _single_ranges(windows: DataFrame, window: int) -> DataFrame:
    """The same for windows that come one by one: each word sequence is counted by an aggregation."""
    keyed = windows.select("doc_id", "at", F.sha2("words", 256).alias("digest"))
    repeated = keyed.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(repeated, "digest").select("doc_id", F.col("at").alias("start"), (F.col("at") + window).cast("int").alias("end"))


def _candidates(docs: DataFrame, window: int, often: int) -> DataFrame:
    """The documents with repeated minimisers: (doc_id, text, few, many), the last two by how often those occur."""
    found = _minimisers(docs, window).persist(StorageLevel.DISK_ONLY)
    totals = found.groupBy("minimiser").agg(F.sum("n").alias("total")).where("total > 1")
    shared = found.join(totals, "minimiser")
    listed = shared.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("total") < often, F.col("minimiser"))).alias("few"),
        F.collect_list(F.when(F.col("total") >= often, F.col("minimiser"))).alias("many"),
    )
    candidates = docs.select("doc_id", "text").where("text is not null").join(listed, "doc_id").checkpoint()
    found.unpersist()
    return candidates


def _cut_texts(docs: DataFrame, window: int, often: int) -> DataFrame:
    """Texts that lose words: (doc_id, n_words, n_removed, kept)."""
    checkpoint_dir(docs.sparkSession)  # checkpoint() needs the shared folder to be set
    candidates = _candidates(docs, window, often)
    ranges = _bucket_ranges(_pieces(candidates, "few", window, single=False), window)
    single = candidates.where(F.size("many") > 0)
    ranges = ranges.unionByName(_single_ranges(_pieces(single, "many", window, single=True), window))
    per_doc = ranges.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begin, end in zip(texts, starts, ends, strict=True):
            words = text.encode().split()
            n = len(words)
            open_ranges = np.cumsum(
                np.bincount(np.minimum(begin, n), minlength=n + 1) - np.bincount(np.minimum(end, n), minlength=n + 1)
            )
            left = np.flatnonzero(open_ranges[:n] == 0).tolist()
            rows.append((n, n - len(left), b" ".join([words[i] for i in left]).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    cut_texts = candidates.select("doc_id", "text").join(per_doc, "doc_id").select("doc_id", cut("text", "starts", "ends").alias("c"))
    return cut_texts.select("doc_id", "c.*")


def removal_report(docs: DataFrame, window: int = 35, often: int = OFTEN) -> DataFrame:
    """What each text loses: (doc_id, n_words, n_removed, kept_sha256).

    Every word covered by a window of ``window`` words that occurs anywhere
    else goes, in all places; windows are judged on the texts as they come.
    The checksum is that of the other words joined by single spaces.  A null
    text has no words.  A row without a doc_id keeps all its words, but its
    windows count.  Rows that repeat a doc_id lose what repeats in any of them.
    """
    kept = F.sha2("kept", 256).alias("kept_sha256")
    cut = _cut_texts(docs, window, often).select("doc_id", "n_words", "n_removed", kept).checkpoint()
    single_spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    whole = docs.select(
        "doc_id", word_count("text").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )
    return whole.join(cut.select("doc_id"), "doc_id", "left_anti").unionByName(cut)


def drop_repeats(docs: DataFrame, window: int = 35, often: int = OFTEN) -> DataFrame:
    """``docs`` without repeated passages, by the rules of ``removal_report``; doc_id must be unique.

    Texts that lose nothing stay as they are; in others, single spaces join the
    words that are left.
    """
    cut = _cut_texts(docs, window, often).select(F.col("doc_id").alias("_id"), F.col("kept").alias("_kept"))
    joined = docs.join(cut, docs["doc_id"] == F.col("_id"), "left")
    return joined.select(*(F.coalesce("_kept", docs[c]).alias(c) if c == "text" else docs[c] for c in docs.columns))
