"""Group near-duplicate texts by the similarity of their word shingles.

Each distinct set of shingles gets MinHash samples.  Bands of samples bring
similar sets into common buckets; all samples are also folded into an odd
sketch, a bitmap in which each sample flips one bit.  The number of bits in
which two sketches differ tells how many samples differ, precisely where sets
are alike, so a bucket's members are compared without their texts.

A bucket doesn't emit pairs but a tree over those of its members whose sketches
look alike, with a margin for the estimate's error.  Joined, the trees make
families.  Every full set then travels once, to its family, where sets are
compared exactly: a member is only compared with members that nothing has
reached yet, so a large group of close copies is soon done with.

Texts with equal sets are one node, so exact copies never meet in a bucket.  A
large bucket or family is dealt over several tasks, whose groups send a leader
each to the next round.  What these rounds leave apart is compared in full, part
by part, so no link depends on how the sets were dealt.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.connect import components
from tablecraft.llm.words import mix, shingle_hashes, word_bounds, word_hashes
from tablecraft.session import checkpoint_dir

SAMPLES = 256
SKETCH_BITS = 512
ROWS_PER_BAND = 5
#: Chance that a pair exactly at the threshold shares no band.
MISS = 1e-5
#: Members of a bucket and of a family that one task takes at most.
BUCKET, FAMILY = 2_000, 4_000

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(SAMPLES + 1, 2 * SAMPLES + 1, dtype=np.uint64))


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``k`` words, A to Z in lower case; a shorter text is one run."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    words = word_hashes(data, *word_bounds(data))
    return np.unique(shingle_hashes(words, min(k, len(words)))) if len(words) else np.zeros(0, dtype=np.uint64)


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``SAMPLES`` hash functions over a set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i : i + 512, None] * _FACTORS).min(axis=0), out=least)
    return least


def _sketch(samples: np.ndarray) -> bytes:
    """Bitmap whose bits tell the parity of the number of samples that fall on them."""
    bits = np.bincount((mix(samples ^ _PLACES) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def band_count(threshold: float) -> int:
    """Bands needed for a pair at ``threshold`` to share one, but for a chance of ``MISS``."""
    return min(SAMPLES // ROWS_PER_BAND, math.ceil(math.log(MISS) / math.log(1 - threshold**ROWS_PER_BAND)))


@cache
def most_bits(threshold: float) -> int:
    """Bits in which the sketches of a pair at ``threshold`` differ at most, but for a chance of ``MISS``.

    Each sample differs with a chance of 1 - threshold and then flips two bits.
    The distribution of the number of odd bits is followed from flip to flip.
    """
    differing = 1 - threshold
    odd = np.zeros(SKETCH_BITS + 1)
    odd[0] = 1.0
    up = 1 - np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    total = np.zeros(SKETCH_BITS + 1)
    for n in range(SAMPLES + 1):
        total += math.comb(SAMPLES, n) * differing**n * threshold ** (SAMPLES - n) * odd
        for _ in range(2):
            more, fewer = odd * up, odd * (1 - up)
            odd = np.append(0.0, more[:-1]) + np.append(fewer[1:], 0.0)
    return int(np.flatnonzero(np.cumsum(total[::-1])[::-1] > MISS)[-1])


def signatures(docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Per row: doc_id, n_shingles, set_id (a digest of the set), bands and sketch; null for an empty set."""
    count = band_count(threshold)

    @F.pandas_udf("n_shingles long, set_id binary, bands array<long>, sketch binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, shingle)
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            samples = _samples(shingles)
            grouped = samples[: count * ROWS_PER_BAND].reshape(count, ROWS_PER_BAND)
            key = np.arange(count, dtype=np.uint64)
            for i in range(ROWS_PER_BAND):
                key = mix(key + grouped[:, i])
            rows.append((len(shingles), sha256(shingles.tobytes()).digest()[:16], key.view(np.int64), _sketch(samples)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "sketch"])

    return docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")


def _tree(n: int, reached: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that hold together what ``reached(i, others)`` connects, and the first member of each group."""
    left, links, leaders = np.arange(n), [], []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        leaders.append(queue[0])
        while queue and len(left):
            i = queue.pop()
            hit = reached(i, left)
            links += [(i, j) for j in left[hit].tolist()]
            queue += left[hit].tolist()
            left = left[~hit]
    return links, leaders


def _sketch_tree(table: pa.Table, threshold: float) -> tuple[list[tuple[int, int]], list[int]]:
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(table.num_rows, -1)
    most = most_bits(threshold)
    return _tree(len(sketches), lambda i, left: np.bitwise_count(sketches[i] ^ sketches[left]).sum(axis=1) <= most)


def _set_tree(table: pa.Table, percent: int) -> tuple[list[tuple[int, int]], list[int]]:
    column = table["shingles"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    names = np.unique(column.flatten().to_numpy(), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    marked = np.zeros(len(names) + 1, dtype=np.int64)
    held = {"left": np.arange(len(sizes)), "names": names, "starts": ends - sizes}

    def alike(i: int, left: np.ndarray) -> np.ndarray:
        if len(left) <= len(held["left"]) // 2:  # forget the sets that are done with
            held["left"] = left
            held["names"] = np.concatenate([names[ends[j] - sizes[j] : ends[j]] for j in left])
            held["starts"] = np.cumsum(sizes[left]) - sizes[left]
        own = names[ends[i] - sizes[i] : ends[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[held["names"]], held["starts"])[np.searchsorted(held["left"], left)]
        marked[own] = 0
        return common * 100 >= (sizes[i] + sizes[left] - common) * percent

    return _tree(len(sizes), alike)


def _linked_groups(members: DataFrame, tree: Callable[[pa.Table], tuple[list[tuple[int, int]], list[int]]]) -> DataFrame:
    """Apply ``tree`` to the rows of each (key, part).

    Gives (a, b, null) for links and, for keys dealt over several parts,
    (leader, null, key).
    """

    def starts(table: pa.Table) -> np.ndarray:
        """Where each part of a key begins."""
        key, part = (table[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("key", "part"))
        return np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])))

    def links_of(table: pa.Table) -> pa.RecordBatch:
        ids, keys, parts = table["set_id"].to_pylist(), table["key"], table["parts"].to_numpy()
        bounds = [*starts(table).tolist(), len(ids)]
        a, b, key = [], [], []
        for start, end in zip(bounds, bounds[1:], strict=False):
            links, leaders = tree(table.slice(start, end - start)) if end - start > 1 else ([], [0])
            a += [ids[start + i] for i, _ in links]
            b += [ids[start + j] for _, j in links]
            key += [None] * len(links)
            if parts[start] > 1:
                a += [ids[start + i] for i in leaders]
                b += [None] * len(leaders)
                key += [keys[start].as_py()] * len(leaders)
        columns = [pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(key, keys.type)]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "key"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []  # a part may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([*rest, batch])
            last = int(starts(table)[-1])
            rest = table.slice(last).to_batches()
            if last:
                yield links_of(table.slice(0, last))
        if rest:
            yield links_of(pa.Table.from_batches(rest))

    placed = members.repartition("key", "part").sortWithinPartitions("key", "part")
    return placed.mapInArrow(rows, f"a binary, b binary, key {members.schema['key'].dataType.simpleString()}")


def _groups(
    keyed: DataFrame, values: DataFrame, tree: Callable[[pa.Table], tuple[list[tuple[int, int]], list[int]]], most: int
) -> DataFrame:
    """Groups of the sets that ``tree`` links, directly or in turn, within a key: (id, component).

    ``keyed`` has set_id and key, ``values`` what ``tree`` compares.  Keys with
    more than ``most`` sets are dealt over parts, whose leaders meet in further
    rounds while these join groups.  That is all for a key whose sets hang
    together by then; others are finished by :func:`_meetings`.
    """
    found, large, count = None, None, 0
    for turn in itertools.count():
        sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        dealt = keyed.join(sizes.select("key", F.ceil(F.col("n") / most).alias("parts")), "key")
        dealt = dealt.withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(turn)), F.col("parts")))
        made = _linked_groups(dealt.join(values, "set_id"), tree).checkpoint()
        links = made.where("b is not null").select("a", "b")
        found = links if found is None else found.unionByName(links)
        large = dealt.where("parts > 1") if large is None else large
        keyed, before = made.where("b is null").select(F.col("a").alias("set_id"), "key"), count
        count = keyed.count()
        if not count or (turn and count * 2 > before):
            break
    groups = components(found)
    if not turn:  # no key was dealt over parts
        return groups
    meetings = _meetings(large, groups.checkpoint(), most).checkpoint()
    if meetings.isEmpty():
        return groups
    return components(found.unionByName(_linked_groups(meetings.join(values, "set_id"), tree).select("a", "b")))


def _meetings(large: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """Parts in which sets of different groups of a large key meet: (set_id, key, parts, part).

    Sets outside the key's largest group are strays.  These are dealt over
    piles, and every pile meets every part of the key once, so that each stray
    is compared with each set and no task holds more than a part and a pile.
    """
    grouped = large.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    sizes = grouped.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), (F.sum("n") - F.max("n")).alias("strays")
    )
    split = grouped.join(largest.where("strays > 0"), "key").withColumn("piles", F.ceil(F.col("strays") / most))
    pile = F.pmod(F.xxhash64("set_id", F.lit(-1)), F.col("piles"))
    every_pile = F.explode(F.sequence(F.lit(0).cast("long"), F.col("piles") - 1))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    members = split.withColumn("pile", every_pile)
    strays = split.where("component != largest").withColumn("pile", pile).withColumn("part", every_part)
    return members.unionByName(strays).select(
        "set_id", "key", F.lit(1).cast("long").alias("parts"), (F.col("part") * F.col("piles") + F.col("pile")).alias("part")
    )


def _full_sets(docs: DataFrame, owners: DataFrame, shingle: int) -> DataFrame:
    """The shingles of each set_id in ``owners``, from the text of its document ``owner``."""

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, shingle).view(np.int64) for t in texts], dtype=object)

    texts = docs.select("doc_id", "text").join(owners, F.col("doc_id") == F.col("owner"))
    return texts.select("set_id", shingles("text").alias("shingles"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of every row: (doc_id, n_shingles, component_id, kept).

    Texts are linked if their sets of ``shingle``-word runs have at least
    ``percent`` of their union in common.  ``component_id`` is the smallest
    doc_id that links reach, and ``kept`` marks the document that has it.  A
    text without words is linked with nothing and kept.  Rows that repeat a
    doc_id with the same text get the same result.
    """
    checkpoint_dir(docs.sparkSession)  # checkpoint() needs the shared folder to be set
    signed = signatures(docs, shingle, percent / 100).checkpoint()
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("owner"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    owners = sets.select("set_id", "owner")
    buckets = sets.select("set_id", F.explode("bands").alias("band")).withColumnRenamed("band", "key")
    look_alike = _groups(buckets, sets.select("set_id", "sketch"), lambda t: _sketch_tree(t, percent / 100), BUCKET)
    families = look_alike.select(F.col("id").alias("set_id"), F.col("component").alias("key")).checkpoint()
    shingles = _full_sets(docs, owners.join(families.select("set_id"), "set_id"), shingle)
    groups = _groups(families, shingles, lambda t: _set_tree(t, percent), FAMILY)
    named = owners.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    first = named.groupBy("component").agg(F.min("owner").alias("first"))
    ids = named.join(first, "component").select("set_id", "first")
    return signed.join(ids, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first", "doc_id").alias("component_id"),
        F.coalesce(F.col("first") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id."""
    dropped = near_duplicates(docs, shingle, percent).where(~F.col("kept")).select(F.struct("doc_id").alias("dropped"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))  # so that no column name can clash
    return rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("dropped.doc_id")), "left_anti").select("row.*")
