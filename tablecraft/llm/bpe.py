"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a block of texts are encoded together.  An index maps
each mergeable pair to all its positions in the block.  Merges are applied by
ascending rank, each at all its positions at once, and the pairs that a merge
creates are added to their lists.  A new pair can only have a higher rank than
the merge that made one of its halves, so one ascending pass gives what merging
word by word gives.

Encoding is a map over partitions without a shuffle.  Memory is bounded by the
block size (a text longer than a block is a block of its own) and by the limit
on remembered words.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: Split pattern of the byte-level vocabularies: letters, digits or other characters with at most one space before
#: them, English contractions, and white space.
SPLIT = r""" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_CHARS = 4_000_000
REMEMBERED_WORDS = 250_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes for themselves, the rest from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Merges and token bytes of a byte-level BPE vocabulary."""

    tokens: dict[int, bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    """``left id * 2**32 + right id`` of each merge, sorted."""
    ranks: np.ndarray
    merges: np.ndarray
    """Left id, right id and merged id of each rank."""
    special: dict[str, int]

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        """Read the JSON of a byte-level BPE tokenizer file."""
        data = json.loads(text)
        letters = _byte_letters()
        ids = data["model"]["vocab"]
        special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in special}
        tokens |= {i: t.encode() for t, i in special.items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        byte_ids = np.zeros(256, dtype=np.int32)
        for letter, b in letters.items():
            byte_ids[b] = ids[letter]
        parts = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], dtype=np.int32)
        return cls(tokens, byte_ids, pairs[order], order.astype(np.int32), parts, special)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or -1 where no merge joins them."""
        key = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], -1)


class _PairIndex:
    """Positions of every mergeable pair, by rank; a position is that of the pair's left half."""

    def __init__(self) -> None:
        self.lists: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, ranks: np.ndarray, at: np.ndarray) -> None:
        found = ranks >= 0
        ranks, at = ranks[found], at[found]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds[:-1], bounds[1:], strict=True):
            if rank in self.lists:
                self.lists[rank].append(at[a:b])
            else:
                self.lists[rank] = [at[a:b]]
                heapq.heappush(self.active, rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest active rank with its positions, in order."""
        rank = heapq.heappop(self.active)
        lists = self.lists.pop(rank)
        return rank, np.sort(np.concatenate(lists)) if len(lists) > 1 else np.sort(lists[0])


def encode_words(words: list[bytes], vocab: Vocabulary) -> list[list[int]]:
    """The token ids of each word."""
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    n = len(data)
    if not n:
        return [[] for _ in words]
    ends = np.cumsum([len(w) for w in words])
    ids = vocab.byte_ids[data]
    # position n is a border: id -1 pairs with nothing
    ids = np.append(ids, np.int32(-1))
    after = np.arange(1, n + 2, dtype=np.int32)
    before = np.arange(-1, n, dtype=np.int32)
    after[ends[ends > 0] - 1] = n
    before[ends[ends < n]] = n
    before[0] = n
    after[n] = n

    def ranks(at: np.ndarray) -> np.ndarray:
        left, right = ids[at], ids[after[at]]
        return np.where((left >= 0) & (right >= 0), vocab.rank_of(left, right), -1)

    index = _PairIndex()
    everywhere = np.arange(n, dtype=np.int32)
    index.add(ranks(everywhere), everywhere)
    while index.active:
        rank, at = index.pop()
        left_id, right_id, merged_id = vocab.merges[rank]
        at = at[(ids[at] == left_id) & (ids[after[at]] == right_id)]  # earlier merges may have taken a half
        if not len(at):
            continue
        right = after[at]
        if len(at) > 1 and (right[:-1] == at[1:]).any():  # "aaa": pairs overlap, the left one goes first
            linked = np.append(False, right[:-1] == at[1:])
            start = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
            first = (np.arange(len(at)) - start) % 2 == 0
            at, right = at[first], right[first]
        ids[at] = merged_id
        ids[right] = -2
        after[at] = after[right]
        before[after[right]] = at
        previous = before[at]
        changed = np.concatenate([at, previous[(previous < n) & (ids[previous] != merged_id)]])
        index.add(ranks(changed), changed)
    alive = ids[:n] != -2
    counts = np.add.reduceat(alive, np.minimum(ends - [len(w) for w in words], n - 1)) if len(words) > 1 else [alive.sum()]
    kept, out, a = ids[:n][alive].tolist(), [], 0
    for word, count in zip(words, counts, strict=True):
        b = a + int(count) if word else a
        out.append(kept[a:b])
        a = b
    return out


class Encoder:
    """Encodes texts block by block and remembers the words of recent blocks."""

    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self.names = {i: str(i) for i in vocab.tokens}
        special = sorted(vocab.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.split = regex.compile(SPLIT)
        self.known: dict[str, tuple[tuple[int, ...], str, bytes]] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all words but the special tokens."""
        self.known = {t: ((i,), str(i), t.encode()) for t, i in self.vocab.special.items()}

    def words(self, text: str) -> list[str]:
        """Cut a text into words; special tokens are words of their own."""
        if self.special is None or not self.special.search(text):
            return self.split.findall(text)
        parts = self.special.split(text)
        return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self.split.findall(p))]

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Encode the words of a block that aren't known yet."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        tokens, names = self.vocab.tokens, self.names
        new = list(set().union(*texts).difference(self.known))
        for word, ids in zip(new, encode_words([w.encode() for w in new], self.vocab), strict=True):
            self.known[word] = (tuple(ids), ",".join([names[i] for i in ids]), b"".join([tokens[i] for i in ids]))

    def blocks(self, texts: Iterable[str | None]) -> Iterator[list[list[tuple[tuple[int, ...], str, bytes]]]]:
        """For each block of texts, each text's encoded words."""
        block, size = [], 0
        for text in texts:
            block.append(self.words(text or ""))
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield self._encoded(block)
                block, size = [], 0
        if block:
            yield self._encoded(block)

    def _encoded(self, block: list[list[str]]) -> list[list[tuple[tuple[int, ...], str, bytes]]]:
        self.learn(block)
        known = self.known
        return [[known[w] for w in words] for words in block]


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a vocabulary file, a few MB, through Spark, so that it can lie in any store."""
    return Vocabulary.parse(spark.read.text(path, wholetext=True).first()[0])


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids`` (array of int) to ``docs``, which takes the place of a column of that name.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file.  A null or
    empty text has no tokens.
    """
    vocab = docs.sparkSession.sparkContext.broadcast(load_vocabulary(docs.sparkSession, vocabulary))
    docs = docs.drop("token_ids")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocab.value)
        for batch in batches:
            done = 0
            for block in encoder.blocks(text.as_py() for text in batch["text"]):
                ids = [np.array([i for w in text for i in w[0]], dtype=np.int32) for text in block]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                part = batch.slice(done, len(block))
                done += len(block)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "token_ids"])

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))


def decode(tokens: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that an array of token ids stands for; null ids give an empty text."""
    vocab = tokens.sparkSession.sparkContext.broadcast(load_vocabulary(tokens.sparkSession, vocabulary))

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        known = vocab.value.tokens
        return pd.Series(
            ["" if x is None else b"".join([known[i] for i in x]).decode(errors="replace") for x in column], dtype=object
        )

    return tokens.withColumn("decoded", texts(ids))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and checksums of each text's ids and of the text decoded from them.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256.  The ids themselves never leave the task.
    """
    vocab = docs.sparkSession.sparkContext.broadcast(load_vocabulary(docs.sparkSession, vocabulary))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocab.value)
        for texts in batches:
            rows = []
            for block in encoder.blocks(texts):
                for words in block:
                    ids = ",".join([w[1] for w in words]).encode()
                    plain = b"".join([w[2] for w in words]).decode(errors="replace").encode()
                    rows.append((sum([len(w[0]) for w in words]), sha256(ids).hexdigest(), sha256(plain).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
