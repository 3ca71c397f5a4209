"""Byte-level BPE with the tokenizers and tiktoken libraries, driven by a file of token ranks.

A rank file lists the bytes of every token in the order in which merges apply.
tiktoken encodes several times faster and serves where only ids are wanted;
tokenizers also gives the place of each token and takes white space of any length.
The latter works on characters, so each byte gets a letter of its own: the
vocabulary is written in these letters, texts are mapped to them before they are
merged, and decoding turns the letters' bytes back into text.  A character that
takes several bytes may be split over tokens; its bytes are put together before
anything is decoded.

Encoding is a map over Arrow batches without a shuffle.  A long text is encoded in
pieces, so what the library holds at a time doesn't grow with the text.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: Split pattern of the rank files: contractions, letters, digits or other characters with at most one space before
#: them, and white space.  Merges never cross the border of a match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a long text that are encoded at a time.
PIECE_CHARS = 200_000

#: No match runs from another character into a space, so a text can be cut there.
_CUT = re.compile(r"\S(?= )")


def byte_letters() -> list[str]:
    """The letter of each byte: printable bytes stand for themselves, the others take the letters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def load_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The bytes of every token by rank, from a file of ``base64 rank`` lines, read through Spark from any store."""
    lines = spark.read.text(path, wholetext=True).first()[0].split("\n")
    ranks = {int(rank): b64decode(token) for token, rank in (line.split() for line in lines if line)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def build_tokenizer(tokens: list[bytes]) -> str:
    """A tokenizer definition that merges two neighbours whenever their bytes together are a token, lowest rank first."""
    letters = byte_letters()
    vocabulary = {"".join([letters[b] for b in token]): rank for rank, token in enumerate(tokens) if token}
    merges = [
        (word[:i], word[i:])
        for word in vocabulary
        for i in range(1, len(word))
        if word[:i] in vocabulary and word[i:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=1)
def _encoding(tokens: tuple[bytes, ...]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    """A text in pieces that encode like the whole, each with the place where it begins."""
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := _CUT.search(text, start + PIECE_CHARS - 1)):
        yield start, text[start : cut.end()]
        start = cut.end()
    yield start, text[start:]


def encode_text(text: str | None, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a text, and start and end of the characters of each."""
    ids, places = [np.zeros(0, np.int32)], [np.zeros((0, 2), np.int32)]
    for start, piece in _pieces(text or ""):
        found = tokenizer.encode(piece, add_special_tokens=False)
        ids.append(np.array(found.ids, np.int32))
        places.append(np.array(found.offsets, np.int32).reshape(-1, 2) + np.int32(start))
    return np.concatenate(ids), np.concatenate(places)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """Add ``token_ids``, ``token_starts`` and ``token_ends`` (arrays of int) to ``docs``, in place of columns so named.

    ``ranks`` is the path of a rank file.  Token i stands for the characters from
    ``token_starts[i]`` up to ``token_ends[i]``; a character that is split over
    tokens belongs to each of them.  Strings that look like special tokens are
    ordinary text.  A null or empty text has no tokens.
    """
    new = ["token_ids", "token_starts", "token_ends"]
    docs = docs.drop(*new)
    definition = docs.sparkSession.sparkContext.broadcast(build_tokenizer(load_ranks(docs.sparkSession, ranks)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                ids, places = encode_text(text.as_py(), tokenizer)
                lists = [pa.array([x], pa.list_(pa.int32())) for x in (ids, places[:, 0], places[:, 1])]
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, *lists], names=[*batch.schema.names, *new])

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, *(StructField(c, ArrayType(IntegerType())) for c in new)]))


def decode(tokens: DataFrame, ranks: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of an array of token ids; null ids give an empty text.

    Where the ids begin or end inside a character, its stray bytes become U+FFFD.
    """
    known = tokens.sparkSession.sparkContext.broadcast(load_ranks(tokens.sparkSession, ranks))

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        table = known.value
        return pd.Series(
            ["" if x is None else b"".join([table[i] for i in x]).decode(errors="replace") for x in column], dtype=object
        )

    return tokens.withColumn("decoded", texts(ids))


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Token count of each text, with checksums of its ids and of the bytes decoded from them.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one space)
    and decoded_sha256.  Ids and bytes are added to the checksums piece by piece
    and never leave the task.
    """
    spark = docs.sparkSession
    table = load_ranks(spark, ranks)
    shared = spark.sparkContext.broadcast((build_tokenizer(table), tuple(table)))

    def token_ids(piece: str, encoding: tiktoken.Encoding) -> list[int]:
        if len(piece) > 2 * PIECE_CHARS:  # white space without a cut; tiktoken fails on a million characters of it
            return _tokenizer(shared.value[0]).encode_batch_fast([piece], add_special_tokens=False)[0].ids
        return encoding.encode_ordinary(piece)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = shared.value[1]
        encoding, names = _encoding(table), [str(i) for i in range(len(table))]
        for texts in batches:
            rows = []
            for text in texts:
                count, listed, plain = 0, sha256(), sha256()
                for _, piece in _pieces(text or ""):
                    ids = token_ids(piece, encoding)
                    listed.update((" " * (count > 0 and len(ids) > 0) + " ".join([names[i] for i in ids])).encode())
                    plain.update(b"".join([table[i] for i in ids]))
                    count += len(ids)
                rows.append((count, listed.hexdigest(), plain.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
