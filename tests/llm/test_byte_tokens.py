"""Tokens of rank files against the tiktoken library, with offsets and round trips."""

import hashlib
import os
import random
from base64 import b64decode

import pytest
import tiktoken

from tablecraft.llm import byte_tokens

TEXTS = [
    None, "", " ", "one", "Don't stop  now\n\n\t 123é漢字😀🧬 ꙮ", "<|endoftext|> is text", "=" * 3001, "a" * 777 + " \u0085\u001c #\u001c x",
    " ".join(f"word{i % 37}  é{i}" for i in range(3000)),
]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as lines:
        table = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=byte_tokens.PATTERN, mergeable_ranks=table, special_tokens={})


def test_tokens_offsets_and_decoded_texts(spark, ranks, library):
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    rows = byte_tokens.decode(byte_tokens.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == library.encode_ordinary(text) and row["decoded"] == text
        for token, start, end in zip(row["token_ids"], row["token_starts"], row["token_ends"], strict=True):
            assert library.decode_single_token_bytes(token) in text[start:end].encode()


def test_digests(spark, ranks, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in byte_tokens.token_digests(docs, ranks).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        listed = " ".join(map(str, ids)).encode()
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert byte_tokens.token_digests(docs.limit(0), ranks).count() == 0


def test_long_texts_in_pieces(ranks, library, spark, monkeypatch):
    monkeypatch.setattr(byte_tokens, "PIECE_CHARS", 7)
    tokenizer = byte_tokens._tokenizer(byte_tokens.build_tokenizer(byte_tokens.load_ranks(spark, ranks)))
    dice = random.Random(2)
    for _ in range(2000):
        text = "".join(dice.choices(["ab", " ", "  ", "\n", "'s", "1", "é", "#", "\x1c", " ", "."], k=40))
        ids, places = byte_tokens.encode_text(text, tokenizer)
        assert ids.tolist() == library.encode_ordinary(text)
        assert places[0][0] == 0 and places[-1][1] == len(text)


def test_split_character_is_put_together(spark, ranks, library):
    ids = library.encode_ordinary("ꙮ")
    assert len(ids) > 1
    tokens = spark.createDataFrame([(ids,), (ids[:1],), (None,)], "token_ids array<int>")
    assert [r["decoded"] for r in byte_tokens.decode(tokens, ranks).collect()] == ["ꙮ", "�", ""]


def test_digests_of_very_long_white_space(spark, ranks):
    text = "a" + "\n " * 1_000_000
    row = byte_tokens.token_digests(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks).first()
    assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
