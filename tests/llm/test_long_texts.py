"""Texts of millions of characters: same results as on short ones, in time that grows with the text."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from contango.llm import chunk_encoding, packing, secret_scan, token_counts
from contango.llm.vocabularies import byte_level, byte_level_ids, from_json, tokenizer_path

# Made up: runs of white space, digests, and letters without any white space.
SPACES = "a" + " " * 2_000_000 + "b\n" + "\n 　" * 200_000 + "<|endoftext|>" + "\t" * 150_000
DIGESTS = " ".join(hashlib.sha1(str(k).encode()).hexdigest() for k in range(250_000))
LETTERS = "".join(random.Random(5).choices("abcdefghij.", k=4_000_000))


@pytest.mark.parametrize("special", [True, False])
def test_byte_level_ids(special):
    tokenizer = from_json(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not special
    vocabulary = byte_level(tokenizer_path("byte_bpe_50k.tiktoken"), 50256)
    try:
        for text in (SPACES, SPACES[:-7], LETTERS[:300_000] + " " * 100_000):
            assert byte_level_ids(vocabulary, text, special).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    finally:
        tokenizer.encode_special_tokens = False


def test_columns_of_long_texts(spark):
    path, words = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, SPACES), (2, DIGESTS), (3, LETTERS)], "doc_id long, text string").repartition(3)
    counts = {r.doc_id: r.n for r in docs.select("doc_id", token_counts.token_count("text", path).alias("n")).collect()}
    packed = packing.pack_documents(docs, path).groupBy("doc_id").sum("length").collect()
    # The end-of-text name in the first text is one token when packing and ordinary text when counting.
    assert {r.doc_id: r[1] - 1 for r in packed if r.doc_id > 1} == {k: n for k, n in counts.items() if k > 1}
    found = docs.select("doc_id", chunk_encoding.encoded("text", words).alias("ids")).where("doc_id = 3").first()
    assert found.ids == from_json(words).encode(LETTERS, add_special_tokens=False).ids


def test_secrets_in_long_texts(spark):
    docs = spark.createDataFrame([(DIGESTS,), (None,)], "text string")
    spans = secret_scan.secret_spans("text", tokenizer_path("byte_bpe_50k.tiktoken"))
    found = docs.select("text", spans.alias("spans")).select(secret_scan.redacted("text", "spans").alias("t")).collect()
    assert {r.t for r in found} == {" ".join(["[secret]"] * 250_000), None}


def test_a_tokenizer_forgets_long_words(monkeypatch):
    monkeypatch.setattr(chunk_encoding, "MEMO_BYTES", 1000)
    encoder = chunk_encoding.ChunkEncoder(tokenizer_path("word_bpe_49k.json"))
    for k in range(50):
        (ids,) = encoder.encode([[f"word{k}".encode() * 30, b" tail ", b"end"]])
        assert np.frombuffer(ids, np.int32).tolist() == encoder.tokenizer.encode(f"word{k}" * 30 + " tail end", add_special_tokens=False).ids
    assert encoder.word_bytes < 3000 and len(encoder.words) < 20
