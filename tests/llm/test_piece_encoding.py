"""Piece ids and decoded texts against the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
import pytest

from contango.llm import piece_encoding
from contango.llm.vocabularies import tokenizer_path

# Made-up texts around white space, line breaks, control characters and the marker itself.
ODD = [
    None, "", " ", "  ", "   a", "a▁b", "▁x", "\n", "a\x00b", "é　x\xa0y", "�", "<s> hi </s>", " \n  b ",
    "a\n\n\nb \n c", "x\r\ny\r\r", "\t\ta \t b", " " * 300_000 + "a", "x" * 300_000, "日本語 テキスト\n😀 😀😀",
]


@pytest.mark.parametrize("frequent", [40, 1_000_000])
def test_equals_the_tokenizer(spark, monkeypatch, frequent):
    monkeypatch.setattr(piece_encoding, "FREQUENT", frequent)
    r = random.Random(1)
    odd = ODD + ["".join(r.choice(" \n\tab▁é漢.,\r0") for _ in range(r.randrange(60))) for _ in range(500)] * 2
    path = tokenizer_path("piece_bpe_32k.model")
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(odd)], "doc_id long, text string, ids int").repartition(3)
    table = piece_encoding.word_table(docs, path)
    assert 0 < len(table.value[0]) <= frequent
    found = docs.select("doc_id", piece_encoding.encoded("text", path, table).alias("found")).select("doc_id", "found.*")
    got = found.withColumn("again", piece_encoding.decoded("ids", path)).collect()
    pieces = piece_encoding.model(path)
    assert len(got) == len(odd)
    for row in got:
        ids = pieces.encode(odd[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<i4").tolist() == ids
        assert row.decoded == row.again == pieces.decode(ids)


def test_decodes_any_ids(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    rows = [[300, 5000], [], [200, 201, 202], [1, 2], [0, 400], None]
    raw = [(None if r is None else np.array(r, "<i4").tobytes(),) for r in rows]
    found = spark.createDataFrame(raw, "ids binary").coalesce(1).select(piece_encoding.decoded("ids", path).alias("t")).collect()
    assert [r.t for r in found] == [None if r is None else piece_encoding.model(path).decode(r) for r in rows]


def test_empty_table(spark):
    docs, path = spark.createDataFrame([], "doc_id long, text string"), tokenizer_path("piece_bpe_32k.model")
    assert docs.select(piece_encoding.encoded("text", path, piece_encoding.word_table(docs, path))).collect() == []
