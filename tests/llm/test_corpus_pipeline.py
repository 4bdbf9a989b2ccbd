"""Stages of the corpus pipeline on rows built for the tests."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from contango.llm.vocabularies import byte_level, tokenizer_path


def test_packed_sequences_hold_their_tokens(spark):
    texts = ["a short text", "river stone window " * 2000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect()
    vocabulary = byte_level(tokenizer_path(corpus_pipeline.VOCABULARY))
    for k, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == k])
        assert ids[-1] == 0 and vocabulary.decode(ids[:-1].tolist()) == (text or "")


def test_rows_that_repeat_an_id_are_judged_by_their_texts(spark):
    one, two, three = (" ".join(f"{word}{k}" for k in range(40)) for word in ("river", "stone", "window"))
    rows = [(5, one), (2, one), (5, two), (7, three), (7, three), (None, one), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    want = [(2, one), (5, two), (7, three), (None, one), (8, ""), (9, None)]
    assert sorted(map(tuple, kept), key=str) == sorted(want, key=str)
