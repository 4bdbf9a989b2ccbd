"""Classifiers on held-out rows, embedding links against brute force, and components."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from contango.llm import embedding_dedup, quality_classifier, toxicity
from contango.llm.components import components


def labelled(spark, n=240):
    """Documents invented for the test: some hold an insult, some end in a run of signs."""
    r = random.Random(3)
    rows, labels = [], []
    for k in range(n):
        words = [r.choice("river stone window garden music letter summer bridge".split()) + r.choice("s y er".split()) for _ in range(150)]
        toxic, good = k % 4 == 0, k % 3 != 0
        if toxic:
            words[r.randrange(150)] = r.choice(["Blockhead!", "dimwit"])
        if not good:
            words[60:100] = ["$$$", "###"] * 20
        rows.append((k, " ".join(words)))
        labels.append((k, int(good), int(toxic)))
    rows += [(n, None), (n + 1, "")]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    seen = labels.where("doc_id < 160")
    found = toxicity.toxic_spans("text", toxicity.train(docs, seen), spark.sparkContext)
    good = quality_classifier.quality_score("text", quality_classifier.train(docs, seen), spark.sparkContext)
    rows = docs.select("doc_id", "text", found.alias("found"), good.alias("good")).join(labels, "doc_id", "left").collect()
    held_out = [r for r in rows if 160 <= r.doc_id < 240]
    assert sum((r.found.score >= 0.7) == r.toxic for r in held_out) >= 76
    assert sum((r.good >= 0.3) == r.quality for r in held_out) >= 76
    for r in held_out:
        assert all(r.text[s.start : s.end].lower() in ("blockhead", "dimwit") for s in r.found.spans)
    assert all(r.found.score == 0 and 0 <= r.good <= 1 for r in rows if r.doc_id >= 240)


def test_embedding_links(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(300, 16))
    x[100:140] = x[0] + 0.1 * r.normal(size=(40, 16))
    x[200:205] = x[1]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8), (904, [1.0]), (905, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(links.astype(float), 8) > 0
    for k in range(len(x)):
        assert (got[k].n_links, got[k].component_id) == (links[k].sum() - 1, int(np.flatnonzero(reach[k])[0]))
        assert got[k].kept == (got[k].component_id == k)
    assert all(got[k].n_links == 0 and got[k].component_id == k for k, _ in odd)


def test_embedding_links_of_several_lengths(spark, monkeypatch):
    """Few vectors a cell and one visit each leave links that only one end comes across; both ends count them."""
    monkeypatch.setattr(embedding_dedup, "PER_CELL", 20)
    r = np.random.default_rng(6)
    rows, want = [], {}
    for size, first in ((2, 0), (3, 1000), (16, 2000)):
        x = np.repeat(r.normal(size=(60, size)), 5, axis=0) + 0.1 * r.normal(size=(300, size))
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        rows += [(first + k, v.tolist()) for k, v in enumerate(x)]
        want |= {first + k: int(n) - 1 for k, n in enumerate((unit @ unit.T >= 0.9).sum(axis=1))}
    df = spark.createDataFrame([*rows, (5000, [2.0]), (5001, [3.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(df, recall=1.0).collect()}
    assert got == want | {5000: 1, 5001: 1}
    monkeypatch.setattr(embedding_dedup, "LEAST_VISITS", 1)
    monkeypatch.setattr(embedding_dedup, "visits_needed", lambda *_: -1)
    lossy = [r for r in embedding_dedup.near_duplicates(df.where("vec_id >= 2000")).collect() if r.vec_id < 5000]
    assert 0 < sum(r.n_links for r in lossy) < sum(n for k, n in want.items() if k >= 2000)
    assert sum(r.n_links for r in lossy) % 2 == 0 and all(r.n_links <= want[r.vec_id] for r in lossy)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(900, 901), (901, 901), (None, 5)], "a long, b long")
    found = {r.id: r.component_id for r in components(chain.unionByName(other)).collect()}
    assert found == {**{k: 1 for k in range(1, 301)}, 900: 900, 901: 900}
