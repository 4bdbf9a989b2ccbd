"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from contango.llm import hard_negatives


def brute_force(rows):
    """{(anchor, positive): [(negative, positive score, negative score), ...]} over rows (id, label, vector)."""
    out = {}
    for a, own, x in (r for r in rows if r[0] % 10 == 0):
        near = sorted((-int(x @ v), i, label) for i, label, v in rows if i != a)
        for s, p, _ in [n for n in near if n[2] == own][:5]:
            fitting = [(i, -s, -t) for t, i, label in near if label != own and 30 * -s <= 100 * -t <= 90 * -s]
            if fitting:
                out[a, p] = fitting[:10]
    return out


@pytest.mark.parametrize("sample", [60, 8000])
def test_equals_all_pairs(spark, monkeypatch, sample):
    monkeypatch.setattr(hard_negatives, "SAMPLE", sample)
    monkeypatch.setattr(hard_negatives, "LEAF", 12)
    monkeypatch.setattr(hard_negatives, "BLOCK", 30)
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 12))
    x = centres[r.integers(0, 6, 400)] + 0.3 * r.normal(size=(400, 12))
    x[50:170] = x[3]  # a third of the rows are one vector
    rows = [(k, int(r.integers(0, 4)), v.tolist()) for k, v in enumerate(x)]
    rows += [(1000 + k, k % 2, v.tolist()) for k, v in enumerate(r.normal(size=(40, 3)))]
    odd = [(2000, None, x[0].tolist()), (2010, 1, None), (2020, 1, [float("nan")] * 12), (2030, 1, [1.0, None]), (None, 1, [1.0] * 12)]
    df = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, label int, embedding array<double>")
    got = {}
    for f in hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).orderBy("rank").collect():
        got.setdefault((f.anchor_id, f.positive_id), []).append((f.negative_id, f.positive_score, f.negative_score))
    whole = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows]
    assert got == brute_force(whole[:400]) | brute_force(whole[400:])


def test_no_rows(spark):
    df = spark.createDataFrame([(1, None, [1.0])], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.hard_negatives(df, F.lit(True)).count() == 0
