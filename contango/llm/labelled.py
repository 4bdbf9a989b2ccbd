"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    per_class: int,
    max_chars: int = 20_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> pa.Table:
    """(text, label) of up to ``per_class`` documents of each class, the same ones on every run.

    Rows are taken in hash order of their ids.  Texts over ``max_chars`` are
    left out of the sample, which bounds what reaches the Spark driver.  Rows
    without a label, id or text are not used.
    """
    key = F.col(id_column).alias("sampled_id")
    ids = None
    for value in (0, 1):
        some = labels.where(F.col(label) == value).select(key, F.lit(value).alias("label"))
        some = some.where("sampled_id is not null").orderBy(F.xxhash64("sampled_id"), "sampled_id").limit(per_class)
        ids = some if ids is None else ids.unionByName(some)
    found = docs.select(key, F.col(text).alias("text")).where(F.length("text") <= max_chars)
    # At most 2 * per_class ids, so the side fits a broadcast.
    return found.join(F.broadcast(ids), "sampled_id").orderBy("sampled_id").select("text", "label").toArrow()


class Adam:
    """Adam steps on numpy arrays, in place."""

    def __init__(self, parameters: list, rate: float):
        import numpy as np

        self.parameters, self.rate, self.t = parameters, rate, 0
        self.m = [np.zeros_like(p) for p in parameters]
        self.v = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list) -> None:
        self.t += 1
        for p, g, m, v in zip(self.parameters, gradients, self.m, self.v):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.t)) / ((v / (1 - 0.999**self.t)) ** 0.5 + 1e-8)
