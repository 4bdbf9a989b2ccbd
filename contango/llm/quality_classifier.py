"""Score document quality with attention over passages.

A document is a bag of passages of 64 words.  Each passage is encoded from its
mix of characters, word lengths and repeated phrases; gated attention, learned
from document labels alone, weighs the passages; and the weighted
representation gives the document's score.  One bad passage can so decide about
a long document that is otherwise sound.

Texts are read whole.  An empty or null text is a single empty passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.llm.labelled import Adam, training_sample
from contango.llm.text import Text, ngram_hashes, repeated, segment_sums, texts, word_hashes, words

PASSAGE_WORDS = 64
UNITS = 16

# Kinds of bytes: control, space, line end, digit, upper case, lower case, non-ASCII; each other sign has its own.
_KIND = np.zeros(256, dtype=np.int64)
_KIND[32], _KIND[10] = 1, 2
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 3, 4, 5, 6
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KIND[_SIGNS] = np.arange(7, 7 + len(_SIGNS))
KINDS = 7 + len(_SIGNS)
FEATURES = KINDS + 2


def passages(part: Text) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage (one row each) and the bounds of each document's passages."""
    found = words(part)
    per_doc = np.maximum(-(-np.diff(found.bounds) // PASSAGE_WORDS), 1)
    bounds = np.concatenate([[0], np.cumsum(per_doc)])
    n_docs, n = len(per_doc), int(bounds[-1])
    doc = np.repeat(np.arange(n_docs), per_doc)
    nth = np.arange(n) - bounds[doc]
    first_word = found.bounds[doc] + nth * PASSAGE_WORDS
    starts = part.offsets[doc].copy()
    later = nth > 0
    starts[later] = found.start[first_word[later]]
    edges = np.append(starts, len(part.data))
    sizes = np.diff(edges)
    grid = np.repeat(np.arange(n) * KINDS, sizes) + _KIND[part.data]
    mix = np.bincount(grid, minlength=n * KINDS).reshape(n, KINDS) / np.maximum(sizes, 1)[:, None]

    word_edges = np.append(first_word, len(found.start))
    n_words = np.maximum(np.diff(word_edges), 1)
    windows, at, window_bounds = ngram_hashes(word_hashes(part, found), found.bounds, 3)
    again, _ = repeated(windows, np.repeat(np.arange(n_docs), np.diff(window_bounds)))
    twice = np.zeros(len(found.start))
    twice[at[again]] = 1
    length = segment_sums(found.end - found.start, word_edges) / n_words
    # Square roots spread the small shares, where signs tell most.
    return np.column_stack([np.sqrt(mix), np.log1p(length) / 3, segment_sums(twice, word_edges) / n_words]), bounds


def initial(seed: int = 7) -> list[np.ndarray]:
    """Encoder, attention (tanh, gate, weight) and output parameters."""
    r = np.random.default_rng(seed)
    shapes = [(FEATURES, UNITS), (UNITS,), (UNITS, UNITS), (UNITS, UNITS), (UNITS,), (UNITS,), (1,)]
    return [r.normal(size=s) / np.sqrt(s[0]) if len(s) == 2 or k in (4, 5) else np.zeros(s) for k, s in enumerate(shapes)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def forward(x: np.ndarray, bounds: np.ndarray, model: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Document scores, and what the gradient needs besides."""
    encode, shift, content, gate, weight, out, bias = model
    h = np.tanh(x @ encode + shift)
    t, g = np.tanh(h @ content), sigmoid(h @ gate)
    e = np.exp((t * g) @ weight)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    a = e / np.add.reduceat(e, bounds[:-1])[doc]
    z = np.add.reduceat(a[:, None] * h, bounds[:-1])
    return sigmoid(z @ out + bias), h, t, g, a, z, doc


def fit(x: np.ndarray, bounds: np.ndarray, label: np.ndarray, steps: int = 400, rate: float = 0.02) -> list[np.ndarray]:
    """Minimize the log loss over documents, both classes weighing the same."""
    model = initial()
    optimizer = Adam(model, rate)
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)) / len(label)
    for _ in range(steps):
        score, h, t, g, a, z, doc = forward(x, bounds, model)
        encode, shift, content, gate, weight, out, _ = model
        d_score = (score - label) * importance
        d_z = d_score[:, None] * out
        d_a = (d_z[doc] * h).sum(axis=1)
        d_e = a * (d_a - np.add.reduceat(a * d_a, bounds[:-1])[doc])
        d_t = d_e[:, None] * weight * g * (1 - t * t)
        d_g = d_e[:, None] * weight * t * g * (1 - g)
        d_h = (a[:, None] * d_z[doc] + d_t @ content.T + d_g @ gate.T) * (1 - h * h)
        gradients = [x.T @ d_h, d_h.sum(axis=0), h.T @ d_t, h.T @ d_g, (t * g).T @ d_e, z.T @ d_score, d_score.sum(keepdims=True)]
        optimizer.step([d + 1e-5 * p for d, p in zip(gradients, model)])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500) -> list[np.ndarray]:
    """Fit on a sample of at most ``per_class`` documents of each class."""
    sample = training_sample(docs, labels, label, per_class)
    parts = [passages(part) for _, _, part in texts(sample["text"])]
    if not parts:
        return initial()
    sizes = np.concatenate([np.diff(b) for _, b in parts])
    return fit(
        np.concatenate([x for x, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]), sample["label"].to_numpy()
    )


def quality_score(text: Column | str, model: list[np.ndarray], context: SparkContext) -> Column:
    """Score from 0 to 1; higher means that label 1 is likelier."""
    shared = context.broadcast(model)

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        scores = [forward(*passages(part), shared.value)[0] for _, _, part in texts(column)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return rate(text)
