"""Find toxic passages with a linear-chain conditional random field.

Every word of a document is tagged as offending or not.  The chain's emission
weights belong to words, its transition weights to neighbouring tags, and the
forward-backward marginals give each word's probability of being offending.
They add up to the document's score, and the words above one half are reported
with their offsets.

Labels exist for documents only, so the words of the training sample are
labelled first: a small set of words that explains the toxic documents and
hardly occurs in others.  Words are runs of letters with A-Z lower-cased; signs
around them are ignored.  Long documents are tagged whole, in stretches of 64
words.  An empty or null text scores 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.llm.labelled import Adam, training_sample
from contango.llm.text import Text, Words, prefix_hashes, segment_sums, spans, texts, word_hashes

STRETCH = 64
STEMS = (5, 6, 7)  # bytes
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True

FOUND_TYPE = "struct<score:double,spans:array<struct<start:int,end:int,score:double>>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


# Text scored at once; tags and marginals take about 60 bytes per byte of text.
SCORED_BYTES = 1 << 20


class Field(NamedTuple):
    """Weights of words and stems that have one (by sorted hash), of every word, and of tag pairs."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


def letter_words(part: Text) -> tuple[Words, np.ndarray]:
    """Runs of letters, and a row of hashes for the words and for each length of stem (0: too short)."""
    letters = Text(np.where(_LETTER[part.data], part.data, np.uint8(32)), part.offsets)
    found = spans(part, _LETTER[part.data])
    stems = [prefix_hashes(letters, found, n) for n in STEMS]
    return found, np.stack([word_hashes(letters, found, fold_case=True), *stems])


def stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column of every word in a grid of stretches, and the number of columns."""
    sizes = np.diff(bounds)
    columns = -(-sizes // STRETCH)
    first = np.concatenate([[0], np.cumsum(columns)])
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    return place % STRETCH, np.repeat(first[:-1], sizes) + place // STRETCH, int(first[-1])


def marginals(emission: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 at each place of a grid (places by stretches), and expected tag-pair counts.

    ``emission`` is the score of tag 1 against tag 0.  A stretch starts from tag 0.
    """
    n, width = emission.shape
    local = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -40, 40))], axis=1)
    step = np.exp(transitions)
    forward = np.empty((n, 2, width))
    before = np.stack([np.ones(width), np.zeros(width)])
    for t in range(n):
        before = (step.T @ before) * local[t]
        before /= before.sum(axis=0)
        forward[t] = before
    after = np.ones((2, width))
    chance = np.empty((n, width))
    pairs = np.zeros((2, 2))
    start = np.stack([np.ones(width), np.zeros(width)])
    for t in range(n - 1, -1, -1):
        both = forward[t] * after
        chance[t] = both[1] / both.sum(axis=0)
        here = local[t] * after
        came_from = forward[t - 1] if t else start
        joint = came_from[:, None] * step[:, :, None] * here[None]
        pairs += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        after = step @ here
        after /= after.sum(axis=0)
    return chance, pairs


def offending(features: np.ndarray, docs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The features that together explain the toxic documents.

    ``features`` has a row for each kind of feature and a column for each word,
    with -1 where there is none.  Taken greedily by the number of toxic
    documents not explained yet, among features of which at least 90 % of the
    documents are toxic, until a further one would explain fewer than two
    documents or 0.5 % of them.
    """
    n = features.max(initial=-1) + 1
    pairs = np.unique(features * len(toxic) + docs)
    at, doc = np.divmod(pairs[pairs >= 0], len(toxic))
    hits = np.bincount(at, toxic[doc], minlength=n)
    others = np.bincount(at, ~toxic[doc], minlength=n)
    usable = ((hits >= 9 * others) & (hits >= 2))[at]
    at, doc = at[usable], doc[usable]
    unexplained, chosen = toxic.astype(float), []
    while len(at):
        gain = np.bincount(at, unexplained[doc], minlength=n)
        best = int(np.argmax(gain - 5 * others * (gain > 0)))
        if gain[best] < max(2, 0.005 * toxic.sum()):
            break
        chosen.append(best)
        unexplained[doc[at == best]] = 0
    return np.array(chosen, dtype=np.int64)


def fit(sample: pa.Table, steps: int = 80, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """Fit the field to (text, label) rows."""
    toxic = sample["label"].to_numpy().astype(bool)
    parts = [letter_words(part) for _, _, part in texts(sample["text"])]
    hashes = np.concatenate([np.zeros((1 + len(STEMS), 0), np.uint64), *(h for _, h in parts)], axis=1)
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(found.bounds) for found, _ in parts)])
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    docs = np.repeat(np.arange(len(sizes)), sizes)
    known, features = np.unique(hashes, return_inverse=True)
    features = np.where(hashes > 0, features.reshape(hashes.shape), -1)
    tags = np.isin(features, offending(features, docs, toxic)).any(axis=0) & toxic[docs]

    row, column, width = stretches(bounds)
    observed_tags = np.zeros((STRETCH, width), dtype=int)
    observed_tags[row, column] = tags
    earlier = np.concatenate([np.zeros((1, width), dtype=int), observed_tags[:-1]])
    observed = np.bincount((2 * earlier + observed_tags).ravel(), minlength=4).reshape(2, 2)

    weights, bias, transitions = np.zeros(len(known) + 1), np.full(1, -4.0), np.zeros((2, 2))
    optimizer = Adam([weights, bias, transitions], rate)
    scale = max(int(tags.sum()), 1)
    emission = np.full((STRETCH, width), -40.0)
    for _ in range(steps if width else 0):
        weights[-1] = 0  # stands for a missing stem
        emission[row, column] = weights[features].sum(axis=0) + bias
        chance, pairs = marginals(emission, transitions)
        wrong = chance[row, column] - tags
        by_feature = sum(np.bincount(f % len(weights), wrong, minlength=len(weights)) for f in features)
        optimizer.step(
            [
                by_feature / scale + decay * weights,
                np.array([wrong.sum() / scale]),
                (pairs - observed) / scale + decay * transitions,
            ]
        )
    keep = np.flatnonzero(np.abs(weights[:-1]) > 0.1)
    return Field(known[keep], weights[keep], bias, transitions)


def tag(part: Text, field: Field) -> tuple[Words, np.ndarray]:
    """The letter words of a slice and their marginal probabilities."""
    found, hashes = letter_words(part)
    emission_of = np.full(len(found.start), field.bias[0])
    for h in hashes if len(field.hashes) else ():
        at = np.minimum(np.searchsorted(field.hashes, h), len(field.hashes) - 1)
        emission_of += np.where(field.hashes[at] == h, field.weights[at], 0)
    row, column, width = stretches(found.bounds)
    emission = np.full((STRETCH, width), -40.0)
    emission[row, column] = emission_of
    return found, marginals(emission, field.transitions)[0][row, column]


def toxic_spans(text: Column | str, field: Field, context: SparkContext, noise: float = 0.05) -> Column:
    """Struct of the document's score and its offending words (code points, end exclusive).

    The score is the chance that at least one word is offending; marginals
    below ``noise`` are left out, so length alone does not raise it.
    """
    shared = context.broadcast(field)

    @F.arrow_udf(FOUND_TYPE)
    def find(column: pa.Array) -> pa.Array:
        out = []
        for i, j, part in texts(column, SCORED_BYTES):
            found, chance = tag(part, shared.value)
            clear = np.log1p(-np.minimum(np.where(chance >= noise, chance, 0), 1 - 1e-9))
            scores = 1 - np.exp(segment_sums(clear, found.bounds))
            points = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
            hit = np.flatnonzero(chance >= 0.5)
            doc = np.searchsorted(found.bounds, hit, side="right") - 1
            base = points[part.offsets[doc]]
            rows: list[list[dict]] = [[] for _ in range(j - i)]
            starts, ends = points[found.start[hit]] - base, points[found.end[hit]] - base
            for d, a, b, p in zip(doc.tolist(), starts.tolist(), ends.tolist(), chance[hit].tolist()):
                rows[d].append({"start": a, "end": b, "score": p})
            out.append(
                pa.StructArray.from_arrays(
                    [pa.array(np.clip(scores, 0, 1)), pa.array(rows, type=_ARROW_SPANS)], ["score", "spans"]
                )
            )
        return pa.concat_arrays(out)

    return find(text)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 800) -> Field:
    """Fit on a sample of at most ``per_class`` documents of each class."""
    return fit(training_sample(docs, labels, label, per_class))
