"""Quality rules: text statistics, and perplexity bands per language.

A character 4-gram model with modified Kneser-Ney smoothing is counted over the
whole corpus for each language and kept as sorted arrays of packed n-grams.
The model tells apart the characters that a language uses most, found in the
corpus, whatever its script; the others share a few classes.  So a language has
at most 64**4 n-grams however large the corpus is, and the model can be
broadcast.  A document whose perplexity lies far outside the range usual for
its language is rejected: above it are symbol noise and foreign text, below it
is repetition.

A null text counts as empty and a null language as one of its own.  Texts are
read whole.  Equal rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contango.llm.text import Text, lines, ngram_hashes, repeated, segment_sums, texts, word_hashes, words
from contango.operators.joins import small_side
from contango.session import new_run_dir

ORDER = 4
CLASSES = 64


OWN_CLASS = 55  # characters of a language that have a class of their own

# Class of every code point before a language's own characters are placed:
# white space within lines (and a document's start), digits, and seven for the rest.
_SHARED_CLASSES = (57 + np.arange(1 << 21) % 7).astype(np.uint8)
_SHARED_CLASSES[[32, 9]] = 0
_SHARED_CLASSES[48:58] = 56


def characters(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a slice, and the bounds of each document's."""
    first = (text.data & 0xC0) != 0x80
    start = np.flatnonzero(first)
    points = text.data[start].astype(np.uint32)
    wide = np.flatnonzero(points >= 0xC0)
    lead = points[wide]
    more = 1 + (lead >= 0xE0) + (lead >= 0xF0)  # bytes that follow the first
    value = lead & (0x3F >> more).astype(np.uint32)
    for k in (1, 2, 3):
        has = more >= k
        at = np.minimum(start[wide[has]] + k, len(text.data) - 1)
        value[has] = (value[has] << np.uint32(6)) | (text.data[at] & 0x3F)
    points[wide] = value
    return points, np.concatenate([[0], np.cumsum(first)])[text.offsets]


def ngram_codes(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The packed 4-gram that ends at every character; before a document's start stands a space."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    shifted = classes.astype(np.uint32)
    codes = shifted.copy()
    for k in range(1, ORDER):
        shifted = np.concatenate([[0], shifted[:-1]]).astype(np.uint32)
        shifted[starts] = 0
        codes |= shifted << np.uint32(6 * k)
    return codes


def _by_language(langs: list, text: Text) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """For each language of a slice: its name, the indexes of its documents, their characters and the bounds of each one's."""
    names = np.array([x or "" for x in langs], dtype=object)
    points, bounds = characters(text)
    sizes = np.diff(bounds)
    for name in sorted(set(names)):
        mine = names == name
        yield name, np.flatnonzero(mine), points[np.repeat(mine, sizes)], np.concatenate([[0], np.cumsum(sizes[mine])])


def _language_codes(points: np.ndarray, bounds: np.ndarray, alphabet: list[int]) -> np.ndarray:
    """The packed 4-grams of one language's documents."""
    classes = _SHARED_CLASSES.copy()
    classes[alphabet] = np.arange(1, len(alphabet) + 1)
    return ngram_codes(classes[points], bounds)


def _count(
    docs: DataFrame, key: str, keys: Callable[[str, np.ndarray, np.ndarray], np.ndarray], text: str, lang: str
) -> DataFrame:
    """(lang, key, n) over the whole corpus, of the keys that ``keys`` finds in a language's characters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for i, j, part in texts(batch.column(1)):
                for name, _, points, bounds in _by_language(langs[i:j], part):
                    found, n = np.unique(keys(name, points, bounds), return_counts=True)
                    if name in total:
                        old, m = total[name]
                        both, at = np.unique(np.concatenate([old, found]), return_inverse=True)
                        found, n = both, np.bincount(at, np.concatenate([m, n])).astype(np.int64)
                    total[name] = (found, n)
        for name, (found, n) in total.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(found)), key: found.astype(np.int32), "n": n.astype(np.int64)}
            )

    counted = docs.select(lang, text).mapInArrow(count, f"lang string, {key} int, n bigint")
    return counted.groupBy("lang", key).agg(F.sum("n").alias("n"))


def alphabets(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """The most frequent characters of every language, as code points; spaces, tabs and digits don't count."""
    counted = _count(docs, "point", lambda _, points, __: points, text, lang)
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "point")
    signs = counted.where(~F.col("point").isin(9, 32, *range(48, 58)))
    found: dict[str, list[int]] = {}
    for r in signs.withColumn("place", F.row_number().over(most)).where(F.col("place") <= OWN_CLASS).collect():
        found.setdefault(r["lang"], []).append(r["point"])
    return {name: sorted(points) for name, points in found.items()}


def count_ngrams(docs: DataFrame, known: dict[str, list[int]], text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, code, n) over the whole corpus, under the alphabets ``known``."""
    return _count(docs, "code", lambda name, points, bounds: _language_codes(points, bounds, known.get(name, [])), text, lang)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n = [max(int((counts == k).sum()), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    d = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(x, 0.1), k) for k, x in enumerate(d, start=1))])


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Interpolated probabilities of a dense order from its counts and the next lower order."""
    c = counts.reshape(-1, CLASSES).astype(float)
    cut = _discounts(counts)[np.minimum(c, 3).astype(int)]
    total = c.sum(axis=1, keepdims=True)
    below = lower.reshape(-1, CLASSES)
    below = np.tile(below, (len(c) // len(below), 1))
    return np.where(total > 0, (c - cut + cut.sum(axis=1, keepdims=True) * below) / np.maximum(total, 1), below).ravel()


def kneser_ney(codes: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    """Log-probabilities of the seen n-grams in code order, and what unseen ones back off to."""
    order = np.argsort(codes)
    codes, n = codes[order], n[order]
    p = np.full(CLASSES, 1 / CLASSES)
    # Lower orders count in how many contexts an n-gram occurs, not how often.
    contexts = [np.bincount(codes & (CLASSES**3 - 1), minlength=CLASSES**3)]
    for k in (2, 1):
        contexts.append(np.bincount(np.flatnonzero(contexts[-1]) & (CLASSES**k - 1), minlength=CLASSES**k))
    for c in reversed(contexts):
        p = _smoothed(c, p)
    history = codes >> 6
    cut = _discounts(n)[np.minimum(n, 3)]
    total = np.maximum(np.bincount(history, n, minlength=CLASSES**3), 1)
    left = np.bincount(history, cut, minlength=CLASSES**3) / total
    left[left == 0] = 1  # a history never seen leaves everything to the lower order
    seen = (n - cut) / total[history] + left[history] * p[codes & (CLASSES**3 - 1)]
    return {
        "codes": codes.astype(np.uint32),
        "seen": np.log(seen).astype(np.float32),
        "backoff": np.log(left).astype(np.float32),
        "lower": np.log(p).astype(np.float32),
    }


def log_probabilities(codes: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Log-probability of each character given the three before it."""
    at = np.searchsorted(model["codes"], codes)
    at[at == len(model["codes"])] = 0
    unseen = model["backoff"][codes >> np.uint32(6)] + model["lower"][codes & np.uint32(CLASSES**3 - 1)]
    return np.where(model["codes"][at] == codes, model["seen"][at], unseen)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, dict]:
    """The model of every language: its alphabet, and arrays."""
    known = alphabets(docs, text, lang)
    parts = ("codes", "seen", "backoff", "lower")

    def smooth(group: pa.Table) -> pa.Table:
        model = kneser_ney(group["code"].to_numpy(), group["n"].to_numpy())
        return pa.table({"lang": group["lang"][:1], **{k: pa.array([model[k].tobytes()], pa.binary()) for k in parts}})

    schema = "lang string, " + ", ".join(f"{k} binary" for k in parts)
    rows = count_ngrams(docs, known, text, lang).groupBy("lang").applyInArrow(smooth, schema).collect()
    return {
        r["lang"]: {"alphabet": known.get(r["lang"], [])}
        | {k: np.frombuffer(r[k], np.uint32 if k == "codes" else np.float32) for k in parts}
        for r in rows
    }


def text_statistics(part: Text) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of every document of a slice."""
    found = words(part)
    docs = found.docs()
    n_docs = len(part.offsets) - 1
    points = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    signs = np.isin(part.data, np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

    line, keys = lines(part)
    with_word = np.searchsorted(found.start, line.start) < np.searchsorted(found.start, line.end)
    line_docs = line.docs()[with_word]
    _, earlier = repeated(keys[with_word], line_docs)

    windows, first, bounds = ngram_hashes(word_hashes(part, found), found.bounds, 3)
    twice, _ = repeated(windows, np.repeat(np.arange(n_docs), np.diff(bounds)))
    covered = np.zeros(len(found.start), dtype=bool)
    for k in range(3):
        covered[first[twice] + k] = True
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": segment_sums(points[found.end] - points[found.start], found.bounds),
        "n_symbols": segment_sums(signs, part.offsets),
        "n_dup_lines": np.bincount(line_docs[earlier], minlength=n_docs),
        "n_repeat_words": np.bincount(docs[covered], minlength=n_docs),
    }


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score(docs: DataFrame, models: dict, id_column: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """(doc_id, lang, statistics, log_perplexity) of every document; an empty text has no perplexity."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in STATISTICS) + ",log_perplexity:double>")
    def rate(lang_column: pa.Array, column: pa.Array) -> pa.Array:
        langs, out = lang_column.to_pylist(), []
        for i, j, part in texts(column):
            stats = text_statistics(part)
            cost = np.zeros(j - i)
            for name, members, points, bounds in _by_language(langs[i:j], part):
                if len(points):
                    model = shared.value[name]
                    logs = log_probabilities(_language_codes(points, bounds, model["alphabet"]), model)
                    cost[members] = -segment_sums(logs.astype(float), bounds) / np.maximum(np.diff(bounds), 1)
            empty = np.diff(part.offsets) == 0
            columns = [pa.array(stats[c].astype(np.int64)) for c in STATISTICS]
            out.append(pa.StructArray.from_arrays([*columns, pa.array(cost, mask=empty)], [*STATISTICS, "log_perplexity"]))
        return pa.concat_arrays(out)

    return docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(lang, F.lit("")).alias("lang"), rate(lang, text).alias("s")
    ).select("doc_id", "lang", "s.*")


def quality_verdicts(
    docs: DataFrame, reach: float = 3.0, id_column: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Statistics, perplexity, its band, ``base_failed`` and ``kept`` for every document.

    The band of a language lies around the median, ``reach`` times as far out
    on each side as the 10th and 90th percentiles of the documents that pass
    the plain rules, and at least 0.1 wide on each side.  A short text's
    perplexity varies more, so it may lie outside by 1.5 / sqrt(word characters).
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "quality-rules")
    rated = score(docs, train(docs, text, lang), id_column, text, lang)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rated.withColumn("base_failed", failed).write.parquet(run)
    rated = spark.read.parquet(run)
    spread = (
        rated.where(~F.col("base_failed"))
        .groupBy("lang")
        .agg(F.percentile_approx("log_perplexity", [0.1, 0.5, 0.9], 10_000).alias("q"))
    )

    def edge(side: int) -> Column:
        return F.greatest(F.abs(F.col("q")[side] - F.col("q")[1]) * reach, F.lit(0.1))

    bands = spread.select("lang", (F.col("q")[1] - edge(0)).alias("lower"), (F.col("q")[1] + edge(2)).alias("upper"))
    spare = 1.5 / F.sqrt(F.greatest("word_chars", F.lit(1)))
    inside = F.col("log_perplexity").between(F.col("lower") - spare, F.col("upper") + spare)
    # One row per language: sent to the documents, so that a common language doesn't gather in one task.
    return rated.join(small_side(bands, "perplexity bands"), "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
