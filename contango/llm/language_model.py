"""Score documents with a backoff language model over words.

The model is a bigram automaton.  A state stands for the word just read; its
arcs are the word pairs of the training texts, weighted with smoothed
log-probabilities; and a failure arc, weighted with the mass left for unseen
words, leads to the root, whose arcs are single words.  Reading a document from
left to right, each word either follows an arc of the current state or fails
over to the root, and the weights add up to the text's log-probability.

No machine holds the whole automaton.  Documents are grouped into blocks, each
with its own sorted table of words.  A block asks for the corpus-wide counts of
exactly the words and pairs it contains, and builds the part of the automaton
that its documents can reach.  Every word sends one entry per block, so frequent
words cause no skew.

Counts are added up in a tree.  A block cuts its sorted hashes into ``FAN`` ranges,
and up to about ``FAN`` blocks are added range by range.  Each sum is as large as a
block was, and is cut and added in turn, until one sum is left for every range.
The totals return the same way.  So the rows exchanged grow with the corpus, times
the height of the tree, and no task holds more than about a block's worth of hashes.

A-Z are lower-cased.  Each text is followed by an end token, so a null or empty
text is the end token alone.  Equal rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.llm.text import mix, texts, word_hashes, words
from contango.session import new_run_dir

# Words in a block; a block with its counts and sorting space takes about 100 bytes per word.
BLOCK_WORDS = 1_500_000
# Ranges that a block's hashes are cut into, and blocks added at once.
FAN = 128
# Weight of the single-word distribution, in observations of a state.
PRIOR = 1000.0

START, END = np.uint64(1), np.uint64(3)  # word hashes are odd too, but never this small in practice
ASKED = "node bigint, part bigint, keys binary, counts binary"
ANSWERS = "node bigint, part bigint, totals binary, vocabulary bigint"
BLOCKS = "block bigint, ids array<bigint>, trains binary, bounds binary, words binary, tokens binary, n_trained bigint"
SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers with their number, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(raw[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(raw[8:], decompressed_size=n * width, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, n).T).view(kind).ravel()


def document_tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of a text column: its rows, token hashes (END after each text), and bounds."""
    for i, j, part in texts(column):
        found = words(part)
        hashes = word_hashes(part, found, fold_case=True) | np.uint64(1)
        bounds = found.bounds + np.arange(j - i + 1)
        tokens = np.full(bounds[-1], END)
        tokens[np.arange(len(hashes)) + found.docs()] = hashes
        yield i, j, tokens, bounds


def make_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Rows (id, text, trains) grouped into blocks of token numbers and their word table."""

    def block(number: int, ids: list, trains: list, tokens: list, sizes: list) -> pa.RecordBatch:
        known, at = np.unique(np.concatenate([*tokens, [START]]), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
        task = TaskContext.get()
        return pa.RecordBatch.from_pydict(
            {
                "block": pa.array([((task.partitionId() if task else 0) << 32) + number]),
                "ids": pa.ListArray.from_arrays([0, len(bounds) - 1], pa.concat_arrays(ids)),
                "trains": [np.concatenate(trains).tobytes()],
                "bounds": [bounds.tobytes()],
                "words": [known.tobytes()],
                "tokens": [packed(at[:-1].astype(np.uint32))],
                "n_trained": pa.array([int(np.diff(bounds)[np.concatenate(trains) > 0].sum())]),
            }
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, trains, tokens, sizes = 0, [], [], [], []
        for batch in batches:
            for i, j, some, bounds in document_tokens(batch.column(1)):
                ids.append(batch.column(0)[i:j])
                trains.append(batch.column(2)[i:j].to_numpy(zero_copy_only=False).astype(np.uint8))
                tokens.append(some)
                sizes.append(np.diff(bounds))
                if sum(map(len, tokens)) >= block_words:
                    yield block(number, ids, trains, tokens, sizes)
                    number, ids, trains, tokens, sizes = number + 1, [], [], [], []
        if ids:
            yield block(number, ids, trains, tokens, sizes)

    return docs.mapInArrow(gather, BLOCKS)


class Block:
    """A block's tokens, the state each is read in, and its distinct words and pairs."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, i: int):
        self.ids = rows["ids"][i].values
        row = {name: rows[name][i].as_py() for name in ("bounds", "words", "tokens", "trains")}
        self.bounds = np.frombuffer(row["bounds"], dtype=np.int64)
        self.words = np.frombuffer(row["words"], dtype=np.uint64)
        self.tokens = unpacked(row["tokens"], np.uint32).astype(np.int64)
        # The state is the word just read; a text begins in the start state.
        self.states = np.concatenate([[0], self.tokens[:-1]])
        self.states[self.bounds[:-1]] = np.searchsorted(self.words, START)
        sizes = np.diff(self.bounds)
        self.trains = np.repeat(np.frombuffer(row["trains"], dtype=np.uint8), sizes)
        self.starts = int(np.frombuffer(row["trains"], dtype=np.uint8).sum())
        pairs, self.arcs = np.unique(self.states * len(self.words) + self.tokens, return_inverse=True)
        first, second = np.divmod(pairs, len(self.words))
        pair_hashes = mix(self.words[first] * np.uint64(0x9E3779B97F4A7C15) + self.words[second]) & ~np.uint64(1)
        keys = np.concatenate([self.words, pair_hashes])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self) -> np.ndarray:
        """Occurrences of every key in this block's training documents."""
        single = np.bincount(self.tokens, self.trains, minlength=len(self.words))
        single[np.searchsorted(self.words, START)] = self.starts
        pairs = np.bincount(self.arcs, self.trains, minlength=len(self.keys) - len(self.words))
        return np.concatenate([single, pairs])[self.order].astype(np.uint64)


def cut(node: int, part: int, keys: np.ndarray, counts: np.ndarray, depth: int, fan: int) -> pa.RecordBatch:
    """Rows (``ASKED``) of sorted keys cut by their digits at ``depth``, to base ``fan``; empty ranges give none.

    ``part`` is the number of the range that the keys lie in.
    """
    width = (1 << 64) // fan**depth
    edges = np.array([(part * fan + k) * width for k in range(fan)], dtype=np.uint64)
    at = np.append(np.searchsorted(keys, edges), len(keys)).tolist()
    found = [(k, a, b) for k, (a, b) in enumerate(zip(at, at[1:])) if a < b]
    return pa.RecordBatch.from_pydict(
        {
            "node": pa.array([node] * len(found), pa.int64()),
            "part": pa.array([part * fan + k for k, _, _ in found], pa.int64()),
            "keys": pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in found], pa.binary()),
            "counts": pa.array([packed(counts[a:b]) for _, a, b in found], pa.binary()),
        }
    )


def added(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of ``ASKED`` rows, their total counts, and where each row's keys are among them."""
    keys = [np.cumsum(unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in rows["keys"]]
    counts = [unpacked(c.as_py(), np.uint64) for c in rows["counts"]]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate(counts), minlength=len(known)).astype(np.uint64)
    return known, total, np.split(at, np.cumsum([len(k) for k in keys])[:-1])


def answered(rows: pa.Table, totals: np.ndarray, places: list[np.ndarray], vocabulary: int) -> pa.Table:
    """Rows (``ANSWERS``) for those that asked; the first one carries the number of words."""
    return pa.table(
        {
            "node": rows["node"],
            "part": rows["part"],
            "totals": pa.array([packed(totals[at]) for at in places], pa.binary()),
            "vocabulary": pa.array([vocabulary, *[0] * (len(rows) - 1)], pa.int64()),
        }
    )


def count_over_corpus(asked: DataFrame, nodes: int, place: str, fan: int, depth: int = 1) -> DataFrame:
    """Answer ``ASKED`` rows of so many nodes with the total counts of their keys (``ANSWERS``)."""
    spark = asked.sparkSession
    groups = -(-nodes // fan)
    if groups == 1:

        def total(rows: pa.Table) -> pa.Table:
            known, totals, places = added(rows)
            # Words have odd hashes; the start state is not one of them.
            words = (known & np.uint64(1) == 1) & (known != START) & (totals > 0)
            return answered(rows, totals, places, int(words.sum()))

        asked.groupBy("part").applyInArrow(total, ANSWERS).write.parquet(f"{place}/answers-{depth}")
        return spark.read.schema(ANSWERS).parquet(f"{place}/answers-{depth}")

    asked.withColumn("home", F.pmod(F.xxhash64("node"), F.lit(groups))).write.parquet(f"{place}/asked-{depth}")
    schema = f"{ASKED}, home bigint"
    asked = spark.read.schema(schema).parquet(f"{place}/asked-{depth}")

    def add(rows: pa.Table) -> pa.Table:
        known, totals, _ = added(rows)
        return pa.Table.from_batches([cut(rows["home"][0].as_py(), rows["part"][0].as_py(), known, totals, depth + 1, fan)])

    above = count_over_corpus(asked.groupBy("home", "part").applyInArrow(add, ASKED), groups, place, fan, depth + 1)
    above = above.withColumn("below", F.floor(F.col("part") / fan))

    def hand_down(rows: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, places = added(rows)
        return answered(rows, joined_totals(answers), places, sum(answers["vocabulary"].to_pylist()))

    members = spark.read.schema(schema).parquet(f"{place}/asked-{depth}").groupBy("home", "part")
    return members.cogroup(above.groupBy("node", "below")).applyInArrow(hand_down, ANSWERS)


def joined_totals(answers: pa.Table) -> np.ndarray:
    """The totals of a node's keys, from the answers for its ranges."""
    parts = sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist()))
    return np.concatenate([unpacked(t, np.uint64) for _, t in parts])


def traverse(block: Block, totals: np.ndarray, tokens: int, vocabulary: int) -> pa.Table:
    """Read a block's documents through the automaton that its counts define."""
    count = np.empty(len(totals))
    count[block.order] = totals
    single, pair = count[: len(block.words)], count[len(block.words) :]
    root = (single + 1) / (tokens + vocabulary + 1)
    seen = single[block.states]
    failure = PRIOR / (seen + PRIOR)
    weight = np.log10(pair[block.arcs] / (seen + PRIOR) + failure * root[block.tokens])
    starts = block.bounds[:-1]
    return pa.table(
        {
            "doc_id": block.ids,
            "n_tokens": np.diff(block.bounds),
            "n_known": np.add.reduceat((single[block.tokens] > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(root)[block.tokens], starts),
            "score": np.add.reduceat(weight, starts),
        }
    )


def score_documents(
    docs: DataFrame,
    trains: Column,
    id_column: str = "doc_id",
    text: str = "text",
    block_words: int = BLOCK_WORDS,
    fan: int = FAN,
) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The model is counted over the rows where ``trains`` is true.  ``n_known``
    tokens occur there, ``base_score`` is the log10 probability under
    add-one single-word counts, and ``score`` the one under the automaton.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "language-model")
    given = docs.select(F.col(id_column).cast("long"), F.col(text), F.coalesce(trains, F.lit(False)))
    make_blocks(given, block_words).write.parquet(f"{run}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{run}/blocks")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = Block(batch, i)
                yield cut(batch["block"][i].as_py(), 0, block.keys, block.counts(), 1, fan)

    asked = blocks.mapInArrow(ask, ASKED)
    count_over_corpus(asked, max(blocks.count(), 1), run, fan).write.parquet(f"{run}/counts")
    counts = spark.read.schema(ANSWERS).parquet(f"{run}/counts")
    vocabulary = counts.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]
    total = blocks.agg(F.coalesce(F.sum("n_trained"), F.lit(0))).first()[0]

    def read(block: pa.Table, answers: pa.Table) -> pa.Table:
        return traverse(Block(block, 0), joined_totals(answers), total, vocabulary)

    scored = blocks.groupBy("block").cogroup(counts.groupBy("node")).applyInArrow(read, SCORES)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
