"""Mine hard negatives for contrastive training with a tree of hyperplanes.

An anchor's positives are the rows of its label that score highest with it; its hard
negatives for a positive are the best rows of other labels whose score lies within a
window below the positive's.  Scores are inner products of vectors of whole numbers.

The tree splits space among a few points at each node: a row belongs to the nearest one.
Every split point keeps the range of its distances to the rows of each sibling subtree.
One more component gives all rows the same length, so a window of scores is an annulus of
distances around the anchor.  A subtree is skipped if, for any split point, the annulus
can't meet the range of distances.  What remains is compared exactly, so no answer is lost.

The tree is fitted on a bounded sample, and every row is placed in it.  The sample also
tells each anchor a score that enough rows are known to reach, which narrows its windows.
Leaves of any size are compared in blocks of rows and anchors.

Rows without an id or a label, without a vector, or with null or non-finite components take
no part.  Of rows that share an id, one counts.  Rows only meet vectors of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contango.operators.joins import small_side
from contango.session import new_run_dir

SAMPLE = 8_000  # rows to fit the tree on
SPLITS = 8  # split points of a node
LEAF = 160  # sampled rows below which a subtree isn't split
BLOCK = 2_000  # rows, and anchors, compared at once
EXACT = 2.0**53  # whole numbers up to here are exact in double precision

FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


class Tree(NamedTuple):
    """Split points of each node, its children (a node, or ``-1 - leaf``), and their ranges of distances.

    ``low[n][i, j]`` and ``high[n][i, j]`` bound the distances from split point i of node n to the rows below child j.
    """

    reach: float  # common length of all rows with the added component
    splits: list[np.ndarray]
    children: list[list[int]]
    low: list[np.ndarray]
    high: list[np.ndarray]
    leaves: int


def lifted(x: np.ndarray, reach: float) -> np.ndarray:
    """Rows with one more component that brings them all to the length ``reach``."""
    return np.column_stack([x, np.sqrt(np.maximum(reach * reach - (x * x).sum(axis=1), 0))])


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squares, 0))


def fit(sample: np.ndarray, reach: float) -> Tree:
    """Split the sample until at most ``LEAF`` rows are left below a node; ranges are still empty."""
    tree = Tree(reach, [], [], [], [], 0)
    leaves = 0

    def split(x: np.ndarray) -> int:
        nonlocal leaves
        if len(x) > LEAF:
            # Spread the split points: each is the candidate farthest from those before it.
            candidates = x[np.linspace(0, len(x) - 1, 3 * SPLITS).astype(int)]
            chosen = [0]
            while len(chosen) < SPLITS:
                chosen.append(int(distances(candidates, candidates[chosen]).min(axis=1).argmax()))
            points = np.unique(candidates[chosen], axis=0)
            nearest = distances(x, points).argmin(axis=1)
            if len(np.unique(nearest)) > 1:
                node = len(tree.splits)
                tree.splits.append(points)
                tree.children.append([])
                tree.low.append(np.full((len(points), len(points)), np.inf))
                tree.high.append(np.full((len(points), len(points)), -np.inf))
                tree.children[node] += [split(x[nearest == j]) for j in range(len(points))]
                return node
        leaves += 1
        return -leaves

    split(lifted(sample, reach))
    return tree._replace(leaves=leaves)


def place(x: np.ndarray, tree: Tree) -> np.ndarray:
    """The leaf of every row; widens the tree's ranges to hold the rows."""
    x = lifted(x, tree.reach)
    leaf = np.zeros(len(x), dtype=np.int64)
    waiting = [(0, np.arange(len(x)))] if tree.splits else []
    while waiting:
        node, rows = waiting.pop()
        away = distances(x[rows], tree.splits[node])
        nearest = away.argmin(axis=1)
        for j, child in enumerate(tree.children[node]):
            mine = nearest == j
            if mine.any():
                tree.low[node][:, j] = np.minimum(tree.low[node][:, j], away[mine].min(axis=0))
                tree.high[node][:, j] = np.maximum(tree.high[node][:, j], away[mine].max(axis=0))
                if child < 0:
                    leaf[rows[mine]] = -1 - child
                else:
                    waiting.append((child, rows[mine]))
    return leaf


def leaves_to_visit(anchors: np.ndarray, least: np.ndarray, most: np.ndarray, tree: Tree) -> np.ndarray:
    """Which leaves can hold rows whose score is in one of an anchor's windows: an array (anchors, leaves).

    ``least`` and ``most`` hold the windows' ends, one column per window; NaN stands for no window.
    """
    # A score s is at the squared distance |anchor|^2 + reach^2 - 2 s.
    base = (anchors * anchors).sum(axis=1)[:, None] + tree.reach**2
    slack = 1e-6 * (np.sqrt(base) + 1)  # more than any rounding
    near = np.sqrt(np.maximum(base - 2 * most, 0)) - slack
    far = np.sqrt(np.maximum(base - 2 * least, 0)) + slack
    found = np.zeros((len(anchors), tree.leaves), dtype=bool)
    if not tree.splits:
        found[:, 0] = ~np.isnan(near).all(axis=1)
        return found
    x = np.column_stack([anchors, np.zeros(len(anchors))])
    waiting = [(0, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        away = distances(x[rows], tree.splits[node])[:, None, :]
        a, b = near[rows][:, :, None], far[rows][:, :, None]
        for j, child in enumerate(tree.children[node]):
            # The annulus meets the range of every split point, for some window.
            inner = np.maximum(away - b, a - away) <= tree.high[node][:, j]
            outer = away + b >= tree.low[node][:, j]
            alive = rows[(inner & outer).all(axis=2).any(axis=1)]
            if child < 0:
                found[alive, -1 - child] = True
            elif len(alive):
                waiting.append((child, alive))
    return found


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), dimension)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of rows, as exact whole numbers."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best(ids: np.ndarray, score: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` allowed rows of the highest scores, ties by smaller id."""
    rows = np.flatnonzero(allowed)
    return rows[np.lexsort((ids[rows], -score[rows]))[:count]]


class Sample(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_column: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    A component x counts as ``floor(scale * x)``.  ``window`` bounds a negative's score in percent of the
    positive's.  There are fewer positives or negatives only if no more exist.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "hard-negatives")
    components = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.col(vector).isNotNull() & F.forall(
        F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    rows = vectors.where(usable & F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(F.col(label).cast("long").alias("label"), components.alias("v"), anchors.alias("anchor")).alias("row"),
    )
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    rows.withColumn("size", F.size("v")).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    found = [
        _of_one_size(rows.where(F.col("size") == r["size"]).drop("size"), r["size"], f"{run}/{r['size']}", positives, negatives, window)
        for r in rows.select("size").distinct().orderBy("size").collect()
    ]
    out = spark.createDataFrame([], FOUND)
    for part in found:
        out = out.unionByName(part)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    ranked = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _of_one_size(
    rows: DataFrame, dimension: int, run: str, positives: int, negatives: int, window: tuple[int, int]
) -> DataFrame:
    """Candidates (``FOUND``) among vectors of one length: the best of every block for each anchor and positive."""
    spark = rows.sparkSession
    low, high = window

    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    stats = rows.agg(F.max(length).alias("reach"), F.count(F.when(F.col("anchor"), 1)).alias("anchors")).first()
    taken = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    sample = Sample(taken["id"].to_numpy(), taken["label"].to_numpy(), matrix(taken["v"], dimension))
    shape = spark.sparkContext.broadcast(fit(sample.vectors, np.sqrt(stats["reach"] or 0.0)))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = place(matrix(batch["v"], dimension), shape.value)
            yield batch.append_column("leaf", pa.array(leaf))

    rows.mapInArrow(put, "id bigint, label bigint, v array<bigint>, anchor boolean, leaf bigint").write.parquet(f"{run}/placed")
    placed = spark.read.parquet(f"{run}/placed")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shape.value
        own = tree._replace(low=[np.full_like(m, np.inf) for m in tree.low], high=[np.full_like(m, -np.inf) for m in tree.high])
        for batch in batches:
            place(matrix(batch.column(0), dimension), own)
        flat = [np.concatenate([np.zeros(0), *(m.ravel() for m in side)]) for side in (own.low, own.high)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat[0]))), *map(pa.array, flat)], ["at", "low", "high"])

    ranges = placed.select("v").mapInArrow(measure, "at bigint, low double, high double").groupBy("at")
    ranges = ranges.agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("at").toArrow()
    cuts = np.cumsum([m.size for m in shape.value.low])[:-1]
    sides = [
        [m.reshape(s.shape) for m, s in zip(np.split(ranges[side].to_numpy(), cuts), shape.value.low)] for side in ("low", "high")
    ]
    tree = spark.sparkContext.broadcast((shape.value._replace(low=sides[0], high=sides[1]), sample))

    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks.write.parquet(f"{run}/blocks")
    blocks = small_side(spark.read.parquet(f"{run}/blocks"), "leaves")
    groups = -(-stats["anchors"] // BLOCK)
    key = ["leaf", "block", "group"]
    held = placed.join(blocks, "leaf").select(
        "leaf",
        F.pmod(F.xxhash64("id"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(groups, 1) - 1).cast("long"))).alias("group"),
        "id",
        "label",
        "v",
    )

    def search(visitors: DataFrame, compare) -> DataFrame:
        """Bring visitors (id, label, v, goals, leaves) to the blocks of their leaves and compare them there."""
        going = visitors.withColumn("leaf", F.explode("leaves")).join(blocks, "leaf")
        going = going.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        going = going.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(max(groups, 1)).cast("long")))
        return going.drop("leaves", "blocks").groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(compare, FOUND)

    visitor = "id bigint, label bigint, v array<bigint>, goals array<struct<id:bigint,score:bigint,least:bigint>>, leaves array<bigint>"

    def leaf_lists(found: np.ndarray) -> pa.Array:
        return pa.array([np.flatnonzero(f) for f in found], pa.list_(pa.int64()))

    goal_type = pa.list_(pa.struct([("id", pa.int64()), ("score", pa.int64()), ("least", pa.int64())]))
    lowest = np.iinfo(np.int64).min

    def seek_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """An anchor's positives score at least as much as the last of its best in the sample."""
        tree_, known = tree.value
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            x, ids, labels = matrix(batch["v"], dimension), batch["id"].to_numpy(), batch["label"].to_numpy()
            s = scores(x, known.vectors)
            least = np.full(len(x), lowest)
            for i in range(len(x)):
                top = best(known.ids, s[i], (known.labels == labels[i]) & (known.ids != ids[i]), positives)
                if len(top) == positives:
                    least[i] = s[i][top[-1]]
            ends = np.where(least == lowest, -np.inf, least)[:, None]
            visits = leaves_to_visit(x, ends, np.full_like(ends, np.inf), tree_)
            goals = pa.array([[{"id": None, "score": None, "least": n}] for n in least.tolist()], goal_type)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["v"], goals, leaf_lists(visits)], ["id", "label", "v", "goals", "leaves"]
            )

    def seek_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A positive's negatives lie in its window, at or above the last of the best in the sample."""
        tree_, known = tree.value
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            x, labels = matrix(batch["v"], dimension), batch["label"].to_numpy()
            s = scores(x, known.vectors)
            least, most = np.full((len(x), positives), np.nan), np.full((len(x), positives), np.nan)
            goals = batch["goals"].to_pylist()
            for i, own in enumerate(goals):
                for k, goal in enumerate(own):
                    p = goal["score"]
                    goal["least"] = -(-low * p // 100)
                    allowed = (known.labels != labels[i]) & (100 * s[i] >= low * p) & (100 * s[i] <= high * p)
                    top = best(known.ids, s[i], allowed, negatives)
                    if len(top) == negatives:
                        goal["least"] = int(s[i][top[-1]])
                    if low * p <= high * p:
                        least[i, k], most[i, k] = goal["least"], high * p / 100
            visits = leaves_to_visit(x, least, most, tree_)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["v"], pa.array(goals, goal_type), leaf_lists(visits)],
                ["id", "label", "v", "goals", "leaves"],
            )

    def compare(same_label: bool, count: int):
        def inside(visitors: pa.Table, block: pa.Table) -> pa.Table:
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            out = []
            if len(block) and len(visitors):
                s = scores(matrix(visitors["v"], dimension), matrix(block["v"], dimension))
                rows_ = zip(visitors["id"].to_pylist(), visitors["label"].to_pylist(), visitors["goals"].to_pylist(), s)
                for anchor, own, goals, score in rows_:
                    fitting = labels == own if same_label else labels != own
                    fitting = fitting & (ids != anchor)
                    for goal in goals:
                        allowed = fitting & (score >= goal["least"])
                        if not same_label:
                            allowed &= 100 * score <= high * goal["score"]
                        for r in best(ids, score, allowed, count):
                            out.append((anchor, goal["id"], goal["score"], int(ids[r]), int(score[r])))
            columns = zip(*out) if out else [[]] * 5
            names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
            return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

        return inside

    wanted = placed.where("anchor").select("id", "label", "v")
    first = search(wanted.mapInArrow(seek_positives, visitor), compare(True, positives))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    goal = F.struct("id", "score", F.lit(None).cast("long").alias("least"))
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(goal).alias("goals"))
    wanted.join(chosen, "id").write.parquet(f"{run}/positives")
    second = spark.read.parquet(f"{run}/positives")
    return search(second.mapInArrow(seek_negatives, visitor), compare(False, negatives))
