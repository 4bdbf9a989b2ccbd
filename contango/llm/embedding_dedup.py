"""Link near-duplicate embeddings through an inverted multi-index.

Vectors are cut in halves, each half has a codebook of its own, and the pairs
of codes form a grid of cells.  Every vector is stored in the cell of its
nearest codes.  To find its neighbours, a vector visits cells in the order of
their distance, which is the sum of the two halves' distances.  A bounded set of
vectors is first compared with all others, and their links tell how many cells
have to be visited to reach the target recall.  What a vector meets is verified
by cosine in double precision.  A link counts for both of its ends, also where
only one of them visits the other's cell.

Equal vectors are one point.  Cells that hold many vectors or visitors are
split into blocks, and every block of vectors meets every block of visitors.
Vectors of each length have an index of their own.  Vectors that are null, zero,
or hold null or non-finite components link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.llm.components import components
from contango.session import new_run_dir

SAMPLE = 8_000  # vectors to fit the codebooks on
PROBES = 400  # vectors compared with all others to choose the number of visits
PER_CELL = 250
BLOCK = 1_500
LEAST_VISITS = 12

LINKED = "v array<double>, n_links bigint, component_id bigint"


class MultiIndex(NamedTuple):
    """Codebooks of the two halves, and how many cells a vector visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int


def unit_rows(column: pa.Array, dimension: int) -> np.ndarray:
    """Vectors of a list column scaled to length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def matrix_of(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as rows."""
    return lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 1), dtype=np.int64)


def squared_distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(axis=1)


def codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """K-means centres, started from rows spread over the sample."""
    codes = x[np.linspace(0, len(x) - 1, min(size, len(x))).astype(int)].copy()
    for _ in range(rounds):
        nearest = squared_distances(x, codes).argmin(axis=1)
        for k in np.unique(nearest):
            codes[k] = x[nearest == k].mean(axis=0)
    return codes


def nearest_cells(x: np.ndarray, index: MultiIndex, count: int) -> np.ndarray:
    """The cells of each vector in visiting order: by the sum of both halves' distances.

    The cell at ranks (i, j) of the two sorted code lists comes after all
    (i', j') with i' <= i and j' <= j, so only pairs with
    (i + 1) * (j + 1) <= count can be among the first ``count``.
    """
    half = x.shape[1] // 2
    left, right = squared_distances(x[:, :half], index.left), squared_distances(x[:, half:], index.right)
    by_left, by_right = left.argsort(axis=1, kind="stable"), right.argsort(axis=1, kind="stable")
    i, j = np.divmod(np.arange(len(index.left) * len(index.right)), len(index.right))
    possible = (i + 1) * (j + 1) <= count
    i, j = i[possible], j[possible]
    rows = np.arange(len(x))[:, None]
    total = left[rows, by_left[:, i]] + right[rows, by_right[:, j]]
    first = total.argsort(axis=1, kind="stable")[:, :count]
    return by_left[rows, i[first]] * len(index.right) + by_right[rows, j[first]]


def build_index(x: np.ndarray, corpus_size: int) -> MultiIndex:
    """Codebooks for a corpus of the given size."""
    half = x.shape[1] // 2
    size = int(np.clip(np.ceil(np.sqrt(corpus_size / PER_CELL)), 2, SAMPLE // 8))
    return MultiIndex(codebook(x[:, :half], size), codebook(x[:, half:], size), 1)


def visits_needed(points: DataFrame, probes: pa.Table, index: MultiIndex, dimension: int, threshold: float, recall: float) -> int:
    """Cells to visit so that the probes, compared with all points, find the share ``recall`` of their links."""
    shared = points.sparkSession.sparkContext.broadcast((probes["point"].to_numpy(), unit_rows(probes["v"].combine_chunks(), dimension)))
    half = dimension // 2

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """At which visit each link of a probe would be found, and how often."""
        ids, x = shared.value
        left, right = squared_distances(x[:, :half], index.left), squared_distances(x[:, half:], index.right)
        for batch in (b.slice(i, 2000) for b in batches for i in range(0, len(b), 2000)):
            y = unit_rows(batch["v"], dimension)
            q, p = np.nonzero((x @ y.T >= threshold) & (ids[:, None] != batch["point"].to_numpy()))
            linked, homes = np.unique(p, return_inverse=True)
            cells = nearest_cells(y[linked], index, 1)[:, 0][homes]
            pairs, times = np.unique(np.stack([q, cells]), axis=1, return_counts=True)
            visits = [
                int((left[a][:, None] + right[a] <= left[a][c // len(index.right)] + right[a][c % len(index.right)]).sum())
                for a, c in pairs.T
            ]
            yield pa.RecordBatch.from_arrays([pa.array(visits, pa.int64()), pa.array(times, pa.int64())], ["visits", "links"])

    # One row per number of visits, and at most one for each cell.
    found = points.select("point", "v").mapInArrow(rank, "visits bigint, links bigint").groupBy("visits")
    found = found.agg(F.sum("links").alias("links")).orderBy("visits").toArrow()
    total = np.cumsum(found["links"].to_numpy())
    return int(found["visits"][int(np.searchsorted(total, recall * total[-1]))].as_py()) if len(total) else 0


def one_sided(visitor_homes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For a grid of visitors by vectors: whether the vector does not visit the visitor's home in turn."""
    homes, at = np.unique(visitor_homes, return_inverse=True)
    return np.stack([~(cells == h).any(axis=1) for h in homes])[at] if len(homes) else np.zeros((0, len(cells)), dtype=bool)


def matched(cosines: np.ndarray, threshold: float, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of a grid of visitors by vectors, and a common label for all that the links connect."""
    linked = cosines >= threshold
    label = np.arange(cosines.shape[1])
    rows = np.full(len(cosines), -1)
    while True:
        rows = np.where(linked, label, len(label)).min(axis=1, initial=len(label))
        lower = np.where(linked, rows[:, None], len(label)).min(axis=0, initial=len(label))
        lower = np.minimum(lower, label)
        if (lower == label).all():
            return linked & ~own, rows, label
        label = lower


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept): direct links, smallest id reached by links, and whether it is its own."""
    spark = vectors.sparkSession
    run = new_run_dir(spark, "embedding-dedup")
    given = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    usable = given.where(
        F.col("vec_id").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    groups = usable.groupBy("v").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    groups.withColumn("size", F.size("v")).write.parquet(f"{run}/points")
    points = spark.read.parquet(f"{run}/points")
    linked = spark.createDataFrame([], LINKED)
    for r in points.groupBy("size").count().orderBy("size").collect():
        same = points.where(F.col("size") == r["size"]).drop("size")
        linked = linked.unionByName(_linked_points(same, r["size"], r["count"], f"{run}/{r['size']}", threshold, recall))
    # Rows outside the index find no partner here and stand alone.
    out = given.join(linked, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _linked_points(points: DataFrame, dimension: int, size: int, run: str, threshold: float, recall: float) -> DataFrame:
    """Links and components (``LINKED``) of the distinct vectors (point, v, copies) of one length."""
    spark = points.sparkSession
    sample = points.orderBy(F.xxhash64("point"), "point").limit(SAMPLE).select("point", "v").toArrow()
    index = build_index(unit_rows(sample["v"].combine_chunks(), dimension), size)
    needed = visits_needed(points, sample.slice(0, PROBES), index, dimension, threshold, recall)
    # The probes have few of the links, so visit at least LEAST_VISITS cells and two more than they need.
    index = index._replace(visits=min(max(needed + 2, LEAST_VISITS), len(index.left) * len(index.right)))
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.slice(i, 2000)
                cells = nearest_cells(unit_rows(part.column(0), dimension), shared.value, shared.value.visits)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(cells), pa.list_(pa.int64()))], ["v", "point", "copies", "cells"]
                )

    placed = points.select("v", "point", "copies").mapInArrow(
        place, "v array<double>, point bigint, copies bigint, cells array<bigint>"
    )
    placed.write.parquet(f"{run}/placed")
    placed = spark.read.parquet(f"{run}/placed")
    held = placed.groupBy(F.col("cells")[0].alias("cell")).agg(F.ceil(F.count("*") / BLOCK).alias("held"))
    visited = placed.select(F.explode("cells").alias("cell")).groupBy("cell")
    visited = visited.agg(F.ceil(F.count("*") / BLOCK).alias("visited"))
    blocks = held.join(visited, "cell")

    def spread(side: DataFrame, own: str, other: str, visitor: bool) -> DataFrame:
        """Put a row into its own block, once for each block of the other side."""
        mine = F.pmod(F.xxhash64("point"), F.col(own)).alias("mine")
        rows = side.join(blocks, "cell").select(
            "cell", "v", "point", "copies", "cells", mine, F.explode(F.sequence(F.lit(1), F.col(other))).alias("theirs")
        )
        grid = ("theirs", "mine") if visitor else ("mine", "theirs")
        shift = F.lit(1)
        held_block = F.col(grid[0]) - (shift if visitor else 0)
        visitor_block = F.col(grid[1]) - (0 if visitor else shift)
        return rows.select(
            "cell", held_block.alias("h"), visitor_block.alias("q"), F.lit(visitor).alias("visitor"), "v", "point", "copies", "cells"
        )

    at_home = placed.withColumn("cell", F.col("cells")[0])
    visiting = placed.select("v", "point", "copies", F.explode("cells").alias("cell"), F.slice("cells", 1, 1).alias("cells"))
    meeting = spread(at_home, "held", "visited", False).unionByName(spread(visiting, "visited", "held", True))

    def compare(group: pa.Table) -> pa.Table:
        visitor = group["visitor"].to_numpy()
        ids, copies = group["point"].to_numpy(), group["copies"].to_numpy()
        x = unit_rows(group["v"].combine_chunks(), dimension)
        own = ids[visitor][:, None] == ids[~visitor]
        cells = group["cells"].combine_chunks()
        linked, rows, label = matched(x[visitor] @ x[~visitor].T, threshold, own)
        home = ids[~visitor]
        met = rows < len(home)
        # A link that the other end does not come across counts for it here.
        alone = one_sided(pc.list_element(cells.filter(pa.array(visitor)), 0).to_numpy(), matrix_of(cells.filter(pa.array(~visitor))))
        return pa.table(
            {
                "point": np.concatenate([ids[visitor], home]),
                "found": np.concatenate([linked @ copies[~visitor], copies[visitor] @ (linked & alone)]).astype(np.int64),
                "low": np.concatenate([np.where(met, home[np.where(met, rows, 0)] if len(home) else 0, ids[visitor]), home[label]]),
            }
        )

    links = meeting.groupBy("cell", "h", "q").applyInArrow(compare, "point bigint, found bigint, low bigint")
    links.write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    counts = links.groupBy("point").agg(F.sum("found").alias("found"))
    named = components(links.select(F.col("point").alias("a"), F.col("low").alias("b")))
    named = named.select(F.col("id").alias("point"), "component_id")
    return points.join(counts, "point").join(named, "point", "left").select(
        "v",
        (F.col("found") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "point").alias("component_id"),
    )
