"""Merkle manifest of a dataset: one digest proves every row, in each partition and as a whole.

Rows are leaves.  The leaves of a group (such as a language) form a binary tree in
the order of their ids, and the groups' roots form one more tree, whose root stands
for the dataset.  A node is the SHA-256 of its children's hexadecimal digests; the
last node of a level may have a single child.

The trees are stored as a content-addressed graph: a record leads from a digest to
its descendants ``SEGMENT`` levels below.  A proof descends from the root.  The bits
of a leaf's rank choose the child to follow at each level, the children not chosen
are collected, and the path is reversed at the end.  Leaves below one record share
its descent, so the number of joins grows with the logarithm of the rows, to a base
of ``2 ** SEGMENT``, and no task holds more than one record's descendants.

Rows with a null group form a group of their own, which comes first; null ids come
first in it.  Repeated rows are leaves of their own, next to each other.  An empty
table has no leaves and no root.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contango.operators.joins import small_side
from contango.session import new_run_dir

SEGMENT = 10  # levels between a record's digest and its descendants

STEP = "struct<digest:string,left:boolean>"
BRANCHES = f"array<struct<digest:string,path:array<{STEP}>>>"


class Manifest(NamedTuple):
    """The root's digest and height above the groups, the leaves with carried columns, a tree per group, the records."""

    root: str | None
    depth: int
    leaves: DataFrame
    trees: DataFrame
    records: DataFrame


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def levels_above(children: list[str], levels: int) -> list[list[str]]:
    """The digests of every level, from the children up."""
    found = [children]
    for _ in range(levels):
        row = found[-1]
        pairs = (row[i] + (row[i + 1] if i + 1 < len(row) else "") for i in range(0, len(row), 2))
        found.append([hashlib.sha256(p.encode()).hexdigest() for p in pairs])
    return found


def top_digests(children: pa.Array, levels: pa.Array) -> pa.Array:
    """The digest that each row's children lead to after the given number of levels."""
    return pa.array([levels_above(c, n)[-1][0] for c, n in zip(children.to_pylist(), levels.to_pylist())], pa.string())


def branches(children: pa.Array, levels: pa.Array) -> pa.Array:
    """For each child, the digests not chosen on the way down to it; an empty digest where a node is an only child."""
    digests, siblings, lefts, path_sizes, sizes = [], [], [], [], []
    for row, n in zip(children.to_pylist(), levels.to_pylist()):
        rank = np.arange(len(row))
        down = list(reversed(levels_above(row, n)[:-1]))  # the root itself is no one's sibling
        beside = []
        for level, nodes in zip(reversed(range(n)), down):
            nodes = np.array([*nodes, ""], dtype=object)
            beside.append(nodes[np.minimum((rank >> level) ^ 1, len(nodes) - 1)])
        digests += row
        if n:
            siblings += np.stack(beside, axis=1).ravel().tolist()
            lefts.append((rank[:, None] >> np.arange(n)[::-1] & 1).astype(bool).ravel())
        path_sizes += [n] * len(row)
        sizes.append(len(row))
    left = np.concatenate([*lefts, np.zeros(0, dtype=bool)])
    steps = pa.StructArray.from_arrays([pa.array(siblings, pa.string()), pa.array(left)], ["digest", "left"])
    paths = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *path_sizes]), pa.int32()), steps)
    found = pa.StructArray.from_arrays([pa.array(digests, pa.string()), paths], ["digest", "path"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), found)


def levels_of(leaves: Column) -> Column:
    """Levels of a binary tree over a leaf: the number of bits of the largest rank."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def segment_levels(levels: Column, height: int) -> Column:
    """Levels that a record at the given height covers in a tree of ``levels``."""
    return F.least(F.lit(SEGMENT), levels - SEGMENT * (height - 1))


def grow(nodes: DataFrame, place: str) -> DataFrame:
    """Build trees over leaves (tree, levels, rank, digest) and return their records, stored below ``place``."""
    spark = nodes.sparkSession
    deepest = nodes.agg(F.max("levels")).first()[0] or 0
    height = -(-deepest // SEGMENT)
    for h in range(1, height + 1):
        pairs = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        found = nodes.where(F.col("levels") > SEGMENT * (h - 1)).groupBy(
            "tree", "levels", F.shiftright("rank", SEGMENT).alias("rank")
        ).agg(pairs["digest"].alias("children"))
        digest = F.arrow_udf(top_digests, "string")("children", segment_levels(F.col("levels"), h))
        found.withColumn("digest", digest).write.parquet(f"{place}/height={h}")
        nodes = spark.read.parquet(f"{place}/height={h}")
    schema = "tree bigint, levels int, rank bigint, children array<string>, digest string, height int"
    return spark.read.schema(schema).parquet(place) if height else spark.createDataFrame([], schema)


def tops(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """(tree, digest) of each tree's root: its only node at the top, or the leaf of a tree without levels."""
    found = records.where(F.col("levels") <= SEGMENT * F.col("height")).select("tree", "digest")
    return found.unionByName(nodes.where("levels = 0").select("tree", "digest"))


def ranked(rows: DataFrame, place: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows (group, id, leaf, ...) of each group by id; returns them and (group, tree, leaves).

    Rows are range-partitioned by group and id, so a large group spans many tasks;
    a row's rank is its place in its partition plus the group's rows in earlier ones.
    """
    spark = rows.sparkSession
    ordered = rows.repartitionByRange("group", "id", "leaf").sortWithinPartitions("group", "id", "leaf")
    ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(place)
    stored = spark.read.parquet(place).withColumn("part", F.shiftright("at", 33))
    runs = stored.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    # One row per partition and group.
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    runs = small_side(runs.select(F.col("group").alias("g"), F.col("part").alias("p"), "first", "before"), "runs of leaves")
    same = (stored["part"] == runs["p"]) & stored["group"].eqNullSafe(runs["g"])
    leaves = stored.join(runs, same).withColumn("rank", F.col("at") - F.col("first") + F.col("before"))
    trees = stored.groupBy("group").agg(F.count("*").alias("leaves"))
    # One row per group.
    trees = trees.withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("group"))).cast("bigint") - 1)
    return leaves.drop("at", "part", "g", "p", "first", "before"), trees


def build(rows: DataFrame, leaf: Column, id_column: str, group: str, carried: dict[str, Column] | None = None) -> Manifest:
    """Store the manifest of a table whose rows have the digest ``leaf``; ``carried`` columns stay with the leaves."""
    spark = rows.sparkSession
    run = new_run_dir(spark, "merkle")
    extra = [column.alias(name) for name, column in (carried or {}).items()]
    given = rows.select(F.col(group).alias("group"), F.col(id_column).alias("id"), leaf.alias("leaf"), *extra)
    given.write.parquet(f"{run}/given")
    leaves, trees = ranked(spark.read.parquet(f"{run}/given"), f"{run}/ordered")
    trees = trees.withColumn("levels", levels_of(F.col("leaves")))
    trees.write.parquet(f"{run}/sizes")
    trees = small_side(spark.read.parquet(f"{run}/sizes").withColumnRenamed("group", "g"), "trees")
    leaves.join(trees, leaves["group"].eqNullSafe(trees["g"])).drop("g", "leaves").write.parquet(f"{run}/leaves")
    leaves = spark.read.parquet(f"{run}/leaves")

    nodes = leaves.select("tree", "levels", "rank", F.col("leaf").alias("digest"))
    records = grow(nodes, f"{run}/records")
    sizes = spark.read.parquet(f"{run}/sizes")
    sizes.join(tops(nodes, records).withColumnRenamed("digest", "subroot"), "tree").write.parquet(f"{run}/trees")
    trees = spark.read.parquet(f"{run}/trees")
    depth = max(trees.count() - 1, 0).bit_length()
    nodes = trees.select(
        F.lit(0).cast("bigint").alias("tree"),
        F.lit(depth).alias("levels"),
        F.col("tree").alias("rank"),
        F.col("subroot").alias("digest"),
    )
    upper = grow(nodes, f"{run}/upper")
    root = tops(nodes, upper).first()
    return Manifest(root and root["digest"], depth, leaves, trees, records.unionByName(upper).drop("tree", "rank"))


def descend(starts: DataFrame, records: DataFrame) -> DataFrame:
    """Follow the digests of ``starts`` (tree, levels, digest, path) to all leaves: (tree, rank, digest, path)."""
    deepest = starts.agg(F.max("levels")).first()[0] or 0
    starts = starts.withColumn("rank", F.lit(0).cast("bigint"))
    below = None
    for h in range(-(-deepest // SEGMENT), 0, -1):
        # Trees of this height join in at their roots.
        here = starts.where((F.col("levels") > SEGMENT * (h - 1)) & (F.col("levels") <= SEGMENT * h))
        here = here if below is None else below.unionByName(here)
        # Equal subtrees have equal digests, and one record serves them all.
        children = records.where(F.col("height") == h).dropDuplicates(["digest"]).select("digest", "children")
        found = here.join(children, "digest").select(
            "tree", "levels", "rank", "path", F.arrow_udf(branches, BRANCHES)("children", segment_levels(F.col("levels"), h)).alias("found")
        )
        below = found.select("tree", "levels", "rank", "path", F.posexplode("found").alias("digit", "child")).select(
            "tree",
            "levels",
            F.col("child.digest").alias("digest"),
            F.concat("path", "child.path").alias("path"),
            (F.shiftleft("rank", SEGMENT) + F.col("digit")).alias("rank"),
        )
    lone = starts.where("levels = 0")
    return lone if below is None else below.unionByName(lone)


def proofs(manifest: Manifest) -> DataFrame:
    """The manifest's leaves with their ``subroot`` and ``path``, the steps from the leaf up to the root."""
    spark = manifest.leaves.sparkSession
    root = [(0, manifest.depth, manifest.root, [])] if manifest.root else []
    top = spark.createDataFrame(root, f"tree bigint, levels int, digest string, path array<{STEP}>")
    groups = descend(top, manifest.records).select(F.col("rank").alias("tree"), "digest", "path")
    starts = groups.join(manifest.trees.select("tree", "levels"), "tree")
    paths = descend(starts, manifest.records).select("tree", "rank", F.reverse("path").alias("path"))
    leaves = manifest.leaves.join(small_side(manifest.trees.select("tree", "subroot"), "trees"), "tree")
    return leaves.join(paths, ["tree", "rank"])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the steps above it lead to."""
    return F.aggregate(
        path,
        leaf,
        lambda node, step: F.sha2(
            F.when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"])), 256
        ),
    )
