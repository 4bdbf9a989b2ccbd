"""Join texts whose word shingles are similar, as points of a metric space.

One minus the Jaccard similarity of two shingle sets is a metric.  Documents
are gathered around pivots, and the triangle inequality tells which members of
a pivot's region can still be within reach of each other; those are joined
around further pivots of the region, recursively, until no pair is open.

Nearly all documents are at distance 1 from each other, so a document cannot
find its pivots by distance: the nearest pivot would be arbitrary, and looking
for it a cross join.  Instead, min-hash keys name the pivots near a document.
Two documents at the threshold of 75 % share no key, and so no region, with a
chance below 1e-14; all else is exact.

Documents with equal sets are one point.  A region of many documents is split
into chunks that each hold the pivot; members that their chunk does not connect
to the pivot then meet the other chunks.  A text without words has no
shingles and joins nothing; a text of fewer words than a shingle is a single
shingle.  A null id is kept as a document of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.llm.components import components
from contango.llm.text import mix, ngram_hashes, texts, word_hashes, words
from contango.session import new_run_dir

SHINGLE = 5
SIMILAR = 75  # per cent
KEYS, ROWS = 60, 3  # a shared key means that three min-hashes agree
CHUNK = 400

_MIXERS = mix(np.arange(1, 2 * KEYS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(-1, 2) | np.uint32(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of a text column: its rows, and sorted distinct shingle hashes with bounds."""
    for i, j, part in texts(column):
        found = words(part)
        hashes = word_hashes(part, found, fold_case=True)
        shingles, _, bounds = ngram_hashes(hashes, found.bounds, SHINGLE)
        sets = []
        for d in range(j - i):
            own = shingles[bounds[d] : bounds[d + 1]]
            few = hashes[found.bounds[d] : found.bounds[d + 1]]
            if len(own) == 0 and len(few):
                own = ngram_hashes(few, np.array([0, len(few)]), len(few))[0]
            sets.append(np.unique(own))
        yield i, j, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def pivot_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of keys for each non-empty set."""
    base = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), KEYS), dtype=np.uint64)
    for k in range(KEYS * ROWS):
        h = base * _MIXERS[k, 0]
        h ^= h >> np.uint32(15)
        h *= _MIXERS[k, 1]
        low = np.minimum.reduceat(h, starts).astype(np.uint64)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + low + np.uint64(k + 1))
    return keys


def profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_hash, keys) for rows (id, text)."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, shingles, bounds in shingle_sets(batch.column(1)):
                sizes = np.diff(bounds)
                filled = sizes > 0
                keys = np.zeros((j - i, KEYS), dtype=np.uint64)
                set_hash = np.zeros(j - i, dtype=np.uint64)
                if filled.any():
                    starts = bounds[:-1][filled]
                    keys[filled] = pivot_keys(shingles, starts)
                    set_hash[filled] = np.add.reduceat(mix(shingles), starts)
                rows = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), KEYS)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0)[i:j],
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "set_hash": set_hash.view(np.int64),
                        "keys": rows.cast(pa.list_(pa.int64())),
                    }
                )

    return docs.mapInArrow(profile, "doc_id bigint, n_shingles bigint, set_hash bigint, keys array<bigint>")


def region_links(sets: list[np.ndarray], similar: int = SIMILAR) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect the members of a region as all their links would, and each member's component.

    Every turn measures the distance of all open members from one of them.
    Members within reach of that pivot are linked to it.  A pair on the same
    side needs no more than that if it is inside; a pair across the edge can
    only be in reach if the two distances differ by no more than the reach, so
    inner members below that window are finished.
    """
    reach = 1 - similar / 100 + 1e-9
    component = np.arange(len(sets))
    links, todo = [], np.arange(len(sets))
    while len(todo) > 1 and (component[todo] != component[todo[0]]).any():
        pivot = todo[0]
        sizes = np.array([len(sets[k]) for k in todo])
        flat = np.concatenate([sets[k] for k in todo])
        at = np.minimum(np.searchsorted(sets[pivot], flat), sizes[0] - 1)
        shared = np.add.reduceat((sets[pivot][at] == flat).astype(np.int64), np.cumsum(sizes) - sizes)
        union = sizes + sizes[0] - shared
        near = 100 * shared >= similar * union
        for k in todo[near]:
            if component[k] != component[pivot]:
                links.append((int(pivot), int(k)))
                component[component == component[k]] = component[pivot]
        if near.all():
            break
        distance = 1 - shared / union
        stay = ~near | (distance >= distance[~near].min() - reach)
        stay[0] = False
        todo = todo[stay]
    return links, component


def _members_only(docs: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that ``members`` name, found without shuffling all texts.

    The ids are stored as a bitmap, one bit each.  Spark broadcasts it while
    the stored size allows, and joins by bucket beyond that.
    """
    bucket, position = F.bitmap_bucket_number("doc_id"), F.bitmap_bit_position("doc_id")
    marks = members.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    marks.write.parquet(folder)
    marks = docs.sparkSession.read.schema("bucket long, bits binary").parquet(folder)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.expr("shiftright(byte, cast(position % 8 as int)) & 1") == 1
    found = docs.join(marks, bucket == F.col("bucket")).withColumns({"byte": byte, "position": position})
    return found.where(marked).select("doc_id", "text")


def _chunked_links(members: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Join the chunks of ``members`` (chunk, pivot, doc_id): rows (chunk, pivot, a, b) are links,
    and rows with a null b name members that the chunk does not connect to its pivot."""
    wanted = members.groupBy("doc_id").agg(F.collect_set(F.struct("chunk", "pivot")).alias("chunks"))
    rows = _members_only(docs, members, folder).join(wanted, "doc_id").select("doc_id", "text", "chunks")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, shingles, bounds in shingle_sets(batch.column(1)):
                sets = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(sets, pa.binary()), batch.column(2)[i:j]], ["doc_id", "shingles", "chunks"]
                )

    place = "array<struct<chunk:bigint,pivot:bigint>>"
    loaded = rows.mapInArrow(load, f"doc_id bigint, shingles binary, chunks {place}")
    placed = loaded.select("doc_id", "shingles", F.inline("chunks"))

    def join(group: pa.Table) -> pa.Table:
        pivot = group["pivot"][0].as_py()
        ids = group["doc_id"].to_numpy()
        order = np.lexsort((ids, ids != pivot))  # the pivot comes first
        ids = ids[order]
        shingles = group["shingles"].to_pylist()
        links, component = region_links([np.frombuffer(shingles[k], dtype=np.uint64) for k in order])
        strays = ids[component != component[0]]
        a = np.concatenate([ids[[x for x, _ in links]], strays]) if links else strays
        b = [int(ids[y]) for _, y in links] + [None] * len(strays)
        return pa.table(
            {
                "chunk": pa.array(np.repeat(group["chunk"][0].as_py(), len(a)), pa.int64()),
                "pivot": pa.array(np.repeat(pivot, len(a)), pa.int64()),
                "a": pa.array(a, pa.int64()),
                "b": pa.array(b, pa.int64()),
            }
        )

    return placed.groupBy("chunk", "pivot").applyInArrow(join, "chunk bigint, pivot bigint, a bigint, b bigint")


def _part(column: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(column), parts)


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that links reach from each document."""
    spark = docs.sparkSession
    run = new_run_dir(spark, "jaccard-join")
    given = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    profile = stored(profiles(given), "profiles")
    points = (
        profile.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("point"), F.min_by("keys", "doc_id").alias("keys"))
    )
    keyed = points.select("point", F.explode("keys").alias("key"))
    pivots = keyed.groupBy("key").agg(F.min("point").alias("pivot"), F.max("point").alias("other"))
    pivots = pivots.where("pivot < other").select("key", "pivot")
    near = keyed.join(pivots, "key").select("pivot", F.col("point").alias("doc_id")).distinct()
    near = stored(near, "regions")

    sizes = near.groupBy("pivot").agg(F.ceil(F.count("*") / chunk).alias("parts"))
    regions = near.join(sizes, "pivot")
    # The pivot belongs to every chunk of its region.
    own = F.when(F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1))
    chunks = regions.select(
        F.explode(F.coalesce(own, F.array(_part("doc_id", F.col("parts"))))).alias("chunk"), "pivot", "doc_id", "parts"
    )
    chunks = stored(chunks, "chunks")
    first = stored(_chunked_links(chunks.drop("parts"), given, f"{run}/marks"), "links")
    links = first.where("b is not null").select("a", "b")

    strays = first.where("b is null").select("pivot", F.col("a").alias("doc_id")).distinct()
    strays = strays.join(sizes.where("parts > 1"), "pivot")
    if not strays.isEmpty():
        # Blocks of strays meet every chunk of their region; a chunk number names the two.
        blocks = strays.groupBy("pivot").agg(F.ceil(F.count("*") / chunk).alias("blocks"))
        strays = strays.join(blocks, "pivot")
        every = F.sequence(F.lit(0), F.col("parts") - 1)
        visiting = strays.select(
            F.explode(F.transform(every, lambda c: c * F.col("blocks") + _part("doc_id", F.col("blocks")))).alias("chunk"),
            "pivot",
            "doc_id",
        )
        at_home = chunks.join(blocks, "pivot").select(
            F.explode(F.sequence(F.col("chunk") * F.col("blocks"), (F.col("chunk") + 1) * F.col("blocks") - 1)).alias("chunk"),
            "pivot",
            "doc_id",
        )
        meeting = at_home.unionByName(visiting).distinct()
        second = stored(_chunked_links(meeting, given, f"{run}/stray-marks"), "stray-links")
        links = links.unionByName(second.where("b is not null").select("a", "b"))

    groups = components(links).select(F.col("id").alias("point"), "component_id")
    named = points.select("set_hash", "point").join(groups, "point", "left")
    named = named.select("set_hash", F.coalesce("component_id", "point").alias("component_id"))
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return profile.join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce(alone, F.col("doc_id")).alias("component_id")
    )
