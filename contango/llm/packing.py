"""Tokenize documents and pack them into fixed-length training sequences.

Best-fit packing in levels.  Every partition packs its own pieces best-fit
decreasing; nearly full sequences are final, and underfull ones go on as single
items to the next level, where fewer partitions merge them again.  A level
works on partitions of bounded size, and the levels end once another one no
longer saves sequences.

Each document ends with an end-of-text token and is cut only if it is longer
than a sequence; then its first piece takes the remainder.  A null or empty
text is a document of the end-of-text token alone.  Repeated rows are packed
like any others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.llm.vocabularies import byte_level, byte_level_ids
from contango.session import new_run_dir

PIECE_TYPE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:binary>>"
_ARROW_PIECES = pa.list_(
    pa.struct(
        [
            ("piece", pa.int32()),
            ("start", pa.int64()),
            ("length", pa.int64()),
            ("ids_crc32", pa.int64()),
            ("ids", pa.binary()),
        ]
    )
)

# Placements handled by one task of a merge level.
ROWS_PER_TASK = 200_000


def token_pieces(text, vocabulary_path: str, capacity: int, end_of_text: int, keep_ids: bool):
    """Pieces of at most ``capacity`` tokens; ``end_of_text`` is the id of ``<|endoftext|>`` in the text.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers, or null without ``keep_ids``.
    """

    @F.arrow_udf(PIECE_TYPE)
    def cut(column: pa.Array) -> pa.Array:
        vocabulary = byte_level(vocabulary_path, end_of_text)
        out = []
        for value in column:
            ids = byte_level_ids(vocabulary, value.as_py() or "", special=True)
            ids = np.append(ids, 0).astype("<u4")
            first = len(ids) % capacity or capacity
            edges = [0, *range(first, len(ids) + 1, capacity)]
            pieces = []
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                raw = ids[a:b].tobytes()
                pieces.append(
                    {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(raw), "ids": raw if keep_ids else None}
                )
            out.append(pieces)
        return pa.array(out, type=_ARROW_PIECES)

    return cut(text)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each item, the item that opened its sequence and its offset there.

    ``sizes`` must be in descending order.  Open sequences are kept by free
    space, so an item finds the tightest fit in constant time.
    """
    opener = np.arange(len(sizes))
    offset = np.zeros(len(sizes), dtype=np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while a sequence with s free tokens is open
    for i, size in enumerate(sizes.tolist()):
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            home = by_space[space].pop()
            if not by_space[space]:
                spaces &= ~(1 << space)
            opener[i], offset[i] = home, capacity - space
        else:
            space, home = capacity, i
        if space - size > 0:
            by_space[space - size].append(home)
            spaces |= 1 << (space - size)
    return opener, offset


def _merge(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Merge the sequences found in ``rows`` (item, sequence, fill, at) into fewer."""
    whole = rows.drop_duplicates("sequence").sort_values(["fill", "sequence"], ascending=[False, True])
    opener, offset = best_fit(whole["fill"].to_numpy(), capacity)
    names = whole["sequence"].to_numpy()
    moved = pd.DataFrame({"sequence": names, "into": names[opener], "shift": offset})
    moved["total"] = whole["fill"].to_numpy()
    moved["total"] = moved.groupby("into")["total"].transform("sum")
    rows = rows.merge(moved, on="sequence")
    return pd.DataFrame(
        {"item": rows["item"], "sequence": rows["into"], "fill": rows["total"], "at": rows["at"] + rows["shift"]}
    )


def pack(pieces: DataFrame, capacity: int, slack: int | None = None) -> DataFrame:
    """(item, sequence_id, offset) for ``pieces`` with a unique ``item`` and a ``length`` up to ``capacity``.

    ``pieces`` must be a stored table, so that every level sees the same rows.
    A sequence with at most ``slack`` free tokens (default: 1/128 of the
    capacity) is final at once.
    """
    spark = pieces.sparkSession
    slack = capacity // 128 if slack is None else slack
    run = new_run_dir(spark, "packing")
    columns = "item long, sequence long, fill long, at long"

    def level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        if rows:
            yield _merge(pd.concat(rows), capacity)

    length = F.col("length")
    state = pieces.select("item", F.col("item").alias("sequence"), length.alias("fill"), F.lit(0).cast("long").alias("at"))
    done: list[DataFrame] = [state.where(length == capacity)]
    state = state.where(length < capacity)
    before = None
    for k in range(64):
        state.mapInPandas(level, columns).write.parquet(f"{run}/{k}")
        packed = spark.read.schema(columns).parquet(f"{run}/{k}")
        count = packed.agg(
            F.count(F.when(F.col("at") == 0, 1)).alias("all"),
            F.count(F.when((F.col("at") == 0) & (F.col("fill") < capacity - slack), 1)).alias("open"),
            F.count(F.when(F.col("fill") < capacity - slack, 1)).alias("rows"),
        ).first()
        # Stop when nothing is left to merge, or the last level saved next to nothing.
        if count["open"] < 2 or (before is not None and count["all"] > 0.999 * before):
            done.append(packed)
            break
        done.append(packed.where(F.col("fill") >= capacity - slack))
        before = count["open"]
        tasks = -(-count["rows"] // ROWS_PER_TASK)
        state = packed.where(F.col("fill") < capacity - slack).repartition(tasks, "sequence")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("item", F.col("sequence").alias("sequence_id"), F.col("at").alias("offset"))


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 2048,
    end_of_text: int = 50256,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece: document id, piece, start, length, ids_crc32, ids, sequence_id and offset.

    Only the id and text columns are read, so other columns may have any name.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "pieces")
    cut = docs.select(
        F.col(id_column).alias("doc_id"),
        F.explode(token_pieces(F.col(text_column), vocabulary_path, capacity, end_of_text, keep_ids)).alias("p"),
    )
    cut.select("doc_id", "p.*", F.monotonically_increasing_id().alias("item")).write.parquet(run)
    pieces = spark.read.parquet(run)
    return pieces.join(pack(pieces.select("item", "length"), capacity), "item").drop("item")
