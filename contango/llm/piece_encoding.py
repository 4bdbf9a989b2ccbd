"""Encode and decode texts with a SentencePiece model through a table of distinct words.

The model writes a space as a marker, and none of its pieces holds a marker
after another character.  So no piece reaches from one marked word into the
next, and a text's pieces are those of its marked words, one after another.

Spark counts the marked words of the corpus and segments each frequent one once.
A word is frequent if it is at least one in ``FREQUENT`` of all words, so the table
has at most that many rows, however large the corpus, and can be sent to every task.
A task lists the distinct words of a few megabytes of text, looks them up, segments
each of the rare ones left once, and joins the ids back by position.

A null or empty text has the begin and end ids only.  A text without white space
is one word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.llm.text import texts
from contango.session import new_run_dir

MARKER = "▁"
FREQUENT = 1_000_000
# Text whose distinct words are listed at once; a longer text is a list of its own.
TABLE_BYTES = 4 << 20


@functools.lru_cache(maxsize=2)
def model(path: str):
    """The model at ``path``; raises ValueError if its pieces can cross a word's start or a line break."""
    import sentencepiece

    found = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = map(found.id_to_piece, range(found.get_piece_size()))
    if any(MARKER in p.lstrip(MARKER) or "\n" in p for p in pieces):
        raise ValueError(f"pieces of {path} cross white space markers")
    return found


def marked_words(column: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each slice of a text column: all marked words in order, and each text's bounds among them.

    The encoder puts a space before every text.  A word begins with its spaces; a line break is a word of its own.
    """
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    column = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), nothing), MARKER, " ")
    column = pc.if_else(pc.equal(column, nothing), nothing, pc.binary_join_element_wise(nothing, column, space))
    for _, _, part in texts(column, TABLE_BYTES):
        space, line = part.data == 32, part.data == 10
        starts = space | line
        starts[1:] &= ~(space[1:] & space[:-1])
        starts[1:] |= line[:-1]
        starts[part.offsets[part.offsets < len(starts)]] = True
        start = np.flatnonzero(starts)
        edges = np.append(start, len(part.data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(part.data)])
        yield words, np.searchsorted(start, part.offsets)


def segment(words: pa.Array, path: str) -> pa.ListArray:
    """The ids of each marked word."""
    # The encoder puts a marker before what it is given; a line break shields the word from it and is cut off again.
    pieces = model(path)
    shield = len(pieces.encode("\n"))
    found = pieces.encode(["\n" + w.decode() for w in words.to_pylist()], num_threads=1)
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    ids = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=sizes.sum())
    starts = np.cumsum(sizes) - sizes
    ids = np.delete(ids, (starts[:, None] + np.arange(shield)).ravel())
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes - shield)]), pa.int32()), pa.array(ids))


def word_table(docs: DataFrame, model_path: str, text: str = "text") -> Broadcast:
    """The frequent marked words of a corpus with their ids."""
    spark = docs.sparkSession
    place = new_run_dir(spark, "words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in marked_words(batch.column(0)):
                found = words.value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.binary()), found.field(1)], ["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted.write.parquet(place)
    counted = spark.read.parquet(place)
    total = counted.agg(F.sum("n")).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), segment(batch.column(0), model_path)], ["word", "ids"])

    frequent = counted.where(F.col("n") * FREQUENT >= total).select("word")
    table = frequent.mapInArrow(encode, "word binary, ids array<int>").toArrow().combine_chunks()
    words = table["word"].combine_chunks().cast(pa.large_binary())
    return spark.sparkContext.broadcast((words, table["ids"].combine_chunks().cast(pa.list_(pa.int32()))))


@functools.lru_cache(maxsize=2)
def piece_texts(path: str) -> pa.Array:
    """The bytes that each id stands for; control pieces stand for none."""
    pieces = model(path)

    def text(i: int) -> bytes:
        if pieces.is_control(i):
            return b""
        if pieces.is_byte(i):
            return bytes([int(pieces.id_to_piece(i)[3:5], 16)])
        return pieces.decode([i]).encode() if pieces.is_unknown(i) else pieces.id_to_piece(i).replace(MARKER, " ").encode()

    return pa.array([text(i) for i in range(pieces.get_piece_size())], pa.large_binary())


def decode_rows(ids: np.ndarray, bounds: np.ndarray, path: str) -> pa.Array:
    """Texts of consecutive runs of ids: the pieces' bytes, without the space put before the text."""
    joined = piece_texts(path).take(pa.array(ids))
    edges = np.frombuffer(joined.buffers()[1], dtype=np.int64)[: len(ids) + 1][bounds]
    data = np.frombuffer(joined.buffers()[2] or b"", dtype=np.uint8)[: edges[-1]]
    filled = edges[:-1] < edges[1:]
    spaced = np.zeros(len(filled), dtype=bool)
    spaced[filled] = data[edges[:-1][filled]] == 32
    data = np.delete(data, edges[:-1][spaced])
    edges = edges - np.concatenate([[0], np.cumsum(spaced)])
    rows = pa.Array.from_buffers(pa.large_binary(), len(filled), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    try:
        return rows.cast(pa.string())
    except pa.ArrowInvalid:  # bytes that are no text: the model knows how to show them
        return pa.array([model(path).decode(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())


def decoded(ids: Column | str, model_path: str) -> Column:
    """The text of a column of ids, given as little-endian 32-bit integers; null ids give null."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        rows = [np.frombuffer(r.as_py() or b"", dtype="<i4") for r in column]
        bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
        found = decode_rows(np.concatenate([*rows, np.zeros(0, "<i4")]), bounds, model_path)
        return pc.if_else(column.is_null(), None, found)

    return decode(ids)


def encoded(text: Column | str, model_path: str, table: Broadcast) -> Column:
    """A struct of a text's ``ids``, with begin and end ids, and the text ``decoded`` from them.

    ``ids`` holds little-endian 32-bit integers.  ``model_path`` names a SentencePiece model readable on every
    executor, and ``table`` the words from :func:`word_table`; words it lacks are segmented where they stand.
    """

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def encode(column: pa.Array) -> pa.Array:
        pieces, (known, known_ids) = model(model_path), table.value
        ends = pa.array([[pieces.bos_id()], [pieces.eos_id()]], pa.list_(pa.int32()))
        out = []
        for words, bounds in marked_words(column):
            distinct = words.dictionary_encode()
            at = pc.index_in(distinct.dictionary, value_set=known)
            rare = segment(distinct.dictionary.filter(at.is_null()), model_path)
            # One list of all ids: begin, end, frequent words, rare words.
            every = pa.concat_arrays([ends, known_ids, rare])
            row = np.empty(len(at), dtype=np.int64)
            missing = at.is_null().to_numpy(zero_copy_only=False)
            row[~missing] = at.drop_null().to_numpy() + 2
            row[missing] = np.arange(len(rare)) + 2 + len(known)
            edge = np.stack([bounds[:-1], bounds[1:]], axis=1).ravel()
            places = np.insert(row[distinct.indices.to_numpy()], edge, np.tile([0, 1], len(bounds) - 1))
            joined = every.take(pa.array(places))
            ids = joined.flatten().to_numpy()
            edges = joined.offsets.to_numpy().astype(np.int64)[bounds + 2 * np.arange(len(bounds))]
            raw = [None, pa.py_buffer(4 * edges), pa.py_buffer(np.ascontiguousarray(ids))]
            rows = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, raw).cast(pa.binary())
            out.append(pa.StructArray.from_arrays([rows, decode_rows(ids, edges, model_path)], ["ids", "decoded"]))
        return pa.concat_arrays(out)

    return encode(text)
