"""Word, line and n-gram arithmetic on whole Arrow text columns with numpy.

A text column is one UTF-8 buffer plus offsets.  The helpers find the words of
every document in it at once and hash them with a polynomial over the bytes,
so tasks never loop over single words in Python.

Words are runs of anything but ASCII white space (``[^\\x20\\x09-\\x0D]+``).
A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; temporaries take about 40 bytes per byte of text.
SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32

_PRIME = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))
_WORD_BYTES = np.where(IS_SPACE, np.uint64(0), _BYTES)
_FOLDED_BYTES = _WORD_BYTES[_FOLD]
_LINE_BYTES = _BYTES.copy()
_LINE_BYTES[10] = 0


class Text(NamedTuple):
    """UTF-8 bytes of a run of documents; document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words, in order, and the bounds of each document's words."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def docs(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def texts(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Text]]:
    """Cut a text column into slices of about ``slice_bytes``; a longer text is a slice of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes, side="right")) - 1)
        yield i, j, Text(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def spans(text: Text, inside: np.ndarray) -> Words:
    """Maximal runs of the marked bytes that do not cross a document's end."""
    data, offsets = text
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def words(text: Text) -> Words:
    return spans(text, ~IS_SPACE[text.data])


_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_PRIME, pow(_PRIME, -1, 1 << 64)):
            t = np.full(n, base, dtype=np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers, _inverses = tables
    return _powers, _inverses


def _span_hash(data: np.ndarray, start: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next; bytes of value 0 leave it unchanged at a span's end."""
    if len(start) == 0:
        return np.zeros(0, dtype=np.uint64)
    powers, inverses = _power_tables(len(data))
    terms = values[data]
    terms *= powers[: len(data)]
    return mix(np.add.reduceat(terms, start) * inverses[start])


def word_hashes(text: Text, found: Words, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of every word; ``fold_case`` lower-cases A-Z first."""
    return _span_hash(text.data, found.start, _FOLDED_BYTES if fold_case else _WORD_BYTES)


def prefix_hashes(text: Text, found: Words, length: int) -> np.ndarray:
    """Case-folded hash of each word's first ``length`` bytes; 0 for shorter words."""
    powers, inverses = _power_tables(len(text.data))
    total = np.zeros(len(text.data) + 1, dtype=np.uint64)
    np.cumsum(_FOLDED_BYTES[text.data] * powers[: len(text.data)], out=total[1:])
    long = found.end - found.start >= length
    a = found.start[long]
    out = np.zeros(len(found.start), dtype=np.uint64)
    out[long] = mix((total[a + length] - total[a]) * inverses[a] + np.uint64(length))
    return out


def lines(text: Text) -> tuple[Words, np.ndarray]:
    r"""The non-empty ``\n``-separated lines and their hashes."""
    found = spans(text, text.data != 10)
    return found, _span_hash(text.data, found.start, _LINE_BYTES)


def ngram_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``n`` words inside a document: hashes, index of the first word, bounds of each document's runs."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    if out_bounds[-1] == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), out_bounds
    first = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_PRIME) + hashes[first + k]
    return mix(total), first, out_bounds


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; an empty segment sums to 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur elsewhere in their document, and which occur there earlier."""
    own = mix(keys + docs.astype(np.uint64) * np.uint64(_PRIME))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    earlier = np.zeros(len(keys), dtype=bool)
    earlier[order[1:]] = same
    elsewhere = earlier.copy()
    elsewhere[order[:-1]] |= same
    return elsewhere, earlier
