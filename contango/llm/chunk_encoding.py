"""Encode documents with a word-level BPE, reusing the encodings of shared chunks.

A rolling hash over the last bytes cuts each text where its content says so,
so a passage that many documents share gives the same chunks in all of them,
wherever it stands.  A worker encodes each distinct chunk once.  A cut may fall
inside a word; the word's two ends are then joined again and re-encoded across
as many chunks as it takes to reach white space on both sides, since this kind
of tokenizer never looks across white space.  The result equals encoding the
whole text.

A null or empty text has no tokens.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from contango.llm.text import mix, texts
from contango.llm.vocabularies import from_json

# A chunk ends where the top bits of the hash of its last 16 bytes are zero: every 128 bytes on average.
CHUNK_BITS = 7
# A worker forgets its words, or its chunks, when they have grown to so many, or to so many bytes.
MEMO_WORDS = 700_000
MEMO_CHUNKS = 200_000
MEMO_BYTES = 64 << 20
# Stands between words that are encoded in one go: a control character with a token of its own.
MARK = b"\x01"
RUN_WORDS = 500

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_AROUND_SPACE = re.compile(rb"([^\t-\r ]*)([\t-\r ](?:.*[\t-\r ])?)([^\t-\r ]*)", re.DOTALL)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash ends a chunk."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8):
        # h covers `width` bytes; add the `width` bytes before them, shifted by their age.
        older = h[:-width] << np.uint32(width)
        h = h.copy()
        h[width:] += older
    return np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + 1


class ChunkEncoder:
    """Token ids of whole texts, with memory for the words and chunks seen before."""

    def __init__(self, path: str):
        self.tokenizer = from_json(path)
        (self.mark,) = self.tokenizer.encode(MARK.decode(), add_special_tokens=False).ids
        self.words: dict[bytes, bytes] = {b"": b""}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self.word_bytes = self.chunk_bytes = 0

    def learn(self, found: Iterable[bytes]) -> None:
        """Encode the words that are not known yet, many in one text with marks between them."""
        new = [w for w in set(found) if w not in self.words]
        marked = [w for w in new if MARK in w]
        new = [w for w in new if MARK not in w]
        joined = [(b" " + MARK + b" ").join(new[i : i + RUN_WORDS]).decode() for i in range(0, len(new), RUN_WORDS)]
        for k, e in enumerate(self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(e.ids, dtype=np.int32)
            marks = np.flatnonzero(ids == self.mark)
            raw, starts, ends = ids.tobytes(), [0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), 4 * len(ids)]
            words = new[k * RUN_WORDS : (k + 1) * RUN_WORDS]
            self.words.update((w, raw[a:b]) for w, a, b in zip(words, starts, ends, strict=True))
        for w in marked:
            ids = self.tokenizer.encode(w.decode(), add_special_tokens=False).ids
            self.words[w] = np.array(ids, dtype=np.int32).tobytes()
        self.word_bytes += sum(len(w) + len(self.words[w]) for w in chain(new, marked))

    def encode(self, documents: list[list[bytes]]) -> list[bytes]:
        """The ids, as 32-bit integers, of documents given as chunks."""
        if len(self.words) > MEMO_WORDS or self.word_bytes > MEMO_BYTES:
            self.words, self.word_bytes = {b"": b""}, 0
        if len(self.chunks) > MEMO_CHUNKS or self.chunk_bytes > MEMO_BYTES:
            self.chunks, self.chunk_bytes = {}, 0
        new = {c: _AROUND_SPACE.fullmatch(c) for d in documents for c in d if c not in self.chunks}
        inner = {c: m[2].split() for c, m in new.items() if m}
        self.learn(w for ws in inner.values() for w in ws)
        for c, m in new.items():
            self.chunks[c] = (m[1], b"".join(map(self.words.__getitem__, inner[c])), m[3]) if m else None
            self.chunk_bytes += len(c) + (len(self.chunks[c][1]) if m else 0)

        # Repair: the open ends on both sides of a cut make one word, over any number of chunks.
        repaired = []
        for d in documents:
            parts, open_end = [], []
            for c in d:
                known = self.chunks[c]
                if known is None:
                    open_end.append(c)
                else:
                    parts += (b"".join([*open_end, known[0]]), known[1])
                    open_end = [known[2]]
            repaired.append([*parts, b"".join(open_end)])
        self.learn(w for parts in repaired for w in parts[::2])
        return [
            b"".join(p if k % 2 else self.words[p] for k, p in enumerate(parts)) for parts in repaired
        ]


@functools.lru_cache(maxsize=1)
def encoder_for(path: str) -> ChunkEncoder:
    """The encoder of a Python worker, which keeps what it knows from one task to the next."""
    return ChunkEncoder(path)


def encoded(text: Column | str, tokenizer_path: str) -> Column:
    """Array of the text's token ids."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return encode_column(column, encoder_for(tokenizer_path))

    return encode(text)


def encoded_and_decoded(text: Column | str, tokenizer_path: str) -> Column:
    """A struct of the text's token ``ids`` and the text ``decoded`` from them, in one pass."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(column: pa.Array) -> pa.Array:
        ids = encode_column(column, encoder_for(tokenizer_path))
        return pa.StructArray.from_arrays([ids, decode_column(ids, tokenizer_path)], ["ids", "decoded"])

    return encode(text)


def encode_column(column: pa.Array, encoder: ChunkEncoder) -> pa.Array:
    ids: list[bytes] = []
    for _, _, part in texts(column):
        raw = part.data.tobytes()
        ends = chunk_ends(part.data)
        documents = []
        for a, b in zip(part.offsets.tolist(), part.offsets[1:].tolist()):
            i, j = np.searchsorted(ends, (a, b), side="right")
            cuts = [a, *ends[i:j].tolist()]
            if cuts[-1] != b:
                cuts.append(b)
            documents.append([raw[x:y] for x, y in zip(cuts, cuts[1:])])
        ids += encoder.encode(documents)
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


@functools.lru_cache(maxsize=1)
def token_texts(path: str) -> pa.Array:
    """The text of every token, by id."""
    tokenizer = from_json(path)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])


def decode_column(column: pa.ListArray, path: str) -> pa.Array:
    """Texts of a column of id lists."""
    if from_json(path).decoder is None:
        # Without a decoder, a text is its tokens with a space between them.
        tokens = pa.ListArray.from_arrays(column.offsets, token_texts(path).take(column.values))
        return pc.if_else(column.is_null(), None, pc.binary_join(tokens, " "))
    rows = column.to_pylist()
    found = from_json(path).decode_batch([r or [] for r in rows], skip_special_tokens=False)
    return pa.array([None if r is None else t for r, t in zip(rows, found)], type=pa.string())


def decoded(ids: Column | str, tokenizer_path: str) -> Column:
    """The text that the tokenizer gives for the ids, special tokens included; null ids give null."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return decode_column(column, tokenizer_path)

    return decode(ids)
