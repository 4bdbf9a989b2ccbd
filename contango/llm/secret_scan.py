r"""Find secrets in text: credential patterns, and random strings by token efficiency.

Three patterns always count: assignments to a credential name, access keys,
and long hexadecimal runs.  Beyond them, a string that a byte-pair vocabulary
can only spell in very short tokens is random: ordinary words and identifiers
yield three and more characters per token, keys about two.  In a longer string,
such as a path or an assignment, the random stretch is found.  Known digests,
UUIDs and plain numbers are random-looking without being secret and are left
to the patterns.

A null text has no secrets.  Offsets are code points, ends exclusive.  Long
texts are scanned whole.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from contango.llm.vocabularies import byte_level

# Kinds in the order in which findings at one position are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?=[psta])(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")  # a run of 16 or more; shorter runs never count
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# UUIDs, and the hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
_KNOWN = re.compile(
    r"(?<![a-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32})(?![a-z0-9])",
    re.IGNORECASE,
)
_SEPARATORS = frozenset("+/_=-")
# Characters that a random stretch must fall short of what ordinary text with as many tokens has.
LEAST_SHORTFALL = 6

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_ARROW_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every pattern match."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def outside(stretches: Iterable[tuple[int, int]], found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of stretches that no match of the sorted ``found`` covers."""
    reached = list(accumulate((e for _, _, e in found), max))
    for start, end in stretches:
        # Earlier matches end before the stretch, later ones begin after it.
        for k in range(bisect_right(reached, start), len(found)):
            s, _, e = found[k]
            if s >= end:
                break
            if start < e:
                if start < s:
                    yield start, s
                start = e
        if start < end:
            yield start, end


def random_stretches(string: str, vocabulary, max_chars_per_token: float) -> list[tuple[int, int]]:
    """Stretches of a string whose tokens are unusually short, widened to the separators around them.

    A stretch ends where its tokens have been so long that going on can't pay off.
    Separators are short tokens in any text, so they don't count as random.
    """
    ends: dict[int, int] = {}
    at = start = 0
    shortfall = most = 0.0
    for token in vocabulary.decode_tokens_bytes(vocabulary.encode_ordinary(string)):
        gain = max_chars_per_token - len(token)
        shortfall += min(gain, 0) if string[at] in _SEPARATORS else gain
        at += len(token)
        if shortfall > most:
            most = shortfall
            if most >= LEAST_SHORTFALL:
                ends[start] = at
        elif shortfall <= 0 or shortfall < most - LEAST_SHORTFALL:
            start, shortfall, most = at, 0.0, 0.0
    out, done = [], 0
    for a, b in ends.items():
        if b > done:
            while a > done and string[a - 1] not in _SEPARATORS:
                a -= 1
            while b < len(string) and string[b] not in _SEPARATORS:
                b += 1
            out.append((a, b))
            done = b
    return out


def random_parts(string: str, vocabulary, max_chars_per_token: float) -> list[tuple[int, int]]:
    """The whole string if it takes unusually many tokens, or else its random stretches.

    Compound words and short names with separators can take many tokens too, so
    strings without a digit and short ones with separators are judged by their
    stretches alone.  Digests, UUIDs and plain numbers don't count.
    """
    if not re.search("[A-Za-z]", string) or _KNOWN.fullmatch(string):
        return []
    if re.search("[0-9]", string) and (len(string) >= 20 or _SEPARATORS.isdisjoint(string)):
        if len(string) <= max_chars_per_token * len(vocabulary.encode_ordinary(string)):
            return [(0, len(string))]
    known = [(m.start(), 0, m.end()) for m in _KNOWN.finditer(string)]
    found = [
        (start + a, start + b)
        for start, end in outside([(0, len(string))], known)
        for a, b in random_stretches(string[start:end], vocabulary, max_chars_per_token)
    ]
    return [(a, b) for a, b in found if re.search("[A-Za-z]", string[a:b])]


def find_secrets(text: str, vocabulary, max_chars_per_token: float) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every secret, in order."""
    found = sorted(pattern_spans(text))
    strings = (m.span() for m in _CANDIDATE.finditer(text))
    rest = [x for x in outside(strings, found) if _CANDIDATE.fullmatch(text, *x)]
    parts = [
        (start + a, 3, start + b)
        for start, end in rest
        for a, b in random_parts(text[start:end], vocabulary, max_chars_per_token)
    ]
    return sorted(found + parts)


def secret_spans(text: Column | str, vocabulary_path: str, max_chars_per_token: float = 2.2) -> Column:
    """Array of (kind, start, end) for the secrets of a text, by start and then kind.

    Where pattern matches cover a part of a string, the rest is judged by itself.
    ``vocabulary_path`` names a byte-level rank file readable on every executor.
    """

    @F.arrow_udf(SPANS_TYPE)
    def scan(column: pa.Array) -> pa.Array:
        vocabulary = byte_level(vocabulary_path)
        out = []
        for value in column:
            found = find_secrets(value.as_py() or "", vocabulary, max_chars_per_token)
            out.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found])
        return pa.array(out, type=_ARROW_TYPE)

    return scan(text)


def redacted(text: Column | str, spans: Column | str, mask: str = "[secret]") -> Column:
    """The text with every stretch covered by the sorted ``spans`` replaced by ``mask``; a null text stays null."""

    def redact(text: str | None, spans: list[dict] | None) -> str | None:
        kept, end = [], 0
        for span in spans or []:
            if span["start"] >= end:
                kept += [text[end : span["start"]], mask]
            end = max(end, span["end"])
        return "".join([*kept, text[end:]]) if kept else text

    @F.arrow_udf("string")
    def redact_all(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(map(redact, texts.to_pylist(), found.to_pylist()), pa.string())

    return redact_all(text, spans)
