"""Loading public tokenizer files inside tasks, once per Python worker."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np

# The split pattern of the byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern's matcher runs out of memory on far longer runs of white space than this.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def byte_level(path: str, end_of_text: int | None = None):
    """A byte-level BPE from a rank file; ``end_of_text`` is the id of ``<|endoftext|>``, if it has one."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    special = {} if end_of_text is None else {"<|endoftext|>": end_of_text}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )


def byte_level_ids(vocabulary, text: str, special: bool = False) -> np.ndarray:
    """Token ids of a text with runs of white space of any length; ``special`` reads the names of special tokens."""
    names = tuple(vocabulary.special_tokens_set) if special else ()

    def encode(part: str) -> np.ndarray:
        return vocabulary.encode_to_numpy(part, allowed_special=set(names), disallowed_special=())

    if len(text) < 100_000:
        return encode(text)
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        # Such a run is one piece of text, except for its last character if ordinary text follows.
        end = run.end() - (run.end() < len(text) and not text.startswith(names or "\0", run.end()))
        spaces = vocabulary._encode_single_piece(text[run.start() : end])
        parts += [encode(text[at : run.start()]), np.array(spaces, dtype=np.uint32)]
        at = end
    return np.concatenate([*parts, encode(text[at:])])


@functools.lru_cache(maxsize=4)
def from_json(path: str):
    """A tokenizer of the tokenizers library, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
