"""Byte-level BPE vocabularies and fast exact encoding of running text."""

from __future__ import annotations

import base64
import json
from pathlib import Path

import tiktoken

# The split pattern that belongs to the vocabularies; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_SIZE = 600_000


def read_ranks(vocabulary_file: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file or a ``tokenizers`` ``.json``.

    Added special tokens of a ``.json`` are left out: text never yields them.
    """
    raw = Path(vocabulary_file).read_bytes()
    if not vocabulary_file.endswith(".json"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines())}
    content = json.loads(raw)
    special = {token["content"] for token in content.get("added_tokens", [])}
    # These vocabularies write a byte as a printable character: itself where
    # it is one, else the next free character from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items() if token not in special}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class _OddSpacing(Exception):
    pass


class TextEncoder(dict):
    """Encodes texts through a cache of the ids of each spaced word met.

    The split pattern always cuts before a space that stands between two other
    characters than white space, so such stretches can be encoded apart. Texts
    with other spacing are encoded as a whole. Ids are little-endian unsigned
    32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], cache_size: int = CACHE_SIZE):
        super().__init__()
        self._encode = encoding(ranks).encode_to_numpy
        self._most = cache_size

    def _ids(self, text: str) -> bytes:
        return self._encode(text, disallowed_special=()).astype("<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _OddSpacing
        if len(self) >= self._most:
            self.clear()
        self[word] = ids = self._ids(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not rest:
            return self._ids(text)
        try:
            if not first or first[-1].isspace():
                raise _OddSpacing
            return self._ids(first) + b"".join(map(self.__getitem__, rest))
        except _OddSpacing:
            return self._ids(text)
