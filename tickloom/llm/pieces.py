"""Cached encoding of texts piece by piece, for byte-level BPE vocabularies.

The split pattern of these vocabularies always starts a new match at a single space
between two visible characters. So a text can be cut there first, and each distinct
piece is encoded once per worker instead of at every occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_BYTES = 96 << 20
GROUP_CHARS = 1 << 19
_ENTRY_BYTES = 240
_MARKS = ".,"
_inner_space = re.compile(r"(?<=\S) (?=\S)").split


def _cut(text: str) -> list[str]:
    """Pieces of a text; the first is marked by a leading space, the others lost theirs."""
    pieces = text.split(" ")
    if "" in pieces or list(map(str.strip, pieces)) != pieces:
        pieces = _inner_space(text)
    pieces[0] = " " + pieces[0]
    return pieces


def _uncut(piece: str) -> str:
    return piece[1:] if piece[0] == " " else " " + piece


class PieceEncoder:
    """Turns texts into ids packed as bytes.

    ``encode`` gives the packed ids of each of a list of texts; it is called with
    distinct pieces that are not cached. The cache starts anew when it is full.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Iterable[bytes]],
                 cache_bytes: int = CACHE_BYTES):
        self._encode = encode
        self._limit = cache_bytes
        self._known: dict[str, bytes] = {}
        self._size = 0

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text, in order; null counts as empty."""
        group, chars = [], 0
        for text in texts:
            group.append(_cut(text) if text else [])
            chars += len(text or "")
            if chars >= GROUP_CHARS:
                yield from self._group(group)
                group, chars = [], 0
        yield from self._group(group)

    def _add(self, piece: str, ids: bytes) -> None:
        self._known[piece] = ids
        self._size += _ENTRY_BYTES + len(piece) + len(ids)

    def _group(self, rows: list[list[str]]) -> Iterator[bytes]:
        pieces = set().union(*rows)
        if self._size > self._limit:
            self._known, self._size = {}, 0
        # A mark after a word is a match of its own, so the word is encoded without it.
        new = [p for p in pieces if p not in self._known]
        marked = [p for p in new if p[-1] in _MARKS and p[:-1].isalpha()]
        bare = {p[:-1] for p in marked}.union(" " + m for m in _MARKS) if marked else set()
        new = [p for p in bare.union(new).difference(marked) if p not in self._known]
        for piece, ids in zip(new, self._encode([_uncut(p) for p in new]), strict=True):
            self._add(piece, ids)
        for piece in marked:
            self._add(piece, self._known[piece[:-1]] + self._known[" " + piece[-1]])
        for row in rows:
            yield b"".join(map(self._known.__getitem__, row))
