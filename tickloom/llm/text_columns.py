"""Token ids of Arrow columns of texts, for byte-level BPE vocabularies.

The split pattern of these vocabularies starts a new match wherever blanks follow a
visible character, and wherever letters, digits and marks follow each other (but for
letters after an apostrophe). So a whole column is cut there at once, and each distinct
piece is encoded once as long as its ids are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

CACHE_BYTES = 96 << 20
GROUP_BYTES = 1 << 23
_ENTRY_BYTES = 240

_BLANK, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _WIDE, _CONTROL = 0, 1, 2, 4, 8, 16, 32
_KINDS = bytes(
    _WIDE if i > 127 else _BLANK if i == 32 or 9 <= i <= 13 else _CONTROL if i < 32 or i == 127
    else _LETTER if chr(i).isalpha() else _DIGIT if chr(i).isdigit() else _APOSTROPHE if i == 39 else _MARK
    for i in range(256))
# Blanks outside ASCII, their last three or two bytes as a number.
_WIDE_BLANKS = [int.from_bytes(chr(i).encode()) for i in range(128, 0x3001) if chr(i).isspace()]
_one_match = re.compile(rb" ?(?:[A-Za-z]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)").fullmatch
_opens_with_blank = re.compile(r"[ \t-\r].*\S", re.DOTALL).fullmatch


def _bounds(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes of texts with the given bounds, and the end."""
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    before, here = kinds[:-1], kinds[1:]
    known = (before & (_LETTER | _DIGIT | _MARK)) != 0
    changes = known & (before != here) & (here < _WIDE) & ((before | here) != _MARK | _APOSTROPHE)
    starts = np.ones(len(data) + 1, bool)
    starts[1:-1] = changes | (before == _APOSTROPHE) & (here == _BLANK)
    wide = np.flatnonzero((before == _WIDE) & (here == _BLANK)) + 1
    if len(wide):
        two = data[wide - 2].astype(np.int32) << 8 | data[wide - 1]
        three = data[wide - 3].astype(np.int32) << 16 | two
        starts[wide[~np.isin(two, _WIDE_BLANKS) & ~np.isin(three, _WIDE_BLANKS)]] = True
    starts[texts] = True
    return np.flatnonzero(starts)


class ColumnEncoder:
    """Encodes columns of texts by a vocabulary file of the tokenizers library.

    Of earlier pieces, those that were met lately are remembered, up to ``cache_bytes``.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole, self._single = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for tokenizer in (self._whole, self._single):
            tokenizer.encode_special_tokens = True
        # Pieces of one match need no splitting, only their space written as in the vocabulary.
        self._single.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        # A token is written with one character for each of its bytes.
        self._lengths = np.array([len(self._whole.id_to_token(i) or "") for i in range(self._whole.get_vocab_size())])
        self._limit = cache_bytes // 2
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._size = 0

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = min(int(np.searchsorted(ends, ends[at] + GROUP_BYTES)), len(texts))
            yield from self._group(data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
            at = to

    def _group(self, data: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        if not len(data):
            yield from [b""] * (len(ends) - 1)
            return
        cuts = _bounds(data, ends)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                       [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        ids = pa.array(self._ids(pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
        packed = memoryview(ids.buffers()[2] or b"")
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, ends)].tolist()
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield bytes(packed[start:end])

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of distinct pieces."""
        if self._size > self._limit:
            self._older, self._recent, self._size = self._recent, {}, 0
        found = list(map(self._recent.get, pieces))
        missing = [p for p, ids in zip(pieces, found, strict=True) if ids is None]
        known = {p: self._older[p] for p in missing if p in self._older}
        known.update(self._encode([p for p in missing if p not in known]))
        self._recent.update(known)
        self._size += _ENTRY_BYTES * len(known) + sum(map(len, known)) + sum(map(len, known.values()))
        return [known[p] if ids is None else ids for p, ids in zip(pieces, found, strict=True)]

    def _encode(self, pieces: Sequence[bytes]) -> Iterator[tuple[bytes, bytes]]:
        single, opening, rest = [], [], []
        for piece in pieces:
            (single if _one_match(piece) else opening if _opens_with_blank(piece.decode()) else rest).append(piece)
        # One text of many pieces costs less than many texts. The bytes that its tokens stand
        # for tell which piece they belong to.
        found = self._single.encode_batch_fast([b"\n".join(single).decode().replace(" ", "Ġ")],
                                               add_special_tokens=False)
        found += self._whole.encode_batch_fast([b"".join(opening).decode(), *map(bytes.decode, rest)],
                                               add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, "<u4") for f in found])
        pieces = [*single, *opening, *rest]
        ends = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([len(p) for p in pieces])) + 1
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        return zip(pieces, (packed[a:b] for a, b in zip([0, *ends], ends)), strict=True)
