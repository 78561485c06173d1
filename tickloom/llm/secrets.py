"""Secrets in texts, also inside URL, Unicode, base64 and compressed layers.

A worklist starts with the text itself. Each layer is scanned, then every encoded
part of it is decoded into a new layer, until nothing new appears; a layer seen before
at the same place is skipped. Layers know as runs where their characters come from.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import ship_package
from tickloom.sources.tables import read_table

KINDS = ("assign", "access", "hex")
MASK = "[secret]"
# Compressed layers are unpacked and scanned in pieces of about this size, so that a
# small text can't fill the memory. Pieces overlap by more than a secret needs to be seen.
PIECE = 1 << 20
OVERLAP = 1 << 10

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_URL = re.compile(r"(?<![^\s%])[^\s%]*(?:%[0-9A-Fa-f]{2}[^\s%]*)+")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})")
# A whole line, since blanks may stand between a name and its value.
_UNICODE = re.compile(r"(?<![^\n])[^\n]*?\\u[0-9A-Fa-f]{4}[^\n]*")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++={0,2})+")
_BASE64_END = re.compile(r"[A-Za-z0-9+/_-]{16}={0,2}\s*\Z")
# Compressed data at the start of base64 or behind a separator, such as that of a path.
_STREAM = re.compile(r"(?:^|(?<=[+/]))(?:H4sI|e[AFJN])")
# No secret, encoded or not, is shorter than "token=abcdef".
_PLAIN = re.compile(rb"[\t\n\r -~]{12}")

Span = tuple[int, int, int]   # start, kind, end


def scan(text: str) -> list[Span]:
    """Secrets in plain sight: leftmost matches of each kind, too short ones dropped."""
    found = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


class Places:
    """Where the characters of a decoded text come from, as runs of characters of equal width."""

    def __init__(self):
        self._first, self._start, self._width = array("q"), array("q"), array("q")

    def add(self, first: int, start: int, width: int) -> None:
        """The characters from ``first`` on come from ``width`` characters each, those from ``start`` on."""
        if self._first and width == self._width[-1] and start == self._start[-1] + (first - self._first[-1]) * width:
            return
        self._first.append(first)
        self._start.append(start)
        self._width.append(width)

    def span(self, i: int) -> tuple[int, int]:
        run = bisect_right(self._first, i) - 1
        start = self._start[run] + (i - self._first[run]) * self._width[run]
        return start, start + self._width[run]


Decoded = tuple[str, Places | None]   # without places, every character stands for the whole encoded part


def _replaced(part: str, pattern: re.Pattern, decode) -> Decoded:
    """``part`` with matches decoded in place; ``decode`` gives their characters and the width of each."""
    text, places, at, n = [], Places(), 0, 0
    for match in pattern.finditer(part):
        if match.start() > at:
            places.add(n, at, 1)
            text.append(part[at:match.start()])
            n += match.start() - at
        at = match.start()
        for char, width in decode(match[0]):
            places.add(n, at, width)
            text.append(char)
            n, at = n + 1, at + width
    if at < len(part):
        places.add(n, at, 1)
    return "".join([*text, part[at:]]), places


def _percent(run: str) -> Iterator[tuple[str, int]]:
    for char in bytes.fromhex(run.replace("%", "")).decode("utf-8", "surrogateescape"):
        size = len(char.encode("utf-8", "surrogateescape"))
        yield "\ufffd" if 0xD800 <= ord(char) < 0xE000 else char, 3 * size   # a byte that is no UTF-8


def _escape(escape: str) -> Iterator[tuple[str, int]]:
    code = int(escape[2:], 16)
    yield "\ufffd" if 0xD800 <= code < 0xE000 else chr(code), len(escape)   # no halves of a pair


def _unpacked(data: bytes) -> Iterator[str]:
    """Text of gzip or zlib data, in overlapping pieces that cut no encoded part."""
    text, decoder = "", codecs.getincrementaldecoder("utf-8")("replace")
    try:
        while data:
            stream = zlib.decompressobj(47)
            while data and not stream.eof:
                text += decoder.decode(stream.decompress(data, PIECE))
                data = stream.unconsumed_tail
                at = len(text) if len(text) >= PIECE else 0
                while at > 0:
                    at = max(text.rfind(" ", 0, at), text.rfind("\n", 0, at))
                    if at > 0 and not _BASE64_END.search(text, max(0, at - 64), at):
                        yield text[:at]
                        text = text[max(0, at - OVERLAP):]
                        break
            data = stream.unused_data
    except zlib.error:
        pass   # what follows is no compressed data
    yield text


def _is_compressed(start: bytes) -> bool:
    try:
        zlib.decompressobj(47).decompress(start)
    except zlib.error:
        return False
    return True


def _from_base64(body: str) -> bytes:
    whole = body[:len(body) - (len(body) % 4 == 1)]
    try:
        return base64.b64decode(whole + "=" * (-len(whole) % 4), validate=True)
    except binascii.Error:
        return b""


def _packed(part: str) -> Iterator[Decoded]:
    """Texts and compressed texts in base64, also behind a path or name that looks like a part of it."""
    body = "".join(part.split()).rstrip("=").replace("-", "+").replace("_", "/")
    starts = {0: 0}   # one for each way to cut the characters into fours
    for separator in re.finditer("[+/]", body):
        starts.setdefault(separator.end() % 4, separator.end())
        if len(starts) == 4:
            break
    for start in starts.values():
        data = _from_base64(body[start:])
        # Without its zero bytes, UTF-16 reads as plain text wherever a secret may be.
        for read in {data, data.replace(b"\0", b"")}:
            if _PLAIN.search(read):
                yield read.decode("utf-8", "replace"), None
    for stream in _STREAM.finditer(body):
        if _is_compressed(_from_base64(body[stream.start():stream.start() + 64])):
            yield from ((text, None) for text in _unpacked(_from_base64(body[stream.start():])))


def _wrapped(text: str) -> Iterator[tuple[int, str]]:
    """Base64 over several lines of one width; a shorter line at the end may belong to it or not."""
    for block in _BASE64_LINES.finditer(text):
        lines = [(block.start() + m.start(), block.start() + m.end()) for m in re.finditer(r"\S+", block[0])]
        i = 0
        while i < len(lines) - 1:
            width, j = lines[i][1] - lines[i][0], i + 1
            while j < len(lines) and lines[j][1] - lines[j][0] == width:
                j += 1
            if width >= 16 and j - i > 1:
                yield lines[i][0], text[lines[i][0]:lines[j - 1][1]]
            if width >= 16 and j < len(lines) and lines[j][1] - lines[j][0] < width:
                yield lines[i][0], text[lines[i][0]:lines[j][1]]
            i = j


def _parts(text: str) -> Iterator[tuple[int, str, Iterable[Decoded]]]:
    """Encoded parts of a text: place, part and what it decodes to."""
    for around, encoded, decode, mark in ((_URL, _PERCENT, _percent, "%"), (_UNICODE, _ESCAPE, _escape, "\\u")):
        if mark in text:
            for match in around.finditer(text):
                yield match.start(), match[0], [_replaced(match[0], encoded, decode)]
    for match in _BASE64.finditer(text):
        yield match.start(), match[0], _packed(match[0])
    for start, part in _wrapped(text):
        yield start, part, _packed(part)


class Layer:
    """A text, and where it was decoded from: a part of the layer around it."""

    def __init__(self, text: str, places: Places | None = None, start: int = 0, size: int = 0, around: Layer | None = None):
        self.text, self._places, self._start, self._size, self._around = text, places, start, size, around

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The place in the outermost text of a span of this one."""
        layer = self
        while layer._around is not None:
            if layer._places is None:
                start, end = 0, layer._size
            else:
                start, end = layer._places.span(start)[0], layer._places.span(end - 1)[1]
            start, end, layer = start + layer._start, end + layer._start, layer._around
        return start, end

    def inner(self, seen: set) -> Iterator[Layer]:
        """Layers within this one that are new at their place in the outermost text."""
        for start, part, decoded in _parts(self.text):
            for text, places in decoded:
                if not text or text == part:
                    continue
                layer = Layer(text, places, start, len(part), self)
                key = hashlib.sha256(text.encode()).digest(), layer.origin(0, len(text))
                if key not in seen:
                    seen.add(key)
                    yield layer


def scan_layers(text: str, plain: list[Span] | None = None) -> list[Span]:
    """Secrets in any layer of a text, at their places in the text itself.

    ``plain`` is what ``scan`` finds in it, if that is known.
    """
    found, seen = set(scan(text) if plain is None else plain), set()
    work = [Layer(text).inner(seen)]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        for a, kind, b in scan(layer.text):
            start, end = layer.origin(a, b)
            found.add((start, kind, end))
        work.append(layer.inner(seen))
    return sorted(found)


def _redact(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _join(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, plain, layered, clean = [], [], [], []
        for value in batch.column(1):
            text = value.as_py()
            base = scan(text or "")
            spans = scan_layers(text or "", base)
            counts.append([sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))])
            plain.append(_join(base))
            layered.append(_join(spans))
            clean.append(_redact(text, spans) if spans else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))),
             pa.array(plain, pa.string()), pa.array(layered, pa.string()), pa.array(clean, pa.string())],
            names=["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans", "redacted"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text.

    Returns ``doc_id``, the number of secrets of each kind in plain sight,
    ``base_spans`` with these, ``spans`` with those of encoded layers too, and the text
    ``redacted``. Spans are ``kind:start:end`` in characters, by start. A null text has
    no secrets and stays null; null and repeated ids and other columns do no harm.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _find, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string, redacted string")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every row of ``documents``, with a digest of those in plain sight."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def _redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = [t.as_py() for t in batch.column(at)]
        clean = pa.array([_redact(t, scan_layers(t)) if t else t for t in texts], pa.string())
        yield batch.set_column(at, batch.schema.field(at).with_type(pa.string()), clean)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; all rows and columns stay."""
    ship_package(docs.sparkSession)
    return docs.mapInArrow(_redact_batches, docs.schema)
