"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

A sequence of tokens is what BPE merging gives exactly when each two neighbours are
what merging gives for them alone. That makes BPE a finite-state relation: read
bytes, guess where tokens end, and drop guesses whose last two tokens do not fit.
The transducer here is determinised lazily, state by state as texts need it. It
gives for each position the token that ends there if the text does; which of these
stand is settled within the length of the longest token.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.pieces import PATTERN, PieceEncoder
from tickloom.llm.workers import kept_model
from tickloom.session import ship_package
from tickloom.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Measured sizes of what a transducer keeps, in bytes: a guess, a state (without its guesses),
# a transition and a checked pair of tokens.
TABLE_BYTES = 224 << 20
_GUESS, _STATE, _MOVE, _PAIR = 270, 190, 220, 130
DECODE_IDS = 1 << 18


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes byte strings by a table of merges. Every single byte must be a token.

    What it keeps of earlier texts is forgotten when it reaches ``table_bytes``.
    """

    def __init__(self, ranks: dict[bytes, int], table_bytes: int = TABLE_BYTES):
        self._ranks = ranks
        self._tokens = {i: t for t, i in ranks.items()}
        self._open = {t[:i] for t in ranks for i in range(1, len(t))}
        self._edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self._table_bytes = table_bytes
        self._reset()

    def _reset(self) -> None:
        # A guess is the token before an unfinished one, and the bytes read of that. A
        # state is the set of live guesses, by their numbers.
        self._guesses = [(-1, b"")]
        self._guess_numbers = {(-1, b""): 0}
        self._states = [(0,)]
        self._numbers = {(0,): 0}
        self._moves: dict[int, tuple[int, int]] = {}
        self._fits: dict[int, bool] = {}
        self._size = 0

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, float]]:
        """The parts that stand at one end of a token while it is merged, each with the
        rank of the merge that consumes it."""
        if (token, right) not in self._edges:
            part, until, found = self._tokens[token], float("inf"), []
            while True:
                found.append((part, until))
                if len(part) == 1:
                    break
                until = self._ranks[part]
                part = self._merge(part, until)[-1 if right else 0]
            self._edges[token, right] = found
        return self._edges[token, right]

    def _merge(self, word: bytes, below: float) -> list[bytes]:
        """Merge the neighbours of lowest rank again and again, by ranks under a bound."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self._ranks.get(a + b, below), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens as they are: no merge joins their ends
        before both ends are consumed by merges of their own."""
        if left < 0:
            return True
        pair = left << 32 | right
        if pair not in self._fits:
            self._size += _PAIR
            rank = self._ranks.get
            self._fits[pair] = not any(
                (joined := rank(a + b)) is not None and joined < a_until and joined <= b_until
                for a, a_until in self._edge(left, True) for b, b_until in self._edge(right, False))
        return self._fits[pair]

    def _number(self, last: int, begun: bytes) -> int:
        number = self._guess_numbers.setdefault((last, begun), len(self._guesses))
        if number == len(self._guesses):
            self._guesses.append((last, begun))
            self._size += _GUESS
        return number

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition of a state on a byte: the next state, and the token that
        ends here if the text does."""
        live, ending, end = [], -1, bytes((byte,))
        for last, begun in map(self._guesses.__getitem__, self._states[state]):
            begun += end
            if begun in self._open:
                live.append(self._number(last, begun))
            token = self._ranks.get(begun)
            if ending < 0 and token is not None and self._fit(last, token):
                ending = token
        target = (*live, self._number(ending, b""))
        number = self._numbers.setdefault(target, len(self._states))
        if number == len(self._states):
            self._states.append(target)
            self._size += _STATE + 8 * len(target)
        self._size += _MOVE
        move = self._moves[state << 8 | byte] = number, ending
        return move

    def encode(self, word: bytes) -> list[int]:
        """Ids of a byte string; the endings on the path back from its end are its tokens."""
        if self._size > self._table_bytes:
            self._reset()
        state, moves, endings = 0, self._moves, []
        for byte in word:
            state, ending = moves.get(state << 8 | byte) or self._move(state, byte)
            endings.append(ending)
        ids, at = [], len(word)
        while at:
            ids.append(endings[at - 1])
            at -= len(self._tokens[ids[-1]])
        return ids[::-1]


def _encoder(path: str) -> PieceEncoder:
    transducer = Transducer(load_ranks(path))
    matches = regex.compile(PATTERN).findall

    def encode(texts: Sequence[str]) -> Iterator[bytes]:
        for text in texts:
            ids = [i for word in matches(text) for i in transducer.encode(word.encode())]
            yield struct.pack(f"<{len(ids)}I", *ids)

    return PieceEncoder(encode)


class StreamDecoder:
    """Decodes token ids that arrive in parts; a character may span parts."""

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self._utf8.decode(b"".join(map(self._tokens.__getitem__, ids)), final)


@lru_cache(maxsize=2)
def _tokens(path: str) -> list[bytes]:
    ranks = load_ranks(path)
    return sorted(ranks, key=ranks.__getitem__)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            ids = list(kept_model(_encoder, path)(part.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokens = _tokens(path)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            texts = []
            for packed in part.column(2):
                ids = np.frombuffer(packed.as_buffer() or b"", dtype="<u4")
                decoder = StreamDecoder(tokens)
                texts.append("".join(decoder.feed(ids[i:i + DECODE_IDS].tolist(), i + DECODE_IDS >= len(ids))
                                     for i in range(0, len(ids), DECODE_IDS)))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "ids", "text"])


def _encode_and_decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                texts.append(batch.slice(at, 1000).column(1))
                yield batch.slice(at, 1000)

    texts: list[pa.Array] = []
    for coded in _decode(_encode(parts(), path), path):
        decoded = coded.column(3).to_pylist()
        same = [a == b for a, b in zip(texts.pop(0).to_pylist(), decoded, strict=True)]
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in decoded]
        yield pa.RecordBatch.from_arrays([*coded.columns[:3], pa.array(same), pa.array(digests, pa.string())],
                                         names=["doc_id", "n_tokens", "ids", "same", "text_sha256"])


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode whole texts without special tokens.

    Returns ``doc_id, n_tokens, ids``; ``ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text has no tokens; null and repeated ids and other
    columns do no harm. ``rank_path`` is readable on every executor.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(partial(_encode, path=rank_path), "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of ``encode_documents`` stand for."""
    return encoded.select("doc_id", "n_tokens", "ids") \
        .mapInArrow(partial(_decode, path=rank_path), "doc_id long, n_tokens long, ids binary, text string")


def rank_file(folder: str | None = None) -> str:
    """The rank file in a folder of vocabularies, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every row of ``documents``, with digests of its ids and of the decoded text."""
    return _coded_both_ways(read_table(spark, base_dir, "documents"), rank_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.col("text_sha256").alias("decoded_sha256"))


def _coded_both_ways(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode and decode in one step, so that each core has one worker with one set of tables."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(partial(_encode_and_decode, path=rank_path),
                            "doc_id long, n_tokens long, ids binary, same boolean, text_sha256 string")


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Token ids of ``docs(doc_id, text)``, checked by decoding them.

    Returns ``doc_id, n_tokens, ids, text_sha256``, the digest of the decoded text; a text
    that does not come back fails the job. Null texts count as empty.
    """
    decoded = _coded_both_ways(docs, rank_file())
    checked = F.when(F.col("same"), F.col("ids")).otherwise(
        F.raise_error(F.concat(F.lit("text does not decode to itself: document "), F.col("doc_id").cast("string"))))
    return decoded.select("doc_id", "n_tokens", checked.alias("ids"), "text_sha256")
