"""Token ids as compressed binary blocks with access to single documents.

A store is a folder of two Parquet tables. ``dictionary`` holds one zstandard
dictionary, trained on serialized id arrays, and its hash. ``blocks`` holds, in
ascending order of document id, blocks of about a megabyte: each document's ids are a
frame of their own in ``frames``, and ``doc_ids``, ``n_tokens`` and ``ends`` say which
document each frame is, how many ids it has and where it ends. A short document is
read by unpacking its frame alone.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.text_columns import ColumnEncoder
from tickloom.llm.workers import kept_model
from tickloom.session import run_dir, ship_package
from tickloom.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
# The dictionary serves short documents, so it is trained on a bounded sample of them.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 8000
_LEVEL = 1

_BLOCK_SCHEMA = ("block long, first_id long, last_id long, dictionary_hash string, doc_ids array<long>, "
                 "n_tokens array<long>, ends array<long>, frames binary")


def _serialized(texts: pa.Array, path: str, end_id: int) -> Iterator[bytes]:
    """Ids of each text and the end id, as little-endian unsigned 32-bit integers."""
    end = np.array([end_id], dtype="<u4").tobytes()
    return (ids + end for ids in kept_model(ColumnEncoder, path)(texts))


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID,
                     size: int = DICTIONARY_BYTES) -> bytes:
    """Train a shared dictionary on the ids of at most ``SAMPLE_DOCUMENTS`` short texts.

    Copies of a text count once. Empty when there are too few texts to train one.
    """
    short = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select(F.xxhash64("text").alias("key"), "text")
    # Keys are drawn first, so that only the texts of the sample leave their tasks.
    keys = short.select("key").distinct().orderBy("key").limit(SAMPLE_DOCUMENTS)
    sample = short.join(F.broadcast(keys), "key").groupBy("key").agg(F.min("text").alias("text")) \
        .orderBy("key").collect()
    rows = list(_serialized(pa.array([r.text for r in sample], pa.string()), tokenizer_path, end_id))
    try:
        return zstandard.train_dictionary(size, rows).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def _pack(batches: Iterator[pa.RecordBatch], path: str, end_id: int, dictionary: bytes,
          block_bytes: int) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=_LEVEL, dict_data=_dictionary(dictionary)).compress
    digest = hashlib.sha256(dictionary).hexdigest()
    number = TaskContext.get().partitionId() << 32
    ids, counts, frames, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        known = [i for i in ids if i is not None]
        row = {"block": number, "first_id": min(known, default=None), "last_id": max(known, default=None),
               "dictionary_hash": digest, "doc_ids": ids, "n_tokens": counts,
               "ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames)}
        schema = pa.schema([("block", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                            ("dictionary_hash", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                            ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                            ("frames", pa.binary())])
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for doc_id, packed in zip(batch.column(0).to_pylist(), _serialized(batch.column(1), path, end_id), strict=True):
            ids.append(doc_id)
            counts.append(len(packed) // 4)
            frames.append(compress(packed))
            size += len(frames[-1])
            if size >= block_bytes:
                yield block()
                number += 1
                ids, counts, frames, size = [], [], [], 0
    if ids:
        yield block()


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID, block_bytes: int = BLOCK_BYTES) -> None:
    """Encode every text, end it with ``end_id``, and write the store to the new folder ``path``.

    A null or empty text is stored as the end id alone. Rows with a null id come
    first; repeated ids are stored as often as they occur; other columns are ignored.
    ``tokenizer_path`` is readable on every executor.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    dictionary = train_dictionary(texts, tokenizer_path, end_id)
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))],
                          "hash string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(partial(_pack, path=tokenizer_path, end_id=end_id, dictionary=dictionary,
                            block_bytes=block_bytes), _BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def _unpack(batches: Iterator[pa.RecordBatch], dictionary: bytes, wanted: frozenset | None,
            result: Callable[[bytes], object], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
    digest = hashlib.sha256(dictionary).hexdigest()
    for batch in batches:
        for row in batch.to_pylist():
            if row["dictionary_hash"] != digest:
                raise ValueError(f"block {row['block']} was written with another dictionary")
            frames, start = memoryview(row["frames"]), 0
            before = np.cumsum([0, *row["n_tokens"]])
            out: list[tuple] = []
            for i, (doc_id, end) in enumerate(zip(row["doc_ids"], row["ends"], strict=True)):
                if wanted is None or doc_id in wanted:
                    out.append((doc_id, before[i], row["n_tokens"][i], result(expand(frames[start:end]))))
                start = end
            ids, offsets, counts, values = zip(*out, strict=True) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]] * len(ids), pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(offsets, pa.int64()), pa.array(counts, pa.int64()), pa.array(values, kind)],
                names=["block", "doc_id", "offset", "n_tokens", "value"])


def _read(spark: SparkSession, path: str, doc_ids: Sequence[int] | None,
          result: Callable[[bytes], object], kind: pa.DataType, sql_type: str) -> DataFrame:
    ship_package(spark)
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first().data)
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_ids is not None:
        near = [F.col("first_id").__le__(i) & F.col("last_id").__ge__(i) for i in doc_ids]
        blocks = blocks.where(F.expr("false") if not near else F.array_contains(F.array(*near), True))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    return blocks.mapInArrow(
        partial(_unpack, dictionary=dictionary, wanted=wanted, result=result, kind=kind),
        f"block long, doc_id long, offset long, n_tokens long, value {sql_type}")


def read_token_ids(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids`` of all documents of a store, or of a few given ones."""
    return _read(spark, path, doc_ids, bytes, pa.binary(), "binary") \
        .select("doc_id", "n_tokens", F.col("value").alias("ids"))


def store_layout(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a store starts in the sequence of all ids.

    Returns ``doc_id, start, n_tokens, ids_crc32``. The ids are read back and checked
    block by block; only one total per block is summed up in order.
    """
    rows = _read(spark, path, None, zlib.crc32, pa.int64(), "long")
    totals = spark.read.parquet(f"{path}/blocks") \
        .select("block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = totals.select("block", F.coalesce(
        F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    return rows.join(before, "block").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens",
        F.col("value").alias("ids_crc32"))


def token_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ids of all ``documents`` and report the layout as read back."""
    path = run_dir(spark, "token-store")
    write_token_store(read_table(spark, base_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return store_layout(spark, path)
