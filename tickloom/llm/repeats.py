"""Removal of word passages that an earlier document already holds.

Any two equal passages of ``window`` words share an equal shorter sequence (an
anchor) that starts, in both documents, at a place in the difference cover of the
period. So only about a fifth of all places are hashed and exchanged. Where an
anchor occurs in two documents, the match is extended: every full window around it
is hashed, and the window's first document keeps the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.words import WordBlock, mix, sequence_hashes, word_blocks
from tickloom.session import ship_package
from tickloom.sources.tables import read_table

WINDOW_WORDS = 50
# Every difference modulo the period is a difference of two members of the cover.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)


def _word_places(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its document's index, its place there, and the words from it on."""
    sizes = np.diff(block.bounds)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(block.hashes)) - block.bounds[doc]
    return doc, place, sizes[doc] - place


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(PERIOD), COVER)
    length = window - PERIOD + 1
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for block in word_blocks(batch.column(1)):
            doc, place, left = _word_places(block)
            at = np.flatnonzero(in_cover[place % PERIOD] & (left >= length))
            hashes = sequence_hashes(block.hashes, length)[at] if len(at) else block.hashes[:0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids[block.first + doc[at]]),
                 pa.array(place[at].astype(np.int32))], names=["anchor", "doc_id", "place"])


def _flat_lists(column: pa.ListArray, first: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of rows ``first`` to ``first + n`` and each value's row, counted from ``first``."""
    part = column.slice(first, n)
    return (part.flatten().to_numpy(zero_copy_only=False),
            pa.compute.list_parent_indices(part).to_numpy())


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the positions that lie in any ``[start, end)``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows that hold a shared anchor at their first period of places."""
    for batch in batches:
        batch = batch.filter(pa.compute.is_valid(batch.column(2)))
        ids = batch.column(0).to_numpy()
        for block in word_blocks(batch.column(1)):
            places, row = _flat_lists(batch.column(2), block.first, len(block.bounds) - 1)
            doc, place, left = _word_places(block)
            at = block.bounds[row] + places
            near = _covered(len(doc), np.maximum(at - PERIOD + 1, block.bounds[row]), at + 1)
            at = np.flatnonzero(near & (left >= window))
            hashes = sequence_hashes(block.hashes, window)[at] if len(at) else block.hashes[:0]
            # Independent second hash: 96 bits keep distinct windows apart at any corpus size.
            check = sequence_hashes(mix(block.hashes ^ np.uint64(window)), window)[at] \
                if len(at) else hashes
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)),
                 pa.array((check >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 pa.array(ids[block.first + doc[at]]), pa.array(place[at].astype(np.int32))],
                names=["passage", "check", "doc_id", "place"])


def _keep_rest(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Drop the words of the listed windows and join the others by one space."""
    for batch in batches:
        for block in word_blocks(batch.column(1)):
            n_docs = len(block.bounds) - 1
            places, row = _flat_lists(batch.column(2), block.first, n_docs)
            doc, _, _ = _word_places(block)
            at = block.bounds[row] + places
            removed = _covered(len(doc), at, at + window)
            kept = np.flatnonzero(~removed)
            n_kept = np.bincount(doc[kept], minlength=n_docs)
            # The byte after a word that another kept word follows is a separator.
            followed = np.ones(len(kept), dtype=bool)
            followed[np.cumsum(n_kept)[n_kept > 0] - 1] = False
            data = block.data.copy()
            data[block.ends[kept[followed]]] = 0x20
            ends = block.ends[kept] + followed
            inside = _covered(len(data), block.starts[kept], ends)
            sizes = np.bincount(doc[kept], weights=ends - block.starts[kept], minlength=n_docs)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            text = pa.StringArray.from_buffers(
                n_docs, pa.py_buffer(offsets), pa.py_buffer(data[inside]))
            n_words = np.diff(block.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, n_docs), pa.array(n_words.astype(np.int64)),
                 pa.array((n_words - n_kept).astype(np.int64)), text],
                names=["doc_id", "n_words", "n_removed", "kept_text"])


def _places_by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a passage of ``window`` words that starts in an earlier document too.

    Earlier means a smaller id. Passages are judged on the input, so a document that
    loses words still counts as the first holder of its other passages. Returns
    ``doc_id, n_words, n_removed, kept_text`` with the kept words joined by one space.
    Null, empty and blank texts have no words and give an empty text; a row with a
    null id loses nothing; a passage repeated within one document, or in rows of the
    same id, stays; other columns are ignored. ``window`` is at least ``PERIOD``.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = texts.where("doc_id is not null")

    by_anchor = Window.partitionBy("anchor")
    shared = named.mapInArrow(partial(_anchors, window=window), "anchor long, doc_id long, place int") \
        .select("doc_id", "place", F.min("doc_id").over(by_anchor).alias("low"),
                F.max("doc_id").over(by_anchor).alias("high")).where("low < high")

    by_passage = Window.partitionBy("passage", "check")
    # Both joins deal the whole texts out alike, so they are exchanged only once.
    repeated = texts.join(_places_by_document(shared), "doc_id", "left").select("doc_id", "text", "places") \
        .mapInArrow(partial(_windows, window=window), "passage long, check int, doc_id long, place int") \
        .select("doc_id", "place", F.min("doc_id").over(by_passage).alias("low")).where("low < doc_id")

    return texts.join(_places_by_document(repeated), "doc_id", "left").select("doc_id", "text", "places") \
        .mapInArrow(partial(_keep_rest, window=window),
                    "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each row of ``documents`` loses to earlier rows, and a digest of the rest."""
    rest = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
