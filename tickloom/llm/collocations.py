"""Phrases whose words stand together more often than chance explains, per language.

Each shard of texts turns its sorted phrases into weighted acyclic automata, one for each
range of phrase beginnings: paths spell phrases, states carry counts, and equal endings
are stored once. The automata of a range are united by adding the weights of equal paths.
The counts of a phrase's parts come from the united automata of their own ranges.

A phrase is frequent only if its words and word pairs are, so words are counted first,
then pairs of frequent words, then longer phrases of frequent pairs. Filters of a fixed
size say what is frequent; when they err, a phrase is counted in vain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import saved
from tickloom.llm.words import WordBlock, mix, word_blocks
from tickloom.session import ship_package
from tickloom.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
MAX_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"
# Bytes between the pieces of a text; phrases don't reach over them.
_BREAKS = b".,;:!?\n\v\f\r"
# Phrases that a task holds before it makes automata of them.
SHARD_PHRASES = 1 << 21
# A filter has 2 to the power of this many bits.
FILTER_BITS = 26
_PARTS = 64
_CHUNK_BITS = 15      # Spark's bitmap aggregate makes bitmaps of 2 ** 15 bits

_AUTOMATA = "range int, counts array<long>, first array<int>, labels array<long>, targets array<int>"
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class CountAutomaton(NamedTuple):
    """Phrases and their counts. The last state is the start."""

    counts: np.ndarray    # by state: the count of the phrases that end there, 0 for none
    first: np.ndarray     # by state: its first arc; its arcs end where those of the next state begin
    labels: np.ndarray    # by arc: a word
    targets: np.ndarray   # by arc: the state after it

    @classmethod
    def of_sorted(cls, phrases: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From distinct phrases in order, one a row, filled up with zeros."""
        n, width = phrases.shape
        lengths = (phrases != 0).sum(axis=1)
        begins = np.ones((n, width + 1), dtype=bool)    # whether a row is the first with its first d words
        begins[1:, 0] = False
        begins[1:, 1:] = np.logical_or.accumulate(phrases[1:] != phrases[:-1], axis=1)
        states, arcs, n_states = [], [], 0
        rows, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)    # the nodes one word deeper, and their states
        for depth in range(width, -1, -1):
            deeper, deeper_ids = rows, ids
            rows = np.flatnonzero(begins[:, depth] & (lengths >= depth))
            own = np.where(lengths[rows] == depth, counts[rows], 0)
            bounds = np.searchsorted(deeper, np.append(rows, n))
            labels = phrases[deeper, min(depth, width - 1)]
            marks = []
            for base in (_A, _B):    # two hashes of the arcs of each node
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(labels * base + deeper_ids.astype(np.uint64)))])
                marks.append(sums[bounds[1:]] - sums[bounds[:-1]])
            order = np.lexsort((*marks, own))
            new = np.ones(len(order), dtype=bool)
            new[1:] = np.logical_or.reduce([a[order[1:]] != a[order[:-1]] for a in (own, *marks)])
            ids = np.empty(len(rows), np.int64)
            ids[order] = n_states + np.cumsum(new) - 1
            kept = order[new]
            sizes = bounds[kept + 1] - bounds[kept]
            taken = np.repeat(bounds[kept] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            states.append((own[kept], sizes))
            arcs.append((labels[taken], deeper_ids[taken]))
            n_states += len(kept)
        own, sizes = map(np.concatenate, zip(*states, strict=True))
        labels, targets = map(np.concatenate, zip(*arcs, strict=True))
        return cls(own, np.concatenate([[0], np.cumsum(sizes)]), labels, targets)

    def phrases(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """All phrases, filled up with zeros, and their counts."""
        at, spelt = np.array([len(self.counts) - 1]), np.zeros((1, width), np.uint64)
        found = []
        for depth in range(width + 1):
            ends = self.counts[at] > 0
            found.append((spelt[ends], self.counts[at[ends]]))
            sizes = self.first[at + 1] - self.first[at]
            arcs = np.repeat(self.first[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            spelt = np.repeat(spelt, sizes, axis=0)
            if len(arcs):
                spelt[:, depth] = self.labels[arcs]
            at = self.targets[arcs]
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def added_up(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases in order, with the sums of their counts."""
    if not len(phrases):
        return phrases, counts
    order = np.lexsort(phrases.T[::-1])
    phrases, counts = phrases[order], counts[order]
    starts = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1)))
    return phrases[starts], np.add.reduceat(counts, starts)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _A + right)


def _labelled(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, WordBlock]]:
    """For each block of texts: a number per word, different in each language; whether the
    next word follows in the same piece; and the block."""
    langs = batch.column(0).dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())
                      for lang in langs.dictionary.to_pylist()], dtype=np.uint64)[langs.indices.to_numpy()]
    for block in word_blocks(batch.column(1), fold_case=True, separators=_BREAKS + b" \t"):
        if len(block.hashes):
            sizes = np.diff(block.bounds)
            broken = np.cumsum(np.isin(block.data, np.frombuffer(_BREAKS, np.uint8)))[block.starts]
            joined = np.append(broken[1:] == broken[:-1], False)
            joined[block.bounds[1:][sizes > 0] - 1] = False
            yield mix(block.hashes ^ np.repeat(seeds[block.first:block.first + len(sizes)], sizes)), joined, block


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, label, n`` of the distinct words of each block."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for batch in batches:
        for labels, _, block in _labelled(batch):
            found, at, counts = np.unique(labels, return_index=True, return_counts=True)
            sizes = block.ends[at] - block.starts[at]
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            letters = lower[block.data[np.repeat(block.starts[at] - offsets[:-1], sizes) + np.arange(offsets[-1])]]
            words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
            docs = block.first + np.searchsorted(block.bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs)), words, pa.array(found.view(np.int64)), pa.array(counts)],
                names=["lang", "word", "label", "n"])


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _phrases(batch: pa.RecordBatch, bits: np.ndarray, shortest: int, longest: int) -> Iterator[np.ndarray]:
    """Phrases of a batch that may be frequent: pairs of frequent words, or longer ones of frequent pairs."""
    for labels, joined, _ in _labelled(batch):
        if longest == 2:
            known = _in_filter(bits, labels)
            pairs = joined[:-1] & known[:-1] & known[1:]
        else:
            pairs = joined[:-1] & _in_filter(bits, _pair(labels[:-1], labels[1:]))
        fits = pairs
        for n in range(2, longest + 1):
            if n > 2:
                fits = fits[:-1] & pairs[n - 2:]
            starts = np.flatnonzero(fits)
            if n >= shortest and len(starts):
                found = np.zeros((len(starts), longest), np.uint64)
                found[:, :n] = labels[starts[:, None] + np.arange(n)]
                yield found


def _automata(parts: list[np.ndarray], n_ranges: int) -> pa.RecordBatch:
    """A row for each range of first word pairs, with the automaton of its phrases."""
    phrases = np.concatenate(parts)
    phrases, counts = added_up(phrases, np.ones(len(phrases), np.int64))
    ranges = (_pair(phrases[:, 0], phrases[:, 1]) >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    order = np.argsort(ranges, kind="stable")
    bounds = np.searchsorted(ranges[order], np.arange(n_ranges + 1))
    used = np.flatnonzero(np.diff(bounds))
    made = [CountAutomaton.of_sorted(phrases[rows], counts[rows])
            for rows in (order[bounds[r]:bounds[r + 1]] for r in used)]
    columns = []
    for values in zip(*made, strict=True):
        flat = np.concatenate(values)
        columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]).astype(np.int32)),
                                                pa.array(flat.view(np.int64) if flat.dtype == np.uint64 else flat)))
    return pa.RecordBatch.from_arrays([pa.array(used), *columns], names=["range", *CountAutomaton._fields]) \
        .cast(pa.schema([("range", pa.int32()), ("counts", pa.list_(pa.int64())), ("first", pa.list_(pa.int32())),
                         ("labels", pa.list_(pa.int64())), ("targets", pa.list_(pa.int32()))]))


def _shards(batches: Iterator[pa.RecordBatch], bits: np.ndarray, shortest: int, longest: int,
            n_ranges: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for found in _phrases(batch, bits, shortest, longest):
            held.append(found)
            size += len(found)
            if size >= SHARD_PHRASES:
                yield _automata(held, n_ranges)
                held, size = [], 0
    if held:
        yield _automata(held, n_ranges)


def _united(batches: Iterator[pa.RecordBatch], width: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """Unite automata by adding the weights of equal paths; return the frequent phrases."""
    held, size, limit = [], 0, SHARD_PHRASES
    for batch in batches:
        for row in range(batch.num_rows):
            columns = [batch.column(i + 1)[row].values.to_numpy() for i in range(4)]
            columns[2] = columns[2].view(np.uint64)
            held.append(CountAutomaton(*columns).phrases(width))
            size += len(held[-1][0])
            if size > limit:
                held = [added_up(*map(np.concatenate, zip(*held, strict=True)))]
                size = len(held[0][0])
                limit = max(SHARD_PHRASES, 2 * size)
    if held:
        phrases, counts = added_up(*map(np.concatenate, zip(*held, strict=True)))
        phrases, counts = phrases[counts >= min_count], counts[counts >= min_count]
        offsets = np.concatenate([[0], np.cumsum((phrases != 0).sum(axis=1))]).astype(np.int32)
        words = pa.ListArray.from_arrays(pa.array(offsets), pa.array(phrases[phrases != 0].view(np.int64)))
        yield pa.RecordBatch.from_arrays([words, pa.array(counts)], names=["phrase", "a"])


def _filter(keys: DataFrame) -> np.ndarray:
    """A set of 64-bit ``key`` as 2 ** FILTER_BITS bits; it may hold more than the keys."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    chunks = keys.groupBy(F.shiftright(place, _CHUNK_BITS).alias("chunk")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << _CHUNK_BITS) - 1)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS - _CHUNK_BITS, 1 << _CHUNK_BITS - 3), np.uint8)
    for row in chunks.collect():
        bits[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def _pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column(0).flatten().to_numpy().view(np.uint64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(_pair(left, right).view(np.int64))], names=["key"])


def frequent_phrases(texts: DataFrame, words: DataFrame, min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS) -> DataFrame:
    """``phrase, a`` of the phrases of two or more words that ``texts(lang, text)`` holds often enough.

    A phrase is an array of the labels of ``words``, which has the frequent words.
    """
    n_ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def counted(bits: np.ndarray, shortest: int, longest: int) -> DataFrame:
        shards = texts.mapInArrow(partial(_shards, bits=bits, shortest=shortest, longest=longest, n_ranges=n_ranges), _AUTOMATA)
        return saved(shards.repartitionById(n_ranges, F.col("range"))
                     .mapInArrow(partial(_united, width=longest, min_count=min_count), "phrase array<long>, a long"), "phrases")

    pairs = counted(_filter(words.select(F.col("label").alias("key"))), 2, 2)
    if max_words == 2:
        return pairs
    longer = counted(_filter(pairs.select("phrase").mapInArrow(_pair_keys, "key long")), 3, max_words)
    return pairs.union(longer)


def _whole(column: Column | str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                      max_phrases: int = MAX_PHRASES) -> DataFrame:
    """The best-scored phrases of each language in ``docs(lang, text)``.

    Words are split at blanks, lower-case in A-Z; a phrase of up to ``max_words`` doesn't reach
    over punctuation or line ends. It counts if it occurs ``min_count`` times. Its score is a
    thousand times its count over that expected if its two parts were independent, for the
    cut where that is least. Phrases that never stand outside a longer one are left out.
    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of phrase and parts and of
    all words. A null language is ``und``; null and empty texts hold nothing; repeated rows
    count each time; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    all_words = saved(texts.mapInArrow(_word_counts, "lang string, word string, label long, n long")
                      .groupBy("lang", "word", "label").agg(F.sum("n").alias("n")), "words")
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = saved(all_words.where(F.col("n") >= min_count), "frequent-words")
    phrases = saved(frequent_phrases(texts, words, min_count, max_words), "frequent-phrases")

    inner = phrases.where(F.size("phrase") > 2).select(F.explode(F.array(
        F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))).alias("phrase"),
        F.col("a").alias("around")).groupBy("phrase").agg(F.max("around").alias("around"))
    free = phrases.join(inner, "phrase", "left").where("around is null or around < a").drop("around")

    counts = phrases.union(words.select(F.array("label"), "n"))
    cuts = free.select("phrase", "a", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k")) \
        .withColumn("left", F.expr("slice(phrase, 1, k)")).withColumn("right", F.expr("slice(phrase, k + 1, size(phrase))"))
    parts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    spelt = free.select("phrase", F.posexplode("phrase").alias("at", "label")).join(words.drop("n"), "label") \
        .groupBy("phrase").agg(F.first("lang").alias("lang"), F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    weighed = parts.join(spelt, "phrase").join(sizes, "lang").withColumn("over", _whole("a") * _whole("n") * 1000) \
        .withColumn("under", _whole("l") * _whole("r")).withColumn("score", F.expr("over div under"))
    scored = weighed.groupBy("lang", "text", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = F.desc("cut.score"), F.desc("a"), "text"
    # The best of each part of a language hold the best of all, so a large language isn't sorted in one task.
    in_part = Window.partitionBy("lang", F.pmod(F.hash("text"), F.lit(_PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= max_phrases)
    in_lang = Window.partitionBy("lang").orderBy(*order)
    return best.withColumn("rank", F.row_number().over(in_lang)).where(F.col("rank") <= max_phrases) \
        .select("lang", "rank", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-scored phrases of each language in ``documents``."""
    return mine_collocations(read_table(spark, base_dir, "documents"))
