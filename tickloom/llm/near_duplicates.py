"""Near-duplicate documents by bottom-k sketches of their word shingles.

Each document keeps the k smallest hashes of its distinct shingles (one hash
function). Two neighbouring retained values form the key of an inverted list;
documents of a list are compared with the list's first document and with their
neighbours in the order of their further retained values, so a list of n documents
costs n comparisons, not n squared. The sketch of the union estimates the
similarity of each candidate pair, and the full shingle sets decide.

That joins most groups, but not surely all. An exact search then finds every link
between documents still apart: two similar sets share one of their rarest shingles,
and the parity of hashed shingles bounds from below in how many two sets differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.llm.tables import saved
from tickloom.llm.words import WordBlock, sequence_hashes, word_blocks
from tickloom.session import ship_package
from tickloom.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 85
SKETCH_SIZE = 32
NEIGHBOURS = 3
# Pairs whose estimated similarity is lower are not verified: five standard
# deviations of a 32-value sketch below the threshold.
MIN_ESTIMATE = 0.5
# A document similar enough to another shares most of its lists; one that shares a
# smaller part of them has no link. The margin is as wide as that of the estimate.
MIN_SHARED = 0.3

# Shingles are ordered by their count in one of so many documents. Any order finds all
# links; that of the counts keeps the lists of rare shingles short.
SAMPLE_STEP = 8
MAX_COMMON = 200_000
# Longer lists are compared in parts of about this many documents.
LIST_PART = 1024
# Keys of lists are broadcast up to this number.
MAX_BROADCAST_KEYS = 1_000_000

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, rare array<long>, parity array<long>"


def shingle_sets(block: WordBlock, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each document of a block.

    A document of fewer than ``n`` words has its whole sequence as one shingle; one
    without words has none.
    """
    whole = sequence_hashes(block.hashes, n)
    for lo, hi in zip(block.bounds[:-1], block.bounds[1:], strict=True):
        if hi - lo >= n:
            yield np.unique(whole[lo:hi - n + 1])
        else:
            yield sequence_hashes(block.hashes[lo:hi], int(hi - lo)) if hi > lo else whole[:0]


def _repeated(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a block hold, with their number."""
    for batch in batches:
        for block in word_blocks(batch.column(0), fold_case=True):
            values, counts = np.unique(np.concatenate(list(shingle_sets(block, n))), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], names=["shingle", "n"])


def _common_shingles(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles of a sample, sorted, and their counts."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_STEP)) == 0).select("text")
    rows = sample.mapInArrow(partial(_repeated, n=n), "shingle long, n long").groupBy("shingle") \
        .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).toArrow()
    values = rows["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], rows["n"].to_numpy().astype(np.int64)[order]


def _rarest(values: np.ndarray, percent: int, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """So many of the rarest shingles that every similar enough set shares one of its own."""
    n = len(values) - -(-percent * len(values) // 100) + 1
    if not len(values) or not len(common[0]):
        return values[:n]
    at = np.minimum(np.searchsorted(common[0], values), len(common[0]) - 1)
    return values[np.argsort(np.where(common[0][at] == values, common[1][at], 0), kind="stable")[:n]]


def _parity(values: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of 2 to 4 bits a shingle.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    n_bits = max(64, 1 << (2 * len(values) - 1).bit_length()) if len(values) else 64
    odd = np.bincount((values & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64, copy=False)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]).astype(np.int32)), pa.array(flat))


def _sketch(batches: Iterator[pa.RecordBatch], n: int, k: int, percent: int,
            common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, xors, kept, rare, parity = [], [], [], [], [], []
        for block in word_blocks(batch.column(1), fold_case=True):
            for values in shingle_sets(block, n):
                sizes.append(len(values))
                sums.append(values.sum(dtype=np.uint64))
                xors.append(np.bitwise_xor.reduce(values * (values | np.uint64(1))))
                kept.append(values[:k].view(np.int64))
                rare.append(_rarest(values, percent, common).view(np.int64))
                parity.append(_parity(values))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()),
            pa.array(np.array(sums, np.uint64).view(np.int64)),
            pa.array(np.array(xors, np.uint64).view(np.int64)),
            _lists(kept), _lists(rare), _lists(parity)],
            names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "rare", "parity"])


def _neighbours(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Pairs of documents at most ``width`` rows apart in the same sorted list."""
    last_keys, last_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([last_keys, batch.column(0).to_numpy()])
        ids = np.concatenate([last_ids, batch.column(1).to_numpy()])
        new = len(last_keys)
        a, b = [], []
        for step in range(1, width + 1):
            same = np.flatnonzero(keys[step:] == keys[:-step])
            same = same[same + step >= new]
            a.append(ids[same])
            b.append(ids[same + step])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
        last_keys, last_ids = keys[-width:], ids[-width:]


def _verify(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, dtype=bool)
        left = (s for b in word_blocks(batch.column(2), True) for s in shingle_sets(b, n))
        right = (s for b in word_blocks(batch.column(3), True) for s in shingle_sets(b, n))
        for i, (x, y) in enumerate(zip(left, right, strict=True)):
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep[i] = 100 * common >= percent * (len(x) + len(y) - common)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))


def candidate_pairs(sketches: DataFrame, width: int = NEIGHBOURS) -> DataFrame:
    """Pairs ``(a, b)`` worth comparing, from inverted lists over ``(doc_id, sketch)``."""
    lists = saved(sketches.where("size(sketch) > 1").select(
        "doc_id", (F.size("sketch") - 1).alias("own"), F.explode(F.expr(
            "transform(sequence(0, size(sketch) - 2), i -> struct("
            "xxhash64(sketch[i], sketch[i + 1]) as key, slice(sketch, i + 3, 4) as rest))")).alias("entry"))
        .select("entry.key", "doc_id", "entry.rest", "own"), "lists")
    several = saved(lists.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    shared = saved(lists.join(several, "key"), "shared-lists")
    supported = shared.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own")) \
        .where(F.col("n") >= MIN_SHARED * F.col("own")).select("doc_id")
    shared = saved(shared.join(supported, "doc_id", "left_semi").select("key", "doc_id", "rest"), "supported-lists")
    heads = shared.groupBy("key").agg(F.min("doc_id").alias("head"))
    stars = shared.join(heads, "key").where("doc_id != head") \
        .select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    ordered = shared.repartitionByRange("key", "rest", "doc_id") \
        .sortWithinPartitions("key", "rest", "doc_id").select("key", "doc_id")
    near = ordered.mapInArrow(partial(_neighbours, width=width), "a long, b long")
    return stars.union(near).where("a != b").distinct()


def _by_length(docs: pa.StructArray) -> dict[int, tuple[np.ndarray, ...]]:
    """Ids, components, sizes and parities of documents, by the length of the parity."""
    ids, components, sizes = (docs.field(i).to_numpy() for i in range(3))
    flat, lengths = docs.field(3).flatten().to_numpy(), docs.field(3).value_lengths().to_numpy()
    starts, found = np.cumsum(lengths) - lengths, {}
    for n in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == n)
        found[n] = ids[at], components[at], sizes[at], flat[starts[at][:, None] + np.arange(n)]
    return found


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs between two parts of a list that are in different components and may be similar enough."""
    for batch in batches:
        low, high = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for left, right in zip(batch.column(0), batch.column(1), strict=True):
            left, right = _by_length(left.values), _by_length(right.values)
            for n, m in ((n, m) for n in left for m in right if n <= 2 * m and m <= 2 * n):
                (a, ca, na, pl), (b, cb, nb, pr) = left[n], right[m]
                if n > m:
                    pl = pl[:, :m] ^ pl[:, m:]
                elif m > n:
                    pr = pr[:, :n] ^ pr[:, n:]
                differing = np.zeros((len(a), len(b)), np.int64)
                for x, y in zip(pl.T, pr.T, strict=True):
                    differing += np.bitwise_count((x[:, None] ^ y).view(np.uint64))
                # Sets that share p percent of their union differ in at most (100 - p) / (100 + p) of their summed sizes.
                i, j = np.nonzero((ca[:, None] != cb) & ((100 + percent) * differing <= (100 - percent) * (na[:, None] + nb))
                                  & (100 * np.minimum(na[:, None], nb) >= percent * np.maximum(na[:, None], nb)))
                low.append(np.minimum(a[i], b[j]))
                high.append(np.maximum(a[i], b[j]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(low)), pa.array(np.concatenate(high))], names=["a", "b"])


def pairs_apart(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` in different components that may be similar enough; none is missing.

    ``sets`` holds ``doc_id, n_shingles, rare, parity``. Lists of a rare shingle whose
    documents are all in one component have nothing left to find.
    """
    placed = sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    entries = placed.select(F.explode("rare").alias("shingle"), "doc_id", "component")
    mixed = saved(entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("shingle"), "mixed-keys")
    if mixed.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS:
        mixed = F.broadcast(mixed)
    lists = saved(entries.join(mixed, "shingle"), "mixed-lists")
    # The lists of a large group hold nearly the same documents. Those with the same
    # lowest hash of a document become one, so a pair is compared in few of them.
    heads = lists.groupBy("shingle").agg(F.min(F.xxhash64("doc_id")).alias("head"))
    members = saved(lists.join(heads, "shingle").select("head", "doc_id", "component").distinct(), "joined-lists")
    parts = members.groupBy("head").agg(F.ceil(F.count(F.lit(1)) / LIST_PART).cast("int").alias("parts"))
    blocks = saved(
        members.join(parts, "head").join(sets.select("doc_id", "n_shingles", "parity"), "doc_id")
        .groupBy("head", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).alias("part"))
        .agg(F.collect_list(F.struct("doc_id", "component", "n_shingles", "parity")).alias("docs")), "list-parts")
    other = blocks.select("head", F.col("part").alias("other"), F.col("docs").alias("others"))
    return blocks.join(other, "head").where("part <= other").select("docs", "others") \
        .mapInArrow(partial(_compare, percent=percent), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS,
                          sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id, n_shingles, component_id, kept``: documents whose shingle sets
    share at least ``percent`` of their union are linked, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks that document. Ids are
    unique integers. A null, empty or blank text has no shingles and is linked
    with nothing; rows with a null id keep a null group and are kept; other columns
    are ignored. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = saved(texts.mapInArrow(
        partial(_sketch, n=shingle_words, k=sketch_size, percent=percent, common=_common_shingles(texts, shingle_words)),
        _SKETCH_SCHEMA), "sketches")

    # Documents with the same set form one class; only its first member is compared.
    same = ["n_shingles", "set_a", "set_b"]
    classes = saved(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                    .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "classes")
    firsts = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    firsts = saved(firsts.select("doc_id", "n_shingles", "sketch", "rare", "parity"), "firsts")

    pairs = candidate_pairs(firsts)
    sketch_of = {c: firsts.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"s{c}")) for c in "ab"}
    likely = saved(
        pairs.join(sketch_of["a"], "a").join(sketch_of["b"], "b")
        .withColumn("both", F.slice(F.array_sort(F.array_union("sa", "sb")), 1, sketch_size))
        .where(F.size(F.array_intersect("both", F.array_intersect("sa", "sb")))
               >= MIN_ESTIMATE * F.size("both")).select("a", "b"), "likely")

    def links(pairs: DataFrame) -> DataFrame:
        return pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("ta")), "a") \
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("tb")), "b") \
            .select("a", "b", "ta", "tb") \
            .mapInArrow(partial(_verify, n=shingle_words, percent=percent), "a long, b long")

    components = connected_components(links(likely))
    apart = saved(pairs_apart(firsts, components, percent), "pairs-apart")
    if not apart.isEmpty():
        components = connected_components(components.select("node", "component").toDF("a", "b").union(links(apart)))

    member = sketches.select("doc_id", *same).join(
        classes.where("n > 1").select(*same, "first_id"), same, "left") \
        .withColumn("node", F.coalesce("first_id", "doc_id"))
    return member.join(components, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near-duplicates of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group (that of the smallest id)."""
    surplus = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
