"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed hashes the words of a short window except those at fixed ignored
places, so a changed word spoils only some of the seeds around it. Seeds that a
document shares with a benchmark item give an alignment, which is then compared word
by word. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.tables import broadcast_if_small, saved
from tickloom.sources.tables import read_table

# Places of a window that are hashed (1) or ignored (0). However a quarter of the words of a
# passage of 7 to 16 words are changed, one of these masks meets none of them somewhere.
MASKS = ("11101", "100111", "1101001")
SHORTEST_ITEM = 7
WINDOW_WORDS = 16
MIN_SHARE = 0.75
# Scripts that put no spaces between words; each character counts as a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; one empty word for a text without any."""
    spaced = F.when(F.rlike(text, F.lit(_UNSPACED)), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(text)
    return F.split(F.trim(F.regexp_replace(F.lower(spaced), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def _seeds(words: DataFrame, *keep: str) -> DataFrame:
    """One row per window and mask of ``words``: kept columns, ``place`` and ``seed``."""
    shortest = min(map(len, MASKS))
    # Not a filter: Spark would move it below the words and compute them twice.
    places = F.when(F.size("words") >= shortest, F.sequence(F.lit(0), F.size("words") - shortest))
    at = words.select(*keep, "words", F.explode(places).alias("place"))
    hashes = F.array(*[
        F.when(F.col("place") + len(mask) <= F.size("words"), F.xxhash64(F.lit(n), *[
            F.get("words", F.col("place") + i) for i, bit in enumerate(mask) if bit == "1"]))
        for n, mask in enumerate(MASKS)])
    return at.select(*keep, "place", F.explode(hashes).alias("seed")).where("seed is not null")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            min_share: float = MIN_SHARE) -> DataFrame:
    """Benchmark items of which a document holds a passage.

    A passage is ``window`` words (or the whole item, if shorter) of which a share of
    ``min_share`` stand at the same places in ``docs(doc_id, text)`` and
    ``benchmark(item_id, text)``. Returns ``doc_id, item_id, start, n_equal``: the first
    word of the alignment in the document and the number of equal words; clean
    documents have no row. Case and punctuation don't count; in scripts without spaces
    each character is a word. Null and empty texts and items under ``SHORTEST_ITEM``
    words match nothing, rows with a null id are skipped, and repeated rows count once.
    Other columns are ignored. Only documents that share a seed with the benchmark are
    compared word by word, and no text is exchanged while they are few.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", _words(F.col("text")).alias("item_words")) \
        .where(F.size("item_words") >= SHORTEST_ITEM).distinct()
    known = _seeds(items.withColumnRenamed("item_words", "words"), "item_id") \
        .withColumnRenamed("place", "item_place").distinct()
    found = _seeds(texts.select("doc_id", _words(F.col("text")).alias("words")), "doc_id") \
        .join(broadcast_if_small(known), "seed") \
        .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("start")).distinct()
    hits = saved(found, "benchmark-hits")

    equal = F.transform(F.sequence(F.lit(0), F.size("item_words") - 1), lambda i: F.coalesce(F.when(
        i + F.col("start") >= 0, F.get("words", i + F.col("start")) == F.get("item_words", i)).cast("int"), F.lit(0)))
    width = F.least(F.size("item_words"), F.lit(window))
    best = F.exists(F.sequence(F.lit(1), F.size("equal") - width + 1), lambda i: F.aggregate(
        F.slice("equal", i, width), F.lit(0), lambda a, x: a + x) >= min_share * width)
    suspects = texts.join(broadcast_if_small(hits.select("doc_id").distinct()), "doc_id", "left_semi") \
        .select("doc_id", _words(F.col("text")).alias("words"))
    return suspects.join(broadcast_if_small(hits), "doc_id").join(items, "item_id") \
        .withColumn("equal", equal).where(best) \
        .withColumn("n_equal", F.aggregate("equal", F.lit(0), lambda a, x: a + x)) \
        .groupBy("doc_id", "item_id").agg(F.max_by("start", F.struct("n_equal", -F.col("start"))).alias("start"),
                                          F.max("n_equal").alias("n_equal"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of ``documents`` that hold passages of ``benchmark``."""
    return find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark."""
    found = saved(find_benchmark_passages(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti").select(docs.columns)
