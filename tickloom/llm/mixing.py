"""Mixing the sources of a corpus to target weights by repeating documents.

The words of each source are added up, and the weights share out their total. A
source's target over its size is its repetition rate: each document is taken
floor(rate) times, and once more if a hash of it falls under the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import saved
from tickloom.operators.joins import join_keyed
from tickloom.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Each source uses that of so many hash seeds whose extra copies come nearest to its target.
SEEDS = 32
WORD = r"[^\x20\x09-\x0D]+"
_PLACE_BITS = 33    # monotonically_increasing_id has the row of its partition in these bits


def _measured(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as ``doc`` with ``source``, ``size`` in words and a ``key`` that seeds the copies."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.struct("*").alias("doc"), F.col("source"), size.alias("size"),
                       F.xxhash64("doc_id", "text").alias("key"))


def _numbered(rows: DataFrame, *order) -> DataFrame:
    """Add ``place``, from 0 in the given order, without gathering the rows in one task."""
    ordered = saved(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", _PLACE_BITS).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy(part).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return ordered.select("*", part).join(F.broadcast(offsets), "part") \
        .withColumn("place", F.col("offset") + F.col("at").bitwiseAND((1 << _PLACE_BITS) - 1)) \
        .drop("at", "part", "offset")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` of every source in ``sizes(source, size)``.

    The weights go to the sources in code point order, null last, and start anew after
    the last one. Targets add up to the total size. None exceeds ``max_repeats`` times
    its source; what is over goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    dealt = F.array(*map(F.lit, map(float, weights)))[(F.col("place") % len(weights)).cast("int")]
    table = saved(_numbered(totals, F.asc_nulls_last("source")).withColumn("weight", dealt), "sources")
    most = F.col("source_size") * F.lit(max_repeats)
    level, full = 0.0, None     # words a unit of weight gets, and the number of full sources
    while True:
        is_full = most <= F.lit(level) * F.col("weight")
        now = table.agg(F.sum("source_size").alias("total"), F.count_if(is_full).alias("full"),
                        F.sum(F.when(is_full, most)).alias("given"), F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if now.full == full or not now.open:
            break
        full, level = now.full, (now.total - (now.given or 0)) / now.open
    return table.select("source", "source_size", F.least(most, F.lit(level) * F.col("weight")).alias("target"))


def _extra(seed) -> Column:
    """Whether a document is taken once more than the whole part of its rate."""
    chance = F.xxhash64("key", seed).bitwiseAND((1 << 53) - 1) / F.lit(float(1 << 53))
    return chance < F.col("rate") - F.floor("rate")


def _with_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    return join_keyed(measured, plan, ["source"]) \
        .withColumn("copies", (F.floor("rate") + _extra(F.col("seed")).cast("int")).cast("int"))


def _plan(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Target, repetition rate and hash seed of every source."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = saved(source_targets(sizes, weights, max_repeats).withColumn("rate", rate), "rates")
    tried = join_keyed(sizes, rates, ["source"]).groupBy("source").agg(F.array(*[
        F.sum(F.when(_extra(F.lit(seed)), F.col("size")).otherwise(0)) for seed in range(SEEDS)]).alias("extra"))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.transform("extra", lambda words: F.abs(words - missing))
    return saved(join_keyed(rates, tried, ["source"]).withColumn(
        "seed", (F.array_position(misses, F.array_min(misses)) - 1).cast("int")).drop("extra"), "mix")


def planned_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often a mix takes each document of ``docs(doc_id, text, source)``.

    Returns ``doc_id, size, source_size, target, copies``, one row per row of ``docs``; the
    target is that of the source. Null and empty texts have size 0, null is a source of
    its own, and equal rows are taken equally often. Other columns are ignored.
    """
    sizes = saved(_measured(docs).select(F.col("doc.doc_id").alias("doc_id"), "source", "size", "key"), "sizes")
    return _with_copies(sizes, _plan(sizes, weights, max_repeats)) \
        .select("doc_id", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``planned_copies`` says."""
    measured = _measured(docs)
    plan = _plan(saved(measured.select("source", "size", "key"), "sizes"), weights, max_repeats)
    return _with_copies(measured, plan).where("copies > 0") \
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes of each of them."""
    return planned_copies(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
