"""Sets of numbers kept as ranges, such as the sequence numbers or offsets seen so far."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_NUMBERS = 1 << 16


def _block(number: str) -> Column:
    return F.call_function("div", F.col(number), F.lit(BLOCK_NUMBERS))


def number_ranges(rows: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """Ranges of consecutive numbers per ``keys``: ``block, first, last``.

    Ranges also end where a block of numbers does; ``merge_ranges`` can join them. Null
    numbers are in no range.
    """
    keys = [*keys, "block"]
    numbers = rows.where(F.col(number).isNotNull()).withColumn("block", _block(number)).select(*keys, number).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(number))
    return numbers.withColumn("_range", F.col(number) - place).groupBy(*keys, "_range") \
        .agg(F.min(number).alias("first"), F.max(number).alias("last")).drop("_range")


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ranges with equal ``keys`` that overlap or touch."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return ranges.withColumn("_opens", opens).withColumn("_range", F.sum("_opens").over(in_order)) \
        .groupBy(*keys, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def outside_ranges(rows: DataFrame, ranges: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """Rows whose number is in none of the ``ranges``, which must not reach beyond their block."""
    held = ranges.withColumnsRenamed({k: f"_held_{k}" for k in (*keys, "block", "first", "last")})
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_held_{k}") for k in keys])
    return rows.join(held, same & (_block(number) == F.col("_held_block"))
                     & F.col(number).between(F.col("_held_first"), F.col("_held_last")), "left_anti")
