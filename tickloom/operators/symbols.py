"""Enumerated symbols: a shared symbol table and index resolution for scalar and array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def symbol_table(df: DataFrame, col: str) -> DataFrame:
    """``(idx, symbol)``: distinct values of ``col`` in sorted order, 0-based."""
    distinct = df.select(F.col(col).alias("symbol")).distinct()
    return distinct.select((F.row_number().over(Window.orderBy("symbol")) - 1).alias("idx"), "symbol")


def resolve_symbols(df: DataFrame, symbols: DataFrame, idx_col: str, idxs_col: str) -> DataFrame:
    """Add ``resolved`` (string of ``idx_col``) and ``resolved_list`` (strings of ``idxs_col``).

    An index with no entry in the symbol table resolves to NULL.
    """
    scalar = df.join(symbols.select(F.col("idx").alias(idx_col), F.col("symbol").alias("resolved")),
                     idx_col, "left")
    keyed = scalar.withColumn("_rid", F.monotonically_increasing_id())
    items = keyed.select("_rid", F.posexplode(idxs_col).alias("_p", "_i"))
    items = items.join(symbols.select(F.col("idx").alias("_i"), F.col("symbol").alias("_s")), "_i", "left")
    lists = items.groupBy("_rid").agg(F.array_sort(F.collect_list(F.struct("_p", "_s"))).alias("_o"))
    lists = lists.select("_rid", F.transform("_o", lambda s: s["_s"]).alias("resolved_list"))
    return keyed.join(lists, "_rid", "left").drop("_rid")
