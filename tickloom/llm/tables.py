"""Intermediate tables of multi-step corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: a step that several later steps use is computed once, and a
    lost executor costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Tables of a few fixed-width columns are broadcast up to this number of rows.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Mark a table of fixed-width columns for broadcast if it has few enough rows.

    The rows are counted, so pass a saved table or one that is cheap to compute.
    """
    few = narrow.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(narrow) if few else narrow
