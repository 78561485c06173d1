"""User functions: scalar Python functions, table functions and array aggregates.

* ``apply_python`` wraps a plain Python function of scalars as an Arrow-batched
  pandas UDF (one call per batch, not per row).
* ``register_table_function`` registers a Python UDTF that maps one input row to
  any number of rows; it is used with a lateral join.
* ``minmax`` gives ``[min, max]`` per group in the input type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def apply_python(fn: Callable, return_type: str, *cols: Column) -> Column:
    """Apply ``fn(*scalars)`` to every row through a vectorised pandas UDF."""
    @F.pandas_udf(return_type)
    def run(*series: pd.Series) -> pd.Series:
        return pd.Series([fn(*vals) for vals in zip(*series)], dtype=object)

    return run(*cols)


def minmax(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """``[min, max]`` of ``col`` per group (NULL when every value is NULL)."""
    lo, hi = F.min(col), F.max(col)
    return df.groupBy(*keys).agg(F.when(hi.isNotNull(), F.array(lo, hi)).alias(name))


def register_table_function(spark: SparkSession, name: str, cls) -> None:
    """Register a Python UDTF class under ``name`` for SQL lateral joins."""
    spark.udtf.register(name, F.udtf(cls, returnType=cls.RETURN_TYPE))
