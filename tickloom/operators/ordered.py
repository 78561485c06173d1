"""Order-sensitive numbering and running totals that stay skew-safe.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of one key into
one task. When one channel or symbol holds a large share of the rows, that task
is the whole job. ``bucketed_running`` splits each key into ordered buckets
(a coarse function of the order column, such as ``seq div 65536`` or the hour),
numbers rows inside ``(key, bucket)``, and adds the totals of earlier buckets
from a small per-bucket table. The result equals the plain window exactly; rows with
null keys form a group, as they do in a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_keyed


def bucketed_running(df: DataFrame, keys: Sequence[str], bucket: Column,
                     order: Sequence[Column], sums: Sequence[str] = (),
                     index_name: str = "row_no") -> DataFrame:
    """Add a 1-based ``index_name`` and inclusive running sums per ``keys``.

    ``bucket`` must be non-decreasing in ``order`` within a key (it is a coarse
    prefix of the ordering). Running sums are named ``<col>_running``.
    """
    keys = list(keys)
    b = "_bucket"
    data = df.withColumn(b, bucket)
    w_local = Window.partitionBy(*keys, b).orderBy(*order)
    local = data.withColumn("_lrn", F.row_number().over(w_local))
    for c in sums:
        local = local.withColumn(
            f"_l_{c}",
            F.sum(F.col(c)).over(w_local.rowsBetween(Window.unboundedPreceding, 0)))

    per_bucket = data.groupBy(*keys, b).agg(
        F.count(F.lit(1)).alias("_bn"),
        *[F.sum(F.col(c)).alias(f"_bs_{c}") for c in sums])
    w_prev = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, b,
        F.coalesce(F.sum("_bn").over(w_prev), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(w_prev), F.lit(0)).alias(f"_off_{c}")
          for c in sums])

    joined = join_keyed(local, offsets, [*keys, b])
    out = joined.withColumn(index_name, F.col("_lrn") + F.col("_off"))
    for c in sums:
        out = out.withColumn(f"{c}_running", F.col(f"_l_{c}") + F.col(f"_off_{c}"))
    drop = [b, "_lrn", "_off"] + [f"_l_{c}" for c in sums] + [f"_off_{c}" for c in sums]
    return out.drop(*drop)


def previous_in_bucketed_order(df: DataFrame, keys: Sequence[str], bucket: Column,
                               order: Sequence[Column], value: str,
                               out_name: str) -> DataFrame:
    """The previous row's ``value`` per ``keys`` in ``order`` (``lag``), skew-safe.

    Inside a bucket ``lag`` works locally; the first row of a bucket takes the
    last value of the nearest earlier non-empty bucket of its key from a small
    per-bucket table. ``order`` holds plain columns, sorted ascending with nulls
    first (Spark's default).
    """
    keys = list(keys)
    b = "_bucket"
    data = df.withColumn(b, bucket)
    w_local = Window.partitionBy(*keys, b).orderBy(*order)
    local = data.withColumn("_lag", F.lag(F.col(value)).over(w_local)) \
                .withColumn("_first", F.row_number().over(w_local) == 1)
    order_struct = F.struct(*order)
    last_per_bucket = data.groupBy(*keys, b).agg(
        F.max_by(F.col(value), order_struct).alias("_last"))
    w_prev = Window.partitionBy(*keys).orderBy(b)
    carry = last_per_bucket.select(*keys, b, F.lag("_last").over(w_prev).alias("_carry"))
    joined = join_keyed(local, carry, [*keys, b])
    out = joined.withColumn(
        out_name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
    return out.drop(b, "_lag", "_first", "_carry")


def last_known_in_bucketed_order(df: DataFrame, keys: Sequence[str], bucket: Column,
                                 order: Sequence[Column], value: str, out_name: str) -> DataFrame:
    """The latest non-null ``value`` per ``keys`` up to each row in ``order``, skew-safe.

    Rows without one in their own bucket take the last of the earlier buckets from a
    small per-bucket table. ``order`` holds plain columns, sorted ascending with nulls first.
    """
    keys, b = list(keys), "_bucket"
    data = df.withColumn(b, bucket)
    until = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = data.withColumn(out_name, F.last(value, ignorenulls=True).over(until))
    last_per_bucket = data.groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_bucket.select(*keys, b, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return join_keyed(local, carry, [*keys, b]) \
        .withColumn(out_name, F.coalesce(out_name, "_carry")).drop(b, "_carry")
