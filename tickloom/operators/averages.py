"""Time-weighted averages of plant tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import temporal
from tickloom.operators.ordered import previous_in_bucketed_order

GOOD_QUALITIES = (192, 216)
HOUR_US = 3_600_000_000


def hourly_average(readings: DataFrame) -> DataFrame:
    """Mean value per tag and clock hour, weighted by how long each good reading held.

    A reading holds until the tag's next one, over any number of hours; the last one
    holds for no time. Bad readings hold too, but without a value.
    """
    us = temporal.ntz_micros(F.col("time"))
    value = F.when(~F.isnan("value"), F.col("value"))
    held = readings.groupBy("tag", us.alias("start")).agg(
        F.max(F.struct("quality", value.alias("value"))).alias("r"))
    # The next reading is the previous one of the reversed order.
    held = held.withColumn("_back", -F.col("start"))
    held = previous_in_bucketed_order(held, ["tag"], temporal.floor_div(F.col("_back"), HOUR_US),
                                      [F.col("_back")], "start", "end")
    good = held.where(F.col("r.quality").isin(*GOOD_QUALITIES) & F.col("r.value").isNotNull()
                      & F.col("end").isNotNull())
    hours = F.sequence(temporal.floor_div(F.col("start"), HOUR_US), temporal.floor_div(F.col("end") - 1, HOUR_US))
    parts = good.select("tag", "start", "end", "r.value", F.explode(hours).alias("h"))
    part = F.least("end", (F.col("h") + 1) * HOUR_US) - F.greatest("start", F.col("h") * HOUR_US)
    return parts.groupBy("tag", "h").agg(
        (F.sum(F.col("value") * part) / F.sum(part)).alias("avg_value"),
        (F.sum(part) / 1_000_000).alias("good_seconds")) \
        .select("tag", temporal.micros_to_ntz(F.col("h") * HOUR_US).alias("hour"), "avg_value", "good_seconds")
