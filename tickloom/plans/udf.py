"""Jobs applying user functions: scalar, aggregate, order-sensitive and table functions."""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import udf
from tickloom.plans import tags
from tickloom.session import ship_package
from tickloom.sources.tables import read_table

STATUS_TOPICS_REGEX = r"^fleet/[^/]*/status/[^/]*$"


def tag_label(tag, value) -> str:
    """Example user function: ``<LAST TAG PART>:<value to one decimal>`` or ``NA``."""
    part = (tag or "").split(".")[-1].strip().upper()
    if value is None or value != value:
        return f"{part}:NA"
    rounded = decimal.Decimal(repr(float(value))).quantize(decimal.Decimal("0.1"),
                                                           rounding=decimal.ROUND_HALF_EVEN)
    return f"{part}:{rounded}"


def python_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    readings = read_table(spark, base_dir, "tag_readings")
    result = udf.apply_python(tag_label, "string", F.col("tag"), F.col("value"))
    return readings.select("tag", "time", "value", result.alias("result"))


def minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    fills = read_table(spark, base_dir, "fill_log")
    prices = udf.minmax(fills, ["symbol"], "fill_price", "price_range")
    qtys = udf.minmax(fills, ["symbol"], "fill_qty", "qty_range")
    return prices.join(qtys, "symbol")


def user_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    return tags.tag_path_and_ends(read_table(spark, base_dir, "tag_readings"))


class StatusWords:
    """Example table function: one row per lower-cased word of a status payload."""

    RETURN_TYPE = "pos int, word string"

    def eval(self, value, key, topic):
        if value is None:
            return
        text = bytes(value).decode("utf-8", errors="replace")
        for i, word in enumerate(text.lower().split()):
            yield i, word


def user_table_function(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    msgs = read_table(spark, base_dir, "broker_messages") \
        .where(F.col("topic").rlike(STATUS_TOPICS_REGEX)) \
        .dropDuplicates(["topic", "partition", "offset"])
    udf.register_table_function(spark, "status_words", StatusWords)
    view = f"status_messages_{abs(hash(base_dir))}"
    msgs.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT m.topic, m.partition, m.offset, w.pos, w.word "
        f"FROM {view} m, LATERAL status_words(m.value, m.key, m.topic) w")
