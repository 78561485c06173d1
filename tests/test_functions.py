"""Column functions: packed times, text parsing, lenient casts, topic filters, wire decoding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickloom.functions import temporal
from tickloom.operators import messages as mg
from tickloom.operators.ordered import bucketed_running


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_packed_time(spark):
    assert one(spark, temporal.packed_timestamp(F.col("x")), 20260302093004534, "x bigint") == \
        dt.datetime(2026, 3, 2, 9, 30, 4, 534000)
    assert one(spark, temporal.packed_timestamp(F.col("x")), 20260230093004534, "x bigint") is None
    assert one(spark, temporal.packed_time_ms(F.col("x")), 20260302246004534, "x bigint") is None


@pytest.mark.parametrize("text,expected", [
    ("20210102", dt.date(2021, 1, 2)), ("2021.01.02", dt.date(2021, 1, 2)),
    ("2021-01-02", None), ("20210431", None), (" 20210102", None)])
def test_compact_date(spark, text, expected):
    assert one(spark, temporal.parse_compact_date(F.col("x")), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024.06.13T13:30:10.008", dt.datetime(2024, 6, 13, 13, 30, 10, 8000)),
    ("20240613133010008", dt.datetime(2024, 6, 13, 13, 30, 10, 8000)),
    ("2024.06.13 13:30:10.008", None), ("20241313133010008", None)])
def test_compact_timestamp(spark, text, expected):
    assert one(spark, temporal.parse_compact_timestamp(F.col("x")), text) == expected


@pytest.mark.parametrize("flt,topic,hit", [
    ("fleet/#", "fleet", True), ("fleet/#", "fleet/a/b", True), ("fleet/#", "fleetx/a", False),
    ("fleet/+/json", "fleet/site1/json", True), ("fleet/+/json", "fleet//json", True),
    ("fleet/+/json", "fleet/a/b/json", False), ("#", "anything/at/all", True),
    ("+/+/status/+", "fleet/s1/status/dev7", True)])
def test_mqtt_filters(spark, flt, topic, hit):
    assert one(spark, mg.topic_matches(F.col("x"), flt), topic) is hit


def test_bucketed_running_equals_window(spark):
    from pyspark.sql import Window

    rows = [("a" if i % 3 else "b", i * 7 % 101, i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    got = bucketed_running(df, ["k"], F.floor(F.col("o") / 10), [F.col("o"), F.col("v")],
                           sums=["v"], index_name="rn")
    w = Window.partitionBy("k").orderBy("o", "v")
    want = df.withColumn("rn", F.row_number().over(w)).withColumn(
        "v_running", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cols = ["k", "o", "v", "rn", "v_running"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, want.select(*cols).collect()))
