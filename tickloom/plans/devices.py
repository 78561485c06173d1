"""Reports over the readings of a device fleet, from whatever source they came."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.messages import MESSAGE_KEY
from tickloom.plans import messages, objects, tags

READING = ["hardware_id", "ts", "temperature", "humidity", "voltage"]


def unify_readings(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per device and time: the greatest reading of all named sources wins."""
    rows = reduce(DataFrame.unionByName, [
        df.select(*READING, F.lit(name).alias("source")) for name, df in sources.items()])
    return rows.where("hardware_id is not null and ts is not null").groupBy("hardware_id", "ts").agg(
        F.max(F.struct(*READING[2:], "source")).alias("r"), F.count(F.lit(1)).cast("int").alias("n_sources")) \
        .select("hardware_id", "ts", "r.*", "n_sources")


def sensor_readings_unified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the JSON, CSV and protobuf topics and of bulk-loaded objects in one table."""
    return unify_readings({
        "json": messages.sensor_json_ingest(spark, base_dir),
        "csv": messages.sensor_csv_ingest(spark, base_dir),
        "proto": messages.sensor_proto_ingest(spark, base_dir).dropDuplicates(MESSAGE_KEY),
        "object": objects.object_bulk_load(spark, base_dir)})


def device_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per device and day, with the device's model and whether it is online."""
    days = sensor_readings_unified(spark, base_dir).groupBy("hardware_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("avg_temp"), F.max("voltage").alias("max_voltage"))
    devices = tags.device_cells_load(spark, base_dir).select("row_key", "model", "online")
    return days.withColumn("row_key", F.concat(F.lit("dev#"), F.col("hardware_id").cast("string"))) \
        .join(devices, "row_key", "left").drop("row_key")
