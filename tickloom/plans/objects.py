"""Object-store folder jobs over ``raw_objects(path, bucket, size, modified, content)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import archives, packing
from tickloom.session import run_dir, ship_package
from tickloom.sources.tables import read_table

LISTING_PREFIX = "landing/dt=20260303/"
READ_OFFSET, READ_LENGTH = 16, 64

# Reference SQL (DuckDB): the listing under a prefix.
OBJECT_LISTING_SQL = """
SELECT path, bucket, size, modified FROM raw_objects WHERE starts_with(path, 'landing/dt=20260303/')
"""


def list_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Path, bucket, size and modification time under a prefix; content is never read."""
    return objects.select("path", "bucket", "size", "modified").where(F.col("path").startswith(prefix))


def read_range(objects: DataFrame, offset: int, length: int) -> DataFrame:
    """Bytes ``[offset, offset + length)`` of every object, clipped at its end."""
    part = F.substring(F.col("content"), offset + 1, length)
    clipped = F.when(F.length("content") <= offset, F.lit(b"").cast("binary")).otherwise(part)
    return objects.select("path", F.when(F.col("content").isNotNull(), clipped).alias("bytes"))


def object_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return list_objects(read_table(spark, base_dir, "raw_objects"), LISTING_PREFIX)


def object_read(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_range(read_table(spark, base_dir, "raw_objects"), READ_OFFSET, READ_LENGTH)


def zip_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of every fetched ZIP archive."""
    ship_package(spark)
    return archives.expand_objects(read_table(spark, base_dir, "raw_objects").where(
        F.col("path").endswith(".zip") & F.col("content").isNotNull()))


def load_objects(spark: SparkSession, base_dir: str) -> str:
    """Load all objects, each wholly or not at all, and return the new folder of the result.

    ``rows`` is partitioned by the date of ``ts``; ``report`` says how each object fared.
    """
    ship_package(spark)
    out = run_dir(spark, "object-load")
    objects = read_table(spark, base_dir, "raw_objects")
    archives.judge_objects(objects).write.parquet(f"{out}/texts")
    judged = spark.read.parquet(f"{out}/texts")
    archives.load_report(objects, judged).write.parquet(f"{out}/report")
    rows = archives.loaded_rows(judged, spark.read.parquet(f"{out}/report"))
    rows.withColumn("date", F.to_date("ts")).write.partitionBy("date").parquet(f"{out}/rows")
    return out


def object_bulk_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor rows of all objects that loaded."""
    path = f"{load_objects(spark, base_dir)}/rows"
    schema = archives.LOADED_SCHEMA
    return spark.read.schema(f"{schema}, date date").parquet(path).drop("date")


def object_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error code and row count of every object of a bulk load."""
    return spark.read.parquet(f"{load_objects(spark, base_dir)}/report")


def zip_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ZIP archive of all fetched objects of each ``dt=`` folder, written as a file and read back."""
    ship_package(spark)
    folder = run_dir(spark, "archives")
    objects = read_table(spark, base_dir, "raw_objects").where("content is not null").select(
        F.regexp_extract("path", "(?:^|/)dt=([0-9]{8})/", 1).alias("pack"), "path",
        F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    packs = packing.pack_objects(objects, folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    return files.select(F.regexp_extract("path", r"([^/]*)\.zip$", 1).alias("pack"), F.col("content").alias("archive")) \
        .join(packs, "pack").select(F.col("pack").alias("group_dt"), "archive", "members")
