"""Message jobs over the ``broker_messages`` and ``tag_readings`` tables.

The ingest jobs read the broker log as a stream, leave out messages that are stored
already, split each micro-batch into accepted rows and a quarantine, and write both
with replay-safe sinks under a checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import temporal
from tickloom.operators import messages as mg
from tickloom.operators.ranges import merge_ranges, number_ranges, outside_ranges
from tickloom.session import run_dir, ship_package
from tickloom.sources.tables import read_table
from tickloom.streaming import runner

JSON_TOPICS = "fleet/+/json"
CSV_TOPICS = "fleet/+/csv"
PROTO_TOPICS = "fleet/+/proto"
STATUS_TOPICS = "fleet/+/status/+"
CAPTURE_PREFIX = "capture/"
# Consumer-group position used for lag: first offset after this log time.
COMMITTED_AFTER = dt.datetime(2026, 3, 5, 0, 0, 0)
ASSIGNED_TOPICS = ("fleet/site1/json", "fleet/site2/csv")
ASSIGNED_START = 5
SUBSCRIPTIONS = [("s1", "fleet/#"), ("s2", "fleet/+/json"), ("s3", "fleet/site3/#"),
                 ("s4", "+/+/status/+"), ("s5", "capture/gw1"), ("s6", "#")]
BATCH_SIZE = 100
PUBLISH_SCHEMA = [("tag", "string"), ("time", "timestamp"), ("value", "double"),
                  ("quality", "int")]


# Reference SQL (DuckDB) over the broker_messages table.
OFFSET_LAG_SQL = """
SELECT topic, "partition", min("offset") AS low, max("offset") + 1 AS high,
       coalesce(min("offset") FILTER (WHERE "timestamp" > TIMESTAMP '2026-03-05 00:00:00'),
                max("offset") + 1) AS committed,
       max("offset") + 1 - coalesce(min("offset") FILTER (
           WHERE "timestamp" > TIMESTAMP '2026-03-05 00:00:00'), max("offset") + 1) AS lag
FROM broker_messages GROUP BY topic, "partition"
"""

OFFSET_RANGE_READ_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
FROM broker_messages
WHERE topic IN ('fleet/site1/json', 'fleet/site2/csv') AND "offset" >= 5
"""


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "broker_messages")


def _on(df: DataFrame, topic_filter: str) -> DataFrame:
    return df.where(mg.topic_matches(F.col("topic"), topic_filter))


def _ingest(spark: SparkSession, base_dir: str, label: str, topic_filter: str,
            judge, accepted, target: str | None) -> DataFrame:
    """Stream new messages into ``target/rows`` and ``target/quarantine``.

    A message counts once however late it comes or comes again: the offsets taken in so
    far are kept as ranges in ``target/seen``, and each batch leaves those out. With the same ``target``, a later call goes on
    where the last one stopped. Without one, a new folder is filled.
    """
    out = target or run_dir(spark, label)
    bad_columns = [*mg.MESSAGE_KEY, "value", "reason"]
    judged_log = judge(_on(_messages(spark, base_dir), topic_filter))
    sinks = {f"{out}/rows": accepted(judged_log).schema,
             f"{out}/quarantine": judged_log.select(bad_columns).schema}
    *log, offset = mg.MESSAGE_KEY
    range_schema = number_ranges(judged_log, log, offset).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = runner.read_version(batch.sparkSession, f"{out}/seen", range_schema, batch_id)
        judged = judge(outside_ranges(batch.dropDuplicates(mg.MESSAGE_KEY), seen, log, offset)).persist()
        rows, bad = accepted(judged), judged.where(F.col("reason").isNotNull()).select(bad_columns)
        for path, part in zip(sinks, (rows, bad), strict=True):
            runner.batch_sink(path)(part, batch_id)
        judged.unpersist()
        taken = seen.unionByName(number_ranges(batch, log, offset))
        runner.batch_sink(f"{out}/seen")(merge_ranges(taken, [*log, "block"]), batch_id)

    stream = _on(runner.stream_table(spark, base_dir, "broker_messages"), topic_filter)
    runner.run_available_now(stream, handle, f"{out}/checkpoint")
    return runner.read_sink(spark, f"{out}/rows", sinks[f"{out}/rows"])


def sensor_json_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, base_dir, "sensor_json", JSON_TOPICS, mg.judge_json,
                   mg.accepted_json_rows, target)


def sensor_csv_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, base_dir, "sensor_csv", CSV_TOPICS, mg.judge_csv,
                   mg.accepted_csv_rows, target)


def sensor_proto_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    ship_package(spark)
    return _ingest(spark, base_dir, "sensor_proto", PROTO_TOPICS, mg.judge_proto,
                   mg.proto_sample_rows, target)


def protobuf_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    msgs = mg.distinct_messages(_on(_messages(spark, base_dir), PROTO_TOPICS))
    return mg.proto_array_rows(mg.judge_proto(msgs))


def message_dead_letter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write rejected JSON messages to their own sink; return that sink."""
    out = run_dir(spark, "dead_letter")
    msgs = mg.distinct_messages(_on(_messages(spark, base_dir), JSON_TOPICS))
    judged = mg.judge_json(msgs)
    judged.where(F.col("reason").isNotNull()).select(*mg.MESSAGE_KEY, "value", "reason") \
        .write.mode("error").parquet(f"{out}/dead_letter")
    return spark.read.parquet(f"{out}/dead_letter")


def ingest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = mg.distinct_messages(_messages(spark, base_dir))
    json_judged = mg.judge_json(_on(msgs, JSON_TOPICS)).select(
        "topic", "partition", "offset", "timestamp", "reason")
    csv_judged = mg.judge_csv(_on(msgs, CSV_TOPICS)).select(
        "topic", "partition", "offset", "timestamp", "reason")
    return mg.ingest_status(json_judged.unionByName(csv_judged))


def capture_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = mg.distinct_messages(_messages(spark, base_dir).where(
        F.col("topic").startswith(CAPTURE_PREFIX)))
    return mg.parse_capture_lines(mg.reassemble_lines(msgs))


def offset_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.offset_positions(_messages(spark, base_dir), COMMITTED_AFTER)


def offset_range_read(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = _messages(spark, base_dir)
    assignment = msgs.where(F.col("topic").isin(*ASSIGNED_TOPICS)) \
        .select("topic", "partition").distinct() \
        .withColumn("start_offset", F.lit(ASSIGNED_START).cast("bigint"))
    return mg.read_assigned(msgs, assignment)


def topic_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.route_topics(mg.distinct_messages(_messages(spark, base_dir)), SUBSCRIPTIONS)


def _same_type(actual, declared: str) -> bool:
    name = actual.simpleString()
    return name == declared or (declared == "timestamp" and name == "timestamp_ntz")


def check_schema(df: DataFrame, declared) -> None:
    """Raise before anything is sent when names or types differ from ``declared``."""
    fields = [(f.name, f.dataType) for f in df.schema.fields]
    if len(fields) != len(declared) or any(
            n != dn or not _same_type(t, dt_) for (n, t), (dn, dt_) in zip(fields, declared)):
        raise ValueError(f"schema mismatch: {df.schema.simpleString()} vs {declared}")


def stream_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the schema, then write keyed JSON messages to a topic sink."""
    readings = read_table(spark, base_dir, "tag_readings")
    check_schema(readings, PUBLISH_SCHEMA)
    value = F.to_json(F.struct("tag", temporal.format_wall_ms(F.col("time")).alias("time"),
                               "value", "quality"), {"ignoreNullFields": "false"})
    out = run_dir(spark, "publish")
    msgs = readings.select(F.concat(F.lit("plant/"), F.regexp_replace("tag", r"\.", "/")).alias("topic"),
                           F.col("tag").alias("key"), value.alias("value"))
    msgs.write.mode("error").parquet(f"{out}/topic")
    return spark.read.parquet(f"{out}/topic")


def json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "tag_readings")
    obj = F.struct("tag", F.date_format("time", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("time"),
                   "value", "quality")
    return readings.select("tag", "time", "value", "quality",
                           F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def csv_line_of_reading() -> F.Column:
    return mg.csv_line([F.col("tag"), F.date_format("time", "yyyy.MM.dd HH:mm:ss.SSS"),
                        mg.fixed_decimals(F.col("value"), 3), F.col("quality").cast("string")])


def csv_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "tag_readings")
    return readings.select("tag", "time", "value", "quality", csv_line_of_reading().alias("line"))


def message_batching(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "tag_readings")
    order = [F.col("time"), F.col("quality"), F.col("value").asc_nulls_first()]
    bucket = F.date_trunc("hour", F.col("time"))
    numbered, payload = mg.batch_rows(readings, F.col("tag"), order, bucket,
                                      csv_line_of_reading(), BATCH_SIZE)
    return numbered.groupBy("topic", "batch").agg(
        F.count(F.lit(1)).cast("int").alias("rows"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"), payload.alias("payload"))


def decode_envelopes(wrapped: DataFrame) -> DataFrame:
    """``{"meta": {...}, "body": ...}`` envelopes to flat ``meta_*`` / ``body_*`` columns."""
    v = mg.parse_json_text(F.col("envelope"))
    parsed = wrapped.select("partition", v.alias("_v")).where(F.col("_v").isNotNull())
    rows = parsed.select(
        "partition",
        F.try_variant_get("_v", "$.meta.topic", "string").alias("meta_topic"),
        F.try_variant_get("_v", "$.meta.offset", "bigint").alias("meta_offset"),
        F.posexplode(mg.json_elements(F.try_variant_get("_v", "$.body", "variant")))
        .alias("elem", "_e"))
    m = F.try_variant_get(F.col("_e"), "$", "map<string,variant>")
    fields = [("hardwareId", "int"), ("ts", "ts"), ("temperature", "double")]
    return rows.where(m.isNotNull()).select(
        "meta_topic", "meta_offset", "partition", F.col("elem").cast("int").alias("elem"),
        *[mg._lenient_value(m[f], k).alias(f"body_{f}") for f, k in fields])


def document_load(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = mg.distinct_messages(_on(_messages(spark, base_dir), JSON_TOPICS))
    docs = mg.lenient_json_objects(msgs.select(*mg.MESSAGE_KEY, "value"), extra_text=["fw"])
    return docs.drop("value")


def document_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = mg.distinct_messages(_on(_messages(spark, base_dir), JSON_TOPICS))
    objs = mg.lenient_json_elements(msgs.select(*mg.MESSAGE_KEY, "value"))
    kept = objs.where(F.col("hardware_id").isNotNull() & F.col("ts").isNotNull()
                      & (F.col("temperature") >= 30))
    return kept.groupBy("hardware_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("avg_temp"),
        F.max("voltage").alias("max_voltage"))
