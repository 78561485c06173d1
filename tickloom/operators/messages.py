"""Message tables: decoding and encoding broker payloads as DataFrame operators.

Messages have the broker row shape ``topic, partition, offset, key, value
(binary), timestamp, headers``. A message is identified by ``(topic, partition,
offset)``; redelivered copies are identical and count once.

JSON is parsed with Spark's Variant functions (``try_parse_json``), CSV with
``split``; both stay in the JVM. Strict decoding rejects a message whole and
keeps it with a reason, so a bad message never stops the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import protowire, temporal
from tickloom.operators.joins import join_keyed
from tickloom.operators.ordered import bucketed_running

MESSAGE_KEY = ["topic", "partition", "offset"]

# Declared fields of a sensor reading: (payload name, output name, kind).
SENSOR_FIELDS = [
    ("hardwareId", "hardware_id", "int"),
    ("ts", "ts", "ts"),
    ("temperature", "temperature", "double"),
    ("humidity", "humidity", "double"),
    ("voltage", "voltage", "double"),
]
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC_TYPES = _INT_TYPES + ("FLOAT", "DOUBLE")

INT_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def distinct_messages(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(MESSAGE_KEY)


def mqtt_filter_regex(topic_filter: str) -> str:
    """Regex equivalent of an MQTT topic filter ('+' one level, final '#' a subtree)."""
    import re

    levels = topic_filter.split("/")
    tail = ""
    if levels[-1] == "#":
        levels = levels[:-1]
        tail = "(/.*)?" if levels else ".*"
    parts = ["[^/]*" if lv == "+" else re.escape(lv) for lv in levels]
    return "^" + "/".join(parts) + tail + "$"


def topic_matches(topic: Column, topic_filter: str) -> Column:
    return topic.rlike(mqtt_filter_regex(topic_filter))


def payload_text(value: Column) -> Column:
    """UTF-8 text of a binary payload, invalid bytes replaced."""
    return F.make_valid_utf8(value.cast("string"))


# ---------------------------------------------------------------- JSON

def parse_json_text(text: Column) -> Column:
    """The one JSON value that ``text`` consists of, else NULL.

    The parser stops after the first value. Inside an object and inside an array,
    whatever follows it is an error.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(alone, F.try_variant_get(
        F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant"))


def _variant_kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _json_field_ok(x: Column, kind: str) -> Column:
    """Absent, JSON null, or a value of the declared kind."""
    sch = _variant_kind(x)
    if kind == "int":
        ok = sch.isin(*_INT_TYPES) & F.try_variant_get(x, "$", "int").isNotNull()
    elif kind == "double":
        ok = sch.isin(*_NUMERIC_TYPES) | sch.startswith("DECIMAL")
    else:
        ok = (sch == "STRING") & temporal.parse_wall_ms(
            F.try_variant_get(x, "$", "string")).isNotNull()
    return x.isNull() | F.is_variant_null(x) | ok


def _json_field_value(x: Column, kind: str) -> Column:
    if kind == "int":
        return F.try_variant_get(x, "$", "int")
    if kind == "double":
        return F.try_variant_get(x, "$", "double")
    return temporal.parse_wall_ms(F.try_variant_get(x, "$", "string"))


def _lenient_value(x: Column, kind: str) -> Column:
    sch = _variant_kind(x)
    if kind == "int":
        return F.when(sch.isin(*_INT_TYPES), F.try_variant_get(x, "$", "int"))
    if kind == "double":
        return F.when(sch.isin(*_NUMERIC_TYPES) | sch.startswith("DECIMAL"),
                      F.try_variant_get(x, "$", "double"))
    return F.when(sch == "STRING", temporal.parse_wall_ms(F.try_variant_get(x, "$", "string")))


def json_elements(v: Column) -> Column:
    """A parsed payload as an array of elements: the array itself, or the lone value."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(v.isNull(), F.lit(None)).when(arr.isNotNull(), arr).otherwise(F.array(v))


def judge_json(messages: DataFrame, fields=SENSOR_FIELDS) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and ``rows`` (decoded elements) per message.

    Reasons: ``empty`` for a zero-length payload, ``malformed`` for text that is
    not JSON, ``schema`` for JSON that breaks the declared fields or types.
    """
    names = [f[0] for f in fields]
    with_v = messages.withColumn("_v", parse_json_text(payload_text(F.col("value"))))
    elems = json_elements(F.col("_v"))

    def elem_ok(e):
        m = F.try_variant_get(e, "$", "map<string,variant>")
        ok = m.isNotNull() & F.forall(F.map_keys(m), lambda k: k.isin(*names))
        for src, _, kind in fields:
            ok = ok & _json_field_ok(m[src], kind)
        return ok

    def elem_row(e):
        m = F.try_variant_get(e, "$", "map<string,variant>")
        return F.struct(*[_json_field_value(m[src], kind).alias(dst) for src, dst, kind in fields])

    judged = with_v.withColumn("_elems", elems)
    reason = (F.when(F.length("value") == 0, "empty")
               .when(F.col("_v").isNull(), "malformed")
               .when(~F.forall("_elems", elem_ok), "schema"))
    return judged.withColumn("reason", reason).withColumn(
        "rows", F.when(F.col("reason").isNull(), F.transform("_elems", elem_row))) \
        .drop("_v", "_elems")


def accepted_json_rows(judged: DataFrame) -> DataFrame:
    rows = judged.where(F.col("reason").isNull()).select(
        *MESSAGE_KEY, F.posexplode("rows").alias("elem", "r"))
    return rows.select(*MESSAGE_KEY, F.col("elem").cast("int").alias("elem"), "r.*")


def lenient_json_objects(messages: DataFrame, fields=SENSOR_FIELDS,
                         extra_text: Sequence[str] = ()) -> DataFrame:
    """Per message: ``parsed`` (one JSON object) and its fields, NULL where absent or mistyped."""
    v = parse_json_text(payload_text(F.col("value")))
    with_v = messages.withColumn("_v", v).withColumn(
        "_m", F.try_variant_get(F.col("_v"), "$", "map<string,variant>"))
    cols = [F.col("_m").isNotNull().alias("parsed")]
    for src, dst, kind in fields:
        cols.append(_lenient_value(F.col("_m")[src], kind).alias(dst))
    for name in extra_text:
        x = F.col("_m")[name]
        cols.append(F.when(_variant_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))
                     .alias(name))
    return with_v.select(*[c for c in messages.columns], *cols)


def lenient_json_elements(messages: DataFrame, fields=SENSOR_FIELDS) -> DataFrame:
    """One row per object of each valid JSON payload (a lone object counts as one)."""
    with_v = messages.withColumn("_v", parse_json_text(payload_text(F.col("value"))))
    exploded = with_v.select(*messages.columns, F.posexplode(json_elements(F.col("_v")))
                             .alias("elem", "_e"))
    m = F.try_variant_get(F.col("_e"), "$", "map<string,variant>")
    return exploded.where(m.isNotNull()).select(
        *messages.columns, F.col("elem").cast("int").alias("elem"),
        *[_lenient_value(m[src], kind).alias(dst) for src, dst, kind in fields])


# ---------------------------------------------------------------- CSV

def _csv_field_ok(x: Column, kind: str) -> Column:
    if kind == "int":
        ok = x.rlike(INT_TEXT) & x.try_cast("int").isNotNull()
    elif kind == "double":
        ok = x.rlike(DOUBLE_TEXT)
    elif kind == "string":
        ok = F.lit(True)
    else:
        ok = temporal.parse_wall_ms(x).isNotNull()
    return (x == "") | ok


def _csv_field_value(x: Column, kind: str) -> Column:
    v = F.when(x != "", x)
    if kind == "int":
        return v.try_cast("int")
    if kind == "double":
        return v.try_cast("double")
    if kind == "string":
        return v
    return temporal.parse_wall_ms(v)


def judge_csv(messages: DataFrame, fields=SENSOR_FIELDS, field_sep: str = ",",
              row_sep: str = ";") -> DataFrame:
    """Add ``reason`` (NULL when accepted) and ``rows`` for multi-row CSV payloads."""
    text = payload_text(F.col("value"))
    rows = F.transform(F.split(text, "\\" + row_sep if row_sep in ".|;" else row_sep, -1),
                       lambda r: F.split(r, field_sep, -1))
    n = len(fields)

    def row_ok(r):
        ok = F.size(r) == n
        for i, (_, _, kind) in enumerate(fields):
            ok = ok & _csv_field_ok(F.try_element_at(r, F.lit(i + 1)), kind)
        return ok

    def row_value(r):
        return F.struct(*[_csv_field_value(r[i], kind).alias(dst)
                          for i, (_, dst, kind) in enumerate(fields)])

    judged = messages.withColumn("_rows", rows)
    reason = F.when(F.length("value") == 0, "empty").when(~F.forall("_rows", row_ok), "parse")
    return judged.withColumn("reason", reason).withColumn(
        "rows", F.when(F.col("reason").isNull(), F.transform("_rows", row_value))).drop("_rows")


def accepted_csv_rows(judged: DataFrame) -> DataFrame:
    rows = judged.where(F.col("reason").isNull()).select(
        *MESSAGE_KEY, F.posexplode("rows").alias("row_no", "r"))
    return rows.select(*MESSAGE_KEY, F.col("row_no").cast("int").alias("row_no"), "r.*")


def csv_line(cols: Sequence[Column], sep: str = ",") -> Column:
    """Join already-formatted text columns; NULL becomes an empty field."""
    return F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols])


def fixed_decimals(x: Column, digits: int = 3) -> Column:
    """Text of a double with ``digits`` decimals, rounded half-even (like ``0.000``)."""
    return F.bround(x, digits).cast(f"decimal(38,{digits})").cast("string")


# ---------------------------------------------------------------- protobuf

def judge_proto(messages: DataFrame) -> DataFrame:
    """Add the decoded ``Reading`` struct ``pb`` and ``reason`` (NULL when accepted)."""
    decoded = messages.withColumn("pb", protowire.decode_reading_column(F.col("value")))
    return decoded.withColumn("reason", F.when(~F.col("pb.ok"), F.col("pb.error")))


def _zero_null(c: Column) -> Column:
    return F.when(c != 0, c)


def proto_scalar_columns() -> list[Column]:
    return [
        _zero_null(F.col("pb.hardware_id")).alias("hardware_id"),
        temporal.micros_to_ntz(_zero_null(F.col("pb.ts_ms")) * F.lit(1000)).alias("ts"),
        _zero_null(F.col("pb.temperature")).alias("temperature"),
        _zero_null(F.col("pb.humidity")).alias("humidity"),
        _zero_null(F.col("pb.voltage")).alias("voltage"),
    ]


def proto_sample_rows(judged: DataFrame) -> DataFrame:
    """One row per sample of each accepted message; no samples gives one NULL-sample row."""
    ok = judged.where(F.col("reason").isNull())
    samples = F.arrays_zip(F.col("pb.channels").alias("channel"),
                           F.col("pb.values").alias("value"))
    rows = ok.select(*MESSAGE_KEY, *proto_scalar_columns(),
                     F.posexplode_outer(samples).alias("sample_no", "s"))
    return rows.select(*MESSAGE_KEY, F.col("sample_no").cast("int").alias("sample_no"),
                       "hardware_id", "ts", "temperature", "humidity", "voltage",
                       _zero_null(F.col("s.channel")).alias("channel"),
                       _zero_null(F.col("s.value")).alias("sample_value"))


def proto_array_rows(judged: DataFrame) -> DataFrame:
    ok = judged.where(F.col("reason").isNull())
    return ok.select(*MESSAGE_KEY, *proto_scalar_columns(),
                     F.col("pb.channels").alias("channels"), F.col("pb.values").alias("values"))


# ---------------------------------------------------------------- byte-stream capture

def _header(name: str) -> Column:
    hit = F.filter(F.coalesce(F.col("headers"), F.array()), lambda h: h["key"] == name)
    return F.try_element_at(hit, F.lit(1))["value"]


def reassemble_lines(chunks: DataFrame) -> DataFrame:
    """Captured chunks -> newline-terminated lines per connection.

    A stream is ``(topic, key)`` ordered by ``(partition, offset)``; a chunk whose
    ``is_head`` header is ``1`` opens a connection. Without concatenating whole
    connections, each chunk is cut at its newlines and every piece is labelled
    with the line it belongs to (the running newline count before it); pieces
    are then grouped per line, so the largest group is one line.
    """
    latin = F.decode(F.col("value"), "ISO-8859-1")
    c = chunks.withColumn("_head", (F.coalesce(_header("is_head"), F.lit("0")) == "1").cast("int")) \
              .withColumn("_text", latin) \
              .withColumn("_nl", F.size(F.split(F.col("_text"), "\n", -1)) - 1)
    bucket = F.col("partition").cast("bigint") * F.lit(1 << 40) + \
        F.call_function("div", F.col("offset"), F.lit(1 << 16))
    order = [F.col("partition"), F.col("offset")]
    c = bucketed_running(c, ["topic", "key"], bucket, order, sums=["_head"], index_name="_chunk_no")
    c = c.withColumnRenamed("_head_running", "conn_no")
    c = bucketed_running(c, ["topic", "key", "conn_no"], bucket, order, sums=["_nl"],
                         index_name="_chunk_in_conn")
    c = c.withColumn("_nl_before", F.col("_nl_running") - F.col("_nl"))
    pieces = c.select("topic", "key", "conn_no", "partition", "offset", "_nl_before",
                      F.posexplode(F.split(F.col("_text"), "\n", -1)).alias("_i", "_piece"))
    pieces = pieces.withColumn("line_no", F.col("_nl_before") + F.col("_i"))
    totals = c.groupBy("topic", "key", "conn_no").agg(F.sum("_nl").alias("_lines"))
    lines = pieces.groupBy("topic", "key", "conn_no", "line_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(
            F.struct("partition", "offset", "_i", "_piece"))), lambda s: s["_piece"]), "")
         .alias("_latin"))
    lines = join_keyed(lines, totals, ["topic", "key", "conn_no"]).where(F.col("line_no") < F.col("_lines"))
    text = F.make_valid_utf8(F.encode(F.col("_latin"), "ISO-8859-1").cast("string"))
    return lines.select("topic", "key", F.col("conn_no").cast("int").alias("conn_no"),
                        F.col("line_no").cast("int").alias("line_no"), text.alias("line"))


CAPTURE_FIELDS = [("hardwareId", "hardware_id", "int"), ("ts", "ts", "ts"),
                  ("temperature", "temperature", "double")]


def parse_capture_lines(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ",", -1)
    ok = F.size(parts) == len(CAPTURE_FIELDS)
    for i, (_, _, kind) in enumerate(CAPTURE_FIELDS):
        x = F.try_element_at(parts, F.lit(i + 1))
        ok = ok & (x != "") & _csv_field_ok(x, kind)
    cols = [F.when(ok, _csv_field_value(F.try_element_at(parts, F.lit(i + 1)), kind)).alias(dst)
            for i, (_, dst, kind) in enumerate(CAPTURE_FIELDS)]
    return lines.select("*", *cols)


# ---------------------------------------------------------------- offsets and routing

def offset_positions(messages: DataFrame, committed_after) -> DataFrame:
    """Low, high, committed offset and lag per topic partition.

    The committed position is the smallest offset whose timestamp is after
    ``committed_after``; a partition without one has committed its high mark.
    """
    after = F.col("timestamp") > F.lit(committed_after).cast("timestamp_ntz")
    agg = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("low"), (F.max("offset") + 1).alias("high"),
        F.min(F.when(after, F.col("offset"))).alias("_first_after"))
    committed = F.coalesce(F.col("_first_after"), F.col("high"))
    return agg.select("topic", "partition", "low", "high", committed.alias("committed"),
                      (F.col("high") - committed).alias("lag"))


def read_assigned(messages: DataFrame, assignment: DataFrame) -> DataFrame:
    """Messages of assigned ``(topic, partition)`` at or after ``start_offset``, once each."""
    j = messages.join(F.broadcast(assignment), ["topic", "partition"])
    return j.where(F.col("offset") >= F.col("start_offset")).dropDuplicates(MESSAGE_KEY) \
            .select(*MESSAGE_KEY, "key", "value", "timestamp")


def route_topics(messages: DataFrame, subscriptions: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per message and subscription whose MQTT filter matches its topic."""
    hits = F.array_compact(F.array(*[F.when(topic_matches(F.col("topic"), flt), F.lit(sub))
                                     for sub, flt in subscriptions]))
    return messages.select(F.explode(hits).alias("sub_id"), *MESSAGE_KEY)


def ingest_status(judged: DataFrame) -> DataFrame:
    """Per topic: first/last message time, processed, failed and the last failure."""
    failed = F.col("reason").isNotNull()
    last = F.max_by(F.when(failed, F.struct("partition", "offset")),
                    F.when(failed, F.struct("timestamp", "partition", "offset")))
    agg = judged.groupBy("topic").agg(
        F.min("timestamp").alias("first_msg_time"), F.max("timestamp").alias("last_msg_time"),
        F.count_if(~failed).alias("processed"), F.count_if(failed).alias("failed"),
        last.alias("_last"))
    return agg.select("topic", "first_msg_time", "last_msg_time", "processed", "failed",
                      F.col("_last.partition").alias("last_failed_partition"),
                      F.col("_last.offset").alias("last_failed_offset"))


def batch_rows(rows: DataFrame, topic: Column, order: Sequence[Column], bucket: Column,
               line: Column, size: int, row_sep: str = ";") -> DataFrame:
    """Pack rows into messages of at most ``size`` rows per topic, in order."""
    data = rows.withColumn("topic", topic).withColumn("_line", line)
    numbered = bucketed_running(data, ["topic"], bucket, order, index_name="_rn")
    numbered = numbered.withColumn("batch", F.call_function("div", F.col("_rn") - 1, F.lit(size)))
    return numbered, F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", "_line"))), lambda s: s["_line"]),
        row_sep)
