import datetime as dt
import os

from tickloom.operators.devices import device_statuses, outages
from tickloom.operators.messages import judge_json
from tickloom.plans.messages import capture_ingest


def test_text_after_a_json_value_is_malformed(spark):
    # Made-up payloads, some deliberately broken.
    payloads = {'{"hardwareId": 1}': None, '[{"hardwareId": 1}, {}]': None, '{"hardwareId": 1} x': "malformed",
                '{"hardwareId": 1}, {}': "malformed", "{}],[{}": "malformed", "": "empty", "{": "malformed", "3": "schema"}
    rows = [("t", 0, i, p.encode()) for i, p in enumerate(payloads)]
    judged = judge_json(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary"))
    assert {r.value.decode(): r.reason for r in judged.collect()} == payloads


def test_streams_without_a_key_keep_their_lines(spark, data_root):
    lines = capture_ingest(spark, os.path.join(data_root, "odd"))
    assert lines.count() == 309 and lines.where("key is null").count() > 0


def test_an_outage_lasts_from_the_first_down_to_the_next_up(spark):
    # Made-up status messages of one device, in no order; one is invalid UTF-8 and one is sent twice.
    sent = [(5, b"online"), (1, b"offline  low battery "), (2, b"offline"), (3, b"ONLINE"), (4, b"offline \xff"),
            (6, b"online"), (7, b"offline"), (7, b"offline")]
    start = dt.datetime(2026, 3, 1)
    rows = [("fleet/a/status/dev1", 0, i, v, start + dt.timedelta(minutes=i)) for i, v in sent]
    messages = spark.createDataFrame(
        rows, "topic string, partition int, offset long, value binary, timestamp timestamp_ntz")
    found = outages(device_statuses(messages)).orderBy("offset").collect()
    assert [(r.offset, r.ended and r.ended.minute, r.reason) for r in found] == [(1, 5, "low battery"), (7, None, None)]
