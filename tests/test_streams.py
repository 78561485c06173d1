"""Streams get the same result in one run and in runs with restarts, in any order of files."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import as_multiset
from tickloom.plans import messages
from tickloom.session import run_dir
from tickloom.sources.tables import read_table
from tickloom.streaming import devices, tags


@pytest.mark.parametrize("newest_first", [True, False])
@pytest.mark.parametrize("job, table, time", [
    (messages.sensor_json_ingest, "broker_messages", "timestamp"),
    (messages.sensor_csv_ingest, "broker_messages", "timestamp"),
    (messages.sensor_proto_ingest, "broker_messages", "timestamp"),
    (tags.tag_latest_stream, "tag_readings", "time"),
    (devices.device_outages, "broker_messages", "timestamp")
    ])
def test_restart_loses_and_repeats_nothing(spark, small_dir, tmp_path, job, table, time, newest_first):
    rows = pq.read_table(os.path.join(small_dir, f"{table}.parquet"))
    middle = sorted(rows[time].to_pylist())[rows.num_rows // 2]
    later = pc.greater(rows[time], middle)
    halves = [rows.filter(later), rows.filter(pc.invert(later))]
    target = run_dir(spark, "test-stream")
    for name, part in zip(("", "-2"), halves if newest_first else halves[::-1]):
        pq.write_table(part, tmp_path / f"{table}{name}.parquet")
        found = job(spark, str(tmp_path), target)
    assert as_multiset(found.collect()) == as_multiset(job(spark, small_dir).collect())
    assert as_multiset(job(spark, str(tmp_path), target).collect()) == as_multiset(found.collect())


def _in_a_folder(base_dir, tmp_path, table):
    """A dataset folder whose table is a folder of two files."""
    rows = pq.read_table(os.path.join(base_dir, f"{table}.parquet"))
    folder, half = tmp_path / f"{table}.parquet", rows.num_rows // 2
    folder.mkdir()
    for i, part in enumerate((rows[:half], rows[half:])):
        pq.write_table(part, folder / f"part-{i}.parquet")
    return str(tmp_path)
