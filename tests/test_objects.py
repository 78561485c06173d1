"""Bulk load of stored objects: each object loads wholly or not at all."""

import gzip
import io
import zipfile

import pytest

from tickloom.plans import devices, objects

HEAD = "hardwareId,ts,temperature,humidity,voltage,flags\n"
ROW = "7,2026-03-02 00:00:00.000,1.5,,3,hot|ok\n"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Objects made up for the test; some are damaged on purpose."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("a.csv", HEAD + ROW)
        z.writestr("\u8bfb.csv", HEAD + ROW + ROW)
    rows = {
        "x/good.csv": (HEAD + ROW + "8,,,,,\n").encode(), "x/bad.csv": (HEAD + ROW + "8;9\n").encode(),
        "x/head.csv": HEAD.encode(), "x/empty.csv": b"", "x/none.csv": None,
        "x/good.csv.gz": gzip.compress((HEAD + ROW).encode()),
        "x/cut.csv.gz": gzip.compress((HEAD + ROW * 50).encode())[:-12],
        "x/good.zip": archive.getvalue(), "x/cut.zip": archive.getvalue()[:40]}
    base = str(tmp_path_factory.mktemp("objects"))
    spark.createDataFrame(list(rows.items()), "path string, content binary").write.parquet(f"{base}/raw_objects.parquet")
    return base


def test_report_tells_why_objects_fail(spark, folder):
    found = {r.path[2:]: (r.error_code, r.rows_loaded) for r in objects.object_load_report(spark, folder).collect()}
    assert found == {"good.csv": (0, 2), "bad.csv": (2, 0), "head.csv": (0, 0), "empty.csv": (0, 0), "none.csv": (3, 0),
                     "good.csv.gz": (0, 1), "cut.csv.gz": (4, 0), "good.zip": (0, 3), "cut.zip": (4, 0)}


def test_rows_are_typed_and_numbered(spark, folder):
    rows = objects.object_bulk_load(spark, folder).collect()
    assert len(rows) == 6
    first, second = sorted((r for r in rows if r.path == "x/good.csv"), key=lambda r: r.line_no)
    assert (first.line_no, first.hardware_id, first.humidity, first.flags) == (1, 7, None, ["hot", "ok"])
    assert (second.line_no, second.ts, second.flags) == (2, None, [])


def test_members_keep_names_and_bytes(spark, folder):
    found = {(r.path, r.member): (r.size, r.content, r.error) for r in objects.zip_expand(spark, folder).collect()}
    assert found["x/cut.zip", None] == (None, None, True)
    assert found["x/good.zip", "\u8bfb.csv"][1] == (HEAD + ROW + ROW).encode()


def test_greatest_reading_wins(spark):
    kinds = "hardware_id int, ts timestamp_ntz, temperature double, humidity double, voltage double"
    at = "timestamp_ntz'2026-03-02 00:00:00'"
    a = spark.sql(f"select 1 hardware_id, {at} ts, null temperature, 9D humidity, 9D voltage").to(spark.createDataFrame([], kinds).schema)
    b = spark.sql(f"select 1 hardware_id, {at} ts, 2D temperature, 1D humidity, 1D voltage")
    row, = devices.unify_readings({"json": a, "csv": b}).collect()
    assert (row.temperature, row.source, row.n_sources) == (2.0, "csv", 2)
