"""Texts and members inside stored objects: plain, gzip and ZIP."""

from __future__ import annotations

import gzip
import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import messages as mg

OK, PARSE, FETCH, UNPACK = 0, 2, 3, 4
ERROR_TEXT = {PARSE: "a line does not parse", FETCH: "no content", UNPACK: "does not decompress"}
# Member names of archives that do not say that they are UTF-8.
NAME_ENCODING = "gbk"
_UTF8_FLAG = 0x800
_UNPACK_ERRORS = (OSError, EOFError, zlib.error, zipfile.BadZipFile, RuntimeError, NotImplementedError)
ROW_FIELDS = [*mg.SENSOR_FIELDS, ("flags", "flags", "string")]
LOADED_SCHEMA = ("path string, member string, line_no int, hardware_id int, ts timestamp_ntz, temperature double, "
                 "humidity double, voltage double, flags array<string>")

_MEMBERS = pa.schema([("path", pa.string()), ("member", pa.string()), ("size", pa.int64()),
                      ("content", pa.binary()), ("error", pa.bool_())])


def _zip_members(content: bytes) -> Iterator[tuple]:
    """``member, size, content, error`` of each file of an archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except _UNPACK_ERRORS:
        yield None, None, None, True
        return
    for info in archive.infolist():
        name = info.filename
        if not info.flag_bits & _UTF8_FLAG:
            name = name.encode("cp437").decode(NAME_ENCODING, "replace")
        try:
            yield name, info.file_size, archive.read(info), False
        except _UNPACK_ERRORS:
            yield name, info.file_size, None, True


def _unpacked(path: str, content: bytes) -> Iterator[tuple]:
    if path.endswith(".zip"):
        yield from _zip_members(content)
    elif path.endswith(".gz"):
        try:
            text = gzip.decompress(content)
            yield None, len(text), text, False
        except _UNPACK_ERRORS:
            yield None, None, None, True
    else:
        yield None, len(content), content, False


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            for found in _unpacked(path.as_py(), content.as_py()):
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_MEMBERS.names, (path.as_py(), *found), strict=True))], _MEMBERS)


def expand_objects(objects: DataFrame) -> DataFrame:
    """``path, member, size, content, error``: one row per ZIP member or other object.

    ``objects(path, content)`` without null contents. What cannot be unpacked gives a row
    with null content and ``error`` true; an archive that does not open has no member name.
    """
    return objects.select("path", "content").mapInArrow(
        _members, "path string, member string, size long, content binary, error boolean")


def judge_objects(objects: DataFrame) -> DataFrame:
    """``path, member, code, rows``: the parsed CSV texts of each object, with an error code.

    The first line of a text is its header. Null contents are failed fetches; empty ones load nothing.
    """
    missing = objects.where("content is null").select(
        "path", F.lit(None).cast("string").alias("member"), F.lit(FETCH).alias("code"))
    texts = expand_objects(objects.where("length(content) > 0"))
    text = mg.payload_text(F.col("content"))
    lines = F.regexp_replace(F.regexp_extract(text, r"(?s)^[^\n]*\n(.*)$", 1), r"\n\z", "")
    judged = mg.judge_csv(texts.withColumn("value", lines.cast("binary")), ROW_FIELDS, row_sep="\n")
    code = F.when(F.col("error"), UNPACK).when(F.col("reason") == "parse", PARSE).otherwise(OK)
    return judged.select("path", "member", code.alias("code"), F.when(code == OK, F.col("rows")).alias("rows")) \
        .unionByName(missing, allowMissingColumns=True)


def load_report(objects: DataFrame, judged: DataFrame) -> DataFrame:
    """Error code and number of loaded rows of every object; one bad text fails its object."""
    found = judged.groupBy("path").agg(
        F.max("code").alias("code"), F.sum(F.coalesce(F.size("rows"), F.lit(0))).alias("n"))
    code = F.coalesce("code", F.lit(OK))
    info = F.coalesce(*[F.when(code == k, text) for k, text in ERROR_TEXT.items()], F.lit(""))
    return objects.select("path").join(found, "path", "left").select(
        "path", code.alias("error_code"),
        F.when(code == OK, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("rows_loaded"),
        info.alias("error_info"))


def loaded_rows(judged: DataFrame, report: DataFrame) -> DataFrame:
    """Typed rows of the objects that loaded as a whole."""
    whole = report.where(F.col("error_code") == OK).select("path")
    rows = judged.join(whole, "path", "left_semi").select("path", "member", F.posexplode("rows").alias("at", "r"))
    flags = F.when(F.col("r.flags").isNull(), F.array().cast("array<string>")).otherwise(F.split("r.flags", r"\|"))
    return rows.select("path", "member", (F.col("at") + 1).cast("int").alias("line_no"), "r.hardware_id",
                       "r.ts", "r.temperature", "r.humidity", "r.voltage", flags.alias("flags"))
