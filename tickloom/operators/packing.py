"""ZIP archives put together from members that separate tasks compressed.

Each object becomes the two pieces that an archive holds of it: the compressed member and
its entry in the directory at the end. Only sizes are added up to find where members
begin; the pieces then stream into the file of their group in order.
"""

from __future__ import annotations

import io
import struct
import uuid
import zipfile
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.sources.tables import stored

FASTER, BETTER = 1, 9
_MEMBER, _ENTRY, _END = 0, 1, 2     # the order of pieces in an archive
_END_SIZE = 22
_WIDE = 0xFFFFFFFF


def _compressed(batches: Iterator[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each object, cut out of an archive of its own."""
    for batch in batches:
        for i in range(batch.num_rows):
            group, path, name, content = (batch.column(c)[i].as_py() for c in range(4))
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED, compresslevel=level) as z:
                z.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED, level)
            data, start = archive.getvalue(), z.start_dir
            yield pa.RecordBatch.from_pydict({
                "pack": [group], "path": [path], "member": [data[:start]], "entry": [data[start:-_END_SIZE]]})


def _placed(entry: bytes, start: int) -> bytes:
    """A directory entry whose member begins at ``start``."""
    if start < _WIDE:
        return entry[:42] + struct.pack("<L", start) + entry[46:]
    name, extra = struct.unpack("<HH", entry[28:32])
    body = 46 + name + extra
    return entry[:30] + struct.pack("<H", extra + 12) + entry[32:42] + struct.pack("<L", _WIDE) + entry[46:body] \
        + struct.pack("<HHQ", 1, 8, start) + entry[body:]


def _directory_end(members: int, size: int, start: int) -> bytes:
    """The last records of an archive, with wide ones if it has many members or is large."""
    wide = b""
    if members >= 0xFFFF or start + size >= _WIDE:
        wide = struct.pack("<4sQHHLLQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, members, members, size, start) \
            + struct.pack("<4sLQL", b"PK\6\7", 0, start + size, 1)
    count = min(members, 0xFFFF)
    return wide + struct.pack("<4s4H2LH", b"PK\5\6", 0, 0, count, count, min(size, _WIDE), min(start, _WIDE), 0)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the pieces of each pack, which follow each other, to a file of its own.

    A file gets its name when it is complete, so a task that runs again does no harm.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    out, part, size, directory, members = None, "", 0, 0, 0
    for batch in batches:
        for i in range(batch.num_rows):
            pack, kind, start, piece = (batch.column(c)[i].as_py() for c in range(4))
            if out is None:
                size = directory = members = 0
                part = f"{root}/.{uuid.uuid4().hex}"
                out = store.open_output_stream(part)
            if kind == _MEMBER:
                size, members = size + len(piece), members + 1
            elif kind == _ENTRY:
                piece = _placed(piece, start)
                directory += len(piece)
            else:
                piece = _directory_end(members, directory, size)
            out.write(piece)
            if kind == _END:
                out.close()
                out, path = None, f"{root}/{pack}.zip"
                if store.get_file_info(path).type == fs.FileType.File:    # of an earlier try of this task
                    store.delete_file(path)
                store.move(part, path)
                yield pa.RecordBatch.from_pydict({"pack": [pack], "members": pa.array([members], pa.int32())})


def pack_objects(objects: DataFrame, folder: str, level: int = FASTER) -> DataFrame:
    """Write one archive ``<pack>.zip`` under a new ``folder`` for each pack of objects.

    ``objects`` has ``pack``, ``path``, ``name`` (that of the member) and ``content``, without nulls;
    members are in the order of ``path``. Returns ``pack, members``.
    """
    pieces = stored(objects.select("pack", "path", "name", "content").mapInArrow(
        partial(_compressed, level=level), "pack string, path string, member binary, entry binary"), "pack-pieces")
    before = Window.partitionBy("pack").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("pack", "path", F.length("member").cast("long").alias("size")) \
        .select("pack", "path", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    none = F.lit(None).cast("long")
    rows = pieces.select("pack", "path", F.lit(_MEMBER).alias("kind"), none.alias("start"), F.col("member").alias("piece")) \
        .union(pieces.join(starts, ["pack", "path"]).select("pack", "path", F.lit(_ENTRY), "start", "entry")) \
        .union(pieces.select("pack").distinct().select("pack", F.lit(""), F.lit(_END), none, F.lit(b"")))
    in_order = rows.repartition("pack").sortWithinPartitions("pack", "kind", "path")
    return stored(in_order.select("pack", "kind", "start", "piece").mapInArrow(
        partial(_write, folder=folder), "pack string, members int"), "packs")
