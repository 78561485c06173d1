"""Packed objects come back as they were when the archives are expanded."""

import io
import random
import struct
import zipfile

from pyspark.sql import functions as F

from tickloom.operators.archives import expand_objects
from tickloom.operators.packing import BETTER, _directory_end, _placed, pack_objects
from tickloom.plans import objects
from tickloom.session import run_dir, ship_package
from tickloom.sources.tables import read_table


def test_expanding_gives_the_objects_back(spark, small_dir):
    packs = objects.zip_pack(spark, small_dir).collect()
    given = read_table(spark, small_dir, "raw_objects").where("content is not null").collect()
    assert sum(p.members for p in packs) == len(given) > 0
    for pack in packs:
        with zipfile.ZipFile(io.BytesIO(pack.archive)) as archive:
            assert archive.testzip() is None and len(archive.namelist()) == pack.members
            expected = sorted((r.path, bytes(r.content)) for r in given if f"dt={pack.group_dt}/" in r.path)
            assert [(n, archive.read(n)) for n in archive.namelist()] == [(p.rsplit("/", 1)[1], c) for p, c in expected]


def test_odd_names_and_contents(spark):
    """Names and contents made up for the test."""
    ship_package(spark)
    rng = random.Random(1)
    rows = [("p", f"{i:03}", f"\u8bfb {i}.bin", rng.randbytes(rng.choice([0, 1, 5000]))) for i in range(40)] + [("q q", "", "one", b"")]
    folder = run_dir(spark, "test-pack")
    packed = pack_objects(spark.createDataFrame(rows, "pack string, path string, name string, content binary").repartition(4), folder, BETTER)
    assert {tuple(r) for r in packed.collect()} == {("p", 40), ("q q", 1)}
    found = expand_objects(spark.read.format("binaryFile").load(folder).select(F.col("path"), "content")).collect()
    assert sorted((r.member, bytes(r.content)) for r in found) == sorted((r[2], r[3]) for r in rows)


def test_large_archives_have_wide_records():
    single = io.BytesIO()
    with zipfile.ZipFile(single, "w") as archive:
        archive.writestr("a", b"x")
    entry = _placed(single.getvalue()[archive.start_dir:-22], 5 << 30)
    info = zipfile.ZipFile(_Sparse(5 << 30, entry + _directory_end(1, len(entry), 5 << 30))).infolist()
    assert [(i.filename, i.header_offset) for i in info] == [("a", 5 << 30)]
    assert struct.unpack("<H", _directory_end(70000, 1, 1)[-12:-10]) == (0xFFFF,)


class _Sparse(io.RawIOBase):
    """A file of ``start`` empty bytes before its content."""

    def __init__(self, start, tail):
        self._start, self._tail, self._at = start, tail, 0

    def seekable(self):
        return True

    def readable(self):
        return True

    def tell(self):
        return self._at

    def seek(self, offset, whence=0):
        self._at = (0, self._at, self._start + len(self._tail))[whence] + offset
        return self._at

    def read(self, n=-1):
        at = self._at - self._start
        data = self._tail[at:] if n < 0 else self._tail[at:at + n]
        self._at += len(data)
        return data
