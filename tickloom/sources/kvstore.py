"""Key-value store sinks.

``write_in_batches`` pushes ``(key, value)`` rows to any client with
``set_many(pairs)`` / ``replace_lists(pairs)`` / ``replace_hashes(pairs)`` from the
executors (``foreachPartition``), in bounded batches. Writes are idempotent per
key (set or replace, never append), so a retried task leaves the same content.

``TableKeyValueStore`` is a store kept as a Parquet table in a shared folder:
each write produces a new version = previous content with the written keys
replaced. It serves as the store in tests and for deployments without an
external store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH = 500


def write_in_batches(df: DataFrame, client_factory: Callable[[], object], method: str,
                     key: str, value: str, batch_size: int = DEFAULT_BATCH) -> None:
    """Send ``(key, value)`` pairs to ``client_factory()`` per partition, ``batch_size`` at a time."""
    def send(rows) -> None:
        client = client_factory()
        batch = []
        for r in rows:
            batch.append((r[key], r[value]))
            if len(batch) >= batch_size:
                getattr(client, method)(batch)
                batch = []
        if batch:
            getattr(client, method)(batch)

    df.select(key, value).foreachPartition(send)


class TableKeyValueStore:
    """A key-value store held as versioned Parquet snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version: str | None = None

    def content(self) -> DataFrame | None:
        if self.version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/{self.version}")

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace the rows of the given keys (set semantics); other keys are kept."""
        current = self.content()
        keys = list(keys)
        merged = rows if current is None else current.join(
            rows.select(*keys).distinct(), keys, "left_anti").unionByName(rows)
        version = f"v-{uuid.uuid4().hex[:12]}"
        merged.write.mode("error").parquet(f"{self.path}/{version}")
        self.version = version
        return self.content()

    def replace_by_owner(self, rows: DataFrame, owner: str) -> DataFrame:
        """Replace everything stored under each ``owner`` value (hashes, lists)."""
        return self.upsert(rows, [owner]) if self.version is None else self._replace(rows, owner)

    def _replace(self, rows: DataFrame, owner: str) -> DataFrame:
        current = self.content()
        merged = current.join(rows.select(owner).distinct(), owner, "left_anti").unionByName(rows)
        version = f"v-{uuid.uuid4().hex[:12]}"
        merged.write.mode("error").parquet(f"{self.path}/{version}")
        self.version = version
        return self.content()


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | F.Column],
              values: Sequence[str]) -> DataFrame:
    """Per key, the ``values`` of the row greatest in ``order`` (one pass, map-side partial)."""
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    pick = F.max_by(F.struct(*values), ordering)
    return df.groupBy(*keys).agg(pick.alias("_w")).select(*keys, "_w.*")
