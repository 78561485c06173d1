"""Streaming forms of tag jobs: the current value per tag kept up to date in update mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.tags import latest_readings
from tickloom.session import run_dir
from tickloom.streaming import runner


READING = "tag string, time timestamp_ntz, value double, quality int"


def tag_latest_stream(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the winning reading per tag from each micro-batch into a versioned table.

    Each batch reduces to one row per tag (``max_by``), is merged with the last finished
    version under the same ordering (a late, older reading never replaces a newer
    one), and is written as the next version; a replayed batch rewrites its own version
    from the same inputs. With the same ``target``, a later call goes on where the last
    one stopped. The result is the newest version.
    """
    out = target or run_dir(spark, "tag_latest_stream")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = latest_readings(runner.read_version(batch.sparkSession, f"{out}/state", READING, batch_id)
                                 .unionByName(latest_readings(batch)))
        runner.batch_sink(f"{out}/state")(merged, batch_id)

    runner.run_available_now(runner.stream_table(spark, base_dir, "tag_readings"), upsert, f"{out}/checkpoint")
    return runner.read_version(spark, f"{out}/state", READING).select("tag", "time", "value", "quality")
