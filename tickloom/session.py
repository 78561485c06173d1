"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tickloom") -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time zone (wall-clock ``timestamp_ntz`` arithmetic stays exact),
    AQE on (runtime coalescing and skew splitting), Arrow for pandas transfer,
    UI off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only when the session has none (a local
    run) is a fresh local folder made and set as the session's checkpoint folder.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = tempfile.mkdtemp(prefix="tickloom-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique, not yet existing folder under the shared folder for one run.

    Writers create it; nothing else is ever written to it, so a job only removes
    or overwrites what it made itself.
    """
    base = shared_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``).

    Jobs that run pandas UDFs call this once per application; when the package is
    already installed on the executors it costs one small file.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tickloom-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "tickloom"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tickloom")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
