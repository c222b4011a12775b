"""Spark session helpers for local runs and for jobs that cut lineage."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "waybill") -> SparkSession:
    """A local session sized like one executor, with adaptive execution on.

    A checkpoint folder is only invented when the session has none configured;
    on a cluster ``spark.checkpoint.dir`` names the shared folder instead.
    """
    # Python workers of a local session import this package from the same place.
    parent = os.path.dirname(PACKAGE_DIR)
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([parent, *paths])
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="waybill-warehouse-"))
    )
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    sc.setLogLevel("ERROR")
    if sc.getCheckpointDir() is None and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-ckpt-"))
    return spark


def recommended_conf(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of input
    (at least two waves of tasks) and adaptive execution coalesces or splits
    them from runtime sizes; skewed join partitions are split; scans read
    256 MB splits; streaming state lives in RocksDB so large key sets spill to disk.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; required for lineage cuts."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(folder)
    return folder


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas functions run there).

    Equivalent to passing the package with ``--py-files``; needed only when the
    cluster's Python environment does not already have it installed. Ships once
    per application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    folder = tempfile.mkdtemp(prefix="waybill-pkg-")
    archive = os.path.join(folder, "waybill.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(PACKAGE_DIR):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(PACKAGE_DIR)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
