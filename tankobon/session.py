"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tankobon",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time zone (documents carry UTC or zoneless times), AQE with
    partition coalescing and skew-join splitting (chapter and statistics data
    are heavily skewed toward a few titles), Arrow for the page parsers,
    streaming state on disk rather than in memory, and no web UI.  ``shuffle_partitions`` defaults to 8 for a local master and is
    left to the cluster's configuration otherwise (AQE coalesces small
    shuffles either way).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions is None and master and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; without it
    this raises, since a folder on one machine's disk would be invisible to
    the executors.  In a local session an unset value means a fresh private
    folder, registered as the context's checkpoint folder.
    """
    conf = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None) or \
        spark.conf.get(CHECKPOINT_KEY, None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_KEY} is not set: jobs on a cluster need a shared folder for their tables")
    folder = tempfile.mkdtemp(prefix="tankobon-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the checkpoint root; Spark's writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def land(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the checkpoint root and read it back.

    Cuts the lineage and keeps the rows through the loss of executors; use it
    for a result that several later steps read.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Jobs that run Python inside tasks (the page parsers) need the package on
    every executor.  On a cluster it is installed on the executors or passed
    with ``--py-files``; in a local session the package folder is zipped and
    added with ``addPyFile`` once per application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tankobon-pyfiles-")
    archive = os.path.join(out_dir, "tankobon.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
