"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "courtside", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Jobs that must materialise a result (to cut lineage, or so a model is
    called once per row) write it here. The root is ``spark.checkpoint.dir``
    as the session names it; it is never a machine-local default.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    name = "-".join([*parts, uuid.uuid4().hex[:12]])
    return os.path.join(root.rstrip("/"), "courtside", name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's checkpoint folder usable by ``DataFrame.checkpoint``."""
    current = spark.sparkContext.getCheckpointDir()
    if current is not None:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured is None:
        raise RuntimeError("spark.checkpoint.dir is not set")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``courtside`` importable in the Python workers of this session.

    Jobs that run Python on the executors (model calls, Arrow UDFs) need
    the package there; a cluster deployment passes it with ``--py-files``.
    When the session was started without it, the package is zipped once per
    context and added with ``addPyFile``, which copies it to every executor.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="courtside-pyfiles-")
    archive = os.path.join(folder, "courtside.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


#: Whether Spark removes a query's shuffle files when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df, name: str):
    """Write ``df`` once under the shared checkpoint folder and return a scan of it.

    Used for intermediates that a job reads several times (for example the
    viewer-game table behind co-viewing, which is self-joined), so the
    expensive chain that produced it runs once and its lineage ends here; a
    lost executor then recomputes from the written files, not from the raw
    messages. The shuffle files behind the write are removed once it is done.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)
