"""Spark session settings and the shared folders a run writes to.

Jobs that persist output (the cleaned table, the outbox, workbooks,
streaming state) write under one output root.  On a cluster that root
must be a shared location, so it is taken from the session:
``spark.burst.output.dir`` if set, else a ``burst`` folder inside
``spark.checkpoint.dir``.  Only a local session with neither setting
gets a private folder of its own, as in tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.burst.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# shuffle sizes at run time from measured sizes, and skewed partitions of
# sort-merge joins are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "burst", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with the recommended settings, for command-line runs and tests.

    Without shuffle_partitions Spark's own setting holds; a small local run is faster with one for each core.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Folders made for local sessions that named no checkpoint folder.
_LOCAL_CHECKPOINT: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets its own."""
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None) or _LOCAL_CHECKPOINT.get(id(sc)) or sc.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
        base = tempfile.mkdtemp(prefix="burst-checkpoint-")
        _LOCAL_CHECKPOINT[id(sc)] = base
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def output_root(spark: SparkSession) -> str:
    """Root folder for persisted output, read from the session."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    root = os.path.join(checkpoint_dir(spark), "burst")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def qualified(spark: SparkSession, path: str) -> str:
    """A path with the scheme and host that Spark resolves it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder there."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs that run Python on executors (workbook encoding and decoding)
    pickle references to this package's functions, so the workers need
    the package itself; it is zipped from the driver's copy and added
    with addPyFile, which distributes it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_burst_package_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="burst-pyfiles-"), "burst.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._burst_package_shipped = True
