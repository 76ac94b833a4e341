"""Session settings and shared work folders.

Jobs that must write (clean tables, exports, checkpoints of streams, models)
write below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; only a local session
without it gets a fresh folder of its own.
"""

from __future__ import annotations

import datetime
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: SQL settings the jobs rely on: a repeated JSON key is accepted and its last
#: value wins, as in the label documents.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

#: Settings a session built here also gets: adaptive execution coalesces small
#: shuffle partitions and splits skewed join partitions.
SESSION_DEFAULTS = {
    **REQUIRED_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


#: An empty file in the folder of a finished run.
FINISHED = "_FINISHED"


def apply_session_defaults(spark: SparkSession) -> None:
    """Set the SQL options the jobs need on an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size in bytes of the files under ``paths`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return int(total)


def scale_settings(total_bytes: int, target_partition_bytes: int = 256 << 20,
                   executor_cores: int | None = None) -> dict[str, str]:
    """Shuffle and scan settings sized for an input of ``total_bytes``.

    Scan splits and post-shuffle partitions aim at ``target_partition_bytes``
    (so a task's data fits executor memory and spills little); the initial
    shuffle partition count leaves adaptive execution room to coalesce small
    partitions and to split skewed ones (a key may hold a third of the rows).
    """
    partitions = max(200, -(-total_bytes // target_partition_bytes))
    if executor_cores:
        partitions = max(partitions, 3 * executor_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions * 2),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    }


def tune_for_input(spark: SparkSession, data_dir: str, names=None) -> dict[str, str]:
    """Apply :func:`scale_settings` for the raw tables in ``data_dir``."""
    from cardwatch.schemas import RAW_TABLES
    paths = [f"{data_dir.rstrip('/')}/{n}.parquet" for n in (names or RAW_TABLES)]
    settings = scale_settings(input_bytes(spark, paths),
                              executor_cores=spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    apply_session_defaults(spark)
    return settings


def local_session(app_name: str = "cardwatch", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new private folder, which is
    then registered as its checkpoint folder. A cluster session without it is
    an error: a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object store or HDFS folder) before running jobs "
            "that write")
    folder = tempfile.mkdtemp(prefix="cardwatch-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    root = checkpoint_root(spark)
    return f"{root}/cardwatch/{name}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, name: str) -> str:
    """The folder below which all runs of job ``name`` write, the same for every
    session with the same ``spark.checkpoint.dir``; :func:`latest_run` finds the newest."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/cardwatch/{name}"


def new_run_folder(base: str) -> str:
    """A folder name below ``base`` for one run of a writing job.

    Jobs never replace or delete what is already there: each run writes a new
    folder, named by its start time so the newest run sorts last and supersedes
    the earlier ones once it is finished (see :func:`finish_run` and :func:`latest_run`).
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str):
    """The path as Hadoop knows it, and the file system it is on."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark a run folder as complete: the last thing that a writing job does."""
    marker, fs = _file_system(spark, f"{run}/{FINISHED}")
    fs.create(marker, True).close()


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The newest finished run folder below ``base``, or None. Runs that failed or
    are still writing don't count."""
    path, fs = _file_system(spark, base)
    if not fs.exists(path):
        return None
    runs = sorted((st.getPath().getName() for st in fs.listStatus(path)
                   if st.isDirectory() and st.getPath().getName().startswith("run-")), reverse=True)
    found = (f"{base.rstrip('/')}/{run}" for run in runs)
    return next((run for run in found if fs.exists(_file_system(spark, f"{run}/{FINISHED}")[0])), None)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can inspect a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
