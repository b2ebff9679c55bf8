"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "fundscope",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so joins pick broadcast or shuffle at run time
    from measured sizes, small shuffle partitions are coalesced and skewed
    partitions are split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffles start with enough partitions for about ``target_partition_bytes``
    each (at least three per core, so stragglers and skew-split tasks have
    room) and adaptive execution coalesces small ones; file splits match the
    same size; joins with a side below 64 MB broadcast; a partition five times
    the median and above 512 MB is split by the skew-join rule.
    """
    partitions = max(3 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that cut lineage or keep "
                "state need a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="fundscope-ckpt-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Part of every state folder's key: a release that changes what stateful
# jobs store gets new folders instead of resuming from incompatible ones.
STATE_FORMAT = "3"


def state_root(spark: SparkSession) -> str:
    """The configured shared folder itself (``spark.checkpoint.dir``).

    The context adds a fresh sub-folder per session for checkpoints; state
    that must outlive a session (a resumable stream, a merged table, the
    vector index) lives directly under the configured folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    return root.rstrip("/") if root else checkpoint_root(spark)


def stable_work_dir(spark: SparkSession, name: str, *key: str) -> str:
    """A folder under the shared root that is the same for the same inputs.

    Jobs that must resume after a stop (stateful merges, streams, the vector
    index) keep their state here, so a rerun on the same inputs, even from a
    new session, finds it.
    """
    import hashlib

    from fundscope import __version__

    digest = hashlib.sha1("\x1f".join((__version__, STATE_FORMAT) + key).encode()).hexdigest()[:16]
    return f"{state_root(spark)}/{name}-{digest}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can test for local files."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (empty when it does not exist), sorted by name."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


__all__ = ["build_session", "checkpoint_root", "new_work_dir", "stable_work_dir",
           "local_path", "path_exists", "list_dirs"]


BATCH_BYTES = 512 * 1024 * 1024


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None):
    """A Parquet file stream over ``path``: a folder of files, or one file.

    A batch takes files of up to ``BATCH_BYTES`` together, or ``files_per_batch``
    files, so a table in many small files needs no more batches than one in few.

    The file source watches folders, so a single file is read as its folder
    filtered to that file name.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    clean = path.rstrip("/")
    if clean.endswith(".parquet") and not _is_dir(spark, clean):
        folder, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(clean)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
