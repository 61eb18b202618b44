"""Spark session helpers and the shared work folder.

Jobs that must survive executor loss cut lineage by writing tables into the
folder the cluster names in ``spark.checkpoint.dir``. That setting is read from
the session; only a local session without it gets a private folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_WORKSPACE_KEY = "spark.meterline.workspace"
# Version of the layout of stored tables; a change to how they are built
# raises it, so tables written by an older build are never read as current.
STORAGE_LAYOUT = "v2"
# Private folders of local sessions that name no checkpoint folder, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "meterline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    AQE re-plans joins and coalesces shuffle partitions at run time; the
    session time zone is pinned to UTC although every timestamp is
    TIMESTAMP_NTZ, so no value ever shifts. Further settings are keyword
    arguments with each dot written as a double underscore, for example
    ``spark__sql__shuffle__partitions="400"``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh temporary folder; a cluster session
    without one is an error, since a machine-local folder would not be seen
    by the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage)"
            )
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="meterline-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_dir(spark, "models", key)``.

    ``spark.meterline.workspace`` (default ``default``) names a sub-folder, so
    separate environments or runs can share one checkpoint folder without
    reusing each other's tables.
    """
    workspace = spark.conf.get(_WORKSPACE_KEY, "default")
    return "/".join([checkpoint_root(spark), "meterline", workspace, STORAGE_LAYOUT, *parts])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, so that executors resolve it alike."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.makeQualified(jpath).toString().replace("file:/", "file:///", 1) if "://" not in path else path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(jpath).isFile())


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def dataset_name(spark: SparkSession, paths: list[str]) -> str:
    """A folder name for what is kept about these input paths. It stays when files arrive or change."""
    full = [full_path(spark, path) for path in paths]
    return hashlib.sha256("\n".join(sorted(full)).encode()).hexdigest()[:24]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the names, sizes and modification times of every file under ``paths``.

    Derived tables remember it, so a change to any input file leads to a
    rebuild instead of a stale answer. Spark lists and hashes the files; only
    the sums come back.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    stamp = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    row = files.agg(F.count("*"), F.bit_xor(stamp), F.bit_xor(F.xxhash64(stamp))).first()
    return hashlib.sha256(repr(tuple(row)).encode()).hexdigest()[:24]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage through the shared checkpoint folder (never a local one)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
