"""Session settings and the shared folder that holds saved stage tables.

Saved tables (the prepared extract, the labelled samples, cached extracts) go under the
folder the cluster names in ``spark.checkpoint.dir``. Each write goes to a fresh attempt
folder and is served only once Spark's committer has written its ``_SUCCESS`` marker, so a
write cut short by a lost executor or a stop is never read back.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are written for: AQE with skew-join splitting, UTC, ANSI on."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def local_session(cores: int = 8, app_name: str = "homesift", memory: str = "16g") -> SparkSession:
    """A local session for trials and tests; clusters bring their own session."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", memory))
    for key, value in recommended_conf(cores).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only where none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting always wins.
    Only a local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="homesift-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def shared_folder(spark: SparkSession) -> str:
    """The folder that saved tables go under: the one configured in ``spark.checkpoint.dir``.

    Spark adds a random name per application to its own checkpoint folder. Saved tables sit
    beside it, so a later session with the same setting finds them. Without the setting, the
    session's own checkpoint folder serves, and its tables last as long as that session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or ensure_checkpoint_dir(spark)).rstrip("/")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop filesystem that serves ``path`` (local, HDFS or an object store) and the path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def latest_complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The most recently committed attempt folder under ``folder``, if any."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return None
    best, best_time = None, -1
    for status in fs.listStatus(jpath):
        if not status.isDirectory():
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
        if fs.exists(marker):
            stamp = fs.getFileStatus(marker).getModificationTime()
            if stamp > best_time:
                best, best_time = status.getPath().toString(), stamp
    return best


def new_attempt(folder: str) -> str:
    return f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def save_once(
    spark: SparkSession,
    folder: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Serve the saved table under ``folder``; build and save it first if there is none.

    ``refresh`` rebuilds it into a new attempt that supersedes the old one. Readers only see
    attempts whose commit finished, so an interrupted write is rebuilt on the next run.
    """
    done = None if refresh else latest_complete_attempt(spark, folder)
    if done is None:
        target = new_attempt(folder)
        build().write.format(fmt).mode("errorifexists").save(target)
        done = target
    return spark.read.format(fmt).load(done)


_SOURCE_FINGERPRINT: str | None = None


def code_fingerprint() -> str:
    """Hash of this package's source, so saved stages never outlive the code that made them."""
    global _SOURCE_FINGERPRINT
    if _SOURCE_FINGERPRINT is None:
        digest = hashlib.sha1()
        root = os.path.dirname(os.path.abspath(__file__))
        for base, dirs, files in sorted(os.walk(root)):
            dirs.sort()
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    with open(os.path.join(base, name), "rb") as handle:
                        digest.update(name.encode())
                        digest.update(handle.read())
        _SOURCE_FINGERPRINT = digest.hexdigest()[:16]
    return _SOURCE_FINGERPRINT


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """Hash of the names, sizes and modification times of all files below the input folder."""
    fs, jpath = hadoop_fs(spark, tables_dir)
    files = []
    found = fs.listFiles(jpath, True)
    while found.hasNext():
        status = found.next()
        files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    digest = hashlib.sha1(fs.makeQualified(jpath).toString().encode())
    for line in sorted(files):
        digest.update(line.encode())
    return digest.hexdigest()[:16]


def stage_folder(spark: SparkSession, tables_dir: str, stage: str) -> str:
    """Shared folder of one workflow stage built from one input folder by this code."""
    root = shared_folder(spark)
    key = f"{input_fingerprint(spark, tables_dir)}-{code_fingerprint()}"
    return f"{root}/homesift-stages/{stage}/{key}"
