"""Where jobs put the tables and files they write when no target is given.

Intermediate and default outputs go to a fresh folder under the session's
``spark.checkpoint.dir``, the shared folder the cluster names for that
purpose, so every executor sees them and they survive the loss of one.  A
local session without that setting gets a new temporary folder instead.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of the session, setting one for local runs."""
    configured = spark.conf.get(_CHECKPOINT_DIR, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_DIR} is not set: name a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="roadwatch-")
    spark.conf.set(_CHECKPOINT_DIR, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared working folder."""
    base = shared_dir(spark)
    path = f"{base}/roadwatch/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def stored_copy(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet to a new work folder and read from there,
    so that later steps read only the columns and rows they need."""
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _path(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``, in any storage that Spark reaches."""
    target, files = _path(spark, path)
    return files.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` and those above it where they are missing."""
    target, files = _path(spark, path)
    files.mkdirs(target)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; readers see all of it at ``target`` or nothing."""
    if exists(spark, target):
        raise FileExistsError(target)
    to, files = _path(spark, target)
    files.mkdirs(to.getParent())
    if not files.rename(_path(spark, source)[0], to):
        raise OSError(f"{source} could not be moved to {target}")
