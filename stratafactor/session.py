"""Session-level helpers: reading tables, the shared checkpoint folder and size limits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows of vectors handed to one task at a time by the chunked all-pairs scorers.
VECTOR_CHUNK_ROWS = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Training state, materialized intermediate tables and streaming checkpoints live here, so
    that a lost executor or a restarted job finds them.  The setting must point at storage
    every node can reach.  Where it is unset, a folder in the session's warehouse, which is
    shared storage too, takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Folders that this process has named for its own intermediate tables.
_own_folders: set[str] = set()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's intermediate tables."""
    folder = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder from :func:`new_work_folder` whose tables are no longer read.

    Only folders that this process has made itself can be discarded.
    """
    _own_folders.remove(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Cut lineage by writing ``df`` as parquet to a fresh folder in the shared checkpoint root.

    Used where a table is read several times or where recomputation would not be stable
    (numbering by partition position).  Survives executor loss, unlike caching, and computes
    the plan once (a reliable ``checkpoint()`` of an uncached plan computes it twice).
    """
    return write_and_read(df, new_work_folder(df.sparkSession, label))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to ``path`` and return a DataFrame reading it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """The table that an earlier run completed at ``path``, or ``df`` written there."""
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return df.sparkSession.read.parquet(path)
    return write_and_read(df, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through the Hadoop file system of the session."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when ``path`` does not exist)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
