"""Session-level helpers: where jobs write their tables."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Folders taken for sessions that have no checkpoint directory (local runs only).
_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and stream checkpoints that jobs write.

    This is the cluster's ``spark.checkpoint.dir``, which must be on a file
    system every executor sees.  Only when the session has none (a local run
    or a test) is a fresh temporary folder taken and set on the session.  On a
    cluster a missing setting raises, because executors don't share local folders.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote (Connect) session has no SparkContext; the setting still applies
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(id(spark))
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share; "
                "jobs write their tables there"
            )
        root = tempfile.mkdtemp(prefix="slopewise-")
        log.warning("spark.checkpoint.dir is unset; using %s for this local session", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
        except Exception:  # a remote (Connect) session: keep the folder for this session only
            pass
        _LOCAL_ROOTS[id(spark)] = root
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "")
    return master.startswith("local") and not master.startswith("local-cluster")


def parallelism(spark: SparkSession) -> int:
    """Number of tasks that run at once: the default parallelism, else the shuffle partitions."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:  # a remote (Connect) session has no SparkContext
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading back cuts the lineage: later stages restart from the files, not
    from a recomputation, which also makes them survive lost executors.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
