"""Table loading and shared work folders.

Every job reads its inputs as Parquet tables from a base folder given by the
caller, and keeps checkpoints and intermediate tables under the shared folder
that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_path(base: str, name: str) -> str:
    """The path of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Jobs never fall back to a machine-local folder: a cluster must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder.

    With ``fresh`` every call gets a new folder, so that a new run never resumes
    the state of an old one; pass ``fresh=False`` to get the job's stable folder.
    """
    base = f"{checkpoint_root(spark)}/changeflow/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
