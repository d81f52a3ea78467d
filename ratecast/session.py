"""Session helpers: table loading and the shared folder for written tables.

Every job reads its inputs from a folder of Parquet tables passed in by the
caller, and writes its outputs below the shared folder that the cluster names
in ``spark.checkpoint.dir``.  Local sessions without that setting get a fresh
temporary folder, which is only acceptable because a local session runs on one
machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = ("rate_rows", "rate_files", "rate_requests", "scoring_models", "prediction_log")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The folder for written tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local session may fall back to a new temporary folder, which then
    becomes its checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables"
        )
    root = tempfile.mkdtemp(prefix="ratecast-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def single_file_glob(path: str) -> str:
    """A glob that matches exactly the one file ``path``.

    File stream sources need a directory or a glob; bracketing the last
    character turns a file path into a glob that matches only that file.
    """
    return f"{path[:-1]}[{path[-1]}]"
