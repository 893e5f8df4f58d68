"""Where jobs keep checkpoints, snapshots and outputs.

Jobs never invent a machine-local folder: everything they write lives under the
shared folder the cluster names in ``spark.checkpoint.dir`` (or a folder the
caller passes explicitly), so a lost executor or driver restart finds it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the shared root."""
    root = (base or shared_root(spark)).rstrip("/")
    return f"{root}/hushflow/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in a fresh run folder: what reads it more than once doesn't repeat the work behind it."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
