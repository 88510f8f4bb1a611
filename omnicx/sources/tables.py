"""Writing derived tables: full replacement and appends.

Derived tables are Parquet folders under a table root. On a cluster the root
is a shared file system path; when the caller gives none, it is the folder
named by `spark.checkpoint.dir`, which the cluster shares with every executor.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType([
    T.StructField("fecha", T.TimestampType(), True),
    T.StructField("operacion", T.StringType(), True),
])


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and derived tables, as `spark.checkpoint.dir` names it.

    A session that runs on this machine alone may leave it unset and gets a
    new private folder. On a cluster that would scatter the files over the
    executors' disks, so there it is an error.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="omnicx-work-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(current)
    return current


def table_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder holding derived tables: `root` if given, else `<work dir>/tables`."""
    return root or os.path.join(work_dir(spark), "tables")


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return os.path.join(table_root(spark, root), name)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at `path` in full; reruns are idempotent.

    Returns the written table read back, so later steps start from the stored
    rows instead of recomputing the lineage.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to the Parquet table at `path`, creating it if absent."""
    df.write.mode("append").format("parquet").save(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to a new folder under the work folder and read back, so that nothing upstream is computed twice."""
    path = os.path.join(work_dir(df.sparkSession), "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
