"""Keyed tables that take small batches of changes, for streams and refreshes.

A table is a list of folders that are never changed once written. Each batch
adds one folder with its replacement rows, and readers take the newest rows of
every key. A folder counts from the moment Spark marks its write as successful,
so a job that stops in the middle of a write leaves the table as it was, and a
batch that is merged twice changes nothing. After `COMPACT_AFTER` batches the
whole table is written anew, which bounds what readers have to look through.
Folders that a later snapshot replaces are left for retention policies to clear.

A table has one writer at a time, as a stream's checkpoint ensures.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from omnicx.sources import fs

BUCKET = "_bucket"
BUCKETS = 64
COMPACT_AFTER = 20

_VERSION, _DELETED = "_version", "_deleted"


def bucket_of(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(BUCKETS)).cast("int")


def gathered(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`rows` with their bucket, each bucket in one task: grouping by bucket and key, then writing, moves no row again."""
    return rows.withColumn(BUCKET, bucket_of(keys)).repartition(BUCKET)


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    """(version, kind, folder) of the complete folders that make up the table, oldest first."""
    found = []
    for name in fs.list_names(spark, path):
        version, kind, _ = name.split("-")
        entries = fs.list_names(spark, os.path.join(path, name))
        if "_SUCCESS" in entries and any(e.startswith(BUCKET) for e in entries):
            found.append((int(version), kind, os.path.join(path, name)))
    found.sort()
    start = max((i for i, (_, kind, _) in enumerate(found) if kind == "snapshot"), default=0)
    return found[start:]


def _add(rows: DataFrame, path: str, kind: str, bucket_keys: Sequence[str]) -> int:
    """Write one more folder, and return how many make up the table now."""
    spark = rows.sparkSession
    version = max((v for v, _, _ in _versions(spark, path)), default=0) + 1
    folder = os.path.join(path, f"{version:012}-{kind}-{uuid.uuid4().hex}")
    # Gathered by bucket first; otherwise every task would leave a small file in every bucket.
    if BUCKET not in rows.columns:
        rows = rows.withColumn(BUCKET, bucket_of(bucket_keys)).hint("rebalance", F.col(BUCKET))
    rows.write.partitionBy(BUCKET).parquet(folder)
    return len(_versions(spark, path))


def _current(spark: SparkSession, path: str, keys: Sequence[str], buckets: list[int] | None = None) -> DataFrame | None:
    """The newest rows of every key, of some buckets or all; None for a table that was never written."""
    folders = _versions(spark, path)
    if not folders:
        return None
    parts = [spark.read.parquet(folder).withColumn(_VERSION, F.lit(version)) for version, _, folder in folders]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if buckets is not None:
        rows = rows.where(F.col(BUCKET).isin(buckets))
    if len(parts) > 1:
        newest = F.max(_VERSION).over(Window.partitionBy(*keys))
        rows = rows.withColumn("_newest", newest).where(F.col(_VERSION) == F.col("_newest")).drop("_newest")
    if _DELETED in rows.columns:
        rows = rows.where(F.col(_DELETED).isNull()).drop(_DELETED)
    return rows.drop(_VERSION, BUCKET)


def read_table(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | str) -> DataFrame:
    """The table's current rows with the columns of `schema`; none before the first batch."""
    rows = _current(spark, path, keys)
    empty = spark.createDataFrame([], schema)
    return empty if rows is None else rows.select(*empty.columns)


def stored_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """All columns of the current rows of a table that has been written."""
    return _current(spark, path, keys)


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], bucket_keys: Sequence[str] | None = None) -> None:
    """Replace the rows of `path` whose key (NULLs equal) appears in `updates`; insert the others.

    Rows are bucketed by `bucket_keys` (a prefix of the key, by default the
    whole key), so all members of one group share a bucket. Updates that are
    `gathered` already are written as they lie.
    """
    bucket_keys = bucket_keys or keys
    if _add(updates, path, "change", bucket_keys) > COMPACT_AFTER:
        _add(_current(spark, path, keys), path, "snapshot", bucket_keys)


def delete_keys(path: str, keys_df: DataFrame, keys: Sequence[str]) -> None:
    """Remove the rows of `path` whose key appears in `keys_df`. The table must be bucketed by its whole key."""
    _add(keys_df.select(*keys).distinct().withColumn(_DELETED, F.lit(True)), path, "change", keys)


def rows_for_keys(spark: SparkSession, path: str, wanted: DataFrame, bucket_keys: Sequence[str], keys: Sequence[str]) -> DataFrame | None:
    """Current rows of `path` whose `bucket_keys` appear in `wanted`, read from the buckets involved only."""
    if not _versions(spark, path):
        return None
    touched = [r[0] for r in wanted.select(bucket_of(bucket_keys).alias(BUCKET)).distinct().collect()]
    current = _current(spark, path, keys, touched)
    # Fresh names, so that joining back to a related table is never a self-join.
    names = [f"_key{i}" for i in range(len(bucket_keys))]
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(bucket_keys, names, strict=True)])
    return current.join(wanted.select(*[F.col(k).alias(n) for k, n in zip(bucket_keys, names, strict=True)]).distinct(), same, "left_semi")
