"""Reading raw sources with declared column types.

Parquet carries its own schema, so nothing is inferred: the stored type of
each declared column is checked against the declaration and widened where
that is lossless (int to bigint, timestamp without zone to timestamp).
Anything else is a schema error naming the source and the column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicx.sources.schemas import SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a declared column or stores it with an unreadable type."""


_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.DoubleType: (T.FloatType, T.IntegerType, T.LongType),
    T.TimestampType: (T.TimestampNTZType,),
}


def _readable(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale)
    return isinstance(stored, _WIDENINGS.get(type(declared), ()))


def conform(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """Select the declared columns of `df`, cast to their declared types."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        got = stored.get(field.name.lower())
        if got is None:
            raise SourceSchemaError(f"source {source!r} lacks column {field.name!r}")
        if not _readable(got.dataType, field.dataType):
            raise SourceSchemaError(
                f"source {source!r} column {field.name!r} is {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        c = F.col(got.name)
        if got.dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def source_path(source_dir: str, name: str) -> str:
    """Location of a source table inside a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source from `source_dir` with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    try:
        raw = spark.read.parquet(source_path(source_dir, name))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise SourceSchemaError(f"source {name!r} not found under {source_dir}") from exc
        raise
    return conform(raw, schema, name)


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a catalog table by name, optionally qualified by database."""
    return spark.table(f"{database}.{name}" if database else name)


class Sources:
    """Lazily loaded, schema-checked raw sources of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]
