"""Source checks: row counts, exact repeats and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_summary(name: str, df: DataFrame) -> DataFrame:
    """One row: the source name, its rows and rows that repeat an earlier row exactly.

    Grouping by every column treats NULLs as equal, as the check requires;
    partial aggregation keeps a heavily repeated row from hot-spotting.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").alias("filas"), F.sum(F.col("_n") - 1).alias("repetidas")).select(
        F.lit(name).alias("tabla"), F.coalesce("filas", F.lit(0)).cast("bigint").alias("filas"),
        F.coalesce("repetidas", F.lit(0)).cast("bigint").alias("repetidas"))


def source_repeats(sources: Mapping[str, DataFrame]) -> DataFrame:
    parts = [repeat_summary(name, df) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_orphans(facts: DataFrame, fact_keys: tuple[str, ...], known: DataFrame,
                 known_keys: tuple[str, ...]) -> DataFrame:
    """Adds `_orphan`: true when the fact row's key is NULL or absent from `known`."""
    ref = known.select(*[F.col(k).alias(f"_ref{i}") for i, k in enumerate(known_keys)]).distinct()
    ref = ref.withColumn("_known", F.lit(True))
    cond = [F.col(fk) == F.col(f"_ref{i}") for i, fk in enumerate(fact_keys)]
    joined = facts.join(ref, cond, "left")
    return joined.withColumn("_orphan", F.col("_known").isNull()).drop(
        "_known", *[f"_ref{i}" for i in range(len(known_keys))])


def integrity_summary(name: str, flagged: DataFrame) -> DataFrame:
    return flagged.agg(F.count(F.lit(1)).alias("filas"), F.count_if("_orphan").alias("huerfanas")).select(
        F.lit(name).alias("tabla"), "filas", "huerfanas")


def quarantine_rows(name: str, flagged: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Failing rows with their table name, both keys and the whole row as JSON."""
    payload = F.to_json(F.struct(*[c for c in flagged.columns if c != "_orphan"]))
    return flagged.where("_orphan").select(
        F.lit(name).alias("tabla"), F.col(key_cols[0]).alias("cod_cliente"),
        (F.col(key_cols[1]) if len(key_cols) > 1 else F.lit(None).cast("bigint")).alias("cod_contrato"),
        payload.alias("fila"))
