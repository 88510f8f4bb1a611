"""Preparing feature-table rows for classifiers.

The fitted preparation is an MLlib `PipelineModel`, so it is saved and
reloaded together with each classifier and applies identically to new rows:

1. flags for missing numerics, text categories with NULL or '' as 'NULO';
2. missing numerics replaced by the training mean, then min-max scaled with
   the training minimum and maximum (a constant column gives 0.5);
3. categories numbered by training frequency (ties by text), unseen values
   in one extra slot, and expanded to one-hot vectors;
4. scaled numerics, missing flags and one-hot vectors assembled into `features`.

Statistics come from one aggregation over the fitting rows; the fitted
values are written into a `SQLTransformer` statement, so a column that is
entirely NULL in training simply stays NULL instead of failing the fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicx.functions import date_to_int

MISSING_TOKEN = "NULO"

# The numeric features of the enriched customer table, in model order.
NUMERIC_FEATURES = (
    "can_antiguedad", "num_hijos", "edad", "importe_medio", "reclamaciones", "sesiones_total",
    "sesiones_ult_mes", "sesiones_ult_anyo", "facturaelectronica", "cuentabancaria", "potencia",
    "plan8Horas", "cuotafija", "quejas", "certificado", "colaboracionAECC", "direccion", "lecturaconsumo",
)


def _q(name: str) -> str:
    return f"`{name}`"


def missing_flag(df: DataFrame, col: str) -> Column:
    """1 when the value is NULL, or NaN for floating columns; else 0."""
    c = F.col(col)
    dtype = df.schema[col].dataType
    missing = c.isNull() | F.isnan(c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else c.isNull()
    return missing.cast("int")


def fill_categories(df: DataFrame, cols: Sequence[str], token: str = MISSING_TOKEN) -> list[Column]:
    return [F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.lit(token)).otherwise(F.col(c)).alias(c)
            for c in cols]


def fill_missing_categories(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Keys and the text columns with NULL or '' replaced by the missing token."""
    return df.select(*keys, *fill_categories(df, cols))


def missing_indicators(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Keys and a `<col>_nulo` 0/1 flag per numeric column."""
    return df.select(*keys, *[missing_flag(df, c).alias(f"{c}_nulo") for c in cols])


def dates_to_int(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Keys and each date column as a yyyyMMdd integer."""
    return df.select(*keys, *[date_to_int(c).alias(c) for c in cols])


def _mean_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    """Keys and numerics as doubles with NULL replaced by the fitting rows' exact mean."""
    means = _mean_stats(df if fit is None else fit, cols)
    return df.select(*keys, *[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c)
                             if means[c] is not None else F.col(c).cast("double").alias(c) for c in cols])


def _range_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def _scaled(c: Column, lo, hi) -> Column:
    if lo is None:
        return c
    if lo == hi:
        return F.when(c.isNotNull(), F.lit(0.5))
    return (c - F.lit(lo)) / F.lit(hi - lo)


def scale_unit(df: DataFrame, keys: Sequence[str], cols: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    """Keys and numerics scaled by the fitting rows' minimum and maximum."""
    ranges = _range_stats(df if fit is None else fit, cols)
    return df.select(*keys, *[_scaled(F.col(c).cast("double"), *ranges[c]).alias(c) for c in cols])


def _lit_sql(v) -> str:
    return "NULL" if v is None else f"CAST('{float(v)!r}' AS DOUBLE)"


@dataclass
class FeaturePrep:
    """Which columns feed the models: numerics (imputed, scaled, flagged) and categories."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    output: str = "features"

    def fit(self, train: DataFrame) -> PipelineModel:
        """Fit the preparation on training rows and return it as a pipeline model."""
        num, cat = list(self.numeric), list(self.categorical)
        clean_cols = ", ".join(
            [f"CAST({_q(c)} AS DOUBLE) AS {_q(c + '__d')}" for c in num]
            + [f"CAST(({_q(c)} IS NULL{' OR isnan(' + _q(c) + ')' if self._is_float(train, c) else ''}) AS INT) AS {_q(c + '__nulo')}"
               for c in num]
            + [f"CASE WHEN {_q(c)} IS NULL OR {_q(c)} = '' THEN '{MISSING_TOKEN}' ELSE {_q(c)} END AS {_q(c + '__cat')}"
               for c in cat])
        clean = SQLTransformer(statement=f"SELECT *, {clean_cols} FROM __THIS__")
        # Three fitting passes (means, ranges, category counts) read the same rows.
        cleaned = clean.transform(train).persist()
        means = _mean_stats(cleaned, [c + "__d" for c in num])
        imputed = cleaned.select(*[F.coalesce(F.col(c + "__d"), F.lit(means[c + "__d"])).alias(c) for c in num])
        ranges = _range_stats(imputed, num)
        scale_cols = []
        for c in num:
            m, (lo, hi) = means[c + "__d"], ranges[c]
            x = f"coalesce({_q(c + '__d')}, {_lit_sql(m)})"
            if lo is None:
                expr = "0.0D"
            elif lo == hi:
                expr = "0.5D"
            else:
                expr = f"coalesce(({x} - {_lit_sql(lo)}) / {_lit_sql(hi - lo)}, 0.0D)"
            scale_cols.append(f"{expr} AS {_q(c + '__s')}")
        scale = SQLTransformer(statement=f"SELECT *, {', '.join(scale_cols)} FROM __THIS__")
        stages = [clean, scale]
        if cat:
            indexer = StringIndexer(inputCols=[c + "__cat" for c in cat], outputCols=[c + "__idx" for c in cat],
                                    handleInvalid="keep", stringOrderType="frequencyDesc").fit(cleaned)
            indexed = indexer.transform(cleaned)
            encoder = OneHotEncoder(inputCols=[c + "__idx" for c in cat], outputCols=[c + "__vec" for c in cat],
                                    handleInvalid="keep", dropLast=True).fit(indexed)
            stages += [indexer, encoder]
        assembler = VectorAssembler(
            inputCols=[c + "__s" for c in num] + [c + "__nulo" for c in num] + [c + "__vec" for c in cat],
            outputCol=self.output, handleInvalid="keep")
        cleaned.unpersist()
        return PipelineModel(stages=stages + [assembler])

    @staticmethod
    def _is_float(df: DataFrame, c: str) -> bool:
        return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
