"""Repeatable sampling, class balancing and splits.

Every random choice is a hash of a seed and the row's key, mapped to a
uniform number in [0, 1). The same seed therefore selects the same rows
however the data is partitioned or re-read, and a lost task recomputes
exactly what it produced before.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnicx.sources import tables

_MANTISSA = (1 << 53) - 1


def uniform_hash(seed: int, cols: Sequence[Column | str]) -> Column:
    """A number in [0, 1) determined by the seed and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def cap_by_hash(df: DataFrame, u: str, cap: int) -> DataFrame:
    """Keep `cap` rows, or all if there are fewer: those with the lowest values of the uniform column `u`.

    Instead of a global limit, which funnels rows into one task, the cut is a
    threshold on `u` found from an approximate quantile and corrected by the
    few values missing to `cap`, so the rows kept stay spread over the cluster.
    The search reads the stored values of `u` alone, not the rows.
    """
    n = df.count()
    if n <= cap:
        return df
    values = tables.stored(df.select(u), "cap-values")
    q = cap / n
    t = values.agg(F.percentile_approx(u, q, 100_000)).first()[0]
    while t is not None:
        kept = values.where(F.col(u) < t).count()
        if kept <= cap:
            break
        q *= 0.999 * cap / kept
        t = values.agg(F.percentile_approx(u, q, 100_000)).first()[0]
    if kept == cap:
        return df.where(F.col(u) < F.lit(t))
    last = values.where(F.col(u) >= F.lit(t)).orderBy(u).limit(cap - kept).agg(F.max(u)).first()[0]
    below, tied = values.agg(F.count_if(F.col(u) < F.lit(last)), F.count_if(F.col(u) == F.lit(last))).first()
    if below + tied == cap:
        return df.where(F.col(u) <= F.lit(last))
    return df.where(F.col(u) < F.lit(last)).union(df.where(F.col(u) == F.lit(last)).limit(cap - below))


def sample_rows(df: DataFrame, keys: Sequence[str], fraction: float, seed: int,
                cap: int | None = None) -> DataFrame:
    """Keep each row independently with probability `fraction`, decided by seed and keys; then cap."""
    u = uniform_hash(seed, keys)
    kept = df.withColumn("_u", u).where(F.col("_u") < F.lit(fraction))
    if cap is not None:
        kept = cap_by_hash(kept, "_u", cap)
    return kept.drop("_u")


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per non-NULL label value (a handful of classes, so collected)."""
    return {r[0]: r[1] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}


def undersample(df: DataFrame, label: str, n: int, keys: Sequence[Column | str], seed: int) -> DataFrame:
    """Exactly m = min(n, smallest class) rows of every label value, chosen by seed and keys.

    Each class is first thinned by a hash threshold set to leave a little
    more than m rows, then the m rows with the lowest hash are kept. The
    ranking window therefore only ever sees about m rows per class, a bound
    set by the parameter `n`, not by the data. If a class comes up short the
    threshold is widened and the draw repeated.
    """
    counts = class_counts(df, label)
    if not counts:
        return df.where(F.lit(False))
    m = min(n, min(counts.values()))
    u = uniform_hash(seed, keys)
    slack = 10 * math.sqrt(m) + 100
    base = df.where(F.col(label).isNotNull()).withColumn("_u", u)
    while True:
        rates = {c: min(1.0, (m + slack) / cnt) for c, cnt in counts.items()}
        rate = None
        for c, r in rates.items():
            cond = F.col(label) == F.lit(c)
            rate = F.when(cond, F.lit(r)) if rate is None else rate.when(cond, F.lit(r))
        thinned = base.where(F.col("_u") < rate).persist()
        got = class_counts(thinned, label)
        if all(got.get(c, 0) >= m for c in counts):
            break
        thinned.unpersist()
        slack *= 4
    w = Window.partitionBy(label).orderBy("_u", *[F.col(k) if isinstance(k, str) else k for k in keys])
    return thinned.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m).drop("_u", "_r")


def assign_split(df: DataFrame, key: str, seed: int, train_share: float = 0.7,
                 column: str = "conjunto") -> DataFrame:
    """Mark rows 'train' or 'validation' by a hash of the seed and `key`, so a key never straddles."""
    side = F.when(uniform_hash(seed, [key]) < F.lit(train_share), F.lit("train")).otherwise(F.lit("validation"))
    return df.withColumn(column, side)
