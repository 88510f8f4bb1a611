"""Segments of customer-contract pairs by how they deal with the company."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.sources import tables
from omnicx.spec import DEFAULT_SPEC, FeatureSpec

MEASURES = ("reclamaciones", "sesiones", "acciones_web", "acciones_otros")


def contact_measures(customer_table: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per pair: claims, web sessions, and web and other actions over all categories."""
    total = lambda part: sum((F.col(f"{c}_{part}") for c in spec.channel_order[1:]), F.col(f"{spec.channel_order[0]}_{part}"))
    values = (F.coalesce("reclamaciones", F.lit(0)), F.coalesce("sesiones_total", F.lit(0)), total("Web"), total("Otros"))
    return customer_table.select(*spec.keys, *[v.cast("long").alias(m) for v, m in zip(values, MEASURES, strict=True)])


def customer_segments(customer_table: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, segments: int = 5, tries: int = 5, seed: int = 1) -> DataFrame:
    """Each pair with its `segmento`, from k-means over the standardised logarithms of the four measures.

    Pairs with equal measures are one weighted point, so they share a segment
    and a large group of inactive pairs costs no more than one. Of several
    starts, the one with the smallest distances wins among those that leave
    the fewest segments empty. Fewer distinct points than segments give one segment each.
    """
    measures = tables.stored(contact_measures(customer_table, spec), "segment-measures")
    logs = [F.log1p(m) for m in MEASURES]
    stats = measures.agg(*[f(x).alias(f"{name}_{m}") for x, m in zip(logs, MEASURES, strict=True) for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    scaled = F.array(*[(x - stats[f"mean_{m}"]) / stats[f"spread_{m}"] if stats[f"spread_{m}"] else F.lit(0.0) for x, m in zip(logs, MEASURES, strict=True)])
    points = tables.stored(measures.groupBy(*MEASURES).agg(F.count("*").cast("double").alias("pairs")).withColumn("scaled", scaled), "segment-points")
    points = points.withColumn("features", array_to_vector("scaled"))
    if points.isEmpty():
        return measures.select(*spec.keys, F.lit(0).alias("segmento"))
    fits = [KMeans(k=segments, maxIter=200, tol=1e-6, seed=seed + i, weightCol="pairs").fit(points) for i in range(tries)]
    best = min(fits, key=lambda fit: (-sum(size > 0 for size in fit.summary.clusterSizes), fit.summary.trainingCost))
    assigned = best.transform(points).select(*MEASURES, F.col("prediction").alias("segmento"))
    return measures.join(assigned, list(MEASURES)).select(*spec.keys, "segmento")
