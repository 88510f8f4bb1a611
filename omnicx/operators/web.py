"""Self-service web activity: topic visits and daily sessions.

One scan of the page-hit log serves all topics: each hit is expanded into
the topics its URL names (case-sensitive substring tests, several per URL
allowed) and aggregated once, instead of one filtered scan per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.functions import date_key, epoch_ms_to_date
from omnicx.spec import DEFAULT_SPEC, FeatureSpec


def topic_hits(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (hit, matching topic) with column `tema`; unmatched hits vanish."""
    url = F.col("url")
    matches = F.array(*[F.when(url.contains(marker), F.lit(name)) for name, marker in spec.topics])
    return (events.where(url.isNotNull())
            .withColumn("tema", F.explode(F.filter(matches, lambda t: t.isNotNull()))))


def topic_activity(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (cliente, contrato, tema): distinct sessions and first and last hit (epoch ms)."""
    ck, kk = spec.web_keys
    return (topic_hits(events.select(ck, kk, "session_id", "url", "fecha_evento"), spec)
            .groupBy(ck, kk, "tema")
            .agg(F.count_distinct("session_id").alias("sesiones"),
                 F.min("fecha_evento").alias("min_evento"),
                 F.max("fecha_evento").alias("max_evento")))


def topic_features(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Wide per-pair topic features: `<topic>`, `prim_<topic>`, `ult_<topic>`.

    Hits are first reduced to one row per (pair, topic, session), which
    de-duplicates sessions and spreads a busy pair over many tasks; the
    second aggregation widens to one row per pair on the pair key, the same
    partitioning the join into the customer table uses. A topic without
    hits for the pair gives NULL in all three columns.
    """
    ck, kk = spec.web_keys
    per_session = (topic_hits(events.select(ck, kk, "session_id", "url", "fecha_evento"), spec)
                   .groupBy(ck, kk, "tema", "session_id")
                   .agg(F.min("fecha_evento").alias("mn"), F.max("fecha_evento").alias("mx")))
    aggs = []
    for name, _ in spec.topics:
        hit = F.col("tema") == F.lit(name)
        aggs += [
            F.when(F.max(F.when(hit, F.lit(1))).isNotNull(),
                   F.count(F.when(hit, F.col("session_id")))).alias(name),
            epoch_ms_to_date(F.min(F.when(hit, F.col("mn")))).alias(f"prim_{name}"),
            epoch_ms_to_date(F.max(F.when(hit, F.col("mx")))).alias(f"ult_{name}"),
        ]
    return per_session.groupBy(ck, kk).agg(*aggs)


def session_sums(daily: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per pair: sums of positive daily sessions before the analysis date, last year, last month.

    One pass serves the three periods. The plain `year` bound lets Parquet
    skip row groups (and partitions, when the table is partitioned by year).
    """
    ck, kk = spec.web_keys
    k = date_key("year", "month", "day")
    s = F.col("sesiones")
    qualifying = daily.where((s > 0) & (F.col("year") <= spec.as_of.year) & (k < spec.as_of_key))
    return (qualifying.groupBy(ck, kk)
            .agg(F.sum(s).alias("sesiones_total"),
                 F.sum(F.when(k >= spec.months_back_key(12), s)).alias("sesiones_ult_anyo"),
                 F.sum(F.when(k >= spec.months_back_key(1), s)).alias("sesiones_ult_mes")))


def daily_sessions_from_web(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (pair, UTC day): number of distinct non-NULL sessions with a hit that day."""
    ck, kk = spec.web_keys
    day = epoch_ms_to_date("fecha_evento")
    return (events.select(ck, kk, "session_id", day.alias("dia"))
            .groupBy(ck, kk, "dia")
            .agg(F.count_distinct("session_id").alias("sesiones"))
            .select(ck, kk, F.year("dia").alias("year"), F.month("dia").alias("month"),
                    F.dayofmonth("dia").alias("day"), "sesiones"))


def topic_features_from_activity(activity: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The wide per-pair topic features from an already computed long topic table.

    Gives the same result as `topic_features` on the raw log, so a pipeline
    that has stored the long table never scans the page-hit log twice.
    """
    ck, kk = spec.web_keys
    aggs = []
    for name, _ in spec.topics:
        hit = F.col("tema") == F.lit(name)
        aggs += [F.max(F.when(hit, F.col("sesiones"))).alias(name),
                 epoch_ms_to_date(F.max(F.when(hit, F.col("min_evento")))).alias(f"prim_{name}"),
                 epoch_ms_to_date(F.max(F.when(hit, F.col("max_evento")))).alias(f"ult_{name}")]
    return activity.groupBy(ck, kk).agg(*aggs)
