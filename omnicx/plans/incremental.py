"""Incremental refresh of the customer table from the source rows of recent days.

Instead of rebuilding every pair, a refresh finds the pairs touched by source
rows dated on or after `since` — new invoices, claims, page hits, daily
session rows, action loads and contacts — plus pairs whose cleaned
customer or contract attributes changed or disappeared. Only those pairs
are recomputed, from their full history, and merged by key into the stored
table, which is bucketed by pair so a refresh rewrites only the buckets it
touches. Each completed refresh is recorded; repeating one, or restarting
one that stopped midway, leaves the same table because rows are replaced
by key.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicx.functions import epoch_ms_to_date, strip_spaces, timestamp_to_date
from omnicx.operators.actions import canonical_id
from omnicx.plans import feature_tables as ft
from omnicx.sources import tables
from omnicx.sources.loader import Sources
from omnicx.spec import DEFAULT_SPEC, FeatureSpec
from omnicx.streaming import merge

BASE_DIGEST = "_base_digest"


class DerivedSources(Sources):
    """Sources with some tables replaced by derived DataFrames."""

    def __init__(self, spark: SparkSession, source_dir: str, replaced: dict[str, DataFrame]):
        super().__init__(spark, source_dir)
        self._cache.update(replaced)


def _fact_dates(src: Sources) -> dict[str, tuple[DataFrame, tuple[str, str]]]:
    """Per fact table: its rows with a `_dia` event date, and its pair columns."""
    return {
        "invoices": (src.invoices.withColumn("_dia", F.col("fec_emision")), ("cod_cliente", "cod_contrato")),
        "claims": (src.claims.withColumn("_dia", timestamp_to_date("fec_reclamacion")), ("cod_cliente", "cod_contrato")),
        "web_events": (src.web_events.withColumn("_dia", epoch_ms_to_date("fecha_evento")), ("cliente", "contrato")),
        "daily_sessions": (src.daily_sessions.withColumn("_dia", F.make_date("year", "month", "day")),
                           ("cliente", "contrato")),
    }


def sources_before(spark: SparkSession, source_dir: str, cutoff: dt.date) -> Sources:
    """The sources as they stood before `cutoff`: fact rows, loads and contacts dated earlier."""
    src = Sources(spark, source_dir)
    replaced = {name: df.where(F.col("_dia") < F.lit(cutoff)).drop("_dia")
                for name, (df, _) in _fact_dates(src).items()}
    replaced["actions"] = src.actions.where(F.col("fec_carga") < F.lit(cutoff))
    replaced["interactions"] = src.interactions.where(timestamp_to_date("feh_fecha_hora") < F.lit(cutoff))
    return DerivedSources(spark, source_dir, replaced)


def _action_pairs(actions: DataFrame, base_keys: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Pairs reached by the given action rows (customer-level ones reach every contract)."""
    ck, kk = spec.keys
    entity, key = strip_spaces("cod_entidad"), canonical_id(strip_spaces("cod_clave_entidad"))
    by_customer = actions.where(entity == spec.customer_entity).select(key.alias(ck)).distinct()
    by_contract = actions.where(entity == spec.contract_entity).select(key.alias(kk)).distinct()
    return (base_keys.join(by_customer, ck, "left_semi")
            .unionByName(base_keys.join(by_contract, kk, "left_semi")))


def base_digest(base: DataFrame) -> DataFrame:
    """Pair keys with a digest of the whole cleaned base row, to spot attribute changes."""
    return base.select(*DEFAULT_SPEC.keys, F.sha2(F.to_json(F.struct(*base.columns)), 256).alias(BASE_DIGEST))


def changed_pairs(src: Sources, since: dt.date, stored_digests: DataFrame | None,
                  spec: FeatureSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """(pairs to recompute, pairs to delete) for the changes dated on or after `since`."""
    ck, kk = spec.keys
    base = tables.stored(ft.customer_base(src, spec), "refresh-base")
    keys = base.select(ck, kk)
    parts = []
    for df, (c, k) in _fact_dates(src).values():
        parts.append(df.where(F.col("_dia") >= F.lit(since)).select(F.col(c).alias(ck), F.col(k).alias(kk)))
    new_contacts = (src.interactions.where(timestamp_to_date("feh_fecha_hora") >= F.lit(since))
                    .select(strip_spaces("cod_interac_cli").alias("_contact")).distinct())
    touched_actions = src.actions.where(F.col("fec_carga") >= F.lit(since)).unionByName(
        src.actions.withColumn("_contact", strip_spaces("cod_interac_cli"))
        .join(new_contacts, "_contact", "left_semi").drop("_contact"))
    parts.append(_action_pairs(touched_actions, keys, spec))
    removed = None
    if stored_digests is not None:
        fresh = base_digest(base)
        parts.append(fresh.join(stored_digests, [ck, kk, BASE_DIGEST], "left_anti").select(ck, kk))
        removed = stored_digests.select(ck, kk).join(keys, [ck, kk], "left_anti")
    touched = parts[0]
    for p in parts[1:]:
        touched = touched.unionByName(p)
    return touched.join(keys, [ck, kk], "left_semi").distinct(), removed


def restricted_sources(src: Sources, pairs: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, few: bool = False) -> Sources:
    """Sources cut down to the rows that feed the given pairs.

    `few` says that the pairs fit into every task's memory whatever the size of
    the sources, so that the sources are filtered where they are read.
    """
    ck, kk = spec.keys
    wc, wk = spec.web_keys
    sent = F.broadcast if few else (lambda df: df)
    customers = pairs.select(ck).distinct()
    contracts = pairs.select(kk).distinct()
    # Either kind of id lets an action pass; one that names the other kind reaches none of the pairs.
    ids = customers.withColumnRenamed(ck, "_k").unionByName(contracts.withColumnRenamed(kk, "_k"))
    acts = src.actions.withColumn("_k", canonical_id(strip_spaces("cod_clave_entidad"))).join(sent(ids), "_k", "left_semi")
    web_pairs = sent(pairs.select(F.col(ck).alias(wc), F.col(kk).alias(wk)))
    replaced = {
        "customers": src.customers.join(sent(customers), ck, "left_semi"),
        "contracts": src.contracts.join(sent(contracts), kk, "left_semi"),
        "invoices": src.invoices.join(sent(pairs), [ck, kk], "left_semi"),
        "claims": src.claims.join(sent(pairs), [ck, kk], "left_semi"),
        "web_events": src.web_events.join(web_pairs, [wc, wk], "left_semi"),
        "daily_sessions": src.daily_sessions.join(web_pairs, [wc, wk], "left_semi"),
        "actions": acts.drop("_k"),
    }
    return DerivedSources(src.spark, src.source_dir, replaced)


def _rows_with_digest(src: Sources, spec: FeatureSpec) -> DataFrame:
    """The customer table of the sources, with each row's base digest; the base is computed once for all its uses."""
    base = tables.stored(ft.customer_base(src, spec), "table-base")
    return ft.customer_table(src, spec, base=base).join(base_digest(base), list(spec.keys), "inner")


def full_build(spark: SparkSession, src: Sources, table_path: str, spec: FeatureSpec = DEFAULT_SPEC) -> None:
    """Write the whole customer table, bucketed by pair, with each row's base digest."""
    merge.upsert(spark, table_path, _rows_with_digest(src, spec), list(spec.keys))


def refresh(spark: SparkSession, source_dir: str, table_path: str, since: dt.date,
            spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Bring the stored customer table up to date with changes dated on or after `since`."""
    src = Sources(spark, source_dir)
    keys = list(spec.keys)
    stored = merge.stored_rows(spark, table_path, keys).select(*keys, BASE_DIGEST).checkpoint()
    touched, removed = changed_pairs(src, since, stored, spec)
    touched = touched.checkpoint()
    merge.upsert(spark, table_path, _rows_with_digest(restricted_sources(src, touched, spec), spec), keys)
    if removed is not None:
        merge.delete_keys(table_path, removed, keys)
    done = spark.createDataFrame([(since, dt.datetime.now(dt.timezone.utc))], "desde date, fecha timestamp")
    done.write.mode("append").parquet(os.path.join(os.path.dirname(table_path), "refreshes"))
    return merge.stored_rows(spark, table_path, keys).drop(BASE_DIGEST)
