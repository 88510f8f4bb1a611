"""The feature tables, composed from the operators.

`customer_base` -> `customer_enriched` (+ billing, claims, sessions, topics)
-> `action_table` (actions reaching each pair) -> `customer_table`
(+ channel counts per category). All are lazy DataFrames; the pipeline in
`omnicx.plans.pipeline` writes them in turn so later steps read stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.operators import actions as act
from omnicx.operators import customers as cust
from omnicx.operators import facts, web
from omnicx.sources.loader import Sources
from omnicx.spec import DEFAULT_SPEC, FeatureSpec


def feature_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    """The 35 enrichment features, in table order."""
    cols = ["importe_medio", "reclamaciones", "sesiones_total", "sesiones_ult_mes", "sesiones_ult_anyo"]
    for name, _ in spec.topics:
        cols += [name, f"prim_{name}", f"ult_{name}"]
    return cols


def _to_pair_keys(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    (wc, wk), (ck, kk) = spec.web_keys, spec.keys
    return df.withColumnRenamed(wc, ck).withColumnRenamed(wk, kk)


def customer_base(src: Sources, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return cust.customer_base(src.customers, src.contracts, spec)


def enrich(base: DataFrame, features: list[DataFrame], spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Left-join per-pair feature tables onto the base; misses stay NULL.

    All joins use the same key order, so after the base is partitioned by
    the pair once, each feature table is the only side that shuffles.
    """
    keys = list(spec.keys)
    out = base
    for f in features:
        out = out.join(f, keys, "left")
    return out


def customer_enriched(src: Sources, spec: FeatureSpec = DEFAULT_SPEC, base: DataFrame | None = None) -> DataFrame:
    """Customer base plus 35 billing, claim, session and web-topic features (108 columns)."""
    base = customer_base(src, spec) if base is None else base
    features = [
        facts.invoice_mean(src.invoices, spec.keys),
        facts.claim_count(src.claims, spec.keys),
        _to_pair_keys(web.session_sums(src.daily_sessions, spec), spec),
        _to_pair_keys(web.topic_features(src.web_events, spec), spec),
    ]
    out = enrich(base, features, spec)
    return out.select(*base.columns, *feature_columns(spec))


def customer_actions(src: Sources, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return act.customer_actions(src.actions, src.interactions, spec)


def contract_actions(src: Sources, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return act.contract_actions(src.actions, src.interactions, spec)


def action_table(src: Sources, spec: FeatureSpec = DEFAULT_SPEC, enriched: DataFrame | None = None,
                 cust_actions: DataFrame | None = None, contr_actions: DataFrame | None = None) -> DataFrame:
    """One row per distinct (action, reached pair) with the pair's enriched columns (129)."""
    enriched = customer_enriched(src, spec) if enriched is None else enriched
    ca = customer_actions(src, spec) if cust_actions is None else cust_actions
    ka = contract_actions(src, spec) if contr_actions is None else contr_actions
    return act.attach_actions(ca, ka, enriched, spec)


def action_links(src: Sources, spec: FeatureSpec = DEFAULT_SPEC, pairs: DataFrame | None = None) -> DataFrame:
    """Action rows with only the reached pair's key: the narrow form for counting.

    The base has exactly one row per enriched row, so joining its keys gives
    the same rows as the full action table without carrying 106 columns.
    """
    pairs = customer_base(src, spec).select(*spec.keys) if pairs is None else pairs
    return act.attach_actions(customer_actions(src, spec), contract_actions(src, spec), pairs, spec)


def action_channel_counts(src: Sources, spec: FeatureSpec = DEFAULT_SPEC,
                          action_rows: DataFrame | None = None) -> DataFrame:
    rows = action_links(src, spec) if action_rows is None else action_rows
    return act.action_channel_counts(rows, spec)


def channel_pivot(src: Sources, spec: FeatureSpec = DEFAULT_SPEC, counts: DataFrame | None = None) -> DataFrame:
    counts = action_channel_counts(src, spec) if counts is None else counts
    return act.channel_pivot(counts, spec)


def customer_table(src: Sources, spec: FeatureSpec = DEFAULT_SPEC, enriched: DataFrame | None = None,
                   counts: DataFrame | None = None, base: DataFrame | None = None) -> DataFrame:
    """The flagship table: enriched features plus 18 channel counts, one row per pair (126).

    A stored `base` spares computing the customer base for each part of the table.
    """
    enriched = customer_enriched(src, spec, base) if enriched is None else enriched
    if counts is None and base is not None:
        counts = action_channel_counts(src, spec, action_links(src, spec, base.select(*spec.keys)))
    pivot = act.channel_pivot(action_channel_counts(src, spec) if counts is None else counts, spec)
    return act.with_channel_counts(enriched, pivot, spec)


def customer_table_fanout(src: Sources, spec: FeatureSpec = DEFAULT_SPEC, enriched: DataFrame | None = None,
                          counts: DataFrame | None = None) -> DataFrame:
    """The customer table in its original left-join form, repeating pairs per other channel."""
    enriched = customer_enriched(src, spec) if enriched is None else enriched
    counts = action_channel_counts(src, spec) if counts is None else counts
    return act.with_channel_counts_fanout(enriched, counts, spec)


def action_export_rows(table: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Classified action-table rows without the comment and the customer-identifying columns."""
    drop = {"des_comentario", *spec.export_dropped}
    return table.where(F.col("tipo") != F.lit("")).select(*[c for c in table.columns if c not in drop])


def customer_export_rows(table: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Customer-table rows without the customer-identifying columns (111 columns)."""
    drop = set(spec.export_dropped)
    return table.select(*[c for c in table.columns if c not in drop])
