"""CRM actions: classification, channel attachment and per-pair counts.

An action points either at a customer or at a contract, named by an entity
type and a key stored as padded text. Customer-level actions reach every
contract of the customer; contract-level ones reach their contract only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnicx.functions import classify_codes, strip_spaces, timestamp_to_date, zero_fill
from omnicx.spec import DEFAULT_SPEC, FeatureSpec

# The 21 columns of a cleaned action row, in table order.
ACTION_COLUMNS = (
    "des_comentario", "cod_sociedad", "cod_accion_cliente", "cod_interac_cli", "cod_usuario",
    "cod_cla_ent_adicio", "cod_subtip_acc_cli", "tipo", "cod_mot_acc_cli", "cod_tip_acc_cli",
    "cod_accion_usuario", "cod_clave_entidad", "cod_entidad", "feh_fecha_alta", "feh_fecha_modif",
    "tip_cer_accion", "cod_mdo_ala_acc", "cod_ident_canal", "cod_llamada", "feh_fecha_hora", "tip_canal",
)

_STRIPPED_ACTION_TEXT = (
    "cod_interac_cli", "cod_usuario", "cod_cla_ent_adicio", "cod_subtip_acc_cli", "cod_mot_acc_cli",
    "cod_tip_acc_cli", "cod_accion_usuario", "cod_clave_entidad", "cod_entidad", "tip_cer_accion",
    "cod_mdo_ala_acc",
)


def classify_action_subtypes(actions: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per action row: id, stripped subtype and its category ('' when none)."""
    return actions.select(
        "cod_accion_cliente",
        strip_spaces("cod_subtip_acc_cli").alias("cod_subtip_acc_cli"),
        classify_codes("cod_subtip_acc_cli", spec.taxonomy).alias("tipo"))


def entity_actions(actions: DataFrame, interactions: DataFrame, entity: str,
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Cleaned, categorised actions of one entity type, paired with their contacts.

    Every stored version is kept and repeated rows on either side multiply,
    as an inner equi-join on the stripped contact id does. The channel is
    kept as stored, so 'WE ' is not web.
    """
    # The `contains` test is implied by the stripped equality; unlike it, the
    # Parquet reader can evaluate it while scanning.
    a = (actions.where(F.col("cod_entidad").contains(entity) & (strip_spaces("cod_entidad") == F.lit(entity)))
         .withColumn("_contact", strip_spaces("cod_interac_cli")))
    i = interactions.select(
        strip_spaces("cod_interac_cli").alias("_contact"), "cod_ident_canal",
        strip_spaces("cod_llamada").alias("cod_llamada"), "feh_fecha_hora", "tip_canal")
    joined = a.join(i, "_contact", "inner")
    cols: dict[str, Column] = {
        "des_comentario": F.col("des_comentario"),
        "cod_sociedad": F.col("cod_sociedad"),
        "cod_accion_cliente": F.col("cod_accion_cliente"),
        "tipo": classify_codes("cod_subtip_acc_cli", spec.taxonomy),
        "feh_fecha_alta": timestamp_to_date("feh_fecha_alta"),
        "feh_fecha_modif": timestamp_to_date("feh_fecha_modif"),
        "cod_ident_canal": F.col("cod_ident_canal"),
        "cod_llamada": F.col("cod_llamada"),
        "feh_fecha_hora": F.col("feh_fecha_hora"),
        "tip_canal": F.col("tip_canal"),
    }
    for c in _STRIPPED_ACTION_TEXT:
        cols[c] = strip_spaces(c)
    return joined.select(*[cols[c].alias(c) for c in ACTION_COLUMNS])


def customer_actions(actions: DataFrame, interactions: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return entity_actions(actions, interactions, spec.customer_entity, spec)


def contract_actions(actions: DataFrame, interactions: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return entity_actions(actions, interactions, spec.contract_entity, spec)


def canonical_id(text: Column | str) -> Column:
    """The bigint whose plain decimal text equals `text`, else NULL.

    Equivalent to comparing the id's text form with the key text, so '007',
    ' 7' or '7x' match nothing, while the join itself runs on bigints.
    """
    t = F.col(text) if isinstance(text, str) else text
    as_long = t.try_cast("bigint")
    return F.when(as_long.cast("string") == t, as_long)


def attach_actions(cust_actions: DataFrame, contr_actions: DataFrame, pairs: DataFrame,
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Action rows joined to the customer-contract rows they reach.

    Each branch is de-duplicated on its action columns before the join.
    That equals de-duplicating the joined rows, because `pairs` rows are
    distinct and the two branches differ in their entity type; it also
    keeps the shuffle to the narrow action rows instead of the wide join
    output. `pairs` may carry any further columns (the enriched features).
    """
    ck, kk = spec.keys
    key = strip_spaces("cod_clave_entidad")
    by_customer = (cust_actions.distinct().withColumn("_k", canonical_id(key))
                   .join(pairs.withColumnRenamed(ck, "_k"), "_k", "inner")
                   .withColumnRenamed("_k", ck))
    by_contract = (contr_actions.distinct().withColumn("_k", canonical_id(key))
                   .join(pairs.withColumnRenamed(kk, "_k"), "_k", "inner")
                   .withColumnRenamed("_k", kk))
    out_cols = [*cust_actions.columns, *pairs.columns]
    return by_customer.select(*out_cols).unionByName(by_contract.select(*out_cols))


def action_channel_counts(action_rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Classified action rows per (pair, category, channel as stored)."""
    ck, kk = spec.keys
    return (action_rows.where(F.col("tipo") != F.lit(""))
            .groupBy(ck, kk, "tipo", "tip_canal").agg(F.count(F.lit(1)).alias("total")))


def channel_column_names(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    return [f"{c}_{part}" for c in spec.channel_order for part in ("Web", "Otros", "Total")]


def channel_pivot(counts: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Web, other and total counts per pair for each category, in one aggregation.

    Conditional sums over the narrow count table replace a pivot or a chain
    of joins: one shuffle on the pair key. A NULL channel counts nowhere.
    """
    ck, kk = spec.keys
    canal, web = F.col("tip_canal"), F.lit(spec.web_channel)
    aggs = []
    for c in spec.channel_order:
        is_c = F.col("tipo") == F.lit(c)
        aggs += [F.sum(F.when(is_c & (canal == web), F.col("total"))).alias(f"{c}_Web"),
                 F.sum(F.when(is_c & canal.isNotNull() & (canal != web), F.col("total"))).alias(f"{c}_Otros")]
    wide = counts.groupBy(ck, kk).agg(*aggs)
    cols = [ck, kk]
    for c in spec.channel_order:
        w, o = zero_fill(f"{c}_Web"), zero_fill(f"{c}_Otros")
        cols += [w.alias(f"{c}_Web"), o.alias(f"{c}_Otros"), (w + o).alias(f"{c}_Total")]
    return wide.select(*cols)


def with_channel_counts(enriched: DataFrame, pivot: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Enriched rows plus the 18 zero-filled channel counts (one row per pair)."""
    ck, kk = spec.keys
    names = channel_column_names(spec)
    joined = enriched.join(pivot, [ck, kk], "left")
    return joined.select(*enriched.columns, *[zero_fill(n).cast("bigint").alias(n) for n in names])


def with_channel_counts_fanout(enriched: DataFrame, counts: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The original left-join form: one row per other-channel group, multiplied across categories.

    Per pair, one aggregation gathers each category's web total and the list
    of its non-web group totals (at most one per channel code); exploding
    each list, empty ones as a single 0, yields exactly the rows a chain of
    left joins per category would, with one shuffle instead of twelve joins.
    """
    ck, kk = spec.keys
    canal, web = F.col("tip_canal"), F.lit(spec.web_channel)
    aggs = []
    for c in spec.channel_order:
        is_c = F.col("tipo") == F.lit(c)
        aggs += [F.sum(F.when(is_c & (canal == web), F.col("total"))).alias(f"{c}_Web"),
                 F.collect_list(F.when(is_c & canal.isNotNull() & (canal != web), F.col("total"))).alias(f"_o_{c}")]
    per_pair = counts.groupBy(ck, kk).agg(*aggs)
    for c in spec.channel_order:
        per_pair = per_pair.withColumn(f"{c}_Otros", F.explode_outer(f"_o_{c}")).drop(f"_o_{c}")
    out = enriched.join(per_pair, [ck, kk], "left")
    cols = []
    for c in spec.channel_order:
        wv, ov = zero_fill(f"{c}_Web"), zero_fill(f"{c}_Otros")
        cols += [wv.alias(f"{c}_Web"), ov.alias(f"{c}_Otros"), (wv + ov).alias(f"{c}_Total")]
    return out.select(*enriched.columns, *cols)


def latest_action_versions(actions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One current row per non-NULL action id.

    The winner has the latest modification time (NULL lowest), then the
    latest load date; remaining ties go to the greatest row, so the choice
    is deterministic. Columns `within` follow from the id; rows that are
    partitioned by them already aren't moved.
    """
    keys = [*within, "cod_accion_cliente"]
    rest = [c for c in actions.columns if c not in (*keys, "feh_fecha_modif", "fec_carga")]
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, ["feh_fecha_modif", "fec_carga", *rest]))
    return (actions.where(F.col("cod_accion_cliente").isNotNull())
            .withColumn("_place", F.row_number().over(latest_first)).where("_place = 1").drop("_place"))
