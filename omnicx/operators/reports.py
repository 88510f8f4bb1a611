"""Business summaries and approximate counts over the feature tables and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnicx.functions import epoch_ms_to_date, strip_spaces
from omnicx.operators.actions import canonical_id
from omnicx.operators.web import topic_hits
from omnicx.spec import DEFAULT_SPEC, FeatureSpec


def ebilling_rate_by_segment(base: DataFrame, label: str = "ind_facturacion_eltrn") -> DataFrame:
    """Contracts and e-billing share per (tariff, customer segment)."""
    lab = F.col(label)
    return (base.groupBy("tip_tarifa_boe", "cod_segmento_1")
            .agg(F.count(F.lit(1)).alias("contratos"),
                 F.count_if(lab == 1).alias("con_factura_electronica"),
                 F.count(lab).alias("_labelled"))
            .select("tip_tarifa_boe", "cod_segmento_1", "contratos", "con_factura_electronica",
                    F.try_divide(F.col("con_factura_electronica").cast("double"),
                                 F.col("_labelled").cast("double")).alias("tasa")))


def ebilling_by_web_visit(enriched: DataFrame, label: str = "ind_facturacion_eltrn",
                          visits: str = "facturaelectronica") -> DataFrame:
    """E-billing uptake of pairs that visited the e-billing pages against those that did not."""
    lab = F.col(label)
    visito = (F.coalesce(F.col(visits), F.lit(0)) >= 1).cast("int")
    return (enriched.groupBy(visito.alias("visito"))
            .agg(F.count(F.lit(1)).alias("contratos"), F.count(lab).alias("con_label"),
                 F.count_if(lab == 1).alias("con_factura_electronica"))
            .withColumn("tasa", F.try_divide(F.col("con_factura_electronica").cast("double"),
                                             F.col("con_label").cast("double"))))


def complaint_channel_by_month(action_rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                               category: str = "QuejasReclamaciones") -> DataFrame:
    """Monthly complaint actions split into web, other and unknown channel."""
    canal, web = F.col("tip_canal"), F.lit(spec.web_channel)
    monthly = (action_rows.where(F.col("tipo") == F.lit(category))
               .groupBy(F.date_format("feh_fecha_alta", "yyyy-MM").alias("mes"))
               .agg(F.count_if(canal == web).alias("web"),
                    F.count_if(canal.isNotNull() & (canal != web)).alias("otros"),
                    F.count_if(canal.isNull()).alias("sin_canal")))
    return monthly.select(
        "mes", "web", "otros", "sin_canal", (F.col("web") + F.col("otros") + F.col("sin_canal")).alias("total"),
        F.try_divide(F.col("web").cast("double"), (F.col("web") + F.col("otros")).cast("double")).alias("cuota_web"))


def customer_channel_mix(actions: DataFrame, interactions: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct contacts per customer and channel, linking contacts to customers through actions."""
    key = strip_spaces("cod_clave_entidad")
    links = (actions.where((strip_spaces("cod_entidad") == F.lit(spec.customer_entity)) & key.rlike("^[0-9]+$"))
             .select(canonical_id(key).alias("cliente"),
                     strip_spaces("cod_interac_cli").alias("_contact"))
             .where(F.col("cliente").isNotNull())
             .distinct())
    contacts = interactions.select(strip_spaces("cod_interac_cli").alias("_contact"), "tip_canal").distinct()
    return (links.join(contacts, "_contact", "inner")
            .groupBy("cliente", "tip_canal").agg(F.count_distinct("_contact").alias("contactos")))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows and share per non-NULL label value, with the largest-to-smallest class ratio."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("filas"))
    every = Window.partitionBy()
    smallest, largest = F.min("filas").over(every), F.max("filas").over(every)
    return counts.select(
        label, "filas", (F.col("filas") / F.sum("filas").over(every)).alias("cuota"),
        F.when(F.count(F.lit(1)).over(every) > 1, largest / smallest).alias("ratio"))


def approx_topic_sessions(events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions per web topic over the whole log (HyperLogLog++)."""
    return (topic_hits(events.select("session_id", "url"), spec)
            .groupBy("tema").agg(F.approx_count_distinct("session_id", rsd).alias("sesiones")))


def approx_invoice_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Invoice count and approximate median and 90th percentile per invoice kind."""
    amount = F.col("imp_total_factu")
    q = F.percentile_approx(amount, [0.5, 0.9], accuracy)
    return (invoices.groupBy(strip_spaces("tip_factura").alias("tip_factura"))
            .agg(F.count(amount).alias("facturas"), q.alias("_q"))
            .select("tip_factura", "facturas", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


def approx_active_customers_by_month(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with web hits per UTC month."""
    mes = F.date_format(epoch_ms_to_date("fecha_evento"), "yyyy-MM")
    return (events.select(mes.alias("mes"), "cliente")
            .groupBy("mes").agg(F.approx_count_distinct("cliente", rsd).alias("clientes")))


def complaint_rate_by_segment(base: DataFrame, action_rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                              category: str = "QuejasReclamaciones") -> DataFrame:
    """Complaint actions per 1,000 contracts, and contracts with any, per tariff and segment.

    A customer's complaint reaches all of its contracts, but counts once per group.
    """
    ck, kk = spec.keys
    group = ["tip_tarifa_boe", "cod_segmento_1"]
    complaints = action_rows.where(F.col("tipo") == F.lit(category)).select(ck, kk, "cod_accion_cliente").distinct()
    pair = F.struct(ck, kk)
    return (base.select(ck, kk, *group).join(complaints, [ck, kk], "left").groupBy(*group)
            .agg(F.count_distinct(pair).alias("contratos"), F.count_distinct("cod_accion_cliente").alias("quejas"),
                 F.count_distinct(F.when(F.col("cod_accion_cliente").isNotNull(), pair)).alias("contratos_con_queja"))
            .withColumn("quejas_por_mil", F.col("quejas") * F.lit(1000.0) / F.col("contratos")))
