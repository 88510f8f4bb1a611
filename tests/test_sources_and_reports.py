"""Declared schemas are enforced; approximate reports stay within their error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from omnicx.operators import reports
from omnicx.operators.web import topic_hits
from omnicx.plans import jobs
from omnicx.sources.loader import SourceSchemaError, read_source


def test_missing_column_names_source_and_column(spark, sf0001, scratch):
    folder = os.path.join(scratch, "src")
    spark.read.parquet(os.path.join(sf0001, "claims.parquet")).drop("tip_estado").write.parquet(
        os.path.join(folder, "claims.parquet"))
    with pytest.raises(SourceSchemaError, match="claims.*tip_estado"):
        read_source(spark, folder, "claims")


def test_wrong_type_names_source_and_column(spark, sf0001, scratch):
    folder = os.path.join(scratch, "src2")
    (spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
        .withColumn("fecha_evento", F.col("fecha_evento").cast("string"))
        .write.parquet(os.path.join(folder, "web_events.parquet")))
    with pytest.raises(SourceSchemaError, match="web_events.*fecha_evento"):
        read_source(spark, folder, "web_events")


def test_missing_source_fails_the_rebuild(spark, scratch):
    with pytest.raises(SourceSchemaError):
        jobs.build_all_feature_tables(spark, os.path.join(scratch, "nothing-here"))


def test_approximate_reports_within_bounds(spark, sf001):
    events = read_source(spark, sf001, "web_events")
    exact = {r.tema: r.n for r in topic_hits(events).groupBy("tema").agg(
        F.count_distinct("session_id").alias("n")).collect()}
    approx = {r.tema: r.sesiones for r in reports.approx_topic_sessions(events).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    month = F.date_format(F.date_from_unix_date(F.floor(F.col("fecha_evento") / 86400000).cast("int")), "yyyy-MM")
    exact_m = {r.mes: r.n for r in events.groupBy(month.alias("mes")).agg(F.count_distinct("cliente").alias("n")).collect()}
    approx_m = {r.mes: r.clientes for r in reports.approx_active_customers_by_month(events).collect()}
    assert approx_m.keys() == exact_m.keys()
    assert all(abs(approx_m[m] - exact_m[m]) <= 0.03 * exact_m[m] for m in exact_m)


def test_invoice_quantiles_rank_within_one_percent(spark, sf001):
    invoices = read_source(spark, sf001, "invoices")
    got = {r.tip_factura: r for r in reports.approx_invoice_quantiles(invoices).collect()}
    for kind, row in got.items():
        amounts = sorted(r[0] for r in invoices.where(F.trim("tip_factura") == kind)
                         .where(F.col("imp_total_factu").isNotNull()).select("imp_total_factu").collect())
        n = len(amounts)
        assert row.facturas == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for a in amounts if a < value)
            hi = sum(1 for a in amounts if a <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_a_complaint_counts_once_per_group(spark):
    # Made-up pairs: one customer with two contracts of one tariff, reached by the same complaint.
    base = spark.createDataFrame([(1, 10, "T1", "S"), (1, 11, "T1", "S"), (2, 20, "T1", "S")],
                                 "cod_cliente long, cod_contrato long, tip_tarifa_boe string, cod_segmento_1 string")
    actions = spark.createDataFrame([(1, 10, 7, "QuejasReclamaciones"), (1, 11, 7, "QuejasReclamaciones")],
                                    "cod_cliente long, cod_contrato long, cod_accion_cliente long, tipo string")
    row = reports.complaint_rate_by_segment(base, actions).first()
    assert (row.contratos, row.quejas, row.contratos_con_queja) == (3, 1, 2)
