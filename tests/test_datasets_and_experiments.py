"""Task data sets are balanced exactly and labelled by their rules; experiments report consistent metrics."""

import pytest
from pyspark.sql import functions as F

from omnicx.plans import datasets as ds
from omnicx.plans import feature_tables as ft
from omnicx.plans import jobs
from omnicx.sources.loader import Sources


def test_ebilling_dataset_is_balanced_and_labelled(spark, sf001):
    table = ft.customer_table(Sources(spark, sf001))
    chosen = ds.ebilling_dataset(table, 150_000, seed=1)
    counts = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    minority = table.where("ind_facturacion_eltrn IS NOT NULL").groupBy("ind_facturacion_eltrn").count() \
        .agg(F.min("count")).first()[0]
    assert counts == {0.0: minority, 1.0: minority}
    assert chosen.where(F.col("label") != F.col("ind_facturacion_eltrn").cast("double")).count() == 0
    assert chosen.select("cod_cliente", "cod_contrato").distinct().count() == 2 * minority
    small = ds.ebilling_dataset(table, 100, seed=1)
    assert {r.label: r["count"] for r in small.groupBy("label").count().collect()} == {0.0: 100, 1.0: 100}


def test_complaint_dataset_labels_exact_web_code(spark, sf001):
    rows = ft.action_links(Sources(spark, sf001))
    chosen = ds.complaint_channel_dataset(rows, 90_000, seed=1)
    assert chosen.where("tipo <> 'QuejasReclamaciones' OR tip_canal IS NULL").count() == 0
    assert chosen.where("(tip_canal = 'WE') <> (label = 1.0)").count() == 0
    counts = [r["count"] for r in chosen.groupBy("label").count().collect()]
    assert len(counts) == 2 and counts[0] == counts[1]


def test_experiment_reports_five_consistent_models(spark, sf001):
    table = jobs.ebilling_experiment(spark, sf001)
    rows = table.collect()
    assert sorted(r.modelo for r in rows) == sorted(["logistic_regression", "decision_tree", "random_forest",
                                                      "gbt", "linear_svm"])
    for r in rows:
        assert r.error == pytest.approx(1 - r.accuracy)
        if r.precision is not None and r.recall is not None and r.precision + r.recall > 0:
            assert r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall))
        assert r.specificity == pytest.approx(1 - r.fpr)
        assert 0.0 <= r.auc <= 1.0
    best = max(r.auc for r in rows)
    assert [r.rango for r in rows if r.auc == best] == [1] * sum(1 for r in rows if r.auc == best)


def test_only_drawn_rows_get_the_wide_features(spark, sf0001, monkeypatch):
    src = Sources(spark, sf0001)
    whole = {ds.EBILLING: ds.ebilling_dataset(ft.customer_table(src)), ds.COMPLAINT_CHANNEL: ds.complaint_channel_dataset(ft.action_table(src))}
    widened, enriched = [], ft.customer_enriched
    monkeypatch.setattr(ft, "customer_enriched", lambda *args: widened.append(enriched(*args)) or widened[-1])
    for task, expected in whole.items():
        got = jobs._task_dataset(spark, sf0001, task, ds.DEFAULT_SEED)
        assert got.columns == expected.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
        assert 0 < widened[-1].count() <= got.count()


def test_facts_of_undrawn_pairs_are_left_out_before_they_are_grouped(spark, sf0001, monkeypatch):
    used, enriched = [], ft.customer_enriched
    monkeypatch.setattr(ft, "customer_enriched", lambda *args: used.append(args[0]) or enriched(*args))
    for task in (ds.EBILLING, ds.COMPLAINT_CHANNEL):
        drawn = jobs._task_dataset(spark, sf0001, task, ds.DEFAULT_SEED)
        keys = ["cod_cliente", "cod_contrato"]
        assert used[-1].invoices.count() > 0
        assert used[-1].invoices.join(drawn.select(*keys), keys, "left_anti").count() == 0
