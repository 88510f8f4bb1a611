"""Exports choose their rows first and give only those the wide features."""

import os

import pytest
from pyspark.sql import functions as F

from omnicx.plans import feature_tables as ft
from omnicx.plans import jobs
from omnicx.sources.loader import Sources
from omnicx.spec import DEFAULT_SPEC as SPEC


@pytest.fixture()
def repeated(spark, sf0001, scratch):
    """The smallest tables with every tenth contract stored twice and every tenth customer in two versions."""
    for name in os.listdir(sf0001):
        rows = spark.read.parquet(os.path.join(sf0001, name))
        if name == "contracts.parquet":
            rows = rows.union(rows.where("cod_contrato % 10 = 0"))
        if name == "customers.parquet":
            rows = rows.union(rows.where("cod_cliente % 10 = 0").withColumn("can_antiguedad", F.lit(-5)))
        rows.write.parquet(os.path.join(scratch, name))
    return scratch


@pytest.mark.parametrize(("export", "whole"), [
    (jobs._action_export_rows, lambda src: ft.action_export_rows(ft.action_table(src, SPEC), SPEC)),
    (jobs._customer_export_rows, lambda src: ft.customer_export_rows(ft.customer_table(src, SPEC), SPEC))])
def test_rows_are_chosen_before_they_get_features(spark, repeated, export, whole):
    expected = whole(Sources(spark, repeated)).persist()
    everything = export(spark, repeated, 10**6)
    assert everything.columns == expected.columns
    assert everything.exceptAll(expected).isEmpty() and expected.exceptAll(everything).isEmpty()
    some = export(spark, repeated, 40)
    # The features are computed from at most the 40 chosen rows, which are stored by then.
    assert "export-chosen" in some._jdf.queryExecution().executedPlan().toString() or "export-chosen" in "".join(some.inputFiles())
    assert some.count() == 40 and some.exceptAll(expected).isEmpty()
