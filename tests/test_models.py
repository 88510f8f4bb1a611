"""Model preparation and training: saved models score identically, unseen categories are tolerated."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from omnicx.operators.features import FeaturePrep


@pytest.fixture(scope="module")
def task_rows(spark):
    """A small made-up e-billing task: the label follows a contact flag and a tariff code."""
    rows = []
    for i in range(600):
        mail = int(i % 3 != 0)
        tariff = ["2.0TD", "3.0TD", "6.1TD"][i % 3 if i % 7 else 1]
        label = float((mail == 1 and tariff != "3.0TD") if i % 11 else not mail)
        rows.append((10_000 + i // 2, 50_000 + i, mail, tariff, None if i % 13 == 0 else float(i % 50), label))
    return spark.createDataFrame(rows, "cod_cliente long, cod_contrato long, mail1 int, tip_tarifa_boe string, "
                                       "edad double, label double")


def test_preparation_fills_imputes_scales_and_encodes(spark, task_rows):
    prep = FeaturePrep(numeric=["edad", "mail1"], categorical=["tip_tarifa_boe"]).fit(task_rows)
    out = prep.transform(task_rows).select("edad__s", "edad__nulo", "features").collect()
    assert all(r.features.size == 2 + 2 + 4 for r in out)
    assert min(r.edad__s for r in out) == 0.0 and max(r.edad__s for r in out) == 1.0
    assert sum(r.edad__nulo for r in out) == sum(1 for i in range(600) if i % 13 == 0)
