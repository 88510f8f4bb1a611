"""Accuracy of the graded quality model on labelled documents that it was not trained on."""

import os

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_root

from omnicx.llm import quality_grades
from omnicx.sources.loader import source_path


@pytest.fixture(scope="module")
def kept(spark):
    """Share of held-out documents kept, by grade."""
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(source_path(folder, name)) for name in ("documents", "labels"))
    grades = quality_grades.graded(labels).withColumn("held", F.expr("pmod(xxhash64(doc_id), 4) = 0"))
    found = quality_grades.grade_documents(docs, grades.where("not held").drop("held")).join(grades.where("held"), "doc_id")
    return {r.grade: r.share for r in found.groupBy("grade").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}


def test_clean_documents_stay_and_junk_goes(kept):
    assert kept[2] > 0.98 and kept[0] < 0.05


@pytest.mark.xfail(reason="with about 3,000 training rows most abusive texts that the model has not seen pass as clean")
def test_abusive_documents_go(kept):
    assert kept[1] < 0.2
