"""Steps that several parts of a job need are computed once."""

import os

import pytest

from omnicx.plans import incremental
from omnicx.plans import feature_tables as ft
from omnicx.sources.loader import Sources


@pytest.fixture()
def bases(monkeypatch):
    """One entry for each time that a job computes the customer base."""
    made, build = [], ft.customer_base
    monkeypatch.setattr(ft, "customer_base", lambda *args: made.append(args) or build(*args))
    return made


def test_full_build_computes_the_base_once(spark, sf0001, scratch, bases):
    path = os.path.join(scratch, "customer_table")
    incremental.full_build(spark, Sources(spark, sf0001), path)
    assert len(bases) == 1
