"""Mean imputation and unit scaling against a direct computation on the enriched table."""

import pytest

from omnicx.operators.features import NUMERIC_FEATURES
from omnicx.plans import jobs


def _by_key(df):
    return {(r.cod_cliente, r.cod_contrato): r for r in df.collect()}


def test_impute_and_scale_match_direct_computation(spark, sf001):
    enriched = _by_key(jobs.build_customer_enriched(spark, sf001))
    base = _by_key(jobs.fill_missing_categories(spark, sf001).select("cod_cliente", "cod_contrato"))
    imputed = _by_key(jobs.impute_mean(spark, sf001))
    scaled = _by_key(jobs.scale_unit(spark, sf001))
    extra = _by_key(jobs._enriched(spark, sf001).select("cod_cliente", "cod_contrato", "can_antiguedad", "num_hijos", "edad"))
    assert imputed.keys() == scaled.keys() == base.keys()
    for col in NUMERIC_FEATURES:
        source = extra if col in ("can_antiguedad", "num_hijos", "edad") else enriched
        values = {k: (None if getattr(r, col) is None else float(getattr(r, col))) for k, r in source.items()}
        present = [v for v in values.values() if v is not None]
        mean = sum(present) / len(present) if present else None
        filled = {k: (mean if v is None else v) for k, v in values.items()}
        for k, v in filled.items():
            got = getattr(imputed[k], col)
            assert (got is None and v is None) or got == pytest.approx(v, rel=1e-9)
        finite = [v for v in filled.values() if v is not None]
        if not finite:
            continue
        lo, hi = min(finite), max(finite)
        for k, v in filled.items():
            expected = 0.5 if lo == hi else (v - lo) / (hi - lo)
            assert getattr(scaled[k], col) == pytest.approx(expected, rel=1e-9, abs=1e-12)
