"""Customer segments, the campaign ranking and global ranks."""

import math

import numpy as np
import pytest
from omnicx.operators.ordering import with_position, with_rank
from omnicx.plans import feature_tables, jobs, segments
from omnicx.sources.loader import Sources


def test_positions_and_ranks_equal_a_plain_sort(spark):
    rng = np.random.default_rng(1)
    values = [None if v == 7 else float(v) for v in rng.integers(0, 40, 3000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double").repartition(6)
    expected = {i: k for k, i in enumerate(sorted(range(3000), key=lambda i: (values[i] is not None, values[i] or 0.0, i)))}
    assert {r.id: r.position for r in with_position(df, ["v", "id"]).collect()} == expected
    higher = {v: 1 + sum(w is not None and w > v for w in values) for v in set(values) - {None}}
    ranked = with_rank(df, "v").collect()
    assert len(ranked) == 3000 and all(r["rank"] == higher.get(r.v) for r in ranked)
    assert with_rank(df.limit(0), "v").collect() == with_position(df.limit(0), ["id"]).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segments_are_filled_and_compact(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    measures = segments.contact_measures(feature_tables.customer_table(Sources(spark, source_dir))).collect()
    found = {(r.cod_cliente, r.cod_contrato): r.segmento for r in jobs.customer_segments(spark, source_dir).collect()}
    assert len(found) == len(measures)
    x = np.array([[math.log1p(v) for v in r[2:]] for r in measures])
    x = (x - x.mean(0)) / x.std(0)
    label = np.array([found[r[0], r[1]] for r in measures])
    assert set(label) == set(range(5))
    centres = np.stack([x[label == k].mean(0) for k in range(5)])
    distance = ((x[:, None] - centres) ** 2).sum(2)
    own = distance[np.arange(len(x)), label]
    assert (own <= distance.min(1) + 1e-9).mean() >= 0.95
    assert own.sum() <= 0.5 * (x**2).sum()
    shared = {}
    assert all(shared.setdefault(tuple(r[2:]), k) == k for r, k in zip(measures, label, strict=True))


def test_campaign_ranks_all_contracts_on_paper(spark, sf001):
    rows = jobs.ebilling_campaign_ranking(spark, sf001).collect()
    labels = {(r.cod_cliente, r.cod_contrato): r.ind_facturacion_eltrn for r in feature_tables.customer_base(Sources(spark, sf001)).collect()}
    assert len(rows) == len(labels)
    assert all(r.score is not None and labels[r.cod_cliente, r.cod_contrato] == r.ind_facturacion_eltrn for r in rows)
    paper = sorted((-r.score for r in rows if r.ind_facturacion_eltrn == 0))
    first = {}
    for place, score in enumerate(paper, 1):
        first.setdefault(-score, place)
    assert all(r.rango == (first[r.score] if r.ind_facturacion_eltrn == 0 else None) for r in rows)
