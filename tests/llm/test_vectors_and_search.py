"""Vector near-duplicates, whitening and lexical search against direct versions, with odd rows that the tests build."""

import os

import numpy as np
import pytest
from tests.llm import plain

from omnicx.llm import lexical_search, queries, vector_dedup, whitening
from omnicx.sources.loader import source_path


def rows_of(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(source_path(folder, name)).select(*columns).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_ranks_as_the_direct_version(spark, folder):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = plain.ranked(rows_of(spark, source_dir, "documents", "doc_id", "text"), rows_of(spark, source_dir, "benchmark", "item_id", "text"))
    assert {tuple(r) for r in queries.benchmark_search(spark, source_dir).collect()} == expected


def test_search_over_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERM_TILE", 3)
    monkeypatch.setattr(lexical_search, "QUERY_TILE", 2)
    monkeypatch.setattr(lexical_search, "DOCUMENT_TILE", 7)
    # Made-up texts: 30 copies tie, and one text is very long.
    docs = [(i, "one two THREE two") for i in range(60, 30, -1)] + [(1, None), (2, ""), (3, "..."), (4, "two " * 50_000), (5, "café-four five,six"), (6, "one one")]
    items = [(1, "one three"), (2, "four CafÉ café"), (3, None), (4, ""), (5, "absent"), (6, "two five six one three four"), (7, "two")]
    doc_rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    item_rows = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    expected = plain.ranked(docs, items)
    assert {tuple(r) for r in lexical_search.search(doc_rows, item_rows).collect()} == expected
    assert {tuple(r) for r in lexical_search.search(doc_rows, item_rows, pass_terms=3).collect()} == expected
    nameless = spark.createDataFrame([(None, "one two")], "doc_id long, text string")
    assert {tuple(r) for r in lexical_search.search(doc_rows.select("doc_id", "text").union(nameless), item_rows).collect()} == expected
    assert lexical_search.search(doc_rows.limit(0), item_rows).collect() == lexical_search.search(doc_rows, item_rows.limit(0)).collect() == []


def clouds(rng, sizes, size=16, spread=0.02):
    """Groups of similar vectors around random centres."""
    return [(c + rng.normal(0, spread, size)).tolist() for n in sizes for c in [rng.normal(0, 1, size) / 4] for _ in range(n)]


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = clouds(rng, [1] * 300 + [2] * 40 + [7] * 6 + [150])
    ids = rng.permutation(len(vectors)).tolist()
    rows = list(zip(ids, vectors, strict=True)) + [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (9005, [None, 1.0]),
                                                   (9006, [float("inf")] + [1.0] * 15), (9007, [1e200, 1e200]), (9008, [3e-200, 3e-200]), (9009, [1.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, kept string, window int").repartition(5)
    expected = {i: (*r, r[1] == i) for i, r in plain.vector_links(rows[:len(vectors)]).items()}
    expected |= {i: (0, i, True) for i in range(9001, 9010)} | {9007: (1, 9007, True), 9008: (1, 9007, False)}
    # Windows smaller than the largest group: it is counted whole all the same.
    for found in (vector_dedup.near_duplicate_vectors(table), vector_dedup.near_duplicate_vectors(table, window=64)):
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    twice = vector_dedup.near_duplicate_vectors(table.union(table)).collect()
    assert {r[0]: tuple(r[1:]) for r in twice} == expected and len(twice) == len(expected)
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).collect() == []


def test_most_vector_links_at_the_limit_are_found(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(0, 1, (10_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = rng.normal(0, 1, x.shape)
    y -= (x * y).sum(1, keepdims=True) * x
    y = 0.951 * x + (1 - 0.951**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    rows = [(i, v) for i, v in enumerate(np.concatenate((x, y)).tolist())]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), window=512)
    assert found.where("n_links > 0").count() >= 0.9 * len(rows)


def test_product_sums_are_exact():
    rng = np.random.default_rng(7)
    for scale in (1, 1000, 2**35):
        z = (rng.normal(0, 20, (333, 6)) * scale).astype(np.int64)
        assert (whitening.product_sums(z) == z.astype(object).T @ z.astype(object)).all()


def test_whitening_equals_the_direct_version(spark):
    rng = np.random.default_rng(8)
    c = rng.normal(0, 1, (700, 6)) @ rng.normal(0, 1, (6, 6))
    c[:, 5] = 0.25
    rows = [(i, v) for i, v in enumerate(c.tolist())]
    odd = [(9001, None), (9002, []), (9003, [float("nan")] * 6), (9004, [None] * 6), (9005, [1.0]), (9006, [1e300] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, n string").repartition(4)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    x = np.floor(64 * c).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    white = centred @ axes / np.sqrt(values)
    # The constant dimension is no component.
    assert got.keys() == {(i, k) for i in range(n) for k in range(1, 6)}
    assert all(got[i, 1].deviation == ((n * x[i] - total) ** 2).sum() and got[i, 1].n == n for i in range(n))
    for k in range(5):
        column = np.array([got[i, k + 1].whitened for i in range(n)])
        assert np.allclose(column * np.sign(column @ white[:, k]), white[:, k], atol=1e-8)
        assert got[0, k + 1].explained == pytest.approx(values[k] / values.sum())
    assert max(r.identity_error for r in got.values()) < 1e-9
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).collect() == whitening.whiten(table.limit(0)).collect() == []
    assert len(whitening.whiten(table.union(table)).collect()) == 2 * len(got)
