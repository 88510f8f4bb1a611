"""The corpus jobs over whole small tables, compared with direct versions of the same rules."""

import os
from collections import defaultdict

import pytest
from tests.llm import plain
from tokenizers import Tokenizer

from omnicx.llm import queries
from omnicx.sources.loader import source_path


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(source_path(folder, name)).select(*columns).collect()]


def by_id(df, *columns):
    rows = df.collect()
    found = {r[0]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_url_rules(spark, tables):
    got = by_id(queries.url_verdicts(spark, tables), "host", "path", "rule", "verdict")
    expected = {i: plain.url(u) for i, u in table(spark, tables, "pages", "page_id", "url")}
    assert {i: r[:3] for i, r in got.items()} == {i: r[:3] for i, r in expected.items()}
    assert all(got[i][3] == (r[3] or got[i][3]) and got[i][3] in ("allow", "block") for i, r in expected.items())


def test_personal_data(spark, tables):
    got = by_id(queries.personal_data_spans(spark, tables), "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert got == {i: plain.personal(t) for i, t in table(spark, tables, "documents", "doc_id", "text")}


def test_near_duplicates(spark, tables):
    got = by_id(queries.near_duplicate_classes(spark, tables), "n_shingles", "component_id", "kept")
    assert got == plain.near_duplicates(table(spark, tables, "documents", "doc_id", "text"), 3, 85)


def test_archives(spark, tables):
    got = by_id(queries.archived_pages(spark, tables), "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert got == plain.payloads(table(spark, tables, "pages", "page_id", "html"))


def test_quality_counts(spark, tables):
    got = by_id(queries.quality_verdicts(spark, tables), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {i: plain.quality(t) for i, t in table(spark, tables, "documents", "doc_id", "text")}


def test_benchmark_hits(spark, tables):
    items = [x for x in table(spark, tables, "benchmark", "item_id", "text") if None not in x]
    got = by_id(queries.benchmark_hits(spark, tables), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == {i: plain.contamination(t, items) for i, t in table(spark, tables, "documents", "doc_id", "text")}


def test_packing(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in table(spark, tables, "documents", "doc_id", "text")}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, tables).collect():
        assert r.ids_crc32 == plain.crc(ids[r.doc_id][r.start:r.start + r.length])
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for found, total in [(p, len(ids[i])) for i, p in pieces.items()] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(found):
            assert start == at and length > 0
            at += length
        assert at == total if total else at <= 2048
    used = [sum(n for _, n in s) for s in sequences.values()]
    assert all(n & (n - 1) == 0 for n in used)
