"""Nulls, empty tables, repeated rows, very long texts and clashing columns in every corpus operator."""

import os

import numpy as np
import pytest

from omnicx.llm import chunk_dedup, contamination, frames, line_dedup, minhash, packing, personal_data, quality_grades, quality_rules, text_models, url_templates, warc

LONG = "word " * 30_000 + "end"
PASSAGE = " ".join(f"shared{i}" for i in range(60))
SCHEMA = "doc_id long, text string, kept boolean, n_words string, removed string"
#: Made-up rows; the last two columns only clash with names that operators use.
ROWS = [(1, None), (2, ""), (3, LONG), (4, f"one own start here {PASSAGE}"), (5, f"another beginning {PASSAGE} and more"),
        (None, "no id at all"), (6, "short"), (6, "short")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in ROWS], SCHEMA)


def operators(spark):
    labels = spark.createDataFrame([(4, 1, 0), (3, 0, 0), (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([("a", PASSAGE), ("b", None), ("c", "")], "item_id string, text string")
    tokens = packing.tokenizer_file(os.environ["TOKENIZER_DIR"])
    return [minhash.near_duplicates, chunk_dedup.remove_repeated_passages, line_dedup.remove_repeated_lines, personal_data.find_personal_data,
            lambda d: quality_grades.grade_documents(d, quality_grades.graded(labels)), lambda d: quality_rules.judge_quality(d, labels),
            lambda d: contamination.find_contamination(d, items), lambda d: packing.pack(d, tokens),
            lambda d: url_templates.judge_urls(d, labels.selectExpr("doc_id page_id", "toxic bad").limit(0), id_col="doc_id", url_col="text"),
            lambda d: warc.archive_round_trip(d.selectExpr("doc_id page_id", "text url", "text html"))]


@pytest.mark.parametrize("k", range(10))
def test_every_row_comes_back(spark, docs, k):
    run = operators(spark)[k]
    ids = lambda rows: sorted({r[0] for r in rows}, key=str)
    assert ids(run(docs).collect()) == ids(ROWS)
    assert run(docs.limit(0)).collect() == []


def test_passages_go_from_later_documents(docs):
    got = {r.doc_id: r for r in chunk_dedup.remove_repeated_passages(docs).collect()}
    assert got[4].removed_chars == 0 and got[5].removed_chars > len(PASSAGE) // 2
    assert got[5].text.startswith("another beginning") and got[5].text.endswith("and more")


def test_phrases_known_one_by_one_stay(spark):
    words = [f"w{i:04}" for i in range(100, 200)]
    phrases = [(i, f"opening{i} {' '.join(words[i:i + 12])} closing{i}") for i in range(89)]
    docs = spark.createDataFrame([*phrases, (100, " ".join(words)), (101, f"again {' '.join(words)}")], "doc_id long, text string")
    got = {r.doc_id: r.removed_chars for r in chunk_dedup.remove_repeated_passages(docs).where("doc_id >= 100").collect()}
    assert got[100] == 0 and got[101] > 400


def test_passages_without_blanks_go(spark):
    # Made-up text: characters in no meaningful order.
    signs = lambda seed, n: "".join(chr(0x4E00 + (seed + i * i * 7919) % 20000) for i in range(n))
    rows = [(1, signs(1, 100) + signs(2, 400)), (2, signs(3, 150) + signs(2, 400) + signs(4, 90))]
    got = {r.doc_id: r for r in chunk_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].removed_chars == 0 and 300 < got[2].removed_chars <= 400


def test_lines_one_word_apart_go(spark):
    line = "a line of more than ten words that two documents have"
    rows = [(1, f"{line}\nfirst"), (2, f"second\n{line.replace('two', 'three')}"), (3, line.replace("more ", "")), (4, line.replace("two", "2").replace("ten", "10"))]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "second", 3: "", 4: rows[3][1]}


def test_words_that_give_an_entity_away(spark):
    # Made-up addresses: one always stands near the same rare word.
    rows = [(i, f"write to Zyxwora the owner at boss@example.org about item {i}") for i in range(4)] + [(i, "the owner is away about now") for i in range(4, 40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {(s.kind, rows[0][1][s.start:s.end]) for r in found.where("doc_id = 0").collect() for s in r.found}
    assert ("email", "boss@example.org") in spans and ("term", "Zyxwora") in spans and ("term", "owner") not in spans


def test_words_that_give_an_entity_away_go_everywhere(spark):
    # Made-up names and addresses: the names stand far from the address, and once without it.
    far = "some more words that say nothing of note " * 5
    rows = [(i, f"O'Zyx-Wora and Qi, {far} boss@example.org") for i in range(4)] + [(4, "nobody but O'Zyx-Wora came")] + [(i, far) for i in range(5, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs, disclosure_from=0.8)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, found).collect()}
    assert clean[0] == f"<term> <term> <term> {far} <email>" and clean[4] == "nobody but <term> came" and clean[5] == far


def test_short_lines_go_too(spark):
    rows = [(1, "one\n\nAll rights reserved."), (2, "two\n\nAll rights  reserved."), (3, "one\nAll rights kept.")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("two\n", 1), 3: ("All rights kept.", 1)}


def test_a_changed_word_may_equal_the_one_before(spark):
    rows = [(1, "so so many words stand in this line that both texts have"), (2, "so very many words stand in this line that both texts have")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: ""}


def test_bad_sections_stand_apart_however_small_or_deep(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    good = [f"http://a.example/news/{name(i)}" for i in range(2000)] + [f"http://b.example/a/b/c/d/fine/{name(i)}" for i in range(200)]
    bad = [f"http://a.example/spam/{name(i)}" for i in range(30)] + [f"http://b.example/a/b/c/d/spam/{name(i)}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(good + bad)), "page_id long, url string")
    labels = pages.selectExpr("page_id", f"int(page_id >= {len(good)}) as bad")
    blocked = {r.page_id for r in url_templates.judge_urls(pages, labels).where("verdict = 'block'").collect()}
    assert blocked == set(range(len(good), len(good + bad)))


def test_all_of_a_long_word_counts():
    weights = np.zeros(text_models.SLOTS, np.float32)
    word = "\u6587\u5b57".encode() * 50 + b"xyz"
    slots = dict(text_models.word_slots(b"xyz", trigrams=True)[1:])
    weights[list(slots)] = 1
    cache = text_models.WordWeights(text_models.OrdinalModel(weights, np.zeros(1), trigrams=True))
    assert cache[word] == pytest.approx(sum(weights[s] * x for s, x in text_models.word_slots(word, trigrams=True)))
    assert cache[word] > cache[word[:-3]] and word not in cache


def test_a_line_goes_only_for_one_that_stays(spark):
    words = [f"word{i}" for i in range(12)]
    rows = [(k, " ".join([*(f"new{i}" for i in range(k)), *words[k:]])) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    # Each line is one word from the next, so every other one stays.
    assert got == {k: "" if k % 2 else text for k, text in rows}


def test_the_shortest_line_with_an_edit_is_a_parameter(spark):
    docs = spark.createDataFrame([(1, "eight words are in this line of one"), (2, "eight words are in this line of two")], "doc_id long, text string")
    removed = lambda **given: [r.removed_lines for r in line_dedup.remove_repeated_lines(docs, **given).orderBy("doc_id").collect()]
    assert removed() == removed(words_per_edit=9) == [0, 0] and removed(words_per_edit=8) == [0, 1]


def test_lines_left_equal_the_direct_rule(spark):
    rng = np.random.default_rng(4)
    lines = [[f"w{x}" for x in rng.integers(0, 3, rng.integers(5, 8))] for _ in range(90)]
    docs = [(i, "\n".join(" ".join(x) for x in lines[3 * i:3 * i + 3])) for i in range(30)]

    def near(a, b):
        shorter = lambda w: {tuple(w[:i] + w[i + 1:]) for i in range(len(w))}
        return a == b or tuple(a) in shorter(b) or tuple(b) in shorter(a) or len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
    stay = []
    for i, line in enumerate(lines):
        if not any(near(line, lines[j]) for j in stay):
            stay.append(i)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), words_per_edit=5).collect()
    assert {r.doc_id: r.text for r in found} == {i: "\n".join(" ".join(lines[j]) for j in stay if j // 3 == i) for i in range(30)}


def test_long_texts_are_linked_exactly_from_the_limit_on(spark):
    text = lambda *spans: " ".join(f"{i:x}" for a, b in spans for i in range(a, b))
    # 170,000 of 200,000 words are shared, then one fewer of as many.
    rows = [(1, text((0, 185_000))), (2, text((15_000, 200_000))), (3, text((500_000, 685_000))), (4, text((515_001, 700_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs, shingle_words=1, percent=85).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4}


def test_rows_split_by_numbers(spark):
    ids = [None, 0, 1, 7, 8, 32767, 32768, 2**27, 2**27 + 5, -1, -2**60, 2**62, *range(100, 140)]
    wanted = [None, 1, 8, 32767, 2**27 + 5, -1, 2**62, *range(100, 140, 3)]
    df = spark.createDataFrame([(i, "x") for i in ids], "id long, bit_map string")
    likely, others = (sorted(r.id for r in part.collect() if r.id is not None) for part in frames.split_by_numbers(df, df["id"], spark.createDataFrame([(i,) for i in wanted], "n long")))
    slots = {i % frames.FILTER_BITS for i in wanted[1:]}
    assert sorted(likely + others) == sorted(ids[1:]) and set(likely) == {i for i in ids[1:] if i % frames.FILTER_BITS in slots}
