"""Personal data in texts, and the words that give it away.

Patterns find addresses, numbers and cards. The corpus then tells how strongly
a word reveals an entity: the information that a document's having the word
carries about its having the entity, as a share of all there is to know (1:
whoever reads the word knows the entity). Words above a threshold are reported
wherever they stand, also in documents without the entity.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.llm.frames import id_and_text, number_filter, passing, slices, stored

KINDS = ("email", "ip", "card", "phone")
DISCLOSURE_FROM = 0.9
#: A word must share so many documents with an entity before it is held to reveal it.
MIN_DOCUMENTS = 3
CACHED_WORDS = 1_000_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")
_MARKS = ".,;:!?\"'()[]<>*#$%&|"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part and domain, looked for from each @ so that long runs of letters cost nothing."""
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by kind, then place."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def term(word: str) -> int:
    """The number of a word's term, in lower case and without the marks around it; 0 if only marks are left."""
    word = word.strip(_MARKS)
    return xxhash.xxh3_64_intdigest(word.lower()) - 2**63 if word else 0


class Terms(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = term(word)
        return value


_TERMS = Terms()


def known_terms() -> Terms:
    """The worker's cache, emptied when it has grown large."""
    if len(_TERMS) > CACHED_WORDS:
        _TERMS.clear()
    return _TERMS


def entity_numbers(text: str, spans: list[tuple[str, int, int]]) -> list[int]:
    return list({xxhash.xxh3_64_intdigest(f"{kind}:{text[a:b].lower()}") - 2**63 for kind, a, b in spans})


def without_entities(text: str) -> str:
    """`text` with blanks over each word that touches an entity, so that all other words keep their places."""
    out, at = [], 0
    for start, end in sorted((a, b) for _, a, b in base_spans(text)):
        if end > at:
            start = max(start, at)
            while start > at and not text[start - 1].isspace():
                start -= 1
            while end < len(text) and not text[end].isspace():
                end += 1
            out += [text[at:start], " " * (end - start)]
            at = end
    return "".join(out) + text[at:]


def text_terms(text: str, terms: Terms) -> np.ndarray:
    """The distinct terms of a text."""
    found = set(map(terms.__getitem__, set(text.split()))) - {0}
    return np.fromiter(found, np.int64, len(found))


def document_terms(docs: DataFrame) -> DataFrame:
    """(doc_id, terms) with the distinct terms of each document outside its entities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                terms = known_terms()
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "terms": pa.array(
                    [text_terms(without_entities(t or ""), terms) for t in part.column("text").to_pylist()], pa.list_(pa.int64()))})
    found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, terms array<long>")
    return found.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def document_frequencies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(term, documents) over the whole corpus for the `wanted` terms and few others, counted per task before anything is shuffled."""
    bits = docs.sparkSession.sparkContext.broadcast(number_filter(wanted.select("term")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        out = lambda: pa.RecordBatch.from_pydict({"term": pa.array(list(counts), pa.int64()), "n": pa.array(list(counts.values()), pa.int64())})
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                terms = known_terms()
                for text in part.column("text").to_pylist():
                    counts.update((found := text_terms(without_entities(text), terms))[passing(found, bits.value)].tolist())
                if len(counts) > CACHED_WORDS:
                    yield out()
                    counts.clear()
        yield out()
    return (docs.select("text").where("text is not null").mapInArrow(run, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("documents")))


def term_places(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, start, end) of every word outside the entities whose term is among the `wanted` ones."""
    bits = docs.sparkSession.sparkContext.broadcast(number_filter(wanted.select("term")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                terms, found = known_terms(), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    here = set((own := text_terms(text, terms))[passing(own, bits.value)].tolist())
                    if here:
                        found += [(doc_id, terms[m[0]], *m.span()) for m in _WORD.finditer(without_entities(text)) if terms[m[0]] in here]
                columns = zip(*found, strict=True) if found else ((),) * 4
                yield pa.RecordBatch.from_pydict({c: pa.array(x, pa.int64()) for c, x in zip(("doc_id", "term", "start", "end"), columns, strict=True)})
    return (docs.where("doc_id is not null and text is not null").select("doc_id", "text")
            .mapInArrow(run, "doc_id long, term long, start long, end long").join(wanted, "term").select("doc_id", "start", "end"))


def revealing_terms(docs: DataFrame, base: DataFrame, disclosure_from: float) -> DataFrame:
    """The `term` numbers that reveal one of the `entities` in `base` (doc_id, entities)."""
    owners = base.where("doc_id is not null").select("doc_id", F.explode("entities").alias("entity")).distinct()
    # Entities that stand in the same documents are revealed by the same words: one stands for all.
    shared = (owners.groupBy("entity").agg(F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("doc_id")).alias("same"))
              .where(F.col("with_entity") >= MIN_DOCUMENTS))
    holders = stored(owners.join(shared, "entity").groupBy("doc_id").agg(F.collect_set(F.struct("same", "with_entity")).alias("held")), "holders")
    together = stored(document_terms(docs.join(holders, "doc_id", "left_semi")).join(holders, "doc_id")
                      .select("terms", F.explode("held").alias("h")).select("h.*", F.explode("terms").alias("term"))
                      .groupBy("same", "with_entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= MIN_DOCUMENTS), "together")
    size = base.agg(F.count("*").alias("size"))
    known = -F.log(F.col("with_entity") / F.col("size"))
    told = F.log(F.col("both") / F.least("documents", "size") / (F.col("with_entity") / F.col("size")))
    return (together.join(document_frequencies(docs, together), "term").join(F.broadcast(size))
            .where((known > 0) & (told >= disclosure_from * known)).select("term").distinct())


def find_personal_data(docs: DataFrame, disclosure_from: float = DISCLOSURE_FROM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, and `found`: (kind, start, end) spans.

    Spans are in characters, end exclusive, by kind and then place; the words
    that reveal an entity follow as kind `term`, in whichever document they stand. base_sha256 is the digest of
    the patterns' spans alone. A null text counts as empty. Rows without an id
    get the patterns' spans only; rows that share an id count as one document.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                texts = [t or "" for t in part.column("text").to_pylist()]
                spans = [base_spans(t) for t in texts]
                kinds = [Counter(k for k, _, _ in s) for s in spans]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id")} | {f"n_{k}": pa.array([c[k] for c in kinds], pa.int64()) for k in KINDS}
                    | {"base_sha256": pa.array([hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in s).encode()).hexdigest() for s in spans]),
                       "base": pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in s] for s in spans], pa.list_(span)),
                       "entities": pa.array([entity_numbers(t, s) for t, s in zip(texts, spans, strict=True)], pa.list_(pa.int64()))})

    base = stored(docs.mapInArrow(run, ", ".join([
        "doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string", "base array<struct<kind: string, start: bigint, end: bigint>>",
        "entities array<long>"])), "entities")
    revealing = stored(revealing_terms(docs, base, disclosure_from), "revealing")
    terms = (term_places(docs, revealing).groupBy("doc_id")
             .agg(F.array_sort(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("terms")))
    return (base.join(terms, "doc_id", "left")
            .select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
                    F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.concat("base", "terms")).alias("found")))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `text` with every found span replaced by its kind, such as <email>; revealing words become <term>."""
    @F.udf("string")
    def replaced(text, spans):
        if text is None or not spans:
            return text
        out, at = [], 0
        for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
            if start >= at:
                out += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join(out) + text[at:]
    return (id_and_text(docs, id_col, text_col).join(found.select("doc_id", "found"), "doc_id", "left")
            .select("doc_id", replaced("text", "found").alias("text")))
