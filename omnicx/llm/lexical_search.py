"""Ranked lexical search of many texts at once, by dense matrix products.

The documents are read twice: once for the counts that weights and scores need,
which keeps only the documents' counts of query terms, and once, over those
counts, for the scores. A score is a sum over terms of weight times impact, so
the scores of a tile of documents for a tile of queries are the product of two
matrices over the terms of these queries. All factors are whole numbers, and a
tile of terms is narrow enough for every partial sum to stay below 2^53, so
doubles hold the sums exactly.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnicx.llm.frames import id_and_text, map_texts, stored

#: Impacts are at most 10^6 and weights at most 44,000, for up to 2^63 documents.
TERM_TILE = 4096
QUERY_TILE = 256
DOCUMENT_TILE = 1024
#: Terms of all queries that one pass over the documents serves; further queries take another pass.
PASS_TERMS = 500_000

_KEPT = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
#: Letters, digits and non-ASCII stay, with A-Z in lower case; all else separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def query_groups(queries: DataFrame, pass_terms: int) -> Iterator[dict[object, set[bytes]]]:
    """The distinct terms of each query by its id, in groups of about `pass_terms` in all; rows that share an id are one query."""
    texts = queries.where("item_id is not null").groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text"))
    group: dict[object, set[bytes]] = {}
    for row in texts.toLocalIterator():
        group[row.item_id] = set(terms(row.text.encode()))
        if sum(map(len, group.values())) >= pass_terms:
            yield group
            group = {}
    if group:
        yield group


def term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, found, times) of documents with terms: the numbers of query terms in them, and how often each occurs."""
    def rows(ids: list, texts: list[bytes]) -> dict[str, pa.Array]:
        sizes, found, times = np.zeros(len(ids), np.int64), [], []
        for i, text in enumerate(texts):
            words = terms(text)
            sizes[i] = len(words)
            known = np.array([k for k in map(number.get, words) if k is not None], np.int32)
            each, count = np.unique(known, return_counts=True)
            found.append(each)
            times.append(count)
        return {"doc_id": pa.array(ids, pa.int64()), "n_terms": pa.array(sizes), "found": pa.array(found, pa.list_(pa.int32())),
                "times": pa.array(times, pa.list_(pa.int64()))}
    return map_texts(docs, "doc_id long, n_terms long, found array<int>, times array<long>", rows).where("n_terms > 0")


def best_per_query(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The `top` rows of each query by falling score, equal scores by rising document."""
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    first = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1]))) if len(query) else np.zeros(0, int)
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return query[place < top], score[place < top], doc[place < top]


def impacts(n_terms: list[int], times: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """The impact of each counted term: it grows with its count, and less in long documents."""
    damping = np.array([8 * (10 + 90 * n * documents // all_terms) for n in n_terms], np.int64)
    return 1_000_000_000 * times // (1000 * times + np.repeat(damping, lengths))


def scored(counts: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, top: int) -> DataFrame:
    """(query, score, doc_id): the `top` documents of each query within each partition."""
    def weight_tiles(part: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(terms, their weights for each query of `part`), over the terms that these queries use."""
        used = np.unique(np.concatenate(part))
        owner = np.repeat(np.arange(len(part)), [len(q) for q in part])
        column = np.searchsorted(used, np.concatenate(part))
        for low in range(0, len(used), TERM_TILE):
            names = used[low:low + TERM_TILE]
            here = (column >= low) & (column < low + TERM_TILE)
            matrix = np.zeros((len(names), len(part)))
            matrix[column[here] - low, owner[here]] = weights[names][column[here] - low]
            yield names, matrix

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(queries), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENT_TILE):
                part = batch.slice(at, DOCUMENT_TILE)
                found, times = part.column("found"), part.column("times")
                lengths = np.diff(found.offsets.to_numpy())
                found, times = (x.flatten().to_numpy() for x in (found, times))
                value = impacts(part.column("n_terms").to_pylist(), times, lengths, documents, all_terms)
                row, doc = np.repeat(np.arange(part.num_rows), lengths), part.column("doc_id").to_numpy()
                entering = [best]
                for start in range(0, len(queries), QUERY_TILE):
                    width = len(queries[start:start + QUERY_TILE])
                    scores = np.zeros((part.num_rows, width), np.int64)
                    for names, matrix in weight_tiles(queries[start:start + QUERY_TILE]):
                        column = np.minimum(np.searchsorted(names, found), len(names) - 1)
                        known = names[column] == found
                        impact = np.zeros((part.num_rows, len(names)))
                        impact[row[known], column[known]] = value[known]
                        scores += (impact @ matrix).astype(np.int64)
                    # Rows below a query's lowest place can't enter; those that equal it may, by their id.
                    bound = least[start:start + QUERY_TILE]
                    if part.num_rows > top:
                        bound = np.maximum(bound, np.partition(scores, -top, axis=0)[-top])
                    which, query = np.nonzero(scores >= bound)
                    entering.append((query + start, scores[which, query], doc[which]))
                best = best_per_query(*map(np.concatenate, zip(*entering, strict=True)), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_pydict(dict(zip(("query", "score", "doc_id"), map(pa.array, best), strict=True)))
    return counts.mapInArrow(run, "query long, score long, doc_id long")


def search(docs: DataFrame, queries: DataFrame, top: int = 10, pass_terms: int = PASS_TERMS, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """One row per query and place: item_id, rank, doc_id, score; at most `top` documents with a score above 0.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))) for N
    documents with any term, df of them with this one. The impact of tf
    occurrences is 10^9 tf div (1000 tf + 8 m), where m is 10 plus 90 times
    the document's terms over the mean, rounded down. A score sums weight times impact
    over the query's distinct terms; equal scores rank by rising document id.

    Null, empty and blank texts have no terms: such documents don't count, and
    such queries have no rows. Rows without an id are left out. Queries that
    share an id are one; documents that share one count and rank by
    themselves, so an id may come back twice. Other columns are ignored. Empty
    tables give an empty result.
    """
    docs = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    queries = queries.select(queries[query_id_col].alias("item_id"), queries[query_text_col].cast("string").alias("text"))
    session, id_type = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    result = session.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for group in query_groups(queries, pass_terms):
        number = {term: i for i, term in enumerate(sorted(set().union(*group.values())))}
        if not number:
            continue
        counts = stored(term_counts(docs, number), "term-counts")
        total = counts.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("terms")).first()
        if not total.documents:
            continue
        # One row per query term, a number that `pass_terms` bounds.
        holding = counts.select(F.explode("found").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
        weights = np.zeros(len(number))
        weights[holding["term"].to_numpy()] = [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1))) for df in holding["df"].to_pylist()]
        listed = [np.array([number[t] for t in sorted(q)], np.int32) for q in group.values()]
        found = scored(counts, listed, weights, total.documents, total.terms, top)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = session.createDataFrame(list(enumerate(group)), f"query long, item_id {id_type}")
        result = result.union(found.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(names), "query")
                              .select("item_id", "rank", "doc_id", "score"))
    return result
