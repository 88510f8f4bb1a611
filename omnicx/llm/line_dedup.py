"""Repeated lines across documents, exact or with one word changed, added or left out.

Two lines within one word edit give the same line once the right word is
deleted from each, so lines meet under the hashes of their deletion variants.
Only lines that share their first or last half with a different line post
variants: an edit leaves one half untouched, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.llm.frames import free_name, id_and_text, map_texts, slices, split_by_numbers, stored
from omnicx.llm.minhash import mixed, word_hashes

#: Lines of at least so many words also count as equal with one word edited: at most a tenth of them.
WORDS_PER_EDIT = 10

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _hash(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words))


def half_keys(words: list[bytes]) -> list[int]:
    """Hashes of the first and the last half, and of halves as a line one word shorter has them."""
    keys = set()
    for size in {len(words) // 2, (len(words) - 1) // 2}:
        keys |= {_hash([b"first", *words[:size]]), _hash([b"last", *words[-size:]])}
    return sorted(keys)


def variants(words: list[bytes], hashes) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of the line (place -1) and of the line without each of its words.

    Equal words in a row give the same variant at each of their places. Two
    lines that share a variant are one edit apart exactly if one of them is the
    variant itself, or the same place was deleted in both.
    """
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    power = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(h), _STEP))), dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(h * power[:-1], dtype=np.uint64)))
    without = sums[:-1] + (sums[-1] - sums[1:]) * _BACK
    return mixed(np.concatenate((sums[-1:], without))).view(np.int64), np.arange(-1, len(h), dtype=np.int32)


def document_lines(docs: DataFrame, words_per_edit: int) -> DataFrame:
    """(doc_id, line_no, line, again, halves) of lines with words; `again` if the document had it before."""
    def rows(ids: list, texts: list[bytes]) -> dict[str, pa.Array]:
        found: list[tuple] = []
        for doc_id, text in zip(ids, texts, strict=True):
            seen: set[int] = set()
            for line_no, line in enumerate(text.split(b"\n")):
                words = line.split()
                if words:
                    key = _hash(words)
                    halves = half_keys(words) if len(words) >= max(2, words_per_edit) and key not in seen else []
                    found.append((doc_id, line_no, key, key in seen, halves))
                    seen.add(key)
        doc, no, key, again, halves = zip(*found, strict=True) if found else ((),) * 5
        signed = lambda x: np.array(x, np.uint64).view(np.int64)
        return {"doc_id": pa.array(doc, pa.int64()), "line_no": pa.array(no, pa.int32()), "line": pa.array(signed(key)),
                "again": pa.array(again, pa.bool_()), "halves": pa.array([signed(x) for x in halves], pa.list_(pa.int64()))}
    return map_texts(docs, "doc_id long, line_no int, line long, again boolean, halves array<long>", rows)


def line_variants(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, key, place) variants of the lines in `firsts` (doc_id, wanted: line_no and line)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                found, keys, places, hashes = [], [], [], word_hashes()
                for doc_id, text, wanted in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "wanted")), strict=True):
                    split = text.encode().split(b"\n")
                    for line_no, line in ((w["line_no"], w["line"]) for w in wanted):
                        words = split[line_no].split() if line_no < len(split) else []
                        # Rows that share an id can hold different texts.
                        if words and np.uint64(_hash(words)).view(np.int64) == line:
                            key, place = variants(words, hashes)
                            found.append((doc_id, line_no, line, len(key)))
                            keys.append(key)
                            places.append(place)
                if found:
                    *origin, sizes = (np.array(x, np.int64) for x in zip(*found, strict=True))
                    doc_ids, line_nos, lines = (np.repeat(x, sizes) for x in origin)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(doc_ids), "line_no": pa.array(line_nos.astype(np.int32)), "line": pa.array(lines),
                        "key": pa.array(np.concatenate(keys)), "place": pa.array(np.concatenate(places))})
    # The lists grow with the corpus, so they are never sent to every executor: both sides are shuffled at any size.
    likely = split_by_numbers(docs, docs["doc_id"], firsts.select("doc_id"))[0]
    return likely.join(firsts.hint("merge"), "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        run, "doc_id long, line_no int, line long, key long, place int")


def after_a_close_line(posted: DataFrame, others: DataFrame) -> DataFrame:
    """The `line` hashes of `posted` with an earlier line of `others` one word edit away."""
    by_place = others.groupBy("key", "place").agg(F.min("first").alias("same_place"))
    by_key = by_place.groupBy("key").agg(F.min("same_place").alias("any"), F.min(F.when(F.col("place") < 0, F.col("same_place"))).alias("whole"))
    bounds = posted.join(by_key, "key").join(by_place, ["key", "place"], "left")
    return bounds.where("first > if(place < 0, any, least(same_place, whole))").select("line").distinct()


def near_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The `line` hashes of lines one word edit away from an earlier line that stays."""
    fresh = lines.where("not again and size(halves) > 0").select("doc_id", "line_no", "line", F.explode("halves").alias("half"))
    shared = fresh.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high").select("half")
    # Lines are told apart by their first place: the document's id, then the line's number.
    order = (F.col("doc_id").cast("decimal(38,0)") * 10**10 + F.col("line_no")).cast("decimal(38,0)")
    places = fresh.join(shared, "half").groupBy("line").agg(F.min(order).alias("first")).select(
        F.floor(F.col("first") / 10**10).cast("long").alias("doc_id"), F.expr("cast(pmod(first, 10000000000) as int)").alias("line_no"), "line")
    firsts = stored(places.groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "line")).alias("wanted")), "firsts")
    posted = stored(line_variants(docs, firsts).select("line", "key", "place", order.alias("first")), "variants")
    # Most variants belong to one line alone; only the others go on.
    met = posted.groupBy("key").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high").select("key")
    posted = stored(posted.join(met, "key"), "met")
    dropped = posted.select("line").limit(0)
    while True:
        # A line stays if no open line before it is close; then the lines close to it go, and the rest is looked at again.
        waiting = stored(after_a_close_line(posted, posted), "waiting")
        if waiting.isEmpty():
            return dropped
        behind = posted.join(waiting, "line", "left_semi")
        gone = stored(after_a_close_line(behind, posted.join(waiting, "line", "left_anti")), "gone")
        dropped = dropped.union(gone)
        posted = stored(behind.join(gone, "line", "left_anti"), "open")


def remove_repeated_lines(docs: DataFrame, words_per_edit: int = WORDS_PER_EDIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with its columns, each text without the lines that come earlier in the table, and `removed_lines`.

    Earlier means a smaller id, then a smaller line number. Lines are equal if
    their words are. From `words_per_edit` words on, one word may be changed,
    added or left out, compared with a line that itself stays. Blank lines stay.
    Null texts stay null; rows without an id stay whole; rows that share an id
    count as one document and lose the same line numbers. A column named
    `removed_lines` is replaced; an empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null and text is not null")
    lines = stored(document_lines(texts, words_per_edit), "document-lines")
    repeated = (lines.groupBy("line").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.max("again").alias("again"))
                .where("owner < last or again").select("line", "owner"))
    near = near_lines(texts, lines).withColumn("near", F.lit(True))
    dropped = (lines.select("doc_id", "line_no", "line", "again").join(repeated.join(near, "line", "full"), "line")
               .where("near or again or doc_id > owner"))
    key, nos = free_name(docs, "dropped_id"), free_name(docs, "dropped_nos")
    by_doc = stored(dropped.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("line_no").alias(nos)), "dropped")
    docs = docs.drop("removed_lines")
    number = docs[id_col].cast("long")
    # Texts that lose no line stay where they are.
    likely, whole = split_by_numbers(docs, number, by_doc.select(key))
    joined = likely.join(by_doc.hint("merge"), likely[id_col].cast("long") == F.col(key), "left").drop(key)
    # The lines that stay, with their numbers counted from 0 as above.
    kept = F.filter(F.transform(F.split(F.col(text_col), "\n", -1), lambda x, i: F.struct(i.alias("i"), x.alias("x"))),
                    lambda s: ~F.array_contains(nos, s["i"]))
    text = F.when(F.col(nos).isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(kept, lambda s: s["x"]), "\n"))
    shorter = (joined.withColumn(text_col, text).withColumn("removed_lines", F.coalesce(F.size(nos), F.lit(0)))
               .select(*docs.columns, F.greatest("removed_lines", F.lit(0)).alias("removed_lines")))
    return shorter.union(whole.withColumn("removed_lines", F.lit(0)))
