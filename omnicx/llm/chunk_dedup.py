"""Repeated passages, found by cutting texts into chunks where their content says so.

A rolling gear hash of the last bytes decides after which words a chunk ends,
so an insertion moves only the cuts next to it, and equal passages are cut
alike wherever they stand. Neighbouring chunks that are long enough together
make a window. A window belongs to the document with the smallest id that has
it; later documents lose the windows owned by others, so all that goes stands
in an earlier document as a passage, not just phrase by phrase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.llm.frames import id_and_text, map_texts, number_filter, passing, stored

#: A chunk ends after one word in so many.
CHUNK_WORDS = 5
#: So many bytes after a blank, a chunk may also end between characters, after one byte in `CHUNK_BYTES` or fewer.
UNBROKEN_BYTES = 48
CHUNK_BYTES = 20
#: The hash covers this many bytes; it doubles log2 of it times.
GEAR_BYTES = 16
#: Shorter repeats stay: they are phrases, not passages.
MIN_RUN_BYTES = 80

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_GEAR[0] = 0


def chunk_ends(texts: list[bytes]) -> list[np.ndarray]:
    """Where the chunks of each text end, in bytes; the last end is that of the text."""
    data = np.frombuffer(bytes(GEAR_BYTES).join([b"", *texts]), np.uint8)
    gear, width = _GEAR[data], 1
    while width < GEAR_BYTES:
        gear[width:] += gear[:-width] << np.uint32(width)
        width *= 2
    blank = (data == 0x20) | (data == 0x0A)
    place = np.arange(len(data), dtype=np.int32)
    unbroken = place - np.maximum.accumulate(np.where(blank | (data == 0), place, 0)) >= UNBROKEN_BYTES
    # Bytes 0x80 to 0xBF go on with a character.
    unbroken[:-1] &= data[1:] & 0xC0 != 0x80
    cuts = np.flatnonzero(blank & (gear < np.uint32(2**32 // CHUNK_WORDS)) | unbroken & (gear < np.uint32(2**32 // CHUNK_BYTES))) + 1
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + GEAR_BYTES) - sizes
    first, last = np.searchsorted(cuts, starts, "right"), np.searchsorted(cuts, starts + sizes, "left")
    return [np.append(cuts[a:b] - s, n) if n else cuts[:0] for a, b, s, n in zip(first, last, starts, sizes, strict=True)]


def windows(ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of chunks with `min_bytes` from each chunk on, and up to each chunk.

    Together they cover every longer run of chunks to its last byte.
    """
    starts, index = np.concatenate(([0], ends[:-1])), np.arange(len(ends))
    last = np.searchsorted(ends, starts + max(1, min_bytes))
    first = np.searchsorted(starts, ends - max(1, min_bytes), "right") - 1
    onward, back = last < len(ends), (first >= 0) & (last[first] != index)
    return np.concatenate((starts[onward], starts[first[back]])), np.concatenate((ends[last[onward]], ends[back]))


def text_windows(docs: DataFrame, min_bytes: int, wanted: DataFrame | None = None) -> DataFrame:
    """(digest, doc_id, start, end) of every window, in bytes; with `wanted` digests, of those and few others."""
    bits = None if wanted is None else docs.sparkSession.sparkContext.broadcast(number_filter(wanted.select("digest")))

    def rows(ids: list, texts: list[bytes]) -> dict[str, pa.Array]:
        spans = [windows(e, min_bytes) if len(e) else (e, e) for e in chunk_ends(texts)]
        digests = [xxhash.xxh3_64_intdigest(t[a:b]) for t, (s, e) in zip(texts, spans, strict=True)
                   for a, b in zip(s.tolist(), e.tolist(), strict=True)]
        owners = np.repeat(np.arange(len(texts)), [len(s) for s, _ in spans])
        starts, ends = (np.concatenate(x).astype(np.int32) for x in zip(*spans, strict=True))
        numbers = np.array(digests, np.uint64).view(np.int64)
        if bits is not None:
            met = passing(numbers, bits.value)
            numbers, owners, starts, ends = numbers[met], owners[met], starts[met], ends[met]
        return {"digest": pa.array(numbers), "doc_id": pa.array(ids, pa.int64()).take(pa.array(owners)),
                "start": pa.array(starts), "end": pa.array(ends)}
    return map_texts(docs, "digest long, doc_id long, start int, end int", rows, 4 << 20)


def runs(spans: list[dict]) -> list[tuple[int, int]]:
    """Touching spans joined."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if joined and joined[-1][1] >= start:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    return [(a, b) for a, b in joined]


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_RUN_BYTES, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """doc_id, text without passages known from documents with smaller ids, removed (spans), removed_chars.

    Spans are in characters of the original text. Repeats within one document
    stay. A null text stays null; rows without an id stay whole and own
    nothing; rows that share an id count as one document. Other columns are
    ignored; an empty table gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    named = docs.where("doc_id is not null")
    owned = stored(text_windows(named, min_bytes).groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                   .where("owner < last").select("digest", "owner"), "owned")
    known = (text_windows(named, min_bytes, owned).join(owned, "digest").where("doc_id > owner")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("known")))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            texts, removed = [], []
            for text, known_spans in zip(batch.column("text").to_pylist(), batch.column("known").to_pylist(), strict=True):
                cut = runs(known_spans) if known_spans else []
                if cut:
                    data = text.encode()
                    edges = [0, *(x for pair in cut for x in pair), len(data)]
                    text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                    at = np.cumsum([len(data[a:b].decode()) for a, b in zip(edges, edges[1:])]).tolist()
                    cut = list(zip(at[:-1:2], at[1::2], strict=True))
                texts.append(text)
                removed.append([{"start": a, "end": b} for a, b in cut])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "removed": pa.array(removed, span),
                "removed_chars": pa.array([sum(s["end"] - s["start"] for s in r) for r in removed], pa.int64())})

    return docs.join(known, "doc_id", "left").select("doc_id", "text", "known").mapInArrow(
        run, "doc_id long, text string, removed array<struct<start: bigint, end: bigint>>, removed_chars long")
