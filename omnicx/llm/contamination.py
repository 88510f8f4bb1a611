"""Benchmark passages in training texts, found by one automaton over the normalised items."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from omnicx.llm.frames import built_once, id_and_text, slices, text_bytes

WINDOW_WORDS = 10
#: Benchmark text that one automaton takes in; a larger benchmark is scanned for in several passes.
BLOCK_CHARS = 32 << 20
#: Everything of ASCII but lower-case letters and digits parts words. Upper case is lowered first.
_TO_BLANK = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else 0x20 for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalised(text: bytes) -> list[bytes]:
    return text.lower().translate(_TO_BLANK).split()


def window_items(items: list[tuple], size: int) -> dict[str, list[str]]:
    """The ids of the items in which each window of words occurs; a shorter item is one window."""
    found: dict[str, set[str]] = defaultdict(set)
    for item_id, text in items:
        words = normalised(text.encode())
        for i in range(max(1, len(words) - size + 1) if words else 0):
            found[_framed(words[i:i + size])].add(str(item_id))
    return {k: sorted(v) for k, v in found.items()}


def _framed(words: list[bytes]) -> str:
    """Words between single blanks, a character for each byte, so that matches begin and end with whole words."""
    return " " + b" ".join(words).decode("latin-1") + " "


def build_automaton(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, ids in windows.items():
        automaton.add_word(window, (len(window), ids))
    automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, which of them are hit, and the items found."""
    words = normalised(text)
    if not words:
        return 0, np.zeros(0, bool), set()
    line = _framed(words)
    found = list(automaton.iter(line))
    if not found:
        return len(words), np.zeros(0, bool), set()
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
    ends = np.array([end for end, _ in found])
    edges = np.zeros(len(blanks), np.int32)
    np.add.at(edges, np.searchsorted(blanks, ends - [n - 1 for _, (n, _) in found]), 1)
    np.add.at(edges, np.searchsorted(blanks, ends), -1)
    return len(words), np.cumsum(edges)[:-1] > 0, {i for _, (_, ids) in found for i in ids}


def hit_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of hit words as (start, end) in characters of the original text."""
    spans: list[tuple[int, int]] = []
    previous = -2
    for k, word in enumerate(_WORD.finditer(text)) if hit.any() else ():
        if hit[k]:
            start, end = word.span()
            if previous == k - 1:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
            previous = k
    return [(len(text[:a].decode()), len(text[:b].decode())) for a, b in spans]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The benchmark's (id, text) rows in runs of about `BLOCK_CHARS`; the driver holds one at a time."""
    block, size = [], 0
    for row in benchmark.select(benchmark[item_col], benchmark[text_col]).dropna().toLocalIterator():
        block.append(tuple(row))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, n_hit, items, items_sha256, spans, contaminated.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in
    lower case. A word is hit if it lies in `window_words` consecutive words
    of a benchmark item, or in a whole shorter item. `items` lists the ids
    found, sorted as text; `spans` the hit passages in characters of the
    original. Null and empty texts have no words; items without text or id
    are left out. Repeated rows are scanned alike, other columns ignored.
    """
    docs = id_and_text(docs, id_col, text_col)
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(window_items(b, window_words)) for b in _blocks(benchmark, item_col, item_text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 32 << 20):
                texts = text_bytes(part.column("text"))
                n_words, hits, items = np.zeros(len(texts), np.int64), [np.zeros(0, bool)] * len(texts), [set() for _ in texts]
                for block in blocks:
                    automaton = built_once(block.value, build_automaton)
                    for i, text in enumerate(texts):
                        n_words[i], hit, found = scan(text, automaton)
                        if found:
                            hits[i] = hit | hits[i] if len(hits[i]) else hit
                            items[i] |= found
                names = [sorted(x) for x in items]
                spans = [[{"start": a, "end": b} for a, b in hit_spans(t, h)] for t, h in zip(texts, hits, strict=True)]
                n_hit = np.array([int(h.sum()) for h in hits], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_words": pa.array(n_words), "n_hit": pa.array(n_hit),
                    "items": pa.array(names, pa.list_(pa.string())),
                    "items_sha256": pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names]),
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    "contaminated": pa.array(n_hit > 0)})

    return docs.mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<string>, items_sha256 string, "
                                "spans array<struct<start: bigint, end: bigint>>, contaminated boolean")
