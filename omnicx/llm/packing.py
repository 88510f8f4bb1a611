"""Packing tokenised documents into fixed-length training sequences of balanced cost.

Each task packs the documents it reads, a bounded window at a time, so packing
needs no shuffle. Within a window, whole multiples of the sequence length are
cut off long documents. What is left is placed in order of falling cost
(linear plus quadratic in the length, as attention has it), each time into the
cheapest sequence with room. Documents that fit nowhere whole fill the gaps.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from omnicx.llm.frames import built_once, id_and_text, slices

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 1 << 20
CACHED_WORDS = 200_000
#: Cost of attending to a document of n tokens: n + n * n / QUADRATIC_FROM.
QUADRATIC_FROM = 1024

#: How the vocabulary's texts are cut before merging; " word" is always a unit of its own.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = "<|endoftext|>"


class WordIds(dict):
    """Token ids of words that follow a blank, as little-endian 32-bit bytes; each is tokenised once per worker.

    A "word" that is empty or has white space at an end has no ids of its own
    and maps to None: its text is then tokenised as a whole.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={SPECIAL: len(ranks)})

    def encode(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if SPECIAL in text else self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes | None:
        apart = word == word.strip() != "" and SPECIAL not in word
        self[word] = value = self.encode(" " + word) if apart else None
        return value


def word_ids(path: str) -> WordIds:
    """The worker's cache for a vocabulary, emptied when it has grown large and dropped when another stage builds its own."""
    words = built_once(sys.intern(path), WordIds)
    if len(words) > CACHED_WORDS:
        words.clear()
    return words


def token_bytes(text: str, words: WordIds) -> bytes:
    """The ids of `text` as little-endian 32-bit numbers, the same as if it were tokenised as a whole."""
    first, *rest = text.split(" ")
    ids = list(map(words.__getitem__, rest))
    if None in ids or first != first.rstrip() or SPECIAL in first:
        return words.encode(text)
    return words.encode(first) + b"".join(ids)


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Sequences, each a list of (document, start, length), that hold every token of every document once.

    All sequences but the last few are full. The rest of the window, shorter
    than `capacity`, goes to sequences whose lengths are powers of two, so
    none needs padding.
    """
    full, cost = [], lambda n: n + n * n / QUADRATIC_FROM
    rest: list[tuple[int, int, int]] = []
    for doc, n in enumerate(lengths):
        whole = n - n % capacity
        full += [[(doc, start, capacity)] for start in range(0, whole, capacity)]
        if n > whole:
            rest.append((doc, whole, n - whole))
    total = sum(n for _, _, n in rest)
    rooms = [capacity] * (total // capacity) + [1 << b for b in reversed(range(capacity.bit_length())) if total % capacity >> b & 1]
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in rooms]
    open_ = [(0.0, k) for k in range(len(rooms))]
    unplaced = []
    for piece in sorted(rest, key=lambda p: (-p[2], p[0])):
        passed = []
        while open_ and rooms[open_[0][1]] < piece[2]:
            passed.append(heapq.heappop(open_))
        if open_:
            spent, k = heapq.heappop(open_)
            sequences[k].append(piece)
            rooms[k] -= piece[2]
            if rooms[k]:
                passed.append((spent + cost(piece[2]), k))
        else:
            unplaced.append(piece)
        for x in passed:
            heapq.heappush(open_, x)
    gaps = [k for _, k in sorted(open_)]
    for doc, start, n in unplaced:
        while n:
            k = gaps[-1]
            taken = min(n, rooms[k])
            sequences[k].append((doc, start, taken))
            rooms[k] -= taken
            start, n = start + taken, n - taken
            if not rooms[k]:
                gaps.pop()
    return full + sequences


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS,
         with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (place in the sequence) and, if asked for, ids (the
    same bytes). A document ends with `end_id`, so null and empty texts are
    one token long. Repeated rows are packed as often as they come; rows
    without an id keep a null id. An empty table gives no pieces. The
    tokenizer file must be readable at the same path on every worker.
    """
    types = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
             ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    types += [("ids", pa.binary())] * with_ids
    end = end_id.to_bytes(4, "little")

    def packed(window: list[tuple[int, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        rows, sequences = [], assign([len(ids) // 4 for _, ids in window], sequence_tokens)
        for sequence_id, sequence in enumerate(sequences, first):
            offset = 0
            for doc, start, length in sequence:
                doc_id, ids = window[doc]
                part = ids[4 * start:4 * (start + length)]
                rows.append((doc_id, start, length, zlib.crc32(part), len(ids) // 4, sequence_id, offset, part))
                offset += length
        columns = list(zip(*rows, strict=True))
        return pa.RecordBatch.from_pydict({n: pa.array(c, t) for (n, t), c in zip(types, columns)}), first + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, tokens, sequence = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                words = word_ids(tokenizer_path)
                for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                    ids = token_bytes(text or "", words) + end
                    window.append((doc_id, ids))
                    tokens += len(ids) // 4
                    if tokens >= WINDOW_TOKENS:
                        out, sequence = packed(window, sequence)
                        yield out
                        window, tokens = [], 0
        if window:
            yield packed(window, sequence)[0]

    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n, _ in types)
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
