"""Quality rules: fixed limits on a text's shape, and a calibrated classifier of words and character trigrams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.llm.frames import built_once, id_and_text, map_texts
from omnicx.llm.minhash import WordHashes, mixed, word_hashes
from omnicx.llm.text_models import SYMBOLS, OrdinalModel, TrainingRows, WordWeights, fit_ordinal, training_rows

SAMPLE_ROWS = 5_000
KEEP_FROM = 0.5
MIN_WORDS = 20
REPEATED_PERCENT = 30
REPEATED_WINDOW = 8
#: Bytes that continue a UTF-8 character: without them, bytes count code points.
CONTINUATION = bytes(range(0x80, 0xC0))

def repeated_words(words: list[bytes], hashes: WordHashes, window: int = REPEATED_WINDOW) -> int:
    """Words that lie in a run of `window` words found more than once in the text."""
    if len(words) <= window:
        return 0
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = np.zeros(len(h) - window + 1, np.uint64)
    for i in range(window):
        runs = mixed(runs + h[i:len(runs) + i])
    order = np.argsort(runs, kind="stable")
    equal = runs[order[1:]] == runs[order[:-1]]
    if not equal.any():
        return 0
    edges = np.zeros(len(h) + 1, np.int32)
    again = np.zeros(len(runs), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def shape(text: bytes, words: list[bytes], hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).translate(None, CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words, hashes))


def fit_calibrated(rows: TrainingRows) -> OrdinalModel:
    """A classifier fitted on four fifths of the rows; a logistic curve fitted on the rest makes its score a probability."""
    apart = np.arange(len(rows.grade)) % 5 == 0
    model, held = fit_ordinal(rows.where(~apart), 1, True), rows.where(apart)
    good = held.grade.astype(float)
    if 0 < good.sum() < len(good):
        x = held.scores(model.weights) - model.cuts[0]
        target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / (len(good) - good.sum() + 2))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(model.scale * x + model.shift, -35, 35)))
            curve = np.maximum(p * (1 - p), 1e-6)
            hessian = np.array([[curve @ (x * x), curve @ x], [curve @ x, curve.sum()]]) + 1e-3 * np.eye(2)
            step = np.linalg.solve(hessian, [(p - target) @ x, (p - target).sum()])
            model.scale, model.shift = max(0.05, model.scale - step[0]), model.shift - step[1]
    return model


def judge_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM, sample_rows: int = SAMPLE_ROWS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, probability, kept.

    A document fails the base rules with fewer than 20 words, or with over
    30 % of them in runs of 8 words that its text repeats. Others are kept if
    their calibrated probability of good quality is at least `keep_from`.
    `labels` has doc_id and quality (0 or 1); at most `sample_rows` of them
    train the classifier. A null text has no words. Repeated rows are judged
    alike, other columns are ignored, and an empty table gives an empty
    result. Without labels only the base rules decide.
    """
    docs = id_and_text(docs, id_col, text_col)
    grades = labels.select("doc_id", F.col("quality").cast("int").alias("grade"))
    shared = docs.sparkSession.sparkContext.broadcast(fit_calibrated(training_rows(docs, grades, sample_rows, True)))

    def rows(ids: list, texts: list[bytes]) -> dict[str, pa.Array]:
        weights = built_once(shared.value, WordWeights)
        split, hashes = [t.split() for t in texts], word_hashes()
        counts = np.array([shape(t, w, hashes) for t, w in zip(texts, split, strict=True)], np.int64)
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > REPEATED_PERCENT * counts[:, 0])
        good = shared.value.tails(np.array([weights.score(t, w) for t, w in zip(texts, split, strict=True)]))[:, 0]
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return ({"doc_id": pa.array(ids, pa.int64())} | {n: pa.array(counts[:, i]) for i, n in enumerate(names)}
                | {"base_failed": pa.array(failed), "probability": pa.array(good), "kept": pa.array(~failed & (good >= keep_from))})

    return map_texts(docs, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                           "n_repeat_words long, base_failed boolean, probability double, kept boolean", rows)
