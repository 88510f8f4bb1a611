"""Linear models over hashed words: features, bounded training samples and a cumulative-link fit.

A text is described by its distinct words. Each word has hashed slots of its
own (the word, if asked for also its character trigrams), and a few traits of
the whole text (length, repetition, word length, symbols) have slots too.
Because the model is linear, the weight of a word is a single number, which
scoring looks up once per distinct word and worker.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicx.llm.frames import map_texts

SLOTS = 1 << 18
CACHED_WORDS = 200_000
#: The weights of longer words are not cached: without blanks, a word can be a whole text.
CACHED_WORD_BYTES = 64
SYMBOLS = b"#*$%&|<>"


def _slot(token: bytes) -> int:
    return xxhash.xxh3_64_intdigest(token) % SLOTS


def word_trigrams(word: bytes) -> Iterator[bytes]:
    """The trigrams of a word with marks for its ends: as many as it has bytes."""
    framed = b"^" + word + b"$"
    return (framed[i:i + 3] for i in range(len(word)))


def word_slots(word: bytes, trigrams: bool) -> list[tuple[int, float]]:
    """Slots and values of one word: itself and, if asked for, its character trigrams at a joint value of 1."""
    slots = [(_slot(word.lower()), 1.0)]
    if trigrams:
        slots += [(_slot(b"3" + g), n / len(word)) for g, n in Counter(word_trigrams(word)).items()]
    return slots


def trait_slots(text: bytes, n_words: int, distinct: int) -> list[int]:
    """Slots of what describes the text as a whole, each trait in about ten steps."""
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    traits = (int(log2(n_words + 1)), int(10 * distinct / max(1, n_words)), min(20, len(text) // max(1, n_words)),
              min(10, int(20 * symbols / max(1, n_words))))
    return [_slot(b"trait %d %d" % x) for x in enumerate(traits)]


@dataclass
class OrdinalModel:
    """P(grade >= k) = sigmoid(scale * (score - cuts[k - 1]) + shift), with one score for all grades."""

    weights: np.ndarray
    cuts: np.ndarray
    trigrams: bool
    scale: float = 1.0
    shift: float = 0.0

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...: one column each."""
        return 1 / (1 + np.exp(-np.clip(self.scale * (scores[:, None] - self.cuts) + self.shift, -35, 35)))


class SlotWeights(dict):
    """The weight of the slot of each token that starts with `mark`."""

    def __init__(self, weights: np.ndarray, mark: bytes):
        super().__init__()
        self.weights, self.mark = weights, mark

    def __missing__(self, token: bytes) -> float:
        self[token] = value = float(self.weights[_slot(self.mark + token)])
        return value


class WordWeights(dict):
    """The weight of each word under one model: the sum over its slots as `word_slots` gives them."""

    def __init__(self, model: OrdinalModel):
        super().__init__()
        self.model = model
        self.by_trigram = SlotWeights(model.weights, b"3")

    def __missing__(self, word: bytes) -> float:
        value = float(self.model.weights[_slot(word.lower())])
        if self.model.trigrams:
            value += sum(map(self.by_trigram.__getitem__, word_trigrams(word))) / len(word)
        if len(word) <= CACHED_WORD_BYTES:
            self[word] = value
        return value

    def score(self, text: bytes, words: list[bytes]) -> float:
        if max(len(self), len(self.by_trigram)) > CACHED_WORDS:
            self.clear()
            self.by_trigram.clear()
        distinct = set(words)
        traits = sum(self.model.weights[s] for s in trait_slots(text, len(words), len(distinct)))
        return float(traits) + sum(map(self.__getitem__, distinct)) / sqrt(len(distinct) or 1)


@dataclass
class TrainingRows:
    """Graded texts as flat arrays: row i owns the next sizes[i] slots and values."""

    grade: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def where(self, chosen: np.ndarray) -> TrainingRows:
        flat = np.repeat(chosen, self.sizes)
        return TrainingRows(self.grade[chosen], self.sizes[chosen], self.slots[flat], self.values[flat])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.slots] * self.values, np.cumsum(self.sizes) - self.sizes)


def training_rows(docs: DataFrame, grades: DataFrame, sample_rows: int, trigrams: bool) -> TrainingRows:
    """The features of at most `sample_rows` graded documents, chosen by a hash of their id.

    Only the chosen ids travel to the texts, so their number bounds the
    broadcast as well as what the driver receives.
    """
    chosen = (grades.where("doc_id is not null and grade is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def rows(ids: list, texts: list[bytes]) -> dict[str, pa.Array]:
        slots, values = [], []
        for text in texts:
            words = text.split()
            distinct = set(words)
            pairs = [(s, 1.0) for s in trait_slots(text, len(words), len(distinct))]
            share = 1 / sqrt(len(distinct) or 1)
            pairs += [(s, x * share) for w in distinct for s, x in word_slots(w, trigrams)]
            found, place = np.unique([s for s, _ in pairs], return_inverse=True)
            slots.append(found.astype(np.int32))
            values.append(np.bincount(place, [x for _, x in pairs]).astype(np.float32))
        return {"doc_id": pa.array(ids, pa.int64()), "slots": pa.array(slots, pa.list_(pa.int32())),
                "values": pa.array(values, pa.list_(pa.float32()))}

    texts = docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    features = map_texts(texts, "doc_id long, slots array<int>, values array<float>", rows)
    found = features.join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", "slots", "values").toArrow().sort_by("doc_id")
    slots, values = (found[c].combine_chunks() for c in ("slots", "values"))
    return TrainingRows(found["grade"].to_numpy(), slots.value_lengths().to_numpy(zero_copy_only=False),
                        slots.flatten().to_numpy(), values.flatten().to_numpy())


def fit_ordinal(rows: TrainingRows, top_grade: int, trigrams: bool, passes: int = 12, block_rows: int = 250,
                rate: float = 0.3, decay: float = 1e-5) -> OrdinalModel:
    """Cumulative-link regression by Adam over blocks of rows, in another order in every pass.

    The step size falls to zero over the passes. The cuts stay in order because
    each lies above the one before by an exponential. Only one block is
    expanded at a time. Without rows, every text gets the top grade.
    """
    cuts = np.linspace(-1, 0, top_grade)
    if not len(rows.grade):
        return OrdinalModel(np.zeros(SLOTS, np.float32), np.full(top_grade, -30.0), trigrams)
    theta = np.concatenate((np.zeros(SLOTS), [cuts[0]], np.log(np.diff(cuts))))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    order = np.random.default_rng(20190401)
    parts = -(-len(rows.grade) // block_rows)
    dealt = order.permutation(len(rows.grade)) % parts
    blocks = [rows.where(dealt == i) for i in range(parts)]
    steps = [i for _ in range(passes) for i in order.permutation(parts)]
    for step, chosen in enumerate(steps, 1):
        gradient = _gradient(theta, blocks[chosen], top_grade)
        gradient[:SLOTS] += decay * theta[:SLOTS]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient * gradient - second)
        left = 1 - (step - 1) / len(steps)
        theta -= rate * left * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return OrdinalModel(theta[:SLOTS].astype(np.float32), _cuts(theta), trigrams)


def _cuts(theta: np.ndarray) -> np.ndarray:
    return theta[SLOTS] + np.concatenate(([0], np.cumsum(np.exp(theta[SLOTS + 1:]))))


def _gradient(theta: np.ndarray, rows: TrainingRows, top_grade: int) -> np.ndarray:
    """How the mean negative log-likelihood of `rows` changes with the weights, the first cut and the log gaps."""
    count, index = len(rows.grade), np.arange(len(rows.grade))
    at_least = np.ones((count, top_grade + 2))
    at_least[:, 1:-1], at_least[:, -1] = 1 / (1 + np.exp(-np.clip(rows.scores(theta[:SLOTS])[:, None] - _cuts(theta), -35, 35))), 0
    a, b = at_least[index, rows.grade], at_least[index, rows.grade + 1]
    chance = np.maximum(a - b, 1e-9)
    by_cut = np.zeros((count, top_grade + 2))
    by_cut[index, rows.grade] += a * (1 - a) / chance
    by_cut[index, rows.grade + 1] -= b * (1 - b) / chance
    tail = np.cumsum(by_cut[:, 1:-1].mean(0)[::-1])[::-1]
    by_slot = np.bincount(rows.slots, np.repeat(a + b - 1, rows.sizes) * rows.values, SLOTS) / count
    return np.concatenate((by_slot, tail[:1], tail[1:] * np.exp(theta[SLOTS + 1:])))
