"""Toxicity of whole texts, scored by a factorization machine over hashed terms.

Terms are the words of a text and the four-byte pieces of words, so that inflected and joined
forms of an insult share terms with it. Beside a weight for each term, the machine learns a
vector for each, whose products weigh pairs of terms: a word that is harmless alone can count
next to another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.samples import labelled_sample

_BUCKETS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_PIECE = 4
_CHUNK = 1 << 20


def _powers(base: np.uint64, n: int, known: dict = {}) -> np.ndarray:
    """The first ``n`` powers of a base modulo 2**64, kept between calls."""
    if n > len(known.get(base, ())):
        known[base] = np.cumprod(np.append(np.uint64(1), np.full(max(4096, 2 * n), base, np.uint64)))
    return known[base][:n]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _FACTOR) >> np.uint64(64 - 20)).astype(np.int32)


def hashed_terms(text: str | None) -> np.ndarray:
    """The distinct buckets (0 to 2**20 - 1) of a text's terms.

    A word is a run of letters, digits and non-ASCII characters with A-Z lower-cased. Long
    texts are hashed in chunks cut between words, so memory stays bounded by the longest word.
    """
    raw = (text or "").encode().lower()
    found, at = [], 0
    while at < len(raw):
        end = at + _CHUNK
        if end < len(raw):
            end = raw.find(b" ", end)
            end = len(raw) if end < 0 else end
        found.append(_terms(np.frombuffer(raw, np.uint8)[at:end]))
        at = end
    if len(found) == 1:
        return found[0]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int32)


_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _terms(b: np.ndarray) -> np.ndarray:
    inside = np.concatenate(([False], _IN_WORD[b], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int32)
    # Read as a number in base _FACTOR, a word's value is a difference of running sums, divided by
    # the power at its first byte to make it independent of the word's place.
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum((b.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(b)))))
    words = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(b))[starts]
    pieces = np.empty(0, np.uint64)
    if len(b) >= _PIECE:
        wide = b.astype(np.uint64)
        n = len(b) - _PIECE + 1
        value = sum(wide[i:i + n] << np.uint64(8 * i) for i in range(_PIECE))
        whole = np.cumsum(inside[1:-1])
        held = np.concatenate((whole[_PIECE - 1:_PIECE], whole[_PIECE:] - whole[:-_PIECE])) == _PIECE
        pieces = value[held]
    return np.unique(_bucket(np.concatenate((words * _FACTOR ^ np.uint64(1), pieces))))


@dataclass
class FactorizationMachine:
    """Weights of the terms in use. ``column`` maps a bucket to its row, or to -1."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, terms: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each list of buckets."""
        used = [c[c >= 0] for c in (self.column[t] for t in terms)]
        return _sigmoid(np.array([self._raw(c) for c in used]))

    def _raw(self, columns: np.ndarray) -> float:
        v = self.factors[columns]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return float(self.bias + self.weights[columns].sum() + pairs)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _telling_terms(terms: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """The buckets whose presence goes with the label most clearly, by the G statistic."""
    n, n1 = len(labels), labels.sum()
    all_, with1 = (np.bincount(np.concatenate(t), minlength=_BUCKETS).astype(float)
                   for t in (terms, [t for t, y in zip(terms, labels) if y] or [np.empty(0, int)]))
    cells = ((with1, all_ * n1 / n), (all_ - with1, all_ * (n - n1) / n),
             (n1 - with1, (n - all_) * n1 / n),
             (n - n1 - all_ + with1, (n - all_) * (n - n1) / n))
    g = sum(2 * o * np.log(np.maximum(o, 1e-12) / np.maximum(e, 1e-12)) for o, e in cells)
    order = np.argsort(-g, kind="stable")[:most]
    return order[g[order] > 10]


def fit(terms: list[np.ndarray], labels: np.ndarray, most_terms: int = 4096, size: int = 4,
        steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Fit by Adam steps over the whole sample. Only terms that go with the label take part."""
    labels = np.asarray(labels, float)
    column = np.full(_BUCKETS, -1, np.int32)
    chosen = _telling_terms(terms, labels, most_terms) if len(labels) else np.empty(0, int)
    column[chosen] = np.arange(len(chosen))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(column, float(np.log(share / (1 - share))), np.zeros(len(chosen)),
                                 np.random.default_rng(0).normal(0, 0.01, (len(chosen), size)))
    used = [c[c >= 0] for c in (column[t] for t in terms)]
    columns = np.concatenate(used) if used else np.empty(0, int)
    if not len(columns):
        return model
    rows = np.repeat(np.arange(len(used)), [len(c) for c in used])

    def by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, minlength=len(used))

    def by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values, minlength=len(chosen))

    state = [np.zeros(1 + len(chosen) * (1 + size)) for _ in range(2)]
    flat = np.concatenate(([model.bias], model.weights, model.factors.ravel()))
    for step in range(1, steps + 1):
        weights, factors = flat[1:1 + len(chosen)], flat[1 + len(chosen):].reshape(-1, size)
        sums = np.stack([by_row(factors[columns, f]) for f in range(size)], axis=1)
        squares = by_row((factors ** 2).sum(axis=1)[columns])
        raw = flat[0] + by_row(weights[columns]) + 0.5 * ((sums ** 2).sum(axis=1) - squares)
        error = (_sigmoid(raw) - labels) / len(labels)
        total = by_term(error[rows])
        slope = np.stack([by_term((error * sums[:, f])[rows]) for f in range(size)], axis=1) \
            - factors * total[:, None]
        gradient = np.concatenate(([error.sum()], total, slope.ravel())) + decay * flat / 10
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient ** 2
        flat = flat - rate * (state[0] / (1 - 0.9 ** step)) \
            / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(column, float(flat[0]), flat[1:1 + len(chosen)],
                                flat[1 + len(chosen):].reshape(-1, size))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   sample_docs: int = 12_000, where=None) -> FactorizationMachine:
    """Learn ``label`` from at most ``sample_docs`` labelled documents; ``where`` may hold back
    some of the labels. Executors hash the texts; the bounded sample of terms is fitted here."""
    sample = labelled_sample(docs, labels, label, sample_docs, lambda text: hashed_terms(text).tobytes(), "binary", where)
    return fit([np.frombuffer(row["features"], np.int32) for row in sample],
               np.array([row["label"] for row in sample]))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``(doc_id, score)``: the probability, from 0 to 1, that each whole text is toxic. Null and
    empty texts get the score of a text without terms. Repeated rows are scored again."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.scores([hashed_terms(t) for t in batch]))

    return docs.select("doc_id", score("text").alias("score"))
