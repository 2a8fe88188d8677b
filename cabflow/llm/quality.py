"""Quality rules: fixed limits on repetition and length, then boosted trees over document
statistics, which learn from labelled documents how the statistics of good text combine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.boosting import Trees, fit_trees
from cabflow.llm.samples import labelled_sample
from cabflow.llm.staging import unused_name
from cabflow.llm.tokens import forget_words

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
              "n_upper", "n_digits", "n_punctuation", "n_distinct_words"]
_SPACE = list(b" \t\n\x0b\x0c\r")
_SYMBOLS = list(b"#*$%&|<>")
_PUNCTUATION = list(b".,;:!?\"'()-")
_MIN_WORDS, _MOST_REPEATED = 50, 0.5

#: What the trees see, and whether more of it may only lower the score (-1) or do either (0).
FEATURES = {"words": 0, "word length": 0, "symbols a word": -1, "repeated lines": -1,
            "repeated words": -1, "words a line": 0, "capitals a character": -1,
            "digits a character": 0, "punctuation a word": 0, "distinct words": 0}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:i + len(again)] |= again
    return int(covered.sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The numbers named in ``STATISTICS``. Words are runs of anything but ASCII white space; a
    repeated line is one that has a word and equals an earlier line."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0,) * len(STATISTICS)
    per_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    characters = len(raw) - per_byte[0x80:0xC0].sum()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), int(characters - per_byte[_SPACE].sum()), int(per_byte[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines),
            int(per_byte[65:91].sum()), int(per_byte[48:58].sum()),
            int(per_byte[_PUNCTUATION].sum()), len(set(words)))


def _features(s: np.ndarray) -> np.ndarray:
    words, chars, symbols, dup, repeated, lines, upper, digits, marks, distinct = s.astype(float).T
    w, c, n = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([words, chars / w, symbols / w, dup / n, repeated / w, words / n, upper / c,
                     digits / c, marks / w, distinct / w], axis=1)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  sample_docs: int = 12_000) -> Trees:
    """Fit the trees to at most ``sample_docs`` labelled documents. Executors compute the
    statistics; only those numbers come here."""
    rows = labelled_sample(docs, labels, label, sample_docs, statistics, "array<long>")
    s = np.array([row["features"] for row in rows], float).reshape(-1, len(STATISTICS))
    return fit_trees(_features(s), np.array([row["label"] for row in rows], float),
                     np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, model: Trees, least_score: float = 0.5) -> DataFrame:
    """Every document with its statistics, ``base_failed``, ``quality_score`` and ``kept``.

    A document fails the base rules if it has fewer than 50 words or if over half of its words
    stand in repeated windows; otherwise the trees' score decides. Null and empty texts have no
    words and fail. All columns of ``docs`` come back, except those whose names clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    new = [*STATISTICS, "base_failed", "quality_score", "kept"]

    @F.pandas_udf(", ".join(f"{c} long" for c in STATISTICS) + ", quality_score double")
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_words()
        for batch in texts:
            s = np.array([statistics(t) for t in batch]).reshape(-1, len(STATISTICS))
            yield pd.DataFrame(s, columns=STATISTICS).assign(
                quality_score=shared.value.scores(_features(s)))

    carried = docs.drop(*new)
    failed = (F.col("n_words") < _MIN_WORDS) | (F.col("n_repeat_words") > _MOST_REPEATED * F.col("n_words"))
    found = unused_name(carried, "_found")
    return carried.withColumn(found, measure("text")) \
        .select(*carried.columns, f"{found}.*").withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= least_score)) \
        .select(*carried.columns, *new)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns, whatever their names. An empty table gives no
    rows."""
    packed = docs.select(F.struct("*").alias("document"), "text")
    return judge_quality(packed, train_quality(docs, labels)).where("kept").select("document.*")
