"""Spelling variants: words one letter apart, grouped under their most frequent form.

Words one edit apart are found through pivotal grams. Every word keeps a prefix of its rarest
two-letter grams and, out of these, two that don't overlap: its pivots. One edit can spoil only one
of them; the other stands in the other word too, and the edit lies on one side of it. An index of
prefix grams with the letters around them, searched with pivots at the places and lengths that one
edit allows, holds every pair.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabflow.llm.staging import stored

_MOST_COUNTED = 200_000
_BUCKETS = 1 << 16


def word_counts(docs: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: how often each word stands in all texts.

    A word is a run of Latin letters with A-Z lower-cased. Shorter and rarer ones are left out.
    Each task adds up what it reads before anything is shuffled.
    """
    def emit(counts: Counter) -> pa.RecordBatch:
        runs = [run.encode().lower().decode() for run in counts]
        return pa.RecordBatch.from_pydict({"word": pa.array(runs, pa.string()),
                                           "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(f"[A-Za-zÀ-ÿ]{{{min_length},}}")
        counts: Counter = Counter()
        for batch in batches:
            for text in batch[0]:
                counts.update(words.findall(text.as_py() or ""))
                if len(counts) > _MOST_COUNTED:
                    yield emit(counts)
                    counts.clear()
        yield emit(counts)

    return docs.select(text_column).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_order(gram: str, frequency: np.ndarray) -> int:
    """Sorts grams by frequency, equally frequent ones by checksum."""
    checksum = zlib.crc32(gram.encode())
    return int(frequency[checksum % _BUCKETS]) << 32 | checksum


def pivotal_grams(word: str, frequency: np.ndarray) -> tuple[int, list[int], list[int]]:
    """``(last, prefix, pivots)`` of a word of four letters or more, the latter two as places.

    The prefix holds the three first grams in their order, and any equal to the last of them, whose
    order is ``last``. The pivots are the two of the prefix that don't overlap and are rarest
    together.
    """
    order = [gram_order(word[i:i + 2], frequency) for i in range(len(word) - 1)]
    last = sorted(order)[2]
    prefix = [i for i, o in enumerate(order) if o <= last]
    # Lowest cost of one gram, then of two, among the first few of the prefix.
    one: list[tuple] = []
    two: list[tuple] = []
    for place in prefix:
        cost = order[place] >> 32
        before = [best for best, end in zip(one, prefix) if end <= place - 2]
        if before:
            two.append(min([(before[-1][0] + cost, [*before[-1][1], place]), *two[-1:]]))
        one.append(min([(cost, [place]), *one[-1:]]))
    return last, prefix, two[-1][1]


def _keys(word: str, place: int, length: int) -> list[int]:
    """Keys under which a word with the gram at ``place`` meets words of a given length.

    The edit lies after the gram or before it, so all up to the gram, or all from it on, is the same
    in both. Of what the other word has on the edited side, either half is the same too, which gives
    four keys with at least half of the word in each.
    """
    after = max(0, length - place - 2)
    before = max(0, length - len(word) + place)
    parts = (f"{place} {word[:place + 2 + after // 2]}",
             f"{place} {word[:place + 2]} {word[max(place + 2, len(word) - (after - after // 2)):]}",
             f"{len(word) - place} {word[:before // 2]} {word[place:]}",
             f"{len(word) - place} {word[max(0, place - (before - before // 2)):]}")
    return [xxh64_intdigest(f"{i} {length} {part}") >> 1 for i, part in enumerate(parts)]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``: every two words of ``(word, n)`` that differ by exactly one
    inserted, deleted or replaced letter, each pair in both directions.

    Words must be unique and have four letters or more. The frequencies of grams are kept in 65,536
    buckets, whatever the alphabet; any order of the grams finds all pairs.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            grams = Counter(word[i:i + 2] for word in batch[0].to_pylist() for i in range(len(word) - 1))
            for gram, n in grams.items():
                counts[zlib.crc32(gram.encode()) % _BUCKETS] += n
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    rows = words.select("word").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequency = np.zeros(_BUCKETS, np.int64)
    for row in rows.collect():  # At most one row a bucket.
        frequency[row["bucket"]] = row["n"]
    shared = words.sparkSession.sparkContext.broadcast(frequency)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                found = []
                for word, n in zip(*(c.to_pylist() for c in batch.slice(at, 2000).columns)):
                    last, prefix, pivots = pivotal_grams(word, shared.value)
                    found += [(word, n, last, False, key) for place in prefix for key in _keys(word, place, len(word))]
                    found += [(word, n, last, True, key) for place in pivots for length in (-1, 0, 1)
                              for key in _keys(word, place, len(word) + length)]
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*found)))))

    names = ["word", "n", "last", "pivot", "key"]
    grams = stored(words.select("word", "n").mapInArrow(
        keys, "word string, n long, last long, pivot boolean, key long"), "word-grams")
    pivots = grams.where("pivot").drop("pivot")
    index = grams.where("NOT pivot").select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                                            F.col("last").alias("other_last"), "key")
    # The word whose prefix ends first in the order finds the other one.
    pairs = pivots.join(index, "key") \
        .where((F.col("last") <= F.col("other_last")) & (F.levenshtein("word", "other", 1) == 1)) \
        .select("word", "n", "other", "other_n")
    turned = pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                          F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.union(turned).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where a chain of ``(word, form)`` rows ends. Each pass doubles the steps
    taken, and chains must not run in circles."""
    now = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        then = stored(now.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if then.where("moved").isEmpty():
            return now
        now = then.drop("moved")


def spelling_variants(docs: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3,
                      times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts (see ``word_counts``).

    ``form`` is the most frequent word one letter apart (ties: the first in code-point order), if
    it is at least ``times`` as frequent as the word, else null; ``root`` is where following the
    forms ends. ``times`` must be over 1, so that forms never lead back. Null and empty texts have
    no words, repeated rows count again, and an empty table gives no rows.
    """
    if min_length < 4 or times <= 1:
        raise ValueError("words need at least 4 letters, and times must be over 1")
    words = stored(word_counts(docs, text_column, min_length, min_count), "word-counts")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", F.when(-F.col("best.n") >= times * F.col("n"), F.struct(
            F.col("best.form").alias("form"), (-F.col("best.n")).alias("n"))).alias("best"))
    near = stored(near, "near-words")
    roots = last_forms(near.where("best IS NOT NULL").select("word", F.col("best.form").alias("form")))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.n").alias("form_n"))
