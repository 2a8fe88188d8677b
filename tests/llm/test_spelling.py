"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from cabflow.llm import spelling


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _slow_variants(texts, min_length=5, min_count=3):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [o for o in counts if _one_apart(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _check(docs, texts):
    expected = _slow_variants(texts)
    found = spelling.spelling_variants(docs).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    return expected


def test_variants_match_brute_force(make_docs):
    rng = random.Random(8)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abcéÉ") for _ in range(rng.randint(4, 8)))
        words += [word] * rng.randint(1, 40)
        for _ in range(4):  # One, then sometimes two letters away.
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", word[at] * 2, "é"]) + word[at + 1:]
            words += [word] * rng.randint(1, 12)
    words += ["aaaaaa"] * 9 + ["aaaaaaa"] * 4 + ["AAAAA"] * 30 + ["Étage", "étage", "×÷×÷×"] * 3
    rng.shuffle(words)
    texts = [" ".join(words[i::7]) + "!" for i in range(7)] + [None, "", "12 ab", "Étage"]
    expected = _check(make_docs(list(enumerate(texts))), texts)
    assert any(f and r != f for f, r, *_ in expected.values())  # A chain of two forms.
    assert spelling.spelling_variants(make_docs([])).count() == 0


def test_variants_of_the_documents(documents):
    some = documents.where("doc_id < 60")
    _check(some, [r["text"] for r in some.select("text").collect()])


def test_pivots_are_disjoint_and_rarest():
    frequency = np.zeros(1 << 16, np.int64)
    for gram, n in {"ab": 1, "bc": 2, "cd": 3, "de": 9}.items():
        frequency[zlib.crc32(gram.encode()) % len(frequency)] = n
    assert spelling.pivotal_grams("abcde", frequency)[1:] == ([0, 1, 2], [0, 2])
    last, prefix, pivots = spelling.pivotal_grams("aaaaaa", frequency)
    assert len(prefix) == 5 and pivots[1] - pivots[0] >= 2
