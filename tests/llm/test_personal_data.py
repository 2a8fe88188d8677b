"""Personal data: patterns against the plain expressions, the tagger on sentences it hasn't seen.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from cabflow.llm import personal_data, queries
from cabflow.llm.tagged_examples import examples

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else (2 * int(d) if int(d) < 5 else 2 * int(d) - 9)
    return total % 10 == 0


def _slow_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split("."))
                if kind == "ip" else False, "card": 16 <= len(digits) <= 19 and _luhn(digits),
                    "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


@pytest.fixture(scope="module")
def model():
    return personal_data.fit_tagger(examples())


def test_patterns_match_plain_expressions(documents):
    rng = random.Random(6)
    bits = ["a", "b.c", "@", ".", "-", "_", " ", "+", "1", "25", "256", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (020) 555-0101",
            "é", "0001", "(", ")", "x@y.z", "10.0.0.1", "\n"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(4000)]
    texts += ["a@b.c_d@e.f", "a@b@c.d", "1.2.3.4.5.6.7.8", "9" * 5000 + ".1.1.1", "+" * 50, "@@a.b", "a@b.c@d.e"]
    texts += [r["text"] or "" for r in documents.collect()]
    assert [personal_data.pattern_spans(t) for t in texts] == [_slow_spans(t) for t in texts]


def test_long_runs_take_linear_time():
    for piece, spans in (("a", 0), ("1", 0), ("@a", 0), ("+1-", 0), ("1.", 75_000), ("a@", 0), ("1 ", 0)):
        assert len(personal_data.pattern_spans(piece * 300_000)) == spans


def test_tagger_knows_sentences_it_has_not_seen(model):
    decoder = personal_data.Decoder(model)
    unseen = [e for e in examples(fillings=6, seed=1234) if e not in examples()]
    right = 0
    for words, tags in unseen:
        found = ["O"] * len(words)
        for _, at, tag in decoder.tags([words]):
            found[at] = tag
        right += found == tags
    assert len(unseen) > 60 and right >= 0.95 * len(unseen)


def test_decoding_matches_trying_every_path(model):
    rng = np.random.default_rng(3)
    k = len(personal_data.TAGS)
    steps = rng.normal(0, 2, (k, k))
    scores, lengths = rng.normal(0, 2, (30, 4, k)), rng.integers(1, 5, 30)
    tags = personal_data.best_tags(scores, lengths, steps)
    for row, found, n in zip(scores, tags, lengths):
        best = max(itertools.product(range(k), repeat=int(n)), key=lambda path: sum(
            row[i, y] + (steps[path[i - 1], y] if i else 0) for i, y in enumerate(path)))
        assert tuple(found[:n]) == best


def test_cutting_at_sure_words_changes_no_tag(model, documents):
    decoder = personal_data.Decoder(model)
    texts = [words for words, _ in examples(fillings=3, seed=5)] + [(r["text"] or "").split()[:400] for r in documents.limit(60).collect()]
    cut = sorted(decoder.tags(texts))
    decoder = personal_data.Decoder(model)
    decoder.reach = np.full(len(personal_data.TAGS) - 1, 1e9)  # Decode everything whole.
    assert sorted(decoder.tags(texts)) == cut and cut


def test_odd_rows_and_extra_columns(make_docs, spark, model):
    text = "My name is Ana Keller. Call (555) 010-2233, or mail ana@example.org!"
    docs = make_docs([(1, text), (1, text), (2, None), (3, ""), (None, "10.0.0.1"), (5, "plain words " * 20_000)])
    docs = docs.selectExpr("*", "1 AS spans", "2 AS tagged")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, model).collect()}
    parts = [(s["kind"], text[s["start"]:s["end"]]) for s in [*found[1]["spans"], *found[1]["tagged"]]]
    assert parts == [("email", "ana@example.org"), ("name", "Ana Keller"), ("phone", "(555) 010-2233")]
    assert all(found[i]["spans"] == found[i]["tagged"] == [] for i in (2, 3, 5)) and len(found[None]["spans"]) == 1
    assert personal_data.find_personal_data(make_docs([]), model).count() == 0


def test_query_lists_pattern_spans_in_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = [":".join(map(str, s)) for s in _slow_spans(texts[row["doc_id"]])]
        assert row["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(row["spans"].split(",")) or not expected
        assert row["n_email"] == sum(s.startswith("email") for s in expected)
