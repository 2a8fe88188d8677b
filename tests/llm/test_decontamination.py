"""Benchmark passages in documents, against a word-by-word search."""

from __future__ import annotations

import re

from cabflow.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _slow(text, items):
    words, hit, found = _words(text), set(), set()
    for item, benchmark in items:
        theirs = _words(benchmark)
        size = min(10, len(theirs))
        for i in range(len(theirs) - size + 1 if theirs else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == theirs[i:i + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(found)


ITEMS = [(1, "The quick brown fox jumps over the lazy dog while nobody at all is watching it"),
         (2, "Short É item"), (3, None), (4, ""), (5, "short É ITEM"), (None, "null id words"),
         (6, "rep rep rep rep rep rep rep rep rep rep rep")]
DOCS = [(1, "Intro. THE quick, brown fox jumps over the lazy dog while nobody at all is watching! End"),
        (2, "quick brown fox jumps over the lazy dog"), (3, None), (4, ""), (5, "a short É item, twice: short É item"),
        (6, "short é item"), (7, "rep " * 30), (8, "!!! ..."), (8, "short É item"), (9, "short É item"), (9, "short É item"),
        (10, "fox jumps over the lazy dog while nobody at all is watching it the quick brown")]


def test_matches_a_word_by_word_search(spark, make_docs):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    for limit in (64 << 20, 0):
        found = d.find_contamination(make_docs(DOCS), benchmark, broadcast_bytes=limit).collect()
        got = sorted((r["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"])) for r in found)
        distinct = dict.fromkeys(DOCS)
        assert got == sorted((i, *_slow(text, ITEMS)) for i, text in distinct)


def test_real_tables(spark, documents, data_root):
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    items = [(r["item_id"], r["text"]) for r in benchmark.collect()]
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    found = d.find_contamination(documents, benchmark).collect()
    assert len(found) == len(texts)
    for r in found:
        if r["n_hit"] or r["doc_id"] % 20 == 0:
            assert (r["n_words"], r["n_hit"], sorted(r["items"])) == _slow(texts[r["doc_id"]], items)


def test_dropping_and_cutting(spark, make_docs):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = make_docs(DOCS)
    assert sorted(r["doc_id"] for r in d.drop_contaminated(docs, benchmark).collect()) == [2, 3, 4, 6, 8]
    cut = {r["doc_id"]: r["text"] for r in d.cut_spans(docs, benchmark).collect()}
    assert cut[1] == "Intro. End" and cut[5] == "a twice: " and cut[2] == DOCS[1][1] and cut[3] is None


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in d.find_contamination(make_docs([(1, "a b")]), none).collect()] == [0]
    assert d.find_contamination(make_docs([]), none).count() == 0


def test_plan_has_no_python(spark, make_docs, capsys):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    d.find_contamination(make_docs(DOCS), benchmark).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan
