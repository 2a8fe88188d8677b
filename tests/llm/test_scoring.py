"""Classifiers by held-out accuracy, their inputs by plain counting, and address rules."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import boosting, quality, toxicity, url_filter

CLEAN = "the river runs past an old mill and then the road turns north to market".split()
# Made-up insults; alone each is harmless in these texts, next to "group" it is toxic.
INSULT, GROUP = "blorp", "grelks"


def _texts(n, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = list(rng.choice(CLEAN, 40))
        insult, group = map(int, rng.random(2) < 0.5)
        words[3:3] = [INSULT] * insult + [GROUP] * group
        rows.append((i, " ".join(words), int(insult and group)))
    return rows


def test_machine_learns_pairs_of_terms(spark, make_docs):
    rows = _texts(1500)
    docs = make_docs([(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels, where=F.col("doc_id") < 1000)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows[1000:]]
    assert np.mean(right) > 0.98


def test_toxicity_of_odd_texts(spark, make_docs):
    docs = make_docs([(1, None), (2, ""), (None, "x"), (3, "y " * 700_000), (3, "!?")])
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, no_labels)
    scores = [r["score"] for r in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(make_docs([]), model).count() == 0


def test_terms_do_not_depend_on_place():
    a, b = (set(toxicity.hashed_terms(t)) for t in ("Some words here", "pad pad here, SOME (words)"))
    assert len(a) == 3 + 1 + 2 + 1 and a < b


def _slow_statistics(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("text", [None, "", " \n", "a b c a b c a", "é# <x>\nline\n\nline\n line", "no\x1cbreak\xa0here",
                                  "x x x x", "one\r\none\r\n"])
def test_statistics(text):
    assert quality.statistics(text)[:5] == _slow_statistics(text)


def test_statistics_of_documents(documents):
    for row in documents.collect():
        assert quality.statistics(row["text"])[:5] == _slow_statistics(row["text"])


def test_quality_rules(spark, documents, make_docs, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    more = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = quality.train_quality(more.where("doc_id % 2 = 0"), labels)
    judged = quality.judge_quality(more.where("doc_id % 2 = 1"), model).join(labels, "doc_id").where("NOT base_failed")
    assert judged.where("kept = (quality = 1)").count() > 0.95 * judged.count()
    odd = make_docs([(1, None), (2, ""), (None, "word " * 100), (2 ** 60 + 1, "a")]).withColumn("kept", F.lit("x"))
    rows = quality.judge_quality(odd, model).collect()
    assert [r["kept"] for r in rows] == [False] * 4 and rows[3]["doc_id"] == 2 ** 60 + 1
    assert quality.judge_quality(make_docs([]), model).count() == 0


def test_trees_keep_their_constraints():
    rng = np.random.default_rng(2)
    x = rng.random((2000, 3))
    y = (x[:, 0] + 0.3 * np.sin(12 * x[:, 0]) + 0.2 * x[:, 1] + rng.normal(0, 0.2, 2000) > 0.6).astype(float)
    trees = boosting.fit_trees(x, y, np.array([1, 0, -1]))
    grid = np.linspace(0, 1, 200)
    for at in rng.random((20, 3)):
        for feature, sign in ((0, 1), (2, -1)):
            line = np.tile(at, (200, 1))
            line[:, feature] = grid
            assert (sign * np.diff(trees.scores(line)) >= -1e-12).all()
    assert np.mean((trees.scores(x) > 0.5) == y) > 0.85


def test_names_are_split_into_words():
    counts = {"free": 50, "bets": 20, "now": 30, "freebets": 0, "in": 90}
    assert url_filter.segment("freebetsnow", counts, 1000) == ["free", "bets", "now"]
    assert url_filter.segment("a-free.in", counts, 1000) == ["a", "free", "in"]
    assert url_filter.segment("", {}, 10) == []


RULES = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/")]
URLS = [("http://A.SHOP.com/en/x?q", "a.shop.com", "/en/x", "shop.com/en/", "block"),
        ("http://www.shop.com/en/", "www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        ("x://myshop.com/en/", "myshop.com", "/en/", "com/", "allow"), ("http://com#/", "com", "", None, None),
        (None, "", "", None, None), ("no scheme/en/", "", "", None, None), ("a://b?c://d/e", "b", "", None, None)]


def _pages(spark, urls):
    return spark.createDataFrame([(i, u, "<title>win free casino site</title>") for i, u in enumerate(urls)],
                                 "page_id long, url string, html string")


def test_urls(spark):
    clean = [f"http://site{i % 9}.org/p{i % 5}/{i}" for i in range(200)] + [
        "http://organic-farm.org/", "http://race-track.org/en/", "https://farmtrack.org/"]
    bad = [f"http://{n}.org/p{i}" for i in range(8) for n in ("casinowin", "freecasino")]
    rows = [u[0] for u in URLS] + clean + bad
    pages = _pages(spark, rows)
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(got) == len(rows)
    for i, (_, host, path, rule, verdict) in enumerate(URLS):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert verdict is None or got[i]["verdict"] == verdict
    verdicts = {u: got[i]["verdict"] for i, u in enumerate(rows)}
    assert all(verdicts[u] == "allow" for u in clean)
    assert all(verdicts[u] == "block" for u in bad)
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_addresses_are_judged_by_what_the_labels_teach(spark):
    # Made-up words, so nothing but the labels can tell the two kinds apart.
    rng = np.random.default_rng(2)
    bad, good, both = (["".join(rng.choice(list("bdfgklmnprst")) + rng.choice(list("aeiou")) for _ in range(4))
                        for _ in range(12)] for _ in range(3))

    def address(unwanted, joined):
        words = [*rng.choice(bad if unwanted else good, 2, replace=False), *rng.choice(both, 2)]
        rng.shuffle(words)
        return f"http://{joined.join(words[:2])}.org/{words[2]}/{words[3]}"
    labelled = spark.createDataFrame([(address(i % 2 == 1, "-"), i % 2 == 1) for i in range(300)] + [(None, True)],
                                     "url string, unwanted boolean")
    urls = [address(i % 2 == 1, "") for i in range(200)]
    rows = {r["page_id"]: r for r in url_filter.judge_urls(_pages(spark, urls), [], labelled).collect()}
    assert np.mean([(rows[i]["verdict"] == "block") == (i % 2 == 1) for i in rows]) > 0.97


def test_word_weights_are_those_of_naive_bayes():
    examples = [(["a", "b", "a"], True), (["b", "c"], False), (["a"], False)]
    prior, weights = url_filter.word_weights(examples, smoothing=1)
    chance = {True: {"a": 3 / 6, "b": 2 / 6, "c": 1 / 6}, False: {"a": 2 / 6, "b": 2 / 6, "c": 2 / 6}}
    assert np.isclose(prior, np.log(2 / 3))
    assert all(np.isclose(weights[w], np.log(chance[True][w] / chance[False][w])) for w in "abc")
