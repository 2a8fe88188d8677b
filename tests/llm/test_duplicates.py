"""Near-duplicate components and boilerplate lines against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import xxhash

from cabflow.llm import line_dedup, simhash
from cabflow.llm.components import component_roots


def _slow_fingerprint(text):
    raw = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        raw = raw.replace(c, " ")
    words = [w for w in raw.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _slow_components(items, linked):
    """Smallest reachable id for each item of a dict of id -> value."""
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if root[b] < root[a] and linked(items[a], items[b]):
                    root[a], changed = root[b], True
    return root


def test_components_match_brute_force(documents, make_docs, spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    base = [rng.choice(words) for _ in range(300)]
    near = []
    for i in range(25):
        text = list(base)
        text[rng.randrange(300)] = f"new{i}"
        near.append((1000 + i, " ".join(text)))
    odd = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "two words"), (906, "é É\xa0x y")]
    docs = documents.select("doc_id", "text").union(make_docs(near + odd).select("doc_id", "text"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    fps = {i: _slow_fingerprint(t) for i, t in texts.items()}
    expected = _slow_components(fps, lambda a, b: (a ^ b).bit_count() <= 3)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["fp"] % (1 << 64) for i, r in got.items()} == fps
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(expected)


def test_repeated_and_null_ids(make_docs):
    docs = make_docs([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "other words here now")])
    found = [r["component_id"] for r in simhash.near_duplicates(docs).collect()]
    assert found.count(5) == 3 and found.count(None) == 1
    assert simhash.near_duplicates(make_docs([])).count() == 0


def test_one_of_each_group_stays(make_docs):
    docs = make_docs([(1, "a b c d"), (2, "a b c d"), (3, "something else entirely here"), (4, "A b\nc d")])
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3] and kept.columns == docs.columns


def test_no_unique_text_is_lost_and_one_copy_stays(make_docs):
    docs = make_docs([(1, "a b c d"), (2, "a b c d"), (2, "quite another text under this id"), (7, "landed twice here now"),
                      (7, "landed twice here now"), (None, "a b c d"), (None, "copy without any id"), (None, "copy without any id"),
                      (9, None), (10, "")]).selectExpr("*", "1 AS _doc_id", "2 AS fp", "3 AS text_key")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sorted(rows, key=str) == sorted([(1, "a b c d"), (2, "quite another text under this id"), (7, "landed twice here now"),
                                            (None, "copy without any id"), (9, None)], key=str)
    assert simhash.keep_one_of_each(make_docs([])).count() == 0


def test_close_fingerprints_share_a_key(spark):
    rng = random.Random(1)
    fps = [rng.getrandbits(64) for _ in range(60)]
    for fp in list(fps):
        for bits in range(1, 6):
            fps.append(fp ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [(f - (1 << 64) if f >> 63 else f,) for f in set(fps)]
    want = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    got = {(r["fp"], r["other"]) for r in simhash.close_pairs(spark.createDataFrame(signed, "fp long")).collect()}
    assert got == want and want


def test_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(50)] + [(7, 7), (None, 3), (100, 101)]
    roots = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {101 + i: 100 for i in range(50)}
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def _frequent(pages, lines_of, share, least):
    """``(host, line)`` of lines on enough of a host's distinct pages."""
    seen = defaultdict(set)
    for host, texts in pages.items():
        for text in texts:
            for line in lines_of(text):
                seen[host, line].add(text)
    return {k for k, texts in seen.items() if len(texts) >= least and len(texts) > share * len(pages[k[0]])}


def _slow_boilerplate(rows, share, least):
    def lines(text):
        return [x.strip(" ") for x in (text or "").split("\n") if x.strip(" ")]

    pages = defaultdict(set)
    for _, text, host in rows:
        if host is not None:
            pages[host].add(text)
    first = _frequent(pages, lines, share, least)

    def own(host, text):  # At most half of the text stands in frequent lines.
        parts = [x for x in (text or "").split("\n") if x.strip(" ")]
        return 2 * sum(len(x) for x in parts if (host, x.strip(" ")) in first) <= sum(map(len, parts))
    voting = {host: {t for t in texts if t is not None and own(host, t)} for host, texts in pages.items()}
    return _frequent(voting, lines, share, least) & first


def test_boilerplate_lines_match_brute_force(make_docs):
    rng = random.Random(5)
    rows = [(i, "\n".join(["Menu" if i % 3 else " menu ", f"text number {i}", "", f"rare {rng.randrange(40)}",
                           "Footer " if i % 2 else "Footer"]), f"host{i % 2}") for i in range(120)]
    rows += [(200 + i, "copied line\nFooter", "host0") for i in range(90)]
    rows += [(300, None, "host0"), (301, "", "host0"), (302, "Footer", None), (303, "Footer", "host1"), (304, "Menu", "tiny")]
    bad = _slow_boilerplate(rows, 0.2, 5)
    assert ("host0", "Footer") in bad and ("host0", "copied line") not in bad
    expected = {i: text if text is None else "\n".join(
        x for x in text.split("\n") if (host, x.strip(" ")) not in bad) for i, text, host in rows}
    docs = make_docs(rows).selectExpr("*", "1 AS _host", "2 AS _lines", "3 AS n_lines", "4 AS _kept")
    got = line_dedup.drop_boilerplate(docs, max_share=0.2, min_pages=5)
    assert got.columns == [*docs.columns, "_n_lines", "n_dropped_lines"]
    found = {r["doc_id"]: r for r in got.collect()}
    assert {i: r["text"] for i, r in found.items()} == expected
    assert {tuple(r[c] for c in ("_host", "_lines", "n_lines", "_kept")) for r in found.values()} == {(1, 2, 3, 4)}
    assert found[303]["n_dropped_lines"] == 1 and found[300]["n_dropped_lines"] == 0
    assert line_dedup.drop_boilerplate(make_docs([])).count() == 0


def test_copies_of_an_article_keep_it(make_docs):
    for others in (12, 400):
        rows = [(i, f"Menu of the site\n{' '.join(f'own{i}word{j}' for j in range(30))}\nFooter", "host") for i in range(others)]
        article = [f"sentence {i} of the article that was copied" for i in range(13)]
        for copy in range(20):
            lines = list(article)
            lines[copy % 13] = f"this copy has its own sentence {copy}"
            rows.append((1000 + copy, "\n".join(["Menu of the site", *lines, "Footer"]), "host"))
        found = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(make_docs(rows)).collect()}
        assert all(len(found[1000 + copy].split("\n")) == 13 for copy in range(20))
        assert found[3] == rows[3][1].split("\n")[1]
