"""Revisit records and flat token files against plain loops."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from cabflow.llm.revisits import resolve_revisits
from cabflow.llm.separators import document_lengths

SCHEMA = ("record_id long, kind string, url string, captured_at timestamp, digest string, "
          "headers map<string,string>, body string, note string")


def test_revisits_match_a_search(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        kind = rng.choice(["response", "revisit", "revisit"])
        at = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(200))
        etag = rng.choice(["a", "b"])
        rows.append((i, kind, f"http://Site.org:80/{rng.choice(['', 'x', 'y'])}#f{i}", at, None,
                     {"ETag": etag, "Content-Length": str(i), "X-New": str(i)}, f"body {i}" if kind == "response" else None, "n"))
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == sum(r[1] == "revisit" for r in rows)
    for i, kind, url, at, _, headers, _, _ in rows:
        if kind != "revisit":
            continue
        path = url.split("#")[0]
        before = [r for r in rows if r[1] == "response" and r[2].split("#")[0] == path and (r[3], r[0]) < (at, i)]
        full = max(before, key=lambda r: (r[3], r[0]), default=None)
        assert got[i]["response_id"] == (full and full[0])
        if full and full[5]["ETag"] == headers["ETag"]:
            assert got[i]["status"] == "resolved" and got[i]["body"] == full[6]
            assert got[i]["headers"] == {"etag": headers["ETag"], "content-length": str(full[0]), "x-new": str(i)}
        else:
            assert got[i]["status"] == ("validators differ" if full else "no earlier response")
            assert got[i]["body"] is None and got[i]["headers"] is None


def test_odd_records(spark):
    day = datetime(2024, 1, 1)
    rows = [(1, "response", "a.org", day, "d", None, "one", None), (2, "revisit", "http://A.org/", day, "d", None, None, None),
            (3, "revisit", None, day, None, None, None, None), (4, "revisit", "a.org", None, None, None, None, None),
            (5, "response", None, day, None, {"A": "1", "a": "2"}, None, None),
            (6, "revisit", "a.org", day, "other", {"A": "1", "a": "2"}, None, None)]
    got = {r["record_id"]: (r["status"], r["body"]) for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    none = ("no earlier response", None)
    assert got == {2: ("resolved", "one"), 3: none, 4: none, 6: ("validators differ", None)}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("width,end_id", [(2, 0), (4, 70_000)])
def test_lengths_in_flat_files(spark, tmp_path, width, end_id):
    rng = np.random.default_rng(1)
    files = {"empty": [], "one": [end_id], "open": [5, 6, 7], "long": [3] * 900 + [end_id] + [4] * 90,
             "mixed": [end_id if x < 5 else int(x) for x in rng.integers(0, 60, 2000)], "ends": [1] * 63 + [end_id] * 3}
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, f"<u{width}").tobytes() + b"\1" * (name == "mixed"))
        start, k = 0, 0
        for at in [i for i, x in enumerate(ids) if x == end_id]:
            expected.append((name, k, start, at - start, True))
            start, k = at + 1, k + 1
        if start < len(ids):
            expected.append((name, k, start, len(ids) - start, False))
    got = document_lengths(spark, str(tmp_path), end_id, width, block_bytes=128).collect()
    assert sorted((r["file"].rsplit("/", 1)[1], *r[1:]) for r in got) == sorted(expected)


@pytest.mark.parametrize("width,end_id", [(1, 7), (2, 0), (2, 0xBBEF), (2, 0x0101), (4, 0), (4, 0x01020102)])
def test_many_tasks_share_a_flat_file(spark, tmp_path, width, end_id):
    """Made-up ids whose bytes often look like the end id, read in splits of a few bytes."""
    rng = np.random.default_rng(width + end_id)
    parts = sorted(set(end_id.to_bytes(width, "little")) | {3})
    ids = rng.choice(parts, (600, width)).astype("u1").view(f"<u{width}").ravel()
    ids[rng.random(600) < 0.2] = end_id
    # The second file starts with the bytes of a byte order mark.
    files = {"plain": ids.tobytes(), "marked": (b"\xef\xbb\xbf\3" + ids.tobytes())}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    expected = []
    for name, data in files.items():
        start = k = 0
        values = np.frombuffer(data, f"<u{width}").tolist()
        for at in [i for i, x in enumerate(values) if x == end_id]:
            expected.append((name, k, start, at - start, True))
            start, k = at + 1, k + 1
        if start < len(values):
            expected.append((name, k, start, len(values) - start, False))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "151")
    try:
        got = document_lengths(spark, str(tmp_path), end_id, width, block_bytes=40)
        rows = got.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["file"].rsplit("/", 1)[1], *r[1:]) for r in rows) == sorted(expected)


def test_no_task_holds_a_whole_flat_file(spark, tmp_path):
    (tmp_path / "ids").write_bytes(np.arange(1, 60_001).astype("<u2").tobytes())
    limit = spark.conf.get("spark.sql.sources.binaryFile.maxLength")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        rows = document_lengths(spark, str(tmp_path), 500).select("start", "n_tokens").collect()
    finally:
        spark.conf.set("spark.sql.sources.binaryFile.maxLength", limit)
    assert sorted(map(tuple, rows)) == [(0, 499), (500, 59_500)]
