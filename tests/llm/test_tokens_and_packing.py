"""Token stores and packing: exact round trips against the tokenizer itself."""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabflow.llm import packing, token_store
from cabflow.llm.tokens import encoder, tokenizer_definition

NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = [None, "", " ", "\n\n", "a", "don't.stop", "x" * 3000, "tab\there \n end ", "no\xa0break",
       "<|endoftext|> stays text", "é́, ß. 12,5", "same", "same", "a  b \n c.\n", "word " * 5000]


@pytest.fixture(scope="module", params=NAMES)
def definition(request, tokenizer_dir):
    return tokenizer_definition(f"{tokenizer_dir}/{request.param}")


@cache
def _plain(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts(definition, documents):
    plain, ours = _plain(definition), encoder(definition)
    for text in ODD + [r["text"] for r in documents.select("text").collect()]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == plain(text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="abÉß'.,)$_ \n\t!\xa0 ́1-sS\x1c", max_size=30))
def test_ids_equal_for_any_mix_of_spaces_and_marks(tokenizer_dir, text):
    for name in NAMES:
        definition = tokenizer_definition(f"{tokenizer_dir}/{name}")
        assert np.frombuffer(encoder(definition).encode(text), "<u4").tolist() == _plain(definition)(text)


def test_store_round_trip(spark, make_docs, definition, tmp_path):
    rows = [(7 * i % 31 - 5, t) for i, t in enumerate(ODD)] + [(None, "no id"), (None, None),
                                                              (2 ** 60 + 1, "large id")]
    folder = str(tmp_path / "store")
    token_store.write_token_store(make_docs(rows), folder, definition, end_id=1, block_docs=4)
    plain = _plain(definition)
    got = token_store.read_token_store(spark, folder).orderBy("start").collect()
    start = 0
    for row in got:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    ids_of = sorted((r["doc_id"] is not None, r["doc_id"] or 0, tuple(np.frombuffer(r["ids"], "<u4")))
                    for r in got)
    assert ids_of == sorted((i is not None, i or 0, (*plain(t), 1)) for i, t in rows)
    order = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert order == sorted(order) and [r["doc_id"] for r in got][:2] == [None, None]
    some = token_store.read_documents(spark, folder, [2 ** 60 + 1, 999]).collect()
    assert [r["doc_id"] for r in some] == [2 ** 60 + 1]
    assert some[0]["start"] + some[0]["n_tokens"] == start


def test_store_of_no_documents(spark, make_docs, definition, tmp_path):
    folder = str(tmp_path / "store")
    token_store.write_token_store(make_docs([]), folder, definition, end_id=1)
    assert token_store.read_token_store(spark, folder).count() == 0


def _check_packing(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packed_documents(make_docs, definition):
    docs = make_docs(list(enumerate(ODD)) + [(3, "same"), (None, "x y z")])
    rows = packing.pack_documents(docs, definition, end_id=0, capacity=64).collect()
    plain = _plain(definition)
    used = _check_packing(rows, 64)
    assert used <= 1.05 * sum(r["length"] for r in rows) / 64 + 1
    long = sorted((r for r in rows if r["doc_id"] == ODD.index("word " * 5000)), key=lambda r: r["piece"])
    assert [r["piece"] for r in long] == list(range(len(long)))
    assert all(r["length"] == 64 for r in long[1:])
    assert [r["start"] for r in long] == np.cumsum([0] + [r["length"] for r in long])[:-1].tolist()
    assert np.frombuffer(b"".join(r["ids"] for r in long), "<u4").tolist() == [*plain("word " * 5000), 0]
    assert sum(r["length"] for r in rows) == sum(
        len(plain(t)) + 1 for t in [*ODD, "same", "x y z"])


def test_packing_nothing(make_docs, definition):
    assert packing.pack_documents(make_docs([]), definition, end_id=0).count() == 0


@settings(max_examples=60, deadline=None)
@given(counts=st.dictionaries(st.integers(1, 100), st.integers(1, 400), min_size=1, max_size=30))
def test_plan_places_every_piece_once(counts):
    places = packing.packing_plan(counts, capacity=100, groups=8)
    ranks, rows = defaultdict(list), []
    for length, first, end, sequence, offset in places:
        ranks[length] += range(first, end)
        rows += [{"sequence_id": sequence + i, "offset": offset, "length": length}
                 for i in range(end - first)]
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    used = _check_packing(rows, 100)
    # First-fit decreasing needs at most 11/9 of the best and one more.
    best = max(-(-sum(n * c for n, c in counts.items()) // 100), sum(c for n, c in counts.items() if n > 50))
    assert used <= 1.7 * best + 1
