"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles. Two documents are linked when
their fingerprints differ in few bits. The bits are cut into blocks so that any close pair
agrees on some of them entirely (the pigeonhole principle); a join on those blocks finds the
candidates and a bit count verifies them.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabflow.llm.components import component_roots
from cabflow.llm.staging import stored, unused_name
from cabflow.llm.tokens import forget_words

_SEED = 42
_BITS = 64
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer; 0 for no words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text with fewer words
    than a shingle is one shingle. A bit is set if more than half of the shingle hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
        n = len(words) - words_per_shingle + 1
    counts = np.zeros(_BITS, np.int64)
    for at in range(0, n, _AT_ONCE):
        size = min(_AT_ONCE, n - at)
        hashes = np.fromiter(map(xxh64_intdigest, islice(shingles, size), repeat(_SEED)),
                             "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      words_per_shingle: int = 3) -> DataFrame:
    """``(doc_id, text_key, fp)``: a hash and the fingerprint of every whole text."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        forget_words()
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                       of(text_column).alias("fp"))


def block_keys(fp: str, max_bits: int, spare_blocks: int = 2) -> F.Column:
    """An array of join keys: two fingerprints that differ in at most ``max_bits`` bits share
    at least one.

    The bits are cut into ``max_bits + spare_blocks`` blocks, of which a close pair agrees on
    at least ``spare_blocks``; there is one key for each choice of that many blocks. More spare
    blocks make longer, rarer keys, and more of them.
    """
    blocks = max_bits + spare_blocks
    edges = [round(i * _BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, spare_blocks)):
        mask = sum(chosen)
        signed = mask - (1 << _BITS) if mask >> (_BITS - 1) else mask
        keys.append(F.struct(F.lit(i).alias("blocks"),
                             F.col(fp).bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def close_pairs(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(fp, other)``: every pair of different fingerprints in column ``fp`` (each listed
    once) that differ in at most ``max_bits`` bits."""
    left = fps.select("fp", F.explode(block_keys("fp", max_bits)).alias("key")) \
        .select("fp", "key.blocks", "key.bits")
    right = left.select(F.col("fp").alias("other"), "blocks", "bits")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits
    return left.join(right, ["blocks", "bits"]) \
        .where((F.col("fp") < F.col("other")) & near).select("fp", "other").distinct()


def _grouped(docs: DataFrame, id_column: str, text_column: str, words_per_shingle: int,
             max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all documents, and ``(fp, root)`` of every fingerprint: the
    smallest one that links lead to."""
    prints = stored(with_fingerprints(docs, id_column, text_column, words_per_shingle), "fingerprints")
    distinct = stored(prints.select("fp").distinct(), "distinct-fingerprints")
    roots = component_roots(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fp")
    return prints, distinct.join(roots, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every document.

    ``component_id`` is the smallest id reachable over links between fingerprints that differ
    in at most ``max_bits`` bits. Documents with equal fingerprints are first reduced to one,
    so a text copied any number of times costs no pairs. Null and empty texts have fingerprint
    0 and are linked like any other; a null id never becomes a component id unless its whole
    component has none. Repeated rows are kept. An empty table gives an empty result.
    """
    prints, rooted = _grouped(docs, id_column, text_column, words_per_shingle, max_bits)
    rooted = rooted.join(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fp")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(rooted.join(smallest, "root").select("fp", "component_id"), "fingerprint-components")
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Exactly one document of every group of near duplicates, with all its columns.

    The one with the smallest id stays (ties: the smallest hash of the text; null ids last). Ids may
    repeat or be null: documents are told apart by id and text, and of rows that repeat both, one stays.
    """
    prints, rooted = _grouped(docs, "doc_id", "text", words_per_shingle, max_bits)
    each = prints.groupBy("doc_id", "text_key", "fp").agg(F.count("*").alias("rows")).join(rooted, "fp")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    chosen = each.groupBy("root").agg(F.min(order).alias("chosen")).select("root", "chosen.doc_id", "chosen.text_key")
    stays = F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_key") == F.col("chosen_key"))
    marked = each.join(chosen.withColumnsRenamed({"doc_id": "chosen_id", "text_key": "chosen_key"}), "root") \
        .select("doc_id", "text_key", "rows", stays.alias("stays"))
    # Only what doesn't simply stay is stored, so that Spark sees how little it is.
    marked = stored(marked.where("NOT stays OR rows > 1"), "marked-duplicates")
    id_, key = unused_name(docs, "_doc_id"), unused_name(docs, "_text_key")

    def named(rows: DataFrame) -> tuple[DataFrame, F.Column]:
        rows = rows.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key))
        return rows, docs["doc_id"].eqNullSafe(F.col(id_)) & (F.xxhash64(docs["text"]) == F.col(key))

    kept = docs.join(*named(marked), "left_anti")
    repeated = marked.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(*named(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
