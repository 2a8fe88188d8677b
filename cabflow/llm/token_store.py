"""Token ids of a corpus in compressed files that give quick access to single documents.

Token arrays of short documents compress badly alone, and compressing many together makes
reading one of them slow. Here a zstandard dictionary is trained once on the token arrays of a
sample of documents, and each document is compressed by itself with that shared dictionary.

The store is a folder of Parquet tables. ``blocks`` holds one row per run of documents in
ascending id order: their ids, where each starts in the shard's tokens and in the block's bytes,
and the compressed arrays end to end.
``dictionary`` holds the dictionary; each block names the dictionary's hash.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabflow.llm.tokens import encoder, forget_words, in_slices

_BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())),
    ("dictionary", pa.int64()), ("payload", pa.binary())])
_LEVEL = 1
#: Words remembered by a worker; it encodes nothing else meanwhile.
_MOST_PIECES = 1_300_000


def _dictionary(arrays: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the arrays themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[-size:]


def _hash(dictionary: bytes) -> int:
    return int.from_bytes(hashlib.sha256(dictionary).digest()[:8], "little", signed=True)


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def train_dictionary(docs: DataFrame, tokenizer: str, sample_docs: int = 1000, size: int = 65_536) -> bytes:
    """Train on the token arrays of ``sample_docs`` whole documents, picked by a hash of their ids from
    the whole table. Any sample gives right results, only longer files."""
    picked = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids = encoder(shared.value, _MOST_PIECES).encode
            yield pa.RecordBatch.from_pydict({"ids": pa.array([ids(t) for t in batch["text"].to_pylist()], pa.binary())})

    # At most ``sample_docs`` ids, and as many token arrays; of texts under one id, the first.
    sample = docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    return _dictionary([row["ids"] for row in sample.select("text").mapInArrow(encode, "ids binary").collect()], size)


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      block_docs: int = 256) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write the store.

    Each document ends with ``end_id``; a null or empty text is that id alone. Documents are
    stored in ascending id order, null ids first, repeated rows side by side. The ids' quantiles
    deal the documents to as many shards as the session has shuffle partitions, so only
    compressed arrays are shuffled.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer)
    key = _hash(dictionary)
    spark.createDataFrame([(key, bytearray(dictionary))], "hash long, dictionary binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / shards for i in range(1, shards)] or [1.0]
    cuts = docs.agg(F.percentile_approx("doc_id", steps, 10_000)).first()[0] or []
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, trained = shared.value
        encode = encoder(definition, _MOST_PIECES).encode
        squeeze = zstandard.ZstdCompressor(level=_LEVEL, dict_data=_shared(trained)).compress
        end = np.array([end_id], "<u4").tobytes()
        for batch in in_slices(batches):
            sizes, frames = [], []
            for text in batch["text"].to_pylist():
                ids = encode(text) + end
                sizes.append(len(ids) // 4)
                frames.append(squeeze(ids))
            shard = [0 if i is None else bisect_left(cuts, i) for i in batch["doc_id"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), batch["doc_id"], pa.array(sizes), pa.array(frames)],
                names=["shard", "doc_id", "n_tokens", "frame"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        start = 0
        for batch in in_slices(batches, block_docs):
            part = batch.to_pydict()
            starts = list(accumulate(part["n_tokens"], initial=start))
            yield pa.RecordBatch.from_pydict({
                "shard": part["shard"][:1], "doc_ids": [part["doc_id"]], "starts": [starts],
                "offsets": [list(accumulate(map(len, part["frame"]), initial=0))],
                "dictionary": [key], "payload": [b"".join(part["frame"])]}, _BLOCK_SCHEMA)
            start = starts[-1]

    frames = docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(compress, "shard int, doc_id long, n_tokens long, frame binary")
    frames.repartitionById(shards, F.col("shard")) \
        .sortWithinPartitions("doc_id", "n_tokens", "frame") \
        .mapInArrow(blocks, from_arrow_schema(_BLOCK_SCHEMA)) \
        .write.option("compression", "none").parquet(f"{folder}/blocks")


def _decode(blocks: DataFrame, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    row = blocks.sparkSession.read.parquet(f"{folder}/dictionary").first()
    key, shared = row["hash"], blocks.sparkSession.sparkContext.broadcast(bytes(row["dictionary"]))

    wanted = None if doc_ids is None else set(doc_ids)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        unpack = zstandard.ZstdDecompressor(dict_data=_shared(shared.value)).decompress
        for batch in in_slices(batches, 1):
            block = {name: column[0] for name, column in zip(batch.schema.names, batch.columns)}
            if block["dictionary"].as_py() != key:
                raise ValueError("the block was written with another dictionary")
            # The last of ``starts`` and of ``offsets`` is where the block ends.
            found, starts, offsets = (block[name].as_py() for name in ("doc_ids", "starts", "offsets"))
            payload, base = memoryview(block["payload"].as_buffer()), block["base"].as_py()
            places = [i for i, doc_id in enumerate(found) if wanted is None or doc_id in wanted]
            yield pa.RecordBatch.from_arrays([
                pa.array([found[i] for i in places], pa.int64()), pa.array([base + starts[i] for i in places], pa.int64()),
                pa.array([starts[i + 1] - starts[i] for i in places], pa.int64()),
                pa.array([unpack(payload[offsets[i]:offsets[i + 1]]) for i in places], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("doc_ids", "starts", "offsets", "dictionary", "payload", "base") \
        .mapInArrow(expand, "doc_id long, start long, n_tokens long, ids binary")


def _placed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks, with the number of ids in the shards before theirs as ``base``."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    totals = blocks.groupBy("shard").agg(F.max(F.array_max("starts")).alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One small row per shard, of which there are as many as shuffle partitions at writing.
    return blocks.join(F.broadcast(totals.select("shard", before.alias("base"))), "shard")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document: the number of ids before it in the
    store, its own number of ids, and those ids as little-endian unsigned 32-bit integers."""
    return _decode(_placed_blocks(spark, folder), folder)


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The same for a few documents: only blocks that hold one are read, and only the wanted
    documents are decompressed."""
    held = F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast("long") for i in doc_ids]))
    return _decode(_placed_blocks(spark, folder).where(held), folder, doc_ids)
