"""The jobs of this package over a folder of tables (``documents``, ``labels``, ``pages``,
``benchmark``), with one row per document, page or piece and digests in place of long values."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (clustering, decontamination, line_dedup, packing, personal_data, quality, simhash, token_store,
                         toxicity, url_filter)
from cabflow.llm.tokens import tokenizer_definition
from cabflow.storage import run_folder

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels; ``held_out``
    marks the documents whose labels took no part."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels"), where=~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_store_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to a compressed token store, read the store back, and list where
    each document lies in it with a checksum of its ids."""
    store = run_folder(spark, "token-store")
    token_store.write_token_store(_table(spark, folder, "documents"), store,
                                  _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_store.read_token_store(spark, store).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that much of its source repeats."""
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the address of every page, and by which rule if any."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    model = quality.train_quality(docs, _table(spark, folder, "labels"))
    return quality.judge_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality_score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and from which items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"),
                                               _table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in pieces of at most 2048 tokens, packed into as few sequences as possible."""
    pieces = packing.document_pieces(_table(spark, folder, "documents"),
                                     _tokenizer("byte_bpe_50k.json"), end_id=0)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(packing.stored(digests, "piece-digests"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable vector, out of eight, with distances and inertias."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stand in every document: how many e-mail addresses, network addresses,
    card and phone numbers the patterns find, a digest of these, and all spans with those that the
    tagger adds, each as ``kind:start:end``."""
    model = personal_data.train_tagger(personal_data.labelled_sentences(spark))
    found = personal_data.find_personal_data(_table(spark, folder, "documents"), model)

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    order = {kind: i for i, kind in enumerate((*personal_data.PATTERN_KINDS, "name"))}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ranked = F.array_sort(F.transform(F.concat("spans", "tagged"), lambda s: F.struct(
        rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.PATTERN_KINDS)
    return found.select("doc_id", *counts, F.sha2(listed("spans"), 256).alias("base_sha256"),
                        listed(ranked).alias("spans"))
