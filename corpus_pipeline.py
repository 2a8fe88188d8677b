"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, with ``folder`` holding the tables ``labels`` and
``benchmark``, and returns what the next one works on. ``run`` stores every stage's result in the
shared storage folder and reads it back, so a later failure doesn't repeat earlier stages' work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import decontamination, line_dedup, packing, quality, simhash
from cabflow.llm.staging import stored
from cabflow.llm.tokens import tokenizer_definition


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def line_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that much of a source repeats; every document stays."""
    cut = line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed into sequences of 2048."""
    tokenizer = tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(docs, tokenizer, end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
