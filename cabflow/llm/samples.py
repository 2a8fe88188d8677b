"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, features: Callable[[str | None], object],
                    features_type: str, where: Column | None = None) -> list[Row]:
    """``(features, label)`` of at most ``rows`` labelled documents, picked by a hash of their ids,
    so that the same tables always give the same sample.

    Tasks turn the texts into ``features``, and only those are collected. Rows without a label don't
    count. An id that repeats in ``docs`` counts once, with the smallest of its features.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if where is not None:
        known = known.where(where)
    # At most ``rows`` ids and labels.
    picked = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id", F.lit(label)), "doc_id").limit(rows)

    def extract(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [features(t) for t in batch["text"]],
                                "label": batch["label"]})

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .mapInPandas(extract, f"doc_id {id_type}, features {features_type}, label int") \
        .groupBy("doc_id").agg(F.min("features").alias("features"), F.first("label").alias("label")) \
        .select("features", "label").collect()
