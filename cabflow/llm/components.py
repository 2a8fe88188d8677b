"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import stored


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    both = links.union(links.select(F.col("parent"), F.col("node")))
    least = both.groupBy("node").agg(F.min("parent").alias("m")) \
        .select("node", F.least("node", "m").alias("m"))
    return both.join(least, "node").where(F.col("parent") > F.col("node")) \
        .select(F.col("parent").alias("node"), F.col("m").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("m"))
    moved = links.join(least, "node").where(F.col("parent") != F.col("m")) \
        .select(F.col("parent").alias("node"), F.col("m").alias("parent"))
    return moved.union(least).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that is not itself the smallest of its component.

    ``links`` has two columns of one integer type; direction, repeats and self-links don't
    matter, and links with a null end are ignored. Alternates two star contractions until
    nothing changes, which takes a number of passes that grows with the logarithm of the
    component size; each pass is stored, so lineage stays short.
    """
    a, b = (F.col(c) for c in links.columns)
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("node"),
                                            F.least(a, b).alias("parent")).distinct(), "links")
    seen = _fingerprint(now)
    while seen[0]:
        now = stored(_small_star(_large_star(now)), "links")
        before, seen = seen, _fingerprint(now)
        if before == seen:
            break
    return now.select("node", F.col("parent").alias("root"))
