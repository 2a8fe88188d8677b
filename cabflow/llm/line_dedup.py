"""Boilerplate lines, found by how much of a site repeats them.

Menus, notices and footers stand on a large share of a site's pages, while the lines of its
articles stand on one or a few. A line is dropped from a site's pages when the share of the
site's distinct pages that contain it exceeds a ratio. Copies of an article share most of their
text, so they have no say in what is boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import stored, unused_name


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _frequent(seen: DataFrame, totals: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """``(host, lines)`` of the lines in ``(host, page, line)`` that stand on enough of the pages."""
    return seen.groupBy("host", "line").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= min_pages) \
        .join(totals, "host").where(F.col("n") > max_share * F.col("pages")) \
        .groupBy("host").agg(F.collect_set("line").alias("lines"))


def boilerplate_lines(docs: DataFrame, host_column: str = "source", text_column: str = "text",
                      max_share: float = 0.02, min_pages: int = 5, most_shared: float = 0.5) -> DataFrame:
    """``(host, lines)``: for each host, the keys of its boilerplate lines.

    A line's share is the number of the host's distinct pages that contain it over the number of its
    distinct pages. Lines on fewer than ``min_pages`` pages are never boilerplate. A page with more
    than ``most_shared`` of its text in lines that are frequent by that count is taken for a copy of
    another page. The lines are then counted again without such pages, so copies of an article
    don't turn its own lines into boilerplate. A host has at most (mean lines a page) /
    ``max_share`` such lines.
    """
    pages = docs.select(F.col(host_column).alias("host"), F.xxhash64(text_column).alias("page"),
                        F.filter(F.split(text_column, "\n"), lambda x: F.trim(x) != "").alias("parts")) \
        .where("host IS NOT NULL")
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    keys = F.array_distinct(F.transform("parts", _line_key))
    frequent = stored(_frequent(pages.select("host", "page", F.explode(keys).alias("line")), totals, max_share, min_pages),
                      "frequent-lines")
    # Most hosts with frequent lines have few of them, and only these lines are looked at again.
    marked = pages.join(frequent, "host") \
        .withColumn("found", F.filter("parts", lambda x: F.array_contains("lines", _line_key(x))))
    length = F.length(F.array_join("parts", ""))
    own = marked.where(F.length(F.array_join("found", "")) <= most_shared * length) \
        .select("host", "page", F.array_distinct(F.transform("found", _line_key)).alias("found"))
    counted = own.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    return _frequent(own.select("host", "page", F.explode("found").alias("line")), counted, max_share, min_pages)


def drop_boilerplate(docs: DataFrame, host_column: str = "source", text_column: str = "text",
                     max_share: float = 0.02, min_pages: int = 5, most_shared: float = 0.5) -> DataFrame:
    """Every document without its site's boilerplate lines, plus ``n_lines`` and
    ``n_dropped_lines``.

    Blank lines stay. Documents without a host or text come back unchanged, a document made
    of boilerplate alone keeps an empty text, and repeated rows are each cleaned. An empty table
    gives no rows. All other columns come back as they are; if one is named like a count, the count's
    name gets an underscore in front. The boilerplate table is stored first, so Spark knows its size
    and broadcasts it only when it is small.
    """
    host, lines, kept = (unused_name(docs, name) for name in ("_host", "_lines", "_kept"))
    n_lines, n_dropped = unused_name(docs, "n_lines"), unused_name(docs, "n_dropped_lines")
    found = stored(boilerplate_lines(docs, host_column, text_column, max_share, min_pages, most_shared), "boilerplate") \
        .select(F.col("host").alias(host), F.col("lines").alias(lines))
    parts = F.split(text_column, "\n")
    clean = F.filter(parts, lambda x: (F.trim(x) == "") | ~F.array_contains(lines, _line_key(x)))
    marked = docs.join(found, docs[host_column] == F.col(host), "left") \
        .withColumn(kept, F.when(F.col(lines).isNotNull(), clean).otherwise(parts))
    count = F.coalesce(F.size(parts), F.lit(0)).cast("long")
    dropped = F.when(F.col(text_column).isNull(), 0).otherwise(count - F.size(kept)).cast("long")
    return marked.select(*[F.array_join(kept, "\n").alias(c) if c == text_column else F.col(c) for c in docs.columns],
                         count.alias(n_lines), dropped.alias(n_dropped))
