"""Documents that contain passages of evaluation benchmarks.

Benchmark texts are cut into windows of consecutive normalised words. Every window of every
document is looked up in that set; the words of a hit belong to the benchmark. The whole path
is DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import stored, unused_name

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before lower-casing, and what stands between them.
_WORD, _BETWEEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def _ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone. ``lower`` does the same, and faster, where every character is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def normalised_words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and any non-ASCII characters, with
    A-Z lower-cased. A null text has none."""
    words = F.array_remove(F.split(_ascii_lower(text), _SEPARATORS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column, size: int) -> Column:
    found = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.struct(
        i.alias("first"), F.lit(size).alias("size"),
        F.concat_ws(" ", F.slice(words, i + 1, size)).alias("gram")))
    return F.when(F.size(words) >= size, found).otherwise(
        F.array().cast("array<struct<first:int,size:int,gram:string>>"))


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
                      window: int = 10) -> DataFrame:
    """``(gram, size, items)``: each distinct window of the benchmark and the items that have it.
    An item with fewer words than a window, but not none, is one window of its own size."""
    items = benchmark.select(F.col(id_column).alias("item"),
                             normalised_words(F.col(text_column)).alias("words")) \
        .where(F.size("words") > 0)
    sized = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0))),
                        lambda i: F.concat_ws(" ", F.slice("words", i + 1, window)))
    return items.select("item", F.least(F.size("words"), F.lit(window)).alias("size"),
                        F.explode(sized).alias("gram")) \
        .groupBy("gram", "size").agg(F.collect_set("item").alias("items"))


def _covered(spans: Column) -> Column:
    """Number of words inside the union of spans, which come sorted by their first word."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(done: Column, span: Column) -> Column:
        end = span["first"] + span["size"]
        fresh = F.greatest(end - F.greatest(span["first"], done["upto"]), F.lit(0))
        return F.struct(F.greatest(done["upto"], end).alias("upto"), (done["n"] + fresh).alias("n"))

    return F.aggregate(spans, start, add, lambda done: done["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", window: int = 10,
                       broadcast_bytes: int = 64 << 20) -> DataFrame:
    """``(doc_id, text_key, n_words, n_hit, spans, items)`` for every document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``spans`` holds
    those occurrences (first word and size) and ``items`` the benchmark items they come from.
    Null and empty texts have no words and no hits. Rows that repeat both id and text count as
    one document; ``text_key``, a hash of the text, keeps different texts under one id apart.

    The benchmark's windows are broadcast as a hash table when their text is at most
    ``broadcast_bytes`` long; a larger benchmark is joined by shuffling.
    """
    grams = benchmark_windows(benchmark, text_column="text", window=window)
    measured = grams.agg(F.sum(F.length("gram") + 8 * F.size("items")).alias("bytes"),
                         F.collect_set("size").alias("sizes")).first()
    if (measured["bytes"] or 0) <= broadcast_bytes:
        grams = F.broadcast(grams)
    # (The outer form of explode below keeps Spark from adding a filter that builds them twice.)
    # One row without a window stands for the document itself, so that documents without hits
    # come out of the same pass over the text.
    itself = F.array(F.struct(F.lit(-1).alias("first"), F.lit(0).alias("size"),
                              F.lit(None).cast("string").alias("gram")))
    per_text = _bound(normalised_words(F.col(text_column)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.concat(itself, *[_windows(words, s) for s in sorted(measured["sizes"])]).alias("windows")))
    cut = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                      per_text.alias("cut"))
    windows = cut.select("doc_id", "text_key", "cut.n_words", F.explode_outer("cut.windows").alias("w")) \
        .select("doc_id", "text_key", "n_words", "w.first", "w.size", "w.gram")
    found = windows.join(grams.drop("size"), "gram", "left") \
        .where(F.col("items").isNotNull() | (F.col("first") < 0))
    hit = F.when(F.col("first") >= 0, F.struct("first", "size"))
    return found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(hit)).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    ).select("doc_id", "text_key", "n_words", _covered(F.col("spans")).alias("n_hit"),
             "spans", "items")


def _contaminated(docs: DataFrame, benchmark: DataFrame, window: int, *more: str) -> tuple[DataFrame, Column]:
    """Ids, text keys and wanted columns of contaminated documents, under names that ``docs`` doesn't
    use, and the condition that joins them to it. They are stored so that Spark knows how many there
    are when it chooses a join."""
    hits = find_contamination(docs, benchmark, window=window).where("n_hit > 0").select("doc_id", "text_key", *more)
    hits = stored(hits, "contaminated").toDF(*[unused_name(docs, f"_{c}") for c in hits.columns])
    id_, key = (F.col(c) for c in hits.columns[:2])
    return hits, docs["doc_id"].eqNullSafe(id_) & (F.xxhash64(docs["text"]) == key)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without a single benchmark window, with all their columns."""
    hits, same = _contaminated(docs, benchmark, window)
    return docs.join(hits, same, "left_anti")


def cut_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every document, with the words of benchmark windows (and what separates them from the
    next word) cut out of its text. Other columns stay as they are."""
    hits, same = _contaminated(docs, benchmark, window, "spans")
    spans = hits.columns[2]
    pieces = F.regexp_extract_all("text", F.lit(f"({_WORD}{_BETWEEN})"))
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (
        (i >= s["first"]) & (i < s["first"] + s["size"]))))
    before = F.regexp_extract("text", f"^{_BETWEEN}", 0)
    text = F.when(F.col(spans).isNull(), F.col("text")) \
        .otherwise(F.concat(before, F.array_join(kept, "")))
    return docs.join(hits, same, "left") \
        .select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
