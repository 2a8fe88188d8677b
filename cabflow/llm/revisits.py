"""Revisit records of web archives, resolved to the pages they stand for.

A crawler that finds a page unchanged stores a short revisit record in place of the page. To read
such a record one needs the latest full response for the same address that came before it. The
response's validators must agree with the revisit's, and the revisit's newer headers replace the
stored ones, except those that describe the stored body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that belong to the stored body or to one connection; a revisit's are not taken over.
_KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-md5", "content-range",
                 "content-type", "keep-alive", "proxy-authenticate", "proxy-connection", "te",
                 "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: str) -> Column:
    """An address without scheme, default port and fragment, its host in lower case. The empty
    path is ``/``."""
    rest = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"(?s)#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    tail = F.regexp_extract(rest, r"(?s)^[^/?]*(.*)$", 1)
    return F.concat(host, F.when(tail.startswith("/"), tail).otherwise(F.concat(F.lit("/"), tail)))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that differ in case alone, the last counts."""
    entries = F.map_entries(headers)
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    last = F.filter(F.transform(entries, lambda e, i: F.struct(
        F.lower(e["key"]).alias("key"), e["value"].alias("value"), i.alias("i"))),
        lambda e: ~F.array_contains(F.slice(names, e["i"] + 2, F.size(names)), e["key"]))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))


def _agree(name: str) -> Column:
    ours, theirs = F.col("headers")[name], F.col("_full.headers")[name]
    return F.coalesce(ours == theirs, F.lit(True))


def resolve_revisits(records: DataFrame, span: str = "day") -> DataFrame:
    """``(record_id, url, captured_at, response_id, status, headers, body)`` for every revisit.

    ``records`` needs ``record_id``, ``kind`` (``response`` or ``revisit``), ``url``,
    ``captured_at``, ``digest``, ``headers`` (a map) and ``body``. ``status`` is ``resolved``,
    ``validators differ`` (digest, ETag or Last-Modified, where both records have it) or
    ``no earlier response``; only resolved records get headers and a body. At equal times the
    larger record id is the later one. Revisits without an address or time have no response.

    The latest response is looked up in two steps, within a ``span`` of time and then over one
    summary row for each earlier span, so an address crawled very often isn't sorted in one task.
    Bodies join in only at the end.
    """
    light = records.select(
        "record_id", "kind", "captured_at", "digest", canonical_url("url").alias("url"),
        F.date_trunc(span, "captured_at").alias("_span"),
        F.coalesce(_lower_names(F.col("headers")), F.create_map().cast("map<string,string>")).alias("headers"))
    full = F.when((F.col("kind") == "response") & F.col("url").isNotNull() & F.col("captured_at").isNotNull(),
                  F.struct("captured_at", "record_id"))
    earlier_spans = Window.partitionBy("url").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = light.groupBy("url", "_span").agg(F.max(full).alias("_last")) \
        .select("url", "_span", F.max("_last").over(earlier_spans).alias("_before"))
    within = Window.partitionBy("url", "_span").orderBy("captured_at", "record_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    revisits = light.withColumn("_same", F.max(full).over(within)).where("kind = 'revisit'") \
        .join(spans, ["url", "_span"], "left") \
        .withColumn("response_id", F.coalesce("_same.record_id", "_before.record_id")).drop("_same", "_before")
    responses = records.where("kind = 'response'").select(
        F.col("record_id").alias("response_id"),
        F.struct("digest", _lower_names(F.col("headers")).alias("headers"), "body").alias("_full"))
    agree = F.coalesce(F.col("digest") == F.col("_full.digest"), F.lit(True)) & _agree("etag") & _agree("last-modified")
    status = F.when(F.col("response_id").isNull(), "no earlier response") \
        .when(~agree, "validators differ").otherwise("resolved")
    newer = F.map_filter("headers", lambda name, _: ~name.isin(*_KEPT_HEADERS))
    stored_ = F.map_filter(F.coalesce("_full.headers", F.create_map().cast("map<string,string>")),
                           lambda name, _: ~F.map_contains_key(newer, name))
    resolved = F.col("status") == "resolved"
    return revisits.join(responses, "response_id", "left").withColumn("status", status).select(
        "record_id", "url", "captured_at", "response_id", "status",
        F.when(resolved, F.map_concat(stored_, newer)).alias("headers"),
        F.when(resolved, F.col("_full.body")).alias("body"))
