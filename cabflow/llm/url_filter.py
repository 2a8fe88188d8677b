"""Filtering web addresses by their host names and paths.

Explicit rules decide first. Any other address is judged by its words: host names often join
words without a separator, so each host is split into its likeliest words under a unigram model
(the Viterbi path), and a multinomial naive Bayes model scores the words of host and path. The model
learns from labelled addresses: the caller's, or a small table of invented ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import stored

#: Invented site names of unwanted kinds and of ordinary ones. Many words stand on both sides.
UNWANTED_SITES = """
free-casino casino-bonus best-online-casino royal-casino online-poker poker-bonus free-slots slots-jackpot
sports-betting betting-tips live-bets crypto-gambling adult-video adult-dating free-adult-cams porn-tube free-porn
sex-chat live-sex escort-girls xxx-movies cheap-viagra viagra-online diet-pills cheap-pills pills-shop payday-loans
quick-loans loans-today spam-mail bulk-spam link-spam spam-network ads-server popup-ads ads-network banner-ads
ad-tracker tracker-server pixel-tracking warez-downloads free-warez cracked-games replica-watches
""".split()
ORDINARY_SITES = """
city-library organic-farm farm-shop family-farm dairy-farm race-track track-and-field running-track music-track
online-news daily-news sports-club football-tips live-music free-software open-source-network video-lessons
movie-reviews dating-advice cheap-flights best-recipes garden-shop watches-museum online-bank home-loans-guide
mail-server network-research bonus-chapter royal-palace school-games chess-games girls-school today-weather
quick-recipes diet-research health-center book-shop server-guide link-library chat-history winter-sports science-today
travel-blog cooking-blog photo-club history-museum water-works bicycle-repair language-lessons street-map train-times
""".split()
_LONGEST_WORD = 20


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct of ``rule`` and
    ``verdict``; null if none does. ``rules`` holds verdict, host and path; a rule covers the
    host and its subdomains, and paths that start with its own."""
    fits = None
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        here = ((F.col("host") == host) | F.col("host").endswith("." + host)) \
            & F.col("path").startswith(path)
        found = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(here, found) if fits is None else fits.when(here, found)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if fits is None else fits


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_counts(pages: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word stands in page titles and paths, as a part of a
    hyphenated host name, or between the dots of three or more distinct hosts. Those are words
    that sites name things with."""
    title = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<title[^>]*>(.*?)</title>", 1)
    hyphenated = F.filter(F.split("host", r"\."), lambda part: part.contains("-"))
    named = F.concat_ws(" ", title, F.col("path"), F.array_join(hyphenated, " "))
    used = pages.select(F.explode(_words(named)).alias("word")) \
        .where(F.length("word") <= _LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n"))
    shared = pages.select("host").distinct().select(F.explode(F.split("host", r"\.")).alias("word")) \
        .where(~F.col("word").contains("-")).groupBy("word").agg(F.count("*").alias("n")).where("n >= 3")
    return used.union(shared)


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words of a name. Runs of letters and digits are split apart first; a word
    that was never counted is the less likely the longer it is."""
    def cost(word: str) -> float:
        n = counts.get(word)
        return math.log(total / n) if n else math.log(total) + 2.3 * len(word)

    words = []
    for part in re.findall(r"[^\W_]+", name):
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(part) + 1):
            best.append(min((best[start][0] + cost(part[start:end]), start)
                            for start in range(max(0, end - _LONGEST_WORD), end)))
        found, end = [], len(part)
        while end:
            start = best[end][1]
            found.append(part[start:end])
            end = start
        words += reversed(found)
    return words


def segmented_hosts(pages: DataFrame, known_words: list[str]) -> DataFrame:
    """``(host, host_words)`` for each distinct host of ``pages`` (``host``, ``path``, ``html``).
    ``known_words`` count as seen ten times more.

    Each host meets only the counts of its own substrings, so no vocabulary is broadcast.
    """
    counts = stored(word_counts(pages).unionByName(pages.sparkSession.createDataFrame(
        [(w, 10) for w in known_words], "word string, n long")).groupBy("word").agg(F.sum("n").alias("n")),
        "word-counts")
    total = counts.agg(F.sum("n")).first()[0]
    hosts = pages.select("host").where("host <> ''").distinct()
    parts = F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.length("host")), lambda i: F.transform(
            F.sequence(F.lit(1), F.lit(_LONGEST_WORD)), lambda n: F.substring(F.col("host"), i, n)))))
    known = hosts.select("host", F.explode(parts).alias("word")).join(counts, "word") \
        .groupBy("host").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("ns"))

    @F.pandas_udf("array<string>")
    def split(host: pd.Series, words: pd.Series, ns: pd.Series) -> pd.Series:
        return pd.Series([segment(h, {} if w is None else dict(zip(w, n)), total)
                          for h, w, n in zip(host, words, ns)])

    return hosts.join(known, "host", "left").select("host", split("host", "words", "ns").alias("host_words"))


def word_weights(examples: list[tuple[list[str], bool]], smoothing: float = 0.5) -> tuple[float, dict[str, float]]:
    """``(prior, weights)`` of a multinomial naive Bayes model: the log odds of an unwanted address
    before any word, and what each word of the ``(words, unwanted)`` examples adds to them."""
    counts = {kind: Counter(w for words, unwanted in examples if unwanted == kind for w in words) for kind in (True, False)}
    vocabulary = counts[True].keys() | counts[False].keys()
    totals = {kind: n.total() + smoothing * len(vocabulary) for kind, n in counts.items()}
    weights = {w: math.log((counts[True][w] + smoothing) / totals[True] * totals[False] / (counts[False][w] + smoothing))
               for w in vocabulary}
    unwanted = sum(kind for _, kind in examples)
    return math.log((unwanted + 1) / (len(examples) - unwanted + 1)), weights


def labelled_sites(spark) -> DataFrame:
    """``(url, unwanted)``: the library's own small table of labelled addresses."""
    rows = [(f"https://{name}.example/", kind) for names, kind in ((UNWANTED_SITES, True), (ORDINARY_SITES, False))
            for name in names]
    return spark.createDataFrame(rows, "url string, unwanted boolean")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None,
               most_labelled: int = 20_000) -> DataFrame:
    """``(page_id, host, path, rule, verdict, words, score)`` for every page (``page_id``, ``url``,
    ``html``).

    ``verdict`` is that of the longest fitting rule, else ``block`` if the model gives the
    address's words (``words``) a probability above one half (``score``) of being unwanted, else
    ``allow``. The model learns from at most ``most_labelled`` rows of ``labelled`` (``url``,
    ``unwanted``), or from ``labelled_sites``; words that it hasn't met say nothing. An address that is
    null or has no host has no words. Repeated rows are judged again, and no pages give no rows.
    """
    spark = pages.sparkSession
    sites = (labelled if labelled is not None else labelled_sites(spark)).dropna(subset=["url", "unwanted"])
    sites = sites.orderBy(F.xxhash64("url"), "url").limit(most_labelled).collect()
    parts = [(re.split(r"[^\w]+|_", re.sub(r"^.*?://", "", row["url"]).lower()), row["unwanted"]) for row in sites]
    host, path = host_and_path("url")
    split_ = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    hosts = stored(segmented_hosts(split_, sorted({w for words, _ in parts for w in words if w})), "host-words")
    prior, weights = word_weights([([w for w in words if w], bool(unwanted)) for words, unwanted in parts])
    shared = spark.sparkContext.broadcast(weights)  # No more words than ``most_labelled`` addresses have.

    @F.pandas_udf("double")
    def score(words: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + math.exp(-max(-700, prior + sum(shared.value.get(w, 0) for w in ws)))) for ws in words],
                         dtype="float64")

    path_words = F.transform(_words(F.col("path")), lambda w: F.regexp_replace(w, r"^\p{N}+$", "0"))
    no_words = F.array().cast("array<string>")
    return split_.drop("html").join(hosts, "host", "left") \
        .withColumn("words", F.concat(F.coalesce("host_words", no_words), path_words)) \
        .withColumns({"score": score("words"), "found": matching_rule(rules)}).select(
            "page_id", "host", "path", F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"),
            "words", "score")
