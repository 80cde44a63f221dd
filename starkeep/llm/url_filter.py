"""Allows or blocks pages by their URL.

Host rules come first: a rule names a host, with all its subdomains, and a start of the path; the
longest one that fits decides.  Other URLs are judged by their words.  Host names often run words
together, so each part of a host is split into the most probable words by unigram counts (Viterbi);
the counts come from the text of all pages.  A multinomial naive Bayes model, trained on the small
table of labelled addresses ``LABELLED``, then weighs the words of host and path.

A null URL, or one without ``://``, has an empty host and path and no words, and is allowed.  Parts of
a host of more than 63 characters are no names and stay whole.  Words that the model doesn't know
don't count.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm.common import staged

#: (host, path, verdict)
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Invented addresses as training examples.  Words such as www or en are as common on either side.
LABELLED = {
    "block": """
        www-casino-royal-win/en/slots/free-spins  www-big-win-casino/bonus/jackpot  online-poker-bets/bonus
        blog-free-bets-today/en/odds  sport-bets-win/betting/odds  m-lucky-slots-casino/jackpot
        roulette-bonus/casino/play-now  bingo-win-cash/bonus  www-cheap-pills-shop/en/viagra/buy
        online-pharmacy/cheap-viagra-cialis  blog-diet-pills-miracle/buy-now/discount  cheap-meds/pills
        www-adult-xxx-videos/porn/free  m-hot-sex-cams/de/live/adult  xxx-porn-tube/sex/videos
        adult-dating-hookup/girls  adult-x/nude  www-ads-track-click/banner/pixel  ad-server-tracker/ads/click
        track-ads-pixel/adserver  popup-ads/clicks/affiliate  blog-spam-farm-links/en/seo/backlinks
        link-farm-seo/cheap-backlinks  spam-mail-list/bulk  content-farm/spam/clickbait
        www-payday-loans-fast/cash/apply-now  easy-cash-loans/credit/instant  replica-watches-cheap/rolex/buy
        get-rich-crypto/win  www-crack-keygen-warez/download/free  torrent-warez/crack/serial
        free-prize-winner/claim/gift  phishing-login/verify/account
    """,
    "allow": """
        www-city-news/en/politics  m-daily-news/world/article  blog-garden-notes/spring/roses
        www-state-library/catalogue/books  university-physics/research/papers  museum-history/exhibits/maps
        school-maths/lessons/algebra  blog-travel-north/norway  weather-service/forecast/today
        www-health-office/advice/vaccines  recipes-home/soup/winter  www-open-maps/docs/guide  music-review/albums/jazz
        film-archive/silent/reviews  www-law-court/cases/opinions  science-journal/volume/article
        m-sports-report/football/results  www-football-club/team/match  blog-code-notes/python/tutorial
        docs-software/manual/page  farm-shop-market/vegetables/eggs  river-trail-club/hikes/map
        www-train-times/stations/en  town-council/meetings/minutes  bird-watching/species/owl
        astronomy-club/planets/mars  wiki-plants/trees/oak  forum-bicycle/repair/wheel  www-bank/help/en
        poetry-corner/sonnets/index  language-school/de/grammar  community-radio/shows/archive
        free-library/books/download
    """,
}
#: A page is blocked when its words make that three times as likely as not.
BLOCK_ODDS = math.log(3)
NAME = re.compile("[a-z]+")
LONGEST_NAME, LONGEST_WORD = 63, 20
#: What each labelled example adds to a word's share of all text.
LABELLED_SHARE = 1e-6


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits (as text) and its verdict, or nulls."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, start, says in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = (F.concat(F.lit("."), host).endswith(f".{name}")) & path.startswith(start)
        text, verdict = F.when(fits, name + start).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def word_weights(labelled: dict[str, str] = LABELLED) -> tuple[float, dict[str, float]]:
    """Naive Bayes: the log odds of ``block`` before any word is seen, and what each word adds."""
    words = {verdict: Counter(NAME.findall(urls)) for verdict, urls in labelled.items()}
    known = set().union(*words.values())
    share = {verdict: lambda w, c=c: math.log((c[w] + 1) / (c.total() + len(known))) for verdict, c in words.items()}
    urls = {verdict: len(urls.split()) for verdict, urls in labelled.items()}
    return math.log(urls["block"] / urls["allow"]), {w: share["block"](w) - share["allow"](w) for w in known}


def best_split(name: str, share: dict[str, float]) -> list[str]:
    """The most probable words that make up a name.  An unknown stretch costs more the longer it is."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            part = name[start:end]
            options.append((best[start][0] + (math.log(share[part]) if part in share else -20 - 3 * len(part)), start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def host_words(hosts: DataFrame, texts: DataFrame) -> DataFrame:
    """(host, words) for each distinct host.  Words are counted in all of ``texts``, but only those
    that some name could contain go beyond the partition that has counted them."""
    spark = hosts.sparkSession
    hosts = staged(hosts.distinct(), "hosts")
    names = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit("([a-z]+)"), 1)).alias("at", "name"))
    short = names.where(F.length("name") <= LONGEST_NAME).select("name").distinct()
    starts = short.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))
    parts = starts.select("name", "start", F.explode(sizes).alias("size")).select(
        "name", F.expr("substring(name, start, size)").alias("word")
    )
    parts = staged(parts.distinct(), "name-parts")
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("word <> ''")
    counts = staged(words.groupBy("word").agg(F.count("word").alias("n")), "url-words")
    total = counts.agg(F.sum("n")).first()[0] or 1
    examples = Counter(word for urls in LABELLED.values() for word in NAME.findall(urls))

    @F.arrow_udf("array<string>")
    def split(names: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for name, entries in zip(names.to_pylist(), found.to_pylist()):
            share = {entry["word"]: entry["n"] / total for entry in entries}
            for word in {name[i:j] for i in range(len(name)) for j in range(i + 1, len(name) + 1)} & examples.keys():
                share[word] = share.get(word, 0) + examples[word] * LABELLED_SHARE
            out.append(best_split(name, share))
        return pa.array(out, pa.list_(pa.string()))

    known = parts.join(counts, "word", "left").where("n is not null").groupBy("name").agg(
        F.collect_list(F.struct("word", "n")).alias("found")
    )
    found = F.coalesce("found", F.array().cast("array<struct<word: string, n: bigint>>"))
    segmented = short.join(known, "name", "left").select("name", split("name", found).alias("words"))
    words = F.coalesce("words", F.array("name"))
    in_order = F.array_sort(F.collect_list(F.struct("at", words.alias("words"))))["words"]
    by_host = names.join(segmented, "name", "left").groupBy("host").agg(F.flatten(in_order).alias("words"))
    return staged(hosts.join(by_host, "host", "left"), "host-words")


def judged(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per page: host, path, the rule that fits, the verdict, the words of the host and the
    log odds that the words of host and path give for blocking."""
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    text = F.regexp_replace("html", r"<[^>]*>", " ").alias("text")
    by_host = host_words(urls.select("host"), pages.select(text))
    prior, weights = word_weights()

    @F.arrow_udf("double")
    def odds(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([
            prior + sum(weights.get(word, 0.0) for word in [*(own or []), *NAME.findall(path.lower())])
            for own, path in zip(hosts.to_pylist(), paths.to_pylist())
        ], pa.float64())

    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    scored = urls.join(by_host, "host").withColumn("score", odds("words", "path"))
    verdict = F.coalesce(says, F.when(F.col("score") > BLOCK_ODDS, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "words", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the URL of every row of ``pages``."""
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet"))
