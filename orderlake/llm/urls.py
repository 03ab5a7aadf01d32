"""Judges URLs by rules and, where none fits, by the words in host and path.

Names such as "cheappills" are split into words by the likeliest way to write them as
a run of known words. A multinomial naive Bayes model then weighs all words of host and
path. It learns from the URLs themselves: those with a word of a list of unwanted topics
are its bad examples, so it also knows the words that go with them.

All words of all texts and URLs count, however rare. Their counts stay in tables, which
are joined to the words that the URLs may hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.batches import bound_batches, text_function
from orderlake.llm.lines import LOWER, UPPER
from orderlake.session import ensure_checkpoint_dir

#: Words of the topics that web filters usually block. Their plurals count too.
TOPICS = {
    "advertising": "ads adserver advert advertise advertisement advertising affiliate banner clickbait popunder popup sponsored tracker tracking",
    "adult": "adult camgirl erotic escort fetish hentai hookup milf naked nude porn porno sex sexy stripper swinger xxx",
    "drugs": "cialis cannabis cocaine levitra opioid oxycontin pill steroid tramadol valium viagra xanax",
    "fraud": "counterfeit malware phishing ransomware replica scam scammer spam spammer spamming spyware trojan",
    "gambling": "baccarat bet betting bingo blackjack bookmaker casino gamble gambler gambling jackpot lottery lotto poker roulette slot sportsbook wager",
    "piracy": "cracked keygen nulled pirate pirated torrent warez",
}
#: How often a listed word counts as seen in a bad example beforehand, and how many sightings outweigh the average for any other.
LISTED_SEEN, SIGHTINGS = 1000, 2.0
LONGEST_WORD, MIN_LETTERS = 24, 2
#: Keys that more than one in so many rows have are joined by broadcast; there can be no more of them than that.
FREQUENT = 10_000
#: Possible words that one Arrow batch holds.
PARTS_AT_ONCE = 100_000


class Rule(NamedTuple):
    """``site``: a host, with all its subdomains, and the beginning of the path."""

    verdict: str
    site: str


class UrlModel(NamedTuple):
    """``words``: (word, weight), log frequencies for splitting names. ``odds``: (word, odds),
    what each word adds to the log odds ``base`` that a URL is unwanted."""

    words: DataFrame
    unknown: float
    odds: DataFrame
    base: float


def with_plural(word: str) -> tuple[str, str]:
    """The word and its plural by the rules of English spelling."""
    if word.endswith(("s", "z", "ed", "ing")):
        return word, word
    if word.endswith("y"):
        return word, word[:-1] + "ies"
    return word, word + ("es" if word.endswith(("x", "sh", "ch")) else "s")


UNWANTED = tuple(sorted({form for topic in TOPICS.values() for word in topic.split() for form in with_plural(word)}))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to /, ? or #, A-Z in lower case; empty without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule (verdict, site) that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r.site), r.site)):
        site, _, rest = rule.site.partition("/")
        own = (host == site) | F.endswith(host, F.lit("." + site))
        fits.append(F.when(own & F.startswith(path, F.lit("/" + rest)), F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.site).alias("site"))))
    return F.coalesce(*fits)


def split_name(name: str, words: dict[str, float], unknown: float) -> list[str]:
    """The likeliest way to write ``name`` as a run of words (Viterbi). Letters no word covers stay together."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = []
        for start in range(max(0, end - LONGEST_WORD), end):
            # An unknown word is the less likely the longer it is.
            weight = words.get(name[start:end], unknown - 2.3 * (end - start))
            ways.append((best[start][0] + weight, start))
        best.append(max(ways))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1] : end])
        end = best[end][1]
    return out[::-1]


def join_frequent(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has each key once. Keys that very many rows share are not shuffled."""
    counts = rows.groupBy(key).count().checkpoint()
    most = (counts.agg(F.sum("count")).first()[0] or 0) / FREQUENT
    frequent = counts.where((F.col("count") > most) & (F.col("count") > 1)).select(key)
    found = frequent.join(table, key, "left").checkpoint()
    rest = rows.join(F.broadcast(found.select(key)), key, "left_anti")
    return rows.join(F.broadcast(found), key).unionByName(rest.join(table, key, "left"))


def _possible_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name_id, word): every run of letters in a name that may be a word."""
    schema = pa.schema([("name_id", pa.int64()), ("word", pa.string())])
    ids, words = [], []
    for batch in batches:
        for name_id, name in zip(batch["name_id"].to_pylist(), batch["name"].to_pylist()):
            for start in range(len(name) - MIN_LETTERS + 1):
                runs = [name[start:end] for end in range(start + MIN_LETTERS, min(len(name), start + LONGEST_WORD) + 1)]
                words += runs
                ids += [name_id] * len(runs)
                if len(words) >= PARTS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words, pa.string())], schema=schema)
                    ids, words = [], []
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words, pa.string())], schema=schema)


def split_names(names: DataFrame, words: DataFrame, unknown: float) -> DataFrame:
    """(name, words) of the distinct names in ``names``: each as its likeliest run of words, without single letters."""

    @text_function(T.ArrayType(T.StringType()))
    def split(name: pa.Array, known: pa.Array) -> pa.Array:
        parts = [split_name(n, {k["word"]: k["weight"] for k in ks or ()}, unknown) for n, ks in zip(name.to_pylist(), known.to_pylist())]
        return pa.array([[w for w in p if len(w) >= MIN_LETTERS] for p in parts], pa.list_(pa.string()))

    bound_batches()
    names = names.select("name", F.xxhash64("name").alias("name_id")).distinct().checkpoint()
    possible = names.mapInArrow(_possible_words, "name_id long, word string").distinct().checkpoint()
    known = join_frequent(possible, words, "word").where("weight is not null")
    known = known.groupBy("name_id").agg(F.collect_list(F.struct("word", "weight")).alias("known"))
    return names.join(known, "name_id", "left").select("name", split("name", "known").alias("words"))


def site_words(sites: DataFrame, words: DataFrame, unknown: float) -> DataFrame:
    """(site, words) of each distinct (host, path) with a name in it; ``site`` is both in one.

    The host's last part, such as "com", is left out.
    """
    inner = F.regexp_replace("host", r"(^|\.)[^.]*$", "")
    names = F.regexp_extract_all(F.lower(F.concat(inner, F.lit(" "), "path")), F.lit(r"\p{L}+"), F.lit(0))
    rows = sites.select("host", "path").distinct().select(F.concat("host", "path").alias("site"), F.explode(names).alias("name")).checkpoint()
    split = split_names(rows.select("name"), words, unknown).checkpoint()
    return join_frequent(rows, split, "name").groupBy("site").agg(F.flatten(F.collect_list("words")).alias("words"))


def learn_urls(pages: DataFrame, url: str = "url", text: str = "html", unwanted: tuple[str, ...] = UNWANTED) -> UrlModel:
    """The model of all pages: known words from their texts, bad examples by ``unwanted`` words in their URLs.

    Repeated URLs count once. Null texts have no words, and null URLs are one example without words.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    letters = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,24}"), F.lit(0))
    counts = pages.select(F.explode(letters).alias("word")).groupBy("word").count().checkpoint()
    # Words of the list count as common ones, whether texts have them or not.
    usual = min((r["count"] for r in counts.orderBy(F.desc("count")).limit(200).collect()), default=1)
    listed = F.array(*map(F.lit, unwanted))
    given = pages.sparkSession.range(1).select(F.explode(listed).alias("word"), F.lit(usual).cast("long").alias("count"))
    counts = counts.join(F.broadcast(given), "word", "left_anti").union(given)
    total = counts.agg(F.sum("count")).first()[0] or 1
    words = counts.select("word", F.log(F.col("count") / total).alias("weight")).checkpoint()

    sites = pages.select(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")).distinct()
    rows = site_words(sites, words, -math.log(total)).withColumn("bad", F.arrays_overlap("words", listed).cast("long")).checkpoint()
    bad_sites, all_sites = rows.agg(F.coalesce(F.sum("bad"), F.lit(0))).first()[0], sites.count()
    seen = rows.select("bad", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("all"), F.sum("bad").alias("bad")).checkpoint()
    sums = seen.agg(F.coalesce(F.sum("all"), F.lit(0)).alias("all"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    share = (sums["bad"] + 0.5) / (sums["all"] + 1)
    extra = F.when(F.col("word").isin(*unwanted), LISTED_SEEN).otherwise(0)
    # A word seen seldom is taken to be about as often in bad examples as words are on average.
    bad, good = F.col("bad") + extra + SIGHTINGS * share, F.col("all") - F.col("bad") + SIGHTINGS * (1 - share)
    odds = seen.select("word", (F.log(bad / good) - math.log(share / (1 - share))).alias("odds")).checkpoint()
    return UrlModel(words, -math.log(total), odds, math.log((bad_sites + 0.5) / (all_sites - bad_sites + 0.5)))


def unwanted_odds(sites: DataFrame, model: UrlModel) -> DataFrame:
    """(site, odds) of each distinct (host, path) with words: log odds that it is unwanted; above 0 it is likelier than not."""
    rows = site_words(sites, model.words, model.unknown).select("site", F.explode("words").alias("word")).checkpoint()
    return join_frequent(rows, model.odds, "word").groupBy("site").agg((F.coalesce(F.sum("odds"), F.lit(0.0)) + model.base).alias("odds"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], model: UrlModel, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (the site of the longest rule that fits, else null), odds and verdict.

    They stand in place of columns of these names. The verdict is the rule's, or by
    ``odds``: ``block`` above 0, else ``allow``. A null URL, or one without ``://``, has an
    empty host and path. A URL without words has the odds of all URLs.
    """
    names = {c: f"c{i}" for i, c in enumerate(pages.columns)}
    own = [F.col(n).alias(c) for c, n in names.items() if c not in ("host", "path", "rule", "odds", "verdict")]
    rows = pages.toDF(*names.values()).withColumns({"host": url_host(F.col(names[url])), "path": url_path(F.col(names[url]))})
    rows = rows.withColumn("site", F.concat("host", "path"))
    judged = join_frequent(rows, unwanted_odds(rows, model).checkpoint(), "site")
    rule, odds = matching_rule(F.col("host"), F.col("path"), rules), F.coalesce("odds", F.lit(model.base))
    verdict = F.coalesce(rule["verdict"], F.when(odds > 0, "block").otherwise("allow"))
    return judged.select(*own, "host", "path", rule["site"].alias("rule"), odds.alias("odds"), verdict.alias("verdict"))
