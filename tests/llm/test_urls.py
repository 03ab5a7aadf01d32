"""URLs without a rule are judged by their words, however rare these are."""

import random

from orderlake.llm import urls


def pages_of(spark, hosts, text="the news of our village garden and its music school"):
    return spark.createDataFrame([(i, f"https://{h}.example.com/en/{i}", text) for i, h in enumerate(hosts)], "page_id long, url string, html string")


def test_unwanted_hosts_are_found_among_others(spark):
    """Made-up hosts: one in ten joins a word of an unwanted topic to others."""
    rng = random.Random(5)
    plain = ["news", "village", "garden", "music", "school", "our"]
    wanted = ["".join(rng.sample(plain, 2)) for _ in range(900)]
    unwanted = [rng.choice(["{}{}", "{}-{}", "my{}{}"]).format(*rng.sample([rng.choice(plain), rng.choice(["casinos", "torrent", "lotteries", "viagra", "poker", "escorts", "spam"])], 2)) for _ in range(100)]
    pages = pages_of(spark, wanted + unwanted)
    judged = urls.judge_urls(pages, (urls.Rule("allow", "none.example/"),), urls.learn_urls(pages))
    verdicts = {r.page_id: r.verdict for r in judged.collect()}
    assert sum(verdicts[i] == "block" for i in range(900, 1000)) >= 90
    assert sum(verdicts[i] == "block" for i in range(900)) <= 9


def test_a_rare_unwanted_word_counts_among_very_many_others(spark):
    """One URL has a listed word; sixty thousand others all have words of their own."""
    letters = "bcdfghjklm"
    hosts = ["".join(letters[int(d)] + "aeiou"[int(d) % 5] for d in f"{i:05}") for i in range(60_000)]
    pages = pages_of(spark, [*hosts, "warez"], None)
    judged = urls.judge_urls(pages, (urls.Rule("allow", "none.example/"),), urls.learn_urls(pages))
    assert [r.page_id for r in judged.where("verdict = 'block'").collect()] == [60_000]


def test_own_columns_and_repeated_urls(spark):
    pages = spark.createDataFrame([(1, "http://poker.example.com", "a b", 7, 8), (1, "http://poker.example.com", "a b", 7, 8), (2, None, None, None, None)], "page_id long, url string, html string, site int, word int")
    rows = urls.judge_urls(pages, (urls.Rule("allow", "none.example/"),), urls.learn_urls(pages)).collect()
    assert sorted((r.page_id, r.site, r.word, r.host, r.verdict) for r in rows if r.site) == [(1, 7, 8, "poker.example.com", "block")] * 2
    assert [(r.host, r.path, r.rule) for r in rows if not r.site] == [("", "", None)]
