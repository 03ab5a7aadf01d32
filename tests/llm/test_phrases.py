"""Phrases against a plain count of every run of words."""

import random
import re
from collections import Counter

import pytest

from orderlake.llm import phrases
from tests.llm.odd_rows import odd_documents

UPPER = {c: c + 32 for c in range(65, 91)}


def plain_counts(rows):
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            counts.update((lang or "und", " ".join(words[i : i + k])) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    return counts


def plain_phrases(rows, least, top):
    counts = plain_counts(rows)
    frequent = {key: a for key, a in counts.items() if a >= least and " " in key[1]}
    longer = Counter()
    for (lang, phrase), a in frequent.items():
        words = phrase.split(" ")
        for m in range(2, len(words)):
            for s in range(len(words) - m + 1):
                part = lang, " ".join(words[s : s + m])
                longer[part] = max(longer[part], a)
    scored = []
    for (lang, phrase), a in frequent.items():
        if 100 * longer[lang, phrase] >= 80 * a:
            continue
        words = phrase.split(" ")
        cuts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        scored.append((lang, -score, -a, phrase.encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, counts[lang, ""], -score))
    return out


def made_up_texts(count):
    rng = random.Random(5)
    words = [a + b for a in ("Ka", "lo", "mé", "ri", "漢", "x") for b in ("", "n", "st")]
    fixed = ["ny ork city", "ad hoc", "in so far as"]
    for i in range(count):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        yield rng.choice(["aa", "bb", None]), "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " \r"]) for p in parts)


@pytest.mark.parametrize("sample", [0, 3, 10_000])
def test_counts_are_exact_whatever_the_sample_holds(spark, sample):
    rows = list(made_up_texts(300))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = {(r.lang, r.phrase): r["count"] for r in phrases.count_phrases(docs, least=9, sample_texts=sample).collect()}
    assert found == {key: n for key, n in plain_counts(rows).items() if n >= 9 or key[1] == ""}


def test_ranked_phrases(spark):
    rows = list(made_up_texts(400))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = phrases.find_phrases(docs, least=8, top=25).collect()
    expected = plain_phrases(rows, 8, 25)
    assert sorted(map(tuple, found)) == sorted(expected)
    assert "ny ork city" in {r.phrase for r in found} and "ny ork" not in {r.phrase for r in found}


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = [(r.lang, r.text) for r in docs.collect()]
    found = phrases.find_phrases(docs, least=20, top=50)
    assert sorted(map(tuple, found.collect())) == sorted(plain_phrases(rows, 20, 50))
    assert phrases.find_phrases(docs.where("false")).collect() == []
