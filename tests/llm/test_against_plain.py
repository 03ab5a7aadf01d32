"""Operators against plain versions of the same rules, on made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import language, licenses, lines, mixing, near_duplicates, quality, tokens, toxicity
from orderlake.llm.cuckoo import CuckooFilter
from tests.llm.odd_rows import make_text, odd_documents

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def clean_lines(rows):
    """Texts without lines of ten characters or more that a document with a smaller id has."""
    key = lambda x: lower(x.strip(SPACE))
    holders = defaultdict(set)
    for doc, text in rows:
        for x in (text or "").split("\n"):
            holders[key(x)].add(doc)
    gone = lambda doc, x: len(key(x)) >= 10 and min(holders[key(x)]) != doc
    return {(doc, "\n".join(x for x in (text or "").split("\n") if not gone(doc, x))) for doc, text in rows}


def test_lines_and_taking_documents_back(spark):
    rng = random.Random(1)
    pool = ["Cookie notice here", " cookie NOTICE here\t", "short", "", "A line of its own", "ünder the sea now", "Ünder the sea now", "0123456789"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 7)))) for i in range(40)] + [(50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = lambda df: {(r.doc_id, r.text) for r in df.collect()}
    assert result(lines.drop_shared_lines(docs)) == clean_lines(rows)
    first, second = docs.where("doc_id >= 20"), docs.where("doc_id < 20")
    start = lines.build_index(first)
    both = lines.update_index(start, added=second)
    assert result(lines.drop_shared_lines(docs, both)) == clean_lines(rows)
    back = lines.update_index(both, removed=second)
    assert result(lines.drop_shared_lines(first, back)) == clean_lines([r for r in rows if r[0] >= 20])


def test_cuckoo_filter():
    hashes = np.random.default_rng(0).integers(0, 2**64, 40_000, dtype=np.uint64)
    made = CuckooFilter.of(hashes[:20_000])
    assert made.has(hashes[:20_000]).all() and made.has(hashes[20_000:]).mean() < 0.01
    made.remove(hashes[:10_000])
    again = CuckooFilter.from_bytes(made.to_bytes())
    assert again.has(hashes[10_000:20_000]).all() and again.has(hashes[:10_000]).mean() < 0.01


def test_near_duplicates_match_all_pairs(spark):
    """Texts changed step by step, so that classes are chains."""
    rng = random.Random(4)
    names = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(6):
        words = [rng.choice(names) for _ in range(120)]
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 2, 6])):
                words[rng.randrange(len(words))] = rng.choice(names)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.with_class_ids(docs).collect()} == dict(enumerate(group))


def test_outlying_texts_of_a_large_bucket_are_linked(spark):
    """Two texts near each other only, among crowds that share most of their words with them."""
    passage = lambda name, n: [f"{name}{i}" for i in range(n)]
    common = passage("s", 210)
    texts = [common + passage(x, 16) for x in ("a", "b")]
    for crowd in range(10):
        texts += [common + passage(f"c{crowd}x", 70) + [f"n{crowd}x{i}"] for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.with_class_ids(docs).collect()}
    assert got == {i: i - (i - 2) % 12 if i > 1 else 0 for i in range(len(texts))}


def test_unevenly_repeated_passages_are_near_duplicates(spark):
    """The same two passages, of which one text repeats the first and the other the second."""
    first, second = (" ".join(f"{x}{i}" for i in range(300)) for x in "ab")
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate([[first] * 10 + [second], [first] + [second] * 10])], "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.with_class_ids(docs).collect()} == {0}


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "ä", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.copies) for r in mixed) == sorted((r.doc_id, r.copies) for r in mixing.mix_sources(docs.repartition(7)).collect())
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert 0 <= r.copies <= 2 and r["size"] == len(r.text.split())
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    weights = dict(zip(["a", "b", "ä", None], [5, 2, 1, 5]))
    left, open_ = 1.5 * sum(sizes.values()), set(weights)
    expected = {}
    while over := [s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 2 * sizes[s]]:
        expected |= {s: 2 * sizes[s] for s in over}
        open_ -= set(over)
        left -= sum(2 * sizes[s] for s in over)
    expected |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    for s in weights:
        assert abs(target[s] - expected[s]) < 1e-6 * expected[s]
        assert abs(taken[s] - target[s]) <= 80


def test_quality_counts(spark):
    docs = odd_documents(spark).union(spark.createDataFrame([(60, "a b c d e f g h\n" * 3 + "x\n\n \n \n#$ z", *["q"] * 2, 1, *["q"] * 5)], odd_documents(spark).schema))
    rows = docs.select("text", quality.describe(quality.learn_references(docs))("text").alias("q")).select("text", "q.*").collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        seen, again = set(), 0
        for x in (r.text or "").split("\n"):
            if x.strip(SPACE):
                again += x in seen
                seen.add(x)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum((r.text or "").count(c) for c in "#*$%&|<>"))
        assert (r.n_dup_lines, r.n_repeat_words) == (again, len(covered))


def test_licence_places(spark):
    rng = random.Random(6)
    names = ["mit", "license", "MIT License.", "apache", "the", "cc", "by", "CC-BY", "gnu", "general", "public", "GNU General Public License", "nc", "4.0"]
    docs = spark.createDataFrame([(i, make_text(rng, rng.randint(0, 40), names)) for i in range(200)] + [(300, None)], "doc_id long, text string")
    phrases = {x.label: x.phrase.split() for x in licenses.LICENSES if x.family}
    for r in licenses.find_licenses(docs).select("text", "license.*").collect():
        words = WORD.findall(lower(r.text))
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        assert (r.n_words, r.n_family, r.families) == (len(words), len(places), sorted({x for _, x in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(r.families) <= set(r.labels) and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_tokens_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    count = lambda text: len(whole.encode(text, add_special_tokens=False).ids)
    odd = [" a  b\t\n c'll  ", "<|endoftext|>x <|endoftext|>", "l'été  d’or 12३४ ½ 漢字\u3000\u2028\x1c\x85 \xa0!", "🙂🙂 e\u0301\u200b?", "\r\n\r\n  "]
    docs = odd_documents(spark).select(F.coalesce("text", F.lit(""))).union(spark.createDataFrame([(x,) for x in odd], "text string")).toDF("text")
    for r in docs.select("text", tokens.token_counts(7)("text").alias("t")).collect():
        assert r.t.n_tokens == count(r.text)
        assert count(r.text[: r.t.within_budget]) <= 7
    counter = tokens.PieceCounter(file)
    text = odd[2]
    prefixes = counter.prefix_counts(text)
    assert [count(text[:n]) for n in prefixes.characters] == prefixes.tokens


def test_language_and_toxicity_on_held_out_texts(spark):
    """Two invented languages with inflected words; an insult is a stem with many endings."""
    rng = random.Random(8)
    parts = {"aa": ["ko", "la", "mi", "ru"], "bb": ["sch", "eit", "ung", "ver"]}
    rows = []
    for i in range(900):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 4))) for _ in range(40)]
        bad = int(rng.random() < 0.3)
        if bad:
            words[rng.randrange(40)] = "grobb" + rng.choice(parts[lang])
        rows.append((i, " ".join(words), lang, bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen, held = docs.where("doc_id < 700"), docs.where("doc_id >= 700")
    known = language.learn_languages(seen)
    model = toxicity.learn_toxicity(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"), known)
    got = held.select("lang", "toxic", language.language_of(known)("text").alias("l"), toxicity.toxicity_of(model)("text").alias("score")).collect()
    assert np.mean([r.l.lang == r.lang for r in got]) > 0.98
    assert np.mean([(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in got]) > 0.95
    none = pa.array([None, "", "12 ?"], pa.string())
    assert not language.language_scores(none, known)[1].any()
