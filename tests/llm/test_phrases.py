import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from arledger.llm import phrases
from arledger.llm.phrases import collocations


def by_hand(docs, least, top):
    """The same result from counting all phrases, with Python's whole numbers."""
    counts, words = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i:j])) for i in range(len(found)) for j in range(i + 1, min(i + 5, len(found)) + 1))
    often = {p: n for p, n in counts.items() if len(p[1]) > 1 and n >= least}
    covered = {(lang, p[i:j]) for (lang, p), n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) and n >= counts[lang, p[i:j]]}
    out = {}
    for (lang, p), n in often.items():
        if (lang, p) not in covered:
            score, _, left, right = min((1000 * n * words[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
            out.setdefault(lang, []).append((-score, -n, " ".join(p).encode(), left, right))
    return sorted((lang, rank, p.decode(), -n, left, right, words[lang], -score)
                  for lang, rows in out.items() for rank, (score, n, p, left, right) in enumerate(sorted(rows)[:top], 1))


@pytest.mark.parametrize("group_suffixes", [2_000_000, 50])
def test_phrases_equal_a_count_of_all(spark, group_suffixes):
    # made-up texts; small groups split the frequent prefixes
    draw = random.Random(1)
    words = ["a", "B", "c", "dé", "e", "e\x01", "漢字", "the", "of", "x.y", "z!"]
    docs = [(draw.choice(["en", "fr", None]), " ".join(draw.choices(words, k=draw.randint(0, 60)))) for _ in range(300)]
    docs += [("en", None), ("en", ""), ("en", "word\t" * 5000)] + [("en", "a b c dé e the of a b c")] * 50
    found = collocations(spark.createDataFrame(docs, "lang string, text string"), 5, 40, group_suffixes=group_suffixes).collect()
    assert sorted(map(tuple, found)) == by_hand(docs, 5, 40)
    for lang in ("en", "fr", "und"):
        ranked = sorted((r for r in found if r.lang == lang), key=lambda r: r["rank"])
        assert all((-a.score, -a.a, a.phrase.encode()) < (-b.score, -b.a, b.phrase.encode()) for a, b in pairwise(ranked))


def test_tables_without_frequent_phrases_give_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, text string, n int, words string, score double")
    assert collocations(empty).isEmpty()
    assert collocations(spark.createDataFrame([(None, "a b", 1)], "lang string, text string, n int")).isEmpty()


def test_a_phrase_is_sent_once_a_core_however_many_parts_the_texts_have(spark, monkeypatch):
    sent, suffixes = [], phrases._suffixes
    monkeypatch.setattr(phrases, "_suffixes", lambda *given: sent.append(suffixes(*given)) or sent[-1])
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(0, 200 * cores, 1, 10 * cores).selectExpr("'en' AS lang", "'a b c' AS text")
    counts = {r.phrase: r.n for r in phrases.phrase_counts(docs, 100)[0].collect()}
    assert counts == dict.fromkeys(["a", "b", "c", "a b", "b c", "a b c"], 200 * cores)
    assert sent[0].count() <= 3 * cores


def test_a_rare_word_passes_only_with_frequent_ones_in_both_its_buckets():
    runs = phrases.Runs(pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["word"]}))
    for tables, passes in (([0], False), ([1], False), ([0, 1], True)):
        often = pa.table({"bucket": pa.array([runs.bucket(1, table)[0] for table in tables])})
        assert runs.frequent([phrases._filter(often)])[0].tolist() == [passes]
