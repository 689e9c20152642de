"""Ranked search against scores worked out for every pair of item and document."""

import math
import random
import re
from collections import Counter

import pytest

from mercato.llm import ranking
from tests.llm.frames import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, items, k):
    """Every item's best documents, from all scores."""
    counts = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs]
    counts = [(doc, terms) for doc, terms in counts if terms]
    all_terms, holders = sum(sum(t.values()) for _, t in counts), Counter(t for _, terms in counts for t in terms)
    found = []
    for item, text in items:
        scores = []
        for doc, terms in counts:
            m = 75 + 25 * sum(terms.values()) * len(counts) // all_terms
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 12 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if t in terms)
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def texts(seed, count, words):
    rng = random.Random(seed)
    # Few different words and short texts, so that equal scores and equal texts are common.
    return [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, words))) for _ in range(count)]


@pytest.mark.parametrize("cells", [1 << 20, 300])
def test_matches_scores_of_all_pairs(spark, monkeypatch, cells):
    docs = texts(1, 700, 40) + ["Ünïcode çaõ 42", "ÜNÏCODE Çaõ 42", None, "", " .,! ", "same text"] + ["same text"] * 60
    items = list(enumerate(texts(2, 15, 12) + ["same text", "ünïcode 42 42", "nowhere", "", None]))
    monkeypatch.setattr(ranking, "SHARD", cells)
    shuffled = list(range(len(docs)))
    random.Random(3).shuffle(shuffled)
    frame = documents(spark, docs, doc_id=shuffled).repartition(3)
    got = ranking.search(frame, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(tuple(r) for r in got.collect()) == plain(zip(shuffled, docs), items, 7)


def test_items_in_several_blocks_and_repeated_rows(spark, monkeypatch):
    docs, items = texts(4, 100, 20), list(enumerate(texts(5, 9, 8)))
    monkeypatch.setattr(ranking, "BLOCK", 10)
    frame = spark.createDataFrame(items * 2, "item_id long, text string")
    got = ranking.search(documents(spark, docs), frame, k=5)
    assert sorted(tuple(r) for r in got.collect()) == plain(enumerate(docs), items, 5)


def test_tables_without_terms(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranking.search(documents(spark, []), items).count() == 0
    assert ranking.search(documents(spark, [None, ""]), items).count() == 0
    assert ranking.search(documents(spark, ["word"]), items.where("item_id > 1")).count() == 0
    assert [tuple(r)[:3] for r in ranking.search(documents(spark, ["word"], doc_id=[None]), items).collect()] == [(1, 1, None)]


def test_a_very_long_text(spark):
    docs = ["rare " + "common " * 200_000, "common", "rare"]
    items = [(1, "rare common")]
    got = ranking.search(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain(enumerate(docs), items, 20)
