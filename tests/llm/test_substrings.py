import random

import pytest

from mercato.llm.substrings import without_earlier_strings
from tests.llm.frames import documents


def expected(texts, length):
    seen, found = set(), []
    for d, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            window = data[p:p + length]
            if window in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((d, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return found


@pytest.mark.parametrize("group", [20_000, 1])
def test_removes_exactly_what_started_earlier(spark, group):
    rng = random.Random(2)
    words = ["der", "é", "𝒳a", "of", "and", "x", "tion", "lorem"]
    passages = [" ".join(rng.choices(words, k=k)) for k in (6, 9, 14, 30, 80)]
    texts = [" ".join(rng.choices([*words, *passages], k=rng.randint(0, 25))) for _ in range(60)]
    texts += [None, "", "a" * 500, "b" * 19, "b" * 20, "b" * 20, "ab" * 90, texts[4], texts[4], passages[4] + "!"]
    got = sorted(tuple(r)[:4] + (bytes(r.kept),) for r in
                 without_earlier_strings(documents(spark, texts), length=20, gram=8, group=group).collect())
    assert got == expected(texts, 20)


def test_whole_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(rows)))
    docs = documents(spark, [r.text for r in rows])
    got = sorted(tuple(r)[:4] + (bytes(r.kept),) for r in without_earlier_strings(docs).collect())
    assert got == expected([r.text for r in rows], 100)


@pytest.mark.parametrize("group", [20_000, 1])
def test_null_and_repeated_ids_keep_one_text(spark, group):
    text, other = "abcdefghij" * 3, "0123456789" * 2 + "klmnopqrstuvwxyz"
    docs = documents(spark, [text, text, text, text, other, other, "short", "short", other + text],
                     doc_id=[None, 1, 1, None, 5, 5, 6, 6, 7]).selectExpr("*", "1 as anchor", "2 as first", "3 as digest", "4 as doc")
    got = sorted((r.doc_id or 0, r.n_removed, r.n_spans, bytes(r.kept).decode())
                 for r in without_earlier_strings(docs, 20, 8, group).collect())
    # The text repeats itself from its tenth byte on.
    assert got[:4] == [(0, 20, 1, text[:10]), (0, 30, 1, ""), (1, 30, 1, ""), (1, 30, 1, "")]
    assert got[4:] == [(5, 0, 0, other), (5, 36, 1, ""), (6, 0, 0, "short"), (6, 0, 0, "short"), (7, 66, 1, "")]


def test_equal_ids_with_different_texts(spark):
    passage = "a passage that both of them share, word by word"
    docs = documents(spark, [passage + " one", "two " + passage, "clean and short"], doc_id=[3, 3, 3])
    assert sorted(r.n_removed for r in without_earlier_strings(docs, 20, 8).collect()) == [0, 0, len(passage)]


def test_empty_table(spark):
    assert without_earlier_strings(documents(spark, [])).count() == 0
