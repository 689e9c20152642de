import re
from collections import Counter

from mercato.llm.quality import document_quality, good_documents, judge
from tests.llm.frames import documents


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered), failed


def test_measures_match_a_plain_count(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = sorted(tuple(r)[:7] for r in document_quality(spark, sf001).collect())
    assert got == sorted((r.doc_id, *expected(r.text)) for r in rows)


def test_odd_texts(spark):
    texts = ["a a a a", "\n\n \n \nx\nx\nx ", None, "", "a\x0bb\x0cc\u00a0d\u2003e #$|", "a b c d a b c", "#" * 70000,
             "word " * 30000, " ".join(f"é{i}𝒳" for i in range(60)), "a a a a"]
    docs = documents(spark, texts).selectExpr("*", "'x' as row", "1 as measures", "2 as kept")
    got = judge(docs).selectExpr("row.doc_id", "measures.*", "base_failed", "kept").collect()
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in got) == [(i, *expected(t)) for i, t in enumerate(texts)]
    assert good_documents(docs).columns == docs.columns
    assert not any(r.kept for r in got if r.base_failed)
    assert judge(docs.limit(0)).count() == 0


def test_agrees_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_quality(spark, sf001).where("not base_failed").join(labels, "doc_id").select("kept", "quality").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    print(len(good), sum(good), len(bad), sum(bad))
    assert sum(good) / len(good) >= 0.98
    assert sum(bad) / len(bad) <= 0.2
