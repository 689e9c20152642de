import random
import re

from mercato.llm import jaccard
from mercato.llm.jaccard import one_of_each, similar_classes
from tests.llm.frames import documents


def expected(ids, texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return sorted((d, len(s), ids[find(i)]) for i, (d, s) in enumerate(zip(ids, sets)))


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_match_all_pairs(spark):
    rng = random.Random(11)
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two", "é É", "a b c", "a b c a b c"]
    for size in (12, 25, 150, 600):
        base = [f"w{rng.randrange(10**4)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randint(0, max(2, size // 15))) for _ in range(25)]
        texts += [" ".join(base[k:]) for k in range(4)]
    for width, percent in ((3, 90), (5, 80)):
        got = sorted(map(tuple, similar_classes(documents(spark, texts), width, percent).collect()))
        assert got == expected(range(len(texts)), texts, width, percent)


def test_whole_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id")
    rows = docs.select("doc_id", "text").collect()
    got = sorted(map(tuple, similar_classes(docs, 3, 90).collect()))
    assert got == expected([r.doc_id for r in rows], [r.text for r in rows], 3, 90)


def test_keeps_one_of_each_and_takes_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents(spark, [text, text + " end", "other", "", "", text], doc_id=[4, 2, 9, 5, 6, 4])
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == [2, 5, 6, 9]
    assert one_of_each(docs).columns == docs.columns
    assert similar_classes(docs.limit(0)).count() == 0


def test_one_of_each_with_null_and_repeated_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    docs = documents(spark, [texts[0], texts[1], texts[1], texts[2], texts[0], texts[3], texts[3]],
                     doc_id=[1, 2, 2, None, 2, None, 7])
    kept = [(r.doc_id, r.text) for r in one_of_each(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, texts[0]), (2, texts[1]), (None, texts[2]), (7, texts[3])]


def test_frequent_phrases_do_not_pair_unrelated_texts(spark, monkeypatch):
    rng = random.Random(5)
    phrases = [" ".join(f"common{i}x{k}" for k in range(5)) for i in range(40)]
    texts = []
    for i in range(300):
        own = [f"own{i}x{k}" for k in range(200)]
        for phrase in rng.sample(phrases, 30):
            own.insert(rng.randrange(len(own)), phrase)
        texts.append(" ".join(own))
    texts += [edited(rng, text.split(), 5) for text in texts[:20]]
    tables = {}

    def kept(frame, name, store=jaccard.stored):
        tables[name] = store(frame, name)
        return tables[name]

    monkeypatch.setattr(jaccard, "stored", kept)
    got = sorted(map(tuple, similar_classes(documents(spark, texts)).collect()))
    assert got == expected(range(len(texts)), texts, 5, 80)
    compared = tables["open-members"].groupBy("key").count().selectExpr("coalesce(sum(count * (count - 1) / 2), 0)")
    assert compared.first()[0] < 10 * len(texts)
