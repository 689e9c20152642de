import random

from mercato.llm.mixing import draw, mixed_documents, rake
from tests.llm.frames import documents


def test_raking_meets_all_margins(spark):
    rng = random.Random(4)
    cells = [(s, a, rng.randint(500, 5000)) for s in ("x", "y", None) for a in ("en", "fr")]
    total = sum(c[2] for c in cells)
    want = {"source": {"x": 0.5, "y": 0.2, None: 0.3}, "lang": {"en": 0.6, "fr": 0.4}}
    shares = {m: spark.createDataFrame(list(v.items()), "value string, share double") for m, v in want.items()}
    raked = rake(spark.createDataFrame(cells, "source string, lang string, tokens long"), shares, keep=0.2).collect()
    for margin, parts in want.items():
        for value, share in parts.items():
            drawn = sum(r.tokens * r.probability for r in raked if r[margin] == value)
            assert abs(drawn / (0.2 * total) - share) < 0.01


def test_draw_repeats_and_takes_odd_rows(spark):
    texts = [f"word {i} a b c" for i in range(300)] + [None, "", "same", "same"]
    docs = documents(spark, texts, doc_id=[*range(302), 7, 7], source=[None, "a", "b", "b"] * 76).selectExpr(
        "*", "'x' as topic", "1 as tokens", "2 as probability")
    first, second = (sorted(draw(docs).selectExpr("row.doc_id", "row.text", "selected").collect(), key=str) for _ in "ab")
    assert first == second and len(first) == len(texts)
    assert len({r.selected for r in first if r.text == "same"}) == 1
    assert 90 < sum(r.selected for r in first) < 210
    assert mixed_documents(docs).columns == docs.columns
    assert draw(docs.limit(0)).count() == 0
