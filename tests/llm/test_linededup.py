import random

from mercato.llm import linededup
from mercato.llm.linededup import remove_repeats, without_repeats
from tests.llm.frames import documents


def expected(texts, least):
    """Every later line inside a repeated run of so many words, found by comparing all runs."""
    lines = [t.split("\n") if t is not None else [] for t in texts]
    seen, removed = set(), [set() for _ in texts]
    for d, of in enumerate(lines):
        for a in range(len(of)):
            for b in range(a + 1, len(of) + 1):
                if sum(len(x.split()) for x in of[a:b]) >= least:
                    run = tuple(of[a:b])
                    if run in seen:
                        removed[d] |= set(range(a, b))
                    seen.add(run)
    return [None if t is None else "\n".join(x for i, x in enumerate(of) if i not in r)
            for t, of, r in zip(texts, lines, removed)]


def test_removes_exactly_the_later_runs(spark):
    rng = random.Random(5)
    pool = ["a b c", "d e", "", "f", "g h i j", " ", "é k", "x " * 9]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 9))) for _ in range(80)]
    texts += [None, "", texts[3], "\n\n", "a b c\n" * 6]
    docs = documents(spark, texts).selectExpr("*", "1 as removed", "'x' as row", "2 as digest")
    got = {r.row.doc_id: r.text for r in remove_repeats(docs, 8).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, 8)


def test_common_passage_in_other_contexts(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [f"own {i}\n{passage}\nmore {i}" for i in range(300)] + [passage, "licence line"] * 2)
    kept = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert kept[0].text == f"own 0\n{passage}\nmore 0"
    assert kept[7].text == "own 7\nmore 7" and kept[7].n_chars == 12
    assert 300 not in kept and kept[301].text == kept[303].text == "licence line"


def test_passage_inside_lines(spark):
    passage = "é " + " ".join(f"word{i}" for i in range(30)) + ".\n" + " ".join(f"other{i}" for i in range(30))
    docs = documents(spark, [f"One start. {passage} one end.", f"Two\nbegins: {passage}, two ends.", passage.replace("word9", "x")])
    kept = [r.text for r in sorted(remove_repeats(docs).collect(), key=lambda r: r.row.doc_id)]
    assert kept[0] == f"One start. {passage} one end."
    assert kept[1] == "Two\nbegins: \nother29, two ends."
    assert kept[2] == passage.replace("word9", "x").split(" x ")[0] + " x "


def test_frequent_short_lines(spark):
    licence, rare = "Released under some open licence.", "A line of two documents only."
    docs = documents(spark, [f"{licence}\nYes.\nown text {i}\n{rare if i < 2 else i}\nHome\nAbout us\nAll our contacts"
                             for i in range(12)])
    kept = [r.text for r in sorted(remove_repeats(docs).collect(), key=lambda r: r.row.doc_id)]
    assert kept[0] == f"{licence}\nYes.\nown text 0\n{rare}\nHome\nAbout us\nAll our contacts"
    assert kept[1] == f"own text 1\n{rare}"
    few = remove_repeats(docs.where("doc_id < 9")).collect()
    assert all(r.n_removed == 0 for r in few)


def test_texts_are_cut_once(spark, capsys):
    docs = documents(spark, ["one two three four five", "one two three four five"])
    without_repeats(docs).explain()
    assert capsys.readouterr().out.count("[_cut(") == 1


def test_lines_are_hashed_once(spark, monkeypatch):
    passes, map_arrow = [], linededup.map_arrow
    monkeypatch.setattr(linededup, "map_arrow", lambda *parts: passes.append(parts) or map_arrow(*parts))
    text = "one two three four\nfive"
    assert sorted(r.n_removed for r in remove_repeats(documents(spark, [text, text]), 3).collect()) == [0, 2]
    assert len(passes) == 1


def test_repeated_rows_and_empty_table(spark):
    text = "one two three four\nfive"
    docs = documents(spark, [text, text, text], doc_id=[1, 1, None])
    assert sorted(r.n_removed for r in remove_repeats(docs, 3).collect()) == [0, 2, 2]
    assert remove_repeats(docs.limit(0)).count() == 0
