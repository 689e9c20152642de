"""Document quality by weak supervision.

Simple rules each vote that a document is good (1), bad (0), or abstain (null).
Expectation-maximisation over the vote patterns estimates how reliable each
rule is without labels, and every document gets the posterior probability that
it is good.  No single rule rejects a document that the others trust.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A word's end as prose has it: a letter or digit with at most one mark after it.
PLAIN_END = r"[\p{L}\p{N}][^\p{L}\p{N}\x20\x09-\x0D]?(?![^\x20\x09-\x0D])"
LONG_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among the given ones."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Number of words inside a three-word window that occurs at least twice in the list.

    Windows are compared by a 64-bit hash.  Only documents with a repeated
    window pay for sorting them.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1, F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(ordered, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))
        places = F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.size(F.array_distinct(places))

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """Counts that the rules vote on, as one struct; a null text counts as empty."""
    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        repeated_words(words).cast("long").alias("n_repeat_words"))

    def of_text(t: Column) -> Column:
        words = bind(F.filter(F.split(t, SPACE), lambda w: w != ""), of_words)
        lines = bind(F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                     lambda x: F.size(x) - F.size(F.array_distinct(x)))
        return bind(words, lambda w: F.struct(
            w["n_words"].alias("n_words"),
            F.length(F.translate(t, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            count_of(t, SYMBOLS).cast("long").alias("n_symbols"),
            lines.cast("long").alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            count_of(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
            count_of(t, SYMBOLS + "!^_~=+{}[]\\").cast("long").alias("n_marks"),
            F.regexp_count(t, F.lit(PLAIN_END)).cast("long").alias("n_plain_ends"),
        ))

    return bind(F.coalesce(text, F.lit("")), of_text)


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``value`` is over ``bad``, good where it is under ``good``, else abstains."""

    name: str
    value: str
    good: float
    bad: float

    def vote(self, m: str) -> Column:
        value = F.expr(self.value.format(m=m))
        return F.when(value > self.bad, 0).when(value < self.good, 1)


#: Shares are per word or per character of the document's own text.
RULES = (
    Rule("symbols", "{m}.n_symbols / greatest({m}.word_chars, 1)", 0.01, 0.06),
    Rule("capitals", "{m}.n_capitals / greatest({m}.word_chars, 1)", 0.1, 0.4),
    Rule("repetition", "{m}.n_repeat_words / greatest({m}.n_words, 1)", 0.15, 0.4),
    Rule("marks", "{m}.n_marks / greatest({m}.word_chars, 1)", 0.01, 0.06),
    Rule("word_ends", "1 - {m}.n_plain_ends / greatest({m}.n_words, 1)", 0.05, 0.25),
    Rule("duplicate_lines", "{m}.n_dup_lines / greatest({m}.n_words, 1)", 0.002, 0.02),
    Rule("word_length", "abs({m}.word_chars / greatest({m}.n_words, 1) - 6)", 2, 5),
)


@dataclass(frozen=True)
class Model:
    """Share of good documents, and per rule how often it votes right on good and on bad ones."""

    prior: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def posterior(self, vote: Callable[[str], Column]) -> Column:
        """Probability that a document is good, given its votes."""
        score = F.lit(log(self.prior / (1 - self.prior)))
        for name, p in self.on_good.items():
            q = self.on_bad[name]
            score = score + F.when(vote(name) == 1, log(p / (1 - q))).when(vote(name) == 0, log((1 - p) / q)).otherwise(0)
        return 1 / (1 + F.exp(-score))


def fit(votes: DataFrame, names: list[str], rounds: int = 25, strength: float = 0.01) -> Model:
    """Estimate the model by expectation-maximisation over all rows of ``votes``.

    Rows are first counted by vote pattern, of which there are at most three to
    the power of the number of rules; each round is one aggregate over them and
    returns one row of sums.  ``strength`` weighs the starting guess (80% right)
    as that share of all rows, so a rule that never votes keeps it.  An empty
    table gives the starting guess.
    """
    patterns = stored(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("rows")), "vote-patterns")
    start = 0.8
    model = Model(start, dict.fromkeys(names, start), dict.fromkeys(names, start))
    for _ in range(rounds):
        good = F.col("good") * F.col("rows")
        bad = (1 - F.col("good")) * F.col("rows")
        sums = [F.sum("rows").alias("all"), F.sum(good).alias("good")]
        for i, name in enumerate(names):
            sums += [F.sum(F.when(F.col(name) == 1, good)).alias(f"right_good_{i}"),
                     F.sum(F.when(F.col(name).isNotNull(), good)).alias(f"voted_good_{i}"),
                     F.sum(F.when(F.col(name) == 0, bad)).alias(f"right_bad_{i}"),
                     F.sum(F.when(F.col(name).isNotNull(), bad)).alias(f"voted_bad_{i}")]
        found = patterns.withColumn("good", model.posterior(F.col)).agg(*sums).first()
        if not found["all"]:
            break
        guess = strength * found["all"]

        def rate(right: float | None, of: float | None, guess: float = guess) -> float:
            return min(max(((right or 0) + start * guess) / ((of or 0) + guess), 0.02), 0.98)

        new = Model(
            rate(found["good"], found["all"]),
            {n: rate(found[f"right_good_{i}"], found[f"voted_good_{i}"]) for i, n in enumerate(names)},
            {n: rate(found[f"right_bad_{i}"], found[f"voted_bad_{i}"]) for i, n in enumerate(names)},
        )
        moved = max(abs(a - b) for a, b in zip([new.prior, *new.on_good.values(), *new.on_bad.values()],
                                               [model.prior, *model.on_good.values(), *model.on_bad.values()]))
        model = new
        if moved < 1e-4:
            break
    return model


def judge(docs: DataFrame, keep: tuple[str, ...] = ("*",), threshold: float = 0.5,
          rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every row by its text: columns ``row`` (its columns in ``keep``), ``measures``, ``base_failed``, ``probability`` and ``kept``.

    A document fails the base test with fewer than 50 words, or when over half
    of its words lie in repeated three-word windows; any other is kept when its
    probability of being good reaches ``threshold``.  Null and empty texts have
    no words and fail.  Repeated rows are judged alike, and the input row is
    packed into one column, so its names cannot clash.
    """
    measured = stored(docs.select(F.struct(*keep).alias("row"), measures(F.col("text")).alias("measures")), "quality")
    names = [rule.name for rule in rules]
    passed = (F.col("measures.n_words") >= 50) & (
        100 * F.col("measures.n_repeat_words") <= 50 * F.col("measures.n_words"))
    votes = measured.where(passed).select(*[rule.vote("measures").alias(rule.name) for rule in rules])
    model = fit(votes, names)
    by_name = {rule.name: rule.vote("measures") for rule in rules}
    return measured.select(
        "row", "measures", (~passed).alias("base_failed"), model.posterior(by_name.__getitem__).alias("probability")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents worth keeping, with their columns as they came."""
    return judge(docs).where("kept").select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures, base test, probability of being good and verdict of every document."""
    judged = judge(spark.read.parquet(f"{source_dir}/documents.parquet"), keep=("doc_id",))
    return judged.select("row.doc_id", *[F.col(f"measures.{m}") for m in LONG_MEASURES], "base_failed", "kept",
                         "probability")
