"""Mixing sources to target weights by iterative proportional fitting.

Documents are summed into cells of (source, language, topic).  Raking scales
the cells' sampling probabilities, one margin after the other, until the
expected tokens of every source, language and topic meet their target shares.
Each document is then drawn with its cell's probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

MARGINS = ("source", "lang", "topic")
#: The first topic whose pattern a text contains; others are "general".
TOPICS = {"web": "://", "contact": "@", "legal": r"(?i)licen[sc]e|copyright|rights reserved"}


def topic_of(text: Column) -> Column:
    """Topic of a text by the patterns in ``TOPICS``."""
    topic = F
    for name, pattern in TOPICS.items():
        topic = topic.when(text.rlike(pattern), name)
    return topic.otherwise("general")


def token_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def tempered_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares (value, share) that follow tokens to a power: 1 keeps the corpus as it is, 0 levels it."""
    sums = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("weight"))
    total = sums.agg(F.sum("weight")).first()[0] or 1.0
    return sums.select("value", (F.col("weight") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float, rounds: int = 12) -> DataFrame:
    """Add ``probability`` to cells so that expected tokens meet the target share of every margin.

    ``cells`` has one row per combination of the margins with its ``tokens``;
    ``targets`` maps a margin to (value, share).  A value without a target gets
    its natural share.  The expected total is ``keep`` of all tokens.  No
    probability passes one: a value with too few tokens is taken whole, and the
    rounds spread the rest over the others.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for margin, shares in targets.items():
        own = Window.partitionBy(margin)
        shares = shares.select(F.col("value").alias("target_value"), F.col("share").alias("target_share"))
        cells = (
            cells.join(shares, F.col(margin).eqNullSafe(F.col("target_value")), "left")
            .withColumn(f"want_{margin}", keep * F.coalesce(F.col("target_share") * total, F.sum("tokens").over(own)))
            .drop("target_value", "target_share")
        )
    cells = cells.withColumn("weight", F.lit(float(keep)))
    for i in range(rounds):
        for margin in targets:
            now = F.sum(F.col("tokens") * F.least("weight", F.lit(1.0))).over(Window.partitionBy(margin))
            factor = F.when(now > 0, F.col(f"want_{margin}") / now).otherwise(1.0)
            cells = cells.withColumn("weight", F.least(F.col("weight") * factor, F.lit(1e6)))
        if i % 4 == 3 or i == rounds - 1:
            cells = stored(cells, "raked-cells")
    return cells.select(*targets, "tokens", F.least("weight", F.lit(1.0)).alias("probability"))


def draw(docs: DataFrame, columns: tuple[str, ...] = ("*",), keep: float = 0.5, power: float = 0.5, seed: int = 42) -> DataFrame:
    """Calibrated sampling of documents: ``row`` (its ``columns``), margins, tokens, ``probability`` and ``selected``.

    Needs columns doc_id, text, source and lang.  Source, language and topic
    shares follow the corpus to ``power``, which lifts the rare and tames the
    dominant.  The draw compares the probability with a hash of seed, id and
    text: it repeats from run to run, and repeated rows share their fate.  A null
    source or language is a value of its own; documents without words have no
    tokens and are drawn with the probability of their cell.
    """
    text = F.coalesce("text", F.lit(""))
    prepared = docs.select(F.struct(*columns).alias("row"), "source", "lang", topic_of(text).alias("topic"),
                           token_count(text).alias("tokens"),
                           (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11) / 2.0**53).alias("chance"))
    cells = stored(prepared.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    raked = rake(cells, {m: tempered_shares(cells, m, power) for m in MARGINS}, keep)
    keys = raked.select(*[F.col(m).alias(f"cell_{m}") for m in MARGINS], "probability")
    same_cell = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
    return prepared.join(keys, same_cell, "left").select(
        "row", *MARGINS, "tokens", "probability", (F.col("chance") < F.col("probability")).alias("selected"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The drawn documents, with their columns as they came."""
    return draw(docs).where("selected").select("row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling probability and draw of every document."""
    drawn = draw(spark.read.parquet(f"{source_dir}/documents.parquet"), columns=("doc_id",))
    return drawn.select("row.doc_id", *MARGINS, "tokens", "probability", "selected")
