"""Secret scanning with an incremental ledger of scanned contents.

Every version of every path is addressed by the SHA-256 of its content.  The
ledger holds one row per content and rule version that was ever scanned, with
the spans found.  A run scans only pairs that the ledger lacks, appends them,
and joins the findings back to all paths that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.workspace import job_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``hint`` is a cheap test that every text with a match passes.

    ``secret_group`` and ``least`` drop matches whose group is shorter than that;
    dropped matches still use up their characters.
    """

    kind: str
    version: int
    hint: str
    pattern: str
    secret_group: int = 0
    least: int = 1


#: In the order in which spans that start together are listed.
RULES = (
    Rule("assign", 1, r"(?i)(?:passw|secret|token|key)",
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24}", r"[0-9a-f]{24,}"),
    Rule("pem", 1, r"-----BEGIN", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob string, kind string, version int, spans {SPAN}"


def match_sizes(text: Column, rule: Rule) -> Column:
    """For each leftmost non-overlapping match: the ``gap`` of text before it, its ``size``, and that of its ``secret``.

    In code points.  The text is split at the matches, so gaps and sizes add up to positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.secret_group)), F.length).alias("secret"),
    )
    return F.when(text.rlike(rule.hint), F.filter(parts, lambda part: part["size"].isNotNull()))


def find_spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Spans of every text (blob, text, known) by the rules that are not ``known`` yet: a ledger row for each.

    Running sums over the matches of a text give their positions, so the work
    grows with their number.  They stay in the partition of their blob.
    """
    scans = F.array(*[
        F.when(~F.array_contains("known", F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))),
               F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.lit(rank).alias("rank"),
                        F.lit(r.least).alias("least"), match_sizes(F.col("text"), r).alias("matches")))
        for rank, r in enumerate(rules)
    ])
    matches = texts.select("blob", F.explode(scans).alias("scan")).where("scan is not null").select(
        "blob", "scan.kind", "scan.version", "scan.rank", "scan.least",
        F.posexplode_outer("scan.matches").alias("place", "match"))
    so_far = Window.partitionBy("blob", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(so_far).cast("int")
    span = F.struct((F.col("end") - F.col("match.size")).alias("start"), "rank", "kind", "end")
    return matches.withColumn("end", end).groupBy("blob", "kind", "version").agg(
        F.sort_array(F.collect_list(F.when(F.col("match.secret") >= F.col("least"), span))).alias("spans"))


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row of ``versions`` (path, text): path and ``spans`` of all rules, by start.

    Scans each distinct content once and only for rule versions that the ledger
    at ``ledger_path`` lacks, then appends what it scanned there.  A null text
    counts as empty.  Repeated rows each get their row back; columns other than
    path and text are ignored.  A run that fails before its append leaves the
    ledger as it was; repeated ledger rows are equal and are read once.
    """
    spark = versions.sparkSession
    empty = spark.range(0).select(F.lit("").alias("blob"), F.lit("").alias("kind"), F.lit(0).alias("version"),
                                  F.array().cast(SPAN).alias("spans"))
    empty.write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    text = F.coalesce("text", F.lit(""))
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])

    contents = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    known = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("known"))
    unseen = contents.join(known, "blob", "left").withColumn("known", F.coalesce("known", F.array().cast(
        "array<struct<kind:string,version:int>>"))).where(F.size(F.array_except(current, "known")) > 0)
    find_spans(unseen, rules).write.mode("append").parquet(ledger_path)

    found = (
        spark.read.schema(LEDGER).parquet(ledger_path)
        .where((F.size("spans") > 0) & F.array_contains(current, F.struct("kind", "version")))
        .dropDuplicates(["blob", "kind", "version"])
        .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    )
    return (
        versions.select("path", F.sha2(text, 256).alias("blob"))
        .join(found, "blob", "left")
        .select("path", F.coalesce("spans", F.array().cast(SPAN)).alias("spans"))
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, the digest of the base spans, and all spans as text."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = scan_versions(documents.select(F.col("doc_id").alias("path"), "text"), job_dir(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        F.col("path").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
