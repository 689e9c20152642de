"""URL allow and block rules matched by a sort-merge range join.

A host is turned into a key of its labels in reverse order, each followed by a
dot (``www.example.com`` becomes ``com.example.www.``).  All subdomains of a
rule's host then share the rule's key as a prefix, so every rule is an interval
of keys, and two intervals are either nested or apart.  One sorted sweep over
rules and hosts keeps the stack of rules whose interval is still open.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (host, path, verdict): the longest rule that fits a URL decides.
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The text from the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _slice_of(key: Column, splitters: Sequence[str]) -> Column:
    """How many splitters are at or before the key."""
    if not splitters:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, splitters)), lambda s: s <= key))


def active_rules(hosts: DataFrame, rules: DataFrame, slices: int = 64) -> DataFrame:
    """Give every distinct ``host`` the stack of rules whose host equals it or is a parent domain.

    ``rules`` has host, path and verdict.  Keys are cut into ``slices`` ranges at
    splitters drawn evenly from the distinct hosts; a rule is copied to each
    range that its interval meets.  Within a range the sweep is a running window
    in key order: each rule brings its own stack (itself and the rules around
    it), and a host takes the stack of the last rule before it, without the
    rules whose interval has ended.
    """
    hosts = hosts.select("host").distinct().withColumn("key", host_key(F.col("host")))
    sample = hosts.orderBy(F.xxhash64("host"), "host").select("key").limit(slices - 1)
    splitters = sorted({row.key for row in sample.collect()})

    by_host = (
        rules.groupBy("host")
        .agg(F.array_sort(F.collect_set(F.struct("path", "verdict"))).alias("paths"))
        .withColumn("key", host_key(F.col("host")))
    )
    around = by_host.select(
        F.col("key").alias("inner_key"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size(F.split("host", r"\."))),
                              lambda n: F.concat(F.array_join(F.slice(F.split("key", r"\."), F.lit(1), n), "."),
                                                 F.lit(".")))).alias("key"),
    )
    stacks = (
        around.join(by_host, "key")
        .groupBy("inner_key")
        .agg(F.array_sort(F.collect_list(F.struct("key", "host", "paths"))).alias("stack"))
    )
    # '/' follows '.' in code order, so "com.example/" ends the interval of "com.example.".
    end = F.concat(F.expr("left(inner_key, length(inner_key) - 1)"), F.lit("/"))
    starts = stacks.select(
        F.explode(F.sequence(_slice_of(F.col("inner_key"), splitters), _slice_of(end, splitters))).alias("slice"),
        F.col("inner_key").alias("key"),
        F.lit(0).alias("is_host"),
        F.lit(None).cast("string").alias("host"),
        "stack",
    )
    points = hosts.select(
        _slice_of(F.col("key"), splitters).alias("slice"), "key", F.lit(1).alias("is_host"), "host",
        F.lit(None).cast(starts.schema["stack"].dataType).alias("stack"),
    )
    order = Window.partitionBy("slice").orderBy("key", "is_host").rowsBetween(Window.unboundedPreceding, 0)
    return (
        points.unionByName(starts)
        .withColumn("last_stack", F.last("stack", ignorenulls=True).over(order))
        .where("is_host = 1")
        .select("host", F.filter("last_stack", lambda r: F.col("key").startswith(r["key"])).alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", slices: int = 64) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with ``page_id`` and ``url``.

    Returns page_id, host, path, rule and verdict, one row per input row; other
    columns are left out.  The longest fitting rule decides, ``default`` where
    none fits.  A null URL or one without ``://`` has an empty host and path and
    fits no rule.  Of two equal rules with different verdicts, ``block`` wins.

    The sweep runs over distinct hosts, so a host with a third of all pages is
    one row there; the join back is a plain equi-join that adaptive execution can
    split.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    stacks = active_rules(urls, rules, slices)
    fitting = F.flatten(F.transform("stack", lambda r: F.transform(
        F.filter(r["paths"], lambda p: F.col("path").startswith(p["path"])),
        lambda p: F.struct(
            F.length(F.concat(r["host"], p["path"])).alias("length"),
            F.concat(r["host"], p["path"]).alias("rule"),
            p["verdict"].alias("verdict"),
        ))))
    return (
        urls.join(stacks, "host", "left")
        .withColumn("best", F.array_max(fitting))
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A small rule list as a DataFrame of host, path and verdict."""
    rows = [spark.range(1).select(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
            for h, p, v in rules]
    return reduce(DataFrame.unionByName, rows)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the URL of every page by the default rules."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return judge_urls(pages, rule_table(spark, DEFAULT_RULES))
