"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) the ``root`` of its component, as (node, root).

    Each round puts the nodes in a new random order, joins every node to the one
    that comes first within two links of it, and contracts the graph.  A star
    shrinks to one node at once, other graphs by a constant factor at least.
    The root is a node of the component, the same for all its nodes.
    """
    links = links.select("a", "b").where("a <> b")
    steps = []
    while not steps or not links.isEmpty():
        def rank(name: str, seed: int = len(steps)) -> Column:
            return F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("id"))

        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min(rank("b")).alias("first")).select(
            F.col("a").alias("b"), F.least("first", rank("a")).alias("first"))
        steps.append(stored(
            both.join(near, "b").groupBy("a").agg(F.min("first").alias("first"))
            .select(F.col("a").alias("node"), F.col("first.id").alias("root")), "component-round"))
        ends = [steps[-1].select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab"]
        links = stored(
            links.join(ends[0], "a").join(ends[1], "b").where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(),
            "component-links")
    roots = steps[0]
    for step in steps[1:]:
        roots = follow(roots, step)
    return stored(roots, "component-roots")


def follow(roots: DataFrame, step: DataFrame) -> DataFrame:
    """Replace the roots of ``roots`` that are nodes of ``step`` by their roots there."""
    step = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
    return roots.join(step, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
