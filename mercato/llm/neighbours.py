"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives each vector a string of bits, one per random hyperplane, and
vectors with a long common prefix are likely near.  A query descends to its
longest prefix in every tree, then ascends in all trees together, one bit at a
time, until enough different vectors lie below those prefixes.  How many do is
counted on a sample, which is the whole table if that is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.tasks import map_arrow

FOUND = "query long, ids array<long>, score double"
LEVELS = "vector_id long, level int"
BLOCK = 4000  # vectors of one prefix that a task compares at a time
SAMPLE = 2000  # vectors on which candidates are counted
LEAST = 1000  # candidates of each query, however small their share; smaller tables are compared whole


def _hasher(trees: int, depth: int, size: int, seed: int):
    """Make the function that adds the bit string of each tree to vectors of one length."""
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).normal(size=(size, trees * depth)).astype(np.float32)
        weights = 1 << np.arange(depth - 1, -1, -1)
        for batch in batches:
            keys = (_matrix(batch.column("vector"), size) @ planes > 0).reshape(-1, trees, depth) @ weights
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * trees, pa.int32()),
                                              pa.array(keys.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "keys"])
    return add_keys


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _ascent(ids: np.ndarray, keys: np.ndarray, depth: int, k: int, share: float):
    """Make the function that finds the longest prefix at which each query has enough candidates among sampled vectors."""
    def ascent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("keys").flatten().to_numpy().reshape(-1, keys.shape[1])
            levels = []
            for query, key in zip(batch.column("vector_id").to_numpy(), own):
                # The bit length of the smallest difference is what the best tree does not share.
                shared = np.sort(depth - np.frexp((keys[ids != query] ^ key).min(1))[1])[::-1]
                enough = min(max(k, int(np.ceil(share * len(shared)))), len(shared))
                levels.append(shared[enough - 1] if enough else depth)
            yield pa.RecordBatch.from_arrays([batch.column("vector_id"), pa.array(levels, pa.int32())],
                                             names=["vector_id", "level"])
    return ascent


def _search(k: int, depth: int, size: int):
    """Make the function that finds the nearest vectors of one block for each of its queries."""
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(points) and len(queries):
            vectors = _matrix(points["vector"].combine_chunks(), size).astype(np.float64)
            wanted = _matrix(queries["wanted_vector"].combine_chunks(), size).astype(np.float64)
            keys, ids = points["key"].to_numpy(), points["ids"]
            for query, key, level, vector in zip(queries["wanted_vector_id"].to_pylist(), queries["wanted_key"].to_numpy(),
                                                 queries["wanted_level"].to_numpy(), wanted):
                near = np.flatnonzero((keys ^ key) >> (depth - level) == 0)
                scores = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
                if len(scores) > k:
                    # All that tie with the last one stay, so the smaller ids win later.
                    some = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
                    near, scores = near[some], scores[some]
                found[0].extend([query] * len(near))
                found[1].extend(ids.take(pa.array(near)).to_pylist())
                found[2].extend(scores.tolist())
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.list_(pa.int64())),
                         pa.array(found[2], pa.float64())], names=["query", "ids", "score"])
    return search


def usable(vector: Column) -> Column:
    """Whether a vector has no null or non-finite component and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(rows: DataFrame, queries: Column, k: int = 10, trees: int = 32, depth: int = 12, effort: float = 0.6,
            seed: int = 7) -> DataFrame:
    """The ``k`` nearest other rows of every query row, by Euclidean distance.

    ``rows`` has ``vec_id`` and ``embedding``; ``queries`` is a condition that
    marks the query rows.  Returns query_id, rank, vec_id and score, ties to the
    smaller vec_id.  ``effort`` sets how many different candidates the trees must
    offer together, as a share of all other distinct vectors; candidates are
    compared exactly.  There are always ``k`` of them, or all other vectors.  Vectors that are null, zero, not finite, or not of the most
    common length take no part.

    Equal vectors are searched once and stand for their ``k + 1`` smallest
    ids.  Vectors of one prefix are compared in blocks, so no task holds a whole group.
    """
    vectors = rows.select("vec_id", F.col("embedding").alias("vector"), queries.alias("is_query")).where(
        usable(F.col("embedding")))
    common = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    vectors = vectors.where(F.size("vector") == size).withColumn("vector_id", F.xxhash64("vector"))
    smallest = Window.partitionBy("vector_id").orderBy("vec_id")
    distinct = (
        vectors.select("vector_id", "vec_id").distinct().withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= k + 1).groupBy("vector_id").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .join(vectors.groupBy("vector_id").agg(F.first("vector").alias("vector"),
                                               F.max("is_query").alias("is_query")), "vector_id")
    )
    kinds = distinct.selectExpr("*", "array(0) as keys").schema
    hashed = stored(map_arrow(distinct, _hasher(trees, depth, size, seed), kinds), "hash-forest")
    total = hashed.count()

    sample = hashed.select("vector_id", "keys").orderBy("vector_id").limit(SAMPLE).toArrow().combine_chunks()
    ascent = _ascent(sample["vector_id"].to_numpy(), sample["keys"].combine_chunks().flatten().to_numpy().reshape(-1, trees),
                     depth, k, min(max(effort, LEAST / max(total, 1)), 1.0))
    reached = stored(map_arrow(hashed.where("is_query").select("vector_id", "keys"), ascent, LEVELS), "query-levels")
    top = reached.agg(F.min("level")).first()[0] or 0

    at_top = _prefix("key", F.lit(top), depth)
    asked = hashed.where("is_query").select("vector_id", "vector", F.posexplode("keys").alias("tree", "key"))
    buckets = (
        hashed.select(F.posexplode("keys").alias("tree", "key")).groupBy("tree", at_top).count()
        .select("tree", "prefix", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    points = (
        hashed.select("vector_id", "ids", "vector", F.posexplode("keys").alias("tree", "key")).withColumn("prefix", at_top)
        .join(buckets, ["tree", "prefix"]).withColumn("block", F.pmod("vector_id", "blocks").cast("int"))
        .select("tree", "prefix", "block", "key", "ids", "vector")
    )
    seekers = (
        asked.join(reached, "vector_id").withColumn("prefix", at_top).join(buckets, ["tree", "prefix"])
        .select(*[F.col(c).alias(c) for c in ("tree", "prefix")],
                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                *[F.col(c).alias(f"wanted_{c}") for c in ("key", "level", "vector_id", "vector")])
    )
    place = ["tree", "prefix", "block"]
    found = points.groupBy(*place).cogroup(seekers.groupBy(*place)).applyInArrow(_search(k + 1, depth, size), FOUND)
    best = found.select("query", F.explode("ids").alias("vec_id"), "score").distinct()
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id")))
    best = stored(best.where(F.col("rank") <= k + 1).drop("rank"), "nearest-of-vector")

    own = vectors.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector_id").alias("query")).distinct()
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        own.join(best, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def _prefix(key: str, level: Column, depth: int) -> Column:
    """The first ``level`` bits of a key."""
    return F.floor(F.col(key) / F.pow(F.lit(2), depth - level)).cast("int").alias("prefix")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
