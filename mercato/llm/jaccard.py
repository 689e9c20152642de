"""Exact similarity classes of documents by a parity-sketch join over word shingles.

Two sets with Jaccard similarity t or more differ in few shingles for their
size.  All shingles of a document are dealt to more blocks than can differ, and
the hashes in each block are XORed to a parity: equal sets of shingles give equal
parities, so a similar pair agrees on at least one block.  Documents are only
compared within bands of similar size.  A 512-bit parity sketch of the whole set,
whose Hamming distance never exceeds the number of differing shingles, and the
number of blocks in common discard most other pairs before the exact check.

Most parities occur once in the corpus.  They travel packed into byte strings, in
ranges of keys, and only those that several sets share become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import hashing
from mercato.llm.components import components, follow
from mercato.llm.storage import stored
from mercato.llm.tasks import map_arrow

SKETCHES = "doc_id long, set_id long, n_shingles int, least int, sketch array<long>"
PACKED = "bucket int, keys binary, sets binary"
MEMBERS = "key long, set_id long"
WORDS = 8  # of 64 bits each in a sketch
STILL_COMMON = "1 + least div 8"  # blocks that a similar pair shares without the most frequent ones
FILTER_BITS = 1 << 25  # of the bitmap that picks the texts to compare
KEY_BYTES = 5  # of a packed key, besides its bucket
PENDING = 1 << 20  # keys that are packed or searched at a time


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    data = hashing.LOWER[data]
    starts, ends, of_doc = hashing.runs(~hashing.SPACE[data], offsets)
    words = hashing.span_hashes(hashing.BYTE[data], starts, ends)
    whole = max(len(words) - width + 1, 0)
    grams = hashing.mix(sum((words[k:k + whole] * hashing.MULTIPLY[k] for k in range(width)), np.zeros(whole, np.uint64)))
    for a, b in zip(of_doc[:-1], of_doc[1:]):
        if b - a >= width:
            yield np.unique(grams[a:b - width + 1])
        else:
            yield hashing.span_hashes(words[a:b], np.array([0]), np.array([b - a])) if b > a else words[:0]


def _edge(band: int) -> int:
    return int(np.ceil(1.25**band))


def _band(size: int) -> int:
    """The band of a set: the last one whose lower edge it reaches."""
    band = 0
    while _edge(band + 1) <= size:
        band += 1
    return band


@lru_cache(maxsize=None)
def band_blocks(band: int, percent: int) -> tuple[int, int, int]:
    """Number of blocks in a band, how many of them a set leaves out, and how many a similar pair shares at least.

    In a band with sets of up to ``largest`` shingles, similar pairs differ in at
    most ``differ`` of them.  Blocks without shingles agree by chance, so each
    side leaves out its ``spare`` emptiest ones, about as many as the smallest
    set has empty.  With ``differ + least + 2 * spare`` blocks a similar pair
    still has ``least`` in common.  No blocks: only equal sets are similar.
    """
    differ = 2 * (_edge(band + 1) - 1) * (100 - percent) // (100 + percent)
    if not differ:
        return 0, 0, 1
    least, spare = 1 + differ // 10, 0
    while spare < differ // 6:
        blocks = differ + least + 2 * spare
        empty = blocks * np.exp(-_edge(band) * percent / 100 / blocks)
        if spare >= empty + 3 * np.sqrt(empty):
            break
        spare += 1
    return differ + least + 2 * spare, spare, least


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Block parities of a set in its size band, and in higher ones where a similar set may be."""
    n = len(shingles)
    found = []
    total = np.zeros(n + 1, np.uint64)
    np.bitwise_xor.accumulate(hashing.mix(shingles), out=total[1:])
    band = first = _band(n)
    while band == first or 100 * n >= percent * _edge(band):
        blocks, spare, _ = band_blocks(band, percent)
        if blocks:
            block = (shingles >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            bounds = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
            used = np.argsort(np.diff(bounds), kind="stable")[spare:]
            parity = total[bounds[used + 1]] ^ total[bounds[used]]
            place = (np.uint64(band) << np.uint64(32)) + used.astype(np.uint64)
            found.append(hashing.mix(parity * hashing.MULTIPLY[0] + place * hashing.MULTIPLY[1]))
        band += 1
    return np.concatenate(found) if found else shingles[:0]


def _packed_keys(width: int, percent: int, bits: int):
    """Make the function that packs the block keys of a batch of texts into ``2**bits`` buckets."""
    def pack(keys: list[np.ndarray], sets: list[int]) -> pa.RecordBatch:
        owner = np.repeat(np.array(sets, np.int64), [len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        keys, owner = keys[order], owner[order]
        bucket = (keys >> np.uint64(64 - bits)).astype(np.int32)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        low = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        ends = np.append(starts[1:], len(keys))
        return pa.RecordBatch.from_arrays([
            pa.array(bucket[starts]), pa.array([low[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            pa.array([owner[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], names=["bucket", "keys", "sets"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, waiting = {}, 0
        for batch in batches:
            for _, data, offsets in hashing.text_buffers(batch.column("text")):
                for shingles in shingle_sets(data, offsets, width):
                    owner = set_id(shingles)
                    if len(shingles) and owner not in keys:
                        keys[owner] = block_keys(shingles, percent)
                        waiting += len(keys[owner])
                if waiting >= PENDING:
                    yield pack(list(keys.values()), list(keys))
                    keys, waiting = {}, 0
        if waiting:
            yield pack(list(keys.values()), list(keys))
    return packed


def repeated_keys(keys: np.ndarray, sets: np.ndarray, told: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a key that several sets share and are not told yet; and the entry to keep of each key."""
    order = np.lexsort((sets, ~told, keys))
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    low, high = np.minimum.reduceat(sets[order], starts), np.maximum.reduceat(sets[order], starts)
    shared = (low < high) | told[order][starts]
    new = np.repeat(shared, np.diff(np.append(starts, len(keys)))) & ~told[order]
    told[order[starts]] = shared
    return order[new], order[starts]


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack buckets that arrive in order and give the sets of each key that several sets share.

    One entry of each key is held until its bucket ends, however many sets share it.
    """
    def search(bucket, held, waiting):
        raw = np.zeros((sum(len(s) for _, s in waiting) // 8, 8), np.uint8)
        raw[:, :KEY_BYTES] = np.frombuffer(b"".join(k for k, _ in waiting), np.uint8).reshape(-1, KEY_BYTES)
        keys = np.concatenate([held[0], raw.view(np.int64).ravel() | np.int64(bucket << 8 * KEY_BYTES)])
        sets = np.concatenate([held[1], np.frombuffer(b"".join(s for _, s in waiting), np.int64)])
        told = np.concatenate([held[2], np.zeros(len(raw), bool)])
        new, kept = repeated_keys(keys, sets, told)
        found = pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(sets[new])], names=["key", "set_id"])
        return found, (keys[kept], sets[kept], told[kept])

    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    current, held, waiting, size = None, nothing, [], 0
    for batch in batches:
        for bucket, keys, sets in zip(*(c.to_pylist() for c in batch.columns)):
            if waiting and (bucket != current or size >= max(PENDING, len(held[0]))):
                found, held = search(current, held, waiting)
                waiting, size = [], 0
                yield found
            if bucket != current:
                current, held = bucket, nothing
            waiting.append((keys, sets))
            size += len(sets) // 8
    if waiting:
        yield search(current, held, waiting)[0]


def _sketches(width: int, percent: int):
    """Make the function that sketches the texts of a batch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes, least, bits = [], [], [], []
            for _, data, offsets in hashing.text_buffers(batch.column("text")):
                for shingles in shingle_sets(data, offsets, width):
                    sets.append(set_id(shingles))
                    sizes.append(len(shingles))
                    least.append(band_blocks(_band(len(shingles)), percent)[2])
                    odd = np.bincount((shingles & np.uint64(64 * WORDS - 1)).astype(np.int64), minlength=64 * WORDS) & 1
                    bits.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sets, pa.int64()), pa.array(sizes, pa.int32()),
                pa.array(least, pa.int32()), pa.array(bits, pa.list_(pa.int64()))],
                names=["doc_id", "set_id", "n_shingles", "least", "sketch"])
    return sketch


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit identity of a set of shingles."""
    return int(np.sum(hashing.mix(shingles ^ hashing.MULTIPLY[2]), dtype=np.uint64).view(np.int64))


def _sets(width: int):
    """Make the function that gives the shingles of the texts of a batch."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in hashing.text_buffers(batch.column("text"), 4 << 20):
                found = [s for s in shingle_sets(data, offsets, width) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id(s) for s in found], pa.int64()),
                     pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], names=["set_id", "shingles"])
    return sets


def _may_match(percent: int) -> Column:
    """Whether sizes and sketches of sides ``x`` and ``y`` allow the similarity."""
    distance = reduce(Column.__add__, [F.bit_count(F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i))))
                                       for i in range(WORDS)])
    return distance * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)


def _rarest(members: DataFrame) -> DataFrame:
    """The members (key, set_id, holders, least) without the most widely held keys of each set.

    Frequent phrases fill blocks of many unrelated texts.  A similar pair shares
    ``least`` keys or more, so a set with fewer has no partner.  Both sides rank
    their keys in one order, and each leaves out all but ``STILL_COMMON`` of ``least``
    keys from the frequent end, so at least that many that a similar pair shares are left.
    """
    keys = Window.partitionBy("set_id")
    return (
        members.withColumn("place", F.row_number().over(keys.orderBy(F.desc("holders"), "key")))
        .withColumn("keys", F.count(F.lit(1)).over(keys))
        .where(f"keys >= least and place > least - ({STILL_COMMON})")
        .drop("place", "keys", "holders")
    )


def _verified(pairs: DataFrame, docs: DataFrame, facts: DataFrame, width: int, percent: int, *columns: str) -> DataFrame:
    """The named columns of the pairs (a, b) whose sets are similar enough; only their texts are read again."""
    ends = pairs.withColumn("set_id", F.explode(F.array("a", "b")))
    ids = facts.join(ends, "set_id", "left_semi").select(F.col("doc_id").alias("wanted"))
    sets = map_arrow(_with_ids(docs, ids).select("text"), _sets(width), "set_id long, shingles array<long>")
    one, other = [F.first(F.when(F.col("set_id") == F.col(side), F.col("shingles")), ignorenulls=True) for side in "ab"]
    both = ends.join(sets, "set_id").groupBy(*pairs.columns).agg(one.alias("one"), other.alias("other"))
    common = F.size(F.array_intersect("one", "other"))
    return both.where(100 * common >= percent * (F.size("one") + F.size("other") - common)).select(*columns)


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (one column, wanted), and few others, without a shuffle of texts.

    A bitmap of hashed ids, 4 MB at most whatever the number of ids, goes to all
    tasks and drops most other rows.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    bitmap = ids.select(place("wanted").alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bit = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(bitmap), F.bitmap_bucket_number(place("doc_id")) == F.col("bucket")).where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns)


def similar_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Put documents into classes linked by a Jaccard similarity of ``percent`` / 100 or more.

    Takes ``doc_id`` and ``text``; returns doc_id, ``n_shingles`` and
    ``component_id``, the smallest doc_id that links lead to.  Words are split at
    ASCII white space with A-Z lower-cased.  Null and empty texts have no
    shingles and link with nothing.  Repeated rows each get their row back.

    Equal sets count as one from the start.  The set that shares most blocks
    leads each block.  Every set is first compared with the leader it has most
    blocks in common with, which joins groups of near copies without pairing them
    all; only pairs that are still in different classes are then compared with
    each other, found by the rarest blocks they share, so no link is lost.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(map_arrow(docs, _sketches(width, percent), SKETCHES), "parity-sketches")
    shingles = sketches.agg(F.sum("n_shingles")).first()[0] or 0
    bits = min(max(shingles.bit_length() - 18, 8), 20)
    packed = map_arrow(docs.select("text"), _packed_keys(width, percent, bits), PACKED)
    members = stored(
        map_arrow(packed.repartition("bucket").sortWithinPartitions("bucket"), _members, MEMBERS).distinct(), "block-members")

    weight = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("shares"))
    leaders = members.join(weight, "set_id").groupBy("key").agg(F.max(F.struct("shares", "set_id")).alias("leader"))
    facts = stored(
        sketches.join(weight, "set_id", "left_semi").groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("least").alias("least"),
            F.first("sketch").alias("sketch")),
        "set-facts")
    sides = [facts.select(F.col("set_id").alias(a), F.struct("n", "least", "sketch").alias(x)) for a, x in (("a", "x"), ("b", "y"))]
    to_leader = (
        members.join(leaders, "key").select(F.col("set_id").alias("a"), F.col("leader.shares"), F.col("leader.set_id").alias("b"))
        .where("a <> b").groupBy("a", "b", "shares").agg(F.count(F.lit(1)).alias("common"))
        .join(sides[0], "a").join(sides[1], "b").where(_may_match(percent)).where("common >= x.least")
    )
    nearest = stored(to_leader.groupBy("a").agg(F.max(F.struct("common", "shares", "b")).alias("best"))
                     .select("a", "best.b"), "leader-pairs")

    roots = components(stored(_verified(nearest, docs, facts, width, percent, "a", "b"), "leader-links"))

    placed = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    mixed = placed.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("holders")).where("low < high")
    open_members = stored(
        _rarest(placed.join(mixed.select("key", "holders"), "key").join(facts.drop("doc_id"), "set_id")), "open-members")
    x, y = [open_members.select("key", F.col("set_id").alias(a), F.col("root").alias(f"root_{a}"),
                                F.struct("n", "least", "sketch").alias(side)) for a, side in (("a", "x"), ("b", "y"))]
    across = stored(
        x.join(y, "key").where("root_a < root_b").where(_may_match(percent))
        .groupBy("a", "b", "root_a", "root_b")
        .agg(F.count(F.lit(1)).alias("common"), F.first(F.greatest("x.least", "y.least")).alias("least"))
        .where(f"common >= {STILL_COMMON}").drop("common", "least"), "pairs-across")
    more = _verified(across, docs, facts, width, percent, "root_a", "root_b").toDF("a", "b").distinct()
    merged = components(stored(more, "more-links"))
    roots = follow(roots, merged).unionByName(merged.join(roots, "node", "left_anti")).withColumnRenamed("node", "set_id")

    grouped = (
        sketches.select("doc_id", "n_shingles", "set_id").join(roots, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    smallest = stored(grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest")), "class-ids")
    return grouped.join(smallest, "root", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: the smallest doc_id of each class stays, once, with its columns.

    A row is known by its id and text together, so a null id or one that several
    texts share does no harm.  A null id only stays if its class has no other.
    """
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    classes = similar_classes(docs.select(F.col("row_key").alias("doc_id"), "text"), width, percent).select(
        F.col("doc_id").alias("row_key"), "component_id").distinct()
    rows = docs.groupBy("row_key").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key", "n"))
    kept = stored(classes.join(rows, "row_key").groupBy("component_id").agg(first.alias("first")).select(
        "first.row_key", "first.n"), "kept-rows")
    single = docs.join(kept.where("n = 1"), "row_key", "left_semi")
    repeated = docs.join(kept.where("n > 1"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.union(repeated).drop("row_key")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return similar_classes(docs, width=3, percent=90)
