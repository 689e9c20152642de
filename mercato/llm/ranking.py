"""Ranked search for the documents that best match given texts.

Documents are indexed in shards.  A shard is a grid of terms by documents whose filled
cells hold the impact of a term in a document, kept as a K2-treap: a quadtree that
stores, for each square with any impact, which of its four parts have some and the
largest one.  The terms of a searched text descend together through ranges of
documents, the most promising first; the largest impacts bound the score of a range,
so ranges that cannot reach the best scores found so far are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import hashing
from mercato.llm.storage import stored
from mercato.llm.tasks import map_arrow

SHARD = 1 << 20  # filled cells after which a task starts another shard
BLOCK = 200_000  # terms of the texts that are searched in one job
WIDTH = 256  # ranges opened at a time
COUNTS = "documents long, terms long"
INDEX = "doc_ids array<long>, terms array<long>, holders array<int>, n_nodes int, nodes binary"
FOUND = "item long, doc_id long, score long"
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
PARTS = np.array([bin(i).count("1") for i in range(16)], np.uint8)  # how many of four parts are filled


def terms_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the terms of each text, some texts at a time: first row, hashes, and the first term of each text.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z are lower-cased.
    """
    for row, data, offsets in hashing.text_buffers(column):
        starts, ends, first = hashing.runs(IN_TERM[data], offsets)
        yield row, hashing.span_hashes(hashing.BYTE[hashing.LOWER[data]], starts, ends).view(np.int64), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in hashing.text_buffers(batch.column("text")):
            sizes = np.diff(hashing.runs(IN_TERM[data], offsets)[2])
            yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(sizes)]), pa.array([sizes.sum()])],
                                             names=["documents", "terms"])


def treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> tuple[np.ndarray, np.ndarray]:
    """The K2-treap of filled cells in a square of side 2 ** ``height``.

    Returns the filled parts (as four bits) and the largest value of each square, root first.

    Squares of one size follow each other in the order of their parents, so the parts before a
    square tell where its own parts lie.  Single cells have no parts.
    """
    places = np.zeros(len(rows), np.int64)
    for bit in range(height):
        places |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
    order = np.argsort(places)
    places, values = places[order], values[order]
    levels = [(np.zeros(len(values), np.uint8), values)]
    for _ in range(height):
        above = places >> 2
        first = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
        filled = np.bitwise_or.reduceat(np.uint8(1) << (places & 3).astype(np.uint8), first)
        places, values = above[first], np.maximum.reduceat(values, first)
        levels.append((filled, values))
    return tuple(np.concatenate(part) for part in zip(*levels[::-1]))


def _height(terms: int, documents: int) -> int:
    return max(terms - 1, documents - 1).bit_length()


def _shard(ids: pa.Array, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> pa.RecordBatch:
    """One row of the index.  Documents go by id, so ties are found in that order; terms by how many documents hold them."""
    by_id = pa.compute.sort_indices(ids, null_placement="at_start")
    place = np.empty(len(ids), np.int64)
    place[by_id.to_numpy()] = np.arange(len(ids))
    terms, of, holders = np.unique(term, return_inverse=True, return_counts=True)
    often = np.argsort(-holders, kind="stable")
    row = np.empty(len(terms), np.int64)
    row[often] = np.arange(len(terms))
    filled, largest = treap(row[of], place[doc], impact, _height(len(terms), len(ids)))
    nodes = pa.compress(largest.astype("<i4").tobytes() + filled.tobytes(), "zstd", asbytes=True)
    return pa.RecordBatch.from_arrays(
        [pa.array([ids.take(by_id)], pa.list_(pa.int64())), pa.array([terms[often]], pa.list_(pa.int64())),
         pa.array([holders[often]], pa.list_(pa.int32())), pa.array([len(filled)], pa.int32()), pa.array([nodes], pa.binary())],
        names=["doc_ids", "terms", "holders", "n_nodes", "nodes"])


def _index(documents: int, terms: int):
    """Make the function that turns texts into shards, given how many documents and terms there are."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, cells = [], [], 0
        for batch in batches:
            for row, hashes, first in terms_of(batch.column("text")):
                sizes = np.diff(first)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((hashes, doc))
                doc, hashes = doc[order], hashes[order]
                new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[:len(doc)])
                times, doc = np.diff(np.append(new, len(doc))), doc[new]
                length = 100 - 25 + 25 * sizes * documents // max(terms, 1)
                impact = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
                parts.append((sum(map(len, ids)) + doc, hashes[new], impact.astype(np.int32)))
                ids.append(batch.column("doc_id").slice(row, len(sizes)))
                cells += len(new)
                if cells >= SHARD:
                    yield _shard(pa.concat_arrays(ids), *map(np.concatenate, zip(*parts)))
                    ids, parts, cells = [], [], 0
        if cells:
            yield _shard(pa.concat_arrays(ids), *map(np.concatenate, zip(*parts)))
    return index


def build_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The stored index of all ``docs`` (doc_id and text), and how many of them have terms."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = map_arrow(docs.select("text"), _count, COUNTS).agg(F.sum("documents"), F.sum("terms")).first()
    documents, terms = (int(n or 0) for n in total)
    return stored(map_arrow(docs, _index(documents, terms), INDEX), "search-index"), documents


class Best:
    """The best documents found so far for one text."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), []

    @property
    def least(self) -> int:
        """The score that another document has to reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: list) -> None:
        scores, ids = np.append(self.scores, scores), self.ids + ids
        kept = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i] is not None, ids[i] or 0))[:self.k]
        self.scores, self.ids = scores[kept], [ids[i] for i in kept]


def search_shard(filled: np.ndarray, largest: np.ndarray, parts_at: np.ndarray, height: int, rows: np.ndarray,
                 weights: np.ndarray, doc_ids: pa.Array, best: Best) -> None:
    """Add the documents of a shard to the ``best`` that match the terms in ``rows``, by ``weights``.

    ``parts_at`` is where the parts of each square begin.  A range of documents has a
    square for each term; a missing one is -1.
    """
    nodes = np.zeros((1, len(rows)), np.int64)
    bounds, starts, heights = np.array([largest[0] * weights.sum()]), np.zeros(1, np.int64), np.array([height])
    while len(bounds):
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] >= best.least]
        now, later = order[:WIDTH], order[WIDTH:]
        done = heights[now] == 0
        if done.any():
            some = now[done]
            best.add(bounds[some], doc_ids.take(pa.array(starts[some])).to_pylist())
        now = now[~done]
        bit = heights[now, None] - 1
        opened = []
        for side in (0, 1):
            part = (rows >> np.maximum(bit, 0) & 1) * 2 + side
            square = nodes[now]
            parts = filled[square]
            there = (square >= 0) & (parts >> part & 1 > 0)
            inner = np.where(there, parts_at[square] + PARTS[parts & (1 << part) - 1], -1)
            bound = np.where(there, largest[inner], 0) @ weights
            opened.append((inner, bound, starts[now] + (side << np.maximum(bit[:, 0], 0)), heights[now] - 1))
        nodes, bounds, starts, heights = (
            np.concatenate([old[later], *new]) for old, new in zip((nodes, bounds, starts, heights), zip(*opened)))


def _search(texts: list[tuple[int, np.ndarray, np.ndarray]], k: int):
    """Make the function that gives the ``k`` best documents of a task's shards for texts of (number, terms, weights)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in texts]
        for batch in batches:
            for shard in range(len(batch)):
                doc_ids, terms, _, count, nodes = (column[shard] for column in batch.columns)
                size = count.as_py()
                nodes = pa.decompress(nodes.as_buffer(), 5 * size, "zstd")
                largest, filled = np.frombuffer(nodes, "<i4", size).astype(np.int64), np.frombuffer(nodes, np.uint8, size, 4 * size)
                parts_at = 1 + np.cumsum(PARTS[filled], dtype=np.int64) - PARTS[filled]
                terms = terms.values.to_numpy()
                height = _height(len(terms), len(doc_ids.values))
                by_hash = np.argsort(terms)
                for found, (_, wanted, weights) in zip(best, texts):
                    at = by_hash[np.minimum(np.searchsorted(terms, wanted, sorter=by_hash), len(terms) - 1)]
                    here = terms[at] == wanted
                    if here.any():
                        search_shard(filled, largest, parts_at, height, at[here], weights[here], doc_ids.values, found)
        for found, (item, _, _) in zip(best, texts):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(found.ids), pa.int64()), pa.array(found.ids, pa.int64()), pa.array(found.scores)],
                names=["item", "doc_id", "score"])
    return search


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, hashes, first in terms_of(batch.column("text")):
            of = pa.array(row + np.repeat(np.arange(len(first) - 1), np.diff(first)))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(of), pa.array(hashes)], names=["item", "term"])


def _blocks(items: DataFrame, documents: int) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    """Items with their terms and weights, in lists of about ``BLOCK`` terms."""
    block, size = [], 0
    for row in items.toLocalIterator():
        weights = [t["n"] * floor(1000 * log((2 * documents + 2) / (2 * t["df"] + 1))) for t in row["terms"]]
        block.append((row["item"], np.array([t["term"] for t in row["terms"]]), np.array(weights)))
        size += len(row["terms"])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that best match each item: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  The score of a document sums, over the
    item's terms, a weight that falls with the number of documents holding the term, times an impact
    that grows with its share of the document.  Equal scores go by doc_id, and documents that share
    no term are left out.  Null texts have no terms.  Equal rows of ``items`` count once, and
    different texts under one item_id are one item with all their terms.

    Items are searched in blocks, so what every task is given does not grow with them.
    """
    index, documents = build_index(docs)
    texts = items.select("item_id", "text").distinct()
    numbered = stored(
        texts.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text"))
        .select("item_id", F.monotonically_increasing_id().alias("item"), "text"), "search-items")
    counted = stored(map_arrow(numbered.select("item", "text"), _item_terms, "item long, term long")
                     .groupBy("item", "term").agg(F.count(F.lit(1)).alias("n")), "item-terms")
    holders = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select("t.terms", "t.holders")
    holders = holders.join(counted.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
    holders = holders.groupBy(F.col("terms").alias("term")).agg(F.sum("holders").alias("df"))
    wanted = stored(counted.join(holders, "term").groupBy("item").agg(
        F.collect_list(F.struct("term", "n", "df")).alias("terms")), "item-weights")
    found = None
    for block in _blocks(wanted, documents):
        part = map_arrow(index, _search(block, k), FOUND)
        found = part if found is None else found.union(part)
    if found is None:
        found = numbered.sparkSession.createDataFrame([], FOUND)
    ranked = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", ranked).where(F.col("rank") <= k)
    return best.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def matching_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
