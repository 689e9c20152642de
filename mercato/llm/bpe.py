"""Byte-level BPE encoding and decoding.

A text is cut by a split pattern, and each piece is merged by pair rank: the
leftmost pair of the lowest rank first.  A segment tree over the byte positions
of a piece keeps the rank of the pair that starts at each live position, so the
next merge is at the root, and a merge updates only the merged position, the
swallowed one and the neighbour before them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tasks import map_arrow

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(2**62)
#: Longer pieces are merged one by one, shorter ones many at a time.
LONG_PIECE = 256


class BytePairs:
    """Encoder and decoder for one file of token ranks."""

    def __init__(self, ranks_text: bytes, pattern: str = PATTERN, remembered: int = 400_000):
        import regex

        self.find = regex.compile(pattern).findall
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_text.splitlines())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way to put a token together from two tokens.
        pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two tokens make, or ``NONE``."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NONE)

    def merge_many(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces of similar length, merged in step with one tree each.

        Tree values are rank and position in one number, so the smallest value
        is the leftmost pair of the lowest rank.
        """
        size = 1 << (max(map(len, pieces)) - 1).bit_length()
        n = len(pieces)
        length = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(size) < length[:, None]
        token = np.full((n, size + 1), -1, np.int64)
        token[:, :size][inside] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(inside, np.arange(1, size + 1), size)
        after[np.arange(n), length - 1] = size
        before = np.tile(np.arange(-1, size), (n, 1))
        tree = np.full((n, 2 * size), NONE, np.int64)
        leaves = tree[:, size:]
        has_next = inside.copy()
        has_next[np.arange(n), length - 1] = False
        row, at = np.nonzero(has_next)
        leaves[row, at] = self.leaf(token[row, at], token[row, at + 1], at)
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] < NONE)
        while len(live):
            best = tree[live, 1]
            at, rank = best & 0xFFFFFFFF, best >> 32
            gone = after[live, at]
            following = after[live, gone]
            token[live, at] = rank
            token[live, gone] = -1
            after[live, at] = following
            before[live, following] = at
            self.update(tree, size, live, gone, np.full(len(live), NONE))
            self.update(tree, size, live, at, self.leaf(rank, token[live, following], at))
            previous = before[live, at]
            some = previous >= 0
            rows, previous = live[some], previous[some]
            self.update(tree, size, rows, previous, self.leaf(token[rows, previous], rank[some], previous))
            live = live[tree[live, 1] < NONE]
        token = token[:, :size]
        kept = token >= 0
        return np.split(token[kept].astype(np.int32), np.cumsum(kept.sum(1))[:-1])

    def leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree values of pairs that start at the given positions."""
        rank = np.where(right >= 0, self.pair_rank(left, np.maximum(right, 0)), NONE)
        return np.where(rank < NONE, rank << 32 | at, NONE)

    @staticmethod
    def update(tree: np.ndarray, size: int, rows: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
        """Set one leaf in each row's tree and renew the nodes above it."""
        node = at + size
        tree[rows, node] = values
        while size > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            size >>= 1

    def merge_one(self, piece: bytes) -> np.ndarray:
        """Token ids of one long piece, by the same tree in plain lists."""
        n = len(piece)
        size = 1 << (n - 1).bit_length()
        pairs, none = self.pairs, int(NONE)
        token = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n))

        def leaf(i: int) -> int:
            j = after[i]
            rank = pairs.get(token[i] << 32 | token[j]) if j < n else None
            return none if rank is None else rank << 32 | i

        tree = [none] * size + [leaf(i) for i in range(n)] + [none] * (size - n)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(i: int, value: int) -> None:
            node = i + size
            tree[node] = value
            while node > 1:
                node >>= 1
                smaller = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == smaller:
                    break
                tree[node] = smaller

        while tree[1] < none:
            i, rank = tree[1] & 0xFFFFFFFF, tree[1] >> 32
            gone = after[i]
            token[i], token[gone] = rank, -1
            after[i] = after[gone]
            if after[gone] < n:
                before[after[gone]] = i
            update(gone, none)
            update(i, leaf(i))
            if before[i] >= 0:
                update(before[i], leaf(before[i]))
        return np.array([t for t in token if t >= 0], np.int32)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not remembered yet."""
        by_size: dict[int, list[str]] = {}
        for piece in pieces:
            by_size.setdefault((len(piece.encode()) - 1).bit_length(), []).append(piece)
        for bits, group in by_size.items():
            if 1 << bits > LONG_PIECE:
                for piece in group:
                    self.known[piece] = self.merge_one(piece.encode()).tobytes()
                continue
            step = max(1, (1 << 19) >> bits)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.known.update(zip(part, (ids.tobytes() for ids in self.merge_many([p.encode() for p in part]))))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null and empty texts have none."""
        if len(self.known) > self.remembered:
            self.known.clear()
        pieces = [self.find(text) if text else [] for text in texts]
        known = self.known
        self.learn({p for text in pieces for p in text if p not in known})
        return [np.frombuffer(b"".join(map(known.__getitem__, text)), np.int32) for text in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _pairs(ranks_text: bytes) -> BytePairs:
    return BytePairs(ranks_text)


def _chunks(texts: list[str | None], most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about so many characters."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= most:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def encode_texts(rows: DataFrame, ranks_text: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) after the given columns; null and empty texts have no ids."""
    schema = rows.drop("ids").selectExpr("*", "array(0) as ids").schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(ranks_text)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for a, b in _chunks(texts):
                ids = pairs.encode(texts[a:b])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, "ids"])

    return map_arrow(rows.drop("ids"), encode, schema)


def decode_ids(rows: DataFrame, ranks_text: bytes, ids: str = "ids") -> DataFrame:
    """Replace the column of token ids by ``decoded``, the bytes they stand for."""
    schema = rows.drop(ids, "decoded").selectExpr("*", "cast('' as binary) as decoded").schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(ranks_text)
        for batch in batches:
            column = batch.column(ids)
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            decoded = pa.array([pairs.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in schema.names[:-1]], decoded],
                                             names=schema.names)

    return map_arrow(rows.drop("decoded"), decode, schema)


def read_ranks(folder: str | None = None) -> bytes:
    """The file of token ranks in a folder, which defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def tokenized(docs: DataFrame, ranks_text: bytes | None = None) -> DataFrame:
    """The documents with their token ids and count; an earlier ``ids`` or ``n_tokens`` column is replaced."""
    return encode_texts(docs.drop("n_tokens"), ranks_text or read_ranks()).withColumn(
        "n_tokens", F.size("ids").cast("long"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode its ids again: token count and digests of ids and bytes."""
    ranks = read_ranks()
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
