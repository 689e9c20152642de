"""Removal of byte strings that occur earlier in the corpus, by sorting suffixes in range partitions.

A row per byte would be a hundred times the corpus, so suffixes are sorted only
where their text says so.  Every window of ``length`` bytes has an *anchor*, its
smallest gram.  Neighbouring windows mostly share theirs and form a segment, and
equal windows have equal anchors wherever they stand.  Segments are
range-partitioned by anchor and content at sampled splitters and sorted; within a
bucket each is compared with the one before, and those at a bucket's edge are
passed on.  Segments that are equal as a whole are settled there.  Those that
share an anchor but differ are compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import hashing
from mercato.llm.storage import stored
from mercato.llm.tasks import map_arrow

SEGMENTS = "doc long, digest long, anchor long, content long, first int, last int, twice boolean"
CANDIDATES = "doc long, digest long, anchor long, first int, last int, settled boolean"
SUFFIXES = "doc long, digest long, anchor long, first int, suffix binary"
RUNS = "doc long, digest long, first int, last int"
DOCUMENT = ["doc", "digest"]  # what tells documents apart: their id, never null, and a hash of their text
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def anchored_segments(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts whose windows share their smallest gram.

    Gives the anchor, first and last start, text number, and whether the anchor
    may stand there twice, so that a window may repeat within its own run.
    """
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, bool))
    starts = np.arange(n - gram + 1)
    grams = smallest = hashing.span_hashes(hashing.BYTE[data], starts, starts + gram)
    width, span = length - gram + 1, 1
    while span * 2 <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if span < width:
        smallest = np.minimum(smallest[:span - width], smallest[width - span:])
    first = np.ones(len(smallest), bool)
    first[1:] = smallest[1:] != smallest[:-1]
    first[offsets[:-1][offsets[:-1] < len(first)]] = True
    first = np.flatnonzero(first)
    twice = np.zeros(len(first), bool)
    leaving = np.flatnonzero((grams[:len(smallest) - 1] == smallest[:-1]) & (smallest[1:] == smallest[:-1]))
    twice[np.searchsorted(first, leaving, "right") - 1] = True
    text = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(smallest)) - 1, offsets[text + 1] - length)
    whole = last >= first
    return smallest[first[whole]], first[whole], last[whole], text[whole], twice[whole]


def _segments(length: int, gram: int):
    """Make the function that gives the segments of each text."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in hashing.text_buffers(batch.column("text")):
                anchor, first, last, text, twice = anchored_segments(data, offsets, length, gram)
                content = hashing.span_hashes(hashing.BYTE[data], first, last + length)
                start = offsets[text]
                yield pa.RecordBatch.from_arrays([
                    *batch.select(DOCUMENT).take(pa.array(row + text)).columns, pa.array(anchor.view(np.int64)),
                    pa.array(content.view(np.int64)), pa.array(first - start, pa.int32()),
                    pa.array(last - start, pa.int32()), pa.array(twice)],
                    names=[*DOCUMENT, "anchor", "content", "first", "last", "twice"])
    return segments


def new_place(rows: pa.RecordBatch | pa.Table, columns: list[str]) -> np.ndarray:
    """Which rows differ from the one before in any of the columns."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for column in columns:
        values = rows[column].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle sorted segments that equal the one before; pass on those whose anchor has other contents or stands twice.

    Anchors at the edge of a batch may go on in the next one, or in the next
    partition, so their segments are passed on as well.  A segment in the same
    place as the one before comes from a repeated row and is left out.
    """
    for batch in batches:
        if not len(batch):
            continue
        batch = batch.take(pa.array(np.flatnonzero(new_place(batch, [*DOCUMENT, "anchor", "first"]))))
        anchor, content = batch.column("anchor").to_numpy(), batch.column("content").to_numpy()
        new_anchor = np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new = new_anchor.copy()
        new[1:] |= content[1:] != content[:-1]
        group = np.cumsum(new_anchor) - 1
        contents = np.bincount(group, weights=new)
        contents[[0, -1]] = 2
        rows = np.flatnonzero(~new | (contents[group] > 1) | batch.column("twice").to_numpy(zero_copy_only=False))
        found = batch.select([*DOCUMENT, "anchor", "first", "last"]).take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(~new[rows])],
                                         names=[*DOCUMENT, "anchor", "first", "last", "settled"])


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts for the way through a shuffle; a null text counts as empty."""
    packer = zstandard.ZstdCompressor()
    for batch in batches:
        packed = [packer.compress((text or "").encode()) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", *DOCUMENT]).columns, pa.array(packed, pa.binary())],
                                         names=["doc_id", *DOCUMENT, "packed"])


def _suffixes(length: int):
    """Make the function that cuts out the text of each segment."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows, anchors, starts, texts = [], [], [], []
            for i, row in enumerate(batch.select(["packed", "runs"]).to_pylist()):
                text = unpacker.decompress(row["packed"])
                for run in row["runs"]:
                    rows.append(i)
                    anchors.append(run["anchor"])
                    starts.append(run["first"])
                    texts.append(text[run["first"]:run["last"] + length])
            yield pa.RecordBatch.from_arrays(
                [*batch.select(DOCUMENT).take(pa.array(rows, pa.int64())).columns, pa.array(anchors, pa.int64()),
                 pa.array(starts, pa.int32()), pa.array(texts, pa.binary())], names=[*DOCUMENT, "anchor", "first", "suffix"])
    return suffixes


def repeated_windows(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of windows that occur in an earlier one of the suffixes with the same anchor, which come in document order."""
    rows = rows.take(pa.array(np.flatnonzero(new_place(rows, [*DOCUMENT, "anchor", "first"]))))
    texts = rows["suffix"].to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    count = np.maximum(sizes - length + 1, 0)
    row = np.repeat(np.arange(len(texts)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(np.cumsum(sizes) - sizes, count) + within
    window = hashing.span_hashes(hashing.BYTE[data], start, start + length)
    anchor = rows["anchor"].to_numpy()[row]
    order = np.lexsort((np.arange(len(row)), window, anchor))
    again = np.zeros(len(row), bool)
    again[order[1:]] = (window[order[1:]] == window[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
    place = np.flatnonzero(again)
    breaks = np.flatnonzero((np.diff(place) > 1) | (np.diff(row[place]) > 0))
    first, last = place[np.append(0, breaks + 1)] if len(place) else place, place[np.append(breaks, -1)] if len(place) else place
    at = rows["first"].to_numpy()
    return pa.RecordBatch.from_arrays(
        [*[rows[c].combine_chunks().take(pa.array(row[first])) for c in DOCUMENT], pa.array(at[row[first]] + within[first], pa.int32()),
         pa.array(at[row[last]] + within[last], pa.int32())], names=[*DOCUMENT, "first", "last"])


def _windows(length: int):
    """Make the function that compares sorted suffixes anchor by anchor, holding back the last anchor of a batch."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            anchors = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if cut:
                yield repeated_windows(rows.slice(0, cut), length)
            held = rows.slice(cut)
        if held is not None and len(held):
            yield repeated_windows(held, length)
    return windows


def _cut(length: int):
    """Make the function that removes all found windows from each text, and all of a repeated row's."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = unpacker.decompress(row["packed"])
                kept, end, removed, spans = [], 0, 0, 0
                runs = sorted((r["first"], r["last"]) for r in row["runs"] or ())
                if row["again"] and len(text) >= length:
                    runs = [(0, len(text) - length)]
                for first, last in runs:
                    stop = min(last + length, len(text))
                    if first > end or not spans:
                        kept.append(text[end:first])
                        spans += 1
                        end = first
                    removed += max(stop - end, 0)
                    end = max(end, stop)
                kept.append(text[end:])
                rows.append((row["doc_id"], len(text), removed, spans, b"".join(kept)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [*[pa.int64()] * 4, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def _in_large_groups(suffixes: DataFrame, length: int) -> DataFrame:
    """Repeated windows of anchors with too many suffixes for one task: one row per window, first places by aggregate."""
    place = F.struct(*DOCUMENT, "start")
    windows = suffixes.select(
        *DOCUMENT, "first", "suffix", F.explode(F.sequence(F.lit(0), F.octet_length("suffix") - length)).alias("i")
    ).select(*DOCUMENT, (F.col("first") + F.col("i")).alias("start"),
             F.substring("suffix", F.col("i") + 1, F.lit(length)).alias("window"))
    earliest = stored(windows.groupBy("window").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "first-places")
    return windows.join(earliest, "window").where(place > F.col("earliest")).select(
        *DOCUMENT, F.col("start").alias("first"), F.col("start").alias("last"))


def without_earlier_strings(docs: DataFrame, length: int = 100, gram: int = 32, group: int = 20_000) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Takes doc_id and text; returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes.  Texts are UTF-8
    bytes, null counts as empty.  Earlier means a smaller doc_id, or the same
    document further up; overlaps count, and strings are judged on the input.
    Rows that share a doc_id come in the order of a hash of their text, a null id
    before all others.  Of equal rows one counts as the first, and the others lose
    all they have, unless that is shorter than ``length``.  Anchors with more than
    ``group`` different suffixes are compared by an aggregate over their windows,
    with the same result.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-2**63)).alias("doc"),
                       F.xxhash64(F.coalesce("text", F.lit("")), F.col("doc_id").isNull()).alias("digest"), "text")
    order = ["anchor", "content", *DOCUMENT, "first"]
    segments = map_arrow(docs, _segments(length, gram), SEGMENTS)
    candidates = stored(map_arrow(segments.repartitionByRange(*order).sortWithinPartitions(*order), compare_sorted,
                                  CANDIDATES), "suffix-candidates")
    packed = map_arrow(docs, pack, "doc_id long, doc long, digest long, packed binary")

    unsettled = candidates.where("not settled").groupBy(*DOCUMENT).agg(
        F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    suffixes = stored(map_arrow(packed.join(unsettled, DOCUMENT), _suffixes(length), SUFFIXES), "suffixes")
    large = stored(suffixes.groupBy("anchor").count().where(F.col("count") > group).select("anchor"), "large-anchors")
    sorted_suffixes = suffixes.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions(
        "anchor", *DOCUMENT, "first")
    compared = map_arrow(sorted_suffixes.select(*DOCUMENT, "anchor", "first", "suffix"), _windows(length), RUNS)
    rest = _in_large_groups(suffixes.join(large, "anchor", "left_semi"), length)

    runs = candidates.where("settled").select(*DOCUMENT, "first", "last").union(compared).union(rest)
    by_doc = runs.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    # Equal rows meet in this join, where they are numbered.
    copy = F.row_number().over(Window.partitionBy(*DOCUMENT).orderBy(*DOCUMENT))
    found = packed.join(by_doc, DOCUMENT, "left").select("doc_id", "packed", "runs", (copy > 1).alias("again"))
    return map_arrow(found, _cut(length), RESULT)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte counts and the digest of what is left of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_earlier_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
