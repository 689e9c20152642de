"""Removal of line runs that repeat across documents, by winnowing over line hashes.

A *window* is the shortest run of lines from a given line on that has at least
``min_words`` words.  Each window selects its smallest line hash as a
fingerprint.  Two texts that share a run of that many words share a window, and
so a fingerprint.  Only windows whose fingerprint occurs more than once are
compared as a whole; matches grow to both sides because the windows that end at
a line count as well as those that start there.  Passages that start or end
inside a line are found word by word and cut out of their lines.

Headers, footers and licence lines are shorter.  They are told from chance repeats
by the number of documents they stand in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import hashing
from mercato.llm.passages import bitmap, marked, repeated, repeated_passages
from mercato.llm.storage import stored
from mercato.llm.tasks import map_arrow, ship_package

WINDOWS = "short boolean, doc_id long, digest long, fingerprint long, content long, first int, last int"
CHANCE = 5  # words; a shorter repeated piece of a line may go on from a passage by chance
SOME = 200  # texts that are cut together
SMALLEST = np.int64(np.iinfo(np.int64).max)


def shortest_windows(sizes: np.ndarray, of_doc: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last lines of the shortest runs of size ``least`` that start at, or end at, each line.

    ``of_doc`` is where the lines of each document begin, and the end; runs do not leave their document.
    """
    total = np.concatenate([[0], np.cumsum(sizes)])
    last = np.searchsorted(total, total[:-1] + least) - 1
    first = np.searchsorted(total, total[1:] - least, "right") - 1
    lines = np.diff(of_doc)
    starts, ends = np.flatnonzero(last < np.repeat(of_doc[1:], lines)), np.flatnonzero(first >= np.repeat(of_doc[:-1], lines))
    pairs = np.unique(np.concatenate([starts * len(sizes) + last[starts], first[ends] * len(sizes) + ends]))
    return pairs // max(len(sizes), 1), pairs % max(len(sizes), 1)


def _windows(min_words: int, min_bytes: int):
    """Make the function that gives the windows of each text of a batch: those of so many words, and short ones of so many bytes."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in hashing.text_buffers(batch.column("text")):
                breaks = np.flatnonzero(data == 10)
                starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
                ends = np.sort(np.concatenate([breaks, offsets[1:]]))
                of_doc = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
                first_of_word, _, _ = hashing.runs(~hashing.SPACE[data], offsets)
                words = np.searchsorted(first_of_word, ends) - np.searchsorted(first_of_word, starts)
                lines = hashing.span_hashes(hashing.BYTE[data], starts, ends)
                ranks = np.append(np.where(words > 0, lines.view(np.int64), SMALLEST), SMALLEST)
                sums = hashing.running_sums(lines)
                for short, sizes, least in ((False, words, min_words), (True, np.where(words > 0, ends - starts, 0), min_bytes)):
                    first, last = shortest_windows(sizes, of_doc, least)
                    if not len(first):
                        continue
                    smallest = np.minimum.reduceat(ranks, np.stack([first, last + 1], 1).ravel())[::2]
                    content = hashing.hashes_between(sums, first, last + 1)
                    doc = np.searchsorted(of_doc, first, "right") - 1
                    of = pa.array(row + doc)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(first), short)), batch.column("doc_id").take(of), batch.column("digest").take(of),
                        pa.array(smallest), pa.array(content.view(np.int64)),
                        pa.array(first - of_doc[doc], pa.int32()), pa.array(last - of_doc[doc], pa.int32()),
                    ], names=["short", "doc_id", "digest", "fingerprint", "content", "first", "last"])
    return windows


def line_windows(texts: DataFrame, min_words: int = 50, min_bytes: int = 20) -> DataFrame:
    """The shortest line runs of ``min_words`` words and, marked ``short``, those of ``min_bytes`` bytes.

    ``texts`` has doc_id, digest (a hash of the text) and text.
    """
    return stored(map_arrow(texts, _windows(min_words, min_bytes), WINDOWS), "line-windows")


def repeated_lines(windows: DataFrame) -> DataFrame:
    """Line numbers (from 0) that lie in a run of enough words which also occurs earlier.

    ``windows`` comes from ``line_windows``.  Earlier means a smaller doc_id, or the
    same document further up.  Returns doc_id, digest and ``lines``, for documents
    with such lines only.  Work per hot passage is an aggregate and a join that
    adaptive execution can split; copies are never paired with each other, only
    with the first one.
    """
    windows = windows.where("not short").drop("short")
    candidates = stored(repeated(windows, "fingerprint").drop("fingerprint"), "line-candidates")
    again = stored(repeated(candidates, "content"), "repeated-line-windows")
    place = F.struct("doc_id", "digest", "first")
    first_places = again.groupBy("content").agg(F.min(place).alias("earliest"))
    return _line_numbers(again.join(first_places, "content").where(place > F.col("earliest")))


def frequent_lines(windows: DataFrame, min_documents: int = 10) -> DataFrame:
    """Line numbers of later copies of short runs that stand in ``min_documents`` documents or more.

    Takes and returns the same columns as ``repeated_lines``.  Short runs have a
    least number of bytes, so that a lone tiny line never counts.
    """
    windows = stored(repeated(windows.where("short"), "content", min_documents), "frequent-windows")
    place = F.struct("doc_id", "digest", "first")
    first_places = (
        windows.groupBy("content").agg(F.min(place).alias("earliest"), F.countDistinct(F.struct("doc_id", "digest")).alias("documents"))
        .where(F.col("documents") >= min_documents).drop("documents")
    )
    return _line_numbers(windows.join(first_places, "content").where(place > F.col("earliest")))


def _line_numbers(later: DataFrame) -> DataFrame:
    """All lines of the windows of each document."""
    return (
        later.groupBy("doc_id", "digest").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
        .select("doc_id", "digest",
                F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))).alias("lines"))
    )


def cut(text: str, lines: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[str, int]:
    """A text without the given lines and byte spans, and how many lines are gone.

    A line covered as a whole goes with its break.  Of other lines a covered piece
    of fewer than ``CHANCE`` words stays.
    """
    data, gone = text.encode(), set(lines.tolist())
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    apart = starts[1:] > reach[:-1]
    runs = list(zip(starts[np.append(True, apart)[:len(starts)]].tolist(), reach[np.append(apart, True)[:len(starts)]].tolist()))
    kept, at, run, removed = [], 0, 0, 0
    for i, line in enumerate(data.split(b"\n")):
        end, rest, begin = at + len(line), [], 0
        while run < len(runs) and runs[run][0] < end:
            first, last = max(runs[run][0] - at, 0), min(runs[run][1] - at, len(line))
            piece = line[first:last]
            if len(piece.split()) >= CHANCE or piece and piece.strip() == line.strip():
                rest.append(line[begin:first])
                begin = len(line) - len(line[last:].lstrip(b" "))
            if runs[run][1] > end:
                if not line.strip():
                    gone.add(i)
                break
            run += 1
        if i in gone or rest and not (b"".join(rest) + line[begin:]).strip():
            removed += 1
        else:
            kept.append(b"".join(rest) + line[begin:])
        at = end + 1
    return b"\n".join(kept).decode(), removed


def _is_marked(bits: np.ndarray):
    def is_marked(digests: pa.Array) -> pa.Array:
        return pa.array(marked(bits, digests.to_numpy()))
    return is_marked


def _cut(*columns: pa.Array) -> pa.Array:
    """Cut some texts at a time, so that few of them are Python objects at once."""
    return pa.concat_arrays([_cut_some(*[column.slice(at, SOME) for column in columns])
                             for at in range(0, max(len(columns[0]), 1), SOME)])


def _cut_some(texts: pa.Array, lines: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    found, counts = texts.to_pylist(), [0] * len(texts)
    for i in np.flatnonzero(lines.is_valid().to_numpy(zero_copy_only=False)):
        if found[i] is not None:
            found[i], counts[i] = cut(found[i], *[part[int(i)].values.to_numpy(zero_copy_only=False).astype(np.int64)
                                                  for part in (lines, starts, stops)])
    return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(counts, pa.int32())], names=["text", "n_removed"])


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete the later copies of repeated line runs, passages and frequent short lines.

    Returns ``row`` (the input row), the cleaned ``text``, ``n_lines`` and
    ``n_removed``, the lines of which nothing is left.  The first copy stays.  A
    null text stays null and has no lines; rows that repeat both id and text count
    as one document and lose the same parts.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("digest"))
    texts = keyed.select("row.doc_id", "digest", "row.text")
    windows = line_windows(texts, min_words)
    lines = repeated_lines(windows).union(frequent_lines(windows))
    parts = [lines.selectExpr("*", "cast(null as array<struct<start:int,stop:int>>) as spans"),
             repeated_passages(texts, min_words).selectExpr("doc_id", "digest", "cast(null as array<int>) as lines", "spans")]
    found = stored(
        parts[0].union(parts[1]).groupBy(F.col("doc_id").alias("found_id"), F.col("digest").alias("found_digest"))
        .agg(F.flatten(F.collect_list("lines")).alias("lines"), F.flatten(F.collect_list("spans")).alias("spans")),
        "repeats")
    # Only texts that may lose something are shuffled to meet what they lose.
    touched = F.arrow_udf(_is_marked(bitmap(found, "found_digest")), "boolean")("digest")
    keyed = keyed.withColumn("touched", touched)
    joined = keyed.where("touched").join(
        found.hint("shuffle_hash"), F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest")), "left")
    # Else a later filter on the result would cut every text a second time, in a second Python process per task.
    cut_once = F.arrow_udf(_cut, "text string, n_removed int").asNondeterministic()
    left = cut_once("row.text", "lines", "spans.start", "spans.stop")
    changed = joined.select("row", left.alias("left")).select("row", "left.text", F.coalesce("left.n_removed", F.lit(0)).alias("n_removed"))
    cleaned = changed.union(keyed.where("not touched").select("row", "row.text", F.lit(0)))
    breaks = F.octet_length("row.text") - F.octet_length(F.replace("row.text", F.lit("\n"), F.lit("")))
    return cleaned.select("row", "text", F.coalesce(breaks + 1, F.lit(0)).alias("n_lines"), "n_removed")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents with repeated runs deleted and their length updated; those that were nothing else are left out."""
    cleaned = remove_repeats(docs).where("n_removed = 0 or trim(text) <> ''")
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[columns.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its repeated line runs removed."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_lines", "n_removed", "text")
