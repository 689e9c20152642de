"""Passages that also stand in an earlier document, wherever in a line they start and end.

Every window of ``min_words`` words has an *anchor*, its smallest gram of a few
words.  Neighbouring windows mostly share theirs and form a segment, and equal
windows have equal anchors wherever they stand.  Later copies of a whole segment are
settled by the first one.  Single windows are only compared between first copies of
different segments with one anchor, as at the ends of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm import hashing
from mercato.llm.storage import stored
from mercato.llm.tasks import map_arrow

SPANS = "doc_id long, digest long, mark int, anchor long, content long, start int, stop int"
FILTER_BITS = 1 << 25  # of the bitmaps that pick rows by their marks
PART = 4096  # bytes of a bitmap that Spark builds


def word_segments(data: np.ndarray, sums: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Word starts and ends, then anchor, first and last window, and text number of each segment.

    ``sums`` are the running sums of the texts' bytes.
    """
    starts, ends, of_text = hashing.runs(~hashing.SPACE[data], offsets)
    gram = max(least // 6, 1)
    if len(starts) < least:
        return starts, ends, np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    smallest = hashing.hashes_between(sums, starts[:len(starts) - gram + 1], ends[gram - 1:])
    width, span = least - gram + 1, 1
    while span * 2 <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if span < width:
        smallest = np.minimum(smallest[:span - width], smallest[width - span:])
    new = np.ones(len(smallest), bool)
    new[1:] = smallest[1:] != smallest[:-1]
    new[of_text[:-1][of_text[:-1] < len(new)]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(of_text, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(smallest)) - 1, of_text[text + 1] - least)
    whole = last >= first
    return starts, ends, smallest[first[whole]], first[whole], last[whole], text[whole]


def _spans(least: int, wanted: np.ndarray | None = None, wanted_texts: np.ndarray | None = None):
    """Make the function that gives the segments of each text, or the single windows of those with wanted marks.

    A mark is a short hash of a document and the content of one of its segments.
    Texts without a wanted segment are told by their digest and left out early.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted_texts is not None:
                batch = batch.filter(pa.array(marked(wanted_texts, batch.column("digest").to_numpy())))
            for row, data, offsets in hashing.text_buffers(batch.column("text")):
                sums = hashing.running_sums(hashing.BYTE[data])
                starts, ends, anchor, first, last, text = word_segments(data, sums, offsets, least)
                start, stop = starts[first], ends[last + least - 1]
                content = hashing.hashes_between(sums, start, stop)
                documents = [batch.column(c).fill_null(0).to_numpy().view(np.uint64)[row + text] for c in ("doc_id", "digest")]
                mark = hashing.mix(content + documents[0] * hashing.MULTIPLY[0] + documents[1]).view(np.int64) & (FILTER_BITS - 1)
                if wanted is not None:
                    some = np.flatnonzero(marked(wanted, mark))
                    count = (last - first + 1)[some]
                    first = np.repeat(first[some] - np.cumsum(count) + count, count) + np.arange(count.sum())
                    anchor, text, mark = (np.repeat(part[some], count) for part in (anchor, text, mark))
                    start, stop = starts[first], ends[first + least - 1]
                    content = hashing.hashes_between(sums, start, stop)
                of = pa.array(row + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(of), batch.column("digest").take(of), pa.array(mark, pa.int32()),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(start - offsets[text], pa.int32()),
                     pa.array(stop - offsets[text], pa.int32())],
                    names=["doc_id", "digest", "mark", "anchor", "content", "start", "stop"])
    return spans


def bitmap(marks: DataFrame, column: str) -> np.ndarray:
    """A bit for each value, 4 MB however many there are; chance hits only cost work."""
    place, part = F.col(column).bitwiseAND(FILTER_BITS - 1), 8 * PART
    parts = marks.groupBy(F.floor(place / part).alias("part")).agg(F.bitmap_construct_agg(place % part).alias("bits"))
    bits = np.zeros((FILTER_BITS // part, PART), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bit of each value is set."""
    place = values & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def repeated(rows: DataFrame, column: str, least: int = 2) -> DataFrame:
    """The rows whose value in a column stands in ``least`` rows or more.

    The repeated values are the small side of the join, so the rows need no sorting.
    """
    often = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select(column)
    return rows.join(often.hint("shuffle_hash"), column)


def repeated_passages(texts: DataFrame, min_words: int = 50) -> DataFrame:
    """Byte spans covered by ``min_words`` words that also stand in an earlier document, with the same space between them.

    ``texts`` has doc_id, digest (a hash of the text) and text.  Returns doc_id,
    digest and ``spans``, an array of (start, stop), for documents with such
    spans only.  Earlier means a smaller doc_id.
    """
    segments = stored(map_arrow(texts, _spans(min_words), SPANS), "passage-segments")
    anchors = (
        segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") < F.col("high")).alias("differ")))
    # Most segments stand alone and are of no more use.
    segments = stored(segments.join(anchors.hint("shuffle_hash"), "anchor"), "shared-segments")
    firsts = stored(
        segments.groupBy("anchor", "content")
        .agg(F.min(F.struct("doc_id", "digest", "mark")).alias("first"), F.count(F.lit(1)).alias("n"), F.first("differ").alias("differ")),
        "first-segments")
    place = F.struct("doc_id", "digest")
    copies = segments.join(firsts.where("n > 1").select("anchor", "content", "first"), ["anchor", "content"]).where(
        place > F.struct("first.doc_id", "first.digest")).select("doc_id", "digest", "start", "stop")
    differ = firsts.where("differ").select("first.mark", "first.digest")
    windows = map_arrow(texts, _spans(min_words, bitmap(differ, "mark"), bitmap(differ, "digest")), SPANS)
    windows = stored(windows.select("doc_id", "digest", "content", "start", "stop"), "passage-windows")
    windows = stored(repeated(windows, "content"), "repeated-windows")
    earliest = windows.groupBy("content").agg(F.min(place).alias("earliest"))
    later = windows.join(earliest, "content").where(place > F.col("earliest")).select("doc_id", "digest", "start", "stop")
    return copies.union(later).groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
