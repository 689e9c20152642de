"""Deterministic WARC archives of web pages.

Records are range-sorted by page and written by the tasks that hold them, one
gzip member per record; a file is closed once its compressed size passes a
limit.  Tasks write under temporary names and report what they wrote.  Only files
in the reports of successful tasks get their final names, and the manifest is
written last, so a lost or repeated task leaves no trace in the archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.tasks import map_arrow
from mercato.workspace import job_dir

DATE = "2024-01-01T00:00:00Z"
PAGE = "<urn:page:{}>"
MANIFEST = "temporary string, name string, records long, bytes long, sha256 string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None,
           date: str = DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the page it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": PAGE.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": PAGE.format(refers_to),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _writer(folder: str, most: int):
    """Make the function that writes a task's records and reports its files."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        out, files = None, []
        for batch in batches:
            for row in batch.to_pylist():
                packer = zlib.compressobj(6, wbits=31)
                member = packer.compress(record(row["page_id"], row["url"], row["html"].encode(), row["size"],
                                                row["digest"], row["refers_to"])) + packer.flush()
                if out is None:
                    name = f"pages-{shard:05d}-{len(files):05d}.warc.gz"
                    files.append([f"{name}.{attempt}", name, 0, 0, hashlib.sha256()])
                    out = store.open_output_stream(f"{path}/temporary/{name}.{attempt}", compression=None)
                out.write(member)
                files[-1][2] += 1
                files[-1][3] += len(member)
                files[-1][4].update(member)
                if files[-1][3] >= most:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        columns = zip(*[(*f[:4], f[4].hexdigest()) for f in files]) if files else [[]] * 5
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                         names=["temporary", "name", "records", "bytes", "sha256"])
    return write


def _committer(folder: str):
    """Make the function that gives reported files their final names; doing so twice does no harm."""
    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                temporary, final = f"{path}/temporary/{row['temporary']}", f"{path}/{row['name']}"
                if store.get_file_info(temporary).type == fs.FileType.File:
                    store.move(temporary, final)
                if store.get_file_info(final).size != row["bytes"]:
                    raise OSError(f"{final} is not what its task wrote")
            yield batch
    return commit


def write_archive(pages: DataFrame, folder: str, most: int = 256 << 20) -> DataFrame:
    """Write page_id, url and html as WARC files into a new ``folder`` and return its manifest.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest
    page_id becomes the response and the others revisit it; shorter payloads are
    all responses.  A null html counts as empty, a null page_id never is the page
    that others revisit.  Equal input gives equal files.  ``folder`` is a
    URI or an absolute path that all executors reach.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("size"),
                         F.sha2(html, 256).alias("digest"))
    firsts = stored(
        sized.where("size >= 100").groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = (
        sized.join(firsts, "digest", "left").withColumn("refers_to", refers_to)
        .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).otherwise("").alias("html"),
                "size", "digest", "refers_to")
        .repartitionByRange("page_id", "digest").sortWithinPartitions("page_id", "digest", "url")
    )
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/temporary", recursive=True)
    written = stored(map_arrow(records, _writer(folder, most), MANIFEST), "warc-files")
    done = map_arrow(written.repartition("name"), _committer(folder), MANIFEST)
    done.drop("temporary").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def parse_records(stream: gzip.GzipFile) -> Iterator[tuple]:
    """The records of one archive file, with digests checked against the payloads."""
    while stream.readline().strip():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        http, _, payload = stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        page, first = (headers.get(k, "")[len("<urn:page:"):-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        kind = headers["WARC-Type"]
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of page {page} is damaged")
        size = int(http.rpartition(b"Content-Length: ")[2])
        yield int(page) if page else None, size, digest, kind, int(first) if first else None


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archive's committed files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as file, gzip.open(file) as stream:
                    found = list(parse_records(stream))
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*found), kinds)], names=names)

    files = spark.read.parquet(f"{folder}/manifest").select("name")
    return map_arrow(files.repartition("name"), read, RECORDS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and read the records back."""
    folder = job_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return read_archive(spark, folder)
