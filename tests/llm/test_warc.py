import gzip
import hashlib
import os

from mercato.llm.warc import read_archive, write_archive

SCHEMA = "page_id long, url string, html string, digest string, size long, first long"


def expected(rows):
    found = []
    for page, html in rows:
        data = (html or "").encode()
        same = [p for p, h in rows if (h or "").encode() == data and p is not None]
        first = min(same) if len(data) >= 100 and same and min(same) != page else None
        found.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first is not None else "response", first))
    return sorted(found, key=str)


def test_round_trip_with_revisits(spark, tmp_path):
    long = "<p>é𝒳\r\n\r\nWARC/1.1</p>" * 20
    rows = [(5, long), (3, long), (9, long), (1, "short"), (2, "short"), (4, None), (6, ""), (7, "x" * 99), (8, "x" * 99),
            (10, "y" * 100), (11, "y" * 100), (None, "y" * 100), (12, "z" * 300000), (3, long)]
    pages = spark.createDataFrame([(p, f"http://h/{p}\n é", h, "x", 1, 2) for p, h in rows], SCHEMA)
    for name in ("a", "b"):
        write_archive(pages, str(tmp_path / name), most=200)
    assert sorted(map(tuple, read_archive(spark, str(tmp_path / "a")).collect()), key=str) == expected(rows)
    files = [{f: open(tmp_path / n / f, "rb").read() for f in os.listdir(tmp_path / n) if f.endswith(".gz")} for n in "ab"]
    assert len(files[0]) > 3 and files[0] == files[1]
    assert all(gzip.decompress(f).startswith(b"WARC/1.1\r\n") for f in files[0].values())
    assert not os.listdir(tmp_path / "a" / "temporary")


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0
