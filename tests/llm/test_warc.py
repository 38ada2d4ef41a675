"""Round trips through archives, and what is in the files."""

from __future__ import annotations

import base64
import glob
import hashlib

import pytest

from runlog.llm import warc as W
from runlog.session import scratch_path

PAGES = "page_id long, url string, html string, chunk int"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("chunk, least", [(1 << 20, 0), (7, 0), (50, 5)])
def test_pages_come_back(spark, chunk, least):
    html = [None, "", "<p>é中</p>", "a\r\n\r\nb", "WARC/1.1\r\nWARC-Type: x\r\n\r\n" * 3, "x" * 500, "x" * 500, "same", "same", "same", "\n", "\r\n",
            "WARC/1.1", "ends in WARC/1.1", "a" * 42 + "WARC/1.1\r\n", "WARC/1.1\r", "b" * 42 + "WARC/1.1" + "c" * 42 + "WARC/1.1"]
    pages = [(k, f"http://a/{k}?é b\n", h, 1) for k, h in enumerate(html)]
    pages[3] = (3, None, *pages[3][2:])
    pages[4] = (4, "http://a/WARC/1.1", *pages[4][2:])
    folder = scratch_path(spark, "test-warc")
    W.write_archive(spark.createDataFrame(pages + [pages[5]], PAGES), folder, least_bytes=least, chunk_bytes=chunk)
    last = {h or "": k for k, h in enumerate(html)}
    want = []
    for k, h in [*enumerate(html), (5, html[5])]:
        h, n = h or "", len((h or "").encode())
        to = last[h] if n >= least and last[h] != k else None
        want.append((k, n, digest(h), "revisit" if to is not None else "response", to))
    assert sorted(map(tuple, W.read_pages(spark, folder).collect()), key=str) == sorted(want, key=str)
    if chunk == 7:
        table = W.read_chunks(spark, folder).filter("page_id = 6").orderBy("chunk").collect()
        assert len(table) == 72 and b"".join(r["chunk_bytes"] for r in table) == b"x" * 500
        assert table[9]["payload_digest"] == digest("x" * 70)


def test_records_follow_the_format(spark):
    folder = scratch_path(spark, "test-warc")
    W.write_archive(spark.createDataFrame([(1, "http://a/", "body", 0), (None, None, "body", 0)], PAGES), folder)
    data = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{folder.removeprefix('file:')}/part-*")))
    seen = 0
    while data:
        assert data.startswith(b"WARC/1.1\r\n")
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert rest[size:size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4:], seen + 1
    assert seen == 2
    W.write_archive(spark.createDataFrame([], PAGES), empty := scratch_path(spark, "test-warc"))
    assert W.read_pages(spark, empty).collect() == []
