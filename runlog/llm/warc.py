"""Write pages to WARC archives and read them back, large payloads in chunks."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.frames import broadcast_if_small, saved
from runlog.session import scratch_path

#: Every record starts with this line, which no chunk holds whole; it parts the records when Spark reads an archive.
START = "WARC/1.1\r\n"
#: Bytes of payload in one record, and of records handed on at once.
CHUNK, BATCH = 1 << 20, 1 << 23
RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = "page_id bigint, refers_to bigint, type string, copy string, chunk int, last boolean, payload_bytes bigint, payload_digest string, chunk_bytes binary"


def digest(state) -> str:
    return b32encode(state.digest()).decode()


def chunked(payload: bytes, size: int) -> Iterator[bytes]:
    """Pieces of at most `size` bytes (one at least), none of which holds the start line of a record.

    The end of a record adds a line end to its last piece, so no piece ends in the rest of that line either.
    """
    mark, at, view = START.encode(), 0, memoryview(payload)
    while True:
        end = min(at + size, len(payload))
        inside = payload.find(mark, at, end)
        end = inside + 4 if inside >= 0 else end - payload.endswith(mark[:-2], at, end)
        yield view[at:end]
        at = end
        if at >= len(payload):
            return


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about BATCH bytes."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row) + 200
        if total >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, copy: str, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations.

    Every chunk carries the SHA-1 of the payload up to its end, so that a reader can
    check each chunk as it comes; that of the last one is the payload's.
    """
    own = f"<urn:page:{'' if page_id is None else page_id}>"
    uri = "" if url is None else "".join(c if 32 < ord(c) < 127 else "".join(f"%{b:02X}" for b in c.encode()) for c in url)
    if uri.endswith(START.strip()):  # a line end follows
        uri = f"{uri[:-1]}%{ord(uri[-1]):02X}"
    uri = "" if url is None else f"WARC-Target-URI: {uri}\r\n"
    state = hashlib.sha1()
    if refers_to is not None:
        state.update(payload)
        yield (f"WARC-Type: revisit\r\nWARC-Record-ID: {own}\r\nWARC-Date: {date}\r\n{uri}WARC-Profile: {PROFILE}\r\n"
               f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Payload-Digest: sha1:{digest(state)}\r\n"
               f"X-Payload-Length: {len(payload)}\r\nContent-Length: 0\r\n\r\n\r\n").encode()
        return
    done = 0
    for number, chunk in enumerate(chunked(payload, chunk_bytes), 1):
        state.update(chunk)
        done += len(chunk)
        last, head = done == len(payload), b"" if number > 1 else RESPONSE
        kind = "response" if number == 1 else "continuation"
        segment = "" if number == 1 and last else f"WARC-Segment-Number: {number}\r\nX-Copy: {copy}\r\n"
        segment += "" if number == 1 else f"WARC-Segment-Origin-ID: {own}\r\n"
        segment += f"WARC-Segment-Total-Length: {len(payload) + len(RESPONSE)}\r\n" if number > 1 and last else ""
        name = own if number == 1 else f"{own[:-1]}:{number}>"
        yield b"".join([(f"WARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Date: {date}\r\n{uri if number == 1 else ''}{segment}"
                         f"WARC-Payload-Digest: sha1:{digest(state)}\r\nX-Payload-Length: {done}\r\n"
                         + ("Content-Type: application/http;msgtype=response\r\n" if number == 1 else "")
                         + f"Content-Length: {len(head) + len(chunk)}\r\n\r\n").encode(), head, chunk, b"\r\n"])


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  least_bytes: int = 0, chunk_bytes: int = CHUNK, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one WARC record per page, payload the html in UTF-8, to a new folder.

    Of pages with equal payloads of at least least_bytes, the one with the largest
    page_id is a response and the others revisit it. A null html is an empty payload.
    A page without an id is a response. Repeated rows each get their records. Payloads
    move to no other task: only digests are shuffled, and pages join the revisits, of
    which a small number is broadcast.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    digests = saved(rows.select("page_id", F.octet_length("payload").alias("n"), F.sha1("payload").alias("sha1")).filter(F.col("n") >= least_bytes))
    last = digests.groupBy("n", "sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("same")).filter("same > 1")
    revisits = saved(digests.join(last, ["n", "sha1"]).filter("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct())
    chosen = (rows.join(broadcast_if_small(revisits.withColumnRenamed("page_id", "_page")), (F.col("page_id") == F.col("_page")) & (F.sha1("payload") == F.col("sha1")), "left")
              .select("page_id", "url", "payload", "refers_to"))
    schema = pa.schema([("record", pa.binary())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        rows = (tuple(v.as_py() for v in row) for b in batches for row in zip(*b.columns))
        found = ((r,) for k, (page, url, payload, to) in enumerate(rows) for r in records(page, url, payload, to, date, f"{task}-{k}", chunk_bytes))
        yield from batches_of(found, schema, lambda r: len(r[0]))

    # Each written row ends in CR LF: the second of the two that end a record. Its start line comes first.
    lines = chosen.mapInArrow(write, "record binary").select(F.concat(F.lit(START), F.col("record").cast("string")))
    lines.write.option("lineSep", "\r\n").text(folder)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of an archive: page_id and chunk number, with the chunk's bytes and the digest up to its end."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[t]) for n, t in (c.split() for c in CHUNKS.split(", "))])

    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").rstrip(">").split(":")[0]
        return int(number) if number else None

    def parse(record: bytes) -> tuple:
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
        size = int(fields["Content-Length"])
        if len(block) < size:
            raise ValueError(f"{fields.get('WARC-Record-ID')}: the record has {len(block)} of {size} bytes")
        start = block.index(b"\r\n\r\n") + 4 if "Content-Type" in fields else 0
        number = int(fields.get("WARC-Segment-Number", 1))
        return (page(fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])), page(fields.get("WARC-Refers-To")), fields["WARC-Type"],
                fields.get("X-Copy"), number, "X-Copy" not in fields or "WARC-Segment-Total-Length" in fields,
                int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), block[start:size])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of((parse(v.as_py()) for b in batches for v in b.column(0)), schema, lambda r: len(r[-1]))

    text = spark.read.option("lineSep", START).text(folder)
    return text.filter("value != ''").select(F.col("value").cast("binary")).mapInArrow(read, CHUNKS)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of an archive: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Digests are computed anew from the bytes and held against the archive's. A page in
    one chunk is done where it is read; the chunks of others are sorted by number, and
    their digest goes on from chunk to chunk, so no payload is ever whole in memory.
    """
    out = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pages() -> Iterator[tuple]:
            state, done = hashlib.sha1(), 0
            for batch in batches:
                for page, to, kind, _, number, last, size, stated, chunk in zip(*batch.columns):
                    if kind.as_py() == "revisit":
                        yield page.as_py(), size.as_py(), stated.as_py(), "revisit", to.as_py()
                        continue
                    if number.as_py() == 1:
                        state, done = hashlib.sha1(), 0
                    state.update(chunk.as_buffer())
                    done += len(chunk.as_buffer())
                    if (done, digest(state)) != (size.as_py(), stated.as_py()):
                        raise ValueError(f"page {page}: chunk {number} does not have the digest that the archive states")
                    if last.as_py():
                        yield page.as_py(), done, stated.as_py(), "response", None
        yield from batches_of(pages(), schema, lambda r: 0)

    chunks = read_chunks(spark, folder)
    parted = chunks.filter("copy is not null").repartition("copy").sortWithinPartitions("copy", "chunk")
    return chunks.filter("copy is null").mapInArrow(follow, out).union(parted.mapInArrow(follow, out))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Write all pages to an archive in the shared folder and read them back."""
    folder = scratch_path(spark, "warc")
    write_archive(spark.read.parquet(f"{path}/pages.parquet"), folder)
    return read_pages(spark, folder)
