"""Web archives written and read through an index of their records.

Tasks write WARC 1.1 files in which each record is a gzip member of its own,
and index rows with file, offset, length, URL and digest of every record.
Reading starts from index rows: those of a file are sorted by offset, near
ones are fetched by one read, and nothing else of the file is touched.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.groups import checkpointed, redealt
from offerloom.llm.rows import ROWS_AT_ONCE
from offerloom.llm.storage import create, opened

INDEX = "page_id long, url string, digest string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
#: Ranges no further apart than the gap are read at once, up to the largest read.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Marks record ids that hold a page id in their lower 64 bits.
HAS_PAGE = 1 << 64


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    """A record id from which the page id can be read back."""
    return f"<{uuid.UUID(int=0 if page_id is None else HAS_PAGE | page_id % HAS_PAGE).urn}>"


def page_of(record: str | None) -> int | None:
    number = uuid.UUID(record.strip("<>")).int if record else 0
    low = number % HAS_PAGE
    return None if number < HAS_PAGE else low - HAS_PAGE if low >> 63 else low


def packed_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if another page came first.

    The HTTP header keeps the payload's length in either case.
    """
    revisit = first_id is not None and first_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": record_id(first_id) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=6, mtime=0)


def _fields(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if line)


def parsed_record(data: bytes) -> tuple:
    """The columns of ``RECORD`` from one gzip member; a revisit has no payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, said = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and digest_of(payload) != said:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return (
        page_of(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        kind,
        page_of(fields.get("WARC-Refers-To")),
        payload if kind == "response" else None,
        int(_fields(http)["Content-Length"]),
        said,
    )


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``); returns the index.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the smallest ``page_id`` is stored and the others refer to it.  A
    null ``html`` is an empty payload.  A page without ``page_id`` refers to
    an equal page that has one.  Rows that repeat the smallest ``page_id`` are
    stored again; a null ``url`` is left out of the record.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumn("sha1", F.sha1("html"))
    copied = (
        pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("sha1", "first_id")
    )
    found = pages.join(redealt(copied), "sha1", "left").select("page_id", "url", "html", "first_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, at = None, None, 0
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                if stream is None:
                    path, stream = create(folder, ".warc.gz")
                rows = []
                for page_id, url, payload, first_id in zip(*(c.to_pylist() for c in batch.slice(k, ROWS_AT_ONCE).columns)):
                    digest = digest_of(payload)
                    record = packed_record(page_id, url, payload, digest, first_id, date)
                    stream.write(record)
                    rows.append((page_id, url, digest, path, at, len(record)))
                    at += len(record)
                types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                names = [f.split()[0] for f in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if stream:
            stream.close()

    return checkpointed(found.mapInArrow(run, INDEX))


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` rows name, with their payloads and digests.

    Rows are dealt by file and range, so that a large file is read by several
    tasks and each byte by one.
    """
    place = [F.col("file"), F.floor(F.col("offset") / READ_BYTES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        names = [f.split()[0] for f in RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
        for batch in batches:
            wanted = list(zip(*(c.to_pylist() for c in batch.columns)))
            while wanted:
                # as many of the next records as one read of near ranges covers
                start, end, n = wanted[0][1], sum(wanted[0][1:]), 1
                for name, at, length in wanted[1:]:
                    if name != wanted[0][0] or at > end + GAP_BYTES or at + length - start > READ_BYTES:
                        break
                    end, n = max(end, at + length), n + 1
                if wanted[0][0] != path:
                    path, file = wanted[0][0], opened(wanted[0][0])
                data = file.read_at(end - start, start)
                rows = [parsed_record(data[at - start : at - start + length]) for _, at, length in wanted[:n]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                wanted = wanted[n:]

    # index rows are small, so Spark would put them all into one task if it chose the number of tasks
    size = index.agg(F.sum("length")).first()[0] or 0
    dealt = index.select("file", "offset", "length").repartition(max(1, -(-size // READ_BYTES)), *place).sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(run, RECORD)
