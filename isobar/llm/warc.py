"""Web archives in the WARC format: a writer with revisit records and a sequential reader.

Each record is a gzip member of its own.  The reader inflates a member piece by
piece, frames the record by its Content-Length and verifies the payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.archive_files import create_file, open_file
from isobar.llm.documents import one_task_each, written
from isobar.session import scratch_path
from isobar.sources.tables import read_table

RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 18

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None,
                date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record as a gzip member: a response, or a revisit of ``refers_to`` without the payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member in turn; each must be read to its end before the next."""
    rest = stream.read(READ_BYTES)
    while rest:
        inflater = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not inflater.eof:
                if not rest:
                    raise ValueError("the archive ends inside a record")
                piece = inflater.decompress(rest, READ_BYTES)
                rest = inflater.unconsumed_tail or inflater.unused_data
                if not rest and not inflater.eof:
                    rest = stream.read(READ_BYTES)
                yield piece
            rest = inflater.unused_data or stream.read(READ_BYTES)

        yield pieces()


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8").split("\r\n")[1:])}


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def read_warc(stream: BinaryIO) -> Iterator[dict]:
    """Every record of an archive, in order; a record of the wrong length or digest is an error."""
    for pieces in _members(stream):
        data = b""
        while b"\r\n\r\n" not in data:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("a record has no complete header")
            data += piece
        head, _, data = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        body = b"".join([data, *pieces])
        length = int(fields["content-length"])
        block, end = body[:length], body[length:]
        if len(block) != length or end != b"\r\n\r\n":
            raise ValueError(f"{fields['warc-record-id']}: the length does not match Content-Length")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        revisit = fields["warc-type"] == "revisit"
        size = int(_fields(http)["content-length"])
        if not revisit and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
            raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
        yield {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
               "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to")),
               "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, max_bytes: int = 1 << 30) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the list of archives.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest id is stored in full and the others refer to it.  Repeated rows
    of that page are stored in full too, and so are pages without an id that
    equal no page with one.  A missing html is an empty payload.  An archive is
    closed once it holds ``max_bytes``.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.when(F.length("payload") >= min_revisit_bytes, F.sha1("payload")))
    shared = (pages.where("digest is not null").groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, size, n = None, None, 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    (path, out), size, n = create_file(folder, ".warc.gz"), 0, 0
                page, first = (None if pd.isna(x) else int(x) for x in (row.page_id, row.first))
                record = warc_record(page, row.url, bytes(row.payload), first if first != page else None)
                out.write(record)
                size, n = size + len(record), n + 1
                if size >= max_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [path], "records": [n], "bytes": [size]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [path], "records": [n], "bytes": [size]})

    rows = pages.join(shared, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload", F.col("first").cast("string").alias("first"))
    return written(rows.mapInPandas(store, "archive string, records long, bytes long"), "archive-list")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the listed archives (column ``archive``), each archive read in one pass."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                rows, held = [], 0
                with open_file(path) as stream:
                    for record in read_warc(stream):
                        held += 500 + len(record["payload"] or b"")
                        rows.append(record if with_payload else record | {"payload": None})
                        if held > 1 << 25:
                            yield _frame(rows)
                            rows, held = [], 0
                if rows:
                    yield _frame(rows)

    return one_task_each(archives.select("archive"), "archive").mapInPandas(read, RECORDS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[f.split()[0] for f in RECORDS.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), scratch_path(spark, "web-archive"))
    return read_archives(archives, with_payload=False).drop("url", "payload")
