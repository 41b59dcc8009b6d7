"""Web pages written to WARC archives and read back one record at a time.

Each record is a gzip member of its own, so a reader needs no more memory than one
record. Pages with equal payloads are stored once; the others are revisit records.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.session import checkpoint_root, ship_package

#: Payloads below this many bytes are always stored.
LEAST_REVISIT = 100
_CHUNK = 1 << 16
_LINE = b"\r\n"
_VISIBLE = "".join(map(chr, range(33, 127)))
_ROWS_OUT = 500
RECORDS = "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


class CorruptArchive(ValueError):
    """An archive breaks the format, or a digest does not match its content."""


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _headers(first: str, fields: dict[str, str]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers and leaves the payload out."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_VISIBLE),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = _name(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_headers("WARC/1.1", fields) + block + _LINE * 2) + packer.flush()


class _Member:
    """The next gzip member of a stream, unpacked as it is read."""

    def __init__(self, stream: BinaryIO, rest: bytes):
        self.stream, self.packed, self.plain = stream, rest, bytearray()
        self.unpacker = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Unpack another chunk; False at the member's end."""
        if self.unpacker.eof:
            return False
        data = self.packed or self.stream.read(_CHUNK)
        if not data:
            raise CorruptArchive("the archive ends inside a record")
        try:
            self.plain += self.unpacker.decompress(data, _CHUNK)
        except zlib.error as error:
            raise CorruptArchive(str(error)) from error
        self.packed = self.unpacker.unconsumed_tail or self.unpacker.unused_data
        return True

    def take(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self.more():
                raise CorruptArchive("a record is shorter than its Content-Length")
        taken = bytes(self.plain[:size])
        del self.plain[:size]
        return taken

    def head(self) -> dict[str, str]:
        """Header fields up to the blank line."""
        seen = 0
        while (end := self.plain.find(_LINE * 2, seen)) < 0:
            seen = max(0, len(self.plain) - 3)
            if not self.more():
                raise CorruptArchive("a record has no end of headers")
        lines = self.take(end + 4).decode().split("\r\n")
        return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:] if x)}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Records of an archive in order; raises :class:`CorruptArchive` when a digest does not match."""
    rest = stream.read(_CHUNK)
    while rest:
        member = _Member(stream, rest)
        fields = member.head()
        block = member.take(int(fields["content-length"]))
        if member.take(4) != _LINE * 2:
            raise CorruptArchive("a record does not end after its Content-Length")
        while member.more():
            pass
        if member.plain:
            raise CorruptArchive("a gzip member holds more than one record")
        if fields["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise CorruptArchive(f"the block of {fields['warc-record-id']} does not match its digest")
        http, _, payload = block.partition(_LINE * 2)
        size = next(int(x[15:]) for x in http.decode().split("\r\n") if x.lower().startswith("content-length:"))
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise CorruptArchive(f"the payload of {fields['warc-record-id']} does not match its digest")
        yield {
            "page_id": _page(fields["warc-record-id"]),
            "payload": None if revisit else payload,
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": fields["warc-type"],
            "refers_to": _page(fields["warc-refers-to"]) if revisit else None,
        }
        rest = member.packed or stream.read(_CHUNK)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html, ...), an archive for each task.

    ``folder`` is a URI that all executors reach. Of pages with equal payloads of at
    least 100 bytes, that with the smallest page_id holds the payload. Rows without
    page_id refer to it too; rows that repeat its page_id hold the payload again. A
    null html is an empty payload. Returns the archives' URIs (``archive``); an empty
    table has none. A task that runs again replaces its own archive.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long = rows.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
    equal = long.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    marked = rows.join(equal.select("digest", "first"), "digest", "left").withColumn("revisit", revisit)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        draft = f"{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(draft, compression=None) as out:
            while batch is not None:
                for row in batch.to_pylist():
                    payload = row["html"].encode()
                    out.write(write_record(row["page_id"], row["url"], payload, row["digest"], row["first"], row["revisit"], date))
                batch = next(batches, None)
        store.move(draft, name)
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name.rsplit('/', 1)[1]}"]})

    return marked.mapInArrow(write, "archive string").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all ``archives``, each read from start to end by one task.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` are
    those of the full payload.
    """
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64())]
            + [("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        )
        for batch in batches:
            for uri in batch["archive"].to_pylist():
                store, path = FileSystem.from_uri(uri)
                found = []
                with store.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        found.append(record)
                        if len(found) == _ROWS_OUT:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    return archives.mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in a new folder below the checkpoint folder and read them back.

    Returns one row per page: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``, the page that holds a revisit's payload.
    """
    folder = f"{checkpoint_root(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    return read_archives(write_archives(pages, folder)).drop("payload")
