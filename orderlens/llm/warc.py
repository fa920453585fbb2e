"""WARC archives of web pages: writing, normalising and reading back.

Archives are written as one gzip stream per file, which is quick and small but can
only be read from its start. The normaliser inflates each stream once, rewrites every
record as a gzip member of its own, and writes an index of offsets beside the archive.
Any record can then be read by itself.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import checkpointed, whole

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
INDEX_ROW = "archive string, record_id string, type string, offset long, length long"
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


class Record(NamedTuple):
    """A WARC record: its head fields and its block."""

    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        head = "".join(f"{k}: {v}\r\n" for k, v in self.fields.items())
        return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (head.encode(), len(self.block), self.block)


def page_record(page_id: int | None, url: str | None, html: str | None, digest: str, first: int | None, date: str) -> Record:
    """The response record of a page, or a revisit record that refers to page ``first``."""
    payload = (html or "").encode()
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": _record_id(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}", "X-Payload-Length": str(len(payload)),
              "Content-Type": "application/http; msgtype=response"}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if first is None:
        return Record(fields, HTTP_HEAD + payload)
    return Record(fields | {"WARC-Refers-To": _record_id(first), "WARC-Profile": SAME_PAYLOAD}, HTTP_HEAD)


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated archive, one after another."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        length = int(fields.pop("Content-Length"))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut off")
        yield Record(fields, block)


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id, digest and ``first`` of every page whose payload of at least ``min_bytes``
    also belongs to a page with a smaller id, which is ``first``. Only ids and digests
    are shuffled."""
    digests = pages.where(F.octet_length(whole("html")) >= min_bytes).select("page_id", F.sha2(whole("html"), 256).alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    return digests.join(shared.drop("last"), "digest").where("page_id > first").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives under ``folder``, each one gzip
    stream, and returns their paths (``archive``). A task that runs again writes a new
    file; only files of finished tasks are returned."""
    known = revisits(pages, min_bytes).select(F.col("page_id").alias("__page_id"), F.col("digest").alias("__digest"), "first")
    digest = F.sha2(whole("html"), 256)
    rows = (pages.select("page_id", "url", "html")
            .join(known, (F.col("page_id") == F.col("__page_id")) & (digest == F.col("__digest")), "left")
            .select(F.col("page_id").cast("long").alias("page_id"), "url", "html", digest.alias("digest"), F.col("first").cast("long").alias("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, any_ = f"{root}/{uuid.uuid4().hex}.warc.gz", False
        store.create_dir(root)
        with store.open_output_stream(path, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6) as stream:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    stream.write(page_record(*row, date).to_bytes())
                    any_ = True
        if any_:
            yield pa.RecordBatch.from_arrays([pa.array([path.rpartition("/")[2]])], ["archive"])

    return checkpointed(rows.mapInArrow(write, "archive string"))


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites each archive named in ``archives`` (in ``folder``) with one gzip member
    per record, as ``<name>.<attempt>.warc.gz``, and an index of JSON lines beside it.
    Returns the index: archive, record_id, type, offset and length of every member."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            target, rows, offset = f"{name.removesuffix('.warc.gz')}.{uuid.uuid4().hex[:8]}.warc.gz", [], 0
            with (store.open_input_stream(f"{root}/{name}", compression=None, buffer_size=CHUNK) as source,
                  gzip.GzipFile(fileobj=source) as stream,
                  store.open_output_stream(f"{root}/{target}", compression=None, buffer_size=CHUNK) as out):
                for record in records(stream):
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(record.to_bytes()) + packer.flush()
                    out.write(member)
                    rows.append((target, record.fields["WARC-Record-ID"], record.fields["WARC-Type"], offset, len(member)))
                    offset += len(member)
            names = [c.split()[0] for c in INDEX_ROW.split(", ")]
            with store.open_output_stream(f"{root}/{target}.index", compression=None) as out:
                out.write("".join(json.dumps(dict(zip(names, r))) + "\n" for r in rows).encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    one_each = archives.repartition(max(1, archives.count()))
    return checkpointed(one_each.mapInArrow(rewrite, INDEX_ROW))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads every record that ``index`` names, at its offset: page_id, payload_bytes,
    payload_digest (SHA-256 in hex), record_type and refers_to. Size and digest of a
    revisit are those of the payload it refers to, as its head states."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        current, source = None, None
        for batch in batches:
            rows = []
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if name != current:
                    if source:
                        source.close()
                    current, source = name, store.open_input_file(f"{root}/{name}")
                source.seek(offset)
                record = next(records(io.BytesIO(zlib.decompress(source.read(length), 31))))
                f = record.fields
                payload = record.block[record.block.index(b"\r\n\r\n") + 4:]
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                if f["WARC-Type"] == "revisit":
                    size, digest = int(f["X-Payload-Length"]), f["WARC-Payload-Digest"].removeprefix("sha256:")
                rows.append((_page_id(f["WARC-Record-ID"]), size, digest, f["WARC-Type"], _page_id(f.get("WARC-Refers-To"))))
            if rows:
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 [c.split()[0] for c in RECORD.split(", ")])
        if source:
            source.close()

    return index.select("archive", "offset", "length").mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 100) -> DataFrame:
    """Archives ``pages`` under ``folder``, normalises the archives and reads them back.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest
    page_id is a response and the others revisit it; all smaller payloads are responses.
    NULL html is an empty payload. Repeated rows give repeated records; a row without
    page_id gives a record without one. An empty table gives no archives and no rows.
    """
    return read_records(normalize_archives(write_archives(pages, folder, min_bytes), folder), folder)
