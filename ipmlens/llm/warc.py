"""Web pages as WARC archives: written with one gzip member per record, read back in sequence.

A page whose payload another page already has is stored as a revisit record
that names the other one instead of repeating the payload. Archives are written
straight to shared storage, one per task; a table of the files that finished
tasks wrote says what belongs to the archive, so the leftovers of a lost
executor are never read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipmlens.llm.components import join_split
from ipmlens.session import checkpoint_root

#: Revisits up to this many are sent to every task; more are joined by a shuffle.
BROADCAST_REVISITS = 1_000_000
READ_BYTES = 1 << 18

_DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def sha1_base32(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _header_block(first: str, fields: dict[str, str | None]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + _END


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One uncompressed WARC record; a revisit of ``refers_to`` leaves the payload out."""
    http = _header_block("HTTP/1.1 200 OK", {
        "Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if refers_to is not None else http + payload
    target = None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    return _header_block("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": _DATE,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }) + block + _END


def gzip_member(data: bytes, level: int = 3) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class _Members:
    """Bytes of a file's gzip members in turn, unpacked as they are asked for."""

    def __init__(self, file: BinaryIO):
        self.file, self.packed, self.plain = file, b"", bytearray()
        self.unpack = None

    def more(self) -> bool:
        """Unpack a little more of this member; false at its end."""
        if self.unpack is None or self.unpack.eof:
            return False
        self.packed = self.packed or self.file.read(READ_BYTES)
        if not self.packed:
            raise ValueError("the archive ends inside a record")
        self.plain += self.unpack.decompress(self.packed, READ_BYTES)
        self.packed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        return True

    def next_member(self) -> bool:
        self.packed = self.packed or self.file.read(READ_BYTES)
        self.unpack, self.plain = zlib.decompressobj(31), bytearray()
        return bool(self.packed)

    def upto(self, mark: bytes) -> bytes:
        at, seen = -1, 0
        while (at := self.plain.find(mark, seen)) < 0:
            seen = max(0, len(self.plain) - len(mark))
            if not self.more():
                raise ValueError("a record ends inside its header")
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self.more():
                raise ValueError("a record is shorter than its Content-Length")
        out = bytes(self.plain[:size])
        del self.plain[:size]
        return out


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _verify(digest: str | None, data: bytes) -> None:
    if digest is not None and digest != f"sha1:{sha1_base32(data)}":
        raise ValueError(f"a record's content does not match its digest {digest}")


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order, holding one at a time.

    A record that is cut short or does not match its digests raises ``ValueError``.
    """
    members = _Members(file)
    while members.next_member():
        headers = _fields(members.upto(_END))
        block = members.take(int(headers["content-length"]))
        if members.take(len(_END)) != _END:
            raise ValueError("a record goes on after its Content-Length")
        while members.more():
            pass
        if members.plain:
            raise ValueError("a gzip member holds more than one record")
        _verify(headers.get("warc-block-digest"), block)
        head, _, payload = block.partition(_END)
        if headers["warc-type"] == "response":
            _verify(headers.get("warc-payload-digest"), payload)
        yield Record(headers, _fields(head), payload)


def _storage(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and
                               not uri.startswith("file://") else uri)


def _repeats(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of payloads that a smaller page id has."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return join_split(digests, first, "digest").where("page_id > refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Returns the archives written: ``path``, ``records``. Of pages with equal
    payloads of at least ``min_bytes``, the one with the smallest id is a
    response and the others revisit it. A null payload is empty, a null url is
    left out, and a page without an id is always a response. Rows that repeat
    the smallest id are all responses. Rows that share an id keep their own payloads.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1("html"))
    repeats = _repeats(pages, min_bytes).checkpoint()
    if repeats.count() <= BROADCAST_REVISITS:
        repeats = F.broadcast(repeats)
    rows = pages.join(repeats, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = _storage(folder)
        path, records, out = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                if out is None:
                    out = storage.open_output_stream(path)
                out.write(gzip_member(page_record(
                    page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py())))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [records]})

    storage, base = _storage(folder)
    if storage.get_file_info(base).type == FileType.NotFound:
        storage.create_dir(base)
    # Kept in shared storage, so the files are written once and only finished ones are named.
    return rows.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in the column ``path``.

    Each partition's archives are read in one task; ``write_archives`` returns
    one a partition.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` (both of the full payload) and
    ``payload`` (empty for a revisit).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                storage, name = _storage(path)
                with storage.open_input_stream(name) as file:
                    rows, held = [], 0
                    for r in read_records(file):
                        rows.append((_page_of(r.headers["warc-record-id"]), r.headers.get("warc-target-uri"),
                                     r.headers["warc-type"], _page_of(r.headers.get("warc-refers-to")),
                                     r.headers["warc-payload-digest"].removeprefix("sha1:"),
                                     int(r.http["content-length"]), r.payload))
                        held += len(r.payload)
                        if held >= READ_BYTES * 8:
                            yield _record_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _record_batch(rows)

    return archives.select("path").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the session's shared storage."""
    return f"{checkpoint_root(pages.sparkSession)}/ipmlens/warc-{uuid.uuid4().hex[:12]}"
