"""Web archives (WARC 1.1): one gzip member per record, written and read back record by record."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.sampling import small_batches
from almoner.session import new_run_dir
from almoner.sources.sinks import open_store, staged

LEAST_REVISIT_BYTES = 1000
READ_BYTES = 1 << 18
_PAGE_URN = "<urn:page:%s>"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, digest_ok boolean, payload binary")


@dataclass
class Record:
    """One archive record: its headers (names in lower case) and its block."""

    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(out: BinaryIO, headers: dict[str, str], block: bytes) -> None:
    """Append one record as a gzip member of its own, with its length and block digest."""
    lines = {**headers, "WARC-Block-Digest": _digest(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    out.write(member.compress(head.encode()) + member.compress(block) + member.compress(b"\r\n\r\n") + member.flush())


class RecordReader:
    """Reads an archive from start to end, holding one record and one piece of the file at a time."""

    def __init__(self, source: BinaryIO):
        self._source, self._raw = source, b""

    def _fill(self) -> bool:
        if not self._raw:
            self._raw = self._source.read(READ_BYTES)
        return bool(self._raw)

    def __iter__(self) -> Iterator[Record]:
        while self._fill():
            self._member, self._text = zlib.decompressobj(31), bytearray()
            version, *lines = self._take_until(b"\r\n\r\n").decode("utf-8", "replace").split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError(f"not an archive record: {version[:40]!r}")
            headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            block = self._take(int(headers["content-length"]))
            if self._take(4) != b"\r\n\r\n" or not self._at_end():
                raise ValueError(f"record {headers.get('warc-record-id')} does not end where its length says")
            yield Record(headers, block)

    def _more(self) -> None:
        """Decompress another piece of the current gzip member."""
        if self._member.eof or not self._fill():
            raise ValueError("the archive ends inside a record")
        self._text += self._member.decompress(self._raw, READ_BYTES)
        self._raw = self._member.unused_data if self._member.eof else self._member.unconsumed_tail

    def _take(self, size: int) -> bytes:
        while len(self._text) < size:
            self._more()
        taken = bytes(self._text[:size])
        del self._text[:size]
        return taken

    def _take_until(self, mark: bytes) -> bytes:
        while (end := self._text.find(mark)) < 0:
            self._more()
        return self._take(end + len(mark))[:end]

    def _at_end(self) -> bool:
        while not self._member.eof and not self._text:
            self._more()
        return not self._text


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: for a payload that a larger ``page_id`` has too, that page; else NULL.

    Payloads below ``least_bytes`` never refer to another. Only digests that occur twice or more
    are joined back, from a written table, so a payload that very many pages share can be split.
    """
    rows = pages.select(F.struct("*").alias("row"), "page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"),
                        F.octet_length(F.coalesce("html", F.lit(""))).alias("size"))
    latest = staged(rows.filter(F.col("size") >= least_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("latest"), F.count("page_id").alias("n")).filter("n > 1").drop("n"), "latest-payloads")
    refers_to = F.when(F.col("page_id") < F.col("latest"), F.col("latest")).alias("refers_to")
    return rows.join(latest, "digest", "left").select(*[F.col("row")[c].alias(c) for c in pages.columns if c != "refers_to"], refers_to)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` (and ``refers_to``) rows, one archive per task, below ``folder``.

    Returns the written files, ``(file, records)``. A task that is run again writes another file,
    and only files named in the result belong to the archive set. A NULL html is an empty payload;
    a NULL page_id or url is left out of the record's headers.
    """
    small_batches(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(folder)
        store.create_dir(top, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        records = 0
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    payload = (row["html"] or "").encode()
                    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                            f"Content-Length: {len(payload)}\r\n\r\n").encode()
                    revisit = row["refers_to"] is not None
                    headers = {"WARC-Type": "revisit" if revisit else "response",
                               "Content-Type": "application/http;msgtype=response",
                               "WARC-Payload-Digest": _digest(payload)}
                    if row["page_id"] is not None:
                        headers["WARC-Record-ID"] = _PAGE_URN % row["page_id"]
                    if row["url"] is not None:
                        headers["WARC-Target-URI"] = " ".join(row["url"].split())
                    if revisit:
                        headers |= {"WARC-Refers-To": _PAGE_URN % row["refers_to"], "WARC-Profile": _SAME_PAYLOAD}
                    write_record(out, headers, http if revisit else http + payload)
                    records += 1
        yield pa.record_batch({"file": [name], "records": [records]})

    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.col("refers_to").cast("long"))
    return staged(rows.mapInArrow(write, "file string, records long"), "archive-files")


def _row(record: Record) -> dict:
    number = lambda name: int(urn[10:-1]) if (urn := record.headers.get(name)) else None
    http, _, payload = record.block.partition(b"\r\n\r\n")
    size = next((int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"),
                len(payload))
    stated, revisit = record.headers["warc-payload-digest"], record.headers["warc-type"] == "revisit"
    return {"page_id": number("warc-record-id"), "url": record.headers.get("warc-target-uri"),
            "record_type": record.headers["warc-type"], "refers_to": number("warc-refers-to"), "payload_bytes": size,
            "payload_digest": base64.b32decode(stated.removeprefix("sha1:")).hex(),
            "digest_ok": record.headers["warc-block-digest"] == _digest(record.block)
            and (revisit or stated == _digest(payload) and size == len(payload)),
            "payload": None if revisit else payload}


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the named archives: one file per task, read as a stream.

    ``digest_ok`` tells whether block, payload and length agree with the headers. A revisit has
    the length and digest of the full payload, which the record it refers to holds.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("digest_ok", pa.bool_()), ("payload", pa.binary())])
        store, top = open_store(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{top}/{name}", compression=None) as source:
                    for record in RecordReader(source):
                        rows.append(_row(record))
                        held += len(record.block)
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, RECORD_COLUMNS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder, then read every record back."""
    folder = new_run_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(mark_revisits(pages), folder), folder)
