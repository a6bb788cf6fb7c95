"""Web archives (WARC): writing crawled pages, and reading archives that may be damaged."""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import create, dealt_files, opened, saved

GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
#: Files are closed at this many bytes, which a reading task holds at once.
FILE_BYTES = 64_000_000

RECORD = (
    "path string, offset long, length long, kind string, reason string, record_type string, record_id string, "
    "refers_to string, url string, payload_bytes long, payload_digest string, payload binary"
)


def make_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record. ``digest``: the payload's SHA-1 in hexadecimal. With ``refers_to`` the payload is left out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE}{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _sha1(digest: str) -> str:
    """A SHA-1 digest in hexadecimal, from 40 hexadecimal digits or from base32; ValueError if it is neither."""
    return digest.lower() if re.fullmatch("[0-9A-Fa-f]{40}", digest) else base64.b32decode(digest).hex()


def read_record(data: bytes, at: int) -> tuple[int, dict | str]:
    """The record at ``at``: its end and content, or ``at`` and what is wrong with it."""
    if not data.startswith(VERSION, at):
        return at, "no version line"
    head = data.find(b"\r\n\r\n", at)
    fields = _fields(data[at:head]) if head > 0 else {}
    if not fields.get("content-length", "").isdecimal():
        return at, "no length"
    start, end = head + 4, head + 4 + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return at, "wrong length"
    block, found = data[start:end], {"record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri")}
    found |= {"record_id": fields.get("warc-record-id", "").strip("<>"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    if "application/http" in fields.get("content-type", ""):
        http, _, block = block.partition(b"\r\n\r\n")
        found["payload_bytes"] = int(size) if (size := _fields(http).get("content-length", "")).isdecimal() else len(block)
    else:
        found["payload_bytes"] = len(block)
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    try:
        digest = _sha1(digest) if kind == "sha1" else None
    except ValueError:
        return at, "unreadable digest"
    if found["record_type"] != "revisit":
        own = hashlib.sha1(block).hexdigest()
        if digest not in (None, own):
            return at, "wrong digest"
        digest = own
    return end + 4, found | {"payload_digest": digest, "payload": None if found["record_type"] == "revisit" else block}


def _records(data: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """Start, end and content of each record of unpacked data, or what is wrong between two of them."""
    at, bad, why = 0, None, ""
    while at < len(data):
        end, found = read_record(data, at)
        if end > at:
            if bad is not None:
                yield bad, at, why
            yield at, end, found
            at, bad = end, None
        else:
            if bad is None:
                bad, why = at, found
            at = data.find(VERSION, at + 1)
            at = len(data) if at < 0 else at
    if bad is not None:
        yield bad, len(data), why


def _unpacked(data: memoryview, at: int) -> tuple[int, bytes]:
    """End and content of the gzip member at ``at``. If it is damaged the end is ``at``, and the content what came before."""
    unpack, parts, fed = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof and fed < len(data):
            parts.append(unpack.decompress(data[fed : fed + 65_536]))
            fed = min(fed + 65_536, len(data))
    except zlib.error:
        return at, b"".join(parts)
    return (fed - len(unpack.unused_data) if unpack.eof else at), b"".join(parts)


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """Everything readable in an archive, packed record by record, as a whole or not at all.

    Yields start, end and content of each record, and start, end and reason of each stretch that fails its checks
    (compression, version line, length, digest). After a failure, reading goes on at the next gzip member or
    version line that holds a valid record. In packed data, positions are those of the gzip member.
    """
    view, at, bad, why = memoryview(data), 0, None, ""
    while at < len(data):
        packed, found = data.startswith(GZIP, at), []
        if packed:
            end, inner = _unpacked(view, at)
            found = [(at, max(end, at + 1), record) for _, _, record in _records(inner)]
            reason = "damaged gzip member" if end == at else next((r for *_, r in found if isinstance(r, str)), "")
            if end == at:
                found = [row for row in found if isinstance(row[2], dict)]
        else:
            end, record = read_record(data, at)
            found, reason = ([(at, end, record)], "") if end > at else ([], record)
        valid = any(isinstance(record, dict) for *_, record in found)
        if end > at and (valid or not reason):
            if bad is not None:
                yield bad, at, why
                bad = None
            yield from found
            at = end
            continue
        yield from (row for row in found if isinstance(row[2], dict))
        if bad is None:
            bad, why = at, reason
        starts = [k for k in (data.find(GZIP, at + 1), data.find(VERSION, at + 1)) if k > 0]
        at = min(starts, default=len(data))
    if bad is not None:
        yield bad, len(data), why


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = 1000, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write every page as one record, each in a gzip member of its own, to archives under ``folder``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest id is stored; the others become
    revisit records that name it. A null payload is an empty one; a null url is left out. Ids must be unique and not null;
    other columns are not used. Returns the ``path`` and number of ``records`` of each file. File names hold the task
    attempt, so files of lost attempts are not listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out, size = [], None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or size >= FILE_BYTES:
                    if out:
                        out.close()
                    task, size = TaskContext.get(), 0
                    files.append([posixpath.join(folder, f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{len(files)}.warc.gz"), 0])
                    out = create(files[-1][0])
                packed = gzip.compress(make_record(**row, date=date), compresslevel=6, mtime=0)
                out.write(packed)
                size += len(packed)
                files[-1][1] += 1
        if out:
            out.close()
        paths, counts = [file[0] for file in files], [file[1] for file in files]
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["path", "records"])

    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    copies = rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    rows = rows.join(copies.where("copies > 1").drop("copies"), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")
    return saved(rows.mapInArrow(write, "path string, records long"))


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives in ``files`` (column ``path``), whatever is damaged in them.

    Returns one row per record (``kind`` record) and per unreadable stretch (``kind`` gap, with a ``reason``): its file,
    ``offset`` and ``length``; for records also the type, id, url, the id it refers to, and the size, SHA-1 (hexadecimal) and
    bytes of the payload (null for revisits, and if ``payloads`` is false). Size and digest of a revisit are those it states.
    An archive is read by one task, as a whole.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(field.split()[0], kinds[field.split()[1]]) for field in RECORD.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with opened(path) as file:
                    data = file.read()
                rows, size = [], 0
                for start, end, found in salvage(data):
                    row = dict.fromkeys(names) | {"path": path, "offset": start, "length": end - start}
                    row |= {"kind": "gap", "reason": found} if isinstance(found, str) else {"kind": "record"} | found
                    size += len(row["payload"] or b"")
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    if size > FILE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return dealt_files(files.select("path")).mapInArrow(read, RECORD)
