"""Web pages as WARC archives: written by Spark tasks, read back in splits.

Each record is a gzip member of its own, so an archive can be entered anywhere. A reading task
gets a byte range, looks for the gzip magic number in it, and takes a candidate for real when
its first bytes unpack to a WARC header. It owns the records that start inside its range and
reads the last one to its end beyond it. Archives of any size are read in parallel that way.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.llm.storage import open_folder, shared_folder, written

LEAST_BYTES = 1000  # shorter payloads are stored again rather than referred to
FILE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
CHUNK = 1 << 18
MAX_TASKS = 100_000
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, refers_to string, record_type string, url string, payload_bytes long, payload_digest string, payload binary"
)


def write_archives(pages: DataFrame, folder: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes a record for every row of ``pages`` (page_id, url, html); returns (path, bytes) per archive.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of at least
    LEAST_BYTES, that with the largest id holds the payload and the others are revisit records
    that refer to it. Files go to ``folder``, by default a new one in the shared working folder.
    A task that is run again writes new files, and only those of finished tasks are listed.
    Ids must not be null or repeat. An empty table gives no archives.
    """
    folder = shared_folder(pages.sparkSession, folder, "warc")
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("n")).where(F.col("n") >= LEAST_BYTES)
    stored = payloads.groupBy("digest", "n").agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).where("pages > 1")
    revisits = payloads.join(stored, ["digest", "n"]).where("page_id <> stored").select("page_id", "stored")
    rows = pages.select("page_id", "url", html.alias("html")).join(revisits, "page_id", "left")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        out, name, size = None, "", 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                member = _packed(_record(row, now))
                out.write(member)
                size += len(member)
                if size >= file_bytes:
                    out.close()
                    done.append((name, size))
                    out = None
        if out is not None:
            out.close()
            done.append((name, size))
        yield pa.record_batch([[f"{folder}/{n}" for n, _ in done], [s for _, s in done]], schema=pa.schema([("path", pa.string()), ("bytes", pa.int64())]))

    return written(rows.mapInArrow(write, "path string, bytes long"), "warc-files")


def _packed(record: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(record) + pack.flush()


def _uri(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _record(row: dict, now: str) -> bytes:
    payload = row["html"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["stored"] is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _uri(row["page_id"]),
        "WARC-Date": now,
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if row["url"] is not None:
        fields["WARC-Target-URI"] = row["url"].replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Refers-To": _uri(row["stored"]), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def list_archives(pages_folder: DataFrame) -> DataFrame:
    """(path, bytes) of the files that a ``binaryFile`` reader lists; contents aren't read."""
    return pages_folder.select("path", F.col("length").alias("bytes"))


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """One row per response and revisit record of the archives (path, bytes).

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) describe the full payload. For a
    response they are measured on what was read, for a revisit taken from its headers, and its
    ``payload`` is null. Without ``payloads`` that column is null throughout, which spares the
    way from the task to Spark. Other record types and bytes that are no record are passed over.
    """
    splits = archives.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("first")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORD.split(", "))])
        for batch in batches:
            for split in batch.to_pylist():
                system, path = open_folder(split["path"])
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for record in records_in(file, split["bytes"], split["first"], split["first"] + split_bytes):
                        row = _parsed(record, payloads)
                        if row:
                            rows.append(row)
                            held += len(row["payload"] or b"")
                        if held > CHUNK * 32 or len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # A fixed number of tasks: the list of splits is short, and would all be merged into one.
    tasks = min(MAX_TASKS, max(1, splits.count()))
    return splits.repartition(tasks, "path", "first").mapInArrow(read, RECORD)


def records_in(file: pa.NativeFile, size: int, first: int, last: int) -> Iterator[bytes]:
    """The WARC records whose gzip members start in bytes [first, last) of a file."""
    at, last = first, min(last, size)
    while at < last:
        window = file.read_at(min(CHUNK, last - at) + len(MAGIC) - 1, at)
        found = window.find(MAGIC)
        if found < 0:
            at += CHUNK
            continue
        at += found
        if at >= last:
            return
        record, end = _member(file, at)
        if record is None:
            at += 1
        else:
            yield record
            at = end


def _member(file: pa.NativeFile, at: int) -> tuple[bytes | None, int]:
    """The record in the gzip member at a place and where it ends; None if there is none."""
    unpack = zlib.decompressobj(31)
    parts, known = [], False
    while not unpack.eof:
        data = file.read_at(CHUNK if known else 4096, at)
        if not data:
            return None, at
        at += len(data)
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None, at
        if not known and (parts[-1] or unpack.eof):
            known = b"".join(parts)[:5] == b"WARC/"
            if not known:
                return None, at
    return b"".join(parts), at - len(unpack.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _parsed(record: bytes, payloads: bool) -> dict | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    row = {
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload": payload if payloads else None,
    }
    if fields["warc-type"] == "revisit":
        length = _fields(http).get("content-length")
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        row |= {"payload_bytes": int(length) if length else None, "payload_digest": digest or None, "payload": None}
    return row
