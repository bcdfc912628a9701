"""Web archives (WARC): a writer that stores equal payloads once, and a salvaging reader.

The reader checks each record: its compression, its version line, its length and its
digest.  Where a check fails it searches for the next valid gzip member or version
line, goes on from there, and logs the bytes in between as a gap.  For the same reason
it can start anywhere, so a large archive is read in ranges by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.broadcasts import broadcast_if_few
from cardlens.session import cut_lineage

# Payloads from this size on are stored once.
MIN_SHARED_BYTES = 1000
RANGE_BYTES = 64 << 20
READ_BYTES = 1 << 16
# Bytes that one packed byte can hold at most.
MOST_PACKED = 1032
SEARCH_BYTES = 1 << 20
BROADCAST_PAYLOADS = 1_000_000

_GZIP = b"\x1f\x8b\x08"
_VERSION = b"WARC/"
_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A valid record: where it lies, its headers by lower-case name, and its block."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file that all executors reach."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def encode_record(kind: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member; a revisit keeps the HTTP headers of its page but not the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if kind == "revisit" else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if kind == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(level=3, wbits=31)
    return packer.compress(head.encode() + b"\r\n" + block + _END) + packer.flush()


def _file_writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, size = TaskContext.get(), 0
        store, path = open_store(f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz")
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                    refers_to = row["refers_to"]
                    kind = "response" if refers_to is None else "revisit"
                    member = encode_record(kind, row["page_id"], row["url"], row["payload"], row["digest"], refers_to)
                    out.write(member)
                    size += len(member)
        name = f"{folder}/{path.rsplit('/', 1)[1]}"
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size])], names=["path", "size"])

    return write


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write each row (``page_id``, ``url``, ``html``) as one record to archives in ``folder``.

    Returns ``path`` and ``size`` of the archives.  Of records with equal payloads of at
    least MIN_SHARED_BYTES, the one with the largest page_id is a response and the others
    are revisits that refer to it; rows that repeat its id are responses too.  A null page
    has an empty payload.  Every attempt of a task writes a file of its own, and only
    those of attempts that succeeded are returned, so a lost executor leaves no record
    out and none twice.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (
        rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "kept")
    )
    shared = broadcast_if_few(cut_lineage(shared), BROADCAST_PAYLOADS)
    refers_to = F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept"))
    marked = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    return cut_lineage(marked.mapInArrow(_file_writer(folder), "path string, size long"))


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _sha1_of(label: str) -> str | None:
    """Hexadecimal SHA-1 of a ``sha1:`` label, whose value is in base 32 or 16; None for others."""
    algorithm, _, value = label.partition(":")
    if algorithm.strip().lower() != "sha1":
        return None
    try:
        digest = base64.b32decode(value.strip().upper()) if len(value.strip()) == 32 else bytes.fromhex(value)
    except ValueError:
        return None
    return digest.hex() if len(digest) == 20 else None


def _length(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def read_record(file: pa.NativeFile, offset: int, size: int) -> Record | None:
    """The record at ``offset``, or None if there is none that passes every check."""
    file.seek(offset)
    piece = file.read(READ_BYTES)
    unpacker = zlib.decompressobj(wbits=31) if piece.startswith(_GZIP) else None
    data, headers, start, wanted, read = bytearray(), None, 0, None, len(piece)
    while piece:
        try:
            data += unpacker.decompress(piece) if unpacker else piece
        except zlib.error:
            return None
        if not data[: len(_VERSION)] == _VERSION[: len(data)]:
            return None
        if headers is None and (start := data.find(_END) + len(_END)) >= len(_END):
            headers = _headers(bytes(data[: start - len(_END)]))
            length = _length(headers.get("content-length", ""))
            # A damaged length must not make the search read on to the end of the archive.
            if length is None or length > (size - offset) * (MOST_PACKED if unpacker else 1):
                return None
            wanted = start + length + len(_END)
        if headers is None and len(data) > SEARCH_BYTES:
            return None
        if unpacker and (unpacker.eof or (wanted is not None and len(data) > wanted)):
            break
        if not unpacker and wanted is not None and len(data) >= wanted:
            break
        piece = file.read(READ_BYTES)
        read += len(piece)
    if wanted is None or len(data) < wanted or data[wanted - len(_END) : wanted] != _END or (unpacker and not (unpacker.eof and len(data) == wanted)):
        return None
    block = bytes(data[start : wanted - len(_END)])
    known = _sha1_of(headers.get("warc-block-digest", ""))
    if known and known != hashlib.sha1(block).hexdigest():
        return None
    end = offset + (read - len(unpacker.unused_data) if unpacker else wanted)
    return Record(offset, end, headers, block)


def next_record(file: pa.NativeFile, offset: int, size: int) -> Record | None:
    """The first valid record that starts at ``offset`` or later."""
    overlap = max(len(_GZIP), len(_VERSION)) - 1
    while offset < size:
        file.seek(offset)
        window = file.read(SEARCH_BYTES)
        for found in re.finditer(rb"\x1f\x8b\x08|WARC/", window):
            if record := read_record(file, offset + found.start(), size):
                return record
        if offset + len(window) >= size:
            return None
        offset += len(window) - overlap
    return None


def salvage(file: pa.NativeFile, start: int, end: int, size: int) -> Iterator[Record | tuple[int, int]]:
    """Records that start in [start, end), and the gaps (from, to) that follow them.

    What lies before the first record belongs to the range of the record before it.
    """
    record = read_record(file, start, size) if start == 0 else next_record(file, start, size)
    at = start
    if start == 0 and record is None:
        record = next_record(file, 0, size)
        if size:
            yield 0, record.offset if record else size
    while record and record.offset < end:
        yield record
        at = record.end
        if at >= size:
            return
        record = read_record(file, at, size)
        if record is None:
            record = next_record(file, at + 1, size)
            yield at, record.offset if record else size


_FOUND = (
    "path string, offset long, length long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _described(path: str, record: Record, with_payload: bool) -> tuple:
    headers, payload = record.headers, record.block
    http: dict[str, str] = {}
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = record.block.partition(_END)
        http = _headers(head)
    kind = headers.get("warc-type")
    digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
    if kind == "revisit":
        digest, length = _sha1_of(headers.get("warc-payload-digest", "")), _length(http.get("content-length", ""))
    ids = [headers.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-target-uri", "warc-refers-to")]
    kept = payload if with_payload and kind != "revisit" else None
    return path, record.offset, record.end - record.offset, kind, *ids, digest, length, kept


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read all records of ``archives`` (``path``, ``size``), recovering what follows damage.

    Returns a row per record: ``path``, ``offset``, ``length``, ``record_type``,
    ``record_id``, ``target_uri``, ``refers_to``, ``payload_digest`` (hexadecimal SHA-1)
    and ``payload_bytes`` of the full payload, and ``payload``.  A revisit has the digest
    and length of the page that it refers to, and no payload.  A gap is a row with
    ``record_type`` ``gap`` and only its place.  Empty archives give no rows.

    Compressed archives are read in ranges.  Plain ones are read by one task each, since
    a page can itself hold what looks like a record.
    """
    whole = ~F.col("path").endswith(".gz") | (F.col("size") <= RANGE_BYTES)
    starts = F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(RANGE_BYTES).cast("long")))
    ranges = archives.select("path", "size", whole.alias("whole"), F.explode(starts).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _FOUND.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for task in batch.to_pylist():
                store, path = open_store(task["path"])
                end = task["size"] if task["whole"] else task["start"] + RANGE_BYTES
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for found in salvage(file, task["start"], end, task["size"]):
                        if isinstance(found, Record):
                            rows.append(_described(task["path"], found, with_payload))
                            held += len(found.block) if with_payload else 0
                        else:
                            rows.append((task["path"], found[0], found[1] - found[0], "gap", *[None] * 6))
                        if len(rows) >= 1000 or held > SEARCH_BYTES:
                            yield packed(rows)
                            rows, held = [], 0
                if rows:
                    yield packed(rows)

    return ranges.repartition("path", "start").mapInArrow(read, _FOUND)


def page_id_of(record_id: F.Column) -> F.Column:
    """The page_id in a record's id as :func:`archive_pages` writes it."""
    return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")
