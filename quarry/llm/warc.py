"""Web archives in Zstandard: one frame per record, with a shared dictionary.

An archive file starts with a skippable frame that holds the compression dictionary.
Every record is a frame of its own, so a reader can start at any record and never
holds more than one.  Equal payloads are stored once: the page with the smallest id
keeps the payload as a ``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import open_input, open_output, written
from quarry.session import fresh_path, ship_package
from quarry.sources.tables import read_table

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: Payloads below this many bytes are always stored, never referred to.
REVISIT_BYTES = 100
#: Sample payloads from which the dictionary is made, characters taken of each, and the dictionary's size.
SAMPLES, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 4000, 64 * 1024
FILE_BYTES = 256 * 1024 * 1024

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One archive record.  The block holds HTTP headers and, for a response, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'none' if page_id is None else page_id}>",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in url)
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"malformed header line {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    return first, fields


def decode_record(record: bytes) -> dict:
    """The record's fields, checked: version, needed headers, lengths and payload digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not version.startswith("WARC/1."):
        raise ValueError(f"not an archive record: {version[:40]!r}")
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"record without {name}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes instead of {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    _, http_fields = _fields(http)
    payload_bytes = int(http_fields["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != payload_bytes or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: payload does not match its length and digest")

    def page(name: str) -> int | None:
        number = fields.get(name, "none").removeprefix("<urn:page:").removesuffix(">")
        return None if number == "none" else int(number)

    return {
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "payload_bytes": payload_bytes,
        "payload_digest": digest,
        "refers_to": page("warc-refers-to"),
        "payload": payload if kind == "response" else None,
    }


def read_records(stream: BinaryIO, piece: int = 1 << 20) -> Iterator[bytes]:
    """The decompressed records of one archive, one frame at a time.

    The dictionary frame may be missing, and the dictionary in it may itself be compressed.
    """
    data = stream.read(8)
    raw = b""
    if data[:4] == struct.pack("<I", DICTIONARY_MAGIC):
        size = int.from_bytes(data[4:], "little")
        raw = stream.read(size)
        if len(data) < 8 or len(raw) != size:
            raise ValueError("the dictionary frame is cut short")
        if raw.startswith(zstandard.FRAME_HEADER):
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        data = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
    data += stream.read(piece)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data or stream.read(piece)
                break
            data = stream.read(piece)
            if not data:
                raise ValueError("the last frame is cut short")
        yield b"".join(parts)


def make_dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on a bounded sample of payloads, those of the smallest hashes of their ids.

    Ids are chosen first, so only the ``SAMPLES`` payload beginnings that are used reach the driver.

    It only affects size: any pages can be written with any dictionary.  Without text it is empty.
    """
    full = pages.where("length(html) > 0")
    chosen = [
        row.page_id
        for row in full.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLES).collect()
    ]
    samples = [
        row.html.encode("utf-8", "surrogatepass")
        for row in full.where(F.col("page_id").isin([i for i in chosen if i is not None]))
        .select(F.substring("html", 1, SAMPLE_CHARS).alias("html"))
        .collect()
    ]
    if len(samples) < 8:  # too few to train on
        return b"".join(sorted(samples))[-DICTIONARY_BYTES:]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(samples)).as_bytes()
    except zstandard.ZstdError:  # samples too small or too much alike
        return b"".join(sorted(samples))[-DICTIONARY_BYTES:]


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives below ``folder``; returns their paths and record counts.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at least
    ``REVISIT_BYTES`` bytes only the smallest page_id's is stored.  Rows without a page_id are always stored whole,
    and so is every row that has the smallest one.  A lost task writes new files; only files of finished tasks are listed.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    digests = written(
        pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes")), "digests"
    )
    kept = (
        digests.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
    )
    revisits = (
        digests.join(kept, "digest")
        .where((F.col("page_id") != F.col("refers_to")) & (F.col("bytes") >= REVISIT_BYTES))
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    raw = make_dictionary(pages)
    records = (
        pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
        .join(revisits, ["page_id", "digest"], "left")
        .select("page_id", "url", "html", "refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level=level, dict_data=zstandard.ZstdCompressionDict(raw) if raw else None
        )
        stream, files, count, size = None, [], 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if stream is None:
                    uri, stream = open_output(folder, ".warc.zst")
                    stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)
                body = (html or "").encode("utf-8", "surrogatepass")
                frame = compressor.compress(
                    encode_record(page_id, url, body, hashlib.sha256(body).hexdigest(), refers_to, date)
                )
                stream.write(frame)
                count, size = count + 1, size + len(frame)
                if size >= FILE_BYTES:
                    stream.close()
                    files.append((uri, count))
                    stream, count, size = None, 0, 0
        if stream is not None:
            stream.close()
            files.append((uri, count))
        yield pa.RecordBatch.from_pylist([{"path": p, "records": n} for p, n in files], _FILES)

    return written(records.mapInArrow(write, "path string, records bigint"), "archive-list")


_FILES = pa.schema([("path", pa.string()), ("records", pa.int64())])
_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of ``archives`` (path, records), validated.

    Returns page_id, url, record_type, payload_bytes, payload_digest, refers_to and payload (null for
    revisits, and for all if ``payloads`` is false).  A damaged record or a wrong record count raises.
    """
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, expected in zip(*(batch.column(c).to_pylist() for c in ("path", "records")), strict=True):
                rows, held, count = [], 0, 0
                with open_input(path) as stream:
                    for record in read_records(stream):
                        rows.append(decode_record(record) | ({} if payloads else {"payload": None}))
                        held, count = held + len(record) * payloads, count + 1
                        if len(rows) >= 2000 or held > 16_000_000:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                if count != expected:
                    raise ValueError(f"{path} holds {count} records instead of {expected}")
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    files = archives.repartition(max(1, archives.count()), "path")
    return files.mapInArrow(
        read,
        "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
        "refers_to bigint, payload binary",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and lists their records."""
    archives = write_archives(read_table(spark, data_dir, "pages"), fresh_path(spark, "llm", "archives"))
    return read_archives(archives, payloads=False).drop("payload", "url")
