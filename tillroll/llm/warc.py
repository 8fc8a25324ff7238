"""Web pages in compressed archives: WARC records, each a Zstandard frame.

An archive starts with a skippable frame that holds a dictionary; every record
is a frame of its own, compressed with it.  A page whose payload another record
already holds becomes a revisit, which names that record instead of repeating it.

The archives are written by Spark's own text writer, which works on every
store that Spark writes to and leaves no half-written file when an executor is
lost.  It puts a separator after each row; here that is an empty skippable frame,
which readers of the format pass over.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import lookup, read_table, stored
from tillroll.sources.tables import fresh_dir

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SEPARATOR = "P*M\x18\0\0\0\0"  # an empty skippable frame
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 32 << 10
RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")
RECORDS = """page_id bigint, record_type string, url string, written_at string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary"""


class DamagedArchive(ValueError):
    """An archive that breaks the format, with the place where it does."""


# Writing -----------------------------------------------------------------

def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, written_at: str) -> bytes:
    """One record.  A revisit keeps the page's HTTP headers and the digest of
    its full payload, but not the payload.  Characters of the address that
    could not stand in a header line are escaped."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": written_at,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))))
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive.  Its first records, up to ``SAMPLE_BYTES``,
    train the dictionary; where they are too few for one, there is none."""
    sample: list[bytes] = []
    held = 0
    for record in records:
        sample.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    dictionary, start = None, b""
    try:
        dictionary = zstd.train_dictionary(DICTIONARY_BYTES, [r[: SAMPLE_BYTES // 16] for r in sample], k=256, d=8)
        content = dictionary.as_bytes()
        start = DICTIONARY_MAGIC.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content
    except zstd.ZstdError:
        dictionary = None
    compressor = zstd.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for rows in (iter(sample), records):
        for record in rows:
            yield start + compressor.compress(record)
            start = b""


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: of equal payloads of
    at least ``least_bytes``, the page with the smallest id that the others
    refer to (NULL for itself).

    Copies are found from digests.  Only pages that refer to another are
    joined to the payloads, by their own id, so a payload that very many pages
    share gathers nowhere.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("key", F.unhex(F.sha2("payload", 256)))
    keys = stored(pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "key"), "page-keys")
    shared = keys.groupBy("key").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    later = lookup(keys, stored(shared, "shared-payloads"), ["key"]).where("page_id > first")
    later = later.select("page_id", "key", F.col("first").alias("refers_to")).distinct()
    return pages.join(later, ["page_id", "key"], "left").select("page_id", "url", "payload", "refers_to")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) to a new folder, one
    archive for each task.

    A NULL html is an empty payload, and a NULL url is left out.  Repeated rows
    give repeated records.  Other columns are not read.
    """
    written_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield page_record(*[batch[c][i].as_py() for c in ("page_id", "url", "payload", "refers_to")], written_at)

        for rows in _in_batches(archive_frames(records()), len):
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["frame"])

    archived = with_originals(pages, least_bytes).mapInArrow(frames, "frame binary")
    archived.select(F.col("frame").cast("string")).write.options(lineSep=SEPARATOR, maxRecordsPerFile=0, compression="none").text(path)


def _in_batches(items: Iterator, size_of, most: int = 4 << 20) -> Iterator[list]:
    """Lists of items of about ``most`` bytes together."""
    batch, held = [], 0
    for item in items:
        batch.append(item)
        held += size_of(item)
        if held >= most:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


# Reading -----------------------------------------------------------------

def frame_end(data: memoryview, start: int) -> int:
    """Where the frame at ``start`` ends, read off the sizes of its blocks."""
    place = start + zstd.frame_header_size(data[start : start + 18])
    last = 0
    while not last:
        block = int.from_bytes(data[place : place + 3], "little")
        if place + 3 > len(data):
            raise DamagedArchive("the last frame is cut short")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        place += 3 + (1 if kind == 1 else size)  # a run of one byte stores it once
    place += 4 * zstd.get_frame_parameters(data[start : start + 18]).has_checksum
    if place > len(data):
        raise DamagedArchive("the last frame is cut short")
    return place


def archive_records(data: memoryview) -> Iterator[bytes]:
    """The records of an archive, one for each frame, with the dictionary of
    its leading frame.  The dictionary may be compressed itself."""
    reader, place = zstd.ZstdDecompressor(), 0
    while place < len(data):
        magic = int.from_bytes(data[place : place + 4], "little")
        try:
            if magic in SKIPPABLE:
                end = place + 8 + int.from_bytes(data[place + 4 : place + 8], "little")
                if end > len(data):
                    raise DamagedArchive("a skippable frame is cut short")
                if magic == DICTIONARY_MAGIC and place == 0:
                    content = bytes(data[8:end])
                    if content[:4] == zstd.FRAME_HEADER:
                        content = reader.decompressobj().decompress(content)
                    reader = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(content))
            else:
                end = frame_end(data, place)
                yield reader.decompressobj().decompress(data[place:end])
        except (DamagedArchive, zstd.ZstdError) as error:
            raise DamagedArchive(f"byte {place}: {error}") from error
        place = end


def header_lines(head: bytes, first: str) -> dict[str, str]:
    """Header fields by lower-case name; the first line must start with ``first``."""
    start, *lines = head.decode("utf-8").split("\r\n")
    if not start.startswith(first):
        raise DamagedArchive(f"{start[:40]!r} where {first} was expected")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise DamagedArchive(f"{line[:40]!r} is no header field")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_record(record: bytes) -> tuple:
    """The columns of ``RECORDS``.  Fails where a required header is missing,
    a length differs from what follows, or a payload from its digest."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    fields = header_lines(head, "WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing or not blank:
        raise DamagedArchive(f"a record lacks {', '.join(sorted(missing)) or 'the end of its headers'}")
    if rest[-4:] != b"\r\n\r\n" or str(len(rest) - 4) != fields["content-length"]:
        raise DamagedArchive(f"{fields['warc-record-id']} says {fields['content-length']} bytes and has {len(rest) - 4}")
    http, blank, payload = rest[:-4].partition(b"\r\n\r\n")
    length = header_lines(http, "HTTP/").get("content-length", str(len(payload)))
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    page, original = (RECORD_ID.fullmatch(fields.get(name, "")) for name in ("warc-record-id", "warc-refers-to"))
    if fields["warc-type"] != "revisit":
        if str(len(payload)) != length or (stated and digest(payload) != stated):
            raise DamagedArchive(f"the payload of {fields['warc-record-id']} differs from its length or digest")
    return (
        int(page[1]) if page else None,
        fields["warc-type"],
        fields.get("warc-target-uri"),
        fields["warc-date"],
        int(original[1]) if original else None,
        int(length),
        stated or digest(payload),
        payload if fields["warc-type"] != "revisit" else None,
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with the columns of ``RECORDS``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for revisits, whose ``payload`` is NULL.  A damaged archive fails the query,
    naming file and place.  A task holds one archive, which by custom is about a
    gigabyte at most, and one record of it unpacked; an empty file has no records.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("written_at", pa.string()),
        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                try:
                    records = map(read_record, archive_records(memoryview(content.as_buffer())))
                    for rows in _in_batches(records, lambda row: 200 + len(row[-1] or b"")):
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)
                except DamagedArchive as error:
                    raise DamagedArchive(f"{name}: {error}") from error

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(unpack, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the table ``pages`` and lists the records read back."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
