"""Web archives (WARC): a writer that stores repeated payloads once, and a reader that salvages damaged files.

The reader checks every record (version line, headers, length, payload
digest). After a failed check it searches for the next place where a record or
compressed member begins and is valid, goes on from there, and reports the
bytes in between as quarantined.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table, work_folder, written

MIN_SHARED_BYTES = 100
# Bounds a file, and with it what a reading task holds at once: payloads of up to so many bytes, so many in a file.
RECORDS_PER_FILE = {1 << 18: 4_000, 1 << 22: 250, 1 << 26: 15, 1 << 31: 1}

END_OF_RECORD = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BEGINNING = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_INFLATE_BYTES = 1 << 16

_FOUND = (
    "file string, offset long, length long, problem string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as WARC files in ``folder``.

    Among equal payloads of at least ``min_shared_bytes`` bytes, the one with
    the smallest page_id is stored (as are its repeated rows); the others
    become revisit records that refer to it. A null page is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), payload.alias("html"),
        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"),
    )
    shared = rows.where(F.col("bytes") >= min_shared_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")
    )
    # As a table of known size it is broadcast while it is small, and no payload has to move.
    rows = rows.join(written(shared.where("copies > 1").drop("copies"), "shared-payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    record = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, line("WARC-Refers-To", name("first"))),
        F.when(revisit, line("WARC-Profile", F.lit(SAME_PAYLOAD))),
        F.when(revisit, line("Payload-Length", F.col("bytes").cast("string"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(""),
        block,
    )
    # Spark's text writer puts the end of a record after each row, which makes its files valid archives.
    # A file stays below one gigabyte, unless a single payload is larger.
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    least = -1
    for most, records in RECORDS_PER_FILE.items():
        if largest > least:
            some = rows.where((F.col("bytes") > least) & (F.col("bytes") <= most)).select(record.alias("value"))
            writer = some.write.mode("append").option("lineSep", END_OF_RECORD).option("maxRecordsPerFile", records)
            writer.text(folder)
        least = most


@dataclass
class Record:
    headers: dict[str, str]
    payload: bytes
    end: int


class Damaged(ValueError):
    """A record or compressed member that fails a check."""


def _member(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and where it ends."""
    inflater, content, at = zlib.decompressobj(31), [], start
    while not inflater.eof:
        part = data[at : at + _INFLATE_BYTES]
        if not len(part):
            raise Damaged("member is cut off")
        try:
            content.append(inflater.decompress(part))
        except zlib.error as error:
            raise Damaged("member can't be decompressed") from error
        at += len(part)
    return b"".join(content), at - len(inflater.unused_data)


def read_record(data: bytes, start: int) -> Record:
    """The plain record at ``start``; raises :class:`Damaged`."""
    if data[start : start + 7] != b"WARC/1.":
        raise Damaged("no version line")
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        raise Damaged("headers do not end")
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no content length")
    end = head + 4 + int(length)
    block = data[head + 4 : end]
    if end > len(data):
        raise Damaged("record is cut off")
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where it should")
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in headers.get("content-type", "") else block
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and stated.startswith("sha256:"):
        if hashlib.sha256(payload).hexdigest() != stated[7:]:
            raise Damaged("payload digest differs")
    return Record(headers, payload, end + 4)


def _read_next(data: bytes, at: int) -> tuple[list[Record | str], int]:
    """The record at ``at``, or all that its gzip member holds, and where it ends; raises :class:`Damaged`."""
    if data[at : at + 2] != b"\x1f\x8b":
        record = read_record(data, at)
        return [record], record.end
    content, end = _member(memoryview(data), at)
    found = [item for _, _, item in salvage(content)] if content[:2] != b"\x1f\x8b" else []
    if not any(isinstance(item, Record) for item in found):
        raise Damaged("member holds no record")
    return found, end


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """(offset, length, record or problem) of everything in an archive, in order and without holes.

    What a gzip member holds has the offset and length of the member.
    """
    at = 0
    while at < len(data):
        try:
            found, end = _read_next(data, at)
            yield from ((at, end - at, item) for item in found)
            at = end
            continue
        except Damaged as error:
            problem = str(error)
        following = len(data)
        for candidate in _BEGINNING.finditer(data, at + 1):
            try:
                _read_next(data, candidate.start())
            except Damaged:
                continue
            following = candidate.start()
            break
        yield at, following - at, problem
        at = following


def _read_files(with_payload: bool):
    def row(file: str, offset: int, length: int, found: Record | str) -> tuple:
        if isinstance(found, str):
            return (file, offset, length, found, *[None] * 7)
        get = found.headers.get
        again = get("warc-type") == "revisit"
        size = get("payload-length") if again else len(found.payload)
        digest = get("warc-payload-digest", "").removeprefix("sha256:") if again else hashlib.sha256(found.payload).hexdigest()
        return (
            file, offset, length, None, get("warc-type"), get("warc-record-id"), get("warc-target-uri"),
            get("warc-refers-to"), size and int(size), digest, found.payload if with_payload else None,
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string(), pa.binary()]
        names = [part.split()[0] for part in _FOUND.split(", ")]
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = [row(file.as_py(), *found) for found in salvage(content.as_py())]
                for first in range(0, len(rows), 1000):
                    columns = zip(*rows[first : first + 1000], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return task


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the WARC files in ``folder``, and every damaged stretch of bytes.

    Rows with a ``problem`` are quarantined gaps: ``file``, ``offset`` and
    ``length`` say where. The others are records with ``record_type``,
    ``record_id``, ``target_uri``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-256) and ``payload`` (null unless asked for). An
    empty file has neither.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    return files.mapInArrow(_read_files(with_payload), _FOUND)


def archived_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, and list what the archives hold when read back."""
    folder = work_folder(spark, "archives")
    write_archives(corpus_table(spark, source_dir, "pages"), folder)
    number = lambda name: F.expr(f"try_cast(regexp_extract({name}, '<urn:page:(-?[0-9]+)>', 1) as long)")
    return read_archives(spark, folder, with_payload=False).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )
