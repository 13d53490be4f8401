"""Write pages as WARC files with a shared compression dictionary, and read them back.

A Zstandard dictionary is built from some of the archived records.  Every file
starts with it, in a skippable frame, and then holds one frame per record, so
a record can be read by itself.  A page whose payload is archived already
becomes a revisit record that names the first one.

Files are written by Spark's own text writer, to any store that Spark reaches:
a record's frame is a "line", and the line separator is an empty skippable
frame, which every Zstandard reader passes over.

Defined results: a null payload is empty; of equal payloads the smallest page
id is the response (rows that repeat that id as well); a null page id is
archived but never referred to, unless no page with the payload has an id; no
pages give no records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from io import BufferedReader, BytesIO
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.text import read_table, sample_rows
from campuspulse.session import run_dir

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool,
            date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{'' if refers_to is None else refers_to}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_dictionary(pages: DataFrame, date: str, rows: int = 500, most_bytes: int = 112_640) -> bytes:
    """A dictionary from the records of ``rows`` pages (the first 64 KB of each), the same ones on each run."""
    import zstandard

    some = sample_rows(pages.select("page_id", "url", F.substring("payload", 1, 65_536).alias("payload")), rows)
    records = [_record(r["page_id"], r["url"], bytes(r["payload"]), _digest(r["payload"]), None, False, date) for r in some]
    try:
        return zstandard.train_dictionary(most_bytes, records).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from: their own bytes serve as well
        return b"".join(records)[-most_bytes:] or b"WARC/1.1\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0, level: int = 6) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``payload``) to new WARC files under ``folder``."""
    dictionary = build_dictionary(pages, date)
    keyed = pages.withColumn("sha1", F.sha1("payload"))
    first = keyed.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    placed = keyed.join(first, "sha1").withColumn(
        "revisit", (F.length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id")))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        opening = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                made = [packer.compress(_record(r["page_id"], r["url"], r["payload"], base64.b32encode(
                    bytes.fromhex(r["sha1"])).decode(), r["first_id"], r["revisit"], date)) for r in part.to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(opening + made, pa.binary())], ["frame"])
                opening = []

    placed.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", EMPTY_FRAME).text(folder)


def _records_of(content: bytes) -> Iterator[tuple]:
    """The records of one file, in the order of ``RECORDS``."""
    import zstandard

    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the file does not begin with its dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size]))
    stream = BufferedReader(unpacker.stream_reader(BytesIO(memoryview(content)[8 + size:]), read_across_frames=True))

    def fields() -> dict[str, str]:
        lines = iter(stream.readline, b"\r\n")
        return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)

    def page(field: str | None) -> int | None:
        number = (field or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    while stream.readline():
        record = fields()
        stream.readline()
        http = fields()
        revisit, length = record["WARC-Type"] == "revisit", int(http["Content-Length"])
        payload = None if revisit else stream.read(length)
        digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and _digest(payload) != digest:
            raise ValueError(f"record {record['WARC-Record-ID']} is damaged")
        stream.read(4)
        yield (page(record["WARC-Record-ID"]), record.get("WARC-Target-URI"), record["WARC-Type"],
               page(record.get("WARC-Refers-To")), digest, length, payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files under ``folder``; a revisit's ``payload`` is null."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = _records_of(content.as_py()) if len(content.as_py()) else iter(())
                while part := list(islice(rows, 256)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, RECORDS)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages and list the records as the archives give them back."""
    pages = read_table(spark, base, "pages").select(
        "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    folder = run_dir(spark, "warc")
    write_archives(pages, folder, date=spark.sql("select date_format(now(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0])
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
