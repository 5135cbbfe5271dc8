"""Web archives in seekable Zstandard bundles.

A bundle is one ``.warc.zst`` file. Its WARC records are compressed in independent frames of a few
records each. After them come two frames that decompressors skip: an index from record id to frame
and offset in the frame, and the seek table of the public seekable format, which gives the size of
each frame. A reader thus finds any record by reading the file's end and one frame.

Bundles are written and read by Spark's own file sources, so they can lie in any store that Spark
reaches, and a task that is run again leaves no half-written file. The text writer ends each row
with a separator; as every bundle ends in the same byte, that byte serves as the separator.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.words import slices
from huddle.session import run_dir, ship_package

LEAST_SHARED = 1000
FRAME_BYTES = 256_000
BUNDLE_BYTES = 16_000_000
#: The public name of revisits with an unchanged payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SKIPPED = 0x184D2A5E
_INDEX = 0x184D2A5D
_SEEKABLE = 0x8F92EAB1
_LAST_BYTE = "\u008f"


def skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def bundled(frames: list[tuple[bytes, int]], index: dict[str, tuple[int, int, int]]) -> bytes:
    """A whole file: frames with their full sizes, then the index, then the seek table."""
    body = b"".join(f for f, _ in frames)
    places = skippable(_INDEX, zstandard.compress(json.dumps(index).encode()))
    entries = [(len(f), n) for f, n in frames] + [(len(places), 0)]
    table = b"".join(struct.pack("<II", *e) for e in entries) + struct.pack("<IBI", len(entries), 0, _SEEKABLE)
    return body + places + skippable(_SKIPPED, table)


def seek_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """Per frame its place, its size and its size when decompressed; the last one is the index."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    at, out = 0, []
    for size, full in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        out.append((at, size, full))
        at += size
    return out


def read_index(bundle: bytes) -> dict[str, tuple[int, int, int]]:
    """Record id to frame number, offset and length in the decompressed frame."""
    at, size, _ = seek_table(bundle)[-1]
    return json.loads(zstandard.decompress(bundle[at + 8 : at + size]))


def read_record(bundle: bytes, record_id: str) -> bytes:
    """One record, by decompressing its frame alone."""
    frame, offset, length = read_index(bundle)[record_id]
    at, size, full = seek_table(bundle)[frame]
    return zstandard.decompress(bundle[at : at + size], max_output_size=full)[offset : offset + length]


def record_id(page_id: int | None, digest: str, copy: int = 0) -> str:
    """The id of a page's record; ``copy`` counts earlier rows of the same page."""
    return f"<urn:sha1:{hashlib.sha1(f'{page_id}|{digest}|{copy}'.encode()).hexdigest()}>"


def record(page: dict, written: str) -> bytes:
    """A WARC record of the time ``written``. A revisit names the record whose payload it repeats and has none of its own."""
    payload = b"" if page["refers_to"] is not None else page["payload"]
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if page['refers_to'] is None else 'revisit'}",
        f"WARC-Record-ID: {page['record_id']}",
        f"WARC-Date: {written}",
        f"WARC-Payload-Digest: sha1:{page['digest']}",
        f"X-Payload-Length: {page['size']}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(payload)}",
    ]
    if page["url"]:
        head.append("WARC-Target-URI: " + "".join(page["url"].split()))
    if page["page_id"] is not None:
        head.append(f"X-Page-ID: {page['page_id']}")
    if page["refers_to"] is not None:
        head.append(f"WARC-Profile: {SAME_PAYLOAD}")
        head.append(f"WARC-Refers-To: {record_id(page['refers_to'], page['digest'])}")
        head.append(f"X-Refers-To-Page: {page['refers_to']}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``size``, ``digest``, and ``refers_to`` where another page has the payload.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one with the largest id is the
    original; rows that repeat that id are originals too. A null ``html`` is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"))
    large = pages.select(payload.alias("p"), "page_id").where(F.length("p") >= LEAST_SHARED)
    first = large.groupBy(F.sha1("p").alias("digest")).agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("original") != F.coalesce("page_id", F.lit(-1)), F.col("original"))
    return rows.join(first, "digest", "left").select("page_id", "url", "payload", "size", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes the pages as bundles of about ``BUNDLE_BYTES`` below the new folder ``path``."""
    ship_package(pages.sparkSession)
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        frames, index, copies, raw, size = [], {}, Counter(), bytearray(), 0

        def close_frame() -> int:
            if not raw:
                return 0
            frames.append((press.compress(bytes(raw)), len(raw)))
            raw.clear()
            return len(frames[-1][0])

        def close_bundle() -> pa.RecordBatch:
            content = bundled(frames, index)
            frames.clear()
            index.clear()
            copies.clear()
            return pa.RecordBatch.from_arrays([pa.array([content[:-1]], pa.binary())], ["value"])

        for part in slices(batches, "payload"):
            for page in part.to_pylist():
                key = page["page_id"], page["digest"]
                page["record_id"] = record_id(*key, copies[key])
                copies[key] += 1
                made = record(page, written)
                index[page["record_id"]] = (len(frames), len(raw), len(made))
                raw += made
                if len(raw) >= FRAME_BYTES:
                    size += close_frame()
                if size >= BUNDLE_BYTES:
                    yield close_bundle()
                    size = 0
        close_frame()
        if frames:
            yield close_bundle()

    rows = with_revisits(pages).mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    rows.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", _LAST_BYTE).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of the bundles below ``path``: ids, type, and digest and size of the full payload.

    Digests and sizes of responses are computed from what the archive holds; revisits state theirs.
    """
    ship_package(spark)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id"]

    def row(headers: dict[str, str], payload: bytes) -> tuple:
        own = headers["WARC-Type"] == "response"
        page, refers = headers.get("X-Page-ID"), headers.get("X-Refers-To-Page")
        size = len(payload) if own else int(headers["X-Payload-Length"])
        digest = hashlib.sha1(payload).hexdigest() if own else headers["WARC-Payload-Digest"].removeprefix("sha1:")
        return page and int(page), size, digest, headers["WARC-Type"], refers and int(refers), headers["WARC-Record-ID"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                bundle = content.as_py()
                table, by_frame = seek_table(bundle), {}
                for frame, offset, length in read_index(bundle).values():
                    by_frame.setdefault(frame, []).append((offset, length))
                for frame, places in by_frame.items():
                    at, size, full = table[frame]
                    raw = zstandard.decompress(bundle[at : at + size], max_output_size=full)
                    rows = [row(*parse(raw[o : o + n])) for o, n in places]
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, record_id string"
    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(path)
    return files.select("content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as archives in the shared folder and reads them back, a row per page."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path)
