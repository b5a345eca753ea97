"""Web archives: WARC records in Zstandard files that carry their own dictionary.

Each file starts with a skippable frame that holds the dictionary, built from the first
records of that file.  Every record is a frame of its own, so a reader can start at any
record.  Pages with equal payloads are stored once: the others are revisit records.

Spark's text writer puts the frames into files, so they go to any file system that Spark
knows and a lost task leaves no partial file.  It ends each row with a separator; here
that is an empty skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from floodlake.session import prepare, read_table, scratch_path

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame for dictionaries in .warc.zst files
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 16_384
TRAINING_BYTES = 1_000_000
SAMPLE_BYTES = 4096
HELD_BYTES = 32_000_000
FRAME_LIMIT = 1 << 31

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def header_value(value: str | None) -> str:
    """The value on one line, as WARC headers need it."""
    return re.sub(r"[\r\n]+", " ", value or "")


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which keeps the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {header_value(uri)}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def samples(records: list[bytes]) -> list[bytes]:
    """Short pieces spread over each record, about as many from a long one as from any other."""
    each = max(1, TRAINING_BYTES // SAMPLE_BYTES // len(records))
    steps = [max(SAMPLE_BYTES, -(-len(raw) // each)) for raw in records]
    return [raw[at : at + SAMPLE_BYTES] for raw, step in zip(records, steps, strict=True) for at in range(0, len(raw), step)]


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from pieces of these records; too few or too small ones serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples(records), k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def compressed(records: Iterable[bytes]) -> Iterator[bytes]:
    """The frames of one file: the dictionary, then each record.

    Records are held back until they give enough to train on, or take too much memory.
    """
    rest, first, size, held = iter(records), [], 0, 0
    for raw in rest:
        first.append(raw)
        size += min(len(raw), SAMPLE_BYTES)
        held += len(raw)
        if size >= TRAINING_BYTES or held >= HELD_BYTES:
            break
    if not first:
        return
    dictionary = build_dictionary(first)
    yield struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    yield from map(compressor.compress, chain(first, rest))


def frames(content: bytes) -> Iterator[bytes]:
    """The records of one file, decompressed one at a time."""
    if not content:
        return
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the file does not start with a dictionary frame")
    view, at = memoryview(content), 8 + size
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:at]))
    while at < len(content):
        if struct.unpack_from("<I", content, at)[0] & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + struct.unpack_from("<I", content, at + 4)[0]
            continue
        frame = reader.decompressobj()
        parts, step = [], 1 << 16
        while not frame.eof:
            parts.append(frame.decompress(view[at : at + step]))
            at = min(at + step, len(content))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse_record(raw: bytes) -> tuple:
    head, _, rest = raw.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(named["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = named.get("WARC-Refers-To", "").strip("<>") or None
    length = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
    stated = named["WARC-Payload-Digest"].removeprefix("sha1:")
    if refers_to is None and (len(payload) != length or digest(payload) != stated):
        raise ValueError(f"damaged record {named['WARC-Record-ID']}")
    return (
        named["WARC-Record-ID"].strip("<>"), named["WARC-Type"], named["WARC-Target-URI"], refers_to, stated, length,
        None if refers_to else payload,
    )


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Writes one record per input row to the new folder ``path``, one file per task.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is
    the response and the others revisit it.  A null payload counts as empty, a null URL as
    an empty one.  Rows that repeat the response's id are responses too.  Other columns are
    not read.
    """
    prepare(pages.sparkSession)
    rows = pages.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).alias("record_id"),
        F.col(id_col).alias("id"),
        F.col(url_col).alias("uri"),
        F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("hash", F.sha1("payload"))
    # Only payloads that occur more than once need a response to refer to.
    shared = (
        rows.where(F.length("payload") >= least_bytes)
        .groupBy("hash")
        .agg(F.max(F.struct("id", "record_id")).alias("response"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("hash", F.col("response.record_id").alias("response"))
    )
    # Shorter payloads than least_bytes have other hashes, so they find no response.
    refers_to = F.when(F.col("response") != F.col("record_id"), F.col("response"))
    resolved = rows.join(shared, "hash", "left").select("record_id", "uri", "payload", refers_to.alias("refers_to"))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record(r["record_id"], r["uri"], r["payload"], r["refers_to"], date) for b in batches for r in b.to_pylist()
        )
        for frame in compressed(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    lines = resolved.mapInArrow(build, "frame binary").select(F.col("frame").cast("string").alias("value"))
    lines.write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``.

    A response's payload is checked against its digest.  A revisit has no payload, but the
    length and digest of the one that it stands for.
    """
    prepare(spark)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in READ_SCHEMA.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                for raw in chain(frames(content.as_py()), [None]):
                    if raw is not None:
                        rows.append(parse_record(raw))
                    if rows and (raw is None or len(rows) >= 500):
                        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
                        yield pa.RecordBatch.from_arrays(columns, names)
                        rows = []

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, READ_SCHEMA)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages in the shared folder and lists the records read back from there."""
    pages = read_table(spark, sf_dir, "pages")
    path = scratch_path(spark, "archives")
    write_archives(pages, path)
    page_id = lambda c: F.regexp_extract(c, r"^urn:page:(.*)$", 1).cast(pages.schema["page_id"].dataType)
    return read_archives(spark, path).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )
