"""Web archives (WARC) written and read by Spark tasks.

An archive is a run of gzip members, one per record, so it can be read from any
member on.  The reader cuts files into byte ranges.  Each task looks for gzip's
magic bytes in its range, takes a place for a record only if decoding it gives a
WARC header, and reads every record that starts inside its range, to its end.

An archive stored inside another one without compression could be taken for
records of the outer one; text payloads can't hold gzip's magic bytes.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import read_documents
from tillpoint.session import scratch_path
from tillpoint.sources.sinks import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"\x1f\x8b\x08"
RANGE = 32_000_000  # bytes of an archive per task
STEP = 262_144  # bytes read at a time
SENT = 1_000_000  # bytes of payload that leave a task together, about
LEVEL = 4  # of compression: much faster than the default for a few per cent more bytes
LEAST_REVISIT = 1000  # bytes from which an equal payload is stored once

RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_length long, payload_digest string, payload binary"


def with_revisits(records: DataFrame) -> DataFrame:
    """``records(id, uri, payload)`` with ``refers_to``: the largest id with the same payload, if it isn't the row's own.

    Payloads under LEAST_REVISIT bytes and rows without an id refer to nothing.
    A NULL payload counts as empty.
    """
    records = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    keys = records.where((F.octet_length("payload") >= LEAST_REVISIT) & F.col("id").isNotNull()).select("id", F.sha1("payload").alias("digest"))
    keys = materialize(keys.distinct(), "payload-digests")
    repeated = keys.groupBy("digest").agg(F.min("id").alias("low"), F.max("id").alias("refers_to")).where("low < refers_to").drop("low")
    revisits = keys.join(repeated, "digest").where("id < refers_to")
    records = records.withColumn("digest", F.sha1("payload"))
    # Ids spread evenly, however many payloads are equal.
    return records.join(revisits, ["id", "digest"], "left").select("id", "uri", "payload", "refers_to")


def write_warc(records: DataFrame, path: str) -> DataFrame:
    """Write ``records(id, uri, payload, refers_to)`` as archives under ``path``; returns ``(file, bytes, records)``.

    A row that refers to another becomes a revisit record without payload.
    Each task writes a file of its own name, and only files of tasks that
    succeeded are listed, so read archives by the returned table: files of
    lost or repeated tasks may lie beside them.
    """

    def write(batches):
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name, count, size = f"{folder}/records-{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    member = _member(row)
                    out.write(member)
                    count, size = count + 1, size + len(member)
        yield pa.RecordBatch.from_pydict({"file": [name], "bytes": [size], "records": [count]})

    return materialize(records.mapInArrow(write, "file string, bytes long, records long").where("records > 0"), "archives")


def _member(row: dict) -> bytes:
    payload = row["payload"] or b""
    digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
    revisit = row["refers_to"] is not None
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = response if revisit else response + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{'' if row['id'] is None else row['id']}>",
        "WARC-Target-URI": " ".join((row["uri"] or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:record:{row['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file, bytes)`` of all archives under a path that Spark can list."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", True).load(path).select(F.col("path").alias("file"), F.col("length").alias("bytes"))


def read_warc(files: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """All records of the archives in ``files(file, bytes)``.

    Payloads are what follows the HTTP header of a response; a revisit has the
    length and digest of the payload that it refers to, but no payload.
    Other record types come with their whole block as payload.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint"))
    ranges = files.select("file", F.explode(starts).alias("start"))
    ranges = ranges.repartition(max(1, ranges.count()), "file", "start")  # a number, or small ranges would share a task

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                records, size = [], 0
                for record in records_in_range(row["file"], row["start"], row["start"] + range_bytes):
                    records.append(record)
                    size += len(record["payload"] or b"")
                    if size > SENT or len(records) > SENT // 100:
                        yield pa.RecordBatch.from_pylist(records, _SCHEMA)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, _SCHEMA)

    return ranges.mapInArrow(read, RECORD)


_SCHEMA = pa.schema(
    [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.strip().split() for c in RECORD.split(","))]
)


def records_in_range(file: str, start: int, end: int):
    """Records whose first byte lies in ``[start, end)`` of an archive.

    The range is read once, and on to the end of its last record.
    """
    store, name = fs.FileSystem.from_uri(file) if ":" in file else (fs.LocalFileSystem(), file)
    with store.open_input_file(name) as source:
        source.seek(start)
        held, at = _Held(source), 0
        while start + at < end:
            at = held.find(MAGIC, at)
            if at is None or start + at >= end:
                return
            content, length = _inflate(held, at)
            if content is None:
                at += 1
                continue
            yield _parse(content)
            held.offset += at + length
            start, at = start + at + length, 0


class _Held:
    """What has been read of a file and is still needed; ``offset`` is where that starts in ``data``."""

    def __init__(self, source):
        self.source, self.data, self.offset = source, b"", 0

    def more(self) -> bool:
        piece = self.source.read(STEP)
        self.data, self.offset = self.data[self.offset :] + piece, 0
        return bool(piece)

    def get(self, at: int, size: int) -> bytes:
        """Up to ``size`` bytes from ``at`` on; none at the end of the file."""
        while len(self.data) <= self.offset + at and self.more():
            pass
        return self.data[self.offset + at : self.offset + at + size]

    def find(self, wanted: bytes, at: int) -> int | None:
        while (found := self.data.find(wanted, self.offset + at)) < 0:
            at = max(at, len(self.data) - self.offset - len(wanted) + 1)
            if not self.more():
                return None
        return found - self.offset


def _inflate(held: _Held, at: int) -> tuple[bytes | None, int]:
    """The content of the record at a place and the bytes up to its end; no content if none starts there."""
    unpacker, content, length = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        piece = held.get(at + length, 65_536)
        if not piece:
            return None, 0  # cut short
        try:
            content.append(unpacker.decompress(piece))
        except zlib.error:
            return None, 0
        if not length and not content[0].startswith(b"WARC/"):
            return None, 0
        length += len(piece)
    return b"".join(content), length - len(unpacker.unused_data)


def _parse(content: bytes) -> dict:
    header, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(header)
    block = block[: int(fields.get("content-length", len(block)))]
    kind = fields.get("warc-type")
    payload, length = block, len(block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind in ("response", "revisit") and block.startswith(b"HTTP/"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = len(payload) if kind == "response" else int(_fields(http).get("content-length", 0))
    if kind == "revisit":
        payload = None
    else:
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_length": length,
        "payload_digest": digest,
        "payload": payload,
    }


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def archived_pages(spark, data_dir):
    """Archive all crawled pages, equal ones once, and report the records as read back."""
    pages = read_documents(spark, data_dir, "pages")
    records = pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    archives = write_warc(with_revisits(records), scratch_path(spark, "warc"))
    number = lambda name: F.regexp_extract(name, r"^urn:record:(-?\d+)$", 1).try_cast("long")
    return read_warc(archives).select(
        number("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
