"""WARC archives read through an index.

The index has one row per record: archive, offset, length, URL and payload digest.  Records are
chosen in the index first; their byte ranges, sorted by place, are then joined into few long
reads.  Archives are gzipped record by record, as web crawls publish them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.llm.text import Workspace, table

ARCHIVE_BYTES = 256 << 20
#: Ranges closer than GAP are read at once, up to READ_BYTES in one piece.
GAP, READ_BYTES = 64 << 10, 8 << 20
GZIP = 31  # zlib's window size for gzip members
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTROL = re.compile(r"[\x00-\x20\x7f]")

INDEX = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                   ("payload_digest", pa.string()), ("record_id", pa.string()), ("record_type", pa.string())])
RECORDS = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("intact", pa.bool_()), ("payload", pa.binary())])
KINDS = {pa.string(): "string", pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {KINDS[f.type]}" for f in schema)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response, or a revisit that leaves the payload out but keeps its HTTP headers."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": DATE,
        "WARC-Target-URI": url and CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and PROFILE, "Content-Type": "application/http; msgtype=response",
    }
    block += b"" if refers_to else payload
    lines = [f"{k}: {v}\r\n" for k, v in head.items() if v] + [f"Content-Length: {len(block)}\r\n\r\n"]
    packer = zlib.compressobj(4, wbits=GZIP)
    return packer.compress(b"".join([b"WARC/1.1\r\n", "".join(lines).encode(), block, b"\r\n\r\n"])) + packer.flush()


def parse_headers(block: bytes) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name, and where they end."""
    end = block.index(b"\r\n\r\n") + 4
    lines = block[:end].decode(errors="replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}, end


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write record_id, url, payload and refers_to as archives; returns their paths.

    A task that is repeated writes new files; store the result and use only the paths in it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, paths = None, 0, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "refers_to"))):
                if out is None or size > archive_bytes:
                    if out:
                        out.close()
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    where, path = fs.FileSystem.from_uri(paths[-1])
                    where.create_dir(path.rpartition("/")[0])
                    out, size = where.open_output_stream(path, compression=None), 0
                record = make_record(*(v.as_py() for v in row))
                out.write(record)
                size += len(record)
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array(paths, pa.string())})

    return records.select("record_id", "url", "payload", "refers_to").mapInArrow(write, "archive string")


def index_archives(archives: DataFrame) -> DataFrame:
    """The index of all records in the archives named in column ``archive``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                for offset, length, start in _members(name):
                    head, _ = parse_headers(start)
                    rows.append({"archive": name, "offset": offset, "length": length, "url": head.get("warc-target-uri"),
                                 "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 "record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"]})
                    if len(rows) == 10000:
                        yield pa.RecordBatch.from_pylist(rows, INDEX)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, INDEX)

    return archives.select("archive").mapInArrow(scan, _ddl(INDEX))


def _members(name: str) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and first 64 KB of every gzip member of an archive."""
    where, path = fs.FileSystem.from_uri(name)
    with where.open_input_stream(path, compression=None) as source:
        data, offset = source.read(1 << 20), 0
        while data:
            member, start, length = zlib.decompressobj(GZIP), b"", 0
            while data and not member.eof:
                length += len(data)
                plain = member.decompress(data)
                start += plain[:max(0, (64 << 10) - len(start))]
                data = member.unused_data if member.eof else source.read(1 << 20)
            length -= len(member.unused_data)
            yield offset, length, start
            offset += length
            data = data or source.read(1 << 20)


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records of (selected) index rows.

    Ranges are dealt out by archive and offset, so one large archive is read by many tasks.
    Revisits have their response's digest and size but no payload; ``intact`` says whether a
    payload still has the digest that its record names.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            first = 0
            for i in range(1, len(rows) + 1):
                end = rows[i - 1][1] + rows[i - 1][2]
                if (i < len(rows) and rows[i][0] == rows[first][0] and rows[i][1] <= end + GAP
                        and rows[i][1] + rows[i][2] - rows[first][1] <= READ_BYTES):
                    continue
                where, path = fs.FileSystem.from_uri(rows[first][0])
                with where.open_input_file(path) as source:
                    data = source.read_at(end - rows[first][1], rows[first][1])
                at = rows[first][1]
                yield pa.RecordBatch.from_pylist(
                    [_parse(zlib.decompress(data[o - at:o - at + n], GZIP), with_payload) for _, o, n in rows[first:i]], RECORDS)
                first = i

    return (index.select("archive", "offset", "length").repartitionByRange("archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(read, _ddl(RECORDS)))


def _parse(record: bytes, with_payload: bool) -> dict:
    head, start = parse_headers(record)
    block = record[start:start + int(head["content-length"])]
    http, body = parse_headers(block)
    digest, revisit = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"] == "revisit"
    payload = None if revisit else block[body:]
    return {"record_id": head["warc-record-id"].strip("<>"), "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"], "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest if revisit else payload_digest(payload),
            "payload_bytes": int(http["content-length"]) if revisit else len(payload),
            "intact": revisit or payload_digest(payload) == digest, "payload": payload if with_payload else None}


def mark_revisits(records: DataFrame, work: Workspace, min_bytes: int = 0) -> DataFrame:
    """Add refers_to: for repeated payloads, the record with the largest ``id``.

    Only payloads that occur more than once enter the join, so that most payloads stay where
    they are.  Payloads under ``min_bytes`` never refer.  Rows that repeat the largest id are
    responses, as are rows without an id whose payload has no id at all.
    """
    sha = F.sha1("payload")
    repeated = work.store(records.where(F.octet_length("payload") >= min_bytes)
                          .groupBy(sha.alias("sha")).agg(F.max("id").alias("response"), F.count("*").alias("n"))
                          .where("n > 1 and response is not null").drop("n"), "repeated")
    return (records.withColumn("sha", sha).join(repeated, "sha", "left")
            .withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("response")), F.col("response"))).drop("sha", "response"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, repeated ones as revisits, and read every record back through the index."""
    work = Workspace(spark, "page-archives")
    pages = table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    name = "urn:page:"
    records = mark_revisits(pages, work).select(
        F.concat(F.lit(name), F.coalesce(F.col("id").cast("string"), F.lit("none"))).alias("record_id"), "url", "payload",
        F.concat(F.lit(name), F.col("refers_to").cast("string")).alias("refers_to"))
    archives = work.store(write_archives(records, f"{work.root}/archives"), "paths")
    index = work.store(index_archives(archives.repartition(max(1, archives.count()))), "index")
    page = lambda column: F.expr(f"try_cast(substr({column}, {len(name) + 1}) as long)")
    return read_records(index, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")
