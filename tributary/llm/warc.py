"""WARC archives of web pages with a two-level capture index.

Archives are ordinary ``.warc.gz`` files, one gzip member per record.  The index
lists all captures in order of their URL key (host names reversed, so a site and
its subdomains lie together) in compressed blocks; a small directory holds each
block's first and last key.  A lookup finds its blocks by binary search in the
directory, reads only those byte ranges, and then only the records asked for.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from bisect import bisect_left
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables
from .common import work_path

BLOCK_LINES = 3000
ARCHIVE_BYTES = 1 << 30
LEVEL = 4
CAPTURE = ("key string, record_id long, record_type string, refers_to long, archive string, "
           "offset long, length long")
RECORD = ("record_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``https://a.example.com/x?q`` gives ``com,example,a)/x?q``."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.netloc.rpartition("@")[2].lower().removesuffix(":80").removesuffix(":443")
        rest = parts.path + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        host, rest = "", url or ""
    return quote(",".join(reversed(host.split("."))) + ")" + (rest or "/"), safe="!$&'()*+,/:;=?@[]~%")


def full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` with its scheme; without one it lies on the cluster's default file system, as for Spark itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _connect(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path for a worker; Hadoop writes ``s3a://`` and ``file:/x`` for ``s3://`` and ``file:///x``."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", re.sub("^s3[an]:", "s3:", folder)))


def _urn(record_id) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def format_record(record_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(record_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~ "))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_urn(refers_to)}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record; for a response the digest is taken from the payload itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "")[12:-1]) else None
    response = fields["WARC-Type"] == "response"
    return {"record_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload": payload if response else None,
            "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if response
            else fields["WARC-Payload-Digest"][5:]}


@dataclass
class Archive:
    """Where an archive lies: its records, index blocks and block directory."""
    spark: SparkSession
    folder: str

    @property
    def directory(self) -> str:
        return f"{self.folder}/directory"


def write_archive(records: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write ``records`` (``record_id``, ``url``, binary ``payload``) as WARC files with an index.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    largest id holds the payload and the others refer to it.  Null payloads count
    as empty.  Rows that repeat that largest id are all written in full.
    """
    spark = records.sparkSession
    folder = full_path(spark, folder)
    digest = F.sha1(F.coalesce("payload", F.lit(b"")))
    rows = records.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"), digest.alias("digest"))
    holders = (records.select("record_id", digest.alias("digest"), F.octet_length(F.coalesce("payload", F.lit(b""))).alias("n"))
               .filter(F.col("n") >= least_bytes).groupBy("digest").agg(F.max("record_id").alias("holder")))
    refers = F.when(F.col("record_id").isNull() | (F.col("record_id") != F.col("holder")), F.col("holder"))
    rows = rows.join(holders, "digest", "left").select("record_id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches):
        files, root = _connect(folder)
        files.create_dir(root, recursive=True)
        context = TaskContext.get()
        out, name, number, at = None, "", 0, 0
        for batch in batches:
            found = []
            for record_id, url, payload, hexes, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, number, at = f"{context.taskAttemptId():08d}-{number:04d}.warc.gz", number + 1, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                code = base64.b32encode(bytes.fromhex(hexes)).decode()
                data = packer.compress(format_record(record_id, url, payload, code, refers_to, date)) + packer.flush()
                out.write(data)
                found.append((url_key(url), record_id, "response" if refers_to is None else "revisit", refers_to, name, at, len(data)))
                at += len(data)
            yield _batch(found, CAPTURE)
        if out is not None:
            out.close()

    # Stored at once: a repeated task would write its records to another file.
    captures = f"{folder}/captures"
    rows.mapInArrow(write, CAPTURE).write.parquet(captures)
    archive = Archive(spark, folder)
    _write_index(spark.read.parquet(captures), archive)
    return archive


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _write_index(captures: DataFrame, archive: Archive) -> None:
    folder = archive.folder
    block = "first string, last string, file string, offset long, length long"

    def write(batches):
        files, root = _connect(folder)
        name, at, out, lines, found = f"index-{TaskContext.get().taskAttemptId():08d}.gz", 0, None, [], []

        def flush():
            nonlocal at, out
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
            data = packer.compress("\n".join(lines).encode()) + packer.flush()
            out.write(data)
            found.append((lines[0].split(" ", 1)[0], lines[-1].split(" ", 1)[0], name, at, len(data)))
            at += len(data)
            lines.clear()

        for batch in batches:
            for key, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(f"{key} {json.dumps(rest)}")
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if out:
            out.close()
        yield _batch(found, block)

    ordered = captures.repartitionByRange("key", "record_id").sortWithinPartitions("key", "record_id")
    ordered.mapInArrow(write, block).write.parquet(archive.directory)


def find_captures(archive: Archive, urls: DataFrame) -> DataFrame:
    """All captures of the given ``url`` values (repeated ones count once), from the index alone."""
    folder, directory = archive.folder, archive.directory
    keyed = urls.select(F.col("url").cast("string")).distinct().mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in b.column(0).to_pylist()], pa.string())],
                                                    ["key"]) for b in batches), "key string").distinct()

    def search(batches):
        files, root = _connect(directory)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            if not keys:
                continue
            field = pyarrow.dataset.field
            near = pyarrow.dataset.dataset(root, filesystem=files, format="parquet").to_table(
                filter=(field("last") >= keys[0]) & (field("first") <= keys[-1])).sort_by([("last", "ascending"), ("first", "ascending")]).to_pylist()
            lasts, found = [b["last"] for b in near], []
            for key in keys:
                for b in near[bisect_left(lasts, key):]:
                    if b["first"] > key:
                        break
                    found.append((key, b["file"], b["offset"], b["length"]))
            yield _batch(found, "key string, file string, offset long, length long")

    def read(batches):
        files, root = _connect(folder)
        held, keys, lines = None, [], []
        for batch in batches:
            found = []
            for key, name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if held != (name, offset):
                    held, lines = (name, offset), _range(files, f"{root}/{name}", offset, length).decode().split("\n")
                    keys = [line.split(" ", 1)[0] for line in lines]
                i = bisect_left(keys, key)
                while i < len(keys) and keys[i] == key:
                    found.append((key, *json.loads(lines[i].split(" ", 1)[1])))
                    i += 1
            yield _batch(found, CAPTURE)

    blocks = keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        search, "key string, file string, offset long, length long")
    return (blocks.repartition("file", "offset").sortWithinPartitions("file", "offset", "key").mapInArrow(read, CAPTURE))


def _range(files: pyarrow.fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with files.open_input_file(path) as f:
        return zlib.decompress(f.read_at(length, offset), 31)


def read_records(archive: Archive, captures: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of ``captures``, read by byte range in archive order; without ``payloads`` that column is null."""
    folder = archive.folder

    def read(batches):
        files, root = _connect(folder)
        name, source = None, None
        names = [f.split()[0] for f in RECORD.split(", ")]
        for batch in batches:
            found = []
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if path != name:
                    name, source = path, files.open_input_file(f"{root}/{path}")
                record = parse_record(zlib.decompress(source.read_at(length, offset), 31))
                record["payload"] = record["payload"] if payloads else None
                found.append(tuple(record[n] for n in names))
            yield _batch(found, RECORD)

    return (captures.select("archive", "offset", "length").repartitionByRange("archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD))


def page_records(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages, look every page's URL up in the index and read its records back."""
    pages = Tables(spark, tables_dir).pages
    records = pages.select(F.col("page_id").cast("long").alias("record_id"), F.col("url").cast("string"),
                           F.col("html").cast("string").cast("binary").alias("payload"))
    archive = write_archive(records, folder or work_path(spark, "archive"))
    return (read_records(archive, find_captures(archive, records), payloads=False)
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
