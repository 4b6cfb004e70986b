"""Web archives in ZIP packages: written once, read by ranges.

A package is a ZIP file whose members are stored as they are: one WARC file,
each record compressed by itself, and an index with the place of each record. The reader takes a
package's size, finds the central directory from the end of the file (also
the ZIP64 one of large packages), looks up where the members lie, and then
reads single records by offset and length; nothing is extracted.

Pages with equal payloads share one response record; the others are revisits
that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.session import materialize, shared_dir

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTITY = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A task closes a package after this many bytes of records.
PACKAGE_BYTES = 32 << 20
RECORDS = "record_id long, record_type string, refers_to long, uri string, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(number: int | None, uri: str | None, payload: bytes, original: int | None) -> bytes:
    """One WARC record; a revisit of `original` holds no payload. Pages without a number get a random identity."""
    identity = uuid.uuid4().urn if number is None else f"{IDENTITY}{number}"
    block = HTTP_HEAD + (payload if original is None else b"")
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<{identity}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri and "".join(f"%{ord(c):02X}" if c <= " " else c for c in uri),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Profile": original is not None and REVISIT_PROFILE,
              "WARC-Refers-To": original is not None and f"<{IDENTITY}{original}>",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes `pages` (`number`, `uri`, `payload`, `original`) as packages under `folder`.

    Returns the `path` of each finished package. A repeated task writes new
    files, and only those it reports belong to the archive.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        package = None
        for batch in batches:
            for row in range(len(batch)):
                if package is None:
                    name = f"{uuid.uuid4().hex}.wacz"
                    package = zipfile.ZipFile(files.open_output_stream(f"{root}/{name}"), "w", zipfile.ZIP_STORED)
                    member, size, index = package.open(WARC_MEMBER, "w", force_zip64=True), 0, []
                number, uri, payload, original = (batch[c][row].as_py() for c in ("number", "uri", "payload", "original"))
                record = gzip.compress(_record(number, uri, payload, original), 1, mtime=0)
                member.write(record)
                index.append(json.dumps({"id": number, "offset": size, "length": len(record)}))
                size += len(record)
                if size >= PACKAGE_BYTES:
                    yield _close(package, member, index, f"{folder}/{name}")
                    package = None
        if package is not None:
            yield _close(package, member, index, f"{folder}/{name}")

    return materialize(pages.select("number", "uri", "payload", "original").mapInArrow(write, "path string"))


def _close(package: zipfile.ZipFile, member, index: list[str], path: str) -> pa.RecordBatch:
    member.close()
    package.writestr(INDEX_MEMBER, "\n".join(index))
    stream = package.fp
    package.close()
    stream.close()
    return pa.RecordBatch.from_arrays([pa.array([path])], ["path"])


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each uncompressed member's data starts in a ZIP file, and its size."""
    size = file.size()
    tail_start = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_start, tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        (large,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", file.read_at(56, large), 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        (method,) = struct.unpack_from("<H", directory, at + 10)
        sizes = list(struct.unpack_from("<II", directory, at + 20))
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", directory, at + 28)
        values = [sizes[1], sizes[0], struct.unpack_from("<I", directory, at + 42)[0]]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, long = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{long // 8}Q", extra, 4))
                values = [next(wide) if v == 0xFFFFFFFF else v for v in values]
            extra = extra[4 + long :]
        if method == 0:
            local = struct.unpack("<HH", file.read_at(4, values[2] + 26))
            members[name] = (values[2] + 30 + sum(local), values[0])
        at += 46 + name_size + extra_size + comment_size
    return members


def _parse(record: bytes) -> tuple:
    """The fields of `RECORDS` from one WARC record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name].strip("<>").removeprefix(IDENTITY)) if IDENTITY in fields.get(name, "") else None
    payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}: its payload doesn't have the digest {digest}")
    return number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), fields.get("WARC-Target-URI"), digest, payload


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages at `path`, read one by one through their index.

    A payload that doesn't have the digest in its record's head is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            files, name = FileSystem.from_uri(path)
            with files.open_input_file(name) as file:
                members = stored_members(file)
                start, size = members[INDEX_MEMBER]
                rows, held = [], 0
                for line in file.read_at(size, start).splitlines():
                    entry = json.loads(line)
                    rows.append(_parse(gzip.decompress(file.read_at(entry["length"], members[WARC_MEMBER][0] + entry["offset"]))))
                    held += len(rows[-1][-1])
                    if held >= 4 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    return packages.select("path").repartition(_readers(packages), "path").mapInArrow(read, RECORDS)


def _readers(packages: DataFrame) -> int:
    return int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"record_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "uri": pa.string(), "payload_digest": pa.string(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))


def archive_pages(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", text: str = "html", least_bytes: int = 0) -> DataFrame:
    """Writes every page as a WARC record and returns the `path` of each package.

    Of pages with equal payloads of `least_bytes` or more, the one with the
    smallest key is a response and the others revisit it. A null text is an
    empty payload. Pages without a key revisit, too, but are never revisited;
    rows that repeat the smallest key of their payload are all responses.
    """
    rows = pages.select(F.col(key).cast("long").alias("number"), F.col(uri).alias("uri"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("number").alias("first"))
    return write_packages(rows.join(first, "digest", "left").withColumn("original", F.when(~F.col("first").eqNullSafe(F.col("number")), F.col("first"))), folder)


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to archives and read back: size and digest of its payload, and its kind of record."""
    folder = shared_dir(spark, "web-archive")
    packages = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    records = materialize(read_packages(packages).select("record_id", "record_type", "refers_to", "payload_digest", F.length("payload").cast("long").alias("size")))
    sizes = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("size").alias("payload_bytes"))
    return records.join(sizes, "payload_digest") \
        .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
